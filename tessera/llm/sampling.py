"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 30


def labelled_sample(labelled: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each value of ``label``, as ``doc_id`` and ``label``.

    All rows of a label with fewer are taken, and otherwise those whose id hashes
    below the share that is wanted, so the choice does not depend on partitioning
    and no task gathers a label's rows.  Null ids and labels are left out; of
    several rows with one id the largest label counts.
    """
    known = (labelled.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    share = known.groupBy("label").agg((F.lit(rows_per_label) / F.count(F.lit(1))).alias("share"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(STEPS)) < F.col("share") * STEPS
    return known.join(share, "label").where(chosen).select("doc_id", "label")
