"""Connected components of links between documents, without collecting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

MIN_TASKS, LINKS_PER_TASK = 16, 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest connected id) of every id in the links ``a``, ``b``.

    Links are rewired towards the smallest neighbour of each id, alternately over
    all neighbours and over the smaller ones, until every id has one link, to the
    smallest of its component.  That takes about log(n) rounds.  Each round is
    checkpointed, so a lost executor costs one round.  Few links are dealt from few
    tasks, since every task writes a piece for each shuffle partition, however small.
    """
    ensure_checkpoint_dir(links.sparkSession)
    now = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while before != (state := _state(now)):
        before, tasks = state, MIN_TASKS + state[0] // LINKS_PER_TASK
        now = now.coalesce(tasks)
        both = now.union(now.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        wide = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).coalesce(tasks).distinct().coalesce(tasks)
        smallest = wide.groupBy("a").agg(F.min("b").alias("low"))
        narrow = wide.join(smallest, "a")
        now = (narrow.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
               .union(smallest).coalesce(tasks).distinct().coalesce(tasks).checkpoint())
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
