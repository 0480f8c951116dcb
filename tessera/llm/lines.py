"""Removal of lines that repeat across documents.

Line hashes are range-partitioned and sorted by document and position; each
partition then streams through its runs of equal hashes and marks every
document but the first (the largest id).  Only hashes, ids and positions are
shuffled.  The marks come back as one compressed keep bitmap per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text import SPACES, ascii_lower, read_documents, whole_row, with_text


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, slices: int = 64) -> DataFrame:
    """Keep bitmaps of the documents that lose lines.

    Returns ``doc_id``, ``version`` (hash of the text) and ``keep``: an array of
    ``(word, bits)`` in which bit b of word w is set if line 64 * w + b stays.
    Words whose lines all stay are left out, as are documents that lose nothing.

    A line repeats if its key (stripped, A-Z lower-cased) has ``min_chars`` code
    points and is in ``min_docs`` documents; it then stays only in the document
    with the largest id.  The run of a frequent line is cut into ``slices`` by
    document, so no task sorts it alone: a slice settles all but its own first
    documents, and those few rows settle the whole run.  Rows with the same id
    count as one document; rows without id or text are ignored.
    """
    line = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    key = line.where(F.char_length("line") >= min_chars).select(
        "doc_id", "version", "pos", F.btrim("line", F.lit(SPACES)).alias("line"))
    key = key.where(F.char_length("line") >= min_chars).select(
        "doc_id", "version", "pos", ascii_lower(F.col("line")).alias("line"))
    hashed = key.select(
        F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slices)).cast("short").alias("slice"),
        "doc_id", F.struct("version", "pos").alias("place"))

    in_slice = Window.partitionBy("h1", "h2", "slice").orderBy(F.col("doc_id").desc())
    ranked = (hashed.repartitionByRange("h1", "h2", "slice")
              .groupBy("h1", "h2", "slice", "doc_id").agg(F.collect_list("place").alias("places"))
              .withColumn("rank", F.row_number().over(in_slice))
              .withColumn("docs", F.col("rank") - 1 + F.count(F.lit(1)).over(in_slice.rowsBetween(0, min_docs - 1))))
    frequent = F.col("docs") >= min_docs
    later = F.col("rank") > 1
    marked = (ranked.withColumn("sure", frequent & later)
              .withColumn("weight", F.when(frequent, min_docs).otherwise(1))
              # Each settled row is a run of its own; the open rows of a line form one short run.
              .withColumn("run", F.when(F.col("sure"), F.col("doc_id"))))
    in_run = Window.partitionBy("h1", "h2", "run")
    dropped = (marked.withColumn("total", F.sum("weight").over(in_run))
               .withColumn("largest", F.max("doc_id").over(in_run))
               .where(F.col("sure") | (F.col("total") >= min_docs) & (F.col("doc_id") < F.col("largest"))))

    place = dropped.select("doc_id", F.explode("places").alias("place")).select(
        "doc_id", "place.version", F.shiftright("place.pos", 6).alias("word"),
        F.expr("shiftleft(1L, place.pos & 63)").alias("bit"))
    words = place.groupBy("doc_id", "version", "word").agg(F.bitwise_not(F.bit_or("bit")).alias("bits"))
    return words.groupBy("doc_id", "version").agg(F.collect_list(F.struct("word", "bits")).alias("keep"))


def _kept_positions(lines: Column, keep: Column) -> Column:
    """Positions of the lines that ``keep`` leaves, in order."""
    bits = F.sequence(F.lit(0), F.lit(63))
    dropped = F.flatten(F.transform(keep, lambda w: F.transform(
        F.filter(bits, lambda b: F.getbit(w["bits"], b) == 0), lambda b: w["word"] * 64 + b)))
    return F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Every row of ``docs`` without its repeated lines (see ``keep_bitmaps``).

    Returns ``row`` (the input row), ``text`` (null stays null), ``n_lines``
    before dropping and ``n_dropped``.  A document may lose all its lines; its
    text is then empty.
    """
    keep = keep_bitmaps(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("keep_id"), F.col("version").alias("keep_version"), "keep")
    rows = docs.select(whole_row(docs))
    joined = rows.join(keep.hint("shuffle_hash"), (F.col("row.doc_id") == F.col("keep_id"))
                       & (F.xxhash64("row.text") == F.col("keep_version")), "left")
    lines = _lines(F.col("row.text"))
    kept = joined.withColumn("kept", F.when(F.col("keep").isNotNull(), _kept_positions(lines, F.col("keep"))))
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform("kept", lambda i: F.get(lines, i)), "\n"))
    return kept.select("row", text.alias("text"), F.size(lines).cast("long").alias("n_lines"),
                       F.coalesce(F.size(lines) - F.array_size("kept"), F.lit(0)).cast("long").alias("n_dropped"))


def clean_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns and rows, each text without its repeated lines."""
    return drop_repeated_lines(docs).select(*with_text(docs, F.col("text")))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and the SHA-256 of the text that is left."""
    cleaned = drop_repeated_lines(read_documents(spark, data_dir))
    return cleaned.select("row.doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
