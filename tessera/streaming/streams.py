"""Structured Streaming building blocks: sources, stamps, windows and sinks.

Sinks that must stay rewritable by maintenance jobs (bronze tables) are
written with ``foreachBatch`` and an idempotent per-batch overwrite: each
micro-batch owns the partitions ``<partition>/ingest_batch=<id>``, and a
replayed batch id rewrites exactly those, so a restart from the checkpoint
never duplicates rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote, urlsplit
from zlib import crc32

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tessera.sources.files import FILE_FORMATS

Schema = StructType | str

OUTPUT_MODES = ("append", "complete", "update")
BATCH_COLUMN = "ingest_batch"
NO_FILE_IS_TOO_OLD = "36500d"
ROWS_PER_FILE = 1_000_000


def stream_files(spark: SparkSession, path: str, fmt: str, schema: Schema, glob: str | None = None,
                 files_per_trigger: int | None = None, view: str | None = None, **options) -> DataFrame:
    """A directory of CSV, JSON, Parquet or ORC files as a stream.

    A schema is required (no inference on streams).  ``glob`` selects entries
    of the directory: files, or folders whose part files are then all read.
    Files count as unseen however old their time stamps are.
    ``files_per_trigger`` admits that many files per micro-batch.  Optionally
    published as a temp view.
    """
    fmt = fmt.lower()
    if fmt not in FILE_FORMATS and fmt != "delta":
        raise ValueError(f"unsupported stream format {fmt!r}")
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", NO_FILE_IS_TOO_OLD)
    if glob:
        # A path with a pattern may name a file or a folder; a plain one must be a folder.
        pattern = glob if any(c in glob for c in "*?[{") else f"{glob[:-1]}[{glob[-1]}]"
        path = f"{path.rstrip('/')}/{pattern}"
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    reader = reader.options(**{k: str(v) for k, v in options.items()})
    df = reader.load(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def deal_files(spark: SparkSession, path: str, fmt: str, schema: Schema, shares: int) -> dict[int, tuple[str, str]]:
    """Deal the files under ``path`` among streams: for each share with files, the folder and glob of :func:`stream_files`.

    A file falls to the same share for good, by its path, so each stream's
    checkpoint knows which of its files it has read.
    """
    try:
        files = spark.read.format(fmt).schema(schema).load(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    dealt: dict[int, list[str]] = {}
    for file in sorted(files):
        dealt.setdefault(crc32(file.encode()) % shares, []).append(file)
    root = files[0][:-len(urlsplit(files[0]).path)] if files else ""

    def literal(file: str) -> str:
        # Escaped twice: a list of whole paths loses one escape when it is taken apart.
        return re.sub(r"([\\{}\[\]*?,])", r"\\\\\\\1", unquote(urlsplit(file).path.lstrip("/")))

    return {n: (root, "{" + ",".join(map(literal, share)) + "}") for n, share in dealt.items()}


def stamp_processing_time(stream: DataFrame, name: str = "arrival_time") -> DataFrame:
    """Add the micro-batch's processing time (equal for every row of a batch)."""
    return stream.withColumn(name, F.current_timestamp())


def stream_tumbling_avg(stream: DataFrame, ts: str, size: str, keys: Sequence[str],
                        measures: dict[str, str], delay: str | None = None) -> DataFrame:
    """Tumbling-window means per key, with an optional event-time watermark.

    ``measures`` maps output name to input column.  With ``delay`` the window
    state is evicted and late rows of closed windows dropped.
    """
    if delay:
        stream = stream.withWatermark(ts, delay)
    grouped = stream.groupBy(F.window(F.col(ts), size).alias("_w"), *[F.col(k) for k in keys])
    agg = grouped.agg(*[F.avg(F.col(src)).alias(dst) for dst, src in measures.items()])
    return agg.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      *keys, *measures.keys())


def stream_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    by: Sequence[str] = (), mode: str = "append", available_now: bool = True,
                    files_per_trigger: int | None = None) -> StreamingQuery:
    """Checkpointed file output; returns the running query (caller stops it).

    File sinks only support append; complete and update modes go through
    :func:`stream_replace_files` instead.
    """
    if mode != "append":
        raise ValueError("file sinks support append mode only; use stream_replace_files")
    writer = stream.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    if by:
        writer = writer.partitionBy(*by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def stream_replace_files(stream: DataFrame, path: str, checkpoint: str, mode: str = "complete",
                         fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Complete or update output to files.

    In complete mode each batch's result replaces the folder.  In update mode a
    batch holds only the groups that changed; it gets a folder of its own, and
    :func:`read_updates` returns the newest row of every group.
    """
    if mode not in OUTPUT_MODES:
        raise ValueError(f"unknown output mode {mode!r}")

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/{BATCH_COLUMN}={batch_id}" if mode == "update" else path
        batch.write.format(fmt).mode("overwrite").save(target)

    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_updates(spark: SparkSession, path: str, keys: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """The newest row of every group that an update-mode stream wrote to ``path``."""
    rows = spark.read.format(fmt).load(path)
    values = F.struct(*[c for c in rows.columns if c not in (*keys, BATCH_COLUMN)])
    newest = rows.groupBy(*keys).agg(F.max_by(values, BATCH_COLUMN).alias("_newest"))
    return newest.select(*keys, "_newest.*")


def partitioned_batch_writer(path: str, by: Sequence[str], fmt: str = "parquet",
                             table: str | None = None, share: int = 0, shares: int = 1,
                             tasks: int | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch under its own batch partition.

    Batch ``n`` writes ``<by...>/ingest_batch=n`` with dynamic partition
    overwrite, so a replay of batch ``n`` after a failure replaces its own
    output and nothing else.  A batch's partitions are shared out among the
    cores, since a small landed file may hold rows of very many.  With
    ``table``, the partitions the batch wrote are added to that catalog table,
    so readers see them without listing the whole table.  Where ``shares``
    streams write to the same ``path``, each numbers its batches apart from
    the others'; ``tasks`` then says how many cores are there for each.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        number = batch_id * shares + share
        # One row per partition written by this batch; only the columns of ``by`` are read for it.
        parts = batch.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows")).collect()
        if not parts:
            return
        pieces = max(r["_rows"] for r in parts) // ROWS_PER_FILE + 1
        piece = [F.floor(F.rand(batch_id) * pieces)] if pieces > 1 else []
        writers = max(pieces, tasks or batch.sparkSession.sparkContext.defaultParallelism)
        rows = batch.withColumn(BATCH_COLUMN, F.lit(number).cast("bigint"))
        if writers > 1:
            rows = rows.repartition(writers, *by, *piece)
        (rows.write.format(fmt).mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*by, BATCH_COLUMN).save(path))
        if table:
            specs = " ".join(
                "PARTITION (" + ", ".join(
                    f"`{c}` = '{v}'" for c, v in zip(by, r)) + f", `{BATCH_COLUMN}` = {number})"
                for r in parts if all(v is not None for v in r))
            if specs:
                batch.sparkSession.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")
    return write


def run_to_completion(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish and make sure it stopped."""
    try:
        query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception():
        raise query.exception()


def run_side_by_side(writers: Iterable[DataStreamWriter]) -> None:
    """Start available-now streams together and wait for all; none is left running, even if one fails."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.start())
        for query in queries:
            run_to_completion(query)
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def stream_output_mode(stream: DataFrame, path: str, checkpoint: str, mode: str = "append",
                       fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Write a stream to files in append, complete or update mode.

    Append uses the exactly-once file sink, which cannot rewrite rows; complete
    and update go through :func:`stream_replace_files`.
    """
    if mode not in OUTPUT_MODES:
        raise ValueError(f"unknown output mode {mode!r}; expected one of {OUTPUT_MODES}")
    if mode == "append":
        return stream_to_files(stream, path, checkpoint, fmt=fmt, available_now=available_now)
    return stream_replace_files(stream, path, checkpoint, mode=mode, fmt=fmt, available_now=available_now)


def stream_enrich(stream: DataFrame, dim: DataFrame, condition, how: str = "inner") -> DataFrame:
    """Stateless join of each micro-batch to a static dimension."""
    return stream.join(dim, condition, how)
