"""Views and catalog tables: SQL over frames, shared views, CTAS, external tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.session import job_database


def sql_over_view(df: DataFrame, name: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run ``sql`` against ``df`` published as the temp view ``name``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql, args=args) if args else df.sparkSession.sql(sql)


def publish_shared_view(df: DataFrame, name: str) -> str:
    """Publish ``df`` to every session of the application; returns the qualified name."""
    df.createOrReplaceGlobalTempView(name)
    return f"global_temp.{name}"


def transform_shared_view(spark: SparkSession, src: str, fn: Callable[[DataFrame], DataFrame], dst: str) -> DataFrame:
    """Read the shared view ``src``, apply ``fn`` and publish the result as ``dst``."""
    out = spark.table(f"global_temp.{src}").transform(fn)
    publish_shared_view(out, dst)
    return out


def replace_table_as(spark: SparkSession, name: str, query: DataFrame | str, database: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Drop and recreate a managed table from a query (CTAS) in ``database``.

    Without a database the library's own job database is used.
    """
    database = job_database(spark, database) if database else job_database(spark)
    name = f"`{database}`.`{name}`"
    df = spark.sql(query) if isinstance(query, str) else query
    df.write.format(fmt).mode("overwrite").saveAsTable(name)
    return spark.table(name)


def create_partitioned_table_as(spark: SparkSession, name: str, query: DataFrame, location: str,
                                by: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """CTAS at ``location``, optionally partitioned; replaces an existing table.

    Rows are rebalanced on the partition columns first, so each partition is
    written by few tasks (few files) while AQE splits an oversized one.
    """
    if by:
        query = query.hint("rebalance", *by)
    writer = query.write.format(fmt).mode("overwrite").option("path", location)
    if by:
        writer = writer.partitionBy(*by)
    writer.saveAsTable(name)
    return spark.table(name)


def register_external_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                            schema_ddl: str | None = None, partitioned_by: Sequence[str] = ()) -> None:
    """Name existing files without copying them (idempotent)."""
    cols = f"({schema_ddl})" if schema_ddl else ""
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {cols} USING {fmt}{parts} LOCATION '{location}'")


def recover_partitions(spark: SparkSession, name: str, missing_ok: bool = False) -> None:
    """Make partition directories written outside the catalog visible.

    With ``missing_ok`` a table whose location does not exist yet has
    nothing to recover and is left as it is.
    """
    try:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    except Exception as err:  # the JVM error type depends on the file system
        if not (missing_ok and "does not exist" in str(err)):
            raise


def write_table(df: DataFrame, name: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Save ``df`` as the managed table ``name`` (``db.table`` allowed)."""
    df.write.format(fmt).mode(mode).saveAsTable(name)
