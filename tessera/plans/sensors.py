"""IoT sensor jobs: temperature conversion, country-by-hour climate, partitioned table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.expressions import convert_temperature, from_epoch_millis
from tessera.operators.relational import calendar_averages
from tessera.session import scratch_path, table_name, use_utc
from tessera.sinks.files import write_partitioned
from tessera.sources import schemas
from tessera.sources.files import read_landed, scan_file
from tessera.streaming.streams import read_updates, run_to_completion, stream_files, stream_replace_files
from tessera.tables.catalog import recover_partitions, register_external_table, replace_table_as

log = logging.getLogger(__name__)

SILENCE_MILLIS = 7 * 24 * 60 * 60 * 1000


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed sensor readings through the declared schema."""
    return read_landed(spark, data_dir, "sensor_readings", schemas.SENSOR_READINGS)


def read_readings_files(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Readings from JSON lines (or another format) through the declared schema."""
    return scan_file(spark, path, fmt, schema=schemas.SENSOR_READINGS)


def converted_temperatures(readings: DataFrame) -> DataFrame:
    """Fahrenheit and Kelvin from one pair-valued function, plus formatted UTC time."""
    pair = convert_temperature(F.col("scale"), F.col("temp")).alias("converted")
    out = readings.select("device_id", "timestamp", "scale", "temp", pair,
                          from_epoch_millis(F.col("timestamp")).alias("time"))
    return out.select("device_id", "timestamp", "scale", "temp",
                      F.col("converted.fahrenheit").alias("temp_f"), F.col("converted.kelvin").alias("temp_k"),
                      "time")


def convert_sensor_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with Fahrenheit, Kelvin and formatted time."""
    use_utc(spark)
    return converted_temperatures(read_readings(spark, data_dir))


def climate_by_country_hour(readings: DataFrame) -> DataFrame:
    """Mean humidity and temperature (as given, and converted) per country and UTC hour."""
    ts = F.timestamp_seconds(F.floor(F.col("timestamp") / 1000))
    temp = F.col("temp").cast("double")
    return calendar_averages(readings.withColumnRenamed("cn", "country_name"), ["country_name"], ts, {
        "avg_country_humidty": F.col("humidity").cast("double"),
        "avg_country_temp_celcius": temp,
        "avg_country_temp_farhenheit": temp * 9.0 / 5.0 + 32.0,
        "avg_country_temp_kelvin": temp + 273.15,
    })


def sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the named country-by-hour table and return it."""
    use_utc(spark)
    name = table_name("sensor_report", data_dir)
    return replace_table_as(spark, name, climate_by_country_hour(read_readings(spark, data_dir)))


def partitioned_readings_table(spark: SparkSession, readings: DataFrame, location: str, table: str) -> DataFrame:
    """Write readings partitioned by country, register the files and recover partitions.

    Returns rows per country read through the registered table.
    """
    write_partitioned(readings, location, ["cn"])
    spark.sql(f"DROP TABLE IF EXISTS {table}")  # external: the files stay
    data_cols = ", ".join(f.simpleString().replace(":", " ", 1) for f in readings.drop("cn").schema.fields)
    register_external_table(spark, table, location, "parquet", f"{data_cols}, cn STRING", ["cn"])
    log.info("rows visible before partition recovery: %d", spark.table(table).count())
    recover_partitions(spark, table)
    return spark.table(table).groupBy("cn").agg(F.count(F.lit(1)).alias("row_count"))


def sensor_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per country read through the registered, partitioned readings table."""
    root = scratch_path(spark, "sensor_partitioned_table", data_dir)
    return partitioned_readings_table(spark, read_readings(spark, data_dir), f"{root}/readings",
                                      table_name("sensor_readings_by_country", data_dir))


def find_silences(spark: SparkSession, source_dir: str, glob: str, path: str, checkpoint: str, fmt: str = "parquet") -> DataFrame:
    """Take in every unseen file of readings and return all silences of more than a week, lasting ones with no return.

    The stream keeps each sensor's first and last reading per stretch of seven days.
    No silence fits into a stretch, so these rows are all it takes, and a late reading
    corrects a silence that was reported before.
    """
    use_utc(spark)
    readings = stream_files(spark, source_dir, fmt, schemas.SENSOR_READINGS, glob=glob).where("device_id IS NOT NULL AND timestamp IS NOT NULL")
    seen = readings.groupBy("device_id", F.floor(F.col("timestamp") / SILENCE_MILLIS).alias("stretch")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    run_to_completion(stream_replace_files(seen, path, checkpoint, mode="update"))
    stretches = read_updates(spark, path, ["device_id", "stretch"])
    latest = stretches.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("stretch"))
    return (stretches.withColumn("next", following).where(F.coalesce("next", F.lit(latest)) - F.col("last") > SILENCE_MILLIS)
            .select("device_id", F.timestamp_millis("last").alias("silent_since"), F.timestamp_millis("next").alias("returned_at")))


def silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silence of a sensor that lasted or lasts for more than a week, and when the sensor returned."""
    root = scratch_path(spark, "silent_sensors", data_dir)
    return find_silences(spark, data_dir.rstrip("/"), "sensor_readings.parquet", f"{root}/stretches", f"{root}/_checkpoint")


# Reference SQL (DuckDB dialect) over the landed tables registered as views.
CONVERT_SENSOR_TEMPERATURES_SQL = """
SELECT device_id, timestamp, scale, temp,
       CASE WHEN scale = 'Celsius' THEN CAST(temp AS DOUBLE) * 9 / 5 + 32 ELSE CAST(temp AS DOUBLE) END AS temp_f,
       CASE WHEN scale = 'Celsius' THEN CAST(temp AS DOUBLE) + CAST(273.15 AS DOUBLE) ELSE CAST(temp AS DOUBLE) END AS temp_k,
       strftime(make_timestamp(CAST(floor(timestamp / 1000) * 1000000 AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS time
FROM sensor_readings
"""

SENSOR_REPORT_SQL = """
WITH r AS (SELECT cn, make_timestamp(CAST(floor(timestamp / 1000) * 1000000 AS BIGINT)) AS ts,
                  CAST(humidity AS DOUBLE) AS humidity, CAST(temp AS DOUBLE) AS temp FROM sensor_readings)
SELECT cn AS country_name, CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day,
       CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year,
       avg(humidity) AS avg_country_humidty, avg(temp) AS avg_country_temp_celcius,
       avg(temp * 9 / 5 + 32) AS avg_country_temp_farhenheit, avg(temp + CAST(273.15 AS DOUBLE)) AS avg_country_temp_kelvin
FROM r GROUP BY ALL
"""

SENSOR_PARTITIONED_TABLE_SQL = "SELECT cn, count(*) AS row_count FROM sensor_readings GROUP BY cn"

SILENT_SENSORS_SQL = f"""
WITH r AS (SELECT DISTINCT device_id, timestamp AS t FROM sensor_readings),
n AS (SELECT *, lead(t) OVER (PARTITION BY device_id ORDER BY t) AS next, max(t) OVER () AS latest FROM r)
SELECT device_id, make_timestamp(t * 1000) AS silent_since, make_timestamp(next * 1000) AS returned_at
FROM n WHERE coalesce(next, latest) - t > {SILENCE_MILLIS}
"""
