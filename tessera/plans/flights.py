"""Airline on-time jobs: windowed delay stream, arrival stamps, shared views, cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.expressions import DECIMAL_PATTERN, decimal_text
from tessera.operators.cleaning import null_if_equals
from tessera.operators.temporal import count_near, latest_before
from tessera.session import job_database, scratch_path, table_name, use_utc
from tessera.sources import schemas
from tessera.sources.files import read_landed
from tessera.streaming.streams import (
    run_to_completion,
    stamp_processing_time,
    stream_files,
    stream_to_files,
    stream_tumbling_avg,
)
from tessera.tables.catalog import publish_shared_view

WINDOW = "30 seconds"
WATERMARK = "45 seconds"
ROUTE_KEYS = ("year", "month", "uniqueCarrier", "origin", "dest")


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed flights table through the declared schema."""
    return read_landed(spark, data_dir, "flights", schemas.FLIGHTS)


def departure_time(year: str = "year", month: str = "month", day: str = "dayOfMonth",
                   hhmm: str = "crsDepTime") -> F.Column:
    """Scheduled departure as a UTC instant from calendar fields and HHMM (2400 is next midnight)."""
    minutes = F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100
    day_start = F.unix_timestamp(F.make_date(F.col(year), F.col(month), F.col(day)).cast("timestamp"))
    return F.timestamp_seconds(day_start + minutes * 60)


def delay_windows(stream: DataFrame, size: str = WINDOW, delay: str = WATERMARK,
                  arrival_time: bool = False) -> DataFrame:
    """Mean delays per tumbling window and route, with a watermark.

    Windows follow the scheduled departure (event time) by default; with
    ``arrival_time`` they follow the processing time at which rows arrive,
    in which case no row is ever late.
    """
    when = F.current_timestamp() if arrival_time else departure_time()
    timed = stream.select(*ROUTE_KEYS, when.alias("event_time"),
                          decimal_text("arrDelay").alias("arr_delay"), decimal_text("depDelay").alias("dep_delay"))
    return stream_tumbling_avg(timed, "event_time", size, ROUTE_KEYS,
                               {"avg_arr_delay": "arr_delay", "avg_dep_delay": "dep_delay"}, delay=delay)


def run_delay_windows(spark: SparkSession, source_dir: str, glob: str, out: str, checkpoint: str,
                      fmt: str = "csv", header: bool = True, arrival_time: bool = False) -> DataFrame:
    """Stream landed flight files through the windowed means; append closed windows to files."""
    use_utc(spark)
    options = {"header": header} if fmt == "csv" else {}
    stream = stream_files(spark, source_dir, fmt, schemas.FLIGHTS, glob=glob, **options)
    run_to_completion(stream_to_files(delay_windows(stream, arrival_time=arrival_time), out, checkpoint))
    return spark.read.parquet(out)


def stamped_flights(spark: SparkSession, source_dir: str, glob: str, out: str, checkpoint: str,
                    fmt: str = "parquet") -> DataFrame:
    """Every streamed row plus the processing time of the micro-batch that read it."""
    stream = stream_files(spark, source_dir, fmt, schemas.FLIGHTS, glob=glob)
    run_to_completion(stream_to_files(stamp_processing_time(stream, "arrival_time"), out, checkpoint))
    return spark.read.parquet(out)


def stamp_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed flight row plus the processing time of the micro-batch that read it."""
    root = scratch_path(spark, "stamp_arrival_time", data_dir, unique=True)
    return stamped_flights(spark, data_dir.rstrip("/"), "flights.parquet", f"{root}/out", f"{root}/_checkpoint")


def scheduled_flights(flights: DataFrame) -> DataFrame:
    """``flights`` with the UTC instant of their scheduled departure, null where day or HHMM are none."""
    hour, minute = F.floor(F.col("crsDepTime") / 100).cast("int"), (F.col("crsDepTime") % 100).cast("int")
    return flights.withColumn("scheduled_departure", F.try_make_timestamp(
        F.col("year"), F.col("month"), F.col("dayOfMonth"), hour, minute, F.lit(0)))


def inherited_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with the arrival delay of its aircraft's previous leg.

    Flights without a known aircraft are kept apart, as they would all follow each other.
    """
    use_utc(spark)
    flights = scheduled_flights(read_flights(spark, data_dir)).select(
        "uniqueCarrier", "flightNum", "tailNum", "origin", "dest", "scheduled_departure", decimal_text("depDelay").alias("dep_delay"),
        decimal_text("arrDelay").alias("arr_delay"))
    followed = (F.col("tailNum") != "NA") & F.col("scheduled_departure").isNotNull()
    legs = latest_before(flights.where(followed), ["tailNum"], "scheduled_departure", ["arr_delay"],
                         F.col("arr_delay").isNotNull(), "previous")
    rest = flights.where(~F.coalesce(followed, F.lit(False)))
    return legs.unionByName(rest, allowMissingColumns=True).select(
        "uniqueCarrier", "flightNum", "tailNum", "origin", "dest", "scheduled_departure", "dep_delay",
        F.col("previous.scheduled_departure").alias("previous_departure"), F.col("previous.arr_delay").alias("previous_arr_delay"))


def crowded_departures(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Per airport, flights and their mean delay by the number of other departures within ``minutes``."""
    use_utc(spark)
    delay = decimal_text("depDelay")
    instants = (scheduled_flights(read_flights(spark, data_dir))
                .where("scheduled_departure IS NOT NULL AND NOT cancelled <=> 1").groupBy("origin", "scheduled_departure")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(delay).alias("minutes"), F.count(delay).alias("delays")))
    near = count_near(instants, ["origin"], "scheduled_departure", "n", minutes * 60, "around")
    return near.groupBy("origin", (F.col("around") - 1).alias("others")).agg(
        F.sum("n").alias("departures"), F.try_divide(F.sum("minutes"), F.sum("delays")).alias("avg_dep_delay"))


DECIMAL_IN_SQL = DECIMAL_PATTERN.replace("\\", "\\\\")

# The transform applied to the shared flights view.
FLIGHT_DELAYS_SQL = """
SELECT year, month, dayOfMonth, uniqueCarrier, origin, dest,
       CASE WHEN arrDelay RLIKE '{number}' THEN try_cast(arrDelay AS DOUBLE) END AS arr_delay,
       CASE WHEN depDelay RLIKE '{number}' THEN try_cast(depDelay AS DOUBLE) END AS dep_delay
FROM global_temp.{view}
WHERE cancelled = 0
"""


def flights_via_shared_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish flights application-wide, transform in SQL, publish and save the result."""
    src = table_name("flights_raw", data_dir)
    dst = table_name("flight_delays", data_dir)
    publish_shared_view(read_flights(spark, data_dir), src)
    result = spark.sql(FLIGHT_DELAYS_SQL.format(view=src, number=DECIMAL_IN_SQL))
    publish_shared_view(result, dst)
    table = f"{job_database(spark)}.{dst}"
    spark.table(f"global_temp.{dst}").write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


def flights_na_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with every text cell exactly 'NA' turned into null."""
    return null_if_equals(read_flights(spark, data_dir), "NA")


# Reference SQL (DuckDB dialect) over the landed tables registered as views.
FLIGHTS_VIA_SHARED_VIEWS_SQL = """
SELECT year, month, dayOfMonth, uniqueCarrier, origin, dest,
       TRY_CAST(arrDelay AS DOUBLE) AS arr_delay, TRY_CAST(depDelay AS DOUBLE) AS dep_delay
FROM flights WHERE cancelled = 0
"""

_FLIGHT_TEXT = ("depTime", "arrTime", "uniqueCarrier", "tailNum", "actualElapsedTime", "airTime", "arrDelay",
                "depDelay", "origin", "dest", "distance", "taxiIn", "taxiOut", "cancellationCode",
                "carrierDelay", "weatherDelay", "nasDelay", "securityDelay", "lateAircraftDelay")
_FLIGHT_ORDER = ("year", "month", "dayOfMonth", "dayOfWeek", "depTime", "crsDepTime", "arrTime", "crsArrTime",
                 "uniqueCarrier", "flightNum", "tailNum", "actualElapsedTime", "crsElapsedTime", "airTime",
                 "arrDelay", "depDelay", "origin", "dest", "distance", "taxiIn", "taxiOut", "cancelled",
                 "cancellationCode", "diverted", "carrierDelay", "weatherDelay", "nasDelay", "securityDelay",
                 "lateAircraftDelay")

FLIGHTS_NA_TO_NULL_SQL = "SELECT " + ", ".join(
    f"nullif({c}, 'NA') AS {c}" if c in _FLIGHT_TEXT else c for c in _FLIGHT_ORDER) + " FROM flights"

FLIGHT_DELAY_WINDOWS_SQL = """
WITH t AS (
  SELECT year, month, uniqueCarrier, origin, dest,
         make_timestamp(year, month, dayOfMonth, 0, 0, 0)
           + to_minutes(CAST(floor(crsDepTime / 100) * 60 + crsDepTime % 100 AS BIGINT)) AS event_time,
         TRY_CAST(arrDelay AS DOUBLE) AS arr_delay, TRY_CAST(depDelay AS DOUBLE) AS dep_delay
  FROM flights),
w AS (SELECT *, to_timestamp(floor(epoch(event_time) / 30) * 30) AT TIME ZONE 'UTC' AS window_start FROM t)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, year, month, uniqueCarrier, origin, dest,
       avg(arr_delay) AS avg_arr_delay, avg(dep_delay) AS avg_dep_delay
FROM w GROUP BY ALL
HAVING window_start + INTERVAL 30 SECOND <= (SELECT max(event_time) FROM t) - INTERVAL 45 SECOND
"""

_SCHEDULED_SQL = f"""
SELECT *, TRY_CAST(format('{{:04d}}-{{:02d}}-{{:02d}} {{:02d}}:{{:02d}}:00', year, month, dayOfMonth, crsDepTime // 100, crsDepTime % 100)
                   AS TIMESTAMP) AS scheduled_departure,
       CASE WHEN regexp_matches(depDelay, '{DECIMAL_PATTERN}') THEN TRY_CAST(depDelay AS DOUBLE) END AS dep_delay,
       CASE WHEN regexp_matches(arrDelay, '{DECIMAL_PATTERN}') THEN TRY_CAST(arrDelay AS DOUBLE) END AS arr_delay
FROM flights
"""

INHERITED_DELAYS_SQL = f"""
WITH f AS ({_SCHEDULED_SQL}),
legs AS (SELECT tailNum, scheduled_departure AS previous_departure, max(arr_delay) AS previous_arr_delay
         FROM f WHERE arr_delay IS NOT NULL AND scheduled_departure IS NOT NULL AND tailNum <> 'NA' GROUP BY ALL)
SELECT uniqueCarrier, flightNum, f.tailNum, origin, dest, scheduled_departure, dep_delay, previous_departure, previous_arr_delay
FROM f ASOF LEFT JOIN legs l ON f.tailNum = l.tailNum AND f.scheduled_departure > l.previous_departure
"""

CROWDED_DEPARTURES_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS id, * FROM ({_SCHEDULED_SQL}) WHERE cancelled IS DISTINCT FROM 1 AND scheduled_departure IS NOT NULL),
c AS (SELECT a.id, count(b.id) AS others
      FROM f a LEFT JOIN f b ON a.origin = b.origin AND a.id <> b.id
        AND b.scheduled_departure BETWEEN a.scheduled_departure - INTERVAL 15 MINUTE AND a.scheduled_departure + INTERVAL 15 MINUTE
      GROUP BY a.id)
SELECT origin, others, count(*) AS departures, avg(dep_delay) AS avg_dep_delay FROM f JOIN c USING (id) GROUP BY origin, others
"""
