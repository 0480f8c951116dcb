"""Landed tables read as streams: one file or a folder of part files, early or late."""

import os
import shutil
import time

import pytest

from tessera.functions.expressions import try_number
from tessera.operators.cleaning import cast_numeric
from tessera.plans import flights, movies, posts
from tessera.sources import schemas
from tessera.streaming.streams import partitioned_batch_writer, read_updates, run_to_completion, stream_files, stream_output_mode, stream_to_files
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def in_parts(spark, sf0001, tmp_path_factory):
    """The landed tables again, each as a folder of three part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("game_events", "devices", "posts", "flights", "ratings", "movies"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_late_file_with_an_old_time_stamp_is_read(spark, scratch):
    def land(name, values, days_old):
        spark.createDataFrame([(v,) for v in values], "v int").coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.startswith("part"))
        os.makedirs(f"{scratch}/in", exist_ok=True)
        shutil.copy(f"{scratch}/{name}/{part}", f"{scratch}/in/{name}.parquet")
        then = time.time() - days_old * 86_400
        os.utime(f"{scratch}/in/{name}.parquet", (then, then))
        stream = stream_files(spark, f"{scratch}/in", "parquet", "v int")
        run_to_completion(stream_to_files(stream, f"{scratch}/out", f"{scratch}/checkpoint"))

    land("first", [1, 2], 0)
    land("late", [3], 30)
    assert sorted(r.v for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2, 3]


def test_update_mode_keeps_groups_that_a_batch_did_not_change(spark, scratch):
    for batch in (["a", "b"], ["a", "c"]):
        spark.createDataFrame([(k,) for k in batch], "k string").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        counts = stream_files(spark, f"{scratch}/in", "parquet", "k string").groupBy("k").count()
        run_to_completion(stream_output_mode(counts, f"{scratch}/out", f"{scratch}/checkpoint", mode="update"))
    got = {r.k: r["count"] for r in read_updates(spark, f"{scratch}/out", ["k"]).collect()}
    assert got == {"a": 2, "b": 1, "c": 1}


def test_only_numbers_become_numbers(spark):
    texts = {"12": 12.0, " -3.5 ": -3.5, "1e3": 1000.0, ".5": 0.5, "NaN": None, "Infinity": None, "12D": None, "5f": None, "NA": None,
             "": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(try_number("t")).collect()] == list(texts.values())
    assert [r.t for r in cast_numeric(df, ["t"]).collect()] == list(texts.values())
    delays = [("NaN", "12D"), ("1e3", "12\n"), ("12", "-3.5")]
    schema = spark.createDataFrame([], schemas.FLIGHTS).schema
    late = spark.createDataFrame([tuple({"arrDelay": a, "depDelay": d, "cancelled": 0}.get(c) for c in schema.names) for a, d in delays], schema)
    late.createOrReplaceGlobalTempView("odd_delays")
    sql = flights.FLIGHT_DELAYS_SQL.format(view="odd_delays", number=flights.DECIMAL_IN_SQL)
    assert [tuple(r)[-2:] for r in spark.sql(sql).collect()] == [(None, None), (None, None), (12, -3.5)]


def test_flight_delays_match_sql(spark, sf001):
    assert_matches(flights.flights_via_shared_views(spark, sf001), sf001, flights.FLIGHTS_VIA_SHARED_VIEWS_SQL)


def test_partitions_of_a_small_file_are_written_by_several_tasks(spark, scratch):
    batch = spark.range(400).selectExpr("id", "id % 40 AS day").coalesce(1)
    partitioned_batch_writer(f"{scratch}/out", ["day"])(batch, 3)
    files = [f for _, _, names in os.walk(f"{scratch}/out") for f in names if f.endswith(".parquet")]
    assert len(files) == 40 and len({f.split("-")[1] for f in files}) > 1
    assert spark.read.parquet(f"{scratch}/out").where("ingest_batch = 3").count() == 400
