"""Funnels, silences, related items and purchases matched with score changes."""

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.operators.funnels import session_funnels
from tessera.operators.overlap import most_overlapping
from tessera.plans import purchases, sensors
from tests.oracle import assert_matches


def test_funnels_of_random_sessions(spark):
    """Events a few seconds apart with a gap of ten, so that sessions cross many stretches of time."""
    rng, start = random.Random(3), datetime(2024, 1, 1)
    rows = [(rng.choice("ab"), start + timedelta(seconds=rng.randrange(0, 1500)), rng.choice(["x", "y", "z", "other", None])) for _ in range(600)]
    want = []
    for key in "ab":
        last = None
        for at, event in sorted(((at, e) for k, at, e in rows if k == key), key=lambda r: (r[0], "xyz".find(r[1] or "-"))):
            if last is None or at - last > timedelta(seconds=10):
                want.append([key, at, 0])
            want[-1][2] += event == "xyz"[want[-1][2]:][:1]
            last = at
    got = session_funnels(spark.createDataFrame(rows, "k string, at timestamp, e string"), ["k"], "at", "e", list("xyz"), 10)
    assert sorted(map(list, got.collect())) == sorted(want)
    assert {reached for *_, reached in want} == {0, 1, 2, 3}


def test_overlap_of_nobody_and_of_busy_holders(spark):
    none = spark.createDataFrame([(1, 1), (2, 2), (None, 1), (3, None)], "item int, holder int")
    assert most_overlapping(none, "item", "holder", 3).count() == 0
    rows = [(item, holder) for holder in range(5) for item in range(300) if item % (holder + 1) == 0] * 2
    found = {r.other: r for r in most_overlapping(spark.createDataFrame(rows, "item long, holder long"), "item", "holder", 3).where("item = 60").collect()}
    assert [(o, r.position, r.shared, r.overlap) for o, r in sorted(found.items())] == [(0, 1, 5, 1.0), (120, 2, 5, 1.0), (180, 3, 5, 1.0)]


def _deal(rows, scratch, parts, load):
    """Land the rows in several files, the later parts first, and load after each."""
    for number in reversed(range(parts)):
        rows.where(F.col("part") == number).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        found = load()
    return found


def test_silences_are_corrected_by_late_readings(spark, sf001, scratch):
    rows = sensors.read_readings(spark, sf001).withColumn("part", F.pmod(F.xxhash64("timestamp"), F.lit(3)))
    found = _deal(rows, scratch, 3, lambda: sensors.find_silences(spark, scratch, "in", f"{scratch}/out", f"{scratch}/checkpoint"))
    assert_matches(found, sf001, sensors.SILENT_SENSORS_SQL)


def test_silence_of_exactly_a_week_is_none(spark, scratch):
    week = sensors.SILENCE_MILLIS
    readings = [(1, 5), (1, 5 + week), (2, 5), (2, 6 + week), (2, 6 + week), (3, 4), (4, 6)]
    spark.createDataFrame(readings, "device_id long, timestamp long").write.parquet(f"{scratch}/in")
    found = sensors.find_silences(spark, scratch, "in", f"{scratch}/out", f"{scratch}/checkpoint")
    assert {(r.device_id, r.returned_at is None) for r in found.collect()} == {(2, False), (3, True)}


def test_purchases_meet_changes_that_arrive_before_or_after(spark, scratch):
    """Made-up events of two days in three files; hours, ends of the hour and repeats included."""
    rng, start = random.Random(5), datetime(2024, 1, 1)
    events = [(rng.choice(["inAppPurchase", "scoreAdjustment", "appOpen"]), rng.choice(["d", "e", None]),
               start + timedelta(minutes=20 * rng.randrange(140)), rng.choice([None, 1.5]), rng.choice([None, 2, -3]), rng.randrange(3)) for _ in range(400)]
    params = F.struct(F.col("amount"), F.col("change").alias("scoreAdjustment"), "device_id", F.col("at").alias("client_event_time"))
    rows = spark.createDataFrame(events, "eventName string, device_id string, at timestamp, amount double, change int, part int").select(
        "eventName", params.alias("eventParams"), "part")
    found = _deal(rows, scratch, 3, lambda: purchases.match_purchases(spark, scratch, "in", f"{scratch}/out", f"{scratch}/checkpoint"))
    want = defaultdict(lambda: [0, 0.0, 0, 0])
    for name, device, at, amount, *_ in events:
        if name == "inAppPurchase" and device:
            want[device, at][0] += 1
            want[device, at][1] += amount or 0
    for (device, at), row in want.items():
        near = [e[4] for e in events if e[0] == "scoreAdjustment" and e[1] == device and at - timedelta(hours=1) <= e[2] <= at]
        row[2:] = len(near), sum(x or 0 for x in near)
    assert {(r[0], r[1]): list(r[2:]) for r in found.collect()} == want
