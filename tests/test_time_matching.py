import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.expressions import decimal_text, try_number
from tessera.operators.temporal import count_near, latest_before
from tessera.plans import flights
from tests.conftest import data_root
from tests.oracle import assert_matches

JOBS = [(flights.inherited_delays, flights.INHERITED_DELAYS_SQL), (flights.crowded_departures, flights.CROWDED_DEPARTURES_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_jobs_match_sql(spark, job, sql, folder):
    path = os.path.join(data_root(), folder)
    assert_matches(job(spark, path), path, sql)


def test_latest_earlier_row_and_near_rows_match_brute_force(spark):
    """One busy key and some others, over many short stretches of time."""
    rng = random.Random(2)
    start = dt.datetime(2024, 1, 1)
    rows = [(i, rng.choice("aaaaab"), None if rng.random() < 0.05 else start + dt.timedelta(seconds=rng.randrange(3000)),
             rng.choice([None, 1.0, 2.0, 3.0])) for i in range(500)]
    data = spark.createDataFrame(rows, "id int, k string, at timestamp, v double")
    got = {r.id: r.last and tuple(r.last) for r in latest_before(data, ["k"], "at", ["v"], F.col("v").isNotNull(), "last", 100).collect()}
    for i, k, at, _ in rows:
        assert got[i] == max(((t, v) for _, key, t, v in rows if at and t and v and key == k and t < at), default=None)

    instants = data.where("at IS NOT NULL").groupBy("k", "at").agg(F.count("id").alias("n"))
    near = {(r.k, r.at): r.near for r in count_near(instants, ["k"], "at", "n", 30, "near", 100).collect()}
    for _, k, at, _ in rows:
        if at:
            assert near[k, at] == sum(key == k and t is not None and abs((t - at).total_seconds()) <= 30 for _, key, t, _ in rows)


def test_numbers_end_where_the_text_ends(spark):
    texts = ["12", "-3.5", "12\n", "1e3", "12D", "NaN", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(decimal_text("t").alias("a"), try_number("t").alias("b")).collect()
    assert [r.a for r in rows] == [12, -3.5, None, None, None, None, None, None]
    assert [r.b for r in rows] == [12, -3.5, None, 1000, None, None, None, None]
