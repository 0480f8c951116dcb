import random

import pytest
from pyspark.sql import functions as F

from tessera.plans import posts
from tessera.session import use_utc
from tessera.tables.merge import new_row_writer, newest_row_writer, read_newest, read_rows_once
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [(posts.current_accounts, posts.CURRENT_ACCOUNTS_SQL), (posts.posts_once, posts.POSTS_ONCE_SQL)])
def test_jobs_match_sql_and_a_second_run_changes_nothing(spark, sf001, job, sql):
    for _ in range(2):
        assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("load,sql", [(posts.load_accounts, posts.CURRENT_ACCOUNTS_SQL), (posts.load_posts_once, posts.POSTS_ONCE_SQL)])
def test_files_in_any_order_late_and_delivered_again(spark, sf001, scratch, load, sql):
    """Posts dealt into files against their order in time, one of which comes again."""
    use_utc(spark)
    landed = posts.read_posts(spark, sf001)
    part = F.coalesce(3 - F.col("id") % 4, F.lit(0))
    for number in (2, 0, 1, 2, 3):
        landed.where(part == number).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        found = load(spark, scratch, "in", f"{scratch}/table", f"{scratch}/checkpoint")
    assert_matches(found, sf001, sql)


def test_repeated_batch_after_a_failure(spark, scratch):
    """The second batch is merged, a part of it is lost, and it comes again."""
    rng = random.Random(1)
    batches = [[(rng.randrange(40), rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "é"])) for _ in range(60)] for _ in range(4)]
    schema = "k int, at int, v string"
    merge = newest_row_writer(f"{scratch}/newest", ["k"], ["at"], buckets=5)
    append = new_row_writer(f"{scratch}/once")
    for number in (0, 1, 1, 2, 3, 3):
        batch = spark.createDataFrame(batches[number], schema)
        merge(batch, number)
        append(batch, number)
    rows = [r for b in batches for r in b]
    want = {}
    for k, at, v in rows:
        order = (at is not None, at or 0, v is not None, v or "")
        want[k] = max(want.get(k, (order, at, v)), (order, at, v), key=lambda x: x[0])
    assert {r.k: (r.at, r.v) for r in read_newest(spark, f"{scratch}/newest", schema).collect()} == {k: x[1:] for k, x in want.items()}
    once = [tuple(r) for r in read_rows_once(spark, f"{scratch}/once", schema).collect()]
    assert len(once) == len(set(once)) and set(once) == set(rows)


def test_nothing_written_yet(spark, scratch):
    assert read_newest(spark, f"{scratch}/none", "k int").count() == read_rows_once(spark, f"{scratch}/none", "k int").count() == 0
