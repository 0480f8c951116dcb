import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import cleaning, relational, udfs
from tessera.sinks.files import csv_table_name


def test_sanitize_columns_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Score (avg), 30-day` INT, `x{y}` INT")
    assert cleaning.sanitize_columns(df).columns == ["Score_avg_30day", "xy"]
    clash = spark.createDataFrame([(1, 2)], "`a b` INT, `a_b` INT")
    with pytest.raises(ValueError):
        cleaning.sanitize_columns(clash)
    assert csv_table_name("/x/Flight Records-2024.csv") == "Flight_Records2024"


def test_exclude_entity_and_or(spark):
    df = spark.createDataFrame([("A", "B"), ("C", "D"), ("A", None), ("C", "A")], "p string, d string")
    assert cleaning.exclude_entity(df, ["p", "d"], "A").count() == 1
    assert cleaning.exclude_entity(df, ["p", "d"], "A", how="or").count() == 3


def test_cast_fill_and_nan(spark):
    df = spark.createDataFrame([("1.5", 1.0), ("NA", float("nan")), (None, None), ("ABC 34", 2.0)], "t string, v double")
    cast = cleaning.cast_numeric(df, ["t"])
    assert [r.t for r in cast.collect()] == [1.5, None, None, None]
    filled = cleaning.fill_missing(cast, 0)
    assert [(r.t, r.v) for r in filled.collect()] == [(1.5, 1.0), (0.0, 0.0), (0.0, 0.0), (0.0, 2.0)]
    assert cleaning.filter_not_nan(df, "v").count() == 2


def test_null_if_equals_is_exact(spark):
    df = spark.createDataFrame([("NA", 1), ("na", 2), (" NA", 3), ("NAN", 4)], "s string, n int")
    assert [r.s for r in cleaning.null_if_equals(df).collect()] == [None, "na", " NA", "NAN"]


def test_replace_values_whole_cells_only(spark):
    df = spark.createDataFrame([("a",), ("ab",)], "s string")
    assert [r.s for r in cleaning.replace_values(df, "a", "z").collect()] == ["z", "ab"]


def test_flag_membership_never_multiplies(spark):
    posts = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id int, user bigint")
    block = spark.createDataFrame([(10,), (10,), (99,)], "user bigint")
    out = relational.flag_membership(posts, block, "user", "user", "bad").orderBy("id").collect()
    assert [(r.id, r.bad) for r in out] == [(1, True), (2, False), (3, False)]
    kept = relational.drop_members(posts, block, "user", "user").orderBy("id").collect()
    assert [r.id for r in kept] == [2, 3]


def test_normalize_roles_inner_and_left(spark):
    facts = spark.createDataFrame([(1, "X", "Y"), (2, "X", "Q"), (3, None, "X")], "id int, home string, away string")
    lookup = spark.createDataFrame([("X", "XX", "Ex"), ("X", "XX", "Ex"), ("Y", "YY", "Why")],
                                   "raw string, code string, name string")
    inner = relational.normalize_roles(facts, lookup, ["home", "away"], "raw", "code", "name")
    assert [(r.id, r.home, r.away_name) for r in inner.collect()] == [(1, "XX", "Why")]
    left = relational.normalize_roles(facts, lookup, ["home", "away"], "raw", "code", "name", how="left")
    assert left.count() == 3


def test_union_aligned_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2)], "v string, k int")
    c = spark.createDataFrame([(3,)], "k int")
    out = relational.union_aligned([a, b, c]).orderBy("k").collect()
    assert [(r.k, r.v) for r in out] == [(1, "x"), (2, "y"), (3, None)]
    assert relational.union_all([a, a]).count() == 2


def test_top_k_per_group_ties_by_name(spark):
    df = spark.createDataFrame([(1, "b", 5), (1, "a", 5), (1, "c", 1), (2, "z", 3)], "h int, d string, n int")
    out = relational.top_k_per_group(df, ["h"], [F.col("n").desc(), F.col("d")], 2).collect()
    assert sorted((r.h, r.d, r.rank) for r in out) == [(1, "a", 1), (1, "b", 2), (2, "z", 1)]


def test_user_functions(spark):
    f = udfs.register_scalar_udf(spark, "shout", lambda s: None if s is None else s.upper() + "!", "string")
    df = spark.createDataFrame([("a",), (None,)], "s string")
    df.createOrReplaceTempView("shout_input")
    assert [r[0] for r in spark.sql("SELECT shout(s) FROM shout_input").collect()] == ["A!", None]
    assert [r[0] for r in df.select(f("s")).collect()] == ["A!", None]

    def pair(t: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"double": t * 2.0, "half": t / 2.0})

    nums = spark.createDataFrame([(4.0,)], "t double")
    out = udfs.apply_struct_udf(nums, pair, "double double, half double", ["t"]).collect()[0]
    assert (out.double, out.half) == (8.0, 2.0)
    inline = udfs.apply_inline_udf(df, lambda s: (s or "") + "|", "string", "s", "o").collect()
    assert [r.o for r in inline] == ["a|", "|"]


def test_bounded_broadcast_checks_rows_and_bytes(spark):
    small = spark.createDataFrame([(1, "a")], "k int, v string")
    plan = relational.bounded_broadcast(small)._jdf.queryExecution().logical().toString()
    assert "broadcast" in plan.lower()
    wide = spark.createDataFrame([(1, "x" * 1000)], "k int, v string")
    plan = relational.bounded_broadcast(wide, max_bytes=100)._jdf.queryExecution().logical().toString()
    assert "broadcast" not in plan.lower()
    many = spark.range(20)
    plan = relational.bounded_broadcast(many, max_rows=10)._jdf.queryExecution().logical().toString()
    assert "broadcast" not in plan.lower()


def test_erase_subjects_by_frame_and_list(spark, scratch):
    from tessera.tables.maintenance import erase_subjects
    rows = [(1, "a", "2024-01-01"), (2, "b", "2024-01-01"), (3, "a", "2024-01-02"), (4, None, "2024-01-02"),
            (5, "c", "2024-01-03")]
    df = spark.createDataFrame(rows, "id int, who string, d string")
    df.write.partitionBy("d").option("path", f"{scratch}/t").saveAsTable("erase_frame_test")
    ids = spark.createDataFrame([("a",), ("a",), ("c",)], "who string")
    assert erase_subjects(spark, "erase_frame_test", "who", ids) == 3
    left = sorted((r.id, r.d) for r in spark.table("erase_frame_test").collect())
    assert left == [(2, "2024-01-01"), (4, "2024-01-02")]
    assert [r.d for r in spark.table("erase_frame_test").select("d").distinct().collect()].count("2024-01-03") == 0
    import os
    assert not os.path.exists(f"{scratch}/t/d=2024-01-03")
    assert erase_subjects(spark, "erase_frame_test", "who", ["a", "c"]) == 0


def test_weekly_distinct_keeps_years_apart(spark):
    # made-up events around a year end: 2024-12-30 is ISO week 1 of 2025
    rows = [("a", "2024-12-30 10:00:00"), ("b", "2025-01-02 10:00:00"), ("a", "2024-01-03 10:00:00"),
            ("a", "2024-01-04 11:00:00"), (None, "2024-01-04 12:00:00")]
    df = spark.createDataFrame(rows, "k string, t string").withColumn("t", F.to_timestamp("t"))
    got = sorted(tuple(r) for r in relational.weekly_distinct(df, "k", "t").collect())
    assert got == [(2024, 1, 1), (2025, 1, 2)]


def test_persist_and_score_round_trip(spark, scratch):
    from pyspark.ml import Pipeline
    from tessera.ml.features import assemble_features
    from tessera.ml.models import export_predictions, persist_and_score, random_forest
    # made-up points with a planted rule: label is 1 when x > 0
    rows = [(float(x), float(x % 3), 1.0 if x > 0 else 0.0) for x in range(-20, 20)]
    df = spark.createDataFrame(rows, "x double, y double, label double")
    model = Pipeline(stages=[assemble_features(["x", "y"]), random_forest(trees=3)]).fit(df)
    before = model.transform(df).select("x", "prediction").collect()
    after = persist_and_score(model, f"{scratch}/model", df)
    assert sorted(before) == sorted(after.select("x", "prediction").collect())
    export_predictions(after, f"{scratch}/csv", ["x", "prediction"], ["zero", "one"])
    back = spark.read.option("header", True).csv(f"{scratch}/csv")
    assert back.columns == ["x", "prediction", "probability_zero", "probability_one"] and back.count() == 40
