from pyspark.sql import functions as F

from tessera.functions import expressions as ex
from tessera.ml.features import index_categories


def test_epoch_millis_drop_fractions(spark):
    df = spark.createDataFrame([(1709633472999,), (None,)], "t bigint")
    assert [r.s for r in df.select(ex.from_epoch_millis("t").alias("s")).collect()] == ["2024-03-05 10:11:12", None]


def test_temperature_pair(spark):
    df = spark.createDataFrame([("Celsius", 10), ("Fahrenheit", 50), (None, 7), ("Celsius", None)], "s string, t bigint")
    got = [(r.p.fahrenheit, r.p.kelvin) for r in df.select(ex.convert_temperature("s", "t").alias("p")).collect()]
    assert got == [(50.0, 283.15), (50.0, 50.0), (7.0, 7.0), (None, None)]


def test_situation_key_only_for_known_kinds(spark):
    df = spark.createDataFrame([("run", "A", "x"), ("pass", "A", "x"), ("punt", "A", "x"), ("run", "A", "x")],
                               "kind string, d string, extra string")
    key = ex.conditional_key("kind", ["d"], {"run": ["extra"], "pass": ["extra"]})
    ids = [r.k for r in df.select(key.alias("k")).collect()]
    assert ids[0] == ids[3] and ids[0] != ids[1] and ids[2] is None


def test_touchdown_flag_and_mean(spark):
    df = spark.createDataFrame([("1", 3), ("0", 0), (None, 5), ("NA", None)], "td string, y int")
    rows = df.select(ex.flag_weight("td").alias("f"), ex.mean_weight(ex.flag_weight("td"), ex.bucket_weight("y")).alias("m"))
    assert [(r.f, r.m) for r in rows.collect()] == [(5, 3.0), (0, 0.0), (0, 0.5), (0, None)]


def test_indexer_ties_and_unseen(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    model = index_categories(["v"]).fit(train)
    assert model.labelsArray[0] == ["c", "a", "b"]
    test = spark.createDataFrame([("a",), ("zzz",)], "v string")
    assert [r.v_index for r in model.transform(test).collect()] == [1.0, 3.0]
