import glob
import os

import pytest
from pyspark.sql import functions as F

from tessera.ml.images import featurize_images
from tessera.sinks import files as sinks
from tessera.sources import files as sources
from tessera.sources import schemas
from tessera.tables import catalog


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet", "orc"])
def test_file_round_trip(spark, sf0001, scratch, fmt):
    customers = spark.read.parquet(f"{sf0001}/customer.parquet")
    opts = {"header": True} if fmt == "csv" else {}
    sinks.write_file(customers, f"{scratch}/out", fmt, **opts)
    back = sources.scan_file(spark, f"{scratch}/out", fmt, schema=customers.schema, **opts)
    assert back.exceptAll(customers).count() == 0 and customers.exceptAll(back).count() == 0


def test_unknown_format_is_rejected(spark, scratch):
    with pytest.raises(ValueError):
        sources.scan_file(spark, scratch, "xml")


def test_convert_csv_to_parquet_keeps_text(spark, sf0001, scratch):
    flights = spark.read.parquet(f"{sf0001}/flights.parquet")
    sinks.write_csv(flights, f"{scratch}/csv")
    out = sinks.convert_format(spark, f"{scratch}/csv", "csv", f"{scratch}/pq", "parquet", schema=schemas.FLIGHTS)
    assert out.exceptAll(flights).count() == 0 and out.count() == flights.count()


def test_csv_export_flattens_nested_columns(spark, scratch):
    df = spark.createDataFrame([(1, [1.0, 2.0], {"a": "b"})], "id int, v array<double>, m map<string,string>")
    sinks.write_csv(df, f"{scratch}/csv")
    back = spark.read.option("header", True).csv(f"{scratch}/csv").collect()[0]
    assert back.v == "[1.0,2.0]" and back.m == '{"a":"b"}'


def test_fixed_file_count_and_partitioned_layout(spark, sf0001, scratch):
    orders = spark.read.parquet(f"{sf0001}/orders.parquet")
    sinks.write_repartitioned(orders, f"{scratch}/four", 4)
    assert len(glob.glob(f"{scratch}/four/part-*.parquet")) == 4
    sinks.write_partitioned(orders, f"{scratch}/by_status", ["o_orderstatus"])
    dirs = {os.path.basename(p) for p in glob.glob(f"{scratch}/by_status/o_orderstatus=*")}
    assert dirs == {f"o_orderstatus={r[0]}" for r in orders.select("o_orderstatus").distinct().collect()}
    with pytest.raises(Exception):
        sinks.write_parquet(orders, f"{scratch}/four")


def test_sql_over_view_and_shared_views(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/orders.parquet")
    got = catalog.sql_over_view(orders, "orders_v", "SELECT count(*) AS n FROM orders_v WHERE o_totalprice > :p",
                                {"p": 1000.0}).first().n
    assert got == orders.where(F.col("o_totalprice") > 1000.0).count()
    catalog.publish_shared_view(orders, "orders_shared")
    out = catalog.transform_shared_view(spark, "orders_shared", lambda df: df.where(F.col("o_orderstatus") == "F"),
                                        "orders_f")
    assert spark.newSession().table("global_temp.orders_f").count() == out.count()


def test_text_and_positional_names(spark, scratch):
    # made-up header-less rows
    with open(f"{scratch}/rows.csv", "w") as f:
        f.write("1,a\n2,b\n")
    df = sources.rename_positional(sources.scan_csv_inferred(spark, f"{scratch}/rows.csv", header=False), ["n", "s"])
    assert df.dtypes == [("n", "int"), ("s", "string")]
    assert sources.scan_text(spark, f"{scratch}/rows.csv").count() == 2
    with pytest.raises(ValueError):
        sources.rename_positional(df, ["only_one"])


def test_every_csv_of_a_folder_becomes_a_table(spark, scratch):
    for stem, rows in (("Team Codes-2024.csv", 2), ("b.CSV", 3), ("notes.txt", 1)):
        with open(f"{scratch}/{stem}", "w", encoding="utf-8") as file:
            file.write("Team name,n\n" + "x,1\n" * rows)
    created = sinks.stage_directory(spark, scratch, "staged_folder_test")
    assert [spark.table(name).count() for name in created] == [2, 3]
    assert sinks.stage_directory(spark, f"{scratch}/none", "staged_folder_test") == []


def test_image_bytes_reach_the_model_as_numbers(spark):
    images = spark.createDataFrame([(1, bytearray([0, 51, 255])), (2, bytearray([102]))], "id int, data binary")
    assert {r.id: list(r.features) for r in featurize_images(images).collect()} == {1: [0.0, 0.2, 1.0], 2: [0.4]}
