from tessera.llm.sampling import labelled_sample


def test_bounds_each_label_and_keeps_rare_ones(spark):
    rows = [(i, "common") for i in range(20_000)] + [(i, "rare") for i in range(20_000, 20_050)]
    rows += [(None, "rare"), (7, None), (3, "common"), (3, "zzz")]
    df = spark.createDataFrame(rows, "doc_id long, tag string")
    got = labelled_sample(df, "tag", 1_000)
    counts = {r.label: r["count"] for r in got.groupBy("label").count().collect()}
    assert 850 < counts["common"] < 1150
    assert counts["rare"] == 50 and counts["zzz"] == 1
    assert sorted(got.collect()) == sorted(labelled_sample(df.repartition(5), "tag", 1_000).collect())
    assert labelled_sample(df.limit(0), "tag", 10).count() == 0
