import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def stage(spark, name, rows, data_dir):
    docs = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows], COLUMNS)
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert name == corpus_pipeline.STAGES[-1][0] or out.columns == docs.columns
    return {r.doc_id: r for r in out.collect()}


def test_every_stage_takes_effect(spark, sf0001):
    rng = random.Random(9)

    def prose(n):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n)]
        return " ".join(w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8) for i, w in enumerate(words))

    clean = [(i, prose(80)) for i in range(60)]
    shouted = (100, prose(60).upper().replace(" ", "!! "))
    assert stage(spark, "quality classifier", [*clean, shouted, (101, None)], sf0001).keys() == dict(clean).keys()

    notice = "This notice is the same in every one of the texts."
    noticed = stage(spark, "line dedup", [(i, f"{t}\n{notice}") for i, t in clean], sf0001)
    assert {i for i, r in noticed.items() if notice in r.text} == {59}
    assert all(r.n_chars == len(r.text) for r in noticed.values())

    copies = [(200 + i, t + " One more.") for i, t in clean]
    assert stage(spark, "near-duplicate removal", clean + copies, sf0001).keys() == dict(clean).keys()

    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").first().text
    assert stage(spark, "benchmark decontamination", [*clean, (300, f"{prose(9)} {item}")], sf0001).keys() == dict(clean).keys()

    tokens = stage(spark, "tokenization", clean, sf0001)
    assert {i: r.text for i, r in tokens.items()} == dict(clean)
    assert all(r.n_tokens == len(r.ids) > 80 for r in tokens.values())


def test_runs_over_the_landed_table(spark, sf0001):
    result = corpus_pipeline.run(spark, sf0001)
    total = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert 0.3 * total < result.count() < total
    assert result.where("n_tokens IS NULL OR text IS NULL").count() == 0
