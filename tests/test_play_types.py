from collections import Counter

from pyspark.sql import functions as F

from tessera.plans import play_types
from tessera.plans.plays import read_plays


def test_held_out_and_untyped_plays_are_predicted(spark, sf001):
    plays = read_plays(spark, sf001)
    rows = play_types.fill_play_types(spark, sf001).collect()
    assert len({(r.game_id, r.play_id) for r in rows}) == len(rows)
    assert sum(r.play_type is None for r in rows) == plays.where("play_type IS NULL").count() > 0
    typed = [r for r in rows if r.play_type is not None]
    assert 0.25 < len(typed) / plays.where("play_type IS NOT NULL").count() < 0.35
    most_frequent = Counter(r.play_type for r in typed).most_common(1)[0][1]
    assert sum(r.play_type == r.prediction for r in typed) > most_frequent + 0.1 * len(typed)


def test_only_word_counts_matter(spark, sf001):
    """The same plays with their words in another order and case, and made-up ones without known words."""
    train = play_types.described_plays(read_plays(spark, sf001).where("play_type IS NOT NULL"))
    model = play_types.fit_play_types(train)
    plays = read_plays(spark, sf001).select("game_id", "play_id", "play_type", "desc")
    turned = plays.withColumn("desc", F.upper(F.array_join(F.reverse(F.split("desc", r"[^A-Za-z0-9_]+")), " ... ")))
    a, b = ({(r.game_id, r.play_id): r.prediction for r in model.transform(play_types.described_plays(p)).collect()} for p in (plays, turned))
    assert a == b
    odd = spark.createDataFrame([(1, 1, None, None), (1, 2, None, ""), (1, 3, None, "qqqq zzzz")], plays.schema)
    predicted = {r.prediction for r in model.transform(play_types.described_plays(odd)).collect()}
    assert len(predicted) == 1 and None not in predicted
