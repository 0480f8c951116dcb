from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.ml import models
from tessera.plans import movies, plays
from tests.oracle import assert_matches


def test_play_calling_matches_sql(spark, sf001):
    assert_matches(plays.play_calling_report(spark, sf001), sf001, plays.PLAY_CALLING_REPORT_SQL)


@pytest.mark.parametrize("blocks", [(10_000, 4_096), (30, 25)])
def test_picks_match_scores_of_all_pairs(spark, sf0001, monkeypatch, blocks):
    monkeypatch.setattr(models, "USER_BLOCK", blocks[0])
    monkeypatch.setattr(models, "ITEM_BLOCK", blocks[1])
    ratings = movies.read_ratings(spark, sf0001)
    model = models.fit_biased_als(ratings, "userID", "movieID", "rating", 4)
    titles = movies.read_movies(spark, sf0001)
    got = defaultdict(list)
    for r in models.top_picks(model, ratings, titles, 7).orderBy("userID", "position").collect():
        got[r.userID].append((r.movieID, r.position, r.prediction))
    users = {r.id: np.array(r.features) for r in model.factors.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.factors.itemFactors.collect()}
    of_user, of_item = (dict(map(tuple, b.collect())) for b in (model.biases.user_bias, model.biases.item_bias))
    seen, known = {tuple(r) for r in ratings.select("userID", "movieID").collect()}, {r.movieID for r in titles.collect()}
    assert set(got) == set(users)
    for u in users:
        scores = {i: users[u] @ items[i] + of_item[i] + of_user[u] + model.biases.mean for i in items if i in known and (u, i) not in seen}
        want = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:7]
        assert [i for i, _, _ in got[u]] == want
        assert [p for _, p, _ in got[u]] == list(range(1, len(want) + 1))
        assert [s for _, _, s in got[u]] == pytest.approx([scores[i] for i in want])


def test_movie_picks_are_new_and_better_than_average(spark, sf001):
    picked = movies.movie_picks(spark, sf001).cache()
    ratings = movies.read_ratings(spark, sf001)
    assert picked.join(ratings, ["userID", "movieID"], "left_semi").count() == 0
    assert picked.select("userID").distinct().count() == ratings.select("userID").distinct().count()
    assert picked.where("title IS NULL OR prediction IS NULL OR isnan(prediction)").count() == 0
    means = ratings.groupBy("movieID").agg(F.avg("rating").alias("mean"))
    assert picked.join(means, "movieID").agg(F.avg("mean")).first()[0] > ratings.agg(F.avg("rating")).first()[0]
