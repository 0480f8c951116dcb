import os
from datetime import datetime

from tessera.plans import projections
from tests.oracle import assert_matches

GOOD = '{"players": [{"weekPts": "3.5", "weekProjectedPts": "5", "new": {}}, {"weekPts": "x", "weekProjectedPts": "1"}, 7]}'


def test_report_matches_sql(spark, sf001):
    odd = os.path.join(os.path.dirname(sf001), "odd")
    for folder in (sf001, odd) if os.path.isdir(odd) else (sf001,):
        assert_matches(projections.projection_accuracy(spark, folder), folder, projections.PROJECTION_ACCURACY_SQL)


def test_unreadable_responses_are_set_aside_with_the_reason(spark, scratch):
    """Made-up responses; each later one is unreadable in its own way and must not replace the first."""
    bodies = {GOOD: None, GOOD[:-4]: "body is not valid JSON", GOOD + " x": "body is not valid JSON", GOOD + "]": "body is not valid JSON",
              f"{GOOD},{GOOD}": "body is not valid JSON", "": "body is not valid JSON", None: "body is not valid JSON",
              '{"players": {}}': "body has no list of players", '[{"players": []}]': "body has no list of players",
              '{"players": null}': "body has no list of players"}
    rows = [(i, 2024, 1, "QB", datetime(2024, 1, 1 + i), 200, body) for i, body in enumerate(bodies)]
    rows += [(90, 2024, 1, "QB", datetime(2024, 3, 1), 503, GOOD), (91, 2024, 1, "QB", datetime(2024, 3, 1), None, GOOD)]
    responses = spark.createDataFrame(rows, "request_id long, season int, week int, position string, fetched_at timestamp, status int, body string")
    readable, quarantined = projections.sort_responses(responses, f"{scratch}/responses")
    assert [r.request_id for r in readable.collect()] == [0]
    got = {r.request_id: (r.body, r.reason) for r in quarantined.collect()}
    want = {i: item for i, item in enumerate(bodies.items()) if i}
    assert got == want | {90: (GOOD, "status is not 200"), 91: (GOOD, "status is not 200")}
    assert [tuple(r) for r in projections.projection_errors(readable).collect()] == [(2024, "QB", 1, 3.5, 5.0, 1.5)]


def test_no_responses(spark, scratch):
    empty = spark.createDataFrame([], "request_id long, season int, week int, position string, fetched_at timestamp, status int, body string")
    readable, quarantined = projections.sort_responses(empty, f"{scratch}/responses")
    assert readable.count() == quarantined.count() == projections.projection_errors(readable).count() == 0
