"""Play-by-play jobs: season consolidation, classifier, implicit ratings, recommender.

Team codes are normalised against a hand-kept lookup of fixed size, which is
broadcast after a bounded size check.  Player-combination and situation ids
are stable hashes computed row by row, so the ratings and both dimension
tables come from one pass over the plays without any join between them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.expressions import bucket_weight, composite_key, conditional_key, flag_weight, mean_weight
from tessera.functions.nested import flatten_api_payloads, widen_map
from tessera.ml.features import assemble_features, index_categories
from tessera.ml.models import classification_accuracy, random_forest, select_als_rank
from tessera.operators.cleaning import (
    cast_numeric,
    drop_incomplete,
    exclude_entity,
    fill_missing,
    filter_any_of,
    split_by_key,
    tag_constant,
)
from tessera.operators.relational import distinct_values, normalize_roles, top_k_per_group, union_all
from tessera.operators.windows import dense_row_ids
from tessera.session import scratch_path, use_utc
from tessera.sinks.files import write_csv
from tessera.sources import schemas
from tessera.sources.files import read_landed, scan_csv_inferred
from tessera.streaming.streams import run_to_completion, stream_files, stream_to_files
from tessera.tables.catalog import replace_table_as

log = logging.getLogger(__name__)

TEAM_ROLES = ("home_team", "away_team", "posteam", "defteam", "side_of_field")
PLAY_KEY = ("game_id", "play_id")
RUN_OR_PASS = ("pass", "run")

# The run-or-pass classifier's table, in order.
CLASSIFIER_COLUMNS = (
    "game_id", "play_id", "drive", "qtr", "down", "game_seconds_remaining", "side_of_field", "yrdln",
    "yardline_100", "ydstogo", "posteam", "defteam", "play_type", "posteam_score", "defteam_score",
    "score_differential", "home_team", "away_team", "season",
)
# Text columns holding numbers, cast to double (bad text becomes null, then 0).
CLASSIFIER_NUMERIC_TEXT = (
    "down", "game_seconds_remaining", "yrdln", "yardline_100", "posteam_score", "defteam_score",
    "score_differential",
)
CLASSIFIER_CATEGORICAL = ("side_of_field", "posteam", "defteam", "home_team", "away_team")
CLASSIFIER_FEATURES = tuple(c for c in CLASSIFIER_COLUMNS if c != "play_type")
CLASSIFIER_SEED = 42
HELD_OUT_TEAM = "BUT"


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed play-by-play table."""
    return read_landed(spark, data_dir, "plays")


def read_team_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-kept team-code lookup."""
    return read_landed(spark, data_dir, "team_codes", schemas.TEAM_CODES)


def consolidate_season_files(spark: SparkSession, season_files: Mapping[int, str], lookup: DataFrame,
                             table: str, database: str | None = None, how: str = "inner") -> DataFrame:
    """Read each season's CSV (header, inferred types), tag it, union each once, normalise teams.

    The result replaces ``table``.  Plays whose team code is null or unknown
    in any role drop out (``how='left'`` keeps them with null names).
    """
    seasons = [tag_constant(scan_csv_inferred(spark, path, header=True), "season", int(season))
               for season, path in sorted(season_files.items())]
    plays = union_all(seasons, by_name=True)
    cleaned = normalize_roles(plays, lookup, TEAM_ROLES, "orgteamabr", "CorrectTeamAbr", "FullTeamName", how=how)
    return replace_table_as(spark, table, cleaned, database=database)


def consolidated_columns(df: DataFrame) -> DataFrame:
    """The consolidated play columns with their integer types."""
    ints = {c: F.col(c).try_cast("int").alias(c) for c in ("game_id", "play_id", "season", "yards_gained")}
    return df.select(ints["game_id"], ints["play_id"], ints["season"], *TEAM_ROLES,
                     *[f"{r}_name" for r in TEAM_ROLES], "play_type", ints["yards_gained"])


def play_features_table(plays: DataFrame) -> DataFrame:
    """The classifier's 19 columns, cleaned in order: drop nulls, cast, then zero-fill."""
    df = filter_any_of(plays, "play_type", RUN_OR_PASS).select(*CLASSIFIER_COLUMNS)
    df = drop_incomplete(df, CLASSIFIER_COLUMNS)
    df = cast_numeric(df, CLASSIFIER_NUMERIC_TEXT)
    return fill_missing(df, 0, subset=CLASSIFIER_NUMERIC_TEXT)


def play_features_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's cleaned 19-column table of run and pass plays."""
    return play_features_table(read_plays(spark, data_dir))


@dataclass
class PlayClassifier:
    model: PipelineModel
    predictions: DataFrame
    accuracy: float
    test_error: float
    model_path: str | None = None


def play_classifier_pipeline(train: DataFrame, min_bins: int = 40, trees: int = 10,
                             seed: int = CLASSIFIER_SEED) -> Pipeline:
    """Encoders and forest as one pipeline, with enough bins for every category."""
    label_indexer = StringIndexer(inputCol="play_type", outputCol="label", stringOrderType="frequencyDesc").fit(train)
    cat_indexer = index_categories(CLASSIFIER_CATEGORICAL, handle_invalid="keep").fit(train)
    # Largest category count, plus the slot kept for unseen values.
    largest = max(len(labels) for labels in cat_indexer.labelsArray) + 1
    features = [f"{c}_index" if c in CLASSIFIER_CATEGORICAL else c for c in CLASSIFIER_FEATURES]
    forest = random_forest(trees=trees, bins=max(min_bins, largest), seed=seed)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_play_type",
                           labels=label_indexer.labelsArray[0])
    return Pipeline(stages=[label_indexer, cat_indexer, assemble_features(features), forest, decode])


def train_classifier(features: DataFrame, model_path: str | None = None, csv_path: str | None = None,
                     seed: int = CLASSIFIER_SEED) -> PlayClassifier:
    """Fit on a keyed 70% of plays, evaluate on the other 30%, save and export."""
    split = split_by_key(features, PLAY_KEY, [0.7, 0.3], seed, ["train", "test"])
    train = split.where(F.col("split") == "train").drop("split").cache()
    test = split.where(F.col("split") == "test").drop("split")
    try:
        model = play_classifier_pipeline(train, seed=seed).fit(train)
    finally:
        train.unpersist()
    scored = model.transform(test)
    metrics = classification_accuracy(scored)
    log.info("play classifier accuracy %.4f, test error %.4f", metrics["accuracy"], metrics["test_error"])
    if model_path:
        model.write().overwrite().save(model_path)
    if csv_path:
        export_predictions(scored, model, csv_path)
    predictions = scored.select(*PLAY_KEY, "play_type", F.col("predicted_play_type").alias("prediction"))
    return PlayClassifier(model, predictions, metrics["accuracy"], metrics["test_error"], model_path)


def probability_columns(scored: DataFrame, model: PipelineModel, prefix: str = "probability_") -> DataFrame:
    """One plain double column per class from the probability vector."""
    labels = model.stages[0].labelsArray[0]
    probs = vector_to_array(F.col("probability"))
    return scored.withColumns({f"{prefix}{label}": probs[i] for i, label in enumerate(labels)})


def export_predictions(scored: DataFrame, model: PipelineModel, path: str) -> None:
    """Flat CSV of predictions with each class probability as its own column."""
    flat = probability_columns(scored, model).select(
        *PLAY_KEY, "play_type", F.col("predicted_play_type").alias("prediction"),
        *[f"probability_{label}" for label in model.stages[0].labelsArray[0]])
    write_csv(flat, path, header=True)


def score_with_saved_model(model_path: str, features: DataFrame) -> DataFrame:
    """Reload the saved pipeline and score plays in batch."""
    model = PipelineModel.load(model_path)
    scored = probability_columns(model.transform(features), model)
    return scored.select(*PLAY_KEY, F.col("predicted_play_type").alias("prediction"),
                         F.col("probability_pass").alias("probability_pass"),
                         F.col("probability_run").alias("probability_run"))


def train_play_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set predictions of the run-or-pass forest (model saved and CSV exported)."""
    root = scratch_path(spark, "train_play_classifier", data_dir)
    result = train_classifier(play_features_cleaned(spark, data_dir), f"{root}/model", f"{root}/predictions")
    return result.predictions


def score_plays_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch scores of every cleaned play from the saved and reloaded classifier."""
    root = scratch_path(spark, "score_plays_with_saved_model", data_dir)
    features = play_features_cleaned(spark, data_dir)
    train_classifier(features, f"{root}/model")
    return score_with_saved_model(f"{root}/model", features)


def player_combination_id() -> F.Column:
    """Stable id of the passer, rusher and receiver combination."""
    return composite_key("passer_player_id", "rusher_player_id", "receiver_player_id")


def play_situation_id() -> F.Column:
    """Stable id of the play situation (run and pass plays only)."""
    return conditional_key("play_type", ["defteam", "yardline_100", "qtr", "down", "season"],
                           {"run": ["run_location", "run_gap"], "pass": ["pass_length", "pass_location"]})


def rated_plays(plays: DataFrame) -> DataFrame:
    """Run and pass plays with weights and both ids (all other columns kept)."""
    df = filter_any_of(plays, "play_type", RUN_OR_PASS)
    df = df.withColumns({
        "yardsGainedWeight": bucket_weight("yards_gained"),
        "touchdownWeight": flag_weight("touchdown"),
        "uniquePlayerID": player_combination_id(),
        "uniquePlayTypeID": play_situation_id(),
    })
    return df.withColumn("overallWeight", mean_weight("yardsGainedWeight", "touchdownWeight"))


def play_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit rating weights and both ids for every run and pass play."""
    return rated_plays(read_plays(spark, data_dir)).select(
        *PLAY_KEY, "play_type", "yardsGainedWeight", "touchdownWeight", "overallWeight",
        "uniquePlayerID", "uniquePlayTypeID")


PLAYER_ATTRIBUTES = ("passer_player_id", "passer_player_name", "rusher_player_id", "rusher_player_name",
                     "receiver_player_id", "receiver_player_name")
SITUATION_ATTRIBUTES = ("play_type", "defteam", "yardline_100", "qtr", "down", "season", "run_location",
                        "run_gap", "pass_length", "pass_location")


def player_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode table from player-combination id to player ids and names."""
    return distinct_values(rated_plays(read_plays(spark, data_dir)), ["uniquePlayerID", *PLAYER_ATTRIBUTES])


def play_situation_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode table from situation id to its attributes."""
    return distinct_values(rated_plays(read_plays(spark, data_dir)), ["uniquePlayTypeID", *SITUATION_ATTRIBUTES])


def exclude_team_plays(spark: SparkSession, data_dir: str, team: str = HELD_OUT_TEAM) -> DataFrame:
    """Plays in which the held-out team is neither on offence nor defence."""
    plays = read_plays(spark, data_dir).select(*PLAY_KEY, "season", "posteam", "defteam", "play_type")
    return exclude_entity(plays, ["posteam", "defteam"], team, how="and")


def split_plays(spark: SparkSession, data_dir: str, seed: int = CLASSIFIER_SEED) -> DataFrame:
    """A keyed, seeded 70/30 train/test label for every play."""
    plays = read_plays(spark, data_dir).select(*PLAY_KEY)
    return split_by_key(plays, PLAY_KEY, [0.7, 0.3], seed, ["train", "test"])


def distinct_play_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play types present in each season."""
    return distinct_values(read_plays(spark, data_dir), ["season", "play_type"])


# Reference SQL (DuckDB dialect) over the landed tables registered as views.
PLAY_FEATURES_CLEANED_SQL = f"""
SELECT game_id, play_id, drive, qtr,
       {', '.join(f"coalesce(nullif(TRY_CAST({c} AS DOUBLE), 'NaN'::DOUBLE), 0) AS {c}" if c in CLASSIFIER_NUMERIC_TEXT else c for c in CLASSIFIER_COLUMNS[4:])}
FROM plays
WHERE play_type IN ('pass', 'run') AND {' AND '.join(f'{c} IS NOT NULL' for c in CLASSIFIER_COLUMNS)}
"""

KEY_SQL = ("('0x' || substr(md5(concat_ws('|', {parts})), 1, 15))::BIGINT")
PART_SQL = "CASE WHEN {c} IS NULL THEN 'N' ELSE 'S' || length(CAST({c} AS VARCHAR)) || ':' || CAST({c} AS VARCHAR) END"


def _key_sql(*cols: str) -> str:
    return KEY_SQL.format(parts=", ".join(PART_SQL.format(c=c) for c in cols))


RATED_PLAYS_SQL = f"""
SELECT *,
  CAST(CASE WHEN yards_gained IS NULL THEN NULL WHEN yards_gained <= 0 THEN 0 WHEN yards_gained <= 5 THEN 1
       WHEN yards_gained <= 10 THEN 2 WHEN yards_gained <= 25 THEN 3 WHEN yards_gained <= 50 THEN 4 ELSE 5 END
       AS INTEGER) AS yardsGainedWeight,
  CAST(CASE WHEN touchdown = '1' THEN 5 ELSE 0 END AS INTEGER) AS touchdownWeight,
  {_key_sql('passer_player_id', 'rusher_player_id', 'receiver_player_id')} AS uniquePlayerID,
  CASE WHEN play_type = 'run' THEN {_key_sql('play_type', 'defteam', 'yardline_100', 'qtr', 'down', 'season', 'run_location', 'run_gap')}
       WHEN play_type = 'pass' THEN {_key_sql('play_type', 'defteam', 'yardline_100', 'qtr', 'down', 'season', 'pass_length', 'pass_location')}
  END AS uniquePlayTypeID
FROM plays WHERE play_type IN ('pass', 'run')
"""

PLAY_RATINGS_SQL = f"""
SELECT game_id, play_id, play_type, yardsGainedWeight, touchdownWeight,
       CAST(yardsGainedWeight + touchdownWeight AS DOUBLE) / 2 AS overallWeight, uniquePlayerID, uniquePlayTypeID
FROM ({RATED_PLAYS_SQL})
"""

PLAYER_DIMENSION_SQL = f"""
SELECT DISTINCT uniquePlayerID, {', '.join(PLAYER_ATTRIBUTES)} FROM ({RATED_PLAYS_SQL})
"""

PLAY_SITUATION_DIMENSION_SQL = f"""
SELECT DISTINCT uniquePlayTypeID, {', '.join(SITUATION_ATTRIBUTES)} FROM ({RATED_PLAYS_SQL})
"""

EXCLUDE_TEAM_PLAYS_SQL = f"""
SELECT game_id, play_id, season, posteam, defteam, play_type FROM plays
WHERE posteam <> '{HELD_OUT_TEAM}' AND defteam <> '{HELD_OUT_TEAM}'
"""

DISTINCT_PLAY_TYPES_SQL = "SELECT DISTINCT season, play_type FROM plays"

TEAM_LOOKUP_SQL = """
SELECT orgteamabr, min(CorrectTeamAbr) AS code, arg_min(FullTeamName, CorrectTeamAbr) AS name
FROM team_codes GROUP BY orgteamabr
"""

CONSOLIDATE_SEASONS_SQL = f"""
WITH t AS ({TEAM_LOOKUP_SQL})
SELECT p.game_id, p.play_id, p.season,
       h.code AS home_team, a.code AS away_team, o.code AS posteam, d.code AS defteam, s.code AS side_of_field,
       h.name AS home_team_name, a.name AS away_team_name, o.name AS posteam_name, d.name AS defteam_name,
       s.name AS side_of_field_name, p.play_type, p.yards_gained
FROM plays p
JOIN t h ON p.home_team = h.orgteamabr JOIN t a ON p.away_team = a.orgteamabr
JOIN t o ON p.posteam = o.orgteamabr JOIN t d ON p.defteam = d.orgteamabr
JOIN t s ON p.side_of_field = s.orgteamabr
"""


def situation_ratings(rated: DataFrame) -> DataFrame:
    """Mean play weight per (player combination, situation): the recommender's ratings."""
    return rated.groupBy("uniquePlayerID", "uniquePlayTypeID").agg(F.avg("overallWeight").alias("rating"))


def dense_ids(values: DataFrame, key: str, name: str) -> DataFrame:
    """Map each distinct 64-bit key to a consecutive 32-bit id (ALS needs ints).

    The map is materialised so every later use (training, and each streamed
    micro-batch) sees the same ids.
    """
    ids = dense_row_ids(values.select(key).distinct(), [key], name).withColumn(name, F.col(name).cast("int"))
    return ids.checkpoint(eager=True)


def held_out(plays: DataFrame, seed: int = CLASSIFIER_SEED) -> DataFrame:
    """``plays`` with ``split``: 'train', or 'score' for the 30% that the recommender never learns from."""
    return split_by_key(plays, PLAY_KEY, [0.7, 0.3], seed, ["train", "score"])


def recommend_play_situations(spark: SparkSession, plays: DataFrame, stream_dir: str, stream_glob: str,
                              out: str, checkpoint: str, ranks=(4, 8, 12), k: int = 10,
                              seed: int = CLASSIFIER_SEED) -> DataFrame:
    """Rate situations per player combination, tune ALS, score a stream of other plays, rank per situation.

    The ratings come from the training plays; of those, 20% by key serve the rank
    search.  The streamed plays that were held out get their ids row by row, are
    joined to the id maps (stream-static joins), scored and written to ``out``.  The
    result ranks the players within each situation by predicted rating, both with
    their attributes.
    """
    learned = rated_plays(held_out(plays, seed).where("split = 'train'").drop("split"))
    ratings = situation_ratings(learned)
    players = dense_ids(ratings, "uniquePlayerID", "player")
    situations = dense_ids(ratings, "uniquePlayTypeID", "situation")
    indexed = ratings.join(players, "uniquePlayerID").join(situations, "uniquePlayTypeID")
    split = split_by_key(indexed, ["uniquePlayerID", "uniquePlayTypeID"], [0.8, 0.2], seed, ["train", "validation"])
    search = select_als_rank(split.where(F.col("split") == "train"), split.where(F.col("split") == "validation"),
                             "player", "situation", "rating", ranks, seed=seed)
    log.info("play recommender rank %s, validation RMSE %s", search.best_rank, search.validation_rmse)
    stream = held_out(stream_files(spark, stream_dir, "parquet", plays.schema, glob=stream_glob), seed).where("split = 'score'")
    keyed = rated_plays(stream).select(*PLAY_KEY, "uniquePlayerID", "uniquePlayTypeID")
    keyed = keyed.join(players, "uniquePlayerID").join(situations, "uniquePlayTypeID")
    scored = search.best_model.transform(keyed)
    run_to_completion(stream_to_files(scored.select(*PLAY_KEY, "uniquePlayerID", "uniquePlayTypeID", "prediction"),
                                      out, checkpoint))
    per_pair = spark.read.parquet(out).groupBy("uniquePlayTypeID", "uniquePlayerID").agg(
        F.avg("prediction").alias("predicted_rating"))
    best = top_k_per_group(per_pair, ["uniquePlayTypeID"],
                           [F.col("predicted_rating").desc(), F.col("uniquePlayerID").asc()], k)

    def decoded(key: str, attributes: Sequence[str]) -> DataFrame:
        """One line of attributes per id; a player's name may be written in several ways."""
        return learned.groupBy(key).agg(F.max(F.struct(*attributes)).alias("_a")).select(key, "_a.*")

    named = best.join(decoded("uniquePlayTypeID", SITUATION_ATTRIBUTES), "uniquePlayTypeID")
    return named.join(decoded("uniquePlayerID", PLAYER_ATTRIBUTES), "uniquePlayerID").select(
        "uniquePlayTypeID", *SITUATION_ATTRIBUTES, "rank", "uniquePlayerID", *PLAYER_ATTRIBUTES, "predicted_rating")


def recommend_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The players with the highest predicted rating in each play situation, scored on plays the model never saw."""
    root = scratch_path(spark, "recommend_plays", data_dir, unique=True)
    return recommend_play_situations(spark, read_plays(spark, data_dir), data_dir.rstrip("/"), "plays.parquet",
                                     f"{root}/scores", f"{root}/_checkpoint")


def play_calling(plays: DataFrame, lookup: DataFrame) -> DataFrame:
    """How often each offence passes on each down, beside the league, and what its plays gain.

    One aggregation gives the figures of every team and those of the league, each
    from the plays themselves.
    """
    known = filter_any_of(plays, "play_type", RUN_OR_PASS).select("season", "down", "play_type", "yards_gained", *TEAM_ROLES)
    known = normalize_roles(known, lookup, TEAM_ROLES, "orgteamabr", "CorrectTeamAbr", "FullTeamName")
    passes = F.col("play_type") == "pass"
    levels = known.groupingSets([["season", "down", "posteam"], ["season", "down"]], "season", "down", "posteam").agg(
        F.grouping("posteam").alias("league"), F.count(F.lit(1)).alias("plays"), F.avg(passes.cast("int")).alias("pass_share"),
        F.avg(F.when(passes, F.col("yards_gained"))).alias("yards_per_pass"),
        F.avg(F.when(~passes, F.col("yards_gained"))).alias("yards_per_run"))
    # The league's row stands with its teams' rows, so no second pass or join is needed.
    league = F.max(F.when(F.col("league") == 1, F.col("pass_share"))).over(Window.partitionBy("season", "down"))
    return levels.withColumn("league_pass_share", league).where("league = 0").select(
        "season", "posteam", "down", "plays", "pass_share", "league_pass_share", "yards_per_pass", "yards_per_run")


def play_calling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass shares of every offence per season and down, compared with the league."""
    return play_calling(read_plays(spark, data_dir), read_team_codes(spark, data_dir))


PLAY_CALLING_REPORT_SQL = f"""
WITH p AS (
  SELECT c.season, c.posteam, p.down, c.play_type = 'pass' AS passed, c.yards_gained
  FROM (SELECT DISTINCT * FROM ({CONSOLIDATE_SEASONS_SQL})) c JOIN (SELECT DISTINCT game_id, play_id, down FROM plays) p USING (game_id, play_id)
  WHERE c.play_type IN ('pass', 'run')),
league AS (SELECT season, down, avg(passed::INT) AS league_pass_share FROM p GROUP BY season, down)
SELECT p.season, posteam, p.down, count(*) AS plays, avg(passed::INT) AS pass_share, any_value(league_pass_share) AS league_pass_share,
       avg(yards_gained) FILTER (passed) AS yards_per_pass, avg(yards_gained) FILTER (NOT passed) AS yards_per_run
FROM p JOIN league l ON l.season IS NOT DISTINCT FROM p.season AND l.down IS NOT DISTINCT FROM p.down
GROUP BY p.season, posteam, p.down
"""

# Statistic keys of the fantasy-stats payload ("1" to "90").
STAT_KEYS = tuple(str(i) for i in range(1, 91))
PLAYER_FIELDS = ("esbid", "gsisPlayerId", "id", "name", "position", "teamAbbr", "seasonPts", "seasonProjectedPts",
                 "weekPts", "weekProjectedPts")


def player_week_rows(responses: DataFrame) -> DataFrame:
    """One row per player of each successful response, latest poll per request parameters.

    A request polled again later with the same (season, week, position)
    keeps only its newest readable response.  Bodies cut off mid-JSON or
    holding no players give no rows.  Every statistic becomes its own double column.
    """
    readable = F.from_json("body", schemas.PLAYER_WEEK_BODY)["players"].isNotNull()
    ok = responses.where((F.col("status") == 200) & readable)
    latest = ok.groupBy("season", "week", "position").agg(F.max_by("request_id", "fetched_at").alias("request_id"))
    chosen = ok.join(latest.select("request_id"), "request_id", "left_semi")
    players = flatten_api_payloads(chosen, "body", "players", schemas.PLAYER_WEEK_BODY,
                                   keep=("request_id", "season", "week", "fetched_at"))
    players = players.withColumnRenamed("position", "player_position")
    wide = widen_map(players, "stats", STAT_KEYS, prefix="stat_")
    return wide.withColumns({f"stat_{k}": F.col(f"stat_{k}").try_cast("double") for k in STAT_KEYS} | {
        c: F.col(c).try_cast("double") for c in ("seasonPts", "seasonProjectedPts", "weekPts", "weekProjectedPts")})


def player_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player of the newest successful response for each request."""
    use_utc(spark)
    return player_week_rows(read_landed(spark, data_dir, "player_weeks"))


PLAYER_WEEK_STATS_SQL = f"""
WITH ok AS (SELECT * FROM player_weeks WHERE status = 200 AND json_valid(body)),
latest AS (SELECT arg_max(request_id, fetched_at) AS request_id FROM ok GROUP BY season, week, position),
bodies AS (
  SELECT o.request_id, o.season, o.week, timezone('UTC', o.fetched_at) AS fetched_at,
         CASE WHEN json_valid(o.body) THEN o.body END AS body
  FROM ok o JOIN latest l ON o.request_id = l.request_id),
players AS (
  SELECT request_id, season, week, fetched_at,
         unnest(from_json(body, '{{"players": [{{"esbid": "VARCHAR", "gsisPlayerId": "VARCHAR", "id": "VARCHAR",
           "name": "VARCHAR", "position": "VARCHAR", "teamAbbr": "VARCHAR", "seasonPts": "VARCHAR",
           "seasonProjectedPts": "VARCHAR", "weekPts": "VARCHAR", "weekProjectedPts": "VARCHAR",
           "stats": "MAP(VARCHAR, VARCHAR)"}}]}}').players) AS p
  FROM bodies WHERE body IS NOT NULL)
SELECT request_id, season, week, fetched_at, p.esbid, p.gsisPlayerId, p.id, p.name, p.position AS player_position,
       p.teamAbbr, TRY_CAST(p.seasonPts AS DOUBLE) AS seasonPts,
       TRY_CAST(p.seasonProjectedPts AS DOUBLE) AS seasonProjectedPts, TRY_CAST(p.weekPts AS DOUBLE) AS weekPts,
       TRY_CAST(p.weekProjectedPts AS DOUBLE) AS weekProjectedPts,
       {', '.join(f"TRY_CAST(p.stats['{k}'] AS DOUBLE) AS stat_{k}" for k in STAT_KEYS)}
FROM players
"""
