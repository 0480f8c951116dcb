"""Declared schemas of the landed inputs, as Spark DDL strings.

Declaring a schema skips the inference scan, prunes undeclared fields at the
reader and makes absent fields null.  Ids are always 64-bit.
"""

from __future__ import annotations

POSTS = (
    "id BIGINT, "
    "user STRUCT<id: BIGINT, screen_name: STRING, location: STRING, friends_count: INT, "
    "followers_count: INT, description: STRING>, "
    "entities STRUCT<hashtags: ARRAY<STRUCT<text: STRING>>, "
    "urls: ARRAY<STRUCT<display_url: STRING, expanded_url: STRING, url: STRING>>>, "
    "lang STRING, text STRING, created_at STRING"
)

FLAT_POSTS = (
    "tweet_id BIGINT, text STRING, screen_name STRING, user_id BIGINT, lang STRING"
)

BLOCKLIST = "userID BIGINT, screenName STRING"

GAME_EVENTS = (
    "eventName STRING, "
    "eventParams STRUCT<game_keyword: STRING, app_name: STRING, scoreAdjustment: INT, platform: STRING, "
    "app_version: STRING, device_id: STRING, client_event_time: TIMESTAMP, amount: DOUBLE>"
)

DEVICES = "device_id STRING, deviceType STRING"

SENSOR_READINGS = (
    "device_id BIGINT, device_name STRING, ip STRING, cca2 STRING, cca3 STRING, cn STRING, "
    "latitude DOUBLE, longitude DOUBLE, scale STRING, temp BIGINT, humidity BIGINT, "
    "battery_level BIGINT, c02_level BIGINT, lcd STRING, timestamp BIGINT"
)

FLIGHTS = (
    "year INT, month INT, dayOfMonth INT, dayOfWeek INT, depTime STRING, crsDepTime INT, arrTime STRING, "
    "crsArrTime INT, uniqueCarrier STRING, flightNum INT, tailNum STRING, actualElapsedTime STRING, "
    "crsElapsedTime INT, airTime STRING, arrDelay STRING, depDelay STRING, origin STRING, dest STRING, "
    "distance STRING, taxiIn STRING, taxiOut STRING, cancelled INT, cancellationCode STRING, diverted INT, "
    "carrierDelay STRING, weatherDelay STRING, nasDelay STRING, securityDelay STRING, lateAircraftDelay STRING"
)

RATINGS = "userID INT, movieID INT, rating DOUBLE, timestamp DOUBLE"

MOVIES = "movieID INT, title STRING, genre STRING"

TEAM_CODES = "orgteamabr STRING, CorrectTeamAbr STRING, FullTeamName STRING"

# Header-less census CSV columns, in file order.
CENSUS_COLUMNS = (
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
    "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country",
    "income",
)

# Body of a landed fantasy-stats API response.
PLAYER_WEEK_BODY = (
    "season INT, week INT, players ARRAY<STRUCT<esbid: STRING, gsisPlayerId: STRING, id: STRING, "
    "name: STRING, position: STRING, teamAbbr: STRING, seasonPts: STRING, seasonProjectedPts: STRING, "
    "weekPts: STRING, weekProjectedPts: STRING, stats: MAP<STRING, STRING>>>"
)
