"""Social-post jobs: relational model, link trends, blocklist, incremental load.

Landed post records are nested documents.  The jobs read them through a
declared schema (so only the needed fields are decoded), drop deletion
notices, and unnest hashtags and links with generators.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.expressions import URL_DOMAIN_PATTERN, URL_SCHEME_PATTERN, parse_post_time, url_domain
from tessera.functions.nested import explode_field, explode_structs
from tessera.operators.relational import count_by, drop_members, flag_membership, top_k_per_group
from tessera.operators.windows import dense_row_ids
from tessera.session import scratch_path, table_name, use_utc
from tessera.sinks.files import write_parquet, write_repartitioned
from tessera.sources import schemas
from tessera.sources.files import read_landed, scan_file
from tessera.streaming.streams import run_to_completion, stream_files, stream_to_files
from tessera.tables.merge import new_row_writer, newest_row_writer, read_newest, read_rows_once

log = logging.getLogger(__name__)


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed post records (deletion notices included) through the declared schema."""
    return read_landed(spark, data_dir, "posts", schemas.POSTS)


def read_post_files(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Post records from JSON lines (or another format) through the declared schema."""
    return scan_file(spark, path, fmt, schema=schemas.POSTS)


def live_posts(raw: DataFrame) -> DataFrame:
    """Post records without deletion notices (which carry a null id)."""
    return raw.where(F.col("id").isNotNull())


def post_table(raw: DataFrame) -> DataFrame:
    """Post table of the relational model."""
    return live_posts(raw).select(
        F.col("id").alias("tweetID"),
        F.col("user.id").alias("userID"),
        F.col("lang").alias("language"),
        F.col("text"),
        parse_post_time(F.col("created_at")).alias("createdAt"),
    )


def account_table(raw: DataFrame) -> DataFrame:
    """One row per post with the author's profile as of that post (not deduplicated)."""
    return live_posts(raw).select(
        F.col("user.id").alias("userID"),
        F.col("user.screen_name").alias("screenName"),
        F.col("user.location").alias("location"),
        F.col("user.friends_count").alias("friendsCount"),
        F.col("user.followers_count").alias("followersCount"),
        F.col("user.description").alias("description"),
    )


def hashtag_table(raw: DataFrame) -> DataFrame:
    """Hashtag table: one row per hashtag of each post."""
    posts = live_posts(raw).select(F.col("id").alias("tweetID"), "entities")
    return explode_field(posts, "tweetID", "entities.hashtags.text", "hashtag")


def url_table(raw: DataFrame) -> DataFrame:
    """URL table: one row per link of each post."""
    posts = live_posts(raw).select(F.col("id").alias("tweetID"), "entities")
    return explode_structs(posts, "tweetID", "entities.urls",
                           {"displayURL": "display_url", "expandedURL": "expanded_url", "URL": "url"})


def post_model(raw: DataFrame) -> dict[str, DataFrame]:
    """The four tables of the relational post model."""
    return {"post": post_table(raw), "account": account_table(raw),
            "hashtag": hashtag_table(raw), "url": url_table(raw)}


def write_post_model(raw: DataFrame, out_dir: str, overwrite: bool = False) -> dict[str, str]:
    """Write the four tables as Parquet; fails on an existing target unless ``overwrite``."""
    paths = {}
    for name, df in post_model(raw).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_parquet(df, path, overwrite=overwrite)
        paths[name] = path
    return paths


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the post model from landed records and return the post table."""
    use_utc(spark)
    out = scratch_path(spark, "normalize_posts", data_dir)
    paths = write_post_model(read_posts(spark, data_dir), out, overwrite=True)
    return spark.read.parquet(paths["post"])


def post_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author profile of every post, not deduplicated."""
    return account_table(read_posts(spark, data_dir))


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag of each post."""
    return hashtag_table(read_posts(spark, data_dir))


def post_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per link of each post."""
    return url_table(read_posts(spark, data_dir))


def link_items(raw: DataFrame) -> DataFrame:
    """One row per shared link: hour of posting (UTC) and link domain."""
    links = live_posts(raw).select(parse_post_time(F.col("created_at")).alias("createdAt"),
                                   F.explode(F.col("entities.urls.expanded_url")).alias("expandedURL"))
    return links.select(F.hour("createdAt").alias("hour"), url_domain(F.col("expandedURL")).alias("parsedURL"))


def domain_counts(raw: DataFrame) -> DataFrame:
    """Links per (hour, domain); null hour or domain form their own groups."""
    return count_by(link_items(raw), ["hour", "parsedURL"])


def trending_domains(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Link counts by hour and domain, written as ``files`` Parquet files.

    The aggregate is partially combined on the map side; its size is bounded
    by 24 hours times the number of domains.
    """
    use_utc(spark)
    out = scratch_path(spark, "trending_domains", data_dir)
    write_repartitioned(domain_counts(read_posts(spark, data_dir)), out, files)
    return spark.read.parquet(out).orderBy(F.col("count").desc(), F.col("hour").asc())


def top_domains_per_hour(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most shared link domains of each hour."""
    use_utc(spark)
    counts = domain_counts(read_posts(spark, data_dir)).where(
        F.col("hour").isNotNull() & F.col("parsedURL").isNotNull())
    return top_k_per_group(counts, ["hour"], [F.col("count").desc(), F.col("parsedURL").asc()], k)


def _blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "blocklist", schemas.BLOCKLIST)


def flagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with a never-null blocklist flag."""
    posts = post_table(read_posts(spark, data_dir)).select("tweetID", "userID", "createdAt", "text")
    return flag_membership(posts, _blocklist(spark, data_dir), "userID", "userID", "maliciousAcct")


def flag_blocklisted_posts(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Every post with a never-null blocklist flag, written as ``files`` Parquet files."""
    use_utc(spark)
    out = scratch_path(spark, "flag_blocklisted_posts", data_dir)
    write_repartitioned(flagged_posts(spark, data_dir), out, files)
    return spark.read.parquet(out)


def drop_blocklisted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose author is not on the blocklist."""
    use_utc(spark)
    posts = post_table(read_posts(spark, data_dir))
    return drop_members(posts, _blocklist(spark, data_dir), "userID", "userID")


def flat_posts(stream: DataFrame) -> DataFrame:
    """Flat post rows for incremental loading, deletion notices dropped."""
    return live_posts(stream).select(
        F.col("id").alias("tweet_id"), F.col("text"), F.col("user.screen_name").alias("screen_name"),
        F.col("user.id").alias("user_id"), F.col("lang"))


def ingest_incremental(spark: SparkSession, source_dir: str, glob: str, target: str, checkpoint: str,
                       table: str, fmt: str = "parquet") -> int:
    """Load every unseen post file into the flat target table, then stop.

    Progress lives in ``checkpoint`` and the file sink's own log, so each
    file is loaded exactly once across reruns and restarts.  Returns the
    target's row count after the run.
    """
    stream = stream_files(spark, source_dir, fmt, schemas.POSTS, glob=glob)
    run_to_completion(stream_to_files(flat_posts(stream), target, checkpoint))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    return spark.table(table).count()


def ingest_posts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat post table after loading every unseen landed file."""
    root = scratch_path(spark, "ingest_posts_incremental", data_dir)
    table = table_name("flat_posts", data_dir)
    rows = ingest_incremental(spark, data_dir.rstrip("/"), "posts.parquet", f"{root}/table", f"{root}/checkpoint",
                              table)
    log.info("flat post table %s holds %d rows", table, rows)
    return spark.table(table)


ACCOUNTS = ("userID BIGINT, screenName STRING, location STRING, description STRING, friendsCount INT, followersCount INT, "
            "tweetID BIGINT, createdAt TIMESTAMP")
#: What makes one profile of an account newer than another; ties go by the fields that follow.
ACCOUNT_ORDER = ("createdAt", "tweetID", "followersCount", "friendsCount", "screenName", "location", "description")
POSTS_ONCE = "tweetID BIGINT, userID BIGINT, language STRING, text STRING, createdAt TIMESTAMP"


def _load_posts(spark: SparkSession, source_dir: str, glob: str, fmt: str, checkpoint: str,
                rows: Callable[[DataFrame], DataFrame], write: Callable[[DataFrame, int], None]) -> None:
    """Hand every unseen post file to ``write``, as ``rows``, then stop."""
    use_utc(spark)
    stream = rows(stream_files(spark, source_dir, fmt, schemas.POSTS, glob=glob))
    run_to_completion(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                      .trigger(availableNow=True).start())


def load_accounts(spark: SparkSession, source_dir: str, glob: str, path: str, checkpoint: str, fmt: str = "parquet") -> DataFrame:
    """Merge every unseen post file into the account table at ``path``; a late file never brings back an old profile."""
    def profiles(raw: DataFrame) -> DataFrame:
        dated = raw.select("*", F.col("id").alias("tweetID"), parse_post_time(F.col("created_at")).alias("createdAt"))
        fields = {"userID": "id", "screenName": "screen_name", "location": "location", "description": "description",
                  "friendsCount": "friends_count", "followersCount": "followers_count"}
        return live_posts(dated).select(*[F.col(f"user.{field}").alias(name) for name, field in fields.items()],
                                        "tweetID", "createdAt").where("userID IS NOT NULL")

    _load_posts(spark, source_dir, glob, fmt, checkpoint, profiles, newest_row_writer(path, ["userID"], ACCOUNT_ORDER))
    return read_newest(spark, path, ACCOUNTS)


def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account with its latest profile, after merging every unseen landed file."""
    root = scratch_path(spark, "current_accounts", data_dir)
    return load_accounts(spark, data_dir.rstrip("/"), "posts.parquet", f"{root}/accounts", f"{root}/_checkpoint")


def load_posts_once(spark: SparkSession, source_dir: str, glob: str, path: str, checkpoint: str, fmt: str = "parquet") -> DataFrame:
    """Add the posts of every unseen file that the table at ``path`` does not hold yet."""
    _load_posts(spark, source_dir, glob, fmt, checkpoint, post_table, new_row_writer(path))
    return read_rows_once(spark, path, POSTS_ONCE)


def posts_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed post once, however often it was delivered."""
    root = scratch_path(spark, "posts_once", data_dir)
    return load_posts_once(spark, data_dir.rstrip("/"), "posts.parquet", f"{root}/posts", f"{root}/_checkpoint")


URL_DOMAIN_FUNCTION = "url_domain"


def register_url_domain_function(spark: SparkSession, name: str = URL_DOMAIN_FUNCTION) -> str:
    """Register the link-domain rule as a SQL function (inlined, no Python)."""
    scheme = URL_SCHEME_PATTERN.replace("\\", "\\\\")
    domain = URL_DOMAIN_PATTERN.replace("\\", "\\\\")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(u STRING) RETURNS STRING "
        f"RETURN CASE WHEN u RLIKE '{scheme}' THEN regexp_extract(u, '{domain}', 1) END"
    )
    return name


def sql_url_domain_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link with its domain from the registered SQL function, called through the column API."""
    name = register_url_domain_function(spark)
    links = url_table(read_posts(spark, data_dir)).select("tweetID", "expandedURL")
    return links.select("tweetID", "expandedURL", F.call_function(name, F.col("expandedURL")).alias("domain"))


def dense_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive 1-based row ids in post-id order."""
    posts = live_posts(read_posts(spark, data_dir)).select(F.col("id").alias("tweetID"))
    return dense_row_ids(posts, ["tweetID"]).select("row_id", "tweetID")


# Reference SQL (DuckDB dialect) over the landed tables registered as views.
POST_TIME_SQL = (
    "timezone('UTC', try_strptime(regexp_extract(created_at, '^\\S+ (.*)$', 1), '%b %d %H:%M:%S %z %Y'))"
)
URL_DOMAIN_SQL = (
    "CASE WHEN regexp_matches({u}, 'https?://') "
    "THEN regexp_extract({u}, 'https?://(?:www\\.)?([^/#?]*)', 1) END"
)

POST_TABLE_SQL = f"""
SELECT id AS tweetID, "user".id AS userID, lang AS language, text, {POST_TIME_SQL} AS createdAt
FROM posts WHERE id IS NOT NULL
"""

POST_ACCOUNTS_SQL = """
SELECT "user".id AS userID, "user".screen_name AS screenName, "user".location AS location,
       "user".friends_count AS friendsCount, "user".followers_count AS followersCount,
       "user".description AS description
FROM posts WHERE id IS NOT NULL
"""

POST_HASHTAGS_SQL = """
SELECT tweetID, h.text AS hashtag FROM (
  SELECT id AS tweetID, unnest(entities.hashtags) AS h FROM posts WHERE id IS NOT NULL)
"""

POST_URLS_SQL = """
SELECT tweetID, u.display_url AS displayURL, u.expanded_url AS expandedURL, u.url AS URL FROM (
  SELECT id AS tweetID, unnest(entities.urls) AS u FROM posts WHERE id IS NOT NULL)
"""

TRENDING_DOMAINS_SQL = f"""
WITH items AS (
  SELECT {POST_TIME_SQL} AS createdAt, unnest(entities.urls).expanded_url AS u
  FROM posts WHERE id IS NOT NULL)
SELECT CAST(hour(createdAt) AS INTEGER) AS hour, {URL_DOMAIN_SQL.format(u='u')} AS parsedURL, count(*) AS count
FROM items GROUP BY ALL ORDER BY count DESC, hour
"""

TOP_DOMAINS_PER_HOUR_SQL = f"""
WITH t AS ({TRENDING_DOMAINS_SQL.replace('ORDER BY count DESC, hour', '')})
SELECT hour, parsedURL, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY count DESC, parsedURL) AS rank
  FROM t WHERE hour IS NOT NULL AND parsedURL IS NOT NULL)
WHERE rank <= 10
"""

FLAG_BLOCKLISTED_POSTS_SQL = f"""
SELECT p.tweetID, p.userID, p.createdAt, p.text,
       p.userID IN (SELECT userID FROM blocklist WHERE userID IS NOT NULL) IS TRUE AS maliciousAcct
FROM ({POST_TABLE_SQL}) p
"""

DROP_BLOCKLISTED_POSTS_SQL = f"""
SELECT * FROM ({POST_TABLE_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM blocklist b WHERE b.userID = p.userID)
"""

INGEST_POSTS_INCREMENTAL_SQL = """
SELECT id AS tweet_id, text, "user".screen_name AS screen_name, "user".id AS user_id, lang
FROM posts WHERE id IS NOT NULL
"""

SQL_URL_DOMAIN_FUNCTION_SQL = f"""
SELECT tweetID, u AS expandedURL, {URL_DOMAIN_SQL.format(u='u')} AS domain FROM (
  SELECT id AS tweetID, unnest(entities.urls).expanded_url AS u FROM posts WHERE id IS NOT NULL)
"""

DENSE_POST_IDS_SQL = """
SELECT row_number() OVER (ORDER BY id) AS row_id, id AS tweetID FROM posts WHERE id IS NOT NULL
"""

CURRENT_ACCOUNTS_SQL = f"""
SELECT "user".id AS userID, "user".screen_name AS screenName, "user".location AS location, "user".description AS description,
       "user".friends_count AS friendsCount, "user".followers_count AS followersCount, id AS tweetID, {POST_TIME_SQL} AS createdAt
FROM posts WHERE id IS NOT NULL AND "user".id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY userID ORDER BY createdAt DESC NULLS LAST, tweetID DESC NULLS LAST, followersCount DESC NULLS LAST,
    friendsCount DESC NULLS LAST, screenName DESC NULLS LAST, location DESC NULLS LAST, description DESC NULLS LAST) = 1
"""

POSTS_ONCE_SQL = f"SELECT DISTINCT * FROM ({POST_TABLE_SQL})"
