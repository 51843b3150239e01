"""Each stage of the scoring job as a query over the stored tables.

Every function takes the session and the folder of tables and returns a
DataFrame; nothing runs until the caller acts on it. The stages are the
same operators the streaming job chains together, so a table run and a
stream run of the same messages agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.functions.access_log import event_time as event_time_of
from logward.functions.access_log import unwrap_envelope as unwrap_text
from logward.functions.json import row_json
from logward.functions.threats import cmd_flag, encoded_flag, sql_flag, xss_flag
from logward.functions.urls import decode_url as decode_url_of
from logward.functions.urls import normalize_url as normalize_url_of
from logward.operators import geo, parse, preprocess as pre, scoring
from logward.plans import base
from logward.schemas import FLAG_COLUMNS, PUBLISHED_COLUMNS, REQUEST_KEY
from logward.sources.messages import decode_messages as decode_messages_of
from logward.sources.records import parse_records
from logward.sources.tables import read_table


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic messages as UTF-8 text with their position and validity."""
    return decode_messages_of(base.raw_messages(spark, tables_dir))


def unwrap_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message text with the producer's JSON-string envelope undone."""
    decoded = decode_messages_of(base.raw_messages(spark, tables_dir)).where("valid")
    return decoded.select("partition", "offset",
                          unwrap_text(F.col("log_entry")).alias("log_entry"))


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine fields of every message that parses, with position."""
    return base.parsed(spark, tables_dir).drop("msg_time", "batch_id")


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that do not parse, with the reason."""
    return (parse.rejected_messages(base.raw_messages(spark, tables_dir))
            .select("partition", "offset", "reason", "log_entry"))


def json_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structured request records read against the fixed nine-field schema."""
    return parse_records(read_table(spark, tables_dir, "request_records")) \
        .drop("received_at", "source")


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structured records with the job's defaults for missing values."""
    return pre.fill_missing(json_to_columns(spark, tables_dir))


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests with their log time as a UTC timestamp."""
    return base.parsed(spark, tables_dir).select(
        "partition", "offset", "timestamp",
        event_time_of(F.col("timestamp")).alias("event_time"))


def normalize_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.parsed(spark, tables_dir).select(
        "partition", "offset", normalize_url_of(F.col("url")).alias("url"))


def response_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.parsed(spark, tables_dir).select(
        "partition", "offset", "response_code",
        pre.response_category(F.col("response_code")).alias("response_category"))


def dedup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request; the earliest message supplies every column."""
    df = pre.with_normalized_url(base.parsed(spark, tables_dir))
    return pre.dedup_requests(df).drop("msg_time", "batch_id")


def preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.requests(spark, tables_dir).drop("msg_time", "batch_id")


def decode_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.requests(spark, tables_dir).select(
        *REQUEST_KEY, decode_url_of(F.col("url")).alias("decoded_url"))


def _flag_query(spark, tables_dir, name, flag, decoded: bool) -> DataFrame:
    df = base.requests(spark, tables_dir)
    src = decode_url_of(F.col("url")) if decoded else F.col("url")
    return df.select(*REQUEST_KEY, flag(src).alias(name))


def sql_flag_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_query(spark, tables_dir, "has_sql_keyword", sql_flag, True)


def xss_flag_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_query(spark, tables_dir, "has_xss_keyword", xss_flag, True)


def cmd_flag_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_query(spark, tables_dir, "has_cmd_keyword", cmd_flag, True)


def encoded_flag_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_query(spark, tables_dir, "has_encoded_char", encoded_flag, False)


def threat_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.flagged(spark, tables_dir).select(*REQUEST_KEY, *FLAG_COLUMNS)


def geo_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.ranges(spark, tables_dir)


def geo_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.geo_lookup(base.requests(spark, tables_dir).select(*REQUEST_KEY),
                          base.ranges(spark, tables_dir))


def enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.enriched(spark, tables_dir).drop("msg_time", "batch_id")


def feature_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched requests reduced to the model-facing columns."""
    return base.enriched(spark, tables_dir).drop(
        "client_ip", "timestamp", "user_agent", "referrer", "url", "extra_info",
        "geo_location", "response_category", "msg_time", "batch_id")


def encode_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.encode_method(base.enriched(spark, tables_dir)).select(
        *REQUEST_KEY, "method_index")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.assemble_features(base.enriched(spark, tables_dir)).select(
        *REQUEST_KEY, "features")


def class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.class_probabilities(base.enriched(spark, tables_dir),
                                       base.score_table(spark, tables_dir)).select(
        *REQUEST_KEY, "probability")


def label_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    probs = scoring.class_probabilities(base.enriched(spark, tables_dir),
                                        base.score_table(spark, tables_dir))
    return scoring.label_and_score(probs).select(*REQUEST_KEY, "anomaly_label",
                                                 "anomaly_score")


def score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.scored(spark, tables_dir).drop("msg_time", "batch_id")


def anomaly_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests the classifier labels anomalous (label exactly 1)."""
    return score(spark, tables_dir).where(F.col("anomaly_label") == 1)


def published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published request rows of every stored message (the backfill result)."""
    scored = base.scored(spark, tables_dir)
    return scored.select("partition", "offset", "batch_id", *PUBLISHED_COLUMNS,
                         event_time_of(F.col("timestamp")).alias("event_time"))


def row_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each published row as the JSON object the sinks send."""
    return published(spark, tables_dir).select(
        "partition", "offset", row_json(PUBLISHED_COLUMNS).alias("json"))


# Reference SQL (DuckDB dialect) for the parsing and cleaning queries, over
# the tables registered as views under their own names. Used as an
# independent statement of what the queries return.


def _parsed_cte() -> str:
    from logward.functions.access_log import LINE_PATTERN
    from logward.functions.text import _FOREIGN_DIGIT_CHARS, _FOREIGN_DIGIT_VALUES
    pat = LINE_PATTERN.replace("'", "''")
    digits = f"'{_FOREIGN_DIGIT_CHARS}', '{_FOREIGN_DIGIT_VALUES}'"
    return f"""
WITH decoded AS (
  SELECT "partition", "offset", msg_time, batch_id, value IS NULL AS no_value,
         try(decode(value)) AS t FROM raw_messages
), unwrapped AS (
  SELECT *, coalesce(regexp_matches(line, '{pat}'), false) AS parses FROM (
    SELECT *, replace(CASE WHEN starts_with(t, '"') AND ends_with(t, '"')
                           THEN substr(t, 2, greatest(length(t) - 2, 0)) ELSE t END,
                      '\\"', '"') AS line
    FROM decoded)
), groups AS (
  SELECT "partition", "offset", msg_time, batch_id,
         regexp_extract(line, '{pat}', ['g1','g2','g3','g4','g5','g6','g7','g8','g9']) AS g
  FROM unwrapped WHERE parses
), parsed AS (
  SELECT "partition", "offset", msg_time, batch_id,
         g.g1 AS client_ip, g.g2 AS "timestamp",
         CASE WHEN g.g3 = '' THEN 'UNKNOWN' ELSE g.g3 END AS http_method,
         CASE WHEN g.g4 = '' THEN 'UNKNOWN' ELSE g.g4 END AS url,
         TRY_CAST(translate(g.g5, {digits}) AS INTEGER) AS response_code,
         CASE WHEN g.g6 = '-' THEN 0 ELSE TRY_CAST(translate(g.g6, {digits}) AS BIGINT) END
           AS response_size,
         CASE WHEN g.g7 IN ('', '-') THEN 'UNKNOWN' ELSE g.g7 END AS referrer,
         CASE WHEN g.g8 = '' THEN 'UNKNOWN' ELSE g.g8 END AS user_agent,
         CASE WHEN g.g9 = '' THEN 'NONE' ELSE g.g9 END AS extra_info
  FROM groups
), normalized AS (
  SELECT * REPLACE (trim(lower(url), ' ') AS url) FROM parsed
), requests AS (
  SELECT r.* FROM (
    SELECT arg_min(n, (n.msg_time, n."partition", n."offset")) AS r
    FROM normalized n GROUP BY client_ip, "timestamp", http_method, url)
)
"""


# Common table expressions ending in ``parsed`` (every parsed message) and
# ``requests`` (one row per distinct request, earliest message kept).
PARSED_REQUESTS_CTE = _parsed_cte()

# Parsed messages with their topic position.
PARSE_ACCESS_LOG_SQL = PARSED_REQUESTS_CTE + """
SELECT "partition", "offset", client_ip, "timestamp", http_method, url, response_code,
       response_size, referrer, user_agent, extra_info FROM parsed"""

# One row per request, earliest message kept.
DEDUP_REQUESTS_SQL = PARSED_REQUESTS_CTE + """
SELECT "partition", "offset", client_ip, "timestamp", http_method, url, response_code,
       response_size, referrer, user_agent, extra_info FROM requests"""

# Message text with the producer's envelope undone, for well-formed UTF-8.
UNWRAP_ENVELOPE_SQL = PARSED_REQUESTS_CTE + """
SELECT "partition", "offset", line AS log_entry FROM unwrapped WHERE t IS NOT NULL"""

# Messages that do not parse, with the reason and the unwrapped text.
REJECTED_LINES_SQL = PARSED_REQUESTS_CTE + """
SELECT "partition", "offset",
       CASE WHEN no_value THEN 'null_value' WHEN t IS NULL THEN 'invalid_utf8'
            ELSE 'no_match' END AS reason,
       line AS log_entry
FROM unwrapped WHERE NOT parses"""

# Status category of every parsed message.
RESPONSE_CATEGORY_SQL = PARSED_REQUESTS_CTE + """
SELECT "partition", "offset", response_code,
       CASE WHEN coalesce(response_code, 200) BETWEEN 200 AND 299 THEN 'Success'
            WHEN response_code BETWEEN 400 AND 499 THEN 'Client Error'
            WHEN response_code BETWEEN 500 AND 599 THEN 'Server Error'
            ELSE 'Other' END AS response_category FROM parsed"""

# The cleaned requests with their status category and UTC request time, as
# one more common table expression ``timed`` after ``requests``.
TIMED_REQUESTS_CTE = PARSED_REQUESTS_CTE + """, timed AS (
  SELECT *,
         CASE WHEN coalesce(response_code, 200) BETWEEN 200 AND 299 THEN 'Success'
              WHEN response_code BETWEEN 400 AND 499 THEN 'Client Error'
              WHEN response_code BETWEEN 500 AND 599 THEN 'Server Error'
              ELSE 'Other' END AS response_category,
         CASE WHEN substr("timestamp", 4, 3) IN ('Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun',
                                                 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec')
               AND regexp_matches("timestamp",
                     '^[0-9]{2}/.../[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$')
              THEN try_strptime("timestamp", '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC'
         END AS event_time
  FROM requests
)
"""

# Log time of every parsed message as a UTC timestamp.
EVENT_TIME_SQL = PARSED_REQUESTS_CTE + """
SELECT "partition", "offset", "timestamp",
       CASE WHEN substr("timestamp", 4, 3) IN ('Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun',
                                               'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec')
             AND regexp_matches("timestamp",
                   '^[0-9]{2}/.../[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$')
            THEN try_strptime("timestamp", '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC'
       END AS event_time
FROM parsed"""
