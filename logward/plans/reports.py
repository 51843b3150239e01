"""Reports over distinct requests: traffic, threats, geography and clients.

All are single aggregations over the cleaned (and, where needed, scored)
requests. Grouping keys are low-cardinality or per-client, and every
aggregate here is algebraic (counts, sums, min/max) or a distinct count,
so map-side partial aggregation keeps hot keys such as a scanner that
sends a tenth of all traffic from concentrating rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logward.functions.times import utc_day, utc_hour
from logward.functions.access_log import event_time as event_time_of
from logward.operators.geo import geo_lookup
from logward.plans import base
from logward.plans.stages import PARSED_REQUESTS_CTE, TIMED_REQUESTS_CTE
from logward.schemas import FLAG_COLUMNS


def is_anomaly() -> F.Column:
    """True when the label is exactly 1 (null labels are not anomalies)."""
    return F.coalesce(F.col("anomaly_label") == 1, F.lit(False))


def _flagged() -> F.Column:
    return F.coalesce(F.greatest(*[F.col(c) for c in FLAG_COLUMNS]) == 1, F.lit(False))


def _flag_counts():
    names = {"has_sql_keyword": "sql", "has_xss_keyword": "xss",
             "has_cmd_keyword": "cmd", "has_encoded_char": "encoded"}
    return [F.count_if(F.col(c) == 1).alias(n) for c, n in names.items()]


def method_category_threat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests and flag counts per HTTP method and response category."""
    return (base.flagged(spark, tables_dir)
            .groupBy("http_method", "response_category")
            .agg(F.count(F.lit(1)).alias("requests"), *_flag_counts()))


def hourly_traffic_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, clients and bytes per UTC hour of request time and category.

    Bytes beyond the range of bigint are null.
    """
    df = base.with_event_time(base.requests(spark, tables_dir)).where(
        F.col("event_time").isNotNull())
    return (df.groupBy(utc_hour("event_time").alias("hour_start"),
                       "response_category")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("client_ip").alias("clients"),
                 F.try_sum("response_size").alias("bytes")))


def _client_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("client_ip").agg(
        F.count_if(_flagged()).alias("flagged"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_anomaly()).alias("anomalies"))


def top_flagged_clients(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` clients by flagged requests (ties by address)."""
    totals = _client_totals(base.scored_unplaced(spark, tables_dir)).where("flagged > 0")
    # A top-k report: the limit is the feature. Spark plans this as a
    # per-partition top-k followed by one small merge.
    ranked = totals.orderBy(F.desc("flagged"), F.asc("client_ip")).limit(top)
    # Numbering runs over the ``top`` rows only, so one partition is enough.
    w = Window.orderBy(F.desc("flagged"), F.asc("client_ip"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "client_ip", "flagged", "requests", "anomalies")


def client_threat_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, variety, flags, anomalies and time range per client."""
    df = base.with_event_time(base.scored(spark, tables_dir))
    return (df.groupBy("client_ip")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("url").alias("urls"),
                 F.count_distinct("http_method").alias("methods"),
                 *_flag_counts(),
                 F.count_if(is_anomaly()).alias("anomalies"),
                 F.min("event_time").alias("first_seen"),
                 F.max("event_time").alias("last_seen"),
                 F.min("geo_location").alias("geo_location")))


def country_of(geo_location: F.Column) -> F.Column:
    """Country part of a geo label: after the first ', ', or ``Unknown``."""
    after = F.substr(geo_location, F.instr(geo_location, ", ") + 2)
    return F.when(F.contains(geo_location, F.lit(", ")), after).otherwise(F.lit("Unknown"))


def city_of(geo_location: F.Column) -> F.Column:
    return F.when(F.contains(geo_location, F.lit(", ")),
                  F.substring_index(geo_location, ", ", 1)).otherwise(F.lit("Unknown"))


def country_threat_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, clients, flagged requests and anomalies per country.

    Requests are counted per client first, so each address is looked up once.
    """
    clients = geo_lookup(_client_totals(base.scored_unplaced(spark, tables_dir)), base.ranges(spark, tables_dir))
    return (clients.groupBy(country_of(F.col("geo_location")).alias("country"))
            .agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("clients"),
                 F.sum("flagged").alias("flagged"), F.sum("anomalies").alias("anomalies"))
            .withColumn("anomaly_rate", F.col("anomalies") / F.col("requests")))


def flag_combination_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request counts for every subset of the four flags (a cube)."""
    combinations = (base.flagged(spark, tables_dir).groupBy(*FLAG_COLUMNS)
                    .agg(F.count(F.lit(1)).alias("n")))
    return (combinations.cube(*FLAG_COLUMNS)
            .agg(F.grouping_id(*FLAG_COLUMNS).cast("int").alias("grouping_mask"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("requests"))
            .select(*FLAG_COLUMNS, "grouping_mask", "requests"))


def geo_rollup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and clients by country and city, with subtotals and total."""
    df = (base.enriched(spark, tables_dir)
          .withColumn("country", country_of(F.col("geo_location")))
          .withColumn("city", city_of(F.col("geo_location"))))
    return (df.rollup("country", "city")
            .agg(F.grouping_id("country", "city").alias("_g"),
                 F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("client_ip").alias("clients"))
            .select("country", "city",
                    (2 - F.bit_count(F.col("_g"))).cast("int").alias("level"),
                    "requests", "clients"))


def scanner_clients(spark: SparkSession, tables_dir: str, min_urls: int = 20) -> DataFrame:
    """Clients with at least ``min_urls`` distinct URLs answered 404."""
    df = base.requests(spark, tables_dir)
    is404 = F.col("response_code") == 404
    return (df.groupBy("client_ip")
            .agg(F.count_distinct(F.when(is404, F.col("url"))).alias("not_found_urls"),
                 F.count_if(is404).alias("not_found"),
                 F.count(F.lit(1)).alias("requests"))
            .where(F.col("not_found_urls") >= min_urls)
            .withColumn("share", F.col("not_found") / F.col("requests")))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (label, score) pair and their share of all scored rows."""
    counts = base.scored_unplaced(spark, tables_dir).groupBy("anomaly_label", "anomaly_score") \
        .agg(F.count(F.lit(1)).alias("requests"))
    # The grouped table has one row per distinct (label, score) pair, a
    # handful bounded by the score table, so a global window over it is cheap.
    total = F.sum("requests").over(Window.partitionBy())
    return counts.select("anomaly_label", "anomaly_score", "requests",
                         (F.col("requests") / total).alias("share"))


def new_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clients per UTC day and how many were first seen that day."""
    df = base.with_event_time(base.requests(spark, tables_dir)).where(
        F.col("event_time").isNotNull()).withColumn("day", utc_day("event_time"))
    firsts = (df.groupBy("client_ip").agg(F.min("day").alias("day"))
              .groupBy("day").agg(F.count(F.lit(1)).alias("new_clients")))
    per_day = df.groupBy("day").agg(F.count_distinct("client_ip").alias("clients"),
                                    F.count(F.lit(1)).alias("requests"))
    return (per_day.join(firsts, "day", "left")
            .select("day", "clients",
                    F.coalesce("new_clients", F.lit(0)).alias("new_clients"), "requests"))


def server_error_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server-error share in each aligned five-minute window of request time."""
    df = base.with_event_time(base.requests(spark, tables_dir)).where(
        F.col("event_time").isNotNull())
    cat = F.col("response_category")
    return (df.groupBy(F.window("event_time", "5 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(cat == "Server Error").alias("server_errors"),
                 F.count_if(cat == "Client Error").alias("client_errors"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "requests", "server_errors", "client_errors",
                    (F.col("server_errors") / F.col("requests")).alias("error_share")))


def referrer_host(referrer: F.Column) -> F.Column:
    """Lower-cased host of an http(s) referrer, ``UNKNOWN`` or ``(other)``."""
    host = F.regexp_extract(referrer, r"^(?i:https?)://([^/?#:]*)", 1)
    is_url = referrer.rlike(r"^(?i:https?)://")
    return (F.when(referrer == "UNKNOWN", F.lit("UNKNOWN"))
            .when(is_url, F.lower(host))
            .otherwise(F.lit("(other)")))


def referrer_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = base.requests(spark, tables_dir).withColumn(
        "referrer_host", referrer_host(F.col("referrer")))
    return df.groupBy("referrer_host").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client_ip").alias("clients"))


def user_agent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.flagged(spark, tables_dir).groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("client_ip").alias("clients"),
        F.count_if(_flagged()).alias("flagged"))


def response_size_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response sizes per method. A total beyond the range of bigint is null."""
    size = F.col("response_size")
    return base.requests(spark, tables_dir).groupBy("http_method").agg(
        F.count(F.lit(1)).alias("requests"), F.count(size).alias("sized"),
        F.try_sum(size).alias("total_bytes"), F.min(size).alias("min_bytes"),
        F.max(size).alias("max_bytes"), F.avg(size).alias("avg_bytes"))


def unmatched_geo_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients labelled ``Unknown``: malformed addresses or outside all networks."""
    from logward.functions.ipaddr import address_hex, strip_quotes
    counts = base.requests(spark, tables_dir).groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("requests"))
    labelled = geo_lookup(counts, base.ranges(spark, tables_dir))
    return (labelled.where(F.col("geo_location") == "Unknown")
            .select("client_ip",
                    F.when(address_hex(strip_quotes(F.col("client_ip"))).isNull(),
                           F.lit("invalid")).otherwise(F.lit("unmatched")).alias("reason"),
                    "requests"))


# Reference SQL (DuckDB dialect) for the reports that need only the cleaned
# requests, over the tables registered as views under their own names.

# Requests, sizes and byte totals per HTTP method.
RESPONSE_SIZE_BY_METHOD_SQL = PARSED_REQUESTS_CTE + """
SELECT http_method, count(*) AS requests, count(response_size) AS sized,
       sum(response_size) AS total_bytes, min(response_size) AS min_bytes,
       max(response_size) AS max_bytes, avg(response_size) AS avg_bytes
FROM requests GROUP BY http_method"""

# Clients that requested at least 20 distinct missing URLs.
SCANNER_CLIENTS_SQL = PARSED_REQUESTS_CTE + """
SELECT client_ip, count(DISTINCT CASE WHEN response_code = 404 THEN url END) AS not_found_urls,
       count(*) FILTER (WHERE response_code = 404) AS not_found, count(*) AS requests,
       (count(*) FILTER (WHERE response_code = 404)) / count(*) AS share
FROM requests GROUP BY client_ip
HAVING count(DISTINCT CASE WHEN response_code = 404 THEN url END) >= 20"""

# Requests and distinct clients per referring host.
REFERRER_HOST_COUNTS_SQL = PARSED_REQUESTS_CTE + """
SELECT referrer_host, count(*) AS requests, count(DISTINCT client_ip) AS clients FROM (
  SELECT client_ip,
         CASE WHEN referrer = 'UNKNOWN' THEN 'UNKNOWN'
              WHEN regexp_matches(referrer, '^(?i:https?)://')
                THEN lower(regexp_extract(referrer, '^(?i:https?)://([^/?#:]*)', 1))
              ELSE '(other)' END AS referrer_host
  FROM requests) GROUP BY referrer_host"""

# Requests, clients and bytes per UTC hour and status category.
HOURLY_TRAFFIC_BY_CATEGORY_SQL = TIMED_REQUESTS_CTE + """
SELECT date_trunc('hour', event_time) AS hour_start, response_category,
       count(*) AS requests, count(DISTINCT client_ip) AS clients, sum(response_size) AS bytes
FROM timed WHERE event_time IS NOT NULL GROUP BY ALL"""

# Distinct clients per UTC day and how many of them were first seen that day.
NEW_CLIENTS_PER_DAY_SQL = TIMED_REQUESTS_CTE + """, days AS (
  SELECT client_ip, CAST(event_time AS DATE) AS day FROM timed WHERE event_time IS NOT NULL
), firsts AS (
  SELECT day, count(*) AS new_clients FROM (
    SELECT client_ip, min(day) AS day FROM days GROUP BY client_ip) GROUP BY day
)
SELECT d.day, count(DISTINCT d.client_ip) AS clients,
       coalesce(any_value(f.new_clients), 0) AS new_clients, count(*) AS requests
FROM days d LEFT JOIN firsts f USING (day) GROUP BY d.day"""

# Server-error share in aligned five-minute windows of request time.
SERVER_ERROR_WINDOWS_SQL = TIMED_REQUESTS_CTE + """
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS requests,
       count(*) FILTER (WHERE response_category = 'Server Error') AS server_errors,
       count(*) FILTER (WHERE response_category = 'Client Error') AS client_errors,
       (count(*) FILTER (WHERE response_category = 'Server Error')) / count(*) AS error_share
FROM timed WHERE event_time IS NOT NULL GROUP BY 1, 2"""
