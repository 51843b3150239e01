"""The scored history as outside parties may see it."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.plans import base
from logward.plans.reports import country_of
from logward.schemas import FLAG_COLUMNS
from logward.session import shared_dir, standing_path
from logward.sources.tables import stored

EXPORT_COLUMNS = ["client", "event_time", "http_method", "path", "response_code", "response_size",
                  "response_category", *FLAG_COLUMNS, "country", "anomaly_label", "anomaly_score"]


def secret_key(spark: SparkSession, path: str) -> DataFrame:
    """The key kept at ``path``, as the two pads of HMAC-SHA-256; drawn at random on first use."""
    key = secrets.token_bytes(64)
    pads = [bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C)]
    spark.createDataFrame([pads], "inner binary, outer binary").coalesce(1).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def pseudonym(value: Column, key: DataFrame) -> Column:
    """HMAC-SHA-256 of a text, in hex: the same for equal texts, not to be worked out without the key.

    The key enters as a subquery, so it shows in no query plan or event log.
    """
    inner, outer = key.select("inner").scalar(), key.select("outer").scalar()
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def export_pseudonymised_history(spark: SparkSession, tables_dir: str, key_path: str | None = None) -> DataFrame:
    """The scored requests with clients replaced by tokens, and without what could name them.

    No query string, referrer, agent or trailing text leaves. The key stays
    at ``key_path`` (by default in the shared work folder) and gives a client
    the same token in every run. A table from token to client is kept apart
    from the export; a rerun replaces both.
    """
    key = secret_key(spark, key_path or os.path.join(shared_dir(spark), "pseudonym-key"))
    rows = stored(base.with_event_time(base.scored(spark, tables_dir)).select(
        "client_ip", pseudonym(F.col("client_ip"), key).alias("client"), "event_time", "http_method",
        F.substring_index("url", "?", 1).alias("path"), "response_code", "response_size", "response_category",
        *FLAG_COLUMNS, country_of(F.col("geo_location")).alias("country"), "anomaly_label", "anomaly_score"),
        "tokenised")
    (rows.select("client", "client_ip").distinct()
     .write.mode("overwrite").parquet(standing_path(spark, "client-tokens", tables_dir)))
    out = standing_path(spark, "export", tables_dir)
    rows.select(*EXPORT_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
