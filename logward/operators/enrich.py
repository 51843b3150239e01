"""Enrichment stage: threat flags and the geo label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logward.functions.threats import cmd_flag, encoded_flag, sql_flag, xss_flag
from logward.functions.urls import decode_url
from logward.operators.geo import geo_lookup


def threat_features(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the four 0/1 threat flags as top-level columns.

    The URL is decoded once into a helper column that three flags share;
    the encoded-escape flag reads the URL as written.
    """
    url = F.col(url_col)
    decoded = "__decoded_url"
    return (df.withColumn(decoded, decode_url(url))
            .withColumns({
                "has_sql_keyword": sql_flag(F.col(decoded)),
                "has_xss_keyword": xss_flag(F.col(decoded)),
                "has_cmd_keyword": cmd_flag(F.col(decoded)),
                "has_encoded_char": encoded_flag(url),
            })
            .drop(decoded))


def enrich(df: DataFrame, ranges: DataFrame, **geo_options) -> DataFrame:
    """The enrichment stage: threat flags, then the geo label of the client."""
    return geo_lookup(threat_features(df), ranges, **geo_options)
