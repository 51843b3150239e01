"""Cleaning stage: normalise URLs, de-duplicate requests, fill defaults,
categorise status codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logward.functions.urls import normalize_url
from logward.schemas import REQUEST_KEY

# Defaults for structured records whose address, method or status is missing.
FILL_DEFAULTS = {"response_code": 200, "client_ip": "0.0.0.0", "http_method": ""}

# Ordering that picks the surviving message among copies of one request.
MESSAGE_ORDER = ("msg_time", "partition", "offset")


def with_normalized_url(df: DataFrame) -> DataFrame:
    """Lower-case and space-trim ``url`` in place."""
    return df.withColumn("url", normalize_url(F.col("url")))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal): the row smallest by ``order``.

    Implemented as a grouped ``min`` over a struct that leads with the
    ordering columns, so the map side pre-aggregates: a key repeated in a
    third of all rows still ships one row per map task, never a whole
    group to one task. Column order is kept.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    first = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return first.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c)
                          for c in df.columns])


def dedup_requests(df: DataFrame, order: Sequence[str] = MESSAGE_ORDER) -> DataFrame:
    """One row per request (client, time text, method, normalised URL).

    The kept row is the first by ``order``; it supplies every column.
    """
    return keep_first(df, REQUEST_KEY, order)


def fill_missing(df: DataFrame) -> DataFrame:
    """Null status becomes 200, null address ``0.0.0.0``, null method ``''``."""
    return df.na.fill(FILL_DEFAULTS)


def response_category(code: Column) -> Column:
    """``Success`` (2xx), ``Client Error`` (4xx), ``Server Error`` (5xx) or
    ``Other``; a null code counts as 200."""
    c = F.coalesce(code, F.lit(200))
    return (F.when(c.between(200, 299), F.lit("Success"))
            .when(c.between(400, 499), F.lit("Client Error"))
            .when(c.between(500, 599), F.lit("Server Error"))
            .otherwise(F.lit("Other")))


def with_response_category(df: DataFrame) -> DataFrame:
    return df.withColumn("response_category", response_category(F.col("response_code")))


def preprocess(df: DataFrame, order: Sequence[str] = MESSAGE_ORDER) -> DataFrame:
    """The cleaning stage over parsed requests, in the job's order:
    normalise URL, de-duplicate, fill defaults, categorise status."""
    return (df.transform(with_normalized_url)
            .transform(lambda d: dedup_requests(d, order))
            .transform(fill_missing)
            .transform(with_response_category))
