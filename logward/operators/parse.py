"""Parsing stage: text lines to request rows, and the lines that fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logward.functions.access_log import (LINE_PATTERN, line_fields, line_parts,
                                          matches_line, unwrap_envelope)
from logward.schemas import REQUEST_COLUMNS
from logward.sources.messages import decode_messages, unwrapped_messages


def parse_lines(lines: DataFrame, text_col: str = "log_entry",
                keep: list[str] | None = None, pattern: str = LINE_PATTERN) -> DataFrame:
    """Parse a column of log-line text into the nine request fields.

    Lines that do not match the grammar are dropped (see ``rejected_lines``
    for the complement). ``keep`` lists input columns carried through in
    front of the fields; by default every column but the text. ``pattern``
    is the grammar.
    """
    if keep is None:
        keep = [c for c in lines.columns if c != text_col]
    text = F.col(text_col)
    fields = line_fields(F.col("__parts"))
    return (lines.where(matches_line(text, pattern))
            .withColumn("__parts", line_parts(text, pattern))
            .select(*keep, *[fields[c].alias(c) for c in REQUEST_COLUMNS]))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse raw topic messages: decode, unwrap, then match the grammar.

    Null and ill-formed UTF-8 values give no row. Position columns
    (partition, offset, msg_time, batch_id) are kept.
    """
    return parse_lines(unwrapped_messages(messages), "log_entry")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that ``parse_messages`` drops, with the reason.

    ``reason`` is ``null_value``, ``invalid_utf8`` or ``no_match``;
    ``log_entry`` is the unwrapped text for ``no_match`` and null otherwise.
    Together with ``parse_messages`` this accounts for every message once.
    """
    decoded = decode_messages(messages)
    text = unwrap_envelope(F.col("log_entry"))
    out = decoded.select(
        "partition", "offset", "msg_time", "batch_id",
        F.when(F.col("log_entry").isNull(), F.lit("null_value"))
         .when(~F.col("valid"), F.lit("invalid_utf8"))
         .otherwise(F.lit("no_match")).alias("reason"),
        F.when(F.col("valid"), text).alias("log_entry"))
    return out.where((F.col("reason") != "no_match") | ~matches_line(F.col("log_entry")))


def rejected_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Lines of text that do not match the grammar (null text included)."""
    return lines.where(~matches_line(F.col(text_col)))
