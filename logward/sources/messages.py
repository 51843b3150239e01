"""The raw-log topic: messages as text, with their position for ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logward.functions.access_log import unwrap_envelope


def decode_messages(messages: DataFrame) -> DataFrame:
    """Read each message value as UTF-8 text.

    ``log_entry`` is the value as text, each ill-formed byte sequence
    replaced by U+FFFD; ``valid`` is false for a null value or bytes that
    are not well-formed UTF-8. Position columns are kept. Works the same
    on a stored table and on a stream.
    """
    text = F.col("value").cast("string")
    return messages.select(
        "partition", "offset", "msg_time", "batch_id",
        F.make_valid_utf8(text).alias("log_entry"),
        F.coalesce(F.is_valid_utf8(text), F.lit(False)).alias("valid"),
    )


def unwrapped_messages(messages: DataFrame) -> DataFrame:
    """Well-formed messages with the producer's envelope undone.

    Keeps every position column and adds ``log_entry``, the unwrapped text.
    """
    decoded = decode_messages(messages).where("valid")
    return decoded.select("partition", "offset", "msg_time", "batch_id",
                          unwrap_envelope(F.col("log_entry")).alias("log_entry"))
