"""Column expressions: each takes and returns a ``pyspark.sql.Column``."""

from logward.functions.access_log import (event_time, line_fields,
                                          matches_line, unwrap_envelope)
from logward.functions.ipaddr import address_hex, strip_quotes, with_address_hex
from logward.functions.threats import (any_flag, cmd_flag, encoded_flag,
                                       sql_flag, xss_flag)
from logward.functions.urls import decode_url, normalize_url

__all__ = [
    "address_hex", "with_address_hex", "any_flag", "cmd_flag", "decode_url", "encoded_flag",
    "event_time", "line_fields", "matches_line",
    "normalize_url", "sql_flag", "strip_quotes",
    "unwrap_envelope", "xss_flag",
]
