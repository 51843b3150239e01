"""Fixed schemas and column lists used across the stages."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

# A message as the raw-log topic delivers it, plus the micro-batch that read it.
MESSAGE = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("msg_time", TimestampType()),
    StructField("batch_id", LongType()),
    StructField("value", BinaryType()),
])

# The nine fields of one request, as parsed from a line or read from JSON.
REQUEST_FIELDS = StructType([
    StructField("client_ip", StringType()),
    StructField("timestamp", StringType()),
    StructField("http_method", StringType()),
    StructField("url", StringType()),
    StructField("response_code", IntegerType()),
    StructField("response_size", LongType()),
    StructField("referrer", StringType()),
    StructField("user_agent", StringType()),
    StructField("extra_info", StringType()),
])
REQUEST_COLUMNS = [f.name for f in REQUEST_FIELDS.fields]

# A request is identified by these four columns (URL after normalisation).
REQUEST_KEY = ["client_ip", "timestamp", "http_method", "url"]

FLAG_COLUMNS = ["has_sql_keyword", "has_xss_keyword", "has_cmd_keyword",
                "has_encoded_char"]

# The thirteen fields every sink publishes, in published order.
PUBLISHED_COLUMNS = REQUEST_COLUMNS + [
    "response_category", "geo_location", "anomaly_label", "anomaly_score"]

# The exported classifier: one probability pair per method and flag combination.
SCORE_TABLE = StructType(
    [StructField("http_method", StringType())]
    + [StructField(c, IntegerType()) for c in FLAG_COLUMNS]
    + [StructField("probability", ArrayType(DoubleType()))])

# Methods the classifier knows, in code-point order; the position is the code.
MODEL_METHODS = ["DELETE", "GET", "HEAD", "OPTIONS", "PATCH", "POST", "PUT",
                 "UNKNOWN"]
