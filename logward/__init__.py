"""logward: security analytics over web-server access logs, built on Spark.

The same DataFrame operators run over stored tables and live streams: they
decode raw log messages, parse combined-format lines, normalise and
de-duplicate requests, flag SQL injection, cross-site scripting and shell
command tokens, geolocate clients with a bucketed range join, score each
request with an exported classifier and deliver results and alerts.

Subpackages:

- ``functions``: column expressions (parsing, URL decoding, flags, addresses).
- ``sources``: readers and writers for topics, log archives and JSON records.
- ``operators``: DataFrame-to-DataFrame stages shared by tables and streams.
- ``plans``: whole jobs and reports over stored tables.
- ``streaming``: Structured Streaming jobs and sinks.
"""

__version__ = "0.1.0"
