"""Incidents on the live stream.

``incident_alerts`` gives one alert per incident: a client's anomalous
requests until it has been quiet. ``errors_after_attacks`` finds attacks that
do damage while they run: server errors soon after an anomalous request.

Only messages whose request time is near the broker's time take part, so the
watermark can settle them and drop their state. The others go to a late
table.

Each job takes topic messages or, in their place, a stored stream of
``flagged_messages``: jobs that share it do not take the lines apart again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logward.operators.enrich import threat_features
from logward.operators.scoring import score
from logward.schemas import FLAG_COLUMNS, REQUEST_KEY
from logward.streaming.jobs import parsed_stream

#: How far a request's own time may lie from the time the broker stored it, in hours.
TOLERANCE_HOURS = 2


def _timely() -> Column:
    apart = F.abs(F.unix_micros("event_time") - F.unix_micros("msg_time"))
    return F.coalesce(apart <= TOLERANCE_HOURS * 3_600_000_000, F.lit(False))


def flagged_messages(messages: DataFrame) -> DataFrame:
    """What the jobs need of each parsed message, with its threat flags."""
    return threat_features(parsed_stream(messages)).select(
        "partition", "offset", "msg_time", *REQUEST_KEY, "response_code", "event_time", *FLAG_COLUMNS)


def _parsed_where(messages: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """``columns`` of the parsed messages that meet ``condition``.

    A generator gives the rows: Spark would push a filter below the parsing
    and take each line apart again for every field that the filter reads.
    """
    kept = F.filter(F.array(F.struct(condition.alias("kept"), *columns)), lambda row: row["kept"])
    parsed = messages if set(FLAG_COLUMNS) <= set(messages.columns) else flagged_messages(messages)
    return parsed.select(F.inline(kept)).drop("kept")


def late_messages(messages: DataFrame) -> DataFrame:
    """Parsed messages without a request time, or too far from the broker's time."""
    return _parsed_where(messages, ~_timely(), ["partition", "offset", "msg_time", *REQUEST_KEY, "event_time"])


def _timely_requests(messages: DataFrame) -> DataFrame:
    """Messages near the broker's time. They may lie up to twice the tolerance
    apart in request time when they arrive together, so the watermark waits
    that long; state older than it is dropped."""
    return (_parsed_where(messages, _timely(), [*REQUEST_KEY, "response_code", "event_time", *FLAG_COLUMNS])
            .withWatermark("event_time", f"{2 * TOLERANCE_HOURS} hours 1 second"))


def incident_alerts(messages: DataFrame, score_table: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """One row per client and incident, given once the incident is over.

    An incident ends when the client sends no anomalous request for more
    than ``quiet_minutes``. Repeated requests count once. URLs are counted by
    64-bit hashes.
    """
    requests = (_timely_requests(messages)
                .select(*REQUEST_KEY, "event_time", *FLAG_COLUMNS).dropDuplicates([*REQUEST_KEY, "event_time"]))
    anomalies = score(requests, score_table).where("anomaly_label = 1")
    # Request times are whole seconds: half a second more joins requests that are exactly the gap apart.
    session = F.session_window("event_time", f"{quiet_minutes} minutes 500 milliseconds")
    return (anomalies.groupBy("client_ip", session)
            .agg(F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"),
                 F.count(F.lit(1)).alias("anomalies"),
                 F.size(F.collect_set(F.xxhash64("url"))).cast("long").alias("urls"))
            .drop("session_window"))


def errors_after_attacks(messages: DataFrame, score_table: DataFrame, seconds: int = 60) -> DataFrame:
    """One row per server error with an attack of the same client at most ``seconds`` before it.

    An attack is another request that is anomalous. ``attacks`` counts them;
    ``attack_time`` and ``attack_url`` are those of the latest (of several at
    that time, the smallest URL). Repeated requests count once. Rows are given
    once no message can change them any more.

    Attacks are first gathered per client and second (request times are whole
    seconds), so an error meets a row per second, not one per attack. The join
    is on client and time slice, which spreads a busy client over tasks.
    """
    requests = score(_timely_requests(messages), score_table)
    anomalous, request = F.col("anomaly_label") == 1, F.struct("url", "http_method", "timestamp")
    time_slice = F.floor(F.unix_seconds("event_time") / seconds)
    attacks = (requests.where(anomalous).groupBy("client_ip", "event_time").agg(F.collect_set(request).alias("held"))
               .select(F.col("client_ip").alias("attacker"), F.col("event_time").alias("attack_time"),
                       time_slice.alias("attack_slice"), F.size("held").cast("long").alias("attacks"),
                       F.slice(F.array_sort("held"), 1, 2).alias("smallest")))  # one of them may be the error itself
    errors = (requests.where(F.col("response_code").between(500, 599))
              .select(*REQUEST_KEY, "event_time", F.coalesce(anomalous, F.lit(False)).alias("anomalous"))
              .dropDuplicates([*REQUEST_KEY, "event_time"])
              .withColumn("slice", F.explode(F.array(time_slice - 1, time_slice))))
    itself = F.col("anomalous") & (F.col("attack_time") == F.col("event_time"))
    others = F.filter("smallest", lambda attack: ~(itself & (attack == request)))
    latest = F.min(F.struct((-F.unix_seconds("attack_time")).alias("age"), "attack_time", others[0]["url"].alias("url")))
    return (errors.join(attacks, F.expr(
                f"client_ip = attacker AND slice = attack_slice AND attack_time <= event_time "
                f"AND attack_time >= event_time - INTERVAL {seconds} SECONDS"))
            .where(F.size(others) > 0)
            .groupBy(*REQUEST_KEY, "event_time")
            .agg(F.sum(F.col("attacks") - itself.cast("long")).alias("attacks"), latest.alias("latest"))
            .select(*REQUEST_KEY, "event_time", "attacks", "latest.attack_time", F.col("latest.url").alias("attack_url")))
