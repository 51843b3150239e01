"""Incident response: attacks that got through, requests that escaped the
scoring job, and the address blocks to shut out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.functions.access_log import LENIENT_PATTERN, matches_line
from logward.functions.ipaddr import address_text, is_v4_mapped, with_address_hex
from logward.operators.parse import parse_lines, parse_messages, rejected_messages
from logward.operators.preprocess import preprocess, with_normalized_url
from logward.plans import base, jobs
from logward.plans.labels import latest_analyst_labels
from logward.schemas import REQUEST_KEY
from logward.session import standing_path
from logward.sources.tables import stored

POSITION = ["partition", "offset"]


def breakthroughs(requests: DataFrame) -> DataFrame:
    """Per client and path, the first success after the first refusal.

    ``requests`` are anomalous requests with an event time. The path is the
    URL in front of its first question mark. ``attempts`` counts refusals
    before the success. A hot pair never meets in one task: refusals and
    successes are reduced before each shuffle, and the joins have one row
    per pair on one side.
    """
    pair = ["client_ip", "path"]
    rows = stored(requests.select(
        "client_ip", F.substring_index("url", "?", 1).alias("path"), "url", "event_time", *POSITION,
        F.col("response_category").isin("Client Error", "Server Error").alias("refused"),
        (F.col("response_category") == "Success").alias("succeeded")).where("refused OR succeeded"), "attacks")
    refused = rows.where("refused")
    first = refused.groupBy(*pair).agg(F.min("event_time").alias("first_refused"))
    through = (rows.where("succeeded").join(first, pair).where("event_time > first_refused")
               .groupBy(*pair, "first_refused").agg(F.min(F.struct("event_time", *POSITION, "url")).alias("success")))
    through = stored(through.select(*pair, "first_refused", F.col("success.event_time").alias("succeeded_at"),
                                    "success.url", *[f"success.{c}" for c in POSITION]), "breakthroughs")
    attempts = (refused.select(*pair, "event_time").join(through.select(*pair, "succeeded_at"), pair)
                .where("event_time < succeeded_at").groupBy(*pair).agg(F.count(F.lit(1)).alias("attempts")))
    return through.join(attempts, pair).select(*pair, "first_refused", "attempts", "succeeded_at", "url", *POSITION)


def attack_breakthroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attacks that seem to have worked: refused at first, then answered with success."""
    scored = base.with_event_time(base.scored_unplaced(spark, tables_dir))
    return breakthroughs(scored.where("anomaly_label = 1 AND event_time IS NOT NULL"))


RECOVERED_COLUMNS = [*POSITION, *[c for c in jobs.BACKFILL_COLUMNS if c not in (*POSITION, "batch_id")]]


def recover_rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the requests in messages that the job's line grammar rejects.

    These are mostly HTTP/2 lines, signed-in users and the common format.
    A request that the job has from another message is left out. Messages
    that stay unreadable go to a quarantine table. A rerun replaces both.
    """
    rejected = stored(rejected_messages(base.raw_messages(spark, tables_dir)).dropDuplicates(POSITION), "rejected")
    readable = matches_line(F.col("log_entry"), LENIENT_PATTERN)
    (rejected.where(~readable).select(*POSITION, "reason", "log_entry")
     .write.mode("overwrite").parquet(standing_path(spark, "unreadable", tables_dir)))
    parsed = (parse_lines(rejected.drop("reason"), "log_entry", pattern=LENIENT_PATTERN)
              .withColumn("http_method", F.upper("http_method")))
    found = stored(preprocess(parsed), "recovered")
    # The recovered keys are few: they reduce the topic's requests before any shuffle.
    known = stored(with_normalized_url(base.parsed(spark, tables_dir)).select(*REQUEST_KEY)
                   .join(found.select(*REQUEST_KEY), REQUEST_KEY, "left_semi").distinct(), "known-requests")
    out = standing_path(spark, "recovered-published", tables_dir)
    jobs.write_published(jobs.scored_rows(found.join(known, REQUEST_KEY, "left_anti"), spark, tables_dir)
                         .select(*RECOVERED_COLUMNS), out)
    return jobs.read_published(spark, out, RECOVERED_COLUMNS)


def _digit(address: Column, place: Column) -> Column:
    """The hex digit of an address behind its first ``place`` digits, as a number."""
    return F.conv(F.substr(address, place + 1, F.lit(1)), 16, 10).cast("int")


def _block(digit: Column, bits: int) -> Column:
    """The set, as 16 bits, of the hex digits that share their first ``bits`` bits with ``digit``."""
    width = 4 - bits
    first = F.shiftright(digit, width) * (1 << width)
    return F.call_function("shiftleft", F.lit((1 << (1 << width)) - 1), first)


def covering_blocks(attackers: DataFrame, others: DataFrame) -> DataFrame:
    """The largest block around each attacker that holds none of the others.

    Both have ``address``, 32 hex digits, and share none. Blocks are at most
    a /24 for IPv4 and a /64 for IPv6; two of them are equal or disjoint.
    Adds ``first_address`` and ``bits``, the prefix length of 128.

    For every prefix, whole digits long, the others leave the set of digits
    that follow it. An attacker's longest prefix found there, and the digits
    taken behind it, tell where its block begins. The sets are built by a
    grouped OR, so no task sees all addresses of a crowded network.
    """
    widest = F.when(is_v4_mapped(F.col("address")), 30).otherwise(16)
    network = F.substr("address", F.lit(1), widest)
    prefix = F.substr("address", F.lit(1), F.col("place"))
    each = F.explode(F.sequence(widest, F.lit(31))).alias("place")
    watched = stored(attackers.select(network.alias("network")).distinct(), "watched-networks")
    taken = (others.withColumn("network", network).join(watched, "network", "left_semi").select("address", each)
             .groupBy(prefix.alias("prefix")).agg(F.bit_or(F.call_function(
                 "shiftleft", F.lit(1), _digit(F.col("address"), F.col("place")))).alias("digits")))
    met = (attackers.select("address", each).withColumn("prefix", prefix).join(taken, "prefix")
           .groupBy("address").agg(F.max(F.struct("place", "digits")).alias("met")))
    place, digits, digit = F.col("met.place"), F.col("met.digits"), _digit(F.col("address"), F.col("met.place"))
    free = F.lit(4)
    for bits in (3, 2, 1):
        free = F.when(digits.bitwiseAND(_block(digit, bits)) == 0, bits).otherwise(free)
    found = attackers.join(met, "address", "left").withColumn("bits", F.coalesce(place * 4 + free, widest * 4))
    whole = F.floor(F.col("bits") / 4).cast("int")
    rest = (F.col("bits") % 4).cast("int")
    cut = _digit(F.col("address"), whole).bitwiseAND(F.get(F.array(*map(F.lit, (0, 8, 12, 14))), rest))
    first = F.concat(F.substr("address", F.lit(1), whole), F.when(rest > 0, F.lower(F.hex(cut))).otherwise(""))
    return found.withColumn("first_address", F.rpad(first, 32, "0")).drop("met")


def firewall_blocklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest address blocks that cover every confirmed attacker and no other client.

    An attacker has a message that analysts now hold for an attack. The
    blocks are written as a feed that replaces the previous one.
    """
    messages = base.raw_messages(spark, tables_dir)
    confirmed = stored(latest_analyst_labels(spark, tables_dir).where("label = 1").select(*POSITION, "labelled_at"),
                       "confirmed")
    judged = parse_messages(messages.join(confirmed, POSITION, "left_semi").dropDuplicates(POSITION))
    attackers = stored(with_address_hex(judged.join(confirmed, POSITION), "client_ip", "address", strip=True)
                       .groupBy("address").agg(F.count(F.lit(1)).alias("confirmed"),
                                               F.max("labelled_at").alias("last_confirmed"))
                       .where("address IS NOT NULL"), "attackers")
    clients = stored(with_address_hex(parse_messages(messages).select("client_ip").distinct(), "client_ip", "address",
                                      strip=True).select("address").distinct(), "client-addresses")
    blocks = covering_blocks(attackers, clients.where("address IS NOT NULL").join(attackers, "address", "left_anti"))
    length = F.when(is_v4_mapped(F.col("first_address")), F.col("bits") - 96).otherwise(F.col("bits"))
    feed = standing_path(spark, "blocklist", tables_dir)
    (blocks.groupBy("first_address", "bits")
     .agg(F.count(F.lit(1)).alias("attackers"), F.sum("confirmed").alias("confirmed"),
          F.max("last_confirmed").alias("last_confirmed"))
     .select(F.concat_ws("/", address_text(F.col("first_address")), length).alias("network"),
             "attackers", "confirmed", "last_confirmed").write.mode("overwrite").parquet(feed))
    return spark.read.parquet(feed)
