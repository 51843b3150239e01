"""Geolocation: CIDR networks to address ranges, and a tiered range join.

Spark plans a pure range condition (``addr BETWEEN lo AND hi``) as a
nested loop. Adding an equality on a bucket (a fixed-width prefix of the
128-bit address) turns it into a hash join on the bucket with the range
as a residual condition.

A single bucket width would have to copy a wide network into every bucket
it covers (an IPv6 /32 into 65,536 buckets of /48), so the table could
grow without bound. Instead the bucket widths form tiers: each network is
placed once, in the widest-bucket tier whose width does not exceed its
prefix length, keyed by its own prefix at that width. A request probes
each non-empty tier with its address cut to that tier's width (one
hash-join per tier, each broadcast or shuffled after its size is
counted). Networks do not overlap, so at most one tier matches and the
row count is unchanged.

Inside a bucket of tier width ``w`` with next finer tier ``w'`` there are
at most ``2**(w' - w)`` networks, the candidates a probe compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logward.functions.ipaddr import address_hex, with_address_hex
from logward.sources.tables import stored

# Bucket widths in bits of the 128-bit address, finest first. IPv4 networks
# (mapped at bit 96) use 96-120, IPv6 networks the rest; only tiers that
# hold networks are joined.
DEFAULT_TIER_BITS = (120, 112, 104, 96, 64, 56, 48, 40, 32, 24, 16, 8, 0)
# A tier of up to this many networks is sent to every executor, where it takes
# about 150 MB. A larger one is left to Spark, which may shuffle the requests.
BROADCAST_NETWORKS = 1_000_000


def _pow2(bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bits)


def _chunks(hex_address: Column) -> list[Column]:
    return [F.conv(F.substring(hex_address, 8 * i + 1, 8), 16, 10).cast("bigint")
            for i in range(4)]


def _last_and_check(first: Column, plen128: Column) -> Column:
    """Struct of the last address of the block and whether host bits are clear."""
    host_ok = F.lit(True)
    last_parts = []
    for i, chunk in enumerate(_chunks(first)):
        net_bits = F.least(F.greatest(plen128 - 32 * i, F.lit(0)), F.lit(32))
        host_mask = _pow2(32 - net_bits) - 1
        host_ok = host_ok & ((chunk.bitwiseAND(host_mask)) == 0)
        last_parts.append(F.lpad(F.lower(F.hex(chunk.bitwiseOR(host_mask))), 8, "0"))
    return F.struct(F.concat(*last_parts).alias("last"), host_ok.alias("ok"))


def geo_ranges(networks: DataFrame) -> DataFrame:
    """One row per valid CIDR block: family and first/last address as text.

    Addresses are 32 lower-case hex digits of the 128-bit address (IPv4
    mapped into ``::ffff:0:0/96``). Blocks with host bits set, malformed
    addresses or prefix lengths out of range give no row.
    """
    net = F.col("network")
    addr_text = F.substring_index(net, "/", 1)
    plen = F.substring_index(net, "/", -1).try_cast("int")
    family = F.when(F.contains(addr_text, F.lit(":")), F.lit(6)).otherwise(F.lit(4))
    plen128 = F.when(family == 4, plen + 96).otherwise(plen)
    max_len = F.when(family == 4, F.lit(32)).otherwise(F.lit(128))

    first = F.col("_first")
    checked = _last_and_check(first, plen128)
    valid = (net.rlike("^[^/]+/[0-9]{1,3}$") & first.isNotNull()
             & plen.between(F.lit(0), max_len) & checked["ok"])
    row = F.struct(net.alias("network"), family.alias("family"),
                   first.alias("first_address"), checked["last"].alias("last_address"),
                   F.col("city").alias("city"), F.col("country").alias("country"),
                   F.coalesce(valid, F.lit(False)).alias("valid"))
    # Zero or one output row per network, emitted by a generator: a filter
    # here would be pushed below the address parsing and copy it into the
    # condition once per reference.
    kept = F.filter(F.array(row), lambda r: r["valid"])
    return (networks.withColumn("_first", address_hex(addr_text))
            .select(F.inline(kept))
            .drop("valid"))


def _check_tiers(tier_bits) -> tuple[int, ...]:
    tiers = tuple(tier_bits)
    if (not tiers or tiers[-1] != 0 or list(tiers) != sorted(set(tiers), reverse=True)
            or any(w % 4 or not 0 <= w <= 128 for w in tiers)):
        raise ValueError("tier_bits must be distinct multiples of 4 from at most 128 "
                         "down to 0, in descending order")
    return tiers


def address_bucket(hex_address: Column, bits: int) -> Column:
    """Bucket key of a 32-digit address: its first ``bits`` bits as hex text."""
    return F.substring(hex_address, 1, bits // 4)


def tiered_ranges(ranges: DataFrame, tier_bits=DEFAULT_TIER_BITS) -> DataFrame:
    """Each range once, with its tier index and bucket key in that tier."""
    tiers = _check_tiers(tier_bits)
    first = F.col("first_address")
    # First XOR last has exactly the host bits set.
    xor_chunks = {f"_x{i}": a.bitwiseXOR(b) for i, (a, b) in
                  enumerate(zip(_chunks(first), _chunks(F.col("last_address"))))}
    plen = 128 - sum(F.bit_count(F.col(f"_x{i}")) for i in range(4))
    fits = [F.col("_plen") >= w for w in tiers]
    tier = F.when(fits[0], F.lit(0))
    bucket = F.when(fits[0], address_bucket(first, tiers[0]))
    for i, w in enumerate(tiers[1:], 1):
        tier = tier.when(fits[i], F.lit(i))
        bucket = bucket.when(fits[i], address_bucket(first, w))
    return (ranges.withColumns(xor_chunks)
            .withColumn("_plen", plen)
            .select(tier.alias("tier"), bucket.alias("bucket"), "first_address",
                    "last_address", "city", "country"))


def _label(city: Column, country: Column) -> Column:
    def name(c: Column) -> Column:
        return F.coalesce(F.nullif(c, F.lit("")), F.lit("Unknown"))
    return F.concat(name(city), F.lit(", "), name(country))


def _short_ranges(ranges: DataFrame) -> DataFrame:
    """Tiered ranges with their label, and of both addresses only the digits after the bucket."""
    rest = lambda address: F.substring(address, F.length("bucket") + 1, F.lit(32))
    return ranges.select("tier", "bucket", rest(F.col("first_address")).alias("first"),
                         rest(F.col("last_address")).alias("last"), _label(F.col("city"), F.col("country")).alias("label"))


def geo_lookup(df: DataFrame, ranges: DataFrame, address_col: str = "client_ip",
               tier_bits=DEFAULT_TIER_BITS) -> DataFrame:
    """Add ``geo_location``: ``City, Country`` of the client's network.

    Quotes are stripped from both ends of the address. A missing name
    reads ``Unknown``; an address that is malformed, a host name, null or
    outside every network gets the single word ``Unknown``. Every input
    row is kept, once. ``ranges`` is the output of ``geo_ranges``.

    Each tier's table is stored and counted. Up to ``BROADCAST_NETWORKS`` it is
    broadcast, as moving every request costs far more; beyond, both sides are
    shuffled on the bucket and adaptive execution splits hot buckets, unless
    the table is under Spark's byte threshold. A stored range holds only the
    digits that follow its bucket and the finished label: streams send the
    tables to every executor again on each micro-batch.
    """
    tiers = _check_tiers(tier_bits)
    # Stored once: streams do not parse the networks again on every micro-batch.
    table = stored(_short_ranges(tiered_ranges(ranges, tiers)), "geo-tiers", partition_by="tier")
    held = sorted(table.groupBy("tier").count().collect())
    probe = with_address_hex(df, address_col, "__geo_addr", strip=True)
    labels = []
    for i, networks in held:
        part = table.where(F.col("tier") == i).select(
            *[F.col(name).alias(f"__geo_{name}{i}") for name in ("bucket", "first", "last", "label")])
        probe = probe.withColumn(f"__geo_key{i}", address_bucket(F.col("__geo_addr"), tiers[i]))
        rest = F.substring("__geo_addr", tiers[i] // 4 + 1, 32)
        cond = ((F.col(f"__geo_key{i}") == F.col(f"__geo_bucket{i}"))
                & rest.between(F.col(f"__geo_first{i}"), F.col(f"__geo_last{i}")))
        probe = probe.join(F.broadcast(part) if networks <= BROADCAST_NETWORKS else part, cond, "left")
        labels.append(F.col(f"__geo_label{i}"))
    label = F.coalesce(*labels, F.lit("Unknown"))
    return probe.select(*[F.col(c) for c in df.columns], label.alias("geo_location"))
