"""IP addresses as fixed-width text, built from Spark built-ins.

Spark has no address type, so both families are written as the 32
lower-case hex digits of a 128-bit address, with IPv4 mapped into
``::ffff:0:0/96``. Text order is then address order, which lets a range
lookup compare plain strings. Invalid addresses give null.

Validation follows the usual strict rules: IPv4 is four decimal parts 0
to 255 without leading zeros; IPv6 is up to eight groups of one to four
hex digits, at most one ``::`` standing for at least one group, and an
optional dotted IPv4 tail; zone suffixes are not accepted.

Everything is plain built-in string and regex functions, so the
expression compiles into generated code and stays small to plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hex prefix of the IPv4-mapped block ::ffff:0:0/96.
V4_MAPPED_PREFIX = "00000000000000000000ffff"

# One decimal part of an IPv4 address: 0 to 255, no leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_V4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
_H = "[0-9a-f]{1,4}"
# Eight hex groups, or fewer with one "::" standing for at least one group.
_V6 = ("^(?:"
       rf"(?:{_H}:){{7}}{_H}"
       rf"|(?:{_H}:){{1,7}}:"
       rf"|(?:{_H}:){{1,6}}:{_H}"
       rf"|(?:{_H}:){{1,5}}(?::{_H}){{1,2}}"
       rf"|(?:{_H}:){{1,4}}(?::{_H}){{1,3}}"
       rf"|(?:{_H}:){{1,3}}(?::{_H}){{1,4}}"
       rf"|(?:{_H}:){{1,2}}(?::{_H}){{1,5}}"
       rf"|{_H}:(?::{_H}){{1,6}}"
       rf"|:(?:(?::{_H}){{1,7}}|:)"
       r")\z")


def v4_hex(text: Column) -> Column:
    """Eight hex digits of a dotted IPv4 address, or null when invalid."""
    digits = F.concat(*[F.lpad(F.lower(F.hex(F.split_part(text, F.lit("."), F.lit(i))
                                             .cast("int"))), 2, "0")
                        for i in range(1, 5)])
    return F.when(F.coalesce(text.rlike(_V4), F.lit(False)), digits)


def _v6_hex(s: Column) -> Column:
    """32 hex digits of a lower-case IPv6 text, or null when invalid."""
    # A dotted IPv4 tail becomes two hex groups first.
    tail = F.regexp_extract(s, "([^:]*)$", 1)
    tail_hex = v4_hex(tail)
    body = F.when(F.contains(s, F.lit(".")), F.concat(
        F.regexp_replace(s, "[^:]*$", ""), F.substring(tail_hex, 1, 4), F.lit(":"),
        F.substring(tail_hex, 5, 4))).otherwise(s)
    # "::" becomes as many zero groups as are missing from eight.
    missing = 8 - F.size(F.regexp_extract_all(body, F.lit("([0-9a-f]+)"), 1))
    expanded = F.btrim(F.replace(body, F.lit("::"),
                                 F.concat(F.lit(":"), F.repeat(F.lit("0:"), missing))),
                       F.lit(":"))
    padded = F.concat(F.lit(":"), expanded, F.lit(":"))
    for width, zeros in ((1, "000"), (2, "00"), (3, "0")):
        padded = F.regexp_replace(padded, f":(?=[0-9a-f]{{{width}}}:)", f":{zeros}")
    return F.when(F.coalesce(body.rlike(_V6), F.lit(False)),
                  F.replace(padded, F.lit(":"), F.lit("")))


def address_hex(address: Column) -> Column:
    """The 128-bit address as 32 hex digits (IPv4 mapped), null when invalid."""
    s = F.lower(address)
    return F.when(F.contains(s, F.lit(":")), _v6_hex(s)).otherwise(
        F.concat(F.lit(V4_MAPPED_PREFIX), v4_hex(s)))


def with_address_hex(df: DataFrame, address_col: str, out_col: str,
                     strip: bool = False) -> DataFrame:
    """Add ``out_col``: the address in ``address_col`` as 32 hex digits.

    With ``strip`` double quotes are first removed from both ends.
    """
    src = F.col(address_col)
    if strip:
        src = strip_quotes(src)
    return df.withColumn(out_col, address_hex(src))


def strip_quotes(address: Column) -> Column:
    """Remove double quotes from both ends of an address."""
    return F.btrim(address, F.lit('"'))


def is_v4_mapped(hex_address: Column) -> Column:
    """True when a 32-digit address lies in the IPv4-mapped block."""
    return F.startswith(hex_address, F.lit(V4_MAPPED_PREFIX))


def address_text(hex_address: Column) -> Column:
    """The usual text of a 32-digit address: dotted decimal for IPv4, for IPv6
    lower case without leading zeros, the longest run of zero groups as ``::``."""
    v4 = F.concat_ws(".", *[F.conv(F.substring(hex_address, k, 2), 16, 10) for k in range(25, 33, 2)])
    groups = F.concat_ws(":", *[F.regexp_replace(F.substring(hex_address, k, 4), "^0{1,3}", "")
                                for k in range(1, 33, 4)])
    v6 = groups
    for zeros in range(2, 9):  # the longest run is tested first, as each step wraps the last
        run = f"^(.*?)(?:^|:)0(?::0){{{zeros - 1}}}(?::|$)(.*)$"
        v6 = F.when(groups.rlike(run), F.regexp_replace(groups, run, "$1::$2")).otherwise(v6)
    return F.when(is_v4_mapped(hex_address), v4).otherwise(v6)
