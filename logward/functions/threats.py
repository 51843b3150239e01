"""Threat flags: attack tokens in a request URL, as four 0/1 integers.

The flags are model features, not verdicts: short tokens fire inside
ordinary words (``details`` contains ``ls``). Matching is case-sensitive
on the lower-cased URL, so evasions such as ``%53ELECT`` (which decodes to
``Select``) are missed on purpose, to stay compatible with the classifier
trained on these features.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from logward.functions.text import whole_word

# SQL-injection tokens matched anywhere in the decoded URL.
SQL_TOKENS = ["--", "delete", "drop", "from", "insert", "select", "union",
              "update", "where"]
# SQL-injection tokens matched only as whole words.
SQL_WORDS = ["and", "or"]

# Cross-site-scripting tokens matched anywhere in the decoded URL.
XSS_TOKENS = ["<img", "<script>", "alert(", "javascript:", "onerror"]

# Shell-command tokens matched anywhere in the decoded URL.
CMD_TOKENS = [";", "&&", "||", "bash", "cat", "chmod", "chown", "cp", "curl",
              "ls", "mv", "nc", "ping", "rm", "sleep", "wget", "whoami"]
# Shell-command tokens matched only as whole words.
CMD_WORDS = ["sh"]

# Suspicious percent escapes matched in the URL as written (not decoded).
ENCODED_TOKENS = ["%22", "%23", "%24", "%26", "%27", "%2f", "%3b", "%3c",
                  "%3d", "%3e", "%5c", "%60", "%7c"]


def _flag(text: Column, tokens: list[str], words: list[str] = ()) -> Column:
    tests = [F.contains(text, F.lit(t)) for t in tokens]
    if words:
        tests.append(text.rlike("|".join(whole_word(w) for w in words)))
    hit = reduce(lambda a, b: a | b, tests)
    return F.coalesce(hit, F.lit(False)).cast("int")


def sql_flag(decoded_url: Column) -> Column:
    """1 when the decoded URL carries an SQL-injection token, else 0."""
    return _flag(decoded_url, SQL_TOKENS, SQL_WORDS)


def xss_flag(decoded_url: Column) -> Column:
    """1 when the decoded URL carries a cross-site-scripting token, else 0."""
    return _flag(decoded_url, XSS_TOKENS)


def cmd_flag(decoded_url: Column) -> Column:
    """1 when the decoded URL carries a shell-command token, else 0."""
    return _flag(decoded_url, CMD_TOKENS, CMD_WORDS)


def encoded_flag(url: Column) -> Column:
    """1 when the URL as written holds a suspicious percent escape, else 0."""
    return _flag(url, ENCODED_TOKENS)


def any_flag() -> Column:
    """True when any of the four flag columns is 1."""
    return ((F.col("has_sql_keyword") == 1) | (F.col("has_xss_keyword") == 1)
            | (F.col("has_cmd_keyword") == 1) | (F.col("has_encoded_char") == 1))
