"""Column expressions that read combined-format access-log lines.

A line looks like::

    client - - [dd/Mon/yyyy:HH:mm:ss +zzzz] "VERB target HTTP/x.y" status size "referrer" "agent" extra

The grammar is matched from the start of the text (its end is free) with
one regular expression; each field is then taken from its group. All work
stays in JVM built-ins, so it runs inside whole-stage code generation and
is shared by batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logward.functions.text import ANY, DIGIT, NOT_SPACE, SPACE, WORD, ascii_digits

# HTTP methods the grammar accepts, upper case only.
VERBS = ["GET", "POST", "PUT", "DELETE", "HEAD", "OPTIONS", "PATCH"]

# English month abbreviations accepted in the time field.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep",
          "Oct", "Nov", "Dec"]

D = DIGIT
LINE_PATTERN = (
    f"^({NOT_SPACE}+) - - "
    f"\\[({D}{{2}}/{WORD}{{3}}/{D}{{4}}:{D}{{2}}:{D}{{2}}:{D}{{2}} [+-]{D}{{4}})\\] "
    f"\"({'|'.join(VERBS)})? ([^\"]*?) HTTP/{D}\\.{D}\" "
    f"({D}{{3}}) ({D}+|-) "
    f"\"([^\"]*|-)\" "
    f"\"([^\"]*)\""
    f"(?:{SPACE}({ANY}+))?"
)

# The same fields in lines that LINE_PATTERN rejects: leading white space, any
# verb or user, HTTP/2, and the common format, which has no referrer or agent.
LENIENT_PATTERN = (
    f"^{SPACE}*({NOT_SPACE}+) {NOT_SPACE}+ {NOT_SPACE}+ "
    f"\\[({D}{{2}}/{WORD}{{3}}/{D}{{4}}:{D}{{2}}:{D}{{2}}:{D}{{2}} [+-]{D}{{4}})\\] "
    f"\"([A-Za-z]*) ([^\"]*?) HTTP/{D}(?:\\.{D})?\" "
    f"({D}{{3}}) ({D}+|-)"
    f"(?: \"([^\"]*)\" \"([^\"]*)\"(?:{SPACE}({ANY}+))?)?"
)

# Group numbers of the fields in both patterns.
GROUPS = {"client_ip": 1, "timestamp": 2, "http_method": 3, "url": 4,
          "response_code": 5, "response_size": 6, "referrer": 7,
          "user_agent": 8, "extra_info": 9}


def unwrap_envelope(text: Column) -> Column:
    """Undo the producer's JSON-string envelope as far as the job does.

    A text that starts and ends with a double quote loses those two
    characters (a lone quote becomes empty); then every backslash-quote
    pair becomes a quote. Other escapes are left as written.
    """
    wrapped = text.startswith('"') & text.endswith('"')
    inner = F.substring(text, F.lit(2), F.greatest(F.length(text) - 2, F.lit(0)))
    unwrapped = F.when(wrapped, inner).otherwise(text)
    return F.replace(unwrapped, F.lit('\\"'), F.lit('"'))


def matches_line(text: Column, pattern: str = LINE_PATTERN) -> Column:
    """True when the text matches the line grammar; null text gives false."""
    return F.coalesce(text.rlike(pattern), F.lit(False))


# Separator of the groups in one extraction pass. A quote followed by a
# line feed cannot occur inside any group: the client token holds no white
# space, target, referrer and agent hold no quote, trailing text no line feed.
_SEP = '"\n'
_REPLACEMENT = _SEP.join(f"${i}" for i in range(1, 10))


def line_parts(text: Column, pattern: str = LINE_PATTERN) -> Column:
    """Array of the nine group texts of a line (empty when a group is absent)."""
    # The line pattern, then the rest of the text; or, failing that, any text
    # (every group then empty). Replacing the whole text by the groups joined
    # with _SEP extracts all nine fields with one regex pass.
    capture = "^(?:" + pattern[1:] + r"[\s\S]*|[\s\S]*)"
    return F.split(F.regexp_replace(text, capture, _REPLACEMENT), _SEP, -1)


def line_fields(parts: Column) -> dict[str, Column]:
    """The nine request fields from ``line_parts``, with the job's defaults.

    Only meaningful on rows where ``matches_line`` is true. A missing
    method or empty target becomes ``UNKNOWN``; a size of ``-`` becomes 0
    and one beyond the bigint range null; an empty or ``-`` referrer and
    an empty agent become ``UNKNOWN``; absent trailing text becomes ``NONE``.
    """
    def group(name: str) -> Column:
        return F.get(parts, GROUPS[name] - 1)
    method, url, size = group("http_method"), group("url"), group("response_size")
    referrer, agent, extra = group("referrer"), group("user_agent"), group("extra_info")
    return {
        "client_ip": group("client_ip"),
        "timestamp": group("timestamp"),
        "http_method": F.when(method == "", F.lit("UNKNOWN")).otherwise(method),
        "url": F.when(url == "", F.lit("UNKNOWN")).otherwise(url),
        "response_code": ascii_digits(group("response_code")).try_cast("int"),
        "response_size": F.when(size == "-", F.lit(0).cast("bigint"))
                          .otherwise(ascii_digits(size).try_cast("bigint")),
        "referrer": F.when((referrer == "") | (referrer == "-"), F.lit("UNKNOWN"))
                     .otherwise(referrer),
        "user_agent": F.when(agent == "", F.lit("UNKNOWN")).otherwise(agent),
        "extra_info": F.when(extra == "", F.lit("NONE")).otherwise(extra),
    }


def event_time(timestamp: Column) -> Column:
    """The UTC instant of a log time text ``dd/Mon/yyyy:HH:mm:ss +zzzz``.

    Months must be one of the twelve English abbreviations with a capital
    first letter; impossible dates and out-of-range fields give null.
    """
    month = F.substring(timestamp, 4, 3)
    parsed = F.try_to_timestamp(timestamp, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    return F.when(month.isin(MONTHS), parsed).cast("timestamp")
