"""Row-at-a-time Python versions of the job's rules, used only as test oracles.

They follow the written rules with the standard library (``re``,
``urllib.parse``, ``ipaddress``, ``json``) and share no code with the
Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import ipaddress
import json
import re
import urllib.parse

LINE = re.compile(
    r'(\S+) - - \[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
    r'"(GET|POST|PUT|DELETE|HEAD|OPTIONS|PATCH)? ([^"]*?) HTTP/\d\.\d" '
    r'(\d{3}) (\d+|-) '
    r'"([^"]*|-)" '
    r'"([^"]*)"'
    r'(?:\s(.+))?'
)

INT64_MAX = 2**63 - 1


def decode(value: bytes | None):
    if value is None:
        return None, False
    try:
        return value.decode("utf-8"), True
    except UnicodeDecodeError:
        return value.decode("utf-8", "replace"), False


def unwrap(text: str) -> str:
    if text.startswith('"') and text.endswith('"'):
        text = text[1:-1]
    return text.replace('\\"', '"')


FIELDS = ["client_ip", "timestamp", "http_method", "url", "response_code", "response_size",
          "referrer", "user_agent", "extra_info"]
DEFAULTS = {"http_method": "UNKNOWN", "url": "UNKNOWN", "referrer": "UNKNOWN",
            "user_agent": "UNKNOWN", "extra_info": "NONE"}


def parse(text):
    """The nine fields of a line, or None if the line does not follow the grammar."""
    found = LINE.match(text)
    if found is None:
        return None
    row = dict(zip(FIELDS, found.groups(), strict=True))
    # A lone hyphen stands for "no referrer" and for a size of zero.
    if row["referrer"] == "-":
        row["referrer"] = None
    if row["response_size"] == "-":
        row["response_size"] = "0"
    for field, default in DEFAULTS.items():
        row[field] = row[field] or default
    for field in ("response_code", "response_size"):
        row[field] = int(row[field])
    if row["response_size"] > INT64_MAX:
        row["response_size"] = None
    return row


def normalize(url):
    """Character by character, so neither a word's end nor one letter's length matters."""
    return None if url is None else "".join(c.lower()[0] for c in url).strip(" ")


def category(code):
    c = 200 if code is None else code
    if 200 <= c <= 299:
        return "Success"
    if 400 <= c <= 499:
        return "Client Error"
    if 500 <= c <= 599:
        return "Server Error"
    return "Other"


def decode_url(url):
    if url is None:
        return None
    return urllib.parse.unquote_plus(url.lower())


def collapse_fffd(s):
    return None if s is None else re.sub("�+", "�", s)


# Tokens that raise a flag wherever they stand, and those that must be whole words.
SQL_TOKENS = ["--", "delete", "drop", "from", "insert", "select", "union", "update", "where"]
SQL_WORDS = ["or", "and"]
XSS_TOKENS = ["<script>", "onerror", "alert(", "<img", "javascript:"]
CMD_TOKENS = [";", "&&", "||", "bash", "cat", "chmod", "chown", "cp", "curl", "ls", "mv", "nc",
              "ping", "rm", "sleep", "wget", "whoami"]
CMD_WORDS = ["sh"]
ESCAPES = ["%27", "%3c", "%3e", "%3b", "%26", "%24", "%60", "%7c", "%22", "%23", "%2f", "%5c", "%3d"]


def raises(text, tokens, whole_words=()):
    """1 if the text has one of the tokens, or one of the words on its own, else 0."""
    words = re.split(r"\W+", text)
    return int(any(t in text for t in tokens) or any(w in words for w in whole_words))


def flags(url):
    """SQL, script and shell tokens are sought in the decoded URL, escapes in the URL as written."""
    decoded = decode_url(url) or ""
    return (raises(decoded, SQL_TOKENS, SQL_WORDS), raises(decoded, XSS_TOKENS),
            raises(decoded, CMD_TOKENS, CMD_WORDS), raises(url or "", ESCAPES))


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct",
          "Nov", "Dec"]


def event_time(ts):
    if ts is None or ts[3:6] not in MONTHS:
        return None
    try:
        t = dt.datetime.strptime(ts, "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def ip_value(text):
    """128-bit value of an address (IPv4 mapped), or None when invalid."""
    if text is None:
        return None
    try:
        a = ipaddress.ip_address(text)
    except ValueError:
        return None
    if isinstance(a, ipaddress.IPv6Address) and a.scope_id:
        return None
    if isinstance(a, ipaddress.IPv4Address):
        return int(ipaddress.IPv6Address("::ffff:" + str(a)))
    return int(a)


def network_range(cidr):
    try:
        n = ipaddress.ip_network(cidr, strict=True)
    except ValueError:
        return None
    if "/" not in cidr:
        return None
    first, last = int(n.network_address), int(n.broadcast_address)
    if n.version == 4:
        base = int(ipaddress.IPv6Address("::ffff:0.0.0.0"))
        first, last = base + first, base + last
    return n.version, first, last


def geo_label(client_ip, ranges):
    """``ranges``: sorted list of (first, last, city, country)."""
    v = ip_value(None if client_ip is None else client_ip.strip('"'))
    if v is None:
        return "Unknown"
    for first, last, city, country in ranges:
        if first <= v <= last:
            return f"{city or 'Unknown'}, {country or 'Unknown'}"
    return "Unknown"


def json_literal(text):
    out = ['"']
    short = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t",
             "\b": "\\b", "\f": "\\f"}
    for ch in text:
        if ch in short:
            out.append(short[ch])
        elif 0x20 <= ord(ch) <= 0x7E:
            out.append(ch)
        else:
            data = ch.encode("utf-16-be")
            for i in range(0, len(data), 2):
                out.append("\\u%04x" % int.from_bytes(data[i:i + 2], "big"))
    out.append('"')
    return "".join(out)


def record_fields(payload):
    try:
        obj = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k in ["client_ip", "timestamp", "http_method", "url", "referrer",
              "user_agent", "extra_info"]:
        v = obj.get(k)
        out[k] = v if isinstance(v, str) else None
    for k, hi in [("response_code", 2**31 - 1), ("response_size", INT64_MAX)]:
        v = obj.get(k)
        ok = isinstance(v, int) and not isinstance(v, bool) and -hi - 1 <= v <= hi
        out[k] = v if ok else None
    return out
