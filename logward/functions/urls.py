"""URL normalisation and lenient percent-decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_url(url: Column) -> Column:
    """Lower-case the URL and remove leading and trailing U+0020 spaces.

    Each character is mapped to its simple lower-case form; the two that
    full lower-casing treats otherwise (dotted I, final sigma) are mapped
    first. Tabs and other white space stay; nothing is decoded.
    """
    return F.btrim(F.lower(F.translate(url, "\u0130\u03a3", "i\u03c3")), F.lit(" "))


# A percent sign that does not start a two-hex-digit escape.
STRAY_PERCENT = "%(?![0-9a-fA-F]{2})"


def decode_url(url: Column) -> Column:
    """Decode ``+`` and ``%xx`` escapes once, never failing.

    The URL is lower-cased first. A ``%`` that does not start a valid
    escape is kept as written (it is escaped as ``%25`` before decoding);
    byte sequences that are not UTF-8 become U+FFFD. Double encoding is
    undone only once, so ``%2527`` gives ``%27``.
    """
    protected = F.regexp_replace(F.lower(url), STRAY_PERCENT, "%25")
    return F.try_url_decode(protected)
