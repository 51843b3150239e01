"""Unicode-aware character classes and digit folding for Spark regexes.

Log grammars are written with ``\\d``, ``\\w`` and ``\\s`` in their
Unicode sense: any decimal digit, any letter, number or underscore of any
script, any white space. Java's defaults are ASCII-only and its ``\\b``
and ``.`` differ in edge cases, so the classes are spelled out here from
their definitions. The same text works in Java and RE2 regexes.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _class_body(codepoints: list[int]) -> str:
    parts = []
    start = prev = None
    for cp in sorted(codepoints) + [None]:
        if start is not None and cp == prev + 1:
            prev = cp
            continue
        if start is not None:
            parts.append(f"\\x{{{start:x}}}" if start == prev
                         else f"\\x{{{start:x}}}-\\x{{{prev:x}}}")
        start = prev = cp
    return "".join(parts)


# White space: every code point that str.isspace() accepts.
_SPACE_BODY = _class_body([c for c in range(sys.maxunicode + 1)
                           if chr(c).isspace()])
SPACE = f"[{_SPACE_BODY}]"
NOT_SPACE = f"[^{_SPACE_BODY}]"

# Word characters: letters and numbers of any script, and the underscore.
WORD = r"[\p{L}\p{N}_]"
NOT_WORD = r"[^\p{L}\p{N}_]"

# Decimal digits of any script.
DIGIT = r"\p{Nd}"

# Any character but a line feed.
ANY = r"[^\n]"

# Decimal digits outside ASCII, with the ASCII digit of equal value.
_FOREIGN_DIGITS = [chr(c) for c in range(0x80, sys.maxunicode + 1)
                   if unicodedata.category(chr(c)) == "Nd"]
_FOREIGN_DIGIT_VALUES = "".join(str(unicodedata.decimal(d)) for d in _FOREIGN_DIGITS)
_FOREIGN_DIGIT_CHARS = "".join(_FOREIGN_DIGITS)


def ascii_digits(col: Column) -> Column:
    """Replace each decimal digit of another script by its ASCII digit."""
    return F.translate(col, _FOREIGN_DIGIT_CHARS, _FOREIGN_DIGIT_VALUES)


def whole_word(token: str) -> str:
    """Regex for ``token`` with no word character directly before or after."""
    return f"(?<!{WORD}){token}(?!{WORD})"
