"""Text cleaning and tokenizing as Java-regex Column expressions (Spark's regex engine).

The cleaners keep a fixed set of characters and either blank out or delete every other one.
Patterns are written for Java's regex engine, which matches a character outside the Basic
Multilingual Plane (an emoji) as one character, so it is replaced by one space.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hangul syllables U+AC00 to U+D7A3, kept by every cleaner.
HANGUL_SYLLABLES = "가-힣"

# ASCII characters every cleaner keeps: digits, letters, and ASCII whitespace (space, tab,
# LF, VT, FF, CR).
KEPT_ASCII_CORE = string.digits + string.ascii_letters + " \t\n\x0b\f\r"

# Extra characters kept by the word counts that keep the underscore.
KEEP_UNDERSCORE = "_"

# ASCII characters kept by the character count: digits, letters, space, tab, VT and FF, plus
# '_', '!', '?' and '.'. CR and LF are not kept.
CHAR_COUNT_KEPT_ASCII = string.digits + string.ascii_letters + " \t\x0b\f" + "_!?."

# Word separators: space, tab, LF, CR and FF. VT and no-break space are not separators.
WORD_SEPARATORS = r"[ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def special_pattern_for(kept_ascii: str) -> str:
    """Regex matching one character outside a kept set made of the Hangul syllables and the
    ASCII characters ``kept_ascii``: a non-ASCII character other than a Hangul syllable, or
    an ASCII character not kept.

    It is written as a class of two ranges or'ed with a class of single ASCII characters
    (built from the rule over all 128 of them), because Java's regex engine tests those
    several times faster than one negated class of many ranges."""
    specials = "".join(f"\\x{c:02X}" for c in range(128) if chr(c) not in kept_ascii)
    return f"[^\\x00-\\x7F{HANGUL_SYLLABLES}]|[{specials}]"


def special_pattern(keep: str = "") -> str:
    """Regex matching one character that the cleaners treat as special; ``keep`` lists
    extra ASCII characters to keep."""
    return special_pattern_for(KEPT_ASCII_CORE + keep)


def blank_special(text: Column | str, keep: str = KEEP_UNDERSCORE) -> Column:
    """Replaces each special character by one space, so its neighbours become two words."""
    return F.regexp_replace(_col(text), special_pattern(keep), " ")


def strip_special(text: Column | str, keep: str = KEEP_UNDERSCORE) -> Column:
    """Deletes each special character, so "don't" becomes "dont"."""
    return F.regexp_replace(_col(text), special_pattern(keep), "")


def words(text: Column | str) -> Column:
    """ARRAY<STRING> of the maximal runs of non-separator characters, with no empty words.
    NULL text gives a NULL array, which adds nothing once exploded."""
    return F.array_remove(F.split(_col(text), WORD_SEPARATORS, -1), "")


def char_count_kept(text: Column | str) -> Column:
    """The text with every character outside the character count's kept set deleted."""
    return F.regexp_replace(_col(text), special_pattern_for(CHAR_COUNT_KEPT_ASCII), "")


def code_points(text: Column | str) -> Column:
    """ARRAY<STRING> of the Unicode code points of the text (an emoji is one element). Spark
    splits at the empty pattern by code point; the one empty element of empty text is
    removed."""
    return F.array_remove(F.split(_col(text), "", -1), "")
