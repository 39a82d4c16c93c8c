"""Character classes, white-space stripping and hashtag extraction as column expressions.

Spark's regular expressions are Java's. Java's ``\\w`` and ``\\s`` are ASCII only, so the
classes are spelled out: a word character is a Unicode letter, a Unicode number or
``_``; white space is the 29 code points of Python's ``str.isspace``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: Unicode letters, Unicode numbers and the underscore.
WORD = r"[\p{L}\p{N}_]"

# White space: tab, line feed, vertical tab, form feed, carriage return,
# U+001C to U+001F, U+0085 and the categories Zs, Zl and Zp.
SPACE = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"

# The same 29 white-space code points as literal characters, for btrim.
SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A hashtag is '#' directly followed by the longest run of word characters.
TAG = "#(" + WORD + "++)"

# A tag together with the white space directly before it. The look-behind starts a
# match only at the beginning of a white-space run, and the possessive quantifiers
# never back-track, so long runs of white space cost linear time.
TAG_WITH_SPACE = "(?<!" + SPACE + ")" + SPACE + "*+#" + WORD + "++"


def strip(col: Column) -> Column:
    """Remove white space (as defined above) from both ends."""
    return F.btrim(col, F.lit(SPACE_CHARS))


def is_blank(col: Column) -> Column:
    """True when the text is null, empty, or only white space."""
    return F.coalesce(strip(col), F.lit("")) == ""


def task_text(title: Column, notes: Column) -> Column:
    """The text the producer parses: title, a space, then notes; null counts as empty."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(notes, F.lit("")))


def hashtags(text: Column) -> Column:
    """Tags in order of appearance, each lower-cased on its own, duplicates kept."""
    raw = F.regexp_extract_all(text, F.lit(TAG), 1)
    return F.transform(raw, lambda t: F.lower(t))


def first_tag(tags: Column) -> Column:
    """The first tag, or null for none (safe under ANSI mode)."""
    return F.get(tags, 0)


def without_tags(text: Column) -> Column:
    """The text with every tag and the white space before it removed, then stripped."""
    return strip(F.regexp_replace(text, F.lit(TAG_WITH_SPACE), F.lit("")))
