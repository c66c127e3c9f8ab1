"""Text column expressions: normalization, splitting and blank-line tests.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Java regular expressions are used; their ``\\s`` class is the
ASCII whitespace set: space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters other than ASCII letters, digits and whitespace.  They are listed, as a negated class takes several
# times as long to match.
_NOT_KEPT = r"[\x00-\x08\x0E-\x1F!-/:-@\[-`{-\x{10FFFF}]+"
WHITESPACE = " \t\n\x0b\f\r"
# The same for ASCII bytes in Python: those to delete, and what the others turn into.
DELETED_BYTES = bytes(b for b in range(128) if not chr(b).isalnum() and chr(b) not in WHITESPACE)
NORMALIZED_BYTES = bytes(range(256)).lower().replace(b"\n", b" ")


def normalize_text_expr(text: Column) -> Column:
    """Normalize text the way the article cleaner does.

    In order: delete every character but ASCII letters, digits and
    whitespace (so ``well-known`` becomes ``wellknown`` and accented letters
    vanish); turn each run of line feeds into one space; strip whitespace at
    both ends; turn each run of spaces into one space; lower-case.  Tabs and
    carriage returns inside the text survive.  Null text becomes ``""``.
    """
    t = F.coalesce(text, F.lit(""))
    t = F.regexp_replace(t, _NOT_KEPT, "")
    t = F.regexp_replace(t, r"\n+", " ")
    t = F.btrim(t, F.lit(WHITESPACE))
    t = F.regexp_replace(t, r"  +", " ")
    return F.lower(t)


def split_items_expr(line: Column) -> Column:
    """Split a transaction line on single spaces into its distinct items.

    Empty pieces (from doubled, leading or trailing spaces) are dropped and a
    repeated item is kept once, at its first occurrence.  Items are otherwise
    untouched and case-sensitive.  A null or blank line gives an empty array.
    """
    pieces = F.split(F.coalesce(line, F.lit("")), " ")
    return F.array_distinct(F.filter(pieces, lambda x: x != ""))


def is_blank_expr(text: Column) -> Column:
    """True when a word-list line is empty or holds only whitespace."""
    return F.coalesce(text, F.lit("")).rlike(r"^\s*\z")


def is_token_shaped_expr(word: Column) -> Column:
    """True when a word could equal a normalized token.

    A normalized token is a non-empty run of ``a-z``, ``0-9``, tab, vertical
    tab, form feed and carriage return; anything else (spaces, capitals,
    punctuation, line feeds, non-ASCII) can never match one.
    """
    return F.coalesce(word, F.lit("")).rlike(r"^[a-z0-9\t\x0B\f\r]+\z")
