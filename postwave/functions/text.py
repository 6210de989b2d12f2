"""Text expressions with the post stream's own rules.

Trimming follows the JVM ``String.trim`` rule (every character at or below
U+0020 is white space, U+00A0 is not); splitting follows ``String.split``
on a single space (trailing empty pieces are dropped).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set a JVM trim removes from both ends.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# A sentence: a run of characters other than the three end marks, then any
# run of end marks.
SENTENCE_PATTERN = r"[^.!?]+[.!?]*"

# A word: a maximal run of Unicode letters, apostrophes and hyphens.
WORD_PATTERN = r"[\p{L}'-]+"

# A mention: '@' then a maximal run of ASCII letters, digits and '_'.
MENTION_PATTERN = r"@([A-Za-z0-9_]+)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_trim(c: str | Column) -> Column:
    """Remove characters at or below U+0020 from both ends."""
    return F.btrim(col_(c), F.lit(TRIM_CHARS))


def is_blank(c: str | Column) -> Column:
    """True for null text or text that trims to nothing."""
    c = col_(c)
    return c.isNull() | (jvm_trim(c) == "")


def strip_newlines(c: str | Column) -> Column:
    """Delete every U+000A, joining the words around it; U+000D stays."""
    return F.replace(col_(c), F.lit("\n"), F.lit(""))


def utf16_length(c: str | Column) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(col_(c), "UTF-16BE")) / 2).cast("int")


def space_pieces(c: str | Column) -> Column:
    """Split at every U+0020 with the JVM rule: empty pieces between spaces
    are kept, trailing empty pieces are dropped, and an empty text is one
    empty piece.  Null stays null."""
    c = col_(c)
    without_trailing = F.regexp_replace(c, r" +\z", "")
    return (F.when(c == "", F.array(F.lit("")))
             .when(without_trailing == "", F.array().cast("array<string>"))
             .otherwise(F.split(without_trailing, " ", -1)))


def sentences(c: str | Column) -> Column:
    """Trimmed, non-empty sentences of a text, in order; null text gives null."""
    found = F.regexp_extract_all(col_(c), F.lit(SENTENCE_PATTERN), 0)
    trimmed = F.transform(found, jvm_trim)
    return F.filter(trimmed, lambda s: s != "")


def words(c: str | Column) -> Column:
    """Words of the lower-cased text."""
    return F.regexp_extract_all(F.lower(col_(c)), F.lit(WORD_PATTERN), 0)


def word_terms(c: str | Column) -> Column:
    """Words followed by every consecutive word pair joined by one space:
    the terms matched against a word list of words and two-word phrases."""
    return terms_of_words(words(c))


def terms_of_words(w: Column) -> Column:
    """:func:`word_terms` from an already computed word array; pass a column
    reference so the words are extracted once per row."""
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - 1, F.lit(1))),
        lambda i: F.concat(F.element_at(w, i), F.lit(" "), F.element_at(w, i + 1)),
    )
    pairs = F.when(F.size(w) >= 2, pairs).otherwise(F.array().cast("array<string>"))
    return F.concat(w, pairs)


def mentions(c: str | Column) -> Column:
    """Lower-cased handles mentioned in a text, one per occurrence."""
    return F.transform(F.regexp_extract_all(col_(c), F.lit(MENTION_PATTERN), 1), F.lower)


def bare_text(text: str) -> Column:
    """Lower-case text without links and mentions, its words parted by single spaces."""
    bare = F.regexp_replace(F.lower(F.col(text)), r"https?://[^\x00-\x20\xA0]*", "")
    return F.trim(F.regexp_replace(F.regexp_replace(bare, "@[a-z0-9_]+", ""), r"[\x00-\x20\xA0]+", " "))
