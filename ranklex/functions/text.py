"""Column expressions for turning text into terms.

One rule tokenizes documents and queries alike, so a query term matches an
index term exactly when they are the same string after normalization.

A term is either a *word* (letters, decimal digits and ``_``, with combining
marks allowed after the first character) or a *punctuation run*: the text
between two words with control characters and spaces (U+0000 to U+0020) cut
from both ends, inner spaces kept.  Punctuation runs are searchable terms,
so ``quill-race`` gives ``quill``, ``-`` and ``race``.  No term spans a CR or
LF, so a multi-line text tokenizes exactly like its lines one by one.

Everything here is a built-in Spark expression: the regular expression runs
inside the JVM and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The term pattern (Java regex syntax; RE2 accepts it unchanged).
TERM_PATTERN = (
    r"[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*"
    r"|[^\p{L}\p{Nd}_\x00-\x20](?:[^\p{L}\p{Nd}_\r\n]*[^\p{L}\p{Nd}_\x00-\x20])?"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(text: str | Column) -> Column:
    """Lower-case ``text`` and turn every TAB into one space; NULL stays NULL."""
    return F.translate(F.lower(_col(text)), "\t", " ")


def terms_of_normalized(text: str | Column) -> Column:
    """Array of the terms of an already normalized text (NULL for NULL)."""
    return F.regexp_extract_all(_col(text), F.lit(TERM_PATTERN), 0)


def terms(text: str | Column) -> Column:
    """Array of the terms of raw ``text``, in order, repeats kept."""
    return terms_of_normalized(normalized(text))


def term_form(text: str | Column) -> Column:
    """The sorted term array of a query: its case- and spacing-free form.

    Two queries with the same multiset of terms share a form and therefore
    every score; NULL and blank queries have the empty form.
    """
    return F.array_sort(F.coalesce(terms(text), F.array().cast("array<string>")))
