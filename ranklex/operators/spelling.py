"""The nearest known word for every unknown one, by edit distance.

No word is compared with all others.  Two words at most two edits apart share
at least one *key*, and only words with a common key are compared:

* of a known word of up to eight characters, the keys are the word with at most
  two characters taken out; the unknown word has the same kind of keys;
* a longer known word is cut into three segments.  Two edits leave one of them
  whole, shifted by no more than the edits before it, so the unknown word's keys
  are its pieces at those places, for every length that the known word may have.

Keys are 64-bit hashes; a chance collision only costs one comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
SHORT = 8
#: (how much longer the unknown word is, how far a whole segment moved) within two edits.
ALIGNMENTS = [
    (extra, shift)
    for extra in range(-MOST_EDITS, MOST_EDITS + 1)
    for shift in range(-MOST_EDITS, MOST_EDITS + 1)
    if abs(shift) + abs(extra - shift) <= MOST_EDITS
]


def _shortened(word: Column) -> Column:
    """Keys of a short word: itself, and all that is left when one or two characters are taken out."""
    at = F.sequence(F.lit(1), F.length(word))
    without = lambda i, j: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, j - i - 1), F.substring(word, j + 1, F.length(word))
    )
    left = F.flatten(F.transform(at, lambda i: F.transform(F.filter(at, lambda j: j >= i), lambda j: without(i, j))))
    return F.array_distinct(F.transform(F.array_append(left, word), lambda x: F.xxhash64(x)))


def _segment(word: Column, length: Column, part: int, shift: int = 0) -> Column:
    """Key of the part (0, 1 or 2) that a known word of ``length`` would have ``shift`` places further on in ``word``."""
    first, end = F.floor(length * part / 3), F.floor(length * (part + 1) / 3)
    piece = F.substring(word, (first + shift + 1).cast("int"), (end - first).cast("int"))
    inside = (first + shift >= 0) & (end + shift <= F.length(word))
    return F.when(inside, F.xxhash64(length.cast("int"), F.lit(part), piece))


def _known_keys(word: Column) -> Column:
    n = F.length(word)
    return F.when(n <= SHORT, _shortened(word)).otherwise(F.array(*[_segment(word, n, part) for part in range(3)]))


def _unknown_keys(word: Column) -> Column:
    n = F.length(word)
    segments = [
        F.when(n - extra > SHORT, _segment(word, n - extra, part, shift)) for extra, shift in ALIGNMENTS for part in range(3)
    ]
    short = F.when(n <= SHORT + MOST_EDITS, _shortened(word)).otherwise(F.array().cast("array<bigint>"))
    return F.concat(short, F.array_compact(F.array(*segments)))


def nearest_words(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """(term, suggestion, distance, doc_freq): the known word nearest to each unknown one.

    ``unknown`` has ``term``, ``known`` has ``term`` and ``doc_freq``.  A known
    word counts if it is at most two insertions, deletions or replacements of
    characters away, and fewer than half the unknown word's length.  Ties go to
    the higher ``doc_freq``, then to the word that sorts first.
    """
    allowed = F.least(F.lit(MOST_EDITS), F.floor((F.length("term") - 1) / 2))
    sought = unknown.select("term", allowed.alias("allowed")).where("allowed > 0")
    sought = sought.withColumn("key", F.explode(_unknown_keys(F.col("term"))))
    words = known.select(F.col("term").alias("word"), "doc_freq", F.explode(_known_keys(F.col("term"))).alias("key"))
    distance = F.levenshtein("term", "word", MOST_EDITS)
    near = sought.join(words, "key").withColumn("distance", distance).where("distance > 0 and distance <= allowed")
    best = near.groupBy("term").agg(F.min(F.struct("distance", (-F.col("doc_freq")).alias("rarity"), "word")).alias("best"))
    return best.select("term", F.col("best.word").alias("suggestion"), "best.distance", (-F.col("best.rarity")).alias("doc_freq"))
