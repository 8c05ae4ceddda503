"""Grouping spelling variants: rare words under the frequent word that they misspell.

Words one edit apart are found with an index of variable-length grams.  Frequent
short grams give way to longer ones, so no gram's list of words grows long.  Of a
word's grams, one edit leaves a known number untouched; a near word therefore has at
least one of the rarest others, and only those lists are read.  Words so short that
an edit may touch all their grams are compared by what is left of them when one
character is taken out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklex.llm.grams import LONGEST, SHORTEST, GramDictionary
from ranklex.llm.storage import stored

#: A gram enters the dictionary if so many words hold it; the most frequent ones, up to GRAMS, are taken.
GRAM_WORDS, GRAMS = 20, 20_000
WORD = "[A-Za-zÀ-ÿ]+"


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word) for every run of Latin letters, with A-Z as a-z.  Null texts have none."""
    found = docs.select(id_col, F.explode(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0))).alias("word"))
    return found.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _dictionary(words: DataFrame) -> GramDictionary:
    """The frequent grams of the words; at most GRAMS short strings reach the driver."""
    at = lambda n: F.transform(F.sequence(F.lit(1), F.length("word") - n + 1), lambda i: F.substring("word", i, F.lit(n)))
    grams = F.array_distinct(F.concat(*[F.when(F.length("word") >= n, at(n)).otherwise(F.array().cast("array<string>")) for n in range(SHORTEST + 1, LONGEST + 1)]))
    counted = words.select(F.explode(grams).alias("gram")).groupBy("gram").count().where(F.col("count") >= GRAM_WORDS)
    return GramDictionary([r.gram for r in counted.orderBy(F.desc("count"), "gram").limit(GRAMS).collect()])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): all pairs of distinct ``word`` values one inserted, deleted or replaced character apart, both ways round."""
    grams = _dictionary(words)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word in batch["word"]:
                places = grams.cut(word)
                kept = grams.kept(word, places)
                rows += [(word, word[a:b], a, len(places), kept) for a, b in places]
            yield pd.DataFrame(rows, columns=["word", "gram", "at", "n_grams", "kept"])

    cuts = stored(words.select("word").mapInPandas(cut, "word string, gram string, at int, n_grams int, kept int"), "word-grams")
    lists = cuts.groupBy("gram").agg(F.count("*").alias("frequency"))
    # A near word shares `kept` of the grams at least, so one of the n_grams - kept + 1 rarest.
    by_rarity = F.array_sort(F.collect_list(F.struct("frequency", "gram", "at")))
    probes = cuts.join(lists, "gram").where("kept > 0").groupBy("word", "n_grams", "kept").agg(by_rarity.alias("grams"))
    probes = probes.select("word", F.explode(F.slice("grams", F.lit(1), F.col("n_grams") - F.col("kept") + 1)).alias("g"))
    probes = probes.select(F.col("word").alias("a"), F.col("g.gram").alias("gram"), F.col("g.at").alias("at_a"))
    one_edit = F.levenshtein("a", "b", 1) == 1
    listed = cuts.select(F.col("word").alias("b"), "gram", F.col("at").alias("at_b"))
    found = probes.join(listed, "gram").where((F.abs(F.col("at_a") - F.col("at_b")) <= 1) & one_edit).select("a", "b")
    without = lambda w, i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w)))
    left = F.array_distinct(F.transform(F.sequence(F.lit(0), F.length("word")), lambda i: F.when(i == 0, F.col("word")).otherwise(without(F.col("word"), i))))
    few = cuts.where("kept <= 0").select("word").distinct().unionByName(words.select("word").where(F.length("word") < SHORTEST))
    few = stored(few.select("word", F.explode(left).alias("rest")), "word-rests")
    rest = few.select(F.col("word").alias("a"), "rest").join(few.select(F.col("word").alias("b"), "rest"), "rest").where(one_edit).select("a", "b")
    pairs = found.unionByName(rest)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p"))
    return both.select("p.word", "p.near").distinct()


def group_variants(occurrences: DataFrame, least_length: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent enough word.

    ``occurrences`` has one row per ``word`` in running text; null words do not
    count.  Words of at least ``least_length`` characters that occur ``least_count``
    times take part; ``n`` counts them.  A word's ``form`` is its most frequent near
    word (of equally frequent ones the first by code point) if that is ``factor``
    times as frequent, ``root`` the end of the chain of forms.
    """
    words = occurrences.groupBy("word").agg(F.count("*").alias("n")).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = stored(words, "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= F.col("n") * factor
    out = words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.n")).alias("form_n")
    )
    out = stored(out, "word-forms")
    roots = out.select("word", F.coalesce("form", "word").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    # Every form is `factor` times as frequent as the word before it, which bounds the chain; each round doubles the steps taken.
    for _ in range(ceil(log2(max(log(most, factor), 1))) + 1):
        roots = stored(roots, "word-roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root").select("word", F.col("next").alias("root"))
    return out.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
