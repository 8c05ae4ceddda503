"""Words that stand side by side more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklex.functions.text import terms
from ranklex.operators.phrases import neighbours
from ranklex.sources.workspace import stored_table

#: The log-likelihood ratio that chance exceeds once in a thousand pairs.
LEAST_SCORE = 10.83


def log_likelihood_ratio(both: Column, first: Column, second: Column, n: Column) -> Column:
    """2 * sum of O * ln(O / E) over the table 'this first word or another' by 'this second word or another'."""
    cells = [
        (both, first, second),
        (first - both, first, n - second),
        (second - both, n - first, second),
        (n - first - second + both, n - first, n - second),
    ]
    return 2 * sum((F.when(o > 0, o * F.ln(o * n / (row.cast("double") * column))).otherwise(0.0) for o, row, column in cells), F.lit(0.0))


def word_collocations(corpus: DataFrame, text_col: str = "line", least_score: float = LEAST_SCORE) -> DataFrame:
    """(first, second, pair_count, first_count, second_count, score) of every telling pair of words.

    A pair is two words with no other term between them in one row of ``text_col``;
    words begin with a letter.  Pairs that occur once never count as telling.
    """
    lines = corpus.select(terms(text_col).alias("terms")).where(F.size("terms") >= 2)
    pairs = lines.select(F.explode(neighbours("terms")).alias("pair"))
    pairs = pairs.where(F.col("pair").rlike(r"^\p{L}[^\n]*\n\p{L}")).groupBy("pair").agg(F.count("*").alias("pair_count"))
    word = lambda i: F.split("pair", "\n")[i]
    pairs = stored_table(pairs.select(word(0).alias("first"), word(1).alias("second"), "pair_count"), "word_pairs")
    firsts = pairs.groupBy("first").agg(F.sum("pair_count").alias("first_count"))
    seconds = pairs.groupBy("second").agg(F.sum("pair_count").alias("second_count"))
    total = pairs.agg(F.sum("pair_count").cast("double").alias("n"))
    counted = pairs.where("pair_count >= 2").join(firsts, "first").join(seconds, "second").crossJoin(F.broadcast(total))
    score = log_likelihood_ratio(*[F.col(c) for c in ("pair_count", "first_count", "second_count", "n")])
    counted = counted.where("pair_count * n > cast(first_count as double) * second_count").withColumn("score", score)
    return counted.where(F.col("score") >= least_score).select("first", "second", "pair_count", "first_count", "second_count", "score")
