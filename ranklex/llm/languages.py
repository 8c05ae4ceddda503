"""The language of every document, from word labels of a conditional random field."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklex.llm.language_crf import LanguageModel, features_of, train
from ranklex.llm.texts import slices, text_bytes, words_of

TEXTS_PER_LANGUAGE = 300
LONGEST_EXAMPLE = 20_000
UNDETERMINED = "und"


def fit_language_model(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel | None:
    """A model learned from at most ``per_language`` texts of each language.

    The sample is fixed by a hash of the id, among texts with a letter and at most
    20,000 characters.  Rows without a language are ignored.  Without any such
    text there is no model.
    """
    fit = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}") & (F.length(text_col) <= LONGEST_EXAMPLE))
    order = Window.partitionBy("lang").orderBy("place", "id")
    chosen = fit.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("place"))
    chosen = chosen.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    texts = fit.join(F.broadcast(chosen.select(F.col("id").alias(id_col))), id_col, "left_semi")
    sample = texts.select(text_col, lang_col).distinct().orderBy(F.xxhash64(text_col), lang_col).collect()
    return train([r[0] for r in sample], [r[1] for r in sample]) if sample else None


def _label(model: LanguageModel, text_col: str, names: list[str]):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            joined, offsets = text_bytes(part.column(text_col))
            words = words_of(joined, offsets, by_script=True)
            each = model.marginals(model.evidence(features_of(joined, words)), words.first[:-1], words.per_text)
            sums = np.stack([np.bincount(words.text, column, part.num_rows) for column in each.T], axis=1)
            share = sums / np.maximum(words.per_text, 1)[:, None]
            best = share.argmax(axis=1)
            made = {
                "lang_pred": pa.array(np.array(model.labels, object)[best], pa.string()),
                "score": pa.array(np.minimum(share[np.arange(len(best)), best], 1.0), pa.float64()),
            }
            yield pa.RecordBatch.from_arrays([made[n] if n in made else part.column(n) for n in names], names)

    return label


def predict_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    The prediction is the language with the largest mean probability over all
    words of the text, and the score is that mean.  A null text, a text without a
    letter and any text in the absence of a model get ``und`` and 0.
    """
    out = docs.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)})
    if model is not None:
        out = out.mapInArrow(_label(model, text_col, out.columns), out.schema)
    known = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) & F.lit(model is not None)
    return out.withColumns(
        {"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED), "score": F.when(known, F.col("score")).otherwise(0.0)}
    )
