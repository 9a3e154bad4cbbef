"""Language identification with hyperdimensional profiles of letter trigrams.

A language's prototype is the sum of the profiles of its training texts, so training takes a single pass
at any scale and each task emits only one vector per language. Prediction requires no shuffle.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, posexplode, struct

from watchtally.llm.documents import with_text_metrics
from watchtally.llm.kernels.hypervectors import (
    UNDETERMINED,
    language_sums,
    predict_languages,
)

# Caps the number of prototypes collected and broadcast. A higher cardinality means the labels are not languages.
MAX_LANGUAGES = 2_000


@dataclass(frozen=True)
class LanguageModel:
    """Language labels sorted by code point, with a unit-length prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def train_language_model(documents: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Train a prototype for each ``lang`` from the full ``text`` of every labelled row.

    Rows are not deduplicated. Rows with a null label or no letters are ignored, and a language
    with only such rows is omitted; an empty DataFrame produces a model with no languages.
    Unrelated profiles have a cosine similarity of about ``1 / sqrt(dimensions)``.
    """
    if dimensions < 64 or dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8, and at least 64")
    labelled_df = documents.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna(subset="lang")
    labels = sorted(
        row.lang
        for row in labelled_df.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    label_index = array_position(lit(labels).cast("array<string>"), col("lang")) - 1
    totals = (
        labelled_df.select(label_index.alias("language"), "text")
        .mapInArrow(
            partial(language_sums, len(labels), dimensions),
            "language BIGINT, vector ARRAY<BIGINT>",
        )
        .select("language", posexplode("vector").alias("dimension", "value"))
        .groupBy("language", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    sums = np.zeros((len(labels), dimensions))
    sums[totals["language"].to_numpy(), totals["dimension"].to_numpy()] = totals[
        "value"
    ].to_numpy()
    norms = np.linalg.norm(sums, axis=1)
    nonzero_rows = np.flatnonzero(norms)
    return LanguageModel(
        tuple(labels[index] for index in nonzero_rows),
        sums[nonzero_rows] / norms[nonzero_rows, None],
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the full text, and ``score``, its cosine similarity from 0 to 1.

    Only ``text`` is read, so duplicate rows get the same prediction. Existing columns with these names are
    overwritten. Ties resolve to the first language. The result is ``und`` with score 0 if the text is null
    or has no letters, or if the model has no languages.
    """
    languages = model.languages
    prototypes = documents.sparkSession.sparkContext.broadcast(model.prototypes)
    return with_text_metrics(
        documents,
        lambda texts: predict_languages(languages, prototypes.value, texts),
        "lang_pred STRING, score DOUBLE",
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: all model languages), preserving the input schema.

    Undetermined texts are dropped, as are texts scoring below ``min_score``. These match no prototype much
    better than chance, which is typical of unseen scripts and encoded data.
    """
    scored_df = with_language(
        documents.select(struct("*").alias("record"), "text"), model
    )
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return scored_df.filter(
        col("lang_pred").isin(sorted(allowed_languages)) & (col("score") >= min_score)
    ).select("record.*")
