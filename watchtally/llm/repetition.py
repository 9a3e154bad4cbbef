"""Quality filter for repetitive text, such as menus, keyword lists and looping generated output."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from watchtally.llm.documents import with_text_metrics
from watchtally.llm.kernels.repetition import measure_repetition

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for the repetition filter. Default fractions follow Rae et al. (2021); n-gram lengths start at 2."""

    min_words: int = 50
    repeat_word_percent: int = 50
    dup_lines: float = 0.30
    dup_line_chars: float = 0.20
    top_ngrams: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    dup_ngrams: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    def by_column(self) -> dict[str, float]:
        return {
            "dup_line_share": self.dup_lines,
            "dup_line_char_share": self.dup_line_chars,
            **{f"top_{n}gram_share": limit for n, limit in self.top_ngrams.items()},
            **{f"dup_{n}gram_share": limit for n, limit in self.dup_ngrams.items()},
        }


def with_repetition_metrics(
    documents: DataFrame, limits: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Compute repetition metrics over each full text and check them against ``limits``, without a shuffle.

    Adds the following columns, replacing any with the same names:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (occurrences of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line. ``dup_line_share`` is their fraction
      of all non-blank lines, and ``dup_line_char_share`` is their fraction of ``word_chars``.
    - ``n_repeat_words``: words covered by trigrams that occur more than once.
    - ``dup_<n>gram_share``: the fraction of ``word_chars`` in n-grams that duplicate an earlier one.
      ``top_<n>gram_share``: the largest fraction covered by all occurrences of a single duplicated n-gram.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: ``base_failed`` is false and no fraction exceeds its threshold.

    Results depend only on the text, so duplicate rows get the same result and ids may be null. Null or empty
    text scores 0 on every metric and fails the filter. Empty input produces empty output.
    """
    if any(n < 2 for n in (*limits.top_ngrams, *limits.dup_ngrams)):
        raise ValueError("An n-gram has at least two words")
    column_limits = limits.by_column()
    schema = ", ".join(
        [
            *(f"{name} BIGINT" for name in _COUNT_COLUMNS),
            *(f"{name} DOUBLE" for name in column_limits),
        ]
    )
    compute_metrics = partial(
        measure_repetition, list(limits.top_ngrams), list(limits.dup_ngrams)
    )

    n_words = col("n_words")
    base_failed = (n_words < limits.min_words) | (
        col("n_repeat_words") * 100 > n_words * limits.repeat_word_percent
    )
    within_limits = reduce(
        and_, (col(name) <= limit for name, limit in column_limits.items())
    )
    filter_flags = {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    return with_text_metrics(documents, compute_metrics, schema).withColumns(
        filter_flags
    )
