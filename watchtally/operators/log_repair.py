"""Recover plays from malformed log lines that can be repaired unambiguously."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, regexp_replace, split

from watchtally.functions.columns import with_columns_evaluated_once
from watchtally.operators.plays import parse_plays

# Matches where a second line begins directly after the last digit of the first.
_MERGED_LINE_BOUNDARY = r"(?<=\d)(?=\[[A-Z]+\] )"

# Java regex patterns and their replacements, applied in order.
_REPAIR_RULES = (
    (r"(?i)^\s*\[info\]", "[INFO]"),  # an indented or lower-case log level
    (r"\|\|+", "|"),  # an empty field that shifts the others
    (
        r"\|(User|Dur)[:=]\p{Z}*",
        "|$1:",
    ),  # an equals sign or non-ASCII whitespace after a label
    (r"\|Play:Movie(?=\d)", "|Play:Movie_"),  # a missing underscore
    (r"(\|Dur:[+-]?\d+) ?min(?=\||\z)", "$1"),  # a unit suffix on the duration
)


def recover_plays(rejected_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Repair and reparse ``rejected_lines``, returning the recovered plays with their ``extra_columns``.

    Values are never imputed, and lines of other log levels are not reclassified.
    """
    split_lines = rejected_lines.select(
        explode(split("value", _MERGED_LINE_BOUNDARY)).alias("line"), *extra_columns
    )
    repaired = reduce(
        lambda text, rule: regexp_replace(text, *rule), _REPAIR_RULES, col("line")
    )
    return parse_plays(
        with_columns_evaluated_once(split_lines, value=repaired), *extra_columns
    )
