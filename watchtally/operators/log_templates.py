"""Mine recurring message templates from log lines that are not plays."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    make_dt_interval,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from watchtally.distributed.joins import lookup_join
from watchtally.operators.plays import get_rejected_lines
from watchtally.sources.workspace import stage

WILDCARD = "<*>"

# The lenient pattern accepts non-standard timestamps; the strict one accepts only the standard log format.
_LENIENT_TIMESTAMP_PATTERN = r"[\d?]{1,4}+[-/][\d?]{1,2}+[-/][\d?]{1,4}+[ T][\d?]{1,2}+:[\d?]{1,2}+:[\d?]{1,2}+(?:\.\d++)?"
_STRICT_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?!\.\d)"

# Java regex patterns for values that are masked regardless of context, applied in order.
# The last rule collapses a list such as "hop<N>>hop<N>>hop<N>" so that its length does not matter.
_MASKING_RULES = (
    (_LENIENT_TIMESTAMP_PATTERN, "<TIME>"),
    (r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b", "<ID>"),
    (r"\b(?:0x\p{XDigit}++|(?=\d*+[a-f])(?=[a-f]*+\d)[\da-f]{8,}+)\b", "<ID>"),
    (r"\d++|[+-](?<=[:= ].)\d++", "<N>"),
    (r"(?<![A-Za-z])([A-Za-z]*+<N>)([>,;])\1(?:\2\1)*+", "$1$2..."),
)

# Messages are grouped by their prefix: usually the level, the timestamp and one more token. To detect a
# variable token within the prefix, they are grouped by the next few tokens instead.
_PREFIX_TOKENS = 3
_POST_PREFIX_TOKENS = 2
_TOKEN_PATTERN = r"[^\s|:=]+"


def log_message_templates(
    lines: DataFrame, min_variants: int = 8, new_within_days: int = 7
) -> DataFrame:
    """Return one row per rejection ``reason`` and message ``template``, with counts, dates and an example.

    Timestamps, numbers and ids are masked by regex. Free-form values such as host names are inferred: among
    messages with the same prefix and length, a position with at least ``min_variants`` distinct tokens becomes
    ``<*>``. Prefix positions are masked likewise among messages whose next tokens match. ``odd_times`` counts
    lines with a non-standard timestamp format, and ``is_new`` marks templates first seen within
    ``new_within_days`` of the latest rejected line.
    """
    masked_line = reduce(
        lambda text, rule: regexp_replace(text, *rule), _MASKING_RULES, col("value")
    )
    has_nonstandard_time = col("shape").contains("<TIME>") & ~col("value").rlike(
        _STRICT_TIMESTAMP_PATTERN
    )
    by_shape = (
        get_rejected_lines(lines)
        .withColumn("shape", masked_line)
        .groupBy("reason", "shape", "server")
    )
    shape_stats = by_shape.agg(
        count("*").alias("n_lines"),
        count_if(has_nonstandard_time).alias("odd_times"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.min("value").alias("example"),
    )
    shapes = stage(shape_stats, "message-shapes")
    total_lines = shapes.agg(F.sum("n_lines")).scalar()
    latest_seen = shapes.agg(F.max("last_seen")).scalar()
    return (
        _with_template(shapes, min_variants)
        .groupBy("reason", "template")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("odd_times").alias("odd_times"),
            count_distinct("server").alias("servers"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example").alias("example"),
        )
        .withColumn("share", col("n_lines") / total_lines)
        .withColumn(
            "is_new",
            col("first_seen") > latest_seen - make_dt_interval(lit(new_within_days)),
        )
    )


def _with_template(shapes: DataFrame, min_variants: int) -> DataFrame:
    tokens = regexp_extract_all("shape", lit(_TOKEN_PATTERN), 0)
    tokenised = shapes.withColumns(
        {"words": tokens, "separators": split("shape", _TOKEN_PATTERN)}
    )
    post_prefix = F.slice("words", _PREFIX_TOKENS + 1, _POST_PREFIX_TOKENS)
    is_prefix = col("position") < _PREFIX_TOKENS
    prefix_masked = stage(
        _mask_variable_tokens(tokenised, post_prefix, is_prefix, min_variants),
        "message-heads",
    )
    fully_masked = _mask_variable_tokens(
        prefix_masked, F.slice("words", 1, _PREFIX_TOKENS), ~is_prefix, min_variants
    )
    segments = zip_with(
        "separators", "words", lambda separator, token: concat_ws("", separator, token)
    )
    return fully_masked.withColumn("template", array_join(segments, ""))


def _mask_variable_tokens(
    shapes: DataFrame, group_key: Column, is_maskable: Column, min_variants: int
) -> DataFrame:
    """Replace tokens in ``words`` with wildcards where they vary among rows sharing ``group_key`` and separators."""
    keyed = shapes.withColumn("family", xxhash64(group_key, "separators"))
    variable_positions = (
        keyed.select("family", posexplode("words").alias("position", "word"))
        .filter(is_maskable)
        .groupBy("family", "position")
        .agg(count_distinct("word").alias("variants"))
        .filter(col("variants") >= min_variants)
        .groupBy("family")
        .agg(collect_list("position").alias("variable"))
    )
    tokens = transform(
        "words",
        lambda token, i: when(array_contains("variable", i), WILDCARD).otherwise(token),
    )
    return (
        lookup_join(keyed, variable_positions, "family", "left")
        .withColumn("words", tokens)
        .select(shapes.columns)
    )
