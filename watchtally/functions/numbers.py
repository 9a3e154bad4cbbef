"""Numeric parsing, overflow-safe sums and bitmask helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    substring,
    substring_index,
    translate,
    try_sum,
    when,
)

# Java regex syntax: \d is ASCII only, and \z matches only at the end of the input.
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_PADDING_PATTERN = r"[\x00-\x20\x7F]*"
_DECIMAL_PATTERN = rf"^{_PADDING_PATTERN}[+-]?\d+(?:\.\d*)?{_PADDING_PATTERN}\z"
_FRACTION_ONLY_PATTERN = rf"^{_PADDING_PATTERN}[+-]?\.\d*{_PADDING_PATTERN}\z"


def strict_long(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer. Return null for anything else, including padded strings."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def lenient_long(text: Column) -> Column:
    """Parse a decimal string as a long, truncating the fraction: ``' 40.9'`` is 40 and ``'.5'`` is 0.

    Leading and trailing ASCII whitespace and control characters are ignored. Exponents, units, empty strings
    and values that overflow 64 bits return null.
    """
    # Fast path: nearly all values are plain digits, which the cast validates much more cheaply than a regex.
    use_fast_path = (
        _starts_with_digit(text)
        & _starts_with_digit(substring(text, -1, 1))
        & ~text.contains(".")
    )
    return (
        when(use_fast_path, text.try_cast("long"))
        .when(
            text.rlike(_DECIMAL_PATTERN), substring_index(text, ".", 1).try_cast("long")
        )
        .when(text.rlike(_FRACTION_ONLY_PATTERN), 0)
    )


def _starts_with_digit(text: Column) -> Column:
    return (text >= "0") & (text < chr(ord("9") + 1))


def dollar_amount(text: Column) -> Column:
    """Parse a price such as ``'$7.49'`` as a double. Return null for values like ``'free'`` or ``'$1,049.00'``."""
    return translate(text, "$", "").try_cast("double")


def widen_to_decimal(column: Column) -> Column:
    """Cast a long to a decimal with enough precision for exact sums and products."""
    return column.cast("decimal(28,0)")


def narrow_to_long(column: Column) -> Column:
    """Cast a widened decimal back to a long, returning null on overflow."""
    return column.try_cast("long")


def exact_sum(column: Column | str) -> Column:
    """Sum longs into a decimal without overflow, regardless of row order.

    The high and low 32 bits are summed separately as integers, which is much faster than summing decimals.
    """
    column = col(column) if isinstance(column, str) else column
    low_bits = column % 2**32
    return widen_to_decimal(
        try_sum(shiftright(column - low_bits, 32))
    ) * 2**32 + try_sum(low_bits)


def zero_if_null(column: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(column, lit(0))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at the zero-based ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def lowest_set_bit(bits: Column) -> Column:
    """Return the zero-based position of the lowest set bit in a positive integer."""
    return bit_count(bits.bitwiseAND(-bits) - 1)
