"""Column expressions for fixed-width vectors stored in array columns.

Spark evaluates higher-order array functions in interpreted mode. The validation checks (run in
every scan) and the aggregates (run once per edge) avoid them so that they can use codegen.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS_PER_WORD = 62


def all_finite(vector: Column) -> Column:
    """Return true if no element is null, NaN or infinite."""
    # array_contains returns null if there is no match and the array has a null. NaN sorts above inf.
    is_finite = ~F.array_contains(vector, -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(is_finite, F.array_size(vector) == 0)


def all_binary(vector: Column) -> Column:
    """Return true if every element is 0 or 1."""
    return (
        F.array_size(
            F.array_except(vector, F.array(F.lit(0.0), F.lit(-0.0), F.lit(1.0)))
        )
        == 0
    )


def feature_validation_error(vector: Column, width: int) -> Column:
    """Return the validation error for a feature vector, or null if it is valid."""
    return _validation_error("features", vector, width, all_finite(vector))


def label_validation_error(vector: Column, width: int) -> Column:
    """Return the validation error for a label vector, or null if it is valid."""
    return _validation_error("labels", vector, width, all_binary(vector))


def _validation_error(
    prefix: str, vector: Column, width: int, has_valid_values: Column
) -> Column:
    return (
        F.when(vector.isNull(), f"{prefix}_missing")
        .when(F.array_size(vector) != width, f"{prefix}_length")
        .when(~has_valid_values, f"{prefix}_value")
    )


def zeros(width: int) -> Column:
    """Return a zero vector of the given width."""
    return F.array_repeat(F.lit(0.0), width)


def append_bias(vector: Column | str) -> Column:
    """Append a constant bias term of 1 to the vector."""
    return F.concat(vector, F.array(F.lit(1.0)))


def divide_vector(vector: Column | str, divisor: Column) -> Column:
    """Divide every element by a scalar."""
    return F.transform(vector, lambda value: value / divisor)


def vector_sum(column: str, width: int, weight: str | None = None) -> Column:
    """Aggregate function: return the element-wise sum, optionally weighted by another column.

    Uses partial aggregation before the shuffle, with constant memory per group.
    """
    factor = f" * `{weight}`" if weight else ""
    return _build_array_expr(f"sum(`{column}`[{{}}]{factor})", width)


def pack_bits(vector: Column | str, width: int) -> Column:
    """Pack a 0/1 vector into bigint words; element ``k`` is bit ``k % BITS_PER_WORD`` of its word."""

    def pack_word(offset: int) -> Column:
        bits = F.reverse(F.slice(vector, offset + 1, BITS_PER_WORD))
        return F.reduce(
            bits, F.lit(0).cast("bigint"), lambda acc, bit: 2 * acc + bit.cast("int")
        )

    return F.array(*map(pack_word, range(0, width, BITS_PER_WORD)))


def bit_counts(column: str) -> Column:
    """Aggregate function: for each bit position, count the words that have that bit set."""
    return _build_array_expr(f"sum(getbit(`{column}`, {{}}))", BITS_PER_WORD)


def _build_array_expr(template: str, width: int) -> Column:
    return F.expr(
        f"array({', '.join(template.format(index) for index in range(width))})"
    )
