"""Shared validation and conversion helpers for embedding tables of ``id`` and ``vector``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.functions.vectors import all_finite


def select_valid_vectors(
    df: DataFrame, id_col: str = "id", vector_col: str = "vector"
) -> DataFrame:
    """Select ``id`` and ``vector`` where both are non-null and every component is finite."""
    valid_df = df.filter(F.isnotnull(id_col) & all_finite(F.col(vector_col)))
    return valid_df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )


def to_fixed_point(
    df: DataFrame, id_col: str, vector_col: str, scale: int
) -> DataFrame:
    """Quantize the valid vectors to integers as ``floor(scale * x)``.

    A component that overflows 64 bits fails the job with an error that includes the row's id.
    """

    def quantize(x: Column) -> Column:
        scaled = x.cast("double") * scale
        message = F.format_string(
            f"vector %d times {scale} does not fit 64-bit integers", "id"
        )
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return F.when(in_range, F.floor(scaled)).otherwise(F.raise_error(message))

    # Spark may evaluate this column for a downstream filter before dropping the invalid rows.
    quantized = F.when(all_finite(F.col("vector")), F.transform("vector", quantize))
    return select_valid_vectors(df, id_col, vector_col).withColumn("vector", quantized)


def get_max_width(vectors: DataFrame) -> int:
    """Return the length of the longest ``vector``, with a minimum of 1."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 1


def pad_or_truncate(width: int) -> Column:
    """Zero-pad or truncate ``vector`` to exactly ``width`` components."""
    return F.slice(F.concat("vector", F.array_repeat(F.lit(0), width)), 1, width).alias(
        "vector"
    )
