"""Row-level validation results, used to quarantine invalid input with a rejection reason."""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.storage import Location, materialize, materialize_all

QUARANTINE_SCHEMA = "source string, shard_id bigint, entry string, reason string"


@dataclass(frozen=True)
class Checked:
    """A reader's parsed rows and their validation results.

    Attributes:
        source: The input type, as recorded in the quarantine table.
        rows: The parsed columns, plus ``reason``, which is null for a valid row, and ``entry``, the
            offending text. A file-level rejection has a reason but no entry.
    """

    source: str
    rows: DataFrame

    @classmethod
    def of(
        cls,
        source: str,
        df: DataFrame,
        columns: list[str],
        reason: Column,
        entry: Column,
    ) -> "Checked":
        """Select ``columns`` and ``reason``, evaluating ``entry`` only for rejected rows."""
        validated_df = df.withColumn("reason", reason)
        entry = F.when(F.isnotnull("reason"), entry).alias("entry")
        return cls(source, validated_df.select(*columns, entry, "reason"))

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter("reason IS NULL").drop("entry", "reason")

    @property
    def rejected(self) -> DataFrame:
        shard_id = (
            F.col("shard_id")
            if "shard_id" in self.rows.columns
            else F.lit(None).cast("bigint")
        )
        return self.rows.filter("reason IS NOT NULL").select(
            F.lit(self.source).alias("source"),
            shard_id.alias("shard_id"),
            "entry",
            "reason",
        )

    def stored(self) -> "Checked":
        """Materialize the rows so that reading both accepted and rejected rows parses only once."""
        return replace(self, rows=materialize(self.rows))


def is_file_rejection() -> Column:
    """Return a predicate matching the ``Checked`` rows that represent an unreadable file."""
    return F.isnotnull("reason") & F.isnull("entry")


def file_error_reason(content: Column, parsed: Column) -> Column:
    """Return the rejection reason for a missing or unparsable JSON file, or null if it parsed."""
    return F.when(content.isNull(), "file_missing").when(
        parsed.isNull(), "file_invalid"
    )


def materialize_inputs(*inputs: Checked) -> list[Checked]:
    """Materialize inputs concurrently so that a large file in one does not block the others."""
    materialized_dfs = materialize_all(*(checked.rows for checked in inputs))
    return [
        replace(checked, rows=df)
        for checked, df in zip(inputs, materialized_dfs, strict=True)
    ]


def write_quarantine(location: Location, *inputs: Checked) -> DataFrame:
    """Write the rejected rows of all inputs to one table with ``QUARANTINE_SCHEMA``."""
    return location.write_table(
        reduce(DataFrame.unionByName, (checked.rejected for checked in inputs))
    )
