"""A merge-on-read Parquet table that applies numbered upsert loads exactly once.

Rewriting a large table for every load would cost far more than the load itself. Instead, each load
is written as a separate part, and rows with the same key are merged at read time. Every eighth load
is compacted with the previous seven, every 64th with the previous 63, and so on, which keeps both
the number of live parts and the write amplification logarithmic.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hopweave.session import create_small_df
from hopweave.storage import Location

PARTS_PER_MERGE = 8


@dataclass(frozen=True)
class MergedTable:
    """A single-writer table. A load is visible only once its marker file in ``commits`` exists.

    Attributes:
        folder: Root folder containing ``parts`` and ``commits``.
        schema: The table schema as a DDL string.
        merge: Aggregates rows to one per key. Must be commutative and associative.
    """

    folder: Location
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def load_count(self) -> int:
        """Return the number of committed loads, which is also the next load ID."""
        return max(map(int, (self.folder / "commits").names()), default=-1) + 1

    def commit(self, load_id: int, df: DataFrame) -> None:
        """Idempotently upsert ``df``, which must have one row per key. Load IDs start at 0."""
        commit_marker = self.folder / "commits" / str(load_id)
        if commit_marker.exists():
            return
        parts_to_compact = [
            part_id
            for part_id in _live_parts(load_id)
            if part_id > load_id - _loads_in_part(load_id)
        ]
        if parts_to_compact:
            df = self.merge(self._read_parts(parts_to_compact).unionByName(df))
        self._part(load_id).write_table(df)
        commit_marker.write_json({"absorbed_parts": parts_to_compact})

    def read(self) -> DataFrame:
        """Return a merged snapshot of all committed loads, unaffected by later loads."""
        part_ids = _live_parts(self.load_count())
        df = self._read_parts(part_ids)
        return df if len(part_ids) <= 1 else self.merge(df).select(df.columns)

    def read_unmerged(self, load_count: int) -> DataFrame:
        """Return the stored rows of the first ``load_count`` loads. Keys may repeat."""
        return self._read_parts(_live_parts(load_count))

    def superseded_parts(self) -> list[str]:
        """Return the paths of parts replaced by compaction, for a retention job to expire."""
        load_count = self.load_count()
        live_part_ids = _live_parts(load_count)
        return [
            self._part(part_id).path
            for part_id in range(load_count)
            if part_id not in live_part_ids
        ]

    def _part(self, part_id: int) -> Location:
        return self.folder / "parts" / str(part_id)

    def _read_parts(self, part_ids: list[int]) -> DataFrame:
        spark = self.folder.spark
        if not part_ids:
            return create_small_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(
            *(self._part(part_id).pattern for part_id in part_ids)
        )


def _loads_in_part(part_id: int) -> int:
    """Return the number of consecutive loads in a part, ending with load ``part_id``."""
    span = 1
    while (part_id + 1) % (span * PARTS_PER_MERGE) == 0:
        span *= PARTS_PER_MERGE
    return span


def _live_parts(load_count: int) -> list[int]:
    """Return the IDs of the parts that cover the first ``load_count`` loads without overlap."""
    part_ids, part_id = [], load_count - 1
    while part_id >= 0:
        part_ids.append(part_id)
        part_id -= _loads_in_part(part_id)
    return part_ids
