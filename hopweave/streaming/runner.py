"""Run streaming queries with exactly-once output across restarts.

Spark replays an unfinished micro-batch with the same batch ID and the same rows. Every job here
keys its writes by batch ID, which makes the replay idempotent.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.session import session_setting, create_small_df
from hopweave.storage import Location, materialize

BatchHandler = Callable[[DataFrame, int], None]

# Keep state on disk with RocksDB unless the session sets a provider. Spark's default uses the heap.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamRunner:
    """Runs one streaming job, whose checkpoint and output tables are both stored in ``folder``.

    Without a trigger ``interval``, such as ``"5 minutes"``, the job processes all available data
    and then stops.
    """

    folder: Location
    interval: str | None = None

    def run(self, stream: DataFrame, batch_handler: BatchHandler) -> None:
        """Run the query, calling ``batch_handler`` with each micro-batch and its batch ID."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(batch_handler).trigger(**trigger)
        spark = stream.sparkSession
        with session_setting(
            spark,
            STATE_STORE_PROVIDER_KEY,
            spark.conf.get(STATE_STORE_PROVIDER_KEY, None) or ROCKSDB_PROVIDER,
        ):
            query = writer.start(checkpointLocation=(self.folder / "checkpoint").path)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_once_per(
        self, key_columns: Sequence[str], stream: DataFrame, batch_handler: BatchHandler
    ) -> None:
        """Like ``run``, but deduplicate the stream, keeping the first row for each non-null key.

        Seen keys are kept in the state store, where each micro-batch looks up only its own. A
        duplicate can arrive arbitrarily late, so no watermark expires them. Rows are also
        deduplicated map-side before the shuffle, which a streaming ``dropDuplicates`` does not do.
        """
        key_columns = list(key_columns)

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                indexed_keys = pa.table(
                    [*batch.select(key_columns), np.arange(len(batch))],
                    [*key_columns, "row"],
                )
                first_indices = indexed_keys.group_by(
                    key_columns, use_threads=False
                ).aggregate([("row", "min")])
                yield batch.take(first_indices["row_min"].combine_chunks())

        deduplicated_df = stream.mapInArrow(
            deduplicate_batches, stream.schema
        ).dropDuplicates(key_columns)
        self.run(
            deduplicated_df,
            lambda batch_df, batch_id: batch_handler(materialize(batch_df), batch_id),
        )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one partition per micro-batch."""

    folder: Location
    schema: str

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a micro-batch's partition, overwriting any earlier attempt, and read it back."""
        return (self.folder / f"batch={batch_id}").write_table(df)

    def read(self, batch_ids: range | None = None) -> DataFrame:
        """Read all micro-batches, or only those in ``batch_ids``."""
        if not self.folder.exists():
            return create_small_df(self.folder.spark, [], self.schema)
        df = self.folder.read_table(f"{self.schema}, batch bigint")
        if batch_ids is not None:
            df = df.filter(F.col("batch").between(batch_ids.start, batch_ids.stop - 1))
        return df.drop("batch")
