"""Pack training data into dense blocks and run distributed aggregations over them.

Layer inputs do not depend on the weights, so the graph is joined once and the result is packed into
binary blocks. Each pass then costs little more than its matrix multiplications: it reads no edges,
shuffles no vertices, and does not grow the lineage.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.functions.arrow import BLOCK_ROWS, to_matrix
from hopweave.functions.cells import Cells
from hopweave.operators.totals import FAN_IN, Totals, tree_sum
from hopweave.session import session_setting
from hopweave.storage import ScratchFolder

BLOCK_SCHEMA = "part bigint, inputs binary, labels binary, shares binary"

# Blocks are large, so dictionary encoding does not help, and readers buffer an entire row group.
FILE_OPTIONS = {"parquet.enable.dictionary": "false", "parquet.block.size": 16 * 2**20}

# Spark's default cache batch size of 10,000 rows would put all of a task's blocks in one buffer.
BLOCKS_PER_CACHED_BATCH = 4


class Block(NamedTuple):
    """Vertices from one ``part`` (e.g. a graph), with their sample weights in ``shares``."""

    part: int
    inputs: np.ndarray
    labels: np.ndarray
    shares: np.ndarray

    def cells(self, weights: np.ndarray) -> Cells:
        return Cells(self.inputs, weights, self.labels)


class Blocks:
    """Aggregates packed blocks. Each pass returns named arrays whose size depends on the model."""

    def __init__(self, packed: DataFrame):
        self.packed = packed

    @contextmanager
    def cached(self) -> Iterator["Blocks"]:
        """Cache the stored blocks on the executors. Losing an executor only costs a re-read."""
        batch_size_key = "spark.sql.inMemoryColumnarStorage.batchSize"
        with session_setting(
            self.packed.sparkSession, batch_size_key, BLOCKS_PER_CACHED_BATCH
        ):
            self.packed.persist()
        try:
            yield self
        finally:
            self.packed.unpersist()

    def total(self, block_fn: Callable[[Block], Totals]) -> dict[str, np.ndarray]:
        """Sum ``block_fn`` over all blocks, first per partition and then by tree aggregation."""
        return tree_sum(
            self.packed,
            lambda batches: map(block_fn, _unpack(batches)),
            self._tasks,
            FAN_IN,
        )

    @cached_property
    def _tasks(self) -> int:
        return self.packed.rdd.getNumPartitions()


def pack_blocks(
    inputs: DataFrame, part: Column | int = 0, share: Column | float = 1.0
) -> DataFrame:
    """Pack each partition's ``h`` and ``labels`` into blocks without a shuffle."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            parts = batch["part"].to_numpy()
            order = np.argsort(parts, kind="stable")
            block_indices = [
                part_indices[start : start + BLOCK_ROWS]
                for part_indices in np.split(
                    order, np.flatnonzero(np.diff(parts[order])) + 1
                )
                for start in range(0, len(part_indices), BLOCK_ROWS)
            ]
            arrays = {
                "inputs": to_matrix(batch["h"]),
                "labels": to_matrix(batch["labels"]).astype(bool),
                "shares": batch["share"].to_numpy(),
            }
            columns = {
                name: [a[idx].tobytes() for idx in block_indices]
                for name, a in arrays.items()
            }
            yield pa.record_batch(
                {"part": [parts[idx[0]] for idx in block_indices], **columns}
            )

    part = F.lit(part).cast("bigint")
    share = F.lit(share).cast("double")
    df = inputs.select(part.alias("part"), "h", "labels", share.alias("share"))
    return df.mapInArrow(pack_batches, BLOCK_SCHEMA)


@contextmanager
def temporary_blocks(packed: DataFrame) -> Iterator[Blocks]:
    """Write packed blocks to a temporary directory and cache them until the context exits."""
    with ScratchFolder(packed.sparkSession) as temp_dir:
        with Blocks(temp_dir.write_table(packed, **FILE_OPTIONS)).cached() as blocks:
            yield blocks


def measure_exactly(block: Block, weights: np.ndarray) -> Totals:
    """Compute a block's partial sums for gradient, loss and accuracy, using the exact loss."""
    cells = block.cells(weights)
    return {
        "gradient": cells.gradient(guarded=False),
        "metrics": [cells.loss(guarded=False).sum(), np.count_nonzero(cells.correct)],
        "vertices": len(block.inputs),
    }


def compute_metric_totals(block: Block, candidates: Sequence[np.ndarray]) -> Totals:
    """Compute a block's partial sums for loss and accuracy for each candidate weight matrix."""
    candidate_cells = (block.cells(weights) for weights in candidates)
    sums = [
        (cells.loss().sum(), np.count_nonzero(cells.correct))
        for cells in candidate_cells
    ]
    return {"quality": sums, "cell_count": block.labels.size}


def compute_pooled_metrics(totals: Totals) -> list[tuple[float, float]]:
    """Return (loss, accuracy) per candidate from ``compute_metric_totals`` sums; [] if no cells."""
    if "cell_count" not in totals:
        return []
    return [tuple(pair) for pair in (totals["quality"] / totals["cell_count"]).tolist()]


def evaluate(
    blocks: Blocks, candidates: Sequence[np.ndarray]
) -> list[tuple[float, float]]:
    """Compute micro-averaged loss and accuracy for several weight matrices in a single pass."""
    return compute_pooled_metrics(
        blocks.total(lambda block: compute_metric_totals(block, candidates))
    )


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for part, inputs, labels, sample_weights in zip(
            *batch.select(Block._fields).columns
        ):
            sample_weights = np.frombuffer(sample_weights.as_buffer(), np.float64)
            yield Block(
                part.as_py(),
                np.frombuffer(inputs.as_buffer(), np.float64).reshape(
                    len(sample_weights), -1
                ),
                np.frombuffer(labels.as_buffer(), bool).reshape(
                    len(sample_weights), -1
                ),
                sample_weights,
            )
