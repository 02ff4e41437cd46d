"""Tree aggregation of named arrays: sum within each partition, then merge the partial sums."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTIAL_SUM_SCHEMA = "name string, value binary"

# Maximum number of partial results merged by any one task or by the driver.
FAN_IN = 128

Totals = Mapping[str, ArrayLike]


def sum_by_name(terms: Iterable[Totals]) -> dict[str, np.ndarray]:
    """Sum arrays that share a name, element-wise."""
    totals = {}
    for term in terms:
        for name, value in term.items():
            totals[name] = np.add(totals.get(name, 0), value)
    return totals


def tree_sum(
    df: DataFrame,
    terms: Callable[[Iterator[pa.RecordBatch]], Iterable[Totals]],
    num_partitions: int,
    fan_in: int = FAN_IN,
) -> dict[str, np.ndarray]:
    """Apply ``terms`` to each of the ``num_partitions`` partitions of ``df`` and sum the results."""

    def sum_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_totals(sum_by_name(terms(batches)))

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        yield _serialize_totals(sum_by_name(_deserialize_totals(rows)))

    partials = df.mapInArrow(sum_terms, PARTIAL_SUM_SCHEMA)
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        with_partition_id = partials.withColumn("task", F.spark_partition_id())
        repartitioned = with_partition_id.repartitionById(num_partitions, "task").drop(
            "task"
        )
        partials = repartitioned.mapInArrow(sum_partials, PARTIAL_SUM_SCHEMA)
    return sum_by_name(_deserialize_totals(partials.collect()))


def _serialize_totals(totals: Totals) -> pa.RecordBatch:
    values = []
    for value in totals.values():
        buffer = io.BytesIO()
        np.save(buffer, value)
        values.append(buffer.getvalue())
    columns = [pa.array(list(totals), pa.string()), pa.array(values, pa.binary())]
    return pa.record_batch(columns, ["name", "value"])


def _deserialize_totals(rows: Iterable[tuple[str, bytes]]) -> Iterator[Totals]:
    return ({name: np.load(io.BytesIO(value))} for name, value in rows)
