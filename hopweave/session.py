"""SparkSession setup for the CLI, and session utilities."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPARK_CONFIG = {
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The vector aggregate is a large generated class. Reuse it across hops, micro-batches and jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Vectors and links compress so well that a few hundred kilobytes justify a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "256k",
    # Send small Arrow batches to Python so that data transfer overlaps with computation.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(config_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for the jobs. The library also works with any other session."""
    builder = SparkSession.builder.appName("hopweave")
    return builder.config(
        map={**SPARK_CONFIG, **(config_overrides or {})}
    ).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a Spark config value for actions run inside the block, and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as a training history."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
