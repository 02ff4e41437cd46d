"""File system helpers for job output folders and the shared checkpoint folder."""

import json
import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from typing import Any, ClassVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hopweave.errors import ConfigurationError

# Java exceptions that can be raised when reading a partially written file.
TRUNCATED_FILE_ERRORS = ("ChecksumException", "EOFException")

OUTPUT_MARKER = "_hopweave_output"


@dataclass(frozen=True)
class Location:
    """A file or folder on any Hadoop-compatible file system available to the session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark's readers match it literally."""
        return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.path.rstrip("/"))

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in the folder, or an empty list if it does not exist."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> "Location":
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def resolved_uri(self) -> str:
        """Return the URI of an existing path after resolving mount points and symlinks."""
        fs, path = self._resolve()
        return fs.resolvePath(path).toUri().toString()

    def read_table(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.pattern)

    def write_table(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: str | int
    ) -> DataFrame:
        """Write ``rows`` as Parquet, overwriting any existing table, and read the result back."""
        writer = rows.write.options(partitionOverwriteMode="static", **options)
        writer.parquet(self.path, mode="overwrite", partitionBy=list(partition_by))
        return self.read_table(rows.schema).select(rows.columns)

    def read_json(self) -> Any:
        """Read a small JSON file. Return None if it is missing or only partially written."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return None
        try:
            with closing(fs.open(path)) as stream:
                return json.loads(stream.readAllBytes())
        except ValueError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in TRUNCATED_FILE_ERRORS:
                return None
            raise

    def write_json(self, content: Any) -> None:
        fs, path = self._resolve()
        with closing(fs.create(path, True)) as stream:
            stream.write(json.dumps(content).encode())

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """The folder that ``spark.checkpoint.dir`` names, or else one in the session's warehouse."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    path = path or _create_warehouse_temp_folder(spark).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Location(spark, path)


def _create_warehouse_temp_folder(spark: SparkSession) -> Location:
    """Create a folder in the SQL warehouse that is deleted when the application exits."""
    warehouse = Location(spark, spark.conf.get("spark.sql.warehouse.dir"))
    folder = warehouse / f"_hopweave-{uuid.uuid4().hex}"
    fs, path = folder._resolve()
    is_local_mode = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    if fs.getUri().getScheme() == "file" and not is_local_mode:
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that executors share"
        )
    folder.make_folder()
    fs.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so that the result survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Like ``materialize``, but checkpoint several independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    get_checkpoint_folder(spark)
    with ThreadPoolExecutor(len(dfs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(df.checkpoint)) for df in dfs
        ]
        return [future.result() for future in futures]


def prepare_output_folder(spark: SparkSession, path: str | None) -> Location:
    """Return a job's output folder: ``path`` if given, or else a new one in the checkpoint folder.

    An explicit folder must be new, empty, or marked as the output of an earlier job, so that a
    mistyped path cannot overwrite unrelated data.
    """
    if path is None:
        return get_checkpoint_folder(spark) / f"hopweave-output-{uuid.uuid4().hex}"
    folder = Location(spark, path)
    if not (folder / OUTPUT_MARKER).exists():
        if folder.names():
            raise ConfigurationError(
                f"{path} holds other data; choose a new output folder"
            )
        (folder / OUTPUT_MARKER).write_json({})
    return folder


class ScratchFolder:
    """A temporary ``folder`` in the checkpoint folder, deleted on exit from a ``with`` block."""

    _made: ClassVar[dict[str, Location]] = {}

    def __init__(self, spark: SparkSession):
        self.folder = (
            get_checkpoint_folder(spark) / f"hopweave-scratch-{uuid.uuid4().hex}"
        ).make_folder()
        self._made[self.folder.path] = self.folder

    @classmethod
    def release(cls, path: str) -> bool:
        """Delete a scratch folder if this application created it. Return whether it was deleted."""
        folder = cls._made.pop(path, None)
        if folder is None:
            return False
        fs, hadoop_path = folder._resolve()
        fs.delete(hadoop_path, True)
        return True

    def __enter__(self) -> Location:
        return self.folder

    def __exit__(self, *_exc_info: object) -> None:
        self.release(self.folder.path)
