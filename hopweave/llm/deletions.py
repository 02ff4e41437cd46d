"""Drop any number of documents by id without shuffling the text.

An id list that grows with the corpus cannot be broadcast, and a regular join would shuffle every
text. Instead, the ids are joined with only the table's id column and written to shared storage as
one deletion file per file split (the ``stretch`` column). The scan then reads the deletion files
for its own rows.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.llm.arrays import find_run_starts
from hopweave.llm.corpus import filter_by_ids
from hopweave.operators.skew import disable_broadcast
from hopweave.sources.direct import DirectFolder
from hopweave.storage import materialize, prepare_output_folder

# Maximum rows per file split. Each split has one deletion file.
STRETCH_ROWS = 2**20


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is non-null and not in ``rejected``, with columns unchanged.

    Falls back to an anti join for rows not read directly from Parquet files, since they have no
    stable file position.
    """
    docs = docs.filter(F.isnotnull("doc_id"))
    ids = rejected.select("doc_id").distinct()
    if (split_col := _file_split_id(docs)) is None:
        return filter_by_ids(docs, materialize(ids), "left_anti")

    files = DirectFolder.of(
        prepare_output_folder(docs.sparkSession, None).make_folder()
    )
    doc_id = F.col("doc_id").cast("bigint")
    doc_splits = docs.select(
        doc_id.alias("doc_id"), split_col.alias("stretch")
    ).distinct()
    flagged = doc_splits.join(
        disable_broadcast(ids.withColumn("listed", doc_id)), "doc_id", "left"
    )
    by_split = flagged.select("stretch", "listed").distinct().groupBy("stretch")
    by_split.applyInArrow(
        lambda rows: _write_deletion_file(rows, files), "stretch bigint"
    ).count()

    @F.arrow_udf("boolean")
    def is_deleted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        read_deletions = lru_cache(maxsize=1)(partial(_read_deletion_file, files=files))
        for split_ids, doc_ids in ((a.to_numpy(), b.to_numpy()) for a, b in batches):
            starts = find_run_starts(split_ids)
            for split_id, chunk in zip(
                split_ids[starts], np.split(doc_ids, starts[1:])
            ):
                deleted = read_deletions(split_id)
                yield pa.array(
                    deleted.searchsorted(chunk) < deleted.searchsorted(chunk, "right")
                )

    return docs.filter(~is_deleted(split_col, doc_id))


def _file_split_id(docs: DataFrame) -> Column | None:
    try:
        metadata = docs.metadataColumn("_metadata")
        split_id = F.xxhash64(
            metadata["file_path"], F.floor(metadata["row_index"] / STRETCH_ROWS)
        )
        docs.select(split_id)
    except AnalysisException:
        return None
    return split_id


def _write_deletion_file(rows: pa.Table, files: DirectFolder) -> pa.Table:
    """Write a split's deleted ids, even if there are none, so a missing file fails the scan."""
    with files.create(f"ids{rows['stretch'][0].as_py():+d}") as file:
        file.write(np.sort(rows["listed"].drop_null().to_numpy()).tobytes())
    return rows.select(["stretch"])[:1]


def _read_deletion_file(stretch: int, files: DirectFolder) -> np.ndarray:
    with files.open(f"ids{stretch:+d}") as file:
        return np.frombuffer(file.read(), np.int64)
