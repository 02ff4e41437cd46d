"""Token IDs stored in raw binary shards, with an index for constant-time document lookup.

A store is a directory containing:

- ``shard-N.bin``: raw little-endian token IDs, 16-bit if the vocabulary fits, otherwise 32-bit.
  Read in order of ``N``, the shards contain all documents sorted by ``doc_id``.
- ``index-N.npz``: a minimal perfect hash over the document keys in hash partition ``N``.
- ``slots-N.bin``: the key fingerprint, token location and token count for each slot of that hash.
- ``manifest.json``, written last: the token dtype and the size of each shard and index partition.
  Files with no size in the manifest are stale leftovers from an earlier store and are ignored.

Tasks read and write these files directly. A file gets its final name only once it is complete, and
its content is the same on every attempt, so failed or retried tasks are safe.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError, MissingInputError
from hopweave.llm.arrays import lengths_to_offsets, find_run_starts, iter_bounded_slices
from hopweave.llm.characters import iter_text_blocks
from hopweave.llm.corpus import select_texts
from hopweave.llm.encoding import Encoder
from hopweave.llm.perfect_hash import PerfectHash, fingerprint
from hopweave.sources.direct import DirectFolder
from hopweave.storage import Location, materialize

MANIFEST = "manifest.json"
KEY_COLUMNS = ["doc_id", "copy"]
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("shard", "<u4")]
)
LOCATION_COLUMNS = ["shard", "offset", "n_tokens"]
ENTRY_SCHEMA = ", ".join(f"{name} bigint" for name in (*KEY_COLUMNS, *LOCATION_COLUMNS))

# Approximate upper bounds on text bytes per shard and keys per index partition.
SHARD_TEXT_BYTES = 256 * 2**20
KEYS_PER_INDEX_PARTITION = 2**16

# Batch sizes within a task: text bytes per encode call and token IDs per read.
ENCODED_BYTES = 2 * 2**20
MAX_IDS_PER_READ = 2**21

# Must match the seed of Spark's xxhash64, which assigns keys to index partitions.
PARTITION_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """The location and manifest of a fully written token store."""

    files: DirectFolder
    id_type: str
    shard_ids: tuple[int, ...]
    part_keys: tuple[int, ...]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: Location,
        tokenizer_file: str,
        end_id: int,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
        replace: bool = False,
    ) -> "TokenStore":
        """Tokenize each row's ``text``, append ``end_id``, and write the shards and index.

        Documents are keyed by ``doc_id`` and a ``copy`` number. Rows with a duplicate ``doc_id``
        (e.g. after mixing) are all stored, sorted by text and numbered from 0. An empty text is
        stored as just ``end_id``. ``tokenizer_file`` is read only on the driver. Overwriting an
        existing store requires ``replace``, and leaves the folder without a valid store until the
        write completes.
        """
        if (folder / MANIFEST).read_json() is not None and not replace:
            raise ConfigurationError(f"{folder.path} already holds a token store")
        if not 0 <= end_id < 2**32:
            raise ConfigurationError("the end id must fit into 32 bits without a sign")
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        id_type = (
            "<u2"
            if max(Encoder(tokenizer_json).id_count, end_id + 1) <= 2**16
            else "<u4"
        )
        files = DirectFolder.of(folder.make_folder())
        texts = select_texts(docs)

        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_rows, total_bytes = texts.agg(
            F.count("*"), F.sum(F.octet_length("text") + 1)
        ).first()
        num_shards = max(parallelism, math.ceil((total_bytes or 0) / shard_text_bytes))
        num_partitions = max(
            parallelism, math.ceil(num_rows / KEYS_PER_INDEX_PARTITION)
        )

        (folder / MANIFEST).write_json(None)
        sorted_texts = texts.repartitionByRange(
            num_shards, "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        writer = _ShardWriter(files, tokenizer_json, id_type, end_id)
        entries = materialize(sorted_texts.mapInArrow(writer.write, ENTRY_SCHEMA))
        token_counts = dict(entries.groupBy("shard").sum("n_tokens").collect())
        indexed = entries.withColumn(
            "part", _index_partition_id(num_partitions)
        ).groupBy("part")
        indexed = indexed.applyInArrow(
            lambda part: _write_index(part, files), "part long, n long"
        )
        key_counts = dict(indexed.collect())

        manifest = {
            "id_type": id_type,
            "shard_ids": [
                token_counts.get(n, 0) for n in range(max(token_counts, default=-1) + 1)
            ],
            "part_keys": [key_counts.get(n, 0) for n in range(num_partitions)],
        }
        (folder / MANIFEST).write_json(manifest)
        return cls.open(folder)

    @classmethod
    def open(cls, folder: Location) -> "TokenStore":
        manifest = (folder / MANIFEST).read_json()
        if manifest is None:
            raise MissingInputError(
                f"there is no finished token store in {folder.path}"
            )
        sizes = tuple(manifest["shard_ids"]), tuple(manifest["part_keys"])
        return cls(DirectFolder.of(folder), manifest["id_type"], *sizes)

    def get(self, doc_id: int, copy: int = 0) -> np.ndarray | None:
        """Return a document's token IDs, or None if the key is not found.

        Reads one index file, one slot and the token IDs directly, without Spark.
        """
        key_hash = PARTITION_SEED
        for value in (doc_id, copy):
            key_hash = xxhash.xxh64_intdigest(
                int(value).to_bytes(8, "little", signed=True), key_hash
            )
        entries = self._locate(
            (key_hash >> 1) % len(self.part_keys), np.array([[doc_id, copy]])
        )
        for batch in self._read_ids(entries.to_batches()):
            return np.frombuffer(batch["ids"][0].as_py(), "<u4")
        return None

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Read the document for each distinct (``doc_id``, ``copy``) key.

        Returns the key columns, ``start`` (the total token count of all preceding documents),
        ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit integers. Unknown and null keys
        are dropped.
        """
        keys = (
            keys.select(*(F.col(name).cast("bigint") for name in KEY_COLUMNS))
            .dropna()
            .distinct()
        )
        requested_keys = keys.withColumn(
            "part", _index_partition_id(len(self.part_keys))
        )
        entries = requested_keys.repartition("part").sortWithinPartitions("part")
        entries = entries.mapInArrow(self._locate_rows, ENTRY_SCHEMA)
        offset_bucket = F.expr(f"offset div {MAX_IDS_PER_READ}")
        num_tasks = max(1, len(self.shard_ids))
        sorted_entries = entries.repartition(
            num_tasks, "shard", offset_bucket
        ).sortWithinPartitions(LOCATION_COLUMNS)
        return sorted_entries.mapInArrow(
            self._read_ids,
            "doc_id bigint, copy bigint, start bigint, n_tokens bigint, ids binary",
        )

    def _locate_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition_ids = batch["part"].to_numpy()
            run_starts = find_run_starts(partition_ids)
            for part, keys in zip(
                partition_ids[run_starts], np.split(_key_matrix(batch), run_starts[1:])
            ):
                yield from self._locate(part, keys).to_batches()

    def _locate(self, part: int, keys: np.ndarray) -> pa.Table:
        """Look up keys in one index partition and return the entries of those found."""
        slots, is_found = np.zeros(len(keys), SLOT_DTYPE), np.zeros(len(keys), bool)
        if self.part_keys[part]:
            with self.files.open(_index_name(part)) as file:
                perfect_hash = PerfectHash(**np.load(pa.BufferReader(file.read())))
            slot_indices = np.maximum(perfect_hash.slots(keys), 0)
            first_slot = slot_indices.min()
            num_slots = np.ptp(slot_indices) + 1
            with self.files.open(_slots_name(part)) as file:
                slot_bytes = file.read_at(
                    num_slots * SLOT_DTYPE.itemsize, first_slot * SLOT_DTYPE.itemsize
                )
            slots = np.frombuffer(slot_bytes, SLOT_DTYPE)[slot_indices - first_slot]
            is_found = slots["fingerprint"] == fingerprint(keys)
        locations = (
            slots[name][is_found].astype(np.int64) for name in LOCATION_COLUMNS
        )
        return pa.table(
            [*keys[is_found].T, *locations], names=[*KEY_COLUMNS, *LOCATION_COLUMNS]
        )

    def _read_ids(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read token IDs for sorted entries, coalescing reads that are contiguous in a shard."""
        shard_starts = lengths_to_offsets(self.shard_ids)
        id_bytes = np.dtype(self.id_type).itemsize
        for batch in batches:
            shard, offset, length = (
                batch[name].to_numpy() for name in LOCATION_COLUMNS
            )
            run_starts = find_run_starts(
                shard, offset - lengths_to_offsets(length)[:-1]
            )
            for run_start, run_end in zip(run_starts, [*run_starts[1:], len(batch)]):
                with self.files.open(_shard_name(shard[run_start])) as file:
                    for chunk in iter_bounded_slices(
                        length[run_start:run_end], MAX_IDS_PER_READ, MAX_IDS_PER_READ
                    ):
                        chunk = slice(run_start + chunk.start, run_start + chunk.stop)
                        bounds = lengths_to_offsets(length[chunk])
                        data = file.read_at(
                            bounds[-1] * id_bytes, offset[chunk.start] * id_bytes
                        )
                        ids = np.frombuffer(data, self.id_type, bounds[-1]).astype(
                            "<u4"
                        )
                        start = shard_starts[shard[chunk]] + offset[chunk]
                        yield pa.record_batch(
                            [
                                *batch[chunk].select(KEY_COLUMNS),
                                start,
                                length[chunk],
                                _slice_token_bytes(ids, bounds),
                            ],
                            names=[*KEY_COLUMNS, "start", "n_tokens", "ids"],
                        )


def select_keys(docs: DataFrame) -> DataFrame:
    """Return the keys that ``TokenStore.write`` assigns to the rows of ``docs``."""
    doc_counts = docs.filter(F.isnotnull("doc_id")).groupBy("doc_id").count()
    copies = F.sequence(F.lit(0), F.col("count") - 1)
    return doc_counts.select("doc_id", F.explode(copies).alias("copy"))


@dataclass(frozen=True)
class _ShardWriter:
    """Tokenizes a partition of sorted texts and writes it as a single shard."""

    files: DirectFolder
    definition: str
    id_type: str
    end_id: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_text_blocks(batches, ENCODED_BYTES, max_rows=ENCODED_BYTES)
        if (first_block := next(blocks, None)) is None:
            return
        encoder = Encoder(self.definition)
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        last_doc_id = None
        last_copy = 0
        with self.files.create(_shard_name(shard)) as file:
            for block in chain([first_block], blocks):
                ids, counts = encoder.encode(block["text"])
                file.write(
                    np.insert(ids.astype(self.id_type), np.cumsum(counts), self.end_id)
                )

                doc_ids = block["doc_id"].to_numpy()
                copies = np.arange(len(block)) - np.searchsorted(doc_ids, doc_ids)
                copies[doc_ids == last_doc_id] += last_copy + 1
                offsets = tokens_written + lengths_to_offsets(counts + 1)
                columns = [
                    doc_ids,
                    copies,
                    np.full(len(block), shard),
                    offsets[:-1],
                    counts + 1,
                ]
                yield pa.record_batch(columns, names=[*KEY_COLUMNS, *LOCATION_COLUMNS])
                tokens_written, last_doc_id, last_copy = (
                    offsets[-1],
                    doc_ids[-1],
                    copies[-1],
                )


def _write_index(entries: pa.Table, files: DirectFolder) -> pa.Table:
    keys = _key_matrix(entries)
    part = entries["part"][0].as_py()
    perfect_hash = PerfectHash.build(keys)
    slot_indices = perfect_hash.slots(keys)
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slots["fingerprint"][slot_indices] = fingerprint(keys)
    for name in LOCATION_COLUMNS:
        slots[name][slot_indices] = entries[name].to_numpy()
    with files.create(_index_name(part)) as file:
        np.savez(file, **vars(perfect_hash))
    with files.create(_slots_name(part)) as file:
        file.write(slots.tobytes())
    return pa.table({"part": [part], "n": [len(keys)]})


def _index_partition_id(num_partitions: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*KEY_COLUMNS), 1) % num_partitions


def _key_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in KEY_COLUMNS])


def _slice_token_bytes(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``ids`` into an Arrow binary array with one value per pair of consecutive bounds."""
    offsets = pa.py_buffer((bounds * ids.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(ids)]
    )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"


def _index_name(part: int) -> str:
    return f"index-{part:07d}.npz"


def _slots_name(part: int) -> str:
    return f"slots-{part:07d}.bin"
