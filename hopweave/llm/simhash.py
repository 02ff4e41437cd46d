"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.llm.characters import iter_text_blocks
from hopweave.llm.corpus import deduplicate_by_id, select_texts
from hopweave.llm.deletions import exclude_documents
from hopweave.llm.trie_join import BITS, find_spanning_links
from hopweave.operators.components import connected_components
from hopweave.operators.graph import Graph
from hopweave.operators.skew import compact_partitions, salted_lookup_join
from hopweave.storage import materialize

SHINGLE_SEED = 42

# Bits are counted in chunks of this many hashes so that the 16-bit counters cannot overflow.
MAX_HASHES_PER_CHUNK = 2**16 - 1


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and the 64-bit SimHash ``fingerprint`` of its ``text``.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, duplicates included, so a tie leaves it unset. A text shorter
    than a shingle is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ConfigurationError("a shingle needs at least one word")
    return select_texts(docs).mapInArrow(
        partial(_fingerprint_rows, shingle_words=shingle_words),
        "doc_id bigint, fingerprint bigint",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the minimum ``doc_id`` in the connected component.
    Fingerprints are deduplicated before the join, so a large group of copies costs no more than one
    document. Rows are deduplicated by ``doc_id``; see ``deduplicate_by_id``.
    """
    fingerprints = materialize(
        compute_fingerprints(
            deduplicate_by_id(docs.select("doc_id", "text")), shingle_words
        )
    )
    num_docs = fingerprints.count()
    vertices = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    vertices = materialize(compact_partitions(vertices, num_docs))
    links = materialize(
        compact_partitions(
            find_spanning_links(vertices, max_distance).distinct(), num_docs
        )
    )
    vertex_components = connected_components(
        Graph(vertices, links, distinct_links=True)
    )
    components = vertices.join(vertex_components, "id").select(
        "fingerprint", F.col("graph_id").alias("component_id")
    )
    return salted_lookup_join(fingerprints, components, ["fingerprint"]).select(
        *fingerprints.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest ``doc_id`` in each group."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return deduplicate_by_id(
        exclude_documents(docs, groups.filter("doc_id != component_id"))
    )


def _fingerprint_rows(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        texts = block["text"].cast(pa.large_binary()).to_pylist()
        packed = b"".join(_fingerprint(text, shingle_words) for text in texts)
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "fingerprint": np.frombuffer(packed, np.int64)}
        )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    # bytes.lower() and bytes.split() only recognise ASCII letters and whitespace.
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), MAX_HASHES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[start : start + MAX_HASHES_PER_CHUNK].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
