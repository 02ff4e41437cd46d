"""Test that stored token IDs match the reference tokenizer and can be looked up by key."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from hopweave.errors import ConfigurationError, MissingInputError
from hopweave.llm import encoding, jobs, token_store
from hopweave.llm.encoding import Encoder
from hopweave.llm.perfect_hash import PerfectHash
from hopweave.llm.token_store import TokenStore, select_keys
from hopweave.session import create_small_df
from hopweave.storage import Location
from tests.llm.support import documents, random_text, read_rows
from tests.support.compare import assert_rows_equal, collect_sorted_rows

EDGE_CASE_CHARS = [*" \n\t\r\x00\x1f\x7f\x85\xa0\u1680\u2003\u2028\u3000àÀ😀é1.'s"]
EDGE_CASE_CHARS += ["the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER_NAME)


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(Path(tokenizer_file).read_text())


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*EDGE_CASE_CHARS, " ", " "])).map("".join), max_size=5
    )
)
def test_piecewise_encoding_matches_tokenizer(encoder, plain_ids, texts):
    ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert encoder.can_cut
    assert counts.tolist() == [len(plain_ids(text)) for text in texts]
    assert ids.tolist() == [id for text in texts for id in plain_ids(text)]


def test_encoder_cache_resets_when_full(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(encoding, "MEMORY_BYTES", 1000)
    for text in (random_text(1, 900), random_text(2, 900), random_text(1, 900)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)
    assert len(encoder.pieces) <= 900


def test_other_tokenizers_fall_back_to_whole_text_encoding(tokenizer_file):
    other_encoder = Encoder(
        Path(tokenizer_file).with_name("word_bpe_49k.json").read_text()
    )
    expected = other_encoder.tokenizer.encode(
        "Two  Words", add_special_tokens=False
    ).ids
    assert (
        not other_encoder.can_cut
        and other_encoder.encode(pa.array(["Two  Words"]))[0].tolist() == expected
    )


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.column_stack(np.divmod(np.arange(count) - 7, 3))
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.words) < 4 * count + 1024


def test_report_matches_tokenizer(spark, sample_dir, plain_ids):
    expected, start = [], 0
    for doc in sorted(
        read_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*plain_ids(doc["text"]), jobs.EOS_TOKEN_ID], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids.tobytes()), 0))
        start += len(ids)
    assert_rows_equal(jobs.write_token_ids(spark, sample_dir), expected)


@pytest.mark.parametrize("end_id, id_type", [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_by_key(
    spark, tmp_path, tokenizer_file, plain_ids, end_id, id_type
):
    texts_by_key = {
        (-(2**63), 0): "# is id 2",
        (1, 0): None,
        (2, 0): "",
        (7, 0): "a copy",
        (7, 1): "a copy",
        (7, 2): "no copy",
        (2**62, 0): random_text(1, 30_000),
    }
    rows = [(doc_id, text) for (doc_id, _), text in reversed(texts_by_key.items())]
    docs = documents(spark, [(None, "no id"), *rows])
    folder = Location(spark, str(tmp_path / "token store é"))
    TokenStore.write(docs, folder, tokenizer_file, end_id)
    store = TokenStore.open(folder)
    ids_by_key = {k: [*plain_ids(t), end_id] for k, t in texts_by_key.items()}

    payload = b"".join(
        file.read_bytes() for file in sorted(Path(folder.path).glob("shard-*"))
    )
    assert np.frombuffer(payload, id_type).tolist() == [
        id for token_ids in ids_by_key.values() for id in token_ids
    ]
    assert {key: store.get(*key).tolist() for key in texts_by_key} == ids_by_key
    assert [doc_id for doc_id in range(8, 200) if store.get(doc_id) is not None] == []

    extra_keys = create_small_df(
        spark, [(7, 0), (7, 3), (5, 0), (None, 0)], "doc_id bigint, copy bigint"
    )
    starts = np.cumsum([0, *map(len, ids_by_key.values())]).tolist()
    expected = [
        (*key, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (key, token_ids), start in zip(ids_by_key.items(), starts)
    ]
    assert_rows_equal(store.fetch(select_keys(docs).union(extra_keys)), expected)


def test_empty_store_counts_as_committed(spark, output, tokenizer_file):
    docs = documents(spark, [])
    with pytest.raises(MissingInputError):
        TokenStore.open(output)
    store = TokenStore.write(docs, output, tokenizer_file, 2)
    assert store.get(1) is None and store.fetch(select_keys(docs)).isEmpty()
    with pytest.raises(ConfigurationError, match="already holds"):
        TokenStore.write(docs, output, tokenizer_file, 2)


def test_overwrite_with_smaller_store_removes_old_keys(
    spark, output, tokenizer_file, plain_ids
):
    TokenStore.write(
        documents(spark, [(id, "old") for id in range(50)]), output, tokenizer_file, 2
    )
    docs = documents(spark, [(7, "a new text")])
    store = TokenStore.write(docs, output, tokenizer_file, 2, replace=True)
    assert store.get(7).tolist() == [*plain_ids("a new text"), 2]
    assert [id for id in range(50) if store.get(id) is not None] == [7]


def test_write_tolerates_stale_files_from_failed_attempt(
    spark, tmp_path, mounted, tokenizer_file, plain_ids
):
    # Simulate files left by a write that failed before committing its manifest.
    for name in (
        "_attempt-1",
        "shard-0000000.bin",
        *(f"index-000000{n}.npz" for n in range(4)),
    ):
        (tmp_path / name).write_bytes(b"stale")
    store = TokenStore.write(
        documents(spark, [(1, "a text")]), mounted, tokenizer_file, 2
    )
    assert store.get(1).tolist() == [*plain_ids("a text"), 2]
    assert all(store.get(id) is None for id in range(2, 40))


def test_worker_crash_mid_shard_does_not_change_token_ids(spark, output, monkeypatch):
    docs = documents(spark, [(id, random_text(id, 50)) for id in range(200)])
    expected = collect_sorted_rows(jobs.store_and_verify(docs, output / "calm"))
    original_encode = Encoder.encode

    def crash_on_second_batch(encoder, texts):
        if len(encoder.pieces) and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return original_encode(encoder, texts)

    monkeypatch.setattr(Encoder, "encode", crash_on_second_batch)
    monkeypatch.setattr(token_store, "ENCODED_BYTES", 2000)
    assert (
        collect_sorted_rows(jobs.store_and_verify(docs, output / "disturbed"))
        == expected
    )
    assert list(Path(output.path, "disturbed", "tokens").glob("_attempt-*"))
