"""Test that each stage's output propagates to the token store and clean documents pass the filters."""

import subprocess
import sys
from collections import Counter

import pytest

import corpus_pipeline
from hopweave import cli
from hopweave.llm import deletions
from hopweave.llm.corpus import read_corpus
from hopweave.llm.deletions import exclude_documents
from hopweave.operators import skew
from hopweave.storage import Location
from tests.llm.support import (
    write_corpus_folder,
    documents,
    get_executed_plan,
    random_text,
)
from tests.support.compare import collect_sorted_rows

BENCHMARK_ITEM = random_text(-1, 30, "qrstuv")
CLEAN_DOCS = {id: random_text(id, 20 + id % 7) for id in range(1, 61)} | {
    61: None,
    62: random_text(62, 20_000),
}

# "zurvy" is a made-up placeholder for an insult.
TOXIC_DOCS = {id: f"{random_text(id, 20)} zurvy zurvy" for id in range(100, 120)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1].upper(), 201: "", 202: f"{CLEAN_DOCS[62]} again"}
CONTAMINATED_DOCS = {300: f"{random_text(300, 10)} {BENCHMARK_ITEM}"}

READER_SCRIPT = """
import sys, zlib
from hopweave.llm.token_store import TokenStore
from hopweave.session import build_session
from hopweave.storage import Location

store = TokenStore.open(Location(build_session(), sys.argv[1]))
print(*(zlib.crc32(store.get(int(id)).tobytes()) for id in sys.argv[2:]))
"""


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = [
        *(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items(),
        (2, CLEAN_DOCS[2]),
        (None, "no id"),
    ]
    sources = None, "a", "b"
    tables = {
        "documents": [
            (id, text, None, sources[(id or 0) % 3], None) for id, text in texts
        ],
        "labels": [
            (id, 1, int(id in TOXIC_DOCS)) for id in CLEAN_DOCS | TOXIC_DOCS if id % 4
        ],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    return write_corpus_folder(spark, tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    return Location(spark, str(tmp_path_factory.mktemp("prepared")))


@pytest.fixture(scope="module")
def report(spark, data_dir, output):
    return run_command(spark, data_dir, output)


def run_command(spark, data_dir, output):
    parser = cli.build_job_parser({"run": corpus_pipeline.run})
    result = cli.run(spark, parser.parse_args(["run", data_dir, output.path]))
    return result.orderBy("doc_id", "copy").collect()


def test_each_stage_consumes_previous_stage_output(spark, output, report):
    def read_stage_ids(stage):
        stage_df = spark.read.parquet((output / stage).path)
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        return sorted(row.doc_id for row in stage_df.collect())

    assert read_stage_ids("toxicity") == sorted(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, 2]
    )
    assert read_stage_ids("near_dedup") == [*CLEAN_DOCS, *CONTAMINATED_DOCS]
    assert read_stage_ids("decontamination") == [*CLEAN_DOCS]
    mixed_ids = read_stage_ids("mixing")
    assert set(mixed_ids) < set(CLEAN_DOCS) and max(Counter(mixed_ids).values()) == 3
    assert [row.doc_id for row in report] == mixed_ids
    assert [row.start for row in report[1:]] == [
        row.start + row.n_tokens for row in report[:-1]
    ]


def test_rerun_without_broadcast_matches_and_store_is_readable_from_subprocess(
    spark, data_dir, output, report, monkeypatch, setting, pytestconfig
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert run_command(spark, data_dir, output) == report

    command = [sys.executable, "-c", READER_SCRIPT, (output / "tokens").path]
    ids = [str(row.doc_id) for row in report]
    stdout = subprocess.check_output(
        [*command, *ids], cwd=pytestconfig.rootpath, text=True
    )
    assert stdout.split() == [str(row.ids_crc32) for row in report]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input_with_extra_columns(spark, data_dir, name, stage):
    docs = documents(spark, [])
    result = stage(spark, docs, data_dir)
    assert result.isEmpty()
    assert result.dtypes == docs.dtypes or name == "token_ids"


@pytest.mark.parametrize(
    "name, ids",
    [
        ("toxicity", [1, 1, 2, 3, 4, 6]),
        ("near_dedup", [1, 2, 5, 6]),
        ("decontamination", [1, 1, 2, 3, 4, 5]),
        ("mixing", [1, 4, 5, 6]),
        ("token_ids", [1, 1, 2, 3, 4, 5, 6]),
    ],
)
def test_stage_handles_edge_case_rows_with_conflicting_columns(
    spark, data_dir, tmp_path, name, ids
):
    texts = [
        CLEAN_DOCS[1],
        None,
        "",
        DUPLICATE_DOCS[200],
        TOXIC_DOCS[100],
        CONTAMINATED_DOCS[300],
    ]
    docs = documents(spark, [*enumerate(texts, 1), (1, CLEAN_DOCS[1]), (None, "no id")])
    location = Location(spark, str(tmp_path / "docs"))
    docs.write.parquet(location.path)
    result = dict(corpus_pipeline.STAGES)[name](
        spark, location.read_table(docs.schema), data_dir
    )
    assert collect_sorted_rows(result, "doc_id") == [(id,) for id in ids]
    assert name == "token_ids" or set(result.collect()) <= set(docs.collect())
    assert name == "token_ids" or result.dtypes == docs.dtypes


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_non_final_stages_do_not_shuffle_text(spark, sample_dir, name, stage):
    plan = get_executed_plan(stage(spark, read_corpus(spark, sample_dir), sample_dir))
    assert plan.count("FileScan") == 1 and "- Exchange" not in plan


def test_excludes_ids_across_multiple_row_ranges_and_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deletions, "STRETCH_ROWS", 7)
    source_df = spark.range(0, 200, 1, 3).selectExpr(
        "int(id % 150) AS doc_id", "id AS _metadata"
    )
    docs = Location(spark, str(tmp_path / "docs")).write_table(source_df)
    rejected = spark.range(-9, 100, 3).toDF("doc_id")
    expected = [row for row in collect_sorted_rows(docs) if row[0] % 3 or row[0] > 99]
    assert (
        collect_sorted_rows(exclude_documents(docs, rejected))
        == collect_sorted_rows(exclude_documents(source_df, rejected))
        == expected
    )
    assert "Join" not in get_executed_plan(exclude_documents(docs, rejected))
