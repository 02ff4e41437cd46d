"""Build a token store from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the data directory from which it
reads auxiliary tables. All stages but the last preserve the document schema. Rows with a null
``doc_id`` are dropped, null text is treated as empty, and empty input produces empty output. The
first four stages select rows during the scan, so the text is shuffled only once, when it is sorted
for the token store.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from hopweave.cli import build_job_parser, main
from hopweave.llm.corpus import read_corpus
from hopweave.llm.decontamination import BenchmarkIndex
from hopweave.llm.jobs import (
    assign_cyclic_weights,
    store_and_verify,
    fit_toxicity_chain,
)
from hopweave.llm.mixing import plan_mix
from hopweave.llm.simhash import drop_near_duplicates
from hopweave.storage import Location, prepare_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the classifier chain flags as toxic, evaluating each row's text separately."""
    return fit_toxicity_chain(spark, sf_dir).drop(docs, "toxic")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage, evaluating each row's text separately."""
    return BenchmarkIndex.build(read_corpus(spark, sf_dir, "benchmark")).drop(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match source weights that cycle through 1, 2 and 3.

    Repeated documents keep their ``doc_id``. Documents with no words are dropped.
    """
    return plan_mix(docs, assign_cyclic_weights(docs)).apply(docs)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: Location | None = None
) -> DataFrame:
    """Write every row as token ids, including repeats, and return a per-row read-back report."""
    return store_and_verify(docs, output or prepare_output_folder(spark, None))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data directory and return the final stage's report.

    Each stage's output is written as Parquet under the stage name and read back by the next stage.
    The token store is written to ``tokens`` in the same directory. A rerun overwrites all outputs.
    """
    output = prepare_output_folder(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    *filter_stages, (last_name, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = (output / name).write_table(stage(spark, docs, sf_dir))
    return (output / last_name).write_table(last_stage(spark, docs, sf_dir, output))


if __name__ == "__main__":
    sys.exit(main(parser=build_job_parser({"run": run}, "corpus_pipeline.py", __doc__)))
