"""Helpers for building small test corpora. All text in this folder is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.llm.corpus import SCHEMAS
from hopweave.session import create_small_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "count size key kind value start lot copies docs id term rate whitened a.b".split()
)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = create_small_df(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.select("*", *(F.lit("extra").alias(name) for name in missing_columns))


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a reproducible string of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_corpus_folder(
    spark: SparkSession, folder: Path, **tables: Sequence[tuple]
) -> str:
    """Write each keyword argument's rows to the table of that name and return the folder path."""
    for name, rows in tables.items():
        create_small_df(spark, rows, SCHEMAS[name]).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)
