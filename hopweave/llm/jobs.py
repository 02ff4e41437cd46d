"""Jobs that apply the operators to the full tables of a data directory, one report per job."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.functions.parsing import optimization_barrier
from hopweave.llm.corpus import read_corpus
from hopweave.llm.decontamination import BenchmarkIndex
from hopweave.llm.divergence import profile_sources
from hopweave.llm.embeddings import to_fixed_point, pad_or_truncate, get_max_width
from hopweave.llm.language_id import fit_language_model
from hopweave.llm.line_dedup import remove_repeated_windows
from hopweave.llm.main_text import BlockRules, main_text
from hopweave.llm.mixing import plan_mix, source_key
from hopweave.llm.passages import MatchRule
from hopweave.llm.personal_data import FORMATS, find_personal_data
from hopweave.llm.simhash import find_near_duplicate_groups
from hopweave.llm.token_store import TokenStore, select_keys
from hopweave.llm.toxicity import THRESHOLD, ClassifierChain, fit_chain
from hopweave.llm.url_filter import classify_urls
from hopweave.llm.vector_search import ApproximationFile
from hopweave.llm.whitening import fit_whitening
from hopweave.operators.skew import has_oversized_group, with_position
from hopweave.session import create_small_df
from hopweave.storage import Location, prepare_output_folder

TOKENIZER_NAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# URL filter rules for the pages table, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

log = logging.getLogger(__name__)


def search_embeddings(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for every 50th embedding, excluding itself.

    Components are quantized to steps of 1/256, so the scores are exact integers.
    """
    vectors = to_fixed_point(
        read_corpus(spark, data_dir, "embeddings"), "vec_id", "embedding", 256
    )
    top_k = ApproximationFile.build(vectors).search(vectors.filter("id % 50 = 0"), k)
    return top_k.withColumnRenamed("id", "vec_id")


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data (PII) in each document, as comma-separated ``kind:start:end`` spans.

    The per-kind counts and ``base_sha256`` cover the fixed-format matches, which do not depend on
    the rest of the corpus. ``spans`` also includes the inferred matches, such as secrets, as
    ``likely_<kind>``. ``has_personal_data`` is true if the document has any span.
    """
    docs = read_corpus(spark, data_dir)
    inferred = F.col("inferred")
    kind = F.when(inferred, F.concat(F.lit("likely_"), "kind")).otherwise(F.col("kind"))
    span = F.struct(
        "start",
        F.array_position(F.lit(list(FORMATS)), F.col("kind")),
        F.concat_ws(":", kind, "start", "end").alias("text"),
    )

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["text"], ",")

    doc_spans = _distinct_doc_ids(docs).join(
        find_personal_data(docs).spans, "doc_id", "left"
    )
    return doc_spans.groupBy("doc_id").agg(
        *(F.count_if(kind == name).alias(f"n_{name}") for name in FORMATS),
        F.sha2(format_spans(F.when(~inferred, span)), 256).alias("base_sha256"),
        format_spans(span).alias("spans"),
        F.count_if(inferred).alias("n_inferred"),
        (F.count("kind") > 0).alias("has_personal_data"),
    )


def write_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Store the documents as token ids, then read each back through the index and report it."""
    output = prepare_output_folder(spark, output_dir)
    return store_and_verify(read_corpus(spark, data_dir), output, tokenizer_dir)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document as toxic or not, and include the predicted probabilities."""
    scores = fit_toxicity_chain(spark, data_dir).predict(read_corpus(spark, data_dir))
    is_toxic = (F.col("toxic_score") > THRESHOLD).alias("toxic")
    return scores.select("doc_id", is_toxic, "toxic_score", "junk_score")


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``. URLs that match no rule are allowed."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_corpus(spark, data_dir, "pages"), rules)


def mix_sources(
    spark: SparkSession, data_dir: str, *, total_share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Plan a mix of ``total_share`` times the corpus size, with source weights cycling 1, 2, 3."""
    docs = read_corpus(spark, data_dir)
    mix = plan_mix(docs, assign_cyclic_weights(docs), total_share, max_copies)
    return mix.report().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def report_benchmark_leaks(
    spark: SparkSession, data_dir: str, *, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Report each document's benchmark contamination, with the matched items and positions."""
    index = BenchmarkIndex.build(read_corpus(spark, data_dir, "benchmark"), rule)
    docs = read_corpus(spark, data_dir).filter(F.isnotnull("doc_id"))
    doc_leaks = docs.select("doc_id", index.leaks().alias("leaks"))
    return doc_leaks.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def remove_repeated_lines(
    spark: SparkSession, data_dir: str, *, window_lines: int = 3
) -> DataFrame:
    """Deduplicate runs of ``window_lines`` or more lines, keeping the first occurrence."""
    return remove_repeated_windows(read_corpus(spark, data_dir), window_lines)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is held out of training for evaluation."""
    docs = read_corpus(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
    )


def audit_source_divergence(
    spark: SparkSession, data_dir: str, *, min_documents: int = 30, top_terms: int = 50
) -> DataFrame:
    """Report pairwise source distances per language, and each source's overrepresented terms.

    Where ``part`` is ``pair``, ``item`` is another source and ``value`` is the distance to it.
    Where it is ``term``, ``item`` is a term and ``value`` is its excess frequency over the language
    as a whole. Values are in parts per billion.
    """
    profiles = profile_sources(read_corpus(spark, data_dir), min_documents)
    pairs = profiles.distances()
    terms = profiles.distinctive_terms(top_terms)
    pairs = pairs.select("lang", "source", F.lit("pair"), "other", "distance", "rank")
    terms = terms.select("lang", "source", F.lit("term"), "term", "excess", "rank")
    return pairs.union(terms).toDF("lang", "source", "part", "item", "value", "rank")


def extract_page_texts(
    spark: SparkSession, data_dir: str, *, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Extract each page's article as plain ``text``, without boilerplate (menus, ads, comments)."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html", rules).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def whiten_embeddings(
    spark: SparkSession, data_dir: str, *, components: int = 16
) -> DataFrame:
    """Return each embedding's leading whitened ``components``, one per row, with audit metrics.

    Each entry ``c`` is quantized to the integer ``x = floor(64 * c) + 1000000``. With ``S`` the
    element-wise sum of the ``n`` distinct vectors, ``deviation`` is the exact sum of
    ``(n * x - S) ** 2``. It grows quadratically with ``n``, so ``wide_deviation`` holds the same
    value as a 38-digit decimal. Each column is null on overflow.
    """
    vectors = to_fixed_point(
        read_corpus(spark, data_dir, "embeddings"), "vec_id", "embedding", 64
    )
    shifted = F.transform(
        pad_or_truncate(get_max_width(vectors)), lambda x: x + 1_000_000
    )
    vectors = vectors.withColumn("vector", optimization_barrier(shifted))
    whitening = fit_whitening(vectors, components)

    n = F.lit(whitening.count).cast("bigint")
    sums = F.lit(whitening.sums)

    def compute_deviation(dtype: str) -> Column:
        def scale_and_center(x: Column, total: Column) -> Column:
            return F.try_subtract(F.try_multiply(n, x.cast(dtype)), total)

        return F.aggregate(
            F.zip_with("vector", sums, scale_and_center),
            F.lit(0).cast(dtype),
            lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
        )

    # Decimal arithmetic is slow, so fall back to it only for rows that overflow a bigint.
    deviation = F.coalesce(
        compute_deviation("bigint"), compute_deviation("decimal(38)")
    )
    whitened = whitening.apply(vectors).select(
        "id", deviation.alias("wide_deviation"), "whitened"
    )
    return whitened.select("id", "wide_deviation", F.posexplode("whitened")).select(
        F.col("id").alias("vec_id"),
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        F.col("wide_deviation").try_cast("bigint").alias("deviation"),
        F.col("col").alias("whitened"),
        F.lit(whitening.explained)[F.col("pos")].alias("explained"),
        F.lit(whitening.identity_error).alias("identity_error"),
        "wide_deviation",
    )


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the labeled documents in a data directory.

    The labels cover junk and toxic text, so the chain predicts ``junk`` first and uses it as a
    feature for ``toxic``.
    """
    labels = read_corpus(spark, data_dir, "labels").withColumn(
        "junk", 1 - F.col("quality")
    )
    return fit_chain(read_corpus(spark, data_dir), labels, ["junk", "toxic"])


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` of 1, 2, 3, 1, ... in code point order, nulls last."""
    sources = docs.select("source", source_key(), F.lit("all").alias("list")).distinct()
    ranked = with_position(
        sources, ["list"], "source_key", has_oversized_group(sources, ["list"])
    )
    return ranked.select("source", (F.col("position") % 3 + 1).alias("weight"))


def store_and_verify(
    docs: DataFrame, output: Location, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, then read it back and return each row's offset and checksum.

    The store is written to ``tokens`` under ``output``, overwriting any from a previous run.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if tokenizer_dir is None:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    store_dir = output / "tokens"
    tokenizer_file = os.path.join(tokenizer_dir, TOKENIZER_NAME)
    store = TokenStore.write(
        docs, store_dir, tokenizer_file, EOS_TOKEN_ID, replace=True
    )
    log.info("the token store is %s", store_dir.path)
    return store.fetch(select_keys(docs)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy"
    )


def _distinct_doc_ids(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id").dropna().distinct()
