"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each model in the chain is a sparse logistic regression over a text's terms and the predicted
probabilities of the preceding categories. During training those probabilities are out-of-fold: the
document is held out from both feature selection and fitting. Later models therefore learn how
reliable they are on unseen text.

Terms are words, symbol sequences and word prefixes. Prefixes generalize to inflected forms missing
from the labeled data. The chain is fitted on a bounded sample and applied in a single scan.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.functions.arrow import to_column, to_matrix
from hopweave.llm.arrays import lengths_to_offsets, find_run_starts
from hopweave.llm.characters import SPACE, Characters, iter_text_blocks
from hopweave.llm.corpus import select_texts, sanitized_text
from hopweave.llm.logistic import Logistic, SparseRows
from hopweave.operators.skew import broadcast_if_small, top_n_per_group
from hopweave.storage import materialize

# Probability above which a text is assigned to a category. A false negative (keeping a toxic text)
# is treated as three times as costly as a false positive (dropping a clean one).
THRESHOLD = 0.25

STEM_LENGTHS = (4, 5, 6, 7, 8)

# Byte range for length normalization, which weights terms higher in shorter texts. Lengths are
# clipped to this range so that a long text cannot dilute a toxic passage.
SHORT_TEXT, LONG_TEXT = 300, 2000

# Odd hash multiplier with well-distributed bits: 2**64 divided by the golden ratio.
TERM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Minimum G statistic for a term to be selected for a category (p = 0.001).
MIN_ASSOCIATION = 10.8

# Per-text cap on a term's count in the G statistic. A stem repeated in a few examples can still be
# selected, but a single long text is not enough.
MAX_COUNTED_REPEATS = 3

# Number of leading hash bits used to prefilter terms before the vocabulary lookup.
PREFILTER_BITS = 20


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain, with sorted term hashes in ``terms`` and a model per category in ``links``."""

    categories: tuple[str, ...]
    terms: np.ndarray
    links: tuple[Logistic, ...]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``<category>_score`` probability per category.

        Texts with no in-vocabulary terms, including empty texts, get the chain's base rates.
        """
        scored = select_texts(docs).mapInArrow(
            self._score_rows, "doc_id bigint, scores array<double>"
        )
        score_columns = {
            f"{name}_score": F.col("scores")[i]
            for i, name in enumerate(self.categories)
        }
        return scored.withColumns(score_columns).drop("scores")

    def drop(
        self, docs: DataFrame, category: str, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Keep rows with a non-null ``doc_id`` and a ``category`` score of at most ``threshold``.

        Columns are unchanged. Each row is scored on its own ``text`` during the scan, so no join or
        shuffle is needed, regardless of how many rows are dropped.
        """
        if category not in self.categories:
            raise ConfigurationError(
                f"the chain knows {self.categories}, not {category!r}"
            )
        category_index = self.categories.index(category)

        @F.arrow_udf("double")
        def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            batches = (pa.record_batch({"text": text_array}) for text_array in texts)
            for _, features in _vectorize_texts(batches, self.terms):
                yield pa.array(self._follow_links(features)[:, category_index])

        return docs.filter(F.isnotnull("doc_id")).filter(
            score(sanitized_text()) <= threshold
        )

    def _score_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block, features in _vectorize_texts(batches, self.terms):
            scores = to_column(self._follow_links(features))
            yield pa.record_batch({"doc_id": block["doc_id"], "scores": scores})

    def _follow_links(self, features: SparseRows) -> np.ndarray:
        """Apply the models in order and return probabilities of shape (texts, categories)."""
        scores = []
        for model in self.links:
            scores.append(model.predict(features))
            features = features.with_column(scores[-1])
        return np.column_stack(scores)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    terms_per_category: int = 1024,
    folds: int = 3,
) -> ClassifierChain:
    """Fit a classifier chain over ``categories``, in the given order.

    ``labels`` has a ``doc_id`` and a 0/1 column per category. Training uses the ``max_examples``
    labeled documents with the lowest ID hashes. Each category contributes its
    ``terms_per_category`` most strongly associated terms, with ties broken by the lower hash. A
    null label excludes a document from that category's fit only. Duplicate texts are merged and
    count as positive if any duplicate is. A category with no positive examples gets a probability
    near zero.
    """
    if not categories or folds < 2 or min(max_examples, terms_per_category) < 1:
        raise ConfigurationError(
            "give a category, two folds or more, and positive limits"
        )
    sample = _sample_examples(docs, labels, categories, max_examples)
    term_sets = _select_terms(sample, len(categories), folds, terms_per_category)
    terms = np.unique(np.concatenate(term_sets))
    examples = sample.mapInArrow(
        partial(_featurize_examples, terms=terms),
        "lot bigint, labels array<double>, columns array<int>, values array<float>",
    )
    examples = examples.toArrow().sort_by("lot")
    features = SparseRows(
        np.repeat(
            np.arange(examples.num_rows), pc.list_value_length(examples["columns"])
        ),
        pc.list_flatten(examples["columns"]).to_numpy(),
        pc.list_flatten(examples["values"]).to_numpy(),
        (examples.num_rows, len(terms)),
    )
    targets = (
        pc.list_flatten(examples["labels"]).to_numpy().reshape(-1, len(categories))
    )
    excluded_columns = [
        np.flatnonzero(~np.isin(terms, term_set)) for term_set in term_sets
    ]
    models = fit_chain_models(
        features, targets, examples["lot"].to_numpy() % folds, excluded_columns
    )
    return ClassifierChain(tuple(categories), terms, models)


def fit_chain_models(
    features: SparseRows,
    targets: np.ndarray,
    fold_ids: np.ndarray,
    excluded_columns: Sequence[np.ndarray],
) -> tuple[Logistic, ...]:
    """Fit one model per target, adding out-of-fold predictions of earlier targets as features.

    ``excluded_columns`` lists the feature columns to ignore when predicting each fold, followed by
    those to ignore in the final models.
    """
    *excluded_by_fold, excluded_in_chain = excluded_columns
    models = [Logistic.fit(features.without_columns(excluded_in_chain), targets[:, 0])]
    for previous_target, target in zip(targets.T, targets.T[1:]):
        oof_predictions = np.zeros(len(targets))
        for fold, columns in enumerate(excluded_by_fold):
            train_labels = np.where(fold_ids == fold, np.nan, previous_target)
            fold_model = Logistic.fit(features.without_columns(columns), train_labels)
            oof_predictions = np.where(
                fold_ids == fold, fold_model.predict(features), oof_predictions
            )
        features = features.with_column(oof_predictions)
        models.append(Logistic.fit(features.without_columns(excluded_in_chain), target))
    return tuple(models)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_examples: int
) -> DataFrame:
    """Sample distinct texts with their hash (``lot``) and ``labels``. Missing labels are NaN."""
    label_names = [f"label_{i}" for i in range(len(categories))]
    binary_labels = (
        (F.col(name).cast("double") > 0.5).cast("double") for name in categories
    )
    labels = (
        labels.select("doc_id", *binary_labels)
        .toDF("doc_id", *label_names)
        .dropna("all", subset=label_names)
    )
    label_aggs = [F.max(name).alias(name) for name in label_names]
    labels = labels.groupBy("doc_id").agg(*label_aggs)
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialize(
        labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )

    sample = (
        select_texts(docs)
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(*label_aggs)
    )
    label_array = F.array(
        *(F.coalesce(name, F.lit(float("nan"))) for name in label_names)
    )
    text_hash = F.xxhash64("text").alias("lot")
    return materialize(sample.select(text_hash, label_array.alias("labels"), "text"))


def _select_terms(
    sample: DataFrame, num_categories: int, folds: int, limit: int
) -> list[np.ndarray]:
    """Select the most overrepresented terms of each category by G statistic.

    Returns one array of terms per held-out fold, followed by one for the full sample.
    """
    count_names = [f"n_{i}" for i in range(num_categories * 2 * folds)]
    schema = ", ".join(f"{name} bigint" for name in ("term", *count_names))
    term_counts = sample.mapInArrow(
        partial(_count_term_occurrences, folds=folds), schema
    )
    term_counts = materialize(
        term_counts.groupBy("term").agg(*(F.sum(n).alias(n) for n in count_names))
    )
    totals = term_counts.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_names)
    ).first()

    def build_contingency_table(names_by_label: np.ndarray) -> Column:
        pos, neg = (" + ".join(names) for names in names_by_label)
        total_pos, total_neg = (
            sum(totals[name] for name in names) for names in names_by_label
        )
        return F.expr(
            f"({pos} AS yes, {neg} AS no, {total_pos}L AS all_yes, {total_neg}L AS all_no)"
        )

    tables = [
        build_contingency_table(names_by_label[:, np.arange(folds) != held_out_fold])
        for held_out_fold in range(folds + 1)
        for names_by_label in np.array(count_names, object).reshape(
            num_categories, 2, folds
        )
    ]
    pos, neg, total_pos, total_neg = (
        F.col("table")[name] for name in ("yes", "no", "all_yes", "all_no")
    )
    candidates = (
        term_counts.select(
            "term", F.posexplode(F.array(*tables)).alias("list", "table")
        )
        .filter(pos * total_neg > neg * total_pos)
        .select(
            "list",
            "term",
            _g_statistic(pos, neg, total_pos - pos, total_neg - neg).alias("g"),
        )
        .filter(F.col("g") >= MIN_ASSOCIATION)
    )
    top_terms = top_n_per_group(
        candidates, ["list"], [F.desc("g"), "term"], limit
    ).toArrow()
    terms = top_terms["term"].to_numpy()
    held_out_fold = top_terms["list"].to_numpy() // num_categories
    return [terms[held_out_fold == fold] for fold in range(folds + 1)]


def _g_statistic(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute the log-likelihood ratio statistic of the contingency table ``[[a, b], [c, d]]``."""

    def n_log_n(*counts: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count)).otherwise(0.0) for count in counts
        )

    return 2 * (
        n_log_n(a, b, c, d, a + b + c + d) - n_log_n(a + b, c + d, a + c, b + d)
    )


def _hash_terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every term occurrence."""
    characters = Characters.of(texts)
    run_starts = find_run_starts(characters.kinds)
    is_token = characters.kinds[run_starts[:-1]] != SPACE
    starts = run_starts[:-1][is_token]
    lengths = np.diff(run_starts)[is_token]
    rows = characters.text_at(starts)

    # A term's hash is the sum of the hashes of its (position in token, character) pairs.
    run_lengths = np.diff(run_starts, append=len(characters.codes))
    positions = np.arange(len(characters.codes)) - np.repeat(run_starts, run_lengths)
    mixed = (
        (positions.view(np.uint64) << np.uint64(21)) | characters.codes
    ) * TERM_MULTIPLIER
    prefix_sums = np.cumsum((mixed ^ (mixed >> np.uint64(29))) * TERM_MULTIPLIER)

    start_sums = prefix_sums[starts - 1]
    occurrences = [(rows, ~(prefix_sums[starts + lengths - 1] - start_sums))]
    for length in STEM_LENGTHS:
        eligible = np.flatnonzero(lengths >= length)
        occurrences.append(
            (
                rows[eligible],
                prefix_sums[starts[eligible] + length - 1] - start_sums[eligible],
            )
        )
    rows, hashes = map(np.concatenate, zip(*occurrences))
    return rows, hashes.view(np.int64)


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch], folds: int
) -> Iterator[pa.RecordBatch]:
    """Count each term, with columns ordered by category, label (positive first), then fold."""
    for block in iter_text_blocks(batches, max_bytes=2**20):
        rows, hashes = _hash_terms(block["text"].to_pylist())
        terms, term_indices = np.unique(hashes, return_inverse=True)
        cells, counts = np.unique(
            term_indices * block.num_rows + rows, return_counts=True
        )
        (term_indices, rows), counts = np.divmod(cells, block.num_rows), np.minimum(
            counts, MAX_COUNTED_REPEATS
        )

        fold_ids = block["lot"].to_numpy() % folds
        count_columns = {}
        for labels, label_value, fold in product(
            to_matrix(block["labels"]).T, (1, 0), range(folds)
        ):
            mask = ((labels == label_value) & (fold_ids == fold))[rows]
            sums = np.bincount(term_indices[mask], counts[mask], len(terms))
            count_columns[f"n_{len(count_columns)}"] = sums.astype(np.int64)
        yield pa.record_batch({"term": terms, **count_columns})


def _vectorize_texts(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, SparseRows]]:
    """Yield each block of rows with its sparse ``log(1 + count)`` features for ``terms``.

    Counts are scaled up for shorter texts.
    """
    prefilter = np.zeros(2**PREFILTER_BITS, bool)
    prefilter[terms >> (64 - PREFILTER_BITS)] = True
    for block in iter_text_blocks(batches):
        rows, hashes = _hash_terms(block["text"].to_pylist())
        candidates = np.flatnonzero(prefilter[hashes >> (64 - PREFILTER_BITS)])
        rows = rows[candidates]
        hashes = hashes[candidates]
        columns = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        cells = (rows << 32 | columns)[terms[columns] == hashes]
        cells, counts = np.unique(cells, return_counts=True)
        text_lengths = np.clip(
            pc.binary_length(block["text"]).to_numpy(), SHORT_TEXT, LONG_TEXT
        )
        values = np.log1p(
            counts * np.sqrt(LONG_TEXT / text_lengths)[cells >> 32]
        ).astype(np.float32)
        yield block, SparseRows(
            cells >> 32, cells & 0xFFFFFFFF, values, (len(block), len(terms))
        )


def _featurize_examples(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block, features in _vectorize_texts(batches, terms):
        offsets = lengths_to_offsets(
            np.bincount(features.rows, minlength=len(block))
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "lot": block["lot"],
                "labels": block["labels"],
                "columns": pa.ListArray.from_arrays(
                    offsets, features.columns.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, features.values),
            }
        )
