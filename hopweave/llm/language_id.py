"""Language identification with a string kernel and kernel ridge regression.

Uses the blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014): the number of
distinct character n-grams, up to a maximum length, shared by two texts, normalised so that
self-similarity is 1. N-grams are hashed into buckets to bound the model size for any alphabet.

The Nyström approximation restricts the solution to linear combinations of a few landmark texts.
Each task computes partial sums of the normal equations, whose size depends only on the landmarks,
and a single solve yields a one-vs-rest regressor for every language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.llm.characters import Characters, hash_ngrams, iter_text_blocks
from hopweave.llm.corpus import select_texts
from hopweave.storage import materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"

BUCKET_BITS = 18

# Maximum texts per matrix multiplication, and maximum landmarks across all languages.
BLOCK_TEXTS = 128
MAX_LANDMARKS = 1024

# Maximum landmark n-grams unpacked per matrix multiplication.
GRAMS_PER_MATMUL = 8192


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest model with one kernel regressor per language.

    The outputs for a text are its kernel values against the landmarks, multiplied by their
    coefficients. Because the kernel is a dot product of presence vectors, ``weights`` precomputes
    the landmark vectors times the coefficients, so scoring a batch is one matrix multiplication.
    """

    languages: tuple[str, ...]
    max_gram: int
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id``, predicted ``language`` and a ``score`` in [0, 1] for each row.

        The score is the top language's fraction of the summed positive outputs. Ties go to the
        language that sorts first. Rows whose ``text`` has no letters get ``und`` with score 0, as
        do all rows if the model had no training examples.
        """
        texts = select_texts(docs).withColumn("has_letter", F.col("text").rlike(LETTER))
        return texts.mapInArrow(
            self._predict_rows, "doc_id bigint, language string, score double"
        )

    def _predict_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*self.languages, UNDETERMINED])
        for block in iter_text_blocks(batches, max_rows=BLOCK_TEXTS):
            ngrams, presence = build_presence_matrix(
                block["text"].to_pylist(), self.max_gram
            )
            # Skip normalisation: it scales a text's outputs equally, affecting no label or score.
            outputs = (presence.astype(np.float32) @ self.weights[ngrams]).astype(
                np.float64
            )
            positive = np.maximum(outputs, 0)
            scores = positive.max(axis=1) / np.maximum(positive.sum(axis=1), 1e-30)
            has_letter = block["has_letter"].to_numpy(zero_copy_only=False)
            label_indices = np.where(
                has_letter, outputs.argmax(axis=1), len(self.languages)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "language": labels.take(label_indices),
                    "score": scores * has_letter,
                }
            )


def fit_language_model(
    examples: DataFrame,
    landmarks: int = 256,
    max_gram: int = 4,
    ridge: float = 0.1,
    examples_per_language: int = 2000,
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Samples up to roughly ``examples_per_language`` distinct texts per language by lowest hash. The
    ``landmarks`` are split evenly across languages and also chosen by lowest hash. Training is
    therefore deterministic and unaffected by duplicates or rows without letters.
    """
    if min(landmarks, max_gram, examples_per_language) < 1 or ridge <= 0:
        raise ConfigurationError(
            "landmarks, n-gram length, ridge and examples must be positive"
        )
    labelled = select_texts(examples, "lang").filter(F.isnotnull("lang"))
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    labelled = labelled.filter(F.col("text").rlike(LETTER)).withColumn(
        "lot", sample_key
    )
    counts = dict(
        labelled.groupBy("lang").agg(F.count_distinct("lot")).take(MAX_LANDMARKS + 1)
    )
    if max(landmarks, len(counts)) > MAX_LANDMARKS:
        raise ConfigurationError(
            f"at most {MAX_LANDMARKS} landmarks and languages are supported"
        )

    sample = _sample_examples(labelled, counts, examples_per_language, max_gram)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    quota = max(1, landmarks // max(1, len(counts)))
    landmark_rows = (
        sample.withColumn("rank", rank).filter(F.col("rank") <= quota).toArrow()
    )
    if not landmark_rows.num_rows:
        return LanguageModel((), max_gram, np.zeros((2**BUCKET_BITS, 1), np.float32))

    basis = _Landmarks(
        landmark_rows.sort_by([("lang", "ascending"), ("lot", "ascending")])
    )
    coefficients = basis.solve(sample, ridge)
    return LanguageModel(basis.languages, max_gram, basis.weigh(coefficients))


def build_presence_matrix(
    texts: Sequence[str], max_gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram buckets found in ``texts`` and a boolean text-by-bucket presence matrix."""
    letters, _ = Characters.of(texts).words_only()
    sentinel = 2**BUCKET_BITS
    seen = np.zeros(sentinel + 1, bool)
    buckets_by_length = list(
        hash_ngrams(letters.codes, range(1, max_gram + 1), BUCKET_BITS)
    )
    for overlap, buckets in enumerate(buckets_by_length):
        cross_boundary = (
            letters.offsets[1:-1, None] - np.arange(1, overlap + 1)
        ).ravel()
        buckets[
            cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(buckets))]
        ] = sentinel
        seen[buckets] = True

    ngrams = np.flatnonzero(seen[:sentinel])
    bucket_to_column = np.full(sentinel + 1, len(ngrams), np.int32)
    bucket_to_column[ngrams] = np.arange(len(ngrams))
    presence = np.zeros((len(texts), len(ngrams) + 1), bool)
    row_offsets = np.repeat(
        np.arange(len(texts)) * presence.shape[1], np.diff(letters.offsets)
    )
    for buckets in buckets_by_length:
        presence.ravel()[row_offsets[: len(buckets)] + bucket_to_column[buckets]] = True
    return ngrams, presence[:, :-1]


def _sample_examples(
    labelled: DataFrame,
    counts: dict[str, int],
    examples_per_language: int,
    max_gram: int,
) -> DataFrame:
    """Sample distinct texts by hash, returning ``lang``, sample key ``lot`` and ``grams``."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, max_rows=BLOCK_TEXTS):
            ngrams, presence = build_presence_matrix(
                block["text"].to_pylist(), max_gram
            )
            ngram_lists = pa.array(
                [ngrams[row] for row in presence], pa.list_(pa.int32())
            )
            yield block.select(["lang", "lot"]).append_column("grams", ngram_lists)

    fractions = F.map_from_arrays(
        F.lit(list(counts)).cast("array<string>"),
        F.lit([examples_per_language / count for count in counts.values()]).cast(
            "array<double>"
        ),
    )
    sampled = labelled.filter(F.col("lot") < fractions[F.col("lang")])
    distinct = sampled.select("lang", "lot", "text").distinct()
    return materialize(
        distinct.mapInArrow(extract_ngrams, "lang string, lot double, grams array<int>")
    )


class _Landmarks:
    """Landmark texts stored as a bit-packed bucket-by-landmark presence matrix."""

    def __init__(self, rows: pa.Table):
        self.languages = tuple(sorted(set(rows["lang"].to_pylist())))
        self.count = rows.num_rows
        self.norms = np.sqrt(pc.list_value_length(rows["grams"]).to_numpy())
        self.bits = np.zeros((2**BUCKET_BITS, (self.count + 7) // 8), np.uint8)
        for index, ngrams in enumerate(rows["grams"]):
            self.bits[ngrams.values.to_numpy(), index // 8] |= 128 >> index % 8
        blocks = rows.to_batches(max_chunksize=BLOCK_TEXTS)
        self.own_kernel = np.vstack([self.kernel(block["grams"]) for block in blocks])

    def kernel(self, ngram_lists: pa.ListArray) -> np.ndarray:
        """Compute the kernel matrix between texts, given as n-gram buckets, and the landmarks."""
        sizes = pc.list_value_length(ngram_lists).to_numpy()
        ngrams, columns = np.unique(
            ngram_lists.flatten().to_numpy(), return_inverse=True
        )
        presence = np.zeros((len(ngram_lists), len(ngrams)), bool)
        presence[np.repeat(np.arange(len(ngram_lists)), sizes), columns] = True
        shared_counts = sum(
            presence[:, chunk] @ vectors for chunk, vectors in self._unpack(ngrams)
        )
        return shared_counts / np.sqrt(sizes)[:, None] / self.norms

    def solve(self, sample: DataFrame, ridge: float) -> np.ndarray:
        """Solve the ridge regression for the landmark coefficients, one column per language."""
        partial_sums = sample.mapInArrow(
            partial(_compute_normal_equations, basis=self), "cell bigint, sum double"
        )
        totals = (
            partial_sums.groupBy("cell")
            .agg(F.sum("sum").alias("sum"))
            .toArrow()
            .sort_by("cell")
        )
        gram_matrix, moments = np.hsplit(
            totals["sum"].to_numpy().reshape(self.count, -1), [self.count]
        )
        # Use least squares because redundant landmarks make the system singular.
        return np.linalg.lstsq(
            gram_matrix + ridge * self.own_kernel, moments, rcond=1e-12
        )[0]

    def weigh(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute per-bucket weights as the normalised presence vectors times the coefficients."""
        scaled = (coefficients / self.norms[:, None]).astype(np.float32)
        chunks = self._unpack(np.arange(len(self.bits)))
        return np.vstack([vectors @ scaled for _, vectors in chunks])

    def _unpack(self, ngrams: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(ngrams), GRAMS_PER_MATMUL):
            chunk = slice(start, start + GRAMS_PER_MATMUL)
            bits = np.unpackbits(self.bits[ngrams[chunk]], axis=1, count=self.count)
            yield chunk, bits.astype(np.float32)


def _compute_normal_equations(
    batches: Iterator[pa.RecordBatch], basis: _Landmarks
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial sums of the augmented matrix ``[K'K | K'Y]``."""
    sums = np.zeros((basis.count, basis.count + len(basis.languages)))
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_TEXTS):
            block = batch.slice(start, BLOCK_TEXTS)
            label_indices = pc.index_in(
                block["lang"], pa.array(basis.languages)
            ).to_numpy()
            targets = label_indices[:, None] == np.arange(len(basis.languages))
            kernel = basis.kernel(block["grams"])
            sums += kernel.T @ np.hstack([kernel, targets])
    if sums.any():
        yield pa.record_batch({"cell": np.arange(sums.size), "sum": sums.ravel()})
