"""PCA whitening: centre embeddings, rotate them onto their principal axes, scale to unit variance.

Tasks sum the outer products of centred vectors, so a large common offset causes no precision loss.
Only the covariance matrix, whose size depends on the vector width alone, is collected to the
driver. ``spectral`` computes its eigendecomposition, and the projection is broadcast to the tasks
that apply it.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.functions.arrow import to_column, to_matrix
from hopweave.llm.embeddings import pad_or_truncate, select_valid_vectors
from hopweave.llm.spectral import eigenpairs
from hopweave.operators.totals import FAN_IN, Totals, tree_sum
from hopweave.storage import materialize

# Maximum vector width. At this width the covariance takes 128 MB, and the projection up to 128 MB.
MAX_WIDTH = 4096

# Approximate maximum bytes of partial covariances that one process aggregates.
SUMMED_BYTES = 2**27

# Components with a variance below this fraction of the largest are dropped as rounding noise.
MIN_VARIANCE_RATIO = 1e-12


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform.

    Attributes:
        count: Number of distinct vectors used for fitting.
        sums: Per-dimension sums of those vectors, exact for integer vectors.
        variances: Eigenvalues of the covariance (normalised by ``count``), in descending order.
        axes: Unit eigenvectors as columns, each signed so that its largest entry is positive.
        total_variance: Trace of the covariance.
        identity_error: Maximum absolute difference between the whitened covariance and the
            identity matrix. Measured on the vectors, not derived from the eigenvalues.
    """

    count: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Return ``id``, ``vector`` and ``whitened`` for every valid row, including duplicates.

        Vectors are first resized to the fitted width; see ``pad_or_truncate``.
        """
        model = self.sums / max(self.count, 1), self.axes / np.sqrt(self.variances)
        broadcast_model = vectors.sparkSession.sparkContext.broadcast(model)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mean, projection = broadcast_model.value
            for batch in batches:
                whitened = (to_matrix(batch["vector"]) - mean) @ projection
                yield batch.append_column("whitened", to_column(whitened))

        valid_vectors = select_valid_vectors(vectors).select(
            "id", pad_or_truncate(len(self.sums))
        )
        schema = valid_vectors.withColumn(
            "whitened", F.lit(None).cast("array<double>")
        ).schema
        return valid_vectors.mapInArrow(project, schema)


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening:
    """Fit the top ``components`` (all by default) on the valid ``id`` and ``vector`` rows.

    Vectors are deduplicated so that frequent duplicates cannot bias the axes. Short vectors are
    zero-padded. Zero-variance directions are dropped, so fewer than two distinct vectors produce
    no components. Components with equal variance get an arbitrary orthonormal basis of their
    subspace.
    """
    if components is not None and components < 1:
        raise ConfigurationError("ask for at least one component")
    vectors = select_valid_vectors(vectors)
    distinct_vectors = materialize(vectors.select("vector").distinct())
    min_width, width = distinct_vectors.agg(
        F.min(F.size("vector")), F.max(F.size("vector"))
    ).first()
    width = width or 1
    if width > MAX_WIDTH:
        raise ConfigurationError(
            f"vectors may have {MAX_WIDTH} components, not {width}"
        )
    if min_width != width:
        distinct_vectors = materialize(
            distinct_vectors.select(pad_or_truncate(width)).distinct()
        )

    count, sums = _sum_dimensions(distinct_vectors, width)
    covariance = (
        _covariance(distinct_vectors, sums / count)
        if count
        else np.zeros((width, width))
    )
    variances, axes = map(np.array, zip(*islice(eigenpairs(covariance), components)))
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    has_variance = variances > MIN_VARIANCE_RATIO * variances[0]
    whitening = Whitening(
        count,
        sums,
        variances[has_variance],
        axes[has_variance].T,
        float(np.trace(covariance)),
    )
    if not has_variance.any():
        return whitening

    whitened = whitening.apply(distinct_vectors.withColumn("id", F.lit(0)))
    whitened_cov = _covariance(
        whitened.select(F.col("whitened").alias("vector")), np.zeros(has_variance.sum())
    )
    return replace(
        whitening,
        identity_error=float(np.abs(whitened_cov - np.eye(len(whitened_cov))).max()),
    )


def _sum_dimensions(vectors: DataFrame, width: int) -> tuple[int, np.ndarray]:
    exploded = vectors.select(F.posexplode("vector").alias("dimension", "x"))
    totals = sorted(
        exploded.groupBy("dimension").agg(F.count("*"), F.sum("x")).collect()
    )
    if not totals:
        return 0, np.zeros(width, np.int64)
    _, counts, sums = zip(*totals)
    return counts[0], np.array(sums)


def _covariance(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Compute the covariance matrix of vectors whose mean is at or close to ``centre``."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Totals]:
        for batch in batches:
            centred = to_matrix(batch["vector"]) - centre
            yield {
                "count": len(centred),
                "sums": centred.sum(0),
                "products": centred.T @ centred,
            }

    fan_in = int(np.clip(SUMMED_BYTES // (8 * len(centre) ** 2), 2, FAN_IN))
    totals = tree_sum(vectors, compute_moments, vectors.rdd.getNumPartitions(), fan_in)
    offset = totals["sums"] / totals["count"]
    return totals["products"] / totals["count"] - np.outer(offset, offset)
