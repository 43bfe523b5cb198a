"""PCA whitening: centre embeddings, project them onto their principal components, and scale to unit variance.

The fit uses all vectors, without sampling. Each task computes centred moments, which are merged by tree aggregation, so
the driver collects only a few width x width matrices regardless of row count. `qdwh` computes the components, and the
whitening matrix is broadcast. The vectors themselves are never shuffled.

A vector is *valid* if it has the table's most common dimension and all its elements have magnitude below 1e100, which
excludes null, NaN and infinity. Invalid vectors are excluded from the fit and whiten to null. Rows are not deduplicated.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    lit,
    posexplode,
    spark_partition_id,
    struct,
)

from scenebook.functions.columns import unique_column_name
from scenebook.llm import qdwh
from scenebook.llm.batches import lengths_to_offsets
from scenebook.llm.frames import Batches, share

MAX_MAGNITUDE = 1e100

# Relative tolerance for rounding noise. Applies to a variance relative to the largest variance, and to a standard
# deviation relative to the mean.
RESOLUTION = 1e-12

# Maximum number of tasks at each level of the tree aggregation.
MERGE_LEVELS = (256, 8)
MOMENTS_SCHEMA = "count long, total binary, scatter binary"


@dataclass(frozen=True)
class Moments:
    """Count, sum and scatter matrix (summed outer products of deviations from the mean) of a set of vectors."""

    count: int
    total: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        total = vectors.sum(axis=0)
        centred = vectors - total / max(len(vectors), 1)
        return cls(len(vectors), total, centred.T @ centred)

    @classmethod
    def unpack(cls, count: int, total: bytes, scatter: bytes) -> Self:
        sums = np.frombuffer(total)
        return cls(count, sums, np.frombuffer(scatter).reshape(len(sums), len(sums)))

    def pack(self) -> dict:
        return {
            "count": self.count,
            "total": self.total.tobytes(),
            "scatter": self.scatter.tobytes(),
        }

    @property
    def mean(self) -> np.ndarray:
        return self.total / max(self.count, 1)

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / max(self.count, 1)

    def merge(self, other: Self) -> Self:
        """Combine two sets of moments. Only deviations are multiplied, so this is numerically stable for large means."""
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (
            self.count * other.count / max(count, 1)
        )
        return type(self)(
            count,
            self.total + other.total,
            self.scatter + other.scatter + between_scatter,
        )


@dataclass(frozen=True)
class Whitener:
    """Fitted whitening model: the input `moments`, the leading `components` as columns, and their `variances`."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def _filter_valid_vectors(
    vectors: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid vectors as matrix rows, and a mask of their positions in the input."""
    mask = pc.list_value_length(vectors).fill_null(-1).to_numpy() == width
    values = vectors.filter(pa.array(mask)).flatten().to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64).reshape(mask.sum(), width)
    in_range = (np.abs(matrix) < MAX_MAGNITUDE).all(axis=1)
    mask[mask.nonzero()] = in_range
    return matrix[in_range], mask


def moments(df: DataFrame, column: str, width: int) -> Moments:
    """Compute the moments of all valid vectors in `column` in a single pass."""

    def merge_all(parts: Iterable[Moments]) -> Moments:
        return reduce(Moments.merge, parts, Moments.of(np.empty((0, width))))

    def aggregate_partition(batches: Batches) -> Batches:
        yield pa.RecordBatch.from_pylist(
            [
                merge_all(
                    Moments.of(_filter_valid_vectors(batch[0], width)[0])
                    for batch in batches
                ).pack()
            ]
        )

    def merge_partials(batches: Batches) -> Batches:
        parts = (
            Moments.unpack(**part) for batch in batches for part in batch.to_pylist()
        )
        yield pa.RecordBatch.from_pylist([merge_all(parts).pack()])

    if not width:
        return merge_all([])
    partials = df.select(column).mapInArrow(aggregate_partition, MOMENTS_SCHEMA)
    for n_tasks in MERGE_LEVELS:
        repartitioned = partials.withColumn("task", spark_partition_id()).repartition(
            col("task") % n_tasks
        )
        partials = (
            repartitioned.sortWithinPartitions("task")
            .drop("task")
            .mapInArrow(merge_partials, MOMENTS_SCHEMA)
        )
    return merge_all(Moments.unpack(*part) for part in partials.collect())


def most_common_dimension(df: DataFrame, column: str) -> int:
    """Return the most common length of the non-empty vectors (the largest on ties), or 0 if there are none."""
    length_counts = (
        df.groupBy(array_size(column).alias("width")).count().filter("width > 0")
    )
    return length_counts.agg(F.max(struct("count", "width"))["width"]).first()[0] or 0


def fit(
    df: DataFrame, max_components: int | None = None, column: str = "embedding"
) -> Whitener:
    """Compute the principal components of all valid vectors, using the population covariance (divisor n).

    Zero-variance components cannot be scaled and are dropped, so empty or constant input yields no components.
    """
    stats = moments(df, column, most_common_dimension(df, column))
    variances, components = qdwh.compute_eigenpairs(stats.covariance)
    noise_floor = RESOLUTION * variances.max(
        initial=RESOLUTION * (stats.mean @ stats.mean)
    )
    selected = np.flatnonzero(variances > noise_floor)[:max_components]
    return Whitener(stats, variances[selected], components[:, selected])


def whiten(df: DataFrame, model: Whitener, column: str = "embedding") -> DataFrame:
    """Add a `whitened` array column with one element per component."""
    broadcast_params = share(
        df.sparkSession,
        (model.moments.mean, model.components / np.sqrt(model.variances)),
    )

    @arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mean, matrix = broadcast_params.value
        for batch in batches:
            vectors, mask = _filter_valid_vectors(batch, len(mean))
            offsets = pa.array(lengths_to_offsets(mask * matrix.shape[1]), pa.int32())
            yield pa.ListArray.from_arrays(
                offsets, ((vectors - mean) @ matrix).ravel(), mask=pa.array(~mask)
            )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    return df.withColumn("whitened", project.asNondeterministic()(column))


def identity_error(df: DataFrame, model: Whitener, column: str = "embedding") -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix."""
    n_components = len(model.variances)
    covariance = moments(
        whiten(df.select(column), model, column), "whitened", n_components
    ).covariance
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def explode_coordinates(
    df: DataFrame, model: Whitener, column: str = "embedding"
) -> DataFrame:
    """Explode each valid vector into one row per `component` (1-based) and drop the vector column.

    Adds the `whitened` coordinate, the component's `explained` variance ratio, and the `identity_error` computed over
    all rows.
    """
    pos_col = unique_column_name("_place", df)
    value_col = unique_column_name("_value", df)
    exploded = whiten(df, model, column).select(
        "*", posexplode("whitened").alias(pos_col, value_col)
    )
    output_columns = {
        "component": col(pos_col) + 1,
        "whitened": col(value_col),
        "explained": lit(model.explained.tolist()).cast("array<double>")[col(pos_col)],
        "identity_error": lit(identity_error(df, model, column)),
    }
    return exploded.drop(column).withColumns(output_columns).drop(pos_col, value_col)
