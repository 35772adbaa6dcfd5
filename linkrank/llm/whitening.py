"""Whitening of embeddings: uncorrelated components of unit variance.

Two passes over the vectors give exact sums and the centred covariance,
each task adding up its own rows, so that what leaves a task is as large as
one matrix.  The matrix, whose size is the vectors' length squared, is
taken apart on the driver: Householder reflections make it tridiagonal,
bisection on Sturm counts finds its largest eigenvalues, and inverse
iteration their eigenvectors, kept at right angles within clusters of close
values.  Every vector is then projected on the components sent to all tasks.

Entries are taken as whole numbers, so sums and deviations do not depend on
the order of rows.  Vectors that are null, or hold an entry that is null or
not finite, take no part and have no row; nor do those of another length
than most (the greater of two equally common lengths counts).  A component
whose variance is zero within rounding is left out, so equal vectors give
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import fresh_path

COMPONENTS = 8
#: One unit of a whole-number entry is 1 / SCALE; SHIFT keeps usual entries positive.
SCALE, SHIFT = 1024, 100_000
#: Entries from this size on count as not finite.
LARGEST = 2.0**40
#: Variances below this share of the greatest are rounding.
LEAST_SHARE = 1e-11
#: Eigenvalues closer than this share of the greatest form a cluster.
CLUSTER = 1e-3


def whole_vectors(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, places in the batch, matrix of whole numbers) for each length among the usable vectors."""
    vectors = batch.column(1)
    sizes = np.where(vectors.is_null(), 0, vectors.value_lengths().fill_null(0)).astype(np.int64)
    values = vectors.flatten().cast(pa.float64(), safe=False).fill_null(np.nan).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]).tolist():
        places = np.flatnonzero(sizes == size)
        matrix = values[starts[places, None] + np.arange(size)]
        finite = (np.abs(matrix) < LARGEST).all(axis=1)
        yield size, places[finite], np.floor(SCALE * matrix[finite]).astype(np.int64) + SHIFT


def vector_sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors have the most common length, and their sum."""

    def run(batches):
        sums: dict[int, list] = {}
        for batch in batches:
            for size, _, x in whole_vectors(batch):
                found = sums.setdefault(size, [0, np.zeros(size, np.int64)])
                found[0] += len(x)
                found[1] += x.sum(axis=0)
        for size, (n, total) in sums.items():
            yield pa.RecordBatch.from_pydict({"size": [size], "n": [n], "total": pa.array([total], pa.list_(pa.int64()))})

    parts = rows.mapInArrow(run, "size bigint, n bigint, total array<bigint>")
    size = parts.groupBy("size").agg(F.sum("n").alias("n")).where("n > 0").orderBy(F.desc("n"), F.desc("size")).first()
    if size is None:
        return 0, np.zeros(0, np.int64)
    each = parts.where(F.col("size") == size["size"]).select(F.posexplode("total").alias("place", "value"))
    total = each.groupBy("place").agg(F.sum("value").alias("total")).orderBy("place").collect()
    return size["n"], np.array([r["total"] for r in total], np.int64)


def covariance(rows: DataFrame, n: int, total: np.ndarray) -> np.ndarray:
    """The covariance (divisor n) of the vectors as long as ``total``, centred before they are multiplied."""
    mean = total / n

    def run(batches):
        products = np.zeros((len(mean), len(mean)))
        for batch in batches:
            for size, _, x in whole_vectors(batch):
                if size == len(mean):
                    centred = x - mean
                    products += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"row": np.arange(len(mean)), "products": pa.array(list(products), pa.list_(pa.float64()))})

    parts = rows.mapInArrow(run, "row bigint, products array<double>").select("row", F.posexplode("products").alias("column", "product"))
    cells = parts.where(F.col("column") >= F.col("row")).groupBy("row", "column").agg(F.sum("product").alias("product")).collect()
    found = np.zeros((len(mean), len(mean)))
    for row, column, product in cells:
        found[row, column] = found[column, row] = product / n
    return found


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, the line beside it, turn): ``turn @ T @ turn.T`` is the symmetric matrix."""
    work, turn = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(work) - 2):
        mirror = work[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        work[k + 1 :] -= 2 * np.outer(mirror, mirror @ work[k + 1 :])
        work[:, k + 1 :] -= 2 * np.outer(work[:, k + 1 :] @ mirror, mirror)
        turn[:, k + 1 :] -= 2 * np.outer(turn[:, k + 1 :] @ mirror, mirror)
    return np.diag(work).copy(), np.diag(work, 1).copy(), turn


def values_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each number of ``at`` (Sturm's count)."""
    count, ratio = np.zeros(len(at), np.int64), np.ones(len(at))
    least = np.finfo(float).tiny / np.finfo(float).eps
    for k, value in enumerate(diagonal):
        ratio = value - at - (beside[k - 1] ** 2 / ratio if k else 0.0)
        ratio = np.where(np.abs(ratio) < least, -least, ratio)
        count += ratio < 0
    return count


def greatest_values(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` greatest eigenvalues, falling, by bisection."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        reached = values_below(diagonal, beside, middle) >= wanted
        high, low = np.where(reached, middle, high), np.where(reached, low, middle)


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit eigenvector of the tridiagonal matrix in each column, by inverse iteration."""
    size = len(diagonal)
    matrix = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    norm = max(np.abs(matrix).sum(axis=1).max(), np.finfo(float).tiny)
    found = np.zeros((size, len(values)))
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * norm:
            first = k
        rounding, beyond = np.finfo(float).eps * norm, 0
        vector = np.random.default_rng(k).standard_normal(size)
        for _ in range(5):
            while True:
                try:
                    vector = np.linalg.solve(matrix - (value + beyond * rounding) * np.eye(size), vector)
                    break
                except np.linalg.LinAlgError:  # exactly an eigenvalue: step aside by one unit of rounding
                    beyond += 1
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= found[:, first:k] @ (found[:, first:k].T @ vector)
            vector /= np.linalg.norm(vector)
        found[:, k] = vector
    return found


def principal_components(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """(variances, falling; a unit component in each column), without those of no variance."""
    if not len(matrix) or not np.any(matrix):
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, beside, turn = tridiagonal(matrix)
    values = greatest_values(diagonal, beside, min(count, len(matrix)))
    values = values[values > LEAST_SHARE * values[0]]
    components = turn @ eigenvectors(diagonal, beside, values)
    return values, components / np.linalg.norm(components, axis=0)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component.

    Columns: id, component (from 1), n (vectors), deviation (squared
    distance from the mean, times n squared and in whole units; null where
    a long cannot hold it), whitened, explained (the component's share of
    all variance) and identity_error (how far the covariance of the whitened
    values is from the identity matrix, at most).
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].alias("vector"))
    n, total = vector_sums(rows)
    matrix = covariance(rows, n, total) if n else np.zeros((0, 0))
    values, turned = principal_components(matrix, components)
    shared = spark.sparkContext.broadcast((total, turned / np.sqrt(values)))

    def run(batches):
        total, project = shared.value
        for batch in batches:
            for size, places, x in whole_vectors(batch):
                if size == len(total) and len(places):
                    apart = n * x - total
                    fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                    deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
                    white = pa.array(list((x - total / n) @ project), pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(places)), deviation, white], ["id", "deviation", "white"])

    kind = vectors.schema[id_col].dataType.simpleString()
    made = rows.limit(0) if not len(values) else rows
    path = fresh_path(spark, "whitened")
    made.mapInArrow(run, f"id {kind}, deviation bigint, white array<double>").write.parquet(path)
    white = spark.read.schema(f"id {kind}, deviation bigint, white array<double>").parquet(path)
    each = F.array(*[F.lit(v / np.trace(matrix)) for v in values]).cast("array<double>")
    return white.select(
        "id", "deviation", F.posexplode("white").alias("place", "whitened"), F.lit(_identity_error(white, len(values))).alias("identity_error")
    ).select(
        "id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(each, F.col("place")).alias("explained"),
        "identity_error",
    )


def _identity_error(white: DataFrame, count: int) -> float:
    """The greatest difference between the covariance of the whitened values and the identity matrix."""
    pairs = [(a, b) for a in range(count) for b in range(a, count)]
    if not pairs:
        return 0.0
    value = lambda k: F.get("white", F.lit(k))
    row = white.agg(*[F.covar_pop(value(a), value(b)) for a, b in pairs]).first()
    return max(abs(found - (a == b)) for found, (a, b) in zip(row, pairs, strict=True))
