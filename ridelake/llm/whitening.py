"""Embedding whitening: uncorrelated components of unit variance, fitted on every vector.

Equal vectors are folded into one row with its count. The counts (or one for
each distinct vector) weigh the covariance, each distinct vector is whitened
once, and the rows get their result back by a join on the vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.tables import read_corpus, stored

COMPONENTS = 8
# Vectors that hold at least this part of all rows are joined by broadcast: there can be no more than its inverse.
HOT_SHARE = 1 / 1000
# Components with less than this part of the largest variance are rounding noise and are left out.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: sizes, sums and centre per dimension, and one row of ``axes`` per component."""

    n: int
    sums: np.ndarray
    centre: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    axes: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.axes.T / np.sqrt(self.variances)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(distinct: DataFrame, kind: str, measure) -> np.ndarray:
    """Add up ``measure(vectors, weights)``, a matrix per batch, over all tasks: one row per matrix row and task."""
    def run(batches):
        total = None
        for batch in batches:
            if len(batch):
                found = measure(_matrix(batch.column(0)), batch.column(1).to_numpy())
                total = found if total is None else total + found
        if total is not None:
            rows, columns = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(rows.ravel()), pa.array(columns.ravel()), pa.array(total.ravel())],
                                             ["i", "j", "part"])

    parts = distinct.select("x", "weight").mapInArrow(run, f"i long, j long, part {kind}")
    cells = parts.groupBy("i", "j").agg(F.sum("part").alias("total")).toPandas()
    if cells.empty:
        return np.zeros((0, 0))
    matrix = np.zeros((cells["i"].max() + 1, cells["j"].max() + 1), dtype=cells["total"].dtype)
    matrix[cells["i"], cells["j"]] = cells["total"]
    return matrix


def fold(vectors: DataFrame, by_count: bool = True) -> DataFrame:
    """(x, copies, weight): every distinct vector with its number of rows and its weight in the fit."""
    counted = vectors.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
    return counted.withColumn("weight", F.col("copies") if by_count else F.lit(1).cast("long"))


def covariance(distinct: DataFrame, kind: str = "long") -> tuple[int, np.ndarray, np.ndarray]:
    """Total weight, weighted sums per dimension, and covariance (centred before multiplying) of folded vectors.

    Only sums over whole tasks leave Spark: their size depends on the dimensions, not on the rows.
    """
    moments = _summed(distinct, kind, lambda x, w: np.vstack([w @ x, np.full(x.shape[1], w.sum())]).astype(
        np.int64 if kind == "long" else np.float64))
    if not moments.size:
        return 0, np.zeros(0), np.zeros((0, 0))
    sums, n = moments[0], int(moments[1][0])
    centre = sums / n

    def products(x, w):
        centred = x - centre
        return (centred * w[:, None]).T @ centred
    return n, sums, _summed(distinct, "double", products) / n


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The leading ``components`` principal axes of folded vectors, by falling variance.

    Constant or linearly dependent vectors have fewer axes than dimensions;
    axes without variance are left out. An axis points to where its largest
    entry is positive.
    """
    n, sums, spread = covariance(distinct)
    if not n:
        none = np.zeros(0)
        return Whitening(0, none, none, none, none, np.zeros((0, 0)))
    values, columns = np.linalg.eigh(spread)
    order = np.argsort(-values)[:components]
    order = order[values[order] > LEAST_VARIANCE * max(values.max(), 0)]
    axes = columns[:, order].T
    largest = np.abs(axes).argmax(axis=1)
    axes = axes * np.sign(axes[np.arange(len(axes)), largest])[:, None]
    return Whitening(n, sums, sums / n, values[order], values[order] / np.trace(spread), axes)


def _deviation(vectors: np.ndarray, model: Whitening) -> pa.Array:
    """Exact sum over dimensions of (n*x - sum)^2; null if it does not fit into 64 bits."""
    apart = vectors.astype(np.int64) * model.n - model.sums
    bound = float(np.abs(apart).max(initial=0)) ** 2 * apart.shape[1]
    if bound < 2 ** 62:
        return pa.array((apart * apart).sum(axis=1))
    exact = [sum(int(v) ** 2 for v in row) for row in apart]
    return pa.array([v if v < 2 ** 63 else None for v in exact], pa.int64())


def transform(distinct: DataFrame, model: Whitening) -> DataFrame:
    """(x, copies, weight, whitened, deviation): each distinct vector's components, worked out once."""
    def run(batches):
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch.column(0))
                white = model.apply(vectors)
                offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel())),
                     _deviation(vectors, model)], [*batch.schema.names, "whitened", "deviation"])

    return distinct.mapInArrow(run, "x array<long>, copies long, weight long, whitened array<double>, deviation long")


def identity_error(whitened: DataFrame) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity; 0 without vectors."""
    _, _, spread = covariance(whitened.select(F.col("whitened").alias("x"), "weight").filter("size(x) > 0"), "double")
    return float(np.abs(spread - np.eye(len(spread))).max(initial=0))


def join_back(vectors: DataFrame, whitened: DataFrame, n: int) -> DataFrame:
    """Give every row of ``vectors`` the result of its vector; frequent vectors do not meet in one task."""
    hot = F.broadcast(whitened.filter(F.col("copies") >= HOT_SHARE * n))
    rare = whitened.filter(F.col("copies") < HOT_SHARE * n)
    return vectors.join(hot, "x").unionByName(vectors.join(hot, "x", "left_anti").join(rare, "x"))


def whiten(vectors: DataFrame, components: int = COMPONENTS, by_count: bool = True) -> tuple[DataFrame, Whitening, float]:
    """Whiten the whole-number vectors in column ``x``: (rows, model, identity error).

    Every row comes back with ``whitened`` (one value per component) and
    ``deviation``; repeated rows and null keys stay, other columns too (one
    named like a new column is replaced). Rows whose ``x`` is null, empty or of
    another length than most are left out; of equally common lengths the longest
    counts. ``by_count`` weighs a vector by its rows, otherwise by one.
    """
    rows = vectors.drop("copies", "weight", "whitened", "deviation").filter("size(x) > 0")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.filter(F.size("x") == (lengths.length if lengths else 0))
    distinct = stored(fold(rows, by_count), "whitening")
    model = fit(distinct, components)
    whitened = stored(transform(distinct, model), "whitening")
    n_rows = whitened.agg(F.sum("copies")).first()[0] or 0
    return join_back(rows, whitened, n_rows).drop("copies", "weight"), model, identity_error(whitened)


def whole_numbers(embeddings: DataFrame, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """Add ``x``: each entry times ``scale``, rounded down, plus ``offset``, so that sums over all rows are exact.

    Vectors that are null or hold a null, non-finite or huge entry (2**40 or more) are dropped.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float(1 << 40)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long"))
    return embeddings.withColumn("x", F.when(F.col("embedding").isNotNull() & usable, x)).filter("x IS NOT NULL")


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per usable embedding and leading component: its whitened value, and how well the fit holds."""
    embeddings = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    rows, model, error = whiten(whole_numbers(embeddings).select("vec_id", "x"))
    shares = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    each = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select("vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"),
                       "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"),
                       F.lit(error).alias("identity_error"))
