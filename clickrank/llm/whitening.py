"""Whitening embeddings: turning them so that their leading components are uncorrelated and of variance one.

Embeddings of a corpus with many copies repeat, so vectors are put on a grid and
grouped first. The distinct ones are the fit list, each weighing one or as many as
its copies; covariances are sums of centred products over it, worked out part by part.
Each distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.sources.tables import table_path
from clickrank.workspace import new_location

#: Steps of the grid for each unit.
GRID = 256
#: A vector with this many copies, and over a fair share of a partition, joins by broadcast.
HOT_COPIES = 10_000


def on_grid(vector: str | Column, grid: int = GRID) -> Column:
    """The vector's entries in whole steps of ``1 / grid``, rounded down; null if any is missing or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    unusable = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~unusable, F.transform(vector, lambda v: F.floor(v.cast("double") * grid)))


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def _summed(parts: DataFrame) -> np.ndarray:
    """The sum of matrices that come as rows ``i`` of ``line``, added up on the cluster."""
    cells = parts.select("i", F.posexplode("line").alias("j", "value")).groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    out = np.zeros((max((c.i for c in cells), default=-1) + 1, max((c.j for c in cells), default=-1) + 1), dtype=object)
    for c in cells:
        out[c.i, c.j] = c.value
    return out


def _lines(matrix: np.ndarray, kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(range(len(matrix)), pa.int32()), pa.array(list(matrix), pa.list_(kind))], names=["i", "line"])


def _column_sums(vectors: DataFrame, column: str, weight: str, kind: str) -> np.ndarray:
    """Weighted sums by dimension."""
    dtype, arrow = (np.int64, pa.int64()) if kind == "bigint" else (np.float64, pa.float64())

    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = (_matrix(batch.column(0), dtype) * batch.column(1).to_numpy()[:, None]).sum(axis=0, keepdims=True)
                total = part if total is None else total + part
        if total is not None:
            yield _lines(total, arrow)

    return _summed(vectors.select(column, weight).mapInArrow(add, f"i int, line array<{kind}>"))[0]


def _covariance(vectors: DataFrame, column: str, weight: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Weighted covariance (divisor ``n``); vectors are centred before they are multiplied."""

    def multiply(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column(0), np.float64) - mean
                part = centred.T @ (centred * batch.column(1).to_numpy()[:, None])
                total = part if total is None else total + part
        if total is not None:
            yield _lines(total, pa.float64())

    return _summed(vectors.select(column, weight).mapInArrow(multiply, "i int, line array<double>")).astype(np.float64) / n


def whiten(embeddings: DataFrame, components: int = 4, count_copies: bool = False, grid: int = GRID, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each row's id with its vector projected on the leading components, in units of their standard deviation.

    Returns, besides the id: ``whitened`` (one number for each component, by falling
    variance), ``explained`` (the components' shares of the whole variance),
    ``deviation`` (sum over all dimensions of ``(n * x - S) ** 2`` for the grid vector
    x and the fit list's sums S; null where it exceeds 64 bits), ``n`` (the fit list's
    weight) and ``identity_error`` (how far the covariance of the whitened fit list is
    from the identity, at most).

    The fit list has each distinct vector once, or as often as it occurs if
    ``count_copies``. Rows whose vector is missing, empty, or holds missing or
    non-finite entries are left out; vectors of different lengths fail. Components
    without variance are left out, so equal vectors have none. Repeated rows each get
    their result.
    """
    spark, path = embeddings.sparkSession, new_location(embeddings.sparkSession, "vectors")
    rows = embeddings.select(F.col(id_col).alias("id"), on_grid(vector_col, grid).alias("x")).filter(F.size("x") > 0)
    rows.groupBy("x").agg(F.count("*").alias("copies")).withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("bigint")).write.parquet(path)
    distinct = spark.read.parquet(path)
    seen = distinct.agg(F.sum("weight"), F.min(F.size("x")), F.max(F.size("x")), F.sum("copies"), F.max("copies")).first()
    n, shortest, longest, total, top = (v or 0 for v in seen)
    if shortest != longest:
        raise ValueError(f"embeddings have {shortest} to {longest} entries")
    id_type = embeddings.schema[id_col].dataType
    if not n:
        return spark.createDataFrame([], "whitened array<double>, explained array<double>, deviation bigint, n bigint, identity_error double").select(F.lit(None).cast(id_type).alias(id_col), "*")
    sums = _column_sums(distinct, "x", "weight", "bigint")
    mean = np.array([s / n for s in sums])
    covariance = _covariance(distinct, "x", "weight", mean, n)
    values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    real = values > max(values[0], 1e-300) * len(mean) * np.finfo(float).eps
    values, axes = values[real], axes[:, real]
    exact = np.array([s % (1 << 64) for s in sums], dtype=np.uint64).view(np.int64)

    def project(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(0), np.int64)
            centred = x - mean
            off = ((x * np.int64(n) - exact) ** 2).sum(axis=1)  # right modulo 2 ** 64, so right wherever it fits
            fits = (centred**2).sum(axis=1) * float(n) ** 2 < 9.2e18
            white = centred @ axes / np.sqrt(values)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(off, mask=~fits), pa.array(list(white), pa.list_(pa.float64()))], names=["x", "copies", "weight", "deviation", "whitened"])

    path = new_location(spark, "whitened")
    distinct.mapInArrow(project, "x array<bigint>, copies bigint, weight bigint, deviation bigint, whitened array<double>").write.parquet(path)
    white = spark.read.parquet(path)
    error = 0.0
    if len(values):
        centre = _column_sums(white, "whitened", "weight", "double").astype(np.float64) / n
        error = float(np.abs(_covariance(white, "whitened", "weight", centre, n) - np.eye(len(values))).max())
    hot = max(HOT_COPIES, total // int(spark.conf.get("spark.sql.shuffle.partitions")))
    results = white.select("x", "copies", "deviation", "whitened")
    if top < hot:
        joined = rows.join(results, "x")
    else:  # fewer hot vectors than partitions: their rows stay where they are
        few = F.broadcast(results.filter(F.col("copies") >= hot))
        joined = rows.join(few, "x").unionByName(rows.join(few, "x", "left_anti").join(results.filter(F.col("copies") < hot), "x"))
    shares = F.array(*(F.lit(float(v / np.trace(covariance))) for v in values)).cast("array<double>")
    return joined.select(F.col("id").alias(id_col), "whitened", shares.alias("explained"), "deviation", F.lit(n).cast("bigint").alias("n"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading components of every usable embedding, a row each."""
    found = whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
    each = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"), F.get("explained", "place").alias("explained"), "identity_error")
