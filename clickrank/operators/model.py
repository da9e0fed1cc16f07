"""Click model: training, scoring, evaluation and persistence.

The model is MLlib's binary logistic regression on the 18 feature slots.
With the default ``max_iter=1`` it takes a single optimisation step from
zero coefficients (intercept on, unit-variance scaling, no penalty). In that
step each coefficient is proportional to ``covar_pop(x, label) / var_samp(x)``,
so within one member the candidate order is fixed by that linear score.

Fitting is distributed by MLlib (tree aggregation of gradients); only the
19 numbers of the model reach the driver. Scoring does not call a UDF: the
linear margin and the sigmoid are built-in expressions over the slot columns,
so scoring stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.schemas import FEATURE_SLOTS


class TrainingDataError(ValueError):
    """The training rows cannot produce a model (empty, one class, NULL feature)."""


def assemble_features(df: DataFrame, slots: list[str] = FEATURE_SLOTS, output: str = "features") -> DataFrame:
    """Pack the slot columns, in order, into one vector column with no encoding."""
    return VectorAssembler(inputCols=list(slots), outputCol=output, handleInvalid="error").transform(df)


def _null_flag(slots: list[str]) -> Column:
    any_null = F.lit(False)
    for s in slots:
        any_null = any_null | F.col(s).isNull()
    return any_null


def check_training_rows(training: DataFrame, label: str = "label", slots: list[str] | None = FEATURE_SLOTS) -> dict:
    """Count rows per class and NULL features in one pass; raise if unusable.

    With ``slots=None`` the NULL check reads a precomputed boolean column
    ``_null_feature`` instead of the slot columns.
    """
    any_null = F.col("_null_feature") if slots is None else _null_flag(slots)
    stats = training.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(label) == 1, 1)).alias("positives"),
        F.count(F.when(F.col(label) == 0, 1)).alias("negatives"),
        F.count(F.when(any_null, 1)).alias("null_features"),
        F.count(F.when(F.col(label).isNull() | ~F.col(label).isin(0, 1), 1)).alias("bad_labels"),
    ).first()
    if stats["rows"] == 0:
        raise TrainingDataError("training set is empty")
    if stats["null_features"]:
        raise TrainingDataError(f"training set has {stats['null_features']} rows with a NULL feature")
    if stats["bad_labels"]:
        raise TrainingDataError(f"training set has {stats['bad_labels']} rows whose label is not 0 or 1")
    if stats["positives"] == 0 or stats["negatives"] == 0:
        raise TrainingDataError(
            f"training set holds a single class (positives={stats['positives']}, negatives={stats['negatives']})"
        )
    return stats.asDict()


@contextmanager
def training_matrix(training: DataFrame, label: str = "label", slots: list[str] = FEATURE_SLOTS) -> Iterator[tuple[DataFrame, dict]]:
    """Training rows as a persisted ``(label, features)`` matrix, and its counts from the check.

    Empty input, a single label class or a NULL feature raise :class:`TrainingDataError`.
    The check fills the cache (memory, spilling to disk), so the joins behind the
    rows run once however many fits and evaluations follow. It is released on leaving,
    also after a failure.
    """
    prepared = training.select(
        F.col(label).cast("double").alias("label"), *slots, _null_flag(slots).alias("_null_feature")
    )
    assembler = VectorAssembler(inputCols=list(slots), outputCol="features", handleInvalid="keep")
    vectors = assembler.transform(prepared).select("label", "features", "_null_feature")
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = check_training_rows(vectors, "label", None)
        yield vectors, counts
    finally:
        vectors.unpersist()


def fit_click_model(matrix: DataFrame, max_iter: int = 1, tol: float = 1e-6) -> LogisticRegressionModel:
    """Fit the click model on the rows of a :func:`training_matrix`."""
    lr = LogisticRegression(
        maxIter=max_iter,
        tol=tol,
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        family="binomial",
    )
    return lr.fit(matrix)


def train_click_model(
    training: DataFrame,
    max_iter: int = 1,
    tol: float = 1e-6,
    label: str = "label",
    slots: list[str] = FEATURE_SLOTS,
) -> LogisticRegressionModel:
    """Check labelled feature rows and fit the click model on them."""
    with training_matrix(training, label, slots) as (matrix, _):
        return fit_click_model(matrix, max_iter, tol)


def score_matrix(matrix: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """``label``, ``margin`` and ``prediction`` of each row of a :func:`training_matrix`."""
    return model.transform(matrix).select("label", vector_to_array("rawPrediction")[1].alias("margin"), "prediction")


def coefficients(model: LogisticRegressionModel) -> list[float]:
    return [float(x) for x in model.coefficients.toArray()]


def margin(model: LogisticRegressionModel, slots: list[str] = FEATURE_SLOTS) -> Column:
    """Linear score ``intercept + sum(w_j * x_j)`` of the model, as a double."""
    total = F.lit(float(model.intercept))
    for w, s in zip(coefficients(model), slots):
        if w != 0.0:
            total = total + F.lit(w) * F.col(s).cast("double")
    return total


def score_pairs(features: DataFrame, model: LogisticRegressionModel, keep_margin: bool = False) -> DataFrame:
    """Add ``noclick``, ``yesclick`` and ``prediction`` to each feature row.

    ``yesclick = 1 / (1 + exp(-margin))`` and ``noclick = 1 - yesclick``,
    the probabilities MLlib's ``transform`` gives; ``prediction`` is 1.0 when
    ``yesclick > 0.5``. With ``keep_margin`` the linear score is kept as
    ``margin``: it orders candidates exactly as ``noclick`` does (reversed)
    without the rounding of the sigmoid, so ranking uses it.
    """
    m = margin(model)
    scored = features.withColumn("margin", m)
    yes = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    scored = (
        scored.withColumn("yesclick", yes)
        .withColumn("noclick", F.lit(1.0) - F.col("yesclick"))
        .withColumn("prediction", F.when(F.col("yesclick") > 0.5, 1.0).otherwise(0.0))
    )
    return scored if keep_margin else scored.drop("margin")


def coefficient_table(model: LogisticRegressionModel, slots: list[str] = FEATURE_SLOTS) -> list[tuple]:
    """``(feature, coefficient, direction)`` rows: one per slot plus the intercept.

    ``direction`` is the coefficient over the Euclidean norm of the slot
    coefficients (NULL for the intercept).
    """
    ws = coefficients(model)
    norm = sum(w * w for w in ws) ** 0.5
    rows = [(s, w, (w / norm) if norm > 0 else 0.0) for s, w in zip(slots, ws)]
    rows.append(("intercept", float(model.intercept), None))
    return rows


def area_under_roc(scored: DataFrame, score: str, label: str = "label", num_bins: int = 0) -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``.

    ``num_bins=0`` is exact: MLlib sorts the distinct scores across the
    cluster and ties count one half. A positive ``num_bins`` down-samples
    the curve to about that many thresholds.
    """
    ev = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=num_bins
    )
    return float(
        ev.evaluate(scored.select(F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label")))
    )


def weighted_precision(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> float:
    """Per-class precision averaged with weights equal to each class's label share."""
    ev = MulticlassClassificationEvaluator(predictionCol="_pred", labelCol="_label", metricName="weightedPrecision")
    return float(
        ev.evaluate(
            scored.select(F.col(prediction).cast("double").alias("_pred"), F.col(label).cast("double").alias("_label"))
        )
    )


def mean_log_loss(scored: DataFrame, margin: str = "margin", label: str = "label") -> float:
    """Mean of ``-[y ln p + (1 - y) ln(1 - p)]`` over the rows, where ``p`` is the sigmoid of the margin.

    Worked out from the margin, so a row whose probability rounds to 0 or 1 counts in full.
    """
    m, y = F.col(margin), F.col(label).cast("double")
    loss = F.greatest(m, F.lit(0.0)) - y * m + F.log1p(F.exp(-F.abs(m)))
    return float(scored.agg(F.avg(loss)).first()[0])


def save_model(model: LogisticRegressionModel, path: str, overwrite: bool = False) -> str:
    """Save the model; refuses an existing path unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(path)
