"""The rank model: a linear regression of final rank on season statistics.

Fitting uses MLlib's normal-equation solver (one distributed aggregation pass
over the training rows; the 7x7 system is solved on the driver), and the fitted
``PipelineModel`` is what is saved and loaded. Scoring does not call
``transform``: the model's terms become one column expression,
``intercept + sum(weight * feature)``, which stays inside whole-stage code
generation, needs no vector column, and gives a null prediction for a null
feature instead of failing the job.

Fits that MLlib cannot group (one model per league, per hold-out season or per
fold) use the same least-squares algebra directly: one ``groupBy`` computes
exact integer sums of every feature product per group, and each group's small
system is solved in a pandas function over those summary rows. Raw rows never
leave the executors, so a group of any size costs one pass.
"""

from __future__ import annotations

import sys
from fractions import Fraction
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankcast.functions.columns import clamp_rank

# The per-group solver runs in Python workers; shipping this module's
# functions by value lets executors run it without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Feature order of the rank model, as the training file names them.
FEATURES = ("points", "goals_for", "goals_against", "win", "draw", "lose")
FIVE_FEATURES = ("points", "goals_for", "goals_against", "win", "draw")
LABEL = "rank"


@dataclass(frozen=True)
class RankModel:
    """Fitted terms of a linear rank model."""

    features: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...]
    rows_used: int | None = None

    def prediction(self) -> Column:
        """The unclamped prediction as a column expression."""
        expr = F.lit(float(self.intercept))
        for name, weight in zip(self.features, self.weights):
            expr = expr + F.lit(float(weight)) * F.col(name).cast("double")
        return expr

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", float(self.intercept))] + [
            (name, float(w)) for name, w in zip(self.features, self.weights)]

    def terms_frame(self, spark: SparkSession) -> DataFrame:
        schema = "term string, weight double, rows_used bigint"
        return spark.createDataFrame(
            [(t, w, self.rows_used) for t, w in self.terms()], schema)

    @staticmethod
    def from_pipeline(model: PipelineModel, rows_used: int | None = None) -> "RankModel":
        assembler, regression = model.stages[0], model.stages[-1]
        return RankModel(tuple(assembler.getInputCols()), float(regression.intercept),
                         tuple(float(w) for w in regression.coefficients), rows_used)


def complete(features=FEATURES, label: str | None = LABEL) -> Column:
    """True when the label and every feature are non-null."""
    cols = list(features) + ([label] if label else [])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def training_rows(df: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Rows usable for fitting: label and all features non-null; repeats kept."""
    return df.filter(complete(features, label))


def count_usable(df: DataFrame, features=FEATURES, label: str = LABEL) -> tuple[int, int]:
    """(usable, skipped) row counts in one aggregation pass."""
    ok = complete(features, label)
    row = df.agg(F.count(F.when(ok, 1)).alias("used"),
                 F.count(F.when(~ok, 1)).alias("skipped")).first()
    return int(row["used"]), int(row["skipped"])


def fit_pipeline(train: DataFrame, features=FEATURES, label: str = LABEL,
                 reg_param: float = 0.0) -> PipelineModel:
    """Least squares with an intercept (no penalty by default) as an MLlib
    pipeline: assembler, then ``LinearRegression`` with the normal solver."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features",
                                handleInvalid="error")
    regression = LinearRegression(featuresCol="features", labelCol=label,
                                  predictionCol="raw_prediction", solver="normal",
                                  regParam=reg_param, elasticNetParam=0.0,
                                  fitIntercept=True)
    return Pipeline(stages=[assembler, regression]).fit(training_rows(train, features, label))


@dataclass(frozen=True)
class FitResult:
    pipeline: PipelineModel
    model: RankModel
    rows_skipped: int


def fit_rank_model(history: DataFrame, features=FEATURES, label: str = LABEL) -> FitResult:
    """Fit the rank model on every complete history line, repeats counted.

    Lines with a null label or feature are left out and counted in
    ``rows_skipped``.
    """
    used, skipped = count_usable(history, features, label)
    if used == 0:
        raise ValueError("no complete training rows")
    pipeline = fit_pipeline(history, features, label)
    return FitResult(pipeline, RankModel.from_pipeline(pipeline, used), skipped)


def save_model(pipeline: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save a fitted pipeline; an existing path is an error unless ``overwrite``."""
    writer = pipeline.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str, rows_used: int | None = None) -> RankModel:
    return RankModel.from_pipeline(PipelineModel.load(path), rows_used)


def score(df: DataFrame, model: RankModel, raw: str | None = "raw_prediction",
          clamped: str | None = "predicted_rank", lo: float = 1.0, hi: float = 20.0) -> DataFrame:
    """Add the raw and/or clamped prediction of ``model``.

    Works on streaming frames too: it is a projection.
    """
    pred = model.prediction()
    if raw:
        df = df.withColumn(raw, pred)
        pred = F.col(raw)
    if clamped:
        df = df.withColumn(clamped, clamp_rank(pred, lo, hi))
    return df


def rmse(prediction: Column, actual: Column) -> Column:
    """Root mean squared difference, as an aggregate expression."""
    return F.sqrt(F.avg(F.pow(prediction - actual.cast("double"), 2)))


# ---------------------------------------------------------------------------
# Grouped least squares from exact sums
# ---------------------------------------------------------------------------

def _sum_name(*idx: int | str) -> str:
    return "s_" + "_".join(str(i) for i in idx)


def moment_sums(df: DataFrame, features=FEATURES, label: str = LABEL,
                group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Per group: n and exact BIGINT sums of x_i, y, x_i*x_j, x_i*y, y*y.

    Rows must already be complete. Sums of products of integer columns are
    exact, so the centered moments computed from them lose nothing to
    cancellation. The aggregation is partial on the map side, so only one
    summary row per group and task is shuffled.
    """
    k = len(features)
    x = [F.col(f).cast("bigint") for f in features]
    y = F.col(label).cast("bigint")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias(_sum_name("y"))]
    aggs += [F.sum(x[i]).alias(_sum_name(i)) for i in range(k)]
    aggs += [F.sum(x[i] * x[j]).alias(_sum_name(i, j)) for i in range(k) for j in range(i, k)]
    aggs += [F.sum(x[i] * y).alias(_sum_name(i, "y")) for i in range(k)]
    aggs.append(F.sum(y * y).alias(_sum_name("y", "y")))
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def sum_columns(k: int) -> list[str]:
    names = ["n", _sum_name("y")] + [_sum_name(i) for i in range(k)]
    names += [_sum_name(i, j) for i in range(k) for j in range(i, k)]
    names += [_sum_name(i, "y") for i in range(k)] + [_sum_name("y", "y")]
    return names


def solve_exactly(matrix: list[list[int]], rhs: list[int]) -> list[Fraction]:
    """The solution of a consistent integer system; of several, the shortest."""
    k = len(rhs)
    rows = [[Fraction(v) for v in row] + [Fraction(b)] for row, b in zip(matrix, rhs)]
    pivots = []
    for col in range(k):
        at = len(pivots)
        row = next((r for r in range(at, k) if rows[r][col]), None)
        if row is None:
            continue
        rows[at], rows[row] = rows[row], rows[at]
        rows[at] = [v / rows[at][col] for v in rows[at]]
        for r in range(k):
            if r != at and rows[r][col]:
                rows[r] = [v - rows[r][col] * p for v, p in zip(rows[r], rows[at])]
        pivots.append(col)
    found = [Fraction(0)] * k
    for r, col in enumerate(pivots):
        found[col] = rows[r][k]
    free = [c for c in range(k) if c not in pivots]
    if not free:
        return found
    # Directions that change no prediction: take out what the solution has of them.
    null = [[-rows[pivots.index(c)][f] if c in pivots else Fraction(c == f) for c in range(k)]
            for f in free]
    share = solve_exactly([[sum(a * b for a, b in zip(u, v)) for v in null] for u in null],
                          [sum(a * b for a, b in zip(u, found)) for u in null])
    return [w - sum(s * u[c] for s, u in zip(share, null)) for c, w in enumerate(found)]


def solve_sums(sums: dict, k: int, ridge: float = 0.0) -> tuple[float, np.ndarray] | None:
    """Least-squares intercept and weights from one group's sums.

    Minimizes ``(1/2n) sum (y - b - w.x)^2 + (ridge/2) |w|^2`` with the
    intercept unpenalized. The centered system ``(Cov(x) + ridge I) w =
    Cov(x, y)`` is built from exact integers. Without a penalty it is solved
    exactly, so the answer does not depend on how many rows there are; only a
    singular system gets the minimum-norm solution, whose predictions equal those of
    every least-squares solution.
    """
    n = int(sums["n"])
    if n == 0:
        return None
    sx = [int(sums[_sum_name(i)]) for i in range(k)]
    sy = int(sums[_sum_name("y")])
    cov = [[n * int(sums[_sum_name(min(i, j), max(i, j))]) - sx[i] * sx[j] for j in range(k)]
           for i in range(k)]
    rhs = [n * int(sums[_sum_name(i, "y")]) - sx[i] * sy for i in range(k)]
    if ridge > 0:
        n2 = float(n) * float(n)
        weights = np.linalg.solve(np.array(cov, float) / n2 + ridge * np.eye(k),
                                  np.array(rhs, float) / n2)
        return sy / n - float(np.dot(weights, np.array(sx, dtype=float) / n)), weights
    exact = solve_exactly(cov, rhs)
    intercept = float((sy - sum(w * x for w, x in zip(exact, sx))) / n)
    weights = np.array([float(w) for w in exact])
    return intercept, weights


def weight_schema(group_fields: list[T.StructField], features) -> T.StructType:
    fields = list(group_fields) + [T.StructField("n", T.LongType()),
                                   T.StructField("intercept", T.DoubleType())]
    fields += [T.StructField(f"w_{f}", T.DoubleType()) for f in features]
    return T.StructType(fields)


def solve_groups(sums: DataFrame, group_cols: tuple[str, ...], features=FEATURES,
                 ridge: float = 0.0) -> DataFrame:
    """One row of fitted terms per group of ``moment_sums`` output.

    The solve runs in ``mapInPandas`` over the summary rows, one small system
    per group; nothing is collected to the driver.
    """
    k = len(features)
    schema = weight_schema([sums.schema[g] for g in group_cols], features)
    out_cols = [f.name for f in schema.fields]

    def solve(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                fit = solve_sums(rec, k, ridge)
                if fit is None:
                    continue
                intercept, weights = fit
                rows.append([rec[g] for g in group_cols] + [int(rec["n"]), float(intercept)]
                            + [float(w) for w in weights])
            yield pd.DataFrame(rows, columns=out_cols)

    return sums.mapInPandas(solve, schema)


def grouped_prediction(features=FEATURES) -> Column:
    """Prediction from per-row weight columns ``intercept`` and ``w_<f>``."""
    expr = F.col("intercept")
    for f in features:
        expr = expr + F.col(f"w_{f}") * F.col(f).cast("double")
    return expr


def fit_from_sums(df: DataFrame, features=FEATURES, label: str = LABEL,
                  ridge: float = 0.0) -> RankModel:
    """One global fit from exact sums; only the summary row reaches the driver."""
    row = moment_sums(training_rows(df, features, label), features, label).first().asDict()
    fit = solve_sums(row, len(features), ridge)
    if fit is None:
        raise ValueError("no complete training rows")
    intercept, weights = fit
    return RankModel(tuple(features), float(intercept), tuple(float(w) for w in weights),
                     int(row["n"]))
