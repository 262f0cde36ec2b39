"""A regularised linear model over trips, fitted with MLlib and applied as a column expression.

Features have low cardinality, so trips with identical feature values are aggregated into one row
weighted by trip count. The trips are scanned once, and the size of the solver's input is bounded by
the number of feature combinations rather than the number of trips.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import islice

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.sources.scratch import temporary_snapshot
from farelake.sources.storage import Ledger, StoragePath

# Relative convergence tolerance for solvers that scan the aggregated data on every iteration.
_TOLERANCE = 1e-4
# Reaching this many iterations without converging raises an error.
MAX_SOLVER_STEPS = 1000


class NotConvergedError(RuntimeError):
    """The solver reached its iteration limit, so its coefficients are unreliable."""


@dataclass(frozen=True)
class Coefficients:
    """Fitted model parameters. The label bounds are ``None`` if the training set was empty.

    Each categorical feature has the ``levels`` seen in training and one effect per level, followed
    by the effect for null. Unseen values get zero effect, equivalent to the average seen level.
    """

    least: float | None
    greatest: float | None
    intercept: float = 0.0
    slopes: Mapping[str, float] = field(default_factory=dict)
    levels: Mapping[str, Sequence[int]] = field(default_factory=dict)
    effects: Mapping[str, Sequence[float]] = field(default_factory=dict)

    def level_number(self, name: str) -> str:
        """Return SQL for a value's 1-based level index, with null last and 0 for unseen values."""
        levels = (
            f"CAST(array({', '.join(map(str, self.levels[name]))}) AS ARRAY<BIGINT>)"
        )
        return f"int(coalesce(array_position({levels}, {name}), {len(self.levels[name]) + 1}))"

    def total(self) -> str:
        """Return SQL for the linear predictor: the sum of the intercept, terms and effects."""
        parts = [f"{self.intercept}D"]
        parts += [
            f"{slope}D * {_zero_if_null(term)}" for term, slope in self.slopes.items()
        ]
        for name, effects in self.effects.items():
            parts.append(
                f"array(0D, {', '.join(f'{effect}D' for effect in effects)})[{self.level_number(name)}]"
            )
        return f"({' + '.join(parts)})"


@dataclass(frozen=True)
class LinearModel:
    """Specification of a trip model's label, features and loss.

    ``label``, ``numbers`` (binned numeric features) and ``categories`` (integer categorical features)
    are SQL expressions over trip columns. ``terms`` are SQL expressions over those features, each
    with its own slope. ``prior_trips`` sets the ridge penalty: the effect of a level seen in that
    many trips is shrunk by about half. With ``logistic``, the label is binary and the prediction is
    a probability. ``huber`` is the residual threshold above which the loss is linear, not quadratic.
    """

    label: str
    numbers: Mapping[str, str]
    categories: Mapping[str, str]
    terms: Sequence[str]
    prior_trips: float
    logistic: bool = False
    huber: float | None = None

    def fit(self, trips: DataFrame, model_path: StoragePath) -> None:
        """Fit on all ``trips`` and save the result as the latest version at ``model_path``."""
        # Huber loss needs individual label values; the other losses only need each group's mean.
        label_key = [F.col("value").alias("own_label")] if self.huber else []
        aggregated = (
            trips.select(F.expr(f"double({self.label}) AS value"), *self._inputs())
            .groupBy(*self.numbers, *self.categories, *label_key)
            .agg(
                F.count("*").alias("trips"),
                F.avg("value").alias("label"),
                F.min("value").alias("least"),
                F.max("value").alias("greatest"),
            )
        )
        with temporary_snapshot(aggregated) as materialised:
            level_exprs = (
                f"sort_array(collect_set({name}))" for name in self.categories
            )
            summary = materialised.selectExpr(
                "sum(trips)", "min(least)", "max(greatest)", *level_exprs
            )
            trip_count, min_label, max_label, *levels = summary.first()
            fitted = Coefficients(
                min_label,
                max_label,
                levels=dict(zip(self.categories, levels, strict=True)),
            )
            if min_label != max_label:
                fitted = (self._solve_robustly if self.huber else self._solve)(
                    materialised, trip_count, fitted
                )
        Ledger(model_path).record(asdict(fitted))

    def predict(self, trips: DataFrame, model_path: StoragePath) -> DataFrame:
        """Add ``prediction`` using the latest saved model, clipped to the training label range."""
        entry = Ledger(model_path).latest()
        if entry is None:
            raise LookupError(f"no model has been fitted at {model_path}")
        fitted = Coefficients(**entry)
        if fitted.least is None:
            return trips.withColumn("prediction", F.lit(None).cast("double"))

        prediction = (
            f"1 / (1 + exp(-{fitted.total()}))" if self.logistic else fitted.total()
        )
        clipped = f"least(greatest({prediction}, {fitted.least}D), {fitted.greatest}D) AS prediction"
        return trips.select("*", *self._inputs()).selectExpr(*trips.columns, clipped)

    def _inputs(self) -> list[Column]:
        numeric_features = [
            F.expr(sql).alias(name) for name, sql in self.numbers.items()
        ]
        return numeric_features + [
            F.expr(f"bigint({sql}) AS {name}") for name, sql in self.categories.items()
        ]

    def _solve_robustly(
        self, aggregated: DataFrame, trips: int, start: Coefficients
    ) -> Coefficients:
        """Minimise Huber loss by the method of modified residuals, starting from the median label.

        Each iteration is a least-squares fit with unchanged weights, in which each label is replaced
        by the current prediction plus its residual clipped to the Huber threshold.
        """
        fitted = replace(
            start,
            intercept=aggregated.agg(F.percentile_approx("label", 0.5)).first()[0],
        )
        previous_loss, had_outliers = math.inf, True
        while True:
            residuals = aggregated.selectExpr("*", f"label - {fitted.total()} AS error")
            residuals = residuals.selectExpr(
                "*", f"least(greatest(error, {-self.huber}D), {self.huber}D) AS pull"
            )
            summary = residuals.selectExpr(
                "sum(trips * pull * (2 * error - pull))", "bool_or(pull != error)"
            )
            loss, has_outliers = summary.first()
            if not (had_outliers or has_outliers) or loss >= previous_loss * (
                1 - _TOLERANCE
            ):
                return fitted
            fitted = self._solve(
                residuals.withColumn("label", F.expr("label - error + pull")),
                trips,
                start,
            )
            previous_loss, had_outliers = loss, has_outliers

    def _solve(
        self, aggregated: DataFrame, trips: int, start: Coefficients
    ) -> Coefficients:
        """Return a copy of ``start`` with the fitted intercept, slopes and categorical effects."""
        terms = {
            f"term_{i}": F.expr(_zero_if_null(sql)) for i, sql in enumerate(self.terms)
        }
        cardinalities = {name: len(levels) + 1 for name, levels in start.levels.items()}
        indices = [
            F.expr(f"{start.level_number(name)} - 1").alias(
                name, metadata={"ml_attr": {"type": "nominal", "num_vals": size}}
            )
            for name, size in cardinalities.items()
        ]
        examples = aggregated.withColumns(terms).select(
            *terms, *indices, "label", "trips"
        )
        params = {"regParam": self.prior_trips / trips, "maxIter": MAX_SOLVER_STEPS}
        if self.logistic:
            outcomes = (
                "stack(2, 1D, trips * label, 0D, trips * (1 - label)) AS (label, trips)"
            )
            examples = examples.selectExpr(*terms, *cardinalities, outcomes).filter(
                "trips > 0"
            )
        make_estimator = (
            partial(LogisticRegression, tol=_TOLERANCE)
            if self.logistic
            else LinearRegression
        )
        estimator = make_estimator(weightCol="trips", standardization=False, **params)

        one_hot_columns = [f"{name}_flags" for name in cardinalities]
        encoder = OneHotEncoder(
            inputCols=list(cardinalities), outputCols=one_hot_columns, dropLast=False
        )
        assembler = VectorAssembler(
            inputCols=[*terms, *one_hot_columns], outputCol="features"
        )
        model = (
            Pipeline(stages=[encoder, assembler, estimator]).fit(examples).stages[-1]
        )
        if model.summary.totalIterations >= MAX_SOLVER_STEPS:
            raise NotConvergedError(
                f"the fit of {self.label} did not converge in {MAX_SOLVER_STEPS} steps"
            )

        coefficients = iter(model.coefficients.toArray().tolist())
        slopes = {term: next(coefficients) for term in self.terms}
        effects = {
            name: list(islice(coefficients, size))
            for name, size in cardinalities.items()
        }
        return replace(start, intercept=model.intercept, slopes=slopes, effects=effects)


def _zero_if_null(term: str) -> str:
    return f"coalesce(double({term}), 0D)"
