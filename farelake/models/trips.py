"""Per-trip predictions: amount, duration, missing passenger counts and generous tips.

Each model is fitted on the period's earlier months and stored in the lakehouse. The last month is
held out and scored with the stored model, which prevents data leakage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import rules
from farelake.functions.numbers import is_finite
from farelake.functions.times import timestamp_ntz_literal, seconds_between
from farelake.marts.zones import PLAUSIBLE_DURATION_SECONDS
from farelake.models.linear import LinearModel
from farelake.operators.cleaning import valid_trips
from farelake.schemas import DROPOFF, PICKUP, ROUTE
from farelake.sources.lakehouse import Lakehouse

_IDENTITY_COLUMNS = ("VendorID", PICKUP, *ROUTE)

_HAS_DISTANCE = "trip_distance > 0 AND trip_distance <= 200"

# Log distance binned in 3% increments, and a linear spline over it with knots at 1, 2.7, 7.4
# and 20 miles.
_DISTANCE_FEATURES = {
    "log_miles": f"if({_HAS_DISTANCE}, rint(32 * ln(greatest(trip_distance, 0.01))) / 32, NULL)"
}
_DISTANCE_SPLINE_TERMS = (
    "log_miles",
    *(f"greatest(log_miles - {knot}, 0)" for knot in range(4)),
)

_TIME_AND_ZONE_FEATURES = {
    "day_hour": f"hour({PICKUP}) + if(weekday({PICKUP}) >= 5, 24, 0)",
    "origin": "PULocationID",
    "destination": "DOLocationID",
}
_TARIFF = "if(RatecodeID BETWEEN 1 AND 5, int(RatecodeID), 0)"

# Amount and duration labels are log-transformed, which limits the impact of data entry errors
# (totals 100x too large) and makes the prediction a median rather than a mean.
AMOUNT_MODEL = LinearModel(
    label="log1p(total_amount)",
    numbers=_DISTANCE_FEATURES,
    categories={
        **_TIME_AND_ZONE_FEATURES,
        "tariff": _TARIFF,
        "payment": "payment_type",
    },
    terms=(
        # The airport flat fare is independent of distance, and other tariffs have their own slopes.
        *(f"if(tariff = 2, 0, {term})" for term in _DISTANCE_SPLINE_TERMS),
        *(f"if(tariff = {tariff}, log_miles, 0)" for tariff in (2, 3, 4, 5)),
        "if(payment = 1, log_miles, 0)",
    ),
    prior_trips=1.0,
)

DURATION_MODEL = LinearModel(
    label="ln(seconds)",
    numbers=_DISTANCE_FEATURES,
    categories=_TIME_AND_ZONE_FEATURES,
    terms=_DISTANCE_SPLINE_TERMS,
    prior_trips=2.0,
)

# Use Huber loss: residuals above a cab's capacity are data entry errors and must not be squared.
PASSENGERS_MODEL = LinearModel(
    label="floor(passenger_count)",
    numbers=_DISTANCE_FEATURES,
    categories=_TIME_AND_ZONE_FEATURES,
    terms=_DISTANCE_SPLINE_TERMS,
    prior_trips=200.0,
    huber=8.0,
)

GENEROUS_TIP_MODEL = LinearModel(
    label="int(generous)",
    numbers=_DISTANCE_FEATURES,
    categories={**_TIME_AND_ZONE_FEATURES, "tariff": _TARIFF},
    terms=_DISTANCE_SPLINE_TERMS,
    prior_trips=5.0,
    logistic=True,
)


def quote_amounts(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Predict total amounts for the last month's trips from route, distance, time and tariff."""
    trips = valid_trips(bronze, lake.period).filter(_HAS_DISTANCE)
    scored = _fit_and_score(lake, "trip_amount", AMOUNT_MODEL, trips)
    predicted_amount = F.expm1("prediction").alias("predicted_amount")
    return scored.select(
        *_IDENTITY_COLUMNS, "trip_distance", "total_amount", predicted_amount
    )


def predict_durations(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Predict durations for the last month's trips from route, distance and time."""
    trips = (
        valid_trips(bronze, lake.period)
        .withColumn("seconds", seconds_between(PICKUP, DROPOFF))
        .filter(
            F.expr(_HAS_DISTANCE)
            & F.col("seconds").between(*PLAUSIBLE_DURATION_SECONDS)
        )
    )
    scored = _fit_and_score(lake, "trip_duration", DURATION_MODEL, trips)
    predicted_seconds = F.exp("prediction").alias("predicted_seconds")
    return scored.select(
        *_IDENTITY_COLUMNS, "trip_distance", "seconds", predicted_seconds
    )


def impute_passengers(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Impute missing passenger counts for otherwise valid trips, and score the holdout month."""
    model_path = lake.root / "models" / "passenger_count"
    PASSENGERS_MODEL.fit(
        valid_trips(bronze, lake.period).filter(~_is_held_out(lake)), model_path
    )

    is_missing = F.isnull("passenger_count")
    is_holdout = rules.passes_rules(lake.period) & _is_held_out(lake)
    is_otherwise_valid = rules.passes_rules(
        lake.period, without=["passengers"]
    ) & is_finite("total_amount")
    scored = PASSENGERS_MODEL.predict(
        bronze.filter(is_otherwise_valid & (is_missing | is_holdout)), model_path
    )
    return scored.select(
        F.when(is_missing, "imputed").otherwise("holdout").alias("kind"),
        *_IDENTITY_COLUMNS,
        F.col("passenger_count").cast("int"),
        F.col("prediction").alias("expected_passengers"),
    )


def score_tips(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Predict the probability of a tip of at least 20% of the fare for the last month's card payments."""
    is_card_payment = F.expr("payment_type = 1 AND fare_amount > 0")
    trips = (
        valid_trips(bronze, lake.period)
        .filter(is_card_payment & is_finite("fare_amount") & is_finite("tip_amount"))
        .withColumn(
            "generous", F.col("tip_amount") >= 0.2 * F.col("fare_amount") - 0.001
        )
    )
    scored = _fit_and_score(lake, "generous_tip", GENEROUS_TIP_MODEL, trips)
    return scored.select(
        *_IDENTITY_COLUMNS, "generous", F.col("prediction").alias("probability")
    )


def _is_held_out(lake: Lakehouse) -> Column:
    return F.col(PICKUP) >= timestamp_ntz_literal(lake.period.last.start)


def _fit_and_score(
    lake: Lakehouse, model_name: str, model: LinearModel, trips: DataFrame
) -> DataFrame:
    model_path = lake.root / "models" / model_name
    model.fit(trips.filter(~_is_held_out(lake)), model_path)
    return model.predict(trips.filter(_is_held_out(lake)), model_path)
