"""Tests that models beat a constant baseline on the May holdout set and handle edge-case trips."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake import DEFAULT_PERIOD
from farelake.models import anomalies, demand, linear, trips
from farelake.operators.cleaning import valid_trips
from farelake.queries import inputs, predictions
from farelake.schemas import DROPOFF, PICKUP
from farelake.sources import datasets
from tests import compare
from tests.builders import at, make_df, trip, values

WITH_DISTANCE = "FROM valid WHERE trip_distance > 0 AND trip_distance <= 200"
TEN_MINUTES_LONG = f"{DROPOFF} - {PICKUP} = INTERVAL 10 MINUTES"


def with_duplicates(spark, bronze: DataFrame) -> DataFrame:
    """Append duplicates of one outlier March trip to bronze so they make up a third of the rows."""
    outlier = trip(
        "2023-03-07 04:00",
        minutes=170,
        total_amount=900.0,
        passenger_count=6.0,
        payment_type=1,
    )
    copy_index = F.explode(F.sequence(F.lit(1), F.lit(bronze.count() // 2)))
    return bronze.union(
        make_df(spark, [outlier]).withColumn("copy", copy_index).drop("copy")
    )


def error_ratio(
    actual: pd.Series, predicted: pd.Series, baseline, power: int = 1
) -> float:
    assert np.isfinite(predicted).all()
    return ((actual - predicted).abs() ** power).mean() / (
        (actual - baseline).abs() ** power
    ).mean()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_amount_model_halves_median_baseline_error(spark, test_data, scale):
    reference = compare.query_duckdb(test_data / scale, WITH_DISTANCE)
    holdout = predictions.trip_amount_model(spark, str(test_data / scale)).toPandas()
    assert len(holdout) == (reference.trip_month == 5).sum()
    median = reference.total_amount[reference.trip_month < 5].median()
    assert error_ratio(holdout.total_amount, holdout.predicted_amount, median) <= 0.5


@pytest.mark.parametrize(
    ("scale", "copies"), [("sf0.001", False), ("sf0.01", False), ("sf0.01", True)]
)
def test_duration_model_beats_median_baseline(spark, lake, test_data, scale, copies):
    reference = compare.query_duckdb(test_data / scale, WITH_DISTANCE)
    seconds = (reference.dropoff - reference.pickup).dt.total_seconds()
    bronze = datasets.bronze(spark, str(test_data / scale))
    holdout = trips.predict_durations(
        lake, with_duplicates(spark, bronze) if copies else bronze
    ).toPandas()
    median = seconds[(reference.trip_month < 5) & seconds.between(60, 10_800)].median()
    assert error_ratio(holdout.seconds, holdout.predicted_seconds, median) <= 0.6


def test_passenger_imputation_beats_mean_baseline(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    reference = compare.query_duckdb(data_dir, "FROM valid")
    unlabelled = compare.query_duckdb(
        data_dir,
        """FROM judged WHERE passenger_count IS NULL
           AND amount_ok AND interval_ok AND period_ok AND isfinite(total_amount)""",
    )
    scored = predictions.passenger_count_imputation(spark, data_dir).toPandas()
    holdout = scored[scored.kind == "holdout"]
    assert (len(holdout), len(scored) - len(holdout)) == (
        (reference.trip_month == 5).sum(),
        len(unlabelled),
    )
    mean = reference.passengers[reference.trip_month < 5].mean()
    assert (
        error_ratio(holdout.passenger_count, holdout.expected_passengers, mean, power=2)
        <= 0.97
    )


@pytest.mark.parametrize("absurd", [999.0, 1e6])
def test_passenger_imputation_is_robust_to_single_outlier(
    spark, lake, test_data, absurd
):
    data_dir = str(test_data / "sf0.01")
    reference = compare.query_duckdb(data_dir, "FROM valid")
    bronze = datasets.bronze(spark, data_dir).union(
        make_df(spark, [trip("2023-03-07", passenger_count=absurd)])
    )
    holdout = trips.impute_passengers(lake, bronze).where("kind = 'holdout'").toPandas()
    mean = reference.passengers[reference.trip_month < 5].mean()
    assert (
        error_ratio(holdout.passenger_count, holdout.expected_passengers, mean, power=2)
        <= 0.97
    )


def test_model_counts_duplicates_and_applies_no_effect_to_unseen_zones(spark, lake):
    model = linear.LinearModel(
        "total_amount", {}, {"origin": "PULocationID"}, (), prior_trips=1e-3
    )
    training_rows = [
        *[trip(PULocationID=77, total_amount=30.0)] * 5000,
        *(trip(PULocationID=zone) for zone in (1, 2)),
    ]
    test_df = make_df(
        spark, (trip(PULocationID=zone) for zone in (1, 77, 77 + 272, 2**40))
    )

    def fit_predict(estimator: linear.LinearModel) -> list[float]:
        estimator.fit(make_df(spark, training_rows), lake.root / "model")
        return [
            value
            for _, value in values(
                estimator.predict(test_df, lake.root / "model"),
                "PULocationID",
                "prediction",
            )
        ]

    low_fare, high_fare, unseen_a, unseen_b = fit_predict(model)
    assert (low_fare, high_fare) == pytest.approx(
        (10, 30), abs=0.1
    ) and 15 < unseen_a == unseen_b < 25
    global_mean = (5000 * 30 + 2 * 10) / 5002
    assert fit_predict(replace(model, prior_trips=1e9)) == pytest.approx(
        [global_mean] * 4
    )


def test_fit_raises_when_solver_does_not_converge(spark, lake, test_data, monkeypatch):
    monkeypatch.setattr(linear, "MAX_SOLVER_STEPS", 2)
    with pytest.raises(linear.NotConvergedError):
        trips.score_tips(lake, datasets.bronze(spark, str(test_data / "sf0.001")))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_generous_tip_model_meets_minimum_auc(spark, test_data, scale):
    holdout = predictions.generous_tip_model(spark, str(test_data / scale)).toPandas()
    positives = holdout.generous.sum()
    negatives = (~holdout.generous).sum()
    concordant_pairs = (
        holdout.probability.rank()[holdout.generous].sum()
        - positives * (positives + 1) / 2
    )
    assert concordant_pairs / (positives * negatives) >= 0.65


@pytest.mark.parametrize(
    ("job", "answer", "changed"),
    [
        (trips.quote_amounts, "total_amount", "total_amount * 30"),
        (
            trips.predict_durations,
            DROPOFF,
            f"if({TEN_MINUTES_LONG}, {DROPOFF} + INTERVAL 1 HOUR, {DROPOFF})",
        ),
        (
            trips.impute_passengers,
            "passenger_count",
            "if(passenger_count = 1, 5, passenger_count)",
        ),
        (trips.score_tips, "tip_amount", "tip_amount + 50"),
    ],
)
def test_predictions_are_finite_and_ignore_holdout_labels(
    spark, lake, awkward_dir, job, answer, changed
):
    def predict(bronze: DataFrame) -> np.ndarray:
        scored = job(lake, bronze)
        return np.array(values(scored, scored.columns[-1]), dtype=float)

    bronze = datasets.bronze(spark, awkward_dir)
    original = predict(bronze)
    assert len(original) and np.isfinite(original).all() and (original >= 0).all()
    perturbed_df = bronze.withColumn(
        answer, F.expr(f"if(month({PICKUP}) = 5, {changed}, {answer})")
    )
    assert predict(perturbed_df) == pytest.approx(original, rel=1e-9)


def test_model_predicts_null_without_training_data_and_label_when_constant(spark, lake):
    holdout_trip = trip("2023-05-02", PULocationID=None)
    assert values(
        trips.quote_amounts(lake, make_df(spark, [holdout_trip])), "predicted_amount"
    ) == [None]
    scored = trips.quote_amounts(
        lake, make_df(spark, [holdout_trip, trip(total_amount=7.0)])
    )
    assert values(scored, "predicted_amount") == pytest.approx([7.0])


def test_predict_raises_when_model_is_not_fitted(spark, lake):
    with pytest.raises(LookupError, match="no model has been fitted"):
        trips.AMOUNT_MODEL.predict(
            make_df(spark, [trip()]), lake.root / "models" / "trip_amount"
        )


@pytest.mark.parametrize("copies", [False, True])
def test_forecast_beats_zone_mean_baseline(spark, test_data, copies):
    data_dir = str(test_data / "sf0.1")
    bronze = datasets.bronze(spark, data_dir)
    zones = datasets.read(spark, data_dir, "taxi_zones")
    valid_df = valid_trips(
        with_duplicates(spark, bronze) if copies else bronze, DEFAULT_PERIOD
    )
    holdout = demand.forecast(valid_df, zones, DEFAULT_PERIOD).toArrow().to_pandas()

    reference = compare.query_duckdb(
        data_dir,
        "SELECT location_id, trip_month FROM valid JOIN taxi_zones ON location_id = PULocationID",
    )
    assert (
        len(holdout) == zones.count() * 744
        and holdout.actual_trips.sum() == (reference.trip_month == 5).sum()
    )
    zone_means = holdout.location_id.map(
        reference.location_id[reference.trip_month < 5].value_counts() / 2880
    ).fillna(0)
    assert (
        error_ratio(holdout.actual_trips, holdout.forecast_trips, zone_means, power=2)
        <= 0.75
    )


def test_forecast_preserves_recurring_weekly_spike(spark):
    zones = spark.range(1).toDF("location_id")
    counts = spark.range(4 * 168).selectExpr(
        "0L AS location_id", "id AS slot", "if(id % 168 = 5, 9000, 10) AS count"
    )
    rates = demand.weekly_rates(counts, zones, list(range(4 * 168)))
    assert values(rates, "rate") == pytest.approx([10] * 167 + [9000])


def test_holdout_trips_do_not_leak_into_forecast(spark, awkward_dir):
    valid_df = inputs.valid_trips(spark, awkward_dir)
    zones = datasets.read(spark, awkward_dir, "taxi_zones")
    with_holdout, without_holdout = (
        demand.forecast(df, zones, DEFAULT_PERIOD).drop("actual_trips").toArrow()
        for df in (valid_df, valid_df.where(f"month({PICKUP}) < 5"))
    )
    compare.assert_tables_equal(with_holdout, without_holdout)
    assert (with_holdout["forecast_trips"].to_numpy() >= 0).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_zones_are_assigned_to_nearest_centroid(spark, test_data, scale):
    reference = compare.query_duckdb(
        test_data / scale, "FROM valid WHERE PULocationID IS NOT NULL"
    )
    counts = pd.crosstab(reference.PULocationID, reference.trip_hour).loc[
        lambda df: df.sum(axis=1) >= 30
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    zones = predictions.zone_rhythm_clusters(spark, str(test_data / scale)).toPandas()
    zones = zones.set_index("PULocationID").sort_index()

    assert list(zones.index) == list(profiles.index) and set(zones.cluster) == {
        0,
        1,
        2,
        3,
    }
    assert list(zones.peak_hour) == list(profiles.idxmax(axis=1))
    centroids = profiles.groupby(zones.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert zones.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    if len(zones) >= 20:
        assert (zones.distance**2).sum() <= 0.8 * (
            (profiles - profiles.mean()) ** 2
        ).to_numpy().sum()


@pytest.mark.parametrize("rhythms", [1, 2])
def test_cluster_count_does_not_exceed_distinct_hourly_profiles(spark, rhythms):
    rows = [
        trip(at("2023-01-10") + timedelta(hours=zone % rhythms), PULocationID=zone)
        for zone in range(5)
    ]
    zones = demand.cluster_zones_by_hourly_profile(make_df(spark, rows * 30))
    assert set(values(zones, "cluster", "distance")) == {
        (cluster, 0.0) for cluster in range(rhythms)
    }


def test_anomalous_trips_rank_high_and_report_main_signal(spark, lake, test_data):
    defaults = {
        "fare_amount": 12.0,
        "total_amount": 12.0,
        "RatecodeID": 1.0,
        "payment_type": 1,
    }
    # Synthetic anomalies, each identified by its VendorID.
    outliers = [
        trip(**defaults | {"VendorID": 101, "total_amount": 12_000.0}),
        trip(
            **defaults
            | {"VendorID": 102, "fare_amount": 9000.0, "total_amount": 9000.0}
        ),
        trip(
            **defaults | {"VendorID": 103, "tip_amount": 5000.0, "total_amount": 5012.0}
        ),
        trip(
            None,
            VendorID=104,
            PULocationID=901,
            DOLocationID=902,
            trip_distance=90_000.0,
            total_amount=0.0,
        ),
    ]
    valid_df = inputs.valid_trips(spark, str(test_data / "sf0.01")).union(
        make_df(spark, outliers)
    )
    ranking_df = anomalies.rank_anomalous_trips(lake, valid_df)
    assert "NestedLoop" not in compare.get_query_plan(ranking_df)

    ranked = ranking_df.toArrow().to_pandas()
    assert len(ranked) == valid_df.count()
    assert (
        ranked.anomaly_rank == ranked.anomaly_score.rank(method="min", ascending=False)
    ).all()
    ranked_outliers = ranked[ranked.VendorID > 100].sort_values("VendorID")
    assert list(ranked_outliers.main_signal) == [
        "total_for_charges",
        "fare_for_distance",
        "tip_for_fare",
        "distance_for_route",
    ]
    assert (
        ranked_outliers.anomaly_rank[ranked_outliers.VendorID < 104].max()
        <= len(ranked) / 100
    )
    # A route's only trip, with no other signal, is still an outlier against the baseline for all routes.
    assert ranked_outliers.anomaly_score.iloc[-1] >= 8


def test_edge_case_trips_get_finite_anomaly_scores(spark, awkward_dir):
    scores = values(
        predictions.trip_anomaly_scores(spark, awkward_dir), "anomaly_score"
    )
    assert (
        len(scores) == len(compare.query_duckdb(awkward_dir, "FROM valid"))
        and np.isfinite(scores).all()
    )
