"""Test models against simple baselines on held-out months and on inputs with known results."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabledger.models import (
    boroughs,
    demand,
    destinations,
    duration,
    oddities,
    queries,
    tariff,
    tips,
    zone_kinds,
)
from cabledger.months import Month
from cabledger.operators.labelling import DROPOFF, PICKUP
from cabledger.sources.archive import Archive
from tests.archives import expected_trips, read_zone_lookup
from tests.rows import (
    at,
    make_route_trip,
    make_staged_trips_df,
    trip,
    values,
    make_zones_df,
)


@pytest.fixture(scope="module")
def split(sample_archive):
    trips = expected_trips(sample_archive)
    is_training = trips.pickup_datetime < at("2024-11-01")
    return trips[is_training], trips[~is_training]


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_tariff_fit_matches_least_squares(spark, archive):
    trips = expected_trips(archive).query("ratecode_id == 1")
    trips = trips.query("trip_distance <= 100 and trip_duration_minutes <= 180")
    result = queries.fit_meter_tariff(spark, archive).collect()
    assert len(result) == trips.trip_month.nunique()
    for row in result:
        month_trips = trips[trips.trip_month == row.trip_month]
        design = np.c_[
            np.ones(len(month_trips)),
            month_trips.trip_distance,
            month_trips.trip_duration_minutes,
        ]
        coefficients = np.linalg.lstsq(design, month_trips.fare_amount, rcond=None)[0]
        rmse = np.sqrt(np.mean((design @ coefficients - month_trips.fare_amount) ** 2))
        assert row[1:] == pytest.approx(
            [len(month_trips), *coefficients, rmse], rel=1e-8
        )


def test_tariff_fit_requires_non_collinear_distance_and_duration(spark):
    def fit_samples(*samples):
        trips = [
            trip(
                minutes=minutes,
                trip_distance=miles,
                fare_amount=3 + 2.5 * miles + 0.5 * minutes,
            )
            for miles, minutes in samples
        ]
        return tariff.fit_tariff(make_staged_trips_df(spark, trips)).first()[2:]

    assert fit_samples((1.1, 5), (2.3, 20), (7.7, 21), (0.9, 9)) == pytest.approx(
        [3, 2.5, 0.5, 0]
    )
    assert fit_samples((1.1, 5), (2.2, 10), (3.3, 15), (7.7, 35)) == (None,) * 4
    assert fit_samples((1.1, 5), (1.1, 10), (1.1, 17)) == (None,) * 4
    assert fit_samples((1.1, 5), (2.3, 20)) == (None,) * 4
    assert fit_samples((99.97, 5), (99.98, 10), (99.99, 15)) == (None,) * 4


def test_duration_model_beats_median_baseline(spark, sample_archive, split):
    training, held_out = split
    result = to_pandas(queries.predict_trip_duration(spark, sample_archive))
    assert sorted(result.actual_minutes) == sorted(held_out.trip_duration_minutes)
    assert result.predicted_minutes.between(0, np.inf, inclusive="neither").all()
    baseline_mae = (
        (result.actual_minutes - training.trip_duration_minutes.median()).abs().mean()
    )
    assert (
        result.actual_minutes - result.predicted_minutes
    ).abs().mean() <= 0.5 * baseline_mae


def test_duration_model_handles_unseen_and_null_zones(spark):
    training = [
        make_route_trip(1, 2, minutes=40),
        make_route_trip(1, 1, minutes=5),
    ] * 50
    model = duration.fit_duration(make_staged_trips_df(spark, training))
    routes = [(1, 2), (1, 1), (77, 78), (None, None)]
    result = duration.predict_duration(
        model,
        make_staged_trips_df(spark, [make_route_trip(*route) for route in routes]),
    )
    minutes_by_route = {row[1:3]: row.predicted_minutes for row in result.collect()}
    geometric_mean = (40 * 5) ** 0.5
    expected = [40, 5, geometric_mean, geometric_mean]
    assert [minutes_by_route[route] for route in routes] == pytest.approx(
        expected, rel=0.01
    )


def test_tip_model_beats_constant_baseline_on_auc_and_brier_score(
    spark, sample_archive, split
):
    training, held_out = (
        trips.query("payment_type == 1 and fare_amount > 0").dropna(subset="tip_amount")
        for trips in split
    )
    result = to_pandas(queries.predict_generous_tip(spark, sample_archive))
    positives = result.generous.sum()
    assert len(result) == len(held_out) and result.probability.between(0, 1).all()
    assert positives == (held_out.tip_amount / held_out.fare_amount >= 0.2).sum()
    u_statistic = (
        result.probability.rank()[result.generous].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / positives / (len(result) - positives) >= 0.72
    base_rate = (training.tip_amount / training.fare_amount >= 0.2).mean()
    baseline_brier = ((base_rate - result.generous) ** 2).mean()
    assert ((result.probability - result.generous) ** 2).mean() < baseline_brier


def test_tip_model_avoids_target_leakage_and_handles_single_class_or_empty_training(
    spark,
):
    input_df = make_staged_trips_df(
        spark,
        [trip(), trip(tip_amount=0.0, total_amount=10.0), make_route_trip(None, None)],
    )
    model = tips.fit_generosity(make_staged_trips_df(spark, [trip()] * 30))
    probabilities = values(tips.predict_generosity(model, input_df), "probability")
    assert 0.9 < probabilities[0] <= probabilities[1] == probabilities[2] < 1
    assert tips.predict_generosity(
        tips.fit_generosity(make_staged_trips_df(spark, [])), input_df
    ).isEmpty()


def test_destination_model_beats_top_three_baseline(spark, sample_archive, split):
    training, held_out = split
    result = to_pandas(queries.predict_dropoff_zones(spark, sample_archive))
    predictions = result[["guess_1", "guess_2", "guess_3"]]
    assert len(result) == held_out.do_location_id.count()
    assert (predictions.nunique(axis=1) == 3).all()
    assert predictions.stack().isin(training.do_location_id).all()
    baseline_accuracy = result.do_location_id.isin(
        training.do_location_id.value_counts().index[:3]
    ).mean()
    assert (
        predictions.eq(result.do_location_id, axis=0).any(axis=1).mean()
        >= 1.3 * baseline_accuracy
    )


def test_destination_model_falls_back_to_borough_then_city(spark):
    zones = make_zones_df(spark, [(1, "Hill", "A"), (2, None, "B"), (3, None, "C")])
    model = destinations.fit_destinations(
        make_staged_trips_df(
            spark, [make_route_trip(1, 7)] * 3 + [make_route_trip(2, 8)]
        ),
        zones,
    )
    input_df = make_staged_trips_df(
        spark,
        [make_route_trip(origin, 1) for origin in (1, 3, 99, None)]
        + [make_route_trip(1, None)],
    )
    result = destinations.predict_destinations(model, input_df)
    assert values(result, "pu_location_id", "guess_1", "guess_2", "guess_3") == [
        (1, 7, 8, None),
        (3, 8, 7, None),
        (99, 7, 8, None),
        (None, 7, 8, None),
    ]


def test_borough_model_beats_majority_class_baseline(spark, sample_archive):
    trips = (
        Archive(spark, sample_archive)
        .trips(PICKUP, DROPOFF)
        .where("do_borough IS NOT NULL")
    )
    is_training = F.month("pickup_datetime") < 11
    # The drop-off ID is not a feature, so it can carry the true label through inference.
    masked_df = trips.where(~is_training).withColumns(
        {"do_location_id": F.col("do_borough"), "do_borough": F.lit(None)}
    )
    model = boroughs.fit_boroughs(trips.where(is_training))
    result = to_pandas(boroughs.infer_boroughs(model, masked_df))
    error_rate = (result.inferred_borough != result.do_location_id).mean()
    assert len(result) == masked_df.count()
    assert (
        error_rate <= (1 - result.do_location_id.value_counts(normalize=True).max()) / 4
    )
    assert result.confidence.mean() == pytest.approx(1 - error_rate, abs=0.03)


def test_borough_model_infers_only_unknown_boroughs_and_handles_missing_features(spark):
    labelled_trips = [make_route_trip(1, 1)] * 15 + [
        make_route_trip(1, 2, tolls_amount=7.0)
    ] * 5
    trips = make_staged_trips_df(
        spark,
        [
            *labelled_trips,
            make_route_trip(1, 99, tolls_amount=3.0),
            make_route_trip(None, None),
        ],
    )
    result = boroughs.infer_boroughs(boroughs.fit_boroughs(trips), trips)
    assert values(result, "pu_location_id", "inferred_borough", "confidence") == [
        (1, "Dale", 1),
        (None, "Hill", 0.75),
    ]


def test_forecast_beats_zone_mean_baseline(spark, large_archive):
    trips = expected_trips(large_archive)
    zone_ids = read_zone_lookup(large_archive).LocationID
    is_history = trips.pickup_datetime < at("2024-12-01")
    result = to_pandas(queries.forecast_zone_demand(spark, large_archive))
    assert (
        len(result) == len(zone_ids) * 31 * 24
        and result.forecast_trips.between(0, 1e6).all()
    )
    assert (
        result.actual_trips.sum()
        == trips[~is_history].pu_location_id.isin(zone_ids).sum()
    )
    zone_means = result.location_id.map(
        trips[is_history].pu_location_id.value_counts() / (335 * 24)
    )
    baseline_sse = ((result.actual_trips - zone_means.fillna(0)) ** 2).sum()
    assert (
        (result.actual_trips - result.forecast_trips) ** 2
    ).sum() <= 0.6 * baseline_sse


def test_forecast_excludes_target_month_from_training(spark):
    monday_trips = [
        trip(at("2024-01-01 08:10:00") + timedelta(weeks=week)) for week in range(5)
    ] * 400
    forecasts = []
    for trips in (monday_trips, monday_trips + [trip("2024-02-06 20:00:00")] * 500):
        result = demand.forecast_month(
            make_staged_trips_df(spark, trips), make_zones_df(spark), Month(2024, 2)
        )
        forecasts.append(values(result, "forecast_trips"))
    assert forecasts[0] == pytest.approx(forecasts[1])
    assert forecasts[0][-5:] == pytest.approx([0, 400, 400, 400, 400], abs=1)


def test_zone_clustering_converges_with_low_inertia(spark, sample_archive, warehouse):
    # Spark ML must also work in a session that has already used an Observation on a write.
    warehouse.trips.append(make_staged_trips_df(spark, [trip()]))
    trips = expected_trips(sample_archive)
    hourly_counts = pd.crosstab(trips.pu_location_id, trips.pickup_datetime.dt.hour)
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 50]
    result = to_pandas(
        queries.cluster_zone_profiles(spark, sample_archive).orderBy("location_id")
    )
    np.testing.assert_array_equal(
        result.iloc[:, :3].T,
        [hourly_counts.index, hourly_counts.sum(1), hourly_counts.idxmax(1)],
    )
    assert result.cluster_id.equals(
        result.groupby("cluster_id").location_id.transform("min")
    )
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0).to_numpy()
    membership = result.cluster_id.to_numpy()[:, None] == result.cluster_id.unique()
    centroids = membership.T @ profiles / membership.sum(axis=0)[:, None]
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        len(centroids) == 4
        and (distances[membership] <= distances.min(axis=1) + 1e-9).all()
    )
    assert (
        distances[membership].sum()
        <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize("profiles", [1, 3, 4])
def test_up_to_k_distinct_profiles_form_separate_clusters(spark, profiles):
    trips = [
        make_route_trip(zone, 1, f"2024-01-15 0{zone % profiles}:00:00")
        for zone in range(9)
    ]
    clusters = zone_kinds.cluster_zones(make_staged_trips_df(spark, trips), min_trips=1)
    assert values(clusters, "location_id", "cluster_id") == [
        (n, n % profiles) for n in range(9)
    ]


@pytest.fixture(scope="module")
def norms(spark, sample_archive):
    return oddities.fit_norms(Archive(spark, sample_archive).trips(PICKUP, DROPOFF))


@pytest.mark.parametrize(
    ("signal", "fault"),
    [
        (
            "fare",
            {
                "fare_amount": "fare_amount * 3",
                "total_amount": "total_amount + fare_amount * 2",
            },
        ),
        (
            "tip",
            {"tip_amount": "tip_amount + 300", "total_amount": "total_amount + 300"},
        ),
        ("total", {"total_amount": "total_amount + 60"}),
        ("duration", {"trip_duration_minutes": "trip_duration_minutes + 400"}),
        ("distance", {"trip_distance": "trip_distance + 150"}),
    ],
)
def test_injected_anomalies_are_flagged_with_expected_signal(
    spark, sample_archive, norms, signal, fault
):
    # These anomalies are synthetic.
    trips = Archive(spark, sample_archive).trips(PICKUP, DROPOFF)
    anomalous_df = trips.withColumns({name: F.expr(sql) for name, sql in fault.items()})
    recall_expr = f"avg(IF(is_suspect AND main_signal = '{signal}', 1, 0))"
    assert (
        oddities.score_trips(norms, anomalous_df).selectExpr(recall_expr).first()[0]
        >= 0.9
    )


def test_all_trips_are_scored_with_low_anomaly_rate(spark, sample_archive, split):
    result = to_pandas(queries.score_trip_anomalies(spark, sample_archive))
    assert (
        len(result) == sum(map(len, split))
        and result.anomaly_score.between(0, 1e3).all()
    )
    assert 0 < result.is_suspect.mean() < 0.02


@pytest.mark.parametrize("rate_code", [42.0, 99.0, None])
def test_tenfold_fare_is_flagged_for_any_rate_code(
    spark, sample_archive, norms, rate_code
):
    # This anomaly is synthetic.
    overrides = {
        "ratecode_id": F.lit(rate_code).cast("double"),
        "fare_amount": F.expr("fare_amount * 10"),
        "total_amount": F.expr("total_amount + fare_amount * 9"),
    }
    anomalous_df = (
        Archive(spark, sample_archive).trips(PICKUP, DROPOFF).withColumns(overrides)
    )
    recall_expr = "avg(IF(is_suspect AND main_signal = 'fare', 1, 0))"
    assert (
        oddities.score_trips(norms, anomalous_df).selectExpr(recall_expr).first()[0]
        >= 0.95
    )


def test_anomaly_scores_separate_faulty_from_valid_trips(spark, sample_archive):
    result = queries.check_scores_against_inspections(spark, sample_archive).dropna()
    flag_rates = dict(values(result, "verdict", "suspect_share"))
    false_positive_rate = flag_rates.pop("sound")
    assert (
        false_positive_rate < 0.03
        and min(flag_rates.values()) > 3 * false_positive_rate
    )


def test_borough_is_inferred_for_unmapped_and_null_location_ids(spark):
    zones = [(1, "Hill", "A"), (2, "Dale", "B"), (3, None, "Unknown")]
    trips = make_staged_trips_df(
        spark,
        [make_route_trip(1, 2)] * 5
        + [make_route_trip(1, dropoff_id) for dropoff_id in (3, 99, None)],
        zones,
    )
    inferred_df = boroughs.infer_boroughs(boroughs.fit_boroughs(trips), trips)
    result = values(inferred_df, "do_location_id", "inferred_borough")
    assert result == [(3, "Dale"), (99, "Dale"), (None, "Dale")]


def test_forecast_beats_seasonal_naive_baseline_on_sparse_data(spark, sample_archive):
    trips = expected_trips(sample_archive).dropna(subset="pu_location_id")
    last_week = trips[
        trips.pickup_datetime.between(at("2024-11-24"), at("2024-12-01"), "left")
    ]
    pickups = last_week.pickup_datetime.dt
    counts = Counter(zip(last_week.pu_location_id, pickups.weekday, pickups.hour))
    result = to_pandas(queries.forecast_zone_demand(spark, sample_archive))
    zone_hour_keys = zip(
        result.location_id, result.hour_start.dt.weekday, result.hour_start.dt.hour
    )
    baseline_sse = (
        (result.actual_trips - [counts[key] for key in zone_hour_keys]) ** 2
    ).sum()
    assert ((result.actual_trips - result.forecast_trips) ** 2).sum() <= baseline_sse
