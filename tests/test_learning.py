"""Test the ML models for holdout accuracy, data leakage and determinism."""

import pytest

from haulbook.domain import PROVINCES
from haulbook.learning import (
    duty_clusters,
    expected_fuel,
    receipt_provinces,
    risk,
    routes,
)
from haulbook.queries import predictions
from tests.support.builders import frame, make_receipt, make_trip
from tests.support.compare import assert_same_rows, rows_of, run_sql
from tests.support.sessions import configured

OUTPUT_CONSTRAINTS = {
    predictions.learn_route_split: "predicted_percent BETWEEN 0 AND 100",
    predictions.learn_trip_distance: "predicted_km > 0",
    predictions.learn_receipt_jurisdiction: (
        f"predicted_jurisdiction IN {tuple(PROVINCES)} AND confidence BETWEEN 0 AND 1"
    ),
    predictions.learn_expected_fuel: "expected_liters > 0",
    predictions.vehicle_duty_clusters: "cluster_id BETWEEN 0 AND 3",
    predictions.vehicle_risk_scores: "risk_score >= 0",
}


@pytest.fixture(scope="module")
def training_dir(data_root):
    return str(data_root / "sf0.01")


def held_out(result, label_col):
    return result[result.held_out & result[label_col].notna()]


@pytest.mark.parametrize("query", OUTPUT_CONSTRAINTS)
def test_edge_case_predictions_are_valid_and_deterministic(spark, odd_dir, query):
    result = query(spark, odd_dir)
    assert result.where(OUTPUT_CONSTRAINTS[query]).count() == result.count() > 0
    assert_same_rows(query(spark, odd_dir), rows_of(result))


def test_route_split_model_outperforms_even_split_baseline(spark, training_dir):
    test_set = held_out(
        predictions.learn_route_split(spark, training_dir).toPandas(), "label_percent"
    )
    assert (test_set.predicted_percent - test_set.label_percent).abs().mean() < 0.5 * (
        50 - test_set.label_percent
    ).abs().mean()


def test_distance_model_outperforms_median_baseline(spark, training_dir):
    result = predictions.learn_trip_distance(spark, training_dir).toPandas()
    test_set = held_out(result, "label_km")
    train_median = result[~result.held_out].label_km.median()
    assert (test_set.predicted_km - test_set.label_km).abs().mean() < 0.4 * (
        train_median - test_set.label_km
    ).abs().mean()


def test_province_model_is_accurate_and_more_confident_when_correct(
    spark, training_dir
):
    test_set = held_out(
        predictions.learn_receipt_jurisdiction(spark, training_dir).toPandas(), "label"
    )
    is_correct = test_set.predicted_jurisdiction == test_set.label
    assert is_correct.mean() > 0.9
    assert (
        test_set.confidence[is_correct].mean() > test_set.confidence[~is_correct].mean()
    )


def test_expected_fuel_has_low_median_relative_error(spark, training_dir):
    test_set = held_out(
        predictions.learn_expected_fuel(spark, training_dir).toPandas(), "bought_liters"
    )
    assert (test_set.expected_liters / test_set.bought_liters - 1).abs().median() < 0.12


def test_duty_clusters_have_exact_features_and_explain_most_variance(
    spark, training_dir
):
    result = predictions.vehicle_duty_clusters(spark, training_dir)
    features_sql = """
        SELECT vehicle_id, median(distance_km) AS median_trip_km,
               count(*) FILTER (cardinality(jurisdiction_breakdown) >= 2) / count(*) AS crossing_share,
               (SELECT count(*) FROM fuel_receipts r WHERE r.vehicle_id = t.vehicle_id) / count(*) AS receipts_per_trip
        FROM trip_records t GROUP BY vehicle_id
    """
    assert_same_rows(result.drop("cluster_id"), run_sql(features_sql, training_dir))
    vehicles = result.toPandas()
    z_scores = vehicles[duty_clusters.FEATURES].apply(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    residuals = z_scores - z_scores.groupby(vehicles.cluster_id).transform("mean")
    assert set(vehicles.cluster_id) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() < 0.5 * (z_scores**2).to_numpy().sum()


def test_duty_clusters_are_independent_of_partitioning(spark, training_dir):
    def compute_clusters(num_partitions):
        settings = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
        with configured(spark, settings):
            return dict(
                predictions.vehicle_duty_clusters(spark, training_dir)[
                    "vehicle_id", "cluster_id"
                ].collect()
            )

    assert compute_clusters(2) == compute_clusters(7)


def test_distance_model_uses_reverse_and_related_routes_but_not_held_out_trips(spark):
    trips = [
        make_trip(1, distance_km=200.0),
        make_trip(5, distance_km=9000.0, origin_city="BIRCH", destination_city="Alder"),
        make_trip(
            10, distance_km=9000.0, origin_city="?", origin_jurisdiction="Unknown"
        ),
        make_trip(11, distance_km=-5.0),
    ]
    assert sorted(
        routes.predict_distances(frame(spark, "trip_records", trips)).collect()
    ) == [
        (1, False, 200.0, 200.0),
        (5, True, 9000.0, 200.0),
        (10, True, 9000.0, 200.0),
        (11, False, None, 200.0),
    ]


def test_only_valid_breakdowns_are_used_as_labels(spark):
    cases = [
        ({"ON": 70.0, "QC": 30.005}, 70.0),
        ({"ON": 50.0, "QC": 50.0, "NB": None}, 50.0),
        *(
            (breakdown, None)
            for breakdown in (
                {"ON": 50.0, "QC": 50.0},
                {"ON": 70.0},
                {"ON": 120.0, "QC": -20.0},
            )
        ),
        *((breakdown, None) for breakdown in ({"QC": 100.0}, {}, None)),
    ]
    trips = [
        make_trip(i, destination_jurisdiction="QC", jurisdiction_breakdown=entries)
        for i, (entries, _) in enumerate(cases)
    ]
    result = routes.predict_origin_shares(
        frame(spark, "trip_records", [*trips, make_trip(99)])
    ).orderBy("trip_id")
    assert [row.label_percent for row in result.collect()] == [
        label for _, label in cases
    ]


def test_province_model_excludes_held_out_receipts_from_training(spark):
    receipts = [
        make_receipt(1, jurisdiction="QC"),
        *(make_receipt(5 * i) for i in range(20)),
        make_receipt(2, jurisdiction=None),
    ]
    result = receipt_provinces.predict_provinces(
        frame(spark, "fuel_receipts", receipts)
    )
    assert {row.predicted_jurisdiction for row in result.collect()} == {"QC"}


def test_expected_fuel_is_unaffected_by_held_out_months_and_outliers(spark):
    liters_by_date = {
        "2024-10-01": 100.0,
        "2024-11-01": 100.0,
        "2024-12-01": 10000.0,
        "2025-03-01": 150.0,
        "2025-04-01": 150.0,
    }
    trips = frame(
        spark,
        "trip_records",
        [make_trip(i, raw_date=day) for i, day in enumerate(liters_by_date)],
    )
    receipts = [
        make_receipt(i, purchase_date=day, quantity=quantity)
        for i, (day, quantity) in enumerate(liters_by_date.items())
    ]
    result = expected_fuel.predict_expected_fuel(
        trips, frame(spark, "fuel_receipts", receipts), held_out_from="2025-03"
    )
    assert [row.expected_liters for row in result.collect()] == pytest.approx(
        [100.0] * 5
    )


def test_risk_scores_flag_only_injected_anomalies_with_correct_reasons(spark):
    trips, receipts = [], []
    for vehicle in range(12):
        for day in range(1, 11):
            start = 1000.0 + 300 * day
            common_fields = {
                "vehicle_id": f"T{vehicle}",
                "raw_date": f"2024-10-{day:02}",
                "purchase_date": f"2024-10-{day:02}",
            }
            readings = {"start_odometer": start, "end_odometer": start + 300}
            trips.append(
                make_trip(
                    len(trips),
                    **common_fields,
                    **readings,
                    distance_km=186.0 if vehicle == 3 else 300.0,
                )
            )
            receipts.append(
                make_receipt(
                    len(receipts),
                    **common_fields,
                    quantity=100.0 + (0 if vehicle == 7 else vehicle),
                )
            )
    scores = risk.compute_risk_scores(
        frame(spark, "trip_records", trips), frame(spark, "fuel_receipts", receipts)
    )
    flagged_vehicles = (
        scores.where("risk_score > 0").select("vehicle_id", "main_reason").collect()
    )
    assert sorted(flagged_vehicles) == [
        ("T3", "mismatched_distances"),
        ("T7", "duplicate_claims"),
    ]
