"""Test that the approximate queries stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from haulbook.domain import ROUTE_COLUMNS
from haulbook.queries import reports
from tests.support.expected import expected_rows
from tests.support.plain_tables import group_by, table


def test_mpg_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    validated = expected_rows("validate_fleet", data_dir)
    rows_by_jurisdiction = group_by(
        (row for row in validated if row["mpg"] is not None), "jurisdiction"
    )
    expected_counts = {name: len(rows) for name, rows in rows_by_jurisdiction.items()}
    estimates = reports.approx_mpg_quantiles(spark, data_dir).collect()
    assert {row.jurisdiction: row.row_count for row in estimates} == expected_counts
    for jurisdiction, row_count, *quantiles in estimates:
        values = sorted(row["mpg"] for row in rows_by_jurisdiction[jurisdiction])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            tolerance = abs(estimate) * 1e-6
            assert (
                bisect_left(values, estimate - tolerance)
                <= (probability + 0.01) * row_count
            )
            assert (
                bisect_right(values, estimate + tolerance)
                >= (probability - 0.01) * row_count
            )


def test_active_vehicles_are_counted_once_per_rollup_period(spark, data_dir):
    visits = [
        dict(entry, period=period)
        for entry in expected_rows("trip_entries", data_dir)
        if entry["on_day"] and (entry["split_percentage"] or 0) > 0
        for period in (entry["raw_date"][:7], entry["quarter"], "all")
    ]
    grouped_visits = group_by(visits, "jurisdiction", "period")
    estimates = reports.approx_active_vehicles(spark, data_dir).collect()
    assert {row[:2]: row.visits for row in estimates} == {
        key: len(rows) for key, rows in grouped_visits.items()
    }
    for row in estimates:
        exact_count = len(group_by(grouped_visits[row[:2]], "vehicle_id"))
        assert abs(row.vehicles - exact_count) <= max(2, 0.05 * exact_count)


def test_busy_routes_include_frequent_and_exclude_rare_routes(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    crossings = [
        trip
        for trip in table(data_dir, "trip_records")
        if trip["origin_jurisdiction"] != trip["destination_jurisdiction"]
        or trip["origin_jurisdiction"] == "Unknown"
    ]
    counts = {
        route: len(trips)
        for route, trips in group_by(crossings, *ROUTE_COLUMNS).items()
    }
    total = len(crossings)
    reported = {
        row[:4]: row[4:]
        for row in reports.approx_busy_routes(spark, data_dir).collect()
    }
    assert (
        reported.keys()
        >= {route for route, count in counts.items() if count >= 0.002 * total}
        != set()
    )
    assert all(
        metrics == (counts[route], total) and counts[route] >= 0.001 * total
        for route, metrics in reported.items()
    )
