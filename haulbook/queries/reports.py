"""Queries for tax returns, fuel economy and fleet-wide statistics."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.jobs import bookkeeping
from haulbook.plans import economy, fleet_statistics, tax, validation
from haulbook.sources.tables import Tables
from haulbook.storage import new_scratch_path


def quarterly_fuel_tax_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fuel tax owed or refundable per vehicle, quarter and jurisdiction."""
    return bookkeeping.file_tax_return(
        spark, data_dir, new_scratch_path(spark, "tax-return")
    )


def fleet_fuel_tax_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fuel tax per quarter and jurisdiction for a single fleet-wide return, using average fleet consumption."""
    tables = Tables(spark, data_dir)
    return tax.return_lines(*tables.records(), tables["fuel_tax_rates"], filer=())


def amended_return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax return lines affected by records that arrived after the filing deadline."""
    return tax.amended_lines(*Tables(spark, data_dir).records())


def fleet_jurisdiction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum distance and fuel by quarter and jurisdiction, with subtotals and the portion from anomalous vehicles."""
    trips, receipts = Tables(spark, data_dir).records()
    return tax.fleet_totals(
        trips,
        receipts,
        validation.verdicts(validation.compute_daily_flag_counts(trips, receipts)),
    )


def missing_paper_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which an active vehicle is missing logs, receipts or both."""
    return tax.missing_months(*Tables(spark, data_dir).records())


def fill_to_fill_mpg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fuel economy between consecutive fuel stops."""
    return economy.fill_to_fill_economy(*Tables(spark, data_dir).records())


def rolling_mpg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's rolling 30-day fuel economy for every day with a record."""
    return economy.rolling_economy(*Tables(spark, data_dir).records())


def audit_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vehicles per province by number of flagged log days."""
    return fleet_statistics.rank_audit_candidates(
        validation.compute_daily_flag_counts(*Tables(spark, data_dir).records())
    )


def approx_mpg_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of validated mpg per jurisdiction, to sanity-check the plausible mpg range."""
    return fleet_statistics.mpg_quantiles(*Tables(spark, data_dir).records())


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per jurisdiction by month, by quarter and overall from stored sketches."""
    sketches = bookkeeping.store_vehicle_sketches(
        spark, data_dir, new_scratch_path(spark, "sketches")
    )
    return fleet_statistics.active_vehicles(sketches)


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent cross-border routes, as candidates for manually defined splits."""
    return fleet_statistics.frequent_routes(Tables(spark, data_dir)["trip_records"])
