"""Quarterly fuel tax return and related reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.dates import filing_deadline, iso_day, to_year_month, quarter_of
from haulbook.functions.economy import sum_or_zero
from haulbook.operators.joins import latest_per_key
from haulbook.plans.ledger import dated_facts, fact_totals, jurisdiction_facts
from haulbook.plans.validation import VERDICT

RETURN_LINE_KEY = ["vehicle_id", "quarter", "jurisdiction"]

_MEASURE_COLUMNS = [
    "total_km",
    "paid_liters",
    "taxable_liters",
    "net_liters",
    "rate_per_liter",
    "tax_due",
]


def quarter_totals(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Aggregate entries, receipts, distance and fuel by vehicle, quarter and jurisdiction. Supports streaming input."""
    facts = jurisdiction_facts(trips, receipts).withColumn(
        "quarter", quarter_of(F.col("day"))
    )
    return facts.groupBy(*RETURN_LINE_KEY).agg(*fact_totals())


def return_lines(
    trips: DataFrame,
    receipts: DataFrame,
    rates: DataFrame,
    filer: Sequence[str] = ("vehicle_id",),
) -> DataFrame:
    """Compute the tax due (negative for a refund) per ``filer``, quarter and jurisdiction, excluding undated records.

    Tax is paid where fuel is purchased but owed where it is consumed. A filer's quarterly fuel is therefore apportioned
    by distance, and the difference is settled at each jurisdiction's rate on the first day of the quarter. If ``filer``
    is empty, the whole fleet files a single return.
    """
    totals = (
        jurisdiction_facts(trips, receipts)
        .filter(F.col("day").isNotNull())
        .groupBy(*filer, F.trunc("day", "quarter").alias("first_day"), "jurisdiction")
        .agg(
            sum_or_zero("km").alias("total_km"),
            sum_or_zero("liters").alias("paid_liters"),
        )
    )
    quarter_window = Window.partitionBy(*filer, "first_day")
    quarter_km = F.sum("total_km").over(quarter_window)
    quarter_liters = F.sum("paid_liters").over(quarter_window)
    taxable_liters = F.when(
        quarter_km > 0, quarter_liters * F.try_divide("total_km", quarter_km)
    ).otherwise(0.0)

    quarter_start = F.col("first_day")
    rate_join_condition = [
        F.col("jurisdiction") == F.col("taxed_in"),
        quarter_start >= F.col("valid_from"),
        F.col("valid_until").isNull() | (quarter_start < F.col("valid_until")),
    ]
    return (
        totals.withColumns(
            {"quarter": quarter_of(quarter_start), "taxable_liters": taxable_liters}
        )
        .withColumn(
            "net_liters", F.round(F.col("taxable_liters") - F.col("paid_liters"), 6)
        )
        .join(_rate_periods(rates), rate_join_condition, "left")
        .withColumn("tax_due", F.col("net_liters") * F.col("rate_per_liter"))
        .select(*filer, "quarter", "jurisdiction", *_MEASURE_COLUMNS)
    )


def _rate_periods(rates: DataFrame) -> DataFrame:
    latest_rates = latest_per_key(rates, ["jurisdiction", "valid_from"], ["rate_id"])
    valid_until = F.lead("valid_from").over(
        Window.partitionBy("jurisdiction").orderBy("valid_from")
    )
    return latest_rates.withColumn("valid_until", valid_until).withColumnRenamed(
        "jurisdiction", "taxed_in"
    )


def filter_undated(records: DataFrame, date_column: str) -> DataFrame:
    """Return records that cannot be assigned to a tax return because they have no valid ISO date."""
    return records.filter(iso_day(F.col(date_column)).isNull())


def amended_lines(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find tax return lines affected by records processed after the filing deadline, with filed and late totals."""
    day, is_late = F.col("day"), F.col("late")
    return (
        jurisdiction_facts(trips, receipts)
        .withColumn("quarter", quarter_of(day))
        .withColumn(
            "late", F.col("processed_at").try_cast("date") > filing_deadline(day)
        )
        .groupBy(*RETURN_LINE_KEY)
        .agg(
            F.count_if(is_late).alias("late_records"),
            sum_or_zero(F.when(~is_late, F.col("km"))).alias("filed_km"),
            sum_or_zero(F.when(is_late, F.col("km"))).alias("late_km"),
            sum_or_zero(F.when(~is_late, F.col("liters"))).alias("filed_liters"),
            sum_or_zero(F.when(is_late, F.col("liters"))).alias("late_liters"),
        )
        .filter(F.col("late_records") > 0)
    )


def fleet_totals(
    trips: DataFrame, receipts: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Cube distance and fuel by quarter and jurisdiction, reporting the portion from anomalous vehicles as held."""
    is_anomalous = F.col(VERDICT)
    return (
        quarter_totals(trips, receipts)
        .join(verdicts.select("vehicle_id", VERDICT), "vehicle_id", "left")
        .cube("quarter", "jurisdiction")
        .agg(
            F.count_distinct("vehicle_id").alias("vehicles"),
            sum_or_zero("total_km").alias("total_km"),
            sum_or_zero("total_liters").alias("total_liters"),
            sum_or_zero(F.when(is_anomalous, F.col("total_km"))).alias("held_km"),
            sum_or_zero(F.when(is_anomalous, F.col("total_liters"))).alias(
                "held_liters"
            ),
        )
    )


def missing_months(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find months between each vehicle's first and last dated record that are missing logs, receipts or both."""
    month = F.col("month")
    facts = dated_facts(trips, receipts).withColumn("month", F.trunc("day", "month"))
    active_months = facts.groupBy("vehicle_id", month).agg(*fact_totals())
    next_active_month = F.lead(month).over(
        Window.partitionBy("vehicle_id").orderBy(month)
    )
    # Expand each active month to include the inactive months before the next active one.
    all_months = active_months.withColumn(
        "through", F.coalesce(F.add_months(next_active_month, -1), month)
    ).withColumn(
        "listed",
        F.explode(F.sequence(month, F.col("through"), F.expr("interval 1 month"))),
    )
    counts = (
        F.when(F.col("listed") == month, F.col(name)).otherwise(0).alias(name)
        for name in ("trips", "receipts")
    )
    no_log = F.col("trips") == 0
    no_receipts = F.col("receipts") == 0
    return (
        all_months.select(
            "vehicle_id",
            to_year_month(F.col("listed")).alias("activity_month"),
            *counts
        )
        .filter(no_log | no_receipts)
        .withColumn(
            "missing",
            F.when(no_log & no_receipts, "both")
            .when(no_log, "log")
            .otherwise("receipts"),
        )
    )
