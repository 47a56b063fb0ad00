"""Queries for the individual steps that transform OCR output into receipts, and audits of stored receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.numbers import volume_with_unit
from haulbook.plans import receipt_audits, register
from haulbook.plans.receipts import answer_quality, clean_receipts, with_answers
from haulbook.sources.tables import Tables


def _load_cleaned_receipts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return clean_receipts(Tables(spark, data_dir).spread("receipt_texts")).select(
        "text_id", *columns
    )


def ocr_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five receipt fields from each OCR response."""
    return with_answers(
        Tables(spark, data_dir)
        .spread("ocr_responses")
        .select("response_id", "response")
    )


def ocr_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly coverage and confidence for each of the five OCR fields."""
    return answer_quality(Tables(spark, data_dir).spread("ocr_responses"))


def receipt_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each receipt's date text into an ISO purchase date."""
    return _load_cleaned_receipts(spark, data_dir, "purchase_date")


def receipt_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quantity, amount and fuel type from each receipt's OCR text."""
    return _load_cleaned_receipts(
        spark, data_dir, "quantity", "total_amount", "fuel_type"
    )


def station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the city and province from each receipt's station address."""
    return _load_cleaned_receipts(spark, data_dir, "station_city", "jurisdiction")


def unit_aware_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each receipt's volume and unit, distinguishing gallons from liters and unparseable values from zero."""
    texts = Tables(spark, data_dir)["receipt_texts"]
    return texts.select(
        "text_id", volume_with_unit(F.col("raw_volume")).alias("volume")
    ).select("text_id", "volume.*")


def fuel_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts whose price per liter suggests a misread amount, a missing decimal or gallons read as liters."""
    return receipt_audits.price_outliers(Tables(spark, data_dir)["fuel_receipts"])


def receipts_without_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuel purchases with no trip in the vehicle's log matching their location and date."""
    return receipt_audits.without_nearby_trip(*Tables(spark, data_dir).records())


def tank_capacity_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single purchases or daily totals that exceed the vehicle's tank capacity."""
    tables = Tables(spark, data_dir)
    return register.capacity_breaches(tables["fuel_receipts"], tables["vehicles"])


def vehicle_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles without records, records for unregistered vehicles, and fuel type mismatches."""
    tables = Tables(spark, data_dir)
    return register.audit_register(tables["vehicles"], *tables.records())


def infer_receipt_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing receipt provinces from the vehicle's most recent trip destination."""
    return receipt_audits.infer_jurisdictions(*Tables(spark, data_dir).records())


def duplicate_receipt_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases claimed more than once, by the same vehicle or by different vehicles."""
    return receipt_audits.duplicate_claims(Tables(spark, data_dir)["fuel_receipts"])


def receipt_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of vehicles linked by claims for the same purchases."""
    return receipt_audits.sharing_groups(Tables(spark, data_dir)["fuel_receipts"])
