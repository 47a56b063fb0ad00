"""Parse OCR responses into cleaned receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.domain import OCR_ANSWER_COLUMNS, UNKNOWN_FUEL
from haulbook.functions.dates import to_year_month, written_date
from haulbook.functions.numbers import first_number, volume_with_unit
from haulbook.functions.ocr import extract_ocr_answers
from haulbook.functions.places import station_city, extract_station_province
from haulbook.operators.joins import latest_per_key

CLEANED_COLUMNS = [
    "purchase_date",
    "quantity",
    "total_amount",
    "fuel_type",
    "station_city",
    "jurisdiction",
]


def with_answers(responses: DataFrame) -> DataFrame:
    """Replace ``response`` with a ``usable`` flag and a text column for each of the five OCR answers."""
    answers = F.col("_answers")
    text_columns = {
        column: answers[alias]["Text"] for alias, column in OCR_ANSWER_COLUMNS.items()
    }
    return (
        responses.withColumn("_answers", extract_ocr_answers(F.col("response")))
        .withColumns({"usable": answers.isNotNull(), **text_columns})
        .drop("response", "_answers")
    )


def latest_answers(responses: DataFrame) -> DataFrame:
    """Return the answers from each photo's latest response. Responses are large, so they are parsed pre-shuffle."""
    answers = with_answers(responses.select("image_sha256", "response_id", "response"))
    return latest_per_key(answers, ["image_sha256"], ["response_id"]).drop(
        "response_id"
    )


def clean_receipts(raw_answers: DataFrame, unit_aware: bool = False) -> DataFrame:
    """Add cleaned columns parsed from the five raw answers. All rows are kept, even if parsing fails.

    By default ``quantity`` is the first number in the volume text, regardless of unit; ``unit_aware`` converts gallons.
    """
    volume = F.col("raw_volume")
    address = F.col("raw_location")
    quantity = (
        F.zeroifnull(volume_with_unit(volume)["liters"])
        if unit_aware
        else first_number(volume)
    )
    return raw_answers.withColumns(
        {
            "purchase_date": written_date(F.col("raw_date")),
            "quantity": quantity,
            "total_amount": first_number(F.col("raw_price")),
            "fuel_type": F.coalesce(F.upper("raw_fuel_type"), F.lit(UNKNOWN_FUEL)),
            "jurisdiction": extract_station_province(address),
        }
    ).withColumn("station_city", station_city(address, F.col("jurisdiction")))


def answer_quality(responses: DataFrame) -> DataFrame:
    """Aggregate OCR answer counts and confidence scores by month and question."""
    answers = F.col("answers")
    questions = (
        F.struct(F.lit(alias).alias("question"), answers[alias].alias("block"))
        for alias in OCR_ANSWER_COLUMNS
    )
    is_answered = F.col("block.Text") != ""
    confidence = F.when(is_answered, F.col("block.Confidence"))
    return (
        responses.withColumn("answer_month", to_year_month(F.col("answered_at")))
        .withColumn("answers", extract_ocr_answers(F.col("response")))
        .select(
            "answer_month",
            answers.isNotNull().alias("usable"),
            F.inline(F.array(*questions)),
        )
        .groupBy("answer_month", "question")
        .agg(
            F.count("*").alias("responses"),
            F.count_if("usable").alias("usable_responses"),
            F.count_if(is_answered).alias("answered"),
            F.avg(confidence).alias("mean_confidence"),
            F.min(confidence).alias("min_confidence"),
        )
    )
