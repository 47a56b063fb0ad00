"""Clean driver log rows with LLM replies or parsing rules, validate sheet headers and audit the model's edits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.domain import REQUIRED_HEADERS
from haulbook.functions.cells import (
    EXPORTED_NUMBER_COLUMNS,
    NUMBER_COLUMNS,
    has_invalid_number,
    parse_number_cell,
    parse_row_numbers,
    get_place_cell,
    rows_in_reply,
)
from haulbook.functions.dates import written_date
from haulbook.functions.numbers import array_sum, written_number
from haulbook.operators.joins import latest_per_key
from haulbook.sources.workbooks import (
    to_row_runs,
    decode_workbooks,
    explode_row_runs,
    row_count,
)


def latest_cleanups(cleanup_replies: DataFrame) -> DataFrame:
    """Return the latest ``reply`` for each upload."""
    latest = latest_per_key(
        cleanup_replies.select("upload_id", "reply_id", "reply"),
        ["upload_id"],
        ["reply_id"],
    )
    return latest.drop("reply_id")


def decode_with_cleanups(uploads: DataFrame, cleanups: DataFrame) -> DataFrame:
    """Decode workbooks and attach the model-cleaned rows from :func:`latest_cleanups`.

    Adds ``model_rows`` (null without a usable reply) and ``rows``, the row runs from the model or, as a fallback, the
    sheet. ``source`` records which was used. ``model_rows`` and ``rows`` are both null for an unreadable workbook.
    """
    # Join before decoding: zipped workbooks are cheaper to shuffle if the replies are too large to broadcast.
    workbooks = decode_workbooks(uploads.join(cleanups, "upload_id", "left"))
    return (
        workbooks.withColumn(
            "model_rows",
            F.when(F.col("read_error").isNull(), rows_in_reply(F.col("reply"))),
        )
        .withColumn("rows", F.coalesce(to_row_runs(F.col("model_rows")), "sheet_rows"))
        .withColumn(
            "source", F.when(F.col("model_rows").isNull(), "sheet").otherwise("model")
        )
        .drop("reply")
    )


def with_parsed_numbers(runs: Column) -> Column:
    """Add a parsed ``numbers`` field to each run, so workbook validation and trip extraction share one parse."""
    return F.transform(
        runs, lambda run: run.withField("numbers", parse_row_numbers(run["row"]))
    )


def trip_fields(row: Column, numbers: Column) -> dict[str, Column]:
    """Build trip columns from a row and its parsed numbers. Empty cells get defaults; invalid numbers are null."""
    return {
        "raw_date": row["raw_Date"]["text"],
        "origin": get_place_cell(row, "raw_Origin", "origin"),
        "destination": get_place_cell(row, "raw_Destination", "destination"),
        **{name: numbers[name] for name in NUMBER_COLUMNS},
    }


def cleaned_rows(
    workbooks: DataFrame, runs_column: str, *keep_columns: str
) -> DataFrame:
    """Explode ``runs_column`` into one record per log row, with ``keep_columns``, ``row_no``, ``row`` and trip fields.

    Rows with an invalid number are flagged ``rejected``. Numbers from :func:`with_parsed_numbers` are reused.
    """
    exploded = explode_row_runs(workbooks, runs_column, *keep_columns)
    row = F.col("row")
    numbers = F.col("numbers")
    if "numbers" not in exploded.columns:
        exploded = exploded.withColumn("numbers", parse_row_numbers(row))
    return exploded.withColumns(
        {**trip_fields(row, numbers), "rejected": has_invalid_number(numbers)}
    ).drop("numbers")


def clean_by_rule(sheet_rows: DataFrame) -> DataFrame:
    """Parse an ISO ``log_date`` and numeric columns from exported rows without calling a model.

    A missing distance is derived from the odometer readings.
    """
    parsed = sheet_rows.withColumns(
        {
            name: written_number(F.col(raw_column))
            for name, raw_column in EXPORTED_NUMBER_COLUMNS.items()
        }
    )
    stated_km, start, end = map(F.col, NUMBER_COLUMNS)
    odometer_km = F.when((start > 0) & (end > start), end - start)
    source = (
        F.when(stated_km.isNotNull(), "cell")
        .when(odometer_km.isNotNull(), "odometer")
        .otherwise("default")
    )
    return parsed.select(
        "row_id",
        written_date(F.col("raw_date")).alias("log_date"),
        F.coalesce(stated_km, odometer_km, F.lit(0.0)).alias("distance_km"),
        start,
        end,
        source.alias("distance_source"),
    )


def find_header_problems(workbooks: DataFrame) -> DataFrame:
    """Return one row per ``missing`` or ``misspelt`` required header, and one per ``unreadable`` decoded workbook."""

    def normalize(header: Column) -> Column:
        return F.regexp_replace(F.lower(header), "[^a-z0-9]", "")

    required = F.col("required_header")
    is_unreadable = F.col("read_error").isNotNull()
    near_match = F.get(
        F.filter("headers", lambda header: normalize(header) == normalize(required)), 0
    )
    problem = (
        F.when(is_unreadable, "unreadable")
        .when(near_match.isNull(), "missing")
        .otherwise("misspelt")
    )
    return (
        workbooks.withColumn(
            "required_header",
            F.explode_outer(F.array_except(F.lit(REQUIRED_HEADERS), "headers")),
        )
        .filter(required.isNotNull() | is_unreadable)
        .select(
            "upload_id",
            required,
            problem.alias("problem"),
            near_match.alias("found_as"),
        )
    )


def audit_model_edits(workbooks: DataFrame) -> DataFrame:
    """Compare the row count and distances of each model-cleaned workbook with those of its original sheet."""
    distance_column = NUMBER_COLUMNS["distance_km"]
    distances = workbooks.select(
        "upload_id",
        F.col("sheet_rows").alias("sheet"),
        # The generator blocks pushdown of the filter below, which would parse the reply again.
        F.explode_outer(
            F.array(
                F.transform(
                    "model_rows", lambda row: parse_number_cell(row, distance_column)
                )
            )
        ).alias("model"),
    ).filter(F.col("model").isNotNull())

    def sheet_distance(run: Column) -> Column:
        return run["row"][distance_column]["number"]

    def is_changed(run: Column) -> Column:
        matches_model = sheet_distance(run).eqNullSafe(
            F.try_element_at("model", run["first_row"])
        )
        return (
            sheet_distance(run).isNotNull()
            & (run["first_row"] <= F.size("model"))
            & ~matches_model
        )

    return distances.select(
        "upload_id",
        row_count(F.col("sheet")).cast("long").alias("sheet_rows"),
        F.size("model").cast("long").alias("model_rows"),
        array_sum(F.transform("sheet", sheet_distance)).alias("sheet_km"),
        array_sum(F.col("model")).alias("model_km"),
        F.size(F.filter("sheet", is_changed)).cast("long").alias("changed_distances"),
    ).withColumn(
        "suspect",
        (F.col("sheet_rows") != F.col("model_rows")) | (F.col("changed_distances") > 0),
    )
