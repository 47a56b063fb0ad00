"""Build requests for external models, including chunking workbooks and reassembling the replies."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.domain import ROUTE_REQUEST_COLUMNS
from haulbook.functions.breakdowns import crosses_border
from haulbook.functions.cells import extract_json_array
from haulbook.functions.json_text import nested_literal, parse_strict_json
from haulbook.operators.joins import latest_per_key
from haulbook.operators.model_calls import Model, Outcome, Request
from haulbook.sources.documents import decode_documents, explode_images
from haulbook.sources.workbooks import explode_row_runs

SPLIT_PROMPT = (
    "A truck drove from %s (%s) to %s (%s), %s km in all. Estimate the percent of that distance driven in each "
    "province or state. Answer with one JSON object on a single line, from two-letter code to percent."
)
CLEANUP_PROMPT = (
    "Below are rows of a truck driver's log. Rewrite every date as yyyy-MM-dd, and every distance and odometer reading "
    "as a bare number. Keep all rows, their order and their keys. Answer with the JSON list alone.\n%s"
)
RECEIPT_QUESTIONS = {
    "DATE": "On which date was the fuel bought?",
    "FUEL_TYPE": "Which kind of fuel was bought?",
    "VOLUME": "How much fuel was bought, and in which unit?",
    "TOTAL_PRICE": "How much was paid in total?",
    "LOCATION": "Where is the station, including its province?",
}


def build_split_requests(routes: DataFrame) -> DataFrame:
    """Build distinct route split requests for cross-border trips, each with a ``prompt`` and ``sheet_rows`` count."""
    needs_split = crosses_border(
        F.col("origin_jurisdiction"), F.col("destination_jurisdiction")
    )
    # Use a conditional count: filtering first would make Spark geocode every row a second time.
    return (
        routes.groupBy(*ROUTE_REQUEST_COLUMNS)
        .agg(F.count_if(needs_split).alias("sheet_rows"))
        .filter(F.col("sheet_rows") > 0)
        .withColumn("prompt", F.format_string(SPLIT_PROMPT, *ROUTE_REQUEST_COLUMNS))
    )


def locate_distinct_photos(images: DataFrame) -> DataFrame:
    """Deduplicate ``images`` by hash and collect the remaining receipt indexes per ``upload_id`` as ``wanted``."""
    distinct_images = latest_per_key(
        images, ["image_sha256"], ["upload_id", "receipt_index"]
    )
    return distinct_images.groupBy("upload_id").agg(
        F.collect_list("receipt_index").alias("wanted")
    )


def build_photo_requests(uploads: DataFrame, photo_locations: DataFrame) -> DataFrame:
    """Build an OCR request for each photo selected by :func:`locate_distinct_photos`.

    Each request has ``image_sha256``, ``image_bytes`` and ``questions``.
    """
    documents = decode_documents(
        uploads.join(photo_locations, "upload_id").select("wanted", "file_bytes"),
        with_content=True,
    )
    photos = explode_images(documents).filter(
        F.array_contains("wanted", F.col("receipt_index"))
    )
    questions = nested_literal(RECEIPT_QUESTIONS, "map<string, string>")
    return photos.select("image_sha256", "image_bytes", questions.alias("questions"))


def row_as_json(row: Column) -> Column:
    """Serialize a log row to a JSON object, writing numeric cells as JSON numbers."""

    def to_variant(_: Column, cell: Column) -> Column:
        return F.coalesce(cell["number"].cast("variant"), cell["text"].cast("variant"))

    return F.to_json(F.transform_values(row, to_variant))


def json_list(elements: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))


def build_cleanup_requests(workbooks: DataFrame, max_chars: int) -> DataFrame:
    """Split decoded workbooks into one request per chunk of rows, because models truncate long replies.

    A chunk holds the rows that start within the same ``max_chars``-character range of the sheet's JSON. Rows are never
    split, so a chunk can exceed the limit by less than one row. Each request has ``upload_id``, ``first_row_no``,
    ``row_count``, ``rows_json`` and ``prompt``.
    """
    preceding_rows = (
        Window.partitionBy("upload_id")
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.zeroifnull(F.sum(F.length("json") + 1).over(preceding_rows))
    return (
        explode_row_runs(workbooks, "sheet_rows", "upload_id")
        .select("upload_id", "row_no", row_as_json(F.col("row")).alias("json"))
        .withColumn("stretch", F.floor(offset / max_chars))
        .groupBy("upload_id", "stretch")
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.count("*").alias("row_count"),
            json_list(
                F.sort_array(F.collect_list(F.struct("row_no", "json")))["json"]
            ).alias("rows_json"),
        )
        .withColumn("prompt", F.format_string(CLEANUP_PROMPT, "rows_json"))
        .drop("stretch")
    )


def tidy_in_halves(model: Model, request: Request) -> Outcome:
    """Send a cleanup request, recursively retrying each half on truncation, refusal or a row count mismatch."""
    reply, error = model.reply_or_error(request)
    rows = json.loads(request["rows_json"])
    if error or len(_parse_reply_objects(reply)) == len(rows):
        return reply, error
    if len(rows) == 1:
        return None, f"no usable reply for row {request['first_row_no']}"
    cleaned_rows = []
    for half in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        payload = json.dumps(half, ensure_ascii=False, separators=(",", ":"))
        row_range = {
            "first_row_no": request["first_row_no"] + len(cleaned_rows),
            "row_count": len(half),
        }
        reply, error = tidy_in_halves(
            model,
            {
                **request,
                **row_range,
                "rows_json": payload,
                "prompt": CLEANUP_PROMPT % payload,
            },
        )
        if error:
            return None, error
        cleaned_rows += _parse_reply_objects(reply)
    return json.dumps(cleaned_rows), None


def _parse_reply_objects(reply: str) -> list[dict]:
    """Parse the JSON array in a reply. Return an empty list if it is missing, malformed or contains a non-object."""
    try:
        rows = json.loads(reply[reply.index("[") : reply.rindex("]") + 1])
    except ValueError:
        return []
    return rows if all(isinstance(row, dict) for row in rows) else []


def resolve_cleanup_chunks(responses: DataFrame) -> DataFrame:
    """Select the ``rows_json`` to use for each cleanup response and record its ``source``.

    The source is ``model`` if the reply has one object per input row, and falls back to ``sheet`` otherwise.
    """
    objects = F.col("objects")
    is_complete = (F.size(objects) == F.col("row_count")) & F.forall(
        objects, lambda row: row.isNotNull()
    )
    return (
        responses.withColumn("returned", extract_json_array(F.col("reply")))
        .withColumn(
            "objects",
            parse_strict_json(F.col("returned"), "array<map<string, string>>"),
        )
        .select(
            "upload_id",
            "first_row_no",
            "error",
            F.when(is_complete, "model").otherwise("sheet").alias("source"),
            F.when(is_complete, F.col("returned"))
            .otherwise(F.col("rows_json"))
            .alias("rows_json"),
        )
    )


def assemble_cleanup_replies(chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one ``reply`` per upload, dropping uploads with any chunk the model did not clean."""
    array_body = F.substring("rows_json", 2, F.length("rows_json") - 2)
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("first_row_no", array_body.alias("json")))
    )
    return (
        chunks.groupBy("upload_id")
        .agg(
            json_list(sorted_chunks["json"]).alias("reply"),
            F.count_if(F.col("source") != "model").alias("failures"),
        )
        .filter(F.col("failures") == 0)
        .drop("failures")
    )
