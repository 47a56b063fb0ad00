"""Jobs that send uncached requests to external models and cache the replies for ingestion.

Batch ingestion jobs never call a model. They read cached replies, so they are reproducible and a slow or failing
service only blocks the jobs in this module. Failed calls are not cached, so the next run retries them.
"""

import math
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from haulbook.domain import ROUTE_REQUEST_COLUMNS
from haulbook.functions.breakdowns import crosses_border
from haulbook.functions.cells import rows_in_list
from haulbook.jobs.ingest import IngestOptions, assess_files, log_feed
from haulbook.operators.joins import join_lookup, prefilter_lookup
from haulbook.operators.model_calls import Model, Outcome, Request, call_model
from haulbook.plans.geocoding import Gazetteer
from haulbook.plans.log_rows import cleaned_rows, latest_cleanups
from haulbook.plans.model_requests import (
    build_photo_requests,
    locate_distinct_photos,
    build_split_requests,
    resolve_cleanup_chunks,
    tidy_in_halves,
    build_cleanup_requests,
    assemble_cleanup_replies,
)
from haulbook.plans.receipts import latest_answers, with_answers
from haulbook.plans.route_splits import (
    latest_replies,
    parse_model_splits,
    sheet_routes,
    with_breakdown,
)
from haulbook.schemas import TABLES
from haulbook.sinks.folders import overwrite_folder
from haulbook.sinks.keyed_table import KeyedTable
from haulbook.sources.documents import decode_documents, explode_images
from haulbook.sources.tables import Tables
from haulbook.sources.workbooks import to_row_runs, decode_workbooks
from haulbook.storage import materialize, materialize_with_count, new_scratch_path

_REQUEST_KEYS = {
    "cleanup_replies": ["upload_id"],
    "ocr_responses": ["image_sha256"],
    "route_replies": ROUTE_REQUEST_COLUMNS,
}
_MAX_COMMITS = 1000


def open_reply_cache(
    spark: SparkSession, replies_dir: str, table_name: str, seed_dir: str | None = None
) -> KeyedTable:
    """Open a reply table in ``replies_dir``. If it is new, seed it from the matching table in ``seed_dir``, if any."""
    cache = KeyedTable(
        spark,
        Tables(spark, replies_dir).path(table_name),
        _REQUEST_KEYS[table_name],
        TABLES[table_name],
    )
    if (
        cache.is_new()
        and seed_dir
        and table_name in (seed_tables := Tables(spark, seed_dir))
    ):
        cache.overwrite(seed_tables[table_name])
    return cache


def fill_route_cache(
    routes_df: DataFrame, cache: KeyedTable, model: Model
) -> DataFrame:
    """Call the model once for each distinct request in ``routes_df`` that has no cached reply.

    The model receives the five request columns and a ``prompt``. Returns every request with its ``sheet_rows``, its
    ``reply`` and the reply's ``source``: ``cached``, ``called`` or ``failed``.
    """
    has_reply = F.col("reply").isNotNull()
    requests_df, replies_df = prefilter_lookup(
        build_split_requests(routes_df), cache.read(), ROUTE_REQUEST_COLUMNS
    )
    requests_df = join_lookup(
        requests_df, latest_replies(replies_df), ROUTE_REQUEST_COLUMNS
    )
    passthrough_cols = [*ROUTE_REQUEST_COLUMNS, "sheet_rows"]
    uncached_df = requests_df.filter(~has_reply).drop("reply")
    results_df = _fetch_and_cache_replies(uncached_df, cache, model, passthrough_cols)
    fetched_df = results_df.select(
        *passthrough_cols, _call_outcome().alias("source"), "reply"
    )
    return fetched_df.union(
        requests_df.filter(has_reply).select(
            *passthrough_cols, F.lit("cached"), "reply"
        )
    )


def estimate_splits(routes_df: DataFrame, cache: KeyedTable, model: Model) -> DataFrame:
    """Return cross-border routes with the model's estimated breakdown, falling back to a 50/50 split."""
    routes_df = materialize(routes_df, "routes")
    # Force a sort-merge join: the splits scale with the routes, but compress so well that Spark would broadcast them.
    trips_df = with_breakdown(
        routes_df,
        parse_model_splits(fill_route_cache(routes_df, cache, model)).hint("merge"),
    )
    return trips_df.filter(
        crosses_border(F.col("origin_jurisdiction"), F.col("destination_jurisdiction"))
    )


def run_photo_ocr(uploads_df: DataFrame, cache: KeyedTable, model: Model) -> DataFrame:
    """Run OCR on each distinct photo in the documents that has no usable cached response.

    The model receives ``image_sha256``, ``image_bytes`` and the ``questions`` keyed by alias. Returns every image of
    every upload with its five answers, a ``usable`` flag, and their ``source``: ``cached``, ``called`` or
    ``failed``.
    """
    image_hashes_df = explode_images(
        decode_documents(uploads_df.select("upload_id", "file_bytes"))
    )
    image_hashes_df = image_hashes_df.select(
        "upload_id", "receipt_index", "image_sha256"
    )
    images_df, responses_df = prefilter_lookup(
        image_hashes_df, cache.read(), ["image_sha256"]
    )
    cached_df = materialize(latest_answers(responses_df).filter("usable"), "answers")
    # Materialize so Spark has size statistics and avoids shuffling the documents when few photos are new.
    uncached_df = materialize(
        locate_distinct_photos(
            join_lookup(images_df, cached_df, ["image_sha256"], "left_anti")
        ),
        "unread-photos",
    )
    results_df = _fetch_and_cache_replies(
        build_photo_requests(uploads_df, uncached_df), cache, model, cache.keys
    )
    fetched_df = results_df.select(
        "image_sha256",
        _call_outcome().alias("source"),
        F.col("reply").alias("response"),
    )
    answers_df = with_answers(fetched_df).unionByName(
        cached_df.withColumn("source", F.lit("cached"))
    )
    return join_lookup(images_df, answers_df, ["image_sha256"])


def clean_workbooks(
    uploads_df: DataFrame, cache: KeyedTable, model: Model, max_chars: int = 6000
) -> DataFrame:
    """Send workbooks with no cached reply to the model for cleanup, in JSON chunks of about ``max_chars`` characters.

    The model receives a ``prompt`` and the ``rows_json`` it contains. Returns the submitted rows with their trip fields
    and ``source``: ``model``, or ``sheet`` if no complete reply arrived even after splitting the request. Workbooks
    with ``sheet`` rows are not cached, so the next run retries them.
    """
    _, replies_df = prefilter_lookup(
        uploads_df.select("upload_id"), cache.read(), ["upload_id"]
    )
    cached_df = latest_cleanups(replies_df).filter(F.col("reply").isNotNull())
    uncached_df = uploads_df.select("upload_id", "file_bytes").join(
        cached_df, "upload_id", "left_anti"
    )
    requests_df = build_cleanup_requests(decode_workbooks(uncached_df), max_chars)
    passthrough_cols = requests_df.drop("prompt").columns
    chunks_df = resolve_cleanup_chunks(
        _fetch_and_cache_replies(
            requests_df,
            cache,
            model,
            passthrough_cols,
            tidy_in_halves,
            _assemble_cleanup_replies,
        )
    )
    parsed_df = chunks_df.withColumn(
        "rows", to_row_runs(rows_in_list(F.col("rows_json")))
    )
    rows_df = cleaned_rows(parsed_df, "rows", "upload_id", "first_row_no", "source")
    return rows_df.withColumn(
        "row_no", F.col("first_row_no") + F.col("row_no") - 1
    ).drop("first_row_no", "row")


def update_reply_caches(
    spark: SparkSession,
    input_dir: str,
    replies_dir: str,
    tidier: Model | None = None,
    splitter: Model | None = None,
    reader: Model | None = None,
) -> None:
    """Update the three reply tables in ``replies_dir`` for the stored uploads, using the given models.

    If a model is omitted, its table is only initialized and ingestion uses its fallback for missing replies.
    """
    inputs = Tables(spark, input_dir)
    caches = {
        name: open_reply_cache(spark, replies_dir, name, seed_dir=input_dir)
        for name in _REQUEST_KEYS
    }
    if tidier:
        clean_workbooks(
            inputs.spread("log_workbooks"), caches["cleanup_replies"], tidier
        )
    if splitter and "log_workbooks" in inputs:
        options = IngestOptions(trigger="stored", replies_dir=replies_dir)
        feed = log_feed(inputs, options)
        files_df = materialize(assess_files(feed, inputs, options), "files")
        fill_route_cache(
            feed.extractor.routes(files_df), caches["route_replies"], splitter
        )
    if splitter and "log_sheet_rows" in inputs:
        routes_df = sheet_routes(
            inputs["log_sheet_rows"], Gazetteer(inputs["gazetteer"])
        )
        fill_route_cache(routes_df, caches["route_replies"], splitter)
    if reader:
        run_photo_ocr(
            inputs.spread("invoice_documents"), caches["ocr_responses"], reader
        )


def _assemble_cleanup_replies(answered: DataFrame) -> DataFrame:
    return assemble_cleanup_replies(resolve_cleanup_chunks(answered))


def _call_outcome() -> Column:
    return F.when(F.col("reply").isNotNull(), "called").otherwise("failed")


def _fetch_and_cache_replies(
    requests_df: DataFrame,
    cache: KeyedTable,
    model: Model,
    passthrough_cols: Sequence[str],
    send_request: Callable[[Model, Request], Outcome] = Model.reply_or_error,
    extract_replies: Callable[[DataFrame], DataFrame] = lambda answered: answered,
) -> DataFrame:
    """Call the model in batches hash-partitioned by cache key, committing each batch's replies before the next.

    Regardless of the batch count, the cache is read once (for its maximum ID) and the results are returned as one scan.
    """
    requests_df, request_count = materialize_with_count(requests_df, "requests")
    num_batches = min(
        math.ceil(request_count / model.requests_per_commit), _MAX_COMMITS
    )
    batches = [requests_df]
    if num_batches > 1:
        partitioned_df = requests_df.withColumn(
            "hash_range", F.pmod(F.xxhash64(*cache.keys), F.lit(num_batches))
        )
        partitioned_df = overwrite_folder(
            partitioned_df, new_scratch_path(cache.spark, "requests"), ["hash_range"]
        )
        batches = [
            partitioned_df.filter(F.col("hash_range") == batch_index).drop("hash_range")
            for batch_index in range(num_batches)
        ]
    last_id = cache.read().agg(F.max(cache.schema.names[0])).first()[0] or 0
    paths = [new_scratch_path(cache.spark, "model-replies") for _ in batches]
    for batch_df, path in zip(batches, paths):
        results_df = call_model(batch_df, model, passthrough_cols, send_request, path)
        last_id = _store_replies(cache, extract_replies(results_df), last_id)
    return cache.spark.read.schema(results_df.schema).parquet(*paths)


def _store_replies(cache: KeyedTable, answered: DataFrame, last_id: int) -> int:
    """Upsert non-null replies with IDs above ``last_id`` and return the highest ID in use.

    Reply table schemas have the ID column first and the text column last.
    """
    id_column, *_, text_column = cache.schema.names
    column_exprs = {
        id_column: F.monotonically_increasing_id() + (last_id + 1),
        "answered_at": F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()),
        text_column: F.col("reply"),
    }
    replies_df = answered.filter(F.col("reply").isNotNull()).withColumns(column_exprs)
    observation = Observation()
    cache.upsert(replies_df.observe(observation, F.max(id_column).alias("last_id")))
    return observation.get.get("last_id") or last_id
