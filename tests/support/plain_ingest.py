"""Row-by-row reference implementations of the ingest queries. Each function is named after its query."""

import hashlib
import re
from collections import Counter
from functools import cache
from operator import itemgetter
from statistics import fmean
from urllib.parse import unquote_plus

from tests.support import plain_text as text
from tests.support.facts import (
    ANSWER_COLUMNS,
    EXPORTED_NUMBER_COLUMNS,
    INVOICE_BUCKET,
    LOG_BUCKET,
    NUMBER_COLUMNS,
    REQUIRED_HEADERS,
    ROUTE,
    ROUTE_REQUEST,
)
from tests.support.plain_tables import group_by, newest, table

UPLOAD_TABLES = {LOG_BUCKET: "log_workbooks", INVOICE_BUCKET: "invoice_documents"}


def upload_event_objects(data_dir):
    for event in newest(
        table(data_dir, "upload_events"), ["event_id"], ["sent_at"]
    ).values():
        payload = text.parse_strict_json(event["payload"])
        for record_no, record in enumerate(
            payload.get("Records", []) if isinstance(payload, dict) else [], 1
        ):
            match record:
                case {
                    "s3": {
                        "bucket": {"name": str(bucket)},
                        "object": {"key": str(encoded_key)},
                    }
                }:
                    key = unquote_plus(encoded_key)
                    yield dict(
                        event,
                        record_no=record_no,
                        bucket_name=bucket,
                        object_key=key,
                        vehicle_id=text.vehicle(key),
                    )


def upload_counts(data_dir):
    records = [
        dict(row, sent_hour=f"{row['sent_at']:%Y-%m-%d %H}")
        for row in upload_event_objects(data_dir)
    ]
    for rows in group_by(records, "bucket_name", "sent_hour").values():
        placeholder_count = sum(row["vehicle_id"] == "abcd" for row in rows)
        yield dict(
            rows[0],
            event_count=len(group_by(rows, "event_id")),
            record_count=len(rows),
            placeholder_records=placeholder_count,
        )


def upload_reconciliation(data_dir):
    stored = Counter(
        (bucket, row["object_key"])
        for bucket, name in UPLOAD_TABLES.items()
        for row in table(data_dir, name)
    )
    notifications = group_by(
        upload_event_objects(data_dir), "bucket_name", "object_key"
    )
    for file in {*stored, *notifications}:
        positions = [row["record_no"] for row in notifications[file]]
        counts = {
            "uploads": stored[file],
            "announcements": len(positions),
            "first_announcements": positions.count(1),
        }
        issues = (
            status
            for status, count in zip(
                ["no_file", "unannounced", "skipped"], counts.values()
            )
            if not count
        )
        yield dict(
            counts,
            bucket_name=file[0],
            object_key=file[1],
            status=next(issues, "matched"),
        )


@cache
def _read_sheets(data_dir):
    """Return (headers, rows) for each readable workbook, keyed by upload ID."""
    sheets = {
        row["upload_id"]: text.read_sheet(row["file_bytes"])
        for row in table(data_dir, "log_workbooks")
    }
    return {upload_id: sheet for upload_id, sheet in sheets.items() if sheet}


def workbook_cells(data_dir):
    for upload_id, (_, rows) in _read_sheets(data_dir).items():
        for row_no, row in enumerate(rows, 1):
            for name, value in row.items():
                string, number = (
                    (None, value) if text.is_number(value) else (value, None)
                )
                yield dict(
                    upload_id=upload_id,
                    row_no=row_no,
                    column_name=name,
                    text_value=string,
                    number_value=number,
                )


def workbook_header_check(data_dir):
    def normalize(header):
        return re.findall("[a-z0-9]", header.lower())

    for upload in table(data_dir, "log_workbooks"):
        if upload["upload_id"] not in _read_sheets(data_dir):
            yield dict(
                upload, required_header=None, problem="unreadable", found_as=None
            )
            continue
        headers, _ = _read_sheets(data_dir)[upload["upload_id"]]
        for required in set(REQUIRED_HEADERS) - set(headers):
            found = next(
                (
                    header
                    for header in headers
                    if normalize(header) == normalize(required)
                ),
                None,
            )
            yield dict(
                upload,
                required_header=required,
                problem="misspelt" if found else "missing",
                found_as=found,
            )


@cache
def _parse_model_rows(data_dir):
    replies = newest(table(data_dir, "cleanup_replies"), ["upload_id"], ["reply_id"])
    parsed = {
        key: text.parse_strict_json(
            text.extract_outermost_span(row["reply"] or "", "[", "]")
        )
        for key, row in replies.items()
    }
    return {
        upload_id: rows
        for upload_id, rows in parsed.items()
        if rows is not None and upload_id in _read_sheets(data_dir)
    }


def _parse_trip_fields(row):
    if not isinstance(row, dict):
        return dict.fromkeys(["raw_date", "origin", "destination", *NUMBER_COLUMNS]) | {
            "rejected": True
        }
    numbers = {
        name: text.cell_number(row.get(raw_column))
        for name, raw_column in NUMBER_COLUMNS.items()
    }
    places = {
        end: row.get(f"raw_{end.title()}") or str(row.get(end, "Unknown"))
        for end in ("origin", "destination")
    }
    return {
        "raw_date": row.get("raw_Date"),
        **places,
        **numbers,
        "rejected": None in numbers.values(),
    }


def model_cleaned_rows(data_dir):
    for upload_id, (_, sheet_rows) in _read_sheets(data_dir).items():
        source = "model" if upload_id in _parse_model_rows(data_dir) else "sheet"
        for row_no, row in enumerate(
            _parse_model_rows(data_dir).get(upload_id, sheet_rows), 1
        ):
            yield dict(
                _parse_trip_fields(row),
                upload_id=upload_id,
                row_no=row_no,
                source=source,
            )


def model_edit_audit(data_dir):
    for upload_id, rows in _parse_model_rows(data_dir).items():
        original_km = [
            row.get("raw_Distance_km") for row in _read_sheets(data_dir)[upload_id][1]
        ]
        cleaned_km = [_parse_trip_fields(row)["distance_km"] for row in rows]
        changed_count = sum(
            text.is_number(before) and before != after
            for before, after in zip(original_km, cleaned_km)
        )
        yield {
            "upload_id": upload_id,
            "sheet_rows": len(original_km),
            "model_rows": len(cleaned_km),
            "sheet_km": sum(filter(text.is_number, original_km), 0.0),
            "model_km": sum(filter(text.is_number, cleaned_km), 0.0),
            "changed_distances": changed_count,
            "suspect": len(original_km) != len(cleaned_km) or changed_count > 0,
        }


def rule_cleaned_rows(data_dir):
    for row in table(data_dir, "log_sheet_rows"):
        reported_km, start, end = (
            text.written_number(row[column])
            for column in EXPORTED_NUMBER_COLUMNS.values()
        )
        distance, source = reported_km, "cell"
        if reported_km is None:
            distance, source = (
                (end - start, "odometer")
                if 0 < (start or 0) < (end or 0)
                else (0.0, "default")
            )
        numbers = dict(zip(NUMBER_COLUMNS, (distance, start, end)))
        yield dict(
            row,
            **numbers,
            log_date=text.parse_date(row["raw_date"]),
            distance_source=source,
        )


@cache
def _towns(data_dir):
    return [
        (row["city"], row["jurisdiction"])
        for row in sorted(table(data_dir, "gazetteer"), key=itemgetter("match_rank"))
    ]


def _geocode_route(data_dir, origin, destination):
    return dict(
        zip(
            ROUTE,
            text.geocode_place(origin, _towns(data_dir))
            + text.geocode_place(destination, _towns(data_dir)),
        )
    )


@cache
def geocode_trip_ends(data_dir):
    return [
        dict(row, distance_km=text.cell_number(row["raw_distance_km"]) or 0.0)
        | _geocode_route(data_dir, row["raw_origin"], row["raw_destination"])
        for row in table(data_dir, "log_sheet_rows")
    ]


@cache
def last_route_replies(data_dir):
    return {
        key: row["reply"]
        for key, row in newest(
            table(data_dir, "route_replies"), ROUTE_REQUEST, ["reply_id"]
        ).items()
    }


def _get_route_split(data_dir, trip):
    jurisdictions = {trip["origin_jurisdiction"], trip["destination_jurisdiction"]}
    if len(jurisdictions) == 1 and "Unknown" not in jurisdictions:
        return {"source": "same", "breakdown": dict.fromkeys(jurisdictions, 100.0)}
    breakdown = text.parse_route_split(
        last_route_replies(data_dir).get(itemgetter(*ROUTE_REQUEST)(trip))
    )
    if breakdown is None:
        return {"source": "fallback", "breakdown": dict.fromkeys(jurisdictions, 50.0)}
    return {"source": "model", "breakdown": breakdown}


def _explode_breakdowns(trips):
    for trip in trips:
        for jurisdiction, percent in (trip["breakdown"] or {None: None}).items():
            yield dict(trip, jurisdiction=jurisdiction, split_percentage=percent)


def route_splits(data_dir):
    return _explode_breakdowns(
        row | _get_route_split(data_dir, row) for row in geocode_trip_ends(data_dir)
    )


def route_reply_consistency(data_dir):
    for rows in group_by(table(data_dir, "route_replies"), *ROUTE).values():
        splits = [text.parse_route_split(row["reply"]) for row in rows]
        percents = [
            split.get(rows[0]["origin_jurisdiction"]) or 0.0
            for split in splits
            if split
        ]
        aggregations = {
            "min_origin_percent": min,
            "mean_origin_percent": fmean,
            "max_origin_percent": max,
        }
        counts = {
            "fallback_calls": splits.count(None),
            "empty_calls": splits.count({}),
            "usable_calls": len(percents),
        }
        yield dict(
            rows[0],
            calls=len(rows),
            **counts,
            **{
                name: aggregate(percents) if percents else None
                for name, aggregate in aggregations.items()
            },
        )


@cache
def ocr_answers(data_dir):
    def extract_answers(row):
        blocks = text.parse_answer_blocks(row["response"])
        texts = {
            column: blocks and blocks[alias].get("Text")
            for alias, column in ANSWER_COLUMNS.items()
        }
        return dict(
            row,
            **texts,
            usable=blocks is not None,
            blocks=blocks,
            answer_month=f"{row['answered_at']:%Y-%m}",
        )

    return [extract_answers(row) for row in table(data_dir, "ocr_responses")]


def ocr_field_quality(data_dir):
    for month, rows in group_by(ocr_answers(data_dir), "answer_month").items():
        for alias in ANSWER_COLUMNS:
            blocks = [row["blocks"][alias] for row in rows if row["usable"]]
            answered = [block for block in blocks if block.get("Text")]
            scores = [
                float(block["Confidence"])
                for block in answered
                if "Confidence" in block
            ]
            yield {
                "answer_month": month,
                "question": alias,
                "responses": len(rows),
                "usable_responses": len(blocks),
                "answered": len(answered),
                "mean_confidence": fmean(scores) if scores else None,
                "min_confidence": min(scores, default=None),
            }


def _clean_receipt(row):
    city, jurisdiction = text.station(row["raw_location"])
    return row | {
        "purchase_date": text.parse_date(row["raw_date"]),
        "quantity": text.first_number(row["raw_volume"]),
        "total_amount": text.first_number(row["raw_price"]),
        "fuel_type": (
            "UNKNOWN" if row["raw_fuel_type"] is None else row["raw_fuel_type"].upper()
        ),
        "station_city": city,
        "jurisdiction": jurisdiction,
    }


def receipt_amounts(data_dir):
    return map(_clean_receipt, table(data_dir, "receipt_texts"))


receipt_dates = station_locations = receipt_amounts


def unit_aware_volumes(data_dir):
    return (
        row | dict(zip(["unit", "liters"], text.volume(row["raw_volume"])))
        for row in table(data_dir, "receipt_texts")
    )


def document_images(data_dir):
    for upload in table(data_dir, "invoice_documents"):
        media = [
            entry
            for entry in (text.read_zip_members(upload["file_bytes"]) or {}).items()
            if entry[0][:11] == "word/media/"
        ]
        for index, (name, image) in enumerate(sorted(media), 1):
            digest = hashlib.sha256(image).hexdigest()
            yield dict(
                upload,
                receipt_index=index,
                member_name=name,
                size_bytes=len(image),
                image_sha256=digest,
            )


def _get_latest_uploads(uploads):
    return newest(uploads, ["object_key"], ["uploaded_at", "upload_id"])


def reused_receipt_photos(data_dir):
    latest_ids = {
        upload["upload_id"]
        for upload in _get_latest_uploads(table(data_dir, "invoice_documents")).values()
    }
    images = (
        row for row in document_images(data_dir) if row["upload_id"] in latest_ids
    )
    for digest, occurrences in group_by(images, "image_sha256").items():
        keys = {image["object_key"] for image in occurrences}
        if len(occurrences) > 1:
            yield {
                "image_sha256": digest,
                "uses": len(occurrences),
                "document_count": len(keys),
                "vehicles": len(set(map(text.vehicle, keys))),
                "first_object_key": min(
                    occurrences, key=itemgetter("uploaded_at", "upload_id")
                )["object_key"],
            }


def _build_upload_result(upload, is_readable, records):
    """Return the upload with its status and records. Any None record marks the whole upload as failed."""
    status = (
        "unreadable"
        if not is_readable
        else "failed" if None in records else "success" if records else "empty"
    )
    source = dict(
        upload,
        vehicle_id=text.vehicle(upload["object_key"]),
        source_key=upload["object_key"],
    )
    return dict(
        source,
        status=status,
        records=[record | source for record in records] if status == "success" else [],
    )


def _assess_workbooks(data_dir):
    def build_trip(row):
        geocoded = row | _geocode_route(data_dir, row["origin"], row["destination"])
        return (
            None if row["rejected"] else geocoded | _get_route_split(data_dir, geocoded)
        )

    rows = group_by(model_cleaned_rows(data_dir), "upload_id")
    for upload in table(data_dir, "log_workbooks"):
        yield _build_upload_result(
            upload,
            upload["upload_id"] in _read_sheets(data_dir),
            [build_trip(row) for row in rows[upload["upload_id"]]],
        )


def _assess_documents(data_dir):
    def build_receipt(image):
        answer = answers.get(image["image_sha256"], {})
        return _clean_receipt(image | answer) if answer.get("usable") else None

    answers = newest(ocr_answers(data_dir), ["image_sha256"], ["response_id"])
    images = group_by(document_images(data_dir), "upload_id")
    for upload in table(data_dir, "invoice_documents"):
        is_readable = text.read_zip_members(upload["file_bytes"]) is not None
        yield _build_upload_result(
            upload,
            is_readable,
            [build_receipt(image) for image in images[upload["upload_id"]]],
        )


_ASSESSORS = {LOG_BUCKET: _assess_workbooks, INVOICE_BUCKET: _assess_documents}


def _get_notified_files(data_dir, bucket):
    latest = _get_latest_uploads(_ASSESSORS[bucket](data_dir))
    keys = {
        row["object_key"]
        for row in upload_event_objects(data_dir)
        if (row["record_no"], row["bucket_name"]) == (1, bucket)
    }
    missing_result = {"upload_id": None, "status": "missing", "records": []}
    return [
        latest.get(
            key, dict(missing_result, object_key=key, vehicle_id=text.vehicle(key))
        )
        for key in keys
    ]


def ingested_records(data_dir, bucket):
    return [
        record
        for file in _get_notified_files(data_dir, bucket)
        for record in file["records"]
    ]


def streamed_records(data_dir, bucket):
    """Return the records of the latest successful upload per object key, with or without an upload event."""
    successful_uploads = (
        file for file in _ASSESSORS[bucket](data_dir) if file["records"]
    )
    return [
        record
        for file in _get_latest_uploads(successful_uploads).values()
        for record in file["records"]
    ]


def ingest_driver_logs(data_dir):
    return _explode_breakdowns(ingested_records(data_dir, LOG_BUCKET))


def ingest_fuel_invoices(data_dir):
    return ingested_records(data_dir, INVOICE_BUCKET)


def ingest_run_report(data_dir):
    for bucket, suffix in {
        LOG_BUCKET: ".parquet",
        INVOICE_BUCKET: "_extracted.parquet",
    }.items():
        for file in _get_notified_files(data_dir, bucket):
            stem, dot, rest = file["object_key"].rpartition(".")
            output_key = (stem if dot else rest) + suffix if file["records"] else None
            yield dict(
                file,
                bucket_name=bucket,
                records_processed=len(file["records"]),
                output_key=output_key,
            )


def _summarize_merge(existing, new, amount, metric_names):
    existing = group_by(existing, "source_key")
    new = group_by(new, "source_key")
    for key in {*existing, *new}:
        snapshots = existing[key], new[key] or existing[key]
        metrics = [
            *map(len, snapshots),
            *(sum((row[amount] for row in snapshot), 0.0) for snapshot in snapshots),
        ]
        action = "kept" if not new[key] else "replaced" if existing[key] else "inserted"
        yield dict(zip(metric_names, metrics), source_key=key, action=action)


def merge_uploaded_trips(data_dir):
    metric_names = ["trips_before", "trips_after", "km_before", "total_km"]
    return _summarize_merge(
        table(data_dir, "trip_records"),
        ingested_records(data_dir, LOG_BUCKET),
        "distance_km",
        metric_names,
    )


def merge_uploaded_receipts(data_dir):
    metric_names = [
        "receipts_before",
        "receipts_after",
        "liters_before",
        "liters_after",
    ]
    return _summarize_merge(
        table(data_dir, "fuel_receipts"),
        ingest_fuel_invoices(data_dir),
        "quantity",
        metric_names,
    )


def _get_latest_text_rows(rows, position_column, sequence_column):
    for key, versions in group_by(rows, "object_key").items():
        _, latest_upload_rows = max(group_by(versions, "uploaded_at").items())
        for row in newest(
            latest_upload_rows, [position_column], [sequence_column]
        ).values():
            yield dict(row, vehicle_id=text.vehicle(key), source_key=key)


def ingest_receipt_texts(data_dir):
    return _get_latest_text_rows(receipt_amounts(data_dir), "receipt_index", "text_id")


def ingest_log_exports(data_dir):
    for row in _get_latest_text_rows(geocode_trip_ends(data_dir), "row_no", "row_id"):
        numbers = {
            name: text.cell_number(row[raw_column])
            for name, raw_column in EXPORTED_NUMBER_COLUMNS.items()
        }
        invalid_column = next(
            (name for name, number in numbers.items() if number is None), None
        )
        passthrough = {name: row[name] or None for name in ("raw_date", "raw_notes")}
        validation = {
            "status": "quarantined" if invalid_column else "accepted",
            "bad_column": invalid_column,
        }
        yield row | numbers | passthrough | validation | {
            "jurisdiction_breakdown": _get_route_split(data_dir, row)["breakdown"]
        }
