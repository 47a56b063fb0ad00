"""Synthetic logs and invoices for a small fleet, which the job tests vary between runs."""

from datetime import date, timedelta
from operator import itemgetter

from haulbook.domain import INVOICE_BUCKET, LOG_BUCKET
from tests.support import builders as build

TOWNS = [
    {"match_rank": 1, "city": "Alder", "jurisdiction": "ON"},
    {"match_rank": 2, "city": "Birch", "jurisdiction": "QC"},
]
PHOTO = b"photo of a receipt"
PHOTO_OCR_PAYLOAD = build.make_ocr_payload(
    DATE="Oct 1, 2024", VOLUME="100 L", TOTAL_PRICE="$180", LOCATION="Alder, ON"
)

# Stub cleanup model that returns its input rows unchanged.
echo_rows = itemgetter("rows_json")


def make_log_workbook(*distances, destination="Alder"):
    """Build a workbook with one trip per distance, on consecutive days with continuous odometer readings."""
    rows = (
        [
            date(2024, 10, 1 + i),
            "Alder",
            destination,
            distance,
            1000 + 300 * i,
            1300 + 300 * i,
            7,
        ]
        for i, distance in enumerate(distances)
    )
    return build.make_workbook([*build.HEADERS, "Trailer No."], *rows)


def make_upload_versions(files):
    """Build upload rows with increasing timestamps from (key, content) pairs."""
    return [
        build.make_upload(i, key, content, build.NOON + timedelta(hours=i))
        for i, (key, content) in enumerate(files, 1)
    ]


def write_uploads(data_dir, logs=(), invoices=(), **tables):
    """Write input tables with an upload row and an upload event for each (key, content) pair."""
    files = [
        *((LOG_BUCKET, key) for key, _ in logs),
        *((INVOICE_BUCKET, key) for key, _ in invoices),
    ]
    default_tables = {
        "log_workbooks": make_upload_versions(logs),
        "invoice_documents": make_upload_versions(invoices),
        "upload_events": [build.make_event(i, file) for i, file in enumerate(files)],
        "ocr_responses": [build.make_ocr_response(1, PHOTO, PHOTO_OCR_PAYLOAD)],
        "gazetteer": TOWNS,
    }
    return build.write_tables(data_dir, **default_tables | tables)
