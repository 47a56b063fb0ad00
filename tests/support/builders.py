"""Builders for synthetic test rows, files and service responses."""

import hashlib
import io
import json
import zipfile
from datetime import date, datetime
from pathlib import Path
from urllib.parse import quote_plus
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from haulbook.schemas import TABLES

NOON = datetime(2024, 11, 1, 12)
HEADERS = [
    "Date",
    "Origin",
    "Destination",
    "Distance_km",
    "Odometer_Start",
    "Odometer_End",
]

_SPREADSHEET = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_trip(trip_id, **overrides):
    return {
        "trip_id": trip_id,
        "vehicle_id": "T1",
        "source_key": "yard/T1_log.xlsx",
        "row_no": 1,
        "raw_date": "2024-10-01",
        "origin_city": "Alder",
        "origin_jurisdiction": "ON",
        "destination_city": "Birch",
        "destination_jurisdiction": "ON",
        "distance_km": 300.0,
        "start_odometer": 1000.0,
        "end_odometer": 1300.0,
        "jurisdiction_breakdown": {"ON": 100.0},
        "processed_at": "2024-11-01",
    } | overrides


def make_receipt(receipt_id, **overrides):
    return {
        "receipt_id": receipt_id,
        "vehicle_id": "T1",
        "source_key": "yard/T1_fuel.docx",
        "receipt_index": 1,
        "purchase_date": "2024-10-01",
        "quantity": 100.0,
        "total_amount": 180.0,
        "fuel_type": "DIESEL",
        "station_city": "Alder",
        "jurisdiction": "ON",
        "processed_at": "2024-11-01",
    } | overrides


def make_upload(upload_id, key, content, at=NOON):
    return {
        "upload_id": upload_id,
        "object_key": key,
        "uploaded_at": at,
        "file_bytes": content,
    }


def make_event(event_id, *files, at=NOON):
    """Build an S3 event notification row from (bucket, key) pairs."""
    records = [
        {"s3": {"bucket": {"name": bucket}, "object": {"key": quote_plus(key, "/")}}}
        for bucket, key in files
    ]
    return {
        "event_id": event_id,
        "sent_at": at,
        "payload": json.dumps({"Records": records}),
    }


def make_ocr_payload(**answers):
    """Build an OCR response payload with one answer per query alias."""
    blocks = []
    for alias, text in answers.items():
        relationship = {"Type": "ANSWER", "Ids": [f"answer-{alias}"]}
        blocks.append(
            {
                "BlockType": "QUERY",
                "Id": alias,
                "Query": {"Alias": alias},
                "Relationships": [relationship],
            }
        )
        blocks.append(
            {
                "BlockType": "QUERY_RESULT",
                "Id": f"answer-{alias}",
                "Text": text,
                "Confidence": 90.5,
            }
        )
    return json.dumps({"Blocks": blocks})


def make_ocr_response(response_id, photo, payload, at=NOON):
    digest = hashlib.sha256(photo).hexdigest()
    return {
        "response_id": response_id,
        "image_sha256": digest,
        "answered_at": at,
        "response": payload,
    }


def make_archive(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_document(*photos):
    images = {f"word/media/image{i}.png": photo for i, photo in enumerate(photos, 1)}
    return make_archive(
        {
            "word/document.xml": "<document/>",
            "docProps/thumbnail.png": b"thumbnail",
            **images,
        }
    )


def make_workbook(*rows):
    """Build an XLSX workbook whose first row is the header. Cells may be strings, numbers, dates or None."""

    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    xml_rows = (
        f'<row r="{row_no}">{"".join(render_cell(f"{chr(65 + i)}{row_no}", value) for i, value in enumerate(row))}</row>'
        for row_no, row in enumerate(rows, 1)
    )
    return make_workbook_from_xml("".join(xml_rows))


def make_workbook_from_xml(sheet_data, shared_strings="", properties=""):
    """Build an XLSX workbook from raw XML, with the first worksheet stored as sheet2.xml.

    Styles: 1 = built-in date, 2 = custom date, 3 = number with a quoted unit, 4 = time of day, 5 = custom duration.
    """
    targets = {
        "worksheet": "worksheets/sheet2.xml",
        "styles": "/xl/styles.xml",
        "sharedStrings": "sharedStrings.xml",
    }
    relationships = "".join(
        f'<Relationship Id="{rel_type}" Type="{_RELATIONSHIPS}/{rel_type}" Target="{target}"/>'
        for rel_type, target in targets.items()
    )
    formats = '<numFmt numFmtId="164" formatCode="yyyy\\-mm"/>'
    formats += '<numFmt numFmtId="165" formatCode="[Red]0 &quot;km&quot;"/>'
    formats += '<numFmt numFmtId="166" formatCode="[h]:mm"/>'
    styles = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165, 20, 166)
    )
    sheets = '<sheet name="Trips" sheetId="2" r:id="worksheet"/><sheet name="Office" sheetId="1" r:id="other"/>'

    def render_part(tag, content):
        return f'<{tag} xmlns="{_SPREADSHEET}" xmlns:r="{_RELATIONSHIPS}">{content}</{tag}>'

    return make_archive(
        {
            "xl/workbook.xml": render_part(
                "workbook", f"{properties}<sheets>{sheets}</sheets>"
            ),
            "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
            "xl/styles.xml": render_part(
                "styleSheet", f"<numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs>"
            ),
            "xl/sharedStrings.xml": render_part("sst", shared_strings),
            "xl/worksheets/sheet1.xml": render_part("worksheet", "<sheetData/>"),
            "xl/worksheets/sheet2.xml": render_part(
                "worksheet", f"<sheetData>{sheet_data}</sheetData>"
            ),
        }
    )


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def frame(spark, table_name, rows):
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(output_dir, **tables):
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{output_dir}/{table_name}.parquet",
        )
    return str(output_dir)
