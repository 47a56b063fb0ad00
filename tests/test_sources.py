"""Tests for the file readers. Malformed inputs are corrupted on purpose."""

import random
import tracemalloc
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from haulbook.jobs.register import register_files
from haulbook.schemas import TRIP_RECORDS
from haulbook.sources.documents import decode_documents, explode_images
from haulbook.sources.events import get_triggering_keys
from haulbook.sources.exports import read_exports, write_exports
from haulbook.sources.landing import read_landing_files
from haulbook.sources.tables import MissingColumnsError, read_table
from haulbook.sources.workbooks import (
    decode_workbooks,
    explode_row_runs,
    explode_sheet_cells,
)
from haulbook.sources.xlsx import read_first_sheet
from tests.support import builders as build
from tests.support.compare import assert_same_rows, rows_of


def decode_uploads(spark, decode, *files):
    uploads = build.frame(
        spark,
        "log_workbooks",
        [build.make_upload(i, "key", file) for i, file in enumerate(files)],
    )
    return decode(uploads).orderBy("upload_id")


def sheet_rows(spark, file):
    rows = explode_row_runs(decode_uploads(spark, decode_workbooks, file), "sheet_rows")
    return [record.row for record in rows.orderBy("row_no").collect()]


def test_workbook_round_trip_keeps_interior_blank_rows_and_first_duplicate_header(
    spark,
):
    file = build.make_workbook(
        ["Date", None, "km", "km"],
        [date(2024, 10, 2), "x", 12.5, 99],
        [],
        [" 7 <&>", None, 300],
        [],
        [""],
    )
    (workbook,) = decode_uploads(spark, decode_workbooks, file).collect()
    assert workbook.headers == ["Date", "km"]
    assert sheet_rows(spark, file) == [
        {"raw_Date": ("2024-10-02", None), "raw_km": ("12.5", 12.5)},
        {"raw_Date": (None, None), "raw_km": (None, None)},
        {"raw_Date": (" 7 <&>", None), "raw_km": ("300", 300.0)},
    ]


def test_parses_workbook_cell_types(spark):
    cells = {
        '<c t="s"><v>1</v></c>': ("rich text", None),
        '<c s="2"><v>45589.75</v></c>': ("2024-10-24", None),
        '<c s="1"><v>59</v></c>': ("1900-02-28", None),
        '<c s="1"><v>1e12</v></c>': ("1000000000000", 1e12),
        '<c s="3"><v>412</v></c>': ("412", 412.0),
        "<c><f>1+1</f><v>2</v></c>": ("2", 2.0),
        '<c s="1"/>': (None, None),
        '<c t="b"><v>1</v></c>': ("TRUE", None),
        '<c t="str"><f>A1</f><v>007</v></c>': ("007", None),
        "<c><v>NaN</v></c>": (None, None),
        "<c><v>-INF</v></c>": (None, None),
        '<c s="4"><v>0.375</v></c>': ("0.375", 0.375),
        '<c s="5"><v>1.5</v></c>': ("1.5", 1.5),
        '<c t="inlineStr"><is><t>a_x000D_b _x005F_x000D_</t></is></c>': (
            "a\rb _x000D_",
            None,
        ),
    }
    rows_xml = "".join(
        f"<row>{cell}</row>" for cell in ['<c t="s"><v>0</v></c>', *cells]
    )
    strings_xml = "<si><t>A</t></si><si><r><t>rich </t></r><r><t>text</t></r><rPh><t>sound</t></rPh></si>"
    assert [
        row["raw_A"]
        for row in sheet_rows(
            spark, build.make_workbook_from_xml(rows_xml, strings_xml)
        )
    ] == list(cells.values())


def test_parses_workbook_with_1904_date_system_and_multi_letter_columns(spark):
    rows_xml = '<row r="1"><c r="AB1" t="str"><v>Date</v></c></row>'
    rows_xml += '<row r="2"><c r="B2"><v>5</v></c><c r="AB2" s="1"><v>1</v></c></row>'
    file = build.make_workbook_from_xml(
        rows_xml, properties='<workbookPr date1904="1"/>'
    )
    assert sheet_rows(spark, file) == [{"raw_Date": ("1904-01-02", None)}]


def test_blank_rows_in_sparse_sheet_are_expanded_by_spark_not_the_decoder(spark):
    headers = "".join(f'<c t="str"><v>{name}</v></c>' for name in "AB")
    file = build.make_workbook_from_xml(
        f'<row>{headers}</row><row r="1048576"><c><v>7</v></c></row>'
    )
    workbooks = decode_uploads(spark, decode_workbooks, file)
    assert len(workbooks.first().sheet_rows) == 2
    assert explode_sheet_cells(workbooks).agg(
        F.count("*"), F.max("row_no"), F.sum("number_value")
    ).first() == (2097150, 1048575, 7)


def test_large_sheet_is_parsed_with_bounded_memory():
    file = build.make_workbook_from_xml(
        "<row><c><v>1</v></c><c><v>2</v></c></row>" * 50_000
    )
    tracemalloc.start()
    count = sum(1 for _ in read_first_sheet(file))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 50_000 and peak < 12 * 2**20


def test_corrupt_workbooks_report_errors_without_failing_valid_ones(spark):
    valid_file = build.make_workbook(["A"], [1])
    files = [
        b"",
        b"Date,Origin",
        valid_file[:-30],
        build.make_document(),
        build.make_workbook_from_xml("<row>"),
        valid_file,
    ]
    workbooks = decode_uploads(spark, decode_workbooks, *files).collect()
    assert [workbook.read_error is None for workbook in workbooks] == [False] * 5 + [
        True
    ]


def test_images_are_numbered_in_code_point_order_and_keep_their_bytes(spark):
    photos = [b"photo %d" % number for number in range(1, 11)]
    documents = decode_uploads(
        spark,
        lambda uploads: decode_documents(uploads, with_content=True),
        b"junk",
        build.make_document(*photos),
    )
    images = explode_images(documents).orderBy("receipt_index").collect()
    assert [image.image_bytes for image in images] == [
        photos[0],
        photos[9],
        *photos[1:9],
    ]


def test_only_first_event_record_triggers_ingest_by_default(spark):
    events = build.frame(
        spark,
        "upload_events",
        [build.make_event(1, ("logs", "a+b é"), ("logs", "second"), ("other", "x"))]
        * 2,
    )
    assert get_triggering_keys(events, "logs").collect() == [("a+b é",)]
    assert sorted(get_triggering_keys(events, "logs", every_record=True).collect()) == [
        ("a+b é",),
        ("second",),
    ]


def test_read_table_raises_with_missing_column_names(spark, tmp_path):
    trips = build.frame(spark, "trip_records", [build.make_trip(1)])
    trips.drop("raw_date", "distance_km").write.parquet(str(tmp_path / "t"))
    with pytest.raises(MissingColumnsError, match="raw_date, distance_km"):
        read_table(spark, str(tmp_path / "t"), TRIP_RECORDS)


def test_export_round_trip_preserves_special_characters_and_long_notes(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        '"',
        '""',
        "\\",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "🚚",
        "\ufeff",
        "\x00",
        "a",
    ]
    rows = [
        {
            "row_id": i,
            "object_key": "k",
            "uploaded_at": datetime(2025, 3, 9, 2, 30, 0, i),
            "row_no": 1,
        }
        | {
            name: "".join(rng.choices(fragments, k=rng.randint(1, 5)))
            for name in ("raw_date", "raw_notes")
        }
        for i in range(3000)
    ]
    rows[0]["raw_notes"] = "long " * 500_000
    exported = build.frame(spark, "log_sheet_rows", rows)
    write_exports(exported.select(*reversed(exported.columns)), str(tmp_path / "csv"))
    assert_same_rows(read_exports(spark, str(tmp_path / "csv")), rows_of(exported))


def test_read_exports_raises_with_missing_column_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "row_id,object_key,uploaded_at,row_no,raw_date,raw_origin,raw_destination,raw_notes\n"
    )
    with pytest.raises(
        MissingColumnsError,
        match="raw_distance_km, raw_odometer_start, raw_odometer_end",
    ):
        read_exports(spark, str(tmp_path))


def test_read_exports_rejects_inconsistent_column_order(spark, tmp_path):
    header = ",".join(build.make_arrow_table("log_sheet_rows", []).column_names)
    (tmp_path / "a.csv").write_text(f"{header}\n")
    (tmp_path / "b.csv").write_text(
        header.replace("raw_origin,raw_destination", "raw_destination,raw_origin")
        + "\n"
    )
    with pytest.raises(Py4JJavaError, match="does not conform"):
        read_exports(spark, str(tmp_path)).collect()


def test_landing_files_are_keyed_by_relative_path(spark, tmp_path):
    landing_dir = tmp_path / "in box 50%"
    (landing_dir / "dépôt 7").mkdir(parents=True)
    (landing_dir / "dépôt 7" / "T1_log+100%.xlsx").write_bytes(b"content")
    (landing_dir / "notes.txt").write_bytes(b"other")
    uploads = read_landing_files(spark, str(landing_dir), "*.xlsx")
    assert uploads.select("object_key", "file_bytes").collect() == [
        ("dépôt 7/T1_log+100%.xlsx", b"content")
    ]


def test_landing_files_are_registered_regardless_of_name_or_size(spark, tmp_path):
    logs = {
        "_log.xlsx": b"a",
        "T2_b.XLSX": b"b",
        "T3_empty.xlsx": b"",
        ".yard/_in/.T4_d.xlsx": b"d",
    }
    logs |= {f"depot {number}/2024/10/T5_e.xlsx": b"e" for number in range(12)}
    for name, content in (logs | {"notes.txt": b"other"}).items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    tables = register_files(spark, str(tmp_path / "in"), str(tmp_path / "tables"))
    assert (
        dict(tables["log_workbooks"].select("object_key", "file_bytes").collect())
        == logs
    )
    assert tables["other_files"].select("key", "size").collect() == [("notes.txt", 5)]
