"""Explicit schemas for input and output tables. Nothing is inferred, so schema drift raises an error."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from haulbook.domain import OCR_ANSWER_COLUMNS, FLAG_COUNT_COLUMNS

STRING = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()

# Percentage of a trip's distance by jurisdiction. Uses a map because struct fields would vary between files.
BREAKDOWN = MapType(STRING, DOUBLE)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


TRIP_RECORDS = schema_of(
    trip_id=LONG,
    vehicle_id=STRING,
    source_key=STRING,
    row_no=INT,
    raw_date=STRING,
    raw_notes=STRING,
    origin_city=STRING,
    origin_jurisdiction=STRING,
    destination_city=STRING,
    destination_jurisdiction=STRING,
    distance_km=DOUBLE,
    start_odometer=DOUBLE,
    end_odometer=DOUBLE,
    jurisdiction_breakdown=BREAKDOWN,
    processed_at=STRING,
)

FUEL_RECEIPTS = schema_of(
    receipt_id=LONG,
    vehicle_id=STRING,
    source_key=STRING,
    receipt_index=INT,
    purchase_date=STRING,
    quantity=DOUBLE,
    total_amount=DOUBLE,
    fuel_type=STRING,
    station_city=STRING,
    jurisdiction=STRING,
    processed_at=STRING,
)

# Ingestion output schemas. ``raw_columns`` preserves the raw value of every log column, regardless of its header.
EXTRACTED_TRIPS = StructType(
    [*TRIP_RECORDS, *schema_of(upload_id=LONG, raw_columns=MapType(STRING, STRING))]
)
EXTRACTED_RECEIPTS = StructType(
    [
        *FUEL_RECEIPTS,
        *schema_of(
            upload_id=LONG, **dict.fromkeys(OCR_ANSWER_COLUMNS.values(), STRING)
        ),
    ]
)

LOG_SHEET_ROWS = schema_of(
    row_id=LONG,
    object_key=STRING,
    uploaded_at=TIMESTAMP_NTZ,
    row_no=INT,
    raw_date=STRING,
    raw_origin=STRING,
    raw_destination=STRING,
    raw_distance_km=STRING,
    raw_odometer_start=STRING,
    raw_odometer_end=STRING,
    raw_notes=STRING,
)

RECEIPT_TEXTS = schema_of(
    text_id=LONG,
    object_key=STRING,
    uploaded_at=TIMESTAMP_NTZ,
    receipt_index=INT,
    raw_date=STRING,
    raw_fuel_type=STRING,
    raw_volume=STRING,
    raw_price=STRING,
    raw_location=STRING,
)

UPLOADS = schema_of(
    upload_id=LONG,
    object_key=STRING,
    uploaded_at=TIMESTAMP_NTZ,
    file_bytes=BinaryType(),
)

UPLOAD_EVENTS = schema_of(event_id=LONG, sent_at=TIMESTAMP_NTZ, payload=STRING)

OCR_RESPONSES = schema_of(
    response_id=LONG, image_sha256=STRING, answered_at=TIMESTAMP_NTZ, response=STRING
)

CLEANUP_REPLIES = schema_of(
    reply_id=LONG, upload_id=LONG, answered_at=TIMESTAMP_NTZ, reply=STRING
)

ROUTE_REPLIES = schema_of(
    reply_id=LONG,
    origin_city=STRING,
    origin_jurisdiction=STRING,
    destination_city=STRING,
    destination_jurisdiction=STRING,
    distance_km=DOUBLE,
    answered_at=TIMESTAMP_NTZ,
    reply=STRING,
)

VEHICLES = schema_of(
    entry_id=LONG,
    vehicle_id=STRING,
    valid_from=DateType(),
    tank_liters=ArrayType(DOUBLE),
    fuel_type=STRING,
    home_jurisdiction=STRING,
)

GAZETTEER = schema_of(match_rank=LONG, city=STRING, jurisdiction=STRING)

FUEL_TAX_RATES = schema_of(
    rate_id=LONG, jurisdiction=STRING, valid_from=DateType(), rate_per_liter=DOUBLE
)

FILE_REPORT = schema_of(
    bucket_name=STRING,
    object_key=STRING,
    vehicle_id=STRING,
    upload_id=LONG,
    status=STRING,
    records_processed=LONG,
    output_key=STRING,
    reason=STRING,
)

CLEAN_ROWS = schema_of(
    vehicle_id=STRING,
    jurisdiction=STRING,
    log_date=STRING,
    total_km=DOUBLE,
    has_unknown_jur=INT,
    has_odo_gap=INT,
    fuel_date=STRING,
    total_liters=DOUBLE,
    miles=DOUBLE,
    gallons=DOUBLE,
    mpg=DOUBLE,
    **dict.fromkeys(FLAG_COUNT_COLUMNS, BOOLEAN),
)
VERDICTS = schema_of(
    vehicle_id=STRING,
    row_count=LONG,
    **dict.fromkeys(FLAG_COUNT_COLUMNS.values(), LONG),
    vehicle_has_any_anomaly=BOOLEAN,
)

TABLES = {
    "trip_records": TRIP_RECORDS,
    "further_trips": TRIP_RECORDS,
    "fuel_receipts": FUEL_RECEIPTS,
    "log_sheet_rows": LOG_SHEET_ROWS,
    "receipt_texts": RECEIPT_TEXTS,
    "log_workbooks": UPLOADS,
    "invoice_documents": UPLOADS,
    "upload_events": UPLOAD_EVENTS,
    "ocr_responses": OCR_RESPONSES,
    "cleanup_replies": CLEANUP_REPLIES,
    "route_replies": ROUTE_REPLIES,
    "vehicles": VEHICLES,
    "gazetteer": GAZETTEER,
    "fuel_tax_rates": FUEL_TAX_RATES,
}
