"""Constants for the reference implementations, defined independently so tests catch errors in the library's values."""

# Province name-to-code mapping and the province codes used in driver logs, both in search order.
PROVINCE_NAMES = {
    "ALBERTA": "AB",
    "ONTARIO": "ON",
    "MANITOBA": "MB",
    "SASKATCHEWAN": "SK",
    "BRITISH COLUMBIA": "BC",
    "QUEBEC": "QC",
    "NEW BRUNSWICK": "NB",
    "NOVA SCOTIA": "NS",
    "PRINCE EDWARD ISLAND": "PE",
    "NEWFOUNDLAND": "NL",
}
PROVINCES = sorted(PROVINCE_NAMES.values())
LOG_PROVINCE_CODES = ["AB", "BC", "ON", "MB", "QC", "SK", "NS", "NB"]

GALLONS_PER_LITER = 0.264172

LOG_BUCKET = "example-logs"
INVOICE_BUCKET = "example-invoices"

# Headers, OCR query aliases and column names used in the inputs and results.
REQUIRED_HEADERS = [
    "Date",
    "Origin",
    "Destination",
    "Distance_km",
    "Odometer_Start",
    "Odometer_End",
]
NUMBER_COLUMNS = {
    "distance_km": "raw_Distance_km",
    "start_odometer": "raw_Odometer_Start",
    "end_odometer": "raw_Odometer_End",
}
EXPORTED_NUMBER_COLUMNS = {
    name: column.lower() for name, column in NUMBER_COLUMNS.items()
}
ANSWER_COLUMNS = {
    "DATE": "raw_date",
    "FUEL_TYPE": "raw_fuel_type",
    "VOLUME": "raw_volume",
    "TOTAL_PRICE": "raw_price",
    "LOCATION": "raw_location",
}
ROUTE = [
    "origin_city",
    "origin_jurisdiction",
    "destination_city",
    "destination_jurisdiction",
]
ROUTE_REQUEST = [*ROUTE, "distance_km"]
ANOMALY_FLAG_COLUMN = "vehicle_has_any_anomaly"
FLAG_COUNT_COLUMNS = {
    "anomaly_unreasonable_mpg": "mpg_rows",
    "anomaly_missing_fuel": "missing_fuel_rows",
    "anomaly_logical_mismatch": "mismatch_rows",
    "anomaly_unknown_jurisdiction": "unknown_rows",
    "anomaly_gap_miles": "gap_rows",
}
