"""Fuel-tax domain constants: provinces, unit conversions, validation thresholds, and bucket and column names."""

# Maps province names as printed on receipts to their codes. Names are matched against an address in this order.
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

# Province codes recognised in driver-log locations. If several match, the first in this list takes precedence.
LOG_PROVINCE_CODES = ["AB", "BC", "ON", "MB", "QC", "SK", "NS", "NB"]

# Major cities by province, used to seed the gazetteer when a fleet has none. Matched in this order.
SEED_CITIES = {
    "AB": [
        "Edmonton",
        "Calgary",
        "Red Deer",
        "Lethbridge",
        "Medicine Hat",
        "Fort McMurray",
    ],
    "BC": [
        "Vancouver",
        "Kelowna",
        "Langley",
        "Burnaby",
        "Surrey",
        "Victoria",
        "Prince George",
    ],
    "MB": ["Winnipeg", "Brandon", "Thompson", "Portage la Prairie"],
    "ON": [
        "Toronto",
        "Ottawa",
        "Barrie",
        "Kingston",
        "Sudbury",
        "Thunder Bay",
        "Willowdale",
        "Caledon",
    ],
    "SK": ["Regina", "Saskatoon", "Prince Albert", "Moose Jaw", "Swift Current"],
    "QC": ["Montreal", "Quebec City", "Laval", "Gatineau"],
    "NL": ["St. Johns", "Mount Pearl"],
    "NB": ["Fredericton", "Saint John", "Moncton"],
    "NS": ["Halifax", "Sydney", "Truro"],
    "PE": ["Charlottetown", "Summerside"],
}

# Placeholders for values missing from a source document.
UNKNOWN = "Unknown"
UNKNOWN_FUEL = "UNKNOWN"
UNDATED = "undated"
PLACEHOLDER_VEHICLE = "abcd"

# Upper-case aliases of the two fuel types, as used on receipts and in the vehicle registry.
FUEL_TYPE_ALIASES = {
    "diesel": ["DIESEL", "DIÉSEL", "ULSD"],
    "gasoline": ["GASOLINE", "REGULAR"],
}

# Unit conversions; gallons are US gallons.
MILES_PER_KM = 0.621371
GALLONS_PER_LITER = 0.264172

# Validation thresholds. Bounds are inclusive.
MIN_MPG = 5.0
MAX_MPG = 10.0
ODOMETER_TOLERANCE_KM = 1.0

# Maps each row-level anomaly flag to its count column in the verdict.
FLAG_COUNT_COLUMNS = {
    "anomaly_unreasonable_mpg": "mpg_rows",
    "anomaly_missing_fuel": "missing_fuel_rows",
    "anomaly_logical_mismatch": "mismatch_rows",
    "anomaly_unknown_jurisdiction": "unknown_rows",
    "anomaly_gap_miles": "gap_rows",
}

# Default bucket names in upload notifications.
LOG_BUCKET = "example-logs"
INVOICE_BUCKET = "example-invoices"

# Required headers of a driver-log sheet. Every sheet column is retained, named by its header with RAW_PREFIX prepended.
REQUIRED_HEADERS = [
    "Date",
    "Origin",
    "Destination",
    "Distance_km",
    "Odometer_Start",
    "Odometer_End",
]
RAW_PREFIX = "raw_"

# Maps the five OCR query aliases to their output columns.
OCR_ANSWER_COLUMNS = {
    "DATE": "raw_date",
    "FUEL_TYPE": "raw_fuel_type",
    "VOLUME": "raw_volume",
    "TOTAL_PRICE": "raw_price",
    "LOCATION": "raw_location",
}

# Key columns of a route, and of a request to split a trip on that route across jurisdictions.
ROUTE_COLUMNS = [
    "origin_city",
    "origin_jurisdiction",
    "destination_city",
    "destination_jurisdiction",
]
ROUTE_REQUEST_COLUMNS = [*ROUTE_COLUMNS, "distance_km"]
