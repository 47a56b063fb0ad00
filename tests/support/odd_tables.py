"""Small synthetic tables with deliberately corrupted data, in which nearly every row is an edge case.

Values are sampled from short lists so that ties, duplicates and boundary cases are common.
"""

import json
import random
from datetime import date, datetime, timedelta

from haulbook.domain import INVOICE_BUCKET, LOG_BUCKET, ROUTE_REQUEST_COLUMNS
from tests.support import builders as build
from tests.support.builders import HEADERS, NOON

TOWNS = [
    ("Birch", "ON"),
    ("Alder Falls", "QC"),
    ("Alder", "ON"),
    ("Birchwood", "MB"),
    ("Birch", "AB"),
    ("Alder", "ON"),
    ("St. Elm (East)", "NL"),
    ("L'Île-Érable", "QC"),
    ("Yew", "PE"),
    ("Fir", "BC"),
    ("Oz", "SK"),
]
EDGE_CASE_CITIES = [
    "",
    "Unknown",
    "Aldr",
    "aldre",
    "Alde, x",
    " Birc",
    "Brch",
    "Brich",
    "a",
    "ab",
    "🚚x",
    "🚛x",
    "Lile-Erable",
]
PLACES = [
    None,
    "",
    " ",
    "\xa0Alder\t",
    "Alder, ON",
    "Birch, qc",
    "near BIRCHWOOD",
    "alder falls",
    "trip on hwy 1, BC",
    "Yew, PE",
    "St. Elm (East)",
    "StX Elm (East)",
    "L'ÎLE-ÉRABLE",
    "éON",
    "ON_2",
    "NB/ab",
    ", SK",
    "Nowhere",
    "Fir",
]
ISO_DAYS = [
    "2024-09-30",
    "2024-10-01",
    "2024-10-02",
    "2024-10-04",
    "2024-10-30",
    "2024-10-31",
    "2025-01-01",
    "2025-03-09",
]
DAYS = [
    *ISO_DAYS,
    *ISO_DAYS,
    None,
    "",
    "2025-02-30",
    "2024-1-9",
    "10/01/2024",
    "2024-10-01\n",
    "été",
    "𝟐024",
]
DATE_TEXTS = [
    None,
    "",
    "2024-10-03",
    " 2024/1/3\t",
    "2024-10/03",
    "13/01/2025",
    "01/13/25",
    "13/13/2024",
    "02/29/2025",
    "Oct 3, 2024 7:02 pm",
    "SEPTEMBER 30, 2024",
    "Sept 3, 2024",
    "9-may-2024 08:37:33",
    "2 oct. 2024",
    "10/4/202",
    "2024-10-03 1:2",
    "2024-10-03T10:00",
    "２０２４-10-03",
    "0000-01-01",
    "31/12/99 23:59",
    "1-Jan-24",
]
NUMBER_TEXTS = [
    None,
    "",
    " ",
    "120",
    "120",
    "120.0",
    "\xa0120 ",
    "-0",
    "+.5",
    "5.",
    "1e3",
    "NaN",
    "tbd",
    "1,204 km",
    "~88,5",
    "1,2345",
    "1,234,567.5",
    "a-7",
    "1.2.3",
    "１２",
]
VOLUMES = [
    None,
    "",
    "45.20 L",
    "$1,234.56",
    ".5",
    "-5",
    "N/A",
    "12.5.7 l",
    "20 gal",
    "Pump 4 1,080.5 L",
    "80,25  Litres",
    "８０.５ L",
    "٤٢",
    "7. L",
    "3 4\tgal",
    "10GAL 5 L",
]
ADDRESSES = [
    None,
    "",
    "12",
    "ON",
    "Alder, ON",
    "Velin, ON Z5V 2T6",
    "1 Ontario St, Birch, Alberta",
    "Fir, British Columbia",
    "Érable\xa0QUÉBEC",
    "4 ELM AVE\nST.ELM - NL",
    "bc ab",
    "l'île-d'or qc",
    "ON2",
    "Al１der, pe",
]
BREAKDOWNS = [
    None,
    {},
    {"ON": 100.0},
    {"ON": 100.0},
    {"ON": 100.0},
    {"QC": 100.0},
    {"QC": 40.0, "ON": 60.0},
    {"Unknown": 50.0},
    {"ON": 50.0, "QC": 50.0},
    {"AB": None},
    {"ON": 0.0, "AB": 100.0},
    {"on": 120.0, "ON": -20.0},
    {"": 25.0, "BC": None},
]
SPLIT_REPLIES = [
    None,
    "no idea",
    "{}",
    '{"ON": 80, "QC": 20.5}',
    'Sure: {"ON": 1, "QC": 2, "ON": 3} ok',
    '{\n"ON": 100\n}',
    '{"ON": "80"}',
    '{"ON": null}',
    '{"ON": true}',
    '{"a": {"ON": 1}}',
    "{'ON': 1}",
    '{"ON": NaN}',
    '{"ON": 01}',
    '{"ON": 1} or {"QC": 2}',
    '} {\n{"QC": 1e2}\n{"ON": 5}',
    '{"ON":\r7}',
    '{"ON": 1}, {"QC": 2}',
    '{"ON": 1}] {}',
    '{"ON": "x", "ON": 5}',
    '{"ON": 80, "QC": "20"}',
    '{"ON": "NaN"}',
    '{"ON": "", "QC": 1}',
    '{"ON": [1], "QC": 2}',
    '{"ON": {"a": 1, "a": 2}, "ON": 5}',
    '{"ON": {"a": 1, "a": 2}, "ON": "5"}',
]
CLEANUP_REPLIES = [
    None,
    "cannot",
    "[]",
    "[1, null]",
    '[{"raw_Date": "x"}',
    "a [1] b ]",
    "[{'raw_Date': 1}]",
    '[{"raw_Distance_km": NaN}]',
    'Here:\n[{"raw_Date": "2024-10-01", "raw_Origin": "", "origin": null, "raw_Distance_km": 1.2e2},\n {}] done',
    '[{"raw_Origin": "Alder", "destination": "Birch, QC", "raw_Distance_km": " 120 ", "raw_Odometer_End": ""}]',
    '[{"raw_Distance_km": "1e3"}, {"raw_Odometer_Start": true}, {"raw_Odometer_End": [1]}, {"raw_distance_km": 4}]',
    '[{"raw_Origin": "Yew", "raw_Origin": "Fir", "raw_Distance_km": 7, "origin": "Oz", "destination": ""}]',
    '[{"raw_Distance_km": 5, "raw_Origin": "say \\"Yew\\": ", "x": {"a": "1", "a": 2}}]',
    '[{"raw_Distance_km": "1e3", "raw_Date": null, "x": [{"a": 1, "a": 2}]}]',
    json.dumps([{"raw_Distance_km": 5}, '{"raw_Distance_km": 6}', [7]]),
]


def write_edge_case_tables(output_dir, seed=0):
    rng = random.Random(seed)
    workbooks = _generate_workbooks(rng)
    documents = _generate_documents(rng)
    return build.write_tables(
        output_dir,
        trip_records=_generate_trips(rng),
        fuel_receipts=_generate_receipts(rng),
        log_sheet_rows=_generate_sheet_rows(rng),
        receipt_texts=_generate_receipt_texts(rng),
        log_workbooks=workbooks,
        invoice_documents=documents,
        upload_events=_generate_events(rng, workbooks, documents),
        ocr_responses=_generate_ocr_responses(rng),
        cleanup_replies=_generate_cleanup_replies(rng),
        route_replies=_generate_route_replies(rng),
        gazetteer=[
            {"match_rank": rank, "city": city, "jurisdiction": code}
            for rank, (city, code) in enumerate(TOWNS)
        ][::-1],
        fuel_tax_rates=_generate_rates(rng),
        further_trips=_generate_chained_trips(rng),
        vehicles=_generate_vehicle_register(rng),
    )


def _random_vehicle_id(rng):
    return (
        "abcd"
        if rng.random() < 0.4
        else rng.choice(["", "É", *(f"T{i}" for i in range(40))])
    )


def _random_processed_date(rng):
    return rng.choice(
        [
            "2024-11-01",
            "2024-11-01",
            "2025-01-31",
            "2025-02-01",
            "2025-04-01",
            "2025-05-01",
        ]
    )


def _random_object_key(rng, extension):
    stem = rng.choice(
        ["T1_log", "T2_a_b", "_x", "scan 100%", " t3_é+v1.2", "T4_", "T5_z"]
    )
    return (
        rng.choice(["", "cross_dock/", "yard.2/2024-10/"])
        + stem
        + rng.choice([extension, extension, ""])
    )


def _random_timestamp(rng):
    return rng.choice(
        [NOON, NOON + timedelta(microseconds=1), datetime(2025, 3, 9, 2, 30)]
    )


def _generate_trips(rng):
    def random_endpoint():
        return (
            rng.choice(TOWNS)
            if rng.random() < 0.8
            else (rng.choice(EDGE_CASE_CITIES), "Unknown")
        )

    def random_odometer():
        return rng.choice(
            [0.0, 0.0, -50.0, 101.0, 101.5, *(100.0 * step for step in range(1, 12))]
        )

    trips = []
    for trip_id in rng.sample(range(-20, 400), 320):
        (origin, origin_code), (destination, destination_code) = (
            random_endpoint(),
            random_endpoint(),
        )
        route_fields = {"origin_city": origin, "origin_jurisdiction": origin_code}
        route_fields |= {
            "destination_city": destination,
            "destination_jurisdiction": destination_code,
        }
        trips.append(
            build.make_trip(
                trip_id,
                vehicle_id=_random_vehicle_id(rng),
                source_key=_random_object_key(rng, ".xlsx"),
                row_no=rng.randint(1, 4),
                raw_date=rng.choice(DAYS),
                distance_km=rng.choice(
                    [0.0, -100.0, 100.0, 101.0, 200.0, 300.0, 300.0, 3000.0]
                ),
                start_odometer=random_odometer(),
                end_odometer=random_odometer(),
                jurisdiction_breakdown=rng.choice(BREAKDOWNS),
                processed_at=_random_processed_date(rng),
                **route_fields,
            )
        )
    for copy_no, row_indices in enumerate(
        [range(8), range(8), range(8), range(2, 10), range(3, 11), range(4), range(4)]
    ):
        for i in row_indices:
            odometer_fields = (
                {"start_odometer": 0.0, "end_odometer": 0.0} if i % 4 else {}
            )
            source_fields = {
                "vehicle_id": "abcd" if copy_no % 2 else "T1",
                "source_key": f"copy {copy_no}",
                "row_no": i,
            }
            trips.append(
                trips[i]
                | source_fields
                | odometer_fields
                | {"trip_id": 400 + len(trips)}
            )
    for i, distance in enumerate([300.0, 290.0, 310.0, 305.0, 3000.0, 0.0, -300.0]):
        trips.append(
            build.make_trip(
                800 + i,
                vehicle_id="shuttle",
                distance_km=distance,
                start_odometer=1000.0 * (i % 2),
            )
        )
    return [
        *trips,
        build.make_trip(900, vehicle_id="clean"),
        build.make_trip(901, vehicle_id="cured"),
    ]


def _generate_receipts(rng):
    receipts = [
        build.make_receipt(
            receipt_id,
            vehicle_id=_random_vehicle_id(rng),
            source_key=_random_object_key(rng, ".docx"),
            purchase_date=rng.choice(DAYS),
            quantity=rng.choice([0.0, -32.0, 32.0, 64.125, 100.0, 100.0, 10000.0]),
            total_amount=rng.choice([0.0, 60.0, 180.0]),
            station_city=rng.choice([None, "Alder"]),
            jurisdiction=rng.choice(
                [None, "ON", "ON", "ON", "QC", "AB", "Unknown", "on"]
            ),
            processed_at=_random_processed_date(rng),
        )
        for receipt_id in rng.sample(range(-20, 600), 400)
    ]
    late_receipt = build.make_receipt(
        901, vehicle_id="cured", processed_at="2025-07-01"
    )
    return [
        *receipts,
        build.make_receipt(900, vehicle_id="clean", quantity=100.1),
        late_receipt,
    ]


def _generate_text_rows(rng, num_rows, id_column, position_column, **choices):
    return [
        {
            id_column: row_id,
            "object_key": _random_object_key(rng, ".csv"),
            "uploaded_at": _random_timestamp(rng),
            position_column: rng.randint(1, 6),
        }
        | {column: rng.choice(values) for column, values in choices.items()}
        for row_id in range(num_rows)
    ]


def _generate_sheet_rows(rng):
    numbers = dict.fromkeys(
        ["raw_distance_km", "raw_odometer_start", "raw_odometer_end"], NUMBER_TEXTS
    )
    notes = [
        None,
        "",
        " ",
        'a,"b"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf\r",
        '""',
        "#x",
        "null",
        "\ttab ",
    ]
    places = {"raw_origin": PLACES, "raw_destination": PLACES}
    return _generate_text_rows(
        rng,
        900,
        "row_id",
        "row_no",
        raw_date=DATE_TEXTS,
        raw_notes=notes,
        **places,
        **numbers,
    )


def _generate_receipt_texts(rng):
    answers = {
        "raw_date": DATE_TEXTS,
        "raw_volume": VOLUMES,
        "raw_price": VOLUMES,
        "raw_location": ADDRESSES,
    }
    return _generate_text_rows(
        rng,
        200,
        "text_id",
        "receipt_index",
        raw_fuel_type=[None, "", " diésel ", "straße"],
        **answers,
    )


def _maybe_corrupt(rng, content):
    return rng.choice(
        [content] * 9
        + [
            b"",
            b"Date,Origin",
            content[: len(content) // 2],
            build.make_archive({"a": "b"}),
        ]
    )


def _generate_workbooks(rng):
    def random_row():
        numbers = (
            rng.choice(
                [None, 120, 120, 100.5, 300, 0, "120", *["tbd"] * (rng.random() < 0.2)]
            )
            for _ in range(3)
        )
        trip_date = rng.choice([date(2024, 10, 2), "2024-10-01", "Tue", None])
        return rng.choice(
            [
                [],
                *[
                    [
                        trip_date,
                        rng.choice(PLACES),
                        rng.choice(PLACES),
                        *numbers,
                        "note",
                        7,
                    ]
                ]
                * 5,
            ]
        )

    renamed_headers = [
        "date ",
        "Origin",
        "To",
        "DISTANCE (km)",
        "distance_km",
        "Odometer_End",
    ]
    header_rows = [
        HEADERS,
        HEADERS,
        [*HEADERS, "Notes", "Trailer No."],
        [*HEADERS, None, "Distance_km"],
        renamed_headers,
        [],
    ]
    workbooks = (
        build.make_workbook(
            rng.choice(header_rows), *(random_row() for _ in range(rng.randint(0, 5)))
        )
        for _ in range(90)
    )
    return [
        build.make_upload(
            i,
            _random_object_key(rng, ".xlsx"),
            _maybe_corrupt(rng, workbook),
            _random_timestamp(rng),
        )
        for i, workbook in enumerate(workbooks)
    ]


def _generate_cleanup_replies(rng):
    return [
        {
            "reply_id": reply_id,
            "upload_id": rng.randrange(95),
            "answered_at": NOON,
            "reply": reply,
        }
        for reply_id, reply in enumerate(CLEANUP_REPLIES * 5)
    ]


def _make_photo(photo_id):
    return b"\x89PNG %d" % photo_id


def _generate_documents(rng):
    files = [
        build.make_document(
            *(
                _make_photo(rng.randrange(45))
                for _ in range(rng.choice([0, 1, 2, 3, 11]))
            )
        )
        for _ in range(70)
    ]
    return [
        build.make_upload(
            i,
            _random_object_key(rng, ".docx"),
            _maybe_corrupt(rng, file),
            _random_timestamp(rng),
        )
        for i, file in enumerate(files)
    ]


def _generate_ocr_responses(rng):
    def random_valid_payload():
        answer_choices = {
            "DATE": DATE_TEXTS,
            "VOLUME": VOLUMES,
            "TOTAL_PRICE": VOLUMES,
            "LOCATION": ADDRESSES,
        }
        return build.make_ocr_payload(
            **{alias: rng.choice(values) for alias, values in answer_choices.items()}
        )

    def random_block():
        relationships = [
            {
                "Type": rng.choice(["ANSWER", "ANSWER", "CHILD"]),
                "Ids": rng.sample("abcdez", 2),
            }
            for _ in range(2)
        ]
        fields = {
            "BlockType": rng.choice(["QUERY", "QUERY", "QUERY_RESULT"]),
            "Id": rng.choice("abcde"),
            "Query": {"Alias": rng.choice(["DATE", "VOLUME", "FUEL_TYPE", "date"])},
            "Relationships": [*relationships[: rng.randint(0, 2)], {"Type": "ANSWER"}],
            "Text": rng.choice(["", " ", "40 L", "diesel"]),
            "Confidence": rng.randint(0, 100),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.85}

    fuzzed = [
        json.dumps({"Blocks": [random_block() for _ in range(8)] + [7] * (i == 0)})
        for i in range(25)
    ]
    malformed = [
        None,
        "",
        '{"Error": 1}',
        '{"Blocks": {}}',
        '{"Blocks": []}',
        '{"Blocks": []} x',
        random_valid_payload()[:-1],
    ]
    payloads = [(photo_id, random_valid_payload()) for photo_id in range(43)] + [
        (rng.randrange(43), payload) for payload in malformed + fuzzed
    ]
    return [
        build.make_ocr_response(
            i, _make_photo(photo_id), payload, _random_timestamp(rng)
        )
        for i, (photo_id, payload) in enumerate(payloads)
    ]


def _generate_route_replies(rng):
    endpoints = [
        ("Unknown", "Unknown"),
        ("Alder", "ON"),
        ("Birch", "QC"),
        ("Birch", "ON"),
        ("Fir", "BC"),
        ("Yew", "PE"),
    ]
    requests = (
        (*rng.choice(endpoints), *rng.choice(endpoints), rng.choice([0.0, 120.0]))
        for _ in range(999)
    )
    return [
        {
            "reply_id": reply_id,
            **dict(zip(ROUTE_REQUEST_COLUMNS, request)),
            "answered_at": NOON,
            "reply": reply,
        }
        for reply_id, (reply, request) in enumerate(zip(SPLIT_REPLIES * 7, requests))
    ]


def _generate_events(rng, workbooks, documents):
    files = [(LOG_BUCKET, file["object_key"]) for file in workbooks]
    files += [(INVOICE_BUCKET, file["object_key"]) for file in documents]
    files += [
        (bucket, "T9_never stored.xlsx")
        for bucket in (LOG_BUCKET, INVOICE_BUCKET, "other")
    ] * 4
    events = [
        build.make_event(
            i, *rng.sample(files, rng.choice([1, 1, 1, 3])), at=_random_timestamp(rng)
        )
        for i in range(220)
    ]
    encoded_record = {
        "s3": {
            "bucket": {"name": LOG_BUCKET},
            "object": {"key": "a%2520b+50%.%E9%c3%a9%2"},
        }
    }
    payloads = [
        None,
        "",
        "[]",
        '{"Event": "Test"}',
        events[0]["payload"][:-1],
        events[0]["payload"] + "}",
    ]
    payloads += [
        json.dumps({"Records": [invalid_record, encoded_record]})
        for invalid_record in (None, 5, {"s3": {"bucket": {"name": "x"}}})
    ]
    events += [
        {"event_id": 500 + i, "sent_at": NOON, "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    return events + events[::7]


def _generate_rates(rng):
    effective_dates = [
        date(2024, 7, 2),
        date(2024, 10, 1),
        date(2024, 10, 1),
        date(2024, 12, 31),
        date(2025, 1, 2),
    ]
    return [
        {
            "rate_id": i,
            "jurisdiction": rng.choice(["ON", "QC"]),
            "valid_from": rng.choice(effective_dates),
            "rate_per_liter": i / 50,
        }
        for i in range(10)
    ]


def _generate_chained_trips(rng):
    """Generate short logs with endpoints on a coarse grid, so they form chains, share an endpoint or nearly match."""

    def random_odometer():
        return rng.choice([0.0, *range(5000, 5060, 4)]) + rng.choice(
            [0.0, 0.0, 1.0, 1.5]
        )

    return [
        build.make_trip(
            i,
            vehicle_id="abcd" if i // 2 % 4 else f"T{i // 2 % 3}",
            source_key="copy 1" if i < 4 else f"scan {i // 2}",
            row_no=rng.randint(0, 1),
            origin_city=rng.choice(["Alder", "ALDER", "Birch", "Yew", "Fir"]),
            destination_city=rng.choice(["alder", "Birch", "Birch ", "Yew", "Fir"]),
            start_odometer=random_odometer(),
            end_odometer=random_odometer(),
        )
        for i in range(160)
    ]


def _generate_vehicle_register(rng):
    tank_sizes = [
        None,
        [],
        [60.0, None],
        [60.0, 0.0],
        [60.0, 40.0],
        [60.0, 40.0],
        [50.0],
        [120.0],
        [9000.0, 2000.0],
    ]
    effective_dates = [
        date(2020, 1, 1),
        date(2024, 10, 1),
        date(2024, 10, 2),
        date(2025, 1, 1),
    ]
    vehicle_ids = ["abcd", "parked", "É", "t1", *(f"T{i}" for i in range(30))]
    return [
        {
            "entry_id": i,
            "vehicle_id": vehicle_ids[i % len(vehicle_ids)],
            "valid_from": rng.choice(effective_dates),
            "tank_liters": rng.choice(tank_sizes),
            "fuel_type": rng.choice(
                [
                    None,
                    "",
                    "diesel",
                    "Diésel",
                    " gasoline ",
                    "REGULAR",
                    "\tregular",
                    "propane",
                ]
            ),
        }
        for i in range(120)
    ]
