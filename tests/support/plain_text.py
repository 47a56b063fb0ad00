"""Pure-Python reference implementations of the value parsing rules, not optimized for speed."""

import io
import json
import re
import unicodedata
import zipfile
from datetime import date, datetime, timedelta
from itertools import dropwhile, takewhile
from xml.dom import minidom

from tests.support.facts import (
    ANSWER_COLUMNS,
    GALLONS_PER_LITER,
    LOG_PROVINCE_CODES,
    PROVINCE_NAMES,
    PROVINCES,
)

DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%b %d, %Y",
    "%B %d, %Y",
    "%d-%b-%Y",
    "%d-%B-%Y",
]


def parse_strict_json(text):
    """Return the parsed value, or None if the input is not valid JSON."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None


def extract_outermost_span(text, opening, closing):
    start = text.find(opening)
    stop = text.rfind(closing)
    return text[start : stop + 1] if 0 <= start < stop else None


def is_number(value):
    return type(value) in (int, float)


def vehicle(key):
    prefix, underscore, _ = key.split("/")[-1].partition("_")
    return prefix if prefix and underscore else "abcd"


def cell_number(value):
    if value is None or value == "":
        return 0.0
    is_decimal = isinstance(value, str) and re.fullmatch(
        r"[+-]?(?=\.?[0-9])[0-9]*\.?[0-9]*", value.strip()
    )
    return float(value) if is_number(value) or is_decimal else None


def first_number(text):
    rest = "".join(dropwhile(lambda char: not char.isdecimal(), text or ""))
    integer = list(takewhile(str.isdecimal, rest))
    fraction = (
        list(takewhile(str.isdecimal, rest[len(integer) + 1 :]))
        if rest[len(integer) :].startswith(".")
        else []
    )
    return int(
        "0" + "".join(str(unicodedata.decimal(digit)) for digit in integer + fraction)
    ) / 10 ** len(fraction)


def normalize_number_separators(text):
    return re.sub(r"(?a)(?<=\d),(?=\d\d\d(\D|$))", "", text or "").replace(",", ".")


def written_number(text):
    match = re.search(r"(?a)-?\d+(\.\d+)?", normalize_number_separators(text))
    return match and float(match[0])


def volume(text):
    text = normalize_number_separators(text)
    numbers = [
        (float(m[0]), text[m.end() :].lstrip(" ").lower())
        for m in re.finditer(r"(?a)\d*\.?\d+", text)
    ]
    for amount, suffix in numbers:
        if suffix.startswith(("gal", "l")):
            return (
                ("gallon", amount / GALLONS_PER_LITER)
                if suffix[0] == "g"
                else ("liter", amount)
            )
    return ("assumed", numbers[0][0]) if numbers else ("unreadable", None)


def parse_date(text):
    text = re.sub(r"(?i) \d\d?:\d\d(:\d\d)?( am| pm)?$", "", (text or "").strip())
    text = re.sub(r"^(\d\d?/\d\d?/)(\d\d)$", r"\g<1>20\2", text)
    for date_format in DATE_FORMATS if text.isascii() and "  " not in text else []:
        try:
            return datetime.strptime(text, date_format).date().isoformat()
        except ValueError:
            continue
    return None


def geocode_place(raw_place, ranked_towns):
    """Resolve a driver log location to (city, jurisdiction)."""
    text = (raw_place or "Unknown").strip()
    words = {word.upper() for word in re.findall(r"\w+", text)}
    lower_text = text.lower()
    code_matches = [
        (text.partition(",")[0].strip(), code)
        for code in LOG_PROVINCE_CODES
        if code in words
    ]
    name_matches = (town for town in ranked_towns if town[0].lower() in lower_text)
    return code_matches[0] if code_matches else next(name_matches, (text, "Unknown"))


def station(address):
    """Extract (city, jurisdiction) from a receipt's station address."""
    upper_address = (address or "").upper()
    province_codes = [
        code for name, code in PROVINCE_NAMES.items() if name in upper_address
    ]
    province_codes += [
        word for word in re.findall(r"\w+", upper_address) if word in PROVINCES
    ]
    words = "".join(
        " " if char in ",-" else char for char in upper_address if not char.isdecimal()
    ).split()
    if province_codes and words[1:] and words[-1] in {*PROVINCE_NAMES, *PROVINCES}:
        words.pop()
    return words[-1][0] + words[-1][1:].lower() if words else None, next(
        iter(province_codes), None
    )


def parse_route_split(reply):
    """Parse the jurisdiction percentages in a model reply. Return None if it has no single-line JSON object."""
    candidates = filter(
        None,
        (extract_outermost_span(line, "{", "}") for line in (reply or "").split("\n")),
    )
    entries = parse_strict_json(next(candidates, None))
    if entries and not all(
        value is None or is_number(value) for value in entries.values()
    ):
        return {}
    return entries and {
        key: None if value is None else float(value) for key, value in entries.items()
    }


def parse_answer_blocks(response):
    """Map each OCR query alias to its answer block, or {} if unanswered. Return None for a malformed response."""
    parsed = parse_strict_json(response)
    if not isinstance(parsed, dict) or not isinstance(parsed.get("Blocks"), list):
        return None
    reversed_blocks = [
        block for block in reversed(parsed["Blocks"]) if isinstance(block, dict)
    ]

    def find_answer(alias):
        queries = (
            b
            for b in reversed_blocks
            if (b.get("BlockType"), b.get("Query")) == ("QUERY", {"Alias": alias})
        )
        relationships = [
            rel
            for rel in next(queries, {}).get("Relationships", [])
            if rel["Type"] == "ANSWER"
        ]
        ids = [block_id for rel in relationships for block_id in rel.get("Ids", [])]
        return next(
            (
                b
                for block_id in reversed(ids)
                for b in reversed_blocks
                if b.get("Id") == block_id
            ),
            {},
        )

    return {alias: find_answer(alias) for alias in ANSWER_COLUMNS}


def read_zip_members(content):
    """Return the contents of a zip archive by member name, or None if the archive is invalid."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return {name: archive.read(name) for name in archive.namelist()}
    except zipfile.BadZipFile:
        return None


def read_sheet(content):
    """Return (headers, rows) of a workbook's first sheet, or None if the workbook is unreadable.

    Assumes at most 26 columns and that cell styles 1 and 2 are date formats.
    """
    parts = read_zip_members(content) or {}
    if "xl/workbook.xml" not in parts:
        return None

    def find_elements(name, tag):
        return minidom.parseString(
            parts.get(f"xl/{name}", "<none/>")
        ).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            node.data
            for parent in element.getElementsByTagName(tag)
            for node in parent.childNodes
        )

    def parse_cell(cell):
        if cell.getAttribute("t"):
            return get_text(
                (
                    strings[int(get_text(cell, "v"))]
                    if cell.getAttribute("t") == "s"
                    else cell
                ),
                "t",
            )
        number = float(get_text(cell, "v"))
        return (
            str(date(1899, 12, 30) + timedelta(int(number)))
            if cell.getAttribute("s") in ("1", "2")
            else number
        )

    strings = find_elements("sharedStrings.xml", "si")
    sheet_rel_id = find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    (sheet_rel,) = (
        rel
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
        if rel.getAttribute("Id") == sheet_rel_id
    )
    cells = {
        cell.getAttribute("r"): parse_cell(cell)
        for cell in find_elements(sheet_rel.getAttribute("Target"), "c")
    }
    cells = {
        (int(address[1:]), address[0]): value
        for address, value in cells.items()
        if value != ""
    }
    columns = [
        (letter, header)
        for (row_no, letter), header in sorted(cells.items())
        if row_no == 1
    ]
    row_numbers = range(2, max(cells, default=(1,))[0] + 1)
    rows = [
        {
            f"raw_{header}": cells.get((row_no, letter))
            for letter, header in reversed(columns)
        }
        for row_no in row_numbers
    ]
    return [header for _, header in columns], rows
