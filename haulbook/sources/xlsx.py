"""Incrementally parse the first sheet of an .xlsx file (ECMA-376) using the standard library."""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# (text, numeric value); the numeric value is set only for cells stored as numbers.
Cell = tuple[str | None, float | None]
EMPTY_CELL: Cell = (None, None)

# (row number, non-empty cells keyed by column number)
NonEmptyRow = tuple[int, dict[int, Cell]]

# IDs of the standard's built-in date formats, excluding time-only formats.
_BUILT_IN_DATE_FORMATS = {
    *range(14, 18),
    22,
    *range(27, 32),
    *range(34, 37),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[(?![hs]+\])[^\]]*\]|[\\_*].', re.IGNORECASE)
# "m" means minutes rather than months if the format also includes hours or seconds.
_DATE_PLACEHOLDER = re.compile(r"[dy]|\A[^hs]*m[^hs]*\Z", re.IGNORECASE)
_ESCAPED_CHARACTERS = re.compile("(?:_x[0-9A-Fa-f]{4}_)+")

_MAX_ROWS = 2**20
_XML_CHUNK_BYTES = 2**18


def read_first_sheet(content: bytes) -> Iterator[NonEmptyRow]:
    """Yield the first sheet's non-empty rows in order. Raises during iteration if the file is corrupt."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = _parse_part(archive, "workbook.xml")
        relationships = _parse_part(archive, "_rels/workbook.xml.rels")
        sheet_rel_id = next(
            value
            for name, value in workbook.find("{*}sheets/{*}sheet").items()
            if name.endswith("}id")
        )
        strings_path, styles_path = (
            _find_relationship_target(archive, relationships, rel_type)
            for rel_type in ("sharedStrings", "styles")
        )
        reader = _CellReader(
            workbook,
            _iter_child_elements(archive, strings_path, "*") if strings_path else (),
            _parse_part(archive, styles_path) if styles_path else Element(""),
        )
        sheet_path, row_no = {
            rel.get("Id"): rel.get("Target") for rel in relationships
        }[sheet_rel_id], 0
        for row in _iter_child_elements(archive, sheet_path, "*/{*}sheetData"):
            prev_row_no, row_no = row_no, int(row.get("r", row_no + 1))
            if not prev_row_no < row_no <= _MAX_ROWS:
                raise ValueError(f"no sheet has a row {row_no} after row {prev_row_no}")
            if cells := reader.filled_cells(row):
                yield row_no, cells


class _CellReader:
    """Resolves cells against their workbook's shared strings, number formats and date system."""

    def __init__(
        self, workbook: Element, shared_strings: Iterable[Element], styles: Element
    ):
        namespace = workbook.tag.removesuffix("workbook")
        self._value, self._inline, self._text, self._run = (
            namespace + tag for tag in ("v", "is", "t", "r")
        )
        self._strings = [self._rich_text(entry) for entry in shared_strings]
        self._date_styles = _date_styles(styles)
        self._from_1904 = any(
            entry.get("date1904") in ("1", "true")
            for entry in workbook.iter(namespace + "workbookPr")
        )

    def filled_cells(self, row: Element) -> dict[int, Cell]:
        cells, col_no = {}, 0
        for element in row:
            col_no = _parse_column_number(element.get("r", "")) or col_no + 1
            if (cell := self.read(element))[0]:
                cells[col_no] = cell
        return cells

    def read(self, cell: Element) -> Cell:
        """Parse a cell into its text and numeric value.

        Formulas use their cached value, dates are formatted as ``yyyy-MM-dd``, and NaN or infinity is treated as empty.
        """
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(self._value)
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(self._inline))), None
        if not raw_value:
            return EMPTY_CELL
        match cell_type:
            case "n":
                if not math.isfinite(number := float(raw_value)):
                    return EMPTY_CELL
                if cell.get("s", "0") in self._date_styles and (
                    iso_date := self._day_of(number)
                ):
                    return iso_date, None
                return repr(number).removesuffix(".0"), number
            case "s":
                return self._strings[int(raw_value)], None
            case "b":
                return ("TRUE" if raw_value == "1" else "FALSE"), None
            case "d":
                return raw_value.partition("T")[0], None
        return _unescape(raw_value), None

    def _rich_text(self, entry: Element) -> str:
        return _unescape(
            "".join(
                [
                    element.findtext(self._text, "")
                    for element in (entry, *entry.findall(self._run))
                ]
            )
        )

    def _day_of(self, serial: float) -> str | None:
        """Convert an Excel serial date to an ISO date, or return None if it is out of range.

        The 1900 date system counts the nonexistent 29 February 1900 as day 60.
        """
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if 0 < serial < 60 else 30)
        )
        try:
            return (
                (epoch + timedelta(milliseconds=round(serial * 86_400_000)))
                .date()
                .isoformat()
            )
        except (OverflowError, ValueError):
            return None


def _unescape(text: str) -> str:
    """Decode escapes such as ``_x000D_``, which encode UTF-16 code units that XML cannot represent."""

    def decode(escapes: re.Match) -> str:
        return bytes.fromhex(re.sub("_x?", "", escapes[0])).decode(
            "utf-16-be", "replace"
        )

    return _ESCAPED_CHARACTERS.sub(decode, text) if "_x" in text else text


def _resolve_member_path(target: str) -> str:
    return posixpath.normpath(posixpath.join("/xl", target))[1:]


def _parse_part(archive: zipfile.ZipFile, target: str) -> Element:
    return ElementTree.fromstring(archive.read(_resolve_member_path(target)))


def _iter_child_elements(
    archive: zipfile.ZipFile, target: str, parent_path: str
) -> Iterator[Element]:
    """Stream the children of ``parent_path`` in an XML part, discarding yielded elements to limit memory use."""
    builder = ElementTree.TreeBuilder()
    root = builder.start("holder", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(_resolve_member_path(target)) as xml:
        while chunk := xml.read(_XML_CHUNK_BYTES):
            parser.feed(chunk)
            if (parent := root.find(parent_path)) is not None:
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from root.iterfind(f"{parent_path}/*")


def _find_relationship_target(
    archive: zipfile.ZipFile, relationships: Element, rel_type: str
) -> str | None:
    default_target = (
        f"{rel_type}.xml" if f"xl/{rel_type}.xml" in archive.namelist() else None
    )
    return next(
        (
            rel.get("Target")
            for rel in relationships
            if rel.get("Type", "").endswith(f"/{rel_type}")
        ),
        default_target,
    )


def _parse_column_number(cell_ref: str) -> int:
    col_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    return col_no


def _date_styles(styles: Element) -> set[str]:
    custom_formats = {
        entry.get("numFmtId"): entry.get("formatCode", "")
        for entry in styles.iterfind("{*}numFmts/{*}numFmt")
    }

    def is_date_format(format_id: str) -> bool:
        if format_id in custom_formats:
            return bool(
                _DATE_PLACEHOLDER.search(
                    _FORMAT_LITERALS.sub("", custom_formats[format_id])
                )
            )
        return int(format_id) in _BUILT_IN_DATE_FORMATS

    format_ids = (
        style.get("numFmtId", "0") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format(format_id)
    }
