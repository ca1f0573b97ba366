"""Extract raw cell values from a single xlsx file. Type casting is left to Spark."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree

# Exceptions raised when reading a corrupt archive, a missing part or malformed XML.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OverflowError,
    RuntimeError,
    ValueError,
)
MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384
SUPPORTED_COMPRESSIONS = (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)

# The epoch of Excel's 1904 date system, as a serial number in the 1900 date system.
EPOCH_1904_OFFSET_DAYS = 1462

# The xlsx escape sequence for characters that XML cannot represent.
ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class Cell(NamedTuple):
    text: str | None
    is_number: bool


EMPTY_CELL = Cell(None, False)


class Workbook:
    """An open xlsx file. Opening or reading a corrupt file raises one of `READ_ERRORS`."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        if any(
            part.compress_type not in SUPPORTED_COMPRESSIONS
            for part in self._archive.infolist()
        ):
            raise zipfile.BadZipFile(
                "a part is packed in a way that the format does not allow"
            )
        if corrupt_part := self._archive.testzip():
            raise zipfile.BadZipFile(f"damaged part {corrupt_part}")
        workbook_path = dict(self._related("").values())["officeDocument"]
        relationships = self._related(workbook_path)
        self._sheets = {
            sheet.get("name"): relationships[
                {_strip_namespace(key): value for key, value in sheet.items()}["id"]
            ][1]
            for sheet in self._elements(workbook_path, "sheet")
        }
        strings_path = dict(relationships.values()).get("sharedStrings")
        self._strings = (
            [_extract_text(item) for item in self._elements(strings_path, "si")]
            if strings_path
            else []
        )
        self._counts_from_1904 = any(
            tag.get("date1904") in ("1", "true")
            for tag in self._elements(workbook_path, "workbookPr")
        )

    def has_sheet(self, title: str) -> bool:
        return title in self._sheets

    def as_date(self, cell: Cell) -> Cell:
        """Normalise a serial date to the 1900 date system. Non-numeric cells are returned unchanged."""
        return (
            Cell(str(float(cell.text) + EPOCH_1904_OFFSET_DAYS), True)
            if cell.is_number and self._counts_from_1904
            else cell
        )

    def rows(self, title: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield each row's number and its cells keyed by column number, skipping empty and error cells."""
        row_number = 0
        for row in self._elements(self._sheets[title], "row"):
            previous_row_number = row_number
            row_number = int(row.get("r", row_number + 1))
            if not previous_row_number < row_number <= MAX_SHEET_ROWS:
                raise ValueError(
                    f"row {row_number} cannot follow row {previous_row_number}"
                )
            column_number, cells = 0, {}
            for cell in row:
                column_number = (
                    _parse_column_number(cell.get("r", "")) or column_number + 1
                )
                if text := self._text(cell):
                    cells[column_number] = Cell(text, cell.get("t", "n") == "n")
            yield row_number, cells

    def _text(self, cell: ElementTree.Element) -> str | None:
        children = {_strip_namespace(child.tag): child for child in cell}
        raw_value = children["v"].text if "v" in children else None
        match cell.get("t"):
            case "e":
                return None
            case "b" if raw_value:
                return "FALSE" if raw_value in ("0", "false") else "TRUE"
            case "s" if raw_value:
                return self._strings[int(raw_value)]
            case "inlineStr" if "is" in children:
                return _extract_text(children["is"])
            case _:
                return raw_value

    def _elements(self, part_path: str, tag: str) -> Iterator[ElementTree.Element]:
        with self._archive.open(part_path) as stream:
            for _, element in ElementTree.iterparse(stream):
                if _strip_namespace(element.tag) == tag:
                    yield element
                    element.clear()

    def _related(self, part_path: str) -> dict[str, tuple[str, str]]:
        """Return a part's relationships as a mapping from relationship ID to (type, target path)."""
        folder, name = posixpath.split(part_path)
        return {
            relationship.get("Id"): (
                posixpath.basename(relationship.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(folder, relationship.attrib["Target"])
                ).lstrip("/"),
            )
            for relationship in self._elements(
                posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
            )
        }


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]


def _extract_text(element: ElementTree.Element) -> str:
    """Return the unescaped text of a plain or rich text string, excluding phonetic guides."""
    text = "".join(
        run.text or "" for run in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )
    return ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(cell_reference: str) -> int:
    letters = cell_reference.rstrip("0123456789")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**exponent
        for exponent, letter in enumerate(reversed(letters))
    )
