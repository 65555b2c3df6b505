"""Populate cells in an XLSX template using only the standard library."""

import io
import itertools
import posixpath
import re
import zipfile
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from xml.dom import minidom
from xml.sax.saxutils import escape

SHEET_NAME = "REPORT"

# Sheets vary only in their days and app columns, so there are few distinct cell layouts to cache.
_MAX_CACHED_FRAMES = 128
_FASTEST_COMPRESSION = 1
_ILLEGAL_XML_CHARS = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f]")

_SCHEMAS = "http://schemas.openxmlformats.org"
_RELATION = f"{_SCHEMAS}/officeDocument/2006/relationships"
_PART_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
# OOXML parts of a workbook with one empty sheet.
_BLANK_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_SCHEMAS}/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Override PartName="/xl/workbook.xml" ContentType="{_PART_TYPE}.sheet.main+xml"/>
<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_PART_TYPE}.worksheet+xml"/>
</Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">
<Relationship Id="rId1" Type="{_RELATION}/officeDocument" Target="xl/workbook.xml"/>
</Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_SCHEMAS}/spreadsheetml/2006/main">
<sheets><sheet xmlns:r="{_RELATION}" name="{SHEET_NAME}" sheetId="1" r:id="rId1"/></sheets>
<calcPr/></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">
<Relationship Id="rId1" Type="{_RELATION}/worksheet" Target="worksheets/sheet1.xml"/>
</Relationships>""",
    "xl/worksheets/sheet1.xml": f"""<worksheet xmlns="{_SCHEMAS}/spreadsheetml/2006/main">
<sheetFormatPr defaultColWidth="14" defaultRowHeight="15"/><sheetData/></worksheet>""",
}


@dataclass(frozen=True)
class Formula:
    """A spreadsheet formula. Plain strings are never interpreted as formulas."""

    text: str


CellValue = float | str | Formula | None
Cells = Mapping[tuple[int, int], CellValue]


def cell_address(row: int, column: int) -> str:
    """Return a cell's address in A1 notation, such as ``AA4``."""
    letters = ""
    while column:
        column, remainder = divmod(column - 1, 26)
        letters = chr(ord("A") + remainder) + letters
    return f"{letters}{row}"


def build_zip_archive(
    files: Mapping[str, bytes], onto: bytes = b"", method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive with fixed timestamps, so the output is deterministic.

    If ``onto`` is given, append to that archive without recompressing its entries.
    """
    buffer = io.BytesIO(onto)
    with zipfile.ZipFile(buffer, "a" if onto else "w") as archive:
        for name, content in files.items():
            archive.writestr(
                zipfile.ZipInfo(name), content, method, _FASTEST_COMPRESSION
            )
    return buffer.getvalue()


class Template:
    """A workbook template whose sheet is parsed once, making repeated rendering cheap.

    Raises:
        KeyError: If the workbook has no such sheet.
    """

    def __init__(self, content: bytes, sheet_name: str = SHEET_NAME) -> None:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            parts = {name: archive.read(name) for name in archive.namelist()}
        parts = _force_recalculation_on_load(parts)
        self._sheet_part = _sheet_part(parts, sheet_name)
        sheet = minidom.parseString(parts.pop(self._sheet_part))
        self._other_parts = build_zip_archive(parts)
        self._frames: dict[tuple[tuple[int, int], ...], list[str]] = {}
        self._row_tags: dict[int, str] = {}
        self._cells: dict[tuple[int, int], str] = {}
        self._styles: dict[tuple[int, int], str] = {}

        (sheet_data,) = sheet.getElementsByTagName("sheetData")
        for row in sheet_data.getElementsByTagName("row"):
            row_number = int(row.getAttribute("r"))
            self._row_tags[row_number] = (
                row.cloneNode(False).toxml().removesuffix("/>") + ">"
            )
            for cell in row.getElementsByTagName("c"):
                position = (row_number, _column_number(cell.getAttribute("r")))
                self._cells[position], self._styles[position] = (
                    cell.toxml(),
                    cell.getAttribute("s"),
                )
        sheet_data.parentNode.replaceChild(sheet.createElement("sheetData"), sheet_data)
        self._head, _, self._tail = sheet.toxml().partition("<sheetData/>")

    @classmethod
    def blank(cls) -> "Template":
        """Create a template with one empty sheet."""
        return cls(
            build_zip_archive(
                {name: xml.encode() for name, xml in _BLANK_PARTS.items()}
            )
        )

    def filled(self, values: Cells) -> bytes:
        """Render the workbook with the given values, preserving formatting and other content."""
        positions = tuple(sorted(values))
        fragments = self._frames.get(positions)
        if fragments is None:
            if len(self._frames) >= _MAX_CACHED_FRAMES:
                self._frames.clear()
            fragments = self._frames[positions] = self._frame(positions)
        chunks = [""] * (len(fragments) + len(positions))
        chunks[::2] = fragments
        chunks[1::2] = [_cell_end(values[position]) for position in positions]
        return build_zip_archive(
            {self._sheet_part: "".join(chunks).encode()}, onto=self._other_parts
        )

    def _frame(self, value_positions: Iterable[tuple[int, int]]) -> list[str]:
        """Split the sheet's XML into the static fragments around the given cells' values."""
        # NUL is illegal in XML, so it is safe to use as a delimiter.
        cells = self._cells | {
            position: _cell_start(position, self._styles.get(position)) + "\0"
            for position in value_positions
        }
        chunks = [self._head, "<sheetData>"]
        for row, positions in itertools.groupby(
            sorted(cells), key=lambda position: position[0]
        ):
            row_tag = self._row_tags.get(row, f'<row r="{row}">')
            chunks += [row_tag, *(cells[position] for position in positions), "</row>"]
        chunks += ["</sheetData>", self._tail]
        return "".join(chunks).split("\0")


def _column_number(address: str) -> int:
    letters = address.rstrip("0123456789")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**i
        for i, letter in enumerate(reversed(letters))
    )


def _cell_start(position: tuple[int, int], style: str | None) -> str:
    return f'<c r="{cell_address(*position)}"' + (f' s="{style}"' if style else "")


def _cell_end(value: CellValue) -> str:
    if isinstance(value, Formula):
        return f"><f>{escape(value.text)}</f></c>"
    if isinstance(value, str):
        text = escape(_ILLEGAL_XML_CHARS.sub("", value))
        return f' t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    return "/>" if value is None else f"><v>{value!r}</v></c>"


def _sheet_part(parts: Mapping[str, bytes], sheet_name: str) -> str:
    def get_attribute_map(part: str, tag: str, key: str, value: str) -> dict[str, str]:
        elements = minidom.parseString(parts[part]).getElementsByTagName(tag)
        return {
            element.getAttribute(key): element.getAttribute(value)
            for element in elements
        }

    rel_id = get_attribute_map("xl/workbook.xml", "sheet", "name", "r:id")[sheet_name]
    target = get_attribute_map(
        "xl/_rels/workbook.xml.rels", "Relationship", "Id", "Target"
    )[rel_id]
    return posixpath.join("xl", target).lstrip("/")


def _force_recalculation_on_load(parts: dict[str, bytes]) -> dict[str, bytes]:
    """Force recalculation and drop the calculation chain, which may list overwritten formulas."""
    parts.pop("xl/calcChain.xml", None)
    for part_name in ("[Content_Types].xml", "xl/_rels/workbook.xml.rels"):
        parts[part_name] = re.sub(rb"<[^<>]*calcChain[^<>]*/>", b"", parts[part_name])
    workbook = minidom.parseString(parts["xl/workbook.xml"])
    for calc_properties in workbook.getElementsByTagName("calcPr"):
        calc_properties.setAttribute("fullCalcOnLoad", "1")
    return {**parts, "xl/workbook.xml": workbook.toxml("UTF-8")}
