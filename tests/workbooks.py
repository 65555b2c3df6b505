"""Test helpers for inspecting and modifying XLSX files."""

import io
import zipfile
from xml.etree import ElementTree

from tillbook.sinks.xlsx import Formula


def read_cells(workbook: bytes) -> dict[str, float | str | Formula | None]:
    """Return the first sheet's cell values keyed by address, in stored order."""
    with zipfile.ZipFile(io.BytesIO(workbook)) as archive:
        sheet = ElementTree.fromstring(archive.read("xl/worksheets/sheet1.xml"))
    cells = {}
    for cell in sheet.iterfind(".//{*}c"):
        formula, number, text = (cell.findtext(f".//{{*}}{tag}") for tag in "fvt")
        cells[cell.get("r")] = (
            Formula(formula) if formula else float(number) if number else text
        )
    return cells


def replace_parts(workbook: bytes, parts: dict[str, str]) -> bytes:
    """Return a copy of the workbook with the given parts (ZIP entries) added or replaced."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for name, content in (
            {n: source.read(n) for n in source.namelist()} | parts
        ).items():
            target.writestr(name, content)
    return buffer.getvalue()
