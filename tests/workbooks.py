"""Helpers for writing small Excel workbooks from raw XML."""

from collections.abc import Sequence
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_NAMESPACES = f'xmlns="{_SPREADSHEET_NS}" xmlns:x="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"'

# Cell style indices (0 is General): built-in date, custom datetime, built-in time, number with a unit suffix.
DATE, MOMENT, TIME, DAYS = 1, 2, 3, 4
_STYLES = """<numFmts>
    <numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/><numFmt numFmtId="165" formatCode='[Red]0 "days"'/>
</numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="21"/><xf numFmtId="165"/></cellXfs>"""


def make_inline_string_row(*values: str) -> str:
    """Return the XML for a row of inline string cells without cell references."""
    return (
        "<row>"
        + "".join(f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values)
        + "</row>"
    )


def write_workbook(
    path: Path,
    rows: Sequence[str],
    shared_strings: Sequence[str] = (),
    date1904: bool = False,
    more: Sequence[str] = (),
) -> None:
    """Write a workbook with ``rows`` in the first sheet and ``more`` (or a placeholder row if empty) in the second."""
    relationships = {
        "notes": ("worksheet", "worksheets/sheet1.xml"),
        "rows": ("worksheet", "/xl/worksheets/sheet2.xml"),
    }
    relationships |= {
        "texts": ("sharedStrings", "sharedStrings.xml"),
        "styles": ("styles", "styles.xml"),
    }
    sheets_xml = '<sheet name="Rows" sheetId="2" r:id="rows"/><sheet name="Notes" sheetId="1" r:id="notes"/>'
    relationship_elements = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    members = {
        "workbook.xml": (
            "workbook",
            f'<workbookPr date1904="{date1904:d}"/><sheets>{sheets_xml}</sheets>',
        ),
        "_rels/workbook.xml.rels": ("Relationships", "".join(relationship_elements)),
        "worksheets/sheet1.xml": (
            "worksheet",
            f"<sheetData>{''.join(more) or make_inline_string_row('note')}</sheetData>",
        ),
        "worksheets/sheet2.xml": (
            "worksheet",
            f"<sheetData>{''.join(rows)}</sheetData><rowBreaks/>",
        ),
        "sharedStrings.xml": ("sst", "".join(shared_strings)),
        "styles.xml": ("styleSheet", _STYLES),
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    with ZipFile(path, "w", ZIP_DEFLATED) as archive:
        for name, (root_tag, content) in members.items():
            archive.writestr(
                f"xl/{name}",
                f'<?xml version="1.0"?>\n<{root_tag} {_NAMESPACES}>{content}</{root_tag}>',
            )
