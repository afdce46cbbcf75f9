"""Campaign file builders and a sequential reference parser for validating the Spark jobs."""

from __future__ import annotations

import csv
import html
import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import cached_property
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cellgauge.sources.schemas import KPI_SWITCHES, LABEL_COLUMNS, SETTING_COLUMNS
from tests.helpers import table

SHEET_COLUMNS = SETTING_COLUMNS + LABEL_COLUMNS + KPI_SWITCHES
IDENTIFIER_COLUMNS = ("user_id", "prospect_id", "external_id", "email")
EXCEL_EPOCH = date(1899, 12, 30)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def csv_bytes(
    rows: Sequence[Sequence], encoding: str = "utf-8", **dialect: Any
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode(encoding)


def template_bytes(rows: Sequence[Mapping]) -> bytes:
    columns = [
        name
        for name in {key: None for row in rows for key in row}
        if name not in ("campaign", "row_no")
    ]
    return csv_bytes([columns, *([row.get(name) for name in columns] for row in rows)])


def workbook_bytes(
    rows: Sequence[Sequence] | str, shared_strings: str = "", settings: str = ""
) -> bytes:
    """Build an XLSX workbook whose first sheet is not `sheet1.xml`. `rows` holds cell values or raw sheet XML."""

    def render_cell(address: str, value: Any) -> str:
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, date):
            return f'<c r="{address}" s="1"><v>{(value - EXCEL_EPOCH).days}</v></c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{html.escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    if not isinstance(rows, str):
        rows = "".join(
            f'<row r="{n}">{"".join(render_cell(f"{chr(65 + column)}{n}", value) for column, value in enumerate(row))}</row>'
            for n, row in enumerate(rows, start=1)
        )
    relationships = [
        ("worksheet", "/xl/worksheets/sheet2.xml"),
        ("worksheet", "worksheets/sheet1.xml"),
        ("styles", "styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    ]
    parts = {
        "workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{settings}<sheets>'
        '<sheet name="List" sheetId="2" r:id="rId1"/><sheet name="Notes" sheetId="1" r:id="rId2"/></sheets></workbook>',
        "_rels/workbook.xml.rels": "<Relationships>"
        + "".join(
            f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(relationships, 1)
        )
        + "</Relationships>",
        "styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="d/m/yy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        "worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def make_files_df(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    return table(
        spark,
        "campaign_files",
        [(path, datetime(2024, 1, 1), content) for path, content in files.items()],
    )


def write_files(root: Path, files: Mapping[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


class ReferenceDelivery:
    """Pure-Python reference implementation that computes the expected results for a set of campaign files."""

    def __init__(self, files: Mapping[str, bytes]):
        self.files = files
        self.campaigns = sorted({path.split("/")[0] for path in files})
        excluded_suffixes = ("_template.csv", "_template.xlsx", "_report_metrics.csv")
        self.lists = [
            path
            for path in files
            if path.endswith((".csv", ".xlsx", ".xls"))
            and not path.endswith(excluded_suffixes)
        ]

    @classmethod
    def of_snapshot(cls, folder: str) -> ReferenceDelivery:
        return cls(
            {
                row["path"]: row["content"]
                for row in pq.read_table(f"{folder}/campaign_files.parquet").to_pylist()
            }
        )

    def encoding(self, path: str) -> str | None:
        if not path.endswith(".csv"):
            return None
        return (
            "utf-8"
            if self.files[path].decode(errors="ignore").encode() == self.files[path]
            else "iso-8859-1"
        )

    def sheet(self, path: str) -> list[list[str]] | None:
        """Return a file's records, header first, or None if it is unreadable."""
        content = self.files[path]
        if path.endswith(".csv"):
            text = content.decode(
                "utf-8-sig" if self.encoding(path) == "utf-8" else "iso-8859-1"
            )
            return [
                record for record in csv.reader(io.StringIO(text, newline="")) if record
            ] or [[]]
        return (
            _parse_simple_workbook(content)
            if path.endswith(".xlsx") and zipfile.is_zipfile(io.BytesIO(content))
            else None
        )

    @cached_property
    def templates(self) -> list[dict]:
        rows = []
        for campaign in self.campaigns:
            paths = sorted(
                path for path in self.files if path.startswith(f"{campaign}/")
            )
            template_paths = [
                path
                for suffix in ("_template.csv", "_template.xlsx")
                for path in paths
                if path.endswith(suffix)
            ]
            header, *records = (
                self.sheet(template_paths[0]) if template_paths else None
            ) or [[]]
            for row_no, record in enumerate(filter(any, records), start=1):
                values = {
                    name: dict(zip(header, record)).get(name) or None
                    for name in SHEET_COLUMNS
                }
                rows.append(
                    {
                        "campaign": campaign,
                        "row_no": row_no,
                        "template_path": template_paths[0],
                        **values,
                    }
                )
        return rows

    def template_of(self, campaign: str) -> list[dict]:
        return [row for row in self.templates if row["campaign"] == campaign]

    def cell_of(self, path: str) -> tuple[str, str | None]:
        campaign = path.split("/")[0]
        file_name = path.split("/")[-1]
        targets = filter(
            None, (row["target_name"] for row in self.template_of(campaign))
        )
        return campaign, max(
            filter(file_name.startswith, targets), key=len, default=None
        )

    def identifier_columns(self, path: str) -> list[str]:
        aliases = {"internal_user_id": "user_id", "email_address": "email"}
        available_columns = {aliases.get(name, name) for name in self._header(path)}
        return [name for name in IDENTIFIER_COLUMNS if name in available_columns]

    def recipients(self, path: str) -> list[tuple]:
        header = self._header(path)

        def get_text(record: list[str], name: str) -> str | None:
            value = (
                (record + [""] * len(header))[header.index(name)]
                if name in header
                else ""
            )
            return value if value.strip(" ") else None

        def parse_id(record: list[str], *names: str) -> int | None:
            candidates = (
                (get_text(record, name) or "").strip(" ").removesuffix(".0")
                for name in names
            )
            return next(
                (
                    int(s)
                    for s in candidates
                    if s.isascii() and s.isdigit() and int(s) < 2**63
                ),
                None,
            )

        return [
            (
                parse_id(record, "user_id", "internal_user_id"),
                parse_id(record, "prospect_id"),
                get_text(record, "external_id"),
                get_text(record, "email") or get_text(record, "email_address"),
            )
            for record in (
                self.sheet(path)[1:] if self.identifier_columns(path) else []
            )
        ]

    def audience(self, campaign: str, users: Sequence[Mapping]) -> list[dict] | str:
        """Return a campaign's expected audience rows, or the failure status if it cannot be loaded."""
        template = self.template_of(campaign)
        short_name = (
            (template[0]["campaign_short_name"] or "").strip(" ").lower()
            if template
            else ""
        )
        target_by_path = {
            path: target
            for path in self.lists
            for folder, target in [self.cell_of(path)]
            if folder == campaign and target
        }
        if not short_name:
            return "no_template"
        if any(self.sheet(path) is None for path in target_by_path):
            return "unreadable_list"
        labels = {
            row["target_name"]: {name: row[name] for name in LABEL_COLUMNS}
            for row in reversed(template)
        }
        recipient_rows = [
            {
                "campaign": campaign,
                "audience_name": short_name,
                **labels[target],
                **dict(zip(IDENTIFIER_COLUMNS, recipient)),
            }
            for path, target in target_by_path.items()
            for recipient in self.recipients(path)
        ]
        join_key = next(
            (
                name
                for name in IDENTIFIER_COLUMNS
                if any(row[name] is not None for row in recipient_rows)
            ),
            None,
        )
        if join_key in (None, "user_id"):
            return recipient_rows if join_key else "no_identifier"
        user_ids_by_key: dict[Any, set] = {}
        for user in users:
            value = user[
                (
                    "internal_marketing_prospect_id"
                    if join_key == "prospect_id"
                    else join_key
                )
            ]
            if value is not None and user["internal_user_id"] is not None:
                user_ids_by_key.setdefault(value, set()).add(user["internal_user_id"])
        return [
            {**row, "user_id": user_id}
            for row in recipient_rows
            for user_id in user_ids_by_key.get(row[join_key], [None])
        ]

    def _header(self, path: str) -> list[str]:
        return [
            name.lower().replace(" ", "_") for name in (self.sheet(path) or [[]])[0]
        ]


def _parse_simple_workbook(content: bytes) -> list[list[str]]:
    """Parse the first sheet. Supports only the XLSX subset used by the test data and `workbook_bytes`."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="(?:/xl/)?([^"]+)"',
        parts["_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        r"<si><t[^>]*>([^<]*)", parts.get("sharedStrings.xml", "")
    )
    records = []
    for row in re.findall(r"<row [^>]*>(.*?)</row>", parts[sheet_path], re.DOTALL):
        record = [""] * 52
        for column_letters, attributes, inner_xml in re.findall(
            r'<c r="([A-Z]+)[0-9]+"([^>]*)>(.*?)</c>', row, re.DOTALL
        ):
            value = re.sub("<[^>]*>", "", inner_xml)
            match attributes.strip():
                case 't="s"':
                    value = shared_strings[int(value)]
                case 't="b"':
                    value = ("FALSE", "TRUE")[int(value)]
                case 's="1"':
                    value = str(EXCEL_EPOCH + timedelta(days=int(value)))
                case "":
                    value = value.removesuffix(".0")
            record[26 * (len(column_letters) - 1) + ord(column_letters[-1]) - 65] = (
                html.unescape(value)
            )
        records.append(record)
    return records[:1] + [record for record in records[1:] if any(record)]
