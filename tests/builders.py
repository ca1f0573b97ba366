"""Builders for small test tables and workbooks. All data is synthetic."""

import io
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.schemas import PRODUCT, SALES
from tillstar.sources.landed import SCHEMAS

PARSERS = {
    "sale_ts": datetime.fromisoformat,
    "export_date": date.fromisoformat,
    "amount": Decimal,
}
SALES_HEADERS = [column.header for column in SALES.columns]
PRODUCT_HEADERS = [column.header for column in PRODUCT.columns]


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a landed table from partial rows.

    `row_id` defaults to the row number and other missing columns to null. Dates, timestamps and amounts may be strings.
    """
    records = [
        {"row_id": row_id}
        | {
            key: PARSERS[key](str(value)) if key in PARSERS else value
            for key, value in row.items()
            if value is not None
        }
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))


def make_dataframe(
    spark: SparkSession, name: str, columns: str, *rows: Sequence, **constants: object
) -> DataFrame:
    """Build a landed table as a DataFrame from tuples matching the space-separated `columns`."""
    records = [constants | dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(name, records), SCHEMAS[name])


def sales(
    spark: SparkSession, columns: str, *rows: Sequence, **constants: object
) -> DataFrame:
    return make_dataframe(spark, "sales_raw", columns, *rows, **constants)


def products(
    spark: SparkSession, columns: str, *rows: Sequence, **constants: object
) -> DataFrame:
    return make_dataframe(spark, "product_raw", columns, *rows, **constants)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first."""
    df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_by_row_id(df: DataFrame, column: str) -> list:
    return [value for _, value in rows_of(df, "row_id", column)]


def with_row_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Wrap `df` so that every scan adds its row count to the `rows_read` accumulator."""

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


class RawCell(str):
    """A cell's attributes and content as XML, such as `t="e"><v>#REF!</v>`."""


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]],
    shared_strings: bool = False,
    from_1904: bool = False,
) -> bytes:
    """Build an xlsx file in memory, omitting None cells and empty rows."""
    string_indices: dict[str, int] = {}

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if shared_strings:
            return f'<c r="{address}" t="s"><v>{string_indices.setdefault(value, len(string_indices))}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + i)}{row_number}", value)
            for i, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def render_relationships(targets: Sequence[tuple[str, str]]) -> str:
        elements = (
            f'<Relationship Id="r{n}" Type="{rel_ns}/{rel_type}" Target="{path}"/>'
            for n, (rel_type, path) in enumerate(targets)
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return (
            f'<Relationships xmlns="{package_ns}">{"".join(elements)}</Relationships>'
        )

    parts = {}
    for index, rows in enumerate(sheets.values()):
        body = "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, 1)
            if values
        )
        parts[f"xl/worksheets/part{index}.xml"] = (
            f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"
        )
    sheets_xml = "".join(
        f'<sheet name="{title}" sheetId="{n + 1}" r:id="r{n}"/>'
        for n, title in enumerate(sheets)
    )
    parts["xl/_rels/workbook.xml.rels"] = render_relationships(
        [
            *(("worksheet", f"/{path}") for path in parts),
            ("sharedStrings", "strings.xml"),
        ]
    )
    properties_xml = f'<workbookPr date1904="{int(from_1904)}"/>'
    parts["xl/workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{rel_ns}">{properties_xml}<sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/strings.xml"] = (
        f"<sst {main_xmlns}>{''.join(f'<si><t>{escape(text)}</t></si>' for text in string_indices)}</sst>"
    )
    parts["_rels/.rels"] = render_relationships([("officeDocument", "xl/workbook.xml")])

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(path), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
