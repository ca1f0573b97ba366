"""Read folders of xlsx workbooks. Files are decoded in parallel, and an invalid file never fails the job.

An uploads DataFrame has the columns `workbook_id`, `file_name` and `content`. The ID can be of any orderable type.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    lit,
    map_keys,
    sha2,
    substring_index,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.files import SharedPath, resolve_uri_on_executor
from tillstar.functions import alias_columns
from tillstar.functions.parsing import (
    full_match_or_null,
    parse_serial_timestamp,
    parse_text_timestamp,
    parse_integer,
)
from tillstar.functions.rules import first_match
from tillstar.operators.ordering import with_row_number
from tillstar.operators.relational import join_lookup
from tillstar.schemas import PRODUCT, SALES, SchemaError, Sheet
from tillstar.scratch import materialize
from tillstar.sources import UNLIMITED_FILE_AGE
from tillstar.sources.xlsx import (
    MAX_SHEET_COLUMNS,
    MAX_SHEET_ROWS,
    EMPTY_CELL,
    READ_ERRORS,
    Workbook,
)

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
DECODED_SCHEMA = (
    "sheet string, problem string, row_count bigint, sheet_row int, texts array<string>, numbers array<boolean>, "
    "further map<string, string>"
)

# Sheet validation errors, in descending order of severity.
ERROR_CODES = UNREADABLE, MISSING_SHEET, MISSING_COLUMN = (
    "unreadable",
    "missing_sheet",
    "missing_column",
)

PLAIN_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
BATCH_ROWS, WAITING_BATCHES = 10_000, 100

# Checksum files, job markers and in-progress copies are not treated as uploads.
HADOOP_INTERNAL_FILE_PATTERN = re.compile(r"\..*\.crc|_SUCCESS|.*\._COPYING_")
# Columns added during the load, which a sheet's extra columns must not collide with.
RESERVED_COLUMNS = (
    "row_id",
    "export_date",
    "sku",
    "days_since_last_sale",
    "fsn_status",
    "rejected_column",
    "load",
)

WorkbookIdExtractor = Callable[[Column], Column]


def by_path(path: Column) -> Column:
    """Use the file path as the default `workbook_id`, so a folder's files sort by name."""
    return path


def read_folder(
    spark: SparkSession, folder: str, id_extractor: WorkbookIdExtractor = by_path
) -> DataFrame:
    """Read every file in a folder as an upload. `id_extractor` derives the `workbook_id` from the file path."""
    files_df = spark.read.format("binaryFile").schema(FILE_SCHEMA).load(folder)
    return _to_uploads(files_df, id_extractor).unionByName(
        list_skipped_uploads(spark, folder, id_extractor)
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    id_extractor: WorkbookIdExtractor = by_path,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Read a folder as a stream of uploads. Use `list_skipped_uploads` for empty and hidden files."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    return _to_uploads(
        reader.option("maxFileAge", UNLIMITED_FILE_AGE).load(folder), id_extractor
    )


def list_skipped_uploads(
    spark: SparkSession, folder: str, id_extractor: WorkbookIdExtractor = by_path
) -> DataFrame:
    """Return the uploads that Spark's file scans skip: zero-length files and files named `_*` or `.*`.

    A single task lists the folder and emits only the matching paths. Their contents are then read in parallel.
    """
    uri = SharedPath(spark, folder).uri()

    def list_skipped_paths(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_uri_on_executor(uri)
        if filesystem.get_file_info(path).type == fs.FileType.Directory:
            files = filter(_is_skipped, filesystem.get_file_info(fs.FileSelector(path)))
            yield pa.record_batch(
                {
                    "path": pa.array(
                        (f"{uri}/{file.base_name}" for file in files), pa.string()
                    )
                }
            )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_uri in (
            file_uri for batch in batches for file_uri in batch["path"].to_pylist()
        ):
            filesystem, path = resolve_uri_on_executor(file_uri)
            with filesystem.open_input_file(path) as stream:
                yield pa.record_batch({"path": [file_uri], "content": [stream.read()]})

    paths_df = (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_skipped_paths, "path string")
        .repartition("path")
    )
    return _to_uploads(
        paths_df.mapInArrow(read_files, "path string, content binary"), id_extractor
    )


def _is_skipped(file: fs.FileInfo) -> bool:
    is_hadoop_file = HADOOP_INTERNAL_FILE_PATTERN.fullmatch(file.base_name)
    return (
        file.is_file
        and not is_hadoop_file
        and (file.size == 0 or file.base_name.startswith(("_", ".")))
    )


def _to_uploads(files_df: DataFrame, id_extractor: WorkbookIdExtractor) -> DataFrame:
    path = col("path")
    return files_df.select(
        *alias_columns(
            workbook_id=id_extractor(path), file_name=substring_index(path, "/", -1)
        ),
        "content",
    )


def with_digest(uploads_df: DataFrame) -> DataFrame:
    """Add a SHA-256 `digest` column, so byte-identical files can be detected without shuffling their content."""
    return uploads_df.withColumn("digest", sha2("content", 256))


class DecodedWorkbooks:
    """The requested sheets of a set of uploads. Each file is decoded once, however many of the outputs are used.

    If `further_columns` is set, `combined` also includes columns that are not declared in the sheet schemas.
    """

    def __init__(
        self,
        uploads_df: DataFrame,
        sheets: Sequence[Sheet] = (SALES, PRODUCT),
        keep: Callable = materialize,
        further_columns: bool = False,
    ):
        uploads_df = with_digest(uploads_df).select(
            "workbook_id", "file_name", "digest", "content"
        )
        schema = StructType(
            [
                *uploads_df.drop("content").schema.toNullable(),
                *DataType.fromDDL(DECODED_SCHEMA),
            ]
        )
        decode = partial(
            _decode_workbooks,
            sheets=sheets,
            schema=to_arrow_schema(schema),
            further_columns=further_columns,
        )
        self.sheets = sheets
        self.further_columns = further_columns
        self.records = keep(uploads_df.mapInArrow(decode, schema))

    def rows(self, sheet: Sheet) -> DataFrame:
        """Return the typed, non-empty rows of a sheet, keyed by `workbook_id` and `sheet_row`."""
        raw_rows_df = self.records.where(
            (col("sheet") == sheet.title) & col("sheet_row").isNotNull()
        )
        return raw_rows_df.select(
            "workbook_id", "sheet_row", *_build_declared_columns(sheet)
        )

    def verdicts(self) -> DataFrame:
        """Return each upload's `digest`, `verdict` ('ok' or an error code) and, if valid, row count per sheet."""
        verdict = first_match(
            ((bool_or(col("problem") == code), code) for code in ERROR_CODES), "ok"
        )
        row_counts = {}
        for sheet in self.sheets:
            row_count = F.max(when(col("sheet") == sheet.title, col("row_count")))
            row_counts[f"{sheet.title.lower()}_rows"] = when(verdict == "ok", row_count)
        summaries_df = self.records.where(col("sheet_row").isNull())
        return summaries_df.groupBy("workbook_id", "file_name", "digest").agg(
            *alias_columns(verdict=verdict, **row_counts)
        )

    def rejects(self) -> DataFrame:
        """Return the uploads that failed validation, each with its rejection `reason`."""
        invalid_df = self.verdicts().where("verdict != 'ok'")
        return invalid_df.select(
            "workbook_id", "file_name", col("verdict").alias("reason")
        )

    def combined(self) -> list[DataFrame]:
        """Combine the fully valid uploads into one DataFrame per sheet, with a `row_id` in file and row order."""
        valid_df = with_row_number(
            self.verdicts().where("verdict = 'ok'").select("workbook_id"),
            "file_number",
            ["workbook_id"],
        )
        row_id = ((col("file_number") - 1) * MAX_SHEET_ROWS + col("sheet_row")).alias(
            "row_id"
        )
        sheet_dfs = []
        for sheet in self.sheets:
            records_df = join_lookup(
                self.records.where(col("sheet") == sheet.title),
                valid_df,
                "workbook_id",
                "inner",
            )
            extra_columns = (
                _build_extra_columns(sheet, records_df.where("sheet_row is null"))
                if self.further_columns
                else []
            )
            sheet_dfs.append(
                records_df.where("sheet_row is not null").select(
                    row_id, *_build_declared_columns(sheet), *extra_columns
                )
            )
        return sheet_dfs


def validate_uploads(uploads_df: DataFrame) -> DataFrame:
    """Validate both sheets of each upload. For duplicates, `duplicate_of` is the ID of the first identical upload."""
    validation_df = DecodedWorkbooks(uploads_df).verdicts()
    originals_df = validation_df.groupBy("digest").agg(
        F.min("workbook_id").alias("original")
    )
    duplicate_of = when(col("original") < col("workbook_id"), col("original"))
    return (
        join_lookup(validation_df, originals_df, "digest")
        .withColumn("duplicate_of", duplicate_of)
        .drop("digest", "original")
    )


def _build_declared_columns(sheet: Sheet) -> list[Column]:
    return [
        _cast_cell(index, column.type).alias(column.name)
        for index, column in enumerate(sheet.columns)
    ]


def _build_extra_columns(sheet: Sheet, summaries_df: DataFrame) -> list[Column]:
    """Build a string column named after each undeclared header, appending '_' until the name is unique."""
    headers = (
        summaries_df.select(explode(map_keys("further")))
        .distinct()
        .limit(MAX_SHEET_COLUMNS + 1)
        .collect()
    )
    if len(headers) > MAX_SHEET_COLUMNS:
        raise SchemaError(
            f"the {sheet.title} sheets have more different headers than one sheet could hold"
        )
    used_names = {*sheet.names, *RESERVED_COLUMNS}
    columns = []
    for (header,) in sorted(headers):
        name = header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(try_element_at("further", lit(header)).alias(name))
    return columns


def _cast_cell(index: int, data_type: DataType) -> Column:
    text = col("texts")[index]
    is_number = col("numbers")[index]
    numeric_text = when(is_number, text).otherwise(
        full_match_or_null(text, PLAIN_NUMBER_PATTERN)
    )
    match data_type:
        case TimestampNTZType():
            return when(
                is_number, parse_serial_timestamp(text.try_cast("double"))
            ).otherwise(parse_text_timestamp(text))
        case IntegralType():
            return parse_integer(numeric_text, data_type)
        case DecimalType():
            return numeric_text.try_cast(data_type)
        case _:
            return text


def _decode_workbooks(
    batches: Iterator[pa.RecordBatch],
    sheets: Sequence[Sheet],
    schema: pa.Schema,
    further_columns: bool,
) -> Iterator[pa.RecordBatch]:
    """Decode each sheet of each upload into one record per row, plus a summary record with a null `sheet_row`."""
    buffer = []
    for upload in (upload for batch in batches for upload in batch.to_pylist()):
        try:
            workbook = Workbook(upload.pop("content"))
            records = (
                row
                for sheet in sheets
                for row in _iter_sheet_records(workbook, sheet, upload, further_columns)
            )
            # Convert rows to Arrow as they are read, but buffer them until the whole file has been read without error.
            buffer += [
                pa.RecordBatch.from_pylist(rows, schema)
                for rows in batched(records, BATCH_ROWS)
            ]
        except READ_ERRORS:
            summaries = [
                upload | {"sheet": sheet.title, "problem": UNREADABLE}
                for sheet in sheets
            ]
            buffer.append(pa.RecordBatch.from_pylist(summaries, schema))
        if len(buffer) >= WAITING_BATCHES or sum(map(len, buffer)) >= BATCH_ROWS:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches(
                BATCH_ROWS
            )
            buffer = []
    yield from buffer


def _iter_sheet_records(
    workbook: Workbook, sheet: Sheet, upload: dict, further_columns: bool
) -> Iterator[dict]:
    """Yield a sheet's rows with cells in schema order, followed by a summary record with the error code, if any."""
    summary = upload | {"sheet": sheet.title, "row_count": 0}
    if not workbook.has_sheet(sheet.title):
        yield summary | {"problem": MISSING_SHEET}
        return
    rows = (
        (row_number, cells) for row_number, cells in workbook.rows(sheet.title) if cells
    )
    first_row_number, first_cells = next(rows, (1, {}))
    header_positions = {
        cell.text: position
        for position, cell in sorted(first_cells.items(), reverse=True)
        if first_row_number == 1
    }
    if any(
        column.required and column.header not in header_positions
        for column in sheet.columns
    ):
        # Consume the remaining rows, because corruption later in the sheet takes precedence over a missing column.
        yield summary | {"problem": MISSING_COLUMN, "row_count": sum(1 for _ in rows)}
        return

    positions = [header_positions.pop(column.header, None) for column in sheet.columns]
    extra_positions = header_positions if further_columns else {}
    date_flags = [isinstance(column.type, TimestampNTZType) for column in sheet.columns]
    for row_number, cells in rows:
        summary["row_count"] += 1
        declared_cells = zip(
            (cells.get(position, EMPTY_CELL) for position in positions),
            date_flags,
            strict=True,
        )
        texts, numeric_flags = zip(
            *(
                workbook.as_date(cell) if is_date else cell
                for cell, is_date in declared_cells
            ),
            strict=True,
        )
        yield {
            "workbook_id": upload["workbook_id"],
            "sheet": sheet.title,
            "sheet_row": row_number,
            "texts": texts,
            "numbers": numeric_flags,
            "further": {
                header: cells[position].text
                for header, position in extra_positions.items()
                if position in cells
            },
        }
    yield summary | {"further": dict.fromkeys(extra_positions)}
