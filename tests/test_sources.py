import csv
from datetime import datetime
from decimal import Decimal

import pytest

from tests.builders import (
    PRODUCT_HEADERS,
    SALES_HEADERS,
    RawCell,
    rows_of,
    make_workbook,
)
from tillstar.operators.relational import create_literal_table
from tillstar.plans.intake import LandingZone
from tillstar.queries.intake import csv_sales_ingest, workbook_intake_check
from tillstar.schemas import PRODUCT, SALES
from tillstar.sources.csv_sales import HEADER, parse_lines, read_lines
from tillstar.sources.landed import SCHEMAS, Landed
from tillstar.sources.workbooks import DecodedWorkbooks, validate_uploads, read_folder

SALE_ROW = [
    "O1",
    45292,
    "Pending",
    "A1-S",
    2,
    "XTS",
    9.5,
    4_000_000_000,
    "Retail",
    " Brook, North, Land\n",
]
PRODUCT_ROW = ["A1-S", "A1", "Top", "Red", "S", 3]
VALID_WORKBOOK = make_workbook(
    {
        "Product": [PRODUCT_HEADERS, PRODUCT_ROW],
        "Sales": [SALES_HEADERS, SALE_ROW, SALE_ROW],
    },
    shared_strings=True,
)


def uploads(spark, *contents):
    return create_literal_table(
        spark,
        [
            (workbook_id, "shop.xlsx", content)
            for workbook_id, content in enumerate(contents)
        ],
        SCHEMAS["workbooks"],
    )


@pytest.mark.parametrize(
    ("column", "cases"),
    [
        (
            "sale_ts",
            [
                (45292.5000058, datetime(2024, 1, 1, 12, 0, 1)),
                (45291.9999999, datetime(2024, 1, 1)),
                (59, datetime(1900, 2, 28)),
                (61, datetime(1900, 3, 1)),
                ("2023-02-28", datetime(2023, 2, 28)),
                ("2023-02-28 07:08:09", datetime(2023, 2, 28, 7, 8, 9)),
                *(
                    (invalid_value, None)
                    for invalid_value in (
                        60,
                        -1,
                        1e300,
                        "45292",
                        "2023-02-30",
                        "2023-2-3",
                        "2023-02-28\n",
                        "soon",
                    )
                ),
            ],
        ),
        (
            "qty",
            [
                (-3, -3),
                ("4", 4),
                (5.0, 5),
                (RawCell("><v>1E+3</v>"), 1000),
                (2.5, None),
                (2**63, None),
                (" 4", None),
                ("1e3", None),
            ],
        ),
        (
            "amount",
            [
                (0.125, Decimal("0.13")),
                ("-1.005", Decimal("-1.01")),
                (1e16, None),
                (RawCell('t="e"><v>#REF!</v>'), None),
            ],
        ),
        (
            "sku",
            [
                (" a\xa0", " a\xa0"),
                (17, "17"),
                ("", None),
                (None, None),
                ("a_x000D_b", "a\rb"),
                (RawCell('t="str"><f>A1</f><v>calculated</v>'), "calculated"),
                (
                    RawCell(
                        't="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>guide</t></rPh></is>'
                    ),
                    "rich",
                ),
            ],
        ),
    ],
)
def test_casts_cells_to_schema_type_or_null(spark, column, cases):
    column_index = SALES.names.index(column)
    rows = [
        [*SALE_ROW[:column_index], cell, *SALE_ROW[column_index + 1 :]]
        for cell, _ in cases
    ]
    decoded = DecodedWorkbooks(
        uploads(spark, make_workbook({"Sales": [SALES_HEADERS, *rows]}))
    )
    assert [
        value for _, value in rows_of(decoded.rows(SALES), "sheet_row", column)
    ] == [expected for _, expected in cases]


def test_boolean_cells_are_not_cast_to_numbers_or_dates(spark):
    rows = [
        [RawCell(f't="b"><v>{raw_value}</v>')] * len(SALES_HEADERS)
        for raw_value in (1, 0)
    ]
    decoded_df = DecodedWorkbooks(
        uploads(spark, make_workbook({"Sales": [SALES_HEADERS, *rows]}))
    ).rows(SALES)
    assert rows_of(decoded_df, "sku", "sale_ts", "qty", "amount", "customer_id") == [
        (text, None, None, None, None) for text in ("FALSE", "TRUE")
    ]


def test_large_sheet_is_ingested_atomically(spark):
    # The corrupt last row is synthetic.
    rows = [PRODUCT_HEADERS, *([f"A{i}"] for i in range(25_000))]
    contents = (
        make_workbook({"Product": sheet})
        for sheet in (rows, [*rows, [RawCell("><unclosed>")]])
    )
    decoded = DecodedWorkbooks(uploads(spark, *contents).coalesce(1), [PRODUCT])
    assert rows_of(decoded.rows(PRODUCT).groupBy("workbook_id").count()) == [
        (0, 25_000)
    ]
    assert rows_of(decoded.verdicts(), "verdict", "product_rows") == [
        ("ok", 25_000),
        ("unreadable", None),
    ]


def test_keeps_extra_columns_as_strings_without_name_collisions(spark):
    wider_sheet = [[*PRODUCT_HEADERS, "SKU", "SIZE", "Note"], [*PRODUCT_ROW, 7, "x"]]
    wider_workbook = make_workbook({"Sales": [SALES_HEADERS], "Product": wider_sheet})
    _, products_df = DecodedWorkbooks(
        uploads(spark, VALID_WORKBOOK, wider_workbook), further_columns=True
    ).combined()
    assert products_df.columns == ["row_id", *PRODUCT.names, "Note", "SIZE_", "SKU_"]
    assert [row[1:] for row in rows_of(products_df)] == [
        (*PRODUCT_ROW, None, None, None),
        (*PRODUCT_ROW, None, "x", "7"),
    ]


def test_reads_files_that_spark_treats_as_hidden(spark, tmp_path, capsys):
    folder = tmp_path / "100% shop"
    (folder / "_folder").mkdir(parents=True)
    files = {
        "_march 5%.xlsx": VALID_WORKBOOK,
        ".april.xlsx": VALID_WORKBOOK,
        "_empty.xlsx": b"",
        "may.xlsx": VALID_WORKBOOK,
    }
    for name, content in (files | {"_SUCCESS": b""}).items():
        (folder / name).write_bytes(content)
    files_df = read_folder(spark, str(folder))
    assert rows_of(files_df) == sorted(
        (f"file:{folder}/{name}", name, content) for name, content in files.items()
    )
    files_df.explain()
    assert "LocalTableScan" not in capsys.readouterr().out


def test_parses_serial_dates_in_1904_date_system(spark):
    content = make_workbook(
        {"Sales": [SALES_HEADERS, ["O1", 43830], ["O2", "2024-01-01"], ["O3"]]},
        from_1904=True,
    )
    actual = rows_of(DecodedWorkbooks(uploads(spark, content)).rows(SALES), "sale_ts")
    assert actual == [(None,), (datetime(2024, 1, 1),), (datetime(2024, 1, 1),)]


def test_single_byte_corruption_does_not_fail_job(spark):
    # The corrupt files are synthetic.
    corrupt_files = [
        VALID_WORKBOOK[:offset] + bytes([value]) + VALID_WORKBOOK[offset + 1 :]
        for offset in range(len(VALID_WORKBOOK))
        for value in (12, 255)
    ]
    assert validate_uploads(uploads(spark, *corrupt_files)).count() == len(
        corrupt_files
    )


def test_matches_headers_in_any_order_and_preserves_row_numbers(spark):
    headers = ["Size", "Remark", "Color", "Category", "Size", "Design No.", "SKU Code"]
    sheet = [
        headers,
        ["S", None, "Red", "Top", "ignored", "A1", "A1-S"],
        [],
        [""],
        [None, "only a remark"],
    ]
    assert rows_of(
        DecodedWorkbooks(
            uploads(spark, make_workbook({"Notes": [], "Product": sheet}))
        ).rows(PRODUCT)
    ) == [
        (0, 2, "A1-S", "A1", "Top", "Red", "S", None),
        (0, 5, None, None, None, None, None, None),
    ]


def test_returns_validation_result_for_every_upload(spark):
    # The corrupt files are synthetic.
    contents = [
        VALID_WORKBOOK,
        VALID_WORKBOOK[:-40],
        b"",
        VALID_WORKBOOK[:90] + bytes(8) + VALID_WORKBOOK[98:],
        make_workbook(
            {
                "Sales": [SALES_HEADERS, [RawCell("><unclosed>")]],
                "Product": [PRODUCT_HEADERS],
            }
        ),
        make_workbook({"Sales": [SALES_HEADERS[1:]], "product": [PRODUCT_HEADERS]}),
        make_workbook({"Sales": [[], SALES_HEADERS], "Product": [PRODUCT_HEADERS]}),
        make_workbook({"Sales": [SALES_HEADERS], "Product": [PRODUCT_HEADERS[:-1]]}),
        VALID_WORKBOOK,
        b"",
    ]
    assert [
        row[2:] for row in rows_of(validate_uploads(uploads(spark, *contents)))
    ] == [
        ("ok", 2, 1, None),
        *[("unreadable", None, None, None)] * 4,
        ("missing_sheet", None, None, None),
        ("missing_column", None, None, None),
        ("ok", 0, 0, None),
        ("ok", 2, 1, 0),
        ("unreadable", None, None, 2),
    ]


def test_folder_ingestion_quarantines_unreadable_files(spark, tmp_path):
    folder = tmp_path / "shop uploads"
    folder.mkdir()
    for name, content in {
        "a 100% é+.xlsx": VALID_WORKBOOK,
        "b empty.xlsx": b"",
        "c.xlsx": b"not a workbook",
    }.items():
        (folder / name).write_bytes(content)
    landing = LandingZone(spark, str(tmp_path / "landed"))
    landing.ingest_sheet(read_folder(spark, str(folder)), SALES)
    expected_row = ("O1", datetime(2024, 1, 1), *SALE_ROW[2:])
    assert rows_of(landing.accepted.read(), "sheet_row", *SALES.names) == [
        (2, *expected_row),
        (3, *expected_row),
    ]
    assert rows_of(landing.quarantine.read(), "file_name", "reason") == [
        ("b empty.xlsx", "unreadable"),
        ("c.xlsx", "unreadable"),
    ]


def test_intake_log_lists_every_sample_upload(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    log_df = workbook_intake_check(spark, data_dir)
    assert rows_of(log_df, "workbook_id", "file_name") == rows_of(
        Landed(spark, data_dir).table("workbooks").drop("content")
    )


def test_reports_first_validation_error_per_csv_line(spark):
    # The invalid lines are synthetic.
    cases = {
        ",,,,,,,,,": None,
        'O1,"2023-01-31 23:59:59",,"","-0",,-1.5,007,,"'
        + 'note "" ,' * 20_000
        + '"': None,
        ",,,,,,,,": "malformed",
        ",,,,,,,,,,": "malformed",
        ',,,,,,,,,"cut short': "malformed",
        ',,,,,,,,,6" heel': "malformed",
        ',,,,,,,,, "padded"': "malformed",
        ",2023-02-29,,,x,,,,,": "bad_date",
        ",2023-01-01 24:00:00,,,,,,,,": "bad_date",
        ",,,,1.0,,x,,,": "bad_qty",
        f",,,,{'9' * 19},,,,,": "bad_qty",
        ",,,,,,1.234,x,,": "bad_amount",
        ",,,,,,, 5,,": "bad_customer_id",
    }
    lines_df = create_literal_table(
        spark,
        [
            (line_id, "till.csv", line)
            for line_id, line in enumerate([HEADER, "", *cases])
        ],
        SCHEMAS["csv_lines"],
    )
    parsed = rows_of(parse_lines(lines_df), "line_id", "problem", *SALES.names)
    assert [row[1] for row in parsed] == list(cases.values())
    assert parsed.pop(1)[2:] == (
        "O1",
        datetime(2023, 1, 31, 23, 59, 59),
        None,
        None,
        0,
        None,
        -1.5,
        7,
        None,
        'note " ,' * 20_000,
    )
    assert {value for row in parsed for value in row[2:]} == {None}


def test_valid_sample_lines_match_stdlib_csv_reader(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    lines = {
        line_id: line
        for line_id, _, line in Landed(spark, data_dir).table("csv_lines").collect()
        if line not in ("", HEADER)
    }
    ingested_rows = rows_of(csv_sales_ingest(spark, data_dir))
    assert [row[0] for row in ingested_rows] == sorted(lines)
    valid_rows = [row for row in ingested_rows if not row[1]]
    assert len(valid_rows) > 0.9 * len(ingested_rows)
    parsers = (str, datetime.fromisoformat, str, str, int, str, Decimal, int, str, str)
    for line_id, _, *values in valid_rows:
        fields = next(csv.reader([lines[line_id]]))
        assert values == [
            parse(field) if field else None
            for parse, field in zip(parsers, fields, strict=True)
        ]


def test_preserves_line_order_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(f"line {i}" for i in range(60)))
    assert rows_of(read_lines(spark, str(tmp_path))) == [
        (1 + i, ("a.csv", "b.csv")[i // 60], f"line {i % 60}") for i in range(120)
    ]
