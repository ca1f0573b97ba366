"""Synthetic landed tables with many ties, nulls, padded strings, duplicates and hot keys."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_arrow_table
from tillstar.functions.rules import STATUS_TYPES

DESIGN_CATEGORIES = {
    "A1": "Top",
    "A10": "Top",
    "B.2": "Coat",
    "C(3)": " Dress",
    "STRAßE": "Sock",
    "Z9": "Coat",
    "": "Top",
}
SKU_CODES = [
    f"{design}-{size}"
    for design in ("A1", "A10", "B.2", "STRAßE")
    for size in ("S", "M", "XL", "XXL")
]
SOLD_SKUS = [
    *SKU_CODES,
    "a1-s",
    "\tA1-M\xa0",
    "A1-XXXL",
    "A1-",
    "BX2-S",
    "C(3)-Ü",
    "C(3)-Ü",
    "A1-\U0001f4e6",
    "",
    " ",
    None,
]
STATUSES = [
    *(status for group in STATUS_TYPES.values() for status in group),
    "pending",
    "",
    None,
]
ADDRESSES = [
    *(
        f"{house_number} Elm Row, Ward 2, Brook, North, Land"
        for house_number in range(40)
    ),
    "1 ELM row,Ward 2,Brook,\nNorth,Land",
    "Brook, South, Land",
    "Brook, North,",
    "South,\xa0Land ",
    "Land",
    " ",
    "",
    None,
]
SALE_TIMESTAMPS = [
    *(
        f"2023-{month:02d}-{day}"
        for month in range(1, 13)
        for day in ("01", "15 12:30:00", "29 00:00:00")
        if (month, day[:2]) != (2, "29")
    ),
    "2022-11-20 08:00:00",
    "2022-12-31 23:59:59",
    "2023-03-12 02:30:00",
    "2023-10-02",
    "2023-10-03",
    "2023-12-02",
    "2023-12-31 12:00:00.250",
    "2024-01-01",
    "2024-01-01 12:00:00",
    None,
]
EXPORT_DATES = ["2024-01-08", "2024-02-05", "2024-02-26"]


def _generate_sale(rng: random.Random, num_orders: int, timestamps: list) -> dict:
    def skewed_choice(hot_key: object, other_values: list) -> object:
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_values)

    return {
        "order_id": skewed_choice(
            "O1", [None, "", "o1", *(f"O{i}" for i in range(num_orders))]
        ),
        "sale_ts": rng.choice(timestamps),
        "status": rng.choice(STATUSES),
        "sku": skewed_choice("A1-S", SOLD_SKUS),
        "qty": rng.choice([None, -4, 0, 1, 1, 2, 3]),
        "currency": rng.choice(["XTS", "XTS", "", "\xa0", None]),
        "amount": rng.choice(
            [
                None,
                "-3.00",
                "0",
                "0.70",
                "3.50",
                "3.50",
                "3.50",
                "10.50",
                "17.50",
                "350",
            ]
        ),
        "customer_id": skewed_choice(7, [None, 2**32 - 1, *range(num_orders // 3)]),
        "customer_type": rng.choice(["Retail", "Retail", "Member", "", None]),
        "address": skewed_choice("Brook, South, Land", ADDRESSES),
    }


def _generate_product(rng: random.Random) -> dict:
    design = rng.choice(list(DESIGN_CATEGORIES))
    return {
        "sku_code": rng.choice(
            [
                f"{design}-{rng.choice('SML')}",
                f"{design}-{rng.randrange(9)}XL",
                rng.choice(SOLD_SKUS),
                None,
            ]
        ),
        "design_no": design or rng.choice(["", None]),
        "category": rng.choice([DESIGN_CATEGORIES[design], "", None]),
        "color": rng.choice([None if design == "Z9" else "Weiß", ""]),
        "size": rng.choice(["S", "M", " m", "xxl", "Free", "\t", "", None]),
        "stock": rng.choice([None, -1, 0, 5, 40]),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    raw_sales = [_generate_sale(rng, 150, SALE_TIMESTAMPS) for _ in range(500)]
    raw_sales += rng.sample(raw_sales, 30)
    new_sales = [
        _generate_sale(
            rng,
            220,
            [*SALE_TIMESTAMPS[-8:], "2024-01-06", "2024-01-27", "2024-02-25 23:00:00"],
        )
        for _ in range(150)
    ]
    new_sales += rng.sample(raw_sales, 20) + [
        new_sales[0] | {"qty": 2**31},
        new_sales[1] | {"customer_id": -1, "qty": -(2**40)},
    ]
    sales_updates = [
        row | {"row_id": row_id, "export_date": rng.choice(EXPORT_DATES)}
        for row_id, row in enumerate(new_sales)
    ]
    sales_updates[2]["currency"] = "XTS "
    product_updates = [
        _generate_product(rng) | {"export_date": rng.choice(EXPORT_DATES)}
        for _ in range(40)
    ]
    product_updates[0] |= {"design_no": "A1", "color": " "}
    return {
        "sales_raw": raw_sales,
        "sales_updates": sales_updates + rng.sample(sales_updates, 15),
        "product_raw": [
            {"design_no": "C(3)"},
            *(_generate_product(rng) for _ in range(80)),
        ],
        "product_updates": product_updates,
    }


def write_tables(
    output_dir: Path, tables: dict[str, list[dict]], files: int = 3
) -> str:
    """Write each table as a Parquet directory, distributing rows round-robin so file order differs from row order."""
    for name, rows in tables.items():
        table = make_arrow_table(name, rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(files):
            part_table = (
                table.filter([i % files == part for i in range(len(table))])
                if rows
                else table
            )
            pq.write_table(
                part_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)
