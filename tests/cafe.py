"""Builders for two small cafe datasets, one clean and one messy. All rows, including invalid ones, are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import INPUT_SCHEMAS

parse_timestamp = datetime.fromisoformat
on = date.fromisoformat


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet and return the directory. Tables missing from `tables` are written empty."""
    for name, ddl in INPUT_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_clean_dataset(output_dir: Path) -> str:
    """Write a dataset with three orders in two different months. The last order has no items."""
    return write_tables(
        output_dir,
        {
            "raw_customers": [
                ("c1", "Ada", on("2024-06-01")),
                ("c2", "Bo", on("2024-06-01")),
            ],
            "raw_stores": [
                ("s1", "Harbour", parse_timestamp("2020-03-04 09:30"), Decimal("0.06"))
            ],
            "raw_products": [
                ("F1", "toastie", "food", 1099, "cheese, tomato"),
                ("B1", "latte", "beverage", 450, None),
                ("X1", "mug", None, 800, None),
            ],
            "raw_supplies": [
                ("u1", "bag", 33, False, "F1"),
                ("u2", "bread", 120, True, "F1"),
                ("u3", "milk", 52, True, "B1"),
            ],
            "raw_orders": [
                (
                    "o1",
                    "s1",
                    "c1",
                    parse_timestamp("2024-06-30 08:00"),
                    2648,
                    159,
                    2807,
                    on("2024-06-30"),
                ),
                (
                    "o2",
                    "s1",
                    "c2",
                    parse_timestamp("2024-09-01 23:59:59"),
                    800,
                    48,
                    848,
                    on("2024-09-01"),
                ),
                (
                    "o3",
                    "s1",
                    "c1",
                    parse_timestamp("2024-09-03 12:00"),
                    0,
                    0,
                    0,
                    on("2024-09-03"),
                ),
            ],
            "raw_items": [
                ("i1", "o1", "F1", on("2024-06-30")),
                ("i2", "o1", "F1", on("2024-06-30")),
                ("i3", "o1", "B1", on("2024-06-30")),
                ("i4", "o2", "X1", on("2024-09-01")),
                ("i5", "o2", "ZZ", on("2024-09-01")),
            ],
        },
    )


_PRODUCTS = [
    ("F1", "toastie", "food", 1000, "cheese"),
    ("F1", "toastie", "food", 1000, "cheese"),
    ("F2", "pie", "food", 1200, None),
    ("F2", "pie", "Food", 1200, None),
    ("F3", "toastie", "food", 900, "shares a name"),
    ("F4", "soup", "food", None, "no price"),
    ("F5", "wrap", "food", 1000, "costs the same as the toastie"),
    ("B1", "caf\u00e9", "beverage", 400, "composed accent"),
    ("B2", "cafe\u0301", "beverage", 400, "combining accent"),
    ("B3", "tea ", "beverage", 0, "trailing space"),
    (
        "B4",
        "\U0001f964",
        "beverage",
        650,
        "sorts after the next by code point, before it in UTF-16",
    ),
    ("B5", "\uff43ola", " beverage", 650, None),
    ("X1", "", None, 2500, "empty name"),
    ("X2", None, "merchandise", 700, "no name"),
    (None, "ghost", "food", 500, "no sku"),
    ("U1", "never sold", "food", 1100, None),
]

# Timestamps near month boundaries, load cutoffs and DST transitions in New York and Sydney.
_EDGE_CASE_TIMESTAMPS = [
    "2000-01-01 00:00",
    "2024-03-10 02:30",
    "2024-04-06 15:30",
    "2024-04-06 16:15",
    "2024-06-30 23:59:59.999999",
    "2024-09-01 00:00",
    "2024-09-05 23:59:59.999999",
    "2024-09-06 00:00",
    "2024-10-01 00:00",
    "2024-10-02 23:59:59.999999",
    "2024-10-03 00:00",
    "2024-10-05 16:00",
    "2024-11-03 01:30",
]

_ORDER_HEADER = "id,store_id,customer,ordered_at,subtotal,tax_paid,order_total"
CSV_FILES = {
    ("good.csv", "raw_orders"): [
        _ORDER_HEADER + "\r",
        "a,s,c,2024-03-10T02:30:00,+100,-0,9223372036854775807\r",
        "\r",
        ',"",,2024-02-29T23:59:59.999999,,"7",-9223372036854775808',
        ',"",,2024-02-29T23:59:59.999999,,"7",-9223372036854775808',
    ],
    ("values.csv", "raw_orders"): [
        _ORDER_HEADER,
        "a,s,c,2024-01-01T10:00:00,1,1,2",
        "a,s,c,2023-02-29T10:00:00,1,1,2",
        "a,s,c,2024-01-01 10:00:00,1,1,2",
        "a,s,c,2024-01-01T24:00:00,1,1,2",
        "a,s,c,2024-01-01T10:00:00, 1,1.0,2",
        "a,s,c,2024-01-01T10:00:00,1,1,9223372036854775808",
    ],
    ("renamed.csv", "raw_orders"): [
        _ORDER_HEADER.replace("customer", "guest"),
        "a,s,c,,1,1,2",
    ],
    ("menu.csv", "raw_products"): [
        'sku,"name",type,price,description',
        'P1,"tea, ""large"" ",beverage ,300,C:\\new\\',
        'P2,\U0001f950,,,"""' + 'long, "" ' * 3000 + '"',
        "P3,a\rb, ,1,c\r\r",
    ],
    ("quotes.csv", "raw_customers"): [
        "id,name",
        'a,"open',
        'b,5" pan',
        'c,"x"y',
        "d",
        "e,f,g",
        " ",
        "h,ok",
    ],
    ("rates.csv", "raw_stores"): [
        "id,name,opened_at,tax_rate",
        "a,b,,0.0775",
        "a,b,,-099.99990",
        "a,b,,7",
        "a,b,,100",
        "a,b,,0.00001",
        "a,b,,1e-2",
    ],
    ("flags.csv", "raw_supplies"): [
        "id,name,cost,perishable,sku",
        "a,b,1,tRuE,c",
        "a,b,2,FALSE,c",
        "a,b,3,,c",
    ],
    ("maybe.csv", "raw_supplies"): [
        "id,name,cost,perishable,sku",
        "a,b,1,yes,c",
        "a,b,1,1,c",
    ],
    ("header_only.csv", "raw_items"): ["id,order_id,sku"],
    ("blank.csv", "raw_items"): ["", "\r"],
    ("other.csv", "raw_weather"): ["day,,rain", "1,,2.50"],
}


def write_messy_dataset(output_dir: Path) -> str:
    """Write 18 months of sales data with nulls, duplicates, orphaned records and late-arriving rows.

    One order holds a third of the items to simulate data skew.
    """
    rng = random.Random(7)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def generate_timestamp():
        if rng.random() < 0.2:
            return parse_timestamp(rng.choice(_EDGE_CASE_TIMESTAMPS))
        return parse_timestamp("2023-07-01") + timedelta(
            minutes=rng.randrange(540 * 24 * 60)
        )

    def generate_ingest_date(event_time, delay_days=(0, 0, 0, 0, 1, 7, 8, 40, -3)):
        return max(event_time.date(), on("2023-07-01")) + timedelta(
            days=rng.choice(delay_days)
        )

    skus = [sku for sku, *_ in _PRODUCTS if sku != "U1"] + ["ZZ", ""]
    orders, items = [], []
    for _ in range(140):
        order_id, ordered_at, subtotal = (
            f"o{rng.randrange(200)}",
            generate_timestamp(),
            rng.choice([1400, 400, 1500, -900, 2**33, 30]),
        )
        amounts = (
            maybe_null(subtotal),
            maybe_null(60),
            maybe_null(subtotal + rng.choice([60, 60, 60, 61])),
        )
        order_fields = (
            maybe_null(order_id),
            maybe_null(f"s{rng.randrange(4)}"),
            maybe_null(f"c{rng.randrange(9)}"),
            maybe_null(ordered_at),
        )
        orders += [
            (*order_fields, *amounts, generate_ingest_date(ordered_at))
            for _ in range(rng.choice([1, 1, 1, 1, 2]))
        ]
        for _ in range(rng.randrange(4)):
            item = (
                maybe_null(f"i{rng.randrange(900)}"),
                maybe_null(order_id),
                rng.choice(skus),
            )
            items += [
                (
                    *item,
                    generate_ingest_date(ordered_at, (0, 0, 0, 30, 31, -30, -31, 200)),
                )
            ] * rng.choice([1, 1, 1, 2])
    orders.append(
        (
            "big",
            "s1",
            "c1",
            parse_timestamp("2024-05-05 12:00"),
            100,
            0,
            100,
            on("2024-05-05"),
        )
    )
    items += [
        (f"b{n}", "big", skus[n % 4 * 3], on("2024-05-05") + timedelta(n))
        for n in range(len(items) // 2)
    ]

    statuses = [
        "success",
        "success",
        "pass",
        "warn",
        "fail",
        "error",
        "failure",
        "running",
        "FAIL",
        " pass",
    ]
    jobs = ["stg_customer", "stg_customer", "fact_orders", "Export ", "raw_items"]
    messages = ["done", "", 'it\'s \\ "bad"\nsecond line \U0001f4a5', "x" * 40_000]
    resource_types = ["model", "seed", "test"]
    materializations = ["view", "table", "incremental", "snapshot", ""]

    def generate_duration():
        return maybe_null(Decimal(rng.choice(["0", "0.005", "1.234567", "98765.5"])))

    def sample_fields(*choices):
        return [maybe_null(rng.choice(values)) for values in choices]

    job_runs = [
        (
            *(
                maybe_null(f"r{n}"),
                maybe_null(generate_timestamp()),
                maybe_null(generate_timestamp()),
            ),
            *sample_fields(
                jobs, resource_types, statuses, messages, messages, [0, 7], [2**40]
            ),
            generate_duration(),
            *sample_fields(
                ["run"],
                ["dev"],
                ["a.b"],
                materializations,
                [True, False, False],
                ["a.sql"],
            ),
        )
        for n in range(80)
    ]
    relations = [
        '"cafe"."stg"."stg_customer"',
        '"fact_order_items"',
        "",
        '"cafe"."elsewhere"',
        '""',
        "time_spine",
    ]

    def generate_step_result():
        return maybe_null(
            (
                *sample_fields(
                    jobs,
                    resource_types,
                    statuses,
                    messages[:3],
                    [3],
                    materializations,
                    relations,
                ),
                generate_duration(),
                "a.sql",
            )
        )

    product_names = [name for _, name, *_ in _PRODUCTS] + ["unknown", "TOASTIE"]
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(12)]
    invalid_vectors = [
        None,
        [],
        vectors[0][:63],
        *([value, *vectors[0][1:]] for value in (None, float("nan"), float("inf"))),
    ]
    return write_tables(
        output_dir,
        {
            "raw_customers": [
                (
                    maybe_null(f"c{rng.randrange(8)}"),
                    *sample_fields(["Ada", ""]),
                    generate_ingest_date(generate_timestamp()),
                )
                for _ in range(30)
            ],
            "raw_stores": [
                (
                    "s0",
                    "Harbour",
                    parse_timestamp("2020-03-04 23:59:59.999999"),
                    Decimal("0.06"),
                ),
                ("s1", None, None, None),
                ("s1", "Hill", parse_timestamp("2024-03-10 02:30"), Decimal(0)),
                (None, "Nowhere", None, Decimal("0.1")),
            ],
            "raw_products": _PRODUCTS,
            "raw_products_next": [
                *(
                    (sku, name, product_type, price and price + 50, description)
                    for sku, name, product_type, price, description in _PRODUCTS[2:]
                ),
                ("N1", "new bun", "food", 1000, None),
                ("N1", "new bun", "beverage", 1000, None),
                ("N2", "new and blank", None, None, None),
            ],
            "raw_supplies": [
                (
                    *sample_fields(
                        ["u1", "u2", ""], ["box"], [45, 700, -5], [True, False]
                    ),
                    rng.choice(skus),
                )
                for _ in range(25)
            ],
            "raw_orders": orders,
            "raw_items": items,
            "csv_lines": [
                (*file_key, line_number, line)
                for file_key, lines in CSV_FILES.items()
                for line_number, line in enumerate(lines, start=1)
            ],
            "job_run_log": job_runs + job_runs[:5],
            "run_results": [
                (
                    f"v{n}",
                    generate_timestamp(),
                    "dev",
                    n % 3 == 0,
                    [generate_step_result() for _ in range(n)],
                )
                for n in range(14)
            ],
            "external_job_reports": [
                (
                    rng.choice(jobs),
                    "failure",
                    rng.choice([None, "v1"]),
                    *sample_fields(messages),
                    generate_duration(),
                    parse_timestamp(timestamp),
                )
                for timestamp in _EDGE_CASE_TIMESTAMPS
            ]
            * 2,
            "rec_requests": [
                (
                    n,
                    rng.choice(product_names),
                    maybe_null(
                        rng.choices(product_names, k=rng.choice([0, 1, 2, 3, 40]))
                    ),
                    generate_timestamp(),
                )
                for n in range(60)
            ],
            "embeddings": list(
                enumerate([*vectors, *[vectors[0]] * 8, [0.0] * 64, *invalid_vectors])
            ),
        },
    )
