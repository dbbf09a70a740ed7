"""Small synthetic test tables with edge-case and deliberately malformed values."""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martkit.sources.feeds import FEEDS
from martkit.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": "string",
    "int": "int32",
    "bigint": "int64",
    "double": "float64",
    "date": "date32",
}
NAN, INF = float("nan"), float("inf")

TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    '"',
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\ttab",
    "1984",
    "1984\n",
    "http://a.example/x",
    "HTTP://a.example",
    "ftp://a.example/x y",
    "http:///x",
    "NaN",
    "null",
    "Title",
    "１９",
    "é",
    "é",
    "\U0001f600",
    "￮",
    "#note",
    "no break",
    "word " * 9000,
]
TITLES = [
    None,
    "",
    " ",
    "Tides",
    "Tides",
    "Tides",
    "tides",
    "Tides ",
    "1984",
    "Title",
    'a "b", c',
    "two\r\nlines",
    "\U0001f600",
    "￮",
]
NUMBERS = [
    None,
    "",
    "0",
    "4",
    "4.0",
    "4.5",
    "5.0",
    "5.01",
    "0.9",
    "03",
    "1.",
    ".99",
    "-.5",
    "-1.9",
    "+7",
    " 12.99 ",
    "\t3\n",
    "1e3",
    "$5",
    "12,5",
    "2147483647.9",
    "2147483648",
    "-2147483648.9",
    "999999999.999",
    "1305849600",
    "1305849600000",
    "9999999999",
    "-62135596800",
    "-62135596801",
    "253402300799",
    "253402300800",
    "9" * 30,
    "４",
    "NaN",
    ".",
    "-",
]
HELPFULNESS = [
    None,
    "",
    "7",
    "7/",
    "/7",
    "7/10",
    "9/4",
    "0/0",
    "1.5/2",
    "-1/3",
    "999999999/999999999",
    "1/1234567890",
    "1/2/3",
    "1/2\n",
]
LISTS = [
    None,
    "",
    " ",
    "[]",
    "[",
    "['A']",
    "['A']",
    "['a']",
    "['A', 'B']",
    "['A', 'A']",
    "['A',  ' B ', '', ]",
    "['O'Neil', \"D'Arcy\"]",
    "A, B, ",
    ", ",
    "bare",
    "2011",
    "http://a.example/x",
    "['\U0001f600']",
    "['￮']",
]
PUBLISHED = [
    None,
    "",
    "1996",
    "2005-02",
    "2005-02-01",
    "2005-13-45",
    "2005-2",
    "19??",
    "0000",
    "19961",
    "１９９８",
]
PRODUCTS = [
    None,
    "",
    "Product",
    "AA Batteries",
    "Phone Charging Cable",
    "Wired Headphones",
    "Budget Phone",
    "Smartphone Case",
    "TV Monitor",
    "Wide Monitor",
    "wide monitor",
    "Spares and others",
    "Tumble Dryer ",
    "Washing Machine",
    "\U0001f600",
    "￮",
]
ORDER_DATES = [
    None,
    "",
    "Order Date",
    "01/02/19 10:00",
    "01/02/19 23:59",
    "12/30/19 00:00",
    "01/01/20 03:07",
    "02/29/20 12:00",
    "02/29/19 12:00",
    "03/10/19 02:30",
    "12/30/11 12:00",
    "12/31/99 23:59",
    "01/01/00 00:00",
    "1/2/19 10:00",
    "01/02/19 24:00",
    "01/02/19 10:60",
    "01/02/19",
    "01/02/2019 10:00",
    "01/02/19 10:00 ",
    "01/02/19 10:00\n",
    "13/01/19 10:00",
    "00/10/19 10:00",
    "05/05/19 05:05",
]
ADDRESSES = [
    None,
    "",
    "no commas",
    "a, B",
    "a, B, QX 1",
    "a, B, QX 1",
    "a,B,QX 1",
    "a, B, ZZ 2",
    "a,  B ,  QX  1",
    "a,,",
    "a, , ",
    "a, B, QX",
    "a, b, c, QX 1",
    "a,\tB,\tQX 1",
]
SALE_DATES = [
    None,
    "",
    "11/20/2015",
    "11/21/2015",
    "01/01/2016",
    "02/29/2016",
    "02/29/2017",
    "12/31/2018",
    "13/45/2015",
    "1/5/2019",
    "01/02",
    "01/02/17",
    "2015-11-20",
    "01/09/2018 00:00",
    "01/01/0000",
    "01/01/0001",
    "10/10/1582",
    "12/31/9999",
    "//",
    "a/b/c/d",
]
LOCATIONS = [
    None,
    "",
    "junk",
    "POINT EMPTY",
    "POINT (-93.5 41.6)",
    "POINT (-93.5 41.6)",
    "POINT (-93.50 41.60)",
    "POINT (-93.6 41.25)",
    "POINT (0 0)",
    "POINT (-0.0 0.0)",
    "POINT (0 1)",
    "POINT (-0.0 1)",
    "POINT (180 -90)",
    "POINT (180.1 0)",
    "POINT (41.6 -93.5)",
    "POINT(-93.5 41.5)",
    "point (-93.5 41.5)",
    "POINT (-91.25)",
    "POINT (-93.5  41.5)",
    "POINT (1e1 2)",
    "POINT (1 2 3)",
    "POINT (1 2)\n",
    "POINT (NaN 2)",
    "POINT (10.125 20.5)",
    "POINT (-170 5)",
    "POINT (100 80)",
    "POINT (3 3)",
    "POINT (4 4)",
]
AMOUNTS = [
    None,
    0.0,
    -0.0,
    0.005,
    1.005,
    2.675,
    0.0004,
    -12.5,
    19.99,
    19.99,
    1387.99,
    NAN,
    INF,
    -INF,
]
UNITS = [None, 0, 1, 1, 2, 3, -1, 250, 2**31 - 1, -(2**31)]
FIELDS = [
    "",
    '""',
    "1",
    "+2",
    "-3",
    "007",
    "1.0",
    ".5",
    "5.",
    "1e3",
    "NaN",
    "$5",
    " 4",
    "3000000000",
    "9" * 20,
    "Tides",
    '"Tides"',
    '"a,b"',
    '"say ""hi"""',
    '""""',
    "back\\",
    '"\\"',
    "01/02/19 10:00",
    '"01/02/19 10:00"',
    "11/20/2015",
    "POINT (1 2)",
    "\U0001f600",
    "#",
]
BROKEN_FIELDS = ['"open', 'shut"', 'mid"dle', '"a"b', ' "a"', '"a" ', '"""']


def generate_edge_case_tables(
    seed: int = 7, num_rows: int = 240
) -> dict[str, list[tuple]]:
    """Generate tables from random combinations of the edge-case values, including duplicate and all-null rows."""
    choice = random.Random(seed).choice

    def sample_rows(*columns: Sequence, count: int = num_rows) -> list[tuple]:
        rows = [tuple(map(choice, columns)) for _ in range(count)]
        return rows + rows[:10]

    texts = [text for text in TEXTS if len(text or "") < 100]
    titles = TITLES + [f"Book {i}" for i in range(25)]
    books = sample_rows(
        titles,
        TEXTS,
        LISTS,
        texts,
        texts,
        texts,
        PUBLISHED,
        texts,
        LISTS,
        NUMBERS,
        count=num_rows // 3,
    )
    user_ids = [None, "", "U1", "U1", "u1", "U2", "123"]
    timestamps = NUMBERS + ["86400"] * 10
    reviews = TEXTS[-4:] + [None, "", "good"]
    rated_titles = titles + ["Unlisted", "TIDES", " book  3"]
    ratings = sample_rows(
        rated_titles,
        NUMBERS,
        user_ids,
        texts,
        HELPFULNESS,
        NUMBERS,
        timestamps,
        texts,
        reviews,
    )
    files = ["jan.csv", "JAN.csv", "a/b c%20=.csv", "", "007", "x" * 300]
    orders = sample_rows(
        [None, 2**63 - 1, *range(-3, 40)],
        PRODUCTS,
        UNITS,
        AMOUNTS,
        ORDER_DATES,
        ADDRESSES,
        files,
    )
    outlier_order = (
        1,
        "Yacht",
        2,
        1e200,
        "06/06/30 06:06",
        "a, Marina, MM 1",
        "jan.csv",
    )
    export_dates = [
        dt.date(2016, 1, 1),
        dt.date(2016, 1, 2),
        dt.date(2016, 5, 1),
        dt.date(2019, 12, 31),
    ]
    ids = [None, -(2**63), 2**63 - 1, 2**40, *range(-5, 60)]
    store_ids = [None, *range(14)]
    store_names = [None, "", "Shop", "shop", "Shop "]
    categories = [None, "", "Gin", "GIN", "Rum"]
    items = [None, "", "Dry Gin", "dry gin", "Dark Rum", "Old Rum", "???"]
    item_cols = ([None, 1, 2], items, UNITS, UNITS, AMOUNTS, AMOUNTS)
    liquor = sample_rows(
        ids,
        SALE_DATES,
        store_ids,
        store_names,
        LOCATIONS,
        texts,
        categories,
        *item_cols,
        export_dates,
    )
    return {
        "books": [(i * 3 - 20, *book) for i, book in enumerate([*books, (None,) * 10])],
        "book_ratings": [*ratings, (None,) * 9],
        "electronics_orders": [*orders, outlier_order, (*[None] * 6, "jan.csv")],
        "liquor_sales": [*liquor, (*[None] * 13, export_dates[0])],
        "landing_lines": _edge_case_lines(random.Random(seed)),
        "branch_order_lines": _edge_case_branch_lines(random.Random(seed)),
    }


def _edge_case_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for feed in FEEDS:
        default_header = ",".join(field.header for field in feed.fields)
        headers = {
            "a": default_header,
            "b": default_header,
            "lower case": default_header.lower(),
            "backwards": ", ".join(reversed(default_header.split(","))),
            "q%22": '"x,""y""",,z',
            "broken": '"a,b',
            "none": None,
            "blank": "",
        }
        for name, header in headers.items():
            count = rng.choice([0, 3, 40, 40])
            lines = [header] + [
                _edge_case_line(rng, len(feed.fields), header or default_header)
                for _ in range(count)
            ]
            lines += (
                ['Tides,"spans', "", 'three ""lines""",x', "1,2,3,4"]
                if name == "a"
                else []
            )
            numbered = zip(
                [1, *sorted(rng.sample(range(2, 400_000), len(lines) - 1))], lines
            )
            rows += [
                (f"d/{feed.name} {name}.csv", i, feed.name, line)
                for i, line in numbered
                if line is not None
            ]
        typed_lines = [
            default_header,
            "1,3000000000,1.5,x,,NaN",
            '-2,"1",2,3,"",1e3',
            default_header,
            "",
            "+3",
        ]
        rows += [
            (f"d/{feed.name} typed.csv", i, feed.name, line)
            for i, line in enumerate(typed_lines, 1)
        ]
    rows.append(("d/notes.txt", 1, "other", "hello"))
    rng.shuffle(rows)
    return rows


def _edge_case_branch_lines(rng: random.Random) -> list[tuple]:
    headers = [
        ' QTY ,"order_id",,"x,""y""",Price Each,price',
        "Product,Order Date",
        "Product,other",
        '"a,b',
        "",
        None,
    ]
    files = {
        f"{header}.csv": [
            header,
            *(_edge_case_line(rng, 6, header or "") for _ in range(30)),
        ]
        for header in headers
    }
    return [
        (name, i, line)
        for name, lines in files.items()
        for i, line in enumerate(lines, 1)
        if line is not None
    ]


def _edge_case_line(rng: random.Random, num_fields: int, header: str) -> str:
    fields = rng.choices(
        FIELDS,
        k=rng.choice(
            [num_fields, num_fields, num_fields, num_fields - 1, num_fields + 2, 1]
        ),
    )
    if rng.random() < 0.15:
        fields[rng.randrange(len(fields))] = rng.choice(BROKEN_FIELDS)
    if rng.random() < 0.4:
        fields[0] = "Tides"
    return (
        rng.choice(["", "   ", header, "," * (num_fields - 1)])
        if rng.random() < 0.15
        else ",".join(fields)
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path. Omitted tables are written empty."""
    for table, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, ddl.split(", "))
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(table, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{table}.parquet"
        )
    return str(data_dir)
