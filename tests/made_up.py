"""Synthetic input tables for tests. All names, sales, malformed lines and requests are fictional."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.settings import DEFAULTS
from shelfcast.sources.inputs import SCHEMAS

NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_inputs(folder, **tables) -> str:
    """Append the given rows to each named table in the folder as one Parquet file."""
    for table, rows in tables.items():
        load_time_column = (
            {"loaded_at": "timestamp_ntz"} if table == "daily_sales" else {}
        )
        columns = SCHEMAS[table] | load_time_column
        schema = pa.schema(
            [(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]
        )
        table_dir = Path(folder) / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        part_number = len(list(table_dir.iterdir()))
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_dir / f"part-{part_number}.parquet",
        )
    return str(folder)


def make_sale(
    month, shop, item, price=100.0, units=1.0, days_late=0, sale_date="01.01.2021"
):
    loaded_at = datetime(2021 + month // 12, month % 12 + 1, 1) + timedelta(
        days=days_late
    )
    return (sale_date, month, shop, item, price, units, loaded_at)


def make_numbered_lines(texts, first_id=0):
    """Return numbered rows for a CSV file containing a header followed by the given lines."""
    lines = enumerate(["header", *texts], 1)
    return [
        (first_id + line_no, f"file-{first_id}.csv", line_no, text)
        for line_no, text in lines
    ]


def make_payload(*rows, columns=DEFAULTS.features):
    """Build a JSON request from dicts of feature values. Omitted features default to 1."""
    return json.dumps(
        {"columns": columns, "data": [[r.get(c, 1) for c in columns] for r in rows]}
    )


SHOPS = [
    (0, "!North mall"),
    (57, "North mall"),
    (58, "North\u00a0yard"),
    (2, "  South\tmarket"),
    (3, "south market"),
    (4, None),
    (5, " \u2003"),
    (6, "! kiosk"),
    (7, '!!Юг "Б", 5'),
    (-8, "South\u0085pier"),
    (2**40, "North station"),
    (9, "Never open"),
]

_CATEGORY_NAMES = [
    *(f"Toys - {i}" for i in range(5)),
    *(f"Tickets\u3000{i}" for i in range(4)),
    *("😀😀😀 x", "😀😀😀😀😀", "￠ight", "etc", "", None),
]

_ITEM_NAMES = [
    *(
        "😀 ball",
        "￠ coin",
        " lamp ",
        "Lamp",
        'a "b", c\\',
        "two\nlines",
        "c\r\nd",
        "e\rf",
    ),
    *("#tag", "", " ", None, '"', "NaN", "x" * 5000),
]

ITEM_IDS = [*range(1, 72), -5, 2**33, 2**53 + 1, 2**53]

SALES_LINES = [
    "01.02.2021,1,0,7,10.5,2",
    '"01.02.2021","1","39","7","10.5","2"',
    '"a,""b""",-0,-3,007,NaN,',
    ',2147483647,9223372036854775807,-9223372036854775808,"",1',
    "x,1,2,3,50000,1",
    "x,1,2,3,5,-1",
    "x,2147483648,1,1,1,1",
    "x,1,9223372036854775808,1,1,1",
    *(
        "x,1,2,3,1e3,1",
        "x,1,2,3,+5,1",
        "x,1,2,3,5.,1",
        "x,1,2,3,.5,1",
        "x,1,2,3,-NaN,1",
    ),
    *("x,1,2,3,5, 1", "x,١,2,3,5,1", "x,,2,3,5,1", 'x,1,2,3,"5,0",1', "x,1,2,3,5,1\n"),
    *("x,1,2,3,5", "x,1,2,3,5,1,", "x;1;2;3;5;1", 'x"y,1,2,3,5,1', '"x,1,2,3,5,1', ""),
]

CATALOG_LINES = [
    *(
        "old,1,2",
        "newer,1,",
        '"a, ""b""",2,3',
        ",3,4",
        '"",900,"7"',
        " back\\slash ,901,1",
    ),
    '"' + 'long ""name"", ' * 3000 + '",902,1',
    *(
        "broken,1,x",
        "a,b,4,5",
        '"open,5,6',
        '"a"b,5,6',
        "no id,,6",
        "big,6," + "9" * 20,
        "",
    ),
]

PAYLOADS = {
    "valid": [
        '{"seal": "x", "note": {"data": 1}, ' + make_payload({})[1:],
        make_payload({}),
        make_payload(
            {"item_cnt_month_time_gap1": 7.5}, {"item_cnt_month_time_gap1": None}
        ),
        make_payload(
            {"item_cnt_month_time_gap1": 3},
            columns=["x", "x", *DEFAULTS.features[::-1]],
        ),
        make_payload(
            dict.fromkeys(DEFAULTS.features),
            {"city": 0.5, "shop_id": 1e30, "month": -4},
        ),
        " \n"
        + make_payload(
            {"item_id": 10**30, "avg_item_price_time_gap1": 0.123456789012345}
        )
        + " ",
    ],
    "unreadable": [
        *(
            None,
            "",
            "null",
            "[]",
            "7",
            '{"columns": []}',
            make_payload({})[:-5],
            f"[{make_payload({})}]",
        ),
        *(
            make_payload({}) + " x",
            make_payload({}) + "]",
            make_payload({}) + ",0]",
            make_payload({"city": NAN}),
        ),
        *(
            '{"columns": [1], "data": [[1]]}',
            '{"columns": ["a", null], "data": [[1, 1]]}',
        ),
        *('{"columns": ["a"], "data": [1]}', '{"columns": ["a"], "data": [[1], null]}'),
        *('{"columns": "a", "data": [[1]]}', '{"Columns": ["a"], "data": [[1]]}'),
        *("{'columns': ['a'], 'data': [[1]]}", '{"columns": ["a"], "data": "[[1]]"}'),
        make_payload({}) + ',{"seal":0}]',
    ],
    "bad_columns": [
        '{"columns": [], "data": []}',
        make_payload({}, columns=DEFAULTS.features[1:]),
        make_payload({}, columns=[*DEFAULTS.features, "city"]),
        make_payload({}, columns=[*DEFAULTS.features[1:], "city"]),
        make_payload({}, columns=[name.upper() for name in DEFAULTS.features]),
    ],
    "bad_rows": [
        make_payload(),
        json.dumps({"columns": DEFAULTS.features, "data": [[1] * 30, [1] * 29]}),
        *(
            make_payload({}, {"city": value})
            for value in ("3", "", "NaN", True, [1], {"a": 1})
        ),
        make_payload({"month_id": "x", "city": {"data": [[1] * 30]}}),
    ],
}


def make_edge_case_inputs() -> dict[str, list]:
    """Build input tables for a small retail chain with learnable demand and all input edge cases."""
    rng = random.Random(7)
    items = [
        (item, _ITEM_NAMES[i % len(_ITEM_NAMES)], rng.choice([*range(15), 77, None]))
        for i, item in enumerate(ITEM_IDS)
    ]
    items[:2] = [(1, "rare one", 0), (2, "rarer one", 5)]
    selling_shops = [shop for shop, _ in SHOPS[:-1]] + [1, 39, 700]
    base_demand = {
        item: rng.choice([0.5, 1, 2, 5, 14]) for item in [*ITEM_IDS[-30:], 1, 2, 5000]
    }
    launch_months = {item: rng.choice([0, 0, 0, 9, 20, 31, 33]) for item in base_demand}

    sales = []
    for month in (month for month in range(34) if month != 17):
        open_shops = rng.sample(selling_shops, 9)
        active_items = [
            item
            for item in base_demand
            if launch_months[item] <= month and rng.random() < 0.8
        ]
        for shop, item in (
            (shop, item) for shop in open_shops for item in active_items
        ):
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                units = base_demand[item] * rng.choice([1, 1, 1.25])
                days_late = rng.choice([0, 3, 3, 3, 3, 3, 30.99, 40, 100, -20])
                sale_date = rng.choice(["01.01.2021", "", None])
                sales.append(
                    make_sale(
                        month,
                        shop,
                        item,
                        rng.choice([9.99, 250]),
                        units,
                        days_late,
                        sale_date,
                    )
                )
    sales += [
        make_sale(17, 2, 3, price) for price in (None, NAN, 0, -1, 50000, INF, -INF)
    ]
    sales += [make_sale(20, 2, 4, 5, units) for units in (None, NAN, 0, -1, 1000)]
    sales += [
        make_sale(30, 2, 6),
        make_sale(22, 2, 6),
        make_sale(1, 2, 6, days_late=1010),
    ]
    sales += [
        make_sale(25, 800, 1, days_late=300),
        make_sale(33, 801, 7, 49999.99, 999),
    ]

    forecast_pairs = [
        (shop, item)
        for shop in (0, 57, 2, 4, 9, 999)
        for item in [*base_demand, 3, 7, 6000]
    ]
    start_time = datetime(2023, 11, 1, 23, 30)
    payloads = [payload for group in PAYLOADS.values() for payload in group]
    requests = [
        (n, start_time + timedelta(minutes=20 * n), payload)
        for n, payload in enumerate(payloads)
    ]
    return {
        "daily_sales": sales,
        "shops": SHOPS,
        "item_categories": list(enumerate(_CATEGORY_NAMES)),
        "catalog_items": items,
        "forecast_pairs": [
            (2**35 + n, *pair)
            for n, pair in enumerate(forecast_pairs + forecast_pairs[:3])
        ],
        "sales_csv_lines": make_numbered_lines(SALES_LINES * 2),
        "catalog_csv_lines": make_numbered_lines(CATALOG_LINES),
        "score_requests": requests + requests[::3],
    }
