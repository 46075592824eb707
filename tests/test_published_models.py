"""Tests and helpers for published models: unseen shops, explanations and streaming inference."""

import shutil
import time
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from shelfcast import Boosting
from shelfcast import columns as c
from shelfcast.errors import DataError
from shelfcast.operators import encoding
from shelfcast.operators.codes import CodeBook
from shelfcast.sources.files import Location
from shelfcast.sources.tables import Table
from shelfcast.streaming import pairs
from tests.made_up import make_edge_case_inputs, make_payload, make_sale, write_inputs
from tests.stopping import stops_before_commit

HIGH_CAPACITY_PARAMS = Boosting(
    4, None, max_leaves=16, learning_rate=0.5, min_leaf_rows=1
)
DEMAND_BY_CITY = {"Bath": 1, "Derby": 6, "York": 14}
SHOPS = [
    (10 * index + 2, f"{city} {index}")
    for index, city in enumerate([*DEMAND_BY_CITY] * 12)
]


def make_city_demand_inputs():
    """Build inputs where each shop has one month of sales, so only its city predicts its demand."""
    return {
        "shops": SHOPS,
        "item_categories": [(1, "Games x"), (2, "Music y")],
        "catalog_items": [(item, "name", 1 + item % 2) for item in range(6)],
        "forecast_pairs": [(shop, shop, 1) for shop, _ in SHOPS],
        "daily_sales": [
            make_sale(
                22 + index // 3,
                shop,
                item,
                units=DEMAND_BY_CITY[name.split()[0]] + item % 2,
            )
            for index, (shop, name) in enumerate(SHOPS)
            for item in range(6)
        ],
    }


@pytest.fixture
def grown_dir(tmp_path):
    """Write inputs with new cities and a new major category that sort before the existing ones."""
    tables = make_city_demand_inputs()
    tables["shops"] = [*SHOPS, (900, "Ayr 1"), (901, "Acton 1"), (902, None)]
    tables["item_categories"].append((3, "Books z"))
    tables["catalog_items"].append((9, "new", 3))
    tables["forecast_pairs"] += [(900, 900, 9), (901, 901, 1), (902, 902, 77)]
    return write_inputs(tmp_path / "grown", **tables)


def list_files(directory):
    return sorted(Path(directory).rglob("*"))


@pytest.mark.parametrize("small_dictionary", [encoding.SMALL_DICTIONARY, 0])
def test_code_book_is_append_only(spark, out_dir, monkeypatch, small_dictionary):
    monkeypatch.setattr(encoding, "SMALL_DICTIONARY", small_dictionary)
    code_book = CodeBook(Location(spark, out_dir))
    schema = "city_name string, city int"

    def encode_cities(*names):
        df = spark.createDataFrame([(name, 99) for name in names], schema)
        return dict(code_book.recode(df, c.CITY).collect())

    with pytest.raises(DataError, match="no names for city"):
        encode_cities("a")
    code_book.start({c.CITY: spark.createDataFrame([], schema)})
    assert encode_cities("m", "z", None) == {"m": 0, "z": 1, None: None}
    with stops_before_commit("city", 3):
        encode_cities("never stored")
    assert encode_cities("😀", "￠", "a", "a", "m") == {
        "m": 0,
        "a": 2,
        "￠": 3,
        "😀": 4,
    }
    files_before = list_files(out_dir)
    assert (
        encode_cities("z", "a") == {"z": 1, "a": 2}
        and list_files(out_dir) == files_before
    )


def send_requests(input_dir, *request_ids):
    """Atomically publish synthetic two-row requests. Non-positive IDs get malformed payloads."""
    payload = make_payload({"city": 0}, {"city": 2})
    rows = [
        (request_id, datetime(2023, 11, 1), payload if request_id > 0 else "{")
        for request_id in request_ids
    ]
    staging_dir = Path(
        write_inputs(input_dir / "drafts", score_requests=rows),
        "score_requests.parquet",
    )
    (source_dir := input_dir / "score_requests.parquet").mkdir(exist_ok=True)
    latest_file = max(staging_dir.iterdir())
    (source_dir / latest_file.name).hardlink_to(latest_file)


def collect_model_versions(table):
    rows = table.read().collect()
    assert len(rows) == 2 * len({row.request_id for row in rows})
    return sorted({(row.request_id, row.model_version) for row in rows})
