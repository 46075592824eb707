"""Tests for range-partitioned training data and the stable row positions used in seeded sampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from shelfcast.columns import UNITS
from shelfcast.model import growth, parts
from shelfcast.model.boosting import TrainingSet
from shelfcast.model.parts import EncodedColumn, Part
from shelfcast.settings import DEFAULTS
from shelfcast.sources.files import Location


def test_item_level_values_are_deduplicated_in_storage(spark, monkeypatch):
    monkeypatch.setattr(growth, "_MIN_PART_ROWS", 2_000)
    monkeypatch.setattr(growth, "_MAX_PART_ROWS", 2_000)
    column_exprs = {
        name: f"hash(id div 48, {index}) / 7"
        for index, name in enumerate(DEFAULTS.features)
    }
    column_exprs |= dict.fromkeys(
        ["month_id", "month", "item_category_id", "major_category"], "3"
    )
    column_exprs |= {
        "item_id": "id div 48",
        "shop_id": "id % 48",
        "city": "id % 4",
        UNITS: "id % 3",
    }
    df = spark.range(48_000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    files = TrainingSet.prepare(df, DEFAULTS.features).examples.inputFiles()
    assert sum(Location(spark, path).size() for path in files) < 15 * 48_000


def test_packing_preserves_fixed_order_row_positions(spark, monkeypatch):
    monkeypatch.setattr(growth, "_MIN_PART_ROWS", 500)
    df = spark.range(3_000).selectExpr(
        "id",
        "nullif(id % 5 - 2, 1) * 1099511627776 AS item_id",
        "nullif(int(id % 7), 3) AS month_id",
        "id * 256 - 4096 AS shop_id",
    )
    ordered_df = growth.apply_fixed_order(df, 3_000).select(
        "id", monotonically_increasing_id()
    )
    packed = parts.pack_parts(
        df, growth.fixed_order(3_000), [col("id")], lit(0.0)
    ).toArrow()
    actual = []
    for part in (Part.unpacked(packed, index) for index in range(len(packed))):
        values, codes = part.slots[0]
        actual += zip(
            values[codes].tolist(), part.lanes.positions().tolist(), strict=True
        )
        assert part.size < 1_000
    assert sorted(actual) == sorted(map(tuple, ordered_df.collect()))


def test_row_positions_default_to_part_number_and_offset():
    column = EncodedColumn.of(np.arange(3.0))
    part = Part.unpacked(Part(4, 3, [column], column).packed(), 0)
    assert part.lanes.positions().tolist() == [
        4 * 2**33 + offset for offset in range(3)
    ]


@pytest.mark.parametrize("label", ["double(NULL)", "double('NaN')", "double('inf')"])
def test_rejects_null_and_non_finite_labels(spark, label):
    df = spark.range(9).selectExpr("id AS item_id", "0 AS month_id", "0 AS shop_id")
    with pytest.raises(Exception, match="must not be null, NaN or infinite"):
        parts.pack_parts(
            df, growth.fixed_order(9), [col("item_id")], F.expr(label)
        ).collect()
