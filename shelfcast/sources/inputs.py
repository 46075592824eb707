"""Schemas of the input tables, and their batch and streaming readers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import DataError
from shelfcast.parallel import run_concurrently
from shelfcast.sources.files import Location
from shelfcast.sources.tables import Table

_FILE_LINES_SCHEMA = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "line_text": "string",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "daily_sales": {
        "sale_date": "string",
        "date_block_num": "int",
        "shop_id": "bigint",
        "item_id": "bigint",
        "item_price": "double",
        "item_cnt_day": "double",
    },
    "shops": {"shop_id": "bigint", "shop_name": "string"},
    "catalog_items": {
        "item_id": "bigint",
        "item_name": "string",
        "item_category_id": "bigint",
    },
    "item_categories": {"item_category_id": "bigint", "item_category_name": "string"},
    "forecast_pairs": {"id": "bigint", "shop_id": "bigint", "item_id": "bigint"},
    "sales_csv_lines": _FILE_LINES_SCHEMA,
    "catalog_csv_lines": _FILE_LINES_SCHEMA,
    "score_requests": {
        "request_id": "bigint",
        "sent_at": "timestamp_ntz",
        "payload": "string",
    },
}

# The five tables required for a forecast.
CORE_TABLES = (
    "daily_sales",
    "shops",
    "catalog_items",
    "item_categories",
    "forecast_pairs",
)

# Maps source sales column names to the names used everywhere downstream.
COLUMN_RENAMES = {"date_block_num": "month_id", "item_cnt_day": "item_cnt"}

_UPCASTABLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp"},
}


def to_ddl(schema: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(
    df: DataFrame, table: str, schema: Mapping[str, str]
) -> DataFrame:
    """Select, rename and upcast the schema's columns; fail on a missing or incompatible one."""
    df = df.withColumnsRenamed(COLUMN_RENAMES)
    actual = dict(df.dtypes)
    expected = {COLUMN_RENAMES.get(name, name): dtype for name, dtype in schema.items()}
    errors = [
        f"{source_name} should be {dtype} but is {actual.get(name, 'missing')}"
        for source_name, (name, dtype) in zip(schema, expected.items(), strict=True)
        if actual.get(name) not in {dtype, *_UPCASTABLE_TYPES.get(dtype, ())}
    ]
    if errors:
        raise DataError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in expected.items())
    )


def read_input(
    spark: SparkSession, data_dir: str, table: str, **more_columns: str
) -> DataFrame:
    """Read ``<table>.parquet`` (file or folder), falling back to the table a load job wrote."""
    folder = Location(spark, str(data_dir))
    parquet_source = folder / f"{table}.parquet"
    stored_table = Table(folder / table)
    if parquet_source.exists():
        df = spark.read.parquet(parquet_source.path)
    elif stored_table.exists():
        df = stored_table.read()
    else:
        raise DataError(f"{data_dir} holds no table {table}")
    return conform_to_schema(df, table, SCHEMAS[table] | more_columns)


def read_loaded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily sales with ``loaded_at``, which only jobs that use ingestion time require."""
    return read_input(spark, data_dir, "daily_sales", loaded_at="timestamp_ntz")


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read ``<table>.parquet`` as a file stream that picks up new files as they arrive."""
    source = Location(spark, str(data_dir)) / f"{table}.parquet"
    if not source.exists():
        raise DataError(f"{data_dir} holds no table {table}")
    if not source.is_folder():
        # The file stream source rejects a single file's path, but accepts a glob that matches it.
        source = Location(spark, str(data_dir)) / f"{{{table}}}.parquet"
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table]))
    stream = reader.option("maxFilesPerTrigger", files_per_batch).parquet(source.path)
    return stream.withColumnsRenamed(COLUMN_RENAMES)


@dataclass(frozen=True)
class DimensionTables:
    """The shop, item and category dimension tables that sales refer to."""

    shops: DataFrame
    items: DataFrame
    categories: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> DimensionTables:
        tables = ("shops", "catalog_items", "item_categories")
        return cls(*(read_input(spark, data_dir, table) for table in tables))


@dataclass(frozen=True)
class Inputs:
    """The input tables for a forecast. ``pairs`` may be ``None`` when not forecasting."""

    sales: DataFrame
    listings: DimensionTables
    pairs: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Inputs:
        """Read the five tables and validate their schemas."""
        readers = (partial(read_input, spark, data_dir, table) for table in CORE_TABLES)
        sales, shops, items, categories, pairs = run_concurrently(*readers)
        return cls(sales, DimensionTables(shops, items, categories), pairs)
