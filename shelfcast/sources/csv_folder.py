"""Read the five input tables from a folder of CSV files with headers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from shelfcast.errors import DataError
from shelfcast.functions.numeric import nan_to_null
from shelfcast.parallel import run_concurrently
from shelfcast.sources.csv_records import (
    MAX_RECORD_BYTES,
    read_fields,
    has_odd_quote_count,
)
from shelfcast.sources.files import Location
from shelfcast.sources.inputs import CORE_TABLES, SCHEMAS, conform_to_schema, to_ddl

# Standard CSV: quotes inside a quoted field are doubled, and whitespace is part of the value.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_STRICT_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
}


class CsvFile(NamedTuple):
    """The name of a CSV file, or a folder of part files, and its expected header."""

    name: str
    header: str


LAYOUTS: dict[str, Mapping[str, CsvFile]] = {
    "tables": {
        table: CsvFile(f"{table}.csv", ",".join(SCHEMAS[table]))
        for table in CORE_TABLES
    },
    # File names and headers of the train/test export shared among analysts.
    "export": {
        "daily_sales": CsvFile(
            "sales_train.csv",
            "date,date_block_num,shop_id,item_id,item_price,item_cnt_day",
        ),
        "shops": CsvFile("shops.csv", "shop_name,shop_id"),
        "catalog_items": CsvFile("items.csv", "item_name,item_id,item_category_id"),
        "item_categories": CsvFile(
            "item_categories.csv", "item_category_name,item_category_id"
        ),
        "forecast_pairs": CsvFile("test.csv", "ID,shop_id,item_id"),
    },
}

_HEADER_ALIASES = {"date": "sale_date", "ID": "id"}


def read_csv_folder(
    folder: Location, layout: str = "tables", max_record_bytes: int = MAX_RECORD_BYTES
) -> dict[str, DataFrame]:
    """Read the five tables, casting and renaming columns. Empty strings and NaN become null.

    A missing file fails immediately; a wrong header or malformed record fails when rows are read.
    """
    files = LAYOUTS[layout]
    missing = [file.name for file in files.values() if not (folder / file.name).size()]
    if missing:
        raise DataError(f"missing or empty in {folder.path}: {', '.join(missing)}")
    readers = (
        partial(_read, folder / name, table, header, max_record_bytes)
        for table, (name, header) in files.items()
    )
    return dict(zip(files, run_concurrently(*readers), strict=True))


def _read(
    source: Location, table: str, header: str, max_record_bytes: int
) -> DataFrame:
    schema = SCHEMAS[table]
    dtypes = {
        name: schema[_HEADER_ALIASES.get(name, name)] for name in header.split(",")
    }
    if (
        source.spark.read.text(source.path)
        .filter(has_odd_quote_count(col("value")))
        .isEmpty()
    ):
        # Read doubles as strings: the CSV reader accepts one spelling of NaN, a cast accepts all.
        read_schema = {
            name: "string" if dtype == "double" else dtype
            for name, dtype in dtypes.items()
        }
        df = (
            source.spark.read.schema(to_ddl(read_schema))
            .options(**DIALECT, **_STRICT_OPTIONS)
            .csv(source.path)
        )
    else:
        df = read_fields(source, list(dtypes), max_record_bytes)
    columns_to_cast = [name for name, dtype in df.dtypes if dtype != dtypes[name]]
    casts = {name: _number(name, dtypes[name]) for name in columns_to_cast}
    return conform_to_schema(
        df.withColumns(casts).withColumnsRenamed(_HEADER_ALIASES), table, schema
    )


def _number(name: str, dtype: str) -> Column:
    raw = col(name)
    parse_error = raise_error(concat(lit(f"{name} is not a number: "), raw))
    parsed = coalesce(raw.try_cast(dtype), when(raw.isNotNull(), parse_error))
    return nan_to_null(parsed) if dtype == "double" else parsed
