"""Jobs that ingest CSV files and raw lines into typed tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfcast.columns import MONTH
from shelfcast.operators.narrowing import fit_types, narrow
from shelfcast.operators.profiling import WriteProfiler
from shelfcast.parallel import run_concurrently
from shelfcast.sources.csv_folder import read_csv_folder
from shelfcast.sources.csv_lines import (
    CATALOG_LINE,
    SALES_LINE,
    LineFormat,
    quarantined,
)
from shelfcast.sources.csv_records import MAX_RECORD_BYTES
from shelfcast.sources.files import Location
from shelfcast.sources.inputs import CORE_TABLES, SCHEMAS, read_input
from shelfcast.sources.scratch import stage, create_summary_df
from shelfcast.sources.tables import Table, resolve_output_folder


def load_csv_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: str = "tables",
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Load the five CSV inputs into typed tables and return a profile of each column.

    ``out_dir`` can then be used as the input folder of any other batch job. The job fails on a
    missing file, an invalid header, a malformed record or a multiline record longer than
    ``max_record_bytes``. In those cases all five tables are left unchanged, because none is
    committed until all have been written.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    input_dfs = read_csv_folder(
        Location(spark, str(data_dir)), layout, max_record_bytes
    )
    profilers = {name: WriteProfiler(df) for name, df in input_dfs.items()}
    write_tasks = (
        partial(Table(output_folder / name).prepare_replacement, profiler.rows)
        for name, profiler in profilers.items()
    )
    tables = [commit() for commit in run_concurrently(*write_tasks)]
    profiles = (
        profiler.by_column(table.read()).select(lit(name).alias("table_name"), "*")
        for (name, profiler), table in zip(profilers.items(), tables, strict=True)
    )
    return reduce(DataFrame.union, profiles)


def ingest_sales_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw sales lines into ``sales``, partitioned by month, and quarantine malformed ones."""
    output_folder = resolve_output_folder(spark, out_dir)
    lines = read_input(spark, data_dir, "sales_csv_lines")
    return _ingest(
        lines,
        SALES_LINE,
        Table(output_folder / "sales", MONTH),
        Table(output_folder / "sales_quarantine"),
    )


def ingest_catalog_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw catalog lines into ``catalog_lines`` and quarantine malformed ones."""
    output_folder = resolve_output_folder(spark, out_dir)
    lines = read_input(spark, data_dir, "catalog_csv_lines")
    target_table = Table(output_folder / "catalog_lines")
    quarantine_table = Table(output_folder / "catalog_quarantine")
    return _ingest(lines, CATALOG_LINE, target_table, quarantine_table)


def _ingest(
    lines: DataFrame, form: LineFormat, target_table: Table, quarantine_table: Table
) -> DataFrame:
    """Write valid and quarantined lines, and return one row for each with an ``accepted`` flag."""
    lineage_columns = ["line_id", "file_name"]
    parsed_df, is_accepted = form.parse(lines), col("accepted")
    parsed_df = stage(
        parsed_df.withColumn("line_text", when(~is_accepted, col("line_text"))), "lines"
    )
    run_concurrently(
        lambda: target_table.replace(
            parsed_df.filter(is_accepted).select(*lineage_columns, *form.fields)
        ),
        lambda: quarantine_table.replace(quarantined(parsed_df.filter(~is_accepted))),
    )
    accepted_df = target_table.read().select(
        *lineage_columns, lit(True).alias("accepted"), *form.fields
    )
    rejected_df = quarantine_table.read().select(
        *lineage_columns, lit(False).alias("accepted")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def narrow_column_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the five inputs downcast to their narrowest types and report each column's type."""
    output_folder = resolve_output_folder(spark, out_dir)

    def downcast_and_write(name: str) -> list[tuple]:
        df = read_input(spark, data_dir, name).toDF(*SCHEMAS[name])
        inferred_types = fit_types(df)
        Table(output_folder / name).replace(narrow(df, inferred_types))
        return [(name, *type_info) for type_info in inferred_types]

    reports = run_concurrently(
        *(partial(downcast_and_write, name) for name in CORE_TABLES)
    )
    return create_summary_df(
        spark,
        (row for report in reports for row in report),
        "table_name string, column_name string, narrow_type string, missing_count bigint, "
        "min_value double, max_value double",
    )
