"""Stage intermediate results in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.parallel import with_settings
from shelfcast.sources.files import Location, TemporaryFolder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="shelfcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Location(spark, path)


def with_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable eager shuffle file cleanup for a block whose DataFrames are each computed once.

    Spark otherwise keeps the files until its next garbage collection, up to half an hour later.
    """
    return with_settings(spark, _SHUFFLE_CLEANUP_CONF)


def stage(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet and return a scan that is valid until application exit.

    Downstream queries get column pruning and accurate size statistics, and avoid recomputation.
    """
    return _write_and_scan(
        frame, TemporaryFolder(get_shared_folder(frame.sparkSession), label)
    )


def observe_row_count(frame: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the DataFrame and a callable giving its row count once written, with no extra job."""
    observation = Observation()
    return (
        frame.observe(observation, count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


def stage_counted(frame: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like ``stage``, but also return the row count."""
    observed_df, get_row_count = observe_row_count(frame)
    return stage(observed_df, label), get_row_count()


def stage_large(
    frame: DataFrame, label: str, folder: TemporaryFolder | None = None
) -> tuple[DataFrame, Callable[[], None]]:
    """Like ``stage``, but compress with zstd and also return a callback to delete the files early.

    Callers that may need to retain the files should pass their own new ``folder``.
    """
    return stage_sequentially([frame], label, folder)


def stage_sequentially(
    frames: Sequence[DataFrame], label: str, folder: TemporaryFolder | None = None
) -> tuple[DataFrame, Callable[[], None]]:
    """Like ``stage_large`` for a union, with only one input's shuffle files on disk at a time."""
    folder = folder or TemporaryFolder(get_shared_folder(frames[0].sparkSession), label)
    scans = [_write_and_scan(frame, folder, compression="zstd") for frame in frames]
    return scans[-1], folder.remove


@contextmanager
def staged(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the files when the block exits. Use for often-repeated steps."""
    folder = TemporaryFolder(get_shared_folder(frame.sparkSession), label)
    try:
        yield _write_and_scan(frame, folder)
    finally:
        folder.remove()


def _write_and_scan(
    frame: DataFrame, folder: TemporaryFolder, **options: str
) -> DataFrame:
    with with_shuffle_cleanup(frame.sparkSession):
        frame.write.mode("append").parquet(folder.location.path, **options)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.location.path)


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from sequences in schema order or dicts keyed by column name.

    Arrow transfers the rows without starting Python workers.
    """
    spark_schema = StructType.fromDDL(schema)
    names = spark_schema.names
    row_values = (
        [row[name] for name in names] if isinstance(row, dict) else row for row in rows
    )
    records = [dict(zip(names, row, strict=True)) for row in row_values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)
