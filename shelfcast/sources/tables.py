"""File-based tables with atomic commits.

Spark writes every change to a new folder. A small journal entry then commits the list of folders
that make up the table. A job that fails before committing leaves the table unchanged, and active
readers keep their snapshot because no file is overwritten. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources.files import Journal, Location
from shelfcast.sources.scratch import create_empty_df, get_shared_folder

_FORMAT_OPTIONS = {"parquet": {"compression": "zstd"}, "csv": {"header": True}}

# Once appends have spread a partition over more folders than this, the small ones are compacted.
MAX_FOLDERS = 16


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Location:
    """Return a job's output location: ``out_dir``, or a new path under the shared folder."""
    return (
        Location(spark, str(out_dir))
        if out_dir
        else get_shared_folder(spark).new_child("output")
    )


class BatchCommit(NamedTuple):
    """Identifies a batch for idempotent writes. Batch numbers must increase within each source.

    ``notes`` holds metadata that is committed atomically with the rows, for the next run to read.
    """

    source: str
    number: int = 0
    notes: Mapping | None = None


@dataclass(frozen=True)
class Table:
    """A table stored as Parquet or CSV with headers, optionally partitioned by one column."""

    location: Location
    partition_by: str | None = None
    file_format: str = "parquet"

    def exists(self) -> bool:
        return self._journal.latest()[0] > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits are not visible in the returned DataFrame."""
        _, snapshot = self._journal.latest()
        if not snapshot:
            raise FileNotFoundError(
                f"no table has been written to {self.location.path}"
            )
        return self._read(snapshot["folders"], snapshot)

    def folders(self) -> list[str]:
        """Return the current snapshot's folder paths, for tools that read the files directly."""
        _, snapshot = self._journal.latest()
        return [(self.location / folder).path for folder in snapshot.get("folders", [])]

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions, as encoded in their folder names."""
        return {folder.rpartition("=")[2] for folder in self.folders()}

    def deliveries(self) -> dict[str, int]:
        """Return the last committed batch number for each source."""
        return self._journal.latest()[1].get("deliveries", {})

    def notes(self) -> dict:
        """Return the notes of the most recent batch commit that included any."""
        return self._journal.latest()[1].get("notes") or {}

    def has_applied(self, delivery: BatchCommit | None) -> bool:
        return (
            bool(delivery)
            and self.deliveries().get(delivery.source, -1) >= delivery.number
        )

    def replace(self, rows: DataFrame, delivery: BatchCommit | None = None) -> Table:
        """Overwrite the table with ``rows``."""
        return self.prepare_replacement(rows, delivery)()

    def prepare_replacement(
        self, rows: DataFrame, delivery: BatchCommit | None = None
    ) -> Callable[[], Table]:
        """Write ``rows`` now and return a callback that commits them as a full overwrite."""
        return self._write(rows, delivery, lambda folder, written_partitions: False)

    def append(
        self,
        rows: DataFrame,
        delivery: BatchCommit | None = None,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> Table:
        """Append ``rows``. When small folders are compacted, ``merge`` may aggregate their rows."""
        self._write(rows, delivery, lambda folder, written_partitions: True)()
        _, snapshot = self._journal.latest()
        if small_folders := self._small_folders(snapshot["folders"]):
            partition_columns = [self.partition_by] if self.partition_by else []
            compacted_df = merge(self._read(small_folders, snapshot)).hint(
                "rebalance", *partition_columns
            )
            self._write(
                compacted_df,
                None,
                lambda folder, written_partitions: folder not in small_folders,
            )()
        return self

    def replace_partitions(
        self,
        rows: DataFrame,
        values: Iterable = (),
        delivery: BatchCommit | None = None,
    ) -> Table:
        """Overwrite the partitions in ``rows``, and those in ``values`` even if left empty."""
        explicit_partitions = {f"{self.partition_by}={value}" for value in values}
        return self._write(
            rows,
            delivery,
            lambda folder, written_partitions: basename(folder)
            not in written_partitions | explicit_partitions,
        )()

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted data paths. Only expire them while no job is running."""
        write_dirs = [
            name for name in self.location.names() if name.startswith("write=")
        ]
        all_folders = (
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        )
        return sorted(
            {(self.location / folder).path for folder in all_folders}
            - set(self.folders())
        )

    @property
    def _journal(self) -> Journal:
        return Journal(self.location / "_journal")

    def _folders_of(self, write_dir: str) -> list[str]:
        partitions = [
            name for name in (self.location / write_dir).names() if "=" in name
        ]
        return (
            [f"{write_dir}/{name}" for name in partitions]
            if self.partition_by
            else [write_dir]
        )

    def _read(self, folders: list[str], snapshot: dict) -> DataFrame:
        spark = self.location.spark
        schema = StructType.fromJson(snapshot["schema"])
        if not folders:
            return create_empty_df(spark, schema)
        paths = [(self.location / folder).path for folder in folders]
        options = {"basePath": self.location.path, **_FORMAT_OPTIONS[self.file_format]}
        quoted_columns = (
            "`{}`".format(name.replace("`", "``")) for name in schema.names
        )
        return spark.read.load(paths, self.file_format, schema, **options).select(
            *quoted_columns
        )

    def _small_folders(self, folders: list[str]) -> list[str]:
        """Select the folders to compact in partitions with more than ``MAX_FOLDERS`` folders.

        The oldest folders are skipped as long as each is larger than all newer ones combined, so
        a row is rewritten only when its folder at least doubles in size.
        """
        by_partition = defaultdict(list)
        small_folders = []
        for folder in folders:
            by_partition[folder.partition("/")[2]].append(folder)
        for partition_folders in (
            group for group in by_partition.values() if len(group) > MAX_FOLDERS
        ):
            sizes = [(self.location / folder).size() for folder in partition_folders]
            start_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            small_folders += partition_folders[
                next(start_indices, len(partition_folders)) :
            ]
        return small_folders

    def _write(
        self,
        rows: DataFrame,
        delivery: BatchCommit | None,
        should_retain: Callable[[str, set[str]], bool],
    ) -> Callable[[], Table]:
        """Write the data files and return a callback that commits them to the table."""
        if self.has_applied(delivery):
            return lambda: self
        version, snapshot = self._journal.latest()
        target = self.location.new_child(f"write={version + 1:06d}")
        options = _FORMAT_OPTIONS[self.file_format]
        rows.write.save(
            target.path, self.file_format, partitionBy=self.partition_by, **options
        )

        added = self._folders_of(target.name)
        written_partitions = {basename(folder) for folder in added}
        retained = [
            folder
            for folder in snapshot.get("folders", [])
            if should_retain(folder, written_partitions)
        ]
        schema = rows.schema
        if (
            retained
            and StructType.fromJson(snapshot["schema"]).simpleString()
            != schema.simpleString()
        ):
            raise ValueError(
                f"the new rows' columns differ from those of {self.location.path}"
            )
        entry = snapshot | {"schema": schema.jsonValue(), "folders": retained + added}
        if delivery:
            entry["deliveries"] = snapshot.get("deliveries", {}) | {
                delivery.source: delivery.number
            }
            entry["notes"] = delivery.notes or snapshot.get("notes")

        def commit() -> Table:
            self._journal.add(version + 1, entry)
            return self

        return commit
