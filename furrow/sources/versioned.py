"""Keyed, versioned Parquet tables with atomic upserts whose cost scales with the size of the change."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from furrow.small_tables import create_local_df
from furrow.sources.files import Journal, Location

# Optional boolean column that marks deletes. Tombstones supersede older rows and are filtered out on read.
TOMBSTONE = "is_tombstone"
MAX_FOLDERS = 8

_WRITTEN_IN = "written_in"


class _Snapshot(NamedTuple):
    """Metadata for one table version. `folders` maps each data folder to its size in bytes, oldest first."""

    schema: StructType
    keys: Sequence[str]
    order: Sequence[str]
    folders: dict[str, int]


class VersionedTable:
    """A merge-on-read table with one Parquet folder per change and a commit log that tracks the active folders.

    For each key, reads return the rows that rank highest by the `order` columns, with ties going to the latest
    write. Files are never overwritten or deleted, so readers and interrupted writers always see a consistent
    snapshot. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._journal = Journal(spark, f"{path}/_versions")

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table does not exist."""
        return self._journal.last_number()

    def create_if_absent(
        self, schema: StructType, keys: Sequence[str], order: Sequence[str] = ()
    ) -> None:
        """Create an empty table if none exists. An existing table keeps its rows and keys."""
        if not self.version():
            self._commit(1, _Snapshot(schema, keys, order, {}))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest."""
        snapshot = self._snapshot(version or self.version())
        df = self._resolve(snapshot, list(snapshot.folders))
        return (
            df.filter(~col(TOMBSTONE)).drop(TOMBSTONE)
            if TOMBSTONE in df.columns
            else df
        )

    def replace(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Commit a new version that replaces the table's contents with `df`."""
        version = self.version() + 1
        self._commit(version, _Snapshot(df.schema, keys, (), self._write(df, version)))

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert rows by key into a new data folder, without reading or rewriting existing rows.

        When the folder count exceeds `MAX_FOLDERS`, the newest folders are compacted into one. An older folder is
        included only once they total at least half its size, which keeps write amplification logarithmic.
        """
        version = self.version() + 1
        snapshot = self._snapshot(version - 1)
        folders = snapshot.folders | self._write(
            updates_df.select(*snapshot.schema.names), version
        )
        if len(folders) > MAX_FOLDERS:
            to_compact = dict([folders.popitem(), folders.popitem()])
            while folders and next(reversed(folders.values())) <= 2 * sum(
                to_compact.values()
            ):
                to_compact.update([folders.popitem()])
            folders |= self._write(
                self._resolve(snapshot, list(reversed(to_compact))).hint("rebalance"),
                version,
            )
        self._commit(version, snapshot._replace(folders=folders))

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by the current version. Delete them only when no writer is running."""
        active_folders = self._snapshot(self.version()).folders
        names = sorted(Location(self._spark, self._path).names())
        return [
            f"{self._path}/{name}"
            for name in names
            if name.startswith("data-") and name not in active_folders
        ]

    def _resolve(self, snapshot: _Snapshot, folders: list[str]) -> DataFrame:
        """Return the highest-ranked rows per key across `folders`.

        Rows in the base folder (the oldest and largest) are ranked only if their key has been updated.
        """
        if not folders:
            return create_local_df(self._spark, [], snapshot.schema)
        reader = self._spark.read.schema(
            StructType([*snapshot.schema]).add(_WRITTEN_IN, "long")
        )
        base_path, *update_paths = (f"{self._path}/{folder}" for folder in folders)
        base_df = reader.parquet(base_path)
        if not update_paths:
            return base_df.drop(_WRITTEN_IN)
        updates_df = reader.parquet(*update_paths)
        join_cond = [base_df[key].eqNullSafe(updates_df[key]) for key in snapshot.keys]
        to_rank = (
            updates_df.union(base_df.join(updates_df, join_cond, "left_semi"))
            if snapshot.order
            else updates_df
        )
        window = Window.partitionBy(*snapshot.keys).orderBy(
            *map(desc, [*snapshot.order, _WRITTEN_IN])
        )
        latest_df = to_rank.withColumn(_WRITTEN_IN, rank().over(window)).filter(
            col(_WRITTEN_IN) == 1
        )
        return (
            base_df.join(updates_df, join_cond, "left_anti")
            .drop(_WRITTEN_IN)
            .union(latest_df.drop(_WRITTEN_IN))
        )

    def _snapshot(self, version: int) -> _Snapshot:
        if not version:
            raise FileNotFoundError(f"There is no versioned table at {self._path}.")
        entry = self._journal.read(version)
        return _Snapshot(**entry | {"schema": StructType.fromJson(entry["schema"])})

    def _commit(self, version: int, snapshot: _Snapshot) -> None:
        self._journal.write(
            version, {**snapshot._asdict(), "schema": snapshot.schema.jsonValue()}
        )

    def _write(self, df: DataFrame, version: int) -> dict[str, int]:
        folder = f"data-{uuid.uuid4().hex}"
        df.withColumn(_WRITTEN_IN, lit(version).cast("long")).write.parquet(
            f"{self._path}/{folder}"
        )
        return {folder: Location(self._spark, f"{self._path}/{folder}").size()}
