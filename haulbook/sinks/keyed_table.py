"""A Parquet table that supports upserts by key, for clusters without a table format that provides MERGE."""

import json
import logging
import re
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.operators.joins import join_lookup
from haulbook.schemas import BOOLEAN, INT, schema_of
from haulbook.storage import HadoopPath

_log = logging.getLogger(__name__)

_DEFINITION_FILE = "_table.json"

# Each version folder contains either a full snapshot or a delta on top of the base version in its name.
_VERSION_FOLDER = re.compile(r"(?P<version>\d{9})\.(?:snapshot|after-(?P<base>\d{9}))")
_MAX_LIVE_FOLDERS = 16


class KeyedTable:
    """A merge-on-read table with upserts and deletes on plain Parquet. Supports one writer at a time.

    Each write creates a new version folder that becomes visible only once Spark adds its ``_SUCCESS`` marker, so writes
    are atomic and idempotent. Write cost is proportional to the rows changed. Reads apply later deltas to the latest
    snapshot by key; a key may have any number of rows. Files are never deleted: :meth:`superseded` lists the folders
    that a retention policy may remove.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType
    ):
        """Open the table at ``path``, creating an empty one if it does not exist."""
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self.keys = list(keys)
        self.schema = schema_of(
            **{field.name: field.dataType for field in schema}
        ).toNullable()
        definition = {"keys": self.keys, "schema": self.schema.jsonValue()}
        if not self.folder.holds(_DEFINITION_FILE):
            if any(not name.startswith(".") for name in self.folder.names()):
                raise ValueError(
                    f"{path} already holds files that are not a keyed table"
                )
            self.folder.write_text(_DEFINITION_FILE, json.dumps(definition))
        elif json.loads(self.folder.read_text(_DEFINITION_FILE)) != definition:
            raise ValueError(
                f"the table at {path} has other keys or columns than {self.keys} and {self.schema.names}"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using its stored keys and schema."""
        definition = json.loads(HadoopPath(spark, path).read_text(_DEFINITION_FILE))
        return cls(
            spark, path, definition["keys"], StructType.fromJson(definition["schema"])
        )

    def is_new(self) -> bool:
        """Return True if no write has been committed yet."""
        return not self._live_folders()

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result."""
        return self._current_rows()

    def upsert(self, df: DataFrame, deleted: Column | None = None) -> None:
        """Replace all rows for each key in ``df``. Rows matching ``deleted`` act as tombstones for their keys."""
        deleted = F.lit(False) if deleted is None else deleted.eqNullSafe(True)
        live_folders = self._live_folders()
        if not live_folders:
            self.overwrite(df.filter(~deleted))
            return
        metadata_cols = F.lit(self._next_version()).alias("_version"), deleted.alias(
            "_deleted"
        )
        self._write(df.select(*self._columns(), *metadata_cols), after=live_folders[-1])
        if len(live_folders) >= _MAX_LIVE_FOLDERS:
            self._fold_newest()

    def replace(self, keys: DataFrame, df: DataFrame) -> None:
        """Atomically delete all rows matching ``keys`` and upsert ``df``."""
        deletes_df = keys.select(*self.keys, F.lit(True).alias("_cleared"))
        self.upsert(
            df.select(*self._columns()).unionByName(
                deletes_df, allowMissingColumns=True
            ),
            F.col("_cleared"),
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df.select(*self._columns()))

    def compact(self) -> None:
        """Compact all deltas into a new snapshot that any Parquet reader can read directly."""
        self.overwrite(self._current_rows(many_changes=True))

    def superseded(self) -> list[str]:
        """List the folders that new reads no longer need, excluding any whose write may still be in progress."""
        live_folders = self._live_folders()
        return [
            self._path(name)
            for name in self._folders()
            if live_folders and name < live_folders[-1] and name not in live_folders
        ]

    def _current_rows(self, many_changes: bool = False) -> DataFrame:
        live_folders = self._live_folders()
        if not live_folders:
            return self.spark.range(0).select().to(self.schema)
        if len(live_folders) == 1:
            return self.spark.read.schema(self.schema).parquet(
                self._path(live_folders[0])
            )
        return (
            self._overlay(live_folders, many_changes)
            .filter(~F.col("_deleted").eqNullSafe(True))
            .select(*self.schema.names)
        )

    def _overlay(self, folders: list[str], many_changes: bool) -> DataFrame:
        """Return the latest version of each key's rows across ``folders``, including tombstones.

        Set ``many_changes`` when the changed keys may cover most of the table, to prevent broadcasting them.
        """
        reader = self.spark.read.schema(
            StructType([*self.schema, *schema_of(_version=INT, _deleted=BOOLEAN)])
        )
        paths = list(map(self._path, folders))
        latest_version = F.col("_last_change")
        changes_df = (
            reader.parquet(*paths[1:])
            .groupBy(*self.keys)
            .agg(F.max("_version").alias("_last_change"))
        )
        joined_df = join_lookup(
            reader.parquet(*paths),
            changes_df.hint("merge") if many_changes else changes_df,
            self.keys,
        )
        return joined_df.filter(
            latest_version.isNull() | (F.col("_version") == latest_version)
        ).drop("_last_change")

    def _fold_newest(self) -> None:
        """Compact the newest folders. An older one is rewritten only once later deltas total at least its size."""
        live_folders = self._live_folders()
        sizes = [
            HadoopPath(self.spark, self._path(name)).size() for name in live_folders
        ]
        split_index = len(live_folders) // 2
        while split_index and sizes[split_index - 1] <= sum(sizes[split_index:]):
            split_index -= 1
        if split_index:
            self._write(
                self._overlay(live_folders[split_index:], many_changes=True),
                after=live_folders[split_index - 1],
            )
        else:
            self.compact()

    def _live_folders(self) -> list[str]:
        """Return the latest committed version folder and its chain of base versions, snapshot first."""
        folders = {_parse_version(name): name for name in self._folders()}
        committed = (
            name
            for name in reversed(folders.values())
            if self.folder.holds(f"{name}/_SUCCESS")
        )
        if (latest := next(committed, None)) is None:
            return []
        live_folders = [latest]
        while base_version := _VERSION_FOLDER.fullmatch(live_folders[0])["base"]:
            live_folders.insert(0, folders[int(base_version)])
        return live_folders

    def _write(self, df: DataFrame, after: str | None = None) -> None:
        suffix = f"after-{_parse_version(after):09d}" if after else "snapshot"
        path = self._path(f"{self._next_version():09d}.{suffix}")
        _log.info("writing %s", path)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)

    def _columns(self) -> list[Column]:
        return [F.col(field.name).cast(field.dataType) for field in self.schema]

    def _folders(self) -> list[str]:
        return [name for name in self.folder.names() if _VERSION_FOLDER.fullmatch(name)]

    def _next_version(self) -> int:
        return max(map(_parse_version, self._folders()), default=0) + 1

    def _path(self, name: str) -> str:
        return f"{self.folder.path}/{name}"


def is_keyed_table(spark: SparkSession, path: str) -> bool:
    return HadoopPath(spark, path).holds(_DEFINITION_FILE)


def _parse_version(folder: str) -> int:
    return int(_VERSION_FOLDER.fullmatch(folder)["version"])
