"""Versioned external catalog tables, updated by writing new files and switching the table location.

Writes never overwrite files, so a failed write leaves the table intact. Superseded files are deleted
only by the application that wrote them; files from earlier runs remain on disk, unreferenced.
A table missing from the catalog is recovered from its files. Only one application may write at a time.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runsheet.runtime import ScratchDir
from runsheet.schema import LOAD, STRING, columns
from runsheet.session import BULK_WRITE_CONF, session_defaults
from runsheet.sources.filesystem import Folder, OwnedFolder, escape_glob

SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
COMMIT_MARKER = "_done"
# Retain recent versions because in-flight queries keep reading the version they started with.
RETAINED_VERSIONS = 5


def to_sql_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for clauses that do not support parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def validate_name(name: str) -> str:
    """Return ``name`` if it is safe to use unescaped in paths and SQL, otherwise raise ``ValueError``."""
    if not SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} may hold only ASCII letters, digits, '_', '.' and '-'"
        )
    return name


def _format_column_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def _format_partition_spec(partition: str) -> str:
    pairs = (part.split("=") for part in partition.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {to_sql_literal(value)}' for column, value in pairs)})"


def _list_load_folders(version: Folder) -> dict[str, Folder]:
    return {
        name.removeprefix(f"{LOAD}="): version / name
        for name in version.names(f"{LOAD}=")
    }


def _get_registered_version(spark: SparkSession, table_or_partition: str) -> str:
    """Return the version registered in the catalog, which is stale if a writer stopped before the swap."""
    description = spark.sql(f"DESCRIBE EXTENDED {table_or_partition}").collect()
    location = next(value for name, value, _ in description if name == "Location")
    return re.findall(r"/(v\d+)(?=/|$)", location)[-1]


def is_in_loads(loads: Collection[str]) -> Column:
    return F.col(LOAD).isin(sorted(loads))


class Namespace:
    """A catalog schema whose tables are stored under one folder. Created if it does not exist."""

    def __init__(self, name: str, folder: Folder):
        self.spark = folder.spark
        self.name = validate_name(name)
        self.folder = folder
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{name}` LOCATION {to_sql_literal(folder.path)}"
        )
        location = dict(self.spark.sql(f"DESCRIBE SCHEMA `{name}`").collect())[
            "Location"
        ]
        if folder.path not in (location, unquote(location)):
            raise ValueError(f"namespace {name} already belongs to {location}")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Namespace:
        """Create a namespace in a scratch directory that lasts for the lifetime of the application."""
        scratch_dir = ScratchDir(spark)
        return cls(f"{scratch_dir.catalog_prefix}tables", scratch_dir / "tables")

    def qualified(self, table: str) -> str:
        return f"`{self.name}`.`{validate_name(table)}`"


@cache
def _get_owned_versions(application_id: str, table_path: str) -> dict[str, OwnedFolder]:
    """Return the versions this application wrote and may delete, shared by all instances of a table."""
    return {}


class _TableVersions:
    """A table's version folders (``v0``, ``v1``, ...): one per write, valid once it has a commit marker."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.own = _get_owned_versions(
            folder.spark.sparkContext.applicationId, folder.path
        )

    def _numbers(self) -> list[int]:
        return sorted(
            int(name[1:]) for name in self.folder.names("v") if name[1:].isdigit()
        )

    def all(self) -> list[Folder]:
        return [self.folder / f"v{number}" for number in self._numbers()]

    def finished(self) -> list[Folder]:
        """Return the committed versions, oldest first."""
        return [version for version in self.all() if (version / COMMIT_MARKER).exists()]

    def begin(self) -> OwnedFolder:
        version = OwnedFolder(self.folder, f"v{max(self._numbers(), default=-1) + 1}")
        # A version number is reused only if its folder was deleted, so drop the stale entries.
        for stale_key in [
            key for key, folder in self.own.items() if folder.name == version.name
        ]:
            del self.own[stale_key]
        return version

    def finish(self, version: OwnedFolder) -> None:
        (version / COMMIT_MARKER).create()


class Table:
    """An unpartitioned table that supports appends and full overwrites."""

    def __init__(self, namespace: Namespace, name: str, schema: StructType):
        self.spark = namespace.spark
        self.schema = schema.toNullable()
        self.name = namespace.qualified(name)
        self._versions = _TableVersions(namespace.folder / name)
        if self.spark.catalog.tableExists(self.name):
            return
        location = self._current_folder()
        location.create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_format_column_ddl(schema)}) "
            f"USING parquet LOCATION {to_sql_literal(location.path)}"
        )

    def _current_folder(self) -> Folder:
        committed_versions = self._versions.finished()
        return (
            committed_versions[-1]
            if committed_versions
            else self._versions.folder / "v0"
        )

    def retired(self) -> list[Folder]:
        """Return the version folders that the table no longer references."""
        active_versions = self._current_folder().name, _get_registered_version(
            self.spark, self.name
        )
        return [
            version
            for version in self._versions.all()
            if version.name not in active_versions
        ]

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def is_empty(self) -> bool:
        df = self.read()
        return not df.inputFiles() or df.isEmpty()

    def append(self, df: DataFrame) -> None:
        df.select(*self.schema.names).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may be derived from this table."""
        version = self._versions.begin()
        df.select(*self.schema.names).to(self.schema).write.parquet(
            version.path, "append"
        )
        self._versions.finish(version)
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(version.path)}"
        )
        owned_versions = self._versions.own
        owned_versions[version.name] = version
        if len(owned_versions) > RETAINED_VERSIONS:
            owned_versions.pop(next(iter(owned_versions))).remove()


@dataclass(frozen=True, eq=False)
class PendingWrite:
    """An uncommitted write to a Parquet table that can be audited before it is published to readers."""

    folder: OwnedFolder
    schema: StructType

    def read(self, loads: Collection[str] | None = None) -> DataFrame:
        reader = self.folder.spark.read.schema(self.schema)
        df = reader.parquet(escape_glob(self.folder.path))
        return df if loads is None else df.filter(is_in_loads(loads))

    def discard(self, loads: Collection[str]) -> None:
        self.folder.remove_entries([f"{LOAD}={load}" for load in loads])


class LoadPartitionedTable:
    """A table partitioned by load, where each load is written, replaced and removed as a unit.

    Writes are idempotent: rewriting a load replaces it, so a retried job or micro-batch adds no duplicates.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: StructType,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        subpartition: str | None = None,
    ):
        self.spark = namespace.spark
        self.schema = schema.toNullable()
        self.name = namespace.qualified(name)
        self._format = file_format
        self._options = dict(options or {})
        self._subpartition = subpartition
        self._partitioning = [LOAD, subpartition] if subpartition else [LOAD]
        self._stored_schema = columns(
            self.schema, **dict.fromkeys(self._partitioning, STRING)
        )
        self._versions = _TableVersions(namespace.folder / name)
        if not self.spark.catalog.tableExists(self.name):
            self._create()

    def _create(self) -> None:
        options = ", ".join(
            f"{key} {to_sql_literal(value)}" for key, value in self._options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_format_column_ddl(self._stored_schema)}) "
            f"USING {self._format} {options and f'OPTIONS ({options})'} "
            f"PARTITIONED BY ({', '.join(self._partitioning)}) "
            f"LOCATION {to_sql_literal(self._versions.folder.path)}"
        )
        self._point_to(self._current_folders(), registered={})

    def _current_folders(self) -> dict[str, Folder]:
        """Return the latest committed folder for each load. A removed load has an empty folder."""
        latest_folders: dict[str, Folder] = {}
        for version in self._versions.finished():
            latest_folders |= _list_load_folders(version)
        return latest_folders

    def retired(self) -> list[Folder]:
        """Return the load folders that the table no longer references."""
        active_paths = {folder.path for folder in self._current_folders().values()}
        for partition, load in self._partitions().items():
            version = _get_registered_version(
                self.spark, f"{self.name} {_format_partition_spec(partition)}"
            )
            active_paths.add(f"{self._versions.folder.path}/{version}/{LOAD}={load}")
        load_folders = (
            _list_load_folders(version).values() for version in self._versions.all()
        )
        return [
            folder
            for folders in load_folders
            for folder in folders
            if folder.path not in active_paths
        ]

    def _partitions(self) -> dict[str, str]:
        """Map each partition registered in the catalog (``column=value/...``) to its load."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {
            name: name.split("/")[0].removeprefix(f"{LOAD}=")
            for (name,) in partition_rows
        }

    def _partitions_in(self, load: str, folder: Folder) -> dict[str, str]:
        """Map each partition in a load's folder to its path."""
        if self._subpartition:
            subpartitions = folder.names(f"{self._subpartition}=")
            return {
                f"{LOAD}={load}/{name}": f"{folder.path}/{name}"
                for name in subpartitions
            }
        return {} if folder.is_empty() else {f"{LOAD}={load}": folder.path}

    def _point_to(
        self, load_folders: Mapping[str, Folder], registered: Mapping[str, str]
    ) -> None:
        """Sync each load's catalog partitions with its folder, dropping loads whose folder is empty."""
        targets = {
            name: f"LOCATION {to_sql_literal(path)}"
            for load, folder in load_folders.items()
            for name, path in self._partitions_in(load, folder).items()
        }
        existing = {name for name, load in registered.items() if load in load_folders}
        clauses = [
            f"{_format_partition_spec(name)} SET {targets[name]}"
            for name in existing & targets.keys()
        ]
        if to_add := targets.keys() - existing:
            clauses.append(
                "ADD "
                + " ".join(
                    f"{_format_partition_spec(name)} {targets[name]}" for name in to_add
                )
            )
        if to_drop := existing - targets.keys():
            clauses.append("DROP " + ", ".join(map(_format_partition_spec, to_drop)))
        for clause in clauses:
            self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def loads(self) -> set[str]:
        """Return the loads that have rows in this table, using only catalog metadata."""
        return set(self._partitions().values())

    def locations(self) -> dict[str, str]:
        """Return the path of each load. Files are immutable, so any change to a load changes its path."""
        folders = self._current_folders()
        return {load: folders[load].path for load in self._partitions().values()}

    def read(self, loads: Collection[str] | None = None) -> DataFrame:
        df = self.spark.table(self.name)
        return df if loads is None else df.filter(is_in_loads(loads))

    def draft(self, df: DataFrame, notes: Sequence[str] = ()) -> PendingWrite:
        """Write ``df`` as an uncommitted version. ``notes`` names extra audit-only columns."""
        schema = columns(
            self._stored_schema, StructType([df.schema[name] for name in notes])
        )
        output_df = df.select(*schema.names).to(schema)
        writer = output_df.write.options(**self._options).partitionBy(
            self._partitioning
        )
        version = self._versions.begin()
        with session_defaults(df.sparkSession, BULK_WRITE_CONF):
            writer.save(version.path, self._format, "append")
        return PendingWrite(version, schema)

    def publish(
        self, pending_write: PendingWrite, replacing: Collection[str] = ()
    ) -> None:
        """Commit a pending write and remove any loads in ``replacing`` for which it has no rows."""
        registered = self._partitions()
        # An empty folder is a tombstone that preserves the removal if the table is recovered from files.
        for load in set(replacing).intersection(registered.values()):
            (pending_write.folder / f"{LOAD}={load}").create()
        self._versions.finish(pending_write.folder)
        changed_loads = _list_load_folders(pending_write.folder)
        self._point_to(changed_loads, registered)
        owned_versions = self._versions.own
        for superseded in {
            owned_versions[load] for load in changed_loads if load in owned_versions
        }:
            superseded.remove_entries(
                [folder.name for folder in changed_loads.values()]
            )
        owned_versions |= dict.fromkeys(changed_loads, pending_write.folder)

    def write(self, df: DataFrame, replacing: Collection[str] = ()) -> None:
        """Write and publish ``df``, which may be derived from this table."""
        self.publish(self.draft(df), replacing)

    def remove(self, loads: Collection[str]) -> None:
        """Delete ``loads`` from the table, skipping any that have no rows."""
        if existing_loads := self.loads().intersection(loads):
            self.publish(
                PendingWrite(self._versions.begin(), self._stored_schema),
                existing_loads,
            )
