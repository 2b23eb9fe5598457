"""The fact table, which can reference external historical data without copying it."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.schema import FACT_SCHEMA, LOAD, STRING, columns
from runsheet.sources.catalog import (
    PendingWrite,
    LoadPartitionedTable,
    Namespace,
    Table,
    is_in_loads,
)
from runsheet.sources.filesystem import Folder, escape_glob
from runsheet.warehouse.layout import ADOPTED_SUFFIX, with_batch_load

ATTACHMENTS_SCHEMA = columns(etl_load=STRING, path=STRING)


def _may_include_attached_loads(loads: Collection[str] | None) -> bool:
    return loads is None or any(load.endswith(ADOPTED_SUFFIX) for load in loads)


class FactTable(LoadPartitionedTable):
    """A fact table made up of managed loads and read-only external loads attached in place.

    Attached loads are copy-on-write, and removing one only drops the reference to it. Until an
    attached load is copied, ``read`` includes it but the catalog table does not.
    ``open_attachments`` returns the table that lists the attached loads.
    """

    def __init__(
        self, namespace: Namespace, name: str, open_attachments: Callable[[], Table]
    ):
        super().__init__(namespace, name, FACT_SCHEMA)
        self._attachments = open_attachments

    def _facts_at(self, path: str) -> DataFrame:
        return with_batch_load(
            self.spark.read.schema(FACT_SCHEMA).parquet(escape_glob(path)),
            ADOPTED_SUFFIX,
        )

    def attach(self, path: str) -> None:
        """Register the Parquet facts at ``path`` as external loads, one per batch."""
        path = Folder(self.spark, path).path
        loads_df = self._facts_at(path).select(LOAD).distinct()
        self._attachments().replace(loads_df.withColumn("path", F.lit(path)))

    def _attached(self) -> dict[str, str]:
        """Map each attached load that has not been copied into the table to its path."""
        attachments_df = self._attachments().read()
        if not attachments_df.inputFiles():
            return {}
        managed_loads = super().loads()
        return {
            load: path
            for load, path in attachments_df.collect()
            if load not in managed_loads
        }

    def _detach(self, loads: Collection[str]) -> None:
        if _may_include_attached_loads(loads):
            attachments_df = self._attachments().read()
            if attachments_df.inputFiles():
                self._attachments().replace(attachments_df.filter(~is_in_loads(loads)))

    def loads(self) -> set[str]:
        return super().loads() | self._attached().keys()

    def locations(self) -> dict[str, str]:
        return super().locations() | self._attached()

    def read(self, loads: Collection[str] | None = None) -> DataFrame:
        df = super().read(loads)
        attached_paths = self._attached() if _may_include_attached_loads(loads) else {}
        selected_loads = (
            attached_paths.keys()
            if loads is None
            else attached_paths.keys() & set(loads)
        )
        for path in {attached_paths[load] for load in selected_loads}:
            df = df.unionByName(
                self._facts_at(path).filter(is_in_loads(selected_loads))
            )
        return df

    def publish(
        self, pending_write: PendingWrite, replacing: Collection[str] = ()
    ) -> None:
        super().publish(pending_write, replacing)
        self._detach(replacing)

    def remove(self, loads: Collection[str]) -> None:
        self._detach(loads)
        super().remove(loads)
