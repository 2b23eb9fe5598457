"""Compaction of small micro-batch loads, to limit catalog partitions and file listing overhead."""

from __future__ import annotations

import re
from collections.abc import Sequence

from runsheet.sources.catalog import LoadPartitionedTable
from runsheet.warehouse.layout import with_shared_load


def _list_micro_batch_loads(
    table: LoadPartitionedTable, stream_name: str
) -> dict[str, int]:
    """Map each load that the stream wrote to ``table`` to its micro-batch ID."""
    matches = (
        re.fullmatch(rf"{re.escape(stream_name)}-(\d+)", load) for load in table.loads()
    )
    return {match[0]: int(match[1]) for match in matches if match}


def compact(
    tables: Sequence[LoadPartitionedTable], stream_name: str, max_micro_batch_id: int
) -> str:
    """Compact a stream's micro-batches, up to and including ``max_micro_batch_id``, into one load.

    Returns the name of the compacted load. Rows and keys are unchanged, and an interrupted
    compaction can be completed by retrying with the same arguments. The latest micro-batch cannot
    be compacted, because a restarted stream may replay it.
    """
    loads_per_table = [_list_micro_batch_loads(table, stream_name) for table in tables]
    if not any(
        micro_batch_id > max_micro_batch_id
        for loads in loads_per_table
        for micro_batch_id in loads.values()
    ):
        raise ValueError(
            f"stream {stream_name} has stored no micro-batch after number {max_micro_batch_id}"
        )
    compacted_load = f"{stream_name}.through-{max_micro_batch_id}"
    for table, loads in zip(tables, loads_per_table):
        if source_loads := {
            load
            for load, micro_batch_id in loads.items()
            if micro_batch_id <= max_micro_batch_id
        }:
            table.write(
                with_shared_load(
                    table.read(source_loads).hint("rebalance"), compacted_load
                ),
                source_loads,
            )
    return compacted_load
