"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from typing import NamedTuple

from runsheet.schema import RUN_COLUMNS


class AuditedFile(NamedTuple):
    verdict: str
    missing_columns: int | None
    unknown_columns: int | None
    runs: list[dict[str, str]]


def parse_csv(text: str) -> tuple[list[list[str]], bool]:
    """Parse CSV character by character, returning the records and whether the quoting is valid."""
    records = []
    record = []
    field = ""
    state = "start"
    quoting_valid = True
    pos = 1 if text.startswith("\N{ZERO WIDTH NO-BREAK SPACE}") else 0
    while pos < len(text):
        char, char_pair = text[pos], text[pos : pos + 2]
        pos += 1
        if state == "quoted":
            if char_pair == '""':
                field, pos = field + '"', pos + 1
            elif char == '"':
                state = "closed"
            else:
                field += char
        elif char_pair == "\r\n":
            continue
        elif char == "\n":
            if record or state != "start":
                records.append([*record, field])
            record, field, state = [], "", "start"
        elif char == ",":
            record = [*record, field]
            field = ""
            state = "start"
        elif char == '"' and state == "start":
            state = "quoted"
        else:
            quoting_valid = quoting_valid and state != "closed"
            field, state = field + char, "plain"
    if record or state != "start":
        records.append([*record, field])
    return records, quoting_valid and state != "quoted"


def audit_csv(text: str | None) -> AuditedFile:
    records, quoting_valid = parse_csv(text or "")
    if not records:
        return AuditedFile("no_header", None, None, [])
    header = [name.strip().lower() for name in records[0]]
    missing = [name for name in RUN_COLUMNS if name not in header]
    unknown = [name for name in header if name not in RUN_COLUMNS]
    if (
        unknown
        or len(set(header)) < len(header)
        or {"incident_dt", "incident_county"} & set(missing)
    ):
        return AuditedFile("bad_header", len(missing), len(unknown), [])
    if not quoting_valid or any(len(record) != len(header) for record in records):
        return AuditedFile("ragged", len(missing), 0, [])
    runs = [
        dict.fromkeys(RUN_COLUMNS, "") | dict(zip(header, record))
        for record in records[1:]
    ]
    return AuditedFile("ok", len(missing), 0, runs)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def is_within_one_edit(left: str, right: str) -> bool:
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    first_diff = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    return first_diff is None or any(
        left[first_diff + i :] == right[first_diff + j :]
        for i, j in ((0, 1), (1, 0), (1, 1))
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components
