"""Generate small synthetic input tables with nulls, duplicates, ties and malformed text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from runsheet.schema import DATE_COLUMNS, DIMENSION_KEYS, MINUTES_COLUMNS, RUN_COLUMNS
from runsheet.sources.extracts import SCHEMAS

COUNTIES = ["ALDER", "ALDER", "Alder", "ALDERS", "BIRCH"]
COUNTIES += ["CAÑON", "cañon", "ELM VALE", "O", "ALDER "]
COMPLAINTS = [
    "FALL",
    "FALL",
    "fall",
    "chest pain",
    "Chest Pain",
    'said "ouch", twice',
    "NA",
    "a\\",
]
LOCATIONS = [
    "NECK",
    "neck",
    "lower leg",
    "Lower Leg",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
]
FINDINGS = [
    "cough",
    "couch",
    "coughs",
    "rough",
    "ough",
    "two\nlines",
    "cr\r\nlf",
    "1:x",
    "めまい",
]
LEVELS = [
    "BASIC",
    "basic",
    "senior crew",
    "Senior Crew",
    "NOT RECORDED",
    "not recorded",
    "MEDIC",
]
TEXTS = {
    "incident_county": COUNTIES,
    "chief_complaint_dispatch": COMPLAINTS,
    "chief_complaint_anatomic_loc": LOCATIONS,
    "primary_symptom": FINDINGS,
    "provider_impression_primary": FINDINGS[:2] + FINDINGS[-2:],
    "disposition_ed": ["ADMITTED", "sent home", None],
    "disposition_hospital": ["NULL", "#moved", None],
    "injury_flg": ["YES", "NO", "UNKNOWN"],
    "naloxone_given_flg": ["YES", "y", "No", "N", " yes"],
    "medication_given_other_flg": ["YES", "Y", "no", "?"],
    "destination_type": ["CLINIC", "tab\tbed"],
    "provider_type_structure": ["PRIVATE", "private", "town brigade"],
    "provider_type_service": ["RESCUE", "urgent call"],
    "provider_type_service_level": LEVELS,
}
PADDING = [""] * 8 + [" ", "\t", "\xa0", "\x1f", "\N{IDEOGRAPHIC SPACE}"]
EDGE_CASE_DATES = [date(1, 1, 1), date(1582, 10, 10), date(1900, 1, 1)]
EDGE_CASE_DATES += [date(2019, 12, 31), date(2020, 1, 1)]
DATE_FORMATS = [
    "{0:04}-{1:02}-{2:02}",
    "{1}/{2}/{0:04} 7:05",
    "{0:04}{1:02}{2:02}",
    "{0:04}-{1}-{2}T23:59Z",
]
BAD_DATES = [
    "2023-02-29",
    "0000-01-01",
    "2024-01-15 junk",
    "1/2/24",
    "2024-01-15 24:00",
]
BAD_DATES += ["NA", "", None]
EDGE_CASE_MINUTES = ["-1", "-0", "8.5", "1e2", "12.", "32767", "32768", "Inf", "-inf"]
EDGE_CASE_MINUTES += ["NaN", "5d", "", None]
# This timestamp falls in a DST gap, so it does not exist in the test session's time zone.
BATCH_STARTED_AT = datetime(2026, 3, 8, 2, 30, 0, 123456)

RECEIVED = range(21, 30)
STAGED = range(11, 18)
LOADED = range(1, 5)


def write_input_tables(
    output_dir: Path, tables: Mapping[str, Sequence[Mapping]]
) -> str:
    """Write every input table as Parquet. Omitted tables are empty and omitted fields are null."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class _EdgeCaseGenerator(Random):
    def mostly(
        self, default: object, *alternatives: object, odds: float = 0.1
    ) -> object:
        return self.choice(alternatives or [None]) if self.random() < odds else default

    def padded(self, text: str | None) -> str | None:
        return text and self.choice(PADDING) + text + self.choice(PADDING)

    def day(self) -> date:
        base_date = self.choice(
            [date(2021, 1, 1), date(2023, 6, 1), date(2024, 6, 1), date(2025, 1, 1)]
        )
        return base_date + timedelta(
            self.choice([-181, -180, -28, -7, -1, 0, 0, 1, 2, 6, 56, 179, 180])
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + [dict(row) for row in self.choices(rows, k=len(rows) // 5)]

    def typed_run(self) -> dict:
        day = self.mostly(self.day(), *EDGE_CASE_DATES[1:])
        run = {
            name: self.mostly(self.choice(values), None, "")
            for name, values in TEXTS.items()
        }
        run |= {
            name: self.mostly(day + timedelta(self.randint(-1, 2)))
            for name in DATE_COLUMNS
        }
        for name in MINUTES_COLUMNS:
            run[name] = self.mostly(self.randint(0, 12), None, 600, 32767)
        valid_fields = {
            "incident_county": self.choice(COUNTIES),
            "injury_flg": run["injury_flg"] or None,
        }
        return run | valid_fields | {"incident_dt": day}

    def faulty_run(self) -> dict:
        violations = [
            {"incident_dt": None},
            {"incident_county": None},
            {"incident_dt": date(2026, 3, 9)},
            {"incident_dt": date(2031, 1, 1)},
            {"injury_flg": "yes"},
            {"provider_to_scene_mins": -32768},
            {"provider_to_destination_mins": -1},
        ]
        return self.typed_run() | self.choice(violations) | self.choice(violations)

    def raw_run(self) -> dict:
        run = self.typed_run()
        for name in DATE_COLUMNS:
            day = self.mostly(run[name], *EDGE_CASE_DATES, odds=0.02)
            text = day and self.choice(DATE_FORMATS).format(
                day.year, day.month, day.day
            )
            run[name] = self.mostly(text, *BAD_DATES, odds=0.04)
        for name in MINUTES_COLUMNS:
            run[name] = self.mostly(str(run[name]), *EDGE_CASE_MINUTES, odds=0.2)
        edge_case_counties = None, " ", "CANON", "BRICH", "OAK"
        run["incident_county"] = self.mostly(
            run["incident_county"], *edge_case_counties
        )
        return {name: self.padded(value) for name, value in run.items()}

    def batch(self, batch_id: int, phase: str) -> dict:
        return {
            "etl_batch_id": batch_id,
            "phase": phase,
            "source_file": self.choice(
                ["in/2019/runs.csv", "a 2024 (1).csv", f"x119{batch_id}.csv"]
            ),
            "started_at": BATCH_STARTED_AT + timedelta(days=batch_id % 3 - 1),
            "environment": [None, "dev", "test", "prod", "Prod"][batch_id % 5],
            "load_mode": self.choice(
                [None, "full", "incremental", "incremental", "Incremental"]
            ),
            "from_date": self.mostly(self.day(), odds=0.3),
            "rollback_requested": self.random() < 0.3,
        }

    def run_feed(self) -> list[dict]:
        """Generate raw feed rows.

        Batch 21 is empty, batches 22 to 24 each have one row that fails the batch, and batch 99
        is missing from load_batches.
        """
        batch_ids = [*RECEIVED[1:], 99]
        rows = [
            self.raw_run() | {"etl_batch_id": self.choice(batch_ids)}
            for _ in range(300)
        ]
        valid_fields = {"incident_dt": "2020-05-05", "incident_county": "ALDER"}
        rows += [
            valid_fields | {"etl_batch_id": 22, "injury_flg": "é" * 21},
            valid_fields | {"etl_batch_id": 23, "injury_flg": "maybe"},
            valid_fields | {"etl_batch_id": 24, "incident_dt": "9999-12-31"},
            valid_fields
            | {"etl_batch_id": 25, "naloxone_given_flg": "\N{GRINNING FACE}" * 20},
            {"etl_batch_id": 25},
        ]
        resent_rows = [
            row | {"etl_batch_id": self.choice(RECEIVED[-3:])} for row in rows[:20] * 2
        ]
        return self.with_repeats(rows + resent_rows)

    def staged_runs(self) -> list[dict]:
        """Generate staged rows.

        Batch 11 is empty, batches 12 and 13 fail the data quality gate, and batch 98 is missing
        from load_batches.
        """
        batch_ids = [*STAGED[2:], 98]
        rows = [
            self.typed_run() | {"etl_batch_id": self.choice(batch_ids)}
            for _ in range(120)
        ]
        rows += [
            self.faulty_run() | {"etl_batch_id": self.choice([12, 13, 98])}
            for _ in range(20)
        ]
        load_times = (
            {"etl_loaded_at": BATCH_STARTED_AT + timedelta(hours=self.randint(0, 900))}
            for _ in rows
        )
        return self.with_repeats(
            [row | load_time for row, load_time in zip(rows, load_times)]
        )

    def incident_facts(self) -> list[dict]:
        """Generate fact rows, some of which reference a batch that is only staged or received."""
        runs = [self.mostly(self.typed_run(), self.faulty_run()) for _ in range(500)]
        return [
            run
            | {key: self.mostly(self.randint(0, 7)) for key in DIMENSION_KEYS}
            | {
                "incident_key": 3 * i - 5,
                "agency_id": self.mostly(self.choice([1, self.randint(1, 9)])),
                "etl_batch_id": self.choice([*LOADED, STAGED[-1], RECEIVED[-1]]),
                "etl_loaded_at": BATCH_STARTED_AT
                - timedelta(days=self.randint(0, 600)),
            }
            for i, run in enumerate(self.with_repeats(runs))
        ]

    def validity(self) -> dict:
        effective_to = self.mostly(self.day(), odds=0.3)
        is_current = self.mostly(effective_to is None, True, False, odds=0.3)
        return {
            "effective_from": self.day(),
            "effective_to": effective_to,
            "is_current": is_current,
        }

    def csv_text(self) -> str | None:
        columns = self.sample(RUN_COLUMNS[2:], self.randint(0, 20)) + list(
            RUN_COLUMNS[:2]
        )
        self.shuffle(columns)
        columns = self.mostly(
            columns, columns + columns[:1], columns + ["extra"], RUN_COLUMNS[1:]
        )
        records = [[self.padded(self.choice([name, name.upper()])) for name in columns]]
        for run in (self.raw_run() for _ in range(self.randint(0, 6))):
            run["injury_flg"] = self.mostly(
                run["injury_flg"], "maybe", "x" * 21, odds=0.05
            )
            records.append([run.get(name) or "" for name in columns])

        def format_field(value: str) -> str:
            should_quote = any(char in value for char in ",\n") or self.random() < 0.1
            return '"' + value.replace('"', '""') + '"' if should_quote else value

        line_sep = self.choice(["\n", "\r\n", "\n\n"])
        text = line_sep.join(",".join(map(format_field, record)) for record in records)
        text = (
            self.mostly("", "\N{ZERO WIDTH NO-BREAK SPACE}", line_sep, odds=0.3) + text
        )
        text += self.mostly(
            line_sep, "", "\r", ",", f'{line_sep}"open', f'{line_sep}"a"b', odds=0.3
        )
        return self.mostly(text, None, "", "\r\n")


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = _EdgeCaseGenerator(seed)
    phases = {"received": RECEIVED, "staged": STAGED, "loaded": LOADED}
    provider_cols = (
        "provider_type_structure",
        "provider_type_service",
        "provider_type_service_level",
    )
    county_names = [*COUNTIES, "OAK", "PINE", "YEW", ""]

    def random_timestamp() -> datetime:
        return BATCH_STARTED_AT - timedelta(days=gen.randint(0, 2))

    return {
        "load_batches": [
            gen.batch(n, phase)
            for phase, batch_ids in phases.items()
            for n in batch_ids
        ],
        "run_feed": gen.run_feed(),
        "staged_runs": gen.staged_runs(),
        "incident_facts": gen.incident_facts(),
        "feed_files": [
            {
                "file_id": i - 2,
                "source_file": gen.choice(
                    ["drop/a 2024.csv", "2021/b.csv", "c_20250101.csv"]
                ),
                "received_at": gen.mostly(BATCH_STARTED_AT, datetime(2024, 6, 1)),
                "csv_text": gen.csv_text(),
            }
            for i in range(60)
        ],
        "dim_geography": [
            {"geography_key": key, "incident_county": name}
            for key, name in enumerate(gen.choices(county_names, k=6), start=1)
        ],
        "dim_complaint": [
            {
                "complaint_key": key,
                "chief_complaint_dispatch": gen.choice(COMPLAINTS),
                "chief_complaint_anatomic_loc": gen.choice([*LOCATIONS, None]),
            }
            for key in (-3, 2, 5)
        ],
        "dim_provider": [
            {name: gen.mostly(gen.choice(TEXTS[name])) for name in provider_cols[:2]}
            | {
                "provider_key": key,
                provider_cols[2]: gen.choice(LEVELS),
                **gen.validity(),
            }
            for key in range(1, 20)
        ],
        "agency_versions": [
            {"version_key": key, "agency_id": gen.choice([1, gen.randint(1, 7)])}
            | {provider_cols[2]: gen.choice(LEVELS), **gen.validity()}
            for key in gen.sample(range(-99_999, 299_999), 70)
        ],
        "agency_changes": gen.with_repeats(
            [
                {
                    "change_id": i,
                    "agency_id": gen.mostly(gen.randint(1, 9)),
                    provider_cols[2]: gen.mostly(
                        gen.padded(gen.choice(LEVELS)), None, " "
                    ),
                    "change_date": gen.mostly(gen.day()),
                    "received_at": random_timestamp(),
                }
                for i in range(200)
            ]
        ),
        "complaint_revisions": gen.with_repeats(
            [
                {
                    "revision_id": i,
                    "chief_complaint_dispatch": gen.mostly(
                        gen.padded(gen.choice(COMPLAINTS))
                    ),
                    "chief_complaint_anatomic_loc": gen.padded(
                        gen.choice([*LOCATIONS, "", None])
                    ),
                    "revised_at": random_timestamp(),
                }
                for i in range(12)
            ]
        ),
        "county_corrections": gen.with_repeats(
            [
                {
                    "correction_id": i,
                    "old_county": gen.mostly(gen.padded(gen.choice(county_names))),
                    "new_county": gen.mostly(gen.padded(gen.choice(county_names[3:]))),
                    "corrected_at": random_timestamp(),
                }
                for i in range(12)
            ]
        ),
        "unit_runs": [
            {
                "incident_key": i - 5,
                "incident_dt": gen.mostly(gen.day()),
                "agency_id": gen.mostly(gen.randint(1, 3)),
                "report_no": gen.padded(gen.choice(["r1", "R1", "r2", "", None])),
                "notified_at": gen.mostly(random_timestamp()),
                "scene_east_m": gen.mostly(gen.choice([-(2**31), -1, 0, 2**31 - 1])),
                "scene_north_m": gen.mostly(gen.randint(-5000, 5000)),
            }
            for i in range(80)
        ],
    }
