"""The command line. It exits with 0 when everything succeeded and with 1 otherwise."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from runsheet.functions.provenance import utc_now
from runsheet.operators.frames import create_local_df
from runsheet.registry import discover_jobs, get_job_summary
from runsheet.runtime import materialize
from runsheet.schema import BATCH, BATCH_ID_SCHEMA, LOAD
from runsheet.session import get_or_create_session
from runsheet.sources.drop_folder import DropFolder
from runsheet.streaming import sinks
from runsheet.streaming.compaction import compact
from runsheet.warehouse import recovery, restatement
from runsheet.warehouse.deliveries import load_folder
from runsheet.warehouse.load import RUN, SUCCESS
from runsheet.warehouse.reconciliation import reconcile
from runsheet.warehouse.resubmission import resubmit
from runsheet.warehouse.runs import (
    FULL,
    INCREMENTAL,
    LoadFailed,
    Settings,
    load_file,
    preview_file,
)
from runsheet.warehouse.store import ENVIRONMENTS, RUN_COUNT_COLUMNS, Warehouse

log = logging.getLogger("runsheet")

# A command takes the settings and its parsed arguments, and returns True on success.
Command = Callable[[Settings, Namespace], bool]


def _open_warehouse(settings: Settings) -> Warehouse:
    return settings.open_warehouse(get_or_create_session())


def _log_summary(summary: Row, prefix: str = "finished") -> bool:
    metrics = (
        f"{name}={value}"
        for name, value in summary.asDict().items()
        if value is not None
    )
    succeeded = summary.status == SUCCESS
    log.log(
        logging.INFO if succeeded else logging.ERROR,
        "%s: %s",
        prefix,
        " ".join(metrics),
    )
    return succeeded


def _log_totals(summaries_df: DataFrame) -> bool:
    sum_exprs = (F.sum(name).alias(name) for name in RUN_COUNT_COLUMNS)
    totals_df = summaries_df.groupBy("status", "failed_at").agg(
        F.count("*").alias("batches"), *sum_exprs
    )
    success_flags = [_log_summary(row) for row in totals_df.collect()]
    return all(success_flags)


def _load(settings: Settings, arguments: Namespace) -> bool:
    """load one CSV file as a new batch"""
    log.info("starting: %s", settings)
    if arguments.dry_run:
        return _log_summary(preview_file(get_or_create_session(), settings), "dry run")
    try:
        return _log_summary(
            load_file(get_or_create_session(), settings, arguments.replace_earlier)
        )
    except LoadFailed as exc:
        return _log_summary(exc.summary)


def _load_folder(settings: Settings, arguments: Namespace) -> bool:
    """load a folder of CSV files, each as a batch"""
    with settings.changing(get_or_create_session()) as warehouse:
        incoming_files = DropFolder(warehouse.spark, arguments.folder).arrivals()
        return _log_totals(
            load_folder(warehouse, incoming_files, arguments.name, settings.bound)
        )


def _watch(settings: Settings, arguments: Namespace) -> bool:
    """stage each file that arrives in a folder, exactly once"""
    with settings.changing(get_or_create_session()) as warehouse:
        folder = DropFolder(warehouse.spark, arguments.folder)
        if arguments.to_gold:
            writer = sinks.build_file_load_writer(
                folder, warehouse, arguments.name, settings.bound
            )
        else:
            writer = sinks.build_file_staging_writer(folder, warehouse, arguments.name)
        if arguments.once:
            writer = writer.trigger(availableNow=True)
        checkpoint_dir = warehouse.operations.folder / "checkpoints" / arguments.name
        sinks.start(warehouse.spark, writer, checkpoint_dir.path).awaitTermination()
    return True


def _compact(settings: Settings, arguments: Namespace) -> bool:
    """merge the small loads that a stream has written"""
    with settings.changing(get_or_create_session()) as warehouse:
        tables = [*chain.from_iterable(warehouse.layers()), warehouse.run_log]
        log.info("finished: %s", compact(tables, arguments.name, arguments.through))
    return True


def _replay(settings: Settings, arguments: Namespace) -> bool:
    """rebuild Silver and the facts from Bronze; also completes a stopped load"""
    with settings.changing(get_or_create_session()) as warehouse:
        return _log_totals(recovery.replay(warehouse, arguments.loads, settings.bound))


def _quarantine_and_load(settings: Settings, arguments: Namespace) -> bool:
    """quarantine the rows that stopped loads at the gate, and load the rest"""
    with settings.changing(get_or_create_session()) as warehouse:
        if unknown_loads := set(arguments.loads) - warehouse.run_log.loads():
            raise ValueError(
                f"the run log knows nothing of: {', '.join(sorted(unknown_loads))}"
            )
        runs_df = materialize(
            warehouse.run_log.read(arguments.loads).select(*RUN.names)
        )
        return _log_totals(recovery.rescue(warehouse, runs_df))


def _resubmit(settings: Settings, arguments: Namespace) -> bool:
    """repair the reject files that are still waiting, and load them as follow-up batches"""
    with settings.changing(get_or_create_session()) as warehouse:
        outcome_counts_df = (
            resubmit(warehouse, arguments.date_format).groupBy("outcome").count()
        )
        log.info(
            "finished: all rejects so far by outcome: %s",
            dict(outcome_counts_df.collect()),
        )
    return True


def _roll_back(settings: Settings, arguments: Namespace) -> bool:
    """delete batches from Bronze, Silver, the rejects and the facts"""
    with settings.changing(get_or_create_session()) as warehouse:
        batch_rows = ({BATCH: batch_id} for batch_id in arguments.batches)
        loads = recovery.roll_back(
            warehouse, create_local_df(warehouse.spark, batch_rows, BATCH_ID_SCHEMA)
        )
    for path in warehouse.retired_folders():
        if path.rpartition(f"/{LOAD}=")[2] in loads:
            log.warning(
                "written by an earlier run, so left for you to delete: %s", path
            )
    log.info("finished: no layer holds rows of %s", arguments.batches)
    return True


def _restate(settings: Settings, arguments: Namespace) -> bool:
    """correct the stored dimensions and facts"""
    with settings.changing(get_or_create_session()) as warehouse:
        read_parquet = warehouse.spark.read.parquet
        if arguments.complaints:
            members_df = restatement.revise_complaints(
                warehouse, read_parquet(arguments.complaints)
            )
            log.info(
                "complaints changed: %d",
                members_df.filter("change_kind <> 'unchanged'").count(),
            )
        if arguments.counties:
            changes_df = restatement.correct_counties(
                warehouse, read_parquet(arguments.counties)
            )
            log.info("facts with a corrected county: %d", changes_df.count())
        if arguments.drop_reloaded:
            log.info(
                "reloaded facts dropped: %d",
                restatement.drop_superseded_facts(warehouse).count(),
            )
        if arguments.backfill_keys:
            log.info(
                "facts that gained a key: %d",
                restatement.backfill_keys(warehouse).count(),
            )
    return True


def _sync_database(settings: Settings, _arguments: Namespace) -> bool:
    """bring the environment's database up to date, for example after it was unreachable"""
    mirror = settings.mirror(_open_warehouse(settings))
    if mirror is None:
        raise ValueError(f"no database is set for {settings.environment}")
    mirror.update()
    return True


def _list_unused_folders(settings: Settings, _arguments: Namespace) -> bool:
    """list the folders that no table uses any more; run it while nothing is loading"""
    for path in _open_warehouse(settings).retired_folders():
        print(path)
    return True


def _verify(settings: Settings, arguments: Namespace) -> bool:
    """check that the layers of stored loads agree with each other"""
    report_df = reconcile(_open_warehouse(settings), arguments.loads or None)
    mismatched_df = materialize(
        report_df.filter("NOT (staging_balances AND facts_match)")
    )
    mismatch_count = mismatched_df.count()
    log.log(
        logging.ERROR if mismatch_count else logging.INFO,
        "finished: %d batches disagree",
        mismatch_count,
    )
    if mismatch_count:
        mismatched_df.show(truncate=False)
    return not mismatch_count


def _describe_jobs(_settings: Settings, arguments: Namespace) -> bool:
    """list the ready-made jobs, or describe one"""
    if arguments.job:
        print(inspect.getdoc(discover_jobs()[arguments.job]))
    else:
        print(
            "\n".join(
                f"{name:30}{get_job_summary(job)}"
                for name, job in discover_jobs().items()
            )
        )
    return True


def _run_job(_settings: Settings, arguments: Namespace) -> bool:
    """run a ready-made job on a folder of Parquet tables"""
    result_df = discover_jobs()[arguments.job](
        get_or_create_session(), arguments.tables
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()
    return True


def _build_warehouse_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--config", help="TOML file with defaults, which the options override"
    )
    options.add_argument(
        "--warehouse", dest="warehouse_dir", help="folder that holds the tables"
    )
    options.add_argument("--env", dest="environment", choices=ENVIRONMENTS)
    options.add_argument("--load-mode", choices=(FULL, INCREMENTAL))
    options.add_argument(
        "--from-date", type=date.fromisoformat, help="bound in incremental mode"
    )
    options.add_argument("--log-dir", help="local folder for one log file per call")
    options.add_argument(
        "--reject-dir", help="folder in which each load leaves its reject files"
    )
    return options


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="runsheet", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, uses_warehouse: bool = True
    ) -> ArgumentParser:
        parents = [_build_warehouse_options()] if uses_warehouse else []
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command, config=None)
        return subparser

    load_parser = add_command("load", _load)
    load_parser.add_argument("--file", help="a CSV file, or a folder of its parts")
    load_parser.add_argument(
        "--replace-earlier", action="store_true", help="roll back its earlier loads"
    )
    load_parser.add_argument(
        "--dry-run", action="store_true", help="only tell what would happen"
    )

    folder_parser = add_command("load-folder", _load_folder)
    watch_parser = add_command("watch", _watch)
    for subparser in (folder_parser, watch_parser):
        subparser.add_argument("folder")
        subparser.add_argument("--name", required=True, help="use it again to resume")
    watch_parser.add_argument("--once", action="store_true", help="stop when caught up")
    watch_parser.add_argument(
        "--to-gold", action="store_true", help="also gate the files and load facts"
    )

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("name", help="the stream's name")
    compact_parser.add_argument(
        "--through", type=int, required=True, help="last micro-batch to merge"
    )

    add_command("replay", _replay).add_argument(
        "loads", nargs="+", help="such as batch-1775021412"
    )
    add_command("rescue", _quarantine_and_load).add_argument(
        "loads", nargs="+", help="such as batch-1775021412"
    )
    add_command("rollback", _roll_back).add_argument(
        "batches", nargs="+", type=int, help="batch ids"
    )
    add_command("verify", _verify).add_argument(
        "loads", nargs="*", help="all loads if none is named"
    )
    add_command("resubmit", _resubmit).add_argument(
        "--date-format", default="DD.MM.YYYY"
    )
    add_command("mirror", _sync_database)
    add_command("retired", _list_unused_folders)

    restate_parser = add_command("restate", _restate)
    restate_parser.add_argument(
        "--complaints", help="Parquet table of complaint revisions to apply"
    )
    restate_parser.add_argument(
        "--counties", help="Parquet table of county corrections to apply"
    )
    restate_parser.add_argument(
        "--drop-reloaded", action="store_true", help="delete doubled facts"
    )
    restate_parser.add_argument(
        "--backfill-keys", action="store_true", help="look up null keys again"
    )

    job_kwargs = {"choices": discover_jobs(), "metavar": "JOB"}
    add_command("jobs", _describe_jobs, uses_warehouse=False).add_argument(
        "job", nargs="?", **job_kwargs
    )
    run_parser = add_command("run", _run_job, uses_warehouse=False)
    run_parser.add_argument("job", **job_kwargs)
    run_parser.add_argument(
        "--tables", required=True, help="folder with the <name>.parquet tables"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result; without it, some rows are shown"
    )
    return parser


def _configure_logging(log_dir: str | None) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler(sys.stdout)]
    if log_dir:
        Path(log_dir).mkdir(parents=True, exist_ok=True)
        log_file = Path(log_dir, f"runsheet_{utc_now():%Y%m%d_%H%M%S}.log")
        handlers.append(logging.FileHandler(log_file, encoding="utf-8"))
    for handler in handlers:
        handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
    log.handlers = handlers
    log.setLevel(logging.INFO)


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    defaults = Settings.from_toml(arguments.config) if arguments.config else Settings()
    overrides = {
        field.name: getattr(arguments, field.name, None) for field in fields(Settings)
    }
    settings = defaults.overridden(**overrides)
    _configure_logging(settings.log_dir)
    try:
        return 0 if arguments.command(settings, arguments) else 1
    except Exception:
        log.exception("stopped by an error")
        return 1
