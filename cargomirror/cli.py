"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import tomllib
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

from cargomirror.audits.contents import table_sizes
from cargomirror.audits.drift import replica_drift
from cargomirror.catalog import READ_ONLY_JOBS
from cargomirror.database import Database
from cargomirror.loads.catch_up import backfill_nightly, catch_up, catch_up_jobs
from cargomirror.loads.copying import copy_group
from cargomirror.loads.incremental import replicate
from cargomirror.loads.merge import current_invoice_table, merge_invoices
from cargomirror.loads.recovery import recover_missed
from cargomirror.marts.history import finance_document_history
from cargomirror.marts.sales import sales_star_schema
from cargomirror.plans.groups import ALL_GROUPS, CURSOR_GROUPS, GROUP_BY_NAME
from cargomirror.plans.jobs import JOB_OFFSET
from cargomirror.plans.spec import LoadGroup
from cargomirror.session import build_session
from cargomirror.sinks import DatabaseReplica, Replica, open_replica
from cargomirror.sources import DatabaseSource, ParquetSource, Source, open_source
from cargomirror.streaming.loads import stream_group
from cargomirror.streaming.summaries import (
    LATEST_APPROVALS,
    MONTHLY_BALANCES,
    stream_summary,
)

log = logging.getLogger(__name__)

_SUMMARIES = {
    "latest_approvals": LATEST_APPROVALS,
    "monthly_balances": MONTHLY_BALANCES,
}
_MARTS = {"sales": sales_star_schema, "document_history": finance_document_history}
_MAX_DISPLAY_ROWS = 40

# Options shared by multiple subcommands.
_SHARED_OPTIONS = {
    "source": {
        "required": True,
        "help": "Parquet folder, catalog:<namespace>, JDBC URL or database .toml file",
    },
    "replica": {"required": True, "help": "folder, JDBC URL or database .toml file"},
    "to": {
        "required": True,
        "help": "where the copy goes: folder, JDBC URL or database .toml file",
    },
    "table": {"required": True, "help": "folder of the table to keep current"},
    "inbox": {
        "required": True,
        "help": "folder in which files arrive under <table>.parquet/",
    },
    "progress": {
        "required": True,
        "help": "folder in which the stream keeps its position",
    },
    "every": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "files-per-batch": {
        "type": int,
        "help": "most files to take at once; default: all that have arrived",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "see only rows posted from this time on",
    },
    "before": {
        "type": datetime.fromisoformat,
        "help": "see only rows posted before this time",
    },
    "as-of": {
        "type": datetime.fromisoformat,
        "help": "the date that a backlog audit or forecast stands at",
    },
    "out": {
        "help": f"new Parquet folder for the result; without it the first {_MAX_DISPLAY_ROWS} rows are shown"
    },
    "job-offset": {
        "type": int,
        "default": JOB_OFFSET,
        "help": "lowest job rows never to load (default %(default)s)",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits with a non-zero status on failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cargomirror").setLevel(logging.INFO)
    arguments.run(SparkSession.getActiveSession() or build_session(), arguments)


def _replicate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """run an incremental load for every group"""
    batch_sizes = {
        name: size for limits in arguments.batch_size for name, size in limits.items()
    }
    source = _resolve_source(spark, arguments.source).posted(before=arguments.before)
    replica = _replica(spark, arguments.replica)
    report_df = replicate(
        spark,
        source,
        replica,
        batch_sizes,
        arguments.job_offset,
        _resolve_groups(arguments),
        arguments.concurrency,
    )
    _write_or_show(report_df, arguments.out)


def _catch_up(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """load the backlog in one job, equivalent to repeated size-limited runs"""
    source = _resolve_source(spark, arguments.source)
    replica = _replica(spark, arguments.replica)
    for group in _resolve_groups(arguments):
        catch_up(source, replica, group, arguments.batch_size)


def _catch_up_jobs(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """run catch-up for freight jobs; a job's rows past the end of its batch are never loaded"""
    source = _resolve_source(spark, arguments.source)
    replica = _replica(spark, arguments.replica)
    catch_up_jobs(source, replica, arguments.batch_size, arguments.job_offset)


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """backfill in one job, equivalent to a run at the end of every day"""
    source = _resolve_source(spark, arguments.source)
    replica = _replica(spark, arguments.replica)
    for group in _resolve_groups(arguments):
        backfill_nightly(source, replica, group)


def _recover(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """append current documents that were posted below the watermark"""
    source = _resolve_source(spark, arguments.source)
    replica = _replica(spark, arguments.replica)
    for group in _resolve_groups(arguments):
        recover_missed(source, replica, group)


def _copy(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """copy a replica into an empty one, with one commit per group"""
    source_replica = _replica(spark, arguments.replica)
    target_replica = _replica(spark, arguments.to)
    for group in _resolve_groups(arguments):
        copy_group(source_replica, target_replica, group)


def _merge_invoices(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """merge a period's customer invoices into the current invoice table"""
    source = _resolve_source(spark, arguments.source)
    period_source = source.posted(arguments.since, arguments.before)
    merge_no = merge_invoices(
        period_source, source, current_invoice_table(spark, arguments.table)
    )
    log.info("nothing changed" if merge_no is None else f"published merge {merge_no}")


def _build(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """rebuild a reporting mart"""
    _MARTS[arguments.mart](
        spark,
        _resolve_source(spark, arguments.source).posted(before=arguments.before),
        arguments.table,
    )


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """load one group's header files as they arrive"""
    group = GROUP_BY_NAME[arguments.group]
    stream_df = ParquetSource(spark, arguments.inbox).stream(
        group.table, arguments.files_per_batch
    )
    source = _resolve_source(spark, arguments.source)
    replica = _replica(spark, arguments.replica)
    query = stream_group(
        stream_df,
        source,
        replica,
        group,
        arguments.progress,
        arguments.every,
        arguments.job_offset,
    )
    query.awaitTermination()


def _summarize(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """update a summary table as files arrive"""
    summary = _SUMMARIES[arguments.summary]
    stream_df = ParquetSource(spark, arguments.inbox).stream(
        summary.source_table, arguments.files_per_batch
    )
    table = summary.table(spark, arguments.table)
    stream_summary(
        stream_df, summary, table, arguments.progress, arguments.every
    ).awaitTermination()


def _status(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """count the rows in each replica table"""
    _write_or_show(
        table_sizes(_replica(spark, arguments.replica), _resolve_groups(arguments)),
        arguments.out,
    )


def _drift(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """count the differences between a replica and its source"""
    source = _resolve_source(spark, arguments.source)
    replica = _replica(spark, arguments.replica)
    _write_or_show(
        replica_drift(source, replica, _resolve_groups(arguments)), arguments.out
    )


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """run an audit, report, forecast or preview"""
    job = READ_ONLY_JOBS[arguments.name]
    as_of_kwargs = {"as_of": arguments.as_of} if arguments.as_of else {}
    if as_of_kwargs and "as_of" not in inspect.signature(job).parameters:
        raise SystemExit(f"{arguments.name} takes no --as-of")
    _write_or_show(
        job(
            spark,
            _resolve_source(spark, arguments.source).posted(before=arguments.before),
            **as_of_kwargs,
        ),
        arguments.out,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cargomirror", description="Replicate and analyse freight documents."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        options: str,
        groups: Sequence[LoadGroup] = (),
        **kwargs,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_SHARED_OPTIONS[option])
        if group_names := [group.name for group in groups]:
            subparser.add_argument(
                "--groups",
                nargs="+",
                choices=group_names,
                default=group_names,
                help="default: all",
            )
        return subparser

    replicate_parser = add_command(
        "replicate", _replicate, "source replica before job-offset out", ALL_GROUPS
    )
    replicate_parser.add_argument(
        "--batch-size",
        type=_parse_batch_sizes,
        action="append",
        default=[],
        help="limit the run: a number, <group>=<number> or 'standard'; may be repeated",
    )
    replicate_parser.add_argument(
        "--concurrency",
        type=int,
        default=len(ALL_GROUPS),
        help="groups to load at a time",
    )
    for catch_up_parser in (
        add_command("catch-up", _catch_up, "source replica", CURSOR_GROUPS),
        add_command("catch-up-jobs", _catch_up_jobs, "source replica job-offset"),
    ):
        catch_up_parser.add_argument(
            "--batch-size",
            type=int,
            help="rows per run; default: each group's standard",
        )
    add_command("backfill", _backfill, "source replica", CURSOR_GROUPS)
    add_command("recover", _recover, "source replica", CURSOR_GROUPS)
    add_command("copy", _copy, "replica to", ALL_GROUPS)
    add_command("merge-invoices", _merge_invoices, "source table since before")
    add_command("build", _build, "source table before").add_argument(
        "mart", choices=_MARTS
    )
    stream_parser = add_command(
        "stream",
        _stream,
        "inbox source replica progress every files-per-batch job-offset",
    )
    stream_parser.add_argument("group", choices=GROUP_BY_NAME)
    summarize_parser = add_command(
        "summarize", _summarize, "inbox table progress every files-per-batch"
    )
    summarize_parser.add_argument("summary", choices=_SUMMARIES)
    add_command("status", _status, "replica out", ALL_GROUPS)
    add_command("drift", _drift, "source replica out", CURSOR_GROUPS)
    epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}"
        for name, job in READ_ONLY_JOBS.items()
    )
    report_parser = add_command(
        "report",
        _report,
        "source before as-of out",
        epilog=epilog,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    report_parser.add_argument(
        "name", choices=READ_ONLY_JOBS, metavar="name", help="one of those listed below"
    )
    return parser


def _parse_batch_sizes(text: str) -> dict[str, int]:
    if text == "standard":
        return {group.name: group.standard_batch for group in ALL_GROUPS}
    name, _, size = text.rpartition("=")
    return dict.fromkeys([name] if name else GROUP_BY_NAME, int(size))


def _resolve_groups(arguments: argparse.Namespace) -> list[LoadGroup]:
    return [GROUP_BY_NAME[name] for name in dict.fromkeys(arguments.groups)]


def _resolve_source(spark: SparkSession, location: str) -> Source:
    if location.endswith(".toml"):
        return DatabaseSource(*_load_database_config(spark, location))
    return open_source(spark, location)


def _replica(spark: SparkSession, location: str) -> Replica:
    if location.endswith(".toml"):
        return DatabaseReplica(*_load_database_config(spark, location))
    return open_replica(spark, location)


def _load_database_config(
    spark: SparkSession, path: str
) -> tuple[Database, dict[str, str]]:
    """Load database settings and table names from TOML, expanding ``${NAME}`` environment variables in options."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    tables = settings.pop("tables", {})
    options = {
        name: Template(value).substitute(os.environ)
        for name, value in settings.pop("options", {}).items()
    }
    return Database(spark, options=options, **settings), tables


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
