"""Command-line interface. Each command maps to a function whose parameters become the command's options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortline.functions.parsing import ISO_DATES_CONF_KEY
from cohortline.jobs import (
    adoption,
    chains,
    database,
    events,
    listening,
    maintenance,
    members,
    nightly,
    repairs,
    reports,
    sessions,
    subscriptions,
)
from cohortline.jobs.outcome import Counts
from cohortline.operators.dashboard import Segment
from cohortline.plans.catalog import QUERIES
from cohortline.plans.dashboard import run_sql_report
from cohortline.session import build_session
from cohortline.sources.database import Database
from cohortline.sources.exports import write_export
from cohortline.sources.folder import read_core_tables
from cohortline.sources.warehouse import Warehouse
from cohortline.streaming.events import ingest_events, track_retention, track_visits
from cohortline.streaming.listening import (
    track_daily_listeners,
    track_monthly_listening,
)
from cohortline.streaming.onboarding import track_funnel, track_missed_activations
from cohortline.streaming.payments import track_subscriptions
from cohortline.streaming.runtime import Feed

MAX_DISPLAY_ROWS = 50


def _docstring_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _output_result(result_df: DataFrame, output: str | None) -> Counts | None:
    if output:
        return {"rows_written": write_export(result_df, output)}
    result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return None


def _build_segment(filters: dict[str, Any]) -> Segment:
    def parse_filter(name: str, value: str | list[str]) -> date | list[str]:
        if name.endswith("_month"):
            return date.fromisoformat(f"{value[:7]}-01")
        return [value] if isinstance(value, str) else value

    return Segment(
        **{name: parse_filter(name, value) for name, value in filters.items()}
    )


def query(
    spark: SparkSession,
    name: str,
    tables: str,
    output: str | None = None,
    options: str = "{}",
) -> Counts | None:
    """Run a predefined query on a table folder, warehouse or JDBC URL; show the first rows or export to CSV.

    Pass query-specific options (see list-queries) as JSON, for example {"min_subs": 10} or
    {"segment": {"countries": ["JP", "BR"], "first_signup_month": "2023-01"}}.
    """
    query_options = json.loads(options)
    try:
        inspect.signature(QUERIES[name]).bind(spark, tables, **query_options)
        if "segment" in query_options:
            query_options["segment"] = _build_segment(query_options["segment"])
    except TypeError as error:
        raise ValueError(f"{name}: {error}") from error
    return _output_result(QUERIES[name](spark, tables, **query_options), output)


def daily_logs_to_events(
    spark: SparkSession, log: str, id_map: str, output: str | None = None
) -> Counts | None:
    """Convert each listening log row to a session event; show the first rows or export to CSV."""
    return _output_result(listening.daily_logs_to_events(spark, log, id_map), output)


def sql(
    spark: SparkSession, statement: str, tables: str, output: str | None = None
) -> Counts | None:
    """Run Spark SQL on a table folder or warehouse; show the first rows or export to CSV."""
    return _output_result(run_sql_report(spark, tables, statement), output)


def export_reports(spark: SparkSession, tables: str, output: str) -> reports.Reports:
    """Export the eight standard reports for a table folder or warehouse to CSV."""
    return reports.export_reports(read_core_tables(spark, tables), output)


def refresh_dashboards(
    spark: SparkSession, tables: str, output: str, catalog_schema: str | None = None
) -> Counts:
    """Overwrite the materialized dashboard results, optionally registering them as views in a catalog schema."""
    return reports.refresh_dashboards(
        read_core_tables(spark, tables), output, catalog_schema
    )


def append_to_database(
    spark: SparkSession, events: str, id_map: str, url: str, table: str = "events"
) -> Counts:
    """Append the events in a file to a database table over JDBC."""
    return database.append_events(
        Database.configured(spark, url), events, id_map, table
    )


def copy_to_database(spark: SparkSession, tables: str, url: str) -> Counts:
    """Copy users, events and subscriptions from a table folder or warehouse to a database."""
    return database.copy_to_database(
        Database.configured(spark, url), read_core_tables(spark, tables)
    )


def copy_from_database(spark: SparkSession, url: str, target: str) -> Counts:
    """Copy users, events and subscriptions from a database to a warehouse."""
    return database.copy_from_database(Database.configured(spark, url), target)


def database_dashboard(
    spark: SparkSession,
    url: str,
    user: str | None = None,
    password_file: str | None = None,
    country: str | None = None,
    device: str | None = None,
    channel: str | None = None,
    signup_month: str | None = None,
    min_subs: int = 1,
    output: str | None = None,
) -> Counts | None:
    """Compute funnel, cohort and churn reports directly from a JDBC database; show them or export to CSV.

    Each filter restricts the reports to matching users and their fact rows. The signup month format is
    yyyy-MM. The password is read from a file so that it does not appear in the process list.
    """
    dimension_filters = {"countries": country, "devices": device, "channels": channel}
    filters = dimension_filters | dict.fromkeys(
        ["first_signup_month", "last_signup_month"], signup_month
    )
    segment = _build_segment(
        {name: value for name, value in filters.items() if value is not None}
    )
    password = password_file and Path(password_file).read_text(encoding="utf-8").rstrip(
        "\r\n"
    )
    source = Database.configured(spark, url, user=user, password=password)
    return _output_result(database.live_dashboard(source, segment, min_subs), output)


JOBS = (
    members.load_core_tables,
    members.export_id_map,
    members.extend_id_map,
    members.upsert_users,
    subscriptions.merge_subscriptions,
    events.load_event_file,
    events.load_event_folder,
    sessions.load_sessions,
    daily_logs_to_events,
    listening.aggregate_logs,
    listening.export_first_activity,
    listening.refresh_monthly_activity,
    listening.refresh_listener_sketches,
    chains.load_monthly_activity,
    chains.raw_to_cohort_retention,
    chains.raw_to_channel_reports,
    chains.raw_to_all_reports,
    nightly.nightly_refresh,
    repairs.replay_refused_events,
    repairs.remove_double_loads,
    append_to_database,
    copy_to_database,
    copy_from_database,
    database_dashboard,
    export_reports,
    refresh_dashboards,
    query,
    sql,
    adoption.adopt_tables,
    maintenance.create_tables,
    maintenance.compact_table,
    maintenance.unused_folders,
)

STREAMS = (
    ingest_events,
    track_retention,
    track_visits,
    track_monthly_listening,
    track_daily_listeners,
    track_subscriptions,
    track_funnel,
    track_missed_activations,
)

_FEED_OPTIONS = [
    option
    for option in inspect.signature(Feed).parameters.values()
    if option.name != "path"
]


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, **kwargs: Any
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(flag, required=True, **kwargs)
    elif default is None:
        parser.add_argument(flag)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortline", description="Subscription analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser(
        "list-queries", help="List the ready-made queries."
    ).set_defaults(run=None)
    for function in (*JOBS, *STREAMS):
        name = function.__name__.replace("_", "-")
        command = subparsers.add_parser(
            name,
            help=_docstring_summary(function),
            description=inspect.getdoc(function),
        )
        command.set_defaults(run=function)
        for parameter in inspect.signature(function).parameters.values():
            if function is query and parameter.name == "name":
                _add_option(
                    command,
                    parameter,
                    choices=QUERIES,
                    metavar="NAME",
                    help="see list-queries",
                )
            elif (
                parameter.annotation is not SparkSession
                and parameter.kind is not parameter.VAR_POSITIONAL
            ):
                _add_option(command, parameter)
        if function in STREAMS:
            for parameter in _FEED_OPTIONS:
                _add_option(command, parameter)
        command.add_argument(
            "--iso-dates",
            action="store_true",
            help="also admit ISO 8601 days and times in input",
        )
    return parser


def _run_stream(
    spark: SparkSession, start_stream: Callable[..., Any], options: dict[str, Any]
) -> None:
    source_options = {option.name: options.pop(option.name) for option in _FEED_OPTIONS}
    for name, parameter in inspect.signature(start_stream).parameters.items():
        if parameter.annotation is Feed:
            options[name] = Feed(options[name], **source_options)
        elif parameter.annotation is Warehouse:
            options[name] = Warehouse(spark, options[name])
    start_stream(**options).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    handler = options.pop("run")
    if handler is None:
        for name, function in QUERIES.items():
            option_hints = "".join(
                f" [{option}]"
                for option in list(inspect.signature(function).parameters)[2:]
            )
            print(f"{name:33}{_docstring_summary(function)}{option_hints}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if options.pop("iso_dates"):
        spark.conf.set(ISO_DATES_CONF_KEY, "true")
    try:
        result = (
            _run_stream(spark, handler, options)
            if handler in STREAMS
            else handler(spark, **options)
        )
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        raise SystemExit(f"cohortline: {error}") from error
    if result is not None:
        # Published reports are DataFrames, so serialize them as their row counts.
        print(json.dumps(result, default=lambda df: df.count()))
