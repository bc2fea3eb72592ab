"""CLI subcommand and argument definitions."""

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from roadflow.cli import commands
from roadflow.functions.measures import CONGESTION_THRESHOLD
from roadflow.queries.catalog import all_queries


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="roadflow",
        description="Road-sensor ingest, metrics and analytics on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command(
        "ingest", commands.run_ingest, _add_location_args, _topic, _add_trigger_args
    )
    add_command(
        "publish", commands.run_publish, _add_location_args, _add_run_timestamp_arg
    )
    add_command(
        "publish-incrementally",
        commands.run_publish_incrementally,
        _add_location_args,
        _add_run_timestamp_arg,
    )
    add_command(
        "scheduled-run",
        commands.run_scheduled_run,
        _add_location_args,
        _add_run_timestamp_arg,
        _add_output_args,
    )
    add_command(
        "running-stats",
        commands.run_running_stats,
        _add_location_args,
        _topic,
        _add_trigger_args,
    )
    add_command(
        "chain",
        commands.run_chain,
        _add_location_args,
        _topic,
        _add_run_timestamp_arg,
        _add_output_args,
    )
    add_command(
        "dashboard", commands.run_dashboard, _add_location_args, _add_output_args
    )
    add_command("alerts", commands.run_alerts, _add_location_args, _add_output_args)
    add_command(
        "panel",
        commands.run_panel,
        _add_location_args,
        _add_period_args,
        _add_output_args,
    ).add_argument("name", choices=commands.PANELS)

    replay = add_command("replay", commands.run_replay, _topic)
    replay.add_argument("--readings", required=True, help="Parquet table of readings")
    backfill = add_command(
        "backfill-lake", commands.run_backfill_lake, _add_location_args
    )
    backfill.add_argument("--readings", required=True, help="Parquet table of readings")
    backfill.add_argument(
        "--load",
        required=True,
        help="name of this backfill; repeating it doubles nothing",
    )
    add_command(
        "backfill-history",
        commands.run_backfill_history,
        _add_location_args,
        _add_readings_arg,
    )
    add_command(
        "inventory",
        commands.run_inventory,
        _add_location_args,
        _add_lake_date_arg,
        _add_output_args,
    )
    add_command(
        "compact",
        commands.run_compact,
        _add_location_args,
        _add_lake_date_arg,
        _add_output_args,
    )
    add_command(
        "repair-lake",
        commands.run_repair_lake,
        _add_location_args,
        _topic,
        _add_until_arg,
        _add_output_args,
    )

    add_command(
        "merge", commands.run_merge, _add_location_args, _add_output_args
    ).add_argument("table", choices=commands.SERVING_TABLES)
    live = add_command(
        "live",
        commands.run_live,
        _add_location_args,
        _topic,
        _add_trigger_args,
        _add_readings_arg,
        _add_settings_arg,
    )
    live.add_argument("job", choices=commands.LIVE_JOBS)
    live.add_argument(
        "--cut-over",
        type=commands.instant,
        help="where the archive ends and the stream takes over",
    )
    export = add_command("export", commands.run_export, _add_location_args, _topic)
    export.add_argument(
        "--data-dir", required=True, help="new folder for the exported tables"
    )
    query = add_command(
        "query", commands.run_query, _add_settings_arg, _add_output_args
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument("--data-dir", required=True, help="folder of exported tables")
    return parser


def _add_location_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--root",
        required=True,
        help="folder that holds all locations not given separately",
    )
    for name in commands.LOCATIONS:
        parser.add_argument(f"--{name}", help=f"default: ROOT/{name}")
    parser.add_argument(
        "--jdbc-url",
        help="database of the history tables; default: Parquet in ROOT/history",
    )
    _add_key_value_arg(
        parser,
        "--jdbc-option",
        "one of Spark's JDBC options, such as driver=org.postgresql.Driver",
    )
    parser.add_argument(
        "--threshold",
        type=float,
        default=CONGESTION_THRESHOLD,
        help="congested above this occupancy",
    )


def _topic(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topic",
        required=True,
        help="kafka://SERVERS/NAME, log:PARQUET_PATH or a drop folder",
    )
    parser.add_argument(
        "--starting",
        choices=["earliest", "latest"],
        default="earliest",
        help="first Kafka offset",
    )
    parser.add_argument(
        "--batch-size",
        type=int,
        help="most Kafka messages, or files, in one micro-batch",
    )


def _add_trigger_args(parser: ArgumentParser) -> None:
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval", type=float, metavar="SECONDS", help="time between micro-batches"
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="catch up with the topic and stop"
    )


def _add_run_timestamp_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--at", type=commands.instant, help="the run's stamp; default: now"
    )


def _add_until_arg(parser: ArgumentParser) -> None:
    default_cutoff = datetime.now(UTC) - timedelta(minutes=2)
    parser.add_argument(
        "--until",
        type=commands.instant,
        default=default_cutoff,
        help="default: two minutes ago",
    )


def _add_period_args(parser: ArgumentParser) -> None:
    for flag in ("--start", "--end"):
        parser.add_argument(
            flag,
            type=commands.instant,
            required=True,
            help="ISO 8601; UTC unless it has an offset",
        )


def _add_readings_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--readings", help="Parquet table of readings; default: the raw lake"
    )


def _add_lake_date_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="only this date's folders; default: the whole lake",
    )


def _add_settings_arg(parser: ArgumentParser) -> None:
    _add_key_value_arg(
        parser,
        "--set",
        "such as split=2025-03-01, period=START/END or, in seconds, lateness=300",
    )


def _add_key_value_arg(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=commands.assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print otherwise"
    )
