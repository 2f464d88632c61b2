"""Command-line interface: one subcommand per job, plus ``stream``, ``sql`` and ``query``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sendtally.functions.dates import DateRange
from sendtally.operators.validation import CHECKS_BY_TABLE
from sendtally.plans import catalogue, details, facts, repairs, responses, sessions
from sendtally.plans.backfill import STAGES, backfill
from sendtally.plans.report import refresh_report, read_report_sessions, write_report
from sendtally.plans.runs import Run
from sendtally.plans.warehouse import REGISTERED_TABLES, TABLES, Warehouse
from sendtally.queries import all_queries
from sendtally.session import build_session
from sendtally.sources.inputs import Inputs
from sendtally.sources.tables import Table
from sendtally.streaming import campaigns, metrics, traffic
from sendtally.streaming.feed import StreamFeed, await_queries

STREAMS = {
    "new-campaigns": campaigns.add_new_campaigns,
    "latest-times": campaigns.track_latest_times,
    "facts": metrics.upsert_facts,
    "response-health": metrics.watch_response_health,
    "daily-traffic": traffic.track_daily_traffic,
    "attribution": traffic.track_attribution,
    "conversions": traffic.emit_conversions,
}

# Subcommand -> (job function, input tables passed after the run argument, option names).
JOBS = {
    "load-catalogue": (catalogue.load_catalogue, ["list_pages"], []),
    "sync-catalogue": (catalogue.sync_catalogue, ["list_pages"], ["day"]),
    "rename-campaigns": (catalogue.rename_campaigns, ["campaign_edits"], []),
    "upsert-catalogue": (catalogue.upsert_catalogue, ["campaign_edits"], []),
    "name-history": (catalogue.build_name_history, ["campaign_edits"], []),
    "load-details": (details.load_campaign_details, ["detail_responses"], []),
    "load-messages": (details.load_campaign_messages, ["detail_responses"], []),
    "recent-sends": (details.deliver_recent_sends, ["detail_responses"], ["run_date"]),
    "advance-timestamps": (details.advance_timestamps, ["detail_responses"], []),
    "snapshot": (responses.snapshot_variations, ["series_responses"], ["run_date"]),
    "load-facts": (facts.load_facts, ["series_responses"], ["days"]),
    "load-one-offs": (facts.load_one_offs, ["series_responses"], ["days", "replace"]),
    "upload": (facts.append_upload, [], ["path", "max_bad_lines"]),
    "load-push-table": (facts.load_push_table, [], ["days"]),
    "dedupe-facts": (facts.dedupe_facts, [], ["days"]),
    "shard-sessions": (sessions.shard_sessions, ["web_sessions"], []),
    "summarise-reach": (sessions.summarise_reach, ["web_sessions"], ["days"]),
    "refresh-report": (refresh_report, ["web_sessions", "bi_conversions"], []),
    "update-campaign": (
        repairs.update_campaign,
        ["campaign_edits", "detail_responses"],
        ["campaign_id"],
    ),
    "rekey-facts": (
        repairs.rekey_renamed_facts,
        ["campaign_edits", "web_sessions", "bi_conversions"],
        [],
    ),
}


def _parse_date_range(text: str) -> DateRange:
    try:
        return DateRange.parse(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_OPTIONS = {
    "day": {"type": date.fromisoformat, "required": True, "help": "the business day"},
    "run_date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the date of the run",
    },
    "days": {
        "type": _parse_date_range,
        "metavar": "FIRST[/LAST]",
        "help": "default: all dates",
    },
    "replace": {
        "action": "store_true",
        "help": "replace stored rows instead of appending",
    },
    "count_sessions_once": {
        "action": "store_true",
        "help": "do not multiply web figures",
    },
    "from_shards": {
        "action": argparse.BooleanOptionalAction,
        "help": "default: if they exist",
    },
    "campaign_id": {"required": True, "help": "the campaign to update"},
    "path": {"required": True, "help": "a file or folder of JSON lines"},
    "max_bad_lines": {
        "type": int,
        "default": 0,
        "help": "misfits to quarantine without failing",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Any failure ends the process with an error."""
    args = _build_parser().parse_args(argv)
    args.action(SparkSession.getActiveSession() or build_session(args.local), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "sendtally", description="Campaign analytics on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *folders: str, help_from: Callable | None = None
    ):
        summary = inspect.getdoc(help_from or action).splitlines()[0].replace("``", "")
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(action=action)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if "warehouse" in folders:
            sub.add_argument(
                "--location",
                **_key_value_option("TABLE=PATH", "keep one table elsewhere"),
            )
        return sub

    sub = add_command(
        "backfill", _cmd_backfill, "inputs", "warehouse", help_from=backfill
    )
    sub.add_argument(
        "--days", type=_parse_date_range, metavar="FIRST[/LAST]", required=True
    )
    sub.add_argument("--run-id", help="give the id of a stopped run to resume it")
    sub.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    _add_options(sub, "from_shards")
    sub = add_command(
        "report", _cmd_report, "inputs", "warehouse", help_from=write_report
    )
    _add_options(sub, "days", "replace", "count_sessions_once", "from_shards")

    for name, (job, tables, options) in JOBS.items():
        sub = add_command(
            name, _cmd_job, *(["inputs"] if tables else []), "warehouse", help_from=job
        )
        _add_options(sub, *options)
    add_command(
        "validate",
        _cmd_validate,
        "inputs",
        "warehouse",
        help_from=responses.validate_responses,
    )

    table_kwargs = {"choices": TABLES, "metavar": "TABLE"}
    add_command("ensure-tables", _cmd_ensure_tables, "warehouse").add_argument(
        "table", nargs="?", **table_kwargs
    )
    sub = add_command("adopt", _cmd_adopt, "warehouse")
    sub.add_argument("table", **table_kwargs)
    sub.add_argument("parquet_path")
    sub.add_argument(
        "--copy", action="store_true", help="copy it into dates or buckets right away"
    )
    add_command("compact", _cmd_compact, "warehouse").add_argument(
        "table", **table_kwargs
    )
    add_command("unused", _cmd_unused, "warehouse").add_argument(
        "table", **table_kwargs
    )
    show_parser = add_command("show", _cmd_show, "warehouse")
    show_parser.add_argument("table", **table_kwargs)
    sql_parser = add_command("sql", _cmd_sql, "warehouse")
    sql_parser.add_argument("statement")

    sub = add_command("stream", _cmd_stream, "landing", "checkpoint", "warehouse")
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument("--files-per-batch", type=int)
    sub.add_argument("--state-partitions", type=int, help="fixed at the first start")
    sub.add_argument(
        "--interval", help="such as '1 minute'; default: stop when caught up"
    )
    sub.add_argument(
        "--set",
        **_key_value_option("PARAMETER=VALUE", "such as salts=16 for conversions"),
    )

    query_parser = add_command("query", _cmd_query, "inputs")
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--set", **_key_value_option("PARAMETER=VALUE", "such as day=2022-06-02")
    )
    for sub in (show_parser, sql_parser, query_parser):
        sub.add_argument(
            "--output", help="a new Parquet folder; default: print the first rows"
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, *names: str) -> None:
    for name in names:
        parser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])


def _key_value_option(metavar: str, help_text: str) -> dict:
    def assignment(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    return dict(
        action="append", default=[], type=assignment, metavar=metavar, help=help_text
    )


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, dict(args.location))


def _open_table(spark: SparkSession, args: argparse.Namespace) -> Table:
    return _open_warehouse(spark, args).existing(TABLES[args.table])


def _print_log(run: Run) -> None:
    for entry in run.log:
        print(json.dumps(entry))


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=40)


def _cmd_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    run = Run(_open_warehouse(spark, args), args.run_id)
    try:
        backfill(
            run,
            Inputs(spark, args.inputs),
            args.days,
            args.stop_after,
            args.from_shards,
        )
    finally:
        _print_log(run)


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> None:
    run = Run(_open_warehouse(spark, args))
    inputs = Inputs(spark, args.inputs)
    visits = read_report_sessions(run.warehouse, inputs, args.days, args.from_shards)
    bi_conversions = inputs["bi_conversions"]
    write_report(
        run, visits, bi_conversions, args.days, args.replace, args.count_sessions_once
    )
    _print_log(run)


def _cmd_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job, tables, options = JOBS[args.command]
    run = Run(_open_warehouse(spark, args))
    input_dfs = (Inputs(spark, args.inputs)[table] for table in tables)
    job(run, *input_dfs, **{option: getattr(args, option) for option in options})
    _print_log(run)


def _cmd_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    run = Run(_open_warehouse(spark, args))
    inputs = Inputs(spark, args.inputs)
    responses.validate_responses(
        run, {table: inputs[table] for table in CHECKS_BY_TABLE}
    )
    _print_log(run)


def _cmd_ensure_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create one table, or all registered tables, if absent."""
    specs = [TABLES[args.table]] if args.table else REGISTERED_TABLES
    print(json.dumps({"created": _open_warehouse(spark, args).ensure_tables(specs)}))


def _cmd_adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialise a table from existing Parquet data without modifying the source files."""
    table = _open_warehouse(spark, args)[TABLES[args.table]]
    table.adopt(args.parquet_path)
    if args.copy:
        table.overwrite(table.read())


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small folders that frequent appends create in a table."""
    print(json.dumps({"rewritten": _open_table(spark, args).compact().rows}))


def _cmd_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a table no longer references."""
    for folder in _open_table(spark, args).unused_folders():
        print(folder)


def _cmd_show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a stored table, or export it as plain Parquet."""
    _write_or_show(_open_table(spark, args).read(), args.output)


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL against the stored tables and the quarantine, referenced by name."""
    _write_or_show(_open_warehouse(spark, args).sql(args.statement), args.output)


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates tables from files in a landing folder."""
    options = ("files_per_batch", "interval", "state_partitions")
    feed = StreamFeed(
        args.landing, args.checkpoint, **{name: getattr(args, name) for name in options}
    )
    job = STREAMS[args.name]
    await_queries(
        job(_open_warehouse(spark, args), feed, **_parse_query_parameters(job, args))
    )


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query without modifying any tables."""
    query = all_queries()[args.name]
    _write_or_show(
        query(spark, args.inputs, **_parse_query_parameters(query, args)), args.output
    )


def _parse_query_parameters(function: Callable, args: argparse.Namespace) -> dict:
    """Parse ``--set`` values, converting each to the type of its parameter's default."""
    parameters = inspect.signature(function).parameters
    types = {
        name: type(p.default)
        for name, p in parameters.items()
        if p.default is not p.empty
    }
    values = {}
    for name, text in args.set:
        if name not in types:
            raise SystemExit(
                f"{args.name} has no parameter {name}; it has: {', '.join(types)}"
            )
        values[name] = (
            date.fromisoformat(text) if types[name] is date else types[name](text)
        )
    return values
