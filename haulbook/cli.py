"""The command line: one subcommand per job."""

import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from haulbook.jobs import (
    bookkeeping,
    consult_models,
    end_to_end,
    incremental,
    ingest,
    ingest_text,
    mend,
    merge,
    migrate,
    register,
    validate,
)
from haulbook.jobs.ingest import IngestOptions
from haulbook.operators.model_calls import Model
from haulbook.plans.validation import VERDICT, Rules
from haulbook.queries.catalog import QUERIES
from haulbook.schemas import CLEAN_ROWS, TABLES
from haulbook.session import STREAM_SETTINGS, build_session
from haulbook.sinks.folders import overwrite_folder
from haulbook.sinks.jdbc_table import JdbcTable
from haulbook.sinks.keyed_table import KeyedTable
from haulbook.sources.landing import read_landing_stream
from haulbook.sources.tables import Tables
from haulbook.storage import temporary_scratch
from haulbook.streaming import arrivals
from haulbook.streaming.confirmation import start_confirmations
from haulbook.streaming.ingest import start_ingest
from haulbook.streaming.totals import start_quarter_totals, start_upload_counts
from haulbook.streaming.validation import start_gap_alerts, start_verdicts

Command = Callable[[SparkSession, Namespace], None]
ArgumentSpecs = dict[str, dict]

_COMMANDS: dict[str, tuple[Command, ArgumentSpecs]] = {}

_DIRECTORY_ARGS = {
    "input": {"help": "folder of input tables"},
    "output": {"help": "folder to write to"},
}
_INGEST_ARGS = {
    "--trigger": {
        "choices": ["first_record", "any_record", "stored"],
        "help": "which files to take",
    },
    "--log-bucket": {"help": "bucket that workbooks are announced under"},
    "--invoice-bucket": {"help": "bucket that invoice documents are announced under"},
    "--replies-dir": {
        "help": "folder of recorded model replies, if not the input folder"
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "day to stamp on the records (default: today in UTC)",
    },
    "--unit-aware": {"action": "store_true", "help": "convert gallons to litres"},
    "--skip-stored": {
        "action": "store_true",
        "help": "leave alone files whose current version is in the output",
    },
}
_RULE_ARGS = {
    "--whole-trips": {
        "action": "store_true",
        "help": "look for gaps between trips, not breakdown entries",
    },
    "--ignore-unread": {
        "action": "store_true",
        "help": "let missing odometer readings pass",
    },
    "--read-dates": {
        "action": "store_true",
        "help": "order trips by the day meant, not by the date as typed",
    },
    "--check-receipt-jurisdictions": {
        "action": "store_true",
        "help": "flag purchases outside the provinces too",
    },
}
_MODEL_ARGS = {
    f"--{role}": {
        "type": pkgutil.resolve_name,
        "metavar": "MODULE:FUNCTION",
        "help": f"the function that {task}",
    }
    for role, task in {
        "tidier": "tidies rows",
        "splitter": "splits routes",
        "reader": "reads photos",
    }.items()
}

# Each stream of table rows: how it is started, the tables it reads, and the table it keeps.
_ROW_STREAMS = {
    "upload-counts": (start_upload_counts, ["upload_events"], "upload_counts"),
    "quarter-totals": (
        start_quarter_totals,
        ["trip_records", "fuel_receipts"],
        "quarter_totals",
    ),
    "odometer-gaps": (start_gap_alerts, ["trip_records"], "odometer_gaps"),
    "verdicts": (start_verdicts, ["trip_records", "fuel_receipts"], "verdicts"),
    "confirmations": (
        start_confirmations,
        ["trip_records", "fuel_receipts"],
        "confirmations",
    ),
}
_MICRO_BATCH_ARGS = {
    "--interval": {
        "help": "run a batch this often, like '5 minutes' (default: catch up and stop)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most new Parquet files that one batch takes from a table",
    },
}


def main(arguments: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "haulbook",
        description="Ingest, validate and report a fleet's logs and fuel receipts.",
    )
    parser.add_argument(
        "--job-name", default="haulbook", help="name of the Spark application"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
    given = parser.parse_args(arguments)
    command, _ = _COMMANDS[given.command]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("haulbook").setLevel(logging.INFO)
    spark = build_session(given.job_name, STREAM_SETTINGS)
    with temporary_scratch(spark):
        command(spark, given)


def _register_command(*options: ArgumentSpecs) -> Callable[[Command], Command]:
    """Offer a function as the subcommand of its name."""

    def offer(command: Command) -> Command:
        merged = {
            flag: settings for group in options for flag, settings in group.items()
        }
        _COMMANDS[command.__name__.replace("_", "-")] = command, merged
        return command

    return offer


def _options_from_args[Choices](kind: type[Choices], given: Namespace) -> Choices:
    """A dataclass of choices, with its own defaults for those not on the command line."""
    values = {field.name: getattr(given, field.name, None) for field in fields(kind)}
    return kind(**{name: value for name, value in values.items() if value is not None})


def _build_models(given: Namespace) -> list[Model | None]:
    return [ask and Model(ask) for ask in (given.tidier, given.splitter, given.reader)]


def _interval_seconds(given: Namespace) -> float | None:
    return pd.Timedelta(given.interval).total_seconds() if given.interval else None


def _show_counts(rows: DataFrame, *by: str) -> None:
    rows.groupBy(*by).count().orderBy(*by, "count").show(100, truncate=False)


@_register_command(
    {
        "landing": {"help": "folder of .xlsx and .docx files"},
        "output": _DIRECTORY_ARGS["output"],
    }
)
def register_files(spark: SparkSession, given: Namespace) -> None:
    """Set up the input tables from a folder of workbooks and invoice documents."""
    for name, uploads in register.register_files(
        spark, given.landing, given.output
    ).items():
        print(f"{name}: {uploads.count()} files")


@_register_command(_DIRECTORY_ARGS, _MODEL_ARGS)
def ask_models(spark: SparkSession, given: Namespace) -> None:
    """Ask outside models what has no recorded reply yet, and store the replies."""
    consult_models.update_reply_caches(
        spark, given.input, given.output, *_build_models(given)
    )


@_register_command(_DIRECTORY_ARGS, _INGEST_ARGS)
def ingest_logs(spark: SparkSession, given: Namespace) -> None:
    """Turn driver-log workbooks into trips."""
    ingested = ingest.ingest_driver_logs(
        spark, given.input, given.output, _options_from_args(IngestOptions, given)
    )
    _show_counts(ingested.report, "status")


@_register_command(_DIRECTORY_ARGS, _INGEST_ARGS)
def ingest_invoices(spark: SparkSession, given: Namespace) -> None:
    """Turn invoice documents into receipts."""
    ingested = ingest.ingest_fuel_invoices(
        spark, given.input, given.output, _options_from_args(IngestOptions, given)
    )
    _show_counts(ingested.report, "status")


@_register_command(_DIRECTORY_ARGS, _INGEST_ARGS)
def ingest_report(spark: SparkSession, given: Namespace) -> None:
    """Report what the ingests would make of every announced file."""
    report = ingest.report_ingests(
        spark, given.input, given.output, _options_from_args(IngestOptions, given)
    )
    _show_counts(report, "bucket_name", "status")


@_register_command(
    {"exports": {"help": "folder of CSV files"}}, _DIRECTORY_ARGS, _INGEST_ARGS
)
def ingest_exports(spark: SparkSession, given: Namespace) -> None:
    """Turn driver logs exported as CSV into trips, setting unreadable rows aside."""
    options = _options_from_args(IngestOptions, given)
    rows = ingest_text.ingest_log_exports(
        spark, given.exports, given.input, given.output, options
    )
    _show_counts(
        rows.accepted.unionByName(rows.quarantined, allowMissingColumns=True),
        "bad_column",
    )


@_register_command(_DIRECTORY_ARGS, _INGEST_ARGS)
def ingest_texts(spark: SparkSession, given: Namespace) -> None:
    """Turn receipt text that was read earlier into receipts."""
    _show_counts(
        ingest_text.ingest_receipt_texts(
            spark, given.input, given.output, _options_from_args(IngestOptions, given)
        )
    )


@_register_command(
    {"records": {"choices": ["trips", "receipts"]}}, _DIRECTORY_ARGS, _INGEST_ARGS
)
def merge_uploads(spark: SparkSession, given: Namespace) -> None:
    """Merge uploaded files into the store of trips or of receipts."""
    job = merge.merge_trips if given.records == "trips" else merge.merge_receipts
    _show_counts(
        job(spark, given.input, given.output, _options_from_args(IngestOptions, given)),
        "action",
    )


@_register_command(
    {
        "legacy": {"help": "folder of older trip files"},
        "output": _DIRECTORY_ARGS["output"],
    }
)
def migrate_trips(spark: SparkSession, given: Namespace) -> None:
    """Convert trip files with struct breakdowns into one table with maps."""
    _show_counts(migrate.migrate_struct_trips(spark, given.legacy, given.output))


@_register_command(
    {
        "legacy": {"help": "folder of older receipt files"},
        "output": _DIRECTORY_ARGS["output"],
    }
)
def migrate_receipts(spark: SparkSession, given: Namespace) -> None:
    """Convert receipt files without ids into one table."""
    _show_counts(migrate.migrate_receipts(spark, given.legacy, given.output))


@_register_command(
    {
        "trips": {"help": "folder of older trip files"},
        "receipts": {"help": "folder of older receipt files"},
    },
    {"output": _DIRECTORY_ARGS["output"]},
    _RULE_ARGS,
)
def adopt_archive(spark: SparkSession, given: Namespace) -> None:
    """Convert older trip and receipt files, and validate the result."""
    rules = replace(_options_from_args(Rules, given), tie_break=end_to_end.FILE_ORDER)
    adopted = migrate.adopt_archive(
        spark, given.trips, given.receipts, given.output, rules
    )
    _show_counts(adopted.validated.verdicts, VERDICT)


@_register_command(_DIRECTORY_ARGS, _RULE_ARGS)
def mend_records(spark: SparkSession, given: Namespace) -> None:
    """Remove repeats, fill missing readings and provinces, and validate again."""
    _show_counts(
        mend.repair_and_revalidate(
            spark, given.input, given.output, _options_from_args(Rules, given)
        ),
        "outcome",
    )


@_register_command(_DIRECTORY_ARGS)
def reassign_logs(spark: SparkSession, given: Namespace) -> None:
    """Give logs filed under the placeholder back to the vehicles whose odometers they continue."""
    _show_counts(
        mend.reassign_placeholder_logs(spark, given.input, given.output), "status"
    )


@_register_command(_DIRECTORY_ARGS, _RULE_ARGS)
def validate_fleet(spark: SparkSession, given: Namespace) -> None:
    """Validate trips against receipts and write anomalous and clean vehicles apart."""
    paths = map(Tables(spark, given.input).path, ("trip_records", "fuel_receipts"))
    validated = validate.validate_fleet(
        spark, given.job_name, *paths, given.output, _options_from_args(Rules, given)
    )
    _show_counts(validated.verdicts, VERDICT)


@_register_command(_DIRECTORY_ARGS)
def lay_out_months(spark: SparkSession, given: Namespace) -> None:
    """Copy trips and receipts into folders by the month they were processed in."""
    validate.lay_out_by_month(spark, given.input, given.output)


@_register_command(
    _DIRECTORY_ARGS,
    _RULE_ARGS,
    {
        "--first": {"help": "first month, yyyy-MM"},
        "--last": {"help": "last month, yyyy-MM"},
    },
)
def validate_months(spark: SparkSession, given: Namespace) -> None:
    """Validate month folders, each on its own, replacing only their outputs."""
    months = validate.validate_months(
        spark,
        given.input,
        given.output,
        given.first,
        given.last,
        _options_from_args(Rules, given),
    )
    _show_counts(months.verdicts, validate.RUN_MONTH, VERDICT)


@_register_command(
    {
        "input": _DIRECTORY_ARGS["input"],
        "target": {
            "help": "path of a keyed table, or the table's name with --jdbc-url"
        },
    },
    _RULE_ARGS,
    {
        "--jdbc-url": {"help": "load into this database"},
        "--processed-before": {"help": "leave out later records"},
    },
    {
        "--text-length": {
            "type": int,
            "default": 1024,
            "help": "characters that the database's text columns hold",
        }
    },
)
def load_clean(spark: SparkSession, given: Namespace) -> None:
    """Bring the table of clean vehicles' rows up to date."""
    target = given.target
    if given.jdbc_url:
        target = JdbcTable(
            spark,
            given.jdbc_url,
            given.target,
            ["vehicle_id"],
            CLEAN_ROWS,
            None,
            given.text_length,
        )
    incremental.load_clean_vehicles(
        spark,
        given.input,
        target,
        given.processed_before,
        _options_from_args(Rules, given),
    )


@_register_command(
    {"input": _DIRECTORY_ARGS["input"], "table": {"help": "path of the verdict table"}},
    _RULE_ARGS,
    {
        "--since": {
            "help": "only vehicles with records processed from this day on (default: all)"
        }
    },
)
def update_verdicts(spark: SparkSession, given: Namespace) -> None:
    """Bring the verdict table up to date."""
    rules = _options_from_args(Rules, given)
    if given.since:
        _show_counts(
            incremental.revalidate_changed(
                spark, given.input, given.table, given.since, rules
            ),
            "outcome",
        )
    else:
        _show_counts(
            incremental.store_verdicts(spark, given.input, given.table, rules=rules),
            VERDICT,
        )


@_register_command(
    _DIRECTORY_ARGS,
    _INGEST_ARGS,
    _RULE_ARGS,
    {"--run-id": {"required": True, "help": "repeat a run's id to resume it"}},
)
def run_all(spark: SparkSession, given: Namespace) -> None:
    """Run both ingests and the validation."""
    options = _options_from_args(IngestOptions, given)
    rules = replace(_options_from_args(Rules, given), tie_break=end_to_end.FILE_ORDER)
    _show_counts(
        end_to_end.uploads_to_verdicts(
            spark, given.input, given.output, given.run_id, options, rules
        ),
        VERDICT,
    )


@_register_command(_DIRECTORY_ARGS)
def tax_return(spark: SparkSession, given: Namespace) -> None:
    """Write the quarterly fuel-tax return."""
    _show_counts(
        bookkeeping.file_tax_return(spark, given.input, given.output), "quarter"
    )


@_register_command(_DIRECTORY_ARGS)
def deduplicate(spark: SparkSession, given: Namespace) -> None:
    """Write the trips without their copies, and the copies apart."""
    _show_counts(
        bookkeeping.deduplicate_trips(spark, given.input, given.output), "copies"
    )


@_register_command(
    {
        "name": {
            "choices": sorted(QUERIES),
            "metavar": "name",
            "help": "one of: %(choices)s",
        }
    },
    _DIRECTORY_ARGS,
)
def query(spark: SparkSession, given: Namespace) -> None:
    """Write the result of a ready-made query."""
    overwrite_folder(
        QUERIES[given.name](spark, given.input),
        Tables(spark, given.output).path(given.name),
    ).show(truncate=40)


@_register_command(
    {"uploads": {"choices": ["logs", "invoices"]}},
    _DIRECTORY_ARGS,
    _MICRO_BATCH_ARGS,
    {"--landing": {"help": "watch this folder of files, not the upload table"}},
    {flag: _INGEST_ARGS[flag] for flag in ("--replies-dir", "--unit-aware")},
)
def stream_ingest(spark: SparkSession, given: Namespace) -> None:
    """Ingest uploads as they arrive."""
    inputs = Tables(spark, given.input)
    feed = (ingest.log_feed if given.uploads == "logs" else ingest.invoice_feed)(
        inputs, _options_from_args(IngestOptions, given)
    )
    table = feed.uploads_table
    if given.landing:
        watcher = arrivals.Watcher(
            spark, feed, given.landing, given.output, register.FILE_PATTERNS[table]
        )
        arrivals.watch([watcher], _interval_seconds(given))
        _show_counts(watcher.report.read(), "status")
    else:
        uploads = read_landing_stream(
            spark, inputs.path(table), TABLES[table], given.files_per_batch
        )
        _show_counts(start_ingest(uploads, feed, given.output, given.interval).result())


@_register_command(
    {
        "logs": {"help": "folder that workbooks land in"},
        "invoices": {"help": "folder that invoice documents land in"},
    },
    {
        "input": {"help": "folder that holds the gazetteer"},
        "output": _DIRECTORY_ARGS["output"],
    },
    _MODEL_ARGS,
    {
        "--interval": _MICRO_BATCH_ARGS["--interval"],
        "--retry-failed": {"action": "store_true", "help": "try failed files again"},
    },
    {flag: _INGEST_ARGS[flag] for flag in ("--replies-dir", "--unit-aware")},
)
def watch(spark: SparkSession, given: Namespace) -> None:
    """Ingest new and overwritten files as they land, asking the models about each."""
    options, (tidier, splitter, reader) = _options_from_args(
        IngestOptions, given
    ), _build_models(given)
    logs = arrivals.create_model_log_feed(
        Tables(spark, given.input)["gazetteer"], given.output, tidier, splitter, options
    )
    invoices = arrivals.create_model_invoice_feed(spark, given.output, reader, options)
    watchers = [
        arrivals.Watcher(spark, feed, folder, given.output)
        for feed, folder in ((logs, given.logs), (invoices, given.invoices))
    ]
    arrivals.watch(watchers, _interval_seconds(given), given.retry_failed)
    _show_counts(arrivals.summarize_landed_files(*watchers), "kind", "status")


@_register_command(
    {"name": {"choices": sorted(_ROW_STREAMS)}}, _DIRECTORY_ARGS, _MICRO_BATCH_ARGS
)
def stream(spark: SparkSession, given: Namespace) -> None:
    """Keep a table current as Parquet files are added to the input tables' folders."""
    start, sources, table = _ROW_STREAMS[given.name]
    inputs = Tables(spark, given.input)
    streams = (
        read_landing_stream(
            spark, inputs.path(name), TABLES[name], given.files_per_batch
        )
        for name in sources
    )
    _show_counts(
        start(
            *streams, Tables(spark, given.output).path(table), given.interval
        ).result()
    )


@_register_command({"table": {"help": "path of a keyed table"}})
def compact(spark: SparkSession, given: Namespace) -> None:
    """Fold a keyed table's changes into one snapshot and list the folders that it no longer needs."""
    table = KeyedTable.open(spark, given.table)
    table.compact()
    print(*table.superseded(), sep="\n")
