"""The command line: one command per pipeline, for a scheduler to call.

Every command can be retried after a failure. Only `publish` repeats its effect when it is run
twice, as a topic cannot take messages back.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidewell.characters import delivery, snapshot
from tidewell.dumps import ingest
from tidewell.dumps.documents import read_export
from tidewell.registry import all_jobs
from tidewell.replication.cycle import Database, run_cycle
from tidewell.replication.load import read_rows
from tidewell.replication.targets import mirror_collections, open_target
from tidewell.sources.document_store import read_sources
from tidewell.sources.endpoint import load_endpoints
from tidewell.sources.text_files import read_lines
from tidewell.sources.topic import subscribe
from tidewell.storage.scratch import releasing_steps
from tidewell.storage.store import Store
from tidewell.streaming.messages import write_text_to_table, write_text_to_files


class CommandError(Exception):
    """A command could not do its work, for a reason that needs no traceback."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log = logging.getLogger("tidewell")
    log.setLevel(logging.INFO)
    command = arguments.pop("command")
    try:
        with releasing_steps():
            command(**arguments)
    except CommandError as error:
        log.error("%s", error)
        return 1
    return 0


def cycle(config: str, database: str, lenient: bool, lookback_hours: float) -> None:
    """Load the seven collections from their marks, then refresh the views."""
    spark = _get_spark_session()
    steps = run_cycle(
        read_sources(spark, load_endpoints(config)),
        Database(spark, database),
        strict=not lenient,
        lookback=timedelta(hours=lookback_hours),
    )
    for step in steps:
        print(f"{step.name}: {step.outcome}")
    if errors := [step.error for step in steps if step.error]:
        raise CommandError(errors[0])


def mirror(config: str, work: str) -> None:
    """Create the configured target's missing tables, and send it the seven collections' changes."""
    spark = _get_spark_session()
    endpoints = load_endpoints(config)
    target = open_target(spark, endpoints["target"])
    mirror_collections(read_sources(spark, endpoints), target, work)


def restore(export: str, database: str) -> None:
    """Load JSON-lines files, named after their collections, into the tables and views."""
    spark = _get_spark_session()
    ingest.restore(read_export(spark, export), Database(spark, database))


def sql(database: str, query: str, save: str | None) -> None:
    """Run a SQL query over the replicated tables and views."""
    spark = _get_spark_session()
    Database(spark, database).register()
    _write_or_show(spark.sql(query), save)


def compact(table: str) -> None:
    """Merge a table's upserts for faster reading, and list the folders that it no longer uses."""
    store = Store(_get_spark_session(), table)
    for name in store:
        store.compact(name)
    store.publish()
    print(*store.unused_paths(), sep="\n")


def import_csv(files: str, table: str) -> None:
    """Upsert CSV files with a header line into the character table."""
    print(delivery.load(read_lines(_get_spark_session(), files), table).report)


def export_snapshot(table: str, root: str, day: date) -> None:
    """Copy the character table to a dated folder of headerless CSV files."""
    print(
        snapshot.export(
            read_rows(_get_spark_session(), delivery.CHARACTERS, table), root, day
        )
    )


def count_teams(files: str, path: str, name: str, **reading: bool) -> None:
    """Count the records of headerless CSV files per team into an external catalog table."""
    records = snapshot.read_records(_get_spark_session(), files, **reading)
    snapshot.count_teams(records, path, name, report=print).show()


def publish(files: str, config: str, **reading: bool) -> None:
    """Send each record of headerless CSV files to the configured topic as a JSON message."""
    records = snapshot.read_records(_get_spark_session(), files, **reading)
    snapshot.publish(records, load_endpoints(config)["topic"])


def drain(config: str, path: str, checkpoint: str) -> None:
    """Write the configured topic's new messages to text files, then stop."""
    write_text_to_files(
        subscribe(_get_spark_session(), load_endpoints(config)["topic"]),
        path,
        checkpoint,
    )


def receive(config: str, path: str, name: str) -> None:
    """Add the configured topic's new messages to a catalog table, then stop."""
    write_text_to_table(
        subscribe(_get_spark_session(), load_endpoints(config)["topic"]), path, name
    )


def jobs() -> None:
    """List the jobs that `run` knows."""
    for name, job in all_jobs().items():
        print(f"{name:32}{_get_docstring_summary(job)}")


def run(job: str, data_dir: str, output: str | None, save: str | None) -> None:
    """Run a job over a folder of raw tables."""
    function = all_jobs().get(job)
    if function is None:
        raise CommandError(f"There is no job called {job}; see `tidewell jobs`.")
    if output and "output" not in inspect.signature(function).parameters:
        raise CommandError(
            f"{job} keeps no tables of its own; use --save for its result."
        )
    options = {"output": output} if output else {}
    _write_or_show(function(_get_spark_session(), data_dir, **options), save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidewell", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *positional: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        for argument in positional:
            options.add_argument(argument)
        return options

    save_help = (
        "write the whole result here as Parquet, instead of showing its first rows"
    )
    options = add(cycle, "config", "database")
    options.add_argument(
        "--lenient", action="store_true", help="quarantine violations and go on"
    )
    options.add_argument(
        "--lookback-hours", type=float, default=0, help="read behind the marks"
    )
    add(mirror, "config", "work")
    add(restore, "export", "database")
    add(sql, "database", "query").add_argument("--save", help=save_help)
    add(compact, "table")
    add(import_csv, "files", "table")
    add(export_snapshot, "table", "root").add_argument("day", type=date.fromisoformat)
    options = add(count_teams, "files", "path")
    options.add_argument(
        "--name", default="groupteams", help="the table's name in the catalog"
    )
    options.add_argument(
        "--infer-types", action="store_true", help="read the files twice for it"
    )
    for reading in (options, add(publish, "files", "config")):
        reading.add_argument(
            "--multi-line", action="store_true", help="let quotes span lines"
        )
    add(drain, "config", "path", "checkpoint")
    options = add(receive, "config", "path")
    options.add_argument(
        "--name", default="received_messages", help="the name in the catalog"
    )
    add(jobs)
    options = add(run, "job", "data_dir")
    options.add_argument(
        "--output", help="the folder for the tables that the job keeps"
    )
    options.add_argument("--save", help=save_help)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_spark_session() -> SparkSession:
    """The session that `spark-submit` or Spark's configuration files describe."""
    return SparkSession.builder.getOrCreate()


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show()
