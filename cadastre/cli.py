"""Take inventory of an estate of SQL Server instances."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cadastre.operators.catalog.scope import Scope, split_list
from cadastre.operators.secrets import unredacted_columns
from cadastre.plans.estate import JOBS, collect_estate
from cadastre.plans.landing import LandingZone
from cadastre.plans.readings import ViewLandingZone, log_changes
from cadastre.plans.snapshots import save_snapshot
from cadastre.queries import (
    catalog,
    collection,
    etl,
    packages,
    secrets,
    streams,
    warehouse,
)
from cadastre.session import build_session
from cadastre.sinks import scratch
from cadastre.sinks.delivery import Delivery
from cadastre.sources.folders import Mount, with_mounted_files
from cadastre.sources.live import odbc_from, read_live
from cadastre.sources.replies import Replies
from cadastre.sources.snapshot import Snapshot

QUERY_MODULES = (collection, catalog, etl, packages, secrets, streams, warehouse)
SERVER_LIST_SCHEMA = "instance_id bigint, server_name string"
LIVE_ARGUMENT = {
    "nargs": 2,
    "metavar": ("SERVERS", "ODBC_FILE"),
    "help": "a CSV file of instance_id and server_name, and a local file of ODBC connection attributes",
}


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code, which is 1 if any step failed."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cadastre").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cadastre", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    snapshot_parser = subparsers.add_parser(
        "snapshot",
        help="take a snapshot of live instances, a landing zone or folder trees",
    )
    snapshot_parser.add_argument("output", help="the folder to write the snapshot to")
    source_group = snapshot_parser.add_mutually_exclusive_group()
    source_group.add_argument("--live", **LIVE_ARGUMENT)
    source_group.add_argument("--landing-zone", help="the folder of a landing zone")
    source_group.add_argument("--copy-of", help="the folder of another snapshot")
    snapshot_parser.add_argument(
        "--buckets",
        type=int,
        default=0,
        help="lay the objects out in this many buckets",
    )
    snapshot_parser.add_argument(
        "--databases",
        help="comma-separated databases to read live, in place of discovery",
    )
    snapshot_parser.add_argument(
        "--mount",
        nargs=3,
        action="append",
        default=[],
        metavar=("INSTANCE_ID", "WINDOWS_PATH", "LOCATION"),
        help="read the files below LOCATION as that folder of that instance",
    )
    snapshot_parser.set_defaults(command=_snapshot, browsable=False)

    read_parser = subparsers.add_parser(
        "read", help="land the flat views of live instances, and log what has changed"
    )
    read_parser.add_argument(
        "output",
        help="the folder to land in; a further reading replaces its instances' rows",
    )
    read_parser.add_argument("--live", required=True, **LIVE_ARGUMENT)
    read_parser.add_argument(
        "--databases", help="comma-separated databases, in place of discovery"
    )
    read_parser.add_argument(
        "--since", metavar="SNAPSHOT", help="compare the reading with this snapshot"
    )
    read_parser.set_defaults(command=_read, browsable=False)

    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("source", help="the folder of a snapshot")
    io_parser.add_argument(
        "output", help="the folder to write to; name it again to finish a stopped run"
    )
    io_parser.add_argument(
        "--browsable", action="store_true", help="also write CSV trees and loose files"
    )

    collect_parser = subparsers.add_parser(
        "collect", parents=[io_parser], help="collect the metadata and export the ETL"
    )
    collect_parser.add_argument(
        "--only", choices=JOBS, help="run just one of the two jobs"
    )
    collect_parser.add_argument(
        "--databases", help="comma-separated databases, in place of discovery"
    )
    collect_parser.add_argument(
        "--schemas", help="comma-separated schemas, in place of discovery"
    )
    collect_parser.add_argument(
        "--scan-roots", help="comma-separated further folders to search for packages"
    )
    collect_parser.set_defaults(command=_collect)

    run_parser = subparsers.add_parser(
        "run", parents=[io_parser], help="run one query and write its result, redacted"
    )
    run_parser.add_argument(
        "query",
        choices=get_query_registry(),
        metavar="query",
        help="a name that 'list' shows",
    )
    run_parser.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="parameters of the query"
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser(
        "list", help="list the queries and their parameters"
    ).set_defaults(command=_list)
    return parser


@contextmanager
def _open_output_run(options: argparse.Namespace, *request: str) -> Iterator[Delivery]:
    """Open the job output for one run, tying the output folder to the options that affect its results."""
    spark = build_session()
    run_config = {name: getattr(options, name) for name in request}
    with scratch.temporary(spark), Delivery(
        spark, options.output, run_config, browsable=options.browsable
    ) as job_output:
        yield job_output


def _read_live(spark: SparkSession, options: argparse.Namespace) -> Replies:
    servers_file, odbc_file = options.live
    servers_df = spark.read.csv(
        servers_file, SERVER_LIST_SCHEMA, header=True, mode="FAILFAST"
    )
    return read_live(servers_df, odbc_from(odbc_file), split_list(options.databases))


def _read(options: argparse.Namespace) -> int:
    with _open_output_run(options) as job_output:
        responses = _read_live(job_output.spark, options)
        ViewLandingZone(job_output.spark, job_output.path("views")).land(responses)
        if options.since:
            with job_output.part(
                f"{job_output.run_folder}/comparison"
            ) as comparison_output:
                log_changes(
                    comparison_output.open_snapshot(options.since),
                    responses,
                    comparison_output,
                )
        return 0 if responses.problems().isEmpty() else 1


def _snapshot(options: argparse.Namespace) -> int:
    with _open_output_run(
        options, "live", "landing_zone", "copy_of", "databases", "mount", "buckets"
    ) as job_output:
        spark = job_output.spark
        snapshot, is_complete = Snapshot.of(spark), True
        if options.landing_zone:
            snapshot = LandingZone(spark, options.landing_zone).snapshot()
        if options.copy_of:
            snapshot = job_output.open_snapshot(options.copy_of)
        if options.live:
            responses = _read_live(spark, options)
            job_output.warnings("failed_reads", responses.problems())
            job_output.warnings("rejected_entries", responses.rejects())
            snapshot, is_complete = responses.snapshot(), responses.problems().isEmpty()
        if options.mount:
            mounts = [
                Mount(int(instance_id), *paths) for instance_id, *paths in options.mount
            ]
            snapshot = with_mounted_files(snapshot, mounts)
        save_snapshot(snapshot, job_output, options.buckets)
    return 0 if is_complete and not job_output.failures else 1


def _collect(options: argparse.Namespace) -> int:
    jobs = [options.only] if options.only else JOBS
    scope = Scope.parse(options.databases, options.schemas)
    with _open_output_run(
        options, "source", "databases", "schemas", "scan_roots"
    ) as job_output:
        collect_estate(
            job_output.open_snapshot(options.source),
            job_output,
            jobs,
            scope,
            split_list(options.scan_roots),
        )
    return 1 if job_output.failures else 0


def _run(options: argparse.Namespace) -> int:
    query = get_query_registry()[options.query]
    defaults = _get_query_parameters(query)
    query_kwargs = {}
    for name, _, value in (setting.partition("=") for setting in options.settings):
        if name not in defaults:
            raise SystemExit(f"{options.query} has no parameter {name}")
        query_kwargs[name] = (
            json.loads(value.lower())
            if isinstance(defaults[name], bool | int)
            else value
        )

    def write_result() -> None:
        common_kwargs = {
            "output": job_output.path("tables"),
            "browsable": options.browsable,
        }
        query_kwargs.update(
            {
                name: value
                for name, value in common_kwargs.items()
                if name in inspect.signature(query).parameters
            }
        )
        result_df = query(job_output.spark, options.source, **query_kwargs)
        job_output.report(
            f"{job_output.run_folder}/result",
            result_df,
            free_text=unredacted_columns(result_df),
            place=(),
        )

    with _open_output_run(options, "query") as job_output:
        job_output.run({options.query: write_result})
    return 1 if job_output.failures else 0


def _list(_options: argparse.Namespace) -> int:
    for name, query in get_query_registry().items():
        print(
            " ".join(
                [
                    name,
                    *(
                        f"[{parameter}=...]"
                        for parameter in _get_query_parameters(query)
                    ),
                ]
            )
        )
        print(f"    {inspect.getdoc(query)}")
    return 0


def _get_query_parameters(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the query-specific parameters and their defaults."""
    parameters = inspect.signature(query).parameters
    common_names = ("spark", "source", "output", "browsable")
    return {
        name: parameter.default
        for name, parameter in parameters.items()
        if name not in common_names
    }
