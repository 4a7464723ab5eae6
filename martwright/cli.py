"""Run queries and jobs and maintain stored tables from the command line."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from martwright.catalog import QUERIES, QUERY_GROUPS
from martwright.jobs.incremental import update_channel_day_mart, update_order_item_mart
from martwright.jobs.refresh import compact_source
from martwright.jobs.upsert import load_order_item_mart
from martwright.session import build_session
from martwright.sources import Sources
from martwright.storage import StoredTable
from martwright.streaming.runner import Pace

Runnable = Callable[..., DataFrame | StoredTable]

# Scheduler entry points that each apply one update to an existing table.
_STEPS = (
    update_order_item_mart,
    update_channel_day_mart,
    load_order_item_mart,
    compact_source,
)
_RUNNABLE: dict[str, Runnable] = {**QUERIES, **{step.__name__: step for step in _STEPS}}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    arguments.action(arguments)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("martwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list)
    query_parsers = add_command("run", _run).add_subparsers(
        dest="query", metavar="QUERY", required=True
    )
    for name, query in _RUNNABLE.items():
        _add_options(
            query_parsers.add_parser(name, description=inspect.getdoc(query)), query
        )

    publish_parser = add_command("publish", _publish)
    for table_parser in (publish_parser, add_command("unused", _unused)):
        table_parser.add_argument("table", help="the folder of the stored table")
    publish_parser.add_argument(
        "view", help="the name of the view, such as marts.order_items"
    )
    return parser


def _add_options(parser: ArgumentParser, query: Runnable) -> None:
    """Expose the query's parameters as command-line options with matching names.

    Run dates are always required because their defaults only suit the sample tables.
    """
    params = _get_query_parameters(query)
    parser.add_argument(
        "--source", required=True, help="the folder of the source tables"
    )
    parser.add_argument("--output", help="a new folder to write the returned rows to")
    if params.pop("pace", None):
        parser.add_argument(
            "--interval", help="keep running, with a batch every '5 minutes' or so"
        )
        parser.add_argument("--files-per-batch", type=int)
    else:
        parser.add_argument(
            "--format",
            choices=("parquet", "orc", "catalog"),
            default="parquet",
            help="with 'catalog', --source names a namespace of tables",
        )
    for name, param in params.items():
        flag = "--" + name.replace("_", "-")
        param_type = _unwrap_optional(param.annotation)
        converter = _day if param_type is date else param_type
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif param.default is param.empty or name.endswith("run_date"):
            parser.add_argument(flag, type=converter, required=True)
        else:
            parser.add_argument(
                flag, type=converter, default=param.default, help="[%(default)s]"
            )


def _get_query_parameters(query: Runnable) -> dict[str, inspect.Parameter]:
    """Return the query's parameters, excluding the leading session and source."""
    return dict(list(inspect.signature(query, eval_str=True).parameters.items())[2:])


def _unwrap_optional(annotation: type) -> type:
    return next(iter(get_args(annotation)), annotation)


def _day(text: str) -> date:
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _list(_arguments: Namespace) -> None:
    """List all available queries and jobs."""
    for group, queries in {"Scheduled steps": _STEPS, **QUERY_GROUPS}.items():
        print(f"{group}:")
        for query in queries:
            print(f"  {query.__name__:30} {inspect.getdoc(query).splitlines()[0]}")


def _run(arguments: Namespace) -> None:
    """Run a query or a job."""
    spark = _get_or_create_session()
    query = _RUNNABLE[arguments.query]
    source = arguments.source
    if "interval" in arguments:
        arguments.pace = Pace(arguments.interval, arguments.files_per_batch)
    elif arguments.format == "catalog":
        source = Sources.from_catalog(spark, source)
    else:
        source = Sources.from_folder(spark, source, arguments.format, verify=True)

    result = query(
        spark,
        source,
        **{name: getattr(arguments, name) for name in _get_query_parameters(query)},
    )
    df = result.read() if isinstance(result, StoredTable) else result
    if arguments.output:
        df.write.parquet(arguments.output)
    elif not getattr(arguments, "target", None):
        df.show()


def _publish(arguments: Namespace) -> None:
    """Point a catalog view at the current content of a stored table."""
    StoredTable(_get_or_create_session(), arguments.table).publish(arguments.view)


def _unused(arguments: Namespace) -> None:
    """List the folders that a stored table no longer references."""
    for folder in StoredTable(
        _get_or_create_session(), arguments.table
    ).unused_folders():
        print(folder)
