"""Command-line interface for running warehouse jobs, ad hoc SQL and table maintenance."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from itertools import groupby
from pathlib import Path
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import Job, get_all_jobs
from tillhouse.runtime.session import build_session
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.formats import FORMATS
from tillhouse.sources.generator import Generator

_TIME_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``5m``, ``26h`` or ``7d``."""
    if text[-1:] not in _TIME_UNITS:
        raise ValueError(text)
    return timedelta(**{_TIME_UNITS[text[-1]]: int(text[:-1])})


_TYPE_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: duration,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Errors exit with a non-zero status so that chained commands stop on failure."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; spark-submit supplies its own"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list)
    job_subparsers = add_command("run", _run).add_subparsers(
        required=True, metavar="job"
    )
    for name, job_fn in get_all_jobs().items():
        _add_job_arguments(
            job_subparsers.add_parser(name, description=inspect.getdoc(job_fn)), job_fn
        )

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument(
        "statement", help="a Spark SQL query, or @FILE to read it from a file"
    )
    sql_parser.add_argument("--data", help="a data folder whose tables become views")
    sql_parser.add_argument(
        "--root",
        help="a root whose stored tables become views; they win if names clash",
    )
    _add_output_arguments(sql_parser)

    gen_parser = add_command("generate", _generate)
    gen_parser.add_argument("data", help="the data folder to create")
    for name in ("product_count", "customer_count", "order_count", "seed"):
        gen_parser.add_argument(
            f"--{name.replace('_', '-')}", type=int, default=getattr(Generator, name)
        )

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("root")
    compact_parser.add_argument("tables", nargs="+")
    add_command("superseded", _superseded).add_argument("root")
    return parser


def _get_job_parameters(job_fn: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job_fn).parameters.values())[2:]


def _add_job_arguments(parser: argparse.ArgumentParser, job_fn: Job) -> None:
    """Add a CLI option for each job-specific parameter, inferring its type from the annotation."""
    parser.set_defaults(job=job_fn)
    parser.add_argument(
        "--data", required=True, help="the folder with the source tables"
    )
    hints = get_type_hints(job_fn)
    now = datetime.now(timezone.utc)
    time_defaults = {"as_of": now, "today": now.date()}
    for parameter in _get_job_parameters(job_fn):
        flag = f"--{parameter.name.replace('_', '-')}"
        hint = hints[parameter.name]
        kwargs = {
            "default": time_defaults.get(parameter.name, parameter.default),
            "help": "default: %(default)s",
        }
        if hint is bool:
            parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        else:
            arg_type = get_args(hint)[0] if get_args(hint) else hint
            nargs = "+" if get_origin(hint) is tuple else None
            parser.add_argument(
                flag,
                type=_TYPE_PARSERS.get(arg_type, getattr(arg_type, "parse", arg_type)),
                nargs=nargs,
                **kwargs,
            )
    _add_output_arguments(parser)


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--out",
        help="a new folder for the whole result; without it the first rows are printed",
    )
    parser.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="the format of --out",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="the number of rows to print"
    )


def _get_or_create_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.out:
        df.write.save(
            options.out, options.format, **FORMATS[options.format].write_options
        )
    else:
        df.show(options.show, truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List all jobs with their descriptions."""
    for module, jobs in groupby(
        get_all_jobs().values(), key=lambda job_fn: job_fn.__module__
    ):
        print(f"\n{module}")
        for job_fn in jobs:
            print(f"  {job_fn.__name__:<31}{inspect.getdoc(job_fn).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a job against a data directory."""
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(options.job)
    }
    _output_result(
        options.job(_get_or_create_session(options), options.data, **job_kwargs),
        options,
    )


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL query against source tables, catalog tables or both."""
    spark = _get_or_create_session(options)
    query = options.statement
    sources = [Extracts(spark, options.data)] if options.data else []
    sources += [Catalog(spark, options.root)] if options.root else []
    for source in sources:
        for table in source.tables():
            source.read(table).createOrReplaceTempView(table.name)
    _output_result(
        spark.sql(
            Path(query[1:]).read_text(encoding="utf-8")
            if query.startswith("@")
            else query
        ),
        options,
    )


def _generate(options: argparse.Namespace) -> None:
    """Generate a synthetic order dataset of the requested size in a new data directory."""
    sizes = options.product_count, options.customer_count, options.order_count
    Generator(_get_or_create_session(options), *sizes, options.seed).write(options.data)


def _compact(options: argparse.Namespace) -> None:
    """Compact the small files left in catalog tables by appends."""
    catalog = Catalog(_get_or_create_session(options), options.root)
    tables_by_name = {table.name: table for table in catalog.tables()}
    for name in options.tables:
        catalog.compact(tables_by_name[name])


def _superseded(options: argparse.Namespace) -> None:
    """List directories under a catalog root that are no longer referenced by any table, without deleting them."""
    for directory in Catalog(
        _get_or_create_session(options), options.root
    ).superseded_folders():
        print(directory)
