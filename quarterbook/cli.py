"""Command-line interface for running jobs, processing directory trees and querying the published dashboard tables."""

import argparse
import ast
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from quarterbook.core.storage import materialize
from quarterbook.functions.patterns import SEARCH_FIELDS
from quarterbook.jobs import JOBS, job_options
from quarterbook.operators import dashboard
from quarterbook.operators.answers import DashboardViews
from quarterbook.operators.consolidation import aggregate_by_operator
from quarterbook.plans.refresh import process_trees
from quarterbook.session import build_session
from quarterbook.sinks.catalog import Catalog
from quarterbook.sinks.serving import read_dashboard_views
from quarterbook.sources.file_tree import FileTree


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a non-zero status on failure."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quarterbook").setLevel(logging.INFO)
    args = vars(_parser().parse_args(argv))
    args.pop("command")(**args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quarterbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument(
        "--output-dir", help="where a job that stores tables keeps them"
    )
    run_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new folder instead of showing it",
    )
    run_parser.add_argument(
        "--set",
        dest="settings",
        metavar="NAME=VALUE",
        action="append",
        default=[],
        help="a parameter of the job, such as count=10 or cutoff=2025-01-01T00:00Z; `jobs` lists them",
    )
    add_command("process", _process, "statements_dir", "registry_dir", "output_dir")
    add_command("superseded", _list_superseded, "output_dir")

    list_parser = add_command("list", _show_list, "output_dir")
    list_parser.add_argument("--page-no", type=int, default=1)
    list_parser.add_argument(
        "--page-size", type=int, default=dashboard.DEFAULT_PAGE_SIZE
    )
    list_parser.add_argument("--term")
    list_parser.add_argument(
        "--search-field", choices=SEARCH_FIELDS, default=dashboard.DEFAULT_SEARCH_FIELD
    )
    list_parser.add_argument("--sort-order", choices=dashboard.SORT_ORDERS)
    add_command("detail", _show_detail, "output_dir", "tax_id")
    add_command("history", _show_history, "output_dir", "tax_id")
    add_command("stats", _show_stats, "output_dir")
    return parser


def _list_jobs() -> None:
    """List the jobs and their parameters."""
    for name, job in JOBS.items():
        print(
            f"{name:28} {inspect.getdoc(job).splitlines()[0]}",
            *(f"[{option}]" for option in job_options(name)),
        )


def _run_job(
    job: str,
    data_dir: str,
    output_dir: str | None,
    save: str | None,
    settings: list[str],
) -> None:
    """Run a job on a directory of input tables."""
    requires_output_dir = "output_dir" in inspect.signature(JOBS[job]).parameters
    if requires_output_dir != bool(output_dir):
        raise SystemExit(
            f"{job} needs --output-dir."
            if requires_output_dir
            else f"{job} stores no table; use --save."
        )
    job_kwargs = dict(_parse_setting(job, setting) for setting in settings)
    if output_dir:
        job_kwargs["output_dir"] = output_dir
    result_df = JOBS[job](build_session(), data_dir, **job_kwargs)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show(truncate=40)


def _parse_setting(job: str, setting: str) -> tuple[str, object]:
    """Parse NAME=VALUE as a string, ISO timestamp or Python literal, depending on the parameter's type."""
    name, _, raw_value = setting.partition("=")
    options = job_options(job)
    if name not in options:
        raise SystemExit(
            f"{job} has no parameter {name!r}; it has: {', '.join(options) or 'none'}."
        )
    parse = {str: str, str | None: str, datetime: datetime.fromisoformat}.get(
        options[name], ast.literal_eval
    )
    try:
        return name, parse(raw_value)
    except (ValueError, SyntaxError) as error:
        raise SystemExit(f"{raw_value!r} is no value for {name}.") from error


def _process(statements_dir: str, registry_dir: str, output_dir: str) -> None:
    """Build the exports and serving tables from existing directories of statement and registry files."""
    spark = build_session()
    serving_df = process_trees(
        FileTree(spark, statements_dir),
        FileTree(spark, registry_dir),
        Catalog(spark, output_dir),
    )
    _print_json({"serving_rows": serving_df.count()})


def _list_superseded(output_dir: str) -> None:
    """List superseded table versions, which can be deleted once they have no active readers."""
    for version_dir in Catalog(build_session(), output_dir).superseded():
        print(version_dir)


def _show_list(
    output_dir: str,
    page_no: int,
    page_size: int,
    term: str | None,
    search_field: str,
    sort_order: str | None,
) -> None:
    """Print one page of the published operator list."""
    try:
        rows = _collect_records(
            _load_query_results(output_dir).list_operators(
                page_no, page_size, term, search_field, sort_order
            )
        )
    except ValueError as error:
        raise SystemExit(str(error)) from error
    page = [
        {name: row[name] for name in dashboard.LIST_COLUMNS}
        for row in rows
        if row["position"]
    ]
    meta = {
        "page": page_no,
        "limit": page_size,
        "total": rows[0]["match_count"],
        "sort": sort_order,
    }
    _print_json({"data": page, "meta": meta})


def _show_detail(output_dir: str, tax_id: str) -> None:
    """Print a published company's attributes and total."""
    rows = _collect_records(_load_query_results(output_dir).operator_detail(tax_id))
    if not rows:
        raise SystemExit(f"No operator has the tax id {tax_id!r}.")
    _print_json(rows[0])


def _show_history(output_dir: str, tax_id: str) -> None:
    """Print a published company's expenses by period."""
    _print_json(
        _collect_records(
            dashboard.operator_history(_read_published_table(output_dir), tax_id)
        )
    )


def _show_stats(output_dir: str) -> None:
    """Print summary statistics for the published tables."""
    _print_json(_collect_records(_load_query_results(output_dir).record)[0])


def _load_query_results(output_dir: str) -> DashboardViews:
    """Load the precomputed dashboard views, or recompute them if the serving table is newer."""
    serving_df = _read_published_table(output_dir)
    return read_dashboard_views(
        Catalog(serving_df.sparkSession, output_dir)
    ) or DashboardViews.of(materialize(aggregate_by_operator(serving_df)))


def _read_published_table(output_dir: str) -> DataFrame:
    table = Catalog(build_session(), output_dir)["serving/expenses"]
    if not table.current_folder():
        raise SystemExit(f"Nothing has been published under {output_dir}.")
    return table.read()


def _collect_records(result_df: DataFrame) -> list[dict]:
    """Collect a query result as dicts. Results are limited to one page or one company's periods."""
    return [row.asDict(recursive=True) for row in result_df.collect()]


def _print_json(payload: dict | list) -> None:
    print(json.dumps(payload, default=str, ensure_ascii=False, indent=2))
