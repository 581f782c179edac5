"""Command-line interface: ``python -m tractwise {list,build,run} ...``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from tractwise.jobs import JOB_GROUPS, JOBS
from tractwise.plans.datasets.build import DATASETS, build_datasets, summarise_datasets
from tractwise.runtime import scratch_scope
from tractwise.session import build_session
from tractwise.sources.outputs import JobFolder

_OPTION_PARSERS = {
    str: str,
    int: int,
    bool: lambda text: {"true": True, "false": False}[text],
    tuple: lambda text: tuple(text.split(",")),
}


def _get_job_options(job: Callable) -> dict[str, object]:
    """Return the job parameters that can be set from the command line, mapped to their defaults."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    return {
        name: default
        for name, default in defaults.items()
        if type(default) in _OPTION_PARSERS
    }


def _parse_options(job: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` pairs, converting each value to the type of the parameter's default."""
    defaults, options = _get_job_options(job), {}
    for setting in settings:
        try:
            name, raw_value = setting.split("=", 1)
            options[name] = _OPTION_PARSERS[type(defaults[name])](raw_value)
        except (KeyError, ValueError):
            raise SystemExit(
                f"Cannot set {setting!r}; {job.__name__} takes {defaults or 'no options'}."
            ) from None
    return options


def _print_findings(job_output: JobFolder) -> None:
    for name, row_count in job_output.findings().items():
        if row_count:
            print(f"{row_count:,} rows in {job_output.path}/{name}", file=sys.stderr)


def _list(_arguments: argparse.Namespace) -> None:
    for group, jobs in JOB_GROUPS.items():
        print(f"{group}:")
        for job in jobs:
            options = "".join(f" [{name}]" for name in _get_job_options(job))
            print(f"  {job.__name__}: {inspect.getdoc(job).splitlines()[0]}{options}")


def _build(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.local)
    with scratch_scope(spark):
        reused = build_datasets(
            spark,
            arguments.input,
            arguments.output,
            arguments.datasets or None,
            arguments.rebuild,
        )
    summarise_datasets(spark, arguments.output, reused).show(truncate=False)
    for name in reused:
        _print_findings(JobFolder(spark, name, arguments.output))


def _run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = _parse_options(job, arguments.settings)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = arguments.output
    spark = build_session(arguments.local)
    job_output = JobFolder(spark, arguments.job, arguments.output)
    result_table = job_output.side_table("result")
    with scratch_scope(spark):
        result_table.replace(job(spark, arguments.input, **options), arguments.format)
    _print_findings(job_output)
    print(*result_table.data_folders())


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--input", required=True, help="folder of landed tables")
    common_parser.add_argument(
        "--output",
        required=True,
        help="folder in which each job gets a folder of its own",
    )
    common_parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )

    parser = argparse.ArgumentParser(
        prog="tractwise", description="Build analysis-ready tables of area statistics."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe every job").set_defaults(command=_list)

    build = subparsers.add_parser(
        "build",
        parents=[common_parser],
        help="build the datasets that are not stored yet",
    )
    build.add_argument(
        "datasets",
        nargs="*",
        metavar="DATASET",
        help=f"any of {', '.join(DATASETS)}; all by default",
    )
    build.add_argument(
        "--rebuild",
        action="store_true",
        help="build stored datasets anew from the present input",
    )
    build.set_defaults(command=_build)

    run = subparsers.add_parser(
        "run",
        parents=[common_parser],
        help="run one job and print the folder of its result",
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--format", choices=["parquet", "tsv", "csv"], default="parquet")
    run.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option",
    )
    run.set_defaults(command=_run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)
