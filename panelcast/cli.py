"""Run a job from the command line. Its keyword arguments are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import SparkSession

from panelcast.catalog import all_jobs
from panelcast.config import NetParams, Scenario, TreeParams
from panelcast.errors import PanelcastError

log = logging.getLogger(__name__)


def parse_scenario(text: str) -> Scenario:
    """Parse ``STATE/SPECIES`` or ``STATE/SPECIES/PLANT`` into a scenario."""
    match text.split("/"):
        case [geo, category]:
            return Scenario(geo, category)
        case [geo, category, plant_id]:
            return Scenario(geo, category, int(plant_id))
    raise argparse.ArgumentTypeError(f"expected STATE/SPECIES[/PLANT], not {text!r}")


def _argparse_options(parameter: inspect.Parameter) -> dict | None:
    """Return the ``add_argument`` options for a job parameter, or None if it is Python-only."""
    default = parameter.default
    if parameter.name in ("scenario", "scenarios"):
        nargs = "+" if parameter.name == "scenarios" else None
        return {
            "type": parse_scenario,
            "nargs": nargs,
            "metavar": "STATE/SPECIES[/PLANT]",
        }
    if parameter.annotation == "int | None":
        return {"type": int}
    if default is None or default is parameter.empty:
        return {"required": default is parameter.empty, "metavar": "PATH"}
    help_kwargs = {"help": f"default: {default}"}
    match default:
        case bool():
            return {"action": argparse.BooleanOptionalAction, **help_kwargs}
        case int() | float() | str():
            return {"type": type(default), **help_kwargs}
        case (int() | str() as first, *_):
            return {"type": type(first), "nargs": "+", **help_kwargs}
        case TreeParams() | NetParams():
            return {
                "type": _make_overrides_parser(default),
                "metavar": "JSON",
                **help_kwargs,
            }
    return None


def _make_overrides_parser(
    defaults: TreeParams | NetParams,
) -> Callable[[str], TreeParams | NetParams]:
    def parse_overrides(text: str) -> TreeParams | NetParams:
        try:
            return replace(defaults, **json.loads(text))
        except (TypeError, ValueError):
            field_names = ", ".join(asdict(defaults))
            raise argparse.ArgumentTypeError(
                f"expected a JSON object of {field_names}"
            ) from None

    return parse_overrides


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job_fn in all_jobs().items():
        docstring = inspect.getdoc(job_fn)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job_fn)
        for parameter in list(inspect.signature(job_fn).parameters.values())[1:]:
            if (options := _argparse_options(parameter)) is not None:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, default=argparse.SUPPRESS, **options)
        subparser.add_argument(
            "--output",
            metavar="PATH",
            help="new Parquet folder for the result; else it is shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job_fn = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"panelcast {job_fn.__name__}")
    # Use Unix domain sockets: boosting runs thousands of short Python tasks, each far slower over TCP.
    builder.config("spark.python.unix.domain.socket.enabled", os.name == "posix")
    spark = builder.getOrCreate()
    try:
        result_df = job_fn(spark, **options)
    except (PanelcastError, ValueError) as error:
        log.error("%s", error)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
    return 0
