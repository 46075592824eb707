"""Command-line interface: ``python -m shelfcast JOB DATA_DIR [options]``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import json
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import DataError
from shelfcast.plans import (
    audits,
    baselines,
    experiments,
    features,
    forecasting,
    ingest,
    insights,
    maintenance,
    panel,
    preparation,
    scoring,
    training,
)
from shelfcast.settings import DEFAULTS, FULL_BOOSTING, QUICK_BOOSTING
from shelfcast.streaming import pairs, requests, sales

_JOB_MODULES = (
    *(ingest, audits, preparation, panel, features, insights, maintenance),
    *(baselines, training, experiments, forecasting, scoring, sales, pairs, requests),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save", None)
    try:
        job_kwargs = _resolve_job_arguments(JOBS[job_name], options)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"--config: {error}")

    spark = SparkSession.builder.appName(f"shelfcast {job_name}").getOrCreate()
    try:
        result = JOBS[job_name](spark, **job_kwargs)
    except DataError as error:
        parser.exit(1, f"{job_name}: {error}\n")
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(40, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Retail demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", help="a new folder for the result, instead of printing it"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "settings":
        subparser.add_argument(
            "--config", type=Path, help="TOML with [settings] and [boosting]"
        )
    elif parameter.name == "boosting":
        subparser.add_argument(
            "--quick", action="store_true", help="fit only a few small trees"
        )
    elif parameter.annotation in ("str", "str | None"):
        subparser.add_argument(flag, help=f"default: {parameter.default}")
    else:
        default = json.dumps(parameter.default)
        subparser.add_argument(
            flag, type=json.loads, help=f"as JSON; default: {default}"
        )


def _resolve_job_arguments(job: Callable[..., DataFrame], options: dict) -> dict:
    """Convert ``--config`` and ``--quick`` to the job's ``settings`` and ``boosting`` arguments."""
    config_path = options.pop("config", None)
    config = (
        tomllib.loads(config_path.read_text(encoding="utf-8")) if config_path else {}
    )
    boosting_preset = QUICK_BOOSTING if options.pop("quick", False) else FULL_BOOSTING
    settings = config.pop("settings", {})
    if "shop_aliases" in settings:
        settings["shop_aliases"] = {
            int(old): new for old, new in settings["shop_aliases"].items()
        }
    resolved = {
        "settings": replace(DEFAULTS, **settings),
        "boosting": replace(boosting_preset, **config.pop("boosting", {})),
    }
    if config:
        raise ValueError(f"unknown sections: {', '.join(config)}")
    job_parameters = inspect.signature(job).parameters
    return options | {
        name: value for name, value in resolved.items() if name in job_parameters
    }
