"""Command-line interface for running batch jobs from a shell or scheduler."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path

import yaml

from hemline.plans import ingest, jobs
from hemline.session import build_session
from hemline.settings import Settings

JOBS = {
    "ingest": ingest.run_ingest_job,
    "rfm": jobs.run_rfm_job,
    "ltv": jobs.run_ltv_job,
    "tiers": jobs.run_tier_job,
    "costs": jobs.run_cost_job,
    "profit-map": jobs.run_profit_map_job,
    "seasons": jobs.run_season_job,
    "recommender": jobs.run_recommender_job,
    "cohort": jobs.run_cohort_job,
    "targeting": jobs.run_targeting_job,
}

_OPTIONS = {
    "folder": {"help": "folder of the shops' CSV exports"},
    "quarantine": {"help": "where to save the lines that cannot be loaded"},
    "transactions": {"help": "purchase log"},
    "catalog": {"help": "product catalog; without it there are no recommendations"},
    "labels": {"help": "forward revenue per customer"},
    "contacts": {"help": "help-desk log; without it service cost is estimated"},
    "rfm_scores": {"help": "output of the rfm job"},
    "ltv_predictions": {"help": "output of the ltv or tiers job"},
    "customer_costs": {"help": "output of the costs job"},
    "recommender": {"help": "output of the recommender job"},
    "cohort": {"help": "table with the customer ids to serve; repeats count once"},
    "quadrants": {"help": "table of customer ids and quadrants, such as a profit map"},
    "output": {"help": "folder to overwrite with the result"},
    "model_output": {"help": "folder to save the fitted model in"},
    "snapshot": {"help": "ISO date or time; by default a day after the latest order"},
    "list_size": {"help": "products per customer, or 0 for none", "type": int},
    "brief_size": {"help": "customers per campaign brief", "type": int},
    "seasons": {"help": "recommend only products of these seasons", "nargs": "+"},
    "settings": {
        "help": "YAML or JSON file with the settings that differ from the defaults"
    },
}


def load_settings(path: str | Path) -> Settings:
    """Read settings from a YAML or JSON file."""
    return Settings.from_mapping(
        yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
    )


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="hemline")
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        command = subparsers.add_parser(
            name, help=job.__doc__, argument_default=argparse.SUPPRESS
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            command.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                **_OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and print its report."""
    args = vars(_build_parser().parse_args(argv))
    job = JOBS[args.pop("job")]
    if "settings" in args:
        args["settings"] = load_settings(args["settings"])
    print(job(build_session(), **args))
