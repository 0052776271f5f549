"""Command-line interface: ``python -m gameshelf JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from gameshelf.jobs import JOBS
from gameshelf.session import build_session

# Maps a job parameter's type annotation to its argparse options.
_ARGPARSE_OPTIONS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job, then write its result as Parquet or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gameshelf").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(prog="gameshelf")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="the folder of the input")
    parser.add_argument(
        "--result-dir", help="a new folder to save the returned rows in"
    )
    _session, _data_dir, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        if parameter.name == "out_dir":
            parser.add_argument(
                flag, required=True, help="the folder that the job writes to"
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, required=True)
        elif parameter.annotation in _ARGPARSE_OPTIONS_BY_TYPE:
            type_options = _ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation]
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **type_options,
            )
