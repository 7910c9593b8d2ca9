"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from cartwise.jobs import JOBS, JOB_MODULES, discover_jobs
from cartwise.session import build_session
from cartwise.sources.store import FORMAT_OPTIONS, TableStore


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_json_or_text(value: str) -> object:
    try:
        return json.loads(value)
    except ValueError:
        return value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartwise", description="Clickstream conversion analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they do")
    run_parser = subparsers.add_parser("run", help="run a job and show its first rows")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir", help="folder that holds the input tables")
    run_parser.add_argument(
        "--output-dir", help="folder for tables, models, exports and reports"
    )
    run_parser.add_argument(
        "--export", choices=FORMAT_OPTIONS, help="also export the result in this format"
    )
    kv_kwargs = {
        "type": _parse_assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    run_parser.add_argument(
        "--option",
        help="a further argument of the job, as JSON or plain text",
        **kv_kwargs,
    )
    run_parser.add_argument("--conf", help="a Spark setting", **kv_kwargs)
    return parser


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _list_jobs() -> None:
    for module in JOB_MODULES:
        print(_get_doc_summary(module))
        for name, job in discover_jobs(module).items():
            print(f"  {name:32}{_get_doc_summary(job)}")
        print()


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    valid_options = list(inspect.signature(job).parameters)[2:]
    options = {name: _parse_json_or_text(value) for name, value in args.option}
    for name in options.keys() - valid_options:
        parser.error(
            f"{args.job} has no option {name}; it has: {', '.join(valid_options) or 'none'}"
        )
    if args.export and not args.output_dir:
        parser.error("--export needs --output-dir")
    if "output_dir" in valid_options:
        options.setdefault("output_dir", args.output_dir)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cartwise").setLevel(logging.INFO)
    spark = build_session(dict(args.conf))
    try:
        result = job(spark, args.data_dir, **options)
    except (FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"{args.job} failed: {exc}\n")
    if args.export:
        result = TableStore(spark, args.output_dir).export(
            args.job, result, args.export
        )
    result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given on the command line."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
    else:
        _run_job(parser, args)
