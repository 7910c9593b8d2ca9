"""Command-line interface for corpus jobs: ``python -m cartwise.llm JOB DATA_DIR OUTPUT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from cartwise.llm.jobs import JOBS
from cartwise.session import build_session
from cartwise.sources.store import TableStore


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its full result to a table named after the job."""
    jobs_help = "\n".join(
        f"  {name:28}{inspect.getdoc(job)}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m cartwise.llm",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir", help="folder that holds the input tables")
    parser.add_argument("output_dir", help="folder for the result")
    args = parser.parse_args(argv)

    store = TableStore(build_session(), args.output_dir)
    store.replace(args.job, JOBS[args.job](store.spark, args.data_dir))
    print(f"Stored {store.location(args.job)}")


if __name__ == "__main__":
    main()
