"""Run a corpus job: ``python -m wardmill.llm <job> <corpus folder> <new output folder>``."""

import argparse
from collections.abc import Sequence

from wardmill.llm.jobs import JOBS
from wardmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet. Fails if the output directory exists."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="wardmill.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](build_session(), args.data_dir).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
