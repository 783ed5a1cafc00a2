"""Run a corpus job: ``python -m earshot.llm <job> <corpus folder> <output folder>``."""

import argparse
from collections.abc import Sequence

from earshot.llm import jobs
from earshot.session import build_session, cleanup_intermediates
from earshot.sizing import auto_size_shuffles


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="earshot.llm", description="Prepare text for training."
    )
    parser.add_argument("job", choices=jobs.__all__)
    parser.add_argument("source", help="the folder that holds the corpus tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    arguments = parser.parse_args(argv)
    spark = build_session()
    with auto_size_shuffles(spark), cleanup_intermediates(spark):
        getattr(jobs, arguments.job)(spark, arguments.source).write.parquet(
            arguments.output
        )


if __name__ == "__main__":
    main()
