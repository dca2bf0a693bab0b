"""Run a counting job from the command line.

    python -m lexitally JOB INPUT OUTPUT [--text] [--intermediate DIR]

INPUT is a folder holding the corpus tables (corpus_files.parquet and
text_lines.parquet) or, with ``--text``, a folder of plain text files.
OUTPUT receives sorted ``key<TAB>value`` text. The exit status is 0 on
success and 1 when any stage fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lexitally.plans import jobs
from lexitally.sources.textfiles import read_lines, read_numbered_lines

JOBS = {
    "word-count": jobs.word_count_job,
    "word-weight-sum": jobs.word_weight_sum_job,
    "upper-word-count": jobs.upper_word_count_job,
    "upper-word-running-count": jobs.upper_word_running_count_job,
    "words-by-frequency": jobs.words_by_frequency_job,
    "word-count-histogram": jobs.word_count_histogram_job,
    "upper-word-count-histogram": jobs.upper_word_count_histogram_job,
    "integer-running-histogram": jobs.integer_running_histogram_job,
}
TWO_STAGE = {"word-count-histogram", "upper-word-count-histogram", "integer-running-histogram"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lexitally", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--text", action="store_true", help="INPUT is a folder of plain text files")
    parser.add_argument("--intermediate", help="folder for the first stage of a two-stage job")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lexitally {args.job}").getOrCreate()
    try:
        source = args.input
        if args.text:
            # Only weights depend on line numbers, which take reading each file whole.
            read = read_numbered_lines if args.job == "word-weight-sum" else read_lines
            source = read(spark, args.input)
        kwargs = {"intermediate_dir": args.intermediate} if args.job in TWO_STAGE else {}
        JOBS[args.job](spark, source, args.output, **kwargs)
        return 0
    except Exception as exc:
        print(f"lexitally {args.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
