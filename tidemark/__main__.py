"""Run every job on a folder of tables and write all reports and quarantines.

    python -m tidemark DATA_DIR OUT_DIR [--raw] [--master local[8]] [--shuffle-partitions N]

DATA_DIR holds ``<table>.parquet`` for store_docs, request_log, athletes_2012, athletes_2016,
athletes_2020, medals, coaches and platform_lines. With --raw it holds the files users have instead: text (JSON
exports, log lines, event lines) in files or folders named store_docs, request_log and platform_lines, and CSV tables
with a header, named <table>.csv. OUT_DIR receives one folder per job; each
run adds a new ``run=<id>`` version. Prints one line per written output with its row count.
"""

from __future__ import annotations

import argparse

from tidemark.queries.reports import RawFiles, run_all_reports, run_reports_from_files
from tidemark.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.split("\n")[0])
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--raw", action="store_true", help="DATA_DIR holds text and CSV files")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master, app="tidemark-reports", shuffle_partitions=args.shuffle_partitions)
    # Probing not-yet-created output folders logs warnings with stack traces; they are expected.
    spark.sparkContext.setLogLevel("ERROR")
    written = (run_reports_from_files(spark, RawFiles.in_folder(args.data_dir), args.out_dir) if args.raw
               else run_all_reports(spark, args.data_dir, args.out_dir))
    for row in written.collect():
        print(f"{row.output}\t{row.rows}")


if __name__ == "__main__":
    main()
