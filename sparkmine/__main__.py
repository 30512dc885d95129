"""Command-line jobs: ``python -m sparkmine <job> ...``.

Each job reads its inputs, runs on the active Spark master and writes text
outputs. Set ``spark.checkpoint.dir`` to shared storage when running on a
cluster; iterative jobs write their per-step state there.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sparkmine")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("event-average", help="grouped average of raw event log files")
    p.add_argument("inputs", nargs="+", help="one or more log files or folders, then the output folder")
    p.add_argument("--unicode", action="store_true")
    p.add_argument("--fail-on-bad-lines", action="store_true")
    p.add_argument("--key-index", type=int, default=3, help="field of the event name, from 0")
    p.add_argument("--value-index", type=int, default=18, help="field of the page count, from 0")

    p = sub.add_parser("pcy", help="PCY frequent items and pairs")
    for a in ("baskets", "a", "b", "n_buckets", "support", "out_dir"):
        p.add_argument(a)
    p.add_argument("--occurrences", action="store_true", help="count repeats of an item inside a basket")

    p = sub.add_parser("son", help="SON frequent itemsets")
    for a in ("baskets", "ratio", "out_file"):
        p.add_argument(a)
    p.add_argument("--chunks", type=int, default=2, help="parts of the baskets that are mined on their own")

    p = sub.add_parser("uv", help="UV decomposition of a ratings CSV")
    for a in ("ratings", "rank", "rounds", "out_dir"):
        p.add_argument(a)

    p = sub.add_parser("als", help="ridge ALS of a matrix_cells table")
    for a in ("matrix", "rank", "rounds", "partitions", "out_dir"):
        p.add_argument(a)

    p = sub.add_parser("cure", help="CURE clustering of point files")
    for a in ("sample", "full", "k", "n", "alpha", "out_file"):
        p.add_argument(a)

    p = sub.add_parser("pagerank", help="PageRank of an edge file")
    for a in ("edges", "rounds", "out_dir"):
        p.add_argument(a)

    p = sub.add_parser("hits", help="HITS of an edge file")
    for a in ("edges", "rounds", "out_dir"):
        p.add_argument(a)

    p = sub.add_parser("spectral", help="spectral communities of an edge file")
    for a in ("edges", "k", "out_file"):
        p.add_argument(a)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"sparkmine-{args.job}").getOrCreate()
    if args.job == "event-average":
        from sparkmine.plans.events import run_event_average

        *ins, out = args.inputs
        if not ins:
            parser.error("event-average needs at least one input and an output folder")
        on_error = "fail" if args.fail_on_bad_lines else "drop"
        run_event_average(spark, ins, out, args.unicode, on_error, args.key_index, args.value_index)
    elif args.job == "pcy":
        from sparkmine.plans.baskets import run_pcy

        run_pcy(spark, args.baskets, int(args.a), int(args.b), int(args.n_buckets), float(args.support), args.out_dir, args.occurrences)
    elif args.job == "son":
        from sparkmine.plans.baskets import run_son

        run_son(spark, args.baskets, float(args.ratio), args.out_file, args.chunks)
    elif args.job == "uv":
        from sparkmine.plans.ratings import run_uv

        run_uv(spark, args.ratings, int(args.rank), int(args.rounds), args.out_dir)
    elif args.job == "als":
        from sparkmine.plans.matrix import run_als

        run_als(spark, args.matrix, int(args.rank), int(args.rounds), int(args.partitions), args.out_dir)
    elif args.job == "cure":
        from sparkmine.plans.points import run_cure

        run_cure(spark, args.sample, args.full, int(args.k), int(args.n), float(args.alpha), args.out_file)
    elif args.job == "pagerank":
        from sparkmine.plans.links import run_pagerank

        run_pagerank(spark, args.edges, int(args.rounds), args.out_dir)
    elif args.job == "hits":
        from sparkmine.plans.links import run_hits

        run_hits(spark, args.edges, int(args.rounds), args.out_dir)
    elif args.job == "spectral":
        from sparkmine.plans.friends import run_spectral

        run_spectral(spark, args.edges, int(args.k), args.out_file)


if __name__ == "__main__":
    main()
