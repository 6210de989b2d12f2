"""Command-line entry points of the long-running and periodic jobs.

    python -m postwave.cli trending  --source DIR --output DIR --checkpoint DIR
    python -m postwave.cli combined  --source DIR --output DIR --checkpoint DIR --lexicon PATH
    python -m postwave.cli geo       --source DIR --output DIR --checkpoint DIR --lexicon PATH
    python -m postwave.cli scored    --source DIR --output DIR --checkpoint DIR --lexicon PATH
    python -m postwave.cli hourly    --source DIR --output DIR --checkpoint DIR --lexicon PATH
    python -m postwave.cli ingest    --source DIR --output DIR --checkpoint DIR [--format json]
    python -m postwave.cli preview   --source DIR --output DIR --checkpoint DIR
    python -m postwave.cli report    --store DIR

Streaming jobs run until stopped (or, with ``--available-now``, until the
landed files are processed).  The combined job starts the geo branch and
the one-second trending branch on one source with separate checkpoints.
Restarting with the same checkpoint resumes without loss or double counts.
"""

from __future__ import annotations

import argparse

from postwave.session import build_session
from postwave.sources import read_lexicon
from postwave.streaming import posts, trending


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postwave")
    parser.add_argument("job", choices=["trending", "combined", "geo", "scored", "hourly", "ingest",
                                        "preview", "report"])
    parser.add_argument("--source")
    parser.add_argument("--output")
    parser.add_argument("--checkpoint")
    parser.add_argument("--lexicon")
    parser.add_argument("--store")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--glob")
    parser.add_argument("--language", default="en", help="language code of the trending job; 'all' for none")
    parser.add_argument("--available-now", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session(f"postwave-{args.job}")
    common = dict(glob=args.glob, fmt=args.format, available_now=args.available_now)
    if args.job == "report":
        from postwave.plans.publish import run_report
        run_report(spark, args.store)
        return
    if args.job == "preview":
        posts.start_preview(spark, args.source, args.output, args.checkpoint, **common).awaitTermination()
        return
    if args.job == "trending":
        code = None if args.language == "all" else args.language
        query = trending.start(spark, args.source, args.output, args.checkpoint, code=code, **common)
        query.awaitTermination()
        return
    if args.job == "ingest":
        posts.start_ingest(spark, args.source, args.output, args.checkpoint, **common).awaitTermination()
        return
    lexicon = read_lexicon(spark, args.lexicon)
    if args.job == "geo":
        posts.start_geo(spark, args.source, args.output, args.checkpoint, lexicon, **common).awaitTermination()
    elif args.job == "scored":
        posts.start_scored_text(spark, args.source, args.output, args.checkpoint, lexicon,
                                **common).awaitTermination()
    elif args.job == "hourly":
        posts.start_hourly(spark, args.source, args.output, args.checkpoint, lexicon, **common).awaitTermination()
    elif args.job == "combined":
        posts.start_geo(spark, args.source, f"{args.output}/geo", f"{args.checkpoint}/geo", lexicon, **common)
        trending.start(spark, args.source, f"{args.output}/trending", f"{args.checkpoint}/trending",
                       code=None, slide_s=1, **common)
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
