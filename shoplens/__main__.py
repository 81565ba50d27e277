"""Command line: run a report job, or start the real-time ad job.

    python -m shoplens run area_top3_products /data/mart --out /data/reports/area_top3
    python -m shoplens realtime --state /shared/ad-job --kafka broker:9092 --topic ads_log
    python -m shoplens realtime --state /shared/ad-job --landed /shared/ads_landing

``run`` writes the job's result as Parquet (or shows it with ``--show``).
``realtime`` runs the ad job in 5-second micro-batches until stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shoplens.plans import loads, realtime, reports
from shoplens.session import JOB_CONF


def _jobs() -> dict:
    jobs = {}
    for module in (reports, loads, realtime):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                jobs[name] = fn
    return jobs


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("shoplens")
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows instead")
    rt = sub.add_parser("realtime", help="run the real-time ad job until stopped")
    rt.add_argument("--state", required=True, help="shared folder for the job's tables and checkpoint")
    rt.add_argument("--kafka", help="Kafka bootstrap servers")
    rt.add_argument("--topic", default="ads_log")
    rt.add_argument("--landed", help="read landed ads_log Parquet files from this folder instead of Kafka")
    rt.add_argument("--threshold", type=int, default=100)
    rt.add_argument("--max-offsets", type=int, default=None, help="bound each Kafka micro-batch to this many records")
    rt.add_argument(
        "--catch-up", action="store_true",
        help="decide bans with distributed running sums (for large backlogs) instead of per-user state",
    )
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "run":
        jobs = _jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job}; known: {', '.join(sorted(jobs))}")
        df = jobs[args.job](spark, args.data_dir)
        if args.show:
            df.show(args.show, truncate=False)
        elif args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.write.format("noop").mode("overwrite").save()
        return

    from shoplens.streaming.ad_job import AdClickJob
    from shoplens.streaming.ad_state_job import AdClickStateJob
    from shoplens.streaming.sources import ads_file_stream, ads_kafka_stream

    if args.kafka:
        records = ads_kafka_stream(spark, args.kafka, args.topic, max_offsets_per_trigger=args.max_offsets)
    elif args.landed:
        records = ads_file_stream(spark, args.landed)
    else:
        parser.error("give --kafka or --landed")
    job_cls = AdClickJob if args.catch_up else AdClickStateJob
    query = job_cls(args.state, threshold=args.threshold).start(records, query_name="ad_click_stream")
    query.awaitTermination()


if __name__ == "__main__":
    main()
