"""Run a warranty job from the command line.

    python -m claimscope chassis_dashboard --tables /data/warranty --out /reports/chassis
    python -m claimscope rate_plan_accuracy --tables /data/warranty --out /reports/rates \\
        --cutoff 2021-03-31 --plan RP-2021-115

On a cluster, ship the package with ``spark-submit --py-files`` and submit a
driver script that calls :func:`main` with the same arguments.

Batch jobs read the tables under ``--tables`` and write under ``--out``.
``claims_ingest`` and ``monthly_cost`` are streaming jobs over a landing
folder of claim-line files; with ``--once`` they work off what has landed
and stop, otherwise they run until stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans import dashboard_job, maintenance, rates
from .session import DEFAULT_CONF
from .sources import loads
from .streaming import ingest

BATCH_JOBS = ("chassis_dashboard", "engine_dashboard", "rate_plan_accuracy", "maintenance_costs",
              "contracts_clean_load", "claim_lines_clean_load")
STREAM_JOBS = ("claims_ingest", "monthly_cost")


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="claimscope", description=__doc__.split("\n", 1)[0])
    p.add_argument("job", choices=BATCH_JOBS + STREAM_JOBS)
    p.add_argument("--tables", help="folder holding <table>.parquet (batch jobs)")
    p.add_argument("--landing", help="landing folder of claim-line files (stream jobs)")
    p.add_argument("--out", required=True, help="output folder")
    p.add_argument("--checkpoint", help="checkpoint folder of a stream job")
    p.add_argument("--as-of", default=str(dashboard_job.DEFAULT_AS_OF),
                   help="dashboards: a day in the month the dashboards are produced")
    p.add_argument("--months", type=int, default=dashboard_job.DEFAULT_MONTHS,
                   help="dashboards: whole months covered")
    p.add_argument("--cutoff", default=str(rates.DEFAULT_CUTOFF), help="rate job: cutoff date")
    p.add_argument("--plan", action="append", dest="plans",
                   help="rate job: plan id (repeat for several; default every consistent plan)")
    p.add_argument("--parts", type=int, help="rate job: number of dated parts (default: by size)")
    p.add_argument("--once", action="store_true", help="stream jobs: stop when caught up")
    p.add_argument("--trigger", default="1 minute", help="stream jobs: processing interval")
    args = p.parse_args(argv)
    if args.job in BATCH_JOBS and not args.tables:
        p.error(f"{args.job} needs --tables")
    if args.job in STREAM_JOBS and not (args.landing and args.checkpoint):
        p.error(f"{args.job} needs --landing and --checkpoint")
    return args


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_STATE_STORE = \
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def session(streaming: bool = False) -> SparkSession:
    """The submitting session as configured. A stream job whose session still uses Spark's
    in-memory state store gets the RocksDB store, since its state grows with the lines."""
    spark = SparkSession.builder.appName("claimscope").getOrCreate()
    if streaming and spark.conf.get(STATE_STORE_KEY) == IN_MEMORY_STATE_STORE:
        spark.conf.set(STATE_STORE_KEY, DEFAULT_CONF[STATE_STORE_KEY])
    return spark


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job == "chassis_dashboard":
        dashboard_job.chassis_dashboard_report(spark, args.tables, args.as_of, args.months,
                                               args.out)
    elif args.job == "engine_dashboard":
        dashboard_job.engine_dashboard_report(spark, args.tables, args.as_of, args.months,
                                              args.out)
    elif args.job == "rate_plan_accuracy":
        rates.rate_plan_accuracy_report(spark, args.tables, args.cutoff, args.plans, args.out,
                                        n_parts=args.parts)
    elif args.job == "maintenance_costs":
        maintenance.maintenance_costs_report(spark, args.tables, args.out)
    elif args.job == "contracts_clean_load":
        loads.contracts_clean_load_report(spark, args.tables, args.out)
    elif args.job == "claim_lines_clean_load":
        loads.claim_lines_clean_load_report(spark, args.tables, args.out)
    else:
        lines = ingest.claim_line_stream(spark, args.landing)
        start = ingest.ingest_claim_lines if args.job == "claims_ingest" \
            else ingest.running_monthly_cost
        query = start(lines, args.out, args.checkpoint, available_now=args.once,
                      processing_time=None if args.once else args.trigger, name=args.job)
        query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    run(session(streaming=args.job in STREAM_JOBS), args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
