"""Command-line entry point: run one of the package's jobs on a data folder.

    python -m partnerlens load      DATA_DIR TARGET [--loaded-at 2026-07-01T00:00:00]
    python -m partnerlens reports   DATA_DIR TARGET
    python -m partnerlens forecast  DATA_DIR TARGET
    python -m partnerlens summary   DATA_DIR TARGET
    python -m partnerlens publish   DATA_DIR TARGET

DATA_DIR holds the program's Parquet tables (feed_raw, performance_fact,
partner_dim, campaign_dim, quarantine_log); TARGET is the folder the job
writes under (shared storage on a cluster). The same commands run under
``spark-submit`` with the cluster's session settings.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from partnerlens.plans import jobs
from partnerlens.sources import warehouse
from partnerlens.sources.tables import read_table


def _run(command: str, spark: SparkSession, data_dir: str, target: str, loaded_at: dt.datetime, partitions: int | None = None) -> dict:
    if command == "load":
        result = jobs.feed_load(read_table(spark, data_dir, "feed_raw", partitions), target, loaded_at)
        return {"paths": result.paths, "summary": result.summary}
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("performance_fact", "partner_dim", "campaign_dim", "quarantine_log")
    }
    if command == "reports":
        return {"paths": jobs.business_reports_job(tables, target)}
    if command == "forecast":
        return {"paths": jobs.revenue_forecast_job(tables["performance_fact"], tables["partner_dim"], target)}
    if command == "summary":
        _, report = jobs.partner_summary_job(tables["performance_fact"], tables["partner_dim"], target)
        return {"path": target, "report": report}
    if command == "publish":
        paths = warehouse.warehouse_publish(
            tables["performance_fact"], tables["partner_dim"], tables["campaign_dim"], target
        )
        return {"paths": paths}
    raise ValueError(f"unknown command: {command}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="partnerlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("command", choices=["load", "reports", "forecast", "summary", "publish"])
    parser.add_argument("data_dir")
    parser.add_argument("target")
    parser.add_argument("--loaded-at", default=jobs.DEFAULT_LOAD_TIME.isoformat())
    parser.add_argument("--partitions", type=int, help="deal the feed out to so many partitions before loading it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"partnerlens-{args.command}").getOrCreate()
    outcome = _run(args.command, spark, args.data_dir, args.target, dt.datetime.fromisoformat(args.loaded_at), args.partitions)
    print(json.dumps(outcome, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
