"""Command line: run a tillcast job over a folder of tables.

    python -m tillcast etl      --root DATA --out OUT
    python -m tillcast train    --root DATA --out OUT [--backend linear|lstm] [--epochs 12]
    python -m tillcast publish  --root DATA --out STORE
    python -m tillcast refresh  --root DATA --out STORE
    python -m tillcast answers  --root DATA --out OUT
    python -m tillcast query    --root DATA --out OUT --name planning_board

The session comes from ``spark-submit`` or the environment; set
``spark.checkpoint.dir`` to a folder every executor can reach.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillcast.plans import answers, etl, forecast, jobs, refresh, uploads


def _query(name: str):
    for module in (etl, forecast, answers, uploads, refresh, jobs):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillcast", description="Retail demand analytics jobs on Spark.")
    parser.add_argument("job", choices=["etl", "train", "publish", "refresh", "answers", "query"])
    parser.add_argument("--root", required=True, help="folder of input tables (<name>.parquet)")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--backend", default="linear", choices=["linear", "lstm"])
    parser.add_argument("--epochs", type=int, default=12)
    parser.add_argument("--name", help="query name for the 'query' job")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillcast-{args.job}").getOrCreate()
    if args.job == "etl":
        jobs.sales_etl_run(spark, args.root, args.out)
    elif args.job == "train":
        if args.backend == "lstm":
            jobs.lstm_train_forecast_run(spark, args.root, args.out, epochs=args.epochs)
        else:
            jobs.train_forecast_run(spark, args.root, args.out)
    elif args.job == "publish":
        refresh.publish_sales_versions(spark, args.root, args.out)
    elif args.job == "refresh":
        refresh.refresh_on_arrival(spark, args.root, args.out)
    elif args.job == "answers":
        answers.answer_questions(spark, args.root).write.mode("overwrite").parquet(f"{args.out}/answers")
    else:
        if not args.name:
            raise SystemExit("--name is required for the 'query' job")
        _query(args.name)(spark, args.root).write.mode("overwrite").parquet(f"{args.out}/{args.name}")


if __name__ == "__main__":
    main()
