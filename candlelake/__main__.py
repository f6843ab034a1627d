"""Command line: run a job over a data folder and print its manifest.

    python -m candlelake labels   --tables DIR --target DIR [--start D] [--end D] [--overwrite] [--horizon H]
    python -m candlelake stale    --tables DIR --target DIR
    python -m candlelake daily    --tables DIR --target DIR [--run-date D]
    python -m candlelake backfill --tables DIR --target DIR
    python -m candlelake gaps     --tables DIR --target DIR
    python -m candlelake rankings --tables DIR --out DIR [--asset TICKER]
    python -m candlelake stream-labels --typed DIR [--text DIR] --root DIR [--max-files N] [--final]
    python -m candlelake stream-clean  --typed DIR [--text DIR] --root DIR [--max-files N]

The session comes from ``spark-submit``/``pyspark`` settings (master,
``spark.checkpoint.dir``, memory); the job settings of ``candlelake.session``
are applied on top.
"""

from __future__ import annotations

import argparse
import sys

from .plans import label_jobs, rankings, trades
from .streaming import candles as candle_streams
from .streaming.files import run_until_caught_up
from .session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m candlelake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)

    labels = sub.add_parser("labels", help="incremental forward-return label build")
    labels.add_argument("--tables", required=True)
    labels.add_argument("--target", required=True)
    labels.add_argument("--start")
    labels.add_argument("--end")
    labels.add_argument("--overwrite", action="store_true", help="rebuild days whose labels exist")
    labels.add_argument("--horizon", type=int, default=120)

    for name, text in (("stale", "rebuild stale label days"), ("backfill", "load requested trade days"),
                       ("gaps", "load every missing trade day with a landed archive")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--tables", required=True)
        p.add_argument("--target", required=True)

    daily = sub.add_parser("daily", help="routine daily label run")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--target", required=True)
    daily.add_argument("--run-date")

    ranks = sub.add_parser("rankings", help="ranking history, CSV exports and one asset's statistics")
    ranks.add_argument("--tables", required=True)
    ranks.add_argument("--out", required=True)
    ranks.add_argument("--asset", default=rankings.DEFAULT_ASSET)
    for name, text in (("stream-labels", "label candle files landing in folders, from a checkpoint"),
                       ("stream-clean", "clean candle files landing in folders, from a checkpoint")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--typed", required=True, help="landing folder of typed candle files")
        p.add_argument("--text", help="landing folder of text-landed candle files")
        p.add_argument("--root", required=True, help="stores and stream checkpoint")
        p.add_argument("--max-files", type=int, help="files per micro-batch")
        if name == "stream-labels":
            p.add_argument("--final", action="store_true", help="the stream has ended: emit what still waits")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("candlelake-" + args.job)
    if args.job in ("labels", "stale", "daily"):
        inputs = label_jobs.LabelInputs.from_folder(spark, args.tables)
        if args.job == "labels":
            run = label_jobs.run_label_job(
                spark, inputs, args.target, args.start, args.end, not args.overwrite, args.horizon
            )
        elif args.job == "stale":
            run = label_jobs.run_rebuild_stale(spark, inputs, args.target)
        else:
            run = label_jobs.run_daily_increment(spark, inputs, args.target, args.run_date)
        run.manifest.orderBy("symbol", "interval", "date").show(1000, truncate=False)
        run.summary.show(truncate=False)
    elif args.job == "backfill":
        trades.backfill_job(spark, args.tables, args.target).orderBy("symbol", "day_text").show(1000, truncate=False)
    elif args.job == "gaps":
        trades.trade_gap_backfill(spark, args.tables, args.target).orderBy("symbol", "date").show(1000, truncate=False)
    elif args.job in ("stream-labels", "stream-clean"):
        stream = candle_streams.landing_stream(spark, args.typed, args.text, args.max_files)
        if args.job == "stream-labels":
            job = candle_streams.LabelStream(args.root)
            run_until_caught_up(stream, job.add, f"{args.root}/_checkpoint")
            if args.final:
                job.finish(spark)
            print(f"labels emitted so far: {job.out.read(spark).count()}")
        else:
            store = candle_streams.CleanStore(args.root)

            def handle(batch, batch_id):
                store.add(batch, batch_id)

            run_until_caught_up(stream, handle, f"{args.root}/_checkpoint")
            print(f"cleaned candles so far: {store.clean.read(spark).count()}")
    else:
        run = rankings.run_ranking_job(spark, args.tables, args.asset, args.out)
        print(f"rows: {run.rows.count()}  all: {run.all_csv}  asset: {run.asset_csv}")
        run.asset_summary.show(truncate=False)
        run.asset_shares.show(truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
