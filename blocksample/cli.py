"""Command-line entry points for the block jobs.

    python -m blocksample.cli ingest INPUT OUTPUT [--mode strict] [--layout label-last]
    python -m blocksample.cli build-blocks DATA_DIR ROOT [--k 100] [--seed 7]
    python -m blocksample.cli build-table-blocks INPUT ROOT --key event_id [--k 100]
    python -m blocksample.cli read-blocks ROOT OUTPUT --ids 0,3
    python -m blocksample.cli append-batches ROOT NEW_RECORDS
    python -m blocksample.cli compact ROOT TARGET
    python -m blocksample.cli report ROOT
    python -m blocksample.cli health ROOT

Run them with ``spark-submit`` on a cluster (the session's own settings,
including ``spark.checkpoint.dir``, are used) or directly in local mode.
"""

from __future__ import annotations

import argparse

from .plans import blocksets, labelled
from .session import get_session
from .sources.blockstore import read_blocks


def _ids(text: str) -> list[int]:
    return [int(x) for x in text.split(",") if x.strip()]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blocksample")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="delimited measurement files to a labelled table")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--mode", choices=["quarantine", "strict"], default="quarantine")
    p.add_argument("--layout", choices=["label-first", "label-last"], default="label-first")
    p.add_argument("--files", type=int, default=None)

    p = sub.add_parser("build-blocks", help="landed records to an ordered block set")
    p.add_argument("data_dir")
    p.add_argument("root")
    p.add_argument("--k", type=int, default=None)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--files-per-block", type=int, default=None)

    p = sub.add_parser("build-table-blocks", help="any folder of Parquet files to an ordered block set")
    p.add_argument("input")
    p.add_argument("root")
    p.add_argument("--key", type=lambda text: text.split(","), required=True)
    p.add_argument("--k", type=int, default=None)
    p.add_argument("--seed", type=int, default=42)

    p = sub.add_parser("read-blocks", help="copy chosen blocks of a block set")
    p.add_argument("root")
    p.add_argument("output")
    p.add_argument("--ids", type=_ids, required=True)

    p = sub.add_parser("append-batches", help="append newly landed record files")
    p.add_argument("root")
    p.add_argument("new_records")

    p = sub.add_parser("compact", help="rewrite a block set as one file per block")
    p.add_argument("root")
    p.add_argument("target")

    p = sub.add_parser("report", help="rows and batches per block")
    p.add_argument("root")

    p = sub.add_parser("health", help="check rows, files and batch order of every block")
    p.add_argument("root")

    args = parser.parse_args(argv)
    spark = get_session()
    if args.command == "ingest":
        layout = labelled.LABEL_FIRST_CSV if args.layout == "label-first" else labelled.LABEL_LAST_LINES
        labelled.ingest_files(spark, args.input, args.output, args.mode, layout, args.files)
    elif args.command == "build-blocks":
        blocksets.build_ordered_blocks(spark, args.data_dir, args.root, args.k, args.seed,
                                       args.files_per_block)
        blocksets.block_set_report(spark, args.root).orderBy("block_id").show(1000)
    elif args.command == "build-table-blocks":
        blocksets.build_table_blocks(spark, args.input, args.root, args.key, args.k, args.seed)
    elif args.command == "read-blocks":
        read_blocks(spark, args.root, args.ids).write.mode("errorifexists").parquet(args.output)
    elif args.command == "append-batches":
        blocksets.append_batches(spark, args.root, spark.read.parquet(args.new_records))
    elif args.command == "compact":
        blocksets.compact(spark, args.root, args.target)
    elif args.command == "report":
        blocksets.block_set_report(spark, args.root).orderBy("block_id").show(1000)
    elif args.command == "health":
        blocksets.block_set_health(spark, args.root).orderBy("block_id").show(1000)


if __name__ == "__main__":
    main()
