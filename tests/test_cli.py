import os
import tempfile

from blocksample import cli
from blocksample.sources.blockstore import read_meta


def test_build_report_read_and_ingest(spark, small):
    work = tempfile.mkdtemp(prefix="cli-")
    cli.main(["build-blocks", small, f"{work}/blocks", "--k", "5", "--seed", "3"])
    assert read_meta(spark, f"{work}/blocks")["k"] == 5
    cli.main(["health", f"{work}/blocks"])
    cli.main(["read-blocks", f"{work}/blocks", f"{work}/chosen", "--ids", "1,4"])
    ids = {r[0] for r in spark.read.parquet(f"{work}/chosen").select("block_id").distinct().collect()}
    assert ids <= {1, 4}
    os.makedirs(f"{work}/csv")
    with open(f"{work}/csv/a.csv", "w") as fh:
        fh.write(",".join(["-1"] + ["0.5"] * 28) + "\nnot,a,line\n")
    cli.main(["ingest", f"{work}/csv", f"{work}/table"])
    rows = spark.read.parquet(f"{work}/table").collect()
    assert len(rows) == 1 and rows[0].label == 0.0 and rows[0].src_file == "a.csv"
    assert spark.read.parquet(f"{work}/table_quarantine").count() == 1
