"""Text scans with line numbers, and streams that survive restarts."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from blocksample.streaming import reports as sreports


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.encode("utf-8"))


def _land_records(df, landing, files):
    os.makedirs(landing, exist_ok=True)
    pdf = df.toPandas()
    for name in files:
        part = pdf[pdf["batch_file"] == name]
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False),
                       os.path.join(landing, os.path.basename(name)), coerce_timestamps="us")


def test_stream_ingest_once_per_file(spark):
    work = tempfile.mkdtemp(prefix="ingest-")
    landing = f"{work}/landing"
    body = ",".join(["1"] + ["0.5"] * 28)
    _write(f"{landing}/a.csv", f"{body}\nbad line\n")
    table, quarantine, ckpt = f"{work}/table", f"{work}/quarantine", f"{work}/ckpt"
    assert sreports.stream_ingest_collision_csv(spark, landing, table, quarantine, ckpt).count() == 1
    _write(f"{landing}/b.csv", f"{body}\n{body}\r\n")
    out = sreports.stream_ingest_collision_csv(spark, landing, table, quarantine, ckpt)
    assert sorted((r.src_file, r.line_no) for r in out.collect()) == [("a.csv", 1), ("b.csv", 1), ("b.csv", 2)]
    assert spark.read.parquet(quarantine).count() == 1
