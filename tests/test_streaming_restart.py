"""Streams stopped part-way and restarted end with the batch answer."""

import datetime as dt
import decimal
import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from helpers import table


def split_table(src_folder: str, table: str, out_folder: str, parts: int) -> list[str]:
    t = pq.read_table(f"{src_folder}/{table}.parquet")
    step = -(-t.num_rows // parts)
    names = []
    os.makedirs(out_folder, exist_ok=True)
    for i in range(parts):
        name = f"{out_folder}/{table}-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), name)
        names.append(name)
    return names


def test_a_second_run_reads_only_new_batches_and_the_last_result(spark, tmp_path):
    from reelstar.streaming.state import merge_batches

    changes, versions = str(tmp_path / "changes"), str(tmp_path / "versions")
    read = []

    def merge(df):
        read.append(sorted({f.rsplit("/", 2)[1].split("-")[0] for f in df.inputFiles()}))
        return df

    for batch in range(3):
        spark.range(batch, batch + 1).write.parquet(f"{changes}/{batch:012d}")
        got = merge_batches(spark, changes, versions, merge)
    assert sorted(r.id for r in got.collect()) == [0, 1, 2]
    assert read == [["000000000000"], ["000000000000", "000000000001"], ["000000000001", "000000000002"]]
