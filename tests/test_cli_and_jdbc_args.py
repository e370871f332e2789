"""The command-line runner, and JDBC argument checks that need no database."""

from __future__ import annotations

import os

import pytest

from batchlens.__main__ import main, resolve
from batchlens.sources.jdbc import read_jdbc


def test_runner_writes_a_job_result(spark, data_root, tmp_dir):
    out = os.path.join(tmp_dir, "top")
    main(["traffic.top_ips_by_traffic", os.path.join(data_root, "sf0.001"), out])
    got = spark.read.parquet(out)
    assert got.columns == ["rank", "ip", "traffic"] and got.count() == 3
    with pytest.raises(Exception):
        main(["traffic.top_ips_by_traffic", os.path.join(data_root, "sf0.001"), out])
    main(["traffic.top_ips_by_traffic", os.path.join(data_root, "sf0.001"), out, "--mode", "overwrite"])


def test_runner_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        resolve("no_module_name")
    with pytest.raises(SystemExit):
        resolve("traffic.no_such_job")
    assert resolve("streaming.streaming_word_count").__name__ == "streaming_word_count"


def test_jdbc_reads_need_columns_and_bounds(spark):
    # Made-up connection string; no connection is attempted before the arguments are checked.
    url = "jdbc:example://db.invalid/payroll"
    with pytest.raises(ValueError, match="name the columns"):
        read_jdbc(spark, url, "emp", as_text=True)
    with pytest.raises(ValueError, match="lower_bound"):
        read_jdbc(spark, url, "emp", ["id", "name"], as_text=True, partition_column="id", partitions=4)
