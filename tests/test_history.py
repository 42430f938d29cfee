import datetime as dt
import os
import random

import pytest
from flowkit.plans import fee_jobs
from flowkit.session import work_dir

T0 = dt.datetime(2024, 5, 1)


def _hours(h):
    return T0 + dt.timedelta(hours=h)


def test_loading_an_export_twice_changes_nothing(spark, odd_dir):
    from flowkit.sources.tables import read_table
    fees, hospitals = (read_table(spark, odd_dir, t) for t in ("fee_items", "hospitals"))
    root = work_dir(spark, "load-twice")
    seen = []
    for _ in range(2):
        fee_jobs.load_clean_fees(fees, hospitals, "load_twice", f"{root}/fees", f"{root}/rest")
        loaded, rest = spark.table("load_twice").collect(), spark.read.parquet(f"{root}/rest").collect()
        seen.append((sorted(map(repr, loaded)), sorted(map(repr, rest))))
        assert len(loaded) + len(rest) == fees.select("fee_id").distinct().count()
        assert {r["fee_id"] for r in loaded}.isdisjoint(r["fee_id"] for r in rest) and rest
    assert seen[0] == seen[1]
    assert any(f.startswith("month=") for f in os.listdir(f"{root}/fees".replace("file:", "")))
    spark.sql("DROP TABLE load_twice")
