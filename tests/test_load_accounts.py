"""Removing copies from the landing table, and accounting for every line of a load, on rows and archives made up here."""

from __future__ import annotations

import io
import os
import zipfile
from skyroutes.plans import ingest
from skyroutes.schemas import MARKET_NAMES
from tests.conftest import assert_same_rows
from tests.test_deliveries import  deliveries, market


def files(path: str) -> dict[str, float]:
    return {f"{root}/{name}": os.stat(f"{root}/{name}").st_mtime_ns for root, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_repair_keeps_every_market(spark, data_root):
    for name in ("sf0.001", "odd"):
        stored = spark.read.parquet(f"{data_root}/{name}/market_data.parquet").select(*MARKET_NAMES)
        assert_same_rows(ingest.repair_double_loads(spark, f"{data_root}/{name}").collect(), stored.dropDuplicates(["MktID"]).collect())
