"""The served model: newcomers, support thresholds, explanations and open searches."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from forkcast.model.hybrid import HybridParams
from forkcast.operators.catalog import open_searches

SMALL = HybridParams(bias="stderr", rank=3, reg_param=0.1, max_iter=2, seed=42)


def test_open_searches_by_hand(spark):
    full, short = ('{"businesses": [%s]}' % ",".join(["{}"] * n) for n in (50, 3))
    gone = '{"error": {"code": "LOCATION_NOT_FOUND"}}'
    codes = spark.createDataFrame([("y", ["1", "2", None]), ("x", ["1", "3"]), ("z", None)], "area string, zip_codes array<string>")
    responses = spark.createDataFrame(
        [("2", 0, 200, full, 1), ("2", 1, 200, full, 2), ("2", 1, 200, short, 1), ("4", 0, 200, short, 1), ("5", 0, 400, gone, 1),
         ("6", 0, 502, "<html>", 1)], "location string, page int, status int, body string, fetched_at int")
    catalog = spark.createDataFrame([("3",), ("2",)], "searched_zip string")
    rows = open_searches(codes, responses.union(responses), catalog).orderBy("location").collect()
    assert [tuple(r) for r in rows] == [("1", ["x", "y"], 0, 0), ("2", ["y"], 2, 100), ("6", [], 0, 0)]
