"""The saved segmentation: ratings among the customers it learned from, nearest centres, tiers, and no second fit."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.operators import scoring_model

RATINGS = ["RECENCY_RATING", "FREQUENCY_RATING", "MONETARY_RATING"]


def test_values_beyond_those_learned(spark):
    columns = "CUSTOMER_ID long, RECENCY long, FREQUENCY long, MONETARY double"
    learned = spark.createDataFrame([(1, 10, 1, 5.0), (2, 20, 1, 7.0), (3, 20, 4, 9.0), (4, 30, 5, 9.0)], columns)
    counts = scoring_model._long(learned).groupBy("MEASURE", "VALUE").count().withColumnRenamed("count", "CUSTOMERS")
    new = spark.createDataFrame([(1, 0, 9, 99.0), (2, 99, 0, 0.5), (3, 20, 1, 8.0), (4, 15, 2, None)], columns)
    rows = scoring_model.rate(new, counts).orderBy("CUSTOMER_ID").select(*RATINGS).collect()
    assert [tuple(r) for r in rows] == [(5.0, 5.0, 5.0), (1.25, 1.25, 1.25), (2.5, 1.25, 3.75), (5.0, 3.75, None)]
