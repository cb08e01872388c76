"""The skew-safe helpers equal the plain window functions they replace."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from lendwise.operators.ranking import value_ranks, with_rank


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, rng.randint(0, 40), rng.random() * 100])) for i in range(400)]
    rows = [(i, None if v is None else float(round(v, 1))) for i, v in rows]
    return spark.createDataFrame(rows, "id long, v double")


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("dense", [True, False])
@pytest.mark.parametrize("bounded", [True, False])
def test_rank_equals_window_rank(values, descending, dense, bounded):
    ranked = with_rank(values, "v", "r", descending=descending, dense=dense, buckets=8, bounded=bounded)
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    fn = F.dense_rank() if dense else F.rank()
    expected = values.withColumn("r", fn.over(Window.orderBy(order)))
    got = sorted(tuple(r) for r in ranked.select("id", "v", "r").collect())
    want = sorted(tuple(r) for r in expected.select("id", "v", "r").collect())
    assert got == want


def test_value_ranks_has_one_row_per_value(values):
    ranks = value_ranks(values, "v", buckets=4)
    assert ranks.count() == values.select("v").distinct().count()


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(11)
    rows = []
    for i in range(600):
        user = rng.choice([None, 1, 1, 1, 2, 3])
        day = rng.randint(1, 5)
        rows.append((i, user, f"2024-01-0{day} {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:00"))
    return (spark.createDataFrame(rows, "id long, user long, ts string")
            .withColumn("ts", F.to_timestamp_ntz("ts")))
