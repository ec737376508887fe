import random

import numpy as np
import pytest

from helpers import  tables_dir
from kontor.operators.joins import pairs_on_key


def _lcs_dp(a, b):
    m = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            m[i + 1][j + 1] = m[i][j] + 1 if x == y else max(m[i][j + 1], m[i + 1][j])
    return m[-1][-1]


def test_salted_pairs_equal_plain_join_on_a_hot_key(spark):
    rnd = random.Random(3)
    left = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{rnd.randint(0, 5)}") for i in range(300)], "lid long, key string"
    )
    right = spark.createDataFrame(
        [(i, "hot" if i % 2 else f"k{rnd.randint(0, 5)}") for i in range(200)], "rid long, key string"
    )
    salted = pairs_on_key(left, right, "key", "lid", "rid", bound=50)
    plain = left.join(right, "key")
    assert sorted(salted.select("lid", "rid").collect()) == sorted(plain.select("lid", "rid").collect())


@pytest.mark.parametrize("left,right", [(1, 10**9), (10**9, 1), (30_000, 40_000), (600, 5_000_000)])
def test_a_cell_of_a_hot_key_stays_near_the_bound(spark, left, right):
    from kontor.operators.joins import _salts

    counts = [spark.createDataFrame([("k", n)], f"key string, {name} bigint") for n, name in ((left, "nl"), (right, "nr"))]
    row = _salts(*counts, "key", 250_000).collect()[0]
    assert left * right / (row["_a"] * row["_b"]) <= 250_000
    assert row["_a"] <= left and row["_b"] <= right
