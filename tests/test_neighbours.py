"""Members that share items, and groups with one empty side, on small made-up rows."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ratingscope.operators import relational


def test_flattened_left_cogroup_is_the_join(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, x int")
    right = spark.createDataFrame([("a", "p"), ("a", "q"), ("c", "r"), (None, "s")], "key string, y string")
    groups = relational.cogroup(left, right, "key", "lefts", "rights", how="left")
    assert {row.key: (len(row.lefts), len(row.rights)) for row in groups.collect()} == {"a": (3, 2), "b": (1, 0), None: (1, 0)}
    pairs_of = Counter((row.left.key, row.left.x, row.right.y) for row in relational.flatten_bags(groups, "lefts", "rights").collect())
    assert pairs_of == Counter(tuple(row) for row in left.join(right, "key").collect())
