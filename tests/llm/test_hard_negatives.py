import math
import random

import pytest
from pyspark.sql import functions as F

from rivulet.llm.hard_negatives import hard_negatives, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string, batch int"


def listed(rows):
    """Hard negatives of ids divisible by 10, found by scoring all pairs."""
    vectors = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
               if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for a, (label, anchor) in vectors.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(anchor, v)), i) for i, (_, v) in vectors.items())
        positives = [(i, -s) for s, i in scores if i != a and vectors[i][0] == label][:5]
        for p, best in positives:
            fits = [(i, -s) for s, i in scores if vectors[i][0] != label and 30 * best <= -100 * s <= 90 * best]
            found += [(a, p, n, i, best, s) for n, (i, s) in enumerate(fits[:10], 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [1, 2**20 + 1])
def test_negatives_equal_those_among_all_pairs(spark, size):
    rnd = random.Random(1)
    # Few directions, so that scores tie, and vectors of any length; large ones need exact sums.
    rows = [(i, [float(size * rnd.choice([0, 0.25, 0.5, -0.25])) for _ in range(rnd.choice([4, 4, 4, 3, 0]))], rnd.randint(0, 3), "", 1)
            for i in range(400)]
    rows += [(1000, [1.0, 0.5], None, "", 1), (1010, None, 1, "", 1), (1020, [1.0, None], 1, "", 1),
             (1030, [math.nan], 1, "", 1), (1040, [math.inf], 1, "", 1), (None, [1.0], 1, "", 1)]
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA))
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, batch=15).collect()
    assert sorted(map(tuple, found)) == listed(rows) and len(found) > 500


def test_no_vectors_give_no_negatives(spark):
    vectors = whole_vectors(spark.createDataFrame([], SCHEMA))
    assert hard_negatives(vectors, F.lit(True)).count() == 0
