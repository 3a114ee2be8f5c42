"""Joins on time against brute force, and places in a global order."""

import random

from shoplens.operators.sampling import with_position, working_subsets


def _key(rng):
    return rng.choice([1, 1, 1, 2, 3, None])


def test_positions_equal_a_full_sort_however_rows_lie(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, rng.randrange(50)]), rng.randrange(900), rng.randrange(3), 1, rng.choice(["pv", "buy"])) for _ in range(3000)]
    table = spark.createDataFrame(rows, "customer_id long, tsp long, goods_id long, category long, behavior string")
    for parts in (1, 9):
        found = [tuple(r) for r in with_position(table.repartition(parts)).collect()]
        assert [r[:-1] for r in sorted(found, key=lambda r: r[-1])] == sorted(rows)
        assert sorted(r[-1] for r in found) == list(range(1, len(rows) + 1))
    sizes = {r.subset: r["count"] for r in working_subsets(table, 800).groupBy("subset").count().collect()}
    assert sizes == {1: 800, 2: 800, 3: 800, 4: 600}
    assert with_position(table.limit(0)).count() == 0
