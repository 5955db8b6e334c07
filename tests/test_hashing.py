"""Hashed term counts of texts made up for these tests."""

from cantus.operators.hashed import hashed_tf


def test_counts_land_in_known_slots(spark):
    items = spark.createDataFrame(
        [(1, "Rain the rain night"), (2, "the"), (3, ""), (4, None), (5, "sun \u2028")], "item_id long, text string"
    )
    rows = {}
    for r in hashed_tf(items).collect():
        rows.setdefault(r.item_id, {})[r.slot] = r["count"]
    assert rows[1] == {2478: 2, 1869: 1}
    assert 2 not in rows and 4 not in rows
    assert sum(rows[3].values()) == 1  # an empty text holds one empty token
    assert rows[5][1564] == 1 and sum(rows[5].values()) == 2  # a line separator is a token, not white space


def test_counts_need_no_python_and_no_shuffle(spark):
    items = spark.createDataFrame([(1, "rain")], "item_id long, text string")
    plan = hashed_tf(items)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
