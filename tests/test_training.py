"""Training steps against brute force, on a small catalog of made-up songs."""

from __future__ import annotations

import gc
import hashlib
import os
import random
import time

import numpy as np
import pytest

from cantus.config import cut_lineage

TOPICS = 6


@pytest.fixture(scope="module")
def items(spark):
    """Ninety songs; each takes most of its words from one of six topics."""
    rng = random.Random(7)
    rows = []
    for i in range(90):
        text = [f"{'abcdef'[i % TOPICS if rng.random() < 0.8 else rng.randrange(TOPICS)]}word{rng.choice('ghijklmnopqr')}" for _ in range(40)]
        rows.append((i, f"artist {i % 9}", f"song {i}", " ".join(text)))
    return spark.createDataFrame(rows, "item_id long, artist string, song string, text string").cache()


def cosines(features, column: str) -> np.ndarray:
    """Cosines of all items, whose ids count from 0."""
    rows = features.toPandas()
    x = np.zeros((rows["item_id"].max() + 1, rows[column].max() + 1))
    x[rows["item_id"], rows[column]] = rows["weight"]
    return x @ x.T


def test_intermediate_files_go_when_nobody_needs_them(spark, items):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(folder))
    made = cut_lineage(items.select("item_id"))
    new = set(os.listdir(folder)) - before
    assert new and made.count() == 90
    del made
    for _ in range(40):
        gc.collect()
        spark._jvm.System.gc()
        if not new & set(os.listdir(folder)):
            break
        time.sleep(0.5)
    assert not new & set(os.listdir(folder))
