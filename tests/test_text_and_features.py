"""Cleaning, tokenising and both TF-IDF flows on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cantus.functions.text import clean_text, display_label, split_whitespace
from cantus.operators import hashed, items as item_ops


def test_clean_text_strips_then_cuts(spark):
    rows = [(" \t\n",), ("\n" + "é" * 2001,), ("  keep  inner \r\n space 　",), (None,)]
    df = spark.createDataFrame(rows, "text string").select(
        clean_text(F.col("text"), 2000).alias("t"), clean_text(F.col("text")).alias("whole")
    )
    assert df.collect()[1].whole == "é" * 2001
    out = [r.t for r in df.collect()]
    assert out[0] == ""
    assert out[1] == "é" * 2000
    assert out[2] == "keep  inner \r\n space"
    assert out[3] is None


def test_display_label_keeps_null(spark):
    df = spark.createDataFrame([("D - E", "F"), ("D", None)], "artist string, song string")
    assert [r.l for r in df.select(display_label(F.col("artist"), F.col("song")).alias("l")).collect()] == ["D - E - F", None]


def test_prepare_items_rules(spark):
    rows = [
        (1, "A", "one", "x", "Oh, The  rain\r\nFalls. "),
        (1, "A", "one", "x", "Oh, The  rain\r\nFalls. "),
        (2, "B", "NA", None, "sun"),
        (3, "B", "", None, "sun"),
        (4, None, "x", None, "sun"),
        (5, "C", "blank", None, " \t\n"),
        (6, "C", "empty", None, ""),
    ]
    lyrics = spark.createDataFrame(rows, "track_id long, artist string, song string, link string, text string")
    got = {r.item_id: r.text for r in item_ops.prepare_items(lyrics).collect()}
    assert got == {1: "Oh, The  rain\r\nFalls.", 2: "sun", 5: ""}


def test_whitespace_tokens_keep_empty_tokens(spark):
    items = spark.createDataFrame([(0, "Oh, The  rain\r\nFalls."), (1, "")], "item_id long, text string")
    got = {r.item_id: r.tokens for r in hashed.tokenize_whitespace(items).collect()}
    assert got[0] == ["oh,", "", "rain", "", "falls."]
    assert got[1] == [""]


# Songs, artists and texts below are made up for the test.
CORPUS = [(0, "rain rain night"), (1, "rain night"), (2, "sun night"), (3, "the a")]


@pytest.fixture()
def corpus(spark):
    return spark.createDataFrame(CORPUS, "item_id long, text string")


def test_hashed_tfidf_weights(corpus):
    features, idf = hashed.fit_transform_hashed(corpus)
    got = {(r.item_id, r.slot): round(r.weight, 4) for r in features.collect()}
    assert got == {
        (0, 1869): 0.2134,
        (0, 2478): 0.9770,
        (1, 1869): 0.4003,
        (1, 2478): 0.9164,
        (2, 1869): 0.2366,
        (2, 1564): 0.9716,
    }
    assert {r.slot: r.doc_freq for r in idf.collect()} == {1869: 3, 2478: 2, 1564: 1}


def test_a_final_line_separator_is_no_white_space(spark):
    row = spark.createDataFrame([("a \u2028",)], "text string").select(split_whitespace(F.col("text")).alias("t")).first()
    assert row.t == ["a", "\u2028"]
