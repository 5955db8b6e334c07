"""All stages of the corpus pipeline on odd documents. All texts are made up."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n):
    return " ".join(rng.choice("river stone lamp cloud paper engine garden silver window market".split()) + rng.choice("abcdefghij") for _ in range(n))


def write(spark, folder, rows):
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = [(1, sentence(random.Random(99), 30)), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return items


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    texts = {i: sentence(rng, 80) for i in range(30)}
    leak = sentence(random.Random(99), 30)
    texts[3] = texts[2]
    texts[4] = texts[2].rsplit(" ", 1)[0] + " other"
    texts[5] = f"{texts[5]} {leak} {texts[6]}"
    texts[7] += " write to anna@example.org"
    texts |= {40: None, 41: "", 42: " \n ", 43: "too short", 44: "again and again " * 50, 45: sentence(rng, 20_000)}
    rows = [(i, t, None if i % 9 == 8 else "en", None if i % 7 == 6 else "s", None if t is None else len(t)) for i, t in texts.items()]
    write(spark, tmp_path, [*rows, rows[10]])
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = sorted(r.doc_id for r in found)
    assert kept == sorted([*({*range(30), 45} - {3, 4, 5}), 10])
    masked = next(r for r in found if r.doc_id == 7)
    assert "anna@example.org" not in masked.text
    assert masked.n_chars == len(masked.text)
    assert {r.doc_id: r.text for r in found if r.doc_id != 7} == {i: texts[i] for i in kept if i != 7}


def test_no_documents(spark, tmp_path):
    write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
