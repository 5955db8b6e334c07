"""The text operators against brute force, the tokenizer libraries and planted cases. All texts are made up."""

import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cantus.llm import (
    decontamination,
    jaccard_join,
    language_id,
    license_scan,
    personal_data,
    piece_encoding,
    quality_rules,
    token_files,
    toxicity,
)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string"


def words(n, seed, pool="alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu".split()):
    rng = random.Random(seed)
    return [rng.choice(pool) + rng.choice("abcdefghij") for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, empty and long texts, repeats, and columns whose names clash with results."""
    base = words(120, 1)
    near = [*base[:60], "changed", *base[61:]]
    texts = [" ".join(base), " ".join(near), " ".join(base), None, "", " \n ", "one two", "one two", " ".join(words(30_000, 2))]
    texts += [" ".join(words(60, 10 + i)) for i in range(20)]
    rows = [(i, t, None if i % 7 == 3 else "en", None if i == 5 else "s", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], COLUMNS).repartition(3).cache()


def brute_components(rows, length, percent):
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_jaccard_join_equals_brute_force(docs, length, percent):
    found = jaccard_join.join_similar(docs, length, percent).distinct().collect()
    expected = brute_components([(r.doc_id, r.text) for r in docs.collect()], length, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_near_copies_are_searched_from_few_members(monkeypatch):
    sets = [np.sort(np.r_[np.arange(100), 1000 + i]).astype(np.uint64) for i in range(200)]
    sets.append(np.arange(5000, 5100, dtype=np.uint64))
    searched = []
    search = jaccard_join.PrefixTree.similar_to
    monkeypatch.setattr(jaccard_join.PrefixTree, "similar_to", lambda tree, i, percent: searched.append(i) or search(tree, i, percent))
    links = jaccard_join.join_block(sets, np.ones(201, bool), 90)
    assert {x for link in links for x in link} == set(range(200))
    assert len(links) == 199
    assert len(searched) <= 3


def test_sets_with_a_common_passage_only_are_divided(spark):
    passage = np.arange(20)
    sets = [np.sort(np.r_[passage, 1000 * (i // 2 + 1) + np.arange(40), -i - 1]) for i in range(60)]
    rows = [(0, i, len(s), s.astype(np.int64).tobytes()) for i, s in enumerate(sets)]
    members = spark.createDataFrame(rows, "cluster long, node long, size long, hashes binary")
    divided = jaccard_join.divide_clusters(members, 90, many=50).collect()
    assert {r.node: r.cluster for r in divided} == {i: i // 2 * 2 for i in range(60)}
    assert jaccard_join.divide_clusters(members, 90, many=61).count() == 60


def test_prefix_tree_finds_all_similar_sets():
    rng = np.random.default_rng(4)
    base = rng.choice(10_000, 80, replace=False)
    sets = [np.unique(np.r_[base[rng.random(80) > 0.06], rng.integers(0, 10_000, 3)]).astype(np.uint64) for _ in range(60)]
    tree = jaccard_join.PrefixTree(sets)
    for i, s in enumerate(sets):
        expected = [j for j, t in enumerate(sets) if 100 * len(set(s) & set(t)) >= 85 * len(set(s) | set(t))]
        assert tree.similar_to(i, 85).tolist() == expected


def test_near_copies_and_empty_tables(docs):
    kept = jaccard_join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(29)) - {1, 2, 7}
    assert jaccard_join.drop_near_copies(docs.limit(0)).count() == 0


def test_quality_counts_and_verdicts(docs):
    text = "a b c d e f g h\na b c d e f g h\n# x"
    n, chars, symbols, lines, repeats = [a.to_pylist()[0] for a in quality_rules._measure()([text])[:5]]
    assert (n, chars, symbols, lines, repeats) == (18, 18, 1, 1, 16)
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(29)) - {3, 4, 5, 6, 7}
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0


def test_leaked_items_are_found_and_others_left(spark, docs):
    items = spark.createDataFrame([(1, " ".join(words(40, 10)[5:35])), (2, "nothing like this at all here"), (3, None)], "item_id long, text string")
    found = decontamination.add_matches(docs, items, "leaks", keep=["doc_id"]).filter(F.size("leaks") > 0).collect()
    assert [(r.doc_id, [(m.item_id, m.first_word) for m in r.leaks]) for r in found] == [(9, [(1, 5)])]
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def best_similarity(copy, item):
    """Highest similarity of any span of a copy whose shingles all differ, its ends up to a fifth further in."""
    wanted = {tuple(item[i : i + 5]) for i in range(len(item) - 4)}
    same = np.cumsum([0, *(tuple(copy[i : i + 5]) in wanted for i in range(len(copy) - 4))])
    most = len(item) // 5 + 2
    spans = [(a, b) for a in range(most) for b in range(len(same) - most, len(same)) if a < b]
    return max((same[b] - same[a]) / (b - a + len(wanted) - same[b] + same[a]) for a, b in spans)


@pytest.mark.parametrize("change", ["replaced", "put in", "left out"])
@pytest.mark.parametrize(("length", "changes"), [(16, 0), (31, 0), (46, 1), (50, 1), (63, 1), (70, 1), (127, 2), (127, 3), (300, 6)])
def test_changed_copies_are_found_wherever_they_stand(length, changes, change):
    item = [f"w{i}" for i in range(length)]
    index = decontamination.ItemIndex(pd.DataFrame({"item_id": [1], "text": [" ".join(item)]}))
    rng, texts, expected = random.Random(length), [], []
    for k in range(100):
        copy, before = item.copy(), k % 37
        for at in sorted(rng.sample(range(length), changes), reverse=True):
            copy[at : at + (change != "put in")] = [] if change == "left out" else [f"changed{at}"]
        texts.append(" ".join([*(f"x{i}" for i in range(before)), *copy, "y", "z"]))
        expected.append(best_similarity(copy, item))
    found = [[m["similarity"] for m in matches] for matches in index.match(texts)]
    assert max(expected) >= decontamination.LEAST_SIMILARITY
    for near, best in zip(found, expected, strict=True):
        assert len(near) == (best >= decontamination.LEAST_SIMILARITY)
        assert not near or decontamination.LEAST_SIMILARITY <= near[0] <= best + 1e-9


def test_fixed_patterns_of_personal_data_equal_plain_search():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices("a1@.+- 2_\n", k=rng.randint(1, 30)))
        assert list(personal_data.find_emails(text)) == [m.span() for m in email.finditer(text)]
    assert list(personal_data.find_emails("call me\n@acme.com")) == []
    assert personal_data.find_base("x 4111 1111 1111 1111 y 10.0.0.256 +1 (555) 010-0199") == [(2, 2, 21), (35, 3, 52)]


def test_disguised_addresses_are_found_without_other_signs(spark):
    texts = ["ask anna.berg at example.com today", "ask anna.berg[at)example.com today", "ask anna.berg (at] example.com today", "more at example.com today"]
    assert [len(personal_data.find_candidates(t, [])) for t in texts] == [1, 1, 1, 1]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    masked = [r.text for r in personal_data.mask_personal_data(docs).collect()]
    assert masked == ["ask <EMAIL> today"] * 3 + [texts[3]]


def test_masking_keeps_nulls_and_columns(docs):
    masked = personal_data.mask_personal_data(docs.withColumn("text", F.concat("text", F.lit(" a.b@c.org"))))
    assert masked.columns == docs.columns
    assert all(r.text is None or r.text.endswith("<EMAIL>") for r in masked.collect())
    assert masked.filter("text is null").count() == 1


def test_pieces_equal_the_library_and_cover_the_text():
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)
    codec = piece_encoding.PieceCodec(model)
    texts = ["", " ", "a  b ", "Grüße, 東京\n\tx", "x▁y", "word " * 500]
    packed, ends = zip(*(tuple(p[0] for p in codec.encode([t])) for t in texts), strict=True)
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == codec.model.encode(texts, add_bos=True, add_eos=True)
    assert [np.frombuffer(e, "<i4")[-1] for e in ends] == [len(t.encode()) for t in texts]
    assert codec.decode(list(packed)) == [codec.model.decode(codec.model.encode(t)) for t in texts]


def test_piece_ends_do_not_depend_on_other_texts():
    codec = piece_encoding.PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE))
    for text in ["①é 😀", "  a  b ", "Grüße, 東京\n\tx", ""]:
        assert [p[0] for p in codec.encode([text])] == [p[0] for p in codec.encode([text, "x▁y"])]


def test_character_map_gives_the_longest_replacement():
    sentencepiece = pytest.importorskip("sentencepiece")
    proto = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    rules = piece_encoding.sentencepiece_model_pb2.ModelProto.FromString(proto).normalizer_spec
    entries = piece_encoding.read_character_map(rules.precompiled_charsmap)
    assert (entries["①"], entries["Ａ"], entries["é"]) == ("1", "A", "é")


def test_words_put_together_from_pieces_have_the_ids_of_the_whole():
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    encoder, tokenizer = token_files.WordEncoder(file), token_files.Tokenizer.from_file(file)
    # Made-up strings of parts that are split, lowered or reserved in different ways.
    parts = ["'s", "'LL", "'", "a", "B", "tion", "9", "½", "--", "\x1c", "\x85", "\xa0", "é", "İ", "ß", "ª", "\u0301", "Σ", "ǅ", "“", "K", "</w>", "<|endoftext|>", " "]
    texts = ["".join(random.Random(i).choices(parts, k=1 + i % 9)) for i in range(5_000)]
    found = [np.frombuffer(ids, "<i4").tolist() for ids in encoder.encode(texts)]
    assert found == [[*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    encoder.known.tokenizer = None  # known pieces are enough for a new word
    assert np.frombuffer(encoder.encode(["Tion--9a'LL"])[0], "<i4").tolist() == [*tokenizer.encode("tion--9a'll", add_special_tokens=False).ids, 1]


def test_token_files_round_trip(spark, docs, scratch_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(docs.dropDuplicates(["doc_id"]), file, path)
    found = token_files.token_checksums(token_files.read_token_files(spark, path)).orderBy("doc_id").collect()
    tokenizer, start = token_files.Tokenizer.from_file(file), 0
    for r, d in zip(found, docs.dropDuplicates(["doc_id"]).orderBy("doc_id").collect(), strict=True):
        ids = [*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (d.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [r.doc_id for r in token_files.read_token_files(spark, path, [8]).collect()] == [8]


def test_disguised_insults_raise_the_score(spark):
    plain = [" ".join(words(40, i)) for i in range(200)]
    rows = [(i, t + (" you idiot" if i % 4 == 0 else "")) for i, t in enumerate(plain)]
    docs = spark.createDataFrame([*rows, (999, None)], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", (F.col("text").contains("idiot")).cast("int").alias("toxic")))
    disguised = ["idiot", "1d10t", "i d i o t", "y o u i d i o t", "y o u 1 d 1 o t", "y o u  i-d-i-o-t", "idi" + "o" * 90 + "t"]
    clean, *bad = model.score([plain[1], *(f"{plain[1]} {d}" for d in disguised)])
    assert clean < 0.5 < min(bad)


def test_short_spaced_words_are_read():
    model = toxicity.ToxicityModel(np.full((64, 64, 64), -4.0), {"=bad": 1.0}, 0.0)
    assert model.features("so b a d") == model.features("so b a d x y") == {"=bad"}


def test_telling_words_count_at_a_small_share_of_toxic_texts(spark):
    rows = [(i, " ".join(words(20, i)) + (" grobble" if i % 12 == 0 else ""), int(i % 48 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")  # 13 of 50 texts with the word are toxic
    assert "=grobble" in toxicity.fit_toxicity(docs, docs).weights


def test_language_and_unknown(spark):
    english, german = "the and that with this from", "der und nicht mit eine auf"
    rows = [(i, " ".join(words(30, i, (german if i % 2 else english).split())), "de" if i % 2 else "en") for i in range(80)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict([english, german, "", "12 34"])[0] == ["en", "de", "und", "und"]


def test_licences_are_read_and_inherited(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/y.py", "x\nLicensed under the Apache License, Version 2.0."), ("c/z", None), (None, "t")]
    files = spark.createDataFrame([(*r, "extra") for r in rows], "path string, text string, license_note string")
    found = license_scan.scan_licenses(files, license_scan.license_templates(spark)).collect()
    assert {r.path: (r.license, r.inherited_from) for r in found} == {
        "a/LICENSE": ("MIT", None), "a/b/x.py": ("MIT", "a"), "a/b/y.py": ("Apache-2.0", None), "c/z": (None, None), None: (None, None),
    }


def test_usual_headers_and_licence_texts_are_read(spark):
    gpl = """/* tool.c
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * You should have received a copy of the GNU General Public License
 * along with this program.  If not, see <https://www.gnu.org/licenses/>.
 */
int main() {}"""
    mpl = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/.
import os"""
    apache = """// Copyright 2020 Some Authors
// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at"""
    bsd = """Copyright (c) 2020, Some Authors

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    third = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    end = '\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
    expected = {
        "GPL-3.0": gpl, "GPL-2.0": gpl.replace("version 3", "version 2"), "LGPL-3.0": gpl.replace("GNU General", "GNU Lesser General"),
        "MPL-2.0": mpl, "Apache-2.0": apache, "BSD-2-Clause": bsd + end, "BSD-3-Clause": bsd + third + end,
        "MIT": "// SPDX-License-Identifier: MIT\n#include <x.h>", "AGPL-3.0": "# SPDX-License-Identifier: AGPL-3.0-or-later\nimport os",
        "LGPL-2.1": "        GNU LESSER GENERAL PUBLIC LICENSE\n          Version 2.1, February 1999\n\n Everyone is permitted",
        None: "# SPDX-License-Identifier: Zlib\nimport os",
    }
    files = spark.createDataFrame([(f"{k}/x", t) for k, t in expected.items()], "path string, text string")
    found = {r.path: r.license for r in license_scan.scan_licenses(files, license_scan.license_templates(spark)).collect()}
    assert found == {f"{k}/x": k for k in expected}


def test_results_replace_columns_of_their_name(spark, docs):
    named = docs.withColumns({"score": F.lit("old"), "N_words": F.lit("old")})
    found = toxicity.score_toxicity(named, toxicity.ToxicityModel(np.zeros((64, 64, 64)), {"": 0.0}, 0.0))
    assert found.columns == [*docs.columns, "N_words", "score"]
    assert {r.score for r in found.collect()} == {0.5}
    assert [c.lower() for c in quality_rules.measure_quality(named).columns].count("n_words") == 1
    files = spark.createDataFrame([("LICENSE", "Released under the MIT License.", "old")], "path string, text string, license string")
    assert [r.license for r in license_scan.scan_licenses(files, license_scan.license_templates(spark)).collect()] == ["MIT"]


def test_empty_tables_give_empty_results(spark, docs, scratch_dir):
    none, folder = docs.limit(0), os.environ["TOKENIZER_DIR"]
    assert personal_data.mask_personal_data(none).count() == 0
    assert piece_encoding.encode_pieces(none, os.path.join(folder, piece_encoding.MODEL_FILE)).count() == 0
    model = toxicity.fit_toxicity(none, none.selectExpr("doc_id", "1 AS toxic"))
    assert toxicity.score_toxicity(none, model).count() == 0
    assert language_id.fit_language_model(none).predict([""])[0] == ["und"]
    files = none.selectExpr("source AS path", "text")
    assert license_scan.scan_licenses(files, license_scan.license_templates(spark)).count() == 0
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(none, os.path.join(folder, token_files.TOKENIZER_FILE), path)
    assert token_files.read_token_files(spark, path).count() == 0
