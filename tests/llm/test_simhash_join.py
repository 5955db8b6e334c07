"""SimHash groups against brute force over all pairs. All texts are made up."""

import random

import numpy as np
import pytest
import xxhash

from cantus.llm import simhash_join as sj


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    """The smallest id reachable from each one over links of three bits or fewer."""
    label = dict.fromkeys(prints)
    for start in sorted(prints):
        todo = [start] if label[start] is None else []
        while todo:
            i = todo.pop()
            if label[i] is None:
                label[i] = start
                todo += [j for j in prints if label[j] is None and (prints[i] ^ prints[j]).bit_count() <= 3]
    return label


def test_documents_equal_brute_force(spark):
    rng = random.Random(3)
    base = [rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice("xyz") for _ in range(400)]
    texts = [None, "", " \n", "One", "one", "ONE two", "one  two", "É é", "é é", " ".join(base) * 40]
    for k in range(60):
        words = list(base)
        for _ in range(k % 5):
            words[rng.randrange(400)] = "new"
        texts.append(" ".join(words[: 400 - 100 * (k % 3)]))
    rows = [(i * 31 % 101, t, "a", "b", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, fingerprint string, component_id string, rep int")
    prints = {r[0]: brute_fingerprint(r[1] or "") for r in rows}
    groups = brute_groups(prints)
    found = sj.group_near_duplicates(docs.repartition(4)).collect()
    assert sorted(tuple(r) for r in found) == sorted((r[0], f"{prints[r[0]]:016x}", groups[r[0]]) for r in [*rows, rows[3]])


@pytest.mark.parametrize("tree_size", [7, 20_000])
def test_links_of_close_and_chained_fingerprints(spark, tree_size):
    rng = random.Random(tree_size)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(40):
            prints.add(at)
            for _ in range(rng.randint(1, 6)):
                at ^= 1 << rng.randrange(64)
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(sorted(prints))]
    links = sj.link_fingerprints(spark.createDataFrame(rows, "fingerprint long, rep long"), tree_size).collect()
    group = sj.merge(np.arange(len(rows)), np.array([r.a for r in links]), np.array([r.b for r in links]))
    assert dict(enumerate(group.tolist())) == brute_groups(dict(enumerate(sorted(prints))))


def test_no_documents(spark):
    assert sj.group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
