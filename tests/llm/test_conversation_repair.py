"""Conversation repair against a search through all repairs. All turns are made up."""

import random
import re
from functools import cache
from hashlib import sha256

import pytest

from cantus.llm import conversation_repair as cr

SOUND = re.compile("(s?(ua)+)?")


def all_repairs(codes, most):
    """Every audit of sound conversations with at most ``most`` insertions, and its cost."""

    @cache
    def go(at, roles, inserted):
        found = {("", 0)} if at == len(codes) and SOUND.fullmatch(roles) else set()
        if inserted < most:
            for role in "ua":
                found |= {("I" + a, c + 2) for a, c in go(at, roles + role, inserted + 1)}
        if at < len(codes):
            fault, role = codes[at] // 4, cr.INITIALS[codes[at] % 4]
            found |= {("D" + a, c + 3) for a, c in go(at + 1, roles, inserted)}
            if fault in (cr.SOUND, cr.CUT_OFF):
                extra = fault == cr.CUT_OFF
                found |= {("K" + a, c + extra) for a, c in go(at + 1, roles + role, inserted)}
                for new in "ua":
                    found |= {("R" + a, c + 2 + extra) for a, c in go(at + 1, roles + new, inserted)}
        return found

    return go(0, "", 0)


@pytest.mark.parametrize("seed", range(120))
def test_audit_is_the_first_of_the_cheapest(seed):
    rng = random.Random(seed)
    codes = bytes(rng.choice([0, 1, 1, 2, 2, 3, 5, 10, 12, 13, 14, 15]) for _ in range(seed % 6))
    cost, audit = min((c, a) for a, c in all_repairs(codes, 4))
    assert cr.cheapest_audit(codes) == (cost, audit)


def test_colliding_hashes_change_nothing(monkeypatch):
    rng = random.Random(5)
    many = [bytes(rng.choice([1, 2, 3, 3, 14, 13]) for _ in range(40)) for _ in range(30)]
    before = [cr.cheapest_audit(codes) for codes in many]
    start = cr.Edit.__init__

    def weak(self, letter, parent):
        start(self, letter, parent)
        self.hash %= 3

    monkeypatch.setattr(cr.Edit, "__init__", weak)
    assert [cr.cheapest_audit(codes) for codes in many] == before


def test_long_conversation():
    assert cr.cheapest_audit(bytes([3]) * 20_001) == (2 * 20_000 + 3, "D" + "R" * 20_000)


COLUMNS = "conv_id long, turn long, role string, text string, content string, place string, code int"


def test_faults_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 2, "assistant", "Because."),
        (2, 0, "user", "Hi!"),
        (2, 0, "user", "Hi!"),
        (2, 2, "assistant", "I was cut"),
        (2, 5, "user", " \n"),
        (2, 6, None, "Who?"),
        (3, None, "assistant", None),
        (3, None, "user", "One."),
        (3, 4, "user", "Two."),
        (None, 1, "user", "x" * 200_000 + "."),
    ]
    turns = spark.createDataFrame([(*r, "a", "b", 1) for r in rows], COLUMNS).repartition(5)
    report, repaired = cr.repair_conversations(turns)
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 3 + 1 + 3 + 3, "KDKDD"),
        3: (0, 1, 0, 0, 1, 3 + 2, "DKR"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[2] == ["user:Hi!", "assistant:I was cut"]
    assert texts[3] == ["user:One.", "assistant:Two."]
    assert texts[None][1] == "assistant:"
    digests = {r.conv_id: r.digest for r in cr.conversation_digests(repaired).collect()}
    assert digests == {c: sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}


def test_no_turns(spark):
    report, repaired = cr.repair_conversations(spark.createDataFrame([], COLUMNS))
    assert report.count() == repaired.count() == cr.conversation_digests(repaired).count() == 0
