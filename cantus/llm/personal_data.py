"""Personal data in texts: fixed patterns, and disguised forms judged by weak supervision.

E-mail addresses, IP addresses, card and phone numbers that match a fixed pattern are always
found. Looser forms (``name [at] host [dot] org``, numbers without a country code) are candidates
on which simple labelers vote: a strict format, word lists and the context. Expectation
maximisation over the votes of the whole corpus estimates how reliable each labeler is, and a
span classifier fitted on the resulting soft labels makes the decision.

Defined results: null and empty texts hold no spans. Spans are given in code points, the end
exclusive, ordered by start and then by kind. Equal texts get equal spans; other columns have
no effect.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from cantus.config import cut_lineage
from cantus.llm.batches import free_name, read_table, with_text_columns
from cantus.llm.logistic import fit_logistic, sigmoid

KINDS = ["email", "ip", "card", "phone"]
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Longest local part that a search backwards from an at sign reads at once.
STEP = 256

#: Disguised addresses and numbers without a country code.
LOOSE_EMAIL = re.compile(
    r"(?<![\w.%+-])[\w.%+-]{1,64}(?: ?[\[(]at[\])] ?| at )[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?| dot |\.)[A-Za-z0-9-]{2,63}){1,4}", re.I
)
LOOSE_PHONE = re.compile(r"(?<![\w+.)-])\(?[0-9]{2,5}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{2,4}(?![\w-]|\.[0-9])")
STRICT = {
    "email": re.compile(
        r"([\w.%+-]+ ?[\[(]at[\])] ?|\w+[._]\w[\w.%+-]* at )[\w-]+( ?[\[(]dot[\])] ?| dot |\.)[a-z]{2,}$", re.I
    ),
    "phone": re.compile(r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}$|0[0-9]{2,4}[ /-][0-9]{3,4} ?[0-9]{2,4}$|[0-9]{3}-[0-9]{3}-[0-9]{4}$"),
}
#: A plain word before the address of a site, as in "more at example.com".
SITE = re.compile(r"[^\W\d_]+ at [\w.-]+$", re.I)
DOMAIN_ENDS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "ch", "at", "it", "nl"}
CONTACT = re.compile(r"\b(tel|phone|call|mobile|fax|cell|contact|mail|e-mail|write|reach|telefon|handy|tél|appel\w*|correo|llam\w*)\b", re.I)
OTHER = re.compile(r"\b(order|invoice|isbn|item|page|pages|version|no|nr|id|usd|eur|year|years|total|score)\b|[#$€%]", re.I)
LABELERS = 4
#: Trust in a labeler before any votes are seen, as made-up right and wrong votes.
TRUST = np.array([8.0, 2.0])
FOUND = "array<struct<kind: string, start: int, end: int, base: boolean, evidence: string>>"


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap; reads each character a bounded number of times."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and (hit := LOCAL.search(text[max(free, start - STEP) : start])):
            start -= len(hit[0])
            if len(hit[0]) < STEP:
                break
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def find_base(text: str) -> list[tuple[int, int, int]]:
    """Spans of the fixed patterns as start, place of the kind in KINDS, end."""
    spans = [(a, 0, b) for a, b in find_emails(text)]
    if re.search("[0-9]", text):
        spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
        for m in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0]) if len(m[0]) < 40 else ""
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), 2, m.end()))
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(spans)


def votes(text: str, kind: str, start: int, end: int) -> str:
    """One character per labeler: ``+`` for, ``-`` against, ``0`` no opinion; then a coarse length."""
    span, before = text[start:end], text[max(0, start - 30) : start]
    digits = len(re.sub("[^0-9]", "", span))
    form = "+" if kind not in STRICT or STRICT[kind].match(span) or span[0] == "+" or "@" in span else "0"
    site = kind == "email" and SITE.match(span)  # its ending is no sign of an address
    if site:
        listed = "0"
    elif kind == "email":
        listed = "+" if re.split(r"\W+", span.strip(")]").lower())[-1] in DOMAIN_ENDS else "-"
    else:
        listed = "+" if 9 <= digits <= 15 else "-"
    contact = "+" if CONTACT.search(before) else "0"
    other = "-" if OTHER.search(before[-12:]) or site else "0"
    return f"{kind}{form}{listed}{contact}{other}{min(len(span) // 8, 3)}"


def find_candidates(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Loose forms that don't touch a span of the fixed patterns."""
    found = []
    lowered = text.lower()
    if any(x in lowered for x in (" at ", "at]", "at)")):  # one of them is in every match
        found += [(m.start(), 0, m.end()) for m in LOOSE_EMAIL.finditer(text)]
    if re.search("[0-9]", text):
        found += [(m.start(), 3, m.end()) for m in LOOSE_PHONE.finditer(text)]
    taken = np.array([(a, b) for a, _, b in base]).reshape(-1, 2)
    return [(a, k, b) for a, k, b in found if not ((taken[:, 0] < b) & (taken[:, 1] > a)).any()]


def spans_of(text: str) -> list[dict]:
    """All sure and possible spans of a text, with the votes on them."""
    base = find_base(text)
    both = sorted([(a, k, b, True) for a, k, b in base] + [(a, k, b, False) for a, k, b in find_candidates(text, base)])
    return [{"kind": KINDS[k], "start": a, "end": b, "base": sure, "evidence": votes(text, KINDS[k], a, b)} for a, k, b, sure in both]


def _find() -> Callable[[list[str]], list]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("evidence", pa.string())])
    return lambda texts: [pa.array(map(spans_of, texts), pa.list_(kind))]


def find_spans(docs: DataFrame, text: str = "text", keep: list[str] | None = None, name: str = "found") -> DataFrame:
    """The kept columns of ``docs`` with all sure and possible spans and the votes on them."""
    kind = docs.sparkSession.range(0).select(F.from_json(F.lit("[]"), FOUND).alias("x")).schema["x"].dataType
    return with_text_columns(docs, [StructField(name, kind)], _find, text, keep)


def estimate_labels(cast: np.ndarray, counts: np.ndarray, sure: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that spans with the votes of each row of ``cast`` are personal data.

    Expectation maximisation: labels follow from the votes weighted by the labelers'
    reliability, and the reliability from the votes' agreement with the labels.
    """
    right = np.tile(TRUST / TRUST.sum(), (cast.shape[1], 1))[:, 0]
    share = 1 / 3
    for _ in range(rounds):
        belief = np.log(share / (1 - share)) + cast @ np.log(right / (1 - right))
        label = np.where(sure, 1.0, sigmoid(belief))
        mass = counts[:, None] * (cast != 0)
        agree = mass * np.where(cast > 0, label[:, None], 1 - label[:, None])
        right = np.clip((agree.sum(axis=0) + TRUST[0]) / (mass.sum(axis=0) + TRUST.sum()), 0.55, 0.99)
        share = float((counts @ np.where(sure, 0, label) + 2) / (counts @ ~sure + 6))  # of the loose forms
    return label


def fit_span_classifier(found: DataFrame, name: str = "found") -> list[str]:
    """The evidence with which a loose form counts as personal data.

    Votes are counted on the executors; the number of distinct ones is bounded by their form.
    """
    span = found.select(F.explode(name).alias("s")).select("s.evidence", "s.base")
    rows = span.groupBy("evidence", "base").count().orderBy("evidence", "base").collect()
    if not rows:
        return []
    value = {"+": 1.0, "-": -1.0, "0": 0.0}
    cast = np.array([[value[v] for v in r["evidence"][-1 - LABELERS : -1]] for r in rows])
    label = estimate_labels(cast, np.array([r["count"] for r in rows], float), np.array([r["base"] for r in rows]))
    kinds = np.array([[r["evidence"].startswith(k) for k in KINDS] + [int(r["evidence"][-1]) / 3] for r in rows], float)
    x = np.hstack([cast, kinds])
    counts = np.sqrt([r["count"] for r in rows])
    w = fit_logistic(x, label, counts, penalty=1e-3)
    chance = sigmoid(np.hstack([x, np.ones((len(x), 1))]) @ w)[:, 0]
    return sorted({r["evidence"] for r, p in zip(rows, chance, strict=True) if p >= 0.5 and not r["base"]})


def accepted(found: Column, evidence: list[str]) -> Column:
    """The sure spans, and the possible ones with enough evidence."""
    return F.filter(found, lambda s: s["base"] | s["evidence"].isin(evidence))


def mask_text(text: str, evidence: set[str]) -> str:
    """The text with each accepted span replaced by its kind; what overlaps counts as one span."""
    parts, at = [], 0
    for s in spans_of(text):
        if s["base"] or s["evidence"] in evidence:
            if s["start"] >= at:
                parts += [text[at : s["start"]], f"<{s['kind'].upper()}>"]
            at = max(at, s["end"])
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; null texts stay null."""
    evidence = set(fit_span_classifier(find_spans(docs, text, [])))
    name = free_name(docs, "masked")

    def make() -> Callable[[list[str]], list]:
        return lambda texts: [pa.array([mask_text(t, evidence) for t in texts], pa.string())]

    masked = with_text_columns(docs, [StructField(name, StringType())], make, text)
    return masked.withColumn(text, F.when(F.col(f"`{text}`").isNotNull(), F.col(name))).drop(name)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of the fixed patterns and all spans of every document."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "text")
    found = cut_lineage(find_spans(docs, keep=["doc_id"]))
    evidence = fit_span_classifier(found)
    base = F.filter("found", lambda s: s["base"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(base, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(accepted(F.col("found"), evidence)).alias("spans"))
