"""The source audit against a term-by-term version, on small rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from citywx.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, word string"


def plain_audit(rows: list[tuple], min_documents: int, top: int) -> set[tuple]:
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    out = set()
    for lang in holders:
        kept = {t for t, n in holders[lang].items() if n >= min_documents}
        groups = {s: {t: c[t] for t in kept} for (x, s), c in counts.items() if x == lang}

        def shares(by_term):
            size = sum(by_term.values()) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (n + 2) // size for t, n in by_term.items()}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        whole = shares({t: sum(g[t] for g in groups.values()) for t in kept})
        for source, own in groups.items():
            p = shares(own)
            pairs = [(sum(gap(p[t], q[t]) for t in kept), item) for item, q in ((i, shares(g)) for i, g in groups.items()) if item != source]
            marks = [(gap(p[t], whole[t]), t) for t in kept if own[t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", marks, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("min_documents", [1, 3, 1000])
def test_equals_the_term_by_term_version(spark, min_documents):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("The", "é", "x", "日本", "of") for b in "abcdefghijklmnopqrstuvwxyzäß"]
    rows = [(" ".join(rng.choices(words[: rng.randint(1, len(words))], k=rng.randint(0, 60))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "ä", "", None, "z9"])) for _ in range(150)]
    # Empty texts, a lone source, a source without terms, a very frequent term and an exactly repeated row.
    rows += [(None, "en", "silent"), ("1 2 3", "fr", "lone"), ("the " * 50_000, "en", "a"), rows[0], rows[0], ("a\u0085b a_b", "en", "b")]
    docs = spark.createDataFrame([(i, *r, "own", "own") for i, r in enumerate(rows)], SCHEMA).repartition(5)
    found = divergence.source_audit(docs, min_documents, top=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(set(result))
    assert set(result) == plain_audit(rows, min_documents, top=4)


def test_no_documents(spark):
    assert divergence.source_audit(spark.createDataFrame([], SCHEMA)).count() == 0
