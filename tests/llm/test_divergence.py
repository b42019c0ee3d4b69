"""Divergence of sources against a plain count with Python's whole numbers, on small, invented texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from alertflow.llm import divergence
from alertflow.llm.divergence import divergences, fold, probability

SCHEMA = "lang string, source string, text string, term string"  # a further column whose name the operator uses inside


def _plain(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    groups = sorted({(lang or "", source or "") for lang, source, _, _ in rows})
    for lang, source, text, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = []
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= least]
        mine = [s for x, s in groups if x == lang]

        def p(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counter[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, whole = p(counts[lang, source]), p(sum((counts[lang, s] for s in mine), Counter()))
        pairs = [(s, sum(abs(own[t] - q) for t, q in p(counts[lang, s]).items())) for s in mine if s != source]
        terms = [(t, own[t] - whole[t]) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(items[:limit])]
    return sorted(out)


def test_divergences_equal_a_plain_count(spark):
    rng = np.random.default_rng(1)
    words = ["the", "The", "été", "ÉTÉ", "a1b", "x_y", "日本", "naïve", "end.", "co-op", "\x00z", "q" * 300]
    rows = []
    for i in range(120):
        chosen = rng.choice(words[: 6 + i % 7], size=int(rng.integers(0, 30)))
        rows.append((["en", "fr", None, ""][i % 4], ["a", "b", "ü", None][i * 7 % 13 % 4], " ".join(chosen), "x"))
    rows += [rows[5], rows[5], ("de", "a", None, "x"), ("de", "b", "once only", "x"), ("xx", "a", "", "x")]
    for least, top in ((10, 3), (1, 50)):
        found = divergences(spark.createDataFrame(rows, SCHEMA), least, top)
        assert sorted(tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect()) == _plain(rows, least, top)
    assert divergences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stripes_that_are_handed_on_early_add_up(monkeypatch):
    docs = pa.record_batch([["en"] * 9, ["a", "b", "c"] * 3, ["one two two", "two three", "one"] * 3], ["lang", "source", "text"])
    whole = [r for b in fold([docs]) for r in b.to_pylist()]
    monkeypatch.setattr(divergence, "HELD_COUNTS", 2)
    parts = [r for b in fold([docs]) for r in b.to_pylist()]
    assert len(parts) > len(whole)
    for rows in (whole, parts):
        sums = Counter()
        for r in rows:
            sums[r["term"]] += r["documents"]
            sums.update({(r["term"], s): n for s, n in zip(r["sources"], r["counts"])})
        assert sums == {"one": 6, ("one", "a"): 3, ("one", "c"): 3, "two": 6, ("two", "a"): 6, ("two", "b"): 3, "three": 3, ("three", "b"): 3}


def test_probabilities_are_exact_for_large_counts():
    for count, total in ((0, 5), (10**14, 9 * 10**14 + 7), (123_456_789_012, 987_654_321_098_765)):
        found = probability(np.array([count], np.int64), np.array([total], np.int64))
        assert found.tolist() == [1 + 10**9 * (count + 5) // total]
