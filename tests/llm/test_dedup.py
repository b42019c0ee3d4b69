"""Near-duplicates, repeated passages and benchmark leaks against brute-force versions on small, invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from alertflow.llm.decontaminate import contaminated, tiles
from alertflow.llm.simhash import CELL_BLOCK, close_fingerprints, near_duplicates
from alertflow.llm.substring_dedup import part_of, without_repeats

SCHEMA = "doc_id long, text string, id long"  # a further column whose name an operator uses inside


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def _components(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_close_fingerprints_connect_as_all_pairs_do(spark):
    rng = random.Random(2)
    fps = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(150):
        fp = rng.getrandbits(64)
        for _ in range(4):
            fps.add((fp ^ 1 << 63) - (1 << 63))
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                fp ^= 1 << bit
    close = [(a, b) for a in fps for b in fps if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    links = close_fingerprints(spark.createDataFrame([(x,) for x in fps], "fingerprint long")).collect()
    assert _components(links, fps) == _components(close, fps)


def test_a_crowded_cell_loses_no_link(spark):
    # All differ from 0 in their low bits only, so they share the cells of the high bands.
    fps = list(range(3 * CELL_BLOCK))
    links = close_fingerprints(spark.createDataFrame([(x,) for x in fps], "fingerprint long"))
    assert set(_components(links.collect(), fps).values()) == {0}
    assert links.count() < 100 * len(fps)


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    base = _prose(3, 400)
    texts = [base, base.upper(), base + " end", _prose(4, 300), "", None, " \t\n", "One", "one", "two words", base]
    rows = [(10 - i, text, 0) for i, text in enumerate(texts)] + [(10, base, 0), (None, _prose(4, 300), 0)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {i: _fingerprint(text) for i, text, _ in rows if i is not None}
    close = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
    group = _components(close, prints)
    assert sorted((x.doc_id, x.fingerprint, x.component_id) for x in found if x.doc_id is not None) == sorted(
        (i, f"{prints[i]:016x}", group[i]) for i, _, _ in rows if i is not None
    )
    assert [x.component_id for x in found if x.doc_id is None] == [7]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def _without_repeats(rows, length=50):
    first = {}
    for doc, text in sorted(rows):
        for i in range(len(text) - length + 1):
            first.setdefault(text[i : i + length], doc)
    out = []
    for doc, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first[text[i : i + length]] < doc:
                gone[i : i + length] = b"\1" * length
        out.append((doc, len(text), bytes(c for c, x in zip(text, gone) if not x), sum(map(bool, bytes(gone).split(b"\0")))))
    return out


def test_repeated_passages_go_from_later_documents(spark):
    passage, other = _prose(5, 30), "äöü" * 40
    texts = [
        passage, _prose(6, 50) + passage + _prose(7, 9), passage[:49], passage[1:51], "x" * 500, "x" * 70 + "y", other, "ö" + other[3:],
        passage[20:90] + other + passage[:60], "", None, _prose(6, 20), passage, passage[:100] + "!" + passage[100:],
    ]
    rows = [(i * 7 % 17, text, 0) for i, text in enumerate(texts)]
    rows += [(3, _prose(8, 40), 0), (3, _prose(8, 40), 0), (None, passage, 0)]
    found = without_repeats(spark.createDataFrame(rows, SCHEMA), carry=["id"]).collect()
    wanted = _without_repeats([(i, (text or "").encode()) for i, text, _ in rows if i is not None])
    assert sorted((x.doc_id, x.n_bytes, bytes(x.kept), len(x.span_starts)) for x in found if x.doc_id is not None) == sorted(wanted)
    assert [bytes(x.kept).decode() for x in found if x.doc_id is None] == [passage]
    assert {x.carried.id for x in found} == {0}
    whole = without_repeats(spark.createDataFrame(rows, SCHEMA), whole_characters=True).collect()
    assert all(bytes(x.kept).decode() is not None for x in whole)
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("length", [20, 33, 300])
def test_strings_of_any_length_are_found_in_regular_texts(spark, length):
    rng = random.Random(length)
    turns = "a"
    while len(turns) < 2 * length:  # each half is the other one with its letters swapped
        turns += turns.translate(str.maketrans("ab", "ba"))
    texts = [turns, turns[length // 2 :], "ab" * length, "b" + "ab" * length, *("".join(rng.choices(["ab", "aab"], k=length)) for _ in range(60))]
    texts += [rng.choice(texts)[length // 3 :] + rng.choice(texts)[: length + 5] for _ in range(40)]
    found = without_repeats(spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], SCHEMA), length).collect()
    wanted = _without_repeats([(i, text.encode()) for i, text in enumerate(texts)], length)
    assert sorted((x.doc_id, x.n_bytes, bytes(x.kept), len(x.span_starts)) for x in found) == sorted(wanted)


def test_strings_shorter_than_a_bucket_are_refused(spark):
    with pytest.raises(ValueError):
        without_repeats(spark.createDataFrame([], SCHEMA), 19)


def test_ids_with_a_common_factor_spread_over_all_parts():
    found = np.bincount(part_of(np.arange(0, 64_000, 64), 64), minlength=64)
    assert found.min() > 0 and found.max() < 50


def test_reordered_benchmark_items_are_found(spark):
    item = _prose(9, 40).split()
    moved = " ".join([_prose(10, 60), *item[20:], "between", *item[:20], _prose(11, 500)])
    half = " ".join(item[:20]) + _prose(12, 50)
    docs = [(1, moved, 0), (2, half, 0), (3, " ".join(item).upper() + "!", 0), (4, None, 0), (5, "", 0), (3, ", ".join(item), 0), (None, moved, 0)]
    items = [(7, " ".join(item)), (8, "not there"), (9, None), (7, " ".join(item)), (6, f"{item[4]}! {item[5]}")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated(spark.createDataFrame(docs, SCHEMA), bench).collect()
    assert sorted((x.doc_id or 0, x.item_id, x.n_tiles) for x in found) == sorted(
        [(1, 7, 2), (3, 7, 1), (3, 7, 1), (0, 7, 2)] * 2 + [(i, 6, 1) for i in (0, 1, 2, 3, 3)]
    )
    assert contaminated(spark.createDataFrame(docs, SCHEMA), bench.limit(0)).count() == 0
    assert contaminated(spark.createDataFrame([], SCHEMA), bench).count() == 0


def test_tiles_take_the_longest_match_first():
    assert tiles([1, 2, 3, 4, 5, 6, 7], [1, 2, 3, 9, 3, 4, 5, 6, 7], 3) == [(2, 4, 5)]
    assert tiles([1, 1, 1, 1], [1, 1, 1, 1, 1, 1, 1, 1], 2) == [(0, 0, 4)]
