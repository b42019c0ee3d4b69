"""Documents that hold items of a benchmark, also in another order.

Words of the benchmark's vocabulary get numbers, and a document's runs of five such words are joined
with the benchmark's.  Where these seeds could cover enough of an item, greedy string tiling decides:
it marks the longest matches of document and item that don't overlap, again and again, so passages
that were moved about still count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from alertflow.llm.rows import record_batch

#: Lower-cases A-Z and turns ASCII punctuation into spaces.
PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))
#: Bytes of benchmark text that one pass over the documents looks for.
PASS_BYTES = 4 << 20
KR_BASE, KR_MOD = 1_000_003, (1 << 61) - 1


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(PLAIN).split()


def _windows(ids: list[int], marked: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """(Karp-Rabin hash, start) of each window of ``size`` words of which none is marked."""
    drop, value, free = pow(KR_BASE, size, KR_MOD), 0, 0
    for i, (word, taken) in enumerate(zip(ids, marked)):
        if taken:
            value = free = 0
            continue
        value, free = value * KR_BASE + word + 2, free + 1
        if free > size:
            value -= (ids[i - size] + 2) * drop
        value %= KR_MOD
        if free >= size:
            yield value, i - size + 1


def tiles(item: list[int], doc: list[int], least: int) -> list[tuple[int, int, int]]:
    """(start in item, start in document, length) of matches of ``least`` words or more, longest first, without overlap."""
    in_item, in_doc, found = [False] * len(item), [False] * len(doc), []
    while True:
        starts: dict[int, list[int]] = {}
        for value, i in _windows(item, in_item, least):
            starts.setdefault(value, []).append(i)
        matches, longest = [], least
        for value, j in _windows(doc, in_doc, least):
            for i in starts.get(value, ()):
                size = 0
                while i + size < len(item) and j + size < len(doc) and item[i + size] == doc[j + size]:
                    if in_item[i + size] or in_doc[j + size]:
                        break
                    size += 1
                if size >= longest:
                    matches, longest = [*matches, (i, j)] if size == longest else [(i, j)], size
        if not matches:
            return found
        for i, j in matches:
            if not any(in_item[i : i + longest]) and not any(in_doc[j : j + longest]):
                in_item[i : i + longest] = in_doc[j : j + longest] = [True] * longest
                found.append((i, j, longest))


class Benchmark:
    """Items to look for, with their seeds."""

    def __init__(self, items: list[tuple[object, list[bytes]]], seed_words: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items = [(key, np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in text])) for key, text in items]
        self.seed_words = seed_words
        seeds = [self.seeds(ids) for _, ids in self.items]
        self.item = np.repeat(np.arange(len(seeds)), [len(x) for x in seeds])
        self.at = np.concatenate([np.arange(len(x)) for x in seeds])
        order = np.argsort(values := np.concatenate(seeds), kind="stable")
        self.values, self.item, self.at = values[order], self.item[order], self.at[order]
        #: Items that are shorter than a seed, by their number of words and its hash.
        self.short: dict[int, dict[int, list[int]]] = {}
        for n, (_, ids) in enumerate(self.items):
            if len(ids) < seed_words:
                self.short.setdefault(len(ids), {}).setdefault(int(self.seeds(ids, len(ids))[0]), []).append(n)

    def seeds(self, ids: np.ndarray, size: int | None = None) -> np.ndarray:
        """A hash of each run of ``size`` numbers, which is ``seed_words`` by default."""
        size = size or self.seed_words
        value = np.zeros(max(0, len(ids) - size + 1), np.uint64)
        for k in range(size):
            value = value * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + len(value)].astype(np.uint64) + np.uint64(1)
        return value

    def covered(self, text: bytes | None, least: float) -> Iterator[tuple[object, float, int]]:
        """(item, coverage, number of tiles) of the items of which the text covers ``least`` or more."""
        found = words(text)
        ids = np.fromiter(map(self.vocabulary.get, found, repeat(-1)), np.int64, len(found))
        for size, short in self.short.items():
            for value in np.intersect1d(self.seeds(ids, size), np.fromiter(short, np.uint64, len(short))):
                yield from ((self.items[n][0], 1.0, 1) for n in short[int(value)])
        seeds = np.unique(self.seeds(ids))
        low, high = np.searchsorted(self.values, seeds, "left"), np.searchsorted(self.values, seeds, "right")
        hits = np.concatenate([np.arange(a, b) for a, b in zip(low[low < high], high[low < high])] or [np.empty(0, int)])
        for n in np.unique(self.item[hits]):
            key, item = self.items[n]
            at = self.at[hits[self.item[hits] == n]]
            possible = np.zeros(len(item), bool)
            for k in range(self.seed_words):
                possible[at + k] = True
            if possible.sum() >= least * len(item):
                marked = tiles(item.tolist(), ids.tolist(), self.seed_words)
                coverage = sum(size for _, _, size in marked) / len(item)
                if coverage >= least:
                    yield key, coverage, len(marked)


def _passes(benchmark: DataFrame, seed_words: int) -> Iterator[Benchmark]:
    """The benchmark's (key, text) rows in parts of a bounded size."""
    items, held = [], 0
    for key, text in benchmark.toLocalIterator():
        found = words(text and bytes(text))
        if not found:
            continue
        items.append((key, found))
        held += len(text)
        if held > PASS_BYTES:
            yield Benchmark(items, seed_words)
            items, held = [], 0
    if items:
        yield Benchmark(items, seed_words)


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    seed_words: int = 5,
    least_coverage: float = 0.8,
) -> DataFrame:
    """(doc_id, item_id, coverage, n_tiles) where a document covers ``least_coverage`` or more of an item's words.

    Words are compared without case (A-Z) and punctuation.  Items with fewer than ``seed_words``
    words are found where all of them follow each other.  Null and empty texts match nothing.  Repeated documents and items are reported as often as they occur.
    A benchmark of many megabytes is searched in several passes over the documents.
    """
    schema = StructType(
        [
            StructField("doc_id", docs.schema[id_col].dataType),
            StructField("item_id", benchmark.schema[item_col].dataType),
            StructField("coverage", DoubleType()),
            StructField("n_tiles", IntegerType()),
        ]
    )
    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary"))

    def search(part: Benchmark) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [
                    (doc.as_py(), *hit)
                    for doc, text in zip(batch.column(0), batch.column(1))
                    for hit in shared.value.covered(text.as_py(), least_coverage)
                ]
                if found:
                    yield record_batch(list(zip(*found)), schema)

        return rows.mapInArrow(covered, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for part in _passes(benchmark.select(F.col(item_col), F.col(text_col).cast("binary")), seed_words):
        found = found.unionByName(search(part))
    return found
