"""How the sources of a language differ in their words.

Tasks fold whole documents into stripes: for each term of a language, the number of documents that have it and
its occurrences by source.  A task that holds many stripes hands them on and begins anew; stripes of one term are then
merged, and the merged ones give the divergences without another look at the text.  All arithmetic is on
whole numbers, so a result doesn't depend on the order of additions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from alertflow.llm.rows import record_batch
from alertflow.session import materialize

#: Lower-cases A-Z and turns all other ASCII characters but a-z into spaces; bytes beyond ASCII stay.
TERM_BYTES = bytes(c if c > 127 or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32 for c in range(256))
#: Counts by source that a task holds before it hands its stripes on.
HELD_COUNTS = 1_000_000
#: Merged stripes that are turned into divergences at a time.
SLAB = 2_048
#: Probabilities are whole numbers of billionths.
UNIT_STEPS = 3
SMOOTHING = 5
STRIPE = StructType().add("lang", "string").add("term", "string").add("documents", "long")
STRIPE = STRIPE.add("sources", ArrayType(StringType())).add("counts", ArrayType(LongType()))
PART = StructType().add("lang", "string").add("source", "string").add("part", "string").add("item", "string").add("value", "long")


def terms(text: str | None) -> list[bytes]:
    """The text's runs of letters and characters beyond ASCII, A-Z in lower case, as UTF-8."""
    return (text or "").encode().translate(TERM_BYTES).split()


def stripes(lang: str, documents: Counter, by_source: dict[str, Counter]) -> pa.RecordBatch:
    """The stripes of a language's terms, from their documents and their occurrences in each source."""
    places = dict(zip(documents, range(len(documents))))
    at = np.concatenate([np.fromiter(map(places.__getitem__, c), np.int32, len(c)) for c in by_source.values()])
    counts = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in by_source.values()])
    source = np.repeat(np.arange(len(by_source)), [len(c) for c in by_source.values()])
    order, ends = np.argsort(at, kind="stable"), np.cumsum(np.bincount(at, minlength=len(documents)))
    offsets = pa.array(np.append(0, ends).astype(np.int32))
    columns = [
        pa.array([lang]).take(pa.array(np.zeros(len(documents), np.int32))),
        pa.array(documents.keys(), pa.binary()).cast(pa.string()),
        pa.array(documents.values(), pa.int64()),
        pa.ListArray.from_arrays(offsets, pa.array(by_source.keys(), pa.string()).take(pa.array(source[order]))),
        pa.ListArray.from_arrays(offsets, pa.array(counts[order])),
    ]
    return pa.record_batch(columns, STRIPE.names)


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of documents (lang, source, text)."""
    documents: dict[str, Counter] = {}
    by_source: dict[str, dict[str, Counter]] = {}
    held = 0

    def handed_on() -> Iterator[pa.RecordBatch]:
        yield from (stripes(lang, found, by_source[lang]) for lang, found in documents.items())
        documents.clear()
        by_source.clear()

    for batch in batches:
        for lang, source, text in zip(*batch.columns):
            lang, found = lang.as_py(), terms(text.as_py())
            counts = by_source.setdefault(lang, {}).setdefault(source.as_py(), Counter())
            held -= len(counts)
            counts.update(found)
            held += len(counts)
            documents.setdefault(lang, Counter()).update(set(found))
            if held >= HELD_COUNTS:
                yield from handed_on()
                held = 0
    yield from handed_on()


def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the stripes of each term; they arrive sorted by term."""

    def rows(merged: list[tuple[str, str, int, Counter]]) -> pa.RecordBatch:
        return record_batch(list(zip(*((*row[:3], list(row[3]), list(row[3].values())) for row in merged))), STRIPE)

    key, documents, by_source = None, 0, Counter()
    for batch in batches:
        done = []
        for lang, term, n, sources, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if (lang, term) != key:
                if key:
                    done.append((*key, documents, by_source))
                key, documents, by_source = (lang, term), 0, Counter()
            documents += n
            for source, count in zip(sources, counts):
                by_source[source] += count
        if done:
            yield rows(done)
    if key:
        yield rows([(*key, documents, by_source)])


def probability(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """One plus the whole billionths in (count + 5) / total, by long division in steps of a thousand.

    Exact for totals up to 9e15.
    """
    rest, whole = counts + SMOOTHING, np.zeros(np.broadcast(counts, total).shape, np.int64)
    for _ in range(UNIT_STEPS):
        rest = rest * 1000
        whole = whole * 1000 + rest // total
        rest = rest % total
    return whole + 1


class Divergence:
    """Sums over the stripes of one language."""

    def __init__(self, sources: list[str], totals: list[int], n_terms: int, top: int):
        self.at = {source: i for i, source in enumerate(sources)}
        self.totals = np.array(totals, np.int64) + SMOOTHING * n_terms
        self.lang_total = np.int64(sum(totals) + SMOOTHING * n_terms)
        self.apart = np.zeros((len(sources), len(sources)), np.int64)
        self.top, self.typical = top, [[] for _ in sources]

    def add(self, rows: list[tuple[str, list[str], list[int]]]) -> None:
        counts = np.zeros((len(rows), len(self.at)), np.int64)
        for row, (_, sources, found) in zip(counts, rows):
            row[[self.at[s] for s in sources]] = found
        p = probability(counts, self.totals)
        for i in range(len(self.at)):
            self.apart[i] += np.abs(p - p[:, i, None]).sum(0)
        above = np.where(counts > 0, p - probability(counts.sum(1), self.lang_total)[:, None], 0)
        for i, best in enumerate(self.typical):
            best += [(-int(above[row, i]), rows[row][0].encode()) for row in np.flatnonzero(above[:, i] > 0)]
            best.sort()
            del best[self.top :]

    def rows(self, lang: str) -> Iterator[tuple]:
        for source, i in self.at.items():
            yield from ((lang, source, "pair", other, int(self.apart[i, j])) for other, j in self.at.items() if i != j)
            yield from ((lang, source, "term", term.decode(), -value) for value, term in self.typical[i])


def divergences(
    docs: DataFrame,
    least_documents: int = 30,
    top_terms: int = 50,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    A language's vocabulary are the terms that ``least_documents`` of its documents have.  Each term has a smoothed
    probability, in billionths, in each source and in the whole language.

    * part ``pair``: how far the source is from each other source of its language, as the sum of absolute differences over the vocabulary;
    * part ``term``: the ``top_terms`` terms that are most above the language's probability in the source.

    Null languages, sources and texts are empty ones.  A source without terms still has its pairs; a language without a
    vocabulary has pairs of value 0.  Repeated rows count as often as they occur, other columns aren't read, and an empty
    table gives no row.  The totals of all sources, which every task gets, number no more than the square root of the
    result's pairs times the number of languages.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(a) for c, a in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    by_term = Window.partitionBy("lang", "term")
    folded = rows.mapInArrow(fold, STRIPE).withColumn("in_all", F.sum("documents").over(by_term))
    # Most terms are rare and go before their stripes are merged.
    frequent = folded.where(F.col("in_all") >= least_documents).drop("in_all").sortWithinPartitions("lang", "term")
    kept = materialize(frequent.mapInArrow(merge, STRIPE))

    groups = materialize(rows.groupBy("lang", "source").agg(F.lit(0).cast("long").alias("total")))
    counted = kept.select("lang", F.explode(F.map_from_arrays("sources", "counts")).alias("source", "total"))
    totals: dict[str, dict[str, int]] = {}
    for lang, source, total in groups.unionByName(counted).groupBy("lang", "source").agg(F.sum("total")).toLocalIterator():
        totals.setdefault(lang, {})[source] = total
    n_terms = {lang: n for lang, n in kept.groupBy("lang").count().toLocalIterator()}

    def diverge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Divergence] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, SLAB):
                by_lang: dict[str, list] = {}
                for lang, term, _, sources, counts in zip(*(c.to_pylist() for c in batch.slice(at, SLAB).columns)):
                    by_lang.setdefault(lang, []).append((term, sources, counts))
                for lang, merged in by_lang.items():
                    if lang not in found:
                        found[lang] = Divergence(list(totals[lang]), list(totals[lang].values()), n_terms[lang], top_terms)
                    found[lang].add(merged)
        for lang, sums in found.items():
            yield record_batch(list(zip(*sums.rows(lang))) or [[]] * len(PART), PART)

    other = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(other, "lang").where(F.col("source") != F.col("item"))
    none = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.col("total").alias("value"))
    parts = kept.mapInArrow(diverge, PART).unionByName(none).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return parts.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
