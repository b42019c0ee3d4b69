"""Removal of byte strings that an earlier document holds already.

Every string of ``length`` bytes that also starts in a document with a smaller id goes.  Sorting the
suffixes of a whole corpus isn't possible on a cluster, but telling which of them share their first
``length`` bytes is, by refining buckets:

1. **Initial buckets.** Positions are put into buckets by the 20 bytes that follow.  Of each string of ``length``
   bytes only the position with the smallest bucket identifier counts, which is the same one wherever the string
   occurs; about one position in sixteen is left.  Buckets with one document are done.
2. **Refinement.** A bucket is sorted by the bucket identifiers of other offsets.  Two identifiers of short strings make
   that of a longer one, which is used in the same way for the next: 20 bytes, 40, and then all 80 that surround a position
   in any string it stands for.  Where a smaller document has the same surroundings, everything in them can go.
3. **Reuse.** What is left are the borders of repeated passages: positions whose bucket holds several
   surroundings.  Only the first document of each has its strings put into buckets of ``length`` bytes, whose identifiers are
   refined from the same short ones.  What holds for it also holds for every later document with the same surroundings.

Identifiers are 64-bit hashes (48 bits of them for the second step), so each task gives a bucket the same one and no global
numbering is needed.  Buckets travel as packed arrays, grouped by hash; each block of documents sends a repeated
surrounding once, so a passage in a third of all documents stays small.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType
from zstandard import compress, decompress

from alertflow.llm.rows import record_batch

#: Bytes of an initial bucket.
GRAM = 20
#: Bytes of text that are worked on at a time.
BLOCK_BYTES = 2 << 20
RANDOM = np.random.default_rng(20)
BYTE_VALUES = RANDOM.integers(1 << 63, size=256, dtype=np.uint64)
#: Factors of a hash; none is 1 more than a multiple of 4, so that strings of a regular pattern keep different identifiers.
ODD = RANDOM.integers(1 << 62, size=8, dtype=np.uint64) * np.uint64(4) + np.uint64(3)
#: A bucket's entries: a key, an identifier of all surroundings and short ones of each side's half, the document, its text's checksum and the place in it.
ENTRY = {"key": "<u4", "refined": "<u8", "sides": "<u2", "doc": "<i8", "crc": "<u4", "at": "<u4"}
PACKED = StructType([StructField("part", IntegerType()), StructField("kind", IntegerType()), *(StructField(x, BinaryType()) for x in ENTRY)])
PLACE = ("doc", "crc", "at")
#: Kinds of entries: all around them can go; or strings must be compared that reach far to the left, or to the right.
COVERED, OPEN_LEFT, OPEN_RIGHT = range(3)
#: The bits of ``sides`` that tell half of the surroundings to the left, and to the right.
LEFT, RIGHT = 0xFF, 0xFF00

Entries = dict[str, np.ndarray]


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((33, ODD[0]), (29, ODD[1])):
        x = (x ^ (x >> np.uint64(shift))) * factor
    return x ^ (x >> np.uint64(32))


def part_of(docs: np.ndarray, parts: int) -> np.ndarray:
    """The part that holds each document, whatever its ids have in common."""
    return (_mixed(docs.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)


def _slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        x = pick(x[:-step], x[step:])
        reach += step
    return x


def initial_buckets(data: np.ndarray) -> np.ndarray:
    """An identifier of the ``GRAM`` bytes at each position, made from those of 1, 2, 4, 8 and 16 bytes."""
    buckets, reach = BYTE_VALUES[data], 1
    for factor in ODD[3:]:
        step = min(reach, GRAM - reach)
        buckets = buckets[:-step] * factor + buckets[step:]
        reach += step
    return buckets


def refined_buckets(buckets: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of the ``length`` bytes at the positions ``at``: those of the first part, refined by those of a later offset."""
    if length == GRAM:
        return _mixed(buckets[at])
    part = max(GRAM, (length + 1) // 2)
    return _mixed(refined_buckets(buckets, at, part) * ODD[2] + refined_buckets(buckets, at + (length - part), part))


def _ranks(buckets: np.ndarray) -> np.ndarray:
    """What positions are chosen by; never 0."""
    return (buckets >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def anchors(buckets: np.ndarray, begin: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """Positions that stand for the strings of ``length`` bytes in the documents from ``begin`` to ``end``."""
    rank, width = _ranks(buckets), length - GRAM + 1
    least = _slide(rank, width, np.minimum)
    edges = np.zeros(len(least) + 1, np.int8)
    long_enough = end - begin >= length
    edges[begin[long_enough]] = 1
    edges[end[long_enough] - length + 1] = -1
    least = np.where(np.cumsum(edges[:-1], dtype=np.int8), least, np.uint32(0))  # not strings that reach out of a document
    margin = np.zeros(width - 1, np.uint32)
    return np.flatnonzero(_slide(np.concatenate((margin, least, margin)), width, np.maximum) == rank)


def _packed(entries: Entries, parts: np.ndarray, kind: int) -> Iterator[tuple]:
    """Rows of PACKED, one for each part.

    Numbers are split into planes of 16 bits, which compress well; what ``entries`` lack is left empty.
    """
    order = np.argsort(parts, kind="stable")
    cuts = np.flatnonzero(np.diff(parts[order])) + 1
    for rows in np.split(order, cuts) if len(order) else ():
        planes = {name: compress(np.ascontiguousarray(x[rows]).view("<u2").reshape(len(rows), -1).T.tobytes(), 1) for name, x in entries.items()}
        yield int(parts[rows[0]]), kind, *(planes.get(name, b"") for name in ENTRY)


def _unpacked(rows: list[tuple], names: Sequence[str]) -> Entries:
    def values(column: int, kind: str) -> np.ndarray:
        width = np.dtype(kind).itemsize // 2
        planes = [np.frombuffer(decompress(row[column]), "<u2").reshape(width, -1).T for row in rows]
        return np.ascontiguousarray(np.concatenate([np.empty((0, width), "<u2"), *planes])).view(kind).ravel()

    return {name: values(i, kind) for i, (name, kind) in enumerate(ENTRY.items(), 2) if name in names}


def _take(entries: Entries, rows: np.ndarray) -> Entries:
    return {name: x[rows] for name, x in entries.items()}


def _place(entries: Entries) -> Entries:
    return {name: entries[name] for name in PLACE}


def _first_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins in any of the sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in columns])
    return np.flatnonzero(new)


def _least_doc(entries: Entries, starts: np.ndarray) -> np.ndarray:
    """For each entry, the smallest document in its run."""
    sizes = np.diff(np.append(starts, len(entries["doc"])))
    return np.repeat(np.minimum.reduceat(entries["doc"], starts), sizes) if len(starts) else entries["doc"]


def _repeats(docs: list[tuple[int, bytes]], length: int, parts: int) -> Iterator[tuple]:
    """Initial buckets of a block of documents."""
    gap = bytes(length)  # so that surroundings never reach into another document
    buckets = initial_buckets(np.frombuffer(gap + b"".join(text + gap for _, text in docs), np.uint8))
    sizes = np.array([len(text) for _, text in docs], np.int64)
    ends = np.cumsum(sizes + length)
    at = anchors(buckets, ends - sizes, ends, length)
    if not at.size:
        return
    doc = np.searchsorted(ends, at, "right")
    begin, around = (ends - sizes)[doc], length - GRAM
    left, right = np.minimum(at - begin, around), np.minimum(ends[doc] - at, length)
    keys = refined_buckets(buckets, at, GRAM)
    refined = refined_buckets(buckets, at - around, around + length) + (left * length + right).astype(np.uint64) * ODD[-1]
    half = around // 2
    left_half = refined_buckets(buckets, at - half, half + GRAM)
    right_half = refined_buckets(buckets, at, length - half)
    entries = {
        "key": (keys >> np.uint64(32)).astype("<u4"),
        "refined": refined >> np.uint64(16),
        "sides": (left_half & LEFT | right_half & RIGHT).astype("<u2"),
        "doc": np.array([x for x, _ in docs], "<i8")[doc],
        "crc": np.array([zlib.crc32(text) for _, text in docs], "<u4")[doc],
        "at": (at - begin).astype("<u4"),
    }
    keys = (keys % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((entries["refined"], entries["key"]))
    ordered = _take(entries, order)
    later = np.zeros(len(at), bool)
    later[order] = ordered["doc"] > _least_doc(ordered, _first_of_runs(ordered["key"], ordered["refined"]))
    yield from _packed(_take(entries, ~later), keys[~later], OPEN_LEFT)
    yield from _packed(_take(_place(entries), later), part_of(entries["doc"][later], parts), COVERED)


def _shared(key: np.ndarray, beside: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """If each entry has another document's beside it, among those with equal ``key`` and ``beside``."""
    order = np.lexsort((doc, beside, key))
    starts, doc = _first_of_runs(key[order], beside[order]), doc[order]
    ends = np.append(starts[1:], len(order)).astype(int)
    shared = np.zeros(len(order), bool)
    shared[order] = np.repeat(doc[starts] != doc[ends - 1], ends - starts) if len(order) else False
    return shared


def _refined(bucket: Entries) -> tuple[Entries, Entries, Entries]:
    """Entries by kind: those whose surroundings an earlier document has, and those that need strings compared.

    A string reaches over half of the surroundings to the left or else to the right of its bucket's bytes.  So
    it is only compared if the half on that side is found in another document, too.
    """
    bucket = _take(bucket, _shared(bucket["key"], bucket["key"], bucket["doc"]))
    bucket = _take(bucket, np.lexsort((bucket["refined"], bucket["key"])))
    by_key, by_both = _first_of_runs(bucket["key"]), _first_of_runs(bucket["key"], bucket["refined"])
    later = bucket["doc"] > _least_doc(bucket, by_both)
    several = np.diff(np.append(np.searchsorted(by_both, by_key), len(by_both))) > 1
    first = np.repeat(several, np.diff(np.append(by_key, len(later)))) & ~later
    left, right = (_shared(bucket["key"], bucket["sides"] & side, bucket["doc"]) for side in (LEFT, RIGHT))
    return tuple(_take(_place(bucket), rows) for rows in (later, first & left, first & right))


def _strings(text: bytes, left: np.ndarray, right: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, identifier) of the strings of ``length`` bytes that the positions stand for, on either side."""
    buckets = initial_buckets(np.frombuffer(text, np.uint8))
    rank = _ranks(buckets)
    least = _slide(rank, length - GRAM + 1, np.minimum)
    half, found = (length - GRAM) // 2, []
    for at, reach in ((left, np.arange(half, length - GRAM + 1)), (right, np.arange(half))):
        at = at.astype(np.int64)[:, None]
        starts = at - reach
        inside = (starts >= 0) & (starts <= len(text) - length)
        found.append(starts[inside & (least[np.where(inside, starts, 0)] == rank[at])])
    starts = np.unique(np.concatenate(found))
    return starts, refined_buckets(buckets, starts, length)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """(part, its rows) of batches that are sorted by part."""
    part, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[0] != part and rows:
                yield part, rows
                rows = []
            part = row[0]
            rows.append(row)
    if rows:
        yield part, rows


def without_repeats(
    docs: DataFrame,
    length: int = 50,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_bytes, kept, span_starts, span_ends) of every row.

    ``kept`` are the bytes that no removed string covers; the spans are the removed runs, as offsets into the text's
    UTF-8 bytes.  Strings are judged on the input, and never cross documents.  ``whole_characters`` shrinks spans
    that would cut a character.  Null texts are empty.  Rows that share an id don't remove from each other, and
    rows with a null id neither lose text nor take it from others.  Ids are whole numbers; other columns aren't read.
    ``length`` is 20 or more.
    """
    if length < GRAM:
        raise ValueError(f"strings must have at least {GRAM} bytes, not {length}")
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"), (F.struct(*carry) if carry else F.struct(F.lit(0))).alias("carried"))

    def initial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0
        for batch in batches:
            for doc, text in zip(*batch.columns):
                block.append((doc.as_py(), text.as_py()))
                held += len(block[-1][1])
                if held >= BLOCK_BYTES:
                    yield record_batch(list(zip(*_repeats(block, length, parts))) or [[]] * len(PACKED), PACKED)
                    block, held = [], 0
        yield record_batch(list(zip(*_repeats(block, length, parts))) or [[]] * len(PACKED), PACKED)

    def covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in _runs(batches):
            passed_on = _unpacked([x for x in group if x[1] == COVERED], PLACE)
            later = _refined(_unpacked([x for x in group if x[1] != COVERED], ENTRY))[COVERED]
            places = {name: np.concatenate((later[name], passed_on[name])) for name in PLACE}
            if len(places["doc"]):
                yield record_batch(list(zip(*_packed(places, part_of(places["doc"], parts), COVERED))), PACKED)

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in _runs(batches):
            refined = _refined(_unpacked([x for x in group if x[1] != COVERED], ENTRY))
            known = [x for kind in (OPEN_LEFT, OPEN_RIGHT) for x in _packed(refined[kind], part_of(refined[kind]["doc"], parts), kind)]
            if known:
                yield record_batch(list(zip(*known)), PACKED)

    def by_part(df: DataFrame) -> DataFrame:
        return df.repartition("part").sortWithinPartitions("part")

    buckets = rows.where("doc IS NOT NULL").select("doc", "text").mapInArrow(initial, PACKED)
    buckets = by_part(buckets)

    def smaller(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([compress(x.as_py(), 1) for x in batch["text"]], pa.binary())
            docs = batch["doc"].fill_null(0).to_numpy(zero_copy_only=False)
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
            yield batch.append_column("part", pa.array(part_of(docs, parts)))

    # The texts are shuffled once and read twice: the two joins below begin alike.
    texts = rows.mapInArrow(smaller, StructType([*rows.schema, StructField("part", IntegerType())]))

    def by_text(found: pa.Table, kind: int) -> dict[tuple[int, int], np.ndarray]:
        """Places in each text, by its id and checksum."""
        entries = _unpacked([x for x in zip(*(c.to_pylist() for c in found.columns)) if x[1] == kind], PLACE)
        order = np.lexsort((entries["crc"], entries["doc"]))
        doc, crc, at = (entries[x][order] for x in ("doc", "crc", "at"))
        starts = _first_of_runs(doc, crc)
        return {(int(doc[i]), int(crc[i])): x for i, x in zip(starts, np.split(at, starts[1:]))} if len(at) else {}

    def compare(texts: pa.Table, found: pa.Table) -> pa.Table:
        """The strings at open positions, for the buckets by all their bytes."""
        left, right = by_text(found, OPEN_LEFT), by_text(found, OPEN_RIGHT)
        packed, none = [], np.empty(0, np.int64)
        for doc, text in zip(texts["doc"], texts["text"]) if left or right else ():
            doc, text = doc.as_py(), decompress(text.as_py())
            key = doc, crc = doc, zlib.crc32(text)
            if key in left or key in right:
                starts, ids = _strings(text, left.get(key, none), right.get(key, none), length)
                n = len(starts)
                places = np.full(n, doc, "<i8"), np.full(n, crc, "<u4"), starts.astype("<u4")
                packed.append(dict(zip(("refined", *PLACE), (ids, *places))))
        if not packed:
            return pa.Table.from_batches([record_batch([[]] * len(PACKED), PACKED)])
        strings = {name: np.concatenate([x[name] for x in packed]) for name in packed[0]}
        buckets = (strings["refined"] % np.uint64(parts)).astype(np.int64)
        return pa.Table.from_batches([record_batch(list(zip(*_packed(strings, buckets, OPEN_LEFT))), PACKED)])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in _runs(batches):
            entries = _unpacked(group, ("refined", *PLACE))
            entries = _take(entries, np.argsort(entries["refined"], kind="stable"))
            later = _take(entries, entries["doc"] > _least_doc(entries, _first_of_runs(entries["refined"])))
            if len(later["doc"]):
                yield record_batch(list(zip(*_packed(_place(later), part_of(later["doc"], parts), OPEN_LEFT))), PACKED)

    cut = StructType.fromDDL("doc_id long, n_bytes long, kept binary, span_starts array<long>, span_ends array<long>")
    cut_and_carried = StructType([*cut, rows.schema["carried"]])

    def remove(texts: pa.Table, found: pa.Table) -> pa.Table:
        whole, single = by_text(found, COVERED), by_text(found, OPEN_LEFT)
        done, none = [], np.empty(0, np.int64)
        for doc, text in zip(texts["doc"], texts["text"]):
            doc, text = doc.as_py(), decompress(text.as_py())
            key = doc, zlib.crc32(text)
            at, start = (x.get(key, none).astype(np.int64) for x in (whole, single))
            depth = np.zeros(len(text) + 1, np.int32)
            np.add.at(depth, np.concatenate((np.maximum(at - length + GRAM, 0), start)), 1)
            np.add.at(depth, np.concatenate((np.minimum(at + length, len(text)), start + length)), -1)
            edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
            begin, end = edges[::2], edges[1::2]
            if whole_characters and len(edges):
                heads = np.append(np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80), len(text))
                begin, end = heads[np.searchsorted(heads, begin)], heads[np.searchsorted(heads, end, "right") - 1]
                begin, end = begin[begin < end], end[begin < end]
            kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(text)]))
            done.append((doc, len(text), kept, begin, end))
        out = pa.Table.from_batches([record_batch(list(zip(*done)) or [[]] * len(cut), cut)])
        return out.append_column("carried", texts["carried"])

    by_text_part = texts.groupBy("part")
    strings = by_text_part.cogroup(buckets.mapInArrow(opened, PACKED).groupBy("part")).applyInArrow(compare, PACKED)
    settled = by_part(strings).mapInArrow(settle, PACKED)
    removed = buckets.mapInArrow(covered, PACKED).unionByName(settled)
    return by_text_part.cogroup(removed.groupBy("part")).applyInArrow(remove, cut_and_carried).withColumnRenamed("doc_id", id_col)
