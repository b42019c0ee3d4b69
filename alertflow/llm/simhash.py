"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set, so texts that share most shingles differ in few
bits.  Finding the close fingerprints among all of them is a range join:

1. The 64 bits are cut into 32 segments of two, and a fingerprint is mapped to
   its 32 segment bit counts.  One differing bit changes one count by one at
   most, so the Manhattan distance of two count vectors never exceeds the
   number of differing bits.
2. The counts are cut into bands.  With ``max_distance`` steps to spread over
   ``max_distance + 2`` bands, two bands at least stay equal: each pair of bands spans
   a grid, and close fingerprints share a cell in one of the grids.
3. Inside a cell the Manhattan distance rules pairs out, and the rest are verified bit by bit.

Cells return a spanning forest of their links, never all pairs, and a cell with
many fingerprints is cut into blocks that are compared two by two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertflow.operators.components import connected_components
from alertflow.operators.groups import with_group_value
from alertflow.session import materialize

SEGMENTS = 32
EVEN_BITS = 0x5555555555555555
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
#: Shingles hashed at a time, so a very long text needs little memory.
SLAB = 100_000
#: Fingerprints of one cell that are compared in one block.
CELL_BLOCK = 2_048


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 without a word.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    total, counts = len(words) - size + 1, np.zeros((8, 8), np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, total, SLAB):
        to = min(total, at + SLAB)
        spans = zip(starts[at:to].tolist(), ends[at + size - 1 : to + size - 1].tolist())
        hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in spans]), np.uint8).reshape(-1, 8)
        counts += np.stack([np.bincount(hashes[:, k], minlength=256) for k in range(8)]) @ BITS_OF_BYTE
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """(id, fingerprint) of every row."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(marks, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(mark, f"id {docs.schema[id_col].dataType.simpleString()}, fingerprint long")


def segment_counts(fp: Column) -> Column:
    """The bit counts of the 32 segments, each in unary (00, 01, 11) in its two bits.

    The Manhattan distance of two count vectors is then the number of bits in which they differ.
    """
    next_bit = F.shiftrightunsigned(fp, 1)
    some, both = fp.bitwiseOR(next_bit).bitwiseAND(EVEN_BITS), fp.bitwiseAND(next_bit).bitwiseAND(EVEN_BITS)
    return some.bitwiseOR(F.shiftleft(both, 1))


def grid_masks(max_distance: int) -> list[int]:
    """For each pair of bands, the bits that their segments take, as signed numbers."""
    bands = [sum(3 << (2 * s) for s in part.tolist()) for part in np.array_split(range(SEGMENTS), max_distance + 2)]
    return [((a | b) ^ 1 << 63) - (1 << 63) for a, b in combinations(bands, 2)]


def _unary(fps: np.ndarray) -> np.ndarray:
    even, one = np.uint64(EVEN_BITS), np.uint64(1)
    return ((fps | fps >> one) & even) | ((fps & fps >> one) & even) << one


def forest(cells: np.ndarray, fps: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, root) that join what is close within a cell; ``cells`` is sorted."""
    values, node = np.unique(fps, return_inverse=True)
    counts, root = _unary(fps), np.arange(len(values))
    at, gap = np.arange(len(cells)), 1
    while True:
        at = at[: np.searchsorted(at, len(cells) - gap)]
        at = at[cells[at] == cells[at + gap]]
        if not at.size:
            break
        near = at[root[node[at]] != root[node[at + gap]]]
        near = near[np.bitwise_count(counts[near] ^ counts[near + gap]) <= max_distance]
        near = near[np.bitwise_count(fps[near] ^ fps[near + gap]) <= max_distance]
        for a, b in zip(node[near].tolist(), node[near + gap].tolist()):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while near.size and (root[root] != root).any():
            root = root[root]
        gap += 1
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[linked], values[root[linked]]


def close_fingerprints(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """(a, b) links between the values of the column ``fingerprint`` that differ in ``max_distance`` bits at most.

    The links connect what is connected by close pairs; they aren't all close pairs.
    """
    counts = segment_counts(F.col("fingerprint"))
    keys = [F.xxhash64(F.lit(i), counts.bitwiseAND(mask)) for i, mask in enumerate(grid_masks(max_distance))]
    cells = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("cell"))
    large = cells.groupBy("cell").count().where(F.col("count") > CELL_BLOCK)
    large = large.select("cell", F.ceil(F.col("count") / CELL_BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.xxhash64("cell", F.least(b, own), F.greatest(b, own)))
    blocks = cells.join(large, "cell", "left").select(
        F.explode(F.when(F.col("blocks").isNull(), F.array("cell")).otherwise(pairs)).alias("cell"), "fingerprint"
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(cells: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
            ends = forest(cells, fps.view(np.uint64), max_distance)
            return pa.record_batch([pa.array(x.view(np.int64)) for x in ends], ["a", "b"])

        cells = fps = np.empty(0, np.int64)
        for batch in batches:
            cells, fps = (np.concatenate((x, c.to_numpy())) for x, c in zip((cells, fps), batch.columns))
            whole = np.searchsorted(cells, cells[-1]) if len(cells) else 0  # the last cell may go on
            if whole:
                yield linked(cells[:whole], fps[:whole])
                cells, fps = cells[whole:], fps[whole:]
        yield linked(cells, fps)

    return blocks.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """(id, fingerprint, component_id) of every row: rows are linked when at most ``max_distance`` bits differ.

    ``component_id`` is the smallest id reachable over links.  Null and blank
    texts have fingerprint 0 and link like any other.  Repeated rows stay; a row with a null id gets
    its component's smallest id.  Other columns of ``docs`` are not read.
    """
    marks = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = marks.groupBy("fingerprint").agg(F.min("id").alias("least"))
    components = connected_components(close_fingerprints(distinct.select("fingerprint"), max_distance))
    grouped = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = with_group_value(grouped, "component", "fingerprint", "component_id", F.min("least"), F.min)
    return marks.join(ids.select("fingerprint", "component_id"), "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
