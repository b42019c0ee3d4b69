"""Documents packed into fixed-length rows of token ids.

Each document becomes its ids and an end id.  Documents longer than a row are cut into pieces, and
the pieces are packed by best-fit decreasing: longest first, each into the fullest row that still
has room.  A segment tree over the rooms finds that row.  Packing works on blocks of a few million
tokens, so tasks hold little, nothing is shuffled and a lost task is simply repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from alertflow.llm.rows import record_batch
from alertflow.llm.tokens import default_rank_file, encode

#: The id after each document and in the unused end of a row; the vocabulary leaves it free.
END_ID = 50_256
#: Tokens packed together.
BLOCK_TOKENS = 4_000_000


class Rooms:
    """Open rows by the room left in them; finds the smallest room of at least a given size."""

    def __init__(self, capacity: int):
        self.base = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.base)
        self.rows: list[list[int]] = [[] for _ in range(self.base)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.base
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """(room, row) of the tightest row that holds ``size``, removed; None if no row does."""
        node = size + self.base
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):  # up, until a larger room lies to the right
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.base:
                node = 2 * node + (not self.filled[2 * node])
        room = node - self.base
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node >>= 1
                self.filled[node] = 0
        return room, row


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``sizes`` (each 1 to ``capacity``) by row, packed by best-fit decreasing."""
    rooms, rows = Rooms(capacity), []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, row = rooms.take(sizes[item]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        if room > sizes[item]:
            rooms.add(room - sizes[item], row)
    return rows


def pack(
    docs: DataFrame, length: int = 4_096, id_col: str = "doc_id", text_col: str = "text", rank_file: str | None = None
) -> DataFrame:
    """One row of ``length`` token ids for each packed sequence.

    * ``input_ids``, ``position_ids``: ``length`` little-endian 16-bit numbers each; positions restart
      at 0 with each piece, and the unused end of a row holds the end id at positions that restart too.
    * ``cu_seqlens``: where pieces begin and the last one ends, as attention kernels for variable lengths take it.
    * ``doc_ids``, ``doc_offsets``: each piece's document and its first token's place in it.

    The ids of a document's pieces, in order of their offsets, are its whole text and one end id.  A null or
    empty text is the end id alone.  Repeated rows are packed as often as they occur, null ids are kept,
    an empty table gives no row, and other columns aren't read.
    """
    if not 0 < length <= 65_536:
        raise ValueError("length must be 1 to 65536")
    rank_file = rank_file or default_rank_file()
    schema = StructType(
        [
            StructField("doc_ids", ArrayType(docs.schema[id_col].dataType)),
            StructField("doc_offsets", ArrayType(LongType())),
            StructField("cu_seqlens", ArrayType(IntegerType())),
            StructField("input_ids", BinaryType()),
            StructField("position_ids", BinaryType()),
        ]
    )

    def packed(pieces: list[tuple[object, int, np.ndarray]]) -> pa.RecordBatch:
        rows = []
        for members in best_fit([len(ids) for _, _, ids in pieces], length):
            parts = [pieces[i] for i in members]
            ends = np.cumsum([0, *(len(ids) for _, _, ids in parts)])
            ids = np.full(length, END_ID, "<u2")
            ids[: ends[-1]] = np.concatenate([x for _, _, x in parts])
            starts = np.zeros(length, np.int64)
            starts[ends[ends < length]] = ends[ends < length]
            positions = (np.arange(length) - np.maximum.accumulate(starts)).astype("<u2")
            rows.append(([d for d, _, _ in parts], [at for _, at, _ in parts], ends, ids.tobytes(), positions.tobytes()))
        return record_batch(list(zip(*rows)), schema)

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encode(text.as_py(), rank_file), END_ID).astype(np.uint16)
                pieces += [(doc.as_py(), at, ids[at : at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield packed(pieces)
                    pieces, held = [], 0
        if pieces:
            yield packed(pieces)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(packs, schema)


def matrix(rows: list[bytes]) -> np.ndarray:
    """``input_ids`` or ``position_ids`` of several rows as one matrix."""
    return np.frombuffer(b"".join(rows), "<u2").reshape(len(rows), -1)
