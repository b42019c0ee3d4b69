"""Byte-pair encoding that encodes shared passages once, and decoding.

Texts are cut where a rolling hash of the last bytes has a given value, so equal passages are cut into equal chunks
wherever they stand.  A task encodes each chunk once and reuses its ids for all other documents.  Ids next to a cut
may be wrong, as a word may go on beyond it.  So each join is repaired: the text around it is encoded again,
from the last place before it to the first place after it where no word can go on.  There the encodings agree
exactly, whatever stands further away; a chunk without such a place is encoded again as a whole.

Nothing is shuffled, so a chunk that several tasks meet is encoded once in each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from alertflow.llm.rows import record_batch
from alertflow.llm.tokens import default_rank_file, encoding

#: The text that stands for the end of a document, and its id; no other text has a meaning of its own.
END_TEXT, END_ID = "<|endoftext|>", 50_256
#: Bytes that the rolling hash covers (a power of two), mean distance of cuts, and the least.
HASHED, MEAN_CHUNK, LEAST_CHUNK = 16, 1_024, 256
BYTE_VALUES = np.random.default_rng(12).integers(1 << 32, size=256, dtype=np.uint32)
#: Bytes of chunks whose ids a task remembers.
REMEMBERED = 24 << 20
#: Rows that leave a task at a time.
SLAB = 256


def cuts(data: bytes) -> list[int]:
    """Where the text's chunks begin and the last one ends; never within a character."""
    rolling = BYTE_VALUES[np.frombuffer(data, np.uint8)]
    reach = 1
    while reach < HASHED:
        rolling = rolling[:-reach] * np.uint32(2 * reach + 0x9E3779B1) + rolling[reach:]
        reach *= 2
    at = np.flatnonzero((rolling >> np.uint32(8)) % np.uint32(MEAN_CHUNK) == 0) + HASHED
    found = [0]
    for cut in at.tolist():
        if cut - found[-1] >= LEAST_CHUNK and cut < len(data) and data[cut] & 0xC0 != 0x80:
            found.append(cut)
    return [*found, len(data)]


def _character(token: bytes, last: bool) -> str:
    """The token's first or last character; empty if the token cuts it."""
    try:
        return token.decode()[-1 if last else 0]
    except (UnicodeDecodeError, IndexError):
        return ""


class Encoder:
    """A vocabulary, and the chunks encoded with it so far."""

    def __init__(self, rank_file: str):
        plain = encoding(rank_file)
        ranks = {plain.decode_single_token_bytes(i): i for i in range(plain.n_vocab)}
        self.encoding = tiktoken.Encoding(
            "with end", pat_str=plain._pat_str, mergeable_ranks=ranks, special_tokens={END_TEXT: END_ID}
        )
        tokens = [self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.n_vocab)]
        #: A run of letters always ends before another character.  The end text holds one such place, before its second bar.
        self.ends_word = np.array([_character(x, True).isalpha() for x in tokens])
        self.begins_other = np.array([_character(x, False) not in ("", "|") and not _character(x, False).isalpha() for x in tokens])
        self.ends_word[END_ID] = self.begins_other[END_ID] = False
        self.known: dict[bytes, np.ndarray] = {}
        self.held = 0

    def ids(self, text: bytes) -> np.ndarray:
        return np.array(self.encoding.encode(text.decode(), allowed_special="all"), np.int32)

    def chunk(self, text: bytes) -> np.ndarray:
        """The ids of a chunk on its own, encoded when it is first seen."""
        found = self.known.get(text)
        if found is None:
            if self.held > REMEMBERED:
                self.known, self.held = {}, 0
            found = self.known[text] = self.ids(text).astype(np.uint16)
            self.held += len(text)
        return found

    def certain(self, ids: np.ndarray) -> np.ndarray:
        """Places between ids where the text before has no bearing on the ids after, nor the other way round."""
        return np.flatnonzero(self.ends_word[ids[:-1]] & self.begins_other[ids[1:]]) + 1

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of the whole text."""
        data = (text or "").encode()
        if len(data) < 2 * LEAST_CHUNK:
            return self.ids(data)
        edges, done, pending = cuts(data), [], b""
        for start, end in zip(edges, edges[1:]):
            ids = self.chunk(data[start:end])
            places = self.certain(ids)
            if start:
                if not places.size:
                    pending += data[start:end]
                    continue
                # Repair the join: all between the places on either side is encoded anew.
                done.append(self.ids(pending + self.decode(ids[: places[0]])))
            elif not places.size:
                pending = data[:end]
                continue
            done.append(ids[places[0] if start else 0 : places[-1]])
            pending = self.decode(ids[places[-1] :])
        return np.concatenate([*done, self.ids(pending)])

    def decode(self, ids: np.ndarray) -> bytes:
        return self.encoding.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def encoder(rank_file: str) -> Encoder:
    """One for each Python worker, so that later tasks reuse what earlier ones encoded."""
    return Encoder(rank_file)


def _slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The columns' values, a few rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLAB):
            yield [c.to_pylist() for c in batch.slice(at, SLAB).columns]


def encode_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_file: str | None = None
) -> DataFrame:
    """(doc_id, input_ids) of every row, as little-endian 32-bit ids of the whole text.

    The end text within a text gives its id.  Null and empty texts have no ids.  Repeated rows and null ids stay, and other
    columns aren't read.
    """
    rank_file = rank_file or default_rank_file()
    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType), StructField("input_ids", BinaryType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(rank_file)
        for keys, texts in _slabs(batches):
            yield record_batch([keys, [own.encode(x).astype("<i4").tobytes() for x in texts]], schema)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encoded, schema).withColumnRenamed("doc_id", id_col)


def decode_documents(encoded: DataFrame, id_col: str = "doc_id", rank_file: str | None = None) -> DataFrame:
    """(doc_id, text) of rows of :func:`encode_documents`; bytes that are no characters become U+FFFD."""
    rank_file = rank_file or default_rank_file()
    schema = StructType([StructField("doc_id", encoded.schema[id_col].dataType), StructField("text", StringType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, rows in _slabs(batches):
            yield record_batch([keys, [read_text(x, rank_file) for x in rows]], schema)

    return encoded.select(id_col, "input_ids").mapInArrow(decoded, schema).withColumnRenamed("doc_id", id_col)


def read_text(input_ids: bytes, rank_file: str) -> str:
    """The text of ids as :func:`encode_documents` stores them."""
    return encoder(rank_file).decode(np.frombuffer(input_ids, "<i4")).decode(errors="replace")


def digests(encoded: DataFrame, id_col: str = "doc_id", rank_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of the decimal ids, joined by commas, and of the text that they give."""
    rank_file = rank_file or default_rank_file()
    schema = StructType().add("doc_id", encoded.schema[id_col].dataType).add("n_tokens", "long")
    schema = schema.add("ids_sha256", "string").add("decoded_sha256", "string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, rows in _slabs(batches):
            marks = [sha256(",".join(map(str, np.frombuffer(x, "<i4").tolist())).encode()).hexdigest() for x in rows]
            texts = [sha256(read_text(x, rank_file).encode()).hexdigest() for x in rows]
            yield record_batch([keys, [len(x) // 4 for x in rows], marks, texts], schema)

    return encoded.select(id_col, "input_ids").mapInArrow(digest, schema).withColumnRenamed("doc_id", id_col)
