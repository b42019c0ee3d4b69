"""Conversations as token ids with a mask of what a model should learn to say.

A turn reads ``### ROLE: TEXT </turn>`` and a newline.  The three marks around role and text are reserved
ids beyond the vocabulary, spliced between the separately encoded role and text, so no text can
produce them.  So that the turn as plain text is just as unambiguous, marks that occur in a role or
text are escaped with a backslash, and so is each backslash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from alertflow.llm.rows import record_batch
from alertflow.llm.tokens import default_rank_file, encode, encoding

#: Reserved ids and the plain text that they stand for.
OPEN, SPLIT, CLOSE = 50_257, 50_258, 50_259
MARKS = {OPEN: "### ", SPLIT: ": ", CLOSE: " </turn>\n"}
IN_TEXT = re.compile(r"\\|#(?=##)|</turn>")
IN_ROLE = re.compile(r"\\|#(?=##)|</turn>|: ")


def escape(text: str, control: re.Pattern = IN_TEXT) -> str:
    return control.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def assemble(role: str | None, text: str | None, learn_role: str, rank_file: str) -> tuple[np.ndarray, np.ndarray]:
    """(ids, loss mask) of one turn; the mask covers the text's ids if the role is ``learn_role``."""
    parts = [encode(escape(x or "", marks), rank_file) for x, marks in ((role, IN_ROLE), (text, IN_TEXT))]
    ids = np.concatenate(([OPEN], parts[0], [SPLIT], parts[1], [CLOSE])).astype("<i4")
    steps = np.zeros(len(ids) + 1, np.int8)
    if role == learn_role:
        steps[len(parts[0]) + 2] += 1
        steps[-2] -= 1
    return ids, np.cumsum(steps[:-1], dtype=np.int8)


def format_turns(
    turns: DataFrame,
    learn_role: str = "assistant",
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    rank_file: str | None = None,
) -> DataFrame:
    """(conv_id, turn, input_ids, loss_mask) of every turn, as little-endian 32-bit ids and one byte an id.

    Joined in order of ``turn`` they are the conversation.  Null roles and texts are empty, null turns come first, and
    turns that share a number are ordered by their ids.  Repeated rows stay; other columns aren't read.
    """
    rank_file = rank_file or default_rank_file()
    keys = [StructField(name, turns.schema[c].dataType) for name, c in (("conv_id", conv_col), ("turn", turn_col))]
    schema = StructType([*keys, StructField("input_ids", BinaryType()), StructField("loss_mask", BinaryType())])

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, turn, roles, texts = (c.to_pylist() for c in batch.columns)
            ids = [[x.tobytes() for x in assemble(role, text, learn_role, rank_file)] for role, text in zip(roles, texts)]
            yield record_batch([conv, turn, [x for x, _ in ids], [x for _, x in ids]], schema)

    return turns.select(conv_col, turn_col, role_col, text_col).mapInArrow(formatted, schema)


def decode(ids: np.ndarray, rank_file: str) -> str:
    """The plain text of ids, marks included."""
    text, at = [], 0
    for mark in [*np.flatnonzero(ids >= OPEN), len(ids)]:
        text.append(encoding(rank_file).decode(ids[at:mark].tolist()))
        text.append(MARKS[int(ids[mark])] if mark < len(ids) else "")
        at = mark + 1
    return "".join(text)


def read_turn(input_ids: bytes, rank_file: str) -> tuple[str, str]:
    """(role, text) as they were before formatting; null reads as empty."""
    ids = np.frombuffer(input_ids, "<i4")
    split = int(np.flatnonzero(ids == SPLIT)[0])
    return tuple(unescape(decode(x, rank_file)) for x in (ids[1:split], ids[split + 1 : -1]))


def read_learned(input_ids: bytes, loss_mask: bytes, rank_file: str) -> str:
    """The text under the mask as it was before formatting."""
    return unescape(decode(np.frombuffer(input_ids, "<i4")[np.frombuffer(loss_mask, np.int8) == 1], rank_file))


def conversations_in_order(formatted: DataFrame) -> DataFrame:
    """The formatted turns with each conversation's rows together and in order, for readers that stream a partition."""
    return formatted.repartition(F.col("conv_id")).sortWithinPartitions("conv_id", "turn", "input_ids")


def digests(formatted: DataFrame, rank_file: str | None = None) -> DataFrame:
    """One row per conversation that proves what was formatted, read back from the ids and masks.

    Columns: conv_id, n_turns, turns_sha256 (role, newline, text, newline of each turn), loss_chars,
    loss_sha256 (of the text under the mask) and formatted_chars (of the plain text with its marks).
    A conversation streams through its hashes, so one with very many turns takes no more memory.
    """
    rank_file = rank_file or default_rank_file()
    counts = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = StructType([formatted.schema["conv_id"], *StructType.fromDDL(counts)])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            done = []
            for conv, _, ids, mask in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or state[0] != conv:
                    done += [state] if state else []
                    state = [conv, 0, sha256(), 0, sha256(), 0]
                role, text = read_turn(ids, rank_file)
                learned = read_learned(ids, mask, rank_file)
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(decode(np.frombuffer(ids, "<i4"), rank_file))
            if done:
                yield finished(done)
        if state:
            yield finished([state])

    def finished(states: list[list]) -> pa.RecordBatch:
        return record_batch(list(zip(*([x.hexdigest() if hasattr(x, "hexdigest") else x for x in s] for s in states))), schema)

    return conversations_in_order(formatted).mapInArrow(digest, schema)
