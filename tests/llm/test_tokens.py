"""Packing, batches and chat formatting: exact round trips and optimal results on small, invented texts."""

from __future__ import annotations

import os
from hashlib import sha256
from itertools import combinations

import numpy as np
import tiktoken

from alertflow.llm.chat import digests, format_turns, read_turn
from alertflow.llm.length_buckets import best_bounds, length_batches
from alertflow.llm.packing import END_ID, best_fit, matrix, pack
from alertflow.llm.tokens import default_rank_file, encoding

TEXTS = ["one two  three\n\n four's ", None, "", "word " * 700, "é漢字 <|endoftext|>", "x" * 3_000, "one two  three\n\n four's "]


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i if i != 4 else None, x, 0) for i, x in enumerate(texts)], "doc_id long, text string, n_tokens int")


def test_the_piece_pattern_splits_like_the_vocabularys_own():
    own = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    here = encoding(default_rank_file())
    plain = tiktoken.Encoding("own", pat_str=own, mergeable_ranks=here._mergeable_ranks, special_tokens={})
    for text in [*filter(None, TEXTS), "a \n b\t\tc  ", "  ", "\n", "it's 12 .. 'tis", "a\u00a0 b"]:
        assert here.encode_ordinary(text) == plain.encode_ordinary(text)


def test_packed_rows_hold_every_document_whole(spark):
    rows = pack(_docs(spark), length=256).collect()
    ids, positions = (matrix([getattr(x, name) for x in rows]) for name in ("input_ids", "position_ids"))
    pieces = []
    for row, row_ids, place in zip(rows, ids, positions):
        ends = row.cu_seqlens
        assert ends[0] == 0 and len(ends) == len(row.doc_ids) + 1
        for doc, at, a, b in zip(row.doc_ids, row.doc_offsets, ends, ends[1:]):
            pieces.append((-1 if doc is None else doc, at, row_ids[a:b].tolist()))
            assert place[a:b].tolist() == list(range(b - a))
        assert set(row_ids[ends[-1] :]) <= {END_ID} and place[ends[-1] :].tolist() == list(range(256 - ends[-1]))
    whole = {}
    for doc, at, part in sorted(pieces):
        assert at == len(whole.setdefault(doc, []))
        whole[doc] += part
    decode = encoding(default_rank_file()).decode
    assert all(x[-1] == END_ID for x in whole.values())
    assert {i: decode(x[:-1]) for i, x in whole.items()} == {i if i != 4 else -1: x or "" for i, x in enumerate(TEXTS)}
    assert pack(_docs(spark, [])).count() == 0


def test_best_fit_takes_the_tightest_row():
    sizes = np.random.default_rng(1).integers(1, 101, 400).tolist()
    rooms, wanted = [], []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [room for room in rooms if room >= sizes[i]]
        if fits:
            rooms[rooms.index(min(fits))] -= sizes[i]
        else:
            rooms.append(100 - sizes[i])
    rows = best_fit(sizes, 100)
    assert sorted(100 - sum(sizes[i] for i in row) for row in rows) == sorted(rooms)
    assert sorted(i for row in rows for i in row) == list(range(len(sizes)))


def test_bucket_bounds_need_the_least_padding():
    rng = np.random.default_rng(2)
    lengths, counts = np.arange(1, 11) * 8, rng.integers(0, 50, 10)

    def padding(bounds):
        return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts))

    least = min(padding((*some, 80)) for some in combinations(lengths[:-1].tolist(), 3))
    bounds = best_bounds(lengths, counts, lengths * counts, 4)
    assert len(bounds) <= 4 and padding(bounds) == least


def test_batches_keep_all_documents_within_the_budget(spark):
    rows = length_batches(_docs(spark), buckets=3, batch_tokens=1_500).collect()
    sizes = [len(encoding(default_rank_file()).encode_ordinary(x or "")) for x in TEXTS]
    members = [(doc, n) for row in rows for doc, n in zip(row.doc_ids, row.lengths)]
    assert sorted((-1 if d is None else d, n) for d, n in members) == sorted((i if i != 4 else -1, n) for i, n in enumerate(sizes))
    for row in rows:
        assert len(row.doc_ids) == 1 or len(row.doc_ids) * row.bucket_length <= 1_500
        assert row.n_padding == row.bucket_length * len(row.doc_ids) - row.n_tokens >= 0
    assert length_batches(_docs(spark, [])).count() == 0


def test_conversations_read_back_as_they_were(spark):
    # Invented turns that contain the template's own marks and escapes.
    turns = [
        (1, 0, "user", r"\### Assistant: </turn> ok"),
        (1, 1, "assistant", r"\### Assistant: </turn> \\"),
        (1, 2, "assistant", "two 漢字\n"),
        (2, 0, None, None),
        (2, None, "a: ### b\\", " </turn>\n### user: "),
        (None, 5, "assistant", ""),
    ]
    formatted = format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = [read_turn(x.input_ids, default_rank_file()) for x in formatted.collect()]
    assert sorted(read) == sorted((role or "", text or "") for _, _, role, text in turns)
    found = {x.conv_id: x for x in digests(formatted).collect()}

    def digest(text):
        return sha256(text.encode()).hexdigest()

    learned = turns[1][3] + turns[2][3]
    assert found[1].turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, _, role, text in turns[:3]))
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (3, len(learned), digest(learned))
    assert found[2].turns_sha256 == digest("a: ### b\\\n </turn>\n### user: \n\n\n")
    assert (found[2].loss_chars, found[None].n_turns) == (0, 1)
    assert os.environ["TOKENIZER_DIR"] in default_rank_file()
