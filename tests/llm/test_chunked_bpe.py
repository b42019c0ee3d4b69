"""Encoding in chunks against the tokenizer library on whole, invented texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from alertflow.llm import chunked_bpe
from alertflow.llm.chunked_bpe import Encoder, cuts, decode_documents, digests, encode_documents
from alertflow.llm.tokens import default_rank_file

PARTS = [
    "word", " the", " it's", "'ll", "'", "l", " ", "  ", "\n", "\r\n", "\t", "<|endoftext|>", "<|endof", "text|>", "|", "<", "été", "日本語", "。",
    "123", " 4", "!?", "é", " ", "😀", "x" * 40, "Ünï", " can't", "مرحبا",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _texts(seed, n, most):
    rng = random.Random(seed)
    shared = "".join(rng.choices(PARTS, k=most // 2))
    for i in range(n):
        text = "".join(rng.choices(PARTS[: 3 + i % len(PARTS)], k=rng.randint(0, most)))
        yield text + shared * (i % 2) + text[: i % 50]


def test_joins_are_exact_wherever_texts_are_cut(monkeypatch, library):
    monkeypatch.setattr(chunked_bpe, "MEAN_CHUNK", 8)
    monkeypatch.setattr(chunked_bpe, "LEAST_CHUNK", 3)
    own = Encoder(default_rank_file())
    for text in [*_texts(1, 600, 60), "x" * 5_000, " " * 3_000, "日" * 2_000, "ab<|endoftext|>" * 200]:
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids).decode() == text == library.decode(ids.tolist(), skip_special_tokens=False)


def test_shared_passages_are_encoded_once():
    own, passage = Encoder(default_rank_file()), "".join(_texts(2, 90, 200))
    own.encode(passage)
    known = len(own.known)
    own.encode("Something else before it. " * 30 + passage)
    assert known > 10 and len(own.known) <= known + 3
    edges = cuts(passage.encode())
    assert edges[0] == 0 and edges[-1] == len(passage.encode()) and edges == sorted(set(edges))


def test_documents_survive_the_round_trip(spark, library):
    texts = [None, "", " ", "\x00", *_texts(3, 30, 900)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(7, texts[7], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, input_ids string")
    encoded = encode_documents(docs).cache()
    ids = {text or "": library.encode(text or "", add_special_tokens=False).ids for _, text, _ in rows}
    assert sorted(np.frombuffer(r.input_ids, "<i4").tolist() for r in encoded.collect()) == sorted(ids[text or ""] for _, text, _ in rows)

    def order(rows):
        return sorted(rows, key=str)

    assert order((r.doc_id, r.text) for r in decode_documents(encoded).collect()) == order((i, text or "") for i, text, _ in rows)
    wanted = [(i, len(found := ids[text or ""]), _sha(",".join(map(str, found))), _sha(text or "")) for i, text, _ in rows]
    assert order(tuple(r) for r in digests(encoded).collect()) == order(wanted)
    assert encode_documents(docs.limit(0)).count() == 0
