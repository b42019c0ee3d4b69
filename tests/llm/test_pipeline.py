"""The corpus pipeline on a small, invented corpus with one case for each stage, and the ready queries on whole tables."""

from __future__ import annotations

import hashlib
import random

import pytest

import corpus_pipeline
from alertflow.llm import queries

COMMON = "the of and to in a is".split()


def _prose(seed: int, sentences: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join(
        " ".join(rng.choice(COMMON) if rng.random() < 0.4 else "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 9))) for _ in range(11)).capitalize() + "."
        for _ in range(sentences)
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    item, passage = _prose(900, 3), _prose(901, 6)
    texts = {i: _prose(i) for i in range(200)}
    texts |= {i: "BUY NOW!!! $$$ ### " * 30 for i in range(200, 230)}  # junk
    texts[300] = texts[7] + " Again."  # a near copy
    texts[301], texts[302] = _prose(301) + " " + passage, _prose(302) + " " + passage  # a shared passage
    texts[303] = _prose(303) + " " + item  # a leak
    texts[304], texts[305] = None, ""
    rows = [(i, text, "en", "x") for i, text in texts.items()] + [(7, texts[7], "en", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, _row_key string, _ string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, passage


def test_each_stage_takes_effect(spark, corpus):
    folder, texts, passage = corpus
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {i: text for row in rows for i, text in zip(row.doc_ids, row.texts)}
    assert sum(len(row.doc_ids) for row in rows) == len(kept)
    assert set(range(200)) <= set(kept) and not set(kept) & {*range(200, 230), 300, 303}
    assert all(kept[i] == texts[i] for i in range(200))
    assert kept[301] == texts[301] and len(kept[302]) <= len(texts[302]) - len(passage) and texts[302].startswith(kept[302])
    assert all(len(row.lengths) == len(row.texts) and sum(row.lengths) == row.n_tokens for row in rows)


def test_all_stages_but_the_last_keep_the_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, corpus[0]).columns == docs.columns
        assert stage(spark, docs.limit(0), corpus[0]).count() == 0
    assert corpus_pipeline.batches(spark, docs.limit(0), corpus[0]).count() == 0


def test_ready_query_reports_what_was_removed(spark, corpus):
    folder, texts, passage = corpus
    found = {row.doc_id: row for row in queries.repeated_text_report(spark, folder).collect()}
    assert len(found) == len(texts)
    whole, cut = found[301], found[302]
    assert (whole.n_removed, whole.n_spans, whole.kept_sha256) == (0, 0, hashlib.sha256(texts[301].encode()).hexdigest())
    assert cut.n_spans == 1 and len(passage) <= cut.n_removed <= len(passage) + 2
    assert cut.kept_sha256 == hashlib.sha256(texts[302].encode()[: -cut.n_removed]).hexdigest()
