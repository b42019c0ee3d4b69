"""Text quality learnt from rough rules instead of labels.

1. Overlapping heuristic labellers each call a document good, bad, or nothing.
2. Expectation-maximisation over the counts of all vote patterns estimates how often each labeller says
   what about good and about bad documents, and from that each pattern's chance of being good.
3. These chances are the labels for a linear scorer over hashed features of the text, which
   also judges what no labeller was written for.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, LongType, StructField, StructType

from alertflow.llm.rows import hash_sample, record_batch
from alertflow.session import materialize

BUCKETS = 1 << 14
SYMBOLS = b"#$%&*|<>{}[]=^~_+\\/@"
UPPER, LOWER = (bytes(range(a, a + 26)) for a in b"Aa")
#: Frequent function words of a few languages.
COMMON = frozenset("the of and to in a is de la el en y que le et les des un der die das und zu den il di e".encode().split())
#: The bytes that go on with a character.  Without them, one byte stands for each character.
GOING_ON = bytes(range(0x80, 0xC0))
BEYOND_ASCII = bytes(range(0x80, 0x100))
#: A character of scripts that put no spaces between words; each counts as a word.
UNSPACED = re.compile(rb"[\xe3-\xe9][\x80-\xbf]{2}")
#: Letters become a or A, digits 0 and characters beyond ASCII a; the rest stays.
SHAPE = bytes(97 if c > 127 or chr(c).islower() else 65 if chr(c).isupper() else 48 if chr(c).isdigit() else c for c in range(256))
#: Words among which repeated ones are counted.
RUN = 50
#: What a labeller says.  To be silent on a text tells something of it, too; to know nothing of its script doesn't.
GOOD, BAD, SILENT, UNKNOWN = range(4)


def _call(value: float, good: float, bad: float) -> int:
    """A vote on a value that is better the smaller it is."""
    return GOOD if value <= good else BAD if value > bad else SILENT


def words_of(text: bytes) -> list[bytes]:
    return UNSPACED.sub(rb" \g<0> ", text).split()


def votes(text: bytes, words: list[bytes]) -> list[int]:
    """What each labeller says about the text; those that know western European texts only say nothing on others."""
    plain = text.translate(None, GOING_ON)
    n, size = max(1, len(words)), max(1, len(plain))
    upper, lower = (len(plain) - len(plain.translate(None, x)) for x in (UPPER, LOWER))
    foreign = 2 * (len(plain) - len(plain.translate(None, BEYOND_ASCII))) > size
    lines = [x for x in text.split(b"\n") if x.strip()]
    ends = sum(map(text.count, (b".", b"?", b"!")))
    general = [
        _call((len(plain) - len(plain.translate(None, SYMBOLS))) / size, 0.01, 0.03),
        _call(text.count(b"!") / n, 0.05, 0.3),
        _call(sum(map(eq, words, words[1:])) / n, 0.01, 0.1),
        _call(1 - len(set(lines)) / max(1, len(lines)), 0.1, 0.4),
    ]
    if foreign:
        return general + [UNKNOWN] * 4
    return general + [
        _call(upper / max(1, upper + lower), 0.2, 0.5),
        _call(abs(size / n - 7), 3, 8),
        SILENT if n < 30 else _call(n / max(1, ends), 40, 120),
        SILENT if n < 30 else _call(-len(COMMON.intersection(words)), -2, -1),
    ]


def features(text: bytes, words: list[bytes]) -> np.ndarray:
    """Sparse (bucket, share) features: shapes of word ends, words that repeat the one before, and words seen shortly before."""
    shapes = UNSPACED.sub(b" a ", text).translate(SHAPE, GOING_ON).split()
    counts = Counter(w[:1] + w[-3:] for w in shapes)
    counts[b"same word"] = 5 * sum(map(eq, words, words[1:]))
    counts[b"seen word"] = len(words) - sum(len(set(words[i : i + RUN])) for i in range(0, len(words), RUN))
    out = np.zeros(len(counts), [("bucket", "<u2"), ("share", "<f4")])
    out["bucket"] = [zlib.crc32(x) % BUCKETS for x in counts]
    out["share"] = np.fromiter(counts.values(), float) / (len(words) + 10)  # a few words prove little
    return out


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Each vote pattern's chance of being good, by expectation-maximisation over all documents' patterns."""
    said = patterns[:, :, None] == np.array([GOOD, BAD, SILENT])
    good = 1 - np.clip((patterns == BAD).sum(1) * 0.5, 0.02, 0.98)  # a start: labellers are more often right than wrong
    for _ in range(rounds):
        log_odds = 0.0
        for chance, sign in ((good, 1), (1 - good, -1)):
            weight = chance * counts
            rates = np.einsum("p,plv->lv", weight, said) + 1
            rates /= rates.sum(1, keepdims=True)
            log_odds = log_odds + sign * (np.log(weight.sum() + 1) + np.einsum("plv,lv->p", said, np.log(rates)))
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


def fit(rows: list[np.ndarray], chances: np.ndarray, rounds: int = 300, decay: float = 1e-6) -> np.ndarray:
    """Weights of a logistic scorer for the chance of being good; the last is the constant."""
    at = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    bucket, share = (np.concatenate([x[name] for x in rows]) for name in ("bucket", "share"))
    weights, past = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    for _ in range(rounds):
        score = np.bincount(at, weights[bucket] * share, len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-score)) - chances) / len(rows)
        slope = np.append(np.bincount(bucket, error[at] * share, BUCKETS), error.sum()) + decay * weights
        past += slope**2
        weights -= 0.5 * slope / np.sqrt(past)
    return weights


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_rows: int = 20_000) -> DataFrame:
    """(doc_id, labellers_good, quality, kept) of every row.

    ``labellers_good`` is the chance of being good by the labellers' votes, ``quality`` by the scorer; documents
    with ``quality`` of a half or more are kept.  Votes are counted over all documents; the scorer is fitted on
    ``training_rows`` of them at most, taken by hash.  A null text is empty, and an empty text has no
    feature and gets the scorer's constant.  Repeated rows stay; other columns aren't read.
    """
    key = StructField("doc_id", docs.schema[id_col].dataType)
    schema = StructType([key, StructField("votes", LongType()), StructField("features", BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() or b"" for x in batch.column(1)]
            words = list(map(words_of, texts))
            calls = [sum(4**i * v for i, v in enumerate(votes(x, w))) for x, w in zip(texts, words)]
            found = [features(x, w).tobytes() for x, w in zip(texts, words)]
            yield record_batch([batch.column(0).to_pylist(), calls, found], schema)

    rows = materialize(docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(read, schema))
    seen = np.array(rows.groupBy("votes").count().orderBy("votes").collect(), np.int64).reshape(-1, 2)
    patterns = seen[:, :1] // 4 ** np.arange(len(votes(b"", []))) % 4
    good = dict(zip(seen[:, 0].tolist(), estimate(patterns, seen[:, 1]).tolist()))
    sample = hash_sample(rows, training_rows, "features", "doc_id").select("votes", "features").collect()
    kind = features(b"", []).dtype
    weights = np.zeros(BUCKETS + 1)
    if sample:
        weights = fit([np.frombuffer(x.features, kind) for x in sample], np.array([good[x.votes] for x in sample]))

    judged = StructType([key, *(StructField(x, DoubleType()) for x in ("labellers_good", "quality")), StructField("kept", BooleanType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sparse = [np.frombuffer(x.as_py(), kind) for x in batch.column(2)]
            scores = np.array([weights[x["bucket"]] @ x["share"] + weights[-1] for x in sparse])
            chance = 1 / (1 + np.exp(-scores))
            yield record_batch([batch.column(0).to_pylist(), [good[x] for x in batch.column(1).to_pylist()], chance, chance >= 0.5], judged)

    return rows.mapInArrow(judge, judged).withColumnRenamed("doc_id", id_col)
