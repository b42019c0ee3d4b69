"""Cleaning by lines: remove lines that aren't text, then reject documents that lose too much.

All of it is column expressions, so it runs inside the JVM without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space separates words.
SPACE = r"[ \t-\r]+"
#: Stands between the entries of a menu; three in a line make it navigation, as do short link captions.
SEPARATOR = r"[|»›•]\s"
CAPTION = r"(?i)^\s*(home|menu|search|login|log in|sign up|next|previous|share|read more|back to top)\s*$"
#: Phrases of page furniture; they count in lines of up to 30 words.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookies?|enable javascript|click here"
    r"|subscribe to|follow us|add to cart|powered by|skip to (main )?content)\b"
)
#: Ends of sentences, in several scripts, with closing quotes and brackets.
SENTENCE_END = r"[.!?:;…。！？؟।][\"'”’»)\]]*\s*$"
#: Prose has neither many of these in a line, nor a word said six times at once.
SHOUT = r"!!|[#$%&*]{3}"
STUTTER = r"(?<!\S)(\S+)(\s+\1(?!\S)){5}"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(found: Column, window: int = 5) -> Column:
    """How many words lie in a run of ``window`` words that the list has twice or more, the first one included."""
    starts = F.slice(found, 1, F.greatest(F.size(found) - window + 1, F.lit(0)))
    hashes = F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get(found, i + k) for k in range(1, window))))

    def covered(ordered: Column) -> Column:
        """Words under the windows that have an equal neighbour when sorted by hash."""

        def twice(x: Column, i: Column) -> Column:
            return (x["h"] == F.get(ordered, i + 1)["h"]) | (x["h"] == F.get(ordered, i - 1)["h"])

        places = F.array_sort(F.transform(F.filter(ordered, lambda x, i: F.coalesce(twice(x, i), F.lit(False))), lambda x: x["i"]))
        return _bound(
            places,
            lambda at: F.aggregate(
                F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(window)), F.lit(window))),
                F.lit(0),
                lambda total, x: total + x,
            ),
        )

    def count(h: Column) -> Column:
        pairs = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_bound(F.sort_array(pairs), covered))

    return _bound(hashes, count)


def line_passes(line: Column) -> Column:
    """If a line reads as text: a sentence's end or some length, and neither navigation nor boilerplate."""
    n_words = F.size(F.split(F.trim(line), SPACE))
    ended = line.rlike(SENTENCE_END) | (n_words >= 8)
    furniture = line.rlike(BOILERPLATE) & (n_words <= 30)
    menu = (F.regexp_count(line, F.lit(SEPARATOR)) >= 3) | line.rlike(CAPTION)
    noise = (F.regexp_count(line, F.lit(SHOUT)) >= 3) | line.rlike(STUTTER)
    return ended & ~menu & ~furniture & ~noise


def clean_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_words: int = 10,
    most_repeated_percent: int = 20,
    most_lost: float = 0.5,
) -> DataFrame:
    """One row per document with its counts, its cleaned text and the verdict.

    * ``n_words``, ``word_chars``: words between ASCII white space, and the characters in them;
    * ``n_symbols``: characters of ``#*$%&|<>``;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words in runs of five that occur twice or more in the text;
    * ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated_percent`` percent of them repeated;
    * ``clean_text``: the lines that pass all line rules; blank lines stay, but count for nothing;
    * ``lost``: the share of characters that went with the failed lines;
    * ``kept``: neither ``base_failed`` nor more than ``most_lost`` of the text lost.

    A null text is empty and fails.  Repeated rows and null ids stay, and other columns aren't read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.select(F.col(id_col), text.alias("text"), words(text).alias("words"), F.split(text, "\n").alias("lines"))
    filled = F.filter("lines", lambda x: x.rlike(r"[^ \t-\r]"))
    counted = parts.select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _bound(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter("lines", lambda x: ~x.rlike(r"[^ \t-\r]") | line_passes(x)), "\n").alias("clean_text"),
        F.char_length(F.array_join(filled, "")).alias("filled_chars"),
        F.char_length(F.array_join(F.filter("lines", lambda x: x.rlike(r"[^ \t-\r]") & ~line_passes(x)), "")).alias("lost_chars"),
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    lost = F.col("lost_chars") / F.greatest("filled_chars", F.lit(1))
    return counted.withColumns({"base_failed": failed, "lost": lost}).select(
        id_col,
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "lost"),
        (~F.col("base_failed") & (F.col("lost") <= most_lost)).alias("kept"),
    )
