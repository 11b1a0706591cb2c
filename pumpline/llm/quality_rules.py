"""Quality rules as weak supervision: rules vote or abstain, and their estimated accuracies decide.

No rule drops a text by itself. Expectation-maximisation finds how often each rule is right from
how the rules agree over the whole corpus, and a text is kept by its posterior quality.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import map_batches, stored
from .text import CODE_POINT, LETTER, NEWLINE, SPACE, UPPER, Spans, repeated, repeated_words, sums, utf8

#: Characters that seldom occur in prose.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_upper", "n_word_starts")


def text_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Counts over each whole text; words are runs of bytes other than ASCII white space."""
    data, offsets = utf8(batch.column("text"))
    words, lines = Spans(data, offsets, ~SPACE), Spans(data, offsets, ~NEWLINE)
    ink = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~SPACE[data], out=ink[1:])
    filled = ink[lines.end] > ink[lines.start] if len(lines) else np.zeros(0, bool)
    hashes, line_hashes = (s.hash() if len(s) else np.zeros(0, np.uint64) for s in (words, lines))
    _, later = repeated(lines.text, line_hashes)
    letters = LETTER & CODE_POINT
    columns = [
        np.diff(words.first),
        sums((CODE_POINT & ~SPACE)[data], offsets),
        sums(SYMBOLS[data], offsets),
        sums(filled & later, lines.first),
        sums(repeated_words(words, hashes), words.first),
        sums(filled, lines.first),
        sums(letters[data], offsets),
        sums(UPPER[data], offsets),
        sums(LETTER[data[words.start]], words.first),
    ]
    return pa.record_batch([batch.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in columns)], names=["doc_id", *COUNTS])


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(good, 1).when(bad, -1).otherwise(0)


def votes() -> list[Column]:
    """For each rule 1 for good, -1 for bad or 0 where it abstains."""
    n = F.nullif(F.col("n_words"), F.lit(0))
    symbols, repeats, length = F.col("n_symbols") / n, F.col("n_repeat_words") / n, F.col("word_chars") / n
    copies = F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0))
    upper = F.col("n_upper") / F.nullif(F.col("n_letters"), F.lit(0))
    ink = F.col("n_letters") / F.nullif(F.col("word_chars"), F.lit(0))
    starts = F.col("n_word_starts") / n
    return [
        _vote(symbols, symbols <= 0.02, symbols > 0.1),
        _vote(repeats, repeats <= 0.1, repeats > 0.3),
        _vote(copies, copies <= 0.1, copies > 0.3),
        _vote(length, length.between(3, 10), ~length.between(2, 14)),
        _vote(upper, upper <= 0.15, upper > 0.4),
        _vote(ink, ink >= 0.85, ink < 0.7),
        _vote(starts, starts >= 0.9, starts < 0.75),
    ]


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray, float]:
    """Log odds of a good text that each rule's good and bad vote add, and the prior ones.

    ``patterns`` holds votes (pattern x rule) and ``counts`` the texts with each. A rule has one
    rate of bad votes among good texts and another among bad ones; where it abstains it says
    nothing. The search starts from texts without any bad vote as the good ones. A bad vote always
    stays at least twice as likely on bad texts, which tells the two kinds apart."""
    belief = np.where((patterns < 0).any(axis=1), 0.1, 0.95)
    voted, bad = patterns != 0, patterns < 0
    for _ in range(rounds):
        good_rate, bad_rate = (
            ((side * counts)[:, None] * bad).sum(axis=0) + alarms for side, alarms in ((belief, 0.1), (1 - belief, 1.0))
        )
        good_rate /= ((belief * counts)[:, None] * voted).sum(axis=0) + 2
        bad_rate /= (((1 - belief) * counts)[:, None] * voted).sum(axis=0) + 2
        good_rate = np.clip(np.minimum(good_rate, bad_rate / 2), 1e-4, 0.49)
        bad_rate = np.clip(bad_rate, 2 * good_rate, 0.99)
        prior = float(np.clip((belief @ counts + 4) / (counts.sum() + 5), 0.5, 0.99))
        yes, no = np.log((1 - good_rate) / (1 - bad_rate)), np.log(good_rate / bad_rate)
        odds = (patterns > 0) @ yes + bad @ no + np.log(prior / (1 - prior))
        belief = 1 / (1 + np.exp(-odds))
    return yes, no, float(np.log(prior / (1 - prior)))


def quality_votes(documents: DataFrame, least_words: int = 50, most_repeats: int = 50) -> DataFrame:
    """Counts, posterior quality and verdict for each text.

    Returns one row per input row: ``doc_id``, the counts ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words`` (words in runs of three that the text has twice or more),
    ``base_failed`` (fewer than ``least_words`` words, or more than ``most_repeats`` per cent of
    them repeated), ``quality`` (posterior probability of a good text) and ``kept``. A null text
    has no words. The accuracies come from the vote patterns of all texts that pass the base limits,
    of which there are at most 3 to the number of rules."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = stored(map_batches(rows, text_counts, ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS)]), "text"), "text-counts")
    rules = [v.alias(f"v{i}") for i, v in enumerate(votes())]
    failed = (F.col("n_words") < least_words) | (F.lit(100) * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    patterns = counted.where(~failed).groupBy(*rules).agg(F.count(F.lit(1)).alias("n")).toPandas()
    yes, no, prior = estimate(patterns.iloc[:, :-1].to_numpy(float), patterns["n"].to_numpy(float))
    odds = F.lit(prior)
    for vote, a, b in zip(votes(), yes, no, strict=True):
        odds = odds + F.when(vote > 0, float(a)).when(vote < 0, float(b)).otherwise(0.0)
    quality = F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))
    return counted.select("doc_id", *COUNTS[:5], failed.alias("base_failed"), quality.alias("quality")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)
    )
