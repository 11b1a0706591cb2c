"""Removing passages that an earlier document, or the same one further up, already has.

Suffix automata find the repeats. One automaton of a whole corpus fits no machine, so passages are
dealt to many small ones by content:

1. Of each window of words, the run of ``ANCHOR`` words with the smallest hash is its anchor. Equal
   windows have equal anchors. Neighbouring windows mostly share theirs and form one passage.
2. Equal passages become one, which stands where it occurs first.
3. Passages that share an anchor but differ may still share windows. They go, in order, through
   one suffix automaton per anchor: before a passage is added, the longest earlier match that ends
   at each of its words tells which of its windows are repeats.
4. An anchor of very many different passages would make an automaton too large for a task. Windows
   under such an anchor are grouped one by one instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import map_batches
from .text import SPACE, Spans, run_hashes, slices, utf8, windows

#: Words of an anchor.
ANCHOR = 8
#: Different passages that one automaton takes at most.
LARGEST = 500
#: Passages among which a task merges equal ones before they are shuffled.
MERGED = 1 << 20

_KEY = ["doc", "tie"]


class SuffixAutomaton:
    """All runs of the passages added so far, as states with links to their longest other suffix."""

    def __init__(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.link = [-1]
        self.size = [0]

    def _state(self, size: int, link: int, after: dict[str, int]) -> int:
        self.next.append(after)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _exact(self, state: int, word: str) -> int:
        """The state of the longest run of ``state`` followed by ``word``, split off if need be."""
        target, size = self.next[state][word], self.size[state] + 1
        if self.size[target] == size:
            return target
        split = self._state(size, self.link[target], dict(self.next[target]))
        self.link[target] = split
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def add(self, words: list[str]) -> list[int]:
        """Add a passage; for each word, the length of the longest run ending there that occurred
        before, in an earlier passage or further up in this one."""
        last, matches = 0, []
        for word in words:
            if word in self.next[last]:
                last = self._exact(last, word)
                matches.append(self.size[last])
                continue
            state, last = last, self._state(self.size[last] + 1, 0, {})
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._exact(state, word)
            matches.append(self.size[self.link[last]])
        return matches


def _passages(batch: pa.RecordBatch, length: int) -> list[np.ndarray]:
    """Anchor, content, doc, tie, first window and number of windows of each passage."""
    words = Spans(*utf8(batch.column("text")), ~SPACE)
    hashes, width = words.hash(), min(ANCHOR, length)
    at, _ = windows(words, hashes, length)
    if not len(at):
        return [np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int32, np.int32, np.int32)]
    runs = np.arange(len(words) - width + 1)
    anchors = run_hashes(hashes, runs, runs + width)
    place = at + sliding_window_view(anchors, length - width + 1)[at].argmin(axis=1)
    text = words.text[at]
    first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])])
    count = np.diff(np.r_[first, len(at)])
    start, text = at[first], text[first]
    content = run_hashes(hashes, start, start + count + length - 1)
    doc, tie = (batch.column(c).to_numpy()[text] for c in _KEY)
    return [anchors[place[first]].view(np.int64), content.view(np.int64), doc, tie, (start - words.first[text]).astype(np.int32), count.astype(np.int32)]


def _merged(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
    """The first of all equal passages."""
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
    anchor, content, doc, tie, start, _ = columns
    order = np.lexsort((start, tie, doc, content, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[order[1:]] != anchor[order[:-1]]) | (content[order[1:]] != content[order[:-1]])
    return pa.record_batch([pa.array(c[order[new]]) for c in columns], names=["anchor", "content", *_KEY, "start", "n"])


def _first_passages(texts: DataFrame, length: int) -> DataFrame:
    """Each different passage where it occurs first, and how many others share its anchor."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in slices(batches, "text", 1 << 19):
            held.append(_passages(batch, length))
            if sum(len(p[0]) for p in held) >= MERGED:
                yield _merged(held)
                held = []
        if held:
            yield _merged(held)

    found = texts.mapInArrow(run, "anchor long, content long, doc long, tie int, start int, n int").repartition("anchor")
    first = found.groupBy("anchor", "content").agg(F.min(F.struct(*_KEY, "start", "n")).alias("first"))
    return first.select("anchor", "first.*", F.count(F.lit(1)).over(Window.partitionBy("anchor")).alias("size"))


def _ranges(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of each item of a column of lists, and the items."""
    return np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy())), column.flatten()


def _cut(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """The words of each open passage. Those of large anchors become single windows, each under a
    hash of its own."""
    data, offsets = utf8(batch.column("text"))
    words = Spans(data, offsets, ~SPACE)
    row, items = _ranges(batch.column("open"))
    start, n, anchor, large = (items.field(c).to_numpy(zero_copy_only=False) for c in ("start", "n", "anchor", "large"))
    parts = np.where(large, n, 1)
    offset = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    row, start, n, anchor, large = (np.repeat(x, parts) for x in (row, start + 0, n, anchor, large))
    start, n = start + offset, np.where(large, 1, n)
    at = words.first[row] + start
    content = run_hashes(words.hash(), at, at + n + length - 1).view(np.int64)
    whole = data.tobytes()
    text = [whole[a:b] for a, b in zip(words.start[at], words.end[at + n + length - 2], strict=True)]
    columns = [np.where(large, content, anchor), content, *(batch.column(c).to_numpy()[row] for c in _KEY), start.astype(np.int32)]
    return pa.record_batch([*map(pa.array, columns), pa.array(text, pa.binary())], names=["anchor", "content", *_KEY, "start", "words"])


def _unmatched(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The windows that have no earlier match, of passages sorted by anchor and place."""
    current, automaton = None, SuffixAutomaton()
    for batch in batches:
        found = []
        for anchor, doc, tie, start, words in zip(*(batch.column(c).to_pylist() for c in ("anchor", *_KEY, "start", "words")), strict=True):
            if anchor != current:
                current, automaton = anchor, SuffixAutomaton()
            matches = automaton.add(words.split())[length - 1 :]
            found += [(doc, tie, start + i) for i, match in enumerate(matches) if match < length]
        columns = zip(*found, strict=True) if found else [()] * 3
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)], names=[*_KEY, "start"])


def _result(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = utf8(batch.column("text"))
    words = Spans(data, offsets, ~SPACE)
    first = np.zeros(len(words) + 1, np.int64)
    row, items = _ranges(batch.column("first"))
    start = words.first[row] + items.field("start").to_numpy()
    np.add.at(first, start, 1)
    np.add.at(first, start + items.field("n").to_numpy(), -1)
    first = np.cumsum(first)[:-1] > 0
    row, items = _ranges(batch.column("unmatched"))
    first[words.first[row] + items.to_numpy()] = True
    at = np.arange(max(0, len(words) - length + 1))
    again = at[(words.text[at] == words.text[at + length - 1]) & ~first[at]]
    removed = np.zeros(len(words) + 1, np.int64)
    removed[again] += 1
    removed[again + length] -= 1
    kept = np.flatnonzero(np.cumsum(removed)[:-1] == 0)
    # A kept word takes the byte behind it along, as a blank, unless it is the last of its text.
    blank = np.zeros(len(kept), bool)
    blank[:-1] = words.text[kept[1:]] == words.text[kept[:-1]]
    inside = np.zeros(len(data) + 1, np.int64)
    inside[words.start[kept]] += 1
    inside[words.end[kept] + blank] -= 1
    inside = np.cumsum(inside)[:-1] > 0
    data = data.copy()
    data[words.end[kept[blank]]] = 32
    ends = np.r_[0, np.cumsum(inside)][offsets].astype(np.int64)
    text = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(ends), pa.py_buffer(data[inside])).cast(pa.string())
    n_words = np.diff(words.first)
    n_removed = n_words - np.diff(np.searchsorted(kept, words.first))
    return pa.record_batch([batch.column("doc_id"), pa.array(n_words), pa.array(n_removed), text], names=["doc_id", "n_words", "n_removed", "text"])


def drop_repeated_passages(documents: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word that lies in a window of ``length`` words which also starts earlier: in a
    document with a smaller ``doc_id``, or further up in the same one.

    Returns ``doc_id, n_words, n_removed, text`` for each row; ``text`` has the words that stay,
    joined by one blank. A null text has no words and becomes empty. A null id comes before all
    others. Rows of equal id and text count as one document and get the same result; those of equal
    id and different text are ordered by a hash of the text. Other columns are left out."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns({"doc": doc, "tie": F.hash("text")})
    passage = F.struct("start", "n", "anchor", (F.col("size") > LARGEST).alias("large"))
    places = _first_passages(texts, length).groupBy(*_KEY).agg(
        F.collect_list(F.when(F.col("size") == 1, F.struct("start", "n"))).alias("first"),
        F.collect_list(F.when(F.col("size") > 1, passage)).alias("open"),
    )
    placed = texts.join(places, _KEY, "left")
    cut = map_batches(placed, lambda b: _cut(b, length), "anchor long, content long, doc long, tie int, start int, words binary", "text")
    different = cut.groupBy("anchor", "content").agg(F.min(F.struct(*_KEY, "start", "words")).alias("first"))
    shards = different.select("anchor", "first.*").repartition("anchor").sortWithinPartitions("anchor", *_KEY, "start")
    unmatched = shards.mapInArrow(lambda b: _unmatched(b, length), "doc long, tie int, start int")
    unmatched = unmatched.groupBy(*_KEY).agg(F.collect_list("start").alias("unmatched"))
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string"
    return map_batches(placed.join(unmatched, _KEY, "left"), lambda b: _result(b, length), schema, "text")
