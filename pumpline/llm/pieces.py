"""SentencePiece encoding and decoding with a Viterbi search that words with equal beginnings share.

Texts are cut into words that carry their leading blanks. Each distinct word is encoded once: in
sorted order, which is a depth-first walk through the trie of words, a word goes on from the
forward scores of the beginning that it shares with the word before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import Spans, slices, utf8

#: Distinct words whose pieces a task remembers before it starts afresh.
REMEMBERED = 1_000_000
#: What each piece costs besides its rank where the vocabulary is one of merges.
MERGED = 5.0


@dataclass
class Pieces:
    """A vocabulary: text and log probability of each ordinary piece, and the ids of single bytes."""

    texts: dict[str, tuple[int, float]]
    single: list[int]
    size: int

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read a SentencePiece model file with byte pieces.

        A file of merges gives ranks in place of log probabilities. Frequencies of pieces fall about
        as their rank rises, so rank r counts as -log(r + 2), less MERGED for each piece: merging goes
        on while it can, and so ends with few pieces."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        single = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        if len(single) != 256:
            raise ValueError("the model has no pieces for single bytes, so it cannot encode every text")
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in plain])
        if len(plain) and (scores == np.round(scores)).all():
            scores = -np.log(2 - scores) - MERGED
        texts = {model.id_to_piece(i).replace("▁", " "): (i, float(s)) for i, s in zip(plain, scores, strict=True)}
        if any(" " in t.lstrip(" ") for t in texts):
            raise ValueError("the model has pieces that reach over the end of a word")
        return cls(texts, [single[b] for b in range(256)], len(ids))

    def trie(self) -> list[dict]:
        """Nodes as dictionaries from a character to (next node, piece or -1, score); the root is 0."""
        nodes: list[dict] = [{}]
        for text, (piece, score) in self.texts.items():
            at = 0
            for i, c in enumerate(text):
                child, own, worth = nodes[at].get(c, (0, -1, 0.0))
                if not child:
                    child = len(nodes)
                    nodes.append({})
                nodes[at][c] = (child, piece, score) if i == len(text) - 1 else (child, own, worth)
                at = child
        return nodes

    def bytes_by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all pieces in a row and each piece's offset; control pieces have none."""
        parts = [b""] * self.size
        for text, (piece, _) in self.texts.items():
            parts[piece] = text.encode()
        for b, piece in enumerate(self.single):
            parts[piece] = bytes([b])
        return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def encode_sorted(words: list[str], pieces: Pieces, nodes: list[dict]) -> Iterator[list[int]]:
    """The best pieces of each word of a sorted list.

    ``best[i]`` is the score of the first i characters, ``back[i]`` their last piece and its start,
    and ``alive[i]`` the pieces that may still go on after them. All three hold for any word that
    begins alike, so only the characters after the common beginning are new."""
    worst = min((s for _, s in pieces.texts.values()), default=0.0) - 10
    best: list[float] = [0.0]
    back: list[tuple[int, int]] = [(0, -1)]
    alive: list[list[tuple[int, int]]] = [[]]
    last = ""
    for word in words:
        shared, most = 0, min(len(word), len(last))
        while shared < most and word[shared] == last[shared]:
            shared += 1
        del best[shared + 1 :], back[shared + 1 :], alive[shared + 1 :]
        for i in range(shared, len(word)):
            c, top, how, on = word[i], -1e300, (i, -1), []
            for start, node in (*alive[i], (i, 0)):
                step = nodes[node].get(c)
                if step is None:
                    if start == i:  # no piece begins with this character: its bytes stand for it
                        if best[i] + worst > top:
                            top, how = best[i] + worst, (i, -1)
                    continue
                child, piece, score = step
                if piece >= 0 and best[start] + score > top:
                    top, how = best[start] + score, (start, piece)
                elif piece < 0 and start == i and best[i] + worst > top:
                    top, how = best[i] + worst, (i, -1)
                if nodes[child]:
                    on.append((start, child))
            best.append(top)
            back.append(how)
            alive.append(on)
        last, out, at = word, [], len(word)
        while at:
            start, piece = back[at]
            if piece >= 0:
                out.append(piece)
            else:
                out.extend(pieces.single[b] for b in reversed(word[start:at].encode()))
            at = start
        out.reverse()
        yield out


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of ranges that begin at ``starts``, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Encoder:
    """Encodes columns of texts and remembers the pieces of the words that it has met."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.nodes = pieces, pieces.trie()
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of words
        self.place = np.zeros(0, np.int64)  # of their pieces
        self.offsets, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row and where each text's begin."""
        data, offsets = utf8(column)
        blank = data == 32
        new = np.zeros(len(data) + 1, bool)
        new[1:-1] = blank[1:] & ~blank[:-1]
        new[offsets] = True
        start = np.flatnonzero(new[:-1])
        end = np.append(start[1:], len(data))
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(len(column) + 1, np.int64)
        value, first, which = np.unique(Spans(data, offsets, np.ones(256, bool)).hash(start, end), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, value), max(len(self.known) - 1, 0))
        fresh = np.flatnonzero(self.known[at] != value) if len(self.known) else np.arange(len(value))
        if len(fresh):
            raw = data.tobytes()
            words = sorted((raw[s:e].decode("utf-8", "replace"), i) for s, e, i in zip(start[first[fresh]].tolist(), end[first[fresh]].tolist(), fresh.tolist(), strict=True))
            found = list(encode_sorted([w for w, _ in words], self.pieces, self.nodes))
            sizes = np.fromiter((len(f) for f in found), np.int64, len(found))
            place = np.arange(len(self.offsets) - 1, len(self.offsets) - 1 + len(found))
            self.ids = np.concatenate([self.ids, np.fromiter((i for f in found for i in f), np.int32, int(sizes.sum()))])
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(sizes)])
            known = np.concatenate([self.known, value[[i for _, i in words]]])
            order = np.argsort(known, kind="stable")
            self.known, self.place = known[order], np.concatenate([self.place, place])[order]
        place = self.place[np.searchsorted(self.known, value)][which]
        sizes = self.offsets[place + 1] - self.offsets[place]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[_ragged(self.offsets[place], sizes)], total[np.searchsorted(start, offsets)]


def decode_ids(ids: np.ndarray, offsets: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts that rows of ids stand for, and where each text begins."""
    data, begin = table
    sizes = begin[ids + 1] - begin[ids]
    total = np.concatenate([[0], np.cumsum(sizes)])
    return data[_ragged(begin[ids], sizes)], total[offsets]


def _marked(column: pa.Array) -> pa.Array:
    """Texts with the blank that marks their first word as the beginning of one; empty ones stay."""
    return pc.if_else(pc.equal(column, ""), column, pc.binary_join_element_wise("", column, " "))


def encode(documents: DataFrame, pieces: Pieces, size: int = 1 << 19) -> DataFrame:
    """The pieces of each whole text: ``doc_id, ids, n_tokens`` and ``restored``.

    ``restored`` tells whether decoding the ids gives the very text back. White space and the mark
    that SentencePiece writes for a blank are kept as they are, and a text begins with the mark of a
    word, as the tokenizer has it. A null text has no ids (null)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = Encoder(pieces), pieces.bytes_by_id()
        for batch in slices(batches, "text", size):
            column = _marked(batch.column("text"))
            ids, first = encoder.encode(column)
            back, offsets = decode_ids(ids, first, table)
            data, true = utf8(column)
            same = np.diff(offsets) == np.diff(true)
            if len(back) == len(data) and same.all():
                wrong = np.searchsorted(true, np.flatnonzero(back != data), "right") - 1
                same[wrong] = False
            absent = column.is_null()
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids), mask=absent)
            yield pa.record_batch([batch.column("doc_id"), lists, pa.array(np.diff(first)), pa.array(same)], names=["doc_id", "ids", "n_tokens", "restored"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, ids array<int>, n_tokens long, restored boolean")


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """The texts of ``doc_id, ids``: ``doc_id, text``, without the mark of the first word. Null ids give a null text. Ids that are null
    or that the vocabulary lacks raise an error."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces.bytes_by_id()
        for batch in batches:
            column = batch.column("ids")
            sizes = column.value_lengths().fill_null(0).to_numpy()
            first = np.concatenate([[0], np.cumsum(sizes)])
            ids = column.flatten()
            if ids.null_count or len(ids) and not 0 <= (n := ids.to_numpy()).min() <= n.max() < pieces.size:
                raise ValueError("ids are not of this vocabulary")
            data, offsets = decode_ids(ids.to_numpy(), first, table)
            raw = data.tobytes()
            texts = [None if gone else raw[s + 1 : e].decode("utf-8", "replace") for s, e, gone in zip(offsets[:-1], offsets[1:], column.is_null().to_pylist(), strict=True)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("ids").cast("array<int>").alias("ids")).mapInArrow(run, "doc_id long, text string")
