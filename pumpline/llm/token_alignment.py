"""Which tokens of one tokenizer stand for the same bytes as which of another.

Both token sequences of a text end at the same byte, and wherever two tokens end together, a group
of matching tokens ends. Most groups hold one token each. So the search compares whole stretches of
the two lists of token ends at once, doubling the stretch while all ends agree, and looks at single
tokens only where they stop agreeing.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .tables import map_batches, stored

#: How byte-level vocabularies part a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of more characters take the slower library, since long white space ends the other.
LONG = 300_000
#: Id pairs, at most, whose counts are sent to all tasks.
FREQUENT = 50_000


class ByteTokenizer:
    """A byte-level vocabulary in the JSON format of ``tokenizers``; it encodes a blank and the text.

    ``tiktoken`` gives the same ids in a quarter of the time, if ids count up in merge order."""

    def __init__(self, definition: str):
        self.definition = definition

    @classmethod
    def load(cls, path: str) -> ByteTokenizer:
        with open(path, encoding="utf-8") as f:
            return cls(f.read())

    def __getstate__(self) -> dict[str, str]:
        return {"definition": self.definition}

    @cached_property
    def tokens(self) -> list[bytes]:
        """The bytes of each id. Bytes that print stand for themselves, the others for the
        characters from 256 on."""
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        definition = json.loads(self.definition)
        special = {t["content"] for t in definition["added_tokens"]}
        vocabulary = definition["model"]["vocab"] | {t["content"]: t["id"] for t in definition["added_tokens"]}
        found = [b""] * (max(vocabulary.values()) + 1)
        for text, i in vocabulary.items():
            found[i] = b"" if text in special else bytes(byte[c] for c in text)
        return found

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        ranks = {t: i for i, t in enumerate(self.tokens) if t}
        if any(bytes([i]) not in ranks for i in range(256)):
            raise ValueError("a byte-level vocabulary has a token for each single byte")
        return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _complete(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if len(text) > LONG:
            return self._complete.encode(f" {text}", add_special_tokens=False).ids
        return self._fast.encode_ordinary(f" {text}")


class PieceTokenizer:
    """A SentencePiece model that puts a blank before the text itself."""

    def __init__(self, model: bytes):
        self.model = model

    @classmethod
    def load(cls, path: str) -> PieceTokenizer:
        with open(path, "rb") as f:
            return cls(f.read())

    def __getstate__(self) -> dict[str, bytes]:
        return {"model": self.model}

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def tokens(self) -> list[bytes]:
        p = self._processor
        pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        return [bytes([int(t[3:5], 16)]) if p.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(pieces)]

    def encode(self, text: str) -> list[int]:
        return self._processor.encode(text)


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of all groups that hold more than one token on a side, as positions in ``a`` and ``b``.

    ``a`` and ``b`` are the byte ends of two token sequences, whose last ends agree. Tokens without
    a link here match one to one, in order."""
    size, n = a.itemsize, len(a)
    whole_a, whole_b = a.tobytes(), b.tobytes()
    a, b = [*a.tolist(), -1], [*b.tolist(), -2]  # different ends behind the last ones stop the search
    links_a: list[int] = []
    links_b: list[int] = []
    link_a, link_b = links_a.append, links_b.append
    i = j = 0
    while i < n:
        step = 8
        while i < n and whole_a[i * size : (i + step) * size] == whole_b[j * size : (j + step) * size]:
            i, j, step = i + step, j + step, 2 * step
        if i >= n:
            break
        while step > 8:
            step //= 2
            if whole_a[i * size : (i + step) * size] == whole_b[j * size : (j + step) * size]:
                i, j = i + step, j + step
        x, y = a[i], b[j]
        while x == y:
            i += 1
            j += 1
            x, y = a[i], b[j]
        if i >= n:
            break
        while x != y:
            link_a(i)
            link_b(j)
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        link_a(i)
        link_b(j)
        i += 1
        j += 1
    return np.array(links_a, np.int64), np.array(links_b, np.int64)


@cache
def _decimal(n: int) -> np.ndarray:
    """The digits of the numbers below ``n`` as rows of bytes, filled up with zeros, and a free byte."""
    return np.array([str(i) for i in range(n)], "S").view(np.uint8).reshape(n, -1)[:, [*range(len(str(n - 1))), -1]]


class Alignment:
    """The tokens of many texts, their groups and links.

    A text has no tokens where it is null or empty, or where the tokens of one side don't restore it.
    ``first_a[i]:first_a[i + 1]`` are the tokens of text ``i``; ``link_a`` and ``link_b`` list the
    positions of all token pairs that share bytes."""

    def __init__(self, texts: Sequence[str | None], a: ByteTokenizer, b: PieceTokenizer):
        sides: list[list[list[int]]] = [[], []]
        for text in texts:
            ids = [t.encode(text) if text else [] for t in (a, b)]
            if text:
                # The other side has a token for each single byte and so restores every text.
                if b"".join(map(b.tokens.__getitem__, ids[1])) != b" " + text.encode():
                    ids = [[], []]
            for side, x in zip(sides, ids, strict=True):
                side.append(x)
        flat = [np.concatenate([np.zeros(0, np.int64), *(np.array(x, np.int64) for x in side)]) for side in sides]
        self.first_a, self.first_b = (np.cumsum([0, *map(len, side)]) for side in sides)
        self.a, self.b = flat
        self.size = max(len(a.tokens), len(b.tokens))
        ends = [np.cumsum(np.array([len(x) for x in t.tokens])[ids]) for t, ids in zip((a, b), flat, strict=True)]
        link_a, link_b = shared_ends(*ends)
        one_a, one_b = np.ones(len(self.a), bool), np.ones(len(self.b), bool)
        one_a[link_a] = one_b[link_b] = False
        #: Whether each token is the last of its group on its side.
        self.last_a, self.last_b = one_a.copy(), one_b.copy()
        last = ends[0][link_a] == ends[1][link_b]
        self.last_a[link_a[last]] = self.last_b[link_b[last]] = True
        self.link_a = np.concatenate([link_a, np.flatnonzero(one_a)])
        self.link_b = np.concatenate([link_b, np.flatnonzero(one_b)])

    def groups(self) -> list[str]:
        """The groups of each text, such as ``5,8|12;9|7,3``: ids of both sides in order."""
        n_a, n_b = (np.r_[0, np.flatnonzero(x) + 1] for x in (self.last_a, self.last_b))
        group_a, group_b = (np.cumsum(x) - x for x in (self.last_a, self.last_b))
        ids = np.zeros(len(self.a) + len(self.b), np.int64)
        mark = np.full(len(ids), ord(","), np.uint8)
        place = np.arange(len(self.a)) + n_b[group_a]
        ids[place], mark[place[self.last_a]] = self.a, ord("|")
        place = np.arange(len(self.b)) + n_a[group_b + 1]
        ids[place], mark[place[self.last_b]] = self.b, ord(";")
        digits = _decimal(self.size)[ids]
        digits[:, -1] = mark
        shown = digits > 0
        text = digits[shown].tobytes().decode()
        end = np.r_[0, np.cumsum(shown.sum(axis=1))][self.first_a + self.first_b]
        return [text[x : max(x, y - 1)] for x, y in zip(end[:-1], end[1:], strict=True)]

    def id_pairs(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, id pair (``a * size + b``) and number of links of all pairs that a text links."""
        text = np.searchsorted(self.first_a, self.link_a, "right") - 1
        top = int(self.a.max(initial=0) + 1) * size
        key = np.sort(text * top + self.a[self.link_a] * size + self.b[self.link_b])
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
        return key[first] // top, key[first] % top, np.diff(np.r_[first, len(key)])


def align_texts(documents: DataFrame, a: ByteTokenizer, b: PieceTokenizer) -> DataFrame:
    """``doc_id, groups`` of each row; see Alignment.groups. Texts without tokens have ''."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column("doc_id"), pa.array(Alignment(batch.column("text").to_pylist(), a, b).groups(), pa.string())], names=["doc_id", "groups"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), run, f"doc_id {kind}, groups string", "text")


def alignment_statistics(documents: DataFrame, a: ByteTokenizer, b: PieceTokenizer) -> DataFrame:
    """How well the tokens of each text match, measured by how common each id pair is in all texts.

    Returns for each row ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.
    A pair's count is the number of rows that link it. ``count_sum`` adds the counts of all links,
    ``n_best`` tells for how many of them no other partner of the same ``a`` id is more common, and
    ``groups_sha256`` is a checksum of the groups. A text that is null, empty or not restored by the
    tokens of one side has zeros and ''. Rows of equal id each count. Other columns are left out."""
    size = len(b.tokens)
    numbers = ["n_a", "n_b", "n_groups", "n_links"]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Alignment(batch.column("text").to_pylist(), a, b)
        text, pair, times = found.id_pairs(size)
        rows = np.arange(len(batch) + 1)
        links = pa.StructArray.from_arrays([pa.array(pair), pa.array(times)], names=["pair", "times"])
        n_a, n_b = np.diff(found.first_a), np.diff(found.first_b)
        n_groups = np.diff(np.r_[0, np.cumsum(found.last_a)][found.first_a])
        checksum = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.groups()]
        return pa.record_batch(
            [
                batch.column("doc_id"),
                batch.column("row"),
                *map(pa.array, (n_a, n_b, n_groups, n_a + n_b - n_groups)),
                pa.array(checksum, pa.string()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(text, rows).astype(np.int32)), links),
            ],
            names=["doc_id", "row", *numbers, "groups_sha256", "links"],
        )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, row long, {' long, '.join(numbers)} long, groups_sha256 string, links array<struct<pair:long,times:long>>"
    rows = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    aligned = stored(map_batches(rows, run, schema, "text"), "aligned")
    pairs = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    # One id has at most as many partners as the other vocabulary has ids.
    most = F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / size)))
    pairs = stored(pairs.withColumn("best", F.col("n") == most), "id-pairs")
    # At most FREQUENT pairs can hold that share of all rows. They make up most links and go to all
    # tasks; only links of the other pairs are shuffled to meet their counts.
    total = pairs.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(pairs.where(F.col("n") * FREQUENT >= total))
    links = aligned.select("row", F.inline("links"))
    rare = links.join(frequent, "pair", "left_anti").join(pairs.hint("shuffle_hash"), "pair")
    sums = links.join(frequent, "pair").unionByName(rare).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return aligned.join(sums, "row", "left").select("doc_id", *numbers, *counts, "groups_sha256")
