"""Aligned tokens against a comparison of all token ranges, over invented texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from pumpline.llm import token_alignment

TEXTS = [
    None, "", " ", "one", "two words", "É ß 漢字 x 🙂", "<|endoftext|> <s></s> <0x41>", "a▁b", "\n\n  tab\t\x00 end ", "same text", "same text",
    "The pumping station's outlet pressure fell to 412 kPa overnight.", "antidisestablishmentarianism " * 40, "x" * 5000, " " * 3000 + "y",
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return (
        token_alignment.ByteTokenizer.load(f"{folder}/byte_bpe_50k.json"),
        token_alignment.PieceTokenizer.load(f"{folder}/piece_bpe_32k.model"),
    )


def ranges(tokens, ids):
    end = 0
    for i in ids:
        end += len(tokens[i])
        yield end - len(tokens[i]), end


def direct(text, a, b):
    """Groups and links by comparing every token range with every other."""
    if not text:
        return "", []
    ids_a, ids_b = a._complete.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    if any(b"".join(t.tokens[i] for i in ids) != (" " + text).encode() for t, ids in ((a, ids_a), (b, ids_b))):
        return "", []
    at_a, at_b = list(ranges(a.tokens, ids_a)), list(ranges(b.tokens, ids_b))
    links = [(ids_a[i], ids_b[j]) for i, (s, e) in enumerate(at_a) for j, (t, f) in enumerate(at_b) if s < f and t < e]
    cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
    groups = []
    for low, high in zip([0, *cuts], cuts, strict=False):
        sides = [",".join(str(i) for i, (s, e) in zip(ids, at, strict=True) if low <= s and e <= high) for ids, at in ((ids_a, at_a), (ids_b, at_b))]
        groups.append("|".join(sides))
    return ";".join(groups), links


@pytest.mark.parametrize("frequent", [50_000, 200])
def test_statistics_match_a_direct_comparison(spark, tokenizers, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    a, b = tokenizers
    expected = [direct(t, a, b) for t in TEXTS]
    counts = Counter(pair for _, links in expected for pair in set(links))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    frame = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, links string").repartition(3)
    found = {r.doc_id: r for r in token_alignment.alignment_statistics(frame, a, b).collect()}
    assert len(found) == len(TEXTS)
    for i, (groups, links) in enumerate(expected):
        r = found[i]
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert (r.n_groups, r.n_links) == (len(groups.split(";")) if groups else 0, len(links))
        assert (r.n_best, r.count_sum) == (sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links))
    assert found[7].n_a == found[0].n_a == 0 and found[6].n_a > 10
    assert {r.doc_id: r.groups for r in token_alignment.align_texts(frame, a, b).collect()} == {i: g for i, (g, _) in enumerate(expected)}


def test_empty_table(spark, tokenizers):
    assert token_alignment.alignment_statistics(spark.createDataFrame([], "doc_id long, text string"), *tokenizers).collect() == []


def test_both_libraries_give_the_same_ids(tokenizers, monkeypatch):
    rng = np.random.default_rng(6)
    texts = ["".join(map(chr, rng.integers(1, top, 200))) for top in (128, 0x500, 0x3100) for _ in range(100)]
    fast = [tokenizers[0].encode(t) for t in texts]
    monkeypatch.setattr(token_alignment, "LONG", 0)
    assert [tokenizers[0].encode(t) for t in texts] == fast


def test_long_white_space(tokenizers):
    text = "\n" * 3_000_000 + "end"
    assert b"".join(tokenizers[0].tokens[i] for i in tokenizers[0].encode(text)) == (" " + text).encode()


def test_stretches_of_any_length():
    rng = np.random.default_rng(7)
    for _ in range(300):
        end = int(rng.integers(1, 60))
        a, b = (np.array(sorted({end, *rng.choice(np.arange(1, end + 1), int(rng.integers(0, end + 1)), replace=False).tolist()})) for _ in "ab")
        link_a, link_b = token_alignment.shared_ends(a, b)
        rest = set(range(len(a))) - set(link_a.tolist()), set(range(len(b))) - set(link_b.tolist())
        links = {*zip(link_a.tolist(), link_b.tolist(), strict=True), *zip(*map(sorted, rest), strict=True)}
        start_a, start_b = np.r_[0, a[:-1]], np.r_[0, b[:-1]]
        assert links == {(i, j) for i in range(len(a)) for j in range(len(b)) if start_a[i] < b[j] and start_b[j] < a[i]}
