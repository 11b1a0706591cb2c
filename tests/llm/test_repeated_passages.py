"""Removed passages against a search of all windows, over invented texts."""

import numpy as np
import pytest

from pumpline.llm import repeated_passages

WORDS = "river stone amber window garden silver motion paper candle forest harbor".split()


def brute_force(texts, length):
    """Texts in order of id; the words of each that stay."""
    seen, kept = set(), []
    for text in texts:
        words = (text or "").encode().split()
        removed = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                removed[i : i + length] = [True] * length
            seen.add(window)
        kept.append((len(words), sum(removed), b" ".join(w for w, r in zip(words, removed, strict=True) if not r).decode()))
    return kept


def corpus():
    rng = np.random.default_rng(5)
    say = lambda n: " ".join(rng.choice(WORDS, n))
    notice, story = say(45), say(400).split()
    texts = [None, "", " \n\t ", "one", "É ß 漢字 x " * 30, "a " * 70, "a " * 70, "a b " * 60, " ".join(story)]
    texts += [f"{say(5 + i)}\n{notice} \t {say(30)}" for i in range(40)]
    texts += [" ".join(story[: 10 * i] + ["new"] + story[10 * i :]) for i in range(40)]
    texts += [" \n ".join(story[i : i + 60]) for i in range(0, 300, 7)]
    return texts


@pytest.mark.parametrize(("length", "largest"), [(20, 4000), (20, 1), (20, 5), (6, 4000)])
def test_removed_words_match_a_search_of_all_windows(spark, monkeypatch, length, largest):
    monkeypatch.setattr(repeated_passages, "LARGEST", largest)
    texts = corpus()
    rows = [(i, t, "en", 1, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, doc int, first string").repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.drop_repeated_passages(documents, length).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts, length)


def test_rows_that_share_an_id(spark):
    passage = " ".join(map(str, range(25)))
    rows = [(1, passage), (1, passage), (None, "x"), (2, passage), (2, passage + " more")]
    found = repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.text) for r in found) == [(0, 0, "x"), (1, 0, passage), (1, 0, passage), (2, 25, ""), (2, 25, "more")]


def test_empty_table(spark):
    assert repeated_passages.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_automaton_tells_the_longest_earlier_run():
    rng = np.random.default_rng(2)
    automaton, earlier = repeated_passages.SuffixAutomaton(), []
    for _ in range(40):
        passage = [str(x) for x in rng.integers(0, 3, 12)]
        expected = []
        for end in range(1, len(passage) + 1):
            before = [*earlier, passage[: end - 1]]
            runs = {tuple(p[i:j]) for p in before for i in range(len(p)) for j in range(i, len(p) + 1)}
            expected.append(max((n for n in range(end + 1) if tuple(passage[end - n : end]) in runs), default=0))
        assert automaton.add(passage) == expected
        earlier.append(passage)
