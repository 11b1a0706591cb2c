"""Corpus operators against brute force, exact round trips and held-out rows; odd rows everywhere."""

import itertools
import os
import re

import numpy as np
import pytest

from pumpline.llm import binary_codes, language, links, mixing, near_copies, pieces, quality_grades, quality_rules, secret_scan, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, key string, row string, size int"
WORDS = "river stone amber window garden silver motion paper candle forest harbor yellow signal copper meadow thunder".split()


def sentence(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def frame(spark, texts, source=None):
    """Documents with extra columns whose names the operators also use."""
    rows = [(i, t, "en", source(i) if source else "a", None, True, "k", "r", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


ODD = [None, "", " \n\t ", "one", "two words", "É ß 漢字 ▁ x", "x" * 300_000, "same text here now", "same text here now", "a\n\na\n"]


def components(n, linked):
    root = list(range(n))
    for _ in range(n):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80), (1, 50)])
def test_near_copies_match_brute_force(spark, width, percent):
    texts = list(ODD)
    for group in range(6):
        base = sentence(group, 60).split()
        for edit in range(6):
            words = list(base)
            for i in range(edit):
                words[(7 * i + edit) % 60] = f"edit{edit}{i}"
            texts.append(" ".join(words).upper() if edit == 1 else " \n".join(words))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append(set(zip(*(w[i:] for i in range(width)), strict=False)) or ({tuple(w)} if w else set()))
    pairs = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    got = {r.doc_id: r for r in near_copies.near_copies(frame(spark, texts), width, percent).collect()}
    root = components(len(texts), pairs)
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].kept for i in range(len(texts))] == [r == i for i, r in enumerate(root)]


def test_near_copies_keep_one_row_of_each_group_and_all_columns(spark):
    docs = frame(spark, [*ODD, *ODD]).union(frame(spark, ["same text here now"]).selectExpr("null", "* except(doc_id)"))
    kept = near_copies.drop_near_copies(docs.union(docs.where("doc_id = 3")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [0, 1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12]
    assert kept.where("doc_id is null").count() == 1


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    found = links.components(spark.createDataFrame(path + star, "a long, b long"), "test")
    assert {(r.id, r.component) for r in found.collect()} == {(i, 0) for i in range(1, 41)} | {(100 + i, 100) for i in range(1, 50)}


def test_large_keys_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK", 7)
    rows = spark.range(60).selectExpr("1L as key", "id", "1L as copies", "id % 10 as x")
    found = links.links_by_key(rows, lambda t: t["x"].to_numpy(), lambda x, a, b: x[a][:, None] == x[b], "test")
    totals = found.groupBy("id").agg({"links": "sum", "root": "min"}).collect()
    assert {(r.id, r["sum(links)"]) for r in totals} == {(i, 5) for i in range(60)}


def test_near_vectors_match_exact_cosines(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 16))
    vectors = [v + rng.normal(size=16) * noise for v in base for noise in (0, 0.02, 0.05, 0.1)]
    rows = [(i, [float(x) for x in v], i % 2 if i < 8 else 0) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, rows[9][1], 0), (n + 1, rows[9][1], 0), (n + 2, [2 * x for x in rows[9][1]], 0)]
    odd = [(n + 3, None, 0), (n + 4, [0.0] * 16, 0), (n + 5, [float("nan")] * 16, 0), (n + 6, [None] * 16, 0), (n + 7, rows[9][1], None), (n + 8, [], 0), (n + 9, [1.0], 0)]
    frame = spark.createDataFrame([(*r, 5) for r in rows + odd], "vec_id long, embedding array<double>, label int, links int")
    got = {r.vec_id: r for r in binary_codes.near_vectors(frame).collect()}
    x, label = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.9 * near.sum()
    assert got[n + 2].n_links >= 3 and got[n].component_id == got[9].component_id
    assert all(got[r[0]].n_links == 0 and got[r[0]].component_id == r[0] and got[r[0]].kept for r in odd)


def test_language_of_unseen_texts(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.learn_language(documents.where("doc_id % 4 != 2"))
    found = language.identify(documents.where("doc_id % 4 = 2"), model).join(documents, "doc_id")
    assert found.where("lang_pred = lang").count() > 0.95 * found.count()
    odd = {r.doc_id: r for r in language.identify(frame(spark, [*ODD, "123 !?"]), model).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2, 10)] == ["und"] * 4 and odd[3].lang_pred != "und" and 0 <= odd[3].score <= 1
    assert language.learn_language(documents.limit(0)) is None
    assert {r.lang_pred for r in language.identify(frame(spark, ODD), None).collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    labelled = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").join(labels, "doc_id")
    model = toxicity.learn_toxicity(labelled.where("doc_id % 4 != 2"))
    found = toxicity.score_toxicity(labelled.where("doc_id % 4 = 2"), model).join(labels, "doc_id")
    toxic, other = found.where("toxic = 1"), found.where("toxic = 0")
    assert toxic.where("predicted = 1").count() > 0.85 * toxic.count()
    assert other.where("predicted = 1").count() < 0.03 * other.count()
    odd = frame(spark, ODD)
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.drop_toxic(odd, model).columns == odd.columns
    nothing = toxicity.learn_toxicity(labelled.limit(0))
    assert {r.score for r in toxicity.score_toxicity(odd, nothing).collect()} == {0.5}


def test_isotonic_curve_rises():
    x, y = isotonic = toxicity.isotonic(np.array([1.0, 2, 3, 4, 5]), np.array([0.0, 1, 0, 1, 1]))
    assert len(isotonic) == 2 and (np.diff(x) > 0).all() and np.allclose(np.interp([1, 2.5, 5], x, y), [0, 0.5, 1])


def test_toxicity_scores_keep_their_meaning_in_a_sample(spark):
    """One text in ten is toxic, and nothing in the words tells which."""
    rows = spark.createDataFrame([(i, sentence(i, 30), int(i % 10 == 0)) for i in range(3000)], "doc_id long, text string, toxic int")
    scores = [r.score for r in toxicity.score_toxicity(rows, toxicity.learn_toxicity(rows, per_class=150)).collect()]
    assert 0.05 < np.mean(scores) < 0.2
    x, y, n = np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]), np.array([3, 1, 2, 1])
    assert np.allclose(np.interp(x, *toxicity.isotonic(x, y, n)), np.interp(x, *toxicity.isotonic(np.repeat(x, n), np.repeat(y, n))))


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_every_text_survives_encoding_and_decoding(spark, vocabulary):
    texts = [*ODD, "  two  blanks ", "tab\there", "▁marks▁ ▁", "emoji 😀 <s> </s> <0x41>", sentence(3, 500)]
    encoded = pieces.encode(frame(spark, texts), vocabulary)
    assert all(r.restored for r in encoded.collect())
    assert {r.doc_id: r.text for r in pieces.decode(encoded, vocabulary).collect()} == dict(enumerate(texts))


def test_shared_prefixes_give_the_best_segmentation(vocabulary):
    nodes = vocabulary.trie()
    words = sorted({" " + a + b for a in WORDS for b in ("", "s", "ing", "ed", "é漢")})
    score = {i: s for i, s in vocabulary.texts.values()}
    worst = min(score.values()) - 10
    for word, ids in zip(words, pieces.encode_sorted(words, vocabulary, nodes), strict=True):
        best = [0.0] + [-1e9] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                part = word[start:end]
                worth = vocabulary.texts[part][1] if part in vocabulary.texts else worst if len(part) == 1 else -1e9
                best[end] = max(best[end], best[start] + worth)
        missing = sum(c not in vocabulary.texts for c in word)
        assert np.isclose(sum(score.get(i, 0.0) for i in ids) + missing * worst, best[-1])


def test_quality_counts_and_verdicts(spark):
    good = [sentence(i, 80) for i in range(30)]
    bad = [" ".join(w + "###" for w in sentence(i, 80).split()) for i in range(6)]
    texts = [*ODD, *good, *bad, "a b c a b c d", "x y\nx y\n\n x y\nx y"]
    got = {r.doc_id: r for r in quality_rules.quality_votes(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = list(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)} if len(words) < 1000 else set()
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][1:6]) == expected, text
        assert got[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert all(got[len(ODD) + i].kept for i in range(30)) and not any(got[len(ODD) + 30 + i].kept for i in range(6))
    assert quality_rules.quality_votes(frame(spark, [None]).limit(0)).count() == 0


def test_grades_of_unseen_texts(spark):
    rows = [(i, [sentence(i, 60), sentence(i, 60).upper() + "!!", "### " * 40][i % 3], 2 - i % 3) for i in range(240)]
    graded = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality_grades.learn_grades(graded.where("doc_id < 180"))
    found = quality_grades.grade_texts(graded.where("doc_id >= 180"), model).join(graded, "doc_id").collect()
    assert all(abs(r.expected_grade - r.grade) < 0.5 and r.kept == (r.grade >= 1) for r in found)
    assert quality_grades.grade_texts(frame(spark, ODD), quality_grades.learn_grades(graded.limit(0))).where("tail = 0.5").count() == len(ODD)


def test_grades_keep_their_meaning_in_a_sample(spark):
    """Nine texts in ten have grade 1, and nothing in the words tells which."""
    rows = spark.createDataFrame([(i, sentence(i, 30), int(i % 10 > 0)) for i in range(3000)], "doc_id long, text string, grade int")
    tails = [r.tail for r in quality_grades.grade_texts(rows, quality_grades.learn_grades(rows, per_grade=150)).collect()]
    assert 0.8 < np.mean(tails) < 0.97


def test_forest_keeps_the_shares_of_its_labels_in_a_sample(spark):
    """Equal findings, made up for the test, of which one in ten is labelled false."""
    rows = spark.createDataFrame([("abcdef0123456789", f"{sentence(i, 3)} = ", "", int(i % 10 > 0)) for i in range(2000)], "finding string, before string, after string, label int")
    scored = secret_scan.train_forest(rows, per_class=100).transform(secret_scan.looks(rows.limit(1))).first()
    assert 0.8 < scored.probability[1] < 0.97


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><li>Menu</li></nav><div class="ad">Buy</div>
<article><h1>Head&amp;line</h1><p><b>First <br>part<p>Second&nbsp; &lt;b&gt;</p><script>var a="</p>";</script><div class="comments"><p>Nice</p></div></article>
<footer>&copy; us</footer>"""


STORY = "<h1>Headline</h1><p>" + "The station was closed. " * 9 + "</p><p>It opens again on Monday.</p>"
TOLD = ["Headline", "The station was closed. " * 8 + "The station was closed.", "It opens again on Monday."]


def test_secrets_are_told_from_look_alikes(spark):
    """All keys here are made up for the test."""
    key = lambda i: "".join(np.random.default_rng(i).choice(list("abcdef0123456789"), 40))
    texts = [f'{sentence(i, 9)} token = "{key(i)}" {sentence(i, 4)}' for i in range(40)]
    texts += [f"{sentence(i, 5)} commit {key(i)} and /usr/share/{sentence(i, 3).replace(' ', '/')}" for i in range(40)]
    docs = frame(spark, [*ODD, *texts])
    found = {r.doc_id - len(ODD) for r in secret_scan.scan_secrets(docs).collect()}
    assert found == set(range(40))
    clean = {r.doc_id: r for r in secret_scan.redact_secrets(docs).collect()}
    assert len(clean) == docs.count() and list(clean[0].asDict()) == docs.columns
    assert "[SECRET]" in clean[len(ODD)].text and key(0) not in clean[len(ODD)].text
    assert [clean[i].text for i in range(len(ODD))] == ODD and clean[len(ODD) + 50].text == texts[50]
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0


def test_short_passwords_and_those_in_addresses_are_masked(spark):
    """All passwords here are made up for the test."""
    word = lambda i: "".join(np.random.default_rng(i).choice(list("abcdefgh23456789"), 5)) + "7k"
    forms = ['password = "{}!x"', "db_password_of_main_service: {}@q", "see postgres://admin:{}!@db.host/x", "my_database_password={}", '{{"pwd": "{}$ 1"}}']
    texts = [f"{sentence(i, 9)} {forms[i % 5].format(word(i))} {sentence(i, 4)} {word(i)}9" for i in range(100)]
    plain = [f"the secret {sentence(i, 3)} and a token of {sentence(i, 5)}, see http://host:80/a" for i in range(100)]
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(frame(spark, texts + plain)).collect()}
    assert [i for i in range(100) if f"{word(i)}" in clean[i].rsplit(" ", 5)[0]] == []
    assert all(clean[i].endswith(f" {word(i)}9") for i in range(100))
    assert [clean[100 + i] for i in range(100)] == plain


def test_mix_reaches_its_targets(spark):
    docs = frame(spark, [*(sentence(i, 5 + i % 90) for i in range(600)), None, ""], lambda i: [None, "a", "b", "c"][i % 8 % 4 if i % 8 < 4 else 1])
    rows = mixing.mix_sizes(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_sizes(docs.repartition(5)).collect()) and len(rows) == 602
    by_target = {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size) and r.target <= 2 * r.source_size
        by_target.setdefault((r.target, r.source_size), []).append(r.taken)
    assert np.isclose(sum(t for t, _ in by_target), 1.5 * sum(r.size for r in rows))
    assert all(abs(sum(taken) - target) <= 95 for (target, _), taken in by_target.items())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("text > ''").count() == sum(r.copies for r in rows if r.size)
    assert mixing.mix_sizes(docs.limit(0)).count() == 0


def test_excess_is_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.targets(sizes, (3, 1, 2), 1.5, 2).collect()}
    level = (3015 - 20) / 3
    assert got["a"] == 20 and np.isclose(got["b"], level) and np.isclose(got["c"], 2 * level) and got[None] == 0
