"""Quality scores, languages and rules on made-up texts that are easy to tell apart."""

import math
import re
from collections import Counter

import numpy as np

from pitwall.llm.boosting import BoostedTrees
from pitwall.llm.language_id import SLOTS, LanguageModel, codewords, fit_language_model, identify_languages
from pitwall.llm.quality_model import drop_low_quality, fit_quality_model, quality_scores
from pitwall.llm.quality_rules import judge
from tests.llm.conftest import prose


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).uniform(size=(3000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = BoostedTrees(trees=60).fit(x[:2000], y[:2000])
    assert ((model.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97


def test_quality_of_unseen_texts(spark, odd_documents, no_documents):
    good = [(i, prose(i, 80)) for i in range(200)]
    junk = [(1000 + i, " ".join(f"{w.upper()}!!" for w in prose(i, 20).split()) * 3) for i in range(200)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good[:150] + junk[:150]], "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    unseen = quality_scores(docs, model).where("doc_id % 1000 >= 150").collect()
    assert all((r["score"] > 0.5) == (r["doc_id"] < 1000) for r in unseen)
    assert {r["doc_id"] for r in drop_low_quality(docs, model).collect()} == set(range(200))
    scores = quality_scores(odd_documents, model).collect()
    assert len(scores) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in scores)
    untaught = fit_quality_model(docs, labels.limit(0))
    assert {r["score"] for r in quality_scores(docs, untaught).collect()} == {0.5}
    assert quality_scores(no_documents, model).count() == 0


def test_codewords_differ_in_many_bits():
    for classes in (2, 3, 4, 5, 12):
        code = codewords(classes)
        far = min((code[a] != code[b]).sum() for a in range(classes) for b in range(a))
        assert far >= (1 if classes == 2 else 2)
        assert len({tuple(row) for row in code}) == classes


def test_languages(spark, odd_documents, no_documents):
    # Made-up languages: the same words with other endings.
    ends = {"aa": "o", "bb": "en", "cc": "ç"}
    rows = [(i, " ".join(w + ends[l] for w in prose(i, 40).split()), l) for i in range(90) for l in ends]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 60"))
    test = docs.where("doc_id >= 60")
    got = sorted((r["doc_id"], r["lang_pred"]) for r in identify_languages(test, model).collect())
    assert got == sorted((r["doc_id"], r["lang"]) for r in test.collect())
    odd = {r["doc_id"]: r["lang_pred"] for r in identify_languages(odd_documents, model).collect()}
    assert odd[20] == odd[21] == odd[22] == "und" and odd[1] != "und"
    signs = ["½", "² ①", "12 _-_", "٣", "x½", "漢"]
    found = identify_languages(docs.sparkSession.createDataFrame(list(enumerate(signs)), "doc_id long, text string"), model)
    assert {r["doc_id"] for r in found.collect() if r["lang_pred"] == "und"} == {0, 1, 2, 3}
    untaught = fit_language_model(docs.limit(0))
    assert {r["lang_pred"] for r in identify_languages(test, untaught).collect()} == {"und"}
    assert identify_languages(no_documents, model).count() == 0


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_rules(spark, odd_documents, no_documents):
    texts = [prose(i, 90 + i % 40) for i in range(80)]
    texts += [" ".join(w + "$%&" for w in prose(i, 90).split()) for i in range(12)]
    texts += ["a b a b a b a", "one\ntwo\none\n\n \none", "\x0b é漢 \x1f |"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for frame in (docs, odd_documents):
        want = Counter((r["doc_id"], *plain_measures(r["text"])) for r in frame.collect())
        got = judge(frame).collect()
        assert Counter((r["doc_id"], *(r[c] for c in columns)) for r in got) == want
    kept = {r["doc_id"]: r["kept"] for r in judge(docs).collect()}
    fine = {i for i in range(80) if plain_measures(texts[i])[4] * 2 <= 90 + i % 40}
    assert {i for i, k in kept.items() if k} == fine
    assert judge(no_documents).count() == 0


def test_scores_equal_walking_each_tree_alone():
    random = np.random.default_rng(1)
    x = random.integers(0, 9, (400, 3)).astype(float)  # many ties at the limits
    model = BoostedTrees(trees=12, depth=3).fit(x, (x[:, 0] + x[:, 1] > 8).astype(float))

    def score(row):
        total = model.start
        for feature, limit, leaf in zip(model.feature, model.limit, model.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += leaf[node - len(feature)]
        return 1 / (1 + math.exp(-total))

    assert np.allclose(model.predict(x), [score(row) for row in x])
    assert model.predict(x[:0]).shape == (0,)


def test_decoding_equals_summing_the_loss_of_each_bit():
    random = np.random.default_rng(2)
    names = np.array(["aa", "bb", "cc", "dd"], dtype=object)[random.integers(0, 4, 80)]
    model = LanguageModel(random.random((80, SLOTS)), names, steps=5)
    seen = random.random((30, SLOTS))
    best, chance = model.predict(seen)
    for row, found, likely in zip(seen, best, chance, strict=True):
        margins = (row - model.mean) @ model.weight[:-1] + model.weight[-1]
        loss = [sum(t * math.log1p(math.exp(-m * b)) for t, m, b in zip(model.trust, margins, word, strict=True)) for word in model.code]
        assert found == loss.index(min(loss))
        assert math.isclose(likely, 1 / sum(math.exp(min(loss) - other) for other in loss), rel_tol=1e-4)
