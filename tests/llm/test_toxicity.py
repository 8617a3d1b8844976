"""Toxicity scores on made-up texts with made-up insults."""

import numpy as np
import pytest

from tableshape.llm.toxicity import DECAY, LEAST, SHARPNESS, SPAN, Landmarks, fit_toxicity, score_toxicity

RNG = np.random.default_rng(11)
WORDS = ["".join(RNG.choice(list("abcdefghilmnorstu"), 6)) for _ in range(400)]
INSULTS = ["blockhead", "nitwit", "dunderpate"]


def text_of(insult=None):
    words = RNG.choice(WORDS, 60).tolist()
    if insult:
        words[RNG.integers(60)] = insult
    return ". ".join(" ".join(words[k:k + 12]) for k in range(0, 60, 12)) + "."


@pytest.fixture(scope="module")
def model(spark):
    rows = [(k, text_of(INSULTS[k % 3] if k % 4 == 0 else None)) for k in range(400)]
    docs = spark.createDataFrame([*rows, (400, None)], "doc_id long, text string")
    return fit_toxicity(docs, spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(401)], "doc_id long, toxic int"))


def test_unseen_texts_are_told_apart(spark, model):
    rows = [(k, text_of(INSULTS[k % 3] if k % 2 else None)) for k in range(200)]
    got = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert sum((got[k] >= 0.5) == bool(k % 2) for k in got) >= 196


@pytest.mark.parametrize("written", ["b.l.o.c.k.h.e.a.d", "b l o c k h e a d", "blockxhead", "NIT-WIT!", "dunnderpate"])
def test_gaps_and_inserted_letters_do_not_hide_an_insult(model, written):
    assert model.scores([f"{WORDS[0]} {written} {WORDS[1]}"])[0] >= 0.5


def test_odd_texts_have_scores(spark, model):
    rows = [(1, None), (2, ""), (3, "?! 12"), (4, "x" * 300_000), (4, "x" * 300_000), (None, f"{WORDS[2]} nitwit"),
            (5, f"{WORDS[3]} " * 50_000 + "nitwit")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as score", "2 as toxic")
    got = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert {k for k, score in got.items() if score >= 0.5} == {None, 5} and got[1] == got[2]
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_one_label_alone_teaches_nothing(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int")
    assert fit_toxicity(docs, labels).scores(["a text", None]).tolist() == [0, 0]
    assert fit_toxicity(docs.limit(0), labels.limit(0)).scores([]).tolist() == []


def test_likeness_is_the_gap_weighted_count_of_shared_subsequences():
    def weights(word):
        marked, found = "^" + word, {}
        for i in range(len(marked)):
            for j in range(i + 1, len(marked)):
                for k in range(j + 1, min(len(marked), i + SPAN)):
                    found.setdefault((marked[i], marked[j], marked[k]), []).append(DECAY ** (k - i + 1))
        return found

    def kernel(a, b):
        a, b = ({s: sum(ws) for s, ws in weights(x).items()} for x in (a, b))
        norm = [sum(w * w for w in x.values()) ** 0.5 for x in (a, b)]
        cosine = sum(a[s] * b[s] for s in a if s in b) / norm[0] / norm[1]
        return cosine ** SHARPNESS if cosine >= LEAST else 0

    words = ["nitwit", "nit", "twitni", "abc", "nixtwit", "aaaaaaa", "a"]
    want = np.array([[kernel(a, b) for b in words[:3]] for a in words[:-1]] + [[0] * 3])
    assert Landmarks(words[:3]).likeness(words) == pytest.approx(want, abs=1e-4)
