"""Toxicity of texts by a subsequence string kernel and a support vector machine.

Two words are alike when they share subsequences of three letters; a subsequence weighs less the
more letters lie between its own. Inserted letters and signs therefore cost an insult little of its
likeness. The machine does not compare with all training words but with a few landmarks (Nyström's
method), so scoring a text takes time in proportion to its length.

Labels say which texts are toxic, not which words. Words near those that toxic texts hold much more
often than clean ones are learned as toxic where the text is labelled so, and as clean elsewhere. The
toxic words of a sentence add up, and a text is as toxic as its worst sentence.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.llm.quality_ranking import held_out
from tableshape.sources.tables import read_table

# Weight of a subsequence for each letter it spans, and the most letters it may span.
DECAY, SPAN = 0.8, 7
# Likeness is raised to this power, so that only close words count.
SHARPNESS = 3
# Words less alike than this count as unlike.
LEAST = 0.3
# Landmarks that mark toxic texts, and frequent words of clean texts.
TOXIC_MARKS, CLEAN_MARKS = 32, 16
# Words of each labelled text that the machine learns from; those of a toxic text must be so like a mark.
NEAREST, NEAR = 5, 0.3
# A sentence without an end is cut after so many words.
SENTENCE_WORDS = 40
# Words whose scores a task remembers, and pairs of a word and a landmark that are compared at once.
_REMEMBERED, _AT_ONCE = 400_000, 200_000
# Letters of texts whose words are looked up together.
_GROUP_CHARS = 500_000

_STEPS = [(j, k) for k in range(2, SPAN) for j in range(1, k)]
_WEIGHTS = np.array([DECAY ** (k + 1) for _, k in _STEPS], np.float32)
_START = 27
_SENTENCE_END = re.compile(r"[.!?]+\s+|\n+")
_SPELLED_OUT = re.compile(r"(?<!\S)(?:\S\s){2,}\S(?!\S)")


def _letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def _subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all subsequences (letters x steps, 0: none), and the first letter of each word."""
    joined = "".join("\0" + w for w in words)
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    codes = np.where((points >= 97) & (points < 123), points - 96, 28 + points % 36)
    first = np.flatnonzero(points == 0)
    codes[first] = _START
    ends = np.repeat(np.append(first[1:], len(codes)), np.diff(np.append(first, len(codes))))
    padded = np.append(codes, np.zeros(SPAN, np.int64))
    at = np.arange(len(codes))
    keys = np.zeros((len(codes), len(_STEPS)), np.int64)
    for column, (j, k) in enumerate(_STEPS):
        keys[:, column] = np.where(at + k < ends, (codes * 64 + padded[at + j]) * 64 + padded[at + k], 0)
    return keys, first


def _norms(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Length of each word's vector of subsequence weights; a repeated subsequence adds up."""
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
    marked = np.where(keys > 0, owner[:, None] * 64 ** 3 + keys, -1).ravel()
    order = np.argsort(marked, kind="stable")
    order = order[np.searchsorted(marked[order], 0):]
    heads = np.flatnonzero(np.diff(marked[order], prepend=-1))
    if not len(heads):
        return np.ones(len(first))
    sums = np.add.reduceat(_WEIGHTS[order % len(_STEPS)], heads)
    return np.sqrt(np.maximum(np.bincount(marked[order[heads]] // 64 ** 3, sums.astype(float) ** 2, len(first)), 1e-9))


class Landmarks:
    """Words that others are compared with."""

    def __init__(self, words: list[str]):
        self.words = words
        keys, first = _subsequences(words)
        known = np.unique(keys)
        known = known[known > 0]
        self.place = np.zeros(64 ** 3, np.int32)
        self.place[known] = np.arange(1, len(known) + 1)
        self.table = np.zeros((len(known) + 1, len(words)), np.float32)
        owner = np.repeat(np.arange(len(words)), np.diff(np.append(first, len(keys))))
        np.add.at(self.table, (self.place[keys], owner[:, None]), _WEIGHTS / _norms(keys, first)[owner, None])
        self.table[0] = 0

    def likeness(self, words: list[str]) -> np.ndarray:
        """Words x landmarks, 0 to 1: the cosine of the subsequence weights, 0 if below ``LEAST``, sharpened."""
        out = np.zeros((len(words), len(self.words)), np.float32)
        step = max(1, _AT_ONCE // max(1, len(self.words)))
        for start in range(0, len(words), step):
            keys, first = _subsequences([_letters(w) for w in words[start:start + step]])
            places = self.place[keys]
            rows, steps = np.nonzero(places)
            if not len(rows):
                continue
            owner = np.searchsorted(first, rows, "right") - 1
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            shared = np.add.reduceat(self.table[places[rows, steps]] * _WEIGHTS[steps, None], heads)
            # Without repeats the length follows from the number of subsequences; repeats only add to it.
            least = np.sqrt(np.add.reduceat((keys > 0) @ _WEIGHTS ** 2, first))[owner[heads]]
            close = shared.max(1) >= LEAST * least
            near, shared = owner[heads][close], shared[close]
            if len(near):
                lengths = np.diff(np.append(first, len(keys)))[near]
                begins = np.cumsum(lengths) - lengths
                at = np.arange(lengths.sum()) + np.repeat(first[near] - begins, lengths)
                shared /= _norms(keys[at], begins)[:, None]
                out[start + near] = np.where(shared >= LEAST, shared, 0)
        return out ** SHARPNESS


def sentences(text: str | None) -> Iterator[list[str]]:
    """The words of each sentence, in lower case; letters set apart by spaces make one word."""
    text = _SPELLED_OUT.sub(lambda m: re.sub(r"\s", "", m[0]), (text or "").lower().replace(",", ""))
    for sentence in _SENTENCE_END.split(text):
        words = sentence.split()
        for start in range(0, len(words), SENTENCE_WORDS):
            yield words[start:start + SENTENCE_WORDS]


def _groups(texts: Iterable[str | None]) -> Iterator[list]:
    """Texts in lists of about ``_GROUP_CHARS`` letters, a long text alone."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= _GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


class ToxicityModel:
    """Scores texts by a weight for the likeness to each landmark."""

    def __init__(self, landmarks: Landmarks | None = None, weights: np.ndarray | None = None,
                 bias: float = 0.0, cut: float = 0.0, scale: float = 1.0):
        self.landmarks, self.weights, self.bias, self.cut, self.scale = landmarks, weights, bias, cut, scale
        self.known: dict[str, float] = {}

    def margins(self, texts: Iterable[str | None]) -> np.ndarray:
        """What the toxic words of each text's worst sentence add up to; 0 for a text without any."""
        out = []
        for some in _groups(texts):
            parts = [list(sentences(text)) for text in some]
            words = {w for text in parts for sentence in text for w in sentence}
            if len(self.known) + len(words) > _REMEMBERED:
                self.known = {}
            new = [w for w in words if w not in self.known]
            self.known.update(zip(new, np.maximum(0, self.landmarks.likeness(new) @ self.weights + self.bias).tolist()))
            score = self.known.__getitem__
            out += [max((sum(map(score, sentence)) for sentence in text), default=0.0) for text in parts]
        return np.array(out)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """0 to 1, toxic from 0.5 on. A model fitted without both labels gives 0."""
        if self.weights is None:
            return np.array([0.0 for _ in texts])
        return 1 / (1 + np.exp(-np.clip((self.margins(texts) - self.cut) * self.scale, -30, 30)))


def fit_machine(features: np.ndarray, toxic: np.ndarray, rounds: int = 600, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine (squared hinge loss, classes balanced)."""
    sign = np.where(toxic, 1.0, -1.0)
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    table = np.column_stack([features, np.ones(len(features))])
    weights, speed = np.zeros(table.shape[1]), np.zeros(table.shape[1])
    step = 0.5 / max(1e-9, np.linalg.eigvalsh(table.T @ (table * share[:, None]))[-1])
    for _ in range(rounds):
        short = np.maximum(0, 1 - sign * (table @ weights))
        slope = -2 * table.T @ (share * sign * short) + penalty * weights
        speed = 0.9 * speed - step * slope
        weights = weights + speed
    return weights[:-1], float(weights[-1])


def choose_landmarks(words: list[tuple[str, float]], count: int, alike: float = 0.15) -> list[str]:
    """The first ``count`` words that are not too like one chosen before."""
    found = list(dict.fromkeys(_letters(w) for w, _ in words))
    found = [w for w in found if len(w) > 1]
    if not found:
        return []
    like = Landmarks(found).likeness(found)
    chosen: list[int] = []
    for k in range(len(found)):
        if len(chosen) < count and (not chosen or like[k, chosen].max() < alike):
            chosen.append(k)
    return [found[k] for k in chosen]


def _marking_words(labelled: DataFrame) -> tuple[list, list]:
    """Words met in more toxic texts than clean ones would explain, and the commonest clean words."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([^\s.,;:!?()\"]+)")))
    n_toxic, n_clean = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not n_toxic or not n_clean:
        return [], []
    counts = (labelled.select("toxic", F.explode(words).alias("word")).where("length(word) between 2 and 40")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    expected = F.col("clean") * (n_toxic / n_clean) + 1
    marks = counts.select("word", ((F.col("toxic") - expected) / F.sqrt(expected)).alias("excess")).where("excess >= 3")
    return ([tuple(r) for r in marks.orderBy(F.desc("excess"), "word").limit(600).collect()],
            [tuple(r) for r in counts.select("word", "clean").orderBy(F.desc("clean"), "word").limit(300).collect()])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 6_000) -> ToxicityModel:
    """Fit on at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    ``docs`` has doc_id and text; ``labels`` has doc_id and toxic (0 or 1). Rows with a NULL in one of
    these are left out. Driver and broadcasts hold the chosen labels and a few words' likeness for each text.
    """
    chosen = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .where("doc_id is not null and toxic in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled))
    labelled = (docs.select("doc_id", "text").where("text is not null")
                .join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    toxic_words, clean_words = _marking_words(labelled)
    marks = choose_landmarks(toxic_words, TOXIC_MARKS)
    if not marks:
        return ToxicityModel()
    landmarks = Landmarks(marks + [w for w in choose_landmarks(clean_words, CLEAN_MARKS) if w not in marks])
    excess = {_letters(word): value for word, value in reversed(toxic_words)}
    strength = np.array([excess[w] for w in marks])

    def nearest_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The likeness to all landmarks of the words of each text that are nearest to the toxic marks."""
        for batch in batches:
            rows = []
            for text in batch["text"]:
                like = landmarks.likeness(sorted({w for words in sentences(text.as_py()) for w in words}) or [""])
                nearest = np.argsort(-(like[:, :len(marks)] * strength).max(1), kind="stable")[:NEAREST]
                rows.append(like[nearest].ravel().tolist())
            yield pa.record_batch({"toxic": batch["toxic"], "features": pa.array(rows, pa.list_(pa.float32()))})

    rows = labelled.mapInArrow(nearest_words, "toxic int, features array<float>").toPandas()
    rows = rows.sort_values(["toxic", "features"], key=lambda c: c.map(str))
    words = np.concatenate([np.reshape(f, (-1, len(landmarks.words))) for f in rows["features"]])
    toxic = np.repeat(rows["toxic"] == 1, rows["features"].map(len) // len(landmarks.words)).to_numpy()
    known = ~toxic | (words[:, :len(marks)].max(1) >= NEAR)
    # Marks with a letter put in, half as many as words met in toxic texts, so that such words count too.
    altered = landmarks.likeness([w[:k] + "x" + w[k:] for w in marks for k in range(1, len(w))])
    altered = np.resize(altered, (int(toxic[known].sum()) // 2, altered.shape[1]))
    # Nyström: whitening by the landmarks' own likeness makes a plain dot product of the kernel.
    values, vectors = np.linalg.eigh(landmarks.likeness(landmarks.words).astype(float))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T
    weights, bias = fit_machine(np.concatenate([words[known], altered]) @ whiten, np.append(toxic[known], [True] * len(altered)))
    model = ToxicityModel(landmarks, (whiten @ weights).astype(np.float32), bias)

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"toxic": batch["toxic"], "margin": pa.array(model.margins(batch["text"].to_pylist()))})

    found = labelled.mapInArrow(margins, "toxic int, margin double").toPandas().sort_values(["margin", "toxic"])
    margin, toxic = found["margin"].to_numpy(), found["toxic"].to_numpy() == 1
    # Wrong verdicts for a cut below each text, and above all of them. Of the best cuts the lowest is taken,
    # and nearer to the clean text below it: altered insults score less than those that texts hold.
    wrong = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(~toxic[::-1])[::-1], 0)
    best = int(wrong.argmin())
    below, above = margin[max(0, best - 1)], margin[min(best, len(margin) - 1)]
    model.cut = float(below + (above - below) / 4)
    model.scale = 4 / max(1e-6, float(np.median(margin[toxic])) - float(np.median(margin[~toxic])))
    model.known = {}
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the score of each whole text of ``docs``, one row for each row.

    NULL is scored like an empty text; repeated rows get equal scores; other columns are ignored.
    """
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "score": pa.array(model.scores(t.as_py() for t in batch["text"]), pa.float64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scores, "doc_id long, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"]).where(~held_out())
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
