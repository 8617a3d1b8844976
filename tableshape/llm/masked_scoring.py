"""Masked pseudo-likelihood of whole texts.

A network sees the tokens on both sides of a position, not the token itself, and predicts it. The
sum of the log-probabilities of all tokens, each given its neighbours, scores a document: text
unlike the corpus scores low. Tokens are the ids of a fixed byte-level vocabulary, so no text holds
an unknown one and the model keeps its size however large the corpus is. A token is predicted in two
steps, first its group and then the token within it; the probabilities of all add up to one.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.llm.tokens import TextEncoder
from tableshape.plans._runtime import fresh_folder
from tableshape.sources.tables import read_table

VOCABULARY = 50257
WIDTH = 16
SIDES = np.array([-2, -1, 1, 2])
# A trainer learns from about so many positions; the first of LEAD parts of the texts goes ahead.
TRAINER_POSITIONS = 5_000_000
LEAD = 8
_BATCH = 16384
# Rows of weights that are averaged together.
_BLOCK = 1 << 14


def text_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id and the token ids of each whole text, as little-endian unsigned 16-bit numbers.

    ``part`` deals the rows evenly into ``LEAD`` parts. A NULL or empty text has no ids.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = TextEncoder(folder), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                yield pa.record_batch({
                    "doc_id": some["doc_id"], "part": pa.array((row + np.arange(len(some))) % LEAD, pa.int32()),
                    "ids": pa.array([encoder.encode(t.as_py()).astype("<u2").tobytes() for t in some["text"]], pa.binary())})
                row += len(some)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, part int, ids binary")


def _count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id of the vocabulary occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(VOCABULARY, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                total += np.bincount(np.frombuffer(ids.as_buffer(), "<u2"), minlength=VOCABULARY)
        yield pa.record_batch({"id": pa.array(np.flatnonzero(total)), "n": pa.array(total[total > 0])})

    found = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(VOCABULARY, np.int64)
    counts[found["id"].to_numpy(np.int64)] = found["n"]
    return counts


def _groups(share: np.ndarray) -> np.ndarray:
    """Where groups of tokens start, given each token's share of all positions, most frequent first.

    A group costs every position one comparison, and its own positions one for each member. So a
    group is complete once its share times its members come to two: halving it would save nothing.
    """
    ends, starts = np.concatenate([[0.0], np.cumsum(share)]), [0]
    while True:
        at = starts[-1]
        cost = (ends[at + 1:] - ends[at]) * np.arange(1, len(ends) - at)
        at += int(np.searchsorted(cost, 2.0)) + 1
        if at >= len(share):
            return np.array(starts)
        starts.append(at)


def _exp_scores(outputs: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """Odds of each output (rows) at each place (columns), up to a factor for each place."""
    scores = outputs @ hidden
    if max(scores.max(), -scores.min()) > 60:  # else no sum can overflow or vanish
        scores = np.maximum(scores - scores.max(0), -80)
    return np.exp(scores, out=scores)


class MaskedModel:
    """The network's weights, and tokens in groups of like frequency.

    Rows of ``weights``: for each side a vector for each token and one for the outside of a text;
    the output vectors of groups, then those of tokens; the shift of the hidden values. The last
    hidden value is always 1, so that outputs start from the tokens' frequencies.
    """

    def __init__(self, counts: np.ndarray):
        self.size = len(counts)
        by_count = np.argsort(-counts, kind="stable")
        self.rank = np.empty(self.size, np.int32)
        self.rank[by_count] = np.arange(self.size)
        # Every token counts once more than it was met, so that none is impossible.
        share = (counts[by_count] + 1.0) / (counts.sum() + self.size)
        self.starts = _groups(share)
        self.group = np.repeat(np.arange(len(self.starts), dtype=np.int16), np.diff(self.starts, append=self.size))
        of_groups = np.add.reduceat(share, self.starts)
        self.outputs = len(SIDES) * (self.size + 1)
        self.weights = np.zeros((self.outputs + len(self.starts) + self.size + 1, WIDTH), np.float32)
        self.weights[:self.outputs] = np.random.default_rng(11).normal(0, 0.3, (self.outputs, WIDTH))
        self.weights[self.outputs:-1, -1] = np.log(np.concatenate([of_groups, share / of_groups[self.group]]))

    def padded(self, ids: np.ndarray) -> np.ndarray:
        """Tokens by rank, with the outside of the text on both sides."""
        return np.pad(self.rank[ids], 2, constant_values=self.size)

    def hidden(self, weights: np.ndarray, stream: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens met around some places, which of these lie around each (a line for each side), and
        the hidden values (a column for each place)."""
        around = stream[places + SIDES[:, None]]
        is_met = np.zeros(self.size + 1, bool)
        is_met[around] = True
        met, near = np.flatnonzero(is_met), (np.cumsum(is_met) - 1)[around]
        # Few tokens make up most places: their vectors, put together, stay in the processor's cache.
        total = weights[met].take(near[0], 0)
        for k in range(1, len(SIDES)):
            total += weights[k * (self.size + 1) + met].take(near[k], 0)
        total += weights[-1]
        reached = np.tanh(total.T, order="C")
        reached[-1] = 1
        return met, near, reached

    def choices(self, tokens: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """The choices that lead to tokens, which come group by group.

        Gives whose choice it is, the rows of weights to choose from and the right one of these.
        """
        group = self.group[tokens]
        tokens_from = self.outputs + len(self.starts)
        yield slice(0, len(tokens)), slice(self.outputs, tokens_from), group
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(tokens)]
        for a, b in zip(edges, edges[1:]):
            g = int(group[a])
            start, end = int(self.starts[g]), int(self.starts[g + 1]) if g + 1 < len(self.starts) else self.size
            yield slice(a, b), slice(tokens_from + start, tokens_from + end), tokens[a:b] - start

    def by_group(self, stream: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Places in the order of their tokens' groups."""
        return places[np.argsort(self.group[stream[places]], kind="stable")]

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """The log-probability of each token of padded texts given both sides; 0 outside of texts."""
        found = np.zeros(len(stream))
        inside = np.flatnonzero(stream != self.size)
        for at in range(0, len(inside), _BATCH):
            places = self.by_group(stream, inside[at:at + _BATCH])
            reached = self.hidden(self.weights, stream, places)[2]
            total = np.zeros(len(places))
            for who, rows, right in self.choices(stream[places]):
                odds = _exp_scores(self.weights[rows], reached[:, who])
                total[who] += np.log(odds[right, np.arange(len(right))] / odds.sum(0))
            found[places] = total
        return found

    def train(self, stream: np.ndarray, rate: float = 0.1) -> np.ndarray:
        """Weights after one pass over all positions of padded texts, in random order."""
        weights = self.weights.copy()
        squares = np.full(len(weights), 1e-6, np.float32)

        def climb(rows: np.ndarray | slice, slope: np.ndarray) -> None:
            """Step along the slopes of some rows, in less and less wide steps (Adagrad)."""
            squares[rows] += np.einsum("ij,ij->i", slope, slope) / WIDTH
            weights[rows] += slope * (rate / np.sqrt(squares[rows]))[:, None]

        order = np.random.default_rng(5).permutation(np.flatnonzero(stream != self.size).astype(np.int32))
        step = min(_BATCH, len(order) // 200 + 1)  # few positions still make some two hundred steps
        for at in range(0, len(order), step):
            places = self.by_group(stream, order[at:at + step])
            met, near, reached = self.hidden(weights, stream, places)
            back = np.zeros_like(reached)
            for who, rows, right in self.choices(stream[places]):
                seen = reached[:, who]
                wrong = _exp_scores(weights[rows], seen)
                total = wrong.sum(0)
                wrong[right, np.arange(len(right))] -= total
                total = -1 / total
                back[:, who] += (weights[rows].T @ wrong) * total
                climb(rows, wrong @ (seen * total).T)
            back = (back * (1 - reached ** 2)).astype(float)
            for k, side in enumerate(near):
                slopes = np.array([np.bincount(side, line, len(met)) for line in back], np.float32)
                climb(k * (self.size + 1) + met, slopes.T)
            climb(slice(len(weights) - 1, None), back.sum(1, dtype=np.float32)[None])
        return weights


def _mean_changes(tokens: DataFrame, model: MaskedModel, trainers: int) -> np.ndarray:
    """The mean change of the weights over ``trainers`` that each learn from their lot of the texts."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        held = [start.padded(np.frombuffer(ids.as_buffer(), "<u2")) for batch in batches for ids in batch["ids"]]
        if not held:
            return
        change = start.train(np.concatenate(held)) - start.weights
        for k in range(0, len(change), _BLOCK):
            yield pa.record_batch({"block": pa.array([k]), "change": pa.array([change[k:k + _BLOCK].astype(np.float16).tobytes()])})

    def mean(block: pd.DataFrame) -> pd.DataFrame:
        total, changed = 0, 0
        for raw in block["change"]:
            change = np.frombuffer(raw, np.float16).reshape(-1, WIDTH).astype(np.float32)
            total, changed = total + change, changed + change.any(1)
        return pd.DataFrame({"block": block["block"][:1], "change": [
            (total / np.maximum(changed, 1)[:, None]).astype(np.float32).tobytes()]})

    found = np.zeros_like(model.weights)
    changes = (tokens.select("ids").repartition(trainers).mapInArrow(learn, "block long, change binary")
               .groupBy("block").applyInPandas(mean, "block long, change binary"))
    for block, change in changes.toLocalIterator():
        rows = np.frombuffer(change, np.float32).reshape(-1, WIDTH)
        found[block:block + len(rows)] = rows
    # Each executor keeps copies of a model that is sent to it on disk, until it is destroyed.
    shared.destroy()
    return found


def fit_masked_model(tokens: DataFrame) -> MaskedModel:
    """Train on every position of every text of ``text_tokens``, once.

    Trainers work side by side, each on its lot of texts, from the same weights, and the mean of
    their changes to each row is kept. One part of the texts goes first, so that the trainers of
    all others start close to each other. More text means more trainers, not larger ones.
    """
    counts = _count_ids(tokens)
    model = MaskedModel(counts)
    for part, share in ((F.col("part") == 0, 1 / LEAD), (F.col("part") > 0, 1 - 1 / LEAD)):
        trainers = math.ceil(int(counts.sum()) * share / TRAINER_POSITIONS) or 1
        model.weights += _mean_changes(tokens.where(part), model, trainers)
    return model


def score_texts(tokens: DataFrame, model: MaskedModel) -> DataFrame:
    """doc_id, n_tokens, log_probability (sum) and mean_log_probability of each text of ``text_tokens``.

    An empty or NULL text has no tokens, the sum 0 and no mean. Repeated rows are scored each.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                some = batch.slice(at, 100)
                texts = [shared.value.padded(np.frombuffer(ids.as_buffer(), "<u2")) for ids in some["ids"]]
                sizes = np.array([len(t) for t in texts])
                sums = np.add.reduceat(shared.value.log_probabilities(np.concatenate(texts)), np.cumsum(sizes) - sizes)
                sizes -= len(SIDES)
                yield pa.record_batch({
                    "doc_id": some["doc_id"], "n_tokens": pa.array(sizes, pa.int64()), "log_probability": pa.array(sums),
                    "mean_log_probability": pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)})

    return tokens.select("doc_id", "ids").mapInArrow(
        score, "doc_id long, n_tokens long, log_probability double, mean_log_probability double")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all documents."""
    folder = fresh_folder(spark, "text-tokens")
    text_tokens(read_table(spark, root, "documents", ["doc_id", "text"])).write.parquet(folder)
    tokens = spark.read.parquet(folder)
    return score_texts(tokens, fit_masked_model(tokens))
