"""Hard negatives for contrastive training, from candidate blocks with zone maps.

For each anchor the nearest vectors of its own label are its positives. A hard negative has another
label and a score (inner product) just below that of a positive: within a window under it.

Candidates are stored label by label along a Hilbert curve, so that neighbours share blocks, and each
block keeps the least and greatest value of every component. With these, interval arithmetic bounds the
scores that an anchor can reach in a block. Blocks whose bounds miss every window of the anchors at
hand are not read; the others are read for the anchors that need them.

Anchors are worked on in slices of a fixed size, which bounds what is broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshape.llm.vector_codes import scaled, whole_vectors
from tableshape.plans._runtime import fresh_folder, partitions_for

# Vectors in a block, and anchor components (8 bytes each) in a slice.
BLOCK_ROWS = 4096
SLICE_NUMBERS = 4 << 20
# Anchors that are compared with a block at once.
_AT_ONCE = 512
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Places of points along a Hilbert curve, as sortable keys.

    ``cells``: points x dimensions, whole numbers of ``bits`` bits. Each level of the curve reflects or
    swaps the axes for the levels below it; a Gray code orders the cells of a level.
    """
    axes = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turn
    planes = np.concatenate([axes >> level & 1 for level in range(bits - 1, -1, -1)]).T.astype(np.uint8)
    return [row.tobytes() for row in np.packbits(planes, axis=1)]


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low + down @ high, up @ high + down @ low


class Search:
    """The best ``count`` candidates of some anchors in each of their score windows.

    ``low`` and ``high``: anchors x windows. ``same`` asks for the anchor's own label, else for others.
    """

    def __init__(self, anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray, same: bool, count: int):
        self.ids, self.labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        self.vectors = np.stack(anchors["vector"]).astype(float)
        self.low, self.high, self.same, self.count = low, high, same, count

    def wanted(self, label, low: np.ndarray, high: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The anchors that may find a candidate of a block in a window; ``floor``: scores to reach."""
        who = np.flatnonzero((self.labels == label) == self.same)
        least, most = score_bounds(self.vectors[who], low, high)
        return who[((most[:, None] >= floor[who]) & (least[:, None] <= self.high[who])).any(1)]

    def run(self, blocks: Iterator[tuple]) -> pd.DataFrame:
        """Best candidates in ``blocks`` of (label, low, high, ids, vectors): anchor, place (window), id, score."""
        shape = (*self.low.shape, self.count)
        score, found = np.full(shape, -np.inf), np.full(shape, np.iinfo(np.int64).max)
        for label, low, high, ids, vectors in blocks:
            who = self.wanted(label, low, high, np.maximum(self.low, score[:, :, -1]))
            for some in np.split(who, range(_AT_ONCE, len(who), _AT_ONCE)):
                reached = self.vectors[some] @ vectors.T
                if self.same:
                    reached[self.ids[some, None] == ids] = -np.inf
                for place in range(shape[1]):
                    self._keep(some, place, reached, ids, score, found)
        anchor, place, rank = np.nonzero(score > -np.inf)
        return pd.DataFrame({"anchor": anchor, "place": place, "id": found[anchor, place, rank],
                             "score": score[anchor, place, rank].astype(np.int64)})

    def _keep(self, some, place, reached, ids, score, found) -> None:
        floor = np.maximum(self.low[some, place], score[some, place, -1])
        inside = np.where((reached >= floor[:, None]) & (reached <= self.high[some, place, None]), reached, -np.inf)
        rows = np.flatnonzero(inside.max(1, initial=-np.inf) > -np.inf)
        inside = inside[rows]
        if inside.shape[1] > self.count:
            last = np.partition(inside, -self.count, axis=1)[:, -self.count]
            inside[inside < last[:, None]] = -np.inf
        row, column = np.nonzero(inside > -np.inf)
        old = np.repeat(np.arange(len(rows)), self.count)
        row = np.concatenate([row, old])
        scores = np.concatenate([inside[row[:len(column)], column], score[some[rows], place].ravel()])
        names = np.concatenate([ids[column], found[some[rows], place].ravel()])
        order = np.lexsort([names, -scores, row])
        row = row[order]
        first = np.searchsorted(row, np.arange(len(rows)))
        best = order[(first[:, None] + np.arange(self.count)).ravel()]
        score[some[rows], place] = scores[best].reshape(-1, self.count)
        found[some[rows], place] = names[best].reshape(-1, self.count)


def candidate_blocks(vectors: DataFrame) -> DataFrame:
    """Rows of up to ``BLOCK_ROWS`` vectors of one label that are near each other, stored as parquet.

    ``vectors``: vec_id, embedding, label, anchor (boolean). A block holds shelf (its folder), block
    (number), label, ids, vectors, zone map (low, high) and the places of its anchors.
    """
    spark = vectors.sparkSession
    size = vectors.select(F.avg(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.abs(x)) / F.size("embedding")),
                          F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if size[1] != size[2]:
        raise ValueError(f"vectors have {size[1]} to {size[2]} components; all need the same number")
    steps = np.array([-size[0], 0, size[0]]) if size[0] is not None else np.zeros(3)
    label_type = vectors.schema["label"].dataType.simpleString()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                whole = scaled(batch["embedding"])
                offsets = pa.array(np.arange(len(whole) + 1) * whole.shape[1], pa.int32())
                yield pa.record_batch({
                    "vec_id": batch["vec_id"], "label": batch["label"], "anchor": batch["anchor"],
                    "curve": pa.array(hilbert_keys(np.searchsorted(steps, raw), 2), pa.binary()),
                    "vector": pa.ListArray.from_arrays(offsets, pa.array(whole.ravel()))})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            edges = {0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(), *range(0, len(labels), BLOCK_ROWS)}
            for start, stop in zip(sorted(edges), [*sorted(edges)[1:], len(labels)]):
                part = batch.slice(start, stop - start)
                if part.num_rows:
                    whole = part["vector"].flatten().to_numpy().reshape(part.num_rows, -1)
                    yield pa.record_batch({
                        "block": pa.array([number], pa.int64()), "label": part["label"][:1],
                        "low": pa.array([whole.min(0)]), "high": pa.array([whole.max(0)]),
                        "ids": pa.array([part["vec_id"].to_numpy()]), "vectors": pa.array([whole.ravel()]),
                        "anchors": pa.array([np.flatnonzero(part["anchor"].to_numpy(zero_copy_only=False))])})
                    number += 1

    curve = vectors.select("vec_id", "embedding", "label", "anchor").mapInArrow(
        placed, f"vec_id long, label {label_type}, anchor boolean, curve binary, vector array<long>")
    order = ["label", "curve", "vec_id"]
    folder = fresh_folder(spark, "candidate-blocks")
    (curve.repartitionByRange(partitions_for(vectors), *order).sortWithinPartitions(*order)
     .select("vec_id", "label", "anchor", "vector").mapInArrow(
        packed, f"block long, label {label_type}, low array<long>, high array<long>, ids array<long>, "
                "vectors array<long>, anchors array<long>")
     .withColumn("shelf", F.spark_partition_id()).write.partitionBy("shelf").parquet(folder))
    return spark.read.schema(f"block long, label {label_type}, low array<long>, high array<long>, ids array<long>, "
                             "vectors array<long>, anchors array<long>, shelf int").parquet(folder)


def _anchor_slices(blocks: DataFrame) -> Iterator[pd.DataFrame]:
    """All anchors (vec_id, label, vector) in slices of bounded size, neighbours together."""
    label_type = blocks.schema["label"].dataType.simpleString()

    def lifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at, ids = batch["anchors"][row].values.to_numpy(), batch["ids"][row].values
                whole = batch["vectors"][row].values.to_numpy().reshape(len(ids), -1)[at]
                yield pa.record_batch({
                    "shelf": pa.array(np.full(len(at), batch["shelf"][row].as_py()), pa.int32()),
                    "block": pa.array(np.full(len(at), batch["block"][row].as_py()), pa.int64()),
                    "vec_id": ids.take(pa.array(at)), "label": pa.array([batch["label"][row].as_py()] * len(at), batch["label"].type),
                    "vector": pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * whole.shape[1], pa.int32()),
                                                       pa.array(whole.ravel()))})

    spark = blocks.sparkSession
    folder = fresh_folder(spark, "anchors")
    blocks.where("size(anchors) > 0").select("shelf", "block", "label", "ids", "vectors", "anchors").mapInArrow(
        lifted, f"shelf int, block long, vec_id long, label {label_type}, vector array<long>").write.parquet(folder)
    anchors = spark.read.parquet(folder)
    sizes = anchors.groupBy("shelf").agg(F.sum(F.size("vector")).alias("numbers")).orderBy("shelf").collect()
    start, held = 0, 0
    bounds = []
    for shelf, numbers in sizes:
        if held and held + numbers > SLICE_NUMBERS:
            bounds.append((start, shelf))
            start, held = shelf, 0
        held += numbers
    for start, stop in [*bounds, (start, None)] if sizes else []:
        here = anchors.where(F.col("shelf") >= start)
        here = (here if stop is None else here.where(F.col("shelf") < stop)).select("block", "shelf", "vec_id", "label", "vector")
        # A shelf with more anchors than a slice may hold is cut by blocks.
        blocks_each = max(1, SLICE_NUMBERS // (BLOCK_ROWS * len(here.first()["vector"])))
        cuts = [None]
        if sum(n for s, n in sizes if s >= start and (stop is None or s < stop)) > SLICE_NUMBERS:
            cuts = range(0, here.agg(F.max("block")).first()[0] + 1, blocks_each)
        for cut in cuts:
            some = here if cut is None else here.where(F.col("block").between(cut, cut + blocks_each - 1))
            found = some.toPandas()
            if len(found):
                yield found.sort_values(["shelf", "block", "vec_id"], ignore_index=True)


def _search(blocks: DataFrame, search: Search) -> DataFrame:
    """The best candidates (anchor, place, rank, id, score) over all blocks that the zone maps choose."""
    spark = blocks.sparkSession
    shared = spark.sparkContext.broadcast(search)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = (np.stack(batch[c].to_numpy(zero_copy_only=False)) if batch.num_rows else None for c in ("low", "high"))
            yield batch.select(["shelf", "block"]).filter(pa.array(
                [len(shared.value.wanted(label, low[k], high[k], shared.value.low)) > 0
                 for k, label in enumerate(batch["label"].to_pylist())], pa.bool_()))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def opened() -> Iterator[tuple]:
            for batch in batches:
                for row in range(batch.num_rows):
                    low, high, ids, whole = (batch[c][row].values.to_numpy() for c in ("low", "high", "ids", "vectors"))
                    yield batch["label"][row].as_py(), low, high, ids, whole.reshape(len(ids), -1).astype(float)

        yield pa.RecordBatch.from_pandas(shared.value.run(opened()), preserve_index=False)

    folder = fresh_folder(spark, "chosen-blocks")
    blocks.select("shelf", "block", "label", "low", "high").mapInArrow(chosen, "shelf int, block long").write.parquet(folder)
    routes = spark.read.parquet(folder).where("block >= 0")
    ranked = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return (blocks.join(routes, ["shelf", "block"], "left_semi").select("label", "low", "high", "ids", "vectors")
            .mapInArrow(best, "anchor long, place long, id long, score long")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= search.count))


def mine_hard_negatives(spark: SparkSession, vectors: DataFrame, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """The best ``negatives`` of each anchor and positive: anchor_id, positive_id, rank, negative_id and scores.

    ``vectors``: vec_id, embedding, label, anchor (boolean; NULL: no anchor); other columns are ignored.
    Components become floor(256 * x), below 2**20 in size. An anchor's positives are the best other ids of
    its label. Negatives have another label and between ``least_percent`` and 100 percent of the positive's
    score. Higher scores come first, then smaller ids. Rows with a NULL id or label and vectors that
    ``whole_vectors`` rejects take no part. A repeated row is a candidate, and an anchor, of its own.
    """
    usable = whole_vectors(vectors).where("vec_id is not null and label is not null and size(embedding) > 0")
    usable = usable.select(F.col("vec_id").cast("long"), "embedding", "label", F.coalesce("anchor", F.lit(False)).alias("anchor"))
    blocks = candidate_blocks(usable)
    folder = fresh_folder(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(folder)
    for anchors in _anchor_slices(blocks):
        open_end = np.full((len(anchors), 1), np.inf)
        near = _search(blocks, Search(anchors, -open_end, open_end, True, positives)).toPandas()
        score, name = np.full((len(anchors), positives), np.nan), np.zeros((len(anchors), positives), np.int64)
        score[near["anchor"], near["rank"] - 1], name[near["anchor"], near["rank"] - 1] = near["score"], near["id"]
        # Places without a positive get an empty window, as do negative scores.
        low, high = np.ceil(np.nan_to_num(score * least_percent / 100, nan=np.inf)), np.nan_to_num(score, nan=-np.inf)
        names = spark.createDataFrame(pd.DataFrame({
            "anchor": np.repeat(np.arange(len(anchors)), positives), "place": np.tile(np.arange(positives), len(anchors)),
            "anchor_id": np.repeat(anchors["vec_id"].to_numpy(), positives), "positive_id": name.ravel(),
            "positive_score": np.nan_to_num(score, nan=0).astype(np.int64).ravel()}))
        (_search(blocks, Search(anchors, low, high, False, negatives)).join(names, ["anchor", "place"])
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score"))
         .write.mode("append").parquet(folder))
    return spark.read.schema(RESULT).parquet(folder)
