"""Short codes for vectors: product quantisation by Lloyd's method over cover trees.

Vectors are cut into equal parts; each part is replaced by the number of its nearest codebook entry.
Every batch of vectors gets one cover tree for each part, built once and stored. A node knows its
centre, its radius and, from cumulative sums, the total of its subtree. If one entry is nearer to the
centre than all others by more than twice the radius, it is nearest to the whole subtree (triangle
inequality), which is assigned at once. Only other nodes are descended, down to exact comparisons.

All arithmetic is in integers, so results do not depend on partitions.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.plans._runtime import fresh_folder
from tableshape.sources.tables import read_table

# Vector components are stored as whole numbers of this fraction.
SCALE = 256
# A node with no more points than this is not divided.
LEAF = 16
_TREE = ["order", "points", "nodes"]


class Forest:
    """One cover tree for each part of a batch of vectors.

    ``order`` holds the vector number of each point, ``points`` its coordinates; all points of part 0
    come first. A node is a row (part, start, stop, first child, children, squared radius, centre...)
    and covers the points from start to stop.
    """

    def __init__(self, order: np.ndarray, points: np.ndarray, nodes: np.ndarray):
        self.order, self.points, self.nodes = order, points, nodes

    @classmethod
    def build(cls, vectors: np.ndarray, parts: int) -> "Forest":
        """``vectors``: whole numbers, vectors x components."""
        n, width = len(vectors), vectors.shape[1] // parts
        points = vectors.reshape(n, parts, width).transpose(1, 0, 2).reshape(n * parts, width).copy()
        order = np.tile(np.arange(n), parts)
        starts = np.arange(parts) * n
        centre = points[starts]
        far = np.maximum.reduceat(((points - np.repeat(centre, n, 0)) ** 2).sum(1), starts)
        level = np.column_stack([np.arange(parts), starts, starts + n, np.zeros((parts, 2), int), far, centre])
        levels, made = [], parts
        while len(level):
            levels.append(level)
            split = np.flatnonzero((level[:, 2] - level[:, 1] > LEAF) & (level[:, 5] > 0))
            if not len(split):
                break
            children = cls._divide(points, order, level[split])
            counts = np.bincount(children[:, 0], minlength=len(split))
            level[split, 3] = made + np.cumsum(counts) - counts
            level[split, 4] = counts
            children[:, 0] = level[split[children[:, 0]], 0]
            level, made = children, made + len(children)
        return cls(order, points, np.concatenate(levels))

    @staticmethod
    def _divide(points: np.ndarray, order: np.ndarray, parents: np.ndarray) -> np.ndarray:
        """Children of ``parents``, whose points are put in their order; column 0 is the parent's place.

        The point farthest from all centres becomes the next centre until every point lies within half
        the parent's radius of one: centres are that far apart, and their balls cover all points.
        """
        sizes = parents[:, 2] - parents[:, 1]
        first = np.cumsum(sizes) - sizes
        parent = np.repeat(np.arange(len(parents)), sizes)
        at = np.arange(sizes.sum()) - np.repeat(first - parents[:, 1], sizes)
        local = points[at]
        near = ((local - parents[parent, 6:]) ** 2).sum(1)
        child = np.zeros(len(at), np.int64)
        centres = [(np.arange(len(parents)), np.zeros(len(parents), int), parents[:, 6:])]
        active, live, heads, k = np.arange(len(at)), np.arange(len(parents)), first, 0
        while True:
            far = np.maximum.reduceat(near[active], heads)
            going = 4 * far > parents[live, 5]
            if not going.any():
                break
            lengths = np.diff(np.append(heads, len(active)))
            far = far[going]
            active, live, lengths = active[np.repeat(going, lengths)], live[going], lengths[going]
            heads = np.cumsum(lengths) - lengths
            group = np.repeat(np.arange(len(live)), lengths)
            top = np.flatnonzero(near[active] == far[group])
            centre = local[active[top[np.unique(group[top], return_index=True)[1]]]]
            k += 1
            centres.append((live, np.full(len(live), k), centre))
            distance = ((local[active] - centre[group]) ** 2).sum(1)
            closer = distance < near[active]
            near[active[closer]], child[active[closer]] = distance[closer], k
        # Children side by side; a centre from which all points moved away has no child.
        rank = np.lexsort([child, parent])
        points[at], order[at] = local[rank], order[at][rank]
        parent, child, near = parent[rank], child[rank], near[rank]
        heads = np.flatnonzero((np.diff(parent, prepend=-1) != 0) | (np.diff(child, prepend=-1) != 0))
        owner, number, centre = (np.concatenate(c) for c in zip(*centres))
        keys = owner * (k + 1) + number
        place = np.argsort(keys)
        centre = centre[place[np.searchsorted(keys[place], parent[heads] * (k + 1) + child[heads])]]
        stops = at[np.append(heads[1:], len(at)) - 1] + 1
        return np.column_stack([parent[heads], at[heads], stops, np.zeros((len(heads), 2), int),
                                np.maximum.reduceat(near, heads), centre])

    def assign(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(part, start, stop, entry) of point ranges that together cover all points.

        ``codebooks``: parts x entries x components. Ties go to the lower entry.
        """
        books = codebooks.astype(float)
        # An entry equal to an earlier one never wins.
        spare = np.array([[any((e == f).all() for f in book[:k]) for k, e in enumerate(book)] for book in codebooks])

        def distances(part: np.ndarray, at: np.ndarray) -> np.ndarray:
            gaps = sum((at[:, c, None] - books[part, :, c]) ** 2 for c in range(at.shape[1]))
            gaps[spare[part]] = np.inf
            return gaps

        found = []
        front = np.arange(len(codebooks))
        while len(front):
            node = self.nodes[front]
            gaps = distances(node[:, 0], node[:, 6:])
            best = gaps.argmin(1)
            nearest = np.sqrt(gaps[np.arange(len(node)), best])
            gaps[np.arange(len(node)), best] = np.inf
            # A little more than twice the radius, for rounding.
            sure = (node[:, 5] == 0) | (np.sqrt(gaps.min(1)) > (nearest + 2 * np.sqrt(node[:, 5])) * (1 + 1e-9))
            found.append(np.column_stack([node[sure, :3], best[sure]]))
            node = node[~sure]
            leaf = node[node[:, 4] == 0]
            sizes = leaf[:, 2] - leaf[:, 1]
            at = np.arange(sizes.sum()) + np.repeat(leaf[:, 1] - np.cumsum(sizes) + sizes, sizes)
            part = np.repeat(leaf[:, 0], sizes)
            for k in range(0, len(at), 1 << 15):
                some = slice(k, k + (1 << 15))
                found.append(np.column_stack([part[some], at[some], at[some] + 1,
                                              distances(part[some], self.points[at[some]]).argmin(1)]))
            node = node[node[:, 4] > 0]
            front = np.arange(node[:, 4].sum()) + np.repeat(node[:, 3] - np.cumsum(node[:, 4]) + node[:, 4], node[:, 4])
        ranges = np.concatenate(found)
        return tuple(ranges[np.argsort(ranges[:, 1])].T)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not NULL and holds neither NULL nor values that are not finite."""
    return vectors.where(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def scaled(embedding: pa.Array, scale: int = SCALE) -> np.ndarray:
    """Vectors of one length as whole numbers, vectors x components: floor(scale * x)."""
    flat = embedding.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(flat * scale).astype(np.int64).reshape(len(embedding), -1)


def _numbers(*arrays: np.ndarray) -> list[pa.Array]:
    """Each array as one list value."""
    return [pa.ListArray.from_arrays(pa.array([0, a.size], pa.int32()), pa.array(a.ravel(), pa.int64())) for a in arrays]


def compress(spark: SparkSession, vectors: DataFrame, parts: int = 16, entries: int = 64,
             rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding, label), and the codebooks (parts x entries x components).

    The codebooks start as the parts of the ``entries`` vectors with the least ids. Each round assigns
    all parts and moves each entry to the floor of its parts' mean; an entry without parts stays.
    Returns vec_id, label, code (two hex digits for each part) and error (squared distance).

    Vectors that ``whole_vectors`` rejects are left out, as are those of another length than the one
    with the least id. Repeated rows are coded one by one; among equal ids the lesser vector comes first.
    Other columns are ignored. ``parts`` must divide the length; components are below 2**15 in size.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits: use 1 to 256 entries")
    kept = whole_vectors(vectors.select("vec_id", "embedding", "label")).where("size(embedding) > 0")
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toPandas()["embedding"].tolist()
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of length {length} cannot be cut into {parts} equal parts")
    seeds = np.array([v for v in first if len(v) == length], float).reshape(-1, length)
    codebooks = np.floor(seeds * SCALE).astype(np.int64).reshape(len(seeds), parts, length // parts).transpose(1, 0, 2)
    width = length // parts
    label_type = kept.schema["label"].dataType.simpleString()

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                forest = Forest.build(scaled(batch["embedding"]), parts)
                offsets = pa.array([0, batch.num_rows], pa.int32())
                yield pa.record_batch([*(pa.ListArray.from_arrays(offsets, batch[c]) for c in ("vec_id", "label")),
                                       *_numbers(forest.order, forest.points, forest.nodes)],
                                      names=["vec_ids", "labels", *_TREE])

    folder = fresh_folder(spark, "cover-trees")
    (kept.where(F.size("embedding") == length).mapInArrow(
        plant, f"vec_ids array<bigint>, labels array<{label_type}>, " + ", ".join(f"{c} array<bigint>" for c in _TREE))
     .write.parquet(folder))
    trees = spark.read.parquet(folder)

    def forests(batch: pa.RecordBatch) -> Iterator[tuple[int, Forest]]:
        for row in range(batch.num_rows):
            order, points, nodes = (batch[c][row].values.to_numpy() for c in _TREE)
            yield row, Forest(order, points.reshape(-1, width), nodes.reshape(-1, 6 + width))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, forest in forests(batch):
                part, start, stop, entry = forest.assign(codebooks)
                sums = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(forest.points, axis=0)])
                place = part * codebooks.shape[1] + entry
                count, total = np.zeros(codebooks[:, :, 0].size, np.int64), np.zeros((codebooks[:, :, 0].size, width), np.int64)
                np.add.at(count, place, stop - start)
                np.add.at(total, place, sums[stop] - sums[start])
                used = np.flatnonzero(count)
                yield pa.record_batch({"place": pa.array(np.repeat(used, width)),
                                       "component": pa.array(np.tile(np.arange(width), len(used))),
                                       "total": pa.array(total[used].ravel()), "n": pa.array(np.repeat(count[used], width))})

    for _ in range(rounds if len(seeds) else 0):
        moved = (trees.select(*_TREE).mapInArrow(totals, "place long, component long, total long, n long")
                 .groupBy("place", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas())
        codebooks = codebooks.copy()
        part, entry = np.divmod(moved["place"].to_numpy(np.int64), codebooks.shape[1])
        codebooks[part, entry, moved["component"].to_numpy(np.int64)] = (moved["total"] // moved["n"]).to_numpy(np.int64)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, forest in forests(batch):
                part, start, stop, entry = forest.assign(codebooks)
                part, entry = np.repeat(part, stop - start), np.repeat(entry, stop - start)
                n = len(forest.order) // parts
                code, error = np.zeros((n, parts), np.uint8), np.zeros(n, np.int64)
                code[forest.order, part] = entry
                np.add.at(error, forest.order, ((forest.points - codebooks[part, entry]) ** 2).sum(1))
                digits = code.tobytes().hex()
                yield pa.record_batch({
                    "vec_id": batch["vec_ids"][row].values, "label": batch["labels"][row].values,
                    "code": pa.array([digits[k:k + 2 * parts] for k in range(0, len(digits), 2 * parts)], pa.string()),
                    "error": pa.array(error)})

    return trees.mapInArrow(codes, f"vec_id bigint, label {label_type}, code string, error bigint"), codebooks


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of each vector of ``embeddings``, its error, and the error of all vectors with its label."""
    table = read_table(spark, root, "embeddings", ["vec_id", "embedding", "label"])
    coded, codebooks = compress(spark, table)
    folder = fresh_folder(spark, "vector-codes")
    coded.write.parquet(folder)
    coded = spark.read.parquet(folder)
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
