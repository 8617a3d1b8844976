"""Exact Jaccard similarity join of shingle sets with a token-group matrix.

A text's tokens are the hashes of its word shingles; texts with equal sets count once. Sets that
share too few tokens with any other leave first: a part of the token space is counted, and a set
with more tokens of its own than the similarity allows has no partner. In a large corpus most tokens
of an ordinary text occur elsewhere too, each in another text; so what is left is cut into parts of a
few tokens, and a set with more parts of its own than a similar set can change leaves as well. The
rest is put in groups of similar sets (by least token). The matrix holds the tokens of each group, rare ones
first; only pairs of groups that share one of the tokens that a similar pair cannot all miss are
looked at. For these, the overlap of each set with the other group's token union bounds its
overlap with every member, and only groups within the bound are opened and compared.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.llm.components import connected_components
from tableshape.llm.text import mix, shingle_hashes, word_hashes
from tableshape.plans._runtime import fresh_folder
from tableshape.sources.tables import read_table

# Share of the token space that is counted, as a multiple of the share a similar set may miss. An
# ordinary text has more tokens of its own in it than that and is settled by the count alone.
COUNTED = 1.6
# Parts of a set, as a multiple of those a similar set may change: fewer parts hold more tokens each and
# are shared by chance less often.
PARTS = 1.2
# Tokens and sets per group, which bound what one task compares.
GROUP_TOKENS, GROUP_SETS = 100_000, 2_000
# Bits per name in the filter for texts to read again, and its largest size (32 MB). A filter that is
# too small for its names only lets more texts through, which a join drops.
NAME_BITS, FILTER_BITS = 16, 1 << 28
# Bits of a name from which its places in the filter are taken: with four places, one name in 400 gets through by chance.
_PLACES = (8, 16, 24, 32)
_COLUMNS = 2048
# The bits of a token that are kept to count it. Tokens taken for one another by chance count as shared, so no
# set is dropped for it, and the bits left out need no room in a shuffle.
_COUNTED_BITS = np.uint64(2 ** 64 - 2 ** 24)
# Places in one of Spark's bitmaps.
_CHUNK_BITS = 32768


def _token_set(text: str | None, words: int) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(text)[0], words))


def _signed(tokens: np.ndarray) -> np.ndarray:
    return tokens.astype(np.uint64).view(np.int64)


def _saved(df: DataFrame, name: str) -> DataFrame:
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _keys(tokens: np.ndarray) -> list[int]:
    """A 128-bit name of a set."""
    return [int(mix(tokens + np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for k in (1, 2)]


def _rows(docs: DataFrame) -> DataFrame:
    """doc_id and text with a name for the row that does not rest on the id, which may repeat or be NULL."""
    return docs.select(F.col("doc_id").cast("long"), "text").withColumn("row", F.xxhash64("doc_id", "text"))


def shingle_sets(docs: DataFrame, words: int, share: float) -> DataFrame:
    """Per document the size, a 128-bit key and the least token of its set, and its tokens in the lowest ``share``."""
    limit = np.uint64(min(int(share * 2 ** 64), 2 ** 64 - 1))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some, rows = batch.slice(at, 1000), []
                for text in some["text"]:
                    tokens = _token_set(text.as_py(), words)
                    rows.append((len(tokens), *_keys(tokens), _signed(tokens).min() if len(tokens) else None,
                                 _signed(tokens[tokens <= limit] & _COUNTED_BITS)))
                size, key, key2, least, low = zip(*rows)
                yield pa.record_batch({"doc_id": some["doc_id"], "row": some["row"], "n_shingles": pa.array(size, pa.int64()),
                                       "key": pa.array(key, pa.int64()), "key2": pa.array(key2, pa.int64()),
                                       "least_token": pa.array(least, pa.int64()), "low": pa.array(low, pa.list_(pa.int64()))})

    return _rows(docs).mapInArrow(sets, (
        "doc_id long, row long, n_shingles long, key long, key2 long, least_token long, low array<long>"))


def _alone(sets: DataFrame, tokens: str) -> DataFrame:
    """Per ``key`` how many of its ``tokens`` no other key has (``alone``), where there are any."""
    owners = sets.select("key", F.explode(tokens).alias("token")).groupBy("token").agg(
        F.min("key").alias("key"), F.max("key").alias("other"))
    return owners.where("key = other").groupBy("key").agg(F.count("*").alias("alone"))


def _with_partners(sets: DataFrame, percent: int) -> DataFrame:
    """One row per distinct set (id, n, key, least_token) that may be similar to another set; id names a row that holds it."""
    distinct = sets.groupBy("key", "key2", F.col("n_shingles").alias("n")).agg(
        F.min("row").alias("id"), F.min("least_token").alias("least_token"))
    spare = F.floor(F.col("n") * (100 - percent) / 100)
    # The least that differs is one more token: too much for a small set.
    return (distinct.where(100 * F.col("n") >= percent * (F.col("n") + 1)).join(_alone(sets, "low"), "key", "left")
            .where(F.coalesce("alone", F.lit(0)) <= spare).select("id", "n", "key", "least_token"))


def _in_groups(candidates: DataFrame) -> DataFrame:
    """Candidates (id, n, key) with the group ``g`` of each: sets of the same least token, in parts of bounded size."""
    parts = candidates.groupBy("least_token").agg(
        F.ceil(F.greatest(F.sum("n") / GROUP_TOKENS, F.count("*") / GROUP_SETS)).alias("parts"))
    return candidates.join(parts, "least_token").select("id", "n", "key", F.xxhash64(
        "least_token", F.pmod(F.xxhash64("id"), "parts")).alias("g"))


def _name_filter(names: DataFrame) -> np.ndarray:
    """Bytes with a bit set at each of the places that an ``id`` of ``names`` has (a Bloom filter)."""
    size = min(FILTER_BITS, -(-(names.count() * NAME_BITS + 1) // _CHUNK_BITS) * _CHUNK_BITS)
    places = names.select(F.explode(F.array(*[F.shiftrightunsigned("id", k) % size for k in _PLACES])).alias("place"))
    place = F.col("place") + 1  # Spark's bitmaps number their places from 1
    found = np.zeros(size // 8, np.uint8)
    chunks = places.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
    for chunk, bits in chunks.collect():
        found[(chunk - 1) * _CHUNK_BITS // 8:][:len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def _may_be_named(ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which ids the filter lets through: all that it was made from, and a few others."""
    let = np.ones(len(ids), bool)
    for k in _PLACES:
        place = (ids.view(np.uint64) >> np.uint64(k)).astype(np.int64) % (8 * len(bits))
        let &= (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
    return let


def _named_sets(batches: Iterator[pa.RecordBatch], bits: np.ndarray, words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Row names and token sets of the texts that the filter lets through, some at a time, without empty sets."""
    for batch in batches:
        batch = batch.filter(pa.array(_may_be_named(batch["row"].to_numpy(), bits)))
        for at in range(0, batch.num_rows, 1000):
            some = batch.slice(at, 1000)
            found = [_token_set(t.as_py(), words) for t in some["text"]]
            yield some["row"].filter(pa.array([len(t) > 0 for t in found], pa.bool_())), [t for t in found if len(t)]


def _parts(tokens: np.ndarray, percent: int) -> dict[int, np.ndarray]:
    """Names of the parts of a set, by size class.

    The token space is cut into ranges, more for larger sets. Similar sets must be cut alike, so a set is cut for
    its own size class (sizes up to a power of two) and for those of larger sets that may be similar to it.
    """
    found = {}
    for size in range((len(tokens) - 1).bit_length(), (100 * len(tokens) // percent - 1).bit_length() + 1):
        ranges = np.uint64(math.ceil(PARTS * 2 ** size * (100 - percent) / percent))
        part = (tokens >> np.uint64(32)) * ranges >> np.uint64(32)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        found[size] = mix(np.add.reduceat(tokens, first) + np.uint64(size))
    return found


def _with_like_parts(docs: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """The candidates (id, n, key, least_token) that have enough parts in common with other candidates.

    Similar sets differ in at most ``n * (100 - percent) / percent`` tokens, and each of these changes one part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_name_filter(candidates))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _named_sets(batches, shared.value, words):
            rows = [(_keys(t)[0], len(t), size, _signed(names)) for t in found for size, names in _parts(t, percent).items()]
            if rows:
                key, n, size, names = zip(*rows)
                yield pa.record_batch({"set": pa.array(key, pa.int64()), "n": pa.array(n, pa.int64()),
                                       "size": pa.array(size, pa.int32()), "parts": pa.array(names, pa.list_(pa.int64()))})

    cut = _saved(_rows(docs).select("row", "text").mapInArrow(parts, "set long, n long, size int, parts array<long>")
                 .withColumn("key", F.xxhash64("set", "size")), "set-parts")
    shared.destroy()
    like = cut.select("set", "n", "key").join(_alone(cut, "parts"), "key", "left").where(
        F.coalesce("alone", F.lit(0)) <= F.floor(F.col("n") * (100 - percent) / percent))
    return candidates.join(like.select(F.col("set").alias("key")), "key", "left_semi")


def _candidate_tokens(docs: DataFrame, candidates: DataFrame, words: int) -> DataFrame:
    """The tokens of each candidate set (id, n, g, tokens), stored.

    Texts are read again where they lie: only tokens of the sets that are wanted are shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_name_filter(candidates))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _named_sets(batches, shared.value, words):
            yield pa.record_batch({"id": ids, "wanted": pa.array([_keys(t)[0] for t in found], pa.int64()),
                                   "tokens": pa.array([np.sort(_signed(t)) for t in found], pa.list_(pa.int64()))})

    read = _rows(docs).select("row", "text").mapInArrow(tokens, "id long, wanted long, tokens array<long>")
    # Two rows may share a name by chance; only one of them holds the set. A row that is there twice is read twice.
    held = read.join(candidates, "id").where("key = wanted")
    # Copies are found by what the join is dealt by, which saves another shuffle.
    stored = _saved(held.dropDuplicates(["id", "wanted"]).select("id", "n", "g", "tokens"), "candidate-sets")
    shared.destroy()
    return stored


def _group_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups (g, h) with a token that a similar pair of sets must have in common.

    A set misses at most ``spare`` tokens of a similar one, so among its ``spare + 1`` rarest
    tokens is one of the other's ``spare + 1`` rarest. Tokens of a single set take up places but
    lead nowhere. A token's rank puts its frequency, in steps of a fifth, before most of its bits;
    tokens that share a rank by chance only lead to more pairs.
    """
    tokens = sets.select("id", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    rank = F.shiftleft(F.floor(4 * F.log2("sets")), 56).bitwiseOR(F.col("token").bitwiseAND(2 ** 56 - 1))
    rare = (tokens.join(shared, "token").groupBy("id").agg(F.sort_array(F.collect_list(rank)).alias("shared"))
            .join(sets.select("id", "g", "n"), "id")
            .select("g", F.explode(F.slice("shared", F.lit(1), F.greatest(F.lit(0), (
                F.floor(F.col("n") * (100 - percent) / 100) + 1 - (F.col("n") - F.size("shared"))).cast("int")
            ))).alias("rank")).distinct())
    return rare.join(rare.withColumnRenamed("g", "h"), "rank").where("g < h").select("g", "h").distinct()


def _similar_pairs(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of similar sets of two groups, by the matrix of the tokens both groups hold."""
    flat = [np.concatenate(side["tokens"].to_list()) for side in (left, right)]
    owner = [np.repeat(np.arange(len(side)), side["tokens"].map(len)) for side in (left, right)]
    common = np.intersect1d(*flat)
    rows, kept = [left["n"].to_numpy(), right["n"].to_numpy()], []
    for k in (0, 1):
        column = np.searchsorted(common, flat[k])
        held = column < len(common)
        held[held] = common[column[held]] == flat[k][held]
        # Tokens a set has in the other group's union: none of its members can share more.
        bound = np.bincount(owner[k][held], minlength=len(rows[k]))
        kept.append(np.flatnonzero(100 * bound >= percent * rows[k]))
        if not len(kept[k]):
            return np.empty(0, int), np.empty(0, int)
        opened = held & np.isin(owner[k], kept[k])
        by_column = np.argsort(column[opened], kind="stable")
        flat[k] = column[opened][by_column]
        owner[k] = np.searchsorted(kept[k], owner[k][opened][by_column])
    overlap = np.zeros((len(kept[0]), len(kept[1])), np.float32)
    for at in range(0, len(common), _COLUMNS):
        slabs = []
        for k in (0, 1):
            a, b = np.searchsorted(flat[k], [at, at + _COLUMNS])
            slab = np.zeros((len(kept[k]), min(_COLUMNS, len(common) - at)), np.float32)
            slab[owner[k][a:b], flat[k][a:b] - at] = 1
            slabs.append(slab)
        overlap += slabs[0] @ slabs[1].T
    union = rows[0][kept[0]][:, None] + rows[1][kept[1]][None, :] - overlap
    i, j = np.nonzero(100 * overlap >= percent * union)
    return kept[0][i], kept[1][j]


def _spanning(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links enough to connect what all links connect."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    chosen = []
    for x, y in zip(a.tolist(), b.tolist()):
        if find(x) != find(y):
            root[find(x)] = find(y)
            chosen.append((x, y))
    return chosen


def similar_sets(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are similar.

    Two documents link when ``100 * intersection >= percent * union``. Returns doc_id, n_shingles
    and component_id, the least doc_id that links reach. Texts with fewer words are one shingle;
    texts without words (NULL too) link with nothing. No link is lost: links within groups are
    thinned only where others connect the same documents. Rows are told apart by id and text: ids may
    repeat, also with unlike texts. A group of rows without ids has a NULL component_id.
    """
    sets = _saved(shingle_sets(docs, words, min(1.0, COUNTED * (1 - percent / 100))), "shingle-sets")
    filled = sets.where("n_shingles > 0")
    possible = _saved(_with_partners(filled, percent), "possible")
    likely = _saved(_with_like_parts(docs, possible, words, percent), "likely")
    candidates = _saved(_in_groups(likely), "candidates")
    grouped = _candidate_tokens(docs, candidates, words)
    pairs = _saved(_group_pairs(grouped, percent), "group-pairs")

    def compare(_, first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
        a, b = _similar_pairs(first, second, percent)
        ids = first["id"].to_numpy()[a], second["id"].to_numpy()[b]
        return pd.DataFrame(_spanning(*ids), columns=["a", "b"])

    # Sets of one group are compared where they meet. Both sides of other pairs are dealt by the same column, so
    # that Spark shuffles the sets once for both, and get new names, as they come from the same table.
    inside = grouped.groupBy("g").applyInPandas(lambda group: compare(None, group, group), "a long, b long")
    sides = [pairs.join(grouped.withColumnRenamed("g", "own"), F.col(name) == F.col("own")).select(
        *[F.col(c).alias(c) for c in ("g", "h", "id", "n", "tokens")]).groupBy("g", "h") for name in ("g", "h")]
    links = inside.union(sides[0].cogroup(sides[1]).applyInPandas(compare, "a long, b long"))
    components = connected_components(spark, links).withColumnRenamed("node", "id")
    classes = _saved(filled.groupBy("key", "key2").agg(F.min("row").alias("id"), F.min("doc_id").alias("least"))
                     .join(components, "id", "left"), "set-classes")
    named = classes.where("component is not null").groupBy("component").agg(F.min("least").alias("component_id"))
    # Stored, so that a set with very many copies is split over tasks in the last join.
    classes = _saved(classes.join(named, "component", "left").select(
        "key", "key2", F.coalesce("component_id", "least").alias("component_id")), "set-components")
    return (filled.select("doc_id", "n_shingles", "key", "key2").join(classes, ["key", "key2"])
            .select("doc_id", "n_shingles", "component_id")
            .union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose three-word shingle sets are at least 90 % similar."""
    return similar_sets(spark, read_table(spark, root, "documents", ["doc_id", "text"]), words=3, percent=90)
