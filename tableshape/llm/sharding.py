"""Balanced label propagation: shards of equal size that keep linked documents together.

Labels are shards. Linked documents start together with their least neighbour, large groups first,
then move round by round to the shard most of their neighbours are in, as far as that shard's
quota allows. Documents without links fill what is left, so shards differ by one row at most.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshape.plans._runtime import fresh_folder
from tableshape.sources.tables import read_table

# Buckets that order documents for quotas; only counts per shard and bucket reach the driver.
ORDER = 1024


def _saved(df: DataFrame) -> DataFrame:
    folder = fresh_folder(df.sparkSession, "shards")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _numbered(rows: DataFrame, keys: list[str], buckets: int, name: str) -> DataFrame:
    """A gapless number from 0 per ``keys``, without sorting all rows in one task.

    Rows are numbered within hash buckets of their id; the sizes of the buckets before are added.
    """
    # A hash of its own: rows that were let into a shard by another hash still spread over all buckets.
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(buckets)))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
               .select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy(*keys, "_bucket").orderBy("id")
    return (rows.withColumn("_row", F.row_number().over(within)).join(offsets, [*keys, "_bucket"])
            .withColumn(name, F.col("_before") + F.col("_row") - 1).drop("_bucket", "_before", "_row"))


def _bucket(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(ORDER)).cast("int")


def _first_shards(linked: DataFrame, quota: list[int]) -> Column:
    """Where seeds start: whole buckets, the largest first, each in the shard with the most room."""
    room, start = list(quota), [0] * ORDER
    counts = linked.groupBy(_bucket("seed").alias("bucket")).count().collect()
    for bucket, n in sorted(counts, key=lambda c: (-c[1], c[0])):
        start[bucket] = room.index(max(room))
        room[start[bucket]] -= n
    return F.get(F.array(*map(F.lit, start)), _bucket("seed"))


def _fitting(counts: list[tuple[int, int, int]], room: list[int]) -> dict[int, list[int]]:
    """Buckets by shard that fit into ``room``, the largest first; what they take leaves ``room``."""
    entered: dict[int, list[int]] = {}
    for shard, bucket, n in sorted(counts, key=lambda c: (c[0], -c[2], c[1])):
        if n <= room[shard]:
            room[shard] -= n
            entered.setdefault(shard, []).append(bucket)
    return entered


def _admit(moves: DataFrame, room: list[int], tear: int) -> Column:
    """Which moves (id, own, seed, shard) fit into the room of their shards.

    Whole buckets of seeds enter, so neighbours with one seed enter or wait together. A waiting bucket
    of over ``tear`` rows holds a group that may fit nowhere, so as many of its rows enter as fit.
    """
    room = list(room)
    moves = moves.where("shard is not null")
    counts = [tuple(c) for c in moves.groupBy("shard", _bucket("seed").alias("bucket")).count().collect()]
    whole = _fitting(counts, room)
    entered = F.lit(False)
    for shard, buckets in whole.items():
        entered = entered | ((F.col("shard") == shard) & _bucket("seed").isin(buckets))
    torn: dict[int, int] = {}
    for shard, bucket, n in sorted(counts, key=lambda c: c[2]):
        if n > tear and room[shard] and bucket not in whole.get(shard, []):
            torn[shard] = bucket
    if torn:
        part = F.lit(False)
        for shard, bucket in torn.items():
            part = part | ((F.col("shard") == shard) & (_bucket("seed") == bucket))
        part = part & F.col("own").isNull()
        pieces = moves.where(part).groupBy("shard", _bucket("id").alias("piece")).count().collect()
        for shard, fitting in _fitting([tuple(c) for c in pieces], room).items():
            entered = entered | (part & (F.col("shard") == shard) & _bucket("id").isin(fitting))
    return entered


def balanced_shards(nodes: DataFrame, links: DataFrame, shards: int, rounds: int = 4) -> DataFrame:
    """(id, shard, slot) for every row of ``nodes`` (id); slots are gapless from 0 in each shard.

    ``links`` (a, b) join ids that should share a shard. Shard sizes differ by one at most, even
    where one linked group is larger than a shard: it then spreads over as few as quotas allow.
    """
    total = nodes.count()
    quota = [total // shards + (k < total % shards) for k in range(shards)]
    both = _saved(links.where("a <> b").select("a", "b").union(
        links.where("a <> b").select("b", "a")).distinct())
    linked = both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("seed"))
    linked = _saved(linked.withColumn("own", F.lit(None).cast("int")))
    state = _saved(linked.withColumn("shard", _first_shards(linked, quota)))
    tear = max(quota) // 4
    state = _saved(state.select("id", "seed", F.when(_admit(state, quota, tear), F.col("shard")).alias("shard")))
    for k in range(rounds):
        sizes = dict(state.where("shard is not null").groupBy("shard").count().collect())
        room = [quota[s] - sizes.get(s, 0) for s in range(shards)]
        free = [s for s in range(shards) if room[s] > 0]
        if not free:
            break
        votes = (both.join(state.select(F.col("id").alias("b"), F.col("shard").alias("there")), "b")
                 .where(F.col("there").isin(free)).groupBy(F.col("a").alias("id"), "there").count()
                 .groupBy("id").agg(F.max(F.struct("count", "there")).alias("best")))
        here = (both.join(state.select(F.col("id").alias("b"), F.col("shard").alias("there")), "b")
                .join(state.select(F.col("id").alias("a"), F.col("shard").alias("own")), "a")
                .where("there = own").groupBy(F.col("a").alias("id")).agg(F.count("*").alias("same")))
        # Unplaced documents without a placed neighbour try another shard, together with their seed's.
        other = F.get(F.array(*map(F.lit, free)), F.pmod(F.xxhash64("seed", F.lit(k)), F.lit(len(free))).cast("int"))
        wishes = _saved(state.join(votes, "id", "left").join(here, "id", "left").select(
            "id", "seed", F.col("shard").alias("own"), F.when(
                F.col("best.count") > F.coalesce("same", F.lit(0)), F.col("best.there"))
            .when(F.col("shard").isNull(), other).alias("shard")))
        # Half of the placed documents may move at a time, or pairs would swap for ever.
        moving = wishes.where(F.col("own").isNull() | (F.pmod(F.xxhash64("id", F.lit(k)), F.lit(2)) == 0))
        moving = moving.where("shard is not null and not (own <=> shard)")
        state = _saved(wishes.join(moving.where(_admit(moving, room, tear)).select("id", F.col("shard").alias("new")),
                                   "id", "left")
                       .select("id", "seed", F.coalesce("new", "own").alias("shard")))
    placed = state.where("shard is not null").select("id", "shard")
    sizes = dict(placed.groupBy("shard").count().collect())
    ends, end = [], 0
    for s in range(shards):
        end += quota[s] - sizes.get(s, 0)
        ends.append(end)
    buckets = max(64, total // 100_000)
    rest = _numbered(nodes.select("id").join(placed, "id", "left_anti"), [], buckets, "place")
    filled = rest.select("id", F.size(F.filter(F.array(*[F.lit(e) for e in ends]),
                                               lambda e: e <= F.col("place"))).alias("shard"))
    return _numbered(_saved(placed.unionByName(filled)), ["shard"], buckets, "slot")


def equal_text_links(docs: DataFrame, group_limit: int) -> DataFrame:
    """Links (a, b) that join the rows of ``docs`` (id, h1, h2) with equal hashes.

    Groups are cut into parts of at most about ``group_limit`` rows. Rows link with the least id of
    their part and parts with the least of the first, so no group yields all its pairs.
    """
    # Stored before each join: Spark splits a hot key only where no aggregate shares the join's shuffle.
    groups = _saved(docs.groupBy("h1", "h2").agg(F.count("*").alias("n")).where("n > 1"))
    parts = _saved(docs.join(groups, ["h1", "h2"]).withColumn(
        "part", F.pmod(F.xxhash64(F.lit(2), "id"), F.ceil(F.col("n") / group_limit))))
    heads = _saved(parts.groupBy("h1", "h2", "part").agg(F.min("id").alias("head")))
    firsts = heads.groupBy("h1", "h2").agg(F.min("head").alias("first"))
    return (parts.join(heads, ["h1", "h2", "part"]).select(F.col("id").alias("a"), F.col("head").alias("b"))
            .union(heads.join(firsts, ["h1", "h2"]).select("head", "first")).where("a <> b"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Every row of ``docs`` (doc_id, text; other columns are ignored) in a shard, with its slot.

    Shards hold equal row counts and equal texts go together. Rows are told apart by a number of
    their own, so repeated rows and rows without a doc_id each get a slot. A NULL text counts as
    empty, with size 1. No rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = _saved(docs.select(
        F.monotonically_increasing_id().alias("id"), "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")))
    links = equal_text_links(rows.select("id", "h1", "h2"), max(1, rows.count() // shards * 19 // 20))
    placed = balanced_shards(rows.select("id"), links, shards)
    return rows.join(placed, "id").select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    return shard_documents(read_table(spark, root, "documents", ["doc_id", "text"])).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
