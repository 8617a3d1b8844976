"""SimHash fingerprints of whole texts, and a search for near ones.

Each distinct two-word term votes with its hash on every bit, for one or against one, with the
square root of its count as weight; the signs of the sums are the fingerprint. Texts that share
terms share bits. Fingerprints within ``radius`` bits of each other agree in at least one of
``radius + 1`` blocks, so a table for each block, led by that block, finds them all.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshape.llm.text import mix, shingle_hashes, word_hashes
from tableshape.plans._runtime import fresh_folder, partitions_for
from tableshape.sources.tables import read_table

BITS = 256
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(float)


def fingerprint(text: str | None) -> bytes:
    """The fingerprint of a text; zeros for a text without words, NULL included."""
    terms = shingle_hashes(word_hashes(text)[0], 2)
    if not len(terms):
        return bytes(BITS // 8)
    terms, counts = np.unique(terms, return_counts=True)
    weights = np.sqrt(counts)
    votes = []
    for k in range(BITS // 64):
        hashed = mix(terms + np.uint64(k + 1)).astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += [np.bincount(hashed[:, j], weights, 256) @ _SIGNS for j in range(8)]
    return np.packbits(2 * np.concatenate(votes) > weights.sum()).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Share of equal bits."""
    return 1 - (int.from_bytes(a) ^ int.from_bytes(b)).bit_count() / (8 * len(a))


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 15) -> DataFrame:
    """Pairs (query, fingerprint, distance) at most ``radius`` bits apart.

    Both inputs have a hex column ``fingerprint``; equal ones count once, so groups of copies do
    not multiply. Join the result to ids on the fingerprints. NULL fingerprints match nothing.
    """
    width = BITS // 4 // (radius + 1)
    if not width:
        raise ValueError(f"radius must be under {BITS // 4}")

    def table(df: DataFrame, name: str) -> DataFrame:
        blocks = F.posexplode(F.array(*[F.substring(name, 1 + k * width, width)
                                        for k in range(radius + 1)])).alias("block", "value")
        return df.select(F.col("fingerprint").alias(name)).dropna().distinct().select(F.unhex(name).alias(name), blocks)

    distance = sum(F.bit_count(F.conv(F.substring("query", k, 8), 16, 10).cast("long").bitwiseXOR(
        F.conv(F.substring("fingerprint", k, 8), 16, 10).cast("long")))
        for k in range(1, BITS // 4, 8))
    return (table(queries, "query").join(table(prints, "fingerprint"), ["block", "value"])
            .select(F.lower(F.hex("query")).alias("query"), F.lower(F.hex("fingerprint")).alias("fingerprint"))
            .select("query", "fingerprint", distance.alias("distance"))
            .where(F.col("distance") <= radius).distinct())


_EDITED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
           "edited_fingerprint string, near_edited double, near_next double")


def _compare(doc_id: int, text: str, own: bytes, following: str, next_print: bytes) -> tuple:
    """A row of ``_EDITED`` for a text whose last third the start of ``following`` replaces."""
    third = len(text) // 3
    edited = text[:len(text) - third] + following[:third]
    changed = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
            own.hex(), changed.hex(), likeness(own, changed), likeness(own, next_print))


def compare_with_edits(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited form, in which the next text's start replaces the end.

    Next is the document with the next smaller doc_id; the largest follows the smallest. Documents
    are sorted in ranges. Each task compares neighbours in its range and hands on the first and
    last document, which a join over the ranges then brings together. NULL counts as empty.
    """
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, rows = None, []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(types)
            rows.clear()
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for k in range(batch.num_rows):
                doc_id, text = batch["doc_id"][k].as_py(), batch["text"][k].as_py() or ""
                own = fingerprint(text)
                if before is None:
                    rows.append((*[None] * 7, "first", doc_id, text))
                else:
                    rows.append((*_compare(*before, text, own), None, None, None))
                before = doc_id, text, own
                if len(rows) >= 2000:
                    yield flush()
        if before:
            rows.append((*[None] * 7, "last", *before[:2]))
        yield flush()

    fields = [f.split() for f in (_EDITED + ", edge string, edge_id long, edge_text string").split(", ")]
    names = [name for name, _ in fields]
    arrow = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    types = [arrow[kind] for _, kind in fields]
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(partitions_for(docs), F.desc("doc_id"))
               .sortWithinPartitions(F.desc("doc_id"), "text"))
    folder = fresh_folder(spark, "fingerprints")
    (ordered.mapInArrow(neighbours, ", ".join(map(" ".join, fields)))
     .withColumn("range", F.spark_partition_id()).write.parquet(folder))
    done = spark.read.parquet(folder)

    firsts = done.where("edge = 'first'").select("range", F.col("edge_text").alias("following"))
    # One number per range; the last range is followed by the first.
    follows = firsts.select(F.col("range").alias("own_range"), F.coalesce(
        F.lead("range").over(Window.orderBy("range")),
        F.min("range").over(Window.partitionBy())).alias("range"))

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_compare(i, text, fingerprint(text), following, fingerprint(following))
                    for i, text, following in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                list(zip(*rows)) or [()] * 7, types)], names[:7])

    edges = (done.where("edge = 'last'").withColumnRenamed("range", "own_range")
             .join(follows, "own_range").join(firsts, "range")
             .select("edge_id", "edge_text", "following").mapInArrow(join_edges, _EDITED))
    return done.where("edge is null").select(names[:7]).unionByName(edges)


def with_near_prints(compared: DataFrame, searched: Column, radius: int = 7) -> DataFrame:
    """``compared`` with near_prints: how many other fingerprints of the table lie within ``radius`` bits.

    Only rows that ``searched`` holds for look for them; others get NULL. Rows without a doc_id stay.
    """
    searched = F.coalesce(searched, F.lit(False))
    queries = compared.where(searched)
    near = (near_fingerprints(queries, compared, radius).where("distance > 0").groupBy("query")
            .agg(F.count("*").alias("near_prints")))
    found = queries.join(near, F.col("fingerprint") == F.col("query"), "left").withColumn(
        "near_prints", F.coalesce("near_prints", F.lit(0)).cast("long")).drop("query")
    return found.unionByName(compared.where(~searched).withColumn("near_prints", F.lit(None).cast("long")))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, held against their edited texts and their neighbours.

    Documents whose id is divisible by 20 are also searched for near fingerprints among all others.
    """
    compared = compare_with_edits(spark, read_table(spark, root, "documents", ["doc_id", "text"]))
    return with_near_prints(compared, F.col("doc_id") % 20 == 0)
