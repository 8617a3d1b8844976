"""Best-fit-decreasing packing of token sequences.

Documents are dealt by hash into lots of bounded size. Within a lot the longest piece comes
first and goes to the open sequence with the least room that still holds it. A segment tree over
the amounts of room finds that sequence in time logarithmic in the capacity, whatever the number
of open sequences.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.llm.tokens import TextEncoder
from tableshape.sources.tables import read_table

# Id put after each document, and characters of text per lot (some ten thousand sequences).
END = 0
LOT_CHARS = 48_000_000


class OpenSequences:
    """Open sequences by the room left in them, with a segment tree over the rooms in use."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        at = self.leaves + room
        while at and not self.used[at]:
            self.used[at] = 1
            at >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """The room and number of the tightest sequence that holds ``length``."""
        at = self.leaves + length
        while not self.used[at]:
            while at & 1:  # no more rooms to the right under this parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.used[2 * at] else 2 * at + 1
        room = at - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.used[at] = 0
            while at > 1:
                at >>= 1
                self.used[at] = self.used[2 * at] | self.used[2 * at + 1]
        return room, sequence


def pack_lengths(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length; lengths must come longest first."""
    rooms, opened = OpenSequences(capacity), 0
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for k, length in enumerate(lengths):
        found = rooms.take(length)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        room, sequence = found
        sequences[k], offsets[k] = sequence, capacity - room
        if room > length:
            rooms.put(room - length, sequence)
    return sequences, offsets


def cut_into_pieces(ids: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Start and ids of each piece; all but the first are ``capacity`` long."""
    first = len(ids) % capacity or min(len(ids), capacity)
    starts = [0, *range(first, len(ids), capacity)]
    return [(a, ids[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)])]


def token_pieces(docs: DataFrame, capacity: int, folder: str | None = None,
                 with_ids: bool = False) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length, ids_crc32 [, ids].

    A document is its text's ids and ``END``. ``ids`` are little-endian unsigned 16-bit numbers.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(folder)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                some = batch.slice(at, 500)
                for doc_id, text in zip(some["doc_id"].to_pylist(), some["text"]):
                    ids = np.append(encoder.encode(text.as_py()), END).astype("<u4")
                    for k, (start, part) in enumerate(cut_into_pieces(ids, capacity)):
                        rows.append((doc_id, k, start, len(part), zlib.crc32(part.tobytes()),
                                     part.astype("<u2").tobytes() if with_ids else None))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    fields = {"doc_id": "long", "piece": "int", "start": "long", "length": "long",
              "ids_crc32": "long", "ids": "binary"}
    names = list(fields)
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, ", ".join(f"{n} {t}" for n, t in fields.items()))
    return pieces if with_ids else pieces.drop("ids")


def lot_of(docs: DataFrame) -> F.Column:
    """The lot of each piece: enough lots that each holds about ``LOT_CHARS`` of ``docs``."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return F.pmod(F.xxhash64("doc_id", "piece"), F.lit(math.ceil(chars / LOT_CHARS) or 1))


def pack_documents(docs: DataFrame, capacity: int = 2048, folder: str | None = None) -> DataFrame:
    """The sequence and offset of each piece of each document.

    ``docs`` has doc_id and text (other columns are ignored). A NULL or empty text is the ``END``
    id alone. Only documents longer than ``capacity`` are cut. Equal lengths are taken in order
    of doc_id and piece, so a lost task gives the same result again. No rows give no rows.
    """
    def pack(lot: pd.DataFrame) -> pd.DataFrame:
        lot = lot.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset = pack_lengths(lot["length"].tolist(), capacity)
        return lot.assign(sequence_id=(int(lot["lot"].iat[0]) << 32) + sequence, offset=offset).drop(columns="lot")

    return (token_pieces(docs, capacity, folder).withColumn("lot", lot_of(docs))
            .groupBy("lot").applyInPandas(
                pack, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                      "sequence_id long, offset long"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents", ["doc_id", "text"]))
