"""Packed token-id matrices in binary form, ready for a training loader.

Each row is one sequence: its ids, padded to the full width, the cumulative lengths of its
segments (where attention must stop) and positions that restart at zero with each segment.
Rows of equal width stack into a matrix: ``np.frombuffer(b"".join(rows), "<u2").reshape(-1, width)``.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tableshape.llm.packing import END, lot_of, pack_lengths, token_pieces
from tableshape.sources.tables import read_table


def token_matrix(docs: DataFrame, width: int = 2048, folder: str | None = None) -> DataFrame:
    """Sequences of ``width`` ids packed best-fit-decreasing from all of ``docs``.

    Columns: sequence_id, doc_ids and pieces (of each segment), cu_seqlens (from 0 to the used
    length), input_ids and position_ids (little-endian unsigned 16-bit, padded with ``END`` and 0).
    Overlong documents are cut without loss: their pieces in order hold all their ids. A NULL or
    empty text is one ``END``; no rows give no rows.
    """
    def build(lot: pd.DataFrame) -> pd.DataFrame:
        lot = lot.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        lot["sequence"], lot["offset"] = pack_lengths(lot["length"].tolist(), width)
        rows = []
        for sequence, parts in lot.sort_values(["sequence", "offset"]).groupby("sequence"):
            ids, positions = np.full(width, END, "<u2"), np.zeros(width, "<u2")
            for offset, length, part in zip(parts["offset"], parts["length"], parts["ids"]):
                ids[offset:offset + length] = np.frombuffer(part, "<u2")
                positions[offset:offset + length] = np.arange(length)
            rows.append(((int(lot["lot"].iat[0]) << 32) + sequence, parts["doc_id"].to_numpy(),
                         parts["piece"].to_numpy(), np.append(0, parts["length"].cumsum()),
                         ids.tobytes(), positions.tobytes()))
        return pd.DataFrame(rows, columns=["sequence_id", "doc_ids", "pieces", "cu_seqlens",
                                           "input_ids", "position_ids"])

    return (token_pieces(docs, width, folder, with_ids=True).withColumn("lot", lot_of(docs))
            .groupBy("lot").applyInPandas(
                build, "sequence_id long, doc_ids array<long>, pieces array<int>, "
                       "cu_seqlens array<int>, input_ids binary, position_ids binary"))


def document_matrix(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids."""
    return token_matrix(read_table(spark, root, "documents", ["doc_id", "text"]))
