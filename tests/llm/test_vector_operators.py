"""Vector operators against brute force, on small made-up vectors with odd rows."""

import numpy as np
import pytest

from tableshape.llm.hard_negatives import Search, candidate_blocks, hilbert_keys, mine_hard_negatives, score_bounds
from tableshape.llm.vector_codes import Forest, compress

RNG = np.random.default_rng(5)
ODD = [None, [None] * 8, [float("nan")] * 8, [0.1] * 7 + [float("inf")]]
CENTRES = RNG.normal(0, 0.5, (6, 8))


def rows_of(n):
    """Clustered vectors, some of them equal, and rows that cannot be used."""
    whole = [(k, (CENTRES[k % 6] + RNG.normal(0, 0.05, 8)).round(3).tolist(), k % 4 if k % 9 else None) for k in range(n)]
    return [*whole, *((n + k, whole[k][1], 1) for k in range(20)), *((2 * n + k, v, 1) for k, v in enumerate(ODD))]


def frame(spark, rows):
    """``rows`` in several partitions, with columns named like those that the operators make."""
    made = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return made.selectExpr("*", "vec_id % 10 = 0 as anchor", "'x' as code", "'y' as block", "0.5 as score").repartition(3)


def usable(rows):
    return sorted((k, np.floor(np.array(v) * 256), label) for k, v, label in rows
                  if v is not None and None not in v and np.isfinite(v).all())


@pytest.mark.parametrize("n", [0, 5, 400])
def test_codes_equal_a_plain_search_of_all_entries(spark, n):
    rows = rows_of(n) if n > 5 else rows_of(20)[:n]
    got, books = compress(spark, frame(spark, rows), parts=4, entries=16)
    ids, vectors, labels = zip(*usable(rows)) if n else ([], np.zeros((0, 8)), [])
    parts = np.array(vectors, dtype=np.int64).reshape(-1, 4, 2).transpose(1, 0, 2)
    want = parts[:, :16].copy()

    def nearest():
        return [((p[:, None] - b[None]) ** 2).sum(2).argmin(1) if n else [] for p, b in zip(parts, want)]

    for _ in range(2):
        for k, entry in enumerate(nearest()):
            for e in set(entry):
                want[k, e] = parts[k][entry == e].sum(0) // (entry == e).sum()
    codes = np.array(nearest()).T
    errors = [sum(((parts[k, i] - want[k, e]) ** 2).sum() for k, e in enumerate(row)) for i, row in enumerate(codes)]
    assert (books == want).all()
    assert sorted(tuple(r) for r in got.select("vec_id", "code", "error").collect()) == [
        (i, "".join(f"{e:02x}" for e in row), error) for i, row, error in zip(ids, codes, errors)]


def test_cover_tree_covers_its_points_and_assigns_most_at_once():
    points = np.concatenate([RNG.normal(c, 3, (500, 2)) for c in ([0, 0], [900, 0], [0, 900])]).astype(int)
    forest = Forest.build(points, 1)
    for part, start, stop, _, _, far, *centre in forest.nodes:
        assert ((forest.points[start:stop] - centre) ** 2).sum(1).max() == far
    assert (points[forest.order] == forest.points).all()
    part, start, stop, entry = forest.assign(np.array([[[0, 0], [900, 0], [0, 900]]]))
    assert len(start) < 10 and (stop - start).sum() == 1500


def plain_negatives(rows, positives=5, negatives=5):
    kept = [r for r in usable(rows) if r[2] is not None]
    found = set()
    for anchor, vector, label in kept:
        if anchor % 10 == 0:
            ranked = sorted((-int(v @ vector), k, other) for k, v, other in kept)
            for p, name, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:positives]:
                near = [r for r in ranked if r[2] != label and -80 * p <= -100 * r[0] <= -100 * p][:negatives]
                found |= {(anchor, name, rank, k, -p, -score) for rank, (score, k, _) in enumerate(near, 1)}
    return found


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    rows = rows_of(300)
    want = plain_negatives(rows)
    got = [tuple(r) for r in mine_hard_negatives(spark, frame(spark, rows)).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
    # The same in small slices and blocks.
    monkeypatch.setattr("tableshape.llm.hard_negatives.SLICE_NUMBERS", 64)
    assert {tuple(r) for r in mine_hard_negatives(spark, frame(spark, rows[:60])).collect()} == plain_negatives(rows[:60])
    assert mine_hard_negatives(spark, frame(spark, rows).limit(0)).count() == 0


def test_zone_maps_leave_out_far_blocks(spark):
    blocks = candidate_blocks(frame(spark, rows_of(300)).where("vec_id < 300 and label is not null")).toPandas()
    assert sum(map(len, blocks["ids"])) == sum(k % 9 > 0 for k in range(300))
    search = Search(blocks.assign(vec_id=-1, vector=[v[:8] for v in blocks["vectors"]]), np.full((len(blocks), 1), 1e9),
                    np.full((len(blocks), 1), np.inf), True, 5)
    for row in blocks.itertuples():
        whole = np.reshape(row.vectors, (-1, 8))
        least, most = score_bounds(search.vectors, np.array(row.low), np.array(row.high))
        assert (least[:, None] <= search.vectors @ whole.T).all() and (most[:, None] >= search.vectors @ whole.T).all()
        assert not len(search.wanted(row.label, np.array(row.low), np.array(row.high), search.low))


def test_hilbert_curve_moves_one_step_at_a_time():
    cells = np.stack(np.meshgrid(*[range(4)] * 4), -1).reshape(-1, 4)
    keys = hilbert_keys(cells, 2)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == 256 and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
