"""Corpus operators on small odd input against brute force. All texts here are made up."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableshape.llm.decision_list import first_rule, learn_rules, text_statistics
from tableshape.llm.jaccard_join import _may_be_named, _name_filter, _parts, _with_like_parts, _with_partners, shingle_sets, similar_sets
from tableshape.llm.license_scan import scan_licenses, signatures
from tableshape.llm.masked_scoring import MaskedModel, fit_masked_model, score_texts, text_tokens
from tableshape.llm.mixing import MARGINS, mix_documents
from tableshape.llm.packing import pack_documents, pack_lengths
from tableshape.llm.sharding import balanced_shards, shard_documents
from tableshape.llm.simhash import compare_with_edits, fingerprint, near_fingerprints, with_near_prints
from tableshape.llm.token_matrix import token_matrix

RNG = np.random.default_rng(3)
WORDS = ["".join(RNG.choice(list("abcdefgh"), 5)) for _ in range(300)]
PROSE = [" ".join(RNG.choice(WORDS, 60)) for _ in range(12)]
TEXTS = [None, "", " \n\t", "One", "one two", *PROSE, PROSE[0], PROSE[0].upper(), PROSE[1] + " end",
         "a b c d e f g " * 3, "x y\nx y\n\n z", "Under the MIT\nLicense. mit license", "word " * 3000,
         "é ü 漢字 #|"]
SCHEMA = "doc_id long, text string, lang string, source string, score double"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, None if k % 5 == 0 else "en", "s" if k % 3 else None, 0.5) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert pack_documents(none).count() == 0
    assert similar_sets(spark, none).count() == 0
    assert compare_with_edits(spark, none).count() == 0
    assert mix_documents(spark, none).count() == 0


def test_few_texts_without_a_similar_set_are_read_again(spark):
    names = spark.range(100_000).select(F.xxhash64("id").alias("id"))
    wanted = names.where("id % 50 = 0")
    let = _may_be_named(names.toPandas()["id"].to_numpy(), _name_filter(wanted))
    held = names.toPandas()["id"].to_numpy() % 50 == 0
    assert let[held].all() and let[~held].mean() < 0.01
    assert not _may_be_named(np.arange(-5, 5), _name_filter(names.limit(0))).any()


def test_texts_of_common_words_leave_unless_one_other_text_is_like_them(spark):
    texts = [" ".join(RNG.choice(WORDS, 60)) for _ in range(100)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, texts[7] + " end", None])], "doc_id long, text string")
    sets = shingle_sets(docs, 1, 1.0).where("n_shingles > 0").persist()
    possible = _with_partners(sets, 90)
    assert possible.count() == 101
    left = _with_like_parts(docs, possible, 1, 90).join(sets.withColumnRenamed("row", "id"), "id").collect()
    assert {7, 100} <= {r.doc_id for r in left} and len(left) < 10


@pytest.mark.parametrize("percent", [50, 80, 90, 97])
def test_similar_sets_have_parts_in_common(percent):
    """The smaller set is part of the larger, which is as large as the similarity allows."""
    for n in [*range(1, 70), 127, 128, 129, 1000]:
        large = np.unique(RNG.integers(0, 2 ** 64, 100 * n // percent, np.uint64))
        small = np.sort(RNG.choice(large, n, replace=False))
        one, other = _parts(small, percent), _parts(large, percent)
        common = one.keys() & other.keys()
        assert common
        for size in common:
            assert len(np.setdiff1d(one[size], other[size])) <= n * (100 - percent) // percent
            assert len(np.setdiff1d(other[size], one[size])) <= len(large) * (100 - percent) // percent


def test_similar_sets_match_brute_force(spark, docs):
    sets = {}
    for k, text in enumerate(TEXTS):
        w = words_of((text or "").lower())
        sets[k] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets(spark, docs, 3, 90).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}


def test_ids_may_repeat_or_be_missing(spark):
    """An id with unlike texts or none merges nothing; rows without an id link all the same."""
    a, b, c = PROSE[:3]
    rows = [(1, a), (1, None), (1, b), (2, b + " end"), (3, a + " end"), (3, a + " end"), (None, c), (None, c + " end"), (9, c), (None, PROSE[4])]
    got = similar_sets(spark, spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    key = lambda r: (str(r[0]), r[1], str(r[2]))
    assert sorted((tuple(r) for r in got), key=key) == sorted(
        [(1, 56, 1), (1, 0, 1), (1, 56, 1), (2, 57, 1), (3, 57, 1), (3, 57, 1), (None, 56, 9), (None, 57, 9), (9, 56, 9), (None, 56, None)], key=key)


def test_many_short_texts_that_differ_in_a_word_are_one_group(spark):
    rows = [(k, f"your code for shop number seven on the main street is {k} please keep it") for k in range(5000)]
    got = similar_sets(spark, spark.createDataFrame(rows, "doc_id long, text string"), 1, 80).select("component_id").distinct().collect()
    assert [r.component_id for r in got] == [0]


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_small_sets_link_when_one_token_more_is_allowed(spark, words, percent):
    """A text and the same text with one more word, for each length."""
    rows = [(2 * n + more, " ".join(f"w{n}x{k}" for k in range(n + more))) for n in range(1, 25) for more in (0, 1)]
    got = {r.doc_id: r.component_id for r in similar_sets(
        spark, spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()}
    sizes = {n: n - words + 1 for n in range(1, 25)}
    linked = {n for n, size in sizes.items() if size > 0 and 100 * size >= percent * (size + 1)}
    assert linked == {n for n in sizes if got[2 * n + 1] == 2 * n} and min(linked) == words - 1 + percent // (100 - percent)


def test_text_statistics_match_brute_force(docs):
    for r in text_statistics(docs).collect():
        w = words_of(r.text)
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        twice = {i + k for i, x in enumerate(windows) if Counter(windows)[x] > 1 for k in range(5)} \
            if len(w) < 500 else set(range(len(w)))
        lines = [x for x in (r.text or "").split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", r.text or "")),
            len(lines) - len(set(lines)), len(twice))


def test_packing_loses_no_id(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for k, t in enumerate(TEXTS)}
    slots = {}
    for r in pack_documents(docs).collect():
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        slots.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(n for s in slots.values() for _, n in s) == sum(map(len, ids.values()))
    for parts in slots.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(parts[-1]) <= 2048
    back = {}
    for r in token_matrix(docs).collect():
        row, places = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        for doc, piece, a, b in zip(r.doc_ids, r.pieces, r.cu_seqlens, r.cu_seqlens[1:]):
            back.setdefault(doc, {})[piece] = row[a:b].tolist()
            assert places[a:b].tolist() == list(range(b - a))
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in back.items()} == ids


def test_best_fit_takes_the_tightest_sequence():
    lengths = sorted(RNG.integers(1, 101, 400).tolist(), reverse=True)
    rooms, want = [], []
    for n in lengths:
        fits = [room for room in rooms if room >= n]
        room = min(fits) if fits else 100
        if fits:
            rooms.remove(room)
        rooms.append(room - n)
        want.append(100 - room)
    assert pack_lengths(lengths, 100)[1].tolist() == want


def test_shards_are_even_and_keep_links_together(spark):
    nodes = spark.range(103)
    links = spark.createDataFrame([(k, k - k % 4) for k in range(60) if k % 4], "a long, b long")
    got = {r.id: (r.shard, r.slot) for r in balanced_shards(nodes, links, 5).collect()}
    sizes = Counter(s for s, _ in got.values())
    assert len(got) == 103 and sorted(sizes.values()) == [20, 20, 21, 21, 21]
    assert {s: sorted(p for q, p in got.values() if q == s) for s in sizes} == {s: list(range(n)) for s, n in sizes.items()}
    assert sum(got[k][0] != got[k - k % 4][0] for k in range(60)) <= 6


@pytest.mark.parametrize("copies,expected", [(2000, 6), (3000, 9), (6000, 16)])
def test_a_large_group_fills_few_shards(spark, copies, expected):
    rows = spark.range(6000).selectExpr("id as doc_id", f"if(id * 7 % 6000 < {copies}, 'same', concat('text ', id div 2)) as text")
    got = shard_documents(rows, 16).join(rows, "doc_id").groupBy("shard").agg(
        F.count("*").alias("rows"), F.count_if(F.col("text") == "same").alias("same")).collect()
    assert sorted(r.rows for r in got) == [375] * 16
    assert sum(sorted((r.same for r in got), reverse=True)[:expected]) >= 0.98 * copies


def test_shards_hold_repeated_rows_and_rows_without_id(spark, docs):
    rows = docs.union(docs).union(docs.selectExpr("cast(null as long)", "text", "lang", "source", "score"))
    got = shard_documents(rows, 4).collect()
    ids = Counter(r.doc_id for r in got)
    assert ids == {None: len(TEXTS), **{k: 2 for k in range(len(TEXTS))}}
    places = sorted((r.shard, r.slot) for r in got)
    sizes = Counter(r.shard for r in got)
    assert places == [(s, k) for s in range(4) for k in range(sizes[s])] and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(r.size == len((TEXTS[r.doc_id] or "").encode()) + 1 for r in got if r.doc_id is not None)
    assert shard_documents(docs.limit(0)).count() == 0


def test_fingerprints_follow_the_text(spark, docs):
    got = {r.doc_id: r for r in compare_with_edits(spark, docs).collect()}
    assert sorted(got) == list(range(len(TEXTS))) and got[5].fingerprint == got[17].fingerprint
    for k in range(5, 17):
        assert got[k].near_edited > 0.6 and got[k].n_chars == len(TEXTS[k])
    prints = spark.createDataFrame([("0" * 64,), ("0" * 63 + "7",), ("f" * 64,), (None,)], "fingerprint string")
    near = near_fingerprints(prints.limit(1), prints).collect()
    assert {(r.fingerprint, r.distance) for r in near} == {("0" * 64, 0), ("0" * 63 + "7", 3)}


def test_edits_and_neighbours_follow_the_order_of_ids(spark, docs):
    texts = [t or "" for t in TEXTS]
    got = {r.doc_id: r for r in compare_with_edits(spark, docs).collect()}
    for k, text in enumerate(texts):
        following, third = texts[k - 1], len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        bits = [int.from_bytes(fingerprint(t)) for t in (text, following)]
        assert got[k].near_next == 1 - (bits[0] ^ bits[1]).bit_count() / 256


@pytest.mark.parametrize("radius", [3, 7, 15])
def test_near_fingerprints_equal_a_plain_search(spark, radius):
    base = [int.from_bytes(RNG.bytes(32)) for _ in range(20)]
    prints = [b ^ sum(1 << int(k) for k in RNG.choice(256, n, replace=False)) for b in base for n in (0, 0, 2, 5, 9, 14)] + [0]
    rows = [(k if k % 7 else None, f"{p:064x}") for k, p in enumerate(prints)] + [(900, None)]
    frame = spark.createDataFrame(rows, "doc_id long, fingerprint string")
    want = {k: len({q for q in prints if 0 < (p ^ q).bit_count() <= radius}) if k and k % 3 == 0 else None
            for k, p in ((row[0], q) for row, q in zip(rows, prints)) if k}
    got = {r.doc_id: r.near_prints for r in with_near_prints(frame, F.col("doc_id") % 3 == 0, radius).collect() if r.doc_id}
    assert got == want | {900: 0} and any(want.values())


def plain_detections(text):
    """Matches of all signatures, without those inside another, as (label, first word, word after)."""
    text = " " + re.sub(r"[^a-z0-9]+", " ", text.lower()).strip() + " "
    found = sorted((text[:m.start()].count(" "), -(text[:m.end()].count(" ") + 1), priority, label)
                   for label, _, pattern, priority, _ in signatures() for m in re.finditer(pattern, text))
    return [(d[3], d[0], -d[1]) for k, d in enumerate(found) if all(-e[1] < -d[1] for e in found[:k])]


def test_license_detections_equal_a_plain_search(spark):
    parts = ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: MIT", "released under the MIT license",
             "available under CC BY 4.0", "GNU General Public License v3", "All rights reserved", "plain words", "BSD 3-Clause License"]
    texts = [". ".join(RNG.choice(parts, n)) for n in (1, 2, 3, 5, 8, 13, 400)]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in got:
        assert [(d.label, d.start, d.stop) for d in r.detections or []] == plain_detections(texts[r.doc_id])


def test_license_phrases_and_signatures(docs):
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    found = got[TEXTS.index("Under the MIT\nLicense. mit license")]
    assert found.labels == ["mit"] and [b.word for b in found.base] == [2, 4] and found.n_words == 6
    assert got[0].n_words == 0 and got[0].labels == [] and got[0].score == 0


def example_of(pattern, k):
    """A text that a signature matches, with the k-th choice wherever it has several."""
    text = pattern.replace("(?<= )", "").replace("(?= )", "")
    while "(" in text:
        text = re.sub(r"\(\?:([^()]*)\)(\??)", lambda m: "" if m[2] else (c := m[1].split("|"))[k % len(c)], text)
    text = re.sub(r"\\w\+?", "x", re.sub(r"\\d\+?", "1", text))
    return re.sub(r".\?", "", re.sub(r"\[(.)[^]]*\][+?]?", r"\1", text))


def test_an_example_of_every_license_signature_is_found(spark):
    texts = sorted({example_of(pattern, k) for _, _, pattern, _, _ in signatures() for k in range(5)})
    assert "available under cc by" in texts and "released under mit" in texts
    assert all(any(re.search(s[2], f" {t} ") for s in signatures()) for t in texts)
    # Line ends and capitals as in real notices.
    rows = [(k, t.upper().replace(" ", "\n ")) for k, t in enumerate(texts)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [texts[r.doc_id] for r in found if not r.score] == []


def test_shuffled_text_is_less_likely(spark):
    ordered = " ".join(["red", "green", "blue", "black"] * 400)
    words = ordered.split()
    RNG.shuffle(words)
    train = spark.createDataFrame([(k, ordered) for k in range(30)], "doc_id long, text string")
    test = spark.createDataFrame([(1, ordered), (2, " ".join(words)), (3, None), (3, ""), (None, ordered)], "doc_id long, text string")
    got = score_texts(text_tokens(test), fit_masked_model(text_tokens(train))).collect()
    assert [r.doc_id for r in got] == [1, 2, 3, 3, None]
    assert got[0].log_probability > got[1].log_probability + 1000 and got[0][1:] == pytest.approx(got[4][1:])
    assert [tuple(r[1:]) for r in got[2:4]] == [(0, 0.0, None)] * 2


def test_masked_model_of_no_texts(spark):
    none = text_tokens(spark.createDataFrame([], "doc_id long, text string"))
    model = fit_masked_model(none)
    assert score_texts(none, model).count() == 0 and np.isfinite(model.weights).all()


def _small_masked_model():
    """A model of 60 tokens, trained on pairs that only occur side by side, and its training stream."""
    counts = 10000 // np.arange(1, 61)
    pairs = RNG.integers(0, 30, 20000) * 2
    model = MaskedModel(counts)
    stream = np.concatenate([model.padded(np.array([a, a + 1])) for a in pairs])
    model.weights = model.train(stream)
    return model


def test_masked_probabilities_equal_a_plain_softmax_and_add_up_to_one():
    model = _small_masked_model()
    outputs = model.weights[model.outputs:-1].astype(float)
    assert len(model.starts) > 1

    def plain(left, right, token):
        """Probability of a token between two others, by the definition."""
        rows = [left[0], 61 + left[1], 122 + right[0], 183 + right[1]]
        hidden = np.tanh(model.weights[rows].sum(0, dtype=float) + model.weights[-1])
        hidden[-1] = 1
        groups = np.exp(outputs[:len(model.starts)] @ hidden)
        within = np.exp(outputs[len(model.starts):] @ hidden)
        same = model.group == model.group[token]
        return groups[model.group[token]] / groups.sum() * within[token] / within[same].sum()

    total = 0
    for token in range(60):
        ids = np.array([4, 8, token, 9, 5])  # ids are in order of frequency here, so they are ranks
        got = np.exp(model.log_probabilities(model.padded(ids))[4])
        assert got == pytest.approx(plain((4, 8), (9, 5), token), rel=1e-3)
        total += got
    assert total == pytest.approx(1, abs=1e-4)


def test_every_position_trains_and_words_have_places_of_their_own(spark):
    """Two pairs of equally frequent words, each pair only met side by side, in texts of two words."""
    train = spark.createDataFrame([(k, ("sun moon", "salt pepper")[k % 2]) for k in range(6000)], "doc_id long, text string")
    test = spark.createDataFrame([(1, "sun moon"), (2, "sun pepper")], "doc_id long, text string")
    fit, swapped = (r.log_probability for r in score_texts(text_tokens(test), fit_masked_model(text_tokens(train))).collect())
    assert fit > swapped + 2


def test_mixture_meets_its_margins(spark, docs):
    rows = mix_documents(spark, docs).collect()
    assert len(rows) == len(TEXTS) and all(0 < r.probability <= 1 for r in rows)


def test_callers_shares_are_met_in_every_margin(spark):
    rows = [(k, f"{'license ' if k % 3 else ''}" + "word " * (k % 17), "abc"[k % 7 % 3], ["en", "de"][k % 5 // 3]) for k in range(400)]
    rows += [(500, None, None, None), (501, "", "b", None)]
    targets = {"source": {"a": 2, "b": 5, "c": 3}, "lang": {"en": 0.5, "de": 0.5}, "topic": {"legal": 0.4, "general": 0.6}}
    mixed = mix_documents(spark, spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), targets=targets)
    got = mixed.collect()
    assert len(got) == len(rows) and max(r.probability for r in got) == 1
    total = sum(r.tokens * r.probability for r in got)
    for margin in MARGINS:
        for value in {r[margin] for r in got}:
            share = sum(r.tokens * r.probability for r in got if r[margin] == value) / total
            assert share == pytest.approx(targets[margin].get(value, 0) / sum(targets[margin].values()), abs=2e-3)
    with pytest.raises(ValueError):
        mix_documents(spark, spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), targets={"lang": {"xx": 1}})


def _statistics(spark, rows):
    """Rows (bad, words, symbols, characters a word) as the statistics of texts without repeats."""
    return spark.createDataFrame([(bad, n, n * chars, symbols, 0, 0, n) for bad, n, symbols, chars in rows],
                                 "bad boolean, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                 "n_repeat_words long, distinct_words long").cache()


def test_planted_rules_are_found_largest_first(spark):
    good = [(False, 100 + k, k % 5, 4 + k % 3) for k in range(300)]
    symbols = [(True, 100 + k, 300, 4 + k % 3) for k in range(120)]
    long_words = [(True, 100 + k, k % 5, 15) for k in range(60)]
    rows = _statistics(spark, good + symbols + long_words)
    rules = learn_rules(rows)
    assert [[(c.name, c.above) for c in rule] for rule in rules] == [[("symbols_per_word", True)], [("mean_word_chars", True)]]
    # Thresholds are 64-quantiles, so the lowest 64th of the bad texts may lie below one.
    assert rows.where(~F.col("bad") & first_rule(rules).isNotNull()).count() == 0
    assert rows.where(F.col("bad") & first_rule(rules).isNull()).count() <= 180 // 64
    assert learn_rules(rows.where("bad")) == learn_rules(rows.where("not bad")) == []


def test_the_list_goes_on_while_pure_rules_are_left(spark):
    rows = _statistics(spark, [(n // 40 % 2 == 1, 40 + n, 0, 5) for n in range(24 * 40)])
    rules = learn_rules(rows)
    caught = rows.groupBy("bad", F.expr("(n_words - 40) div 40").alias("band")).agg(F.count_if(first_rule(rules).isNotNull()).alias("n"))
    assert len(rules) > 8 and all((r.n > 20) == r.bad for r in caught.collect())
