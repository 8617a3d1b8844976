"""Diagnosis-event summaries: code frequencies, episodes, code pairs, validation."""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableshape.functions.codes import code_system
from tableshape.functions.text import normalize_code, trim_ascii
from tableshape.functions.time import strict_date, utc_day
from tableshape.operators.ranking import value_histogram


def code_frequency(diagnoses: DataFrame) -> DataFrame:
    """``(system, icd_code, events, patients)`` per coding system and raw code.

    The distinct-patient count is planned by Spark as a two-level aggregation keyed first by
    (system, code, patient), so one very frequent code is spread over many tasks.
    """
    return (diagnoses.select(code_system("icd_version").alias("system"), "icd_code", "patient_id")
            .groupBy("system", "icd_code")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("patient_id").alias("patients")))


def top_codes_per_year(diagnoses: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` normalised codes reaching the most patients in each year, ties kept.

    The ranking window is partitioned by year and sees one row per (year, code), so its
    partitions are bounded by the code vocabulary.
    """
    d = (diagnoses.select(F.year(strict_date("date")).alias("year"),
                          normalize_code("icd_code").alias("code"), "patient_id")
         .where(F.col("year").isNotNull() & F.col("code").isNotNull()
                & F.col("patient_id").isNotNull()))
    counts = d.groupBy("year", "code").agg(F.count_distinct("patient_id").alias("patients"))
    w = Window.partitionBy("year").orderBy(F.col("patients").desc())
    return (counts.withColumn("rnk", F.rank().over(w).cast("int"))
            .where(F.col("rnk") <= top))


def patients_per_code_estimate(diagnoses: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """``(code, patients_est)``: distinct patient ids per normalised code, estimated.

    Each task builds one Theta sketch per code and the sketches are merged after the
    shuffle, so memory per code is bounded by ``2 ** lg_nominal_entries`` hashes however
    many patients a code reaches. A code with at most that many patients is counted
    exactly; above it the relative standard error is about ``2 ** (-lg / 2)`` (0.8% at
    the default 14). HyperLogLog is smaller but can miss by more than 5% on small counts.
    """
    return (diagnoses.select(normalize_code("icd_code").alias("code"), "patient_id")
            .where(F.col("code").isNotNull() & F.col("patient_id").isNotNull())
            .groupBy("code")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("patient_id", lg_nominal_entries))
                 .cast("long").alias("patients_est")))


def load_lag_by_year(diagnoses: DataFrame, backfill_days: int = 365) -> DataFrame:
    """Per UTC load year: rows loaded, rows with a valid event date, rows loaded more than
    ``backfill_days`` after their event (backfill), and the largest lag in days."""
    lag = F.datediff(utc_day("loaded_at"), strict_date("date"))
    return (diagnoses.select(F.year(utc_day("loaded_at")).alias("load_year"), lag.alias("lag"))
            .groupBy("load_year")
            .agg(F.count(F.lit(1)).alias("events"), F.count("lag").alias("dated"),
                 F.count(F.when(F.col("lag") > backfill_days, 1)).alias("backfilled"),
                 F.max("lag").alias("max_lag_days")))


def orphan_events(patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Per diagnoses id with no patients row: events and first/last valid date.

    Aggregates first (one row per id) and anti-joins after, so the join never sees the
    raw, skewed event rows.
    """
    per_id = (diagnoses.where(F.col("patient_id").isNotNull())
              .select("patient_id", strict_date("date").alias("d"))
              .groupBy("patient_id")
              .agg(F.count(F.lit(1)).alias("events"), F.min("d").alias("first_date"),
                   F.max("d").alias("last_date")))
    return per_id.join(patients.select("patient_id"), "patient_id", "left_anti")


def patients_without_events(patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Patient ids with no diagnoses row, with their number of distinct records."""
    records = patients.distinct().groupBy("patient_id").agg(F.count(F.lit(1)).alias("records"))
    ids = diagnoses.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    return records.join(ids, "patient_id", "left_anti")


def conflicting_records(patients: DataFrame) -> DataFrame:
    """Ids with two or more distinct raw (birth_date, gender) records (NULL equals NULL)."""
    per_record = patients.groupBy("patient_id", "birth_date", "gender").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_record.groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("n").alias("rows"))
            .where(F.col("records") >= 2))


def patient_master(patients: DataFrame) -> DataFrame:
    """One row per patient id; ids whose records disagree are flagged, not resolved.

    A single record gives its parsed birth date and its gender upper-cased and trimmed
    (``''`` becomes NULL); conflicting ids get NULL for both.
    """
    per_id = (patients.select("patient_id", "birth_date", "gender").distinct()
              .groupBy("patient_id")
              .agg(F.count(F.lit(1)).alias("records"), F.first("birth_date").alias("b"),
                   F.first("gender").alias("g")))
    conflict = F.col("records") >= 2
    g = trim_ascii(F.upper(F.col("g")))
    return per_id.select(
        "patient_id",
        F.when(~conflict, strict_date("b")).alias("birth_date"),
        F.when(~conflict & (F.length(g) > 0), g).alias("gender"),
        conflict.alias("conflict"))


def first_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Earliest valid date per id and the distinct raw codes recorded on it, sorted.

    Two aggregations and no join: codes are first gathered per (id, date), then the
    earliest date's set is picked with ``min_by``.
    """
    per_day = (diagnoses.where(F.col("patient_id").isNotNull())
               .select("patient_id", strict_date("date").alias("d"), "icd_code")
               .where(F.col("d").isNotNull())
               .groupBy("patient_id", "d").agg(F.collect_set("icd_code").alias("codes")))
    return (per_day.groupBy("patient_id")
            .agg(F.min("d").alias("first_date"), F.min_by("codes", "d").alias("codes"))
            .select("patient_id", "first_date", F.sort_array("codes").alias("codes")))


def care_episodes(diagnoses: DataFrame, gap_days: int = 180) -> DataFrame:
    """Split each id's distinct valid dates into episodes at gaps of more than ``gap_days``.

    Rows are first reduced to one per (id, date) with partial aggregation, so the ordered
    window per id sees at most one row per calendar day however many events a patient has.
    """
    per_day = (diagnoses.where(F.col("patient_id").isNotNull())
               .select("patient_id", strict_date("date").alias("d"))
               .where(F.col("d").isNotNull())
               .groupBy("patient_id", "d").agg(F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("patient_id").orderBy("d")
    gap = F.datediff(F.col("d"), F.lag("d").over(w))
    starts = per_day.withColumn("new", F.when(gap > gap_days, 1).otherwise(0))
    numbered = starts.withColumn(
        "episode_no", (F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)) + 1).cast("int"))
    return (numbered.groupBy("patient_id", "episode_no")
            .agg(F.min("d").alias("start_date"), F.max("d").alias("end_date"),
                 F.count(F.lit(1)).alias("event_days"), F.sum("events").alias("events")))


def patient_codes(diagnoses: DataFrame) -> DataFrame:
    """Distinct ``(patient_id, code)`` with a non-NULL id and normalised code."""
    return (diagnoses.select("patient_id", normalize_code("icd_code").alias("code"))
            .where(F.col("patient_id").isNotNull() & F.col("code").isNotNull())
            .distinct())


def _pair_counts(pc: DataFrame) -> DataFrame:
    """``(code_a, code_b, patients)`` for codes co-occurring in a patient, ``code_a < code_b``.

    Each patient's sorted code set is expanded where it was built, so no set crosses the
    network; pairs are counted in the same task and only these partial counts are shuffled.
    """
    sets = pc.groupBy("patient_id").agg(F.sort_array(F.collect_list("code")).alias("codes"))
    firsts = sets.select("patient_id", "codes",
                         F.posexplode("codes").alias("i", "code_a"))
    pairs = firsts.select(
        "code_a", F.explode(F.slice("codes", F.col("i") + 2, F.size("codes"))).alias("code_b"))
    return pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("patients"))


def top_code_pairs(diagnoses: DataFrame, top: int = 100, probe_codes: int = 32) -> DataFrame:
    """Code pairs found in the most patients, every pair ranked ``<= top`` (ties kept).

    Exact, with pruning. Counting pairs among the ``probe_codes`` most widespread codes
    gives real pair counts; the ``top``-th largest of them, ``L``, cannot exceed the true
    cut-off, and a pair's count never exceeds either code's patient count. So only codes
    reaching at least ``L`` patients can appear in the answer, and only those are paired.
    Ranks (1 + pairs with more patients) come from a histogram of pair counts.

    The distinct (patient, code) rows and the candidate pair counts are each used by
    several steps, so both are checkpointed (written once to the session's checkpoint
    folder) instead of being recomputed from the diagnoses by every step that reads them.
    """
    pc = patient_codes(diagnoses).checkpoint()
    per_code = pc.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    probe = per_code.orderBy(F.col("n").desc(), F.col("code")).limit(probe_codes).select("code")
    probe_counts = _pair_counts(pc.join(F.broadcast(probe), "code", "left_semi"))
    best = probe_counts.orderBy(F.col("patients").desc()).limit(top)
    floor = best.agg(F.when(F.count(F.lit(1)) >= top, F.min("patients")).otherwise(F.lit(1)))
    keep = per_code.where(F.col("n") >= floor.scalar()).select("code")
    counts = _pair_counts(pc.join(keep, "code", "left_semi")).checkpoint()
    hist = value_histogram(counts, "patients")
    above = Window.orderBy(F.col("patients").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (hist.select(F.col("patients").alias("p"),
                          (F.coalesce(F.sum("rows").over(above), F.lit(0)) + 1).alias("rnk"))
              .where(F.col("rnk") <= top))
    cutoff = ranked.agg(F.min("p")).scalar()
    return (counts.where(F.col("patients") >= cutoff)
            .join(ranked, F.col("patients") == F.col("p"), "inner")
            .select("code_a", "code_b", "patients", F.col("rnk").cast("int").alias("rnk")))


VALIDATION_REASONS = ("missing_patient", "bad_date", "unknown_version", "missing_code", "orphan")


def validate_diagnoses(patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Diagnoses rows with ``reason``: the first failed check, NULL when every check passes.

    Checks in order: missing_patient, bad_date, unknown_version (not exactly '9' or '10'),
    missing_code (NULL or only white space), orphan (no patients row with that exact id).

    The distinct ids are dealt anew before the join. Otherwise the join would take over the
    partitions of ``distinct``, and Spark can split a patient with very many events only where
    both sides are shuffled for the join itself.
    """
    known = patients.select("patient_id").distinct().hint("rebalance").withColumn("_known", F.lit(True))
    d = diagnoses.join(known, "patient_id", "left")
    reason = (F.when(F.col("patient_id").isNull(), "missing_patient")
              .when(strict_date("date").isNull(), "bad_date")
              .when(~F.coalesce(F.col("icd_version").isin("9", "10"), F.lit(False)), "unknown_version")
              .when(F.col("icd_code").isNull() | (F.length(trim_ascii(F.col("icd_code"))) == 0),
                    "missing_code")
              .when(F.col("_known").isNull(), "orphan"))
    return d.select(*[F.col(c) for c in diagnoses.columns], reason.alias("reason"))


def follow_up(diagnoses: DataFrame) -> DataFrame:
    """Per (year of first diagnosis, event year): patients of that cohort with an event in the
    year, and their share of the whole cohort.

    A patient's years are gathered as a set before the shuffle, so a patient with very many
    events costs no more than one entry per calendar year.
    """
    years = (diagnoses.select("patient_id", F.year(strict_date("date")).alias("year"))
             .where(F.col("patient_id").isNotNull() & F.col("year").isNotNull())
             .groupBy("patient_id").agg(F.collect_set("year").alias("years")))
    counts = (years.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("event_year"))
              .groupBy("cohort_year", "event_year").agg(F.count(F.lit(1)).alias("patients")))
    # Every patient of a cohort has an event in the cohort's own year, so its count is the largest.
    size = F.max("patients").over(Window.partitionBy("cohort_year"))
    return counts.withColumn("share", F.col("patients") / size)


def return_survival(diagnoses: DataFrame, gap_days: int = 180) -> DataFrame:
    """Share of patients without a second care episode by days since the end of their first.

    An episode ends before a gap of more than ``gap_days`` between distinct event dates. Patients who
    never return are watched until the latest date of all events and then leave the estimate
    (Kaplan-Meier). One row per ``day`` on which patients return: ``at_risk``, ``returned`` and
    ``survival``. The last window runs over a histogram with one row per number of days.
    """
    days = (diagnoses.select("patient_id", strict_date("date").alias("d"))
            .where(F.col("patient_id").isNotNull() & F.col("d").isNotNull()).distinct())
    following = F.lead("d").over(Window.partitionBy("patient_id").orderBy("d"))
    gap = F.when(F.datediff("next", "d") > gap_days, F.struct("d", "next"))
    patients = (days.withColumn("next", following).groupBy("patient_id")
                .agg(F.min(gap).alias("gap"), F.max("d").alias("last")))
    until = F.coalesce("gap.next", days.agg(F.max("d")).scalar())
    watched = (patients.select(F.datediff(until, F.coalesce("gap.d", "last")).alias("day"), F.col("gap.next").alias("back"))
               .groupBy("day").agg(F.count(F.lit(1)).alias("patients"), F.count("back").alias("returned")))
    later, earlier = Window.orderBy(F.desc("day")), Window.orderBy("day")
    at_risk = watched.withColumn("at_risk", F.sum("patients").over(later)).where("returned > 0")
    return at_risk.select("day", "at_risk", "returned",
                          F.product(1 - F.col("returned") / F.col("at_risk")).over(earlier).alias("survival"))


def code_starts(diagnoses: DataFrame) -> DataFrame:
    """``(patient_id, code, start)``: the first valid date of each normalised code of a patient."""
    return (diagnoses.select("patient_id", normalize_code("icd_code").alias("code"), strict_date("date").alias("d"))
            .where(F.col("patient_id").isNotNull() & F.col("code").isNotNull() & F.col("d").isNotNull())
            .groupBy("patient_id", "code").agg(F.min("d").alias("start")))


def _grown_paths(paths: Iterable[tuple[str, ...]]) -> dict:
    """A tree of ``paths`` (all of one length) with the codes that may follow each, under None.

    The end of one frequent path may follow another if all codes between are the same.
    """
    ends, tree = defaultdict(set), {}
    for path in paths:
        ends[path[:-1]].add(path[-1])
    for path in paths:
        if path[1:] in ends:
            node = tree
            for code in path:
                node = node.setdefault(code, {})
            node[None] = ends[path[1:]]
    return tree


def _count_grown(starts: list[dict], tree: dict, counts: Counter) -> None:
    """Count the paths, one code longer than those of ``tree``, that one patient followed."""
    days, codes = [s["start"] for s in starts], [s["code"] for s in starts]

    def walk(node: dict, path: tuple[str, ...], at: int) -> None:
        last = node.get(None)
        for k in range(at, len(codes)):
            if last is not None:
                if codes[k] in last:
                    counts[*path, codes[k]] += 1
            elif codes[k] in node:
                walk(node[codes[k]], (*path, codes[k]), bisect_right(days, days[k]))

    walk(tree, (), 0)


def frequent_paths(diagnoses: DataFrame, least_percent: float, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Orders in which codes first appear in at least ``least_percent`` of the patients.

    Returns ``path`` (two or more codes, each starting on a later day than the one before), ``patients``
    and ``share``. Paths grow code by code. A path can only be frequent if it is so without its first and
    without its last code, so a longer path is looked for only where both exist. Each patient is one row
    with the starts of their frequent codes. Every length is counted where these rows lie, and only the
    counts are shuffled. How many paths are frequent depends on the share asked for, not on the rows.

    ``store`` writes a table and reads it back.
    """
    starts = store(code_starts(diagnoses))
    total = starts.select("patient_id").distinct().count()
    least = F.lit(total * least_percent / 100)
    common = store(starts.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
    patients = store(starts.join(common, "code", "left_semi").groupBy("patient_id").agg(F.array_sort(F.collect_list(
        F.struct(F.unix_date("start").alias("start"), "code"))).alias("starts")).where(F.size("starts") > 1).select("starts"))
    known, found = [(r.code,) for r in common.select("code").toLocalIterator()], []
    while known or not found:
        tree = _grown_paths(known)

        def count(batches: Iterator[pa.RecordBatch], tree: dict = tree) -> Iterator[pa.RecordBatch]:
            counts = Counter()
            for batch in batches:
                for row in batch["starts"]:
                    _count_grown(row.as_py(), tree, counts)
            yield pa.record_batch({"path": pa.array(list(counts), pa.list_(pa.string())),
                                   "patients": pa.array(list(counts.values()), pa.int64())})

        found.append(store(patients.mapInArrow(count, "path array<string>, patients long").groupBy("path")
                           .agg(F.sum("patients").alias("patients")).where(F.col("patients") >= least)))
        known = [tuple(r.path) for r in found[-1].select("path").toLocalIterator()]
    return reduce(DataFrame.union, found).withColumn("share", F.col("patients") / total)
