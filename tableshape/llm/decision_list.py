"""Quality rules learned as an ordered decision list, with native Spark expressions only.

Sequential covering: each rule is a conjunction of thresholds on text statistics, grown
condition by condition to leave out good texts, then pruned of conditions that do not earn
their place. Texts that a rule rejects leave the learning set and the next rule is sought.
All counts come from aggregations over the labelled statistics; only histograms (statistics x
bins rows) reach the driver. The list becomes one ``CASE`` expression.
"""

import operator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.llm.columns import let
from tableshape.plans._runtime import fresh_folder
from tableshape.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(hashes: Column) -> Column:
    """Words inside five-word windows that occur twice or more.

    Window hashes without a repeat end at once. Else windows are sorted with their places, so
    equal ones are neighbours, and each repeated window adds the words the last did not reach.
    """
    def covered(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(pairs, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda p, i: (p["h"] == F.get(s, i - 1)["h"]) | (p["h"] == F.get(s, i + 1)["h"])),
            lambda p: p["i"])))
        return let(places, lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(5), F.coalesce(F.get(at, i + 1) - p, F.lit(5)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 4, F.lit(0))),
                          lambda _, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(5)]))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long"))
                .otherwise(covered(w)))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``BASE_COLUMNS`` and ``distinct_words`` added.

    Words are runs of characters other than space and \\t \\n \\v \\f \\r. A NULL or blank text
    has no words and zero everywhere.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, SPACES), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.withColumn("_text_stats", let(words, lambda w: let(
        F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct(h)).cast("long").alias("distinct_words"),
            _repeated_words(h).alias("n_repeat_words"))))).withColumns({
                "n_words": F.col("_text_stats.n_words"),
                "word_chars": F.col("_text_stats.word_chars"),
                "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": F.col("_text_stats.n_repeat_words"),
                "distinct_words": F.col("_text_stats.distinct_words"),
            }).drop("_text_stats")


def rule_inputs() -> dict[str, Column]:
    """The shares that rules set thresholds on, from the columns of ``text_statistics``."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / n,
        "repeated_share": F.col("n_repeat_words") / n,
        "dup_lines_per_word": F.col("n_dup_lines") / n,
        "mean_word_chars": F.col("word_chars") / n,
        "distinct_share": F.col("distinct_words") / n,
        "words": F.col("n_words").cast("double"),
    }


@dataclass(frozen=True)
class Condition:
    """``name`` at least (``above``) or below the threshold."""
    name: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = rule_inputs()[self.name]
        return value >= self.threshold if self.above else value < self.threshold


def _all(conditions: list[Condition]) -> Column:
    met = F.lit(True)
    for c in conditions:
        met = met & c.column()
    return met


def _counts(rows: DataFrame) -> tuple[int, int]:
    bad, good = rows.agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
    return bad, good


def _worth(bad: int, good: int) -> float:
    """Laplace-corrected share of bad texts among those a rule rejects."""
    return (bad + 1) / (bad + good + 2)


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]], min_bad: int):
    """The threshold whose side holds the purest bad texts, from one histogram per statistic."""
    inputs = rule_inputs()
    bins = F.explode(F.array(*[F.struct(
        F.lit(name).alias("name"),
        F.size(F.filter(F.array(*map(F.lit, c)), partial(operator.ge, inputs[name]))).alias("bin"))
        for name, c in cuts.items() if c]))
    table: dict[str, dict[int, tuple[int, int]]] = {}
    for name, k, bad, good in (rows.select("bad", bins.alias("at")).groupBy("at.name", "at.bin")
                               .agg(F.count_if("bad"), F.count_if(~F.col("bad"))).collect()):
        table.setdefault(name, {})[k] = (bad, good)
    found = []
    for name, by_bin in table.items():
        for k, cut in enumerate(cuts[name]):
            for above in (True, False):
                side = [n for b, n in by_bin.items() if (b > k) == above]
                bad, good = sum(n[0] for n in side), sum(n[1] for n in side)
                if bad >= min_bad:
                    found.append((_worth(bad, good), bad, name, above, cut, good))
    if not found:
        return None
    worth, bad, name, above, cut, good = max(found)
    return Condition(name, above, cut), bad, good


def learn_rules(labelled: DataFrame, max_conditions: int = 3, bins: int = 64, min_worth: float = 0.9) -> list[list[Condition]]:
    """Ordered rules that reject bad texts, from rows of text statistics and ``bad``.

    A rule must reject ``max(3, 1 % of the bad texts)`` bad texts and be at least
    ``min_worth`` pure; where no such rule is left, or one label is missing, the list ends. So it holds 100 rules at most.
    """
    rows = labelled.where("bad is not null")
    total_bad, total_good = _counts(rows)
    if not total_bad or not total_good:
        return []
    min_bad = max(3, total_bad // 100)
    inputs = rule_inputs()
    shares = [k / bins for k in range(1, bins)]
    # Quantiles of each label's own values, so that rare bad texts get thresholds too.
    quantiles = rows.groupBy("bad").agg(*[F.percentile_approx(v, shares, 1000).alias(k)
                                          for k, v in inputs.items()]).collect()
    cuts = {name: sorted({x for q in quantiles for x in q[name]}) for name in inputs}
    rules: list[list[Condition]] = []
    while True:
        left, rule, steps = rows, [], []
        for _ in range(max_conditions):
            best = _best_condition(left, cuts, min_bad)
            if best is None or steps and _worth(*best[1:]) <= _worth(*steps[-1]):
                break
            rule.append(best[0])
            steps.append(best[1:])
            left = left.where(best[0].column())
            if not best[2]:
                break
        if not rule or _worth(*steps[-1]) < min_worth:
            break
        for c in rule[:-1] if len(rule) > 1 else []:
            shorter = [x for x in rule if x != c]
            if _worth(*_counts(rows.where(_all(shorter)))) >= _worth(*steps[-1]):
                rule = shorter
        rules.append(rule)
        rows = rows.where(~_all(rule))
    return rules


def first_rule(rules: list[list[Condition]]) -> Column:
    """Number (from 1) of the first rule that rejects a row; NULL where none does."""
    found = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        found = F.when(_all(rules[k - 1]), F.lit(k)).otherwise(found)
    return found


def judge_texts(spark: SparkSession, docs: DataFrame, labels: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, text statistics, ``base_failed``, ``rule`` and ``kept`` for each row of ``docs``.

    The columns ``keys`` of ``docs`` stay too; other columns are ignored, whatever their names.

    Rules are learned from the documents that ``labels`` (doc_id, quality) marks. Texts of
    fewer than 10 words, or with over a fifth of their words in repeated windows, fail without
    any rule. Documents without a label or id are judged like all others.
    """
    folder = fresh_folder(spark, "text-statistics")
    (text_statistics(docs.select("doc_id", "text", *keys)).select("doc_id", *keys, "distinct_words", *BASE_COLUMNS, (
        (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    ).alias("base_failed")).write.parquet(folder))
    stats = spark.read.parquet(folder)
    marks = (labels.where("doc_id is not null and quality is not null")
             .groupBy("doc_id").agg((F.min("quality") == 0).alias("bad")))
    labelled_folder = fresh_folder(spark, "labelled-statistics")
    (stats.where(~F.col("base_failed")).select("doc_id", "distinct_words", *BASE_COLUMNS)
     .join(marks, "doc_id").write.parquet(labelled_folder))
    rules = learn_rules(spark.read.parquet(labelled_folder))
    return stats.withColumn("rule", first_rule(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and the verdict of the learned decision list."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    labels = read_table(spark, root, "labels", ["doc_id", "quality"])
    return judge_texts(spark, docs, labels).select(
        "doc_id", *BASE_COLUMNS, "base_failed", "kept", "rule")
