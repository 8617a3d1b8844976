"""Mix sources, languages and topics to target shares, with native Spark expressions only.

Iterative proportional fitting: token weights of the (source, lang, topic) cells are scaled to
each margin's targets in turn until all hold at once. A document is then sampled with its cell's
probability, so the expected token shares of the sample are the targets.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.llm.columns import let
from tableshape.plans._runtime import fresh_folder
from tableshape.sources.tables import read_table

MARGINS = ["source", "lang", "topic"]
# A text belongs to the first topic of which it holds a mark, else to "general".
TOPICS = {"legal": ["license", "copyright"], "contact": ["@", "phone"], "tables": [" | ", "\t"]}


def topic_of(text: Column) -> Column:
    def first_match(lower: Column) -> Column:
        found = F.lit("general")
        for topic, marks in reversed(TOPICS.items()):
            met = F.lit(False)
            for mark in marks:
                met = met | F.contains(lower, F.lit(mark))
            found = F.when(met, topic).otherwise(found)
        return found

    return let(F.lower(F.coalesce(text, F.lit(""))), first_match)


def margin_targets(cells: DataFrame, margin: str, power: float, max_boost: float) -> DataFrame:
    """Target share of each value: large ones shrink towards small ones (share ** power).

    No value gains over ``max_boost`` times what the largest does, so that a tiny source cannot
    force all others out of the sample.
    """
    totals = cells.groupBy(margin).agg(F.sum("tokens").cast("double").alias("t"))
    largest, = totals.agg(F.max("t")).first()
    wanted = totals.select(margin, (F.col("t") * F.least(
        F.lit(max_boost), F.pow(F.col("t") / (largest or 1.0), F.lit(power - 1)))).alias("target"))
    total, = wanted.agg(F.sum("target")).first()
    return wanted.withColumn("target", F.col("target") / (total or 1.0))


def given_targets(spark: SparkSession, cells: DataFrame, margin: str, shares: dict[str, float]) -> DataFrame:
    """The caller's ``shares`` of a margin, scaled to add up to 1 over the values that ``cells`` hold.

    Values that are not listed get nothing. Raises ``ValueError`` where nothing would be left.
    """
    wanted = spark.createDataFrame([(k, float(v)) for k, v in shares.items()], f"{margin} string, target double")
    found = cells.select(margin).distinct().join(wanted, margin, "left").fillna(0.0, ["target"])
    total, least = found.agg(F.sum("target"), F.min("target")).first()
    if total is not None and (total <= 0 or least < 0):
        raise ValueError(f"the target shares of {margin} leave no document")
    return found.withColumn("target", F.col("target") / (total or 1.0))


def rake(spark: SparkSession, cells: DataFrame, targets: dict[str, DataFrame],
         tolerance: float = 1e-3, max_rounds: int = 25) -> DataFrame:
    """``cells`` with a ``weight`` whose sums over each margin are its targets.

    Stops once a whole round moves no margin by more than ``tolerance``. Margins that contradict
    each other end at ``max_rounds``, with the last margin exact.
    """
    def saved(df: DataFrame) -> DataFrame:
        folder = fresh_folder(spark, "mixing-weights")
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    targets = {margin: saved(target) for margin, target in targets.items()}
    cells = saved(cells.withColumn("weight", F.col("tokens").cast("double")))
    for round_no in range(max_rounds):
        moved = cells.withColumn("moved", F.lit(0.0))
        for margin, target in targets.items():
            factor = (moved.groupBy(margin).agg(F.sum("weight").alias("now")).join(target, margin)
                      .select(margin, F.coalesce(F.try_divide("target", "now"), F.lit(1.0)).alias("factor")))
            moved = moved.join(factor, margin).withColumns({
                "weight": F.col("weight") * F.col("factor"),
                "moved": F.greatest("moved", F.abs(F.col("factor") - 1))}).drop("factor")
        moved = saved(moved)
        cells = moved.drop("moved")
        largest, = moved.agg(F.max("moved")).first()
        if round_no and (largest or 0.0) < tolerance:  # the first round also brings sums to 1
            break
    return cells


def mix_documents(spark: SparkSession, docs: DataFrame, power: float = 0.8, max_boost: float = 1.5,
                  seed: int = 1, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Each row of ``docs`` (struct ``row``) with its cell, tokens, probability and ``sampled``.

    ``targets`` gives token shares by margin (``source``, ``lang``, ``topic``) and value, such as
    ``{"lang": {"en": 0.7, "de": 0.3}}``; they are met as they are, so a rare value with a large share
    makes the sample small. Margins without targets follow ``margin_targets``.

    Tokens are words and one end mark, so an empty or NULL text has one. A NULL source or language
    is a value of its own ("none"). The draw depends on doc_id and ``seed`` alone: a lost task
    repeats it, and repeated rows share it.
    """
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.coalesce("source", F.lit("none")).alias("source"),
        F.coalesce("lang", F.lit("none")).alias("lang"), topic_of(F.col("text")).alias("topic"),
        (F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1)
        .cast("long").alias("tokens"))
    folder = fresh_folder(spark, "mixing-cells")
    rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).write.parquet(folder)
    cells = spark.read.parquet(folder)
    given = targets or {}
    weights = rake(spark, cells, {
        m: given_targets(spark, cells, m, given[m]) if m in given else margin_targets(cells, m, power, max_boost)
        for m in MARGINS})
    rates = weights.select(*MARGINS, (F.col("weight") / F.col("tokens")).alias("rate"))
    highest, = rates.agg(F.max("rate")).first()
    draw = F.pmod(F.xxhash64(F.col("row.doc_id"), F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    return rows.join(rates, MARGINS).withColumn(
        "probability", F.col("rate") / (highest or 1.0)).drop("rate").withColumn(
        "sampled", draw < F.col("probability"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Sampling probability and draw of every document."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang", "source"])
    return mix_documents(spark, docs).select(
        "row.doc_id", *MARGINS, "tokens", "probability", "sampled")
