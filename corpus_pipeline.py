"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept, and its decisions take effect: what it
rejects is gone. All but the last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.llm.decision_list import judge_texts
from tableshape.llm.jaccard_join import similar_sets
from tableshape.llm.mixing import mix_documents
from tableshape.llm.packing import pack_documents
from tableshape.llm.quality_ranking import accepted_texts, fit_ranking
from tableshape.plans._runtime import fresh_folder
from tableshape.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned quality ranking rejects."""
    ranking = fit_ranking(docs, read_table(spark, sf_dir, "labels", ["doc_id", "quality"]))
    return accepted_texts(docs, ranking)


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs``, read from parquet files, with a number of its own for each row in ``row_key``.

    File and place in the file name a row, so each read gives it the same number, whatever its
    doc_id is and however often that occurs.
    """
    placed = docs.withColumns({"_file": F.col("_metadata.file_path"), "_place": F.col("_metadata.row_index")})
    files = sorted(r[0] for r in placed.select("_file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(
        [(path, k << 40) for k, path in enumerate(files)], "_file string, _first long")
    return (placed.join(F.broadcast(numbers), "_file")
            .select(*docs.columns, (F.col("_first") + F.col("_place")).alias("row_key")))


def _without(spark: SparkSession, keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """``keyed`` without the row keys of ``rejected``, stored first so that Spark knows their size.

    Few keys are then broadcast and many joined by shuffling, as the session's threshold says.
    """
    folder = fresh_folder(spark, "corpus-rejected")
    rejected.select("row_key").write.parquet(folder)
    return keyed.join(spark.read.parquet(folder), "row_key", "left_anti").drop("row_key")


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned decision list rejects."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"])
    keyed = _with_row_key(docs)
    rejected = judge_texts(spark, keyed, labels, keys=("row_key",)).where("not kept")
    return _without(spark, keyed, rejected)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the least doc_id.

    Near duplicates share 80 % of their five-word shingles, directly or over others. Rows without
    a doc_id come last; among rows with the same doc_id the first stays.
    """
    keyed = _with_row_key(docs)
    folder = fresh_folder(spark, "corpus-groups")
    (similar_sets(spark, keyed.select(F.col("row_key").alias("doc_id"), "text"), words=5, percent=80)
     .select(F.col("doc_id").alias("row_key"), "component_id").write.parquet(folder))
    groups = spark.read.parquet(folder)
    shared = groups.where("row_key <> component_id").select("component_id").distinct()
    members = groups.join(shared, "component_id").join(keyed.select("row_key", "doc_id"), "row_key")
    first = members.groupBy("component_id").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("kept"))
    copies = members.join(first, "component_id").where("row_key <> kept.row_key")
    return _without(spark, keyed, copies)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares."""
    return mix_documents(spark, docs).where("sampled").select(
        *[F.col("row")[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_by_rules),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
