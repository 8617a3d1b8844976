"""Running counts of loaded diagnosis events per load day and coding system.

The stream keeps one counter per (UTC load day, system, patient_id): a native streaming
aggregation whose state is evicted once the load-day window is closed by the watermark on
``loaded_at``, so state holds about one day of distinct patients, not the whole history.
Each micro-batch's updated counters are written to a folder named by the batch id,
replacing it when a batch is replayed after a restart, so the written counters are
exactly-once. Events per (day, system) are the sum of the counters and distinct patients
the number of non-NULL patient counters; the reader does that final, small aggregation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableshape.functions.codes import code_system
from tableshape.functions.time import utc_day

DEFAULT_SLACK = "1 hour"


def code_counts_by_load_day_stream(diagnoses: DataFrame, output: str, checkpoint: str,
                                   slack: str = DEFAULT_SLACK, trigger: dict | None = None,
                                   name: str | None = None) -> StreamingQuery:
    """Start the running count; ``read_code_counts(spark, output)`` gives the counts so far.

    Rows arriving more than ``slack`` behind the newest ``loaded_at`` seen are dropped by
    the aggregation, so the slack must cover how far out of order the source delivers.
    """
    counters = (diagnoses.withWatermark("loaded_at", slack)
                .groupBy(F.window("loaded_at", "1 day").alias("load_window"),
                         code_system("icd_version").alias("system"), "patient_id")
                .agg(F.count(F.lit(1)).alias("events"))
                .select(utc_day(F.col("load_window.start")).alias("load_day"), "system",
                        "patient_id", "events"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (counters.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_code_counts(spark: SparkSession, output: str) -> DataFrame:
    """``(load_day, system, events, patients)`` as written so far.

    A counter only grows, so its latest value is its largest one across batches.
    """
    counters = (spark.read.parquet(output)
                .groupBy("load_day", "system", "patient_id")
                .agg(F.max("events").alias("events")))
    return counters.groupBy("load_day", "system").agg(
        F.sum("events").alias("events"), F.count("patient_id").alias("patients"))
