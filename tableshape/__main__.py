"""Command line for the three end-to-end jobs.

    python -m tableshape clean-csv --spec spec.json --input in/ --output out/
    python -m tableshape nest-json --events events/ --demographics demo/ --output docs/
    python -m tableshape cohort-report --events events/ --demographics demo/ --output report/

On a cluster, ship the package (``--py-files``) and pass this file to ``spark-submit``
with the same arguments.

Inputs are delimited text with a header line: comma-separated readings for cleaning, and
pipe-separated diagnosis events (``patient_id|date|icd_version|icd_code``) and demographics
(``patient_id|birth_date|gender``) for the other two. Every column is read as text, so codes
such as ``008.45`` and dates keep exactly what the files hold.
"""

import argparse
import sys

from pyspark.sql import SparkSession

from tableshape.plans.cohort import cohort_statistics, export_patient_documents
from tableshape.plans.readings import clean_csv_job
from tableshape.sources.files import read_delimited, read_document, write_csv

EVENTS_SCHEMA = "patient_id string, date string, icd_version string, icd_code string"
DEMOGRAPHICS_SCHEMA = "patient_id string, birth_date string, gender string"


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tableshape", description=__doc__.split("\n")[0])
    p.add_argument("--checkpoint-dir",
                   help="shared folder for checkpoints, used when the session names none "
                        "(spark.checkpoint.dir)")
    sub = p.add_subparsers(dest="job", required=True)

    clean = sub.add_parser("clean-csv", help="clean a CSV folder with a JSON rule spec")
    clean.add_argument("--spec", required=True, help="JSON spec file (read on the driver)")
    clean.add_argument("--input", required=True)
    clean.add_argument("--output", required=True, help="must not exist yet")
    clean.add_argument("--sep", default=",")
    clean.add_argument("--no-gzip", action="store_true")

    for name, help_text in (("nest-json", "write patient event documents as JSON lines"),
                            ("cohort-report", "cohort statistics as metric, label, value")):
        job = sub.add_parser(name, help=help_text)
        job.add_argument("--events", required=True)
        job.add_argument("--demographics", required=True)
        job.add_argument("--output", required=name == "nest-json")
        job.add_argument("--sep", default="|")
        if name == "nest-json":
            job.add_argument("--by-patient", action="store_true",
                             help="one document per patient record, not per demographics")
    return p


def main(argv=None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tableshape-{args.job}").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.job == "clean-csv":
        spec = read_document(spark, args.spec)
        readings = read_delimited(spark, args.input, sep=args.sep)
        clean_csv_job(spark, spec, readings, args.output,
                      compression=None if args.no_gzip else "gzip")
        return 0
    events = read_delimited(spark, args.events, sep=args.sep, schema=EVENTS_SCHEMA)
    demographics = read_delimited(spark, args.demographics, sep=args.sep,
                                  schema=DEMOGRAPHICS_SCHEMA)
    if args.job == "nest-json":
        export_patient_documents(demographics, events, args.output, by_patient=args.by_patient)
        return 0
    report = cohort_statistics(demographics, events)
    if args.output:
        write_csv(report, args.output, header=True)
    else:
        report.orderBy("metric", "label").show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
