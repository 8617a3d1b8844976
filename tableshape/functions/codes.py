"""Coding-system lookups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableshape.functions._util import as_column

# ICD version text -> FHIR coding system URI; anything else maps to "NA".
ICD_SYSTEMS = {
    "9": "http://hl7.org/fhir/sid/icd-9-cm",
    "10": "http://hl7.org/fhir/sid/icd-10",
}
UNKNOWN_SYSTEM = "NA"


def map_values(c, mapping: dict, default=None) -> Column:
    """Exact lookup of ``c`` (as text) in ``mapping``; ``default`` for anything else, NULL included."""
    col = as_column(c).cast("string")
    out = None
    for key, value in mapping.items():
        out = (F.when(col == F.lit(key), F.lit(value)) if out is None
               else out.when(col == F.lit(key), F.lit(value)))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def code_system(version) -> Column:
    """Coding system of an ICD version: exactly '9' or '10', else 'NA' (' 10' and NULL included)."""
    return map_values(version, ICD_SYSTEMS, UNKNOWN_SYSTEM)
