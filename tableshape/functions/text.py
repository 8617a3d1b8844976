"""Text rules: slugs, station keys, diagnosis-code normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableshape.functions._util import as_column

# ASCII white space as a Java regex class: space, tab, LF, CR, form feed, vertical tab.
ASCII_SPACE = r"[ \t\n\r\f\x0B]"
# The same characters as a plain string, for trimming.
ASCII_SPACE_CHARS = " \t\n\r\f\x0b"


def slugify(c) -> Column:
    """Lower-case and turn every run of ASCII white space into one ``-``.

    Leading and trailing white space becomes ``-`` too (no trimming); punctuation and
    non-ASCII letters are kept. NULL stays NULL.
    """
    return F.regexp_replace(F.lower(as_column(c)), ASCII_SPACE + "+", "-")


def trim_ascii(c) -> Column:
    """Remove ASCII white space from both ends (Spark's ``trim`` only strips spaces)."""
    return F.btrim(as_column(c), F.lit(ASCII_SPACE_CHARS))


def station_key(c) -> Column:
    """Canonical station name: lower-cased, ends trimmed, inner white space runs made one space."""
    return F.regexp_replace(trim_ascii(F.lower(as_column(c))), ASCII_SPACE + "+", " ")


def normalize_code(c) -> Column:
    """Diagnosis code upper-cased and trimmed of ASCII white space; NULL when nothing is left."""
    trimmed = trim_ascii(F.upper(as_column(c)))
    return F.when(F.length(trimmed) > 0, trimmed)


def concat_columns(a, b) -> Column:
    """``a`` immediately followed by ``b``; NULL when either is NULL, ``''`` counts as text."""
    return F.concat(as_column(a), as_column(b))


def rule_label(operation, column) -> Column:
    """Operation followed directly by column, a NULL part counting as empty."""
    return F.concat_ws("", as_column(operation), as_column(column))
