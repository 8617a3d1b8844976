"""Rule specs that clean a readings table, applied as one projection.

A spec is ``{"spec_version": ..., "transforms": [{"operation": ..., "column": ...}, ...]}``
given as a dict or JSON text. Rules run in list order and each sees the results of the
earlier ones; every rule is applied exactly once. All rules compose into one expression
per output column and a single ``select``: no shuffle, no Python in the plan.

Operations:

* ``slugify``      replaces the column with its slug;
* ``f-to-c``       replaces a Fahrenheit column with Celsius;
* ``hst-to-unix``  appends the epoch seconds of the date column (``date_column``, default
  ``RecordedDate``) joined with this time column on the Honolulu clock, named by
  ``output`` or ``HST_COL<n>`` for the n-th such rule.

Callers add operations with ``extra_rules``: ``{name: function(Column) -> Column}``,
each replacing its column.
"""

import json
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tableshape.functions.measures import f_to_c
from tableshape.functions.text import slugify
from tableshape.functions.time import local_to_epoch

DEFAULT_DATE_COLUMN = "RecordedDate"
REPLACING_RULES = {"slugify": slugify, "f-to-c": f_to_c}
APPENDING_RULES = ("hst-to-unix",)
KNOWN_OPERATIONS = tuple(REPLACING_RULES) + APPENDING_RULES

# The five-rule sample spec that cleans a readings file.
SAMPLE_SPEC = {
    "spec_version": 1.0,
    "transforms": [
        {"operation": "slugify", "column": "RecordLocation"},
        {"operation": "f-to-c", "column": "Temperature"},
        {"operation": "hst-to-unix", "column": "RecordedTime"},
        {"operation": "hst-to-unix", "column": "TimeSunRise"},
        {"operation": "hst-to-unix", "column": "TimeSunSet"},
    ],
}


class SpecError(ValueError):
    """A spec that cannot drive a cleaning run."""


def load_spec(spec) -> dict:
    """A spec as a dict, from a dict or strict JSON text."""
    if isinstance(spec, dict):
        return spec
    try:
        doc = json.loads(spec)
    except (TypeError, ValueError) as exc:
        raise SpecError(f"spec is not valid JSON: {exc}") from exc
    if not isinstance(doc, dict):
        raise SpecError("spec must be a JSON object")
    return doc


def plan_rules(spec, columns: list[str], extra_rules: dict | None = None) -> list[dict]:
    """Check a spec against the table's columns and return its rules, in order.

    Raises ``SpecError`` for an unknown operation, a column the table lacks, a missing or
    empty rule list, or an output name that already exists.
    """
    doc = load_spec(spec)
    rules = doc.get("transforms")
    if not isinstance(rules, list) or not rules:
        raise SpecError("spec has no rules")
    known = set(KNOWN_OPERATIONS) | set(extra_rules or {})
    names = set(columns)
    planned, hst = [], 0
    for i, rule in enumerate(rules, 1):
        if not isinstance(rule, dict):
            raise SpecError(f"rule {i} is not an object")
        op, col = rule.get("operation"), rule.get("column")
        if op not in known:
            raise SpecError(f"rule {i}: unknown operation {op!r}")
        if col not in names:
            raise SpecError(f"rule {i}: unknown column {col!r}")
        step = {"operation": op, "column": col}
        if op in APPENDING_RULES:
            hst += 1
            date_col = rule.get("date_column", DEFAULT_DATE_COLUMN)
            if date_col not in names:
                raise SpecError(f"rule {i}: unknown date column {date_col!r}")
            out = rule.get("output", f"HST_COL{hst}")
            if out in names:
                raise SpecError(f"rule {i}: output column {out!r} already exists")
            names.add(out)
            step.update(date_column=date_col, output=out)
        planned.append(step)
    return planned


def apply_rules(df: DataFrame, spec, extra_rules: dict | None = None) -> DataFrame:
    """Apply a spec's rules to ``df`` in one projection (see the module notes)."""
    rules = plan_rules(spec, df.columns, extra_rules)
    replacing = dict(REPLACING_RULES, **(extra_rules or {}))
    exprs: dict[str, Column] = {c: F.col("`" + c + "`") for c in df.columns}
    appended: list[str] = []
    for rule in rules:
        op, col = rule["operation"], rule["column"]
        if op in APPENDING_RULES:
            exprs[rule["output"]] = local_to_epoch(exprs[rule["date_column"]], exprs[col])
            appended.append(rule["output"])
        else:
            exprs[col] = replacing[op](exprs[col])
    return df.select(*[exprs[c].alias(c) for c in df.columns + appended])


def apply_rule_list(df: DataFrame, rules: list[tuple[str, str]], times: str = "hst") -> DataFrame:
    """Apply submitted ``(operation, column)`` rules in order, each to the result so far.

    Unlike ``apply_rules`` this takes specs that users submit: any reading column may be named,
    as often as they like. ``slugify`` leaves numbers as they are, ``f-to-c`` must name a number
    column, and the epoch seconds of the ``hst-to-unix`` rules are gathered in order in the list
    column ``times`` (empty without such rules). The plan stays small however long the list is:
    slugs of slugs change nothing, repeated conversions run in a loop, and equal times are
    computed once.
    """
    numbers = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    slugs, conversions, wanted = set(), Counter(), []

    def text(name: str, slug: bool) -> Column:
        return slugify(name) if slug else F.col(name).cast("string")

    for operation, column in rules:
        if operation == "slugify":
            slugs |= {column} - numbers
        elif operation == "f-to-c":
            if column not in numbers:
                raise SpecError(f"f-to-c needs a number column, not {column!r}")
            conversions[column] += 1
        elif operation == "hst-to-unix":
            # A converted number is as little a time of day as the number was.
            wanted.append((DEFAULT_DATE_COLUMN in slugs, column, column in slugs))
        else:
            raise SpecError(f"unknown operation {operation!r}")

    def cleaned(name: str) -> Column:
        if name in slugs:
            return slugify(name)
        if conversions[name] == 1:
            return f_to_c(name)
        if conversions[name]:
            return F.aggregate(F.sequence(F.lit(1), F.lit(conversions[name])),
                               F.col(name).cast("double"), lambda value, _: f_to_c(value))
        return F.col(name)

    instants = {w: f"{times} {n}" for n, w in enumerate(dict.fromkeys(wanted))}
    computed = df.select(*[cleaned(c).alias(c) for c in df.columns], *[
        local_to_epoch(text(DEFAULT_DATE_COLUMN, date_slug), text(column, slug)).alias(name)
        for (date_slug, column, slug), name in instants.items()])
    return computed.select(*df.columns, F.array(*[instants[w] for w in wanted])
                           .cast("array<bigint>").alias(times))
