"""Ranks, extremes and medians that never send every row to one task.

A global ``rank()`` window puts the whole table in one partition. Here the ranked value is
first reduced to a histogram ``(value, rows)`` with a partially aggregated ``groupBy``;
ranks and cumulative counts are then taken over that histogram only. For the values this
library ranks (day counts between two dates, ages in years, lengths in days) the
histogram is bounded by the value domain, a few thousand rows whatever the table size.
On a nearly unique column the histogram is as large as the table and nothing is gained.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_histogram(df: DataFrame, value: str) -> DataFrame:
    """``(value, rows)``: how many rows hold each value, NULL as its own value."""
    return df.groupBy(value).agg(F.count(F.lit(1)).alias("rows"))


def dual_rank(df: DataFrame, value: str, min_name: str = "min_rnk",
              max_name: str = "max_rnk") -> DataFrame:
    """Add both competition ranks of ``value`` (ties share a rank and leave gaps).

    ``min_rnk`` is 1 + the number of rows with a smaller value, ``max_rnk`` is 1 + the
    number with a larger value; NULL counts as smaller than every value, so it ranks
    first ascending and last descending. Equal to ``rank()`` over the whole table.
    """
    hist = value_histogram(df, value)
    asc = Window.orderBy(F.col(value).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    desc = Window.orderBy(F.col(value).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = hist.select(
        F.col(value).alias("_rank_value"),
        (F.coalesce(F.sum("rows").over(asc), F.lit(0)) + 1).alias(min_name),
        (F.coalesce(F.sum("rows").over(desc), F.lit(0)) + 1).alias(max_name))
    return (df.join(ranked, F.col(value).eqNullSafe(F.col("_rank_value")), "inner")
            .drop("_rank_value"))


def extreme_value(df: DataFrame, value: str, largest: bool) -> Column:
    """The maximum (or minimum) non-NULL ``value`` as a scalar subquery column."""
    agg = F.max(value) if largest else F.min(value)
    return df.agg(agg).scalar()


def extremes(df: DataFrame, value: str, largest: bool = True) -> DataFrame:
    """All rows whose ``value`` equals the largest (or smallest) value; NULLs never qualify.

    The extreme is computed once as a partially aggregated scalar subquery, then used as a
    filter: no sort, no window and no join.
    """
    return df.where(F.col(value) == extreme_value(df, value, largest))


def exact_median(df: DataFrame, value: str) -> DataFrame:
    """One row ``median``: the smallest value with at least half of the values at or below it.

    NULLs are ignored; the result is an actual value, never an interpolation. Computed from
    the value histogram, so the single ordered pass sees one row per distinct value.
    """
    hist = value_histogram(df.where(F.col(value).isNotNull()), value)
    upto = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    cum = hist.select(value, F.sum("rows").over(upto).alias("cum"),
                      F.sum("rows").over(everything).alias("total"))
    return cum.where(F.col("cum") * 2 >= F.col("total")).agg(F.min(value).alias("median"))


def approx_median(df: DataFrame, value: str, accuracy: int = 10000) -> DataFrame:
    """One row ``median``: an actual value within about ``1/accuracy`` of the middle rank.

    Uses Spark's mergeable quantile sketch, so memory is bounded by ``accuracy`` and not
    by the number or spread of the values.
    """
    return df.agg(F.percentile_approx(value, 0.5, accuracy).alias("median"))


def value_summary(df: DataFrame, value: str) -> DataFrame:
    """One row ``(min, max, median, min_ties)`` of the non-NULL ``value`` column.

    ``median`` is the smallest value with at least half of the values at or below it and
    ``min_ties`` the number of rows holding the minimum. All four come from one pass over
    the value histogram, whose ordered window sees one row per distinct value.
    """
    hist = value_histogram(df.where(F.col(value).isNotNull()), value)
    upto = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select(value, "rows", F.sum("rows").over(upto).alias("cum"),
                      F.sum("rows").over(Window.partitionBy()).alias("total"))
    return cum.agg(F.min(value).alias("min"), F.max(value).alias("max"),
                   F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col(value))).alias("median"),
                   F.min_by("rows", value).alias("min_ties"))
