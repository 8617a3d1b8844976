"""Flattening nested tables and building nested ones.

Flattening works within each row: structs become columns in one ``select`` and arrays are
opened with ``explode_outer`` (a generator, no join and no shuffle), so a report's
elements are only ever paired with that report's own fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def _top(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _leaves(schema: StructType, sep: str, open_arrays_last: bool):
    """(Column, name, is_array) for each struct leaf, in schema order."""
    out = []

    def walk(col: Column, dtype, path: list[str]):
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(col.getField(f.name), f.dataType, path + [f.name])
        else:
            out.append((col, sep.join(path), isinstance(dtype, ArrayType)))

    for f in schema.fields:
        walk(_top(f.name), f.dataType, [f.name])
    if open_arrays_last:
        out = [x for x in out if not x[2]] + [x for x in out if x[2]]
    names = [n for _, n, _ in out]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"flattening would give duplicate column names: {dupes}")
    return out


def is_nested(df: DataFrame) -> bool:
    """True when some top-level column is a struct or an array."""
    return any(isinstance(f.dataType, (StructType, ArrayType)) for f in df.schema.fields)


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Lift every struct leaf to a top-level column named by its path (``a.b.c`` -> ``a_b_c``).

    Arrays and maps are left as they are; a NULL struct makes every leaf below it NULL.
    Raises ``ValueError`` when two paths would give the same name.
    """
    return df.select(*[c.alias(n) for c, n, _ in _leaves(df.schema, sep, False)])


def explode_array(df: DataFrame, column: str, position: str | None = None) -> DataFrame:
    """One row per element of ``column`` (replacing it); a NULL or empty array gives one NULL row.

    With ``position`` the 1-based element position is added under that name (NULL for the
    empty row).
    """
    others = [_top(c) for c in df.columns if c != column]
    if position is None:
        return df.select(*others, F.explode_outer(_top(column)).alias(column))
    cols = df.columns
    exploded = df.select(*others, F.posexplode_outer(_top(column)).alias("_pos", column))
    ordered = [_top(c) for c in cols]
    pos_col = (F.col("_pos") + 1).cast("int").alias(position)
    idx = cols.index(column)
    return exploded.select(*ordered[:idx], pos_col, *ordered[idx:])


def flatten(df: DataFrame, sep: str = "_", arrays: bool = True) -> DataFrame:
    """Flatten completely: open every struct and every array until nothing is nested.

    Non-array leaves come first in schema order, then each array's columns. Each array is
    opened within its own row (a NULL or empty array gives one row of NULLs), so sibling
    arrays multiply per row. With ``arrays=False`` only structs are opened. A flat table is
    returned unchanged, and flattening a flat result again changes nothing.
    """
    if not is_nested(df):
        return df
    if not arrays:
        return flatten_structs(df, sep)
    while True:
        leaves = _leaves(df.schema, sep, True)
        df = df.select(*[c.alias(n) for c, n, _ in leaves])
        arrays_left = [n for _, n, is_arr in leaves if is_arr]
        if not arrays_left:
            return df
        df = explode_array(df, arrays_left[0])


def pack(columns: dict) -> Column:
    """A struct from ``{field name: column}``, renaming as it packs."""
    return F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])


def attach_header(detail: DataFrame, header: DataFrame) -> DataFrame:
    """Attach the columns of a one-row header table to every detail row.

    Each header column is a scalar subquery, evaluated once and inlined as a value: detail
    rows never move and nothing is joined. A header of more than one row fails the query
    (a scalar subquery may return one row only); an empty header gives no rows.
    """
    values = [header.select(_top(c)).scalar().alias(c) for c in header.columns]
    return detail.where(header.exists()).select(*[_top(c) for c in detail.columns], *values)
