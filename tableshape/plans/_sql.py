"""Snippets shared by the DuckDB reference queries that sit beside each query."""


def iso_date(expr: str) -> str:
    """DuckDB: text exactly yyyy-MM-dd naming a real day, as a date, else NULL."""
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({expr}, '%Y-%m-%d')::DATE END)")


def icd_system(expr: str) -> str:
    """DuckDB: coding system URI of an ICD version text."""
    return (f"(CASE WHEN {expr} = '9' THEN 'http://hl7.org/fhir/sid/icd-9-cm' "
            f"WHEN {expr} = '10' THEN 'http://hl7.org/fhir/sid/icd-10' ELSE 'NA' END)")


def norm_code(expr: str) -> str:
    """DuckDB: code upper-cased and trimmed of ASCII white space, NULL when empty."""
    t = f"trim(upper({expr}), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    return f"nullif({t}, '')"


def station(expr: str) -> str:
    """DuckDB: station key, lower-cased, trimmed, inner white space runs made one space."""
    ws = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
    return f"regexp_replace(trim(lower({expr}), {ws}), '[ \\t\\n\\r\\f\\v]+', ' ', 'g')"


def honolulu_epoch(date_expr: str, time_expr: str) -> str:
    """DuckDB: epoch seconds of Honolulu date and time text (M/d/yy or M/d/yyyy H:mm:ss)."""
    text = f"concat_ws(' ', {date_expr}, {time_expr})"
    pat = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$'"
    y = f"regexp_extract({text}, {pat}, 3)"
    year = f"(CASE WHEN length({y}) = 2 THEN 2000 + TRY_CAST({y} AS INT) ELSE TRY_CAST({y} AS INT) END)"
    mo = f"TRY_CAST(regexp_extract({text}, {pat}, 1) AS INT)"
    d = f"TRY_CAST(regexp_extract({text}, {pat}, 2) AS INT)"
    h = f"TRY_CAST(regexp_extract({text}, {pat}, 4) AS INT)"
    mi = f"TRY_CAST(regexp_extract({text}, {pat}, 5) AS INT)"
    s = f"TRY_CAST(regexp_extract({text}, {pat}, 6) AS INT)"
    day = f"try_strptime(printf('%04d-%02d-%02d', {year}, {mo}, {d}), '%Y-%m-%d')::DATE"
    return (f"(CASE WHEN regexp_matches({text}, {pat}) AND {h} < 24 AND {mi} < 60 AND {s} < 60 "
            f"THEN (date_diff('day', DATE '1970-01-01', {day}) * 86400 + {h} * 3600 + {mi} * 60 + {s} + 36000)::BIGINT END)")


def honolulu_date(date_expr: str) -> str:
    """DuckDB: local date text M/d/yy or M/d/yyyy as a date."""
    pat = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$'"
    y = f"regexp_extract({date_expr}, {pat}, 3)"
    year = f"(CASE WHEN length({y}) = 2 THEN 2000 + TRY_CAST({y} AS INT) ELSE TRY_CAST({y} AS INT) END)"
    mo = f"TRY_CAST(regexp_extract({date_expr}, {pat}, 1) AS INT)"
    d = f"TRY_CAST(regexp_extract({date_expr}, {pat}, 2) AS INT)"
    return (f"(CASE WHEN regexp_matches({date_expr}, {pat}) THEN "
            f"try_strptime(printf('%04d-%02d-%02d', {year}, {mo}, {d}), '%Y-%m-%d')::DATE END)")
