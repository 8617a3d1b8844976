"""Column expressions built only from Spark's native functions."""

from tableshape.functions.text import (
    concat_columns,
    normalize_code,
    rule_label,
    slugify,
    station_key,
)
from tableshape.functions.measures import f_to_c, is_plausible_f
from tableshape.functions.time import (
    age_years,
    days_between,
    epoch_to_utc_text,
    join_date_time,
    local_date,
    local_day,
    local_hour,
    local_to_epoch,
    local_to_utc_text,
    strict_date,
    utc_day,
    utc_hour,
)
from tableshape.functions.codes import code_system, map_values

__all__ = [
    "age_years",
    "code_system",
    "concat_columns",
    "days_between",
    "epoch_to_utc_text",
    "f_to_c",
    "is_plausible_f",
    "join_date_time",
    "local_date",
    "local_day",
    "local_hour",
    "local_to_epoch",
    "local_to_utc_text",
    "map_values",
    "normalize_code",
    "rule_label",
    "slugify",
    "station_key",
    "strict_date",
    "utc_day",
    "utc_hour",
]
