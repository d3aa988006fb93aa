"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation; none of them calls Python per row.
"""

from starloom.functions.text import (
    blank_to_null,
    hash_key,
    regex_groups,
    str_concat,
    truncate_chars,
)
from starloom.functions.time import (
    date_key,
    date_parts,
    from_day_offset,
    from_epoch_millis,
    load_date,
    parse_datetime,
    weekday,
)
from starloom.functions.values import (
    money,
    rounded_decimal,
    safe_divide,
    whole_number,
)

__all__ = [
    "blank_to_null",
    "date_key",
    "date_parts",
    "from_day_offset",
    "from_epoch_millis",
    "hash_key",
    "load_date",
    "money",
    "parse_datetime",
    "regex_groups",
    "rounded_decimal",
    "safe_divide",
    "str_concat",
    "truncate_chars",
    "weekday",
    "whole_number",
]
