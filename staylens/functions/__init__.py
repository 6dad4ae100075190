"""Column expressions shared by the staging, star and mart plans."""

from staylens.functions.columns import (
    NULL_TOKENS,
    cast_integer,
    estimated_revenue,
    file_month,
    file_month_label,
    month_label_to_date,
    null_token,
    parse_day_month_year,
    parse_flag,
    parse_iso_date,
    ratio_half_up,
    stays,
    strip_prefix,
    surrogate_key,
)
