"""Native column expressions used across the jobs."""

from blotter.functions.columns import (
    arrest_label,
    arrest_outcome,
    calendar_day,
    date_parts,
    district_month_key,
    grid_cell,
    hour_of_day,
    is_finite,
    md5_bucket,
    md5_hex,
    null_text,
    offence_series,
    rejection_reason,
    strip_quotes,
    to_double,
    valid_location,
)

__all__ = [
    "arrest_label",
    "arrest_outcome",
    "calendar_day",
    "date_parts",
    "district_month_key",
    "grid_cell",
    "hour_of_day",
    "is_finite",
    "md5_bucket",
    "md5_hex",
    "null_text",
    "offence_series",
    "rejection_reason",
    "strip_quotes",
    "to_double",
    "valid_location",
]
