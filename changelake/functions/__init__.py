"""Column functions: pure expressions that run inside whole-stage code generation."""

from changelake.functions.columns import (
    digits_only,
    mask_email,
    op_name,
    street_address,
    utc_day,
    utc_hour,
)
from changelake.functions.dates import datetime_to_text, normalize_timestamp

__all__ = [
    "datetime_to_text",
    "digits_only",
    "mask_email",
    "normalize_timestamp",
    "op_name",
    "street_address",
    "utc_day",
    "utc_hour",
]
