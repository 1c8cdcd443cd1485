"""Column expressions shared by the jobs."""

from loglens.functions.dates import previous_day, utc_day_of_epoch_millis
from loglens.functions.numeric import rounded_ratio
from loglens.functions.text import (all_non_empty, code_points, delimited_fields,
                                    payload_fields, space_tokens)

__all__ = [
    "all_non_empty", "code_points", "delimited_fields", "payload_fields",
    "previous_day", "rounded_ratio", "space_tokens", "utc_day_of_epoch_millis",
]
