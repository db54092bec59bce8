"""Column expressions shared by the jobs: parsers, keys and encodings.

Each helper returns a Spark ``Column`` built only from native functions, so
it stays inside whole-stage code generation and never calls into Python.
"""

from peloton.functions.parsing import (
    dict_value,
    half_precision,
    is_plain_number,
    length_km,
    position,
    race_date,
    rider_key,
    season_of,
    time_seconds,
)

__all__ = [
    "dict_value", "half_precision", "is_plain_number", "length_km",
    "position", "race_date", "rider_key", "season_of", "time_seconds",
]
