"""Column helpers shared by the operators. All return JVM-side Spark expressions."""

from fieldstack.functions.parse import (
    blank_to_null_col, nonblank, to_number, parse_export_ts, parse_iso_ts,
    pct, ratio_round, round_half_up,
)
from fieldstack.functions.names import (
    title_words, state_key, project_name, clean_header, clean_table_name, mask_reference,
)
from fieldstack.functions.geo import haversine_m, EARTH_RADIUS_M
from fieldstack.functions.resolve import (
    find_column, first_present_col, first_nonblank_of, quote,
)

__all__ = [
    "blank_to_null_col", "nonblank", "to_number", "parse_export_ts", "parse_iso_ts",
    "pct", "ratio_round", "round_half_up", "title_words", "state_key", "project_name",
    "clean_header", "clean_table_name", "mask_reference", "haversine_m", "EARTH_RADIUS_M",
    "find_column", "first_present_col", "first_nonblank_of", "quote",
]
