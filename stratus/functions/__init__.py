"""Column expressions shared by the operators; all are Spark built-ins."""

from stratus.functions.missing import is_blank, is_missing
from stratus.functions.numeric import bucket, ratio_half_up
from stratus.functions.parsing import is_blank_text, parse_double, parse_int, parse_long
from stratus.functions.text import WHITESPACE_CLASS, path_key, split_tags, split_tokens, trim_spaces
from stratus.functions.time import epoch_micros, grid_floor, micros_to_ts, ts_literal

__all__ = [
    "WHITESPACE_CLASS",
    "bucket",
    "epoch_micros",
    "grid_floor",
    "is_blank",
    "is_blank_text",
    "is_missing",
    "micros_to_ts",
    "parse_double",
    "parse_int",
    "parse_long",
    "path_key",
    "ratio_half_up",
    "split_tags",
    "split_tokens",
    "trim_spaces",
    "ts_literal",
]
