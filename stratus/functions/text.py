"""Text helpers: tag lists, whitespace tokens and request paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode White_Space character (U+0009-U+000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000) plus the
# information separators U+001C-U+001F: the 29 characters that split tokens.
WHITESPACE_CLASS = (
    "[\\x{0009}-\\x{000D}\\x{0020}\\x{001C}-\\x{001F}\\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; other white space such as U+3000 stays."""
    return F.trim(_col(col))


def split_tags(col: Column | str, sep: str = "/") -> Column:
    """Split a joined tag list into trimmed, non-empty tags, keeping repeats and order.

    Spaces around separators and at the ends are removed before splitting and
    empty pieces afterwards, using only built-in array functions (no lambdas),
    so the expression compiles into the generated code of its stage.
    """
    quoted = _quote_regex(sep)
    tidy = F.regexp_replace(F.trim(_col(col)), f" *{quoted} *", sep.replace("\\", "\\\\").replace("$", "\\$"))
    return F.array_remove(F.split(tidy, quoted), "")


def split_tokens(col: Column | str) -> Column:
    """Split text into maximal runs of non-white-space characters; no token is empty."""
    return F.array_remove(F.split(_col(col), WHITESPACE_CLASS + "+"), "")


def path_key(col: Column | str) -> Column:
    """A request path up to (not including) the first '?'."""
    return F.substring_index(_col(col), "?", 1)


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
