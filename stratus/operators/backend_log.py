"""The web backend's text log: one line per request, between errors, stack traces and other lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: "<time> <level> received request <method> <path> from <client>", as the backend writes it.
REQUEST_LINE = r"^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) ([A-Z]+) 收到请求 (\S+) (\S+) from (\S+)$"


def _part(number: int) -> Column:
    return F.regexp_extract("value", REQUEST_LINE, number)


def _time() -> Column:
    """The line's time, which is in UTC; NULL where the line isn't a request's or names no real time."""
    return F.try_to_timestamp(F.concat(_part(1), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss,SSSX"))


def request_lines(lines: DataFrame) -> DataFrame:
    """``ts, level, method, path, client_addr`` of each request line in ``value``; repeated lines stay."""
    parts = {name: _part(i) for i, name in enumerate(["level", "method", "path", "client_addr"], 2)}
    return lines.select(_time().alias("ts"), *[part.alias(name) for name, part in parts.items()]).where("ts IS NOT NULL")


def other_lines(lines: DataFrame) -> DataFrame:
    """All lines that ``request_lines`` leaves out, unchanged."""
    return lines.where(_time().isNull()).select("value")
