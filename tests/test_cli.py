"""The command line runs queries and jobs."""

from __future__ import annotations

import pytest

from stratus.__main__ import find_query, main


def test_query_command_shows_rows(spark, root, capsys):
    assert main(["query", "decade_trend", f"{root}/sf0.001"], spark=spark) == 0
    out = capsys.readouterr().out
    assert "decade" in out and "avg_rating" in out


def test_unknown_query_is_an_error():
    with pytest.raises(SystemExit):
        find_query("no_such_query")
