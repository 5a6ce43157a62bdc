"""Structured Streaming versions of the counters, tallies and windowed metrics."""
