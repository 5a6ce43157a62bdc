"""Labelled time series: label filters, counter rates, latest values and rankings.

A series is a set of label columns; samples are ``(labels, ts, value)`` rows.
Every query is evaluated at instants ``t`` on a regular grid, each over the
trailing window ``(t - window, t]``. Instead of joining samples to a table of
instants, every sample is expanded to the few instants whose window holds it
(``window / step`` of them), and the work per ``(series, t)`` is an ordinary
aggregation that Spark combines map-side.

Counters need each sample's predecessor. That is a per-series ``lag``, but a
per-series window would put a whole series in one task; instead the series is
cut into time chunks, and the samples in the last ``window`` of every chunk are
copied into the next chunk, where they serve only as predecessors. A pair of
samples further apart than ``window`` never shares a window, so nothing else
is needed from earlier chunks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.time import MICROS_PER_SECOND, epoch_micros, to_micros
from stratus.operators.ranking import top_n, top_per_group

CPU_SERIES = ["instance", "job", "cpu", "mode"]
MEMORY_SERIES = ["namespace", "pod", "container", "node", "id"]
MIB = 1024 * 1024
CHUNK = "1 hour"

_UNITS = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}


def duration_micros(duration: str | int) -> int:
    """``'5 minutes'``, ``'30 seconds'`` or a number of microseconds."""
    if isinstance(duration, int):
        return duration
    amount, unit = duration.split()
    return int(float(amount) * _UNITS[unit.lower()] * MICROS_PER_SECOND)


def label(col: str) -> Column:
    """A label value, with an absent (NULL) label read as the empty string."""
    return F.coalesce(F.col(col), F.lit(""))


def select_series(
    df: DataFrame,
    eq: Mapping[str, str] | None = None,
    ne: Mapping[str, str] | None = None,
    regex: Mapping[str, str] | None = None,
    not_regex: Mapping[str, str] | None = None,
) -> DataFrame:
    """Filter samples on their labels: equal, not equal, and regexes that must match the whole value."""
    cond = F.lit(True)
    # Written without coalesce where possible, so that the comparison reaches the Parquet scan.
    for name, value in (eq or {}).items():
        cond = cond & ((F.col(name) == value) if value != "" else label(name) == "")
    for name, value in (ne or {}).items():
        cond = cond & ((F.col(name).isNotNull() & (F.col(name) != "")) if value == "" else label(name) != value)
    for name, pattern in (regex or {}).items():
        cond = cond & label(name).rlike(rf"^(?:{pattern})\z")
    for name, pattern in (not_regex or {}).items():
        cond = cond & ~label(name).rlike(rf"^(?:{pattern})\z")
    return df.where(cond)


def _in_span(df: DataFrame, ts: str, start: int, end: int, window: int) -> DataFrame:
    # Only samples that fall in some evaluated window; written on the raw column so it reaches the scan.
    lo = F.timestamp_micros(F.lit(start - window))
    hi = F.timestamp_micros(F.lit(end))
    return df.where((F.col(ts) > lo) & (F.col(ts) <= hi))


def _valid(df: DataFrame, value: str) -> DataFrame:
    return df.where(F.col(value).isNotNull() & ~F.isnan(value))


def _expand_to_instants(us: Column, start: int, end: int, window: int, step: int) -> Column:
    """The grid instants ``t`` (aligned to ``start``) whose window ``(t - window, t]`` holds ``us``.

    A plain array of offsets rather than a lambda over a sequence, so the
    expansion stays inside generated code. Instants outside ``[start, end]``
    are removed by ``_keep_instants`` after the explode.
    """
    first = us + F.pmod(F.lit(start) - us, F.lit(step))
    count = max(1, math.ceil(window / step))
    return F.array(*[first + F.lit(k * step) for k in range(count)])


def _keep_instants(t: Column, us: Column, start: int, end: int, window: int) -> Column:
    return (t - F.lit(window) < us) & (t >= F.lit(start)) & (t <= F.lit(end))


def with_previous(
    samples: DataFrame,
    series: Sequence[str],
    reach: int,
    chunk: int,
    us: str = "_us",
    value: str = "value",
) -> DataFrame:
    """Add ``_prev_us`` and ``_prev_value``: each sample's predecessor in its series, if within ``reach``.

    A sample repeated with the same timestamp is kept once. Predecessors more
    than ``reach`` earlier may come back NULL. Chunks are at least ``reach``
    long, so a predecessor within reach is in the same or the previous chunk.
    """
    chunk = max(chunk, reach)
    chunk_id = F.floor(F.col(us) / F.lit(chunk))
    carried = F.col(us) >= (chunk_id + 1) * F.lit(chunk) - F.lit(reach)
    rows = samples.withColumn(
        "_chunks", F.when(carried, F.array(chunk_id, chunk_id + 1)).otherwise(F.array(chunk_id))
    ).select("*", F.explode("_chunks").alias("_chunk"))
    rows = rows.withColumn("_carried", F.col("_chunk") != chunk_id).drop("_chunks")
    order = Window.partitionBy(*series, "_chunk").orderBy(us, value)
    rows = rows.withColumn("_prev_us", F.lag(us).over(order)).withColumn("_prev_value", F.lag(value).over(order))
    first_of_its_time = F.col("_prev_us").isNull() | (F.col("_prev_us") != F.col(us))
    return rows.where(~F.col("_carried") & first_of_its_time).drop("_carried", "_chunk")


def counter_increase(value: Column, previous: Column) -> Column:
    """Increase from ``previous`` to ``value``; a fall is a reset, after which the new value is the increase."""
    return F.when(value >= previous, value - previous).otherwise(value)


def counter_rate(
    samples: DataFrame,
    start: str | int,
    end: str | int,
    series: Sequence[str] = CPU_SERIES,
    window: str | int = "5 minutes",
    step: str | int = "30 seconds",
    ts: str = "ts",
    value: str = "value",
) -> DataFrame:
    """Per-second increase of each counter series at every grid instant in ``[start, end]``.

    Columns: the series labels, ``ts`` (the instant), ``rate`` and ``samples``.
    Over ``(t - window, t]`` the increase sums consecutive differences, counting
    a fall as a reset; it is divided by the seconds from the first to the last
    sample (no extrapolation). Fewer than two samples give no row. Repeated
    samples count once and NaN samples are ignored.
    """
    start_us, end_us = _micros(start), _micros(end)
    window_us, step_us = duration_micros(window), duration_micros(step)
    kept = _valid(_in_span(samples, ts, start_us, end_us, window_us), value)
    kept = kept.select(*series, epoch_micros(ts).alias("_us"), F.col(value).alias("value"))
    paired = with_previous(kept, series, window_us, duration_micros(CHUNK))
    paired = paired.withColumn("_inc", counter_increase(F.col("value"), F.col("_prev_value")))
    expanded = paired.select(
        *series, "_us", "_prev_us", "_inc", F.explode(_expand_to_instants(F.col("_us"), start_us, end_us, window_us, step_us)).alias("_t")
    ).where(_keep_instants(F.col("_t"), F.col("_us"), start_us, end_us, window_us))
    inside = F.col("_prev_us") > F.col("_t") - F.lit(window_us)
    per_instant = expanded.groupBy(*series, "_t").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("_us").alias("_first"),
        F.max("_us").alias("_last"),
        F.sum(F.when(inside, F.col("_inc"))).alias("_increase"),
    )
    seconds = (F.col("_last") - F.col("_first")) / F.lit(float(MICROS_PER_SECOND))
    return per_instant.where(F.col("samples") >= 2).select(
        *series,
        F.timestamp_micros("_t").alias("ts"),
        (F.col("_increase") / seconds).alias("rate"),
        F.col("samples").cast("int").alias("samples"),
    )


def utilisation(rates: DataFrame, by: str = "instance") -> DataFrame:
    """``100 - 100 * mean idle rate`` per ``by`` and instant, from the rates of idle series."""
    return rates.groupBy(by, "ts").agg((F.lit(100.0) - F.lit(100.0) * F.avg("rate")).alias("utilisation"))


def cpu_utilisation(samples: DataFrame, start: str | int, end: str | int, **kwargs) -> DataFrame:
    """CPU utilisation per instance at every instant: rates of the ``mode='idle'`` series, averaged."""
    idle = select_series(samples, eq={"mode": "idle"})
    return utilisation(counter_rate(idle, start, end, **kwargs)).select("instance", "ts", "utilisation")


def latest_sample(
    samples: DataFrame,
    at: str | int,
    series: Sequence[str] = MEMORY_SERIES,
    lookback: str | int = "5 minutes",
    ts: str = "ts",
    value: str = "value",
) -> DataFrame:
    """Each series' latest non-NaN sample in ``(at - lookback, at]``; labels read NULL as ''.

    Of several samples with the latest timestamp the largest value counts.
    """
    at_us, look_us = _micros(at), duration_micros(lookback)
    kept = _valid(_in_span(samples, ts, at_us, at_us, look_us), value)
    latest = kept.groupBy(*[label(c).alias(c) for c in series]).agg(F.max(F.struct(F.col(ts).alias("ts"), F.col(value).alias("value"))).alias("_latest"))
    return latest.select(*series, "_latest.ts", "_latest.value")


def sum_by(latest: DataFrame, by: str = "pod", scale: float = MIB, name: str = "mib") -> DataFrame:
    """Sum of the latest values per ``by`` label, divided by ``scale``."""
    return latest.groupBy(by).agg((F.sum("value") / F.lit(float(scale))).alias(name))


def top_gauges(latest: DataFrame, by: str = "pod", k: int = 10, scale: float = MIB) -> DataFrame:
    """The ``k`` largest gauge sums per ``by`` label: ``rank, by, mib``; ties go to the smaller name."""
    sums = sum_by(latest, by, scale)
    return top_n(sums, [F.col("mib").desc(), F.col(by).asc()], k).select("rank", by, "mib")


def gauge_ranking(
    samples: DataFrame,
    start: str | int,
    end: str | int,
    series: Sequence[str] = MEMORY_SERIES,
    by: str = "pod",
    k: int = 10,
    scale: float = MIB,
    lookback: str | int = "5 minutes",
    step: str | int = "30 seconds",
    ts: str = "ts",
    value: str = "value",
) -> DataFrame:
    """``top_gauges`` at every grid instant in ``[start, end]``: ``ts, rank, by, mib``."""
    start_us, end_us = _micros(start), _micros(end)
    look_us, step_us = duration_micros(lookback), duration_micros(step)
    kept = _valid(_in_span(samples, ts, start_us, end_us, look_us), value)
    us = epoch_micros(ts)
    expanded = kept.select(
        *[label(c).alias(c) for c in series],
        us.alias("_us"),
        F.col(value).alias("value"),
        F.explode(_expand_to_instants(us, start_us, end_us, look_us, step_us)).alias("_t"),
    ).where(_keep_instants(F.col("_t"), F.col("_us"), start_us, end_us, look_us))
    latest = expanded.groupBy(*series, "_t").agg(F.max(F.struct("_us", "value")).alias("_latest")).select(*series, "_t", "_latest.value")
    sums = latest.groupBy(by, "_t").agg((F.sum("value") / F.lit(float(scale))).alias("mib"))
    ranked = top_per_group(sums, "_t", [F.col("mib").desc(), F.col(by).asc()], k, rank="rank")
    return ranked.select(F.timestamp_micros("_t").alias("ts"), "rank", by, "mib")


def gauge_grid(
    samples: DataFrame, start: str | int, end: str | int, by: str, scale: float = MIB,
    lookback: str | int = "5 minutes", step: str | int = "30 seconds",
) -> DataFrame:
    """The latest value per ``by`` label at every grid instant in ``[start, end]``: ``by, ts, mib``.

    Of several samples with the latest timestamp the largest value counts. An
    instant without a sample in its lookback has no row.
    """
    start_us, end_us = _micros(start), _micros(end)
    look_us, step_us = duration_micros(lookback), duration_micros(step)
    kept = _valid(_in_span(samples, "ts", start_us, end_us, look_us), "value")
    us = epoch_micros("ts")
    instants = F.explode(_expand_to_instants(us, start_us, end_us, look_us, step_us)).alias("_t")
    seen = kept.select(by, us.alias("_us"), "value", instants).where(_keep_instants(F.col("_t"), F.col("_us"), start_us, end_us, look_us))
    latest = seen.groupBy(by, "_t").agg(F.max(F.struct("_us", "value")).alias("_latest"))
    return latest.select(by, F.timestamp_micros("_t").alias("ts"), (F.col("_latest.value") / F.lit(float(scale))).alias("mib"))


def time_above(utilisation: DataFrame, target: float, step: str | int = "30 seconds") -> DataFrame:
    """Minutes each instance was observed and above ``target``, and its longest stretch above it.

    The rows lie ``step`` apart. A stretch ends at an instant at or below the
    target, and at one without a row. Its rows share the difference between their
    time and their place among the rows above the target.
    """
    step_us = duration_micros(step)
    minutes = F.lit(step_us / 60e6)
    observed = utilisation.groupBy("instance").agg(
        (F.count(F.lit(1)) * minutes).alias("minutes_observed"),
        (F.count_if(F.col("utilisation") > target) * minutes).alias("minutes_above"),
    )
    place = F.row_number().over(Window.partitionBy("instance").orderBy("ts"))
    above = utilisation.where(F.col("utilisation") > target).withColumn("_stretch", epoch_micros("ts") - place * F.lit(step_us))
    stretches = above.groupBy("instance", "_stretch").agg(F.count(F.lit(1)).alias("_n"))
    longest = stretches.groupBy("instance").agg((F.max("_n") * minutes).alias("_longest"))
    joined = observed.join(longest, "instance", "left")
    return joined.select("instance", "minutes_observed", "minutes_above", F.coalesce("_longest", F.lit(0.0)).alias("longest_minutes"))


def counter_resets(
    samples: DataFrame,
    series: Sequence[str] = CPU_SERIES,
    ts: str = "ts",
    value: str = "value",
) -> DataFrame:
    """Resets (falls in value), first and last timestamp, and sample count of every series.

    Falls inside a time chunk come from a lag within the chunk; falls across
    chunk boundaries from a second, much smaller lag over per-chunk first and
    last values. No task ever holds a whole series.
    """
    chunk = duration_micros(CHUNK)
    kept = _valid(samples, value).select(*series, epoch_micros(ts).alias("_us"), F.col(value).alias("value"))
    kept = kept.withColumn("_chunk", F.floor(F.col("_us") / F.lit(chunk)))
    order = Window.partitionBy(*series, "_chunk").orderBy("_us", "value")
    rows = kept.withColumn("_prev_us", F.lag("_us").over(order)).withColumn("_prev_value", F.lag("value").over(order))
    rows = rows.where(F.col("_prev_us").isNull() | (F.col("_prev_us") != F.col("_us")))
    chunks = rows.groupBy(*series, "_chunk").agg(
        F.count(F.lit(1)).alias("_samples"),
        F.count_if(F.col("value") < F.col("_prev_value")).alias("_falls"),
        F.min("_us").alias("_first"),
        F.max("_us").alias("_last"),
        F.min_by("value", "_us").alias("_first_value"),
        F.max_by("value", "_us").alias("_last_value"),
    )
    across = Window.partitionBy(*series).orderBy("_chunk")
    chunks = chunks.withColumn("_before", F.lag("_last_value").over(across))
    boundary_fall = F.coalesce(F.col("_first_value") < F.col("_before"), F.lit(False)).cast("bigint")
    return chunks.groupBy(*series).agg(
        (F.sum("_falls") + F.sum(boundary_fall)).cast("bigint").alias("resets"),
        F.timestamp_micros(F.min("_first")).alias("first_ts"),
        F.timestamp_micros(F.max("_last")).alias("last_ts"),
        F.sum("_samples").cast("bigint").alias("samples"),
    )


def _micros(value: str | int) -> int:
    return value if isinstance(value, int) else to_micros(value)


def mode_share(rates: DataFrame, by: str = "instance", mode: str = "mode") -> DataFrame:
    """Each mode's share, in percent, of the summed counter rates of ``by`` at every instant.

    Rates are summed over the other labels (the CPUs) first; the total per
    ``by`` and instant is a window over at most one row per mode. Where all of
    them are 0, so are no shares: they are NULL.
    """
    per_mode = rates.groupBy(by, "ts", mode).agg(F.sum("rate").alias("_rate"))
    total = F.sum("_rate").over(Window.partitionBy(by, "ts"))
    return per_mode.select(by, "ts", mode, (F.try_divide(F.lit(100.0) * F.col("_rate"), total)).alias("share"))


def peak_against_limit(samples: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """The largest sample per pod and container, beside the container's limit in MiB.

    Columns: ``pod, container, peak_mib, peak_ts, limit_mib, used_pct``; of several
    samples with the largest value the earliest gives ``peak_ts``. Containers without
    a limit are left out, and an absent pod reads as ''.
    """
    kept = _valid(samples, "value").where(F.col("container").isin(*limits))
    # Largest value first, then the earliest time.
    best = F.max(F.struct("value", (-epoch_micros("ts")).alias("earliest"))).alias("best")
    peaks = kept.groupBy(label("pod").alias("pod"), "container").agg(best)
    limit = F.coalesce(*[F.when(F.col("container") == name, F.lit(mib)) for name, mib in limits.items()])
    mib = F.col("best.value") / F.lit(float(MIB))
    return peaks.select(
        "pod", "container", mib.alias("peak_mib"), F.timestamp_micros(-F.col("best.earliest")).alias("peak_ts"),
        limit.alias("limit_mib"), (F.lit(100.0) * mib / limit).alias("used_pct"),
    )
