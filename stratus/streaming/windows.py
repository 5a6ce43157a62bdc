"""Event-time windows over streams, emitted once when the watermark closes them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.text import path_key
from stratus.operators.requests import succeeded
from stratus.operators.series import CPU_SERIES, duration_micros, select_series


def request_window_counts(log: DataFrame, watermark: str = "5 minutes", width: str = "1 minute") -> DataFrame:
    """Requests and failures per path in tumbling windows of ``ts``, as windows close.

    Repeated log lines are dropped by ``(request_id, ts)``; as ``ts`` is the
    watermarked column, the de-duplication state is purged with the windows.
    """
    requests = log.withWatermark("ts", watermark).dropDuplicates(["request_id", "ts"])
    counts = requests.groupBy(F.window("ts", width).alias("w"), path_key("path").alias("path")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~succeeded()).alias("failed")
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "path", "requests", "failed"
    )


def _increase_over(samples: Column) -> Column:
    # samples: sorted array of (us, value); falls count as resets.
    n = F.size(samples)
    steps = F.sequence(F.lit(2), F.greatest(n, F.lit(2)))

    def add(acc: Column, i: Column) -> Column:
        cur = F.element_at(samples, i)["value"]
        prev = F.element_at(samples, i - 1)["value"]
        return acc + F.when(cur >= prev, cur - prev).otherwise(cur)

    return F.when(n >= 2, F.aggregate(steps, F.lit(0.0), add))


def stream_utilisation(
    samples: DataFrame,
    watermark: str = "10 minutes",
    window: str = "5 minutes",
    step: str = "30 seconds",
    series: Sequence[str] = CPU_SERIES,
) -> DataFrame:
    """CPU utilisation per instance and instant, emitted once the watermark passes the instant.

    Streams cannot ``lag``, so each series' samples in a window are gathered
    (a window holds only ``window / scrape interval`` of them), sorted and
    folded into the increase; a second aggregation on the same window averages
    the idle rates per instance. Windows are ``(t - window, t]``: samples are
    shifted back by one microsecond onto Spark's ``[start, end)`` windows. A
    watermark counts whole milliseconds, so the shift costs it one; the delay is
    shorter by as much, and a window that is due at the newest sample is emitted.
    """
    idle = select_series(samples, eq={"mode": "idle"}).where(~F.isnan("value"))
    delay = f"{duration_micros(watermark) // 1000 - 1} milliseconds"
    shifted = idle.withColumn("_ets", F.col("ts") - F.expr("INTERVAL 1 MICROSECOND")).withWatermark("_ets", delay)
    per_series = shifted.groupBy(*series, F.window("_ets", window, step).alias("window")).agg(
        F.array_sort(F.array_distinct(F.collect_list(F.struct(F.unix_micros("ts").alias("us"), F.col("value"))))).alias("_s")
    )
    n = F.size("_s")
    seconds = (F.element_at("_s", -1)["us"] - F.element_at("_s", 1)["us"]) / F.lit(1e6)
    rates = per_series.where(n >= 2).select("instance", "window", (_increase_over(F.col("_s")) / seconds).alias("rate"))
    per_instance = rates.groupBy("instance", "window").agg(
        (F.lit(100.0) - F.lit(100.0) * F.avg("rate")).alias("utilisation")
    )
    return per_instance.select("instance", F.col("window.end").alias("ts"), "utilisation")
