"""When nodes were down, and what workloads held in memory, from scraped samples.

Both need a sample's neighbours in time. Samples are first reduced to one row per
short span of time, map-side, so that the ordering which follows handles a number of
rows that depends on the time covered and not on how often it was sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.time import epoch_micros
from stratus.operators.series import CHUNK, CPU_SERIES, MEMORY_SERIES, duration_micros, label

GIB_HOUR = float(2**30) * 3600e6
#: A pod's name without the two parts that its controller appends.
WORKLOAD = r"(?s)^(.*)-[^-]*-[^-]*\z"


def _present(samples: DataFrame) -> DataFrame:
    return samples.where(F.col("value").isNotNull() & ~F.isnan("value"))


def node_outages(samples: DataFrame, gap: str = "2 minutes") -> DataFrame:
    """Spans longer than ``gap`` without any sample of an instance: ``instance, down_from, up_at, minutes, rebooted``.

    An outage that lasts until the latest sample of all instances is open: it has no
    ``up_at``, and ``minutes`` counts up to that sample. A node ``rebooted`` if some counter
    was lower after the outage than before it. NaN samples are ignored, and of several
    values of a series at one time the largest counts.
    """
    gap_us = duration_micros(gap)
    # No outage fits inside a span of this length, so all samples of a span lie between the same two outages.
    span = F.floor(epoch_micros("ts") / F.lit(gap_us)).alias("span")
    rows = _present(samples).select(*CPU_SERIES, span, epoch_micros("ts").alias("us"), "value")
    in_time = Window.partitionBy("instance").orderBy("span")
    seen = rows.groupBy("instance", "span").agg(F.min("us").alias("first"), F.max("us").alias("last"))
    seen = seen.withColumn("before", F.lag("last").over(in_time))
    seen = seen.withColumn("back", F.coalesce(F.col("first") - F.col("before") > gap_us, F.lit(False)))
    seen = seen.withColumn("period", F.sum(F.col("back").cast("int")).over(in_time))
    closed = seen.where("back").select("instance", "period", F.col("before").alias("down"), F.col("first").alias("up"))

    # Each series' first and last value between two outages; a fall from one to the next reveals a reboot.
    per_span = rows.groupBy(*CPU_SERIES, "span").agg(
        F.min(F.struct("us", (-F.col("value")).alias("negative"))).alias("first"), F.max(F.struct("us", "value")).alias("last")
    )
    up = per_span.join(seen.select("instance", "span", "period"), ["instance", "span"])
    up = up.groupBy(*CPU_SERIES, "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    periods = Window.partitionBy(*CPU_SERIES).orderBy("period")
    up = up.withColumns({"last_value": F.lag("last.value").over(periods), "last_period": F.lag("period").over(periods)})
    fell = up.where(-F.col("first.negative") < F.col("last_value"))
    # A series that was absent for some periods fell across all outages in between.
    reboots = fell.select("instance", F.explode(F.sequence(F.col("last_period") + 1, F.col("period"))).alias("period")).distinct()
    closed = closed.join(reboots.withColumn("rebooted", F.lit(True)), ["instance", "period"], "left")

    latest = rows.agg(F.max("us").alias("latest"))
    ends = rows.groupBy("instance").agg(F.max("us").alias("down")).crossJoin(F.broadcast(latest))
    still_down = ends.where(F.col("latest") - F.col("down") > gap_us)
    minutes = lambda until: ((F.col(until) - F.col("down")) / F.lit(60e6)).alias("minutes")
    down_from = F.timestamp_micros("down").alias("down_from")
    return closed.select(
        "instance", down_from, F.timestamp_micros("up").alias("up_at"), minutes("up"), F.coalesce("rebooted", F.lit(False)).alias("rebooted")
    ).unionByName(still_down.select(
        "instance", down_from, F.lit(None).cast("timestamp").alias("up_at"), minutes("latest"), F.lit(None).cast("boolean").alias("rebooted")
    ))


def workload(pod: Column) -> Column:
    """The workload that a pod belongs to: ``backend`` for ``backend-5f7c-x2x9k``; short names stay whole."""
    return F.regexp_replace(pod, WORKLOAD, "$1")


def workload_memory_hours(samples: DataFrame, hold: str = "5 minutes") -> DataFrame:
    """GiB-hours of memory per namespace and workload: ``namespace, workload, pods, gib_hours``.

    A container's value holds until its next sample, but no longer than ``hold``; its last
    one holds for no time. Rows without a container repeat the memory of others and are
    left out, as are NaN samples. Null labels read as ''.
    """
    hold_us, chunk = duration_micros(hold), duration_micros(CHUNK)
    kept = _present(samples).where(F.col("container") != "")
    rows = kept.select(*[label(c).alias(c) for c in MEMORY_SERIES], epoch_micros("ts").alias("us"), "value")
    rows = rows.withColumn("chunk", F.floor(F.col("us") / F.lit(chunk)))
    held = lambda until, since: F.when(F.col(until).isNotNull(), F.least(F.col(until) - F.col(since), F.lit(hold_us)))
    # Of several values at one time the last is the largest, and the others hold for no time.
    rows = rows.withColumn("next", F.lead("us").over(Window.partitionBy(*MEMORY_SERIES, "chunk").orderBy("us", "value")))
    chunks = rows.groupBy(*MEMORY_SERIES, "chunk").agg(
        F.sum(F.col("value") * held("next", "us")).alias("inside"), F.min("us").alias("first"), F.max(F.struct("us", "value")).alias("last")
    )
    chunks = chunks.withColumn("next", F.lead("first").over(Window.partitionBy(*MEMORY_SERIES).orderBy("chunk")))
    across = F.col("last.value") * held("next", "last.us")
    amount = F.coalesce("inside", F.lit(0.0)) + F.coalesce(across, F.lit(0.0))
    pods = chunks.groupBy("namespace", "pod").agg(F.sum(amount).alias("amount"))
    return pods.groupBy("namespace", workload(F.col("pod")).alias("workload")).agg(
        F.count(F.lit(1)).alias("pods"), (F.sum("amount") / F.lit(GIB_HOUR)).alias("gib_hours")
    )
