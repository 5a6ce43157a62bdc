"""Sessions of clients and requests in flight: questions about requests in time order.

Neither sorts a client's or a pod's whole history in one task. Requests are first
summed up in short spans of time, which tasks do map-side; only the short rows of the
spans are then put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.time import epoch_micros, grid_floor
from stratus.operators.requests import is_visit
from stratus.operators.series import duration_micros

MINUTE = 60_000_000


def client_sessions(log: DataFrame, gap: str | int = "30 minutes") -> DataFrame:
    """Each client's requests in sessions, which end where no request follows within ``gap``.

    Columns: ``client_addr, session_start, session_end, requests, visits``.
    Requests in the same span of length ``gap`` are always in one session. So each
    client's requests are summed up per span, and sessions are runs of spans that
    begin within ``gap`` of the end of the one before. A client that sends a large
    share of all requests costs no more than any other. Repeated log lines count
    once; requests without a client address form the sessions of the NULL client.
    """
    gap_us = duration_micros(gap)
    requests = log.select("request_id", "client_addr", epoch_micros("ts").alias("us"), is_visit().alias("visit")).distinct()
    spans = requests.groupBy("client_addr", grid_floor(F.col("us"), gap_us).alias("span")).agg(
        F.min("us").alias("first"), F.max("us").alias("last"), F.count(F.lit(1)).alias("requests"), F.count_if("visit").alias("visits")
    )
    in_order = Window.partitionBy("client_addr").orderBy("span")
    before = F.lag("last").over(in_order)
    begins = before.isNull() | (F.col("first") - before > gap_us)
    numbered = spans.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy("client_addr", "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("requests").alias("requests"), F.sum("visits").alias("visits"),
    ).drop("session")


def peak_concurrency(log: DataFrame) -> DataFrame:
    """The most requests that each backend pod had in flight at once, per minute (UTC): ``minute, upstream, peak``.

    A request is in flight from its start up to, but not at, its end. Each start
    adds one and each end takes one away. Running sums within a minute begin with
    what the minutes before left over, so minutes are put in order by their totals
    alone. Minutes in which nothing starts or ends, but a request goes on, have a row
    as well. Requests without a pod or a positive, finite latency are left out, and
    repeated log lines count once.
    """
    micros = F.round(F.col("latency_ms") * 1000)
    timed = log.where(F.col("upstream").isNotNull() & ~F.isnan("latency_ms") & (micros >= 1) & (F.col("latency_ms") < float("inf")))
    flights = timed.select("request_id", "upstream", epoch_micros("ts").alias("begin"), micros.cast("long").alias("length")).distinct()
    ends = F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")), F.struct((F.col("begin") + F.col("length")).alias("at"), F.lit(-1).alias("change")))
    changes = flights.select("upstream", F.inline(ends)).groupBy("upstream", "at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("minute", grid_floor(F.col("at"), MINUTE))

    running = F.sum("change").over(Window.partitionBy("upstream", "minute").orderBy("at"))
    minutes = changes.withColumn("running", running).groupBy("upstream", "minute").agg(
        F.max("running").alias("most"), F.sum("change").alias("total"), F.min("at").alias("first")
    )
    in_order = Window.partitionBy("upstream").orderBy("minute")
    left_over = F.sum("total").over(in_order)
    carried = minutes.withColumn("after", left_over).withColumn("before", F.col("after") - F.col("total"))
    carried = carried.withColumn("next", F.coalesce(F.lead("minute").over(in_order), F.col("minute") + MINUTE))
    # Where a change falls on the minute's first instant, the number before it belongs to the minute before.
    most = F.when(F.col("first") > F.col("minute"), F.greatest("most", F.lit(0))).otherwise(F.col("most"))
    busy = carried.select("minute", "upstream", (F.col("before") + most).alias("peak"))
    quiet = carried.where((F.col("after") > 0) & (F.col("next") > F.col("minute") + MINUTE)).select(
        F.explode(F.sequence(F.col("minute") + MINUTE, F.col("next") - MINUTE, F.lit(MINUTE))).alias("minute"), "upstream", F.col("after").alias("peak")
    )
    return busy.where("peak > 0").unionByName(quiet).select(F.timestamp_micros("minute").alias("minute"), "upstream", "peak")


def load_report(requests: DataFrame, utilisation: DataFrame, start_us: int, end_us: int, target: float) -> DataFrame:
    """One row per minute from ``start_us`` to before ``end_us``, quiet ones included.

    ``requests`` has one row per request with its ``us`` and whether it ``failed``;
    ``utilisation`` is that of each instance at the ends of minutes. Columns:
    ``minute, requests, failed, utilisation, nodes_above``, the last two being the mean
    over the instances and the number of those above ``target``.
    """
    spark = requests.sparkSession
    grid = spark.range(start_us, end_us, MINUTE).select(F.col("id").alias("m"))
    counts = requests.groupBy(grid_floor(F.col("us"), MINUTE).alias("m")).agg(F.count(F.lit(1)).alias("requests"), F.count_if("failed").alias("failed"))
    nodes = utilisation.groupBy((epoch_micros("ts") - MINUTE).alias("m")).agg(
        F.avg("utilisation").alias("utilisation"), F.count_if(F.col("utilisation") > target).alias("nodes_above")
    )
    joined = grid.join(counts, "m", "left").join(nodes, "m", "left")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return joined.select(F.timestamp_micros("m").alias("minute"), zero("requests"), zero("failed"), "utilisation", zero("nodes_above"))
