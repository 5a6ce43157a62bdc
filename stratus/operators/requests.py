"""Web request logs: visits, outcomes and clients, counted once per request id.

A log line can be stored twice as an identical row. Rather than
de-duplicating whole rows (which would carry every column through the
shuffle), each query first projects the few columns it needs and drops
repeats of that projection; as copies are identical, this removes exactly the
repeated lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.text import path_key
from stratus.functions.time import epoch_micros, grid_floor

VISIT_PATH = "/api/visits"
COMPUTE_PATH = "/api/compute"
HOUR_MICROS = 3_600_000_000


def succeeded(status: Column | str = "status") -> Column:
    """A 2xx or 3xx status; a NULL status (a malformed line) is a failure."""
    column = F.col(status) if isinstance(status, str) else status
    return F.coalesce(column.between(200, 399), F.lit(False))


def on_path(path: str, endpoint: str) -> Column:
    """The request path, up to the first '?', is exactly ``endpoint``.

    The prefix test is implied by the exact one; it is stated separately
    because Parquet can use it to skip row groups.
    """
    return F.col(path).startswith(endpoint) & (path_key(path) == endpoint)


def is_visit(path: str = "path", status: str = "status", visit_path: str = VISIT_PATH) -> Column:
    """A successful request to the visit endpoint, matched exactly (case and trailing '/' count)."""
    return on_path(path, visit_path) & (F.col(status) == 200)


def distinct_requests(log: DataFrame) -> DataFrame:
    """The log with repeated lines removed: one row per request id."""
    return log.distinct()


def visit_count(log: DataFrame) -> DataFrame:
    """One row: ``visits``, the distinct successful requests to the visit endpoint."""
    visits = log.where(is_visit()).select("request_id").distinct()
    return visits.agg(F.count(F.lit(1)).alias("visits"))


def visits_per_pod(log: DataFrame) -> DataFrame:
    """Visits per backend pod (``upstream``); requests answered without a backend form the NULL group."""
    visits = log.where(is_visit()).select("request_id", "upstream").distinct()
    return visits.groupBy("upstream").agg(F.count(F.lit(1)).alias("visits"))


def outcome_tally(log: DataFrame, path: str | None = None) -> DataFrame:
    """Successful, failed and total requests per path (up to the first '?'), or for one path."""
    if path is not None:
        log = log.where(on_path("path", path))
    requests = log.select("request_id", path_key("path").alias("path"), succeeded().alias("ok")).distinct()
    counts = [
        F.count_if("ok").alias("ok_requests"),
        F.count_if(~F.col("ok")).alias("failed_requests"),
        F.count(F.lit(1)).alias("total_requests"),
    ]
    if path is not None:
        return requests.agg(*counts)
    return requests.groupBy("path").agg(*counts)


def distinct_clients_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hour (UTC) and backend pod: exact distinct requests and estimated distinct clients."""
    micros = epoch_micros("ts")
    requests = log.select(
        F.timestamp_micros(grid_floor(micros, HOUR_MICROS)).alias("hour"), "upstream", "request_id", "client_addr"
    ).distinct()
    stats = requests.groupBy("hour", "upstream").agg(
        F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("client_addr", rsd).alias("_clients")
    )
    return stats.select("hour", "upstream", "requests", F.least("_clients", "requests").alias("clients"))


def active_backends(log: DataFrame) -> DataFrame:
    """Per minute (UTC): distinct backend pods that served requests, and the requests they served.

    Under load the autoscaler adds backend pods; this shows when they start
    taking traffic. Requests answered without a backend are left out.
    """
    served = log.where(F.col("upstream").isNotNull()).select(
        F.timestamp_micros(grid_floor(epoch_micros("ts"), 60_000_000)).alias("minute"), "upstream", "request_id"
    ).distinct()
    per_pod = served.groupBy("minute", "upstream").agg(F.count(F.lit(1)).alias("_requests"))
    return per_pod.groupBy("minute").agg(
        F.count(F.lit(1)).alias("backends"), F.sum("_requests").cast("bigint").alias("requests")
    )


def latency_quantiles(log: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per path: requests with a latency, and approximate latency quantiles (rank error about 1/accuracy).

    Each quantile is a latency that occurs in the data. Columns: ``path, n``
    and ``p50_ms``-style columns named after the quantiles.
    """
    requests = log.where(F.col("latency_ms").isNotNull()).select(
        "request_id", path_key("path").alias("path"), "latency_ms"
    ).distinct()
    q = F.percentile_approx("latency_ms", list(quantiles), accuracy)
    stats = requests.groupBy("path").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{round(x * 100):d}_ms" for x in quantiles]
    return stats.select("path", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
