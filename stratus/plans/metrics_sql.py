"""Reference SQL (DuckDB dialect) for the metric queries, over views ``cpu_samples`` and ``mem_samples``.

These state the semantics the direct way: a grid of instants, every sample in
each instant's window ``(t - 5 min, t]``, and a lag inside each window.
"""


def _grid(start: str, count: int) -> str:
    return f"SELECT epoch_us(TIMESTAMPTZ '{start}+00') + i * 30000000 AS t FROM range(0, {count}) r(i)"


def counter_rate_sql(start: str = "2026-03-02 08:00:30", count: int = 720, where: str = "TRUE") -> str:
    return f"""
WITH s AS (SELECT DISTINCT instance, job, cpu, mode, epoch_us(ts) AS us, value
           FROM cpu_samples WHERE isfinite(value) AND {where}),
g AS ({_grid(start, count)}),
w AS (SELECT s.*, g.t FROM s JOIN g ON s.us > g.t - 300000000 AND s.us <= g.t),
p AS (SELECT *, lag(value) OVER (PARTITION BY instance, job, cpu, mode, t ORDER BY us) AS pv FROM w)
SELECT instance, job, cpu, mode, make_timestamp(t) AS ts,
       sum(CASE WHEN pv IS NULL THEN 0 WHEN value >= pv THEN value - pv ELSE value END)
         / ((max(us) - min(us)) / 1e6) AS rate,
       count(*)::INTEGER AS samples
FROM p GROUP BY instance, job, cpu, mode, t HAVING count(*) >= 2
"""


def cpu_utilisation_sql(start: str = "2026-03-02 08:00:30", count: int = 720) -> str:
    return f"""
SELECT instance, ts, 100 - 100 * avg(rate) AS utilisation
FROM ({counter_rate_sql(start, count, "mode = 'idle'")}) r GROUP BY instance, ts
"""


COUNTER_RATE_SQL = counter_rate_sql()
CPU_UTILISATION_SQL = cpu_utilisation_sql()
CPU_DASHBOARD_PANEL_SQL = cpu_utilisation_sql("2026-03-02 13:30:00", 61)

_WATCHED = "regexp_full_match(coalesce(namespace, ''), 'default|monitoring|spark-operator') AND coalesce(pod, '') <> ''"

SELECT_SERIES_SQL = f"SELECT * FROM mem_samples WHERE {_WATCHED}"

_LATEST = """
SELECT coalesce(namespace, '') AS namespace, coalesce(pod, '') AS pod, coalesce(container, '') AS container,
       coalesce(node, '') AS node, coalesce(id, '') AS id, max(ts) AS ts, arg_max(value, ts) AS value
FROM mem_samples
WHERE ts > TIMESTAMPTZ '2026-03-02 13:55:00+00' AND ts <= TIMESTAMPTZ '2026-03-02 14:00:00+00'
  AND isfinite(value) AND {where}
GROUP BY 1, 2, 3, 4, 5
"""

LATEST_SAMPLE_SQL = _LATEST.format(where="TRUE")

MEMORY_DASHBOARD_PANEL_SQL = f"""
SELECT row_number() OVER (ORDER BY mib DESC, pod)::INTEGER AS rank, pod, mib FROM (
  SELECT pod, sum(value) / 1048576 AS mib FROM ({_LATEST.format(where=_WATCHED)}) l GROUP BY pod) x
ORDER BY mib DESC, pod LIMIT 10
"""

POD_MEMORY_RANKING_SQL = f"""
WITH s AS (SELECT coalesce(namespace, '') AS namespace, coalesce(pod, '') AS pod, coalesce(container, '') AS container,
                  coalesce(node, '') AS node, coalesce(id, '') AS id, epoch_us(ts) AS us, value
           FROM mem_samples WHERE isfinite(value) AND {_WATCHED}),
g AS ({_grid("2026-03-02 08:00:30", 720)}),
l AS (SELECT namespace, pod, container, node, id, t, arg_max(value, us) AS value
      FROM s JOIN g ON s.us > g.t - 300000000 AND s.us <= g.t GROUP BY ALL),
p AS (SELECT pod, t, sum(value) / 1048576 AS mib FROM l GROUP BY pod, t),
r AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY mib DESC, pod) AS rank FROM p)
SELECT make_timestamp(t) AS ts, rank::INTEGER AS rank, pod, mib FROM r WHERE rank <= 10
"""

COUNTER_RESETS_SQL = """
WITH s AS (SELECT DISTINCT instance, job, cpu, mode, ts, value FROM cpu_samples WHERE isfinite(value)),
p AS (SELECT *, lag(value) OVER (PARTITION BY instance, job, cpu, mode ORDER BY ts) AS pv FROM s)
SELECT instance, job, cpu, mode, count(*) FILTER (WHERE value < pv) AS resets,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS samples
FROM p GROUP BY 1, 2, 3, 4
"""

CPU_MODE_SHARE_SQL = f"""
WITH r AS ({COUNTER_RATE_SQL}),
m AS (SELECT instance, ts, mode, sum(rate) AS rate FROM r GROUP BY instance, ts, mode)
SELECT instance, ts, mode, 100 * rate / sum(rate) OVER (PARTITION BY instance, ts) AS share FROM m
"""

NODE_MEMORY_USAGE_SQL = f"""
SELECT node, make_timestamp(t) AS ts, arg_max(value, (epoch_us(ts), value)) / 1048576 AS mib
FROM mem_samples JOIN ({_grid("2026-03-02 08:00:30", 720)}) g
  ON epoch_us(ts) > g.t - 300000000 AND epoch_us(ts) <= g.t
WHERE id = '/' AND isfinite(value) GROUP BY node, t
"""

TIME_ABOVE_CPU_TARGET_SQL = f"""
WITH u AS ({CPU_UTILISATION_SQL}),
starts AS (SELECT *, utilisation > 60 AND (lag(utilisation > 60) OVER w IS NOT TRUE
                       OR ts - lag(ts) OVER w <> INTERVAL 30 SECOND) AS begins
           FROM u WINDOW w AS (PARTITION BY instance ORDER BY ts)),
numbered AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY instance ORDER BY ts) AS stretch FROM starts),
lengths AS (SELECT instance, stretch, count(*) FILTER (WHERE utilisation > 60) AS above, count(*) AS seen FROM numbered GROUP BY ALL)
SELECT instance, sum(seen) / 2 AS minutes_observed, sum(above) / 2 AS minutes_above, max(above) / 2 AS longest_minutes
FROM lengths GROUP BY instance
"""
