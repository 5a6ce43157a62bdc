"""Reference SQL (DuckDB dialect) for the request-log queries, over a view named ``request_log``."""

_PATH = "split_part(path, '?', 1)"
_OK = "coalesce(status BETWEEN 200 AND 399, false)"

DISTINCT_REQUESTS_SQL = "SELECT DISTINCT * FROM request_log"

VISIT_COUNT_SQL = f"""
SELECT count(DISTINCT request_id) AS visits FROM request_log
WHERE {_PATH} = '/api/visits' AND status = 200
"""

VISITS_PER_POD_SQL = f"""
SELECT upstream, count(DISTINCT request_id) AS visits FROM request_log
WHERE {_PATH} = '/api/visits' AND status = 200 GROUP BY upstream
"""

OUTCOME_TALLY_SQL = f"""
SELECT {_PATH} AS path,
       count(DISTINCT request_id) FILTER (WHERE {_OK}) AS ok_requests,
       count(DISTINCT request_id) FILTER (WHERE NOT {_OK}) AS failed_requests,
       count(DISTINCT request_id) AS total_requests
FROM request_log GROUP BY 1
"""

LOAD_TEST_TALLY_SQL = f"""
SELECT count(DISTINCT request_id) FILTER (WHERE {_OK}) AS ok_requests,
       count(DISTINCT request_id) FILTER (WHERE NOT {_OK}) AS failed_requests,
       count(DISTINCT request_id) AS total_requests
FROM request_log WHERE {_PATH} = '/api/compute'
"""

DISTINCT_CLIENTS_EXACT_SQL = """
SELECT date_trunc('hour', ts) AS hour, upstream, count(DISTINCT request_id) AS requests,
       count(DISTINCT client_addr) AS clients
FROM request_log GROUP BY 1, 2
"""

ACTIVE_BACKENDS_SQL = """
SELECT make_timestamp(epoch_us(time_bucket(INTERVAL 1 MINUTE, ts))) AS minute,
       count(DISTINCT upstream) AS backends, count(DISTINCT request_id) AS requests
FROM request_log WHERE upstream IS NOT NULL GROUP BY 1
"""

LATENCY_LISTS_SQL = """
SELECT path, list(latency_ms ORDER BY latency_ms) AS latencies FROM (
  SELECT DISTINCT request_id, split_part(path, '?', 1) AS path, latency_ms FROM request_log WHERE latency_ms IS NOT NULL) r
GROUP BY path
"""
