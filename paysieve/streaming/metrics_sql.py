"""DuckDB SQL for the expected output of the ``metrics`` streams after all calls are processed."""

from paysieve.plans.service_sql import CALLS, ENDPOINT_TOTALS

RUNNING_METRICS = ENDPOINT_TOTALS

HOURLY_TRAFFIC = f"""
SELECT date_trunc('hour', finished_at) AS hour_start, route, count(*) AS n_calls,
    count(*) FILTER (latency > 1) AS n_slow, avg(latency) AS mean_latency, max(latency) AS max_latency
FROM {CALLS} GROUP BY ALL
"""
