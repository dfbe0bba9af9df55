"""Reference SQL for the queries whose result DuckDB can state directly.

Each statement lives beside its query's code and runs over the input
tables registered as views under their own names; the tests compare these
results with the Spark jobs.
"""

from __future__ import annotations
from pagewright.operators.publish import PAGE_SOURCE_SCAN_SQL
from pagewright.operators.routing import REQUEST_GATE_SQL
from pagewright.operators.throttle import LOGIN_THROTTLE_SQL
from pagewright.plans.ingest import LOGIN_LOG_INGEST_SQL, REQUEST_LOG_INGEST_SQL
from pagewright.plans.logins import BLOCKED_CLIENTS_SQL, CROSS_SITE_GUESSERS_SQL, LOGIN_OUTCOMES_DAILY_SQL
from pagewright.plans.traffic import ADMIN_REDIRECTS_DAILY_SQL, ARRIVAL_LAG_PROFILE_SQL, CLIENT_TRAFFIC_SQL

ORACLE_SQL: dict[str, str] = {
    "request_gate": REQUEST_GATE_SQL,
    "admin_redirects_daily": ADMIN_REDIRECTS_DAILY_SQL,
    "arrival_lag_profile": ARRIVAL_LAG_PROFILE_SQL,
    "client_traffic": CLIENT_TRAFFIC_SQL,
    "login_throttle": LOGIN_THROTTLE_SQL,
    "request_log_ingest": REQUEST_LOG_INGEST_SQL,
    "login_log_ingest": LOGIN_LOG_INGEST_SQL,
    "login_outcomes_daily": LOGIN_OUTCOMES_DAILY_SQL,
    "blocked_clients": BLOCKED_CLIENTS_SQL,
    "cross_site_guessers": CROSS_SITE_GUESSERS_SQL,
    "page_source_scan": PAGE_SOURCE_SCAN_SQL,
}
