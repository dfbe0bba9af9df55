"""Ready-to-run jobs: each reads the input tables from a folder and returns a DataFrame.

Every function takes (spark, base_dir), where base_dir holds one
`<table>.parquet` per input table. Jobs that write tables put them under a
fresh folder inside the session's checkpoint folder (spark.checkpoint.dir),
which on a cluster is shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pagewright.operators import kv as kv_ops
from pagewright.operators import publish as pub
from pagewright.operators import routing, search
from pagewright.operators import throttle
from pagewright.plans import access, build_reports, fleet, ingest, logins as login_reports, path_groups, traffic
from pagewright.session import scratch_path
from pagewright.sources import tables

# The instant used as "now": the kv insert time and the doc index footer.
AS_OF = "2026-03-16 00:00:00"
AS_OF_MINUTE = "2026-03-16 00:00"


def _req(spark, d):
    return tables.requests(spark, d)


def _files(spark, d):
    return tables.site_files(spark, d)


def _repo(spark, d):
    return tables.repo_files(spark, d)


def _logins(spark, d):
    return tables.logins(spark, d)


# --- request attribution -----------------------------------------------------------

def request_gate(spark: SparkSession, d: str) -> DataFrame:
    return routing.request_gate(_req(spark, d)).select("request_id", "site_id", "decision", "status")


def url_resolve(spark: SparkSession, d: str) -> DataFrame:
    return routing.url_resolve(_req(spark, d), _files(spark, d))


def page_traffic_report(spark: SparkSession, d: str) -> DataFrame:
    return traffic.page_traffic_report(_req(spark, d), _files(spark, d))


def site_traffic_daily(spark: SparkSession, d: str) -> DataFrame:
    return traffic.site_traffic_daily(_req(spark, d), _files(spark, d))


def top_pages(spark: SparkSession, d: str) -> DataFrame:
    return traffic.top_pages(_req(spark, d), _files(spark, d))


def top_not_found_paths(spark: SparkSession, d: str) -> DataFrame:
    return traffic.top_not_found_paths(_req(spark, d), _files(spark, d))


def heavy_path_groups(spark: SparkSession, d: str) -> DataFrame:
    return path_groups.heavy_path_groups(_req(spark, d))


def trailing_slash_misses(spark: SparkSession, d: str) -> DataFrame:
    return traffic.trailing_slash_misses(_req(spark, d), _files(spark, d))


def prefix_fallback_report(spark: SparkSession, d: str) -> DataFrame:
    return traffic.prefix_fallback_report(_req(spark, d), _files(spark, d))


def admin_exposure(spark: SparkSession, d: str) -> DataFrame:
    return traffic.admin_exposure(_req(spark, d), _files(spark, d))


def unrequested_files(spark: SparkSession, d: str) -> DataFrame:
    return traffic.unrequested_files(_req(spark, d), _files(spark, d))


def admin_redirects_daily(spark: SparkSession, d: str) -> DataFrame:
    return traffic.admin_redirects_daily(_req(spark, d))


def client_traffic(spark: SparkSession, d: str) -> DataFrame:
    return traffic.client_traffic(_req(spark, d))


def traversal_attempts(spark: SparkSession, d: str) -> DataFrame:
    return traffic.traversal_attempts(_req(spark, d))


def request_sessions(spark: SparkSession, d: str) -> DataFrame:
    return traffic.request_sessions(_req(spark, d))


def approx_distinct_clients(spark: SparkSession, d: str) -> DataFrame:
    return traffic.approx_distinct_clients(_req(spark, d))


def approx_top_paths(spark: SparkSession, d: str) -> DataFrame:
    return traffic.approx_top_paths(_req(spark, d))


def arrival_lag_profile(spark: SparkSession, d: str) -> DataFrame:
    return traffic.arrival_lag_profile(_req(spark, d), _logins(spark, d))


def request_log_ingest(spark: SparkSession, d: str) -> DataFrame:
    return ingest.request_log_ingest(spark, _req(spark, d), scratch_path(spark, "requests-clean"))


# --- logins -----------------------------------------------------------------------------

def login_log_ingest(spark: SparkSession, d: str) -> DataFrame:
    return ingest.login_log_ingest(spark, _logins(spark, d), scratch_path(spark, "logins-clean"))


def login_throttle(spark: SparkSession, d: str) -> DataFrame:
    return throttle.login_throttle(_logins(spark, d))


def login_throttle_resume(spark: SparkSession, d: str) -> DataFrame:
    """Decides the next day's log from the saved state, and saves the state after it in a new folder."""
    log, state = tables.next_logins(spark, d), tables.limiter_state(spark, d)
    throttle.next_state(log, state).write.parquet(scratch_path(spark, "limiter-state"))
    return throttle.resumed_throttle(log, state)


def throttle_final_state(spark: SparkSession, d: str) -> DataFrame:
    return throttle.throttle_final_state(_logins(spark, d))


def throttle_what_if(spark: SparkSession, d: str) -> DataFrame:
    return throttle.throttle_what_if(_logins(spark, d))


def login_outcomes_daily(spark: SparkSession, d: str) -> DataFrame:
    return login_reports.login_outcomes_daily(_logins(spark, d))


def blocked_clients(spark: SparkSession, d: str) -> DataFrame:
    return login_reports.blocked_clients(_logins(spark, d))


def cross_site_guessers(spark: SparkSession, d: str) -> DataFrame:
    return login_reports.cross_site_guessers(_logins(spark, d))


def login_abuse_model(spark: SparkSession, d: str) -> DataFrame:
    return login_reports.login_abuse_model(_logins(spark, d))


def admin_cookie_misuse(spark: SparkSession, d: str) -> DataFrame:
    return access.admin_cookie_misuse(_req(spark, d), _logins(spark, d))


def api_endpoint_usage(spark: SparkSession, d: str) -> DataFrame:
    return access.api_endpoint_usage(_repo(spark, d), _req(spark, d))


# --- publishing -----------------------------------------------------------------------------

def page_source_scan(spark: SparkSession, d: str) -> DataFrame:
    return pub.page_source_scan(_repo(spark, d))


def manifest_scan(spark: SparkSession, d: str) -> DataFrame:
    return pub.manifest_scan(_repo(spark, d))


def page_validate(spark: SparkSession, d: str) -> DataFrame:
    return pub.page_validate(pub.page_source_scan(_repo(spark, d)))


def page_context(spark: SparkSession, d: str) -> DataFrame:
    return pub.page_context(_repo(spark, d))


def marker_expand(spark: SparkSession, d: str) -> DataFrame:
    return pub.marker_expand(_repo(spark, d))


#: Sample page functions: fixed text, nothing, one that needs a config key, and one that replaces the first.
PAGE_FUNCTIONS = [
    ("badge", lambda page: "old"),
    ("toc", lambda page: None),
    ("updated", lambda page: "Part " + page["order"]),
    ("badge", lambda page: f"<b>{page['title']}</b>"),
]


def marker_renderer_functions(spark: SparkSession, d: str) -> DataFrame:
    """Page bodies with markers expanded by PAGE_FUNCTIONS; what failed is written beside them by site, folder, name and error."""
    target = scratch_path(spark, "expanded-pages")
    pub.marker_functions(_repo(spark, d), PAGE_FUNCTIONS).write.parquet(f"{target}/pages")
    pages = spark.read.parquet(f"{target}/pages")
    pub.marker_failures(pages).write.parquet(f"{target}/failures")
    return pages.select("site_id", "dir_name", "content", F.size("failures").cast("bigint").alias("n_failed"))


def site_search_index(spark: SparkSession, d: str) -> DataFrame:
    target = scratch_path(spark, "search-index")
    search.write_index(search.build_index(pub.Build(_repo(spark, d)).texts()), target)
    return search.read_index(spark, target)


def page_render(spark: SparkSession, d: str) -> DataFrame:
    return pub.page_render(_repo(spark, d))


def manifest_gaps(spark: SparkSession, d: str) -> DataFrame:
    return pub.manifest_gaps(_repo(spark, d))


def stub_render(spark: SparkSession, d: str) -> DataFrame:
    return pub.stub_render(_repo(spark, d))


def site_overlay(spark: SparkSession, d: str) -> DataFrame:
    return pub.Build(_repo(spark, d)).overlay().select("site_id", "path", "kind", "source", "body")


def build_report(spark: SparkSession, d: str) -> DataFrame:
    return pub.Build(_repo(spark, d)).report()


def site_build(spark: SparkSession, d: str) -> DataFrame:
    return build_reports.site_build(spark, _repo(spark, d), scratch_path(spark, "site-build"))


def site_publish(spark: SparkSession, d: str) -> DataFrame:
    return build_reports.site_publish(spark, _repo(spark, d), scratch_path(spark, "site-publish"))


def config_key_census(spark: SparkSession, d: str) -> DataFrame:
    return build_reports.config_key_census(_repo(spark, d))


def manifest_duplicate_slugs(spark: SparkSession, d: str) -> DataFrame:
    return build_reports.manifest_duplicate_slugs(_repo(spark, d))


def marker_census(spark: SparkSession, d: str) -> DataFrame:
    return build_reports.marker_census(_repo(spark, d))


def unresolved_placeholders(spark: SparkSession, d: str) -> DataFrame:
    return build_reports.unresolved_placeholders(_repo(spark, d))


def site_path_collisions(spark: SparkSession, d: str) -> DataFrame:
    return build_reports.site_path_collisions(_repo(spark, d))


def stub_coverage(spark: SparkSession, d: str) -> DataFrame:
    return build_reports.stub_coverage(_repo(spark, d))


def site_snapshot_diff(spark: SparkSession, d: str) -> DataFrame:
    return build_reports.site_snapshot_diff(_repo(spark, d), _files(spark, d))


def page_size_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return build_reports.page_size_quantiles(_repo(spark, d))


def page_link_extract(spark: SparkSession, d: str) -> DataFrame:
    return build_reports.page_link_extract(_repo(spark, d))


def broken_page_links(spark: SparkSession, d: str) -> DataFrame:
    return build_reports.broken_page_links(_repo(spark, d))


def orphan_pages(spark: SparkSession, d: str) -> DataFrame:
    return build_reports.orphan_pages(_repo(spark, d))


def build_and_resolve(spark: SparkSession, d: str) -> DataFrame:
    return build_reports.build_and_resolve(_repo(spark, d), _req(spark, d))


# --- docs -------------------------------------------------------------------------------------


# --- key-value store -----------------------------------------------------------------------------

def kv_load(spark: SparkSession, d: str) -> DataFrame:
    return kv_ops.kv_load(tables.kv_batches(spark, d), scratch_path(spark, "kv"), AS_OF)


def kv_table_state(spark: SparkSession, d: str) -> DataFrame:
    target = scratch_path(spark, "kv")
    kv_ops.kv_load(tables.kv_batches(spark, d), target, AS_OF)
    return kv_ops.read_table(spark, target)


def kv_lookup(spark: SparkSession, d: str) -> DataFrame:
    target = scratch_path(spark, "kv")
    kv_ops.kv_load(tables.kv_batches(spark, d), target, AS_OF)
    return kv_ops.kv_lookup(tables.kv_probes(spark, d), kv_ops.read_table(spark, target))


def not_found_suggestions(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.fuzzy import not_found_suggestions as suggest

    return suggest(_req(spark, d), _files(spark, d))


def traffic_forecast(spark: SparkSession, d: str) -> DataFrame:
    return traffic.traffic_forecast(_req(spark, d))



def site_health_summary(spark: SparkSession, d: str) -> DataFrame:
    return fleet.site_health_summary(_repo(spark, d), _req(spark, d), _files(spark, d), _logins(spark, d))
