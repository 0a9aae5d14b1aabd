"""Named reports over a folder of landed tables.

Each function takes a session and the folder holding the tables
(``access_log.parquet``, ``geo_lines.parquet``, ...; see
:class:`loglens.tables.TableFolder`) and returns a DataFrame.  They are the
entry points a scheduler or notebook calls.  Those that run a job also write
its files, to ``output`` or else to a new folder under the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.columns import safe_ratio
from loglens.operators import actions, approx, bitmaps, cleaning, geo, graph, journeys, overlap, paths, quality, referers, retention, templates, traffic, visits
from loglens.operators.joins import DEFAULT_BROADCAST_ROWS
from loglens.plans import jobs, state
from loglens.plans.backfill import backfill_clean
from loglens.plans.nightly import nightly_job
from loglens.plans.repairs import repair_referer_counts_job
from loglens.plans.sharing import share_access_log_job
from loglens.session import saved_table, scratch_folder
from loglens.sources.access import parse_clean_access, parse_raw_access
from loglens.sources.actions import parse_action_log
from loglens.sources.geo import geo_table
from loglens.sources.saved import parse_referer_counts, parse_visitor_days
from loglens.sources.writers import render_clean_lines
from loglens.tables import TableFolder

# ---------------------------------------------------------------- shared inputs


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw access lines of at least ten fields, with the day of their file."""
    return cleaning.kept_access_lines(TableFolder(spark, tables_dir).lines("access_log"))


def _geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_table(TableFolder(spark, tables_dir).lines("geo_lines"))


def _geo_bound(spark: SparkSession, tables_dir: str) -> int:
    """Rows of the location table are at most its lines (a footer-only count)."""
    return TableFolder(spark, tables_dir).lines("geo_lines").count()


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_records(_kept(spark, tables_dir), _geo(spark, tables_dir), _geo_bound(spark, tables_dir))


def _output(spark: SparkSession, output: str | None) -> str:
    """Where a job writes: the caller's folder, or a new one under the checkpoint folder."""
    return output or scratch_folder(spark, "output")


def _clean_without_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records for reports that never look at province or city."""
    kept = _kept(spark, tables_dir).withColumn("province", F.lit(None).cast("string")).withColumn(
        "city", F.lit(None).cast("string")
    )
    return cleaning.clean_records(kept, None)


def _clean_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_clean_access(TableFolder(spark, tables_dir).lines("clean_log"))


def _visitor_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.visitor_days(_kept(spark, tables_dir))


# ---------------------------------------------------------------- sources


def read_raw_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw access row split into ten text fields plus its field count."""
    return parse_raw_access(TableFolder(spark, tables_dir).lines("access_log"))


def read_clean_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved 12-field clean lines as typed records, day from the folder."""
    return _clean_log(spark, tables_dir)


def read_geo_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact-IP location table, last line per ip winning."""
    return _geo(spark, tables_dir)


def read_referer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved referer count lines, one row per line, not summed."""
    return parse_referer_counts(TableFolder(spark, tables_dir).lines("referer_count_lines"))


def read_visitor_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved visitor day-set lines with decoded date lists."""
    return parse_visitor_days(TableFolder(spark, tables_dir).lines("visitor_day_lines"))


# ---------------------------------------------------------------- cleaning


def clean_access_logs(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Clean the raw access lines with exact-IP place and browser, and write them per day to ``output``."""
    t = TableFolder(spark, tables_dir)
    return jobs.clean_job(spark, t.path("access_log"), t.path("geo_lines"), _output(spark, output))


def clean_access_logs_by_range(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The cleaning job with place from the IP range table."""
    t = TableFolder(spark, tables_dir)
    return jobs.clean_job(spark, t.path("access_log"), t.path("ip_ranges"), _output(spark, output), by_range=True)


def write_clean_access(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write clean records as 12-field tab text per day; returns the lines written."""
    lines = render_clean_lines(_clean(spark, tables_dir)).select("log_date", "line")
    jobs.write_text_by_day(spark, lines, _output(spark, output))
    return lines


def land_daily_partitions(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Land clean records as a table with one partition per local day of their own timestamp."""
    return jobs.land_daily_partitions_job(spark, _clean(spark, tables_dir), _output(spark, output))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the access lines that cleaning drops, with the reason, per day."""
    return jobs.quarantine_job(spark, TableFolder(spark, tables_dir).path("access_log"), _output(spark, output))


def share_access_log(spark: SparkSession, tables_dir: str, output: str | None = None, key: bytes | None = None) -> DataFrame:
    """Write a copy of the log for outside analysts, with stand-ins for devices, accounts and addresses."""
    return share_access_log_job(spark, TableFolder(spark, tables_dir).path("access_log"), _output(spark, output), key)


def dedupe_access_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write one row per file position of the access log, with its copy count."""
    return jobs.dedupe_job(spark, TableFolder(spark, tables_dir).path("access_log"), _output(spark, output))


# ---------------------------------------------------------------- location


def geo_range_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct logged address with its range location."""
    t = TableFolder(spark, tables_dir)
    ips = _kept(spark, tables_dir).select("ip").distinct()
    return geo.attach_range(ips, t.table("ip_ranges")).select("ip", "ip_number", "end_ip", "location")


def geo_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, kept lines placed by the exact-IP table, the range table, both, neither."""
    t = TableFolder(spark, tables_dir)
    kept = _kept(spark, tables_dir).select("log_date", "ip")
    exact_keys = _geo(spark, tables_dir).select("ip", F.lit(True).alias("_exact"))
    # The location table has at most one row per location line.
    keys = F.broadcast(exact_keys) if _geo_bound(spark, tables_dir) <= DEFAULT_BROADCAST_ROWS else exact_keys
    both = geo.attach_range(kept.join(keys, "ip", "left"), t.table("ip_ranges"))
    e = F.col("_exact").isNotNull()
    r = F.col("location").isNotNull()
    return both.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("kept_lines"),
        F.count_if(e).alias("exact_matched"),
        F.count_if(r).alias("range_matched"),
        F.count_if(e & r).alias("both_matched"),
        F.count_if(~e & ~r).alias("none_matched"),
    )


def province_city_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, visitors and devices per province and city (exact-IP place)."""
    kept = cleaning.enrich_geo(_kept(spark, tables_dir), _geo(spark, tables_dir), geo_rows_bound=_geo_bound(spark, tables_dir))
    return traffic.province_city_traffic(kept)


# ---------------------------------------------------------------- referers


def referer_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per exact referer over usable raw access lines."""
    return referers.referer_counts(_kept(spark, tables_dir))


def referer_count_stage(
    spark: SparkSession, tables_dir: str, folders: list[str] | None = None, output: str | None = None
) -> DataFrame:
    """Count hits per exact referer over the clean log files of ``folders`` and save the counts."""
    return jobs.referer_count_job(spark, TableFolder(spark, tables_dir).path("clean_log"), _output(spark, output), folders=folders)


def top_referer_job(spark: SparkSession, tables_dir: str, n: int = 10, output: str | None = None, legacy: bool = False) -> DataFrame:
    """Save all referer counts of the clean log files, and the ``n`` referers with most hits."""
    out = _output(spark, output)
    clean = TableFolder(spark, tables_dir).path("clean_log")
    return jobs.top_referer_job(spark, clean, os.path.join(out, "counts"), os.path.join(out, "top"), n, legacy)


def top_referer_job_legacy(spark: SparkSession, tables_dir: str, n: int = 10, output: str | None = None) -> DataFrame:
    """The legacy referer ranking: counts compared as text, one referer per count."""
    return top_referer_job(spark, tables_dir, n, output, legacy=True)


def referer_top_stage(spark: SparkSession, tables_dir: str, n: int = 10, output: str | None = None) -> DataFrame:
    """Save the top ``n`` saved count lines in rank order, each line its own candidate."""
    return jobs.referer_top_job(spark, TableFolder(spark, tables_dir).path("referer_count_lines"), _output(spark, output), n, fmt="parquet")


def merge_referer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved daily referer counts combined into one total per referer."""
    from loglens.functions.text import folder_date

    counts = read_referer_counts(spark, tables_dir).filter(F.col("hits").isNotNull())
    return counts.groupBy("http_referer").agg(
        F.sum("hits").alias("hits"),
        F.count_distinct("path").alias("files"),
        F.min(folder_date("path")).alias("first_day"),
        F.max(folder_date("path")).alias("last_day"),
    )


def top_referers_by_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per day, the ``n`` referers with most hits, ranked without gaps."""
    return traffic.top_by_day(_kept(spark, tables_dir), "http_referer", n)


def top_request_targets(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most requested targets."""
    return traffic.top_targets(_clean_without_place(spark, tables_dir), n)


def referer_target_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per (referer, requested target) pair."""
    return traffic.referer_target_transitions(_clean_without_place(spark, tables_dir))


# ---------------------------------------------------------------- agents


def agent_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct user agent with its platform type, series and version."""
    return traffic.distinct_agent_fields(_kept(spark, tables_dir)).select(
        "user_agent", "platform_type", "platform_series", "platform_version"
    )


def user_agent_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct user agent with its five parsed fields."""
    return traffic.distinct_agent_fields(_kept(spark, tables_dir))


def unrecognised_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents the platform rules miss, with hits and visitors."""
    return traffic.unrecognised_agents(_kept(spark, tables_dir))


def browser_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and browser: hits, visitors and share of the day's hits."""
    return traffic.browser_share_by_day(_clean_without_place(spark, tables_dir))


def platform_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and platform: hits and visitors."""
    return traffic.platform_share_by_day(_kept(spark, tables_dir))


# ---------------------------------------------------------------- traffic


def daily_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and app: hits, visitors, devices, accounts, error hits."""
    return traffic.daily_traffic_summary(_clean_without_place(spark, tables_dir))


def status_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per day and cleaned status."""
    return traffic.status_counts_by_day(_clean_without_place(spark, tables_dir))


def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic by app and local hour of the line timestamps."""
    return traffic.hourly_traffic_profile(_clean_without_place(spark, tables_dir))


def error_rate_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target: hits, client and server errors, unknown statuses, error rate."""
    return traffic.error_rate_by_target(_clean_without_place(spark, tables_dir))


def account_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged account: devices, addresses, hits, first and last day."""
    return traffic.account_devices(_kept(spark, tables_dir))


def shared_address_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses used by two or more devices."""
    return traffic.shared_address_devices(_kept(spark, tables_dir))


# ---------------------------------------------------------------- quality


def field_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: lines, short and kept lines, and defaulted fields."""
    t = TableFolder(spark, tables_dir)
    return quality.field_quality_report(t.lines("access_log"), _geo(spark, tables_dir), _geo_bound(spark, tables_dir))


def late_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines filed under a different day than their timestamp, by lag."""
    return quality.late_lines(_clean_without_place(spark, tables_dir))


def duplicate_sends_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines equal to the previous line of the same file."""
    return quality.duplicate_sends(TableFolder(spark, tables_dir).lines("access_log"))


# ---------------------------------------------------------------- visitors and retention


def daily_active_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visitors per log day."""
    return retention.daily_active_visitors(_kept(spark, tables_dir))


def next_day_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors per day, those back the next day, and the rate."""
    return retention.next_day_retention(_visitor_days(spark, tables_dir))


def n_day_retention(spark: SparkSession, tables_dir: str, k: int = 7) -> DataFrame:
    """Share of each day's visitors active again exactly ``k`` days later."""
    if k <= 0:
        raise ValueError("k must be a positive number of days")
    days = saved_table(_visitor_days(spark, tables_dir), "visitor-days")
    last_day = days.select(F.max(F.array_max("active_dates"))).scalar()
    return retention.n_day_later_retention(days, k, last_day)


def two_day_retention(
    spark: SparkSession, tables_dir: str, day1: dt.date | None = None, day2: dt.date | None = None
) -> DataFrame:
    """Visitors on two days (by default the two earliest) and on both."""
    return retention.two_day_retention(saved_table(_visitor_days(spark, tables_dir), "visitor-days"), day1, day2)


def retention_cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors by first day, counted on each later day offset."""
    return retention.cohort_matrix(_visitor_days(spark, tables_dir))


def new_vs_returning_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's visitors split into first-time and returning."""
    return retention.new_vs_returning(_visitor_days(spark, tables_dir))


def visitor_activity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors by number of active days."""
    return retention.activity_histogram(_visitor_days(spark, tables_dir))


def rolling_7day_active_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: daily visitors and distinct visitors of the last seven days."""
    return retention.rolling_active_visitors(_visitor_days(spark, tables_dir), 7)


def next_day_retention_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day retention per day and the app used on the first day."""
    return retention.next_day_retention_by_app(_kept(spark, tables_dir))


def account_next_day_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day retention per logged account."""
    days = retention.account_days(_kept(spark, tables_dir))
    out = retention.next_day_retention(days)
    return out.withColumnRenamed("visitors", "accounts").select(
        "log_date", "accounts", "retained", safe_ratio("retained", "accounts").alias("retention_rate")
    )


def lapsed_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors not seen during the last seven days of the input."""
    return retention.lapsed_visitors(_kept(spark, tables_dir), 7)


def visitor_days_stage(
    spark: SparkSession, tables_dir: str, folders: list[str] | None = None, output: str | None = None
) -> DataFrame:
    """Save each visitor's distinct active days from the clean log files of ``folders``."""
    return jobs.visitor_days_job(spark, TableFolder(spark, tables_dir).path("clean_log"), _output(spark, output), folders=folders)


def retention_job(spark: SparkSession, tables_dir: str, folders: list[str] | None = None, output: str | None = None) -> DataFrame:
    """Save visitor day sets of clean log files, then the day and day-pair visitor report."""
    out = _output(spark, output)
    clean = TableFolder(spark, tables_dir).path("clean_log")
    return jobs.retention_job(spark, clean, os.path.join(out, "days"), os.path.join(out, "report"), folders=folders)


def retention_counts_stage(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Save the day and day-pair report of saved day-set lines, one visitor record per line."""
    return jobs.retention_counts_job(spark, TableFolder(spark, tables_dir).path("visitor_day_lines"), _output(spark, output), fmt="parquet")


def merge_visitor_day_sets(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Merge overlapping saved day-set runs into one day set per visitor and save it."""
    return jobs.merge_day_sets_job(spark, TableFolder(spark, tables_dir).path("visitor_day_lines"), _output(spark, output), fmt="parquet")


def top_referers_from_raw(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` referers with most hits over usable raw access lines."""
    return referers.top_referers(referers.referer_counts(_kept(spark, tables_dir)), n)


def retained_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors of the clean logs seen on exactly two days, per pair of days."""
    return retention.retained_visitors(retention.visitor_days(_clean_log(spark, tables_dir)))


def weekly_visitor_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, staying, returning and lost visitors per week, over the clean and the raw logs together."""
    both = retention.visitor_days(_clean_log(spark, tables_dir)).unionByName(_visitor_days(spark, tables_dir))
    return retention.weekly_growth(both)


def visitor_day_bitmaps(
    spark: SparkSession, tables_dir: str, gaps: tuple[int, ...] = (1, 7, 14), state_root: str | None = None
) -> DataFrame:
    """Retention after each of several gaps, from visitor days that are stored as bits and brought up to date first."""
    stored = state.update_day_bitmaps(spark, _output(spark, state_root), _kept(spark, tables_dir))
    reports = [bitmaps.retention_after(stored, k).select(F.lit(k).alias("gap_days"), "*") for k in gaps]
    return reduce(DataFrame.unionByName, reports)


def visitor_overlap_estimates(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Save a small sketch of each log day's visitors, and estimate from these what any two days have in common."""
    folder = _output(spark, output)
    overlap.save_visitor_sketches(_kept(spark, tables_dir), folder)
    return overlap.visitor_overlap(spark, folder)


def rising_referers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referers with the day since when their share of the traffic has changed most, and whether it jumped."""
    return referers.rising_referers(_kept(spark, tables_dir))


def repair_referer_counts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Saved daily referer counts that the raw log contradicts; ``output`` gets a copy with these days counted anew."""
    t = TableFolder(spark, tables_dir)
    return repair_referer_counts_job(spark, t.path("access_log"), t.path("referer_count_lines"), _output(spark, output))


def request_templates(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Hits per kind of page, with ids and other changing values as ``*``."""
    return templates.request_templates(_clean_without_place(spark, tables_dir), n)


def frequent_page_paths(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """Click paths that at least one in ``k`` visits holds."""
    return paths.frequent_page_paths(_clean_without_place(spark, tables_dir), k)


# ---------------------------------------------------------------- user actions


def read_action_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User action head and tail lines with decoded JSON parameters."""
    return parse_action_log(TableFolder(spark, tables_dir).lines("action_log"))


def action_totals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and action type: started actions, users, coins and money."""
    return actions.action_totals_by_day(read_action_log(spark, tables_dir))


def match_action_head_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each action's start and completion paired by action id."""
    return actions.match_head_tail(read_action_log(spark, tables_dir)).drop("head_day", "head")


def action_completion_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per head day and action type: finished well, failed or never finished."""
    return actions.completion_by_type(actions.match_head_tail(read_action_log(spark, tables_dir)))


def items_liked_together(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For every liked item, the others most often liked by the same accounts."""
    return journeys.items_liked_together(read_action_log(spark, tables_dir), n)


def page_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors who get from the cart to a paid order within a day, page by page."""
    return journeys.page_funnel(_clean_without_place(spark, tables_dir))


def visit_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = visits.VISIT_GAP_MS) -> DataFrame:
    """Each visitor's visits: where they came from, began and ended."""
    return visits.visit_sessions(_clean_without_place(spark, tables_dir), gap_ms)


def revenue_by_entry_referer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, paying visits, top-ups and money per referer that brought the visit."""
    matched = actions.match_head_tail(read_action_log(spark, tables_dir))
    return visits.revenue_by_entry_referer(visit_sessions(spark, tables_dir), matched)


# ---------------------------------------------------------------- state and backfill


def upsert_visitor_days(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Bring stored day sets up to date with the clean log files; merged saved runs start an empty state."""
    t, root = TableFolder(spark, tables_dir), _output(spark, state_root)
    if state.read_state(spark, root) is None:
        state.seed_visitor_days(spark, root, t.path("visitor_day_lines"), fmt="parquet")
    return state.upsert_visitor_days_job(spark, root, t.path("clean_log"))


def merge_geo_updates(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Bring the stored exact-IP table up to date with the dated update files."""
    return state.geo_updates_job(spark, _output(spark, state_root), TableFolder(spark, tables_dir).path("geo_lines"))


def resume_clean_backfill(
    spark: SparkSession, tables_dir: str, first_day: dt.date | None = None, last_day: dt.date | None = None, output: str | None = None
) -> DataFrame:
    """Clean the log days from ``first_day`` to ``last_day`` one at a time into a resumable output."""
    t = TableFolder(spark, tables_dir)
    out = backfill_clean(spark, t.path("access_log"), t.path("geo_lines"), _output(spark, output), first_day, last_day)
    return out if out is not None else _clean(spark, tables_dir).limit(0)


def daily_site_reports(spark: SparkSession, tables_dir: str, n: int = 10, output: str | None = None) -> DataFrame:
    """The nightly run over all raw log files: clean days, referers, visitors and retention, published together."""
    t = TableFolder(spark, tables_dir)
    return nightly_job(spark, t.path("access_log"), t.path("geo_lines"), _output(spark, output), n)


# ---------------------------------------------------------------- estimates


def approx_daily_active_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per log day (HyperLogLog++, 1% standard error)."""
    return approx.approx_daily_visitors(_kept(spark, tables_dir))


def approx_distinct_addresses_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client addresses per log day."""
    return approx.approx_daily_addresses(_kept(spark, tables_dir))


def approx_heavy_referers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referers carrying at least 1% of all hits, found with bounded memory per task."""
    return approx.approx_heavy_referers(_kept(spark, tables_dir), 0.01)


def approx_visitor_hits_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: visitors and approximate median, p90 and p99 of hits per visitor."""
    return approx.visitor_hits_quantiles(_kept(spark, tables_dir))


# ---------------------------------------------------------------- graphs


def visitor_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices linked transitively through shared logged accounts."""
    return graph.identity_groups(_kept(spark, tables_dir))


def page_rank_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of pages over observed referer-to-target moves."""
    return graph.page_rank(graph.page_links(_clean_without_place(spark, tables_dir)))


# ---------------------------------------------------------------- learned scores

# Training and scoring periods of the next-day return model.
RETURN_TRAIN_UNTIL = dt.date(2024, 3, 20)
RETURN_SCORE_FROM = dt.date(2024, 3, 21)
RETURN_SCORE_UNTIL = dt.date(2024, 3, 27)


def bot_device_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automated-traffic score of every device, learned from reviewed devices.

    The fitted model and its cross-validated AUC are saved in a new folder
    under the session's checkpoint folder.
    """
    from loglens.operators.models import train_bot_classifier
    from loglens.session import scratch_folder

    labels = TableFolder(spark, tables_dir).table("device_labels")
    scores, _ = train_bot_classifier(_kept(spark, tables_dir), labels, scratch_folder(spark, "bot-model"))
    return scores


def next_day_return_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that a visitor active on a scored day comes back the next day."""
    from loglens.operators.models import train_return_model
    from loglens.session import scratch_folder

    scores, _ = train_return_model(
        _kept(spark, tables_dir),
        RETURN_TRAIN_UNTIL,
        RETURN_SCORE_FROM,
        RETURN_SCORE_UNTIL,
        scratch_folder(spark, "return-model"),
    )
    return scores
