"""Traffic reports over clean records (hits, visitors, statuses, places, agents).

All are grouped aggregations with partial aggregation before the shuffle;
distinct counts are planned by Spark as a distinct on (group, value) and a
count, so a hot group only costs its distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import safe_ratio
from loglens.functions.text import address_part
from loglens.functions.useragent import browser_struct, platform_struct
from loglens.operators.referers import top_n_per_group
from loglens.schemas import LOG_ZONE, zone_offset_ms

NO_REQUEST = " "


def _hits() -> F.Column:
    return F.count(F.lit(1)).alias("hits")


def _visitors() -> F.Column:
    return F.count_distinct("mid", "user_id").alias("visitors")


MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# The timestamp type counts microseconds and the date type days, in 64 and 32
# bits; later times have no value of these types.
MAX_INSTANT_MS = (1 << 63) // 1000 - 1
MAX_DATE_MS = ((1 << 31) - 2) * MS_PER_DAY


def event_instant(ms_col: str = "timestamp_ms") -> F.Column:
    """The instant of epoch milliseconds; NULL outside the range of the timestamp type."""
    ms = F.col(ms_col)
    return F.when(ms.between(-MAX_INSTANT_MS, MAX_INSTANT_MS), F.timestamp_millis(ms))


def event_date(ms_col: str = "timestamp_ms", zone: str = LOG_ZONE) -> F.Column:
    """Calendar date of epoch milliseconds in a fixed-offset zone.

    Computed in whole numbers (days since the epoch of the shifted time), so
    it does not depend on the session time zone.  NULL outside the range of
    the date type.
    """
    local = f"(`{ms_col}` + {zone_offset_ms(zone)})"
    days = F.expr(f"({local} - pmod({local}, {MS_PER_DAY})) div {MS_PER_DAY}").cast("int")
    return F.when(F.col(ms_col).between(-MAX_DATE_MS, MAX_DATE_MS), F.date_from_unix_date(days))


def event_hour(ms_col: str = "timestamp_ms", zone: str = LOG_ZONE) -> F.Column:
    """Hour 0 to 23 of epoch milliseconds in a fixed-offset zone, for any number."""
    of_day = F.pmod(F.pmod(F.col(ms_col), F.lit(MS_PER_DAY)) + F.lit(zone_offset_ms(zone)), F.lit(MS_PER_DAY))
    return F.floor(of_day / F.lit(MS_PER_HOUR)).cast("int")


def day_start_instant(day: F.Column, zone: str = LOG_ZONE) -> F.Column:
    """The instant at which a local calendar day starts in a fixed-offset zone."""
    start_ms = F.unix_date(day).cast("bigint") * F.lit(MS_PER_DAY) - F.lit(zone_offset_ms(zone))
    return F.timestamp_millis(start_ms)


def distinct_agent_fields(kept: DataFrame) -> DataFrame:
    """Every distinct user agent with its five parsed fields.

    The distinct runs first, so the rule chain is evaluated once per agent.
    """
    agents = kept.select("user_agent").distinct()
    return agents.select(
        "user_agent",
        platform_struct("user_agent").alias("p"),
        browser_struct("user_agent").alias("b"),
    ).select("user_agent", "p.*", "b.*")


def unrecognised_agents(kept: DataFrame) -> DataFrame:
    """Agents with no platform, with their hits and distinct visitors."""
    unknown = kept.filter(platform_struct("user_agent").getField("platform_type").isNull())
    return unknown.groupBy("user_agent").agg(_hits(), _visitors())


def top_by_day(df: DataFrame, key: str, n: int) -> DataFrame:
    """Per day, the ``n`` values of ``key`` with most lines, ranked 1..n."""
    counts = df.groupBy("log_date", key).agg(_hits())
    ranked = top_n_per_group(counts, ["log_date"], [F.desc("hits"), F.asc(key)], n, salt_col=key)
    return ranked.select("log_date", "rank", key, "hits")


def top_targets(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most requested targets (query string included)."""
    counts = clean.filter(F.col("http_request") != NO_REQUEST).groupBy("http_request").agg(_hits())
    return counts.orderBy(F.desc("hits"), F.asc("http_request")).limit(max(n, 0))


def _per_visitor(df: DataFrame, keys: list, **sums: F.Column) -> DataFrame:
    """Pre-aggregate lines to one row per group key and visitor.

    Reports with several distinct counts make Spark expand every input row
    once per distinct aggregate; counting per visitor first (with partial
    aggregation) leaves that expansion to the much smaller visitor table.
    """
    aggs = [F.count(F.lit(1)).alias("hits")] + [F.count_if(c).alias(n) for n, c in sums.items()]
    return df.groupBy(*keys, "mid", "user_id").agg(*aggs)


def daily_traffic_summary(clean: DataFrame) -> DataFrame:
    """Per day and app: hits, visitors, devices, accounts and error hits."""
    per = _per_visitor(clean, ["log_date", "app_id"], error_hits=F.col("status").between(400, 599))
    return per.groupBy("log_date", "app_id").agg(
        F.sum("hits").alias("hits"),
        F.count(F.lit(1)).alias("visitors"),
        F.count_distinct("mid").alias("devices"),
        F.count_distinct(F.when(F.col("user_id") != "0", F.col("user_id"))).alias("accounts"),
        F.sum("error_hits").alias("error_hits"),
    )


def status_counts_by_day(clean: DataFrame) -> DataFrame:
    return clean.groupBy("log_date", "status").agg(_hits())


def referer_target_transitions(clean: DataFrame) -> DataFrame:
    return clean.groupBy("http_referer", "http_request").agg(_hits())


def browser_share_by_day(clean: DataFrame) -> DataFrame:
    """Per day and browser: hits, visitors, and the share of the day's hits.

    The day total comes from a window over the aggregated table, which has
    one row per browser and version of the day.
    """
    from pyspark.sql import Window

    agg = clean.groupBy("log_date", "browser_type", "browser_version").agg(_hits(), _visitors())
    day_total = F.sum("hits").over(Window.partitionBy("log_date"))
    return agg.withColumn("hit_share", safe_ratio(F.col("hits"), day_total))


def platform_share_by_day(kept: DataFrame) -> DataFrame:
    p = platform_struct("user_agent")
    return kept.groupBy(
        "log_date", p.getField("platform_type").alias("platform_type"), p.getField("platform_series").alias("platform_series")
    ).agg(_hits(), _visitors())


def province_city_traffic(clean: DataFrame) -> DataFrame:
    per = _per_visitor(clean, ["province", "city"])
    return per.groupBy("province", "city").agg(
        F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("visitors"), F.count_distinct("mid").alias("devices")
    )


def hourly_traffic_profile(clean: DataFrame) -> DataFrame:
    """Per app and local hour: hits, days with hits, and hits per such day."""
    timed = clean.filter(F.col("timestamp_ms") >= 0).select(
        "app_id", event_hour().cast("int").alias("hour"), event_date().alias("event_date")
    )
    agg = timed.groupBy("app_id", "hour").agg(_hits(), F.count_distinct("event_date").alias("days"))
    return agg.withColumn("avg_hits_per_day", safe_ratio("hits", "days"))


def error_rate_by_target(clean: DataFrame) -> DataFrame:
    agg = clean.filter(F.col("http_request") != NO_REQUEST).groupBy("http_request").agg(
        _hits(),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.count_if(F.col("status") == -1).alias("unknown_status"),
    )
    return agg.withColumn("error_rate", safe_ratio(F.col("client_errors") + F.col("server_errors"), "hits"))


def account_devices(kept: DataFrame) -> DataFrame:
    """Per logged account: devices, addresses, hits, first and last day.

    Lines are first reduced to one row per account, device and address.
    """
    per = kept.filter(F.col("user_id") != "0").groupBy("user_id", "mid", "ip").agg(
        F.count(F.lit(1)).alias("hits"), F.min("log_date").alias("first_date"), F.max("log_date").alias("last_date")
    )
    return per.groupBy("user_id").agg(
        F.count_distinct("mid").alias("devices"),
        F.count_distinct("ip").alias("addresses"),
        F.sum("hits").alias("hits"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def shared_address_devices(kept: DataFrame) -> DataFrame:
    """Addresses (port removed) used by two or more devices."""
    per = _per_visitor(kept.withColumn("address", address_part("ip")), ["address"])
    agg = per.groupBy(F.col("address").alias("ip")).agg(
        F.count_distinct("mid").alias("devices"),
        F.count_distinct(F.when(F.col("user_id") != "0", F.col("user_id"))).alias("accounts"),
        F.sum("hits").alias("hits"),
    )
    return agg.filter(F.col("devices") >= 2)
