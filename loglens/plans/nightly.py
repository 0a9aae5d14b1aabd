"""The nightly run: from raw log files to everything that is reported about a day.

One run cleans some days, counts their referers and visitors, ranks the
referers and works out retention.  Everything it writes goes to a folder of
its own, and one marker, created last, publishes all of it together::

    <root>/runs/<run>/clean/access/yyyy/MM/dd/      12-field tab text, with place
    <root>/runs/<run>/dropped/access/yyyy/MM/dd/    file, position, reason, line
    <root>/runs/<run>/referers/yyyy-MM-dd/          referer, hits: all of them, sorted
    <root>/runs/<run>/visitors/yyyy-MM-dd/          device, account, [day]
    <root>/runs/<run>/figures/                      one row per published day
    <root>/runs/<run>/ranking, retention            the same as text reports
    <root>/_published/000001                        which run holds each day

Readers follow the newest marker, so a run that stops at any point shows
nothing, and a day that is run again is replaced as a whole.  Retention of a
day needs the visitors of the next one; it is worked out again, from the saved
visitors, whenever that one changes.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import storage
from loglens.operators import cleaning, quality, retention
from loglens.operators.referers import top_n_per_group
from loglens.session import saved_table
from loglens.sources.access import parse_clean_access
from loglens.sources.geo import geo_table
from loglens.sources.lines import expand_inputs, read_lines
from loglens.sources.saved import parse_visitor_days
from loglens.sources.writers import render_clean_lines, tab_line, write_single_report

PUBLISHED, RUNS = "_published", "runs"

FIGURES = (
    "log_date date, clean_lines bigint, dropped_lines bigint, visitors bigint, retained bigint, "
    "top array<struct<http_referer: string, hits: bigint>>"
)


class NightlyOutput:
    """The published days under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _markers(self) -> list[str]:
        return [n for n in storage.list_names(self.spark, os.path.join(self.root, PUBLISHED)) if n.isdigit()]

    def days(self) -> dict[dt.date, str]:
        """Every published day and the folder of the run that holds it."""
        return {dt.date.fromisoformat(day): os.path.join(self.root, RUNS, run) for day, run in self._published() if day}

    def _published(self) -> list[tuple[str, str]]:
        markers = self._markers()
        if not markers:
            return []
        text = storage.read_small_text(self.spark, os.path.join(self.root, PUBLISHED, max(markers, key=int)))
        return [tuple(line.split("\t")) for line in text.split("\n")]

    def figures(self) -> DataFrame:
        """One row per published day, as the newest run left it."""
        runs = [run for day, run in self._published() if not day]
        if not runs:
            return self.spark.createDataFrame([], FIGURES)
        return self.spark.read.schema(FIGURES).parquet(os.path.join(self.root, RUNS, runs[0], "figures"))

    def day_folders(self, output: str, days: Iterable[dt.date] | None = None) -> list[str]:
        """Folders of one output (``clean``, ``dropped``, ``referers`` or ``visitors``) for the given days, or all."""
        held = self.days()
        found = []
        for day in sorted(held if days is None else set(days) & set(held)):
            folder = os.path.join(held[day], output, _day_folder(output, day))
            if storage.exists(self.spark, folder):
                found.append(folder)
        return found

    def visitors(self, days: Iterable[dt.date]) -> DataFrame:
        """``(log_date, mid, user_id)`` of the given published days."""
        folders = self.day_folders("visitors", days)
        if not folders:
            return self.spark.createDataFrame([], "log_date date, mid string, user_id string")
        saved = parse_visitor_days(read_lines(self.spark, folders, "text", numbered=False))
        return saved.select(F.explode("active_dates").alias("log_date"), "mid", "user_id")

    def publish(self, run: str, days: Iterable[dt.date]) -> None:
        """Make ``run`` hold these days and the figures of all; all other days stay where they are."""
        held = {day: run for day, run in self._published() if day} | {day.isoformat(): run for day in days}
        lines = [("", run), *sorted(held.items())]
        number = max(map(int, self._markers()), default=0) + 1
        storage.write_marker(self.spark, os.path.join(self.root, PUBLISHED, f"{number:06d}"), "\n".join(map("\t".join, lines)))


def _day_folder(output: str, day: dt.date) -> str:
    return day.strftime("access/%Y/%m/%d") if output in ("clean", "dropped") else day.isoformat()


def _write_days(spark: SparkSession, rows: DataFrame, run_root: str, sorted_output: str | None = None) -> dict[str, list[dt.date]]:
    """Write ``(output, log_date, value)`` in one pass, each output's days in folders of their own.

    With ``sorted_output`` all rows belong to that output, and each day's are
    sorted by value.  Returns the days that were written, per output.
    """
    staged = os.path.join(run_root, f"_staged-{uuid.uuid4().hex[:8]}")
    # Never NULL: the writer keeps the order of rows only if they are sorted by such a column.
    rows = rows.withColumn("day", F.coalesce(F.date_format("log_date", "yyyy-MM-dd"), F.lit("")))
    if sorted_output is None:
        rows.select("output", "day", "value").write.partitionBy("output", "day").text(staged)
    else:
        in_order = rows.select("day", "value").repartitionByRange("day", "value").sortWithinPartitions("day", "value")
        in_order.write.partitionBy("day").text(os.path.join(staged, f"output={sorted_output}"))
    written: dict[str, list[dt.date]] = {}
    for output in (n.removeprefix("output=") for n in storage.list_names(spark, staged) if n.startswith("output=")):
        for name in filter(lambda n: n.startswith("day="), storage.list_names(spark, os.path.join(staged, f"output={output}"))):
            day = dt.date.fromisoformat(name.removeprefix("day="))
            target = os.path.join(run_root, output, _day_folder(output, day))
            if not storage.rename(spark, os.path.join(staged, f"output={output}", name), target):
                raise OSError(f"could not move {target} into place")
            written.setdefault(output, []).append(day)
    return written


def _clean_and_dropped(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Every file position once: its clean record, or the line with the reason why there is none."""
    once = quality.dedupe_lines(lines).drop("copies")
    # The table has at most one row per location line.
    clean = cleaning.clean_records(cleaning.kept_access_lines(once, strict_day=True), geo_table(places), places.count())
    bad = cleaning.with_path_date(quality.quarantine_lines(once), strict=True)
    return render_clean_lines(clean).select(F.lit("clean").alias("output"), "log_date", F.col("line").alias("value")).unionByName(
        bad.select(F.lit("dropped").alias("output"), "log_date", tab_line(["path", "line_no", "reason", "line"]).alias("value"))
    )


def _figures(days: DataFrame, counts: DataFrame, dropped: DataFrame, n: int) -> DataFrame:
    """What a run knows about its own days; visitors and retention follow from the saved visitors."""
    best = top_n_per_group(counts, ["log_date"], [F.desc("hits"), F.asc("http_referer")], n, salt_col="http_referer")
    top = best.groupBy("log_date").agg(F.sort_array(F.collect_list(F.struct("rank", "http_referer", "hits"))).alias("ranked"))
    lines = counts.groupBy("log_date").agg(F.sum("hits").alias("clean_lines"))
    found = days.join(lines, "log_date", "left").join(dropped, "log_date", "left").join(top, "log_date", "left")
    referers = F.transform("ranked", lambda r: F.struct(r["http_referer"].alias("http_referer"), r["hits"].alias("hits")))
    return found.select(
        "log_date", F.coalesce("clean_lines", F.lit(0)).alias("clean_lines"), F.coalesce("dropped_lines", F.lit(0)).alias("dropped_lines"),
        F.coalesce(referers, F.array()).alias("top"),
    )


def nightly_job(
    spark: SparkSession, raw_inputs: str | Iterable[str], geo_inputs: str | Iterable[str], output: str, n: int = 10, fmt: str = "parquet"
) -> DataFrame:
    """Run all days found in ``raw_inputs`` and publish them together; returns the figures of all published days.

    Days published before are replaced if their files are among the inputs,
    and kept otherwise.  Copies of a line delivered again count once.  Fails,
    naming the file, when a path has no ``access/yyyy/MM/dd``.  The ``n``
    referers with most lines are ranked per day.
    """
    raw_paths, geo_paths = expand_inputs(raw_inputs), expand_inputs(geo_inputs)
    storage.refuse_output_over_inputs(spark, output, raw_paths + geo_paths)
    site, run = NightlyOutput(spark, output), uuid.uuid4().hex[:12]
    run_root = os.path.join(output, RUNS, run)
    texts = _write_days(spark, _clean_and_dropped(read_lines(spark, raw_paths, fmt), read_lines(spark, geo_paths, fmt)), run_root)
    days = sorted({day for some in texts.values() for day in some})
    if not days:
        return read_site_reports(spark, output)

    none = spark.createDataFrame([], "path string, line_no bigint, line string")
    text = lambda kind: read_lines(spark, os.path.join(run_root, kind), "text", numbered=False) if kind in texts else none
    clean = parse_clean_access(text("clean"))
    counts = saved_table(clean.groupBy("log_date", "http_referer").agg(F.count(F.lit(1)).alias("hits")), "referer-counts")
    visitors = saved_table(clean.select("log_date", "mid", "user_id").distinct(), "day-visitors")
    dropped = cleaning.with_path_date(text("dropped")).groupBy("log_date").agg(F.count(F.lit(1)).alias("dropped_lines"))
    _write_days(spark, counts.select("log_date", tab_line(["http_referer", "hits"]).alias("value")), run_root, sorted_output="referers")
    _write_days(spark, visitors.select(
        F.lit("visitors").alias("output"), "log_date", tab_line(["mid", "user_id", F.array("log_date")]).alias("value")), run_root)

    # The day before a new day gets a new retention figure; both need the visitors of the day after them.
    step = dt.timedelta(days=1)
    earlier = {day - step for day in days} & set(site.days()) - set(days)
    beside = (earlier | {day + step for day in days}) - set(days)
    seen = retention.visitor_days(visitors.unionByName(site.visitors(beside)))
    again = retention.next_day_retention(seen).select("log_date", "visitors", "retained")
    new_days = spark.createDataFrame([(day,) for day in days], "log_date date")
    before = site.figures()
    fresh = _figures(new_days, counts, dropped, n).unionByName(
        before.filter(F.col("log_date").isin(sorted(earlier))).select("log_date", "clean_lines", "dropped_lines", "top"))
    fresh = fresh.join(again, "log_date", "left").fillna(0, ["visitors", "retained"])
    kept = before.filter(~F.col("log_date").isin([*days, *earlier]))
    names = kept.columns
    kept.unionByName(fresh.select(names)).write.parquet(os.path.join(run_root, "figures"))

    figures = spark.read.schema(FIGURES).parquet(os.path.join(run_root, "figures"))
    ranking = figures.select("log_date", F.posexplode("top").alias("rank", "r")).select("log_date", (F.col("rank") + 1).alias("rank"), "r.*")
    write_single_report(ranking, os.path.join(run_root, "ranking"), ["log_date", "rank"], ["log_date", "rank", "http_referer", "hits"])
    write_single_report(figures, os.path.join(run_root, "retention"), ["log_date"], ["log_date", "visitors", "retained"])
    site.publish(run, days)
    return read_site_reports(spark, output)


def read_site_reports(spark: SparkSession, output: str) -> DataFrame:
    """Lines, visitors, retention and leading referers of every published day."""
    figures = NightlyOutput(spark, output).figures()
    return figures.select(
        "log_date", "clean_lines", "dropped_lines", "visitors", "retained", F.col("top.http_referer").alias("top_referers"))
