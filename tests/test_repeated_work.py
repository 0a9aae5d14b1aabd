"""Work that is done once where it could be done for every line, field or day."""

from __future__ import annotations

from loglens.operators import cleaning
from loglens.operators.models import device_features
from loglens.operators.traffic import event_date
from loglens.operators.visits import visit_lines
from loglens.plans import backfill

LINES = "path string, line_no long, line string"


def _line(day: int, n: int, agent: str = "curl/8", target: str = "/a") -> tuple:
    """An access line made up for the test."""
    fields = ["1000", f"10.0.0.{n}", f"m{n % 2}", "0", "0", f"GET {target} HTTP/1.1", "200", "-", agent, str(1709300000000 + n)]
    return f"/logs/access/2024/03/{day:02d}/a.log", n, "\t".join(fields)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_line_is_split_once_however_often_its_fields_are_read(spark):
    kept = cleaning.kept_access_lines(spark.createDataFrame([_line(1, 1)], LINES))
    dated = cleaning.coerce_numeric_fields(kept).select(event_date().alias("day")).filter("day IS NOT NULL")
    assert _plan(dated).count("split(") == 1
    assert dated.count() == 1


def test_agents_of_devices_are_not_repeated_for_counting(spark):
    lines = [_line(1, 2), _line(2, 4, "Mozilla", "/b"), _line(2, 6, "Mozilla", "/b"), _line(1, 1)]
    features = device_features(cleaning.kept_access_lines(spark.createDataFrame(lines, LINES)))
    repeated = [row for row in _plan(features).split("\n") if "Expand" in row]
    assert repeated and not any("user_agent" in row for row in repeated)
    one = features.filter("mid = 'm0'").first()
    assert (one.active_days, one.targets, one.referers, one.accounts, one.hours, one.agents) == (2, 2, 1, 0, 1, 2)
    assert (one.hits_per_day, one.target_share, one.agent_length, one.automated_agent) == (1.5, 2 / 3, 20 / 3, 1)
    assert (one.no_referer_share, one.anonymous_share, one.error_share) == (1, 1, 0)


def test_visits_are_numbered_in_one_pass_over_their_slots(spark):
    rows = [("p", n, "m", "0", "/a", "-", at) for n, at in enumerate([0, 5, 50, 55, 58, 200])]
    log = spark.createDataFrame(rows, "path string, line_no int, mid string, user_id string, http_request string, http_referer string, timestamp_ms long")
    placed = visit_lines(log, 10)
    assert _plan(placed).count("Join Inner") == 1
    assert sorted(row.place for row in placed.collect()) == [1, 1, 1, 2, 2, 3]


def test_days_share_the_limit_on_what_is_sent(spark, tmp_path, monkeypatch):
    spark.createDataFrame([_line(day, n) for day in (1, 2, 3) for n in (1, 2)], LINES).write.parquet(str(tmp_path / "logs"))
    places = [("/data/geo/base/a.data", n, f"10.0.0.{n}\tP\tC{n}") for n in (1, 2)]
    spark.createDataFrame(places, LINES).write.parquet(str(tmp_path / "geo"))
    joined, join = [], cleaning.enrich_geo

    def noted(*args, **options):
        joined.append(join(*args, **options))
        return joined[-1]

    monkeypatch.setattr(cleaning, "enrich_geo", noted)
    monkeypatch.setattr(backfill, "DEFAULT_BROADCAST_ROWS", 5)
    clean = backfill.backfill_clean(spark, str(tmp_path / "logs"), str(tmp_path / "geo"), str(tmp_path / "out"))
    assert sorted(row.city for row in clean.collect()) == ["C1"] * 3 + ["C2"] * 3
    assert len(joined) == 3 and not any("broadcast" in _plan(df) for df in joined)
