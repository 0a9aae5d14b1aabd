"""User-agent classification as native CASE WHEN chains.

The rules are ordered, case-sensitive substring tests and the first match
wins.  Only Windows desktops and the iPod are recognised as platforms; a
browser (Chrome, Firefox, Internet Explorer 6 to 10) is only reported for a
recognised platform.  An agent that mentions ``MSIE`` but is none of the
known browsers loses its platform as well.

Everything is a ``Column`` so the classification runs per row inside
whole-stage code generation, with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.columns import as_col

# Windows platform rules in match order:
# (substring of the agent, platform series, platform version or None).
WINDOWS_RULES = [
    ("Windows NT 6.2", "8", None),
    ("Windows NT 6.1", "7", None),
    ("Windows NT 6.0", "Vista", None),
    ("Windows NT 5.2", "XP", "x64 Edition"),
    ("Windows NT 5.1", "XP", None),
    ("Windows NT 5.01", "2000", "SP1"),
    ("Windows NT 5.0", "2000", None),
    ("Windows NT 4.0", "NT 4.0", None),
    ("Windows 98; Win 9x 4.90", "ME", None),
    ("Windows 98", "98", None),
    ("Windows 95", "95", None),
    ("Windows CE", "CE", None),
]

# Internet Explorer versions in match order: (substring, browser version).
MSIE_RULES = [
    ("MSIE 10.0", "10"),
    ("MSIE 9.0", "9"),
    ("MSIE 8.0", "8"),
    ("MSIE 7.0", "7"),
    ("MSIE 6.0", "6"),
]


def _windows_rule_index(ua: Column) -> Column:
    """Index of the first matching Windows rule, NULL when none matches."""
    expr = None
    for i, (needle, _, _) in enumerate(WINDOWS_RULES):
        expr = F.when(ua.contains(needle), F.lit(i)) if expr is None else expr.when(ua.contains(needle), F.lit(i))
    return expr


def _is_ipod(ua: Column) -> Column:
    return ~ua.contains("Windows") & ua.contains("Mac OS X") & ua.contains("iPod")


def _known_browser(ua: Column) -> Column:
    known = ua.contains("Chrome") | ua.contains("Firefox")
    for needle, _ in MSIE_RULES:
        known = known | ua.contains(needle)
    return known


def _platform_vetoed(ua: Column) -> Column:
    """An MSIE agent that is not a known browser loses its platform."""
    return ua.contains("MSIE") & ~_known_browser(ua)


def platform_recognised(user_agent: Column | str) -> Column:
    """True when the ordered rules give the agent a platform."""
    ua = as_col(user_agent)
    matched = _windows_rule_index(ua).isNotNull() | _is_ipod(ua)
    return F.coalesce(matched & ~_platform_vetoed(ua), F.lit(False))


def platform_struct(user_agent: Column | str) -> Column:
    """``struct(platform_type, platform_series, platform_version)``; all NULL when unrecognised."""
    ua = as_col(user_agent)
    idx = _windows_rule_index(ua)
    series = None
    version = None
    for i, (_, s, v) in enumerate(WINDOWS_RULES):
        series = F.when(idx == i, F.lit(s)) if series is None else series.when(idx == i, F.lit(s))
        version = F.when(idx == i, F.lit(v)) if version is None else version.when(idx == i, F.lit(v))
    veto = _platform_vetoed(ua)
    ptype = F.when(veto, F.lit(None)).when(idx.isNotNull(), F.lit("Windows")).when(_is_ipod(ua), F.lit("iPod"))
    pseries = F.when(veto, F.lit(None)).when(idx.isNotNull(), series)
    pversion = F.when(veto, F.lit(None)).when(idx.isNotNull(), version)
    return F.struct(
        ptype.cast("string").alias("platform_type"),
        pseries.cast("string").alias("platform_series"),
        pversion.cast("string").alias("platform_version"),
    )


def _version_after(ua: Column, marker: str) -> Column:
    """Text after the first ``marker`` up to the next space or the end.

    Without the marker the text starts at the marker's length + 1, which is
    how the rule treats a browser name written without a slash.
    """
    start = F.instr(ua, marker) + F.lit(len(marker))
    tail = F.substr(ua, start)
    return F.substring_index(tail, " ", 1)


def browser_struct(user_agent: Column | str) -> Column:
    """``struct(browser_type, browser_version)``, only for recognised platforms."""
    ua = as_col(user_agent)
    ok = platform_recognised(ua)
    btype = F.when(~ok, F.lit(None)).when(ua.contains("Chrome"), F.lit("Chrome")).when(ua.contains("Firefox"), F.lit("Firefox"))
    bversion = (
        F.when(~ok, F.lit(None))
        .when(ua.contains("Chrome"), _version_after(ua, "Chrome/"))
        .when(ua.contains("Firefox"), _version_after(ua, "Firefox/"))
    )
    for needle, version in MSIE_RULES:
        btype = btype.when(ua.contains(needle), F.lit("Internet Explorer"))
        bversion = bversion.when(ua.contains(needle), F.lit(version))
    return F.struct(btype.cast("string").alias("browser_type"), bversion.cast("string").alias("browser_version"))
