"""The ordered platform and browser rules, one case per rule and quirk."""

from __future__ import annotations

from loglens.functions.useragent import browser_struct, platform_struct

# Made-up agent strings covering every rule; None means NULL.
CASES = [
    ("(Windows NT 6.2) Chrome/24.0.1 Safari/537", "Windows", "8", None, "Chrome", "24.0.1"),
    ("(Windows NT 6.1) Firefox/57.0", "Windows", "7", None, "Firefox", "57.0"),
    ("(MSIE 10.0; Windows NT 6.0)", "Windows", "Vista", None, "Internet Explorer", "10"),
    ("(MSIE 9.0; Windows NT 5.2)", "Windows", "XP", "x64 Edition", "Internet Explorer", "9"),
    ("(MSIE 8.0; Windows NT 5.1)", "Windows", "XP", None, "Internet Explorer", "8"),
    ("(MSIE 7.0; Windows NT 5.01)", "Windows", "2000", "SP1", "Internet Explorer", "7"),
    ("(MSIE 6.0; Windows NT 5.0)", "Windows", "2000", None, "Internet Explorer", "6"),
    ("(Windows NT 4.0) Firefox/2.0b2 (extra)", "Windows", "NT 4.0", None, "Firefox", "2.0b2"),
    ("(Windows 98; Win 9x 4.90) Safari/1", "Windows", "ME", None, None, None),
    ("(Windows 98) Firefox/1.0 Chrome/2.0", "Windows", "98", None, "Chrome", "2.0"),
    ("(Windows 95)", "Windows", "95", None, None, None),
    ("(Windows CE)", "Windows", "CE", None, None, None),
    ("(iPod; like Mac OS X) Safari/6533", "iPod", None, None, None, None),
    ("(iPhone; like Mac OS X) Safari/419", None, None, None, None, None),
    ("(Windows NT 10.0) Chrome/120.0", None, None, None, None, None),
    ("(MSIE 8.0; Windows NT6.0)", None, None, None, None, None),
    ("(MSIE 5.5; Windows NT 5.1)", None, None, None, None, None),
    ("(X11; Linux) Firefox/3.0", None, None, None, None, None),
    ("(Windows NT 6.1; Trident/7.0; rv:11.0)", "Windows", "7", None, None, None),
    ("Windows NT 6.1 Chrome", "Windows", "7", None, "Chrome", "s"),
    ("(Windows; iPod; Mac OS X)", None, None, None, None, None),
    ("(windows nt 6.1) Chrome/1.0", None, None, None, None, None),
    ("", None, None, None, None, None),
    ("Windows NT 5.1 Firefox", "Windows", "XP", None, "Firefox", ""),
]


def test_rules_table(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "ua string")
    out = df.select("ua", platform_struct("ua").alias("p"), browser_struct("ua").alias("b")).select(
        "ua", "p.*", "b.*"
    )
    got = {r["ua"]: tuple(r)[1:] for r in out.collect()}
    for ua, *expected in CASES:
        assert got[ua] == tuple(expected), ua


def test_null_agent_is_unrecognised(spark):
    df = spark.createDataFrame([(None,)], "ua string")
    row = df.select(platform_struct("ua").alias("p"), browser_struct("ua").alias("b")).select("p.*", "b.*").first()
    assert tuple(row) == (None,) * 5
