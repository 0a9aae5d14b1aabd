"""Reader for user action head and tail logs.

An action writes a *head* line when it starts and a *tail* line when it
completes, in ``/ugc/head/yyyy/MM/dd/...`` and ``/ugc/tail/yyyy/MM/dd/...``.
Each line has seven fields; the sixth is a JSON object of text values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import field, field_count, split_fields, strict_int
from loglens.schemas import ACTION_FIELDS

ACTION_MIN_FIELDS = 7
ACTION_PATH_PATTERN = r"/ugc/(head|tail)/([0-9]{4}/[0-9]{2}/[0-9]{2})/"


def json_object_map(text) -> F.Column:
    """Parse a JSON object into ``map<string,string>``; NULL unless it is one.

    Non-text values keep their JSON text.  The field is read as the only
    element of an array, so nothing may follow the object.
    """
    t = F.trim(text)
    looks_like_object = t.startswith("{") & t.endswith("}")
    alone = F.concat(F.lit("["), t, F.lit("]"))
    found = F.from_json(alone, "array<map<string,string>>", {"allowSingleQuotes": "false"})
    return F.when(looks_like_object & (F.size(found) == 1), F.get(found, F.lit(0)))


def parse_action_log(lines: DataFrame) -> DataFrame:
    """Typed action rows from lines with at least seven fields.

    ``kind`` is head or tail and ``log_date`` the day folder after it;
    ``param`` is the decoded JSON (NULL when invalid); ``ugctype`` the value
    of the case-sensitive key ``ugctype``; ``time_ms`` a strict bigint or NULL.
    """
    fields = split_fields("line")
    named = {name: field(fields, i) for i, name in enumerate(ACTION_FIELDS)}
    param = json_object_map(named["param"])
    return lines.filter(field_count("line") >= ACTION_MIN_FIELDS).select(
        "path",
        "line_no",
        F.nullif(F.regexp_extract("path", ACTION_PATH_PATTERN, 1), F.lit("")).alias("kind"),
        F.try_to_date(F.regexp_extract("path", ACTION_PATH_PATTERN, 2), "yyyy/MM/dd").alias("log_date"),
        named["app_id"].alias("app_id"),
        named["ip"].alias("ip"),
        named["mid"].alias("mid"),
        named["seid"].alias("seid"),
        named["user_id"].alias("user_id"),
        param.alias("param"),
        F.element_at(param, F.lit("ugctype")).alias("ugctype"),
        strict_int(named["time"], "bigint").alias("time_ms"),
    )
