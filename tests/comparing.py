"""Helpers that compare results with each other and with DuckDB."""

import datetime
import decimal
import math
from collections import Counter
from pathlib import Path

LANDED = ["plan_documents", "plan_courses", "plan_details", "plan_descriptions", "unit_courses", "course_markup",
          "assessment_tools", "course_details", "course_editors", "year_courses", "online_courses", "levels"]


def normalise(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if hasattr(v, "tolist"):
        return normalise(v.tolist())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(normalise(x) for x in r) for r in rows)


def duck_rows(folder: Path, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    return [c[0] for c in res.description], res.fetchall()
