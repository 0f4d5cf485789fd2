"""Text expressions: source routing, title classification, dates, versions."""

from __future__ import annotations

import re
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import presets


def source_table(member: Column, tables=presets.STATEMENT_TABLES) -> Column:
    """Which of the tables a statement member belongs in: its lower-cased name minus '.csv' and final '_<year>'; empty if none."""
    shared = commonprefix(tables)
    names = "|".join(re.escape(t.removeprefix(shared)) for t in tables)
    return F.regexp_extract(F.lower(member), rf"\A({re.escape(shared)}(?:{names}))(_[0-9]{{4}})?(\.csv)?\z", 1)


def classify_title(title: Column, rules=presets.STATEMENT_TITLE_RULES) -> Column:
    """Statement type by the first phrase contained in a trimmed, upper-case title."""
    expr = None
    for phrase, code in rules:
        cond = F.coalesce(title.contains(phrase), F.lit(False))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(presets.UNCLASSIFIED_STATEMENT))


def iso_date(text: Column) -> Column:
    """Text read as an ISO ``yyyy-mm-dd`` date; any other form gives NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))


def version_number(text: Column) -> Column:
    """Filing version read as an integer; unparseable text gives NULL."""
    return F.when(text.rlike(r"^\s*[0-9]+\s*$"), F.trim(text).try_cast("decimal(38,0)"))
