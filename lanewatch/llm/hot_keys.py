"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than one in this many rows is hot. There can be no more hot keys than this.
SHARE = 1000


def attach(rows: DataFrame, groups: DataFrame, key: list[str], size: str) -> DataFrame:
    """Give each row the columns of its group, whatever the group's size.

    ``groups`` has one row per ``key`` and counts its rows in ``size``. The at
    most ``SHARE`` hot groups are broadcast, so that their rows stay where they
    are; the rest is shuffled, and no key then holds more than one in ``SHARE``
    rows. Rows without a group, or with a null in their key, are left out. Both
    tables are read twice and should be stored.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) * SHARE > total
    few = F.broadcast(groups.where(hot))
    rest = rows.join(F.broadcast(groups.where(hot).select(*key)), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(groups.where(~hot), key))
