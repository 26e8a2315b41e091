"""Header normalisation of the population CSV deliveries: Korean source names to the fixed
English column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered (source text, replacement) rules applied to each header name.  The Korean words
# are the delivered column names: male, female, "years from", "years living population",
# "years and over living population", date ID, time slot, district code, block code and
# total living population.
HEADER_RULES: tuple[tuple[str, str], ...] = (
    ("남자", "xpop_m_"),
    ("여자", "xpop_f_"),
    ("세부터", "to"),
    ("세생활인구수", ""),
    ("세이상생활인구수", "over"),
    ("기준일ID", "date"),
    ('"', ""),
    ("?", ""),
    ("﻿", ""),
    ("시간대구분", "hour"),
    ("행정동코드", "adm_id"),
    ("집계구코드", "census_id"),
    ("총생활인구수", "xpop_total"),
)

_BANDS = ("0to9", "10to14", "15to19", "20to24", "25to29", "30to34", "35to39", "40to44",
          "45to49", "50to54", "55to59", "60to64", "65to69", "70over")

#: The 33 normalised names, in delivery order.
EXPECTED_HEADER: tuple[str, ...] = (
    ("date", "hour", "adm_id", "census_id", "xpop_total")
    + tuple(f"xpop_m_{b}" for b in _BANDS) + tuple(f"xpop_f_{b}" for b in _BANDS))


def normalize_name(name: str | Column) -> Column:
    c = F.col(name) if isinstance(name, str) else name
    for src, dst in HEADER_RULES:
        c = F.replace(c, F.lit(src), F.lit(dst))
    return c


def normalize_name_py(name: str) -> str:
    for src, dst in HEADER_RULES:
        name = name.replace(src, dst)
    return name
