"""Helpers shared by the text operators."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

#: A word: any run of characters that are not ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that no column of ``df`` has, compared without case as Spark does."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name += "_"
    return name
