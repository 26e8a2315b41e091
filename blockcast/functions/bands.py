"""Age-band layout of the population deliveries and expressions that merge and pack bands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEXES = ("m", "f")

#: The 14 five-year band suffixes of the raw layout, youngest first.
RAW_BANDS = ("00_09", "10_14", "15_19", "20_24", "25_29", "30_34", "35_39", "40_44",
             "45_49", "50_54", "55_59", "60_64", "65_69", "70_up")

#: The 8 merged bands of the curated layout, youngest first.
MERGED_BANDS = ("0to9", "10to19", "20to29", "30to39", "40to49", "50to59", "60to69", "70over")

#: Raw bands summed into each merged band.
DECADE_MAP: dict[str, tuple[str, ...]] = {
    "0to9": ("00_09",),
    "10to19": ("10_14", "15_19"),
    "20to29": ("20_24", "25_29"),
    "30to39": ("30_34", "35_39"),
    "40to49": ("40_44", "45_49"),
    "50to59": ("50_54", "55_59"),
    "60to69": ("60_64", "65_69"),
    "70over": ("70_up",),
}

#: Four life stages, the default caller-chosen grouping.
LIFE_STAGE_MAP: dict[str, tuple[str, ...]] = {
    "young": ("00_09", "10_14", "15_19"),
    "adult": ("20_24", "25_29", "30_34", "35_39", "40_44"),
    "middle": ("45_49", "50_54", "55_59", "60_64"),
    "senior": ("65_69", "70_up"),
}

#: Count columns of a raw line: the total then 14 male and 14 female bands.
RAW_COUNT_COLUMNS = ("total_pop",) + tuple(f"{s}_{b}" for s in SEXES for b in RAW_BANDS)

#: Value a masked count takes in the curated layout.
MASKED_VALUE = 2.0


def raw_band(sex: str, band: str) -> str:
    return f"{sex}_{band}"


def merged_name(sex: str, band: str, prefix: str = "xpop") -> str:
    return f"{prefix}_{sex}_{band}"


def filled(c: str | Column, value: float = MASKED_VALUE) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("double"), F.lit(float(value)))


def grouped_sum(sex: str, members: Sequence[str], value: float = MASKED_VALUE,
                digits: int = 4) -> Column:
    """Sum of the raw bands ``members`` of one sex, masked counts taken as ``value``,
    rounded half up to ``digits`` places."""
    total = None
    for b in members:
        term = filled(raw_band(sex, b), value)
        total = term if total is None else total + term
    return F.round(total, digits)


def regroup(mapping: Mapping[str, Sequence[str]], name_fmt: str = "{sex}_{group}",
            value: float = MASKED_VALUE) -> list[Column]:
    """One column per sex and group of ``mapping``."""
    return [grouped_sum(s, mapping[g], value).alias(name_fmt.format(sex=s, group=g))
            for s in SEXES for g in mapping]


def merged_bands(prefix: str = "xpop", over_name: str = "70over") -> list[Column]:
    """The 16 merged band columns (8 per sex) of the curated layout."""
    out = []
    for s in SEXES:
        for band in MERGED_BANDS:
            name = over_name if band == "70over" else band
            out.append(grouped_sum(s, DECADE_MAP[band]).alias(f"{prefix}_{s}_{name}"))
    return out


def merged_band_names(prefix: str = "xpop", over_name: str = "70over") -> list[str]:
    return [f"{prefix}_{s}_{over_name if b == '70over' else b}" for s in SEXES for b in MERGED_BANDS]


def band_array(sex: str) -> Column:
    """The eight merged bands of one sex, youngest first."""
    return F.array(*[grouped_sum(sex, DECADE_MAP[b]) for b in MERGED_BANDS])


def sex_total(sex: str, prefix: str = "xpop") -> Column:
    total = None
    for b in MERGED_BANDS:
        c = F.col(f"{prefix}_{sex}_{b}")
        total = c if total is None else total + c
    return total
