"""Column-name rewrites: indicator abbreviations to readable names, and display names."""

from __future__ import annotations



from pyspark.sql import DataFrame

from estatelens import config as C


class NameCollision(ValueError):
    """Two columns would end up with the same name."""


def expand_indicator_name(name: str) -> str:
    """Apply the ordered substring expansions, then the whole-name overrides."""
    for short, long in C.INDICATOR_EXPANSIONS:
        name = name.replace(short, long)
    return C.INDICATOR_NAME_OVERRIDES.get(name, name)


def display_name(name: str) -> str:
    """``growth_5y_pct`` -> ``Growth5YPct``; names without '_' only get a capital first letter."""
    if name == "geometry":
        return name
    if "_" in name:
        return "".join(p.title() for p in name.split("_"))
    return name[:1].upper() + name[1:]


def rename_all(df: DataFrame, rule) -> DataFrame:
    """Rename every column with ``rule``, failing on a collision."""
    new = [rule(c) for c in df.columns]
    seen = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise NameCollision(f"{seen[n]!r} and {old!r} both become {n!r}")
        seen[n] = old
    return df.toDF(*new)


