"""Column expressions over free text: flags, booleans and header names."""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from areawatch.constants import GUN_KEYWORDS, GUN_TYPES, INJURY_TERMS


def normalize_boolean(c: Column | str, short: bool = False) -> Column:
    """'true'/'false' in any letter case become booleans, anything else null.

    The text is not trimmed, so ' true' is null. With ``short`` the one-letter
    forms 't' and 'f' are accepted too (the bulk export writes them).
    """
    low = F.lower(F.col(c) if isinstance(c, str) else c)
    yes = ["true", "t"] if short else ["true"]
    no = ["false", "f"] if short else ["false"]
    return (
        F.when(low.isin(*yes), F.lit(True))
        .when(low.isin(*no), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def contains_any(c: Column | str, terms: Iterable[str]) -> Column:
    """True when the upper-cased text contains any term; null text gives false."""
    up = F.upper(F.col(c) if isinstance(c, str) else c)
    hits = [up.contains(t) for t in terms]
    if not hits:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, hits), F.lit(False))


def gun_related(
    description: Column | str = "description",
    primary_type: Column | str = "primary_type",
    keywords: Iterable[str] = GUN_KEYWORDS,
    types: Iterable[str] = GUN_TYPES,
) -> Column:
    """Keyword rule on the description OR offence-type rule on the type.

    The rule is deliberately wide: 'NO WEAPON' matches WEAPON and every
    battery, assault, robbery and homicide matches through its type.
    """
    return contains_any(description, keywords) | contains_any(primary_type, types)


def is_homicide(primary_type: Column | str = "primary_type") -> Column:
    """Upper-cased type equals HOMICIDE exactly (untrimmed); null gives false."""
    t = F.col(primary_type) if isinstance(primary_type, str) else primary_type
    return F.coalesce(F.upper(t) == F.lit("HOMICIDE"), F.lit(False))


def is_injury(
    primary_type: Column | str = "primary_type",
    description: Column | str = "description",
    terms: Iterable[str] = INJURY_TERMS,
) -> Column:
    """A battery whose description mentions an injury term; null gives false."""
    t = F.col(primary_type) if isinstance(primary_type, str) else primary_type
    return F.coalesce(F.upper(t) == F.lit("BATTERY"), F.lit(False)) & contains_any(description, terms)


def standardize_name(name: str) -> str:
    """Header standardization: trim, lower-case, each space becomes '_'."""
    return name.strip().lower().replace(" ", "_")
