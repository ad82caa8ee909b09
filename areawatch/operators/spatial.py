"""Matching area totals to boundary features for the choropleth map.

The area number comes with each incident, so features are matched by the
property that carries the area number, chosen from the first feature's property
names. Incidents without one are placed by ``operators.boundaries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areawatch.functions.numeric import integer_code
from areawatch.session import broadcast_if_small
from areawatch.sources.documents import boundary_features, boundary_key


def feature_areas(docs: DataFrame) -> DataFrame:
    """(pos, community_area, community, geometry) of each feature whose key property is an integer."""
    key = boundary_key(docs).scalar()
    feats = boundary_features(docs)
    return feats.select(
        "pos",
        integer_code(F.try_element_at("properties", key)).alias("community_area"),
        F.try_element_at("properties", F.lit("community")).alias("community"),
        "geometry",
    ).where(F.col("community_area").isNotNull())


def area_totals_with_boundaries(totals: DataFrame, docs: DataFrame) -> DataFrame:
    """Each area total matched to its boundary geometry; areas without a feature are absent.

    The features come from one document, so the feature side is bounded by
    that document and broadcast if its size allows.
    """
    feats = broadcast_if_small(feature_areas(docs))
    return totals.join(feats, "community_area").select("community_area", "incident_count", "community", "geometry")
