"""Parsers for downloaded documents: the indicator CSV and the boundary GeoJSON.

Each document is one text cell of a table row. The latest document is picked
with an aggregate (no sort), split or parsed with built-in functions, and
exploded into rows on the executors. Only the CSV header line, which fixes
the column names of the plan, is read on the Spark driver.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areawatch.constants import BOUNDARY_KEYS, INDICATORS
from areawatch.functions.numeric import decimal_double, decimal_integer_part
from areawatch.functions.text import standardize_name

# Line ends of a downloaded CSV: CRLF or LF.
LINE_BREAK = r"\r?\n"
# Private characters that stand for a carriage return and a line feed for a while.
ASIDE = "\uf8f0\uf8f1"
# A comma outside double quotes.
FIELD_SEPARATOR = r",(?=(?:[^\"]*\"[^\"]*\")*[^\"]*$)"

KEY_ALIASES = {"community_area_number": "community_area"}

BOUNDARY_SCHEMA = "features array<struct<properties: map<string,string>, geometry: string>>"


def latest_document(docs: DataFrame, key: str) -> DataFrame:
    """One row holding the body of the latest document by fetch time, ties to the larger key."""
    return docs.agg(F.max_by("body", F.struct("fetched_at", key)).alias("body"))


def sheet_lines(sheets: DataFrame) -> DataFrame:
    """(pos, line) of the latest indicator sheet; pos 0 is the header.

    A line break between double quotes belongs to its field and does not end the line.
    """
    body = latest_document(sheets, "sheet_id")
    # Every second part between quotes is quoted text; its line breaks are set aside while lines are split.
    parts = F.transform(F.split("body", '"'), lambda part, k: F.when(k % 2 == 1, F.translate(part, "\r\n", ASIDE)).otherwise(part))
    lines = body.select(F.posexplode(F.split(F.array_join(parts, '"'), LINE_BREAK)).alias("pos", "line"))
    return lines.select("pos", F.translate("line", ASIDE, "\r\n").alias("line"))


def header_fields(sheets: DataFrame) -> list[str]:
    """Header fields of the latest sheet as written (quotes removed, spaces kept)."""
    row = sheet_lines(sheets).where(F.col("pos") == 0).select("line").first()
    if row is None or row.line is None:
        return []
    return next(csv.reader([row.line]))


def standardize_columns(sheets: DataFrame) -> DataFrame:
    """position, raw_name, name of each header field of the latest sheet."""
    header = sheet_lines(sheets).where(F.col("pos") == 0)
    fields = header.select(F.posexplode(F.split("line", FIELD_SEPARATOR)).alias("p", "field"))
    raw = F.regexp_replace(F.regexp_replace("field", r'^"|"$', ""), '""', '"')
    return fields.select(
        (F.col("p") + 1).cast("int").alias("position"),
        raw.alias("raw_name"),
        F.regexp_replace(F.lower(F.regexp_replace(raw, r"^\s+|\s+$", "")), " ", "_").alias("name"),
    )


def resolve_aliases(names: list[str]) -> list[str]:
    """Key alias rules: community_area_number -> community_area; case_number -> id without id."""
    out = [KEY_ALIASES.get(n, n) for n in names]
    if "id" not in out:
        out = ["id" if n == "case_number" else n for n in out]
    return out


def scan_indicators(sheets: DataFrame) -> DataFrame:
    """One typed row per area line of the latest indicator sheet.

    Lines whose area is not a decimal number (such as a city-total line) are
    dropped; indicator cells that are empty or not numeric are null. Without a
    sheet there are no rows, so a panel joined to them has null indicators.
    """
    raw_fields = header_fields(sheets)
    if not raw_fields:
        empty = ", ".join(["community_area int", "community_area_name string", *(f"{c} double" for c in INDICATORS)])
        return sheets.sparkSession.createDataFrame([], empty)
    names = resolve_aliases([standardize_name(f) for f in raw_fields])
    width = len(names)
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    lines = sheet_lines(sheets).where((F.col("pos") > 0) & (F.trim("line") != ""))
    parsed = lines.select(F.from_csv("line", schema, {"escape": '"'}).alias("r")).select(
        *[F.col(f"r.c{i}").alias(n) for i, n in enumerate(names)]
    )
    typed = []
    if "community_area" in names:
        typed.append(decimal_integer_part("community_area").alias("community_area"))
    if "community_area_name" in names:
        typed.append(F.col("community_area_name"))
    typed += [decimal_double(c).alias(c) for c in INDICATORS if c in names]
    known = {"community_area", "community_area_name", *INDICATORS}
    typed += [F.col(n) for n in names if n not in known]
    out = parsed.select(*typed)
    if "community_area" in out.columns:
        out = out.where(F.col("community_area").isNotNull())
    return out


def boundary_features(docs: DataFrame) -> DataFrame:
    """(pos, properties, geometry) per feature of the latest boundary document."""
    body = latest_document(docs, "doc_id")
    parsed = body.select(F.from_json("body", BOUNDARY_SCHEMA).alias("doc"))
    return parsed.select(F.posexplode("doc.features").alias("pos", "f")).select(
        F.col("pos").cast("int").alias("pos"), F.col("f.properties").alias("properties"),
        F.col("f.geometry").alias("geometry"),
    )


def scan_boundaries(docs: DataFrame) -> DataFrame:
    """One row per feature: position, the area properties and the geometry as JSON text."""
    feats = boundary_features(docs)
    return feats.select(
        "pos",
        F.try_element_at("properties", F.lit("area_numbe")).alias("area_numbe"),
        F.try_element_at("properties", F.lit("area_num_1")).alias("area_num_1"),
        F.try_element_at("properties", F.lit("community")).alias("community"),
        "geometry",
    )


def boundary_key(docs: DataFrame, candidates=BOUNDARY_KEYS) -> DataFrame:
    """The first candidate that is a property name of the first feature.

    Falls back to the first candidate when there are no features or none of
    the names is present; later features are not inspected.
    """
    body = latest_document(docs, "doc_id")
    first = F.try_element_at(F.from_json("body", BOUNDARY_SCHEMA).getField("features"), F.lit(1))
    props = first.getField("properties")
    choice = F.lit(candidates[0])
    for name in reversed(candidates):
        choice = F.when(F.coalesce(F.map_contains_key(props, F.lit(name)), F.lit(False)), F.lit(name)).otherwise(choice)
    return body.select(choice.alias("key"))
