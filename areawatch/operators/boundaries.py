"""Which areas contain a point, and which areas lie next to each other.

Boundaries are cut along a grid. Each cell knows, for every shape that reaches it,
whether a fixed spot of the cell lies inside and which edges pass through. A point
is then placed by the edges between it and that spot, so its cost depends on its
own cell's edges only, however long the boundaries are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areawatch.operators.spatial import feature_areas
from areawatch.session import broadcast_if_small, cut_lineage

#: The fixed spot of a cell, as a share of its width; no written coordinate lies exactly there.
SPOT = 0.5123456789012345
#: Edges also count for cells that they miss by rounding only.
MARGIN = 1e-9
RING = ("community_area", "shape", "polygon", "ring")

METRES_PER_DEGREE = (82_800.0, 111_195.0)


def boundary_rings(docs: DataFrame) -> DataFrame:
    """One row per ring of each boundary: its area, shape, polygon and ring number (0: outer) and its corners."""
    shapes = feature_areas(docs)
    kind = F.get_json_object("geometry", "$.type")
    one = F.from_json("geometry", "coordinates array<array<array<double>>>")["coordinates"]
    many = F.from_json("geometry", "coordinates array<array<array<array<double>>>>")["coordinates"]
    polygons = F.when(kind == "MultiPolygon", many).when(kind == "Polygon", F.array(one))
    return (shapes.select("community_area", F.col("pos").alias("shape"), F.posexplode(polygons).alias("polygon", "rings"))
            .select("community_area", "shape", "polygon", F.posexplode("rings").alias("ring", "corners"))
            .where("size(corners) > 0"))


def ring_edges(rings: DataFrame) -> DataFrame:
    """The edges of each ring, from (x1, y1) to (x2, y2); an open ring is closed."""
    following = F.concat(F.slice("corners", 2, F.size("corners")), F.slice("corners", 1, 1))
    edges = rings.select(*RING, F.explode(F.arrays_zip(F.col("corners").alias("a"), following.alias("b"))).alias("e"))
    return edges.select(*RING, *(F.col(f"e.{p}")[k].alias(f"{c}{n}") for n, p in ((1, "a"), (2, "b")) for k, c in enumerate("xy")))


def boundary_cells(docs: DataFrame, cell: float) -> DataFrame:
    """Grid cells that a boundary covers or touches: row, col and what places a point in them.

    ``shapes`` lists each polygon's area and rings; a ring says whether it is a
    hole, whether it encloses the cell's spot, and which of its edges pass.
    """
    edges = ring_edges(boundary_rings(docs))
    spans = {"top": F.greatest("y1", "y2"), "bottom": F.least("y1", "y2"), "left": F.least("x1", "x2"), "right": F.greatest("x1", "x2")}
    edges = edges.withColumns(spans)

    def cell_of(at: Column) -> Column:
        return F.floor(at / F.lit(cell))

    in_rows = edges.withColumn("row", F.explode(F.sequence(cell_of(F.col("bottom") - MARGIN), cell_of(F.col("top") + MARGIN))))

    def x_at(y: Column) -> Column:
        return F.col("x1") + (y - F.col("y1")) * F.try_divide(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))

    spot = (F.col("row") + F.lit(SPOT)) * cell
    crossings = in_rows.where((F.col("y1") > spot) != (F.col("y2") > spot)).groupBy(*RING, "row").agg(F.collect_list(x_at(spot)).alias("crossings"))

    # The part of an edge that lies in a row; a level edge keeps its whole length.
    ends = [F.coalesce(x_at(F.greatest(F.least(F.col("top"), y * cell), F.col("bottom"))), x) for y, x in (
        (F.col("row"), F.col("left")), (F.col("row") + 1, F.col("right")))]
    passing = in_rows.withColumn("col", F.explode(F.sequence(cell_of(F.least(*ends) - MARGIN), cell_of(F.greatest(*ends) + MARGIN))))
    passing = passing.groupBy(*RING, "row", "col").agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))

    reach = edges.groupBy(*RING).agg(*(f(c).alias(c) for c, f in (("bottom", F.min), ("top", F.max), ("left", F.min), ("right", F.max))))
    cells = (reach.withColumn("row", F.explode(F.sequence(cell_of(F.col("bottom") - MARGIN), cell_of(F.col("top") + MARGIN))))
             .withColumn("col", F.explode(F.sequence(cell_of(F.col("left") - MARGIN), cell_of(F.col("right") + MARGIN)))))
    encloses = F.size(F.filter("crossings", lambda x: x > (F.col("col") + F.lit(SPOT)) * cell)) % 2 == 1
    found = cells.join(crossings, [*RING, "row"], "left").join(passing, [*RING, "row", "col"], "left").select(
        *RING, "row", "col", F.coalesce(encloses, F.lit(False)).alias("inside"), F.coalesce("edges", F.array()).alias("edges"))
    rings = found.where("inside or size(edges) > 0").groupBy("row", "col", *RING[:3]).agg(
        F.collect_list(F.struct((F.col("ring") > 0).alias("hole"), "inside", "edges")).alias("rings"))
    return rings.groupBy("row", "col").agg(F.collect_list(F.struct("community_area", "rings")).alias("shapes"))


def areas_around(points: DataFrame, docs: DataFrame, cell: float = 0.01) -> DataFrame:
    """Adds ``areas``: the numbers of all areas whose boundary contains the point, ascending.

    ``points`` need latitude and longitude, not null. A point lies in a boundary if
    the outer ring of one of its polygons encloses it and none of that polygon's
    holes does. Cells hold edges of limited length, so their table stays small
    beside the points; it is broadcast if its size allows.
    """
    cells = broadcast_if_small(cut_lineage(boundary_cells(docs, cell)))
    # From the cell's spot go level to the point's longitude, then straight to the point.
    level = "e.x1 + (spot_y - e.y1) * (e.x2 - e.x1) / nullif(e.y2 - e.y1, 0)"
    upright = "e.y1 + (longitude - e.x1) * (e.y2 - e.y1) / nullif(e.x2 - e.x1, 0)"
    crossed = f"""
        if((e.y1 > spot_y) != (e.y2 > spot_y) and ({level} > spot_x) != ({level} > longitude), 1, 0)
        + if((e.x1 > longitude) != (e.x2 > longitude) and ({upright} > spot_y) != ({upright} > latitude), 1, 0)"""
    within = f"r.inside != (aggregate(r.edges, 0, (n, e) -> n + {crossed}) % 2 = 1)"
    areas = f"""array_sort(array_distinct(transform(filter(shapes, s ->
        exists(s.rings, r -> not r.hole and {within}) and not exists(s.rings, r -> r.hole and {within})), s -> s.community_area)))"""
    placed = points.withColumns({"row": F.floor(F.col("latitude") / cell), "col": F.floor(F.col("longitude") / cell)})
    spots = {"spot_y": (F.col("row") + F.lit(SPOT)) * cell, "spot_x": (F.col("col") + F.lit(SPOT)) * cell}
    return placed.join(cells, ["row", "col"], "left").withColumns(spots).select(
        *points.columns, F.coalesce(F.expr(areas), F.array().cast("array<int>")).alias("areas"))


def locate_missing_areas(clean: DataFrame, docs: DataFrame) -> DataFrame:
    """The area around each incident that has coordinates but no area number.

    Returns id, latitude, longitude and located_area: the smallest number if
    boundaries overlap there, null outside all of them.
    """
    lost = clean.where("community_area is null and latitude is not null and longitude is not null").select("id", "latitude", "longitude")
    return areas_around(lost, docs).select("id", "latitude", "longitude", F.array_min("areas").alias("located_area"))


def square_to_edge(x: str, y: str, edge: str) -> Column:
    """Squared distance of the point (x, y) from the edge whose columns start with ``edge``."""
    x1, y1, x2, y2 = (F.col(f"{edge}{c}") for c in ("x1", "y1", "x2", "y2"))
    along = (F.col(x) - x1) * (x2 - x1) + (F.col(y) - y1) * (y2 - y1)
    share = F.coalesce(F.try_divide(along, (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)), F.lit(0.0))
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))
    across, up = F.col(x) - x1 - share * (x2 - x1), F.col(y) - y1 - share * (y2 - y1)
    return across * across + up * up


def sides_differ(edge: str, other: str) -> Column:
    """Whether the ends of edge ``other`` lie on different sides of the line through ``edge``."""
    x1, y1, x2, y2 = (F.col(f"{edge}{c}") for c in ("x1", "y1", "x2", "y2"))
    a, b = ((x2 - x1) * (F.col(f"{other}y{k}") - y1) - (y2 - y1) * (F.col(f"{other}x{k}") - x1) for k in (1, 2))
    return F.signum(a) * F.signum(b) < 0


def neighbouring_areas(docs: DataFrame, metres: float = 1000, scale: tuple[float, float] = METRES_PER_DEGREE) -> DataFrame:
    """Pairs of areas whose shapes overlap, touch or come within ``metres``, in both directions.

    ``scale`` gives the metres of a degree of longitude and latitude on a flat map.
    Edges meet in the map squares around them; shapes that lie inside others
    without coming near their edges are found by one corner of each polygon.
    """
    rings = boundary_rings(docs)
    edges = ring_edges(rings).select(
        "community_area", *((F.col(f"{c}{n}") * scale[k]).alias(f"{c}{n}") for n in (1, 2) for k, c in enumerate("xy"))).distinct()

    def squares(reach: float) -> DataFrame:
        found = edges
        for c in "xy":
            low, high = F.least(f"{c}1", f"{c}2") - reach, F.greatest(f"{c}1", f"{c}2") + reach
            found = found.withColumn(f"square_{c}", F.explode(F.sequence(F.floor(low / metres), F.floor(high / metres))))
        return found

    home = squares(0.0).select("square_x", "square_y", *(F.col(c).alias(f"a_{c}") for c in edges.columns))
    known = squares(metres).select("square_x", "square_y", *(F.col(c).alias(f"b_{c}") for c in edges.columns))
    near = F.least(*(square_to_edge(f"{p}x{n}", f"{p}y{n}", e) for p, e in (("a_", "b_"), ("b_", "a_")) for n in (1, 2))) <= metres * metres
    pairs = home.join(known, ["square_x", "square_y"]).where("a_community_area != b_community_area").where(
        near | (sides_differ("a_", "b_") & sides_differ("b_", "a_"))).select("a_community_area", "b_community_area")
    corners = rings.where("ring = 0").select("community_area", F.col("corners")[0][0].alias("longitude"), F.col("corners")[0][1].alias("latitude"))
    inside = areas_around(corners, docs).select(F.col("community_area").alias("a_community_area"), F.explode("areas").alias("b_community_area"))
    one_way = pairs.unionByName(inside.where("a_community_area != b_community_area")).distinct()
    swapped = one_way.select(F.col("b_community_area").alias("community_area"), F.col("a_community_area").alias("neighbour"))
    return one_way.toDF("community_area", "neighbour").union(swapped).distinct()
