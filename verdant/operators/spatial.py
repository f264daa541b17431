"""Spatial operators on pixel tables: cloud filters, circles, points, composites.

Distances are haversine metres.  Joins between pixels and circles (areas,
sample points) never form a Cartesian product: both sides get the cells of a grid
in space, each circle is expanded to the few cells its bounding box overlaps, and
the join is an equi-join on the cell followed by the exact distance test.
The circle side grows with the number of areas, and its size shows only once the
circles are expanded.  So their cells are counted first: Spark may broadcast a few,
and many are joined by sort and merge, where adaptive execution splits skewed cells
(many scenes over one area).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.config import BANDS, DEFAULTS
from verdant.functions.geo import EARTH_RADIUS_M, geojson_point, haversine_m
from verdant.functions.indices import with_indices
from verdant.operators.stats import scalars
from verdant.sources.tables import stored


#: Boxes that a scan for pixels near circles looks into, at most.
BOXES = 32
#: Cubes of circles, about 100 bytes each, that may be broadcast to every executor.
BROADCAST_CUBES = 100_000


def cloud_filter(pixels: DataFrame, limit: float = DEFAULTS.cloud_limit) -> DataFrame:
    """Scenes whose every row has ``cloud_pct`` strictly below ``limit``."""
    return (pixels.groupBy("scene_id")
            .agg(F.min("date").alias("date"), F.max("cloud_pct").alias("cloud_pct"),
                 F.count(F.lit(1)).alias("n_pixels"),
                 F.count_if(~(F.col("cloud_pct") < F.lit(limit))
                            | F.col("cloud_pct").isNull()).alias("_bad"))
            .where(F.col("_bad") == 0).drop("_bad"))


def cloud_mask(pixels: DataFrame) -> DataFrame:
    """Pixels whose QA60 opaque-cloud (1024) and cirrus (2048) bits are clear.

    A NULL QA60 cannot show the pixel clear, so it is dropped.
    """
    qa = F.col("qa60")
    return pixels.where(qa.isNotNull() & (qa.bitwiseAND(F.lit(3072)) == F.lit(0)))


def _cube_cells(lat: Column, lon: Column, edge_m: Column, margin_m: Column,
                earth_radius_m: float) -> list[Column]:
    """For each axis, the cubes within ``margin_m`` of a point on the sphere.

    A grid in space has no pole and no seam at 180 degrees.  Straight lines are
    shorter than arcs, so a circle's radius is margin enough.
    """
    phi, lmb, r = F.radians(lat), F.radians(lon), F.lit(earth_radius_m)
    axes = (r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi))
    return [F.sequence(F.floor((v - margin_m) / edge_m), F.floor((v + margin_m) / edge_m))
            for v in axes]


def _grid_edge(radius: Column) -> Column:
    """Edge of the cubes for circles of a radius: the next power of four, in metres."""
    return F.pow(F.lit(4.0), F.ceil(F.log(4.0, F.greatest(radius, F.lit(1.0)))))


def pixels_near_circles(pixels: DataFrame, circles: DataFrame, radius: Column,
                        earth_radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Pairs of (pixel, circle) that share a cube: all pairs that can lie within the circle.

    Each circle is on the grid whose cubes fit its radius, so a large circle does not
    coarsen the search for small ones.  Each pixel is on every grid in use, of which there
    are at most a dozen on earth.
    """
    circles = circles.where(radius >= 0).withColumn("cube_edge", _grid_edge(radius))
    names = ["cube_x", "cube_y", "cube_z"]
    edge = F.col("cube_edge")
    near = _cube_cells(F.col("circle_lat"), F.col("circle_lon"), edge, radius, earth_radius_m)
    # A circle without a centre has no cubes.
    size = reduce(Column.__mul__, [F.size(c).cast("long") for c in near])
    grids = circles.groupBy("cube_edge").agg(F.sum(F.when(near[0].isNotNull(), size)).alias("n")).collect()
    edges = [r["cube_edge"] for r in grids]
    px = pixels.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumn(
        "cube_edge", F.explode(F.array(*map(F.lit, edges)).cast("array<double>")))
    own = _cube_cells(F.col("lat"), F.col("lon"), edge, F.lit(0.0), earth_radius_m)
    for name, cubes, cube in zip(names, near, own):
        circles, px = circles.withColumn(name, F.explode(cubes)), px.withColumn(name, cube[0])
    if sum(r["n"] or 0 for r in grids) > BROADCAST_CUBES:
        circles = circles.hint("merge")
    return px.join(circles, ["cube_edge", *names]).drop("cube_edge", *names)


def curve_place(lat: Column, lon: Column, bits: int = 16) -> Column:
    """Place of a point on a Z-shaped curve through a grid: near places are near on the ground."""
    y, x = (F.least(F.greatest(F.floor((c + half) / (2 * half) * (1 << bits)), F.lit(0)),
                    F.lit((1 << bits) - 1)) for c, half in ((lat, 90.0), (lon, 180.0)))
    return reduce(Column.__add__, [
        (F.shiftright(c, k).bitwiseAND(F.lit(1))) * (1 << (2 * k + step))
        for k in range(bits) for step, c in enumerate((x, y))])


def along_curve(pixels: DataFrame) -> DataFrame:
    """``pixels`` in the order of :func:`curve_place`.

    Written in this order, each row group covers a small patch, and a scan for a few places
    skips most of them (:func:`pixels_near_boxes`).
    """
    place = curve_place(F.col("lat"), F.col("lon"))
    return pixels.withColumn("curve_place", place).repartitionByRange("curve_place").sortWithinPartitions(
        "curve_place").drop("curve_place")


def pixels_near_boxes(pixels: DataFrame, circles: DataFrame, radius: Column,
                      earth_radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Pixels in one of a few boxes that hold all circles, as a filter that reaches the scan.

    Circles that are near each other on the curve share a box; there are :data:`BOXES` at most.
    """
    lat, lon = F.col("circle_lat"), F.col("circle_lon")
    # A little more than the angle of the radius, for rounding.
    angle = radius / earth_radius_m * 1.000001 + 1e-9
    pole = F.abs(F.radians(lat)) + angle >= math.pi / 2
    width = F.degrees(F.asin(F.least(F.sin(angle) / F.cos(F.radians(lat)), F.lit(1.0))))
    round_earth = pole | (angle >= math.pi / 2) | (F.abs(lon) + width > 180)
    boxes = circles.where(radius >= 0).select(
        curve_place(lat, lon).alias("place"),
        (lat - F.degrees(angle)).alias("south"), (lat + F.degrees(angle)).alias("north"),
        F.when(round_earth, -math.inf).otherwise(lon - width).alias("west"),
        F.when(round_earth, math.inf).otherwise(lon + width).alias("east"))
    cuts = boxes.agg(F.percentile_approx("place", [k / BOXES for k in range(1, BOXES)])).first()[0] or []
    run = reduce(Column.__add__, [(F.col("place") > c).cast("int") for c in sorted(set(cuts))], F.lit(0))
    found = boxes.groupBy(run.alias("run")).agg(F.min("south"), F.max("north"), F.min("west"), F.max("east"))
    return pixels.where(reduce(Column.__or__, [
        F.col("lat").between(south, north) & F.col("lon").between(west, east)
        for _, south, north, west, east in found.collect()], F.lit(False)))


def pixels_in_circles(pixels: DataFrame, circles: DataFrame,
                      radius: str | None = None, radius_m: float | None = None,
                      earth_radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Pairs of (pixel, circle) with the pixel within the circle.

    ``circles`` carries centre columns ``circle_lat, circle_lon`` and either a
    radius column (``radius``, metres) or a constant ``radius_m``; the pixels
    carry ``lat, lon``.  All columns of both sides are kept.
    """
    r = F.lit(float(radius_m)) if radius_m is not None else F.col(radius)
    dist = haversine_m(F.col("circle_lat"), F.col("circle_lon"), F.col("lat"), F.col("lon"),
                       earth_radius_m)
    near = pixels_near_boxes(pixels, circles, r, earth_radius_m)
    return pixels_near_circles(near, circles, r, earth_radius_m).where(dist <= r)


def area_scenes(pixels: DataFrame, areas: DataFrame,
                earth_radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """For every area, the scenes with pixels inside its circle and their count.

    ``date`` and ``cloud_pct`` are the scene's own (minimum over its rows).
    """
    inside = pixels_in_circles(
        pixels.select("scene_id", "lat", "lon"),
        areas.select("area_id", F.col("center_lat").alias("circle_lat"),
                     F.col("center_lon").alias("circle_lon"), "buffer_m"),
        radius="buffer_m", earth_radius_m=earth_radius_m)
    counts = inside.groupBy("area_id", "scene_id").agg(F.count(F.lit(1)).alias("n_pixels"))
    scenes = pixels.groupBy("scene_id").agg(F.min("date").alias("date"),
                                            F.min("cloud_pct").alias("cloud_pct"))
    return (counts.join(scenes, "scene_id")
            .select("area_id", "scene_id", "date", "cloud_pct", "n_pixels"))


def _boundary_edges(corners: Column) -> Column:
    """Edges of a polygon, each from its lower to its upper end, whatever way it is listed."""
    def edge(corner: Column, i: Column) -> Column:
        ends = F.array(*[F.struct(c["lat"].alias("y"), c["lon"].alias("x")) for c in (
            corner, F.get(corners, (i + 1) % F.size(corners)))])
        return F.struct(F.array_min(ends).alias("low"), F.array_max(ends).alias("high"))

    return F.transform(corners, edge)


def _within_edges(edges: Column, x: Column, y: Column) -> Column:
    """Whether a point lies inside a polygon, which may be concave, or on its edge."""
    def side(e: Column) -> Column:
        """Below 0 left of the edge's line, 0 on it."""
        return ((x - e["low"]["x"]) * (e["high"]["y"] - e["low"]["y"])
                - (e["high"]["x"] - e["low"]["x"]) * (y - e["low"]["y"]))

    def touches(e: Column) -> Column:
        return (side(e) == 0) & y.between(e["low"]["y"], e["high"]["y"]) & x.between(
            F.least(e["low"]["x"], e["high"]["x"]), F.greatest(e["low"]["x"], e["high"]["x"]))

    # A ray to the right leaves the polygon as often as it enters, unless it starts inside.
    crossed = F.filter(edges, lambda e: (e["low"]["y"] <= y) & (y < e["high"]["y"]) & (side(e) < 0))
    return F.exists(edges, touches) | (F.size(crossed) % 2 == 1)


def pixels_in_fields(pixels: DataFrame, fields: DataFrame) -> DataFrame:
    """Pairs of (pixel, field) with the pixel inside the field's boundary or on its edge.

    ``fields`` has ``corners``, an array of ``lat`` and ``lon`` with any number of corners in
    either direction; coordinates count as a plane.  As with circles, each field is on the grid
    that fits its extent, where it touches four cells at most.
    """
    box = {f"{name}_{c}": of(F.col(f"corners.{c}")) for c in ("lat", "lon")
           for name, of in (("min", F.array_min), ("max", F.array_max))}
    extent = F.greatest(F.col("max_lat") - F.col("min_lat"), F.col("max_lon") - F.col("min_lon"))
    fields = fields.where(F.size("corners") > 2).withColumns(
        box | {"edges": _boundary_edges(F.col("corners"))}).withColumn(
            "grid", F.pow(F.lit(4.0), F.ceil(F.log(4.0, F.greatest(extent, F.lit(1e-6))))))
    grids = [r[0] for r in fields.select("grid").distinct().collect()]
    px = pixels.withColumn("grid", F.explode(F.array(*map(F.lit, grids)).cast("array<double>")))
    for c in ("lat", "lon"):
        px = px.withColumn(f"cell_{c}", F.floor(F.col(c) / F.col("grid")))
        fields = fields.withColumn(f"cell_{c}", F.explode(F.sequence(
            F.floor(F.col(f"min_{c}") / F.col("grid")), F.floor(F.col(f"max_{c}") / F.col("grid")))))
    keys = ["grid", "cell_lat", "cell_lon"]
    return px.join(fields, keys).where(_within_edges(F.col("edges"), F.col("lon"), F.col("lat"))
                                       ).drop(*keys, *box, "edges", "corners")


def field_condition(pixels: DataFrame, fields: DataFrame, ndvi_stress: float = DEFAULTS.ndvi_stress,
                    ndwi_stress: float = DEFAULTS.ndwi_stress) -> DataFrame:
    """How green each field is in each scene, and what share of its pixels is stressed.

    One row per ``area_id`` and ``scene_id`` with a pixel in the field.  A pixel is stressed if
    both NDVI and NDWI are low; one without an index is not.
    """
    stressed = (F.col("ndvi") < ndvi_stress) & (F.col("ndwi") < ndwi_stress)
    inside = pixels_in_fields(with_indices(pixels).select(
        "scene_id", "date", "lat", "lon", "ndvi", "ndwi"), fields.select("area_id", "corners"))
    return inside.groupBy("area_id", "scene_id").agg(
        F.min("date").alias("date"), F.count(F.lit(1)).alias("n_pixels"),
        F.avg("ndvi").alias("ndvi_mean"), F.avg("ndwi").alias("ndwi_mean"),
        (F.count_if(stressed) / F.count(F.lit(1))).alias("stressed_share"))


def _unit_hash(*cols: Column) -> Column:
    """Deterministic uniform number in [0, 1) from the given columns."""
    return (F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
            / F.lit(float(1 << 53)))


def sample_points(areas: DataFrame, seed: int = DEFAULTS.seed,
                  earth_radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """``n_points`` seeded random points uniform over each area's disc.

    The radius is ``buffer * sqrt(u1)`` and the bearing ``2 pi u2``, with
    ``u1, u2`` hashed from the area, the point number and the seed, so the
    points do not depend on partitioning or row order.  The point is placed
    at that great-circle distance and bearing from the centre, so its
    haversine distance to the centre equals the drawn radius.
    """
    n = F.coalesce(F.col("n_points"), F.lit(0))
    pts = (areas.where(n > 0)
           .select("area_id", "center_lat", "center_lon", "buffer_m",
                   F.explode(F.sequence(F.lit(0), n - 1)).alias("point_index")))
    u1 = _unit_hash(F.col("area_id"), F.col("point_index"), F.lit(seed), F.lit(1))
    u2 = _unit_hash(F.col("area_id"), F.col("point_index"), F.lit(seed), F.lit(2))
    delta = F.col("buffer_m") * F.sqrt(u1) / F.lit(earth_radius_m)
    theta = F.lit(2 * math.pi) * u2
    phi1, lmb1 = F.radians("center_lat"), F.radians("center_lon")
    phi2 = F.asin(F.sin(phi1) * F.cos(delta) + F.cos(phi1) * F.sin(delta) * F.cos(theta))
    lmb2 = lmb1 + F.atan2(F.sin(theta) * F.sin(delta) * F.cos(phi1),
                          F.cos(delta) - F.sin(phi1) * F.sin(phi2))
    return pts.select("area_id", F.col("point_index").cast("int").alias("point_index"),
                      F.degrees(phi2).alias("lat"), F.degrees(lmb2).alias("lon"))


def band_means(grouped_pixels: DataFrame, keys: list[str]) -> DataFrame:
    """Mean of each band's non-NULL values as double, and the pixel count."""
    return grouped_pixels.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pixels"),
        *[F.avg(F.col(b).cast("double")).alias(b) for b in BANDS])


def sample_at_points(pixels: DataFrame, points: DataFrame, radius_m: float,
                     point_keys: list[str], earth_radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Band means of each scene's pixels within ``radius_m`` of each point.

    ``points`` has ``point_keys`` and ``lat, lon``.  One row per point and
    scene with at least one such pixel, with the point's ``lat, lon``, the
    ``scene_id``, the scene's first ``date``, ``n_pixels`` and the band means.
    """
    pairs = pixels_in_circles(
        pixels.select("scene_id", "lat", "lon", *BANDS),
        points.select(*point_keys, F.col("lat").alias("circle_lat"),
                      F.col("lon").alias("circle_lon")),
        radius_m=radius_m, earth_radius_m=earth_radius_m)
    means = band_means(pairs, [*point_keys, "circle_lat", "circle_lon", "scene_id"])
    dates = pixels.groupBy("scene_id").agg(F.min("date").alias("date"))
    return means.join(dates, "scene_id").withColumnsRenamed({"circle_lat": "lat", "circle_lon": "lon"})


def median_composite(pixels: DataFrame) -> DataFrame:
    """Per-location median of each band (exact, interpolated) and indices from it.

    A location's group holds one value per scene over the chosen period, so
    its size is bounded by the number of scenes, not by the table.
    """
    comp = (pixels.groupBy("x_m", "y_m")
            .agg(F.count(F.lit(1)).alias("n_scenes"),
                 *[F.median(F.col(b).cast("double")).alias(b) for b in BANDS]))
    return with_indices(comp)


def export_rows(samples: DataFrame) -> DataFrame:
    """Point-export layout of sampled band means at points."""
    return (with_indices(samples).withColumns({
        "system_index": F.concat_ws("_", "scene_id", "area_id",
                                    F.col("point_index").cast("string")),
        "geo": geojson_point(F.col("lon"), F.col("lat")),
    }))


#: Sites that a cell of the nearest-site search may hold before it is split.
CELL_SITES = 256
#: Depth from which cells are not split further; they are then smaller than a millimetre.
MAX_DEPTH = 16


def nearest_sites(probes: DataFrame, sites: DataFrame, probe_id: str = "path",
                  cell_sites: int = CELL_SITES) -> DataFrame:
    """Closest site of each probe by Manhattan distance in degrees, exactly.

    The sites' area is cut into 4 x 4 cells, and each cell with more than ``cell_sites``
    sites again.  Every probe goes down this tree: from the boxes around the sites of each
    cell follows how near and how far its nearest site can be, and only cells that can
    hold the nearest of all are followed.  So a probe meets a few cells at each depth and
    the sites of a few small cells at the end, however far it is from all of them.

    Ties go to the smaller lat, then lon.  Without sites there are no rows; a probe without
    coordinates has none.
    """
    sites = stored(sites.select("lat", "lon").distinct(), "sites")
    south, north, west, east = scalars(sites, F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon"))
    if south is None:
        south = north = west = east = 0.0

    def cell(depth) -> list[Column]:
        # Multiplying by a power of four is exact, so cells nest.
        return [F.least(F.floor((F.col(c) - low) / ((high - low) or 1.0) * 4.0 ** depth),
                        F.lit(4 ** depth - 1)) for c, low, high in (
                            ("lat", south, north), ("lon", west, east))]

    p, q = F.col("probe_lat"), F.col("probe_lon")
    nearest = (F.greatest(F.col("south") - p, p - F.col("north"), F.lit(0.0))
               + F.greatest(F.col("west") - q, q - F.col("east"), F.lit(0.0)))
    farthest = (F.greatest(F.col("north") - p, p - F.col("south"))
                + F.greatest(F.col("east") - q, q - F.col("west")))
    columns = [probe_id, "probe_lat", "probe_lon", "depth", "y", "x", "split", "near", "far"]
    none = [F.lit(v).alias(c) for c, v in zip(columns[3:], (0, 0, 0, True, 0.0, float("inf")))]
    open_cells = probes.select(*columns[:3], *none)
    depth, split = 0, True
    while split:
        depth += 1
        y, x = cell(depth)
        cells = sites.groupBy(y.alias("y"), x.alias("x")).agg(
            F.count(F.lit(1)).alias("n"), F.min("lat").alias("south"), F.max("lat").alias("north"),
            F.min("lon").alias("west"), F.max("lon").alias("east"))
        split = depth < MAX_DEPTH and not cells.where(F.col("n") > cell_sites).isEmpty()
        inside = cells.withColumnsRenamed({"y": "cy", "x": "cx"})
        inside = F.broadcast(inside) if depth <= 2 else inside  # at most 256 cells
        below = open_cells.where("split").join(inside, (F.col("y") == F.floor(F.col("cy") / 4))
                                               & (F.col("x") == F.floor(F.col("cx") / 4)))
        below = below.select(*columns[:3], F.lit(depth).alias("depth"), F.col("cy").alias("y"),
                             F.col("cx").alias("x"), (F.col("n") > cell_sites).alias("split"),
                             nearest.alias("near"), farthest.alias("far"))
        surest = F.min("far").over(Window.partitionBy(probe_id, "probe_lat", "probe_lon"))
        # Stored, because the next depth reads it twice.
        open_cells = stored(open_cells.where("not split").unionByName(below).withColumn(
            "surest", surest).where("near <= surest").drop("surest"), "open_cells")
    # Each site is in one cell of each depth; the probe names the one that was not split.
    homes = sites.select("lat", "lon", F.explode(F.array(*[
        F.struct(F.lit(d).alias("depth"), *[c.alias(n) for c, n in zip(cell(d), "yx")])
        for d in range(1, depth + 1)])).alias("home")).select("lat", "lon", "home.*")
    distance = F.abs(F.col("lat") - p) + F.abs(F.col("lon") - q)
    return (open_cells.join(homes, ["depth", "y", "x"]).groupBy(*columns[:3])
            .agg(F.min(F.struct(distance.alias("distance"), "lat", "lon")).alias("best"))
            .select(*columns[:3], "best.lat", "best.lon", "best.distance"))
