"""Spatial joins, implemented as an equi-join on grid tiles followed by an exact predicate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.geo import (
    DEFAULT_PROJECTION,
    Plane,
    encode_geohash,
    geohash_tile,
    point,
    polygon_contains,
)
from cellweave.operators.ranking import with_row_number
from cellweave.operators.skew import lookup_join, salted_join
from cellweave.sources.scratch import materialize

# Grid tiles with more points than this are split across tasks.
POINTS_PER_SHARD = 500
# Maximum number of landmarks sent to every task as a single array.
MAX_INLINE_LANDMARKS = 1_000

# Pad tiles and bounding boxes so that floating-point error cannot drop a match.
_MARGIN = 1e-9
# Bounding-box grid tiles range from 2^-14 degrees (7 m) to a size covering any usable coordinate.
_FINEST_LEVEL, _MAX_DEGREES = -14, 1024.0
_LANDMARK_BLOCKS = 256


def distance_join(
    left: DataFrame,
    right: DataFrame,
    max_km: float,
    by: Sequence[str] = (),
    plane: Plane = DEFAULT_PROJECTION,
    left_is_sparse: bool = False,
) -> DataFrame:
    """Join rows in the same ``by`` group that are at most ``max_km`` apart.

    Returns ``by``, each side's remaining columns as the structs ``a`` and ``b``, and ``km``.
    Dense tiles are salted, which scans ``right`` twice. Set ``left_is_sparse`` to skip salting
    when ``left`` is known to have only a few rows near any one location.
    """

    def assign_tiles(df: DataFrame, alias: str) -> DataFrame:
        value_cols = [column for column in df.columns if column not in by]
        return df.select(
            *by, *plane.tile(max_km + _MARGIN), F.struct(*value_cols).alias(alias)
        )

    join_keys = [*by, "tile_y", "tile_x"]
    probes = _with_adjacent_tiles(assign_tiles(left, "a"))
    targets = assign_tiles(right, "b")
    if left_is_sparse:
        pairs = probes.join(targets, join_keys)
    else:
        pairs = salted_join(probes, targets, join_keys, POINTS_PER_SHARD)
    distance = plane.distance(F.col("a"), F.col("b")).alias("km")
    return pairs.select(*by, "a", "b", distance).filter(F.col("km") <= max_km)


def find_neighbour_pairs(
    stations: DataFrame, max_km: float, plane: Plane = DEFAULT_PROJECTION
) -> DataFrame:
    """Return ``a, b, km`` for station ids within ``max_km``, including both orders and self-pairs."""
    sites = stations.select("id", "lat", "lon")
    pairs = distance_join(sites, sites, max_km, plane=plane)
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), "km")


def filter_within_radius(
    points: DataFrame,
    lat: float,
    lon: float,
    radius_km: float,
    plane: Plane = DEFAULT_PROJECTION,
) -> DataFrame:
    """Keep points less than ``radius_km`` from a centre, pushing the bounding box down to the scan."""
    dlat = radius_km / plane.km_per_lat + _MARGIN
    dlon = radius_km / plane.km_per_lon + _MARGIN
    return (
        points.filter(F.col("lat").between(lat - dlat, lat + dlat))
        .filter(F.col("lon").between(lon - dlon, lon + dlon))
        .filter(plane.length(F.col("lat") - lat, F.col("lon") - lon) < radius_km)
    )


def join_within_circles(
    points: DataFrame, zones: DataFrame, plane: Plane = DEFAULT_PROJECTION
) -> DataFrame:
    """Join each point to every ``zone`` centred less than ``radius_km`` away, adding ``km``."""
    dlat = F.col("radius_km") / plane.km_per_lat
    dlon = F.col("radius_km") / plane.km_per_lon
    lat, lon = F.col("lat"), F.col("lon")
    zone_boxes = zones.select(
        F.struct(*zones.columns).alias("zone"),
        _bounding_box(lat - dlat, lat + dlat, lon - dlon, lon + dlon),
    )
    return (
        _bounding_box_join(points, zone_boxes)
        .withColumn("km", plane.distance(point(), F.col("zone")))
        .filter(F.col("km") < F.col("zone.radius_km"))
    )


def join_within_polygons(points: DataFrame, fences: DataFrame) -> DataFrame:
    """Join each point to the ``fence_id`` of every polygon ``ring`` that contains it.

    Rings with fewer than three vertices or a missing coordinate are ignored. Many positions share
    a cell site's coordinates, so the point-in-polygon test runs once per distinct location.
    """
    lats, lons = F.col("ring.lat"), F.col("ring.lon")
    has_missing_coord = F.exists(
        F.concat(lats, lons), lambda value: value.isNull() | F.isnan(value)
    )
    fence_boxes = fences.filter((F.size("ring") >= 3) & ~has_missing_coord).select(
        "fence_id",
        "ring",
        _bounding_box(
            F.array_min(lats), F.array_max(lats), F.array_min(lons), F.array_max(lons)
        ),
    )
    matches = (
        _bounding_box_join(points.select("lat", "lon").distinct(), fence_boxes)
        .filter(polygon_contains(F.col("ring"), point()))
        .select("lat", "lon", "fence_id")
    )
    return points.join(materialize(matches), ["lat", "lon"])


def summarize_visitors(points: DataFrame, area: Column | str) -> DataFrame:
    """Return the distinct point count and first and last timestamps per ``area`` and subscriber."""
    distinct_points = points.select(area, "imsi", "ts", "lat", "lon").distinct()
    return distinct_points.groupBy(distinct_points.columns[0], "imsi").agg(
        F.count("*").alias("n_points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def assign_zones(
    stations: DataFrame,
    zones: DataFrame,
    default: str = "elsewhere",
    plane: Plane = DEFAULT_PROJECTION,
) -> DataFrame:
    """Add ``zone_id, zone_name, km`` of the first zone containing each station, by priority and id."""
    first_zone = F.min(
        F.struct("zone.priority", "zone.zone_id", "zone.zone_name", "km")
    )
    assignments = (
        join_within_circles(stations, zones, plane)
        .groupBy("id")
        .agg(first_zone.alias("zone"))
    )
    return stations.join(assignments, "id", "left").select(
        *stations.columns,
        "zone.zone_id",
        F.coalesce("zone.zone_name", F.lit(default)).alias("zone_name"),
        "zone.km",
    )


def compute_landmark_distances(
    stations: DataFrame,
    zones: DataFrame,
    plane: Plane = DEFAULT_PROJECTION,
    max_inline: int = MAX_INLINE_LANDMARKS,
) -> DataFrame:
    """Return ``station_id, zone_id, km, place`` per station and zone centre, ranked nearest first.

    With up to ``max_inline`` landmarks, distances are computed and sorted within each station's
    row, avoiding a shuffle. With more, the landmarks are joined to hash buckets of stations.
    """
    sites = stations.select(F.col("id").alias("station_id"), "lat", "lon")
    landmarks = zones.select(F.struct("zone_id", "lat", "lon").alias("mark"))

    def build_distance_entry(landmark: Column) -> Column:
        return F.struct(
            plane.distance(point(), landmark).alias("km"),
            landmark["zone_id"].alias("zone_id"),
        )

    if landmarks.count() <= max_inline:
        with_landmarks = sites.withColumn(
            "marks", landmarks.agg(F.collect_list("mark")).scalar()
        )
        nearest_first = F.posexplode(
            F.sort_array(F.transform("marks", build_distance_entry))
        )
        ranked = with_landmarks.select(
            "station_id", nearest_first.alias("index", "entry")
        )
        ranked = ranked.withColumn("place", F.col("index") + 1)
    else:
        station_bucket = F.pmod(F.xxhash64("station_id"), F.lit(_LANDMARK_BLOCKS))
        all_buckets = F.explode(F.sequence(F.lit(0), F.lit(_LANDMARK_BLOCKS - 1)))
        bucketed_sites = sites.withColumn("block", station_bucket)
        entries = bucketed_sites.join(
            landmarks.withColumn("block", all_buckets), "block"
        ).select("station_id", build_distance_entry(F.col("mark")).alias("entry"))
        ranked = with_row_number(entries, ["station_id"], ["entry"])
    return ranked.select("station_id", "entry.zone_id", "entry.km", "place")


def geohash_density(points: DataFrame, precision: int = 6) -> DataFrame:
    """Count points and distinct subscribers per tile, encoding geohashes only after aggregation."""
    return (
        points.groupBy(*geohash_tile(precision))
        .agg(
            F.count("*").alias("n_points"),
            F.count_distinct("imsi").alias("n_subscribers"),
        )
        .select(encode_geohash(precision).alias("geohash"), "n_points", "n_subscribers")
    )


def gi_star(
    load: DataFrame,
    value: str,
    max_km: float = 1.0,
    by: Sequence[str] = (),
    plane: Plane = DEFAULT_PROJECTION,
) -> DataFrame:
    """Add ``n_neighbours`` and the hot-spot score ``gi_star`` of ``value`` (Ord and Getis 1995).

    A row's neighbours are the rows in its ``by`` group within ``max_km``, including itself. The
    score is null if they make up the whole group or all values are equal. Rows at the same site
    are pre-aggregated before the distance join.
    """
    load = materialize(load)
    site_keys = [*by, "lat", "lon"]
    site_totals = load.groupBy(*site_keys).agg(
        F.count("*").alias("n"), F.sum(value).alias("total")
    )
    neighbour_totals = (
        distance_join(site_totals.select(*site_keys), site_totals, max_km, by, plane)
        .groupBy(*by, "a.lat", "a.lon")
        .agg(F.sum("b.n").alias("n_neighbours"), F.sum("b.total").alias("near_total"))
    )
    group_stats = F.struct(
        F.count("*").alias("n"),
        F.avg(value).alias("mean"),
        F.when(F.min(value) < F.max(value), F.stddev_pop(value)).alias("sd"),
    ).alias("overall")
    enriched = lookup_join(load, neighbour_totals, site_keys)
    if by:
        enriched = lookup_join(enriched, load.groupBy(*by).agg(group_stats), by)
    else:
        enriched = enriched.withColumn("overall", load.agg(group_stats).scalar())
    n, w = F.col("overall.n"), F.col("n_neighbours")
    deviation = F.col("near_total") - F.col("overall.mean") * w
    std_error = F.col("overall.sd") * F.sqrt(F.try_divide(w * (n - w), n - 1))
    return enriched.select(
        *load.columns, w, F.try_divide(deviation, std_error).alias("gi_star")
    )


def _with_adjacent_tiles(rows: DataFrame) -> DataFrame:
    for axis in ("tile_y", "tile_x"):
        rows = rows.withColumn(
            axis, F.explode(F.array(F.col(axis) - 1, axis, F.col(axis) + 1))
        )
    return rows


def _bounding_box(south: Column, north: Column, west: Column, east: Column) -> Column:
    def pad_and_clamp(degrees: Column, margin: float) -> Column:
        return F.least(
            F.greatest(degrees + margin, F.lit(-_MAX_DEGREES)), F.lit(_MAX_DEGREES)
        )

    return F.struct(
        pad_and_clamp(south, -_MARGIN).alias("south"),
        pad_and_clamp(north, _MARGIN).alias("north"),
        pad_and_clamp(west, -_MARGIN).alias("west"),
        pad_and_clamp(east, _MARGIN).alias("east"),
    ).alias("box")


def _bounding_box_join(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Join each point to the shapes whose bounding ``box`` contains it.

    Each shape is indexed at the grid level whose tiles (2^level degrees wide) are about half its
    size, so it spans at most nine tiles regardless of scale. Each point looks up its tile at every
    level in use, of which there are at most 25.
    """
    south, north, west, east = (
        F.col("box")[side] for side in ("south", "north", "west", "east")
    )
    grid_level = F.ceil(F.log2(F.greatest(north - south, east - west))) - 1
    shapes = shapes.filter((south <= north) & (west <= east)).withColumn(
        "tile_side", F.pow(F.lit(2.0), F.greatest(grid_level, F.lit(_FINEST_LEVEL)))
    )
    tile_sizes = [
        row.tile_side for row in shapes.select("tile_side").distinct().collect()
    ]

    def to_tile_index(degrees: Column) -> Column:
        return F.floor(degrees / F.col("tile_side"))

    shape_tiles = shapes.withColumn(
        "tile_y", F.explode(F.sequence(to_tile_index(south), to_tile_index(north)))
    )
    shape_tiles = shape_tiles.withColumn(
        "tile_x", F.explode(F.sequence(to_tile_index(west), to_tile_index(east)))
    )
    join_keys = ["tile_side", "tile_y", "tile_x"]
    return (
        points.withColumn(
            "tile_side", F.explode(F.lit(tile_sizes).cast("array<double>"))
        )
        .withColumns(
            {
                "tile_y": to_tile_index(F.col("lat")),
                "tile_x": to_tile_index(F.col("lon")),
            }
        )
        .join(shape_tiles, join_keys)
        .filter(F.col("lat").between(south, north) & F.col("lon").between(west, east))
        .drop("box", *join_keys)
    )
