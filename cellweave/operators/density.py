"""Exact density-based clustering whose cost stays linear in dense regions.

Points are assigned to a grid fine enough that any two in the same tile are within the search
radius (Gan and Tao 2015). Each tile then acts as one vertex, which avoids pairwise comparisons
inside it. Groups with few distinct points skip the grid and are clustered within a single row.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.geo import DEFAULT_PROJECTION, Plane, point
from cellweave.functions.rows import with_pushdown_barrier
from cellweave.operators.graph.components import edge_components
from cellweave.operators.ranking import top_n_per_group
from cellweave.operators.sequences import SkewAwareSequences
from cellweave.operators.skew import lookup_join
from cellweave.operators.spatial import distance_join
from cellweave.sources.scratch import materialize, snapshot

# Tiles with up to this many points are compared point by point.
MAX_COLLECTED_POINTS = 100

# Groups with up to this many locations are clustered in one row, using a long as a bitmask.
_MASK_BITS = 64
# Ratio of tile side to search radius, chosen to keep the diagonal just under the radius.
_TILE_SIDE_RATIO = 0.7
# Dense tiles are recursively split into this many subtiles along each axis.
_TILE_SPLIT_FACTOR = 4
# Degrees of latitude per slice when a subscriber has too many locations to number in one task.
_LATITUDE_SLICE = 1e-4


def assign_proximity_groups(
    points: DataFrame,
    radius_km: float,
    by: Sequence[str] = (),
    plane: Plane = DEFAULT_PROJECTION,
    max_listed: int = MAX_COLLECTED_POINTS,
) -> DataFrame:
    """Add ``group``, the minimum ``id`` in each point's connected component.

    Points are linked if they are within ``radius_km`` and in the same ``by`` group, in which ids
    must be unique. ``points`` is scanned twice and should be cheap to read.
    """
    tile_key = [*by, "tile_y", "tile_x"]
    tiled = points.select("*", *plane.tile(radius_km * _TILE_SIDE_RATIO))
    tiles = tiled.groupBy(*tile_key).agg(
        F.min("id").alias("tile"), (F.count("*") > max_listed).alias("is_crowded")
    )
    tiled_snapshot = snapshot(
        lookup_join(tiled, tiles, tile_key), F.count_if("is_crowded")
    )
    locations = tiled_snapshot.rows.select(*by, "tile", "lat", "lon", "is_crowded")

    neighbours = distance_join(
        locations.filter("NOT is_crowded"),
        locations,
        radius_km,
        by,
        plane,
        left_is_sparse=True,
    )
    links = neighbours.select(
        *by, F.col("a.tile").alias("src"), F.col("b.tile").alias("dst")
    )
    if tiled_snapshot.measure > 0:
        links = links.unionByName(
            _link_dense_tiles(locations.filter("is_crowded"), radius_km, by, plane)
        )
    components = edge_components(
        links.filter(F.col("src") != F.col("dst")).distinct(), by
    )
    grouped = lookup_join(
        tiled_snapshot.rows,
        components.withColumnRenamed("id", "tile"),
        [*by, "tile"],
        "left",
    )
    return grouped.select(
        *points.columns, F.coalesce("component", "tile").alias("group")
    )


def dbscan(
    points: DataFrame,
    by: Sequence[str],
    radius_km: float = 0.3,
    min_points: int = 5,
    plane: Plane = DEFAULT_PROJECTION,
) -> DataFrame:
    """Cluster the points of each ``by`` group with DBSCAN (Ester et al. 1996).

    Returns one row per *location* (distinct coordinate pair), with ``spot_no`` in coordinate order,
    ``n_points``, ``spot_kind`` ('core', 'border' or 'noise') and ``cluster_no``. A cluster's label
    is its minimum core ``spot_no``, and a border location takes the lowest label within the radius.

    Most subscribers have few locations, which are shuffled only once. Larger groups use the grid.
    """
    weighted = materialize(
        points.groupBy(*by, "lat", "lon").agg(F.count("*").alias("n_points"))
    )
    # Collect at most one location over the limit, which is enough to detect a large group.
    truncated = top_n_per_group(weighted, by, ["lat", "lon"], _MASK_BITS + 1)
    sorted_locations = F.sort_array(
        F.collect_list(F.struct("lat", "lon", "n_points"))
    ).alias("spots")
    is_large = F.size("spots") > _MASK_BITS
    groups = snapshot(
        truncated.groupBy(*by).agg(sorted_locations), F.count_if(is_large)
    )
    clustered = _cluster_small_groups(
        groups.rows.filter(~is_large), by, radius_km, min_points, plane
    )
    if groups.measure > 0:
        if by:
            weighted = lookup_join(
                weighted, groups.rows.filter(is_large).select(*by), by, "left_semi"
            )
        clustered = clustered.unionByName(
            _cluster_on_grid(weighted, by, radius_km, min_points, plane)
        )
    return clustered.select(
        *by,
        F.col("id").cast("int").alias("spot_no"),
        "lat",
        "lon",
        "n_points",
        "spot_kind",
        F.col("group").cast("int").alias("cluster_no"),
    )


def _cluster_small_groups(
    groups: DataFrame,
    by: Sequence[str],
    radius_km: float,
    min_points: int,
    plane: Plane,
) -> DataFrame:
    """Assign ``id``, ``spot_kind`` and ``group`` to each location in the sorted ``spots`` arrays.

    Sets of locations are bitmasks. Each location starts with its core neighbours, then the
    transitive closure merges each core's mask into every mask containing that core (Warshall 1962).
    A core's final mask covers its cluster and a border location's covers all neighbouring clusters,
    so in both cases the lowest set bit identifies the group.
    """
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def sum_array(array_col: str, term: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(F.transform(array_col, term), zero, lambda acc, x: acc + x)

    def bit_if(condition: Column, index: Column) -> Column:
        return F.when(condition, F.call_function("shiftleft", one, index)).otherwise(
            zero
        )

    def build_neighbour_mask(location: Column) -> Column:
        return sum_array(
            "spots",
            lambda other, index: bit_if(
                plane.distance(location, other) <= radius_km, index
            ),
        )

    def count_points(mask: Column) -> Column:
        return sum_array(
            "spots",
            lambda location, index: location["n_points"] * F.getbit(mask, index),
        )

    def propagate_mask(masks: Column, index: Column) -> Column:
        return F.transform(
            masks, lambda mask: mask.bitwiseOR(masks[index] * F.getbit(mask, index))
        )

    core_mask = sum_array(
        "near", lambda mask, index: bit_if(count_points(mask) >= min_points, index)
    )
    core_neighbours = F.transform("near", lambda mask: mask.bitwiseAND(F.col("cores")))
    closure = F.aggregate(
        F.transform("near", lambda _, index: index), core_neighbours, propagate_mask
    )
    index = F.col("index")
    reachable_cores = F.col("held")
    kind = F.when(F.getbit("cores", index) == 1, "core").when(
        reachable_cores != 0, "border"
    )
    # Subtracting one flips the bits up to the lowest set bit, and overflows only on the sign bit.
    n_flipped = F.bit_count(
        reachable_cores.bitwiseXOR(F.try_subtract(reachable_cores, one))
    )
    lowest_bit = F.when(reachable_cores != 0, F.coalesce(n_flipped, F.lit(_MASK_BITS)))
    return (
        groups.select(
            "*", with_pushdown_barrier(near=F.transform("spots", build_neighbour_mask))
        )
        .select("*", with_pushdown_barrier(cores=core_mask))
        .select("*", F.posexplode(closure).alias("index", "held"))
        .withColumn("spot", F.col("spots")[index])
        .select(
            *by,
            "spot.*",
            (index + 1).alias("id"),
            lowest_bit.alias("group"),
            kind.otherwise("noise").alias("spot_kind"),
        )
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in (*by, "lat", "lon")))
    )


def _cluster_on_grid(
    weighted: DataFrame,
    by: Sequence[str],
    radius_km: float,
    min_points: int,
    plane: Plane,
) -> DataFrame:
    """Assign ``id``, ``spot_kind`` and ``group`` to the locations in groups of any size."""
    sequences = SkewAwareSequences.of(
        weighted, by, ["lat", "lon"], F.floor(F.col("lat") / _LATITUDE_SLICE)
    )
    locations = materialize(sequences.with_count("id").rows())
    non_core = materialize(
        _find_non_core_locations(locations, by, radius_km, min_points, plane)
    )
    cores = assign_proximity_groups(
        locations.join(non_core, [*by, "id"], "left_anti"), radius_km, by, plane
    )
    border_and_noise = (
        non_core.withColumn("other", F.explode("others"))
        .join(
            cores.select(*by, F.col("id").alias("other"), "group"),
            [*by, "other"],
            "left",
        )
        .groupBy(*locations.columns)
        .agg(F.min("group").alias("group"))
        .withColumn("spot_kind", F.when(F.isnull("group"), "noise").otherwise("border"))
    )
    return border_and_noise.unionByName(cores.withColumn("spot_kind", F.lit("core")))


def _find_non_core_locations(
    locations: DataFrame,
    by: Sequence[str],
    radius_km: float,
    min_points: int,
    plane: Plane,
) -> DataFrame:
    """Return locations with under ``min_points`` in range, with neighbour ids as ``others``.

    Every location in a tile with enough points is core, so only sparse tiles need a neighbour
    search. At most ``min_points`` neighbours are collected, which is enough to identify a core.
    """
    tile_key = [*by, "tile_y", "tile_x"]
    tiled = locations.select("*", *plane.tile(radius_km * _TILE_SIDE_RATIO))
    weight = F.sum("n_points").alias("weight")
    is_sparse = F.col("weight") < min_points
    candidates = lookup_join(
        tiled,
        tiled.groupBy(*tile_key).agg(weight).filter(is_sparse),
        tile_key,
        "left_semi",
    )
    neighbours = distance_join(
        candidates.select(*locations.columns),
        locations,
        radius_km,
        by,
        plane,
        left_is_sparse=True,
    )
    return (
        top_n_per_group(
            neighbours.select(*by, "a", "b.id", "b.n_points"),
            [*by, "a"],
            ["id"],
            min_points,
        )
        .groupBy(*by, "a")
        .agg(weight, F.collect_list("id").alias("others"))
        .filter(is_sparse)
        .select(*by, "a.*", "others")
    )


def _link_dense_tiles(
    locations: DataFrame, radius_km: float, by: Sequence[str], plane: Plane
) -> DataFrame:
    """Return ``src, dst`` edges between dense tiles that have locations within ``radius_km``.

    A pair of subtiles is linked if their sample locations are within the radius, and pruned if
    their bounding boxes are not. Only unresolved pairs are subdivided and compared again. In the
    worst case, this terminates when each subtile contains a single location.
    """
    side_km = radius_km * _TILE_SIDE_RATIO
    root_tiles = materialize(
        _split_into_subtiles(locations, by, side_km, plane).drop("parent")
    )
    samples = root_tiles.select("*", "box.sample.*")
    nearby_tiles = distance_join(
        samples, samples, 3 * radius_km, by, plane, left_is_sparse=True
    )
    pairs = nearby_tiles.filter("a.tile < b.tile")
    edge_key = [*by, "src", "dst"]
    is_linked = (
        plane.distance(F.col("a.box.sample"), F.col("b.box.sample")) <= radius_km
    )
    links: list[DataFrame] = []
    while True:
        candidates = snapshot(
            pairs.filter(
                _min_box_distance(F.col("a.box"), F.col("b.box"), plane) <= radius_km
            ).select(
                *by,
                F.col("a.tile").alias("src"),
                F.col("b.tile").alias("dst"),
                F.col("a.part").alias("src_part"),
                F.col("b.part").alias("dst_part"),
                is_linked.alias("is_linked"),
            ),
            F.count_if(~F.col("is_linked")),
        )
        links.append(candidates.rows.filter("is_linked").select(*edge_key).distinct())
        if candidates.measure == 0:
            return reduce(DataFrame.unionByName, links)
        side_km /= _TILE_SPLIT_FACTOR
        subtiles = _split_into_subtiles(locations, by, side_km, plane)
        pairs = candidates.rows.join(links[-1], edge_key, "left_anti")
        for endpoint, alias in (("src", "a"), ("dst", "b")):
            children = subtiles.select(
                *by,
                F.col("tile").alias(endpoint),
                F.col("parent").alias(f"{endpoint}_part"),
                F.struct("tile", "part", "box").alias(alias),
            )
            pairs = pairs.join(children, [*by, endpoint, f"{endpoint}_part"])


def _split_into_subtiles(
    locations: DataFrame, by: Sequence[str], side_km: float, plane: Plane
) -> DataFrame:
    """Return each subtile (``part``) of size ``side_km`` with its ``parent`` and bounding box."""
    bounding_box = F.struct(
        F.min("lat").alias("south"),
        F.max("lat").alias("north"),
        F.min("lon").alias("west"),
        F.max("lon").alias("east"),
        F.min(point()).alias("sample"),
    )
    subtile = F.array(*plane.tile(side_km))
    parent = F.array(*plane.tile(side_km * _TILE_SPLIT_FACTOR))
    return locations.groupBy(
        *by, "tile", subtile.alias("part"), parent.alias("parent")
    ).agg(bounding_box.alias("box"))


def _min_box_distance(a: Column, b: Column, plane: Plane) -> Column:
    return plane.length(
        F.greatest(a["south"] - b["north"], b["south"] - a["north"], F.lit(0.0)),
        F.greatest(a["west"] - b["east"], b["west"] - a["east"], F.lit(0.0)),
    )
