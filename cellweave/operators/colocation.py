"""Co-location analysis: find subscribers in the same place at the same time.

A *bin* is a location, such as a cell or a gateway, and a time slot that starts at ``hour_start``.
Sharing a crowded bin is no evidence of a relationship, so pairs are generated only for bins of up
to ``max_size`` subscribers. Larger bins are dropped entirely, never downsampled.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellweave.functions.cells import CELL
from cellweave.functions.clock import HOUR, bin_start, utc_day
from cellweave.functions.geo import DEFAULT_PROJECTION, Plane
from cellweave.operators.calls import call_pairs, build_contact_graph, mutual_calls
from cellweave.operators.graph.model import order_endpoints
from cellweave.operators.ranking import top_n_per_group
from cellweave.operators.records import filter_by_seeds, is_session, get_valid_positions
from cellweave.operators.sets import find_shared_items
from cellweave.operators.skew import (
    find_heavy_keys,
    join_dimension,
    spread,
    get_rows_per_task,
    estimate_num_partitions,
)
from cellweave.operators.spatial import find_neighbour_pairs
from cellweave.operators.traces import get_most_visited_cells
from cellweave.sources.scratch import materialize, snapshot

MAX_BIN_SIZE = 20
CELL_BIN = (*CELL, "hour_start")


def distinct_presence(
    events: DataFrame, location_cols: Sequence[str], width: timedelta = HOUR
) -> DataFrame:
    """Return one row per distinct bin and ``imsi``."""
    return _bin_events(events, location_cols, width).distinct()


def collect_bins_within_limit(
    events: DataFrame,
    location_cols: Sequence[str],
    width: timedelta = HOUR,
    max_size: int = MAX_BIN_SIZE,
) -> DataFrame:
    """Return bins with at most ``max_size`` subscribers, each with a sorted ``members`` array.

    The partition count scales with the row count. A skewed bin large enough to fill a task is
    first truncated to ``max_size + 1`` subscribers, which is enough to detect that it exceeds the
    limit. ``events`` is scanned several times and should be cheap to read.
    """
    spark = events.sparkSession
    bin_key = [*location_cols, "hour_start"]
    binned = _bin_events(events, location_cols, width)
    if (
        heavy_keys := find_heavy_keys(binned, bin_key, get_rows_per_task(spark))
    ) is not None:
        heavy_bins = heavy_keys.select(F.struct(*bin_key).alias("_key"))
        join_condition = F.struct(*bin_key) == F.col("_key")
        heavy_rows = binned.join(heavy_bins, join_condition, "left_semi").distinct()
        truncated = top_n_per_group(heavy_rows, bin_key, ["imsi"], max_size + 1).drop(
            "place"
        )
        binned = binned.join(heavy_bins, join_condition, "left_anti").unionByName(
            truncated
        )
    presence = binned.repartition(
        estimate_num_partitions(spark, events.count()), *bin_key
    ).distinct()
    bin_window = (
        Window.partitionBy(*bin_key)
        .orderBy("imsi")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        top_n_per_group(presence, bin_key, ["imsi"], max_size + 1)
        .withColumn("members", F.collect_list("imsi").over(bin_window))
        .filter((F.col("place") == 1) & (F.size("members") <= max_size))
        .select(*bin_key, "members")
    )


def explode_member_pairs(bins: DataFrame) -> DataFrame:
    """Explode :func:`collect_bins_within_limit` output into one row per member pair ``a < b``."""
    bin_key = [column for column in bins.columns if column != "members"]
    remaining_members = F.slice("members", F.col("index") + 2, F.size("members"))
    return (
        bins.filter(F.size("members") > 1)
        .select("*", F.posexplode("members").alias("index", "a"))
        .select("a", F.explode(remaining_members).alias("b"), *bin_key)
    )


def find_colocations(
    positions: DataFrame, width: timedelta = HOUR, max_size: int = MAX_BIN_SIZE
) -> DataFrame:
    """Return one row per pair ``a < b`` and shared cell bin of at most ``max_size`` subscribers."""
    return explode_member_pairs(
        collect_bins_within_limit(get_valid_positions(positions), CELL, width, max_size)
    )


def find_shared_gateway_pairs(
    connections: DataFrame, width: timedelta = HOUR, max_size: int = MAX_BIN_SIZE
) -> DataFrame:
    """Count shared gateway bins and distinct gateways per pair, ignoring bins over ``max_size``."""
    return (
        explode_member_pairs(
            collect_bins_within_limit(
                connections.filter(is_session()), ["apn"], width, max_size
            )
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("n_bins"), F.count_distinct("apn").alias("n_apns"))
    )


def contact_graph(connections: DataFrame, colocations: DataFrame) -> DataFrame:
    """Union call and :func:`find_colocations` edges as ``a, b, edge_type, weight``.

    Weights are never summed across edge types.
    """
    call_edges = call_pairs(connections).selectExpr(
        "a", "b", "'call' AS edge_type", "calls_ab + calls_ba AS weight"
    )
    colocation_edges = colocations.groupBy("a", "b").agg(F.count("*").alias("weight"))
    return call_edges.unionByName(
        colocation_edges.withColumn("edge_type", F.lit("colocation"))
    )


def find_recurring_pairs(
    colocations: DataFrame,
    pair_cols: Sequence[str] = ("a", "b"),
    min_cells: int = 2,
    min_days: int = 2,
) -> DataFrame:
    """Return counts for pairs co-located in at least ``min_cells`` cells and ``min_days`` UTC days.

    Co-locations are counted to choose the number of partitions, then shuffled once. The maximum
    dense rank gives each distinct count; two distinct aggregates would expand every row into three.
    """
    colocation_snapshot = snapshot(
        colocations.select(*pair_cols, *CELL, utc_day("hour_start"))
    )
    pair_window = Window.partitionBy(*pair_cols)
    return (
        colocation_snapshot.rows.repartition(
            estimate_num_partitions(
                colocations.sparkSession, colocation_snapshot.measure
            ),
            *pair_cols,
        )
        .withColumn("cell_no", F.dense_rank().over(pair_window.orderBy(*CELL)))
        .withColumn("day_no", F.dense_rank().over(pair_window.orderBy("utc_day")))
        .groupBy(*pair_cols)
        .agg(
            F.count("*").alias("n_bins"),
            F.max("cell_no").cast("long").alias("n_cells"),
            F.max("day_no").cast("long").alias("n_days"),
        )
        .filter((F.col("n_cells") >= min_cells) & (F.col("n_days") >= min_days))
    )


def build_contact_links(
    connections: DataFrame, positions: DataFrame, min_seconds: int = 60
) -> DataFrame:
    """Build ``a, b, kind`` links from mutual calls ('call') and recurring co-locations ('place').

    A pair's calls must total at least ``min_seconds``.
    """
    call_links = mutual_calls(connections).filter(F.col("total_s") >= min_seconds)
    colocation_links = find_recurring_pairs(find_colocations(positions)).selectExpr(
        "a", "b", "'place'"
    )
    return call_links.selectExpr("a", "b", "'call' AS kind").union(colocation_links)


def with_call_contact_flag(pairs: DataFrame, connections: DataFrame) -> DataFrame:
    """Add ``in_touch``, which is true if the pair ``a < b`` has a call in either direction."""
    call_links = (
        build_contact_graph(connections)
        .links()
        .select("a", "b", F.lit(True).alias("in_touch"))
    )
    return pairs.join(call_links, ["a", "b"], "left").fillna(False, ["in_touch"])


def find_co_travelers(
    positions: DataFrame,
    subscribers: DataFrame,
    n_cells: int = 5,
    width: timedelta = HOUR,
    max_size: int = MAX_BIN_SIZE,
) -> DataFrame:
    """Find recurring companions of each subscriber (``ego``) in the ego's top ``n_cells`` cells.

    Other cells are filtered out before binning, but bin sizes count every subscriber in a cell.
    """
    valid_positions = get_valid_positions(positions)
    top_cells = get_most_visited_cells(
        filter_by_seeds(valid_positions, subscribers), n_cells
    )
    top_cells = materialize(top_cells.select(F.col("imsi").alias("ego"), *CELL))
    top_cell_positions = join_dimension(
        valid_positions, top_cells.select(*CELL).distinct(), CELL, "left_semi"
    )
    colocations = (
        collect_bins_within_limit(top_cell_positions, CELL, width, max_size)
        .withColumn("ego", F.explode("members"))
        .join(top_cells, ["ego", *CELL], "left_semi")
        .withColumn("companion", F.explode(F.array_remove("members", F.col("ego"))))
    )
    return find_recurring_pairs(colocations, ["ego", "companion"])


def find_nearby_colocations(
    positions: DataFrame,
    stations: DataFrame,
    radius_km: float = 0.2,
    width: timedelta = HOUR,
    max_size: int = MAX_BIN_SIZE,
    plane: Plane = DEFAULT_PROJECTION,
) -> DataFrame:
    """Find pairs ``a < b`` at stations within ``radius_km`` of each other in the same time slot.

    Each row includes ``hour_start, a_station, b_station``. Bins over ``max_size`` are ignored.
    """
    bins = collect_bins_within_limit(
        get_valid_positions(positions), CELL, width, max_size
    ).join(stations, list(CELL))
    bins = materialize(bins.select("id", "hour_start", "members"))
    station_pairs = find_neighbour_pairs(stations, radius_km, plane).filter(
        F.col("a") <= F.col("b")
    )
    is_ordered = F.col("one") < F.col("other")
    left_station = F.col("here")
    right_station = F.col("there")
    return (
        bins.toDF("here", "hour_start", "members")
        .join(spread(station_pairs.toDF("here", "there", "km"), ["here"]), "here")
        .join(bins.toDF("there", "hour_start", "others"), ["there", "hour_start"])
        .withColumn("one", F.explode("members"))
        .withColumn("other", F.explode("others"))
        .filter(
            is_ordered
            | ((F.col("one") > F.col("other")) & (left_station != right_station))
        )
        .select(
            *order_endpoints("one", "other"),
            "hour_start",
            F.when(is_ordered, left_station)
            .otherwise(right_station)
            .alias("a_station"),
            F.when(is_ordered, right_station)
            .otherwise(left_station)
            .alias("b_station"),
        )
    )


def find_co_moving_pairs(colocations: DataFrame, min_days: int = 2) -> DataFrame:
    """Find pairs co-located on at least ``min_days`` days, during which both changed cell.

    ``colocations`` is the output of :func:`find_nearby_colocations`.
    """
    station_cols = ("a_station", "b_station")

    def has_moved(column: str) -> Column:
        return F.min(f"least_{column}") < F.max(f"greatest_{column}")

    return (
        colocations.groupBy("a", "b", "hour_start")
        .agg(
            *(F.min(column).alias(f"least_{column}") for column in station_cols),
            *(F.max(column).alias(f"greatest_{column}") for column in station_cols),
        )
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("n_hours"),
            F.count_distinct(utc_day("hour_start")).alias("n_days"),
            (has_moved("a_station") & has_moved("b_station")).alias("both_moved"),
        )
        .filter(F.col("both_moved") & (F.col("n_days") >= min_days))
        .drop("both_moved")
    )


def find_gatherings(
    positions: DataFrame,
    connections: DataFrame,
    watchlist: DataFrame,
    min_size: int = 3,
    width: timedelta = HOUR,
) -> DataFrame:
    """Count watchlist members and call-linked pairs in bins of at least ``min_size`` subscribers.

    There is no upper limit on bin size. Linked pairs are counted from the bins shared by each
    call's endpoints, which avoids generating all pairs within a bin.
    """
    presence = materialize(
        distinct_presence(get_valid_positions(positions), CELL, width)
    )
    watchlist_flags = watchlist.select(
        "imsi", F.lit(True).alias("is_watched")
    ).distinct()
    gatherings = (
        join_dimension(presence, watchlist_flags, ["imsi"], "left")
        .groupBy(*CELL_BIN)
        .agg(
            F.count("*").alias("n_subscribers"),
            F.count("is_watched").alias("n_watched"),
        )
        .filter(F.col("n_subscribers") >= min_size)
    )
    link_counts = (
        find_shared_items(build_contact_graph(connections).links(), presence)
        .groupBy(*CELL_BIN)
        .agg(F.count("*").alias("n_linked_pairs"))
    )
    return gatherings.join(link_counts, list(CELL_BIN), "left").fillna(
        0, ["n_linked_pairs"]
    )


def _bin_events(
    events: DataFrame, location_cols: Sequence[str], width: timedelta
) -> DataFrame:
    return events.select(
        *location_cols, bin_start("ts", width).alias("hour_start"), "imsi"
    )
