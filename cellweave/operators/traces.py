"""Subscriber mobility analysis: trajectories, stays, weekly profiles and impossible travel.

Position fixes are ordered by timestamp and then by cell, and tied counts resolve to the lowest
cell. Rankings use per-cell counts, and subscribers with very many cells are split across tasks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.cells import CELL, cell_fields, cell_label
from cellweave.functions.clock import (
    day_of_week,
    hour_of_day,
    hours_between,
    is_night,
    is_office_hours,
    seconds_between,
)
from cellweave.functions.geo import DEFAULT_PROJECTION, Plane, point
from cellweave.operators.graph.components import label_propagation
from cellweave.operators.graph.model import Graph
from cellweave.operators.graph.pagerank import pagerank
from cellweave.operators.groups import SkewAwareGroups
from cellweave.operators.ranking import top_n_per_group
from cellweave.operators.records import get_distinct_fixes, get_valid_positions
from cellweave.operators.sequences import SkewAwareSequences
from cellweave.operators.skew import join_dimension, lookup_join
from cellweave.parallel import run_concurrently
from cellweave.sources.scratch import materialize

MAX_KMH = 200.0


def build_traces(
    positions: DataFrame,
    by: Sequence[str] = ("imsi",),
    num_partitions: int | None = None,
) -> SkewAwareSequences:
    """Deduplicate and sort the positions in each ``by`` group, using ``num_partitions`` if given."""
    return SkewAwareSequences.in_time(positions, by, CELL, num_partitions)


def is_cell_change() -> Column:
    """Check whether a fix starts its trace or is in a different cell from the ``previous`` fix."""
    return ~F.expr(" AND ".join(f"{field} <=> previous.{field}" for field in CELL))


def build_trajectory(
    positions: DataFrame, stations: DataFrame, plane: Plane = DEFAULT_PROJECTION
) -> DataFrame:
    """Return each fix with its ``step_no``, previous cell, and seconds and km since the last fix.

    ``km`` is null if either cell is missing from ``stations``.
    """
    steps = (
        build_traces(get_valid_positions(positions))
        .with_previous("previous")
        .with_count("step_no")
        .rows()
    )
    prev_cell_cols = [f"prev_{field}" for field in CELL]
    sites = stations.select(*CELL, point())
    return (
        steps.select("*", *cell_fields("previous", "prev_"))
        .join(sites.toDF(*CELL, "site"), list(CELL), "left")
        .join(sites.toDF(*prev_cell_cols, "previous_site"), prev_cell_cols, "left")
        .select(
            "imsi",
            "step_no",
            "ts",
            *CELL,
            *prev_cell_cols,
            seconds_between("previous.ts", "ts").alias("gap_s"),
            plane.distance(F.col("site"), F.col("previous_site")).alias("km"),
        )
    )


def detect_stays(positions: DataFrame, max_gap: timedelta | None = None) -> DataFrame:
    """Sessionize consecutive fixes in a cell into stays. A gap over ``max_gap`` also ends a stay."""
    is_new_stay = is_cell_change()
    if max_gap is not None:
        is_new_stay |= seconds_between("previous.ts", "ts") > max_gap.total_seconds()

    def aggregate_stays(fixes: DataFrame) -> DataFrame:
        return fixes.groupBy("imsi", "stay_no", *CELL).agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_fixes"),
        )

    traces = build_traces(get_valid_positions(positions)).with_previous("previous")
    return traces.with_count("stay_no", is_new_stay).rows(aggregate_stays)


def count_transitions(positions: DataFrame, quick_threshold: timedelta) -> DataFrame:
    """Count moves, distinct subscribers and moves within ``quick_threshold`` per ordered cell pair."""
    is_quick = seconds_between("previous.ts", "ts") <= quick_threshold.total_seconds()
    return (
        _get_arrivals(positions)
        .filter(F.isnotnull("previous"))
        .groupBy(*cell_fields("previous", "prev_"), *CELL)
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("imsi").alias("n_subscribers"),
            F.count_if(is_quick).alias("n_quick_moves"),
        )
    )


def detect_regions(
    positions: DataFrame, rank_iterations: int = 10, label_iterations: int = 5
) -> DataFrame:
    """Return each visited cell's ``pagerank``, ``region`` and region size ``n_cells``.

    Uses the transition graph, with one edge per ordered cell pair weighted by its number of moves.
    """
    src_cell = F.when(
        F.isnotnull("previous"), F.struct(*cell_fields("previous"))
    ).alias("src")
    grouped = _get_arrivals(positions).groupBy(src_cell, F.struct(*CELL).alias("dst"))
    arrivals = materialize(grouped.agg(F.count("*").alias("n_moves")))
    cells = materialize(arrivals.select(F.col("dst").alias("id")).distinct())
    graph = Graph(cells, arrivals.filter(F.isnotnull("src")), is_simple=True)
    ranks, labels = run_concurrently(
        positions.sparkSession,
        lambda: pagerank(graph, iterations=rank_iterations, weight="n_moves"),
        lambda: materialize(
            label_propagation(graph, label_iterations, weight="n_moves")
        ),
    )
    region_sizes = (
        labels.groupBy("label")
        .agg(F.count("*").alias("n_cells"))
        .select("*", "label.*")
    )
    regions = region_sizes.select("label", cell_label().alias("region"), "n_cells")
    cell_regions = lookup_join(labels, regions, ["label"]).join(ranks, "id")
    return cell_regions.select("id.*", "pagerank", "region", "n_cells")


def join_stations(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Return valid positions in known cells, with the station's ``id``, ``lat`` and ``lon``."""
    enriched = join_dimension(get_valid_positions(positions), stations, CELL)
    return enriched.select("imsi", "ts", *CELL, "id", "lat", "lon")


def detect_impossible_travel(
    positions: DataFrame,
    stations: DataFrame,
    max_kmh: float = MAX_KMH,
    plane: Plane = DEFAULT_PROJECTION,
) -> DataFrame:
    """Return the steps between known cells whose implied speed exceeds ``max_kmh``."""
    steps = build_traces(join_stations(positions, stations)).with_previous(
        "previous", "id", "lat", "lon"
    )
    km = plane.distance(point(), F.col("previous"))
    hours = hours_between("previous.ts", "ts")
    return (
        steps.rows()
        .filter(km > max_kmh * hours)
        .select(
            "imsi",
            F.col("previous.ts").alias("from_ts"),
            F.col("previous.id").alias("from_station"),
            F.col("ts").alias("to_ts"),
            F.col("id").alias("to_station"),
            km.alias("km"),
            F.try_divide(km, hours).alias("speed_kmh"),
        )
    )


def count_cell_visits(positions: DataFrame, *group_cols: Column) -> DataFrame:
    """Count distinct fixes as ``n_fixes`` per subscriber, cell and any extra ``group_cols``."""
    return (
        get_distinct_fixes(positions)
        .groupBy("imsi", *group_cols, *CELL)
        .agg(F.count("*").alias("n_fixes"))
    )


def rank_cells_by_visits(positions: DataFrame) -> DataFrame:
    """Rank each subscriber's cells, most visited first, adding ``place`` and ``fix_share``."""
    visits = SkewAwareGroups.of(count_cell_visits(positions), ["imsi"])
    ranked = visits.with_place(_order_by_visits_desc()).with_shares(fix_share="n_fixes")
    return ranked.rows().select("imsi", "place", *CELL, "n_fixes", "fix_share")


def get_most_visited_cells(positions: DataFrame, n: int = 5) -> DataFrame:
    """Return each subscriber's top ``n`` cells from :func:`rank_cells_by_visits`."""
    return rank_cells_by_visits(positions).filter(F.col("place") <= n)


def build_weekly_profile(
    positions: DataFrame, n: int = 3, zone: str = "UTC"
) -> DataFrame:
    """Return each subscriber's ``n`` most visited cells for every weekday and hour."""
    group_keys = ["imsi", "day_of_week", "hour_of_day"]
    visits = count_cell_visits(
        positions, day_of_week("ts", zone), hour_of_day("ts", zone)
    )
    top_cells = top_n_per_group(visits, group_keys, _order_by_visits_desc(), n)
    return top_cells.select(*group_keys, "place", *CELL, "n_fixes")


def infer_home_and_work(positions: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return each subscriber's most visited cell at night and in office hours, with fix counts."""
    periods = {"home": is_night("ts", zone), "work": is_office_hours("ts", zone)}

    def get_top_cell(period: str) -> Column:
        candidate = F.struct((-F.col(period)).alias("minus_fixes"), *CELL)
        return F.min(F.when(F.col(period) > 0, candidate)).alias(period)

    def flatten_top_cell(period: str) -> list[Column]:
        count = F.coalesce(-F.col(period)["minus_fixes"], F.lit(0))
        return [*cell_fields(period, f"{period}_"), count.alias(f"{period}_fixes")]

    return (
        get_distinct_fixes(positions)
        .groupBy("imsi", *CELL)
        .agg(
            *(
                F.count_if(condition).alias(period)
                for period, condition in periods.items()
            )
        )
        .groupBy("imsi")
        .agg(*map(get_top_cell, periods))
        .select("imsi", *flatten_top_cell("home"), *flatten_top_cell("work"))
    )


def keep_last_position(known: DataFrame) -> DataFrame:
    """Merge rows of ``imsi, first_ts, last_ts`` and cell into one row per subscriber.

    Keeps the cell with the latest ``last_ts``. The merge is commutative and associative.
    """
    latest = F.min(F.struct(-F.unix_micros("last_ts"), *CELL)).alias("latest")
    return (
        known.groupBy("imsi")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            latest,
        )
        .select("imsi", "first_ts", "last_ts", *cell_fields("latest"))
    )


def _get_arrivals(positions: DataFrame) -> DataFrame:
    """Return the first fix of every stay, with the ``previous`` fix if there is one."""
    return (
        build_traces(get_valid_positions(positions))
        .with_previous("previous")
        .rows()
        .filter(is_cell_change())
    )


def _order_by_visits_desc() -> list[Column | str]:
    return [F.desc("n_fixes"), *CELL]
