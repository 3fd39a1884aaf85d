"""Fraud review jobs. Each writes a set of detail tables and aggregates them into a summary."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.functions.cells import cell_label
from cellweave.functions.clock import DAY, WEEK, as_datetime
from cellweave.functions.geo import DEFAULT_PROJECTION, Plane
from cellweave.operators import (
    calls,
    colocation,
    gateways,
    load,
    origins,
    sets,
    spatial,
    traces,
)
from cellweave.operators.asof import DEFAULT_TTL
from cellweave.operators.density import dbscan
from cellweave.operators.graph.ego import compute_ego_member_metrics
from cellweave.operators.graph.triangles import classify_neighbourhoods
from cellweave.operators.records import (
    filter_by_seeds,
    is_call,
    get_distinct_points,
    filter_time_range,
)
from cellweave.parallel import run_concurrently
from cellweave.plans.periods import REPORT_DAY, REPORT_WEEK
from cellweave.sources.files import write_parquet, write_tables
from cellweave.sources.folders import join_path
from cellweave.sources.scratch import materialize, new_scratch_path
from cellweave.sources.tables import read_tables

# Thresholds for hubs (as a multiple of the mean PageRank) and daily volume anomalies (MAD score).
HUB_PAGERANK_THRESHOLD = 10.0
VOLUME_ANOMALY_THRESHOLD = 5.0


def subscriber_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    week: date = REPORT_WEEK,
    zone: str = "UTC",
    plane: Plane = DEFAULT_PROJECTION,
) -> DataFrame:
    """Run the per-subscriber analyses for the watchlist and return one summary row per subscriber.

    Watchlist records for ``week`` and the previous week are filtered and materialized once. Only
    the ego networks, co-travelers and APN rarity need other subscribers' records. The detail
    tables (origins, impossible travel, location clusters, etc.) are written under ``week=<week>``.
    """
    watchlist, connections, positions, stations = read_tables(
        spark, data_dir, "watchlist", "connections", "positions", "base_stations"
    )

    def materialize_watchlist_records(df: DataFrame) -> DataFrame:
        filtered = filter_by_seeds(
            filter_time_range(df, week - WEEK, week + WEEK), watchlist
        )
        return materialize(filtered.distinct())

    def filter_to_week(df: DataFrame) -> DataFrame:
        return filter_time_range(df, week, week + WEEK)

    watchlist_connections, watchlist_positions = run_concurrently(
        spark,
        lambda: materialize_watchlist_records(connections),
        lambda: materialize_watchlist_records(positions),
    )
    week_connections = filter_to_week(watchlist_connections)
    week_positions = filter_to_week(watchlist_positions)
    ego_members = week_connections.filter(is_call()).select(
        F.explode(F.array("imsi", "peer")).alias("imsi")
    )
    member_connections = filter_by_seeds(filter_to_week(connections), ego_members)
    report_dir = join_path(output_dir or new_scratch_path(spark), f"week={week}")

    def build_ties_and_write_ranks() -> DataFrame:
        ties = materialize(
            calls.ego_ties(member_connections, watchlist, hops=1, min_seconds=0)
        )
        ranks = compute_ego_member_metrics(
            ties, watchlist.select(F.col("imsi").alias("id"))
        )
        write_parquet(ranks, join_path(report_dir, "circle_ranks"))
        return ties

    details = write_tables(
        spark,
        report_dir,
        mutual_ties=build_ties_and_write_ranks,
        place_clusters=lambda: dbscan(
            get_distinct_points(week_positions), ["imsi"], plane=plane
        ),
        companions=lambda: colocation.find_co_travelers(
            filter_to_week(positions), watchlist
        ),
        origins=lambda: origins.with_origin_coordinates(
            week_connections, watchlist_positions, stations
        ),
        teleports=lambda: traces.detect_impossible_travel(
            week_positions, stations, plane=plane
        ),
        novelties=lambda: sets.find_new_items(
            watchlist_connections, watchlist_positions, week, zone=zone
        ),
        ranked_cells=lambda: traces.rank_cells_by_visits(week_positions),
        routine=lambda: traces.build_weekly_profile(week_positions, zone=zone),
        apn_profile=lambda: filter_by_seeds(
            gateways.apn_profile(filter_to_week(connections)), watchlist
        ),
        gsm_records=lambda: week_connections.filter(F.col("conn_type") == "GSM"),
        gprs_records=lambda: week_connections.filter(F.col("conn_type") == "GPRS"),
        positions=lambda: week_positions,
    )
    return _summarize_by_subscriber(watchlist, details)


def daily_network_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day: date = REPORT_DAY,
    zone: str = "UTC",
    plane: Plane = DEFAULT_PROJECTION,
) -> DataFrame:
    """Analyze one day's call graph, data usage, watchlist activity, locations and number changes.

    Writes the detail tables and ``findings`` under ``utc_day=<day>`` and returns the findings: one
    row per ``finding`` and ``subject`` (a number, cell or zone), with its ``measure``. Baselines
    use all earlier records; records after ``day`` are ignored.
    """
    watchlist, *event_tables, stations, zones = read_tables(
        spark,
        data_dir,
        "watchlist",
        "connections",
        "positions",
        "base_stations",
        "zones",
    )
    connections, positions = (
        filter_time_range(df, None, day + DAY) for df in event_tables
    )
    day_connections, recent_positions, watchlist_history = run_concurrently(
        spark,
        lambda: materialize(filter_time_range(connections, day, None)),
        lambda: materialize(
            filter_time_range(positions, as_datetime(day) - DEFAULT_TTL, None)
        ),
        lambda: materialize(filter_by_seeds(positions, watchlist)),
    )
    day_positions = filter_time_range(recent_positions, day, None)
    watchlist_connections = filter_by_seeds(day_connections, watchlist)
    watchlist_positions = filter_time_range(watchlist_history, day, None)
    report_dir = join_path(output_dir or new_scratch_path(spark), f"utc_day={day}")
    details = write_tables(
        spark,
        report_dir,
        changed_numbers=lambda: sets.changed_numbers(
            positions, connections, day, zone=zone
        ),
        hubs=lambda: calls.daily_pagerank(day_connections).drop("utc_day"),
        ego_ties=lambda: calls.ego_ties(
            day_connections, watchlist, hops=1, min_seconds=0
        ),
        shapes=lambda: classify_neighbourhoods(
            calls.build_contact_graph(day_connections)
        ),
        companions=lambda: colocation.find_co_travelers(positions, watchlist),
        origins=lambda: origins.with_origin_coordinates(
            day_connections, recent_positions, stations
        ),
        unusual_origins=lambda: origins.find_unusual_origins(
            watchlist_connections, watchlist_history
        ),
        volumes=lambda: gateways.score_daily_volume(connections).filter(
            F.col("utc_day") == day
        ),
        apn_fanout=lambda: gateways.detect_apn_fanout(day_connections),
        stays=lambda: traces.detect_stays(watchlist_positions),
        teleports=lambda: traces.detect_impossible_travel(
            watchlist_positions, stations, plane=plane
        ),
        crowded_cells=lambda: load.get_daily_top_cells(day_positions).drop("utc_day"),
        density=lambda: spatial.geohash_density(get_distinct_points(day_positions)),
        zone_visitors=lambda: spatial.summarize_visitors(
            spatial.join_within_circles(
                get_distinct_points(day_positions), zones, plane
            ),
            "zone.zone_id",
        ),
    )
    findings = write_parquet(
        _aggregate_findings(details), join_path(report_dir, "findings")
    )
    return findings.select(F.lit(day).alias("utc_day"), "*")


def _summarize_by_subscriber(
    watchlist: DataFrame, details: dict[str, DataFrame]
) -> DataFrame:
    """Union the detail tables and aggregate per watchlist subscriber in a single shuffle."""
    agg_exprs = {
        "n_gsm": "count_if(conn_type = 'GSM')",
        "n_gprs": "count_if(conn_type = 'GPRS')",
        "n_located": "count(fix_ts)",
        "n_fixes": "coalesce(sum(n_fixes), 0)",
        "top_cell": "max(top_cell)",
        "n_teleports": "count(to_ts)",
        "n_mutual": "count_if(hops_a = 0 OR hops_b = 0)",
        "new_peers": "count_if(item_kind = 'peer')",
        "new_apns": "count_if(item_kind = 'apn')",
        "new_night_cells": "count_if(item_kind = 'night_cell')",
    }
    top_cell = F.when(F.col("place") == 1, cell_label()).alias("top_cell")
    combined = watchlist.select("imsi")
    for df in (
        details["origins"].select("imsi", "conn_type", "fix_ts"),
        details["ranked_cells"].select("imsi", "n_fixes", top_cell),
        details["teleports"].select("imsi", "to_ts"),
        details["mutual_ties"].select(F.col("ego").alias("imsi"), "hops_a", "hops_b"),
        details["novelties"].select("imsi", "item_kind"),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("imsi").agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )


def _aggregate_findings(details: dict[str, DataFrame]) -> DataFrame:
    """Return ``finding, subject, measure``, summing the measure per finding and subject."""

    def select_finding(
        name: str, df: DataFrame, subject: Column, measure: str = "1"
    ) -> DataFrame:
        return df.select(
            F.lit(name).alias("finding"),
            subject.cast("string").alias("subject"),
            F.expr(measure).cast("double").alias("measure"),
        )

    vertex_id = F.col("id")
    imsi = F.col("imsi")
    ego = F.col("ego")
    hubs = details["hubs"].filter(F.col("pagerank") >= HUB_PAGERANK_THRESHOLD)
    stars = details["shapes"].filter(F.col("shape") == "star")
    volume_anomalies = details["volumes"].filter(
        F.abs("mad_score") >= VOLUME_ANOMALY_THRESHOLD
    )
    top_cells = details["crowded_cells"]
    imsi_change = F.concat_ws(">", "old_imsi", "new_imsi")
    finding_dfs = [
        select_finding("hub_pagerank", hubs, vertex_id, "pagerank"),
        select_finding("star_degree", stars, vertex_id, "degree"),
        select_finding("odd_volume_score", volume_anomalies, imsi, "mad_score"),
        select_finding("gateway_scan_hours", details["apn_fanout"], imsi),
        select_finding("watched_teleports", details["teleports"], imsi),
        select_finding("watched_unusual_origins", details["unusual_origins"], imsi),
        select_finding("watched_circle_ties", details["ego_ties"], ego),
        select_finding("watched_companions", details["companions"], ego),
        select_finding(
            "crowded_cell_subscribers", top_cells, cell_label(), "n_subscribers"
        ),
        select_finding("zone_visitors", details["zone_visitors"], F.col("zone_id")),
        select_finding(
            "changed_number_jaccard", details["changed_numbers"], imsi_change, "jaccard"
        ),
    ]
    combined = reduce(DataFrame.unionByName, finding_dfs)
    return combined.groupBy("finding", "subject").agg(F.sum("measure").alias("measure"))
