"""Compare every job that has an exact expected result against its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cellweave.plans import (
    anomalies,
    anomalies_sql,
    call_graph,
    call_graph_sql,
    circles,
    circles_sql,
    data_use,
    data_use_sql,
    encounters,
    encounters_sql,
    exchange,
    exchange_sql,
    maps,
    maps_sql,
    mobility,
    mobility_sql,
    models,
    origins,
    origins_sql,
    reviews,
    reviews_sql,
    warehouse,
    warehouse_sql,
    windows,
    windows_sql,
)
from cellweave.sources import scratch
from tests.support import assert_same_table, get_physical_plan, run_sql, write_inputs

REFERENCE_SQL = {
    warehouse.catalog_preview: warehouse_sql.CATALOG_PREVIEW_SQL,
    warehouse.cell_traffic: warehouse_sql.CELL_TRAFFIC_SQL,
    warehouse.hourly_station_load: warehouse_sql.HOURLY_STATION_LOAD_SQL,
    warehouse.station_load: warehouse_sql.STATION_LOAD_SQL,
    warehouse.station_load_daily_table: warehouse_sql.STATION_LOAD_DAILY_TABLE_SQL,
    warehouse.top_cells_by_subscribers: warehouse_sql.TOP_CELLS_BY_SUBSCRIBERS_SQL,
    warehouse.warehouse_init: warehouse_sql.WAREHOUSE_INIT_SQL,
    exchange.csv_round_trip: exchange_sql.CSV_ROUND_TRIP_SQL,
    exchange.parquet_round_trip: exchange_sql.PARQUET_ROUND_TRIP_SQL,
    anomalies.anomaly_flags: anomalies_sql.ANOMALY_FLAGS_SQL,
    anomalies.anomaly_incidents: anomalies_sql.ANOMALY_INCIDENTS_SQL,
    anomalies.anomaly_score_backfill: anomalies_sql.ANOMALY_SCORE_BACKFILL_SQL,
    anomalies.seasonal_baseline: anomalies_sql.SEASONAL_BASELINE_SQL,
    anomalies.station_anomaly_scores: anomalies_sql.STATION_ANOMALY_SCORES_SQL,
    call_graph.call_communities_report: call_graph_sql.CALL_COMMUNITIES_REPORT_SQL,
    call_graph.call_cycles: call_graph_sql.CALL_CYCLES_SQL,
    call_graph.call_degree_distribution: call_graph_sql.CALL_DEGREE_DISTRIBUTION_SQL,
    call_graph.call_edges: call_graph_sql.CALL_EDGES_SQL,
    call_graph.call_paths_report: call_graph_sql.CALL_PATHS_REPORT_SQL,
    call_graph.call_reciprocity: call_graph_sql.CALL_RECIPROCITY_SQL,
    call_graph.call_structure_report: call_graph_sql.CALL_STRUCTURE_REPORT_SQL,
    call_graph.community_members: call_graph_sql.COMMUNITY_MEMBERS_SQL,
    call_graph.component_tail: call_graph_sql.COMPONENT_TAIL_SQL,
    call_graph.daily_call_pagerank: call_graph_sql.DAILY_CALL_PAGERANK_SQL,
    call_graph.ego_edges: call_graph_sql.EGO_EDGES_SQL,
    call_graph.ego_motifs: call_graph_sql.EGO_MOTIFS_SQL,
    call_graph.first_call_chains: call_graph_sql.FIRST_CALL_CHAINS_SQL,
    call_graph.households: call_graph_sql.HOUSEHOLDS_SQL,
    call_graph.mass_dialers: call_graph_sql.MASS_DIALERS_SQL,
    call_graph.mutual_pairs: call_graph_sql.MUTUAL_PAIRS_SQL,
    call_graph.personalized_pagerank: call_graph_sql.PERSONALIZED_PAGERANK_SQL,
    call_graph.shared_contacts: call_graph_sql.SHARED_CONTACTS_SQL,
    call_graph.shortest_call_chains: call_graph_sql.SHORTEST_CALL_CHAINS_SQL,
    call_graph.stable_core: call_graph_sql.STABLE_CORE_SQL,
    call_graph.star_or_clique: call_graph_sql.STAR_OR_CLIQUE_SQL,
    call_graph.watchlist_fraud_chains: call_graph_sql.WATCHLIST_FRAUD_CHAINS_SQL,
    data_use.apn_edges: data_use_sql.APN_EDGES_SQL,
    data_use.apn_fanout: data_use_sql.APN_FANOUT_SQL,
    data_use.apn_pagerank: data_use_sql.APN_PAGERANK_SQL,
    data_use.apn_profile: data_use_sql.APN_PROFILE_SQL,
    data_use.connection_rhythm: data_use_sql.CONNECTION_RHYTHM_SQL,
    data_use.shared_apn_pairs: data_use_sql.SHARED_APN_PAIRS_SQL,
    data_use.volume_anomalies: data_use_sql.VOLUME_ANOMALIES_SQL,
    mobility.activity_profile: mobility_sql.ACTIVITY_PROFILE_SQL,
    mobility.cell_stays: mobility_sql.CELL_STAYS_SQL,
    mobility.cell_transitions: mobility_sql.CELL_TRANSITIONS_SQL,
    mobility.frequent_cell_sets: mobility_sql.FREQUENT_CELL_SETS_SQL,
    mobility.frequent_routes: mobility_sql.FREQUENT_ROUTES_SQL,
    mobility.home_work_cells: mobility_sql.HOME_WORK_CELLS_SQL,
    mobility.same_cell_set: mobility_sql.SAME_CELL_SET_SQL,
    mobility.sim_change: mobility_sql.SIM_CHANGE_SQL,
    mobility.subscriber_place_clusters: mobility_sql.SUBSCRIBER_PLACE_CLUSTERS_SQL,
    mobility.teleports: mobility_sql.TELEPORTS_SQL,
    mobility.top_cells_per_subscriber: mobility_sql.TOP_CELLS_PER_SUBSCRIBER_SQL,
    mobility.trajectory_steps: mobility_sql.TRAJECTORY_STEPS_SQL,
    mobility.window_novelty: mobility_sql.WINDOW_NOVELTY_SQL,
    encounters.co_travel: encounters_sql.CO_TRAVEL_SQL,
    encounters.co_travel_nearby: encounters_sql.CO_TRAVEL_NEARBY_SQL,
    encounters.colocations: encounters_sql.COLOCATIONS_SQL,
    encounters.contact_graph: encounters_sql.CONTACT_GRAPH_SQL,
    encounters.convenings: encounters_sql.CONVENINGS_SQL,
    encounters.watchlist_co_travel: encounters_sql.WATCHLIST_CO_TRAVEL_SQL,
    origins.away_sessions: origins_sql.AWAY_SESSIONS_SQL,
    origins.cell_edges: origins_sql.CELL_EDGES_SQL,
    origins.cell_erlangs: origins_sql.CELL_ERLANGS_SQL,
    origins.connection_origins: origins_sql.CONNECTION_ORIGINS_SQL,
    origins.data_heavy_cells: origins_sql.DATA_HEAVY_CELLS_SQL,
    origins.foreign_bursts: origins_sql.FOREIGN_BURSTS_SQL,
    origins.joint_spikes: origins_sql.JOINT_SPIKES_SQL,
    origins.nearest_position: origins_sql.NEAREST_POSITION_SQL,
    origins.origin_profile: origins_sql.ORIGIN_PROFILE_SQL,
    origins.session_teleports: origins_sql.SESSION_TELEPORTS_SQL,
    origins.simbox_sites: origins_sql.SIMBOX_SITES_SQL,
    origins.single_site_callers: origins_sql.SINGLE_SITE_CALLERS_SQL,
    origins.unusual_origins: origins_sql.UNUSUAL_ORIGINS_SQL,
    maps.geofence_visitors: maps_sql.GEOFENCE_VISITORS_SQL,
    maps.geohash_density: maps_sql.GEOHASH_DENSITY_SQL,
    maps.landmark_distances: maps_sql.LANDMARK_DISTANCES_SQL,
    maps.neighbour_cells: maps_sql.NEIGHBOUR_CELLS_SQL,
    maps.radius_visitors: maps_sql.RADIUS_VISITORS_SQL,
    maps.station_hotspots: maps_sql.STATION_HOTSPOTS_SQL,
    maps.station_zones: maps_sql.STATION_ZONES_SQL,
    anomalies.station_anomaly_run: anomalies_sql.STATION_ANOMALY_RUN_SQL,
    windows.window_mobility_report: windows_sql.WINDOW_MOBILITY_REPORT_SQL,
    mobility.mobility_regions: mobility_sql.MOBILITY_REGIONS_SQL,
    circles.ego_graph_ranks: circles_sql.EGO_GRAPH_RANKS_SQL,
    circles.ego_contact_circles: circles_sql.EGO_CONTACT_CIRCLES_SQL,
    reviews.subscriber_summary: reviews_sql.SUBSCRIBER_SUMMARY_SQL,
}
JOBS_WITHOUT_SQL = [
    warehouse.approx_area_subscribers,
    anomalies.approx_score_thresholds,
    call_graph.approx_triangle_counts,
    mobility.approx_similar_cell_sets,
    models.cell_profile_clusters,
    models.fraud_line_classifier,
    reviews.daily_network_review,
]


def assert_no_cross_joins_or_python_udfs(plan: str) -> None:
    for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas"):
        assert node not in plan


def run_selected_jobs(request, spark, input_dir: str) -> dict:
    """Run the jobs of the selected tests that use this fixture; return completed futures by job.

    Query planning dominates at this data size, so running the jobs concurrently saves minutes.
    """

    def run_job(job):
        result_df = job(spark, input_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        jobs = [item.callspec.params["job"] for item in selected_tests]
        return {job: pool.submit(run_job, job) for job in jobs}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def full_runs(request, spark, data_dir):
    """Run jobs on sample data, failing any with a cross join or Python UDF in a materialized step."""
    original_write = scratch._write_and_read

    def write_with_plan_check(df, folder):
        assert_no_cross_joins_or_python_udfs(get_physical_plan(df))
        return original_write(df, folder)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "_write_and_read", write_with_plan_check)
        return run_selected_jobs(request, spark, data_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql_without_cross_joins_or_python_udfs(
    full_runs, data_dir, job
):
    actual, plan = full_runs[job].result()
    assert_same_table(actual, run_sql(REFERENCE_SQL[job], data_dir))
    assert actual.num_rows > 0
    assert_no_cross_joins_or_python_udfs(plan)


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql_on_empty_tables(empty_runs, empty_dir, job):
    actual, _ = empty_runs[job].result()
    assert_same_table(actual, run_sql(REFERENCE_SQL[job], empty_dir))


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_without_reference_sql_returns_no_rows_on_empty_tables(empty_runs, job):
    actual, _ = empty_runs[job].result()
    assert actual.num_rows == 0
