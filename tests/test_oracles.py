"""Each query with reference SQL equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck, table_dir

from farelens.plans import breakdowns, cleaning, demand, models, od, profile, station_reports

CASES = {
    "fare_product_mix": (breakdowns.fare_product_mix, breakdowns.FARE_PRODUCT_MIX_SQL),
    "bus_route_demand": (breakdowns.bus_route_demand, breakdowns.BUS_ROUTE_DEMAND_SQL),
    "demand_concentration": (breakdowns.demand_concentration, breakdowns.DEMAND_CONCENTRATION_SQL),
    "corridor_day_imbalance": (breakdowns.corridor_day_imbalance, breakdowns.CORRIDOR_DAY_IMBALANCE_SQL),
    "od_travel_times": (breakdowns.od_travel_times, breakdowns.OD_TRAVEL_TIMES_SQL),
    "station_zone_demand": (breakdowns.station_zone_demand, breakdowns.STATION_ZONE_DEMAND_SQL),
    "all_journeys": (cleaning.all_journeys, cleaning.ALL_JOURNEYS_SQL),
    "clean_and_split_journeys": (cleaning.clean_rows, cleaning.CLEAN_AND_SPLIT_JOURNEYS_SQL),
    "cleaning_audit": (cleaning.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    "clean_mode_counts": (cleaning.clean_mode_counts, cleaning.CLEAN_MODE_COUNTS_SQL),
    "profile_columns": (profile.profile_columns, profile.PROFILE_COLUMNS_SQL),
    "mode_counts": (profile.mode_counts, profile.MODE_COUNTS_SQL),
    "zero_time_audit": (profile.zero_time_audit, profile.ZERO_TIME_AUDIT_SQL),
    "quality_issues": (profile.quality_issues, profile.QUALITY_ISSUES_SQL),
    "weekday_counts": (profile.weekday_counts, profile.WEEKDAY_COUNTS_SQL),
    "raw_hourly_profile": (profile.raw_hourly_profile, profile.RAW_HOURLY_PROFILE_SQL),
    "top_raw_endpoints": (profile.top_raw_endpoints, profile.TOP_RAW_ENDPOINTS_SQL),
    "raw_profile_report": (profile.raw_profile_report, profile.RAW_PROFILE_REPORT_SQL),
    "clean_demand_report": (demand.clean_demand_report, demand.CLEAN_DEMAND_REPORT_SQL),
    "weekday_demand": (demand.weekday_demand, demand.WEEKDAY_DEMAND_SQL),
    "stacked_demand": (demand.stacked_demand, demand.STACKED_DEMAND_SQL),
    "mode_period_share": (demand.mode_period_share, demand.MODE_PERIOD_SHARE_SQL),
    "od_analysis_report": (od.od_analysis_report, od.OD_ANALYSIS_REPORT_SQL),
    "od_pair_totals": (od.od_pair_totals, od.OD_PAIR_TOTALS_SQL),
    "od_summary": (od.od_summary, od.OD_SUMMARY_SQL),
    "top_od_pairs": (od.top_od_pairs, od.TOP_OD_PAIRS_SQL),
    "top_pairs_by_period": (od.top_pairs_by_period, od.TOP_PAIRS_BY_PERIOD_SQL),
    "top_pairs_by_mode": (od.top_pairs_by_mode, od.TOP_PAIRS_BY_MODE_SQL),
    "pair_reverse_flows": (od.pair_reverse_flows, od.PAIR_REVERSE_FLOWS_SQL),
    "corridors": (od.corridors, od.CORRIDORS_SQL),
    "top_imbalanced_corridors": (od.top_imbalanced_corridors, od.TOP_IMBALANCED_CORRIDORS_SQL),
    "od_top_grid": (od.od_top_grid, od.OD_TOP_GRID_SQL),
    "top_od_endpoints": (od.top_od_endpoints, od.TOP_OD_ENDPOINTS_SQL),
    "od_pair_day_counts": (od.od_pair_day_counts, od.OD_PAIR_DAY_COUNTS_SQL),
    "corridor_period_imbalance": (od.corridor_period_imbalance, od.CORRIDOR_PERIOD_IMBALANCE_SQL),
    "corridor_summary": (od.corridor_summary, od.CORRIDOR_SUMMARY_SQL),
    "station_features_report": (station_reports.station_features_report, station_reports.STATION_FEATURES_REPORT_SQL),
    "station_coverage": (station_reports.station_coverage, station_reports.STATION_COVERAGE_SQL),
    "station_totals": (station_reports.station_totals, station_reports.STATION_TOTALS_SQL),
    "station_peak_counts": (station_reports.station_peak_counts, station_reports.STATION_PEAK_COUNTS_SQL),
    "station_mode_counts": (station_reports.station_mode_counts, station_reports.STATION_MODE_COUNTS_SQL),
    "station_mode_shares": (station_reports.station_mode_shares, station_reports.STATION_MODE_SHARES_SQL),
    "station_mode_diversity": (station_reports.station_mode_diversity, station_reports.STATION_MODE_DIVERSITY_SQL),
    "station_dominant_mode": (station_reports.station_dominant_mode, station_reports.STATION_DOMINANT_MODE_SQL),
    "peak_ratio_histogram": (station_reports.peak_ratio_histogram, station_reports.PEAK_RATIO_HISTOGRAM_SQL),
    "station_summary": (station_reports.station_summary, station_reports.STATION_SUMMARY_SQL),
    "active_station_demand": (station_reports.active_station_demand, station_reports.ACTIVE_STATION_DEMAND_SQL),
    "busiest_stations": (station_reports.busiest_stations, station_reports.BUSIEST_STATIONS_SQL),
    "top_station_flows": (station_reports.top_station_flows, station_reports.TOP_STATION_FLOWS_SQL),
    "top_station_balance": (station_reports.top_station_balance, station_reports.TOP_STATION_BALANCE_SQL),
    "station_hourly_profile": (station_reports.station_hourly_profile, station_reports.STATION_HOURLY_PROFILE_SQL),
    "station_day_demand": (station_reports.station_day_demand, station_reports.STATION_DAY_DEMAND_SQL),
    "station_mode_departures": (station_reports.station_mode_departures, station_reports.STATION_MODE_DEPARTURES_SQL),
    "model_frame": (models.model_frame, models.MODEL_FRAME_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, dataset):
    job, sql = CASES[name]
    source = table_dir(dataset)
    df = job(spark, source)
    rel = duck(source).sql(sql)
    assert df.columns == list(rel.columns)
    assert_same_rows([tuple(r) for r in df.collect()], rel.fetchall())
