"""Every report against its reference SQL on DuckDB, at sf0.01."""

import pytest

from latewise.operators import diagnostics, drivers, flags, geocoding, promises, reports, trends
from latewise.plans import enrichment, risk
from latewise.plans import reports as jobs
from tests.compare import assert_rows_equal, duckdb_rows, spark_rows

# (job, reference SQL, whether the SQL fixes the row order)
CASES = {
    "delivery_kpis": (jobs.delivery_kpis, reports.DELIVERY_KPIS_SQL, False),
    "late_by_region": (jobs.late_by_region, reports.LATE_BY_REGION_SQL, True),
    "late_by_mode": (jobs.late_by_mode, reports.LATE_BY_MODE_SQL, True),
    "late_by_market": (jobs.late_by_market, reports.LATE_BY_MARKET_SQL, True),
    "late_by_country": (jobs.late_by_country, reports.LATE_BY_COUNTRY_SQL, True),
    "late_by_city": (jobs.late_by_city, reports.LATE_BY_CITY_SQL, True),
    "late_by_segment": (jobs.late_by_segment, reports.LATE_BY_SEGMENT_SQL, True),
    "late_by_department": (jobs.late_by_department, reports.LATE_BY_DEPARTMENT_SQL, True),
    "top_late_categories": (jobs.top_late_categories, reports.TOP_LATE_CATEGORIES_SQL, True),
    "late_monthly_trend": (jobs.late_monthly_trend, reports.LATE_MONTHLY_TREND_SQL, True),
    "risk_score": (jobs.risk_score, reports.RISK_SCORE_SQL, True),
    "category_risk_score": (jobs.category_risk_score, reports.CATEGORY_RISK_SCORE_SQL, True),
    "late_by_order_size": (jobs.late_by_order_size, reports.LATE_BY_ORDER_SIZE_SQL, True),
    "late_by_promise": (jobs.late_by_promise, reports.LATE_BY_PROMISE_SQL, True),
    "late_by_weekday": (jobs.late_by_weekday, reports.LATE_BY_WEEKDAY_SQL, True),
    "late_by_year_mode": (jobs.late_by_year_mode, reports.LATE_BY_YEAR_MODE_SQL, True),
    "region_mode_month_cube": (jobs.region_mode_month_cube, reports.REGION_MODE_MONTH_CUBE_SQL, False),
    "mode_mix_by_region": (jobs.mode_mix_by_region, reports.MODE_MIX_BY_REGION_SQL, False),
    "revenue_at_risk": (jobs.revenue_at_risk, reports.REVENUE_AT_RISK_SQL, False),
    "lead_time_by_mode": (jobs.lead_time_by_mode, reports.LEAD_TIME_BY_MODE_SQL, False),
    "delay_distribution": (jobs.delay_distribution, reports.DELAY_DISTRIBUTION_SQL, False),
    "schedule_outcome_matrix": (jobs.schedule_outcome_matrix, reports.SCHEDULE_OUTCOME_MATRIX_SQL, False),
    "late_flag_agreement": (jobs.late_flag_agreement, reports.LATE_FLAG_AGREEMENT_SQL, False),
    "order_level_lateness": (jobs.order_level_lateness, reports.ORDER_LEVEL_LATENESS_SQL, False),
    "monthly_risk_trend": (jobs.monthly_risk_trend, trends.MONTHLY_RISK_TREND_SQL, False),
    "rolling_late_rate": (jobs.rolling_late_rate, trends.ROLLING_LATE_RATE_SQL, False),
    "month_over_month_change": (jobs.month_over_month_change, trends.MONTH_OVER_MONTH_CHANGE_SQL, False),
    "region_rank_in_market": (jobs.region_rank_in_market, trends.REGION_RANK_IN_MARKET_SQL, False),
    "coverage_gaps": (jobs.coverage_gaps, trends.COVERAGE_GAPS_SQL, False),
    "sla_audit": (jobs.sla_audit, diagnostics.SLA_AUDIT_SQL, False),
    "operational_risk_ranking": (jobs.operational_risk_ranking, diagnostics.OPERATIONAL_RISK_RANKING_SQL, True),
    "driver_spread": (jobs.driver_spread, diagnostics.DRIVER_SPREAD_SQL, False),
    "shipment_quality_profile": (jobs.shipment_quality_profile, diagnostics.SHIPMENT_QUALITY_PROFILE_SQL, False),
    "repeated_shipment_rows": (jobs.repeated_shipment_rows, diagnostics.REPEATED_SHIPMENT_ROWS_SQL, False),
    "city_name_collisions": (jobs.city_name_collisions, diagnostics.CITY_NAME_COLLISIONS_SQL, False),
    "late_change_split": (jobs.late_change_split, drivers.LATE_CHANGE_SPLIT_SQL, False),
    "late_by_promise_gap": (jobs.late_by_promise_gap, promises.LATE_BY_PROMISE_GAP_SQL, True),
    "promise_what_if": (jobs.promise_what_if, promises.PROMISE_WHAT_IF_SQL, False),
    "late_factors_beyond_mode": (enrichment.late_factors_beyond_mode, drivers.LATE_FACTORS_BEYOND_MODE_SQL, False),
    "weather_effect_certainty": (enrichment.weather_effect_certainty, drivers.WEATHER_EFFECT_CERTAINTY_SQL, False),
    "geocode_order_places": (enrichment.geocode_order_places, geocoding.GEOCODE_ORDER_PLACES_SQL, False),
    "risk_flag_backtest": (risk.risk_flag_backtest, flags.RISK_FLAG_BACKTEST_SQL, False),
    "open_order_outlook": (risk.open_order_outlook, flags.OPEN_ORDER_OUTLOOK_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, sf001, name):
    job, sql, ordered = CASES[name]
    df = job(spark, sf001)
    cols, expected = duckdb_rows(sf001, sql)
    assert df.columns == cols
    assert_rows_equal(spark_rows(df), expected, ordered=ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql_on_odd_rows(spark, name):
    """The same check on the copy of the tables with NULLs and repeated keys."""
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd") if os.environ.get("TEST_DATA_DIR") else None
    if not odd or not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    job, sql, ordered = CASES[name]
    cols, expected = duckdb_rows(odd, sql)
    assert_rows_equal(spark_rows(job(spark, odd)), expected, ordered=ordered)
