"""Report jobs over a folder of tables.

Each function takes a session and the folder holding the input tables
(``shipment_lines.parquet`` and friends) and returns the report as a lazy
DataFrame; nothing is computed until the caller collects or writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewise.operators import diagnostics, drivers, promises, reports, trends
from latewise.sources.tables import read_table


def shipment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_lines")


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delivery_kpis(shipment_lines(spark, data_dir))


def late_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_by_region(shipment_lines(spark, data_dir))


def late_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_by_mode(shipment_lines(spark, data_dir))


def late_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_by_market(shipment_lines(spark, data_dir))


def late_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_by_country(shipment_lines(spark, data_dir))


def late_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_by_city(shipment_lines(spark, data_dir))


def late_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_by_segment(shipment_lines(spark, data_dir))


def late_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_by_department(shipment_lines(spark, data_dir))


def top_late_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_late_categories(shipment_lines(spark, data_dir))


def late_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_monthly_trend(shipment_lines(spark, data_dir))


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_score(shipment_lines(spark, data_dir))


def category_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_risk_score(shipment_lines(spark, data_dir))


def late_by_promise(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_by_promise(shipment_lines(spark, data_dir))


def late_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_by_order_size(shipment_lines(spark, data_dir))


def late_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_by_weekday(shipment_lines(spark, data_dir))


def late_by_year_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_by_year_mode(shipment_lines(spark, data_dir))


def region_mode_month_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_mode_month_cube(shipment_lines(spark, data_dir))


def mode_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mode_mix_by_region(shipment_lines(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_at_risk(shipment_lines(spark, data_dir))


def lead_time_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lead_time_by_mode(shipment_lines(spark, data_dir))


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_distribution(shipment_lines(spark, data_dir))


def schedule_outcome_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.schedule_outcome_matrix(shipment_lines(spark, data_dir))


def late_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_flag_agreement(shipment_lines(spark, data_dir))


def order_level_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_level_lateness(shipment_lines(spark, data_dir))


def monthly_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_risk_trend(shipment_lines(spark, data_dir))


def rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_late_rate(shipment_lines(spark, data_dir))


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.month_over_month_change(shipment_lines(spark, data_dir))


def region_rank_in_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.region_rank_in_market(shipment_lines(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.coverage_gaps(shipment_lines(spark, data_dir))


def sla_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.sla_audit(shipment_lines(spark, data_dir))


def operational_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.operational_risk_ranking(shipment_lines(spark, data_dir))


def driver_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.driver_spread(shipment_lines(spark, data_dir))


def shipment_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.shipment_quality_profile(shipment_lines(spark, data_dir))


def repeated_shipment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.repeated_shipment_rows(shipment_lines(spark, data_dir))


def city_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.city_name_collisions(shipment_lines(spark, data_dir))


def late_change_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.late_change_split(shipment_lines(spark, data_dir))


def late_by_promise_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return promises.late_by_promise_gap(shipment_lines(spark, data_dir))


def promise_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    return promises.promise_what_if(shipment_lines(spark, data_dir))
