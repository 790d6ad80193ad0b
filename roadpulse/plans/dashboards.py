"""Result tables behind the dashboard tiles.

The county dashboards read the county report, the live map reads the live report.  "Total Events" tiles
count report rows (not versions, not distinct events), and the refresh tile shows the earliest refresh time.
Every tile is a small aggregation over an already aggregated report.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import labels

DEFAULT_PIVOT_TYPES = ["roadwork", "accidentsAndIncidents", "closures"]


def rows_by_type(county_report: DataFrame) -> DataFrame:
    """Bar chart: county-report rows per event type (a null type is its own bar)."""
    return county_report.groupBy("EventType").agg(F.count(F.lit(1)).alias("record_count"))


def rows_by_county(county_report: DataFrame) -> DataFrame:
    """Pie chart: county-report rows per county label."""
    return county_report.groupBy("County").agg(F.count(F.lit(1)).alias("record_count"))


def total_events(report: DataFrame) -> DataFrame:
    """'Total Events' scorecard: the number of report rows, 0 for an empty report."""
    return report.agg(F.count(F.lit(1)).alias("total_events"))


def refreshed_date(county_report: DataFrame) -> DataFrame:
    """Refresh scorecard: the earliest local refresh time of the county report."""
    return county_report.agg(F.min("DataRefreshedDate").alias("DataRefreshedDate"))


def county_type_pivot(county_report: DataFrame, types: Sequence[str] = DEFAULT_PIVOT_TYPES) -> DataFrame:
    """County by type matrix of summed ``data_points``; a cell with no rows is null.

    Written as one aggregation with a conditional sum per listed type (what a pivot with fixed values
    amounts to), so every county appears even when all its rows have other types.
    """
    cells = [
        F.sum(F.when(F.col("EventType") == F.lit(t), F.col("data_points"))).alias(t) for t in types
    ]
    return county_report.groupBy("County").agg(*cells)


def type_treemap(county_report: DataFrame) -> DataFrame:
    """Treemap: summed ``data_points`` per event type of the county report."""
    return county_report.groupBy("EventType").agg(F.sum("data_points").alias("data_points"))


def type_options(live_report: DataFrame) -> DataFrame:
    """Drop-down choices for the live map: event types with summed ``data_points``."""
    return live_report.groupBy("EventType").agg(F.sum("data_points").alias("data_points"))


def select_types(live_report: DataFrame, selection: Sequence[str] | None) -> DataFrame:
    """Rows under a drop-down selection: no selection keeps every row, null types included; otherwise only
    exact matches, so null types never match."""
    if not selection:
        return live_report
    return live_report.where(F.col("EventType").isin(list(selection)))


def live_total(live_report: DataFrame, selection: Sequence[str] | None = None) -> DataFrame:
    """'Total Events' on the live map: live-report rows (event positions) under the selection."""
    return total_events(select_types(live_report, selection))


def map_points(live_report: DataFrame, selection: Sequence[str] | None = None) -> DataFrame:
    """Map points: distinct ``(GeoLocation, RoadwayName, EventType)`` under the selection."""
    rows = select_types(live_report, selection)
    return rows.select(
        labels.geo_location(F.col("Latitude"), F.col("Longitude")).alias("GeoLocation"),
        "RoadwayName", "EventType",
    ).distinct()


def approx_distinct_events_by_county(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct event IDs per county label, the figure the 'Total Events' tiles do not give.

    HyperLogLog++ sketches are merged across partitions, so the estimate costs one small aggregation
    whatever the number of events; ``rsd`` is the relative standard deviation.
    """
    return staging.groupBy(labels.label_missing(F.col("County")).alias("County")).agg(
        F.approx_count_distinct("ID", rsd=rsd).cast("double").alias("approx_events"))


COUNTY_TILES = {
    "rows_by_type": rows_by_type,
    "rows_by_county": rows_by_county,
    "total_events": total_events,
    "refreshed_date": refreshed_date,
    "county_type_pivot": county_type_pivot,
    "type_treemap": type_treemap,
}


def county_tiles(county_report: DataFrame) -> dict[str, DataFrame]:
    """Every tile of the county dashboards, each a DataFrame over the same report."""
    return {name: tile(county_report) for name, tile in COUNTY_TILES.items()}


def live_tiles(live_report: DataFrame, county_report: DataFrame,
               selection: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Every tile of the live map dashboard for a type selection; the refresh tile reads the county report."""
    return {
        "type_options": type_options(live_report),
        "live_total": live_total(live_report, selection),
        "map_points": map_points(live_report, selection),
        "refreshed_date": refreshed_date(county_report),
    }


