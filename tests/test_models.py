"""Models, reports, dashboards and checks: compared with the same queries in SQL (DuckDB) over whole test
tables, plus hand-built rows for the edge semantics."""

import datetime

import pytest
from pyspark.sql import functions as F

from roadpulse import jobs, schemas
from roadpulse.plans import dashboards, insights, models, models_sql
from tests import oracle


@pytest.fixture(params=["sf001", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def duck(tables_dir):
    return oracle.duck(tables_dir)


def _raw(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/raw_events.parquet").select(*schemas.RAW_COLUMNS)


def _county(raw):
    return models.report_county(models.staging_events(raw), ordered=False)


def _live(raw):
    return models.report_live(models.staging_events(raw))


DASH_CASES = {
    "dash_rows_by_type": (lambda raw: dashboards.rows_by_type(_county(raw)), models_sql.DASH_ROWS_BY_TYPE_SQL),
    "dash_rows_by_county": (lambda raw: dashboards.rows_by_county(_county(raw)), models_sql.DASH_ROWS_BY_COUNTY_SQL),
    "dash_total_events": (lambda raw: dashboards.total_events(_county(raw)), models_sql.DASH_TOTAL_EVENTS_SQL),
    "dash_refreshed_date": (lambda raw: dashboards.refreshed_date(_county(raw)), models_sql.DASH_REFRESHED_DATE_SQL),
    "dash_county_type_pivot": (lambda raw: dashboards.county_type_pivot(_county(raw)),
                               models_sql.DASH_COUNTY_TYPE_PIVOT_SQL),
    "dash_type_treemap": (lambda raw: dashboards.type_treemap(_county(raw)), models_sql.DASH_TYPE_TREEMAP_SQL),
    "dash_type_options": (lambda raw: dashboards.type_options(_live(raw)), models_sql.DASH_TYPE_OPTIONS_SQL),
    "dash_live_total": (lambda raw: dashboards.live_total(_live(raw)), models_sql.DASH_LIVE_TOTAL_SQL),
}


INSIGHT_CASES = {
    "report_county_daily": (lambda raw: insights.report_county_daily(models.staging_events(raw)),
                            models_sql.REPORT_COUNTY_DAILY_SQL),
    "event_lifecycle": (lambda raw: insights.event_lifecycle(models.staging_events(raw)),
                        models_sql.EVENT_LIFECYCLE_SQL),
}
DASH_CASES.update(INSIGHT_CASES)


def test_stale_live_events_matches_sql(spark, tables_dir, duck):
    oracle.assert_same_rows(jobs.stale_live_events(spark, tables_dir), duck, models_sql.STALE_LIVE_EVENTS_SQL)


def test_quality_report_matches_sql(spark, tables_dir, duck):
    oracle.assert_same_rows(jobs.quality_report(spark, tables_dir), duck, models_sql.QUALITY_REPORT_SQL)


def test_key_checks_match_sql(spark, tables_dir, duck):
    oracle.assert_same_rows(jobs.check_unique(spark, tables_dir), duck, models_sql.CHECK_UNIQUE_SQL)
    oracle.assert_same_rows(jobs.check_not_null(spark, tables_dir), duck, models_sql.CHECK_NOT_NULL_SQL)


def test_report_laws(spark, tables_dir):
    raw = _raw(spark, tables_dir)
    staged = models.staging_events(raw)
    n = staged.count()
    for report in (models.report_county(staged), models.report_type(staged), models.report_live(staged)):
        assert report.agg(F.sum("data_points")).first()[0] == n
    fact = models.fact_events(staged)
    assert fact.select("event_id").distinct().count() == n
    dim = models.dim_events(staged)
    # Every dimension row is a fact row apart from the key column.
    assert dim.drop("traffic_event_key").subtract(fact.drop("event_id")).count() == 0


def test_staging_ignores_copies_and_order(spark, tables_dir):
    raw = _raw(spark, tables_dir)
    base = models.staging_events(raw)
    shuffled = models.staging_events(raw.unionByName(raw.limit(50)).repartition(7, "Severity"))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_staging_test_sample(spark, sf001):
    sample = jobs.staging_test_sample(spark, sf001, is_test_run=True)
    staged = _raw(spark, sf001).transform(models.staging_events)
    assert sample.count() == 100
    assert sample.exceptAll(staged).count() == 0
    assert jobs.staging_test_sample(spark, sf001).count() == staged.count()


def test_approx_distinct_within_five_percent(spark, tables_dir):
    staged = models.staging_events(_raw(spark, tables_dir))
    exact = {r.County: r.n for r in staged.groupBy(F.coalesce("County", F.lit("Not Specified")).alias("County"))
             .agg(F.countDistinct("ID").alias("n")).collect()}
    approx = {r.County: r.approx_events for r in dashboards.approx_distinct_events_by_county(staged).collect()}
    assert approx.keys() == exact.keys()
    for county, n in exact.items():
        assert abs(approx[county] - n) <= 0.05 * n and approx[county] >= 1


def test_map_points_text(spark):
    # Made-up live-report rows for the test.
    rows = [(1, "A", 42.6521, -73.7562, "roadwork"), (2, "A", 42.6521, -73.7562, "roadwork"),
            (3, "B", 0.0001, 1.0e7, "closures"), (4, "C", None, 1.0, None), (5, "D", 0.0, -0.5, "closures")]
    live = spark.createDataFrame(rows, "ID long, RoadwayName string, Latitude double, Longitude double, EventType string")
    got = {tuple(r) for r in dashboards.map_points(live).collect()}
    assert got == {("42.6521,-73.7562", "A", "roadwork"), ("0.0001,10000000.0", "B", "closures"),
                   (None, "C", None), ("0.0,-0.5", "D", "closures")}
    assert {tuple(r) for r in dashboards.map_points(live, ["closures"]).collect()} == {
        ("0.0001,10000000.0", "B", "closures"), ("0.0,-0.5", "D", "closures")}
    assert dashboards.live_total(live, ["roadwork"]).first()[0] == 2
    assert dashboards.live_total(live).first()[0] == 5


# --- hand-built raw rows for the edge semantics ------------------------------------------------------------

def _t(hour, minute=0):
    return datetime.datetime(2024, 11, 3, hour, minute, tzinfo=datetime.timezone.utc)


GOLDEN = [
    # ID, EventType, LastUpdated, ingestion_time, RoadwayName, County, Latitude, Longitude
    (1, "roadwork", _t(6), _t(6, 30), "I-87", "Albany", 42.5, -73.75),
    (1, "roadwork", _t(6), _t(6, 30), "I-87", "Albany", 42.5, -73.75),
    (1, "roadwork", _t(7), _t(7, 30), "I-87", "Albany", 42.5, -73.75),
    (1, "roadwork", _t(8), _t(8, 30), "I-87", "Albany", 42.75, -73.75),
    (2, "closures", _t(6), _t(6, 30), "I-90", "Erie", 43.0, -78.5),
    (2, "closures", _t(6), _t(9, 30), "I-90", None, 43.0, -78.5),
    (2, "closures", _t(8), _t(8, 30), "I-90", "Erie", 43.0, -78.5),
    (3, None, _t(6), _t(6, 30), "Unknown", "Unknown", None, None),
    (4, "closures", _t(6), _t(6, 30), None, "Kings", 40.5, -74.0),
    (1, "roadwork", _t(8), _t(9, 30), None, "Albany", 42.75, -73.75),
    (1, "closures", _t(9), _t(9, 30), "I-87", "Albany", 42.75, -73.75),
]


@pytest.fixture()
def golden_raw(spark):
    # Made-up raw rows for the test; columns not listed are constant.
    full = []
    for i, (id_, typ, lu, ing, road, county, lat, lon) in enumerate(GOLDEN):
        row = {c: None for c in schemas.RAW_COLUMNS}
        row.update(ID=id_, EventType=typ, LastUpdated=lu, ingestion_time=ing, RoadwayName=road, County=county,
                   Latitude=lat, Longitude=lon, SourceId="S", State="NY")
        full.append(tuple(row[c] for c in schemas.RAW_COLUMNS))
    return spark.createDataFrame(full, schemas.RAW_SCHEMA)


def _naive(h, m=0):
    return datetime.datetime(2024, 11, 3, h, m)


def local(h, m):
    return datetime.datetime(2024, 11, 3, h, m)


def test_golden_models(spark, golden_raw):
    staged = models.staging_events(golden_raw)
    kept = {(r.ID, r.EventType, r.LastUpdated, r.ingestion_time) for r in staged.collect()}
    assert kept == {(1, "roadwork", _naive(6), _naive(6, 30)), (1, "roadwork", _naive(7), _naive(7, 30)),
                    (1, "roadwork", _naive(8), _naive(8, 30)), (2, "closures", _naive(6), _naive(9, 30)),
                    (2, "closures", _naive(8), _naive(8, 30)), (3, None, _naive(6), _naive(6, 30)),
                    (1, "closures", _naive(9), _naive(9, 30))}
    dim = {(r.ID, r.EventType, r.LastUpdated) for r in models.dim_events(staged).collect()}
    assert dim == {(1, "roadwork", _naive(8)), (2, "closures", _naive(6)), (3, None, _naive(6)),
                   (1, "closures", _naive(9))}
    county = [tuple(r) for r in models.report_county(staged).collect()]
    assert county[:2] == [(local(1, 30), "roadwork", "Albany", 2), (local(1, 30), None, "Unknown", 1)]
    assert set(county) == {
        (local(1, 30), "roadwork", "Albany", 2), (local(1, 30), None, "Unknown", 1),
        (local(2, 30), "closures", "Erie", 1), (local(2, 30), "roadwork", "Albany", 1),
        (local(3, 30), "closures", "Albany", 1), (local(3, 30), "closures", "Not Specified", 1)}
    assert {tuple(r) for r in models.report_type(staged).collect()} == {
        ("closures", "I-87", 1), ("closures", "I-90", 2), ("roadwork", "I-87", 3), (None, "Unknown", 1)}
    assert {tuple(r) for r in models.report_live(staged).collect()} == {
        (1, "I-87", 42.5, -73.75, "roadwork", 2, _naive(7), _naive(8)),
        (1, "I-87", 42.75, -73.75, "closures", 1, _naive(9), _naive(9)),
        (1, "I-87", 42.75, -73.75, "roadwork", 1, _naive(8), _naive(8)),
        (2, "I-90", 43.0, -78.5, "closures", 2, _naive(8), _naive(6)),
        (3, "Unknown", None, None, None, 1, _naive(6), None)}


def test_golden_keys(spark, golden_raw):
    staged = models.staging_events(golden_raw)
    ids = {(r.ID, r.EventType, r.LastUpdated): r.event_id for r in staged.collect()}
    assert ids[(1, "roadwork", _naive(6))] == "23168621a5a7ce2b42c84ee8b4533e96"
    keys = {(r.ID, r.EventType): r.traffic_event_key for r in models.dim_events(staged).collect()}
    assert keys[(1, "roadwork")] == "ca0b6982080a95fb3d4e2cd7243cb20b"
    assert keys[(3, None)] == "53eadc9247ad6fcddfd30b39e6f3c465"


INVENTORY_CASES = {
    "raw_scan": (jobs.raw_scan, models_sql.RAW_SCAN_SQL),
    "filter_roadway": (jobs.filter_roadway, models_sql.FILTER_ROADWAY_SQL),
    "surrogate_keys": (jobs.surrogate_keys, models_sql.SURROGATE_KEYS_SQL),
    "latest_per_event": (jobs.latest_per_event, models_sql.LATEST_PER_EVENT_SQL),
    "count_by_county": (jobs.count_by_county, models_sql.COUNT_BY_COUNTY_SQL),
    "count_by_location": (jobs.count_by_location, models_sql.COUNT_BY_LOCATION_SQL),
    "join_latest_update": (jobs.join_latest_update, models_sql.REPORT_LIVE_SQL),
}


@pytest.mark.parametrize("name", sorted(INVENTORY_CASES))
def test_inventory_jobs_match_sql(spark, tables_dir, duck, name):
    job, sql = INVENTORY_CASES[name]
    oracle.assert_same_rows(job(spark, tables_dir), duck, sql)


def test_live_report_forms_agree(spark, tables_dir):
    staged = models.staging_events(_raw(spark, tables_dir))
    one_pass, joined = models.report_live(staged), models.join_latest_update(staged)
    assert one_pass.exceptAll(joined).count() == 0 and joined.exceptAll(one_pass).count() == 0


def test_sorted_county_report_order(spark, sf001):
    rows = jobs.sort_county_report(spark, sf001).collect()
    keys = [((r.DataRefreshedDate is not None), r.DataRefreshedDate or datetime.datetime.min, -r.data_points)
            for r in rows]
    assert keys == sorted(keys)
