"""Arrivals, bike-share, access-log, corpus and census jobs against DuckDB."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from starloom.plans import arrivals, bikes, census, corpus, weblogs
from tests.conftest import assert_same_rows, oracle_rows

CASES = [
    (arrivals.airport_dimension, arrivals.AIRPORT_DIMENSION_SQL),
    (arrivals.country_dimension, arrivals.COUNTRY_DIMENSION_SQL),
    (arrivals.visa_dimension, arrivals.VISA_DIMENSION_SQL),
    (arrivals.mode_dimension, arrivals.MODE_DIMENSION_SQL),
    (arrivals.airline_dimension, arrivals.AIRLINE_DIMENSION_SQL),
    (arrivals.arrivals_fact, arrivals.ARRIVALS_FACT_SQL),
    (arrivals.arrivals_star, arrivals.ARRIVALS_STAR_SQL),
    (arrivals.arrivals_integrity_report, arrivals.ARRIVALS_INTEGRITY_REPORT_SQL),
    (bikes.station_traffic, bikes.STATION_TRAFFIC_SQL),
    (bikes.station_traffic_outer, bikes.STATION_TRAFFIC_OUTER_SQL),
    (arrivals.arrivals_star_checks, arrivals.ARRIVALS_STAR_CHECKS_SQL),
    (weblogs.access_log_unparsed_lines, weblogs.ACCESS_LOG_UNPARSED_LINES_SQL),
    (bikes.older_riders, bikes.OLDER_RIDERS_SQL),
    (bikes.younger_riders, bikes.YOUNGER_RIDERS_SQL),
    (bikes.bike_ride_summary, bikes.BIKE_RIDE_SUMMARY_SQL),
    (bikes.stations_per_city, bikes.STATIONS_PER_CITY_SQL),
    (bikes.monthly_trip_backfill, bikes.MONTHLY_TRIP_BACKFILL_SQL),
    (weblogs.access_log_table, weblogs.ACCESS_LOG_TABLE_SQL),
    (weblogs.top_hosts, weblogs.TOP_HOSTS_SQL),
    (weblogs.top_endpoints, weblogs.TOP_ENDPOINTS_SQL),
    (weblogs.largest_responses, weblogs.LARGEST_RESPONSES_SQL),
    (weblogs.log_line_counts, weblogs.LOG_LINE_COUNTS_SQL),
    (corpus.word_frequencies, corpus.WORD_FREQUENCIES_SQL),
    (census.table_census, census.TABLE_CENSUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)


def test_approx_hosts_within_tolerance(spark, sf_mid):
    got = {r.day: r.hosts for r in weblogs.approx_distinct_hosts_per_day(spark, sf_mid).collect()}
    want = dict(oracle_rows(sf_mid, weblogs.EXACT_DISTINCT_HOSTS_PER_DAY_SQL))
    assert got.keys() == want.keys()
    for day, exact in want.items():
        assert abs(got[day] - exact) <= max(1, 0.05 * exact)


def test_log_edge_lines(spark):
    # Made-up log lines for the test: a full line, one without protocol,
    # a size of '-', and junk.
    lines = spark.createDataFrame(
        [Row(value='h1 - u [01/Mar/2026:00:01:30 +0000] "GET /a HTTP/1.1" 200 512'),
         Row(value='h2 - - [01/Mar/2026:00:01:31 +0000] "GET /b" 404 -'),
         Row(value="not a log line"), Row(value="")]
    )
    rows = {r.value: r for r in weblogs.parse_access_log(lines).collect()}
    full = rows['h1 - u [01/Mar/2026:00:01:30 +0000] "GET /a HTTP/1.1" 200 512']
    assert (full.parsed, full.protocol, full.content_size, full.response_code) == (True, "HTTP/1.1", 512, 200)
    short = rows['h2 - - [01/Mar/2026:00:01:31 +0000] "GET /b" 404 -']
    assert (short.protocol, short.content_size) == ("", 0)
    junk = rows["not a log line"]
    assert junk.parsed is False and junk.host is None and junk.content_size is None
    assert weblogs.unparsed_lines(weblogs.parse_access_log(lines)) == 2


def test_token_edges(spark):
    docs = spark.createDataFrame([Row(text=" a\tb  a "), Row(text=""), Row(text=None)], "text string")
    got = {r.word: r["count"] for r in corpus.word_frequencies_of(docs).collect()}
    assert got == {"": 3, "a": 2, "b": 1}


def test_proper_nouns_rule_and_tagger(spark):
    docs = spark.createDataFrame([Row(text="Alice met Bob in Paris. Then Bob and I left.")])
    got = {r.word: r["count"] for r in corpus.proper_noun_frequencies_of(docs).collect()}
    assert got == {"Bob": 2, "Paris": 1}

    def tagger(texts):
        return texts.map(lambda t: [(w, "NNP" if w.istitle() else "NN") for w in t.split()])

    got = {r.word: r["count"] for r in corpus.proper_noun_frequencies_of(docs, tagger).collect()}
    assert got["Alice"] == 1 and got["Bob"] == 2


def test_backfill_reruns_and_clears(spark, sf_small, scratch):
    trips = spark.read.parquet(f"{sf_small}/bike_trips.parquet")
    target = f"{scratch}/trips"
    whole = bikes.backfill_months(trips, target, "2025-10", "2026-03")
    assert whole.where("cleared").count() == 0
    once = spark.read.parquet(target)
    n = once.count()
    not_november = once.where("month != 11").count()
    for m in ["2025-10", "2025-11"]:
        bikes.backfill_months(trips, target, m, m)
    assert spark.read.parquet(target).count() == n
    # A month whose source became empty is cleared and reported.
    report = bikes.backfill_months(trips.where(F.month("start_time") != 11), target, "2025-11", "2025-11")
    assert report.first().cleared
    after = spark.read.parquet(target)
    assert after.where("month = 11").count() == 0
    assert after.where("month != 11").count() == not_november


def test_arrivals_star_report(spark, sf_small, scratch):
    star = arrivals.build_arrivals_star(spark, sf_small, f"{scratch}/star")
    report = {r.check: r.passed for r in star["report"].collect()}
    assert len(report) == 13 and all(report.values())


def test_arrivals_star_reports_an_empty_fact(spark, sf_small, scratch, monkeypatch, caplog):
    none = arrivals.arrivals_fact(spark, sf_small).limit(0)
    monkeypatch.setattr(arrivals, "arrivals_fact", lambda *_: none)
    star = arrivals.build_arrivals_star(spark, sf_small, f"{scratch}/star")
    failed = [r.check for r in star["report"].collect() if not r.passed]
    assert failed == ["has_rows:fact_arrivals"]
    assert "has_rows:fact_arrivals: FAILED" in caplog.text
