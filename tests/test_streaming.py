"""Streams stopped and restarted, and a batch replayed after a lost commit,
still end equal to the batch operators."""

import os

import pytest
from pyspark.sql import functions as F

from mercato.operators import cleaning, metrics, reports
from mercato.sources.tables import read_table
from mercato.streaming import jobs
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

PIECES = 4


def split_in_order(df, staging):
    """Write ``df`` once as up to ``PIECES`` files of consecutive rows; returns
    the files in file order."""
    ordered = df.withColumn("_seq", F.monotonically_increasing_id()).repartitionByRange(PIECES, "_seq")
    ordered.sortWithinPartitions("_seq").drop("_seq").write.mode("overwrite").parquet(staging)
    return sorted(df.sparkSession.read.parquet(staging).inputFiles())


def land(spark, files, landing, pieces):
    """Copy the chosen pieces into ``landing``, one folder each."""
    for i in pieces:
        if i < len(files):
            spark.read.parquet(files[i]).write.mode("overwrite").parquet(f"{landing}/{i:04d}")
    return f"{landing}/*"


def forget_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def run_twice(tmp_path, tables, run):
    """Land the first half, run; land the rest, run; forget the last commit,
    run again. Returns the final result."""
    paths, files = {}, {}
    for name, df in tables.items():
        files[name] = split_in_order(df, str(tmp_path / "staging" / name))
        paths[name] = land(df.sparkSession, files[name], str(tmp_path / "landing" / name), range(PIECES // 2))
    root = str(tmp_path / "job")
    run(paths, root)
    for name, df in tables.items():
        land(df.sparkSession, files[name], str(tmp_path / "landing" / name), range(PIECES // 2, PIECES))
    run(paths, root)
    forget_last_commit(f"{root}/checkpoint")
    return run(paths, root)


@pytest.fixture
def odd(spark):
    return lambda name: read_table(spark, data_dir("odd"), name)


def test_clean_orders_stream(spark, tmp_path, odd):
    got = run_twice(tmp_path, {"o": odd("shop_orders")},
                    lambda p, r: jobs.stream_clean_orders(spark, p["o"], r, max_files_per_trigger=1))
    assert_same_rows(got.collect(), cleaning.delivery_durations(odd("shop_orders")).select(*got.columns).collect())


def test_latest_reviews_stream(spark, tmp_path, odd):
    got = run_twice(tmp_path, {"r": odd("reviews")},
                    lambda p, r: jobs.stream_latest_reviews(spark, p["r"], r, max_files_per_trigger=1))
    assert_same_rows(got.collect(), cleaning.latest_review_per_order(odd("reviews")).collect())


def test_monthly_revenue_stream(spark, tmp_path, odd):
    got = run_twice(tmp_path, {"o": odd("shop_orders"), "i": odd("order_items")},
                    lambda p, r: jobs.stream_monthly_revenue(spark, p["o"], p["i"], r, max_files_per_trigger=1))
    expected = metrics.monthly_revenue(odd("shop_orders"), odd("order_items")).select("month", "orders", "revenue")
    assert_same_rows(got.collect(), expected.collect())


def test_delay_vs_review_stream(spark, tmp_path, odd):
    got = run_twice(tmp_path, {"o": odd("shop_orders"), "r": odd("reviews")},
                    lambda p, r: jobs.stream_delay_vs_review(spark, p["o"], p["r"], r, max_files_per_trigger=1))
    assert_same_rows(got.collect(), reports.report_delay_vs_review(odd("shop_orders"), odd("reviews")).collect())


def test_geolocation_centroids_stream(spark, tmp_path, odd):
    got = run_twice(tmp_path, {"g": odd("geolocation")},
                    lambda p, r: jobs.stream_geolocation_centroids(spark, p["g"], r, max_files_per_trigger=1))
    assert_same_rows(got.collect(), cleaning.geolocation_centroids(odd("geolocation")).collect())


def test_compacted_changelog_reads_the_same(spark, tmp_path, odd):
    from mercato.streaming.changelog import ChangelogTable

    reviews = odd("reviews")
    files = split_in_order(reviews, str(tmp_path / "staging"))
    path = land(spark, files, str(tmp_path / "landing"), range(2))
    root = str(tmp_path / "job")
    jobs.stream_latest_reviews(spark, path, root, max_files_per_trigger=1)
    table = jobs.latest_reviews_table(spark, root)
    before = table.current().collect()
    assert table.compact() is not None
    assert_same_rows(table.current().collect(), before)
    land(spark, files, str(tmp_path / "landing"), range(2, PIECES))
    got = jobs.stream_latest_reviews(spark, path, root, max_files_per_trigger=1)
    assert_same_rows(got.collect(), cleaning.latest_review_per_order(reviews).collect())
    assert isinstance(table, ChangelogTable)


def test_continuous_stream_keeps_up_with_arrivals(spark, tmp_path, odd, monkeypatch):
    from mercato.streaming import changelog

    monkeypatch.setattr(changelog, "TRIGGER_INTERVAL", "1 second")
    points = odd("geolocation")
    files = split_in_order(points, str(tmp_path / "staging"))
    path = land(spark, files, str(tmp_path / "landing"), range(2))
    root = str(tmp_path / "job")
    jobs.stream_geolocation_centroids(spark, path, root, continuous=True)
    try:
        land(spark, files, str(tmp_path / "landing"), range(2, PIECES))
        for query in spark.streams.active:
            query.processAllAvailable()
        got = jobs.ChangelogTable(spark, f"{root}/centroids", ["geolocation_zip_code_prefix"]).current()
        assert_same_rows(got.collect(), cleaning.geolocation_centroids(points).collect())
    finally:
        for query in spark.streams.active:
            query.stop()
