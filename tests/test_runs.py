"""Writing runs replace their outputs: a rerun into the same place, or a
rerun after a run that stopped part way, leaves the same rows once."""

from mercato.operators import cleaning, quality, rfm
from mercato.plans import runs
from mercato.sources.store import ParquetTableStore
from mercato.sources.tables import read_tables
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

FOLDER = data_dir("odd")


def test_full_refresh_reruns_alike(spark, tmp_path):
    root = str(tmp_path / "refresh")
    first = runs.full_refresh_run(spark, FOLDER, root).collect()
    second = runs.full_refresh_run(spark, FOLDER, root).collect()
    assert_same_rows(first, second)
    clean = cleaning.clean_catalog(read_tables(spark, FOLDER))
    store = ParquetTableStore(spark, f"{root}/store")
    for name in ("reviews", "geolocation", "shop_orders"):
        assert quality.same_rows(store.read(name), clean[name]).first().equal, name


def test_refresh_after_a_partial_run(spark, tmp_path):
    root = str(tmp_path / "refresh")
    runs.export_clean_catalog(spark, read_tables(spark, FOLDER), f"{root}/export")
    resumed = runs.full_refresh_run(spark, FOLDER, root).collect()
    fresh = runs.full_refresh_run(spark, FOLDER, str(tmp_path / "fresh")).collect()
    assert_same_rows(resumed, fresh)


def test_rfm_run_replaces_its_outputs(spark, tmp_path):
    root = str(tmp_path / "rfm")
    first = runs.rfm_segmentation_run(spark, FOLDER, root).collect()
    second = runs.rfm_segmentation_run(spark, FOLDER, root).collect()
    assert_same_rows(first, second)
    t = read_tables(spark, FOLDER, ("shop_orders", "customers", "order_items"))
    expected = rfm.customer_segments(t["shop_orders"], t["customers"], t["order_items"])
    assert_same_rows(second, expected.collect())
    summary = spark.read.option("header", "true").csv(f"{root}/rfm_summary")
    assert summary.columns[0] == "segment" and summary.count() == len({r.segment for r in second})


def test_csv_sink_twice_leaves_one_copy(spark, tmp_path):
    root = str(tmp_path / "sink")
    first = runs.csv_sink(spark, FOLDER, root).collect()
    second = runs.csv_sink(spark, FOLDER, root).collect()
    assert first == second
    assert all(r.rows_written == r.rows_read_back for r in second)
