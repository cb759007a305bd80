"""What is read, profiled and ranked is exactly what was delivered."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.timefn import month_key, parse_timestamp_text
from mercato.operators import rfm
from mercato.plans import analytics, cleaning, runs
from mercato.schemas import RAW_SCHEMAS, RAW_TABLES
from mercato.sources.csv import MISSING_TOKENS, read_csv_catalog, read_csv_table, write_csv, write_csv_catalog
from mercato.sources.tables import read_tables
from mercato.streaming.changelog import ChangelogTable
from tests.conftest import data_dir

WORDS = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])


def test_texts_that_look_like_missing_values_survive_csv(spark, tmp_path):
    rows = [("None", "NA"), ("null", "two\nlines"), ("", None), (" x ", '"q"')]
    write_csv(spark.createDataFrame(rows, WORDS), str(tmp_path / "t"))
    read = lambda **o: {tuple(r) for r in read_csv_table(spark, str(tmp_path / "t"), WORDS, **o).collect()}
    assert read() == set(rows)
    assert (None, None) in read(missing_tokens=MISSING_TOKENS)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_several_tasks_read_one_csv_file(spark, tmp_path, monkeypatch, line_end):
    texts = ["plain", "", None, 'a "quoted" word', "two\nlines", "\n\n", ",\n\",\"\n,", " x ", "long\n" * 90, '"', "NA"]
    rows = [(str(n), texts[n * 7 % len(texts)]) for n in range(44)]
    field = lambda t: "" if t is None else t if t and not set(t) & set('",\n') else '"' + t.replace('"', '""') + '"'
    (tmp_path / "t.csv").write_bytes("".join(f"{field(a)},{field(b)}{line_end}" for a, b in [("a", "b"), *rows]).encode())
    monkeypatch.setattr("mercato.sources.csv.FILE_BYTES_PER_TASK", 1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        got = read_csv_table(spark, str(tmp_path / "t.csv"), WORDS).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, got), key=lambda r: int(r[0])) == rows


def test_misplaced_quotes_in_large_csv_files_stop_the_job(spark, tmp_path, monkeypatch):
    # Made up to be broken.
    (tmp_path / "t.csv").write_text('a,b\n5" pipe,x\n6" pipe,y\n')
    monkeypatch.setattr("mercato.sources.csv.FILE_BYTES_PER_TASK", 1)
    with pytest.raises(Exception, match="quotes out of place"):
        read_csv_table(spark, str(tmp_path / "t.csv"), WORDS).collect()


def test_csv_files_with_other_column_orders_are_refused(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header|CSV"):
        read_csv_table(spark, str(tmp_path), WORDS).collect()


@pytest.mark.parametrize("text", ["2017", "2017-10", "2017-10-02", "2017-10-02 10:00:00+05:00", "2017-13-02 10:00:00"])
def test_other_timestamp_texts_stop_the_job(spark, text):
    with pytest.raises(Exception, match="malformed timestamp"):
        spark.createDataFrame([(text,)], "t string").select(parse_timestamp_text(F.col("t"))).collect()


def test_month_of_a_missing_time_is_missing(spark):
    rows = spark.createDataFrame([(None,), (datetime.datetime(2018, 3, 1),)], "t timestamp_ntz")
    assert [r[0] for r in rows.select(month_key(F.col("t"))).collect()] == [None, "2018-03"]


def test_profiles_show_the_stored_columns(spark, tmp_path):
    for name, df in read_tables(spark, data_dir("sf0.001")).items():
        df = df.withColumn("extra", F.monotonically_increasing_id()).drop("seller_city") if name == "sellers" else df
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    sellers = len(RAW_SCHEMAS["sellers"])
    shapes = {r["table_name"]: r["n_cols"] for r in cleaning.table_shapes(spark, str(tmp_path)).collect()}
    assert shapes["sellers"] == sellers
    profile = cleaning.raw_catalog_profile(spark, str(tmp_path)).where("table_name = 'sellers'").collect()
    names = {r["column_name"] for r in profile}
    assert "extra" in names and "seller_city" not in names


def test_cut_points_do_not_depend_on_partitions(spark):
    values = [(i * 7919) % 20011 for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(13)
    ranked = sorted(values)
    expected = [ranked[(len(values) - 1) * j // 5] for j in range(1, 5)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "5", "31"):
            cuts = rfm.exact_cut_points(df, "v")
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert list(cuts.first()["cuts"]["v"]) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_missing_cut_point_is_an_error(spark):
    cuts = F.array(*[F.lit(None).cast("int")] * 4)
    with pytest.raises(Exception, match="cut point is missing"):
        spark.range(1).select(rfm.bin_by_cuts(F.col("id"), cuts)).collect()


def test_half_written_snapshots_are_ignored(spark, tmp_path):
    table = ChangelogTable(spark, str(tmp_path / "t"), ["k"])
    rows = lambda lo, hi, v: spark.range(lo, hi, 1, 4).select(F.col("id").alias("k"), F.lit(v).alias("v"))
    table.write_batch(rows(0, 40, "old"), 0)
    table.write_batch(rows(20, 60, "new"), 1)
    expected = {(k, "new" if k >= 20 else "old") for k in range(60)}
    read = lambda: {tuple(r) for r in table.current().collect()}
    assert table.compact() == 1 and read() == expected
    # As a job leaves it that was stopped while writing: some files, no mark of success.
    snapshot = tmp_path / "t_snapshots" / "upto=1"
    (snapshot / "_SUCCESS").unlink()
    next(snapshot.glob("part-*.parquet")).unlink()
    assert read() == expected
    assert table.compact() == 1 and read() == expected
    assert table.compact() == 1 and read() == expected


def test_results_of_two_queries_can_be_held_together(spark):
    summary = analytics.rfm_summary(spark, data_dir("sf0.001"))
    segments = analytics.report_rfm_segments(spark, data_dir("sf0.001"))
    assert [r["segment"] for r in summary.collect()] == [r["segment"] for r in segments.collect()]


def test_full_refresh_from_csv_files_equals_that_from_parquet(spark, tmp_path):
    folder = data_dir("sf0.001")
    write_csv_catalog(read_tables(spark, folder), str(tmp_path / "raw"))
    files = {name: f"{name}_delivered.csv" for name in RAW_TABLES}
    for name, file in files.items():
        (tmp_path / "raw" / name).rename(tmp_path / "raw" / file)
    raw = read_csv_catalog(spark, str(tmp_path / "raw"), RAW_SCHEMAS, files)
    from_csv = runs.full_refresh_run(spark, folder, str(tmp_path / "a"), raw=raw)
    from_parquet = runs.full_refresh_run(spark, folder, str(tmp_path / "b"))
    assert sorted(map(tuple, from_csv.collect())) == sorted(map(tuple, from_parquet.collect()))
