"""Hand-worked values, row orders, and jobs that are called more than once."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.scalar import line_amount, parse_invoice_date, round_mean
from quarry.ml import tracking
from quarry.operators.sampling import row_identity, sample_exact
from quarry.plans import ads, people, ratings, retail, tables
from quarry.session import fresh_dir


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_money_rounds_half_up_on_exact_products(spark):
    df = spark.createDataFrame([(3, 0.335), (1, 1.005), (-1, 1.005), (7, 0.0), (None, 2.0)], "q int, p double")
    got = [r[0] if r[0] is None else str(r[0]) for r in df.select(line_amount("q", "p")).collect()]
    assert got == ["1.01", "1.01", "-1.01", "0.00", None]


def test_invoice_dates(spark):
    texts = ["1/2/2020 3:04", "12/31/2020 23:59", "2/30/2021 10:00", "31/12/2020 14:05", "2021-02-30 10:00", "0/0/0000 0:00", "N/A", "", None, "1/2/2020 3:4"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.date_format(parse_invoice_date("t"), "yyyy-MM-dd HH:mm")).collect()]
    assert got == ["2020-01-02 03:04", "2020-12-31 23:59"] + [None] * 8


def test_means_round_half_up(spark):
    df = spark.createDataFrame([(1.0,), (1.01,), (None,)], "v double")
    assert df.select(round_mean("v", 2)).first()[0] == 1.01
    assert df.where("v is null").select(round_mean("v", 2)).first()[0] is None


@pytest.mark.parametrize("job, column, descending", [
    (retail.country_net_quantity, "total_quantity", True), (retail.country_totals_with_codes, "total_quantity", True),
    (ratings.ratings_by_month, "avg_rating", False), (people.people_salary_by_birth_year, "avg_salary", True),
    (people.people_salary_by_gender, "avg_salary", True)])
def test_rows_come_in_order(spark, job, column, descending):
    values = [r[column] for r in job(spark, folder("sf0.01")).collect() if r[column] is not None]
    assert values == sorted(values, reverse=descending) and len(values) > 1


def test_trend_is_in_order_of_time(spark):
    rows = [(r["year"], r["month"]) for r in ratings.ratings_calendar_month_trend(spark, folder("odd")).collect() if r["year"]]
    assert rows == sorted(set(rows))


def test_dated_jobs_leave_the_callers_zone_alone(spark):
    jobs = [ratings.ratings_by_month, people.people_salary_by_birth_year, retail.monthly_revenue, ratings.ratings_calendar_month_trend]
    want = [job(spark, folder("sf0.001")).collect() for job in jobs]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        assert [job(spark, folder("sf0.001")).collect() for job in jobs] == want
        assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Seoul"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_each_folder_has_its_own_table(spark):
    for name in ("sf0.001", "odd", "sf0.001"):
        want = spark.read.parquet(f"{folder(name)}/country_codes.parquet")
        got = tables.country_codes_table(spark, folder(name))
        assert got.dtypes == want.dtypes and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_rows_of_a_partitioned_table_have_their_own_identity(spark, tmp_path):
    path = f"{tmp_path}/numbers.parquet"
    spark.range(4000).selectExpr("id", "id % 4 as part").repartition(1).write.partitionBy("part").parquet(path)
    rows = row_identity(spark.read.parquet(path), path)
    assert rows.select("_src_file", "_src_row").distinct().count() == 4000
    assert sample_exact(rows, n=400, identity=["_src_file", "_src_row"]).select("id").distinct().count() == 400


def test_runs_are_appended_to_one_table(spark):
    path = fresh_dir(spark, "runs")
    first, second = (ads.recorded_training_run(spark, folder("sf0.001"), runs_path=path).first() for _ in range(2))
    assert second["model_version"] == first["model_version"] + 1 and first["start_time"] < first["end_time"]
    log = spark.read.parquet(f"{folder('sf0.001')}/run_log.parquet")
    assert tracking.read_runs(spark, path).count() == log.count() + 2


def test_baseline_reports_confusion_counts(spark):
    n_test = ads.ads_logistic_baseline(spark, folder("sf0.001")).first()["n_test"]
    counts = spark.table("ads_logistic_baseline_confusion")
    assert counts.columns[:2] == ["actual", "predicted"] and sum(r[2] for r in counts.collect()) == n_test
