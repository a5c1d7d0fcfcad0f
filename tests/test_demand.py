"""Revenue prediction: features look back only, and the report keeps its laws."""

import math

from quarry.ml import tracking
from quarry.plans import demand
from quarry.plans.tables import RETAIL_COLUMNS
from quarry.session import fresh_dir


def test_product_months_look_back_only(spark):
    # Made-up sales: A in January and April, B in March, a return and an unreadable date.
    rows = [("1", "A", None, 2, "1/5/2021 9:00", 5.0, None, "x"), ("2", "A", None, 1, "4/5/2021 9:00", 3.0, None, "x"),
            ("3", "B", None, 1, "3/5/2021 9:00", -4.0, None, "x"), ("C4", "B", None, -1, "4/5/2021 9:00", 9.0, None, "x"), ("5", "C", None, 1, "N/A", 9.0, None, "x")]
    got = {(r["stock_code"], r["month"] - 2021 * 12 + 1): r for r in demand.product_months(spark.createDataFrame(rows, RETAIL_COLUMNS)).collect()}
    assert set(got) == {("A", 2), ("A", 3), ("A", 4), ("A", 5), ("B", 4), ("B", 5)}
    assert [got["A", m][demand.LABEL] for m in (2, 3, 4, 5)] == [0.0, 0.0, math.log1p(3), None]
    assert [got["A", m]["last"] for m in (2, 3, 4, 5)] == [math.log1p(10), 0.0, 0.0, math.log1p(3)]
    assert [got["A", m]["idle_months"] for m in (2, 3, 4, 5)] == [1, 2, 3, 1]
    assert got["B", 4]["last"] == 0.0 and got["A", 4]["mean_3"] == math.log1p(10) / 3
    assert demand.product_months(spark.createDataFrame([], RETAIL_COLUMNS)).count() == 0


def test_lines_are_read_once(spark, tmp_path):
    # Made-up sales of one product.
    rows = [(str(m), "A", None, m, f"{m}/5/2021 9:00", 5.0, None, "x") for m in range(1, 6)]
    spark.createDataFrame(rows, RETAIL_COLUMNS).write.parquet(str(tmp_path / "lines"))
    months = demand.product_months(spark.read.parquet(str(tmp_path / "lines")))
    assert months.count() == 5 and months.inputFiles() == []


def test_models_are_compared_recorded_and_used(spark, sf_dir):
    path = fresh_dir(spark, "runs")
    rows = demand.retail_revenue_prediction(spark, sf_dir, runs_path=path).collect()
    assert [r["model"] for r in rows] == ["LinearRegression", "RandomForest"] and rows[0]["num_trees"] is None
    assert [r["chosen"] for r in rows].count(True) == 1 and min(rows, key=lambda r: r["cv_rmse"])["chosen"]
    assert all(r["r2"] >= 0.15 and r["rmse"] >= r["mae"] and r["n_test"] == rows[0]["n_test"] for r in rows)
    assert tracking.read_runs(spark, path).count() == 2
    forecast = spark.table("retail_revenue_forecast")
    assert forecast.count() == forecast.select("stock_code").distinct().count() > 100 and forecast.select("year", "month").distinct().count() == 1
    assert spark.table("retail_line_profile").where("nulls > 0").count() >= 3
