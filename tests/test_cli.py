"""The command-line runner finds jobs by name and writes their results."""

from quarry.__main__ import find_jobs, main


def test_jobs_are_found_by_name():
    jobs = find_jobs()
    for name in ("country_quantity_shares", "ratings_quality_check", "ads_logistic_baseline",
                 "ratings_stream_monthly", "run_log_latest_runs"):
        assert name in jobs
    assert "logistic_baseline_report" not in jobs


def test_main_writes_the_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "shares")
    main(["country_net_quantity", small_dir, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["country_name", "total_quantity"] and written.count() > 0
