"""The physical plans have the shape that keeps the jobs fast at scale:
filters and projections reach the Parquet scan, small dimensions are
broadcast, and no row-at-a-time Python runs."""

from quarry.plans import passengers, people, ratings, retail


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_are_pushed_into_the_scan(spark, sf_dir):
    plan = _plan(people.female_people_born_after_1990(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(gender), IsNotNull(birth_date), EqualTo(gender,F)" in plan


def test_only_needed_columns_are_read(spark, sf_dir):
    plan = _plan(retail.country_net_quantity(spark, sf_dir))
    assert "ReadSchema: struct<quantity:int,country:string>" in plan


def test_lookup_joins_are_broadcast(spark, sf_dir):
    assert "BroadcastHashJoin" in _plan(passengers.passenger_class_labels(spark, sf_dir))
    assert "BroadcastHashJoin" in _plan(people.people_name_popularity(spark, sf_dir))


def test_aggregates_combine_before_the_shuffle(spark, sf_dir):
    plan = _plan(ratings.movie_rating_summary(spark, sf_dir))
    assert plan.count("HashAggregate") >= 2 or "partial_" in plan


def test_no_python_evaluation(spark, sf_dir):
    for df in (retail.country_quantity_shares(spark, sf_dir),
               ratings.ratings_quality_check(spark, sf_dir),
               ratings.ratings_by_month(spark, sf_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_quality_checks_scan_the_table_once(spark, sf_dir):
    plan = _plan(ratings.ratings_quality_check(spark, sf_dir))
    assert plan.count("FileScan parquet") == 1



def test_lines_are_standardised_without_sorting_them(spark, sf_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        assert "SortMergeJoin" not in _plan(retail.retail_lines_standardised(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
