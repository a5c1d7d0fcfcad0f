"""Every job that carries SQL stating its result must agree with DuckDB running that
SQL over the same files, on the regular tables and on the odd copy
(nulls, repeated rows, repeated keys)."""

import importlib
import os

import pytest

from tests.oracle import compare, duck_for

MODULES = [f"quarry.plans.{m}" for m in
           ("retail", "ratings", "people", "passengers", "ads", "housing", "runs", "tables", "customers")]
MODULES += ["quarry.streaming.ratings_monthly", "quarry.streaming.retail_totals"]

# Jobs whose row order is part of their result.
ORDERED = {
    "country_quantity_shares", "monthly_revenue", "passengers_by_class",
    "rating_histogram", "salary_score_threshold_curve", "salary_rule_confusion",
    "top_sales_lines", "top_customers_by_revenue", "model_versions", "country_revenue_growth",
    "monthly_bestsellers",
}


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if hasattr(mod, job):
                    yield pytest.param(mod_name, job, id=job)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod_name,job", list(_cases()))
def test_job_matches_sql(spark, mod_name, job, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    # Table names are shared by both folders; start each case without them.
    for t in spark.catalog.listTables():
        if not t.isTemporary:
            spark.sql(f"DROP TABLE IF EXISTS `{t.name}`")
    mod = importlib.import_module(mod_name)
    got = getattr(mod, job)(spark, data_dir).collect()
    con = duck_for(data_dir)
    want = con.execute(getattr(mod, job.upper() + "_SQL")).fetchall()
    problems = compare(got, want, ordered=job in ORDERED)
    assert not problems, "\n".join(problems)
