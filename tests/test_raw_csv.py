"""Raw CSV: whole round trips, safe types, and rejects that lose no value."""

import math

import pytest

from quarry.plans import tables
from quarry.sources import raw_csv as rc

# Made-up texts that CSV readers often damage.
AWKWARD = ["a,b", 'say "hi"', '"', '""', "back\\slash\\", 'both\\"', "line\nbreak\r\nand\rmore", " spaced ", "", None, "É漢", "#x", "\t", "'"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_typed_table_keeps_awkward_text(spark, tmp_path):
    df = spark.createDataFrame([(f"{i}", t, t, i, t, 0.1 + i, None, "x") for i, t in enumerate(AWKWARD)], tables.RETAIL_COLUMNS)
    for part in (df, df.limit(3)):
        path = rc.write_csv(part, str(tmp_path / f"csv{part.count()}"))
        got = tables.retail_csv_table(spark, path)
        assert got.dtypes == df.dtypes and rows(got) == rows(part)


def test_all_text_table_can_be_named_twice(spark, tmp_path):
    df = spark.createDataFrame([(1990 + i, t, 7) for i, t in enumerate(AWKWARD)], "year_of_birth int, name string, total int")
    path = rc.write_csv(df, str(tmp_path / "csv"))
    for _ in range(2):
        got = tables.name_register_csv_table(spark, path)
        assert {t for _, t in got.dtypes} == {"string"}
        assert rows(got.selectExpr("int(year_of_birth)", "name", "int(total)")) == rows(df)


@pytest.mark.parametrize("texts,kind,not_numbers", [
    (["1", "-20", None], "int", 0), (["1", "3000000000"], "bigint", 0), (["9223372036854775807"], "bigint", 0),
    (["9223372036854775808"], "string", 1), (["1", "2.5"], "double", 0), (["1.5E-4", "NaN", "-Infinity"], "double", 0),
    (["004", "1"], "string", 1), (["+1", " 1", "1 ", "", "1\n", "1.", ".5", "0x1", "1d"], "string", 9), ([None, None], "string", 0), ([], "string", 0),
    (["0", "-0", "0.0"], "double", 0), (["2020-01-01"], "string", 1)])
def test_types_from_text(spark, texts, kind, not_numbers):
    df = spark.createDataFrame([(t,) for t in texts], "`a.b` string").repartition(3)
    assert tuple(rc.column_types(df).first()) == ("a.b", kind, texts.count(None), not_numbers)


def test_types_match_each_text_once(spark):
    plan = rc.column_types(spark.range(3).selectExpr("string(id) as a"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(rc.WHOLE) == plan.count(rc.NUMBER) == 1


def test_inferred_types_survive_the_round_trip(spark, tmp_path):
    data = [(i, 3_000_000_000 + i, i / 4, t, f"00{i}", None) for i, t in enumerate(AWKWARD)] + [(None, None, math.inf, None, "1", None)]
    df = spark.createDataFrame(data, "a int, b bigint, c double, d string, e string, f string")
    got = rc.read_csv_inferred(spark, rc.write_csv(df, str(tmp_path / "csv")))
    assert got.dtypes == df.dtypes and rows(got) == rows(df)


def test_csv_round_trip_keeps_types_and_text(spark, odd_dir, tmp_path):
    original = spark.read.parquet(f"{odd_dir}/ad_responses.parquet")
    back = rc.read_csv_inferred(spark, rc.write_csv(original, str(tmp_path / "csv")))
    assert dict(back.dtypes) == {"user_id": "bigint", "gender": "string", "age": "int",
                                 "estimated_salary": "int", "purchased": "int"}
    assert rows(back) == rows(original)


def test_rejects_name_every_column_at_fault(spark, tmp_path):
    good = [("536365", "A", AWKWARD[6], "6", "12/1/2010 8:26", "2.55", "17850", "x"), ("1", None, None, None, None, None, None, None), ("+07", "", " ", "-1", None, "1e3", None, "")]
    bad = {("C1000", "A", None, "-1", "12/1/2010 8:26", "2.55", None, "x"): ["invoice_no"],
           ("1", "A", 'q"', "2147483648", "2021-02-30 10:00", "1,5", " ", "x"): ["quantity", "invoice_date", "unit_price", "customer_id"],
           ("", "A", "", "1.0", "2/30/2021 8:26", "", "3000000000", "x"): ["invoice_no", "quantity", "invoice_date", "unit_price", "customer_id"]}
    text = ", ".join(f"{c} string" for c in tables.RETAIL_TYPES)
    df = spark.createDataFrame(good + list(bad) * 2, text)
    rejects = tables.retail_csv_rejects(spark, rc.write_csv(df, str(tmp_path / "csv")), str(tmp_path / "out"), "loaded_t", "rejects_t")
    got = [tuple(r) for r in rejects.collect()]
    assert len(got) == 6 and all(bad[r[:-1]] == r[-1] for r in got)
    loaded = spark.table("loaded_t")
    assert dict(loaded.dtypes) == {**tables.RETAIL_TYPES}
    assert sum(v is None for r in loaded.collect() for v in r) == sum(v is None for r in good for v in r)
    assert loaded.where("invoice_no = 536365").first()["description"] == AWKWARD[6]


def test_empty_table(spark, tmp_path):
    path = rc.write_csv(spark.createDataFrame([], tables.RETAIL_COLUMNS), str(tmp_path / "csv"))
    assert tables.retail_csv_table(spark, path).count() == 0
