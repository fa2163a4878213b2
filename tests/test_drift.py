import pytest

from ridelake.session import run_namespace
from ridelake.sources import drift
from ridelake.sources.schema import columns

DECLARED = columns("Id INT, Fare DOUBLE, Zone STRING")


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")
    return f"{folder}/{name}"


def test_files_of_all_years_become_one_table(spark, scratch_dir):
    paths = [write(spark, scratch_dir, "a", [(1, 2.5, "x"), (None, None, None)], DECLARED),
             write(spark, scratch_dir, "b", [("y", 3.0), (None, None)], "zone string, ID double"),
             write(spark, scratch_dir, "c", [(4, 7, 9)], "id long, fare int, tip int"),
             write(spark, scratch_dir, "d", [], DECLARED)]
    table = f"{run_namespace(spark, 'drift', scratch_dir)}.trips"
    found = drift.load_drifting_files(spark, paths[::-1], DECLARED, table)
    assert found.dtypes == [("Id", "int"), ("Fare", "double"), ("Zone", "string")]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, 2.5, "x"), (None, None, None), (3, None, "y"), (None, None, None), (4, 7.0, None)], key=str)
    report = {(r.file[-1], r.column): (r.found, r.declared) for r in spark.table(f"{table}_drift").collect()}
    assert report == {("b", "Id"): ("double", "int"), ("b", "Fare"): (None, "double"), ("c", "Id"): ("bigint", "int"),
                      ("c", "Fare"): ("int", "double"), ("c", "Zone"): (None, "string"), ("c", "tip"): ("int", None)}


@pytest.mark.parametrize("value, kind", [(1.5, "double"), (float("nan"), "double"), (2**31, "long"), ("1x", "string")])
def test_a_value_that_does_not_fit_stops_the_load(spark, scratch_dir, value, kind):
    path = write(spark, scratch_dir, "a", [(value,)], f"id {kind}")
    table = f"{run_namespace(spark, 'drift', scratch_dir)}.trips"
    with pytest.raises(drift.InexactValues, match="id"):
        drift.load_drifting_files(spark, [path], DECLARED, table)
    assert not spark.catalog.tableExists(table)


def test_names_that_differ_only_by_case_are_refused():
    with pytest.raises(ValueError, match="only by case"):
        drift.columns_by_name(columns("Id INT, ID INT"))
