"""Table-change operators on hand-written rows."""

from __future__ import annotations

from cartera.functions.text import fold, fold_text
from cartera.operators.relational import add_null_column, union_all_header


def test_header_comes_first_and_adds_no_column(spark):
    rows = spark.createDataFrame([("Ruiz", 2, True), (None, 1, False), ("Ruiz", 2, True)], "surname string, n int, has boolean")
    result = union_all_header(["Apellido", "Clientes", "Tiene"], rows.repartition(3))
    assert result.columns == ["surname", "n", "has"]
    first, *rest = [tuple(r) for r in result.collect()]
    assert first == ("Apellido", "Clientes", "Tiene")
    assert sorted(rest, key=str) == [("Ruiz", "2", "true"), ("Ruiz", "2", "true"), (None, "1", "false")]


def test_header_needs_no_sort_of_the_rows(spark):
    result = union_all_header(["id"], spark.range(10_000).repartition(7))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "SinglePartition" not in plan
    assert result.first()[0] == "id" and result.count() == 10_001


def test_null_column_has_its_type_and_no_value(spark):
    result = add_null_column(spark.createDataFrame([(1,), (2,)], "id int"), "opened", "date")
    assert result.dtypes == [("id", "int"), ("opened", "date")]
    assert sorted(tuple(r) for r in result.collect()) == [(1, None), (2, None)]


def test_accents_stored_as_marks_fold_like_accented_letters(spark):
    spellings = ["Mart\u00ednez", "Marti\u0301nez", "MARTI\u0301NEZ", "martinez"]
    found = spark.createDataFrame([(s,) for s in spellings], "s string").select(fold("s")).distinct().collect()
    assert [r[0] for r in found] == ["martinez"] and {fold_text(s) for s in spellings} == {"martinez"}
