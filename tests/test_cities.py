"""Standard city names on made-up registers and on the given one."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from cartera import jobs
from cartera.functions.text import fold_text
from cartera.plans import cities


def standard(spark, typed: dict[str | None, int]) -> dict[str | None, str | None]:
    """The standard name of each made-up text, which stands in the given number of rows."""
    rows = [(i, city) for city, n in typed.items() for i in range(n)]
    got = cities.standard_cities(spark.createDataFrame(rows, "client_id int, city string")).collect()
    assert Counter((r.client_id, r.city) for r in got) == Counter(rows)
    names = {(r.city, r.standard_city) for r in got}
    assert len(names) == len(typed)
    return dict(names)


def test_spellings_and_official_names_are_one_city(spark):
    leon = ["LEON", "León", " leon ", "León,  Gto.", "LEON GTO", "León, Guanajuato", "LEON  DE  LOS  ALDAMA", "León de los Aldama, Gto.", "León"]
    capital = ["CDMX", "Ciudad de México", "MEXICO, D.F.", "México D.F.", "Ciudad de Mexico, CDMX", "D.F."]
    got = standard(spark, dict.fromkeys(leon + capital, 1) | {"NUEVO LEÓN": 2, "Nuevo Leon": 1})
    assert {got[c] for c in leon} == {"León"} and {got[c] for c in capital} == {"Ciudad de México"}
    assert got["NUEVO LEÓN"] == got["Nuevo Leon"] == "Nuevo León"


def test_shortened_names_and_namesakes_of_other_names(spark):
    got = standard(spark, dict.fromkeys(["CD. DE MEX.", "Cd. Obregón", "CIUDAD OBREGON, SON.", "Jalapa, Tab.", "JALAPA, VER.", "Xalapa"], 1))
    assert got == {"CD. DE MEX.": "Ciudad de México", "Cd. Obregón": "Ciudad Obregón", "CIUDAD OBREGON, SON.": "Ciudad Obregón",
                   "Jalapa, Tab.": "Jalapa", "JALAPA, VER.": "Xalapa", "Xalapa": "Xalapa"}


def test_texts_without_letters_have_no_name(spark):
    assert standard(spark, {None: 2, "": 1, " ,. ": 1, "37000": 1, "Ñ": 1}) == {None: None, "": None, " ,. ": None, "37000": None, "Ñ": "Ñ"}


def test_one_name_in_two_states_stays_two_cities(spark):
    got = standard(spark, {"Santiago": 1, "SANTIAGO, N.L.": 3, "Santiago, Nuevo León": 1, "Santiago BCS": 2, "santiago, b.c.s.": 1})
    assert got == {"Santiago": "Santiago", "SANTIAGO, N.L.": "Santiago", "Santiago, Nuevo León": "Santiago",
                   "Santiago BCS": "Santiago, B.C.S.", "santiago, b.c.s.": "Santiago, B.C.S."}


def test_rare_slips_are_corrected_and_frequent_neighbours_kept(spark):
    got = standard(spark, {"GUADALAJARA": 40, "GUADALJARA": 2, "Guadalajarra": 3, "TULA": 40, "TUXA": 1, "TULE": 1, "Jalpan": 30, "Jalpa n": 1, "Jalpas": 2})
    assert got["GUADALJARA"] == "Guadalajara" and got["Guadalajarra"] == "Guadalajarra"
    assert got["TULE"] == "Tule" and got["Jalpa n"] == "Jalpan" and got["Jalpas"] == "Jalpas"


def test_the_usual_spelling_is_shown_with_its_accents(spark):
    got = standard(spark, {"SAN NICOLAS DE LOS GARZA": 8, "San Nicolás de los Garza": 2, "ZAPOPAN": 30, "Zapópan": 1, "la paz": 1})
    assert got["SAN NICOLAS DE LOS GARZA"] == "San Nicolás de los Garza"
    assert got["Zapópan"] == "Zapopan" and got["la paz"] == "La Paz"


def test_names_are_the_same_with_shuffled_spellings(spark, odd, monkeypatch):
    before = jobs.standard_cities(spark, odd)
    monkeypatch.setattr(cities, "small_or_shuffled", lambda rows, n: rows.hint("merge"))
    assert before.exceptAll(jobs.standard_cities(spark, odd)).isEmpty()


def test_every_person_gets_one_name_per_spelling(spark, odd):
    persons = spark.read.parquet(f"{odd}/persons.parquet")
    rows = jobs.standard_cities(spark, odd)
    assert rows.columns == [*persons.columns, "standard_city"] and rows.drop("standard_city").exceptAll(persons).isEmpty()
    assert rows.count() == persons.count()
    names: dict[str, set] = {}
    for r in rows.select("city", "standard_city").distinct().collect():
        names.setdefault(" ".join(fold_text(r.city or "").split()), set()).add(r.standard_city)
    assert all(len(found) == 1 for found in names.values())
    assert len({n for found in names.values() for n in found}) < len(names)


def test_an_empty_register_has_no_rows(spark):
    assert cities.standard_cities(spark.createDataFrame([], "client_id int, city string")).isEmpty()


def test_report_by_standard_city_keeps_all_money(spark, sf001):
    by_name, by_text = jobs.standard_city_portfolio(spark, sf001), jobs.city_portfolio(spark, sf001)
    total = [F.sum("n_clients"), F.sum("total_amount"), F.sum("total_writeoff")]
    assert by_name.agg(*total).first() == by_text.agg(*total).first()
    assert by_name.count() < by_text.count()
