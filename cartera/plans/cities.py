"""One standard name for every spelling of a city.

The register's cities are typed by hand: ``LEON``, ``León, Gto.`` and ``LEON DE LOS ALDAMA`` are one
city, while ``NUEVO LEÓN`` is a state and stays apart.  Names are settled on the distinct spellings and
their numbers of rows, so the register itself is read for the counts and for the result, and is shuffled
only if the spellings are too many to send to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartera.functions.text import COMBINING, fold, fold_text
from cartera.operators.joins import small_or_shuffled
from cartera.plans.screening import similar_names
from cartera.sources.workspace import shared_dir

# Cities that go by several names: the standard one, then the others.
CITY_NAMES = {
    "Acapulco": ["Acapulco de Juárez"],
    "Campeche": ["San Francisco de Campeche"],
    "Ciudad de México": ["CDMX", "DF", "Distrito Federal", "México DF", "México Distrito Federal", "México CDMX", "Ciudad de Méx"],
    "Ciudad Juárez": ["Heroica Ciudad Juárez"],
    "Culiacán": ["Culiacán Rosales"],
    "Durango": ["Victoria de Durango"],
    "León": ["León de los Aldama", "León de los Aldamas"],
    "Matamoros": ["Heroica Matamoros"],
    "Oaxaca": ["Oaxaca de Juárez"],
    "Pachuca": ["Pachuca de Soto"],
    "Puebla": ["Puebla de Zaragoza", "Heroica Puebla de Zaragoza", "Puebla de los Ángeles"],
    "Querétaro": ["Santiago de Querétaro"],
    "Silao": ["Silao de la Victoria"],
    "Tlaxcala": ["Tlaxcala de Xicohténcatl"],
    "Toluca": ["Toluca de Lerdo"],
    "Veracruz": ["Heroica Veracruz"],
    "Xalapa": ["Xalapa Enríquez", "Jalapa Enríquez", "Jalapa Ver"],
}
# Mexican states and the abbreviations that follow a city's name.
STATES = {
    "Ags.": "Aguascalientes", "B.C.": "Baja California", "B.C.S.": "Baja California Sur", "Camp.": "Campeche", "CDMX": "Ciudad de México",
    "Chih.": "Chihuahua", "Chis.": "Chiapas", "Coah.": "Coahuila", "Col.": "Colima", "D.F.": "Distrito Federal", "Dgo.": "Durango",
    "Gro.": "Guerrero", "Gto.": "Guanajuato", "Hgo.": "Hidalgo", "Jal.": "Jalisco", "Méx.": "Estado de México", "Mich.": "Michoacán",
    "Mor.": "Morelos", "N.L.": "Nuevo León", "Nay.": "Nayarit", "Oax.": "Oaxaca", "Pue.": "Puebla", "Q. Roo": "Quintana Roo",
    "Qro.": "Querétaro", "S.L.P.": "San Luis Potosí", "Sin.": "Sinaloa", "Son.": "Sonora", "Tab.": "Tabasco", "Tamps.": "Tamaulipas",
    "Tlax.": "Tlaxcala", "Ver.": "Veracruz", "Yuc.": "Yucatán", "Zac.": "Zacatecas",
}
SMALL_WORDS = ["de", "del", "el", "la", "las", "los", "y"]
# A misspelling is at least this much rarer than the name it stands for, and this long.
SLIP_RATIO = 20
SLIP_LETTERS = 6


def _plain(name: str) -> str:
    return fold_text(name).replace(".", "")


STATE_ABBREVIATIONS = {_plain(name): short for short, full in STATES.items() for name in (short, full)}
SHORT_STATES, FULL_STATES = "|".join(map(_plain, STATES)), "|".join(map(_plain, STATES.values()))
# A city, then perhaps its state: abbreviated, or in full after a comma.
CITY_PATTERN = rf"^(.+?)(?:,? ({SHORT_STATES})|, ({FULL_STATES}))?$"
OTHER_NAMES = {_plain(other): _plain(name) for name, others in CITY_NAMES.items() for other in others}


def _found(values: dict[str, str], key: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), key)


def tidy(city: str) -> Column:
    """A city's text in lower case without punctuation but commas, with single spaces, its accents and ``cd`` in full."""
    text = F.regexp_replace(F.translate(F.lower(city), f".'’{COMBINING}", ""), r"[^\p{L}\p{N},]+", " ")
    text = F.regexp_replace(F.regexp_replace(text, " *,[ ,]*", ", "), "^[ ,]+|[ ,]+$", "")
    return F.regexp_replace(text, "^cd ", "ciudad ")


def capitalized(name: str) -> Column:
    """A name with capital initials, but for articles and prepositions within it."""
    word = lambda w, i: F.when((i > 0) & w.isin(SMALL_WORDS), w).otherwise(F.initcap(w))
    return F.array_join(F.transform(F.split(name, " "), word), " ")


def corrected_slips(totals: DataFrame) -> DataFrame:
    """Names ``key`` that are one letter away from a far more frequent name, with that name as ``meant``.

    ``totals`` holds ``key`` and its rows ``n``.  Names of :data:`CITY_NAMES`, short names and names with a
    state are never taken for slips, and no name is corrected to one that is itself corrected.
    """
    names = totals.where(~F.col("key").contains(","))
    rare = names.where((F.length("key") >= SLIP_LETTERS) & ~F.col("key").isin([_plain(name) for name in CITY_NAMES]))
    pairs = similar_names(rare.select(F.col("key").alias("name")), names.select(F.col("key").alias("name")))
    pairs = pairs.join(rare.select(F.col("key").alias("name"), "n"), "name").join(names.select(F.col("key").alias("other"), F.col("n").alias("n_other")), "other")
    slips = pairs.where(F.col("n_other") >= SLIP_RATIO * F.col("n"))
    best = slips.groupBy(F.col("name").alias("key")).agg(F.min(F.struct(-F.col("n_other"), "other"))["other"].alias("meant")).checkpoint()
    return best.join(best.select(F.col("key").alias("meant")), "meant", "left_anti").select("key", "meant")


def city_names(persons: DataFrame) -> DataFrame:
    """Every spelling ``typed`` of a city in ``persons`` with its ``standard_city``.

    Where one name stands in several states, the state named most often is taken for the bare name, and
    the others keep theirs (``Santiago, N.L.``).  Of a name's spellings the most frequent one is shown,
    with accents if a tenth of the rows have them.  Texts without letters are left out.
    """
    shared_dir(persons.sparkSession)
    typed = persons.groupBy(F.col("city").alias("typed")).agg(F.count("*").alias("n")).withColumn("text", tidy("typed"))
    place = [F.regexp_extract(fold("text"), CITY_PATTERN, group) for group in (1, 2, 3)]
    whole = _found(OTHER_NAMES, F.replace(fold("text"), F.lit(","), F.lit("")))
    parts = typed.where(F.col("text").rlike(r"\p{L}")).select(
        "typed", "n", "text", place[0].alias("base"),
        F.coalesce(whole, _found(OTHER_NAMES, place[0]), place[0]).alias("name"),
        F.when(whole.isNull(), _found(STATE_ABBREVIATIONS, F.concat(place[1], place[2]))).alias("state"),
    ).checkpoint()

    states = parts.where("state is not null").groupBy("name", "state").agg(F.sum("n").alias("n"))
    home = states.groupBy("name").agg(F.min(F.struct(-F.col("n"), "state"))["state"].alias("home"))
    elsewhere = F.when(F.col("state") != F.col("home"), F.concat(F.lit(", "), "state"))
    keyed = parts.join(home, "name", "left").withColumn("elsewhere", F.coalesce(elsewhere, F.lit("")))
    keyed = keyed.withColumn("key", F.concat("name", "elsewhere")).checkpoint()
    slips = corrected_slips(keyed.groupBy("key").agg(F.sum("n").alias("n")))

    shown = keyed.where("base = name").groupBy("name", F.substr("text", F.lit(1), F.length("base")).alias("shown")).agg(F.sum("n").alias("n"))
    enough = 10 * F.col("n") >= F.sum("n").over(Window.partitionBy("name"))
    plain = ~(enough & (F.col("shown") != fold("shown")))
    labels = shown.withColumn("plain", plain).groupBy("name").agg(F.min(F.struct("plain", -F.col("n"), "shown"))["shown"].alias("shown"))
    settled = keyed.join(slips, "key", "left").withColumn("name", F.coalesce("meant", "name")).join(labels, "name", "left")
    known = _found({_plain(name): name for name in CITY_NAMES}, F.col("name"))
    return settled.select("typed", F.concat(F.coalesce(known, capitalized("shown")), "elsewhere").alias("standard_city"))


def standard_cities(persons: DataFrame) -> DataFrame:
    """All rows and columns of ``persons`` with ``standard_city``; NULL where ``city`` is NULL or has no letter."""
    names = city_names(persons).checkpoint()
    return persons.join(small_or_shuffled(names, names.count()), persons["city"] == names["typed"], "left").select(persons["*"], "standard_city")
