"""License names and texts: against a plain search of every place, and on altered license texts."""

from __future__ import annotations

import re

import pytest

from cartera.llm.license_texts import NAMES, TEXTS
from cartera.llm.licenses import document_licenses, license_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_row(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    places = [(at, label) for label, name in NAMES for at in range(len(words)) if words[at : at + len(name.split())] == name.split()]
    starts = [at for at, _ in places]
    return doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def store(spark, folder: str, rows: list[tuple]) -> None:
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_words int, label string")
    frame.repartition(3).write.parquet(f"{folder}/documents.parquet")


def test_names_equal_a_plain_search(spark, scratch, odd):
    made_up = [
        (1, None), (2, ""), (3, "  ...  "), (4, "MIT License"), (5, "cc by cc by CC-BY"), (6, "gnu general public licenses"),
        (7, "the apache  license\nand the GNU General Public License, mit license"), (8, "mit ñ license"), (9, "license mit"),
        (None, "mit license"), (10, "x " * 30_000 + "cc by"), (11, "mit license"), (11, "mit license"), (12, "KK mit license"),
    ]
    store(spark, scratch, [(i, text, 0, "clash") for i, text in made_up])
    odd_docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    for folder, docs in ((scratch, made_up), (odd, odd_docs)):
        got = document_licenses(spark, folder).collect()
        assert sorted(map(str, (tuple(r)[:6] for r in got))) == sorted(str(plain_row(*doc)) for doc in docs)
        assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


@pytest.mark.parametrize("label, text", TEXTS)
def test_altered_license_texts_are_found(spark, scratch, label, text):
    words = text.split()
    dropped = words[: len(words) // 2] + words[len(words) // 2 + 3 :]
    added = [*words[:9], "and", "its", "authors", *words[9:]]
    mixed = [w for a, b in zip(words[::2], words[1::2]) for w in (b, a)]
    docs = {1: words, 2: dropped, 3: added, 4: mixed, 5: sorted(words)}
    store(spark, scratch, [(i, f"Before it. {' '.join(w)} After it.", 0, "x") for i, w in docs.items()])
    found = {r.doc_id: r.labels.split(",") for r in document_licenses(spark, scratch).collect()}
    assert all(label in found[i] for i in (1, 2, 3))
    assert all(label not in found[i] or label in dict(NAMES) for i in (4, 5))


def test_a_text_that_stands_twice_gives_two_spans(spark):
    text = dict(TEXTS)["isc"]
    docs = spark.createDataFrame([(1, f"{text} {'other words ' * 40} {text}")], "doc_id long, text string")
    spans = license_spans(docs).where("found and label = 'isc'").orderBy("start").collect()
    assert [r.end - r.start for r in spans] == [len(words_of(text))] * 2


def test_no_documents(spark, scratch):
    store(spark, scratch, [])
    assert document_licenses(spark, scratch).count() == 0
