"""The jobs on whole tables: their counts, checksums and held-out rules against plain readings, and odd inputs."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cartera.llm import credentials, language, leaks, licenses, packing, pages, perplexity, quality, search, similar, urls
from cartera.llm.tokens import tokenizer_folder

JOBS = {
    "packing": packing.packed_documents, "quality": quality.document_quality, "perplexity": perplexity.document_scores,
    "urls": urls.page_verdicts, "language": language.document_languages, "leaks": leaks.document_leaks, "pages": pages.page_texts,
    "similar": similar.document_classes, "credentials": credentials.document_secrets, "licenses": licenses.document_licenses,
    "search": search.benchmark_documents, "pipeline": corpus_pipeline.run,
}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def remainder(doc_id: int, by: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % by


@pytest.fixture(scope="module")
def texts(spark, odd) -> list[tuple[int, str | None]]:
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]


def rows_of(job, spark, folder: str, *columns: str) -> list[tuple]:
    return sorted((tuple(r[c] for c in columns) for r in job(spark, folder).collect()), key=str)


def test_packed_pieces_have_the_checksums_of_the_tokenizer_file(spark, odd, texts):
    plain, want = Tokenizer.from_file(f"{tokenizer_folder()}/byte_bpe_50k.json"), Counter()
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts}
    for r in packing.packed_documents(spark, odd).collect():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert (len(piece), zlib.crc32(piece.tobytes()), r.doc_tokens) == (r.length, r.ids_crc32, len(ids[r.doc_id]))
        want[r.doc_id] += r.length
    assert want == {i: len(x) for i, x in ids.items()}


def test_quality_counts_and_base_rules(spark, odd, texts):
    want = []
    for doc_id, text in texts:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = len({i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)})
        want.append((doc_id, len(words), repeated, len(words) < 10 or 5 * repeated > len(words)))
    got = quality.document_quality(spark, odd)
    assert sorted(tuple(r) for r in got.select("doc_id", "n_words", "n_repeat_words", "base_failed").collect()) == sorted(want)
    assert got.where("kept AND base_failed").count() == 0 < got.where("kept").count()


def test_held_out_documents_teach_no_counts(spark, odd, texts):
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in texts}
    counts = Counter(t for i, ts in tokens.items() if remainder(i, 7) != 2 for t in ts)
    total, words = counts.total(), len(counts)
    for r in perplexity.document_scores(spark, odd).collect():
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (remainder(r.doc_id, 7) == 2, len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + words + 1)) for t in own)) and r.score < 0


def test_languages_of_held_out_documents(spark, odd, texts):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    right = Counter()
    for r in language.document_languages(spark, odd).collect():
        text, lang = docs[r.doc_id].text, docs[r.doc_id].lang
        assert r.held_out == (remainder(r.doc_id, 5) == 0) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        if r.held_out and lang and r.lang_pred != "und":
            right[r.lang_pred == lang] += 1
    assert right[True] > 0.95 * right.total()


def test_leaking_words_and_items(spark, odd, texts):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows: dict[tuple, set[str]] = {}
    for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        words = split(r.text)
        for s in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[s : s + 10]), set()).add(str(r.item_id))
    want = {}
    for doc_id, text in texts:
        words, hit, items = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for s in range(len(words) - n + 1):
                if found := windows.get(tuple(words[s : s + n])):
                    hit |= set(range(s, s + n))
                    items |= found
        want[doc_id] = (len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    got = leaks.document_leaks(spark, odd).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and any(x[-1] for x in want.values())


def test_secrets_in_fixed_formats(spark, odd, texts):
    kinds = {
        "assign": (r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
        "access": (r"(AKIA[A-Z0-9]+)", 16), "hex": (r"([0-9a-f]+)", 32),
    }
    want = []
    for doc_id, text in texts:
        spans = [(m.start(), k, m.end(), name) for k, (name, (p, n)) in enumerate(kinds.items()) for m in re.finditer(p, text or "") if len(m[1]) >= n]
        line = ",".join(f"{name}:{start}:{end}" for start, _, end, name in sorted(spans))
        found = Counter(name for *_, name in spans)
        want.append((doc_id, *(found[k] for k in kinds), hashlib.sha256(line.encode()).hexdigest()))
    assert rows_of(credentials.document_secrets, spark, odd, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted(want, key=str)


def test_verdicts_of_known_hosts(spark, odd):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    stored = {r.page_id: r.url for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()}
    for r in urls.page_verdicts(spark, odd).collect():
        found = re.search(r"://([^/?#]*)([^?#]*)", stored[r.page_id] or "")
        host, path = (lower(found[1]), found[2]) if found else ("", "")
        fits = [rule for rule in rules for h, _, p in [rule.partition("/")] if f".{host}".endswith(f".{h}") and path.startswith(f"/{p}")]
        best = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, best) and (best is None or r.verdict == rules[best])


def test_every_page_has_its_text_and_length(spark, odd):
    stored = {r.page_id: r.html for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    got = pages.page_texts(spark, odd).collect()
    assert len(got) == len(stored)
    assert all(r.text == pages.main_text(stored[r.page_id]) and r.n_chars == len(r.text) for r in got)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_and_clashing_columns(spark, odd, scratch, name):
    """Extra columns carry names that jobs use themselves; without rows there are no results."""
    more = ["n_words", "label", "node", "found", "rule", "score", "count", "copies", "words", "word", "n"]
    for table in ("documents", "pages", "labels", "benchmark"):
        rows = spark.read.parquet(f"{odd}/{table}.parquet")
        rows = rows.withColumns({c: F.lit("clash") for c in more if c not in rows.columns})
        rows.write.parquet(f"{scratch}/full/{table}.parquet")
        rows.limit(0).write.parquet(f"{scratch}/empty/{table}.parquet")
    assert JOBS[name](spark, f"{scratch}/empty").count() == 0
    assert JOBS[name](spark, f"{scratch}/full").count() == JOBS[name](spark, odd).count() > 0
