"""The corpus queries on a small made-up corpus, with answers worked out plainly from their definitions."""

from __future__ import annotations

import base64
import hashlib
import tempfile

import pytest

from drawmart.llm import decontaminate, mixing, pii, repeats, sampling, simhash, warc

MAIL = "Mail ann.lee@example.com or call +44 20 7946 0958 from 10.0.0.7."  # made-up contact data
LONG = "".join(f"line {i} of the long passage; " for i in range(12))
ITEM = "Which of the following planets has the longest day when seen from its own moons in winter"
DOCS = [(1, "One two three four FIVE", "a"), (2, "one two  three four five", "a"), (3, None, "b"), (4, "", None), (5, MAIL, "b"),
        (6, LONG, "b"), (7, "é" + LONG + "end", "a"), (8, f"So: {ITEM}?", "b")]


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def base(spark):
    folder = tempfile.mkdtemp(prefix="drawmart-test-")
    spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in DOCS],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, "u", "<p>é</p>"), (2, "v", None), (3, None, "<p>é</p>"), (4, "w", "")],
                          "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def test_components(spark, base):
    rows = {r.doc_id: r for r in simhash.document_components(spark, base).collect()}
    assert {i: r.component_id for i, r in rows.items()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, 7: rows[7].component_id, 8: 8}
    assert rows[3].fingerprint == "0" * 16
    assert all(r.fingerprint == f"{simhash.fingerprint(t):016x}" for r, t in ((rows[i], t) for i, t, _ in DOCS))


def test_personal_data(spark, base):
    rows = {r.doc_id: r for r in pii.document_personal_data(spark, base).collect()}
    spans = ",".join(f"{kind}:{MAIL.index(part)}:{MAIL.index(part) + len(part)}" for kind, part in
                     (("email", "ann.lee@example.com"), ("ip", "10.0.0.7"), ("phone", "+44 20 7946 0958")))
    assert tuple(rows[5])[1:] == (1, 1, 0, 1, sha(spans), spans)
    assert {tuple(rows[i])[1:] for i in (1, 2, 3, 4, 6, 7, 8)} == {(0, 0, 0, 0, sha(""), "")}


def test_page_records(spark, base):
    def digest(html):
        return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    rows = sorted(tuple(r)[:5] for r in warc.page_archive_records(spark, base).collect())
    assert rows == [(1, 9, digest("<p>é</p>"), "response", None), (2, 0, digest(""), "response", None),
                    (3, 9, digest("<p>é</p>"), "revisit", 1), (4, 0, digest(""), "revisit", 2)]


def test_fingerprints(spark, base):
    rows = {r.doc_id: r for r in sampling.document_fingerprints(spark, base).collect()}
    texts = [t or "" for _, t, _ in DOCS]
    for (i, *_), text, after in zip(DOCS, texts, [*texts[1:], texts[0]], strict=True):
        half = len(text) // 2
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), sha(text[:len(text) - half] + after[:half]))
        assert 0 <= rows[i].near_edited <= 1
    assert rows[3].near_next == rows[3].near_edited == 1  # both are empty
    assert rows[3].fingerprint == rows[4].fingerprint != rows[5].fingerprint
    assert rows[6].near_next > 0.7 > 0.3 > rows[5].near_next


def test_benchmark_items(spark, base):
    assert [(r.doc_id, r.item_id, r.changed) for r in decontaminate.benchmark_leaks(spark, base).collect()] == [(8, 1, False)]


def test_repeated_passages(spark, base):
    rows = {r.doc_id: tuple(r)[1:] for r in repeats.repeated_text(spark, base).collect()}
    want = {i: (len((t or "").encode()), 0, 0, sha(t or "")) for i, t, _ in DOCS}
    assert rows == want | {7: (len(LONG) + 5, len(LONG), 1, sha("éend"))}


def test_source_mix(spark, base):
    rows = {r.doc_id: r for r in mixing.source_mix(spark, base).collect()}
    size = {i: len((t or "").split()) for i, t, _ in DOCS}
    total = {s: sum(size[i] for i, _, of in DOCS if of == s) for s in ("a", "b", None)}
    everything = sum(total.values())
    # The source without a name has no words, so the others share all by weights 1 and 2.
    target = {"a": everything / 3, "b": everything * 2 / 3, None: 0.0}
    for i, _, source in DOCS:
        assert (rows[i].size, rows[i].source_size) == (size[i], total[source])
        assert rows[i].target == pytest.approx(target[source])
        assert rows[i].taken in {k * size[i] for k in range(4)}
    assert {r.doc_id: r.taken for r in mixing.source_mix(spark, base).collect()} == {i: r.taken for i, r in rows.items()}
