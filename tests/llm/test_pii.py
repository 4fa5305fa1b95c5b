"""Identifier spans against plain regular expressions, and disguised ones made up for the test."""

from __future__ import annotations

import random
import re
import time

import pytest

from drawmart.llm import pii

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def expected(text):
    out = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 16 <= len(digits) <= 19 and luhn == 0, "phone": 8 <= len(digits) <= 15}[kind]:
                out.append((kind, *m.span()))
    return out


def test_plain_spans_match_the_expressions_on_random_text():
    rng = random.Random(3)
    pieces = ["@", ".", "+", "-", " ", "a", "b.c", "x@y.z", "1", "22", "255.1.2.3", "4111 1111 1111 1111",
              "+1 (499) 555-0100", "é", "\n", "(", ")", "300.1.1.1", "%", "4111111111111111", "0007"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        found += len(want := expected(text))
        assert pii.plain_spans(text) == want, text
    assert found > 5_000


# All of these identifiers are made up for the test.
@pytest.mark.parametrize(("before", "disguised", "kind"), [
    ("write to ", "ann.lee [at] mail [dot] example [dot] com", "email"),
    ("write to ", "ann.lee at mail dot example dot com", "email"),
    ("write to ", "ann.lee at example.com", "email"),
    ("write to ", "ann(at)example(dot)org", "email"),
    ("é ", "аnn＠example．com", "email"),
    ("call ", "+1 four nine nine five five five zero one zero zero", "phone"),
    ("call ", "plus one 499 five five five zero one zero zero", "phone"),
    ("pay ", "four one one one 1111 1111 1111", "card"),
    ("host ", "10 dot 0 dot 0 dot 17", "ip"),
    ("host ", "one nine two dot one six eight dot one dot one", "ip"),
    ("host ", "10.0​.0.17", "ip"),
])
def test_disguised_identifiers_map_to_their_source_characters(before, disguised, kind):
    text = f"{before}{disguised}; bye"
    assert (kind, len(before), len(before) + len(disguised), True) in pii.find_spans(text)
    assert pii.redact(text) == f"{before}<{kind}>; bye"


@pytest.mark.parametrize("text", ["", "one of the two", "meet at noon", "see us at www.example.com",
                                  "Read more at example.com today.", "Visit us at example.org for news.", "He stayed at home.She left.",
                                  "We met at St.Peter today", "Look at the dot on the wall", "In 2020 at example.org it began", "a dot on the i", "plus one",
                                  "Un un un un un un un un un un un un un un un un", "x" * 100_000,
                                  "1" * 100_000, " " * 100_000, "(" * 100_000])
def test_ordinary_and_extreme_texts_hold_nothing(text):
    assert pii.find_spans(text) == []
    assert pii.redact(text) == text


def test_long_lists_of_addresses_take_time_in_proportion():
    def seconds(n):
        text = "".join(f"name{i}@example.com, name{i} at example.org – " for i in range(n))
        start = time.process_time()
        assert len(pii.find_spans(text)) == 2 * n
        return time.process_time() - start

    seconds(1000)
    assert seconds(50_000) < 40 * max(seconds(5000), 0.05)


def test_rows_with_nulls_repeats_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a@b.cd", "x"), (1, "a@b.cd", None), (None, None, "y")],
                                 "doc_id long, text string, spans string")
    rows = pii.personal_data(docs).collect()
    assert sorted(len(r.spans) for r in rows) == [0, 1, 1]
    assert [r.text for r in pii.redact_personal_data(docs).collect()] == ["<email>", "<email>", None]
    assert pii.personal_data(docs.limit(0)).collect() == []
