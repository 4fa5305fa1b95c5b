"""Benchmark items planted in documents made up for the test, as they are and re-parameterised."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from drawmart.llm import decontaminate
from drawmart.llm.textarrays import slices

ITEMS = [
    (10, "A train leaves Lyon at 9 and covers 120 km in 2 hours. When does Anna meet the train that left Nice at 9?"),
    (11, "Which of the following planets has the longest day when seen from its own moons in winter"),
    (12, "two words"), (13, ""), (14, None), (15, "7 8 9 7 8 9"),
]
CHANGED = "a train leaves Metz at 7 and covers 300 miles in 5 hours. When does Carl meet the train that left Brest at 7?"
INCONSISTENT = ("A train leaves Lyon at 9 and covers 120 km in 2 hours. "
                "When does Anna meet the train that left Nice at 4?")


def test_planted_items(spark):
    rng = random.Random(2)
    noise = [" ".join(rng.choices("the of one two train leaves at 9 km hours Lyon day moons".split(), k=80)) for _ in range(50)]
    planted = {100: (10, False, ITEMS[0][1]), 101: (10, True, CHANGED), 102: (11, False, ITEMS[1][1].upper())}
    rows = [(i, t) for i, t in enumerate(noise)] + [(i, f"{noise[i % 7]}.\n{t}\n{noise[3]}") for i, (*_, t) in planted.items()]
    rows += [(200, None), (201, ""), (202, ITEMS[1][1][:40]), (203, "7 8 9 7 8 9")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, share string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.changed) for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert got - {g for g in got if g[1] == 12} == {(i, item, changed) for i, (item, changed, _) in planted.items()}
    kept = decontaminate.without_benchmark(docs, benchmark.where("item_id != 12"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - set(planted)


def changes(item, text):
    """Whether values differ, if the text holds the item."""
    bench = decontaminate.benchmark_block(pa.array([item]))
    (data, offsets), = slices(pa.array([text]))
    return [f[3] for f in decontaminate.found_items(decontaminate.Templates(), bench, data, offsets)]


PENS = "He has 5 red pens and 5 blue pens, then 5 green pens and 5 grey pens"


def test_values_must_be_consistent():
    assert changes(PENS, PENS) == [False]
    assert changes(PENS, PENS.replace("5", "8")) == [True]
    assert changes(PENS, "He has 5 red pens and 6 blue pens, then 7 green pens and 8 grey pens") == []


def test_each_occurrence_counts_alone():
    others = [PENS.replace("5", n) for n in "678"]
    assert changes(PENS, ". ".join([*others, PENS])) == [False]
    assert changes(PENS, ". ".join([*others, PENS.replace("and 5 blue", "and also 5 blue")])) != []
    filler = " so it goes on and on" * 50
    assert changes(PENS, PENS[:34] + filler + PENS[22:]) == []


def test_names_that_open_sentences():
    item = "James has 5 pens. James buys 3 more. How many pens does James have?"
    assert changes(item, item) == [False]
    assert changes(item, item.replace("James", "Maria")) == [True]
    assert changes(item, "And so " + item.replace("James", "Maria")) == [True]
    item = "{} runs home. {} eats an apple. {} reads a book. {} then sleeps"
    assert changes(item.format(*["James"] * 4), item.format(*["Maria"] * 4)) == [True]
    assert changes(item.format(*["James"] * 4), item.format("Maria", "Peter", "Carla", "Oscar")) == []


def test_numbers_with_separators():
    item = "A bike costs 900 dollars and a helmet costs 150 dollars; how much do both cost?"
    assert changes(item, item.replace("900", "1,900").replace("150", "2,150")) == [True]
    assert changes(item.replace("900", "2.5"), item.replace("900", "1,234,567.89")) == [True]
    assert changes(item.replace("900", "1,2,3"), item.replace("900", "4, 5, 6")) == [True]


def test_accented_names():
    item = "On Monday Élodie gives Óscar two of her apples, and then Óscar gives Élodie some pears"
    assert changes(item, item.replace("Élodie", "Łucja").replace("Óscar", "Peter")) == [True]
    assert changes(item, item.replace("gives Óscar", "gives ÓSCAR").replace("Élodie some", "élodie some")) == []


def test_number_words_in_a_row():
    item = "He is twenty one years old and sells thirty-five red hats for two hundred dollars each"
    other = "He is 35 years old and sells 12 red hats for 90 dollars each"
    assert changes(item, other) == changes(other, item) == [True]


def test_units_of_four_languages():
    for item, other in [
            ("der Zug fährt 120 Kilometer weit und braucht dafür 2 Stunden", "der Zug fährt 90 Meilen weit und braucht dafür 50 Minuten"),
            ("le train parcourt 120 kilomètres et il met deux heures", "le train parcourt 90 milles et il met 50 minutes"),
            ("el tren recorre 120 kilómetros y tarda dos horas", "el tren recorre 90 millas y tarda 50 minutos")]:
        assert changes(item, item) == [False]
        assert changes(item, other.replace("milles", "mètres")) == [True]


def plain_template(text):
    """N for a number, U for a unit, A for a name, a for a word that may be one, and . for others."""
    ones, tens, scales = set(decontaminate.ONES), set(decontaminate.TENS), set(decontaminate.SCALES)
    numbers = ones | tens | scales | set(decontaminate.TEENS)
    out, before, end, opens = [], None, 0, True
    for m in re.finditer(r"\w+", text):
        word, gap = m[0].lower(), text[end:m.start()]
        opens |= any(c in ".!?" for c in gap)
        number = word in numbers or word[0].isdigit()
        if before and number and gap in (" ", "-") and (word in scales or before in scales and word in numbers
                                                        or before in tens and word in ones):
            pass
        elif number:
            out.append("N")
        elif before and word in decontaminate.UNITS:
            out.append("U")
        elif m[0][0].isupper() and m[0][1:2].islower():
            out.append("a" if opens else "A")
        else:
            out.append(".")
        before, end, opens = word if number else None, m.end(), False
    return "".join(out)


def test_templates_of_random_texts():
    rng = random.Random(6)
    words = ("the of Anna Élodie Žofia ÉCOLE été Ça I Ärzte ß 7 12 350 one five fünf twenty vingt hundred mil zehn km Stunden "
             "años heures day").split()
    read = decontaminate.Templates().read
    for _ in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "-", ", ", ". ", "? "]) for _ in range(rng.randint(1, 25)))
        (data, offsets), = slices(pa.array([text]))
        _, template, _, either = read(data, offsets)
        kinds = np.where(either, "a", np.where(template > 3, ".", np.array([*".NAU"])[np.minimum(template, 3).astype(int)]))
        assert "".join(kinds) == plain_template(text), text


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontaminate.contaminated(docs, none).collect() == []
    assert decontaminate.contaminated(docs.limit(0), some).collect() == []
    assert decontaminate.without_benchmark(docs, none).count() == 1
