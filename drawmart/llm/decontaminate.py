"""Find documents that hold benchmark items, even with other numbers, names or units.

Texts become templates: a number (1,900 and 2.5 are one each, and so is twenty one), a name (a word with one
capital, its first letter, inside a sentence) and a unit after a number each turn into a placeholder of their type.
Number words and units are known in English, German, French and Spanish.
Such a word that opens a sentence may be a name or not, so it is read both ways.
Windows of five template words are joined by hash with those of the benchmark.
An item counts as found if in one place of the document four fifths of its
windows occur and its slots are consistent: one value in the item always stands
for one value there. A found item whose values differ was re-parameterised.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drawmart.llm.corpus import read_corpus
from drawmart.llm.textarrays import LOWER, WordReader, mixed, slices

WINDOW = 5
MIN_SHARE = 0.8
CONSISTENT = 0.8
BLOCK_WORDS = 2_000_000

# Units of measure, in English, German, French and Spanish.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds "
         "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week "
         "weeks month months year years percent dollar dollars euro euros cent cents degree degrees "
         "meter kilometer zentimeter meile meilen gramm kilo kilogramm pfund tonne tonnen sekunde sekunden minuten "
         "stunde stunden tag tage tagen woche wochen monat monate monaten jahr jahre jahren prozent grad "
         "mètre mètres kilomètre kilomètres centimètre centimètres gramme grammes kilos kilogramme kilogrammes livre livres "
         "tonnes seconde secondes heure heures jour jours semaine semaines mois an ans année années degré degrés "
         "metro metros kilómetro kilómetros centímetro centímetros milla millas gramo gramos kilogramo kilogramos libra "
         "libras tonelada toneladas litro litros segundo segundos minuto minutos hora horas día días semana semanas mes "
         "meses año años grado grados").split()
# Number words of the same languages, but for those that are articles or common words of another of them.
ONES = ("one two three four five six seven eight nine eins zwei drei vier fünf sechs sieben acht neun "
        "deux trois quatre cinq sept huit neuf dos tres cuatro cinco seis siete ocho nueve").split()
TEENS = "zero ten eleven twelve null zehn elf zwölf dix onze douze diez doce".split()
TENS = ("twenty thirty forty fifty sixty seventy eighty ninety zwanzig dreißig vierzig fünfzig sechzig siebzig achtzig "
        "neunzig vingt trente quarante cinquante soixante veinte treinta cuarenta cincuenta sesenta setenta ochenta "
        "noventa").split()
SCALES = "hundred thousand million hundert tausend mille cien mil".split()
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))  # template words; real words have hashes
_STEP = np.uint64(0x9E3779B97F4A7C15)

# Bytes after which a sentence begins.
_STOPS = np.zeros(256, bool)
_STOPS[[ord(c) for c in ".!?:;\n\r|"]] = True

# Whether each character of one or two bytes in UTF-8 is a capital.
_CAPITAL = np.array([chr(c).isupper() for c in range(0x800)])


def _capitals(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether the character at each place is a capital, and where the next one begins."""
    head, then = data[at].astype(np.int64), data[np.minimum(at + 1, len(data) - 1)]
    two = (head >= 0xC0) & (head < 0xE0)
    code = np.where(two, ((head & 31) << 6) | (then & 63), np.where(head < 128, head, 0))
    return _CAPITAL[code], np.minimum(at + 1 + two, len(data) - 1)


def _numbers(data: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each word whether it goes on with the number before it, after a single comma or point.

    Inner groups have three digits, as in 1,234,567.89; dates and lists stay apart.
    """
    digit = (data >= 48) & (data <= 57)
    on = np.zeros(len(text), bool)
    on[1:] = ((text[1:] == text[:-1]) & (start[1:] == end[:-1] + 1) & digit[start[1:]] & digit[start[:-1]]
              & digit[end[:-1] - 1] & np.isin(data[start[1:] - 1], (44, 46)))
    inner = np.r_[on[1:], False] & on
    number = np.cumsum(~on)
    return on & ~np.isin(number, number[inner & (end - start != 3)])


class Templates:
    """Turns texts into template words; made once for a task."""

    def __init__(self):
        self.reader = WordReader(fold=LOWER)
        self.units, self.ones, self.teens, self.tens, self.scales = map(self._hashes, (UNITS, ONES, TEENS, TENS, SCALES))
        self.numbers = np.concatenate([self.ones, self.teens, self.tens, self.scales])

    def _hashes(self, words: list[str]) -> np.ndarray:
        data = np.frombuffer(" ".join(words).encode(), np.uint8)
        return self.reader.read(data, np.array([0, len(data)])).hash

    def _spelled(self, data, text, start, end, hash_, number) -> np.ndarray:
        """For each word whether it goes on with the number before it, as in twenty-one or 3 hundred five."""
        on = np.zeros(len(text), bool)
        at = np.flatnonzero(number[1:] & number[:-1]) + 1
        at = at[(text[at] == text[at - 1]) & (start[at] == end[at - 1] + 1) & np.isin(data[start[at] - 1], (32, 45))]
        word, before = hash_[at], hash_[at - 1]
        on[at] = (np.isin(word, self.scales) | (np.isin(before, self.scales) & np.isin(word, self.numbers))
                  | (np.isin(before, self.tens) & np.isin(word, self.ones)))
        return on

    def read(self, data: np.ndarray, offsets: np.ndarray):
        """Number of the text, template word, own hash and whether it may be a name too, of every word.

        Signs are left out.
        """
        words = self.reader.read(data, offsets)
        head = data[words.start]
        real = (head > 127) | ((LOWER[head] >= 97) & (LOWER[head] <= 122)) | ((head >= 48) & (head <= 57))
        text, start, end, hash_ = words.text[real], words.start[real], words.end[real], words.hash[real]
        last = start  # of the parts of a number
        number = ((data[start] >= 48) & (data[start] <= 57)) | np.isin(hash_, self.numbers)
        on = _numbers(data, text, start, end) | self._spelled(data, text, start, end, hash_, number)
        if on.any():
            begin = np.flatnonzero(~on)
            nth = np.arange(len(on)) - np.repeat(begin, np.diff(np.r_[begin, len(on)]))
            powers = np.cumprod(np.r_[np.uint64(1), np.full(nth.max(), _STEP)])
            hash_ = np.add.reduceat(hash_ * powers[nth], begin)
            text, number, start, last = text[begin], number[begin], start[begin], start[np.r_[begin[1:], len(on)] - 1]
        stops = np.cumsum(_STOPS[data])
        first = np.ones(len(text), bool)
        first[1:] = (text[1:] != text[:-1]) | (stops[start[1:]] != stops[last[:-1]])
        unit = np.isin(hash_, self.units)
        unit[1:] &= number[:-1]
        unit[:1] = False
        capital, then = _capitals(data, start)
        second = data[then]
        small = ((second >= 97) & (second <= 122) | (second > 127)) & ~_capitals(data, then)[0]
        name = capital & small & ~number & ~unit
        template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name & ~first, _NAME, hash_)))
        return text, template, hash_, name & first


def windows(text: np.ndarray, template: np.ndarray, either: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and hash of each window of ``n`` words in one text with at least one plain word.

    First come all windows as they stand, then those with words of ``either``
    read as names, one choice of places at a time. Windows shorter than usual
    are read one way only: with a word less they would fit too much.
    """
    count = len(text) - n + 1
    if count <= 0:
        return
    total, plain, open_ = np.zeros(count, np.uint64), np.zeros(count, np.int8), np.zeros(count, np.int8)
    for k in range(n):
        part = template[k:k + count]
        total = (total + part) * _STEP
        plain += part > _UNIT
        open_ |= either[k:k + count].astype(np.int8) << k
    start = np.flatnonzero((plain > 0) & (text[:count] == text[n - 1:]))
    yield start, mixed(total[start] + np.uint64(n))
    if n < WINDOW:
        return
    start = start[open_[start] > 0]
    total, plain, open_ = total[start], plain[start], open_[start]
    powers = np.cumprod(np.full(n, _STEP))[::-1]
    for names in range(1, 1 << n):
        some = np.flatnonzero(((open_ & names) == names) & (plain > names.bit_count()))
        if len(some):
            hash_ = total[some]
            for k in range(n):
                if names >> k & 1:
                    hash_ += (_NAME - template[start[some] + k]) * powers[k]
            yield start[some], mixed(hash_ + np.uint64(n))


class Benchmark(NamedTuple):
    """Windows of a block of items in order of hash, and what each item has."""

    hash: np.ndarray
    place: np.ndarray  # first word of the window, within the block
    sizes: list[int]  # window lengths in use
    item: np.ndarray  # item of each word in the block
    template: np.ndarray
    own: np.ndarray
    total: np.ndarray  # different windows of each item
    window: np.ndarray  # hash of the window that starts at each word


def benchmark_block(texts: pa.Array) -> Benchmark:
    """The windows of some items. An item with fewer than five words is one window."""
    read, parts, base = Templates().read, [], 0
    for data, offsets in slices(texts):
        text, *words = read(data, offsets)
        parts.append((text + base, *words))
        base += len(offsets) - 1
    item, template, own, either = (np.concatenate(x) for x in zip(*parts, strict=True))
    length = np.bincount(item, minlength=base)
    places, hashes, sizes = [], [], sorted({min(WINDOW, n) for n in length.tolist() if n})
    window = np.zeros(len(item), np.uint64)
    for n in sizes:
        for place, hash_ in windows(item, template, either, n):
            keep = np.minimum(length, WINDOW)[item[place]] == n
            place, hash_ = place[keep], hash_[keep]
            window[place] = np.where(window[place] == 0, hash_, window[place])
            places.append(place)
            hashes.append(hash_)
    place, hash_ = np.concatenate([*places, np.empty(0, np.int64)]), np.concatenate([*hashes, np.empty(0, np.uint64)])
    order = np.lexsort((place, hash_))
    place, hash_ = place[order], hash_[order]
    total = np.zeros(base, np.int64)
    if len(place):
        pairs = np.unique(np.rec.fromarrays([item[place], window[place]]))
        total = np.bincount(pairs.f0, minlength=base)
    return Benchmark(hash_, place, sizes, item, template, own, total, window)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def _shares(bench: Benchmark, group: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The share of its item's windows that each group of hits has."""
    order = np.lexsort((bench.window[place], group))
    different = order[_runs(group[order], bench.window[place[order]])]
    item = np.zeros(int(group.max(initial=-1)) + 1, np.int64)
    item[group] = bench.item[place]
    return np.bincount(group[different], minlength=len(item)) / bench.total[item]


def _consistent(bench: Benchmark, own: np.ndarray, group: np.ndarray, at: np.ndarray, place: np.ndarray, groups: int):
    """For each group of hits whether its slots are consistent, and whether values differ."""
    slots = []
    size = np.minimum(np.bincount(bench.item), WINDOW)[bench.item[place]]
    for k in range(WINDOW):
        g, a, b = (x[size > k] for x in (group, at + k, place + k))
        slot = (bench.template[b] <= _UNIT) | (bench.own[b] != own[a])  # other words met as names
        slots.append((g[slot], bench.own[b[slot]], own[a[slot]]))
    group, value, there = (np.concatenate(x) for x in zip(*slots, strict=True))
    order = np.lexsort((there, value, group))
    group, value, there = group[order], value[order], there[order]
    run = _runs(group, value, there)
    count = np.diff(np.r_[run, len(group)])
    group, value, same = group[run], value[run], there[run] == value[run]
    order = np.lexsort((~same, -count, value, group))  # the most common value there first
    most = order[_runs(group[order], value[order])]
    agree = np.bincount(group[most], count[most], groups)
    return agree >= CONSISTENT * np.bincount(group, count, groups), np.bincount(group[most], ~same[most], groups) > 0


def found_items(templates: Templates, bench: Benchmark, data: np.ndarray, offsets: np.ndarray):
    """For each text that holds items: (text, item, share of windows found, whether values differ)."""
    text, template, own, either = templates.read(data, offsets)
    quick = np.zeros(1 << 20, bool)
    quick[(bench.hash >> np.uint64(44)).astype(np.int64)] = True
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for start, hash_ in (w for n in bench.sizes for w in windows(text, template, either, n)):
        maybe = quick[(hash_ >> np.uint64(44)).astype(np.int64)]
        start, hash_ = start[maybe], hash_[maybe]
        lo, hi = np.searchsorted(bench.hash, hash_), np.searchsorted(bench.hash, hash_, side="right")
        count = hi - lo
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        hits.append((np.repeat(start, count), bench.place[np.repeat(lo, count) + nth]))
    at, place = (np.concatenate(x) for x in zip(*hits, strict=True))
    once = np.lexsort((place, at))  # two places may meet in several readings
    once = once[_runs(at[once], place[once])]
    at, place = at[once], place[once]
    pairs, pair = np.unique(text[at] * len(bench.total) + bench.item[place], return_inverse=True)
    enough = (_shares(bench, pair, place) >= MIN_SHARE)[pair]
    at, place, pair = at[enough], place[enough], pair[enough]
    length, best = np.bincount(bench.item)[bench.item[place]], {}
    # An occurrence is a group of hits about equally far from their places in the item. Words put in or
    # left out change that distance, so it may vary: not at all, then by 1, 2, 4 ... up to the item's length.
    slack = 0
    while len(at):
        shift = (at - place - (at - place).min()) // max(slack, 1) + 1
        if slack:  # stretches overlap by half, so none parts an occurrence
            at2, place2, pair2, shift = np.r_[at, at], np.r_[place, place], np.r_[pair, pair], np.r_[shift, shift - 1]
        else:
            at2, place2, pair2 = at, place, pair
        keys, group = np.unique(pair2 * (int(shift.max()) + 1) + shift, return_inverse=True)
        share = _shares(bench, group, place2)
        likely = (share >= MIN_SHARE)[group]
        good, changed = _consistent(bench, own, group[likely], at2[likely], place2[likely], len(keys))
        for g in np.flatnonzero(good & (share >= MIN_SHARE)).tolist():
            key = int(pairs[keys[g] // (int(shift.max()) + 1)])
            best[key] = max(best.get(key, (False, 0.0)), (not changed[g], float(share[g])))
        slack = max(1, 2 * slack)
        at, place, pair, length = (x[length >= slack] for x in (at, place, pair, length))
    for key, (same, share) in sorted(best.items()):
        yield *divmod(key, len(bench.total)), share, not same


_FOUND = T.ArrayType(T.StructType([T.StructField("item", T.IntegerType()), T.StructField("share", T.DoubleType()),
                                   T.StructField("changed", T.BooleanType())]))
_ARROW_FOUND = pa.list_(pa.struct([("item", pa.int32()), ("share", pa.float64()), ("changed", pa.bool_())]))


def _finder(spark: SparkSession, texts: list[str | None]):
    block = spark.sparkContext.broadcast(tuple(benchmark_block(pa.array(texts, pa.string()))))

    @F.arrow_udf(_FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        templates, bench = Templates(), Benchmark(*block.value)
        for batch in batches:
            out, first = [[] for _ in range(len(batch))], 0
            for data, offsets in slices(batch):
                for t, item, share, changed in found_items(templates, bench, data, offsets):
                    out[first + t].append({"item": item, "share": share, "changed": changed})
                first += len(offsets) - 1
            yield pa.array(out, _ARROW_FOUND)
    return find


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[tuple[list, list[str | None]]]:
    """The benchmark in blocks that fit a broadcast, read one partition at a time."""
    keys, texts, size = [], [], 0
    for row in items.select(key, text).toLocalIterator():
        keys.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size > 6 * BLOCK_WORDS:
            yield keys, texts
            keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def contaminated(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", item: str = "item_id",
                 text: str = "text") -> DataFrame:
    """Pairs ``key, item, share, changed`` of documents and the benchmark items they hold.

    ``share`` is the part of the item's windows found in one place, ``changed`` says
    whether numbers, names or units differ in every such place. All documents meet the whole benchmark, one
    block of it at a time. Null and empty texts hold nothing and are held by
    nothing, nor is an item of placeholders only; repeated rows give repeated
    pairs; other columns are ignored.
    """
    spark, out = docs.sparkSession, None
    kind = benchmark.schema[item].dataType
    for keys, texts in _blocks(benchmark, item, text):
        names = spark.createDataFrame([(i, k) for i, k in enumerate(keys)],
                                      T.StructType([T.StructField("n", T.IntegerType()), T.StructField(item, kind)]))
        found = (docs.select(docs[key], F.explode(_finder(spark, texts)(docs[text])).alias("found"))
                 .join(F.broadcast(names), F.col("found.item") == F.col("n"))
                 .select(key, item, "found.share", "found.changed"))
        out = found if out is None else out.union(found)
    if out is None:
        return spark.createDataFrame([], T.StructType([docs.schema[key], benchmark.schema[item],
                                                       T.StructField("share", T.DoubleType()),
                                                       T.StructField("changed", T.BooleanType())]))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, *, item: str = "item_id",
                      text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns."""
    for _, texts in _blocks(benchmark, item, text):
        docs = docs.where(F.size(_finder(docs.sparkSession, texts)(docs[text])) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated(read_corpus(spark, base), read_corpus(spark, base, "benchmark"))
