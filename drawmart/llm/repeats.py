"""Remove text that repeats earlier text, by distributed difference-cover suffix sorting.

Every string of 100 bytes that also starts earlier in the corpus goes. Texts are
first cut into overlapping pieces by their content: each window of 100 bytes
belongs to the least hash of the 32-byte grams in it, so equal windows share a
gram wherever they are, and windows in a row with the same gram are one piece.
A gram that occurs once can't be in a repeat, and copies of a whole piece are
settled by the first. What is left, different pieces around one gram, is sorted:
suffixes at two of three positions are named by their first three letters, the
names are sorted by the same method, and the remaining suffixes are merged in.
Neighbours in that order that agree in 100 bytes are repeats of the earliest.
A gram with more different pieces than one sort can hold, such as a line found in
many texts, is taken apart instead: its windows are dealt out by 128 bits of hash.

Every task settles the copies among its own pieces and windows before they are
dealt out, so a passage that many texts share sends a few rows from each task to
where its copies meet, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drawmart.llm.corpus import read_corpus, stored
from drawmart.llm.textarrays import WordReader, mixed, slices

LENGTH = 100
GRAM = 32
SORTED_BYTES = 1 << 21

# How a piece is dealt out: with its gram, with its own copies (its gram is known to have other pieces), or
# anywhere (it is known to be a copy).
BY_GRAM, BY_CONTENT, SETTLED = range(3)
# What a contested row is: a whole piece, one window, or a span known to start earlier elsewhere.
PIECE, WINDOW, SPAN = range(3)

_PIECES = "way byte, gram long, content long, id long, print long, start int, size int"
_SHARED = "gram long, id long, print long, start int, size int, copy boolean"
_CONTESTED = "kind byte, part long, check long, id long, print long, start int, size int, piece binary"
_SPANS = "id long, print long, start int, end int"


def _less(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """How many of ``among`` are less than each value (whole numbers from 0)."""
    top = int(max(values.max(initial=0), among.max(initial=0))) + 1
    return (np.cumsum(np.bincount(among, minlength=top)) - np.bincount(among, minlength=top))[values]


def _named(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Names from 1 in the order of the pairs (first, then)."""
    return np.unique(first * (int(then.max(initial=0)) + 1) + then, return_inverse=True)[1] + 1


def suffix_ranks(letters: np.ndarray, depth: int) -> np.ndarray:
    """The order of all suffixes by at least ``depth`` letters (positive whole numbers).

    Suffixes that differ within ``depth`` letters are ranked by them; those that
    agree are next to each other or equal.
    """
    n = len(letters)
    s = np.r_[letters, 0, 0, 0].astype(np.int64)
    if n < 3 or depth <= 1:
        return np.unique(_named(s[:n], s[1:n + 1]), return_inverse=True)[1]
    zero, one, two = (np.arange(k, n, 3) for k in range(3))
    sample = np.r_[one, two]
    names = _named(_named(s[sample], s[sample + 1]), s[sample + 2])
    if depth > 3 and names.max() < len(names):
        # 1 parts the two halves; no name is as low.
        deeper = suffix_ranks(np.r_[names[:len(one)] + 1, 1, names[len(one):] + 1], -(-depth // 3))
        names = np.delete(deeper, len(one)) + 1
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = names
    # Suffixes at 0 meet those at 1 by (letter, rank of the next), then those at 2 likewise.
    with_one, with_two = np.zeros(n + 3, np.int64), np.zeros(n + 3, np.int64)
    both = np.r_[zero, one]
    with_one[both] = _named(s[both], rank[both + 1])
    both = np.r_[zero, two]
    with_two[both] = _named(s[both], with_one[both + 1])
    out = np.empty(n, np.int64)
    out[zero] = (_less(with_one[zero], with_one[np.r_[zero, one]]) + _less(with_two[zero], with_two[two]))
    out[one] = _less(with_one[one], with_one[zero]) + _less(rank[one], rank[sample])
    out[two] = _less(with_two[two], with_two[zero]) + _less(rank[two], rank[sample])
    return out


def cut_pieces(reader: WordReader, data: np.ndarray, offsets: np.ndarray):
    """Pieces as arrays: gram, hash of the content, number of the text, start and size."""
    grams = len(data) - GRAM + 1
    if len(data) < LENGTH:
        return (np.empty(0, np.uint64), np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3)))
    if len(data) >= len(reader.powers):
        reader._extend(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(reader.codes[data] * reader.powers[:len(data)], out=sums[1:])
    least = mixed((sums[GRAM:] - sums[:-GRAM]) * reader.inverses[:grams])
    place = np.arange(grams, dtype=np.int32)
    span, width = 1, LENGTH - GRAM + 1
    while span < width:  # the least of 1, 2, 4 ... grams from each place on; the first of equal ones
        step = min(span, width - span)
        left, right = least[:-step], least[step:]
        place = np.where(right < left, place[step:], place[:-step])
        least = np.minimum(left, right)
        span += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    window = np.flatnonzero(text[:len(least)] == text[LENGTH - 1:LENGTH - 1 + len(least)])
    if not len(window):
        return (np.empty(0, np.uint64), np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3)))
    new = np.ones(len(window), bool)
    new[1:] = (place[window[1:]] != place[window[:-1]]) | (text[window[1:]] != text[window[:-1]])
    first = np.flatnonzero(new)
    start = window[first]
    end = window[np.r_[first[1:], len(window)] - 1] + LENGTH
    content = mixed((sums[end] - sums[start]) * reader.inverses[start] + (end - start).astype(np.uint64))
    return least[start], content, text[start], start - offsets[text[start]], end - start


def _places(ids: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Numbers in the order of the pairs (id, print), leaving room for a start below them."""
    return np.unique(np.rec.fromarrays([ids, prints]), return_inverse=True)[1].astype(np.int64) << 32


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of the texts and the way each is dealt out.

    Copies of an earlier piece of the same slice are settled. Of a gram's other
    pieces two go to where the gram meets, which shows that it has several.
    """
    reader = WordReader()
    for batch in batches:
        ids, prints, done = batch["id"].to_numpy(), batch["print"].to_numpy(), 0
        order_of_texts = _places(ids, prints)
        for data, offsets in slices(batch["text"]):
            gram, content, text, start, size = cut_pieces(reader, data, offsets)
            text = text + done
            done += len(offsets) - 1
            place = order_of_texts[text] + start
            order = np.lexsort((place, content, gram))
            gram, content, text, start, size, place = (x[order] for x in (gram, content, text, start, size, place))
            new_gram = np.r_[True, gram[1:] != gram[:-1]][:len(gram)]
            first = new_gram | np.r_[True, content[1:] != content[:-1]][:len(gram)]
            group = np.cumsum(first) - 1
            begin = group[new_gram][np.cumsum(new_gram) - 1]  # the first group of the same gram
            way = np.where(first, np.where(group - begin < 2, BY_GRAM, BY_CONTENT), SETTLED).astype(np.int8)
            keep = first | (place != place[first][group])  # but for repeated rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[keep]) for x in (way, gram.view(np.int64), content.view(np.int64), ids[text], prints[text],
                                             start.astype(np.int32), size.astype(np.int32))],
                ["way", "gram", "content", "id", "print", "start", "size"])


def _share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From pieces in order: copies of an earlier piece, and first pieces whose gram has several.

    Only the last first piece is kept between batches, however many copies it has.
    """
    names = ["way", "gram", "content", "id", "print", "start", "size"]
    held, joined = None, False  # the last first piece, and whether the one before has its gram

    def out(rows, copy):
        return pa.RecordBatch.from_arrays([pa.array(rows[k].astype(np.int32) if k > 4 else rows[k]) for k in (1, 3, 4, 5, 6)]
                                          + [pa.array(np.full(rows.shape[1], copy))], ["gram", *names[3:], "copy"])

    for batch in batches:
        rows = np.array([batch[c].to_numpy() for c in names], np.int64)
        settled = rows[0] == SETTLED
        if settled.any():
            yield out(rows[:, settled], True)
            rows = rows[:, ~settled]
        if not rows.shape[1]:
            continue
        if held is not None:
            rows = np.c_[held, rows]
        first = np.r_[True, (rows[:3, 1:] != rows[:3, :-1]).any(0)]
        own = rows[:, np.flatnonzero(first)[np.cumsum(first) - 1]]
        yield out(rows[:, ~first & (rows[3:6] != own[3:6]).any(0)], True)
        firsts = rows[:, first]
        same = (firsts[:2, 1:] == firsts[:2, :-1]).all(0)
        several = np.r_[joined, same][:-1] | same | (firsts[0, :-1] == BY_CONTENT)
        yield out(firsts[:, :-1][:, several], False)
        held, joined = firsts[:, -1:], bool(same[-1]) if len(same) else joined
    if held is not None and (joined or held[0, 0] == BY_CONTENT):
        yield out(held, False)


def repeated_spans(pieces: list[bytes], at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, start, end) of stretches made of windows that also start earlier in the pieces.

    ``at`` is the place of each piece's first byte in the order of the corpus.
    """
    size = np.array([len(p) for p in pieces], np.int64)
    text = np.frombuffer(b"".join(pieces), np.uint8)
    begin = np.cumsum(size) - size
    piece = np.repeat(np.arange(len(pieces)), size - LENGTH + 1)
    window = np.arange(len(piece)) + (piece * (LENGTH - 1))
    order = np.argsort(suffix_ranks(text.astype(np.int64) + 1, LENGTH)[window], kind="stable")
    strings = np.lib.stride_tricks.sliding_window_view(text, LENGTH)
    new = np.ones(len(order), bool)
    for a in range(1, len(order), 1 << 16):  # adjacent prefixes
        b = min(len(order), a + (1 << 16))
        new[a:b] = (strings[window[order[a:b]]] != strings[window[order[a - 1:b - 1]]]).any(1)
    when = at[piece] + window - begin[piece]
    first = np.minimum.reduceat(when[order], np.flatnonzero(new))
    later = np.zeros(len(order) + 2, bool)
    later[order + 1] = when[order] != first[np.cumsum(new) - 1]
    later = later[1:-1]
    edge = np.r_[True, piece[1:] != piece[:-1]]
    start = np.flatnonzero(later & (edge | ~np.r_[False, later[:-1]]))
    end = np.flatnonzero(later & (np.r_[edge[1:], True] | ~np.r_[later[1:], False]))
    return piece[start], window[start] - begin[piece[start]], window[end] - begin[piece[end]] + LENGTH


def window_hashes(reader: WordReader, data: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Hashes of the strings of ``LENGTH`` bytes that start at the places ``window``."""
    if len(data) >= len(reader.powers):
        reader._extend(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(reader.codes[data] * reader.powers[:len(data)], out=sums[1:])
    return mixed((sums[window + LENGTH] - sums[window]) * reader.inverses[window])


def _part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces by their gram; those of a crowded gram as single windows by their hashes.

    Windows that start earlier in the same slice are settled: stretches of them
    leave as spans.
    """
    readers = WordReader(), WordReader(fold=np.arange(256)[::-1])

    def contested(kind, part, check, ids, prints, start, size, piece=None):
        n = len(part)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, kind, np.int8)), pa.array(part), pa.array(check), pa.array(ids), pa.array(prints),
             pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)), piece or pa.nulls(n, pa.binary())],
            ["kind", "part", "check", "id", "print", "start", "size", "piece"])

    for batch in batches:
        whole = batch.filter(pc.invert(batch["crowded"]))
        gram, ids, prints, start = (whole[c].to_numpy() for c in ("gram", "id", "print", "start"))
        none = np.zeros(len(gram), np.int64)
        yield contested(PIECE, gram, none, ids, prints, start, none, whole["piece"].cast(pa.binary()))
        batch = batch.filter(batch["crowded"])
        for begin in range(0, batch.num_rows, 1000):
            rows = batch.slice(begin, 1000)
            ids, prints, start = (rows[c].to_numpy() for c in ("id", "print", "start"))
            pieces = rows["piece"].to_pylist()
            size = np.array([len(p) for p in pieces], np.int64)
            piece = np.repeat(np.arange(len(pieces)), size - LENGTH + 1)
            window = np.arange(len(piece)) + piece * (LENGTH - 1)
            data = np.frombuffer(b"".join(pieces), np.uint8)
            part, check = (window_hashes(r, data, window).view(np.int64) for r in readers)
            start = start[piece] + window - (np.cumsum(size) - size)[piece]
            place = _places(ids, prints)[piece] + start
            order = np.lexsort((place, check, part))
            first = np.r_[True, (part[order[1:]] != part[order[:-1]]) | (check[order[1:]] != check[order[:-1]])]
            later = np.empty(len(order), bool)
            later[order] = place[order] != place[order[first]][np.cumsum(first) - 1]
            new = order[first]
            yield contested(WINDOW, part[new], check[new], ids[piece[new]], prints[piece[new]], start[new],
                            np.full(len(new), LENGTH))
            edge = np.r_[True, piece[1:] != piece[:-1]]
            a = np.flatnonzero(later & (edge | ~np.r_[False, later[:-1]]))
            b = np.flatnonzero(later & (np.r_[edge[1:], True] | ~np.r_[later[1:], False]))
            yield contested(SPAN, part[a], check[a], ids[piece[a]], prints[piece[a]], start[a], start[b] - start[a] + LENGTH)


def _later(rows: np.ndarray) -> np.ndarray:
    """Of windows in order (part, check, id, print, start), those whose string starts earlier elsewhere."""
    first = np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(0)]
    own = rows[:, np.flatnonzero(first)[np.cumsum(first) - 1]]
    return (rows != own).any(0)


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def spans(ids: np.ndarray, prints: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(prints), pa.array(start.astype(np.int32)),
                                           pa.array(end.astype(np.int32))], ["id", "print", "start", "end"])

    def found(rows: pa.Table) -> pa.RecordBatch:
        ids, prints, start = (rows[c].to_numpy() for c in ("id", "print", "start"))
        piece, a, b = repeated_spans(rows["piece"].to_pylist(), _places(ids, prints) + start)
        return spans(ids[piece], prints[piece], start[piece] + a, start[piece] + b)

    held, earliest = None, np.empty((5, 0), np.int64)  # of the last window's string
    for batch in batches:  # whole pieces come first; the others stream through
        kind = batch["kind"].to_numpy()
        known = batch.filter(pa.array(kind == SPAN))
        if known.num_rows:
            ids, prints, start, size = (known[c].to_numpy() for c in ("id", "print", "start", "size"))
            yield spans(ids, prints, start, start + size)
        single = batch.filter(pa.array(kind == WINDOW))
        if single.num_rows:
            rows = np.c_[earliest, np.array([single[c].to_numpy() for c in ("part", "check", "id", "print", "start")], np.int64)]
            later = _later(rows)
            earliest = rows[:, np.flatnonzero((rows[:2] == rows[:2, -1:]).all(0))[:1]]
            yield spans(*rows[2:, later], rows[4, later] + LENGTH)
        batch = batch.filter(pa.array(kind == PIECE))
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.nbytes >= SORTED_BYTES:  # all but the last gram, which may go on
            gram = held["part"].to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))
            if cut:
                yield found(held.slice(0, cut))
                held = held.slice(cut)
    if held is not None:
        yield found(held)


_RESULT = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                        T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])


@F.arrow_udf(_RESULT)
def _without(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = []
    for text, a, b in zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist(), strict=True):
        data, kept, at, spans = text.encode(), [], 0, 0
        for start, end in sorted(zip(a or (), b or (), strict=True)):
            if start > at or not spans:
                kept.append(data[at:start])
                spans += 1
            at = max(at, end)
        kept = b"".join([*kept, data[at:]])
        rows.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": spans, "kept": kept})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                     ("kept", pa.binary())]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes that stay) of every row.

    Earlier means a smaller ``doc_id``, or the same and an earlier start. Null
    texts are empty. Rows that repeat both ``doc_id`` and text are one document
    and get its result; other columns are ignored.
    """
    at = ["id", "print"]
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", "id", F.xxhash64("text", F.col("doc_id").isNull()).alias("print"), "text")
    pieces = texts.select(*at, "text").mapInArrow(_cut, _PIECES)
    meeting = F.when(F.col("way") == BY_GRAM, F.col("gram")).when(F.col("way") == BY_CONTENT, F.col("content"))
    shared = stored(pieces.repartition(F.coalesce(meeting, F.xxhash64(*at, "start")))
                    .sortWithinPartitions("way", "gram", "content", *at, "start")
                    .mapInArrow(_share, _SHARED), "shared-pieces")
    placed = texts.repartition(*at)
    different = shared.where("NOT copy")
    crowded = (different.groupBy("gram").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > SORTED_BYTES)
               .select("gram", F.lit(True).alias("crowded")))
    different = different.join(crowded, "gram", "left")
    contested = (placed.join(different, at)
                 .select("gram", F.coalesce("crowded", F.lit(False)).alias("crowded"), *at, "start",
                         F.expr("substring(cast(text AS binary), start + 1, size)").alias("piece"))
                 .mapInArrow(_part, _CONTESTED))
    found = (contested.repartition("part", "check").sortWithinPartitions("kind", "part", "check", *at, "start")
             .mapInArrow(_sort, _SPANS))
    copies = shared.where("copy").select(*at, "start", (F.col("start") + F.col("size")).alias("end"))
    spans = (found.union(copies).groupBy(*at)
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))  # those of one document
    return (placed.join(spans, at, "left")
            .select("doc_id", _without("text", F.col("spans.start"), F.col("spans.end")).alias("r"))
            .select("doc_id", "r.*"))


def repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what stays."""
    found = without_repeats(read_corpus(spark, base))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
