"""Word arrays against plain splitting, and sums over tasks."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from drawmart.llm import textarrays as ta

TEXTS = ["", None, "one two one", "  É!! *** a\tb ", "x" * 5000, "a1 ## a1", "\n", "two"]


def test_words_match_plain_splitting_in_any_slicing():
    plain = [w for t in TEXTS for w in re.findall(r"(?a:[^\W_]|[^\x00-\x7f])+|[!-/:-@\[-`{-~]+", t or "")]
    for texts in (pa.array(TEXTS), pa.array(["skipped", *TEXTS])[1:]):
        for size in (1, 16, 1 << 20):
            reader, got, hashes = ta.WordReader(), [], []
            for data, offsets in ta.slices(texts, size):
                words = reader.read(data, offsets)
                got += [bytes(data[a:b]).decode() for a, b in zip(words.start, words.end, strict=True)]
                hashes += words.hash.tolist()
            assert got == plain
            assert len(set(zip(got, hashes, strict=True))) == len(set(got)) == len(set(hashes))


def test_sums_over_tasks(spark):
    def count(batches):
        total = np.zeros(100, np.int64)
        for batch in batches:
            total += np.bincount(batch["id"].to_numpy() % 100, minlength=100)
        return total
    assert ta.summed_over_tasks(spark.range(0, 1050, 1, 7), count, 100).tolist() == [11] * 50 + [10] * 50
    assert ta.summed_over_tasks(spark.range(0), count, 100).tolist() == [0] * 100
