"""Archives read back record by record, and the normaliser on streams of either kind."""

from __future__ import annotations

import gzip
import json
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from drawmart.llm import warc


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def test_round_trip_with_revisits(spark):
    pages = [(5, "http://a/ b\r\nX: y", "<p>é\r\n\r\nWARC/1.1</p>"), (2, None, "same"), (9, "u", "same"), (4, "v", "same"),
             (7, "w", None), (8, "w", ""), (11, "big", "x" * 3_000_000), (None, "n", "no key"), (2, None, "same")]
    df = spark.createDataFrame([(*p, "r") for p in pages], "page_id long, url string, html string, record_type string")
    archives = warc.write_archives(df.repartition(3))
    assert archives.agg(F.sum("records")).first()[0] == len(pages)
    rows = warc.read_archives(archives).collect()
    assert len(rows) == len(pages)
    for r in rows:
        key = None if r.id is None else int(r.id)
        html = next(h or "" for k, _, h in pages if k == key).encode()
        assert (r.payload_bytes, r.payload_digest) == (len(html), digest(html))
        first = {9: "2", 4: "2", 8: "7"}.get(key)
        assert (r.record_type, r.refers_to) == (("revisit", first) if first else ("response", None))
        assert r.payload == (b"" if first else html)
    whole = [r for r in warc.read_archives(warc.write_archives(df, least_bytes=5)).collect()]
    assert {r.record_type for r in whole} == {"response"}
    assert warc.read_archives(warc.write_archives(df.limit(0))).collect() == []


@pytest.mark.parametrize("members", [1, 3])
def test_normaliser_gives_every_record_its_own_member(scratch, members):
    records = [warc.record(str(i), "u", b"z" * i * 400_000) for i in range(6)]
    step = len(records) // members
    with open(f"{scratch}/in.gz", "wb") as f:
        f.write(b"".join(gzip.compress(b"".join(records[i:i + step])) for i in range(0, 6, step)))
    assert warc.normalise(f"{scratch}/in.gz", f"{scratch}/out.gz") == 6
    with open(f"{scratch}/out.gz", "rb") as f:
        data = f.read()
    index = [json.loads(line) for line in open(f"{scratch}/out.gz.index", encoding="utf-8")]
    assert [gzip.decompress(data[o:o + n]) for _, o, n in index] == records
    assert gzip.decompress(data) == b"".join(records)


def test_cut_archive_is_an_error(scratch):
    with gzip.open(f"{scratch}/in.gz", "wb") as f:
        f.write(warc.record("1", None, b"abc")[:-6])
    with pytest.raises(ValueError, match="ends within a record"):
        warc.normalise(f"{scratch}/in.gz", f"{scratch}/out.gz")
