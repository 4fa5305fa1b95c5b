"""Made-up feed rows for tests."""

from __future__ import annotations

from drawmart.schemas import BJ_TICKETS, TABLES

EMPTY = "null"


def bj_row(**values) -> dict:
    """One made-up terminal feed row: a single-draw 3D ticket with one straight board.

    Every slot not given is unused (the text ``null``).
    """
    row = {f.name: None for f in BJ_TICKETS.fields}
    row.update(trasn="20000000000000000001", tratime="2026-04-25 14:53:49", traagt="11687001",
               traprod="9", entry=1, qp=0, pia=0, kenomultiplier=0, nbrbrds=1, indraw="2026115",
               draws=1, traamt=2.0, iscancel=0, ismancan=0, etl_date="2026-04-26")
    for n in range(1, 6):
        for k in range(1, 5):
            row[f"brd{n}_{k}"] = EMPTY
    row.update(brd1_1="2000", brd1_2="1", brd1_3="0", brd1_4="3 7 8")
    row.update(values)
    return row


def bj_frame(spark, rows):
    names = [f.name for f in BJ_TICKETS.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], BJ_TICKETS)


def vendor_frame(spark, name, rows):
    """Rows of a vendor feed; columns not given are NULL."""
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)
