"""Scalar column builders shared by every job.

Each function returns a native Spark ``Column`` so that the work stays inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Price of one single bet, in yuan.
BET_PRICE = 2

# Legacy province id that the official report files under a new id.
PROVINCE_ID_REMAP = {"40": "50"}


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_fingerprint(cols) -> Column:
    """Lowercase hex MD5 of the row printed as ``[a,b,...]`` with NULL as ``null``.

    Floats print the way Spark casts them to text (``6.0``), so the hash is
    stable for a given schema.
    """
    parts = [F.coalesce(_c(c).cast("string"), F.lit("null")) for c in cols]
    return F.md5(F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]")))


def strip_space(text) -> Column:
    """``text`` without surrounding white space of any kind (``trim`` takes spaces only)."""
    return F.btrim(_c(text), F.lit(" \t\n\x0b\f\r"))


def whole_amount(amount) -> Column:
    """Stake truncated toward zero to whole yuan."""
    return _c(amount).cast("long")


def int_div(a, b) -> Column:
    """Integral division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", _c(a), b if isinstance(b, Column) else F.lit(b))


def bet_count_from_cost(cost) -> Column:
    """Number of single bets a whole-yuan stake buys."""
    return int_div(cost, BET_PRICE)


def cost_from_bet_count(count) -> Column:
    """Stake of a declared number of single bets."""
    return _c(count).cast("long") * BET_PRICE


def terminal_id(station) -> Column:
    """A station's first terminal: the station id followed by ``01``."""
    return F.concat(_c(station), F.lit("01"))


def reformat_sale_time(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` rewritten as ``yyyy/MM/dd HH:mm:ss``; unparsable text gives NULL."""
    ts = F.try_to_timestamp(_c(c), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.date_format(ts, "yyyy/MM/dd HH:mm:ss")


def sale_day(c) -> Column:
    """Calendar day of a sale time written with ``-`` or ``/`` separators."""
    return F.translate(F.substring(_c(c), 1, 10), "/", "-")


def parse_day(c) -> Column:
    """The date of a text's first ten characters ``yyyy-MM-dd``; anything else gives NULL."""
    return F.to_date(F.try_to_timestamp(F.substring(_c(c), 1, 10), F.lit("yyyy-MM-dd")))


def day_label(day) -> Column:
    """A ``yyyy-MM-dd`` day as the report label ``yyyy年MM月dd日``."""
    return F.date_format(F.to_date(_c(day), "yyyy-MM-dd"), "yyyy年MM月dd日")


def label_day(label) -> Column:
    """Inverse of :func:`day_label`: ``yyyy年MM月dd日`` back to ``yyyy-MM-dd``."""
    return F.date_format(F.to_date(_c(label), "yyyy年MM月dd日"), "yyyy-MM-dd")


def issue_label(draw) -> Column:
    """``第<draw>期``; a NULL draw gives ``第期`` as the report database does."""
    return F.concat_ws("", F.lit("第"), _c(draw), F.lit("期"))


def instant_issue_label(day) -> Column:
    """``第<yyyyMMdd>期`` for instant sales, from a ``yyyy-MM-dd`` day."""
    return F.concat_ws("", F.lit("第"), F.replace(_c(day), F.lit("-"), F.lit("")), F.lit("期"))


def split_issue_name(c):
    """Split an issue name into (game, issue label).

    ``双色球第2023033期`` gives (``双色球``, ``第2023033期``). A name with no ``第`` is a
    day label of instant sales: the game is ``即开票`` and the issue ``第yyyyMMdd期``.
    """
    c = _c(c)
    pos = F.instr(c, "第")
    has = pos > 0
    game = F.when(has, F.substring_index(c, "第", 1)).otherwise(F.lit("即开票"))
    issue = F.when(has, c.substr(pos, F.length(c))).otherwise(
        F.concat(F.lit("第"), F.translate(c, "年月日", ""), F.lit("期")))
    return game, issue


def province_label(pid, name) -> Column:
    """``<id>$<name>`` after remapping legacy province ids."""
    pid = _c(pid)
    remapped = pid
    for old, new in PROVINCE_ID_REMAP.items():
        remapped = F.when(pid == old, F.lit(new)).otherwise(remapped)
    return F.concat_ws("", remapped, F.lit("$"), _c(name))


def issue_from_key(c) -> Column:
    """Issue partition value of a fact issue key: the key without its 3-digit game prefix."""
    s = _c(c).cast("string")
    return s.substr(F.lit(4), F.length(s))


def play_mode_name(c) -> Column:
    """Text after the last ``$`` of a play-mode label (the whole label without one)."""
    return F.substring_index(_c(c), "$", -1)


def play_pick_name(c) -> Column:
    """Second ``-`` segment of a label minus its last two characters; NULL with no ``-``."""
    c = _c(c)
    seg = F.split_part(c, F.lit("-"), F.lit(2))
    n = F.char_length(seg)
    pick = F.when(n > 2, F.left(seg, n - 2)).otherwise(F.lit(""))
    return F.when(F.instr(c, "-") > 0, pick)


def match_flag(a, b) -> Column:
    """``'true'`` on exact equality, ``'false'`` otherwise, including NULL on either side."""
    return F.when(_c(a) == _c(b), F.lit("true")).otherwise(F.lit("false"))


def to_int(c) -> Column:
    """Digits text to int; anything else gives NULL instead of failing the job."""
    return _c(c).try_cast(T.IntegerType())


def to_long(c) -> Column:
    return _c(c).try_cast(T.LongType())


def seconds_of_day(c) -> Column:
    """Seconds since midnight of a ``yyyy?MM?dd HH:mm:ss`` time."""
    c = _c(c)
    return (to_int(F.substring(c, 12, 2)) * 3600 + to_int(F.substring(c, 15, 2)) * 60
            + to_int(F.substring(c, 18, 2)))


def date_key(c) -> Column:
    """``yyyyMMdd`` as an int from a time written with ``-`` or ``/``."""
    c = _c(c)
    return to_int(F.concat(F.substring(c, 1, 4), F.substring(c, 6, 2), F.substring(c, 9, 2)))


def coerce_columns(df: DataFrame, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Bind a frame to a schema by name, casting every column to its declared type.

    With ``strict=False`` a value that does not convert becomes NULL instead of
    failing the job, so that bad rows can be routed to a quarantine.
    """
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        out.append((c.cast(f.dataType) if strict else c.try_cast(f.dataType)).alias(f.name))
    return df.select(*out)
