"""Raw feed → conformed D2 tickets.

Each feed is mapped into the D2 layout with one ``select``; boards are priced
by :mod:`drawmart.operators.bets`. Tickets with a board that cannot be priced
are not dropped silently: the ``*_priced`` functions keep them flagged, and
the jobs route them to a quarantine with their raw row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawmart.functions import betrules as R
from drawmart.functions import columns as C
from drawmart.operators import bets as B
from drawmart.schemas import BJ_FEED, BJ_SLOT_COUNT

# Terminal product code -> game id (cwl_id).
GAME_BY_PRODUCT = {"12": R.TWO_ZONE, "9": R.THREE_D, "8": R.PICK_SEVEN, "22": R.KENO}

# Short game names used by the terminal jobs -> terminal product code.
PRODUCT_BY_NAME = {"loto": "8", "pck3": "9", "slto": "12", "keno": "22"}

# Province ids written into D2 by each feed.
PROVINCE_BEIJING, PROVINCE_FUJIAN, PROVINCE_YUNNAN = "11", "35", "53"

# Statuses that count as a valid sale.
VALID_TERMINAL = ("0",)
VALID_PROVINCIAL = ("0", "2")

# Keno play whose vendor text used ``^`` for ``$``.
REPAIR_GAME, REPAIR_PLAY, REPAIR_PREFIX = R.KENO, "6", "20"


def game_of_product(product: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in sorted(GAME_BY_PRODUCT.items()) for x in kv])
    return F.try_element_at(m, product)


def filter_game(df: DataFrame, game: str) -> DataFrame:
    """Keep one terminal product, named ``loto``, ``pck3``, ``slto`` or ``keno``."""
    if game not in PRODUCT_BY_NAME:
        raise ValueError(f"unknown game {game!r}; expected one of {sorted(PRODUCT_BY_NAME)}")
    return df.where(F.col("traprod") == PRODUCT_BY_NAME[game])


def filter_sold_before(df: DataFrame, day: str, time_col: str = "tratime") -> DataFrame:
    """Keep rows whose first ten sale-time characters sort before ``day``."""
    return df.where(F.substring(F.col(time_col), 1, 10) < F.lit(day))


def filter_issue_range(df: DataFrame, lo: str | None, hi: str | None,
                       col: str = "valid_issue") -> DataFrame:
    """Inclusive issue range compared as text; a missing bound is open."""
    if lo is not None:
        df = df.where(F.col(col) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(col) <= F.lit(hi))
    return df


def filter_valid_status(df: DataFrame, statuses=VALID_TERMINAL, col: str = "status") -> DataFrame:
    return df.where(F.col(col).isin(*statuses))


def filter_load_range(df: DataFrame, start: str | None, end: str | None, cwl_id: str | None = None,
                      dt_col: str = "dt") -> DataFrame:
    """Half-open load-day range ``start <= dt < end`` for one game, on partition columns."""
    if start is not None:
        df = df.where(F.col(dt_col) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(dt_col) < F.lit(end))
    if cwl_id is not None:
        df = df.where(F.col("cwl_id") == F.lit(cwl_id))
    return df


def dedupe_raw(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column (NULLs equal), before any map column exists.

    Rows are dealt out by a hash of the whole row first, so one busy outlet does
    not make a hot partition. Nearly all rows are distinct, so a task that
    looked for repeats before the shuffle would hold its whole part of the
    files in memory to drop next to nothing.
    """
    return df.repartition(*df.columns).distinct()


def derive_cancel_status(flag: Column) -> Column:
    """``'0'`` when the cancel flag is numerically zero, else ``'1'``."""
    return F.when(C.to_long(flag) == 0, F.lit("0")).otherwise(F.lit("1"))


def repair_applies(game: Column, play: Column, text: Column) -> Column:
    """The vendor keno fault: game 90016, play 6 and a trimmed text starting ``20``."""
    return ((game == REPAIR_GAME) & (play == REPAIR_PLAY)
            & C.strip_space(text).startswith(REPAIR_PREFIX)).eqNullSafe(True)


def repair_bet_delimiter(game: Column, play: Column, text: Column) -> Column:
    """Replace every ``^`` by ``$`` where :func:`repair_applies` (plain replace, not a regex)."""
    return F.when(repair_applies(game, play, text), F.replace(text, F.lit("^"), F.lit("$"))).otherwise(text)


def migrate_station_ids(station: Column, machine: Column):
    """Legacy ids to the 8-digit form; returns (station, machine) and is idempotent.

    A 6-character station gains ``11``. A machine equal to the migrated station
    is already current; otherwise ``dddddd01`` becomes ``11dddddd`` and
    ``dddddddd01`` its first eight characters.
    """
    new_station = F.when(F.length(station) == 6, F.concat(F.lit("11"), station)).otherwise(station)
    new_machine = (
        F.when(machine == new_station, machine)
        .when(machine.rlike("^[0-9]{6}01$"), F.concat(F.lit("11"), F.substring(machine, 1, 6)))
        .when(machine.rlike("^[0-9]{8}01$"), F.substring(machine, 1, 8))
        .otherwise(machine)
    )
    return new_station, new_machine


def migrate_station_id(station: Column) -> Column:
    return migrate_station_ids(station, station)[0]


# ---------------------------------------------------------------- Beijing ---


def beijing_priced(raw: DataFrame, game: str | None = None, sold_before: str | None = None,
                   hash_columns=None, dedupe: bool = True) -> DataFrame:
    """De-duplicated terminal tickets with ``raw_hash``, ``cwl_id``, priced ``bets``
    ``bad_position`` and ``reject_reason``; one row per distinct raw row.

    ``hash_columns`` defaults to every column of ``raw`` in order (the 34 feed
    columns plus the load day when present). A stream passes ``dedupe=False``
    after removing repeats itself with state kept across micro-batches.
    """
    if game is not None:
        raw = filter_game(raw, game)
    if sold_before is not None:
        raw = filter_sold_before(raw, sold_before)
    cols = list(hash_columns or raw.columns)
    df = dedupe_raw(raw) if dedupe else raw
    df = df.withColumn("raw_hash", C.row_fingerprint(cols))
    df = df.withColumn("cwl_id", game_of_product(F.col("traprod")))
    df = B.price_terminal_slots(df)
    # Boards of an unknown product have no rules, so they count as unpriced; say why.
    no_issue = ((F.col("cwl_id") == R.THREE_D) & F.col("indraw").isNotNull()
                & F.col("indraw").try_cast("int").isNull())
    return df.withColumn("reject_reason", F.when(F.col("cwl_id").isNull(), "unknown product")
                         .when(F.col("bad_position").isNotNull(), "board cannot be priced")
                         .when(no_issue, "first issue is not a number"))


def beijing_d2(priced: DataFrame, dt=None, keep_lines: bool = False, keep=()) -> DataFrame:
    """Accepted terminal tickets as D2 rows: 3D fans out over its draws.

    3D gives one row per draw with ``total_cost = trunc(traamt) div draws`` (the
    remainder is lost); other games keep the whole stake on the first issue.
    ``dt`` is the load day written into the rows; by default each row's own
    ``etl_date``. With ``keep_lines`` the in-memory ``bets`` array is returned
    instead of the five maps. Columns of ``priced`` named in ``keep`` stay.
    """
    df = priced.where(F.col("reject_reason").isNull())
    is_3d = F.col("cwl_id") == R.THREE_D
    df = B.expand_draws(df, is_3d, F.col("draws"), F.col("indraw"))
    stake = C.whole_amount(F.col("traamt"))
    total_cost = F.when(is_3d, C.int_div(stake, F.col("draws").cast("long"))).otherwise(stake)
    load_day = F.col("etl_date") if dt is None else F.lit(dt)
    lines = _strip_flags(F.col("bets")) if keep_lines else F.col("bets")  # maps are made without the flags
    out = df.select(
        "raw_hash",
        F.col("trasn").alias("serial"),
        "cwl_id",
        F.col("traagt").alias("station_id"),
        C.terminal_id(F.col("traagt")).alias("machine_id"),
        F.col("indraw").alias("sell_issue"),
        "valid_issue",
        F.col("tratime").alias("order_datetime"),
        F.col("entry").alias("order_method"),
        C.bet_count_from_cost(total_cost).alias("order_num"),
        total_cost.alias("total_cost"),
        F.coalesce(F.col("iscancel"), F.lit(0)).cast("string").alias("status"),
        F.coalesce(F.col("ismancan"), F.lit(0)).cast("string").alias("cancel_flag"),
        lines.alias("bets"),
        load_day.alias("dt"),
        *keep,
    )
    return out if keep_lines else B.bets_to_maps(out)


def beijing_rejects(priced: DataFrame) -> DataFrame:
    """Quarantine rows: the raw terminal row of each rejected ticket, with the reason
    and the first bad board's position."""
    own = ("raw_hash", "cwl_id", "bad_position", "reject_reason")
    raw_cols = [c for c in priced.columns if c not in (*own, "bets")]
    return priced.where(F.col("reject_reason").isNotNull()).select(*own, *raw_cols)


# Names of a board's four columns in the feed's second layout, as in ``brd1bettype``.
BOARD_FIELDS = ("bettype", "multiple", "system", "board")


def from_named_boards(raw: DataFrame, issue: str) -> DataFrame:
    """Rows of the terminal feed's second layout in the columns of the first, without exact repeats.

    Boards have named columns, the first issue stands in the column ``issue``,
    the sale time is a timestamp (printed with ``.0`` at its end) and some codes
    are text. The row as it came stays whole in ``raw_row``.
    """
    boards = {f"brd{n}_{k}": F.col(f"brd{n}{name}") for n in range(1, BJ_SLOT_COUNT + 1)
              for k, name in enumerate(BOARD_FIELDS, 1)}
    changed = boards | {
        "indraw": F.col(issue), "tratime": F.concat(F.date_format("tratime", "yyyy-MM-dd HH:mm:ss"), F.lit(".0")),
        "entry": C.to_int("entry"), "iscancel": C.to_int("iscancel"), "ismancan": C.to_int("ismancan")}
    return dedupe_raw(raw).select(
        *[changed.get(c, F.col(c)).alias(c) for c in (*BJ_FEED_COLUMNS, "etl_date")], F.struct(*raw.columns).alias("raw_row"))


BJ_D2_COLUMNS = ("raw_hash", "serial", "cwl_id", "station_id", "machine_id", "sell_issue",
                 "valid_issue", "order_datetime", "order_method", "order_num", "total_cost",
                 "status", "cancel_flag", "play_type_map", "bet_number_map", "times_map",
                 "total_num_map", "total_cost_map", "dt")

BJ_FEED_COLUMNS = tuple(f.name for f in BJ_FEED.fields)


# ---------------------------------------------------------------- Fujian ---


def fujian_priced(fj: DataFrame) -> DataFrame:
    """Fujian rows with repaired text, priced ``bets`` and ``bad_position``; one row per input row."""
    text = repair_bet_delimiter(F.col("cwl_id"), F.col("play_serial_number"), F.col("bet_number"))
    boards = B.split_vendor_boards(C.strip_space(text))
    return B.price_boards(fj, boards, F.col("cwl_id"), R.VENDOR_RULES)


def _strip_flags(bets: Column) -> Column:
    return F.transform(bets, lambda b: b.dropFields("decodable", "well_formed"))


def fujian_d2(priced: DataFrame, keep_lines: bool = False) -> DataFrame:
    """Accepted Fujian rows in the canonical D2 layout (repeats stay)."""
    order_num = C.to_long(F.col("bet_total"))
    out = priced.where(F.col("bad_position").isNull()).select(
        F.lit("1").alias("id"),
        F.col("serial").alias("ticket_id"),
        F.lit(PROVINCE_FUJIAN).alias("province"),
        F.col("agent_id").alias("station_id"),
        F.col("agent_id").alias("machine_id"),
        "sell_issue", "valid_issue",
        C.to_int(F.col("serial_number")).alias("station_order"),
        F.col("sale_time").alias("order_datetime"),
        C.to_int(F.col("bet_type")).alias("order_method"),
        order_num.alias("order_num"),
        C.cost_from_bet_count(order_num).alias("total_cost"),
        derive_cancel_status(F.col("cancel_flag")).alias("status"),
        "cancel_time", "cancel_flag", "print_flag",
        F.col("operator_id").alias("operator"),
        (_strip_flags(F.col("bets")) if keep_lines else F.col("bets")).alias("bets"),
        "etl_date", "cwl_id",
        F.col("valid_issue").alias("issue"),
    )
    return out if keep_lines else B.bets_to_maps(out)


def fujian_rejects(priced: DataFrame) -> DataFrame:
    raw_cols = [c for c in priced.columns if c not in ("bets", "bad_position")]
    return priced.where(F.col("bad_position").isNotNull()).select("bad_position", *raw_cols)


def fujian_repair_trace(fj: DataFrame) -> DataFrame:
    """Original text, repaired text, whether the repair applied and the play number."""
    applies = repair_applies(F.col("cwl_id"), F.col("play_serial_number"), F.col("bet_number"))
    return fj.select(
        "serial", "valid_issue", "cwl_id", "bet_number",
        repair_bet_delimiter(F.col("cwl_id"), F.col("play_serial_number"),
                             F.col("bet_number")).alias("repaired_text"),
        F.when(applies, F.lit("true")).otherwise(F.lit("false")).alias("repaired"),
        F.col("play_serial_number").alias("play"),
    )


FJ_D2_COLUMNS = ("id", "ticket_id", "province", "station_id", "machine_id", "sell_issue",
                 "valid_issue", "station_order", "order_datetime", "order_method", "order_num",
                 "total_cost", "status", "cancel_time", "cancel_flag", "print_flag", "operator",
                 "play_type_map", "bet_number_map", "times_map", "total_num_map",
                 "total_cost_map", "etl_date", "cwl_id", "issue")


# ---------------------------------------------------------------- Yunnan ---


def yunnan_priced(yn: DataFrame) -> DataFrame:
    """Yunnan rows with priced ``bets``; undecodable boards keep NULL type, bets and cost."""
    boards = B.split_vendor_boards(C.strip_space("content"))
    return B.price_boards(yn, boards, F.col("cwl_id"), R.VENDOR_RULES, null_undecodable=True)


def yunnan_d2(priced: DataFrame, reformat: bool = False, keep_lines: bool = False) -> DataFrame:
    """Yunnan rows in the canonical D2 layout; identical rows stay, as they may be
    distinct tickets (the feed has no serial)."""
    order_num = C.to_long(F.col("ordernum"))
    when = C.reformat_sale_time(F.col("sales_time")) if reformat else F.col("sales_time")
    out = priced.select(
        F.lit("1").alias("id"),
        F.lit("1").alias("ticket_id"),
        F.lit(PROVINCE_YUNNAN).alias("province"),
        F.col("stationid").alias("station_id"),
        F.col("stationid").alias("machine_id"),
        F.col("sales_issue").alias("sell_issue"),
        "valid_issue",
        when.alias("order_datetime"),
        C.to_int(F.col("ordermethod")).alias("order_method"),
        order_num.alias("order_num"),
        C.cost_from_bet_count(order_num).alias("total_cost"),
        F.lit("0").alias("status"),
        (_strip_flags(F.col("bets")) if keep_lines else F.col("bets")).alias("bets"),
        "etl_date", "cwl_id",
        F.col("valid_issue").alias("issue"),
    )
    return out if keep_lines else B.bets_to_maps(out)


YN_D2_COLUMNS = ("id", "ticket_id", "province", "station_id", "machine_id", "sell_issue",
                 "valid_issue", "order_datetime", "order_method", "order_num", "total_cost",
                 "status", "play_type_map", "bet_number_map", "times_map", "total_num_map",
                 "total_cost_map", "etl_date", "cwl_id", "issue")
