"""Boards, bet lines and their storage forms.

In memory a ticket's boards are one ``array<struct>`` column, ``bets``, with
fields ``play_type, bet_number, times, total_num, total_cost``. At the D2
storage boundary they become five maps keyed by the 0-based board position as
text, and :func:`maps_to_bets` turns them back in numeric key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawmart.functions import betrules as R
from drawmart.functions.columns import strip_space, to_int
from drawmart.schemas import BJ_SLOT_COUNT, D2_MAP_COLUMNS

LINE_FIELDS = ("play_type", "bet_number", "times", "total_num", "total_cost")

EMPTY_SLOT_MARKERS = ("null", "")


def slot_filled(bettype: Column) -> Column:
    """A terminal slot is used when its trimmed bet type is not NULL, ``null`` or ``''``."""
    t = strip_space(bettype)
    # Most unused slots hold a marker as it is, which needs no trimming.
    return bettype.isNotNull() & ~bettype.isin(*EMPTY_SLOT_MARKERS) & ~t.isin(*EMPTY_SLOT_MARKERS)


def price_terminal_slots(df: DataFrame, game: str = "cwl_id",
                         rules: dict = R.TERMINAL_RULES) -> DataFrame:
    """Gather the used board slots of the terminal feed and price them.

    Adds ``bets`` (used slots in slot order) and ``bad_position`` (0-based index
    among used slots of the first board that cannot be priced or whose multiple is
    no int, NULL when there is none). All slots pass through one pricing expression, which keeps the
    generated code small enough for the JVM to compile.
    """
    def slot(n: int) -> Column:
        bettype, multiple, numbers = (strip_space(f"brd{n}_{k}") for k in (1, 2, 4))
        times = to_int(multiple)
        return F.when(slot_filled(F.col(f"brd{n}_1")), F.struct(
            (multiple.isNull() | times.isNotNull()).alias("well_formed"), bettype.alias("bettype"),
            times.alias("times"), numbers.alias("bet_number")))

    boards = F.array_compact(F.array(*[slot(n) for n in range(1, BJ_SLOT_COUNT + 1)]))
    return price_boards(df, boards, F.col(game), rules)


def price_boards(df: DataFrame, boards: Column, game: Column, rules: dict, **options) -> DataFrame:
    """``df`` with the priced ``bets`` of its boards and the ``bad_position`` among them."""
    return df.select("*", boards.alias("_boards")).select(
        *df.columns, price_vendor_boards(F.col("_boards"), game, rules, **options).alias("bets"),
        first_bad_board(F.col("_boards"), game, rules).alias("bad_position"))


# A board with this many characters has 20 numbers at most. With a multiple up to
# this one, the dearest (pick 10 of 20) costs less than an int can hold.
SMALL_BOARD, SMALL_MULTIPLE = 40, 5000


def first_bad_board(boards: Column, game: Column, rules: dict = R.VENDOR_RULES) -> Column:
    """0-based position of the first malformed or undecodable board, or of one whose
    bets or cost the stored ints cannot hold; NULL when there is none.

    Catalyst evaluates a filter on this below the de-duplication, so it stays
    cheap: only boards large enough to overflow are priced here.
    """
    max_k = R.max_pick(rules)

    def fits(b):
        def holds(shape):
            bets = R.shape_bets(shape, max_k)
            return bets.try_cast("int").isNotNull() & (
                b["times"].isNull() | R.line_cost(b["times"], bets).try_cast("int").isNotNull())
        return F.exists(F.array(R.board_shape(rules, game, b["bettype"], b["bet_number"])), holds)

    return _first_false(F.transform(boards, lambda b: (
        b["well_formed"] & R.rule_lookup(rules, game, b["bettype"]).isNotNull()
        & (((F.length(b["bet_number"]) <= SMALL_BOARD)
            & F.coalesce(b["times"] <= SMALL_MULTIPLE, F.lit(True))) | fits(b)))))


def first_undecodable(bets: Column) -> Column:
    """0-based position of the first priced board whose bet type has no rule, or NULL."""
    return _first_false(F.transform(bets, lambda b: F.coalesce(b["decodable"], F.lit(False))))


def _first_false(flags: Column) -> Column:
    pos = F.array_position(flags, F.lit(False))
    return F.when(pos > 0, (pos - 1).cast("int"))


def split_vendor_boards(text: Column) -> Column:
    """Boards of a vendor bet text ``type$multiple$numbers;…`` as structs.

    Each struct has ``well_formed`` (exactly three ``$`` fields), the bet type,
    the multiple as an int and the trimmed numbers.
    """
    pieces = F.transform(F.split(text, ";", -1), lambda b: F.split(b, "[$]", -1))
    return F.transform(pieces, lambda p: F.struct(
        (F.size(p) == 3).alias("well_formed"),
        F.get(p, 0).alias("bettype"),
        to_int(F.get(p, 1)).alias("times"),
        F.trim(F.get(p, 2)).alias("bet_number"),
    ))


def price_vendor_boards(boards: Column, game: Column, rules: dict = R.VENDOR_RULES,
                        null_undecodable: bool = False) -> Column:
    """Priced bet lines of vendor boards, keeping ``well_formed`` and ``decodable`` flags.

    With ``null_undecodable`` the play type, bets and cost of an undecodable
    board are NULL while its numbers and multiple stay. Three passes (shape,
    bets, line) keep each heavy expression evaluated once per board.
    """
    max_k = R.max_pick(rules)
    shaped = F.transform(boards, lambda b: F.struct(
        b["well_formed"].alias("well_formed"), b["bettype"].alias("bettype"),
        b["times"].alias("times"), b["bet_number"].alias("bet_number"),
        R.board_shape(rules, game, b["bettype"], b["bet_number"]).alias("shape")))
    counted = F.transform(shaped, lambda b: b.withField(
        "bets", R.shape_bets(b["shape"], max_k)))

    def line(b):
        ok = b["shape"]["decodable"]
        play = F.when(ok, b["bettype"]) if null_undecodable else b["bettype"]
        return F.struct(
            play.alias("play_type"), b["bet_number"].alias("bet_number"),
            b["times"].alias("times"), b["bets"].try_cast("int").alias("total_num"),
            R.line_cost(b["times"], b["bets"]).try_cast("int").alias("total_cost"),
            ok.alias("decodable"), b["well_formed"].alias("well_formed"))

    return F.transform(counted, line)


def bets_to_maps(df: DataFrame, bets: str = "bets") -> DataFrame:
    """Store the bet lines as five maps keyed by 0-based position as text."""
    b = F.col(bets)
    keys = F.transform(b, lambda _, i: i.cast("string"))
    maps = [F.map_from_arrays(keys, b[f]).alias(m) for f, m in zip(LINE_FIELDS, D2_MAP_COLUMNS)]
    return df.select("*", *maps).drop(bets)


def maps_to_bets(df: DataFrame, out: str = "bets") -> DataFrame:
    """Rebuild bet lines from the five D2 maps in numeric key order (10 after 9).

    Map values may have been stored as text or int; counts come back as int.
    Each line carries its ``position``.
    """
    keys = F.array_sort(F.transform(F.map_keys(F.col("play_type_map")), lambda k: k.cast("int")))

    def line(k):
        ks = k.cast("string")
        return F.struct(
            k.alias("position"),
            F.col("play_type_map")[ks].cast("string").alias("play_type"),
            F.col("bet_number_map")[ks].cast("string").alias("bet_number"),
            F.col("times_map")[ks].cast("int").alias("times"),
            F.col("total_num_map")[ks].cast("int").alias("total_num"),
            F.col("total_cost_map")[ks].cast("int").alias("total_cost"),
        )

    return df.withColumn(out, F.transform(keys, line)).drop(*D2_MAP_COLUMNS)


def explode_lines(df: DataFrame, bets: str = "bets", pos: str = "position", value: str = "line",
                  keep=None) -> DataFrame:
    """One row per element of the ``bets`` array, with its 0-based index ``pos``.

    An outer explode followed by a filter on the index gives the rows of a
    plain ``posexplode``; the outer form stops the optimizer from inferring a
    ``size(bets) > 0`` filter and pushing the whole pricing expression that
    builds ``bets`` below the de-duplication, where it would be evaluated
    twice and bloat the plan. Asking for the whole line keeps it from being
    split into one array for each field, which would price every board again
    for each.
    """
    cols = [c for c in (keep if keep is not None else df.columns) if c != bets]
    out = df.select(*cols, F.posexplode_outer(bets).alias(pos, value))
    return out.where(F.col(pos).isNotNull() & F.col(value).isNotNull())


def expand_draws(df: DataFrame, fans_out: Column, draws: Column, first_issue: Column) -> DataFrame:
    """One row per draw played, with its issue in ``valid_issue``.

    A ticket that ``fans_out`` gives a row for each draw ``i`` in
    ``0..draws-1``, with issue ``first_issue + i`` (no year rollover, as in the
    terminal feed); zero, negative or NULL draws give none. Any other ticket
    gives one row and keeps its issue's text.
    """
    copies = F.when(fans_out, draws).otherwise(F.lit(1))
    exploded = df.select("*", F.posexplode(F.array_repeat(F.lit(0), copies)).alias("_draw", "_zero"))
    later = (first_issue.try_cast("long") + F.col("_draw")).cast("string")
    return exploded.withColumn("valid_issue", F.when(fans_out, later).otherwise(first_issue)).drop("_draw", "_zero")
