"""Pricing of bet boards.

A board is one line of numbers on a ticket. Its number of single bets depends
on the game and the bet type code:

* 3D straight, group of three and group of six each count one bet;
* a keno pick-k board with n numbers counts C(n, k);
* a pick-7 board with n numbers counts C(n, 7);
* a two-zone board ``r r r…+b b`` counts C(reds, 6) × blues.

Any other code is undecodable. The terminal feed and the vendor feeds spell
the keno codes differently, so each has its own rule table. Everything here
builds native column expressions (no Python per row); C(n, k) comes from a
constant table, or from a chain of exact integer steps for boards with more
numbers than any game has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from drawmart.functions.columns import BET_PRICE

# Game ids (cwl_id).
TWO_ZONE, THREE_D, PICK_SEVEN, KENO, INSTANT = "10001", "10002", "10003", "90016", "01000"

# Kinds of pricing.
SINGLE, PICK, TWO_ZONE_PICK = "single", "pick", "two_zone"

# Red numbers picked by a two-zone board.
TWO_ZONE_REDS = 6

# Terminal (Beijing) bet type codes: (game, code) -> (kind, pick size).
TERMINAL_RULES = {
    (THREE_D, "2000"): (SINGLE, 0),
    (THREE_D, "2010"): (SINGLE, 0),
    (THREE_D, "2011"): (SINGLE, 0),
    **{(KENO, str(k)): (PICK, k) for k in range(1, 11)},
    (PICK_SEVEN, "7"): (PICK, 7),
    (TWO_ZONE, "6"): (TWO_ZONE_PICK, TWO_ZONE_REDS),
}

# Vendor (Fujian and Yunnan) codes: keno pick k is ``20k`` for k = 1..9 and ``200`` for 10.
VENDOR_RULES = {
    (THREE_D, "2000"): (SINGLE, 0),
    (THREE_D, "2010"): (SINGLE, 0),
    (THREE_D, "2011"): (SINGLE, 0),
    **{(KENO, f"20{k}"): (PICK, k) for k in range(1, 10)},
    (KENO, "200"): (PICK, 10),
    (PICK_SEVEN, "7"): (PICK, 7),
    (TWO_ZONE, "6"): (TWO_ZONE_PICK, TWO_ZONE_REDS),
}


def rule_map_sql(rules: dict) -> str:
    """The rules as one SQL map literal ``'game|code' -> (kind, pick)``."""
    entries = ", ".join(f"'{g}|{c}', named_struct('kind', '{kind}', 'pick', {pick})"
                        for (g, c), (kind, pick) in sorted(rules.items()))
    return f"map({entries})"


def rule_lookup(rules: dict, game: Column, code: Column) -> Column:
    """Struct ``(kind, pick)`` of a board's rule, NULL when undecodable.

    The rules become one literal map, which Catalyst folds into a constant;
    it is written as SQL text so the whole map is built in one step.
    """
    return F.try_element_at(F.expr(rule_map_sql(rules)), F.concat_ws("|", game, code))


def count_numbers(text: Column) -> Column:
    """Count of numbers in a board: tokens separated by runs of spaces."""
    return F.when(text.isNull(), F.lit(0)).otherwise(F.size(F.array_remove(F.split(text, " "), "")))


# No game has more numbers than keno.
MOST_NUMBERS = 80


def binomial_table(max_k: int) -> Column:
    """C(n, k) at position ``k * (MOST_NUMBERS + 1) + n`` of a constant array."""
    values = ",".join(str(math.comb(n, k)) for k in range(max_k + 1) for n in range(MOST_NUMBERS + 1))
    return F.split(F.lit(values), ",").cast("array<bigint>")


def binomial(n: Column, k: Column, max_k: int = 10) -> Column:
    """Exact C(n, k) as a long for 0 <= k <= max_k, 0 when k > n, NULL for bad input.

    Up to ``MOST_NUMBERS`` it is looked up. Beyond, step j multiplies by (n - k + j) and divides by j; after step j the value
    is C(n - k + j, j), so every division is exact. A count beyond a long is NULL.
    """
    c = F.lit(1).cast("long")
    for j in range(1, max_k + 1):
        active = k >= j
        c = F.call_function(
            "div",
            F.try_multiply(c, F.when(active, n - k + j).otherwise(F.lit(1)).cast("long")),
            F.when(active, F.lit(j)).otherwise(F.lit(1)).cast("long"),
        )
    return F.when((k < 0) | (k > max_k), F.lit(None).cast("long")).when(n < k, F.lit(0).cast("long")).when(
        n <= MOST_NUMBERS, F.get(binomial_table(max_k), k * (MOST_NUMBERS + 1) + n)).otherwise(c)


def board_shape(rules: dict, game: Column, code: Column, numbers: Column) -> Column:
    """Struct ``(decodable, kind, pick, n, blues)`` of one board under a rule table.

    ``n`` is the count the binomial is taken over (reds for a two-zone board).
    Materialise this struct before :func:`shape_bets`, so that the binomial
    chain reads plain fields instead of re-counting numbers at every step.
    """
    def shape(rule: Column) -> Column:
        two_zone = rule["kind"] == TWO_ZONE_PICK
        reds = F.when(two_zone, F.substring_index(numbers, "+", 1)).otherwise(numbers)
        blues = F.when(F.instr(numbers, "+") > 0,
                       count_numbers(F.substring_index(numbers, "+", -1))).otherwise(F.lit(0))
        return F.struct(
            rule.isNotNull().alias("decodable"),
            rule["kind"].alias("kind"),
            rule["pick"].alias("pick"),
            count_numbers(reds).alias("n"),
            blues.alias("blues"),
        )

    # As the element of an array, the rule is looked up once for all fields.
    return F.transform(F.array(rule_lookup(rules, game, code)), shape)[0]


def shape_bets(shape: Column, max_k: int = 10) -> Column:
    """Single bets of a board from its :func:`board_shape`; NULL when undecodable.

    The binomial chain appears once in the expression.
    """
    kind = shape["kind"]
    factor = (F.when(kind == SINGLE, F.lit(0)).when(kind == PICK, F.lit(1))
              .when(kind == TWO_ZONE_PICK, shape["blues"]))
    combos = binomial(shape["n"], F.when(kind == SINGLE, F.lit(0)).otherwise(shape["pick"]), max_k)
    return F.when(kind == SINGLE, F.lit(1).cast("long")).otherwise(F.try_multiply(combos, factor.cast("long")))


def max_pick(rules: dict) -> int:
    return max(p for _, p in rules.values())


def line_cost(multiple: Column, bets: Column) -> Column:
    """Cost of one board for one draw: price × multiple × bets, NULL beyond a long."""
    return F.try_multiply(F.lit(BET_PRICE) * multiple.cast("long"), bets)
