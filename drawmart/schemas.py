"""Declared schemas of every layer of the warehouse.

Raw feeds are always read with these schemas, never inferred: partition
inference would turn game ids such as ``01000`` into integers, and the CSV
feeds carry no header.
"""

from pyspark.sql import types as T

S, I, L, F = T.StringType(), T.IntegerType(), T.LongType(), T.FloatType()


def _fields(spec):
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


# Beijing terminal feed: 34 columns in file order, then the load day.
BJ_SLOT_COUNT = 5
BJ_RAW_COLUMNS = (
    [("trasn", S), ("tratime", S), ("traagt", S), ("traprod", S),
     ("entry", I), ("qp", I), ("pia", I), ("kenomultiplier", I), ("nbrbrds", I),
     ("indraw", S), ("draws", I)]
    + [(f"brd{n}_{k}", S) for n in range(1, BJ_SLOT_COUNT + 1) for k in range(1, 5)]
    + [("traamt", F), ("iscancel", I), ("ismancan", I)]
)
BJ_FEED = _fields(BJ_RAW_COLUMNS)
BJ_TICKETS = _fields(BJ_RAW_COLUMNS + [("etl_date", S)])

FJ_TICKETS = _fields([(c, S) for c in (
    "serial", "agent_id", "sell_issue", "valid_issue", "serial_number", "sale_time",
    "cancel_flag", "cancel_time", "operator_id", "bet_number", "bet_type", "print_flag",
    "bet_total", "play_serial_number", "etl_date", "cwl_id")])

YN_TICKETS = _fields([(c, S) for c in (
    "stationid", "sales_issue", "valid_issue", "sales_time", "ordermethod", "content",
    "ordernum", "cwl_id", "etl_date")])

PACK_SALES = _fields([(c, S) for c in (
    "batchnumber", "unit", "fromtype", "fromtratrm", "totype", "totraagt", "totratrm",
    "settletype", "tratime", "wageramt", "gamenumber", "product")])

INSTANT_CATALOG = _fields([(c, S) for c in (
    "traprod", "gamecode", "gamebatch", "gametypecode", "startdate", "enddate", "status",
    "ordernum")])
INSTANT_NAMES = _fields([(c, S) for c in ("traprod", "gamename", "price", "gametypename")])
PACK_SIZES = _fields([(c, S) for c in ("traprod", "piecesinunit", "price")])
PLAY_MODES = _fields([("pos", I), ("code", L), ("cp_play_mode", S)])
STATION_DIM = _fields([("s_pk", L), ("station_id", S), ("s_province", S), ("s_name", S),
                       ("opened", S)])
ISSUE_DIM = _fields([("issue_pk", L), ("cwl_id", S), ("issue", S), ("draw_date", S),
                     ("issue_name", S), ("issue_dayofyear", S), ("issue_playmode", S)])
OFFICIAL_SALES = _fields([("gameid", S), ("gamename", S), ("drawnumber", S),
                          ("provinceid", S), ("provincename", S), ("datadate", S),
                          ("sales", T.DecimalType(20, 2))])

TABLES = {
    "bj_tickets": BJ_TICKETS,
    "fj_tickets": FJ_TICKETS,
    "yn_tickets": YN_TICKETS,
    "pack_sales": PACK_SALES,
    "instant_catalog": INSTANT_CATALOG,
    "instant_names": INSTANT_NAMES,
    "pack_sizes": PACK_SIZES,
    "play_modes": PLAY_MODES,
    "station_dim": STATION_DIM,
    "issue_dim": ISSUE_DIM,
    "official_sales": OFFICIAL_SALES,
}

# One priced board of a ticket, the in-memory form of the five D2 maps.
BET_LINE = T.StructType([
    T.StructField("play_type", S), T.StructField("bet_number", S),
    T.StructField("times", I), T.StructField("total_num", I),
    T.StructField("total_cost", I),
])

D2_MAP_COLUMNS = ("play_type_map", "bet_number_map", "times_map", "total_num_map",
                  "total_cost_map")
