"""Schemas and code values of the match feed.

A match is one JSON object in the feed.  The typed form keeps the fields every
job reads; the "checked" form holds only the fields whose JSON type decides
whether a raw line is usable at all.
"""

from pyspark.sql import types as T

# Lobby codes of the public match feed.
LOBBY_PUBLIC = 0
LOBBY_TOURNAMENT = 2
LOBBY_COOP_BOTS = 4

# Bit of player_slot that marks the Dire side; slots 0-4 are Radiant, 128-132 Dire.
DIRE_BIT = 128
RADIANT_SLOTS = (0, 1, 2, 3, 4)
DIRE_SLOTS = (128, 129, 130, 131, 132)

# account_id the feed uses for a player who hides their account.
ANONYMOUS_ACCOUNT = 4294967295

# leaver_status of a player who abandoned the match.
LEAVER_ABANDONED = 2

PLAYER_FIELDS = [
    ("account_id", T.LongType()),
    ("player_slot", T.IntegerType()),
    ("hero_id", T.IntegerType()),
    ("leaver_status", T.IntegerType()),
    ("kills", T.IntegerType()),
    ("deaths", T.IntegerType()),
    ("assists", T.IntegerType()),
    ("gold_per_min", T.IntegerType()),
    ("xp_per_min", T.IntegerType()),
    ("level", T.IntegerType()),
]
PLAYER_TYPE = T.StructType([T.StructField(n, t) for n, t in PLAYER_FIELDS])

# Typed match row, as stored in the match table.
MATCH_FIELDS = [
    ("match_id", T.LongType()),
    ("match_seq_num", T.LongType()),
    ("start_time", T.TimestampType()),
    ("duration", T.IntegerType()),
    ("lobby_type", T.IntegerType()),
    ("game_mode", T.IntegerType()),
    ("radiant_win", T.BooleanType()),
    ("cluster", T.IntegerType()),
    ("leagueid", T.IntegerType()),
    ("radiant_name", T.StringType()),
    ("dire_name", T.StringType()),
    ("players", T.ArrayType(PLAYER_TYPE)),
]
MATCH_SCHEMA = T.StructType([T.StructField(n, t) for n, t in MATCH_FIELDS])
MATCH_COLUMNS = [n for n, _ in MATCH_FIELDS]

# The same match as JSON text carries start_time in Unix seconds.  Text fields are parsed
# as variants, since the JSON reader would turn numbers and objects into text as well.
_JSON_TYPES = {T.TimestampType(): T.LongType(), T.StringType(): T.VariantType()}
MATCH_JSON_SCHEMA = T.StructType([T.StructField(n, _JSON_TYPES.get(t, t)) for n, t in MATCH_FIELDS])

CORRUPT_FIELD = "_corrupt_record"

# Fields whose JSON type is checked: a wrong type makes the whole line corrupt.
CHECKED_PLAYER_TYPE = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("player_slot", T.IntegerType()),
        T.StructField("hero_id", T.IntegerType()),
        T.StructField("leaver_status", T.IntegerType()),
    ]
)
CHECKED_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("match_seq_num", T.LongType()),
        T.StructField("lobby_type", T.IntegerType()),
        T.StructField("radiant_win", T.BooleanType()),
        T.StructField("players", T.ArrayType(CHECKED_PLAYER_TYPE)),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)

# An API response page: {"result": {"matches": [<match>, ...]}}; each match is
# kept as its JSON text so that fields no job reads survive archiving.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField(
            "result",
            T.StructType([T.StructField("matches", T.ArrayType(T.StringType()))]),
        ),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)

# Only tells whether a text is a well-formed JSON object: a string field accepts
# any JSON value, so the corrupt column is set by syntax errors alone.
SYNTAX_ONLY_SCHEMA = T.StructType(
    [
        T.StructField("result", T.StringType()),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)

PARSE_STATUSES = ("ok", "not_object", "corrupt", "incomplete")
