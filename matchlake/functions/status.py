"""Parse status of a raw match line.

A line is 'not_object' unless, trimmed of white space, it starts with '{';
'corrupt' if it is not a well-formed JSON object or a checked field has the
wrong JSON type (integers for ids, slots, heroes and leaver codes, a boolean
result, an array of objects for players); 'incomplete' if a field the job needs
is absent or null; otherwise 'ok'.  JSON null counts as absent.  Text after a
complete object is ignored.

Each job needs different fields, so the completeness rule is a parameter: a
function from the parsed struct column to a boolean column.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.columns import slots_valid
from matchlake.functions.schema import (
    CHECKED_SCHEMA,
    CORRUPT_FIELD,
    LOBBY_COOP_BOTS,
    LOBBY_PUBLIC,
    LOBBY_TOURNAMENT,
)

Completeness = Callable[[Column], Column]

# Standard JSON only: Spark's reader also takes single quotes, NaN and Infinity unless told not to.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def starts_object(text: Column) -> Column:
    """Text that, after leading white space, starts a JSON object."""
    return text.rlike(r"^\s*\{")


def parse_checked(line: Column) -> Column:
    """Parse the checked fields of a line; the corrupt column flags bad syntax or types."""
    return F.from_json(line, CHECKED_SCHEMA, JSON_OPTIONS)


def status_of(line: Column, parsed: Column, complete: Completeness) -> Column:
    """Status column from the line, its checked parse and the job's completeness rule."""
    return (
        F.when(~starts_object(line) | line.isNull(), F.lit("not_object"))
        .when(parsed.isNull() | parsed[CORRUPT_FIELD].isNotNull(), F.lit("corrupt"))
        .when(~F.coalesce(complete(parsed), F.lit(False)), F.lit("incomplete"))
        .otherwise(F.lit("ok"))
    )


def _players_required(m: Column) -> Column:
    return m["players"].isNotNull() & F.forall(m["players"], lambda p: p.isNotNull())


def _players_playable(m: Column) -> Column:
    return _players_required(m) & F.forall(
        m["players"], lambda p: p["hero_id"].isNotNull() & p["player_slot"].isNotNull()
    )


def need_id_and_seq(m: Column) -> Column:
    """Archive bookkeeping: the match id and the feed position."""
    return m["match_id"].isNotNull() & m["match_seq_num"].isNotNull()


def need_id(m: Column) -> Column:
    """The duplicate check needs only the match id."""
    return m["match_id"].isNotNull()


def need_seq(m: Column) -> Column:
    """Download progress needs only the feed position."""
    return m["match_seq_num"].isNotNull()


def need_id_and_players(m: Column) -> Column:
    """The named-player job: match id and a players array without nulls."""
    return m["match_id"].isNotNull() & _players_required(m)


def need_for_win_rate(m: Column) -> Column:
    """The win-rate job: the lobby, and for any lobby but co-op the result and players."""
    lobby = m["lobby_type"]
    return lobby.isNotNull() & (
        (lobby == LOBBY_COOP_BOTS) | (m["radiant_win"].isNotNull() & _players_playable(m))
    )


def need_for_fifth_pick(m: Column) -> Column:
    """The fifth-pick job: the lobby, and for public and tournament lobbies a
    result, players with hero and slot, and every slot one of the ten."""
    lobby = m["lobby_type"]
    competitive = lobby.isin(LOBBY_PUBLIC, LOBBY_TOURNAMENT)
    return lobby.isNotNull() & (
        ~competitive
        | (m["radiant_win"].isNotNull() & _players_playable(m) & slots_valid(m["players"]))
    )
