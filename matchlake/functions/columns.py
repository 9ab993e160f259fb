"""Column expressions over the typed match schema.

All of them are built-in Spark expressions (higher-order array functions
included), so they run inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.schema import (
    ANONYMOUS_ACCOUNT,
    DIRE_BIT,
    DIRE_SLOTS,
    LEAVER_ABANDONED,
    LOBBY_COOP_BOTS,
    LOBBY_PUBLIC,
    LOBBY_TOURNAMENT,
    RADIANT_SLOTS,
)

VALID_SLOTS = RADIANT_SLOTS + DIRE_SLOTS


def slot_is_radiant(slot: Column) -> Column:
    """Radiant when the Dire bit of the slot is clear; null for a null slot."""
    return (slot.bitwiseAND(DIRE_BIT)) == 0


def side_won(is_radiant: Column, radiant_win: Column) -> Column:
    """A player or team won when its side is the side that won."""
    return is_radiant == radiant_win


def is_named(p: Column) -> Column:
    """A player element that carries a real account (not anonymous, not a bot)."""
    return (
        p.isNotNull()
        & p["account_id"].isNotNull()
        & (p["account_id"] != F.lit(ANONYMOUS_ACCOUNT))
    )


def all_players(players: Column, pred) -> Column:
    """True when every element satisfies pred (vacuously true for an empty array)."""
    return F.forall(players, pred)


def players_complete(players: Column) -> Column:
    """Players array present, no null element, every hero_id and player_slot set."""
    return players.isNotNull() & all_players(
        players,
        lambda p: p.isNotNull() & p["hero_id"].isNotNull() & p["player_slot"].isNotNull(),
    )


def slots_valid(players: Column) -> Column:
    """Every player_slot is one of the ten slots of the game."""
    return all_players(players, lambda p: p["player_slot"].isin(*VALID_SLOTS))


def win_rate_used(m: Column | None = None) -> Column:
    """Rows the hero win-rate job reads: every lobby but co-op against bots."""
    lobby, win, players = _fields(m, "lobby_type", "radiant_win", "players")
    return (
        lobby.isNotNull()
        & (lobby != LOBBY_COOP_BOTS)
        & win.isNotNull()
        & players_complete(players)
    )


def any_lobby_used(m: Column | None = None) -> Column:
    """Rows with a known lobby, a result and complete players, co-op included."""
    lobby, win, players = _fields(m, "lobby_type", "radiant_win", "players")
    return lobby.isNotNull() & win.isNotNull() & players_complete(players)


def lineup_used(m: Column | None = None) -> Column:
    """Rows the fifth-pick job reads: public and tournament lobbies, sound players."""
    lobby, win, players = _fields(m, "lobby_type", "radiant_win", "players")
    return (
        lobby.isin(LOBBY_PUBLIC, LOBBY_TOURNAMENT)
        & win.isNotNull()
        & players_complete(players)
        & slots_valid(players)
    )


def safe_size(arr: Column) -> Column:
    """Array length, 0 for a null array whatever the legacy size-of-null setting."""
    return F.when(arr.isNotNull(), F.size(arr)).otherwise(F.lit(0))


def count_players(players: Column, pred=None) -> Column:
    """Number of non-null player elements (that satisfy pred); 0 for a null array."""
    if pred is None:
        kept = F.filter(players, lambda p: p.isNotNull())
    else:
        kept = F.filter(players, lambda p: p.isNotNull() & pred(p))
    return safe_size(kept).cast("long")


def is_bot_player(p: Column) -> Column:
    """A player without leaver_status: a bot to the win-rate and fifth-pick jobs."""
    return p["leaver_status"].isNull()


def is_abandoned_player(p: Column) -> Column:
    """A player who abandoned the match (leaver_status 2)."""
    return p["leaver_status"] == LEAVER_ABANDONED


def team_lineup(players: Column, base: int) -> Column:
    """Five hero ids of one side, placed by slot and sorted numerically.

    For each slot base+s the hero of the last player in array order holding that
    slot is taken, or 0 when no player holds it.
    """
    return F.sort_array(
        F.transform(
            F.sequence(F.lit(0), F.lit(4)),
            lambda s: F.aggregate(
                players,
                F.lit(0),
                lambda acc, p: F.when(p["player_slot"] == s + base, p["hero_id"]).otherwise(acc),
            ),
        )
    )


def players_before_first_bot(players: Column) -> Column:
    """Players listed before the first one without an account id (a bot)."""
    first_bot = F.array_position(F.transform(players, lambda p: p["account_id"].isNull()), True)
    return F.when(first_bot == 0, players).otherwise(F.slice(players, 1, first_bot - 1))


def range_label(lo: Column, hi: Column) -> Column:
    """Label of a half-open sequence range, 'lo-hi' in decimal."""
    return F.concat_ws("-", lo.cast("string"), hi.cast("string"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    us = F.unix_micros(ts)
    day_us = F.lit(86_400_000_000)
    return F.date_from_unix_date(((us - F.pmod(us, day_us)) / day_us).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the whole UTC hour."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))


def tidy_spaces(s: Column) -> Column:
    """Trim white space and collapse inner runs of it to one space; keeps the rest."""
    return F.regexp_replace(F.regexp_replace(s, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _fields(m: Column | None, *names: str) -> list[Column]:
    if m is None:
        return [F.col(n) for n in names]
    return [m[n] for n in names]
