"""Sums over matches and accounts, for ratings that repeat them many times.

Places in matches are held in two sets of blocks that stay where they are: blocks of
matches with the places in them, and blocks of accounts with one number or more for each.
A step sends every match block the numbers of the accounts in it and gets back their
sums, in an order that both sides know.  So neither places nor keys are shuffled again,
however many steps there are, and no task holds more than a few blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import is_named, slot_is_radiant
from matchlake.session import written_table

#: Places in a block of matches, about: some 20 MB.
BLOCK_PLACES = 2_000_000

MATCH_BLOCK = "block long, matches binary, starts binary, account binary, won binary, repeated binary, accounts array<binary>"
ACCOUNT_BLOCK = "block long, accounts binary, sources array<long>, places array<binary>"
STATE = "block long, vectors binary, figures array<double>"


def named_results(matches: DataFrame, *first: Column) -> DataFrame:
    """match_seq_num, place, account_id and won of named players in decided matches.

    Every match gets the places given as first, structs of account_id and won, before its players.
    """
    named = F.filter(F.coalesce("players", F.array()), lambda p: is_named(p) & p["player_slot"].isNotNull())
    result = lambda p: F.struct(p["account_id"].alias("account_id"), (slot_is_radiant(p["player_slot"]) == F.col("radiant_win")).alias("won"))
    places = F.transform(named, result)
    places = F.concat(F.array(*first), places) if first else places
    found = matches.where("radiant_win is not null").select("match_seq_num", F.posexplode(places).alias("place", "of"))
    return found.select("match_seq_num", "place", "of.account_id", "of.won")


@dataclass
class Games:
    """The places of a block of matches, match by match."""

    starts: np.ndarray
    account: np.ndarray
    won: np.ndarray
    repeated: np.ndarray

    def totals(self, amount: np.ndarray) -> np.ndarray:
        """For every place, the sum over its match."""
        sizes = np.diff(np.append(self.starts, len(self.won)))
        return np.repeat(np.add.reduceat(amount, self.starts), sizes)

    def of_others(self, amount: np.ndarray) -> np.ndarray:
        """For every place, the sum over the places of other accounts in its match."""
        total, again = self.totals(amount), self.repeated
        own = amount.copy()
        if len(again):
            match = np.searchsorted(self.starts, again, side="right")
            _, pair = np.unique(np.stack([match, self.account[again]]), axis=1, return_inverse=True)
            own[again] = np.bincount(pair.ravel(), amount[again])[pair.ravel()]
        return total - own


def _home(accounts: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each account; multiplied first, as ids may follow a pattern."""
    mixed = accounts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)


def _match_block(places: pa.Table, blocks: int) -> pa.Table:
    """One row with all places of a block; copies of a match are dropped."""
    match, place, account, won = (places[c].to_numpy() for c in ("match_seq_num", "place", "account_id", "won"))
    order = np.lexsort((place, match))
    again = (np.diff(match[order]) == 0) & (np.diff(place[order]) == 0)
    order = order[np.append(True, ~again)]
    matches, starts = np.unique(match[order], return_index=True)
    ids, at = np.unique(account[order], return_inverse=True)
    home = _home(ids, blocks)
    by_home = np.argsort(home, kind="stable")
    rank = np.empty(len(ids), np.int32)
    rank[by_home] = np.arange(len(ids))
    at = rank[at]
    pairs = np.searchsorted(starts, np.arange(len(at)), side="right") * len(ids) + at
    in_order = np.argsort(pairs, kind="stable")
    same = np.diff(pairs[in_order]) == 0
    repeated = np.sort(in_order[np.append(same, False) | np.append(False, same)])
    parts = np.split(ids[by_home], np.searchsorted(home[by_home], np.arange(1, blocks)))
    row = {
        "block": places["block"][0].as_py(), "matches": matches.tobytes(), "starts": starts.astype(np.int32).tobytes(), "account": at.tobytes(),
        "won": won[order].tobytes(), "repeated": repeated.astype(np.int32).tobytes(), "accounts": [p.tobytes() for p in parts],
    }
    return pa.Table.from_pylist([row])


def _account_block(block: int, mail: list[dict]) -> dict:
    """All accounts of a block, and where the ones in each block of matches stand among them."""
    mail = sorted(mail, key=lambda m: m["source"])
    parts = [np.frombuffer(m["data"], np.int64) for m in mail]
    ids = np.unique(np.concatenate(parts))
    places = [np.searchsorted(ids, p).astype(np.int32).tobytes() for p in parts]
    return {"block": block, "accounts": ids.tobytes(), "sources": [m["source"] for m in mail], "places": places}


def _received(mail: list[dict]) -> list[np.ndarray]:
    return [np.frombuffer(m["data"], np.float64) for m in sorted(mail, key=lambda m: m["source"])]


def _by_row(rows: DataFrame, make: Callable[[dict], Iterable[dict]], schema: str) -> DataFrame:
    """The rows that make gives for each row, which holds a block."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                for made in make(batch.slice(i, 1).to_pylist()[0]):
                    yield pa.RecordBatch.from_pylist([{n: made[n] for n in names}], kinds)

    kinds = pa.schema([(n, _ARROW[c.split()[1]]) for n, c in zip(names, schema.split(", "))])
    return rows.mapInArrow(run, schema)


_ARROW = {
    "long": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_(),
    "array<binary>": pa.list_(pa.binary()), "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()),
}
MAIL = "block long, source long, data binary"


class Contests:
    """Named results (see named_results) in blocks, to be used in a with statement, which lets go of them."""

    def __init__(self, results: DataFrame, purpose: str, block_places: int = BLOCK_PLACES):
        self.purpose = purpose
        places, last = results.agg(F.count("*"), F.max("place")).first()
        #: Most places in a match, or more.
        self.largest = (last or 0) + 1
        self.blocks = blocks = 1 + places // block_places
        block = F.pmod(F.xxhash64("match_seq_num"), F.lit(blocks)).alias("block")
        grouped = results.select(block, "match_seq_num", "place", "account_id", "won").groupBy("block")
        self.matches = self._held(grouped.applyInArrow(lambda places: _match_block(places, blocks), MATCH_BLOCK))
        sent = self.matches.select(F.col("block").alias("source"), F.posexplode("accounts").alias("block", "data"))
        mail = self._mail(sent.where(F.octet_length("data") > 0).select(F.col("block").cast("long"), "source", "data"))
        self.accounts = self._held(_by_row(mail, lambda r: [_account_block(r["block"], r["mail"])], ACCOUNT_BLOCK))

    def __enter__(self) -> Contests:
        return self

    def __exit__(self, *_) -> None:
        self.matches.unpersist()
        self.accounts.unpersist()

    def _dealt(self, rows: DataFrame) -> DataFrame:
        # Joins leave rows where they are only if both sides are dealt alike, over two partitions or more.
        return rows.repartition(self.blocks + 1, "block")

    def _held(self, rows: DataFrame) -> DataFrame:
        held = self._dealt(rows).persist(StorageLevel.DISK_ONLY)
        held.count()  # joins see how rows are dealt only once they are there
        return held

    def _mail(self, sent: DataFrame) -> DataFrame:
        return self._dealt(sent).groupBy("block").agg(F.collect_list(F.struct("source", "data")).alias("mail"))

    def _with_state(self, state: DataFrame | None) -> DataFrame:
        if state is None:
            return self.accounts.withColumn("vectors", F.lit(b""))
        return self.accounts.join(self._dealt(state.select("block", "vectors")).hint("merge"), "block")

    def _at_matches(self, state: DataFrame | None, send: Callable) -> DataFrame:
        """Blocks of matches with the numbers of their accounts as mail."""

        def letters(row):
            values = send(_vectors(row))
            for source, places in zip(row["sources"], row["places"]):
                yield {"block": source, "source": row["block"], "data": values[np.frombuffer(places, np.int32)].tobytes()}

        return self.matches.join(self._mail(_by_row(self._with_state(state), letters, MAIL)).hint("merge"), "block")

    def step(self, state: DataFrame | None, send: Callable, play: Callable, update: Callable) -> DataFrame:
        """The next state, a table with a row per block of accounts: its vectors, and figures to add up or compare.

        send(vectors) gives a number per account; play(games, numbers by place) gives amounts by
        place, in one array or more; update(vectors, sums by account) gives new vectors and figures.
        """

        def answers(row):
            games, values = _games(row), np.concatenate(_received(row["mail"]))
            sums = np.stack([np.bincount(games.account, amount, len(values)) for amount in play(games, values[games.account])])
            ends = np.cumsum([len(a) // 8 for a in row["accounts"]])
            for home, part in enumerate(np.split(sums, ends[:-1], axis=1)):
                if part.size:
                    yield {"block": home, "source": row["block"], "data": part.tobytes()}

        def updated(row):
            vectors, sums = _vectors(row), 0
            for places, part in zip(row["places"], _received(row["mail"])):
                places = np.frombuffer(places, np.int32)
                part = part.reshape(-1, len(places))
                sums = sums if np.ndim(sums) else np.zeros((len(part), len(row["accounts"]) // 8))
                sums[:, places] += part
            vectors, figures = update(vectors, sums)
            yield {"block": row["block"], "vectors": np.stack(vectors).tobytes(), "figures": [float(f) for f in figures]}

        answered = self._mail(_by_row(self._at_matches(state, send), answers, MAIL))
        return written_table(_by_row(self._with_state(state).join(answered.hint("merge"), "block"), updated, STATE), self.purpose)

    def per_account(self, state: DataFrame, schema: str) -> DataFrame:
        """A written table of account_id and the first vector, named by schema."""

        def rows(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["accounts"], np.int64)), pa.array(_vectors(row)[0])], names)

        names = [c.split()[0] for c in schema.split(", ")]
        return written_table(self._with_state(state).mapInArrow(rows, schema), self.purpose)

    def per_match(self, state: DataFrame, send: Callable, play: Callable, schema: str) -> DataFrame:
        """A written table of match_seq_num and what play(games, numbers by place, account ids by place) gives per match."""

        def rows(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    games, values = _games(row), np.concatenate(_received(row["mail"]))
                    ids = np.frombuffer(b"".join(row["accounts"]), np.int64)
                    found = play(games, values[games.account], ids[games.account])
                    yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["matches"], np.int64)), *found], names)

        names = [c.split()[0] for c in schema.split(", ")]
        return written_table(self._at_matches(state, send).mapInArrow(rows, schema), self.purpose)


def _vectors(row: dict) -> np.ndarray:
    return np.frombuffer(row["vectors"], np.float64).reshape(-1, len(row["accounts"]) // 8)


def _games(row: dict) -> Games:
    whole = lambda name: np.frombuffer(row[name], np.int32)
    return Games(whole("starts"), whole("account"), np.frombuffer(row["won"], np.bool_), whole("repeated"))
