"""Six hand-traced matches and three malformed lines, with their expected results.

The players are made up for the test.  Radiant players are listed first
(slots from 0), then Dire (slots from 128).  A player is anonymous with
leaver_status 0 unless noted; a bot has neither account_id nor leaver_status.
"""

from __future__ import annotations

import json

ANON = 4294967295


def _player(slot, hero, account=ANON, leaver=0, bot=False):
    if bot:
        return {"player_slot": slot, "hero_id": hero}
    return {"account_id": account, "player_slot": slot, "hero_id": hero, "leaver_status": leaver}


def _team(base, heroes, special=None):
    special = special or {}
    out = []
    for i, h in enumerate(heroes):
        kw = special.get(i, {})
        out.append(_player(base + i, h, **kw))
    return out


DIRE = [21, 22, 23, 24, 25]

MATCHES = [
    dict(match_id=101, match_seq_num=0, lobby_type=0, radiant_win=True,
         players=_team(0, [10, 2, 1, 4, 3], {0: {"account": 7}})
         + _team(128, DIRE, {0: {"account": 3000000000}})),
    dict(match_id=102, match_seq_num=1, lobby_type=0, radiant_win=False,
         players=_team(0, [1, 2, 3, 4, 5], {0: {"account": 7}, 1: {"leaver": 2},
                                            2: {"leaver": 2}, 3: {"leaver": 1}})
         + _team(128, DIRE)),
    dict(match_id=103, match_seq_num=5, lobby_type=2, radiant_win=True,
         players=_team(0, DIRE, {0: {"account": 8}, 1: {"bot": True}})
         + _team(128, [1, 2, 3, 4, 10], {0: {"account": 7}})),
    dict(match_id=104, match_seq_num=9, lobby_type=4, radiant_win=True,
         players=_team(0, [1, 2, 3, 4, 5], {0: {"account": 7}})
         + _team(128, DIRE, {i: {"bot": True} for i in range(5)})),
    dict(match_id=105, match_seq_num=10, lobby_type=1, radiant_win=True,
         players=_team(0, [1, 2, 3, 4, 5], {0: {"account": 9}, 1: {"account": 9}})
         + _team(128, DIRE)),
    dict(match_id=106, match_seq_num=25, lobby_type=0, radiant_win=True,
         players=_team(0, [1, 2, 3]) + _team(128, DIRE)),
]

MALFORMED = ["", "null", "[]"]


def lines() -> list[str]:
    return [json.dumps(m) for m in MATCHES] + MALFORMED


HERO_WIN_RATE = {
    1: (5, 3), 2: (5, 3), 3: (5, 3), 4: (4, 2), 5: (2, 1), 10: (2, 1),
    21: (5, 2), 22: (5, 2), 23: (5, 2), 24: (5, 2), 25: (5, 2),
}

FIFTH_PICK_REPORT = """0.0.1.2\t{"totals":{"3":1},"victories":{"3":1}}
0.0.1.3\t{"totals":{"2":1},"victories":{"2":1}}
0.0.2.3\t{"totals":{"1":1},"victories":{"1":1}}
0.1.2.3\t{"totals":{"0":2},"victories":{"0":2}}
1.2.3.10\t{"totals":{"4":2},"victories":{"4":1}}
1.2.3.4\t{"totals":{"10":2,"5":1},"victories":{"10":1,"5":0}}
1.2.3.5\t{"totals":{"4":1},"victories":{"4":0}}
1.2.4.10\t{"totals":{"3":2},"victories":{"3":1}}
1.2.4.5\t{"totals":{"3":1},"victories":{"3":0}}
1.3.4.10\t{"totals":{"2":2},"victories":{"2":1}}
1.3.4.5\t{"totals":{"2":1},"victories":{"2":0}}
2.3.4.10\t{"totals":{"1":2},"victories":{"1":1}}
2.3.4.5\t{"totals":{"1":1},"victories":{"1":0}}
21.22.23.24\t{"totals":{"25":4},"victories":{"25":2}}
21.22.23.25\t{"totals":{"24":4},"victories":{"24":2}}
21.22.24.25\t{"totals":{"23":4},"victories":{"23":2}}
21.23.24.25\t{"totals":{"22":4},"victories":{"22":2}}
22.23.24.25\t{"totals":{"21":4},"victories":{"21":2}}
""".splitlines()

ACCOUNT_MATCHES = {7: 3, 8: 1, 9: 2, 3000000000: 1}

# Fixture ranges over the six matches: (lo, hi) -> (matches, next_seq, complete)
RANGES = {
    (0, 10): (4, 10, True),
    (9, 20): (2, 11, True),
    (22, 30): (1, 26, False),
    (30, 40): (0, 30, False),
}
