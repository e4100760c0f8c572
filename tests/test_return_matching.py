"""Return matching against a brute-force search over every earlier sale of the pair."""

from __future__ import annotations

import random
from collections import Counter

from rfmkit.plans.ledger import match_returns
from tests.helpers import ledger_rows, ts


def brute_force(rows):
    """For each return, the best sale of its (customer, product) at or before it, by a full scan."""
    out = []
    for cust, inv, when, qty, _price, code in rows:
        if cust is None or when is None or qty is None or qty >= 0:
            continue
        best = None
        for c2, inv2, when2, qty2, _p2, code2 in rows:
            if c2 != cust or code2 != code or when2 is None or qty2 is None or qty2 <= 0 or ts(when2) > ts(when):
                continue
            # Later time wins, then the greater invoice number (a null number ranks lowest), then the larger quantity.
            key = (ts(when2), inv2 is not None, inv2 or "", qty2)
            if best is None or key > best[0]:
                best = (key, inv2, ts(when2), qty2)
        out.append(
            (cust, code, inv, ts(when), qty, best[1] if best else None, best[2] if best else None, best[3] if best else None)
        )
    return out


def test_matches_brute_force_on_hand_made_lines(spark):
    rows = [
        (1, "S1", "2024-01-01 10:00:00", 5, 1.0, "P"),
        (1, "S2", "2024-01-01 12:00:00", 3, 1.0, "P"),
        (1, "C1", "2024-01-01 12:00:00", -1, 1.0, "P"),  # same instant as a sale: matched to it
        (1, "C2", "2024-01-04 09:00:00", -2, 1.0, "P"),  # no sale that day: carried from 1 January
        (1, "C2", "2024-01-04 09:00:00", -2, 1.0, "P"),  # repeated return line, kept twice
        (1, None, "2024-01-05 08:00:00", 7, 1.0, "P"),
        (1, "S0", "2024-01-05 08:00:00", 2, 1.0, "P"),
        (1, "C3", "2024-01-05 08:00:00", -1, 1.0, "P"),  # tie on time: greater invoice number wins
        (1, "C4", "2024-01-01 09:00:00", -1, 1.0, "P"),  # before any sale: no match
        (1, "C5", "2024-01-06 00:00:00", -1, 1.0, "Q"),  # other product, never sold
        (2, "S9", "2024-01-02 00:00:00", 4, 1.0, "P"),
        (2, "C9", "2024-01-02 00:00:00", -4, 1.0, "P"),
        (None, "C8", "2024-01-03 00:00:00", -1, 1.0, "P"),  # anonymous: not a return of a customer
        (1, "C7", None, -1, 1.0, "P"),  # undated: left out
        (1, "Z0", "2024-01-03 00:00:00", 0, 1.0, "P"),  # zero quantity: neither sale nor return
    ]
    got = Counter(tuple(r) for r in match_returns(ledger_rows(spark, rows)).collect())
    assert got == Counter(brute_force(rows))


def test_matches_brute_force_on_random_lines(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        day = rng.randint(1, 6)
        minute = rng.choice([0, 0, 15, 30])
        rows.append(
            (
                rng.choice([1, 1, 1, 2, 3]),
                rng.choice([f"I{rng.randint(0, 30)}", None]),
                f"2024-02-0{day} 10:{minute:02d}:00",
                rng.choice([-3, -1, 1, 2, 5]),
                1.0,
                rng.choice(["P", "Q"]),
            )
        )
    got = Counter(tuple(r) for r in match_returns(ledger_rows(spark, rows)).collect())
    assert got == Counter(brute_force(rows))
