"""Builders for small ledgers written inside the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rfmkit.sources.ledger import LEDGER_SCHEMA


def ts(text: str | None):
    return dt.datetime.fromisoformat(text) if text else None


def ledger_rows(spark, rows):
    """Ledger from tuples (customer_id, invoice_no, invoice_ts, quantity, unit_price[, stock_code, country, ingested_at, source_file])."""
    full = []
    for r in rows:
        cust, inv, when, qty, price = r[:5]
        code = r[5] if len(r) > 5 else "A1"
        country = r[6] if len(r) > 6 else "United Kingdom"
        ingested = ts(r[7]) if len(r) > 7 and r[7] else (ts(when) or dt.datetime(2024, 1, 1))
        source = r[8] if len(r) > 8 else "f1.csv"
        full.append(
            (
                cust,
                inv,
                ts(when),
                qty,
                Decimal(str(price)) if price is not None else None,
                code,
                "ITEM",
                country,
                ingested,
                source,
            )
        )
    return spark.createDataFrame(full, LEDGER_SCHEMA)


# A small golden ledger. Every row is invented for the tests.
GOLDEN = [
    (1, "A1", "2023-01-10 10:00:00", 10, "20.00"),
    (1, "A1", "2023-01-10 10:00:00", 5, "10.00"),
    (1, "A2", "2023-05-01 10:00:00", 4, "50.00"),
    (1, "A3", "2023-09-01 10:00:00", 3, "100.00"),
    (1, "A4", "2023-12-30 23:59:00", 5, "50.00"),
    (2, "B1", "2023-03-01 10:00:00", 2, "100.00"),
    (2, "B2", "2023-08-01 10:00:00", 1, "100.00"),
    (2, "B3", "2023-12-01 10:00:00", 1, "100.00"),
    (2, "B4", "2023-12-05 10:00:00", -1, "100.00"),
    (3, "C1", "2023-01-01 10:00:00", 3, "100.00"),
    (3, "C2", "2023-02-01 10:00:00", 3, "100.00"),
    (3, "C3", "2023-06-01 10:00:00", 3, "100.00"),
    (4, "D1", "2023-12-20 10:00:00", 1, "1.00"),
    (4, "D2", "2023-12-21 10:00:00", 1, "1.01"),
    (5, "E1", "2023-01-15 10:00:00", 1, "1.50"),
    (5, "E1", "2023-01-15 10:00:00", 2, "0.00"),
    (6, None, "2023-10-02 10:00:00", 2, "30.00"),
    (7, "G1", "2023-02-01 10:00:00", -3, "40.00"),
    (8, "H1", None, 1, "80.00"),
    (None, "X1", "2023-12-31 00:01:00", 1, "5.00"),
]
