"""Small hand-worked inputs with known first-week features (all dates in 2024).

Each account tests one rule; the comment beside it says which. Run the daily job with run date
2024-04-08 (scan 01-02 .. 04-07) and an account cap of 200.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from firstweek import schemas


def d(mmdd: str) -> dt.date:
    return dt.date.fromisoformat(f"2024-{mmdd}")


RUN_DATE = dt.date(2024, 4, 8)
CAP = 200

LOOKUP_ROWS = [
    (1, 0, 0, "Purchases", "purchase"),
    (2, 0, 0, "Cash Advance Amount", "cash"),
    (3, 0, 0, "Balance Transfer Amount", "transfer"),
    (4, 0, 0, "Convenience Check Amount", "check"),
    (5, 0, 0, "Payments", "payment"),
    (6, 0, None, "Purchases", "purchase, no terms"),
    (7, 0, 0, "Purchases", "purchase copy"),
    (7, 0, 0, "Purchases", "purchase copy"),
]

ACCOUNT_ROWS = [
    # account 6 has postings but no account row
    (1, d("03-22"), Decimal("1000.00")),  # credit sign; anchor + 6 in, + 7 out; cash at listed MCC
    (2, d("03-22"), Decimal("1000.00")),  # only a non-qualifying group and an unknown code
    (3, d("01-02"), Decimal("500.00")),  # first use at age 90
    (4, d("01-01"), Decimal("500.00")),  # first use at age 91
    (5, d("04-03"), Decimal("1000.00")),  # activity before and after opening
    (7, d("04-01"), Decimal("0.00")),  # zero limit; negative cash count
    (8, d("03-31"), Decimal("1000.00")),  # duplicate posting and duplicate lookup row
    (9, d("04-01"), Decimal("800.00")),  # null lookup key; 0.125 rounds to 0.12
    (10, d("03-01"), Decimal("1000.00")),  # old row one day outside the lookback
    (11, d("03-01"), Decimal("1000.00")),  # old row on the lookback's first day
    (12, d("05-01"), Decimal("1000.00")),  # all activity before opening
    (200, d("04-01"), Decimal("1000.00")),  # account cap
]

# (account, date, amount, tran_code, side, MCC)
POSTINGS = [
    (1, "04-01", "100", 1, "D", 5411),
    (1, "04-03", "20", 1, "C", 5331),
    (1, "04-04", "50", 2, "D", 6011),
    (1, "04-07", "40", 1, "D", 5541),
    (1, "04-08", "999", 1, "D", 5541),
    (2, "04-01", "10", 5, "C", 5411),
    (2, "04-02", "10", 9, "D", 5411),
    (3, "04-01", "10", 1, "D", 5411),
    (4, "04-01", "10", 1, "D", 5411),
    (5, "04-01", "10", 1, "D", 5411),
    (5, "04-05", "20", 1, "D", 5411),
    (5, "04-10", "40", 1, "D", 5411),
    (6, "04-01", "10", 1, "D", 5411),
    (7, "04-01", "30", 2, "C", 6011),
    (7, "04-02", "500", 3, "D", 5411),
    (8, "04-01", "10", 7, "D", 5331),
    (8, "04-01", "10", 7, "D", 5331),
    (9, "04-01", "1", 6, "D", 5411),
    (10, "01-01", "5", 1, "D", 5411),
    (10, "04-01", "10", 1, "D", 5411),
    (11, "01-02", "5", 1, "D", 5411),
    (11, "04-01", "10", 1, "D", 5411),
    (12, "04-01", "10", 4, "D", 4900),
    (200, "04-01", "10", 1, "D", 5411),
]


def transaction_rows():
    rows = []
    for i, (acct, mmdd, amount, code, side, mcc) in enumerate(POSTINGS):
        # account 8's two postings are identical in every column
        txn_id = 800 if acct == 8 else i + 1
        terms = None if code == 6 else 0
        rows.append(
            (
                acct,
                d(mmdd),
                Decimal(amount),
                code,
                0,
                terms,
                mcc,
                side,
                f"ref{txn_id}",
                txn_id,
                "10:00:00",
                dt.datetime.combine(d(mmdd) + dt.timedelta(days=1), dt.time(2, 0)),
            )
        )
    return rows


def account_rows():
    return [(a, o, lim, "CS-GOLD", "O", "batch") for a, o, lim in ACCOUNT_ROWS]


def frames(spark):
    txns = spark.createDataFrame(transaction_rows(), schemas.TRANSACTIONS)
    accounts = spark.createDataFrame(account_rows(), schemas.ACCOUNTS)
    lookup = spark.createDataFrame(LOOKUP_ROWS, schemas.LOOKUP)
    return txns, accounts, lookup


# account -> (seventh_tran_date, days_to_ftran, fwamtprch, fwpctprchcl, fwmccnumth, fwnumcash, fwnumthigh)
EXPECTED_HISTORY = {
    1: ("04-07", 10, "160.00", "16.00", 2, 1, 3),
    3: ("04-07", 90, "10.00", "2.00", 0, 0, 0),
    4: ("04-07", 0, "10.00", "2.00", 0, 0, 0),
    5: ("04-07", 2, "70.00", "7.00", 0, 0, 0),
    6: ("04-07", 0, "10.00", "0.00", 0, 0, 0),
    7: ("04-07", 0, "0.00", "0.00", 0, -1, -1),
    8: ("04-07", 1, "40.00", "4.00", 4, 0, 4),
    9: ("04-07", 0, "1.00", "0.12", 0, 0, 0),
    10: ("01-07", 31, "15.00", "1.50", 0, 0, 0),
    11: ("01-08", 31, "15.00", "1.50", 0, 0, 0),
    12: ("04-07", 0, "0.00", "0.00", 1, 0, 1),
}

EXPECTED_DAILY = {
    1: ("04-07", 10, "120.00", "12.00", 2, 1, 3),
    3: ("04-07", 90, "10.00", "2.00", 0, 0, 0),
    5: ("04-07", -2, "30.00", "3.00", 0, 0, 0),
    7: ("04-07", 0, "0.00", "0.00", 0, -1, -1),
    8: ("04-07", 1, "10.00", "1.00", 1, 0, 1),
    9: ("04-07", 0, "1.00", "0.12", 0, 0, 0),
    10: ("04-07", 31, "10.00", "1.00", 0, 0, 0),
    12: ("04-07", 0, "0.00", "0.00", 1, 0, 1),
}


def expected_rows(expected: dict) -> dict:
    out = {}
    for acct, (seventh, days, amt, pct, mcc, cash, high) in expected.items():
        out[acct] = (d(seventh), days, Decimal(amt), Decimal(pct), mcc, cash, high)
    return out
