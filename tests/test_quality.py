from __future__ import annotations

import datetime as dt
from decimal import Decimal

import golden
from oracle_compare import normalized

from firstweek import schemas
from firstweek.operators import quality


def _txn(acct, day, amount, code, cat, terms, ind, txn_id, load):
    return (acct, day, amount, code, cat, terms, 5411, ind, f"r{txn_id}", txn_id, "10:00:00", load)


D1 = dt.date(2024, 1, 10)
L1 = dt.datetime(2024, 1, 11, 1, 0)
L2 = dt.datetime(2024, 3, 1, 1, 0)

ROWS = [
    _txn(1, D1, Decimal("1.00"), 1, 0, 0, "D", 1, L1),
    _txn(1, D1, Decimal("1.00"), 1, 0, 0, "D", 1, L1),  # exact copy
    _txn(1, D1, Decimal("1.00"), 1, 0, 0, "D", 1, L2),  # reloaded later
    _txn(2, None, None, 9, None, None, " D", 2, L1),  # null date and amount, odd indicator
    _txn(3, D1, Decimal("2.00"), 9, None, None, "d", 3, L2),  # late, unknown codes
    _txn(3, D1, Decimal("2.00"), 1, 0, None, None, 4, L1),  # code with null terms
]


def test_checks(spark):
    txns = spark.createDataFrame(ROWS, schemas.TRANSACTIONS)
    _, accounts, lookup = golden.frames(spark)

    unusable = {r.reason: r.rows for r in quality.unusable_transactions(txns).collect()}
    assert unusable == {"null_transaction_date": 1, "null_amount": 1, "other_indicator": 3}

    dups = quality.duplicate_transactions(txns).collect()
    assert [(r.transaction_id, r.copies, r.loads) for r in dups] == [(1, 3, 2)]

    unclassified = quality.unclassified_transactions(txns, lookup).collect()
    assert normalized(unclassified) == normalized([(9, None, None, 2), (1, 0, None, 1)])

    late = quality.late_arrivals(txns).collect()
    assert [(r.load_day, r.late_rows, r.earliest_date, r.max_delay_days) for r in late] == [
        (dt.date(2024, 3, 1), 2, D1, 51)
    ]

    accounts3 = accounts.where("account_id != 3")
    missing = quality.transactions_without_account(txns, accounts3).collect()
    assert normalized(missing) == normalized([(3, 2, D1, D1)])


def test_lookup_and_account_checks(spark):
    _, accounts, lookup = golden.frames(spark)
    extra = spark.createDataFrame([(1, 0, 0, "Purchases ", "x"), (1, 0, 0, "Purchases", "y")], schemas.LOOKUP)
    conflicts = quality.conflicting_lookup_keys(lookup.union(extra)).collect()
    assert [(r.tran_code, list(r.groups), r.lookup_rows) for r in conflicts] == [(1, ["Purchases", "Purchases "], 3)]

    more = spark.createDataFrame(
        [(1, dt.date(2024, 3, 22), Decimal("1000.00"), "CS-GOLD", "O", "batch"),
         (1, dt.date(2024, 3, 22), Decimal("2000.00"), "CS-GOLD", "O", "clerk"),
         (9, dt.date(2024, 4, 1), None, "CS-GOLD", None, "batch")],
        schemas.ACCOUNTS,
    )
    rep = {r.account_id: tuple(r)[1:] for r in quality.repeated_account_rows(accounts.union(more)).collect()}
    assert rep == {1: (3, 2, 2), 9: (2, 2, 1)}
