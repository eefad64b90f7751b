"""QA extract reconciliation against hand-built postings, accounts and lookup."""

from __future__ import annotations

import datetime as dt

import golden

from firstweek import schemas
from firstweek.operators import reconcile


def test_qa_extract_reconcile(spark):
    txns, accounts, lookup = golden.frames(spark)
    extract = spark.createDataFrame(
        [
            # matches account 1's 04-01 purchase and its account record
            (0, "1", "2024-04-01", "100.00", "2024-03-22 00:00:00", "1000.00", "1", "0", "0", "5411", "D", "qa"),
            # account 8's posting is held twice; the extract's opening date disagrees
            (1, "8", " 2024-04-01", "10", "2024-04-30", "1000", "7", "0", "0", "5331", "D", "qa"),
            # no such posting, no account record, codes with no lookup row
            (2, "77", "2024-04-01", "5.00", "", None, "9", "0", "", "5411", "C", "qa"),
            # unparseable amount
            (3, "1", "2024-04-01", "abc", None, None, "1", "0", "0", None, "D", "qa"),
        ],
        schemas.EXTRACT,
    )
    out = {r.a: r for r in reconcile.qa_extract_reconcile(extract, txns, accounts, lookup).collect()}
    assert len(out) == 4
    r0, r1, r2, r3 = out[0], out[1], out[2], out[3]
    assert (r0.parsed, r0.matching_postings, r0.account_rows, r0.date_open_agrees, r0.limit_agrees) == (True, 1, 1, True, True)
    assert list(r0.tran_groups) == ["Purchases"] and r0.qualifies
    assert (r1.matching_postings, r1.date_open_agrees, r1.limit_agrees) == (2, False, True)
    assert r1.transaction_date == dt.date(2024, 4, 1)
    assert (r2.matching_postings, r2.account_rows, r2.date_open_agrees, r2.qualifies) == (0, 0, None, False)
    assert r3.parsed is False and r3.transaction_amount is None
