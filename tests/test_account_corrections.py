"""Corrected account records, rule effects and the extract check against hand-worked accounts."""

from __future__ import annotations

from decimal import Decimal

import golden
from oracle_compare import normalized
from pyspark.sql import functions as F

from firstweek import schemas
from firstweek.operators import prepare, reconcile
from firstweek.plans import corrections, feature_table, replay, rule_effects


def test_corrections_change_only_what_they_touch(spark, scratch):
    txns, new, lookup = golden.frames(spark)
    # Made up: account 3 opened a day earlier (first use at age 91), account 4 a day later (age 90), account 9
    # had another limit, and account 1's record stood there twice.
    day = F.when(F.col("account_id") == 3, -1).when(F.col("account_id") == 4, 1).otherwise(0)
    limit = F.when(F.col("account_id") == 9, Decimal("400.00")).otherwise(F.col("original_credit_limit"))
    old = new.withColumn("date_open", F.date_add("date_open", day)).withColumn("original_credit_limit", limit.cast("decimal(18,2)"))
    old = old.unionByName(old.where("account_id = 1"))
    table, run = f"{scratch}/features", golden.RUN_DATE
    feature_table.replace_all(spark, replay.replay_daily(txns, old, lookup, run, run), table)
    changes = corrections.restate_account_corrections(txns, old, new, lookup, table, run, run).collect()
    assert {(r.account_id, r.change, r.days_to_ftran, r.fwpctprchcl) for r in changes} == {
        (3, "added", 90, Decimal("2.00")),
        (4, "removed", None, None),
        (9, "changed", 0, Decimal("0.12")),
    }
    want = replay.replay_daily(txns, new, lookup, run, run)
    assert normalized(feature_table.read_features(spark, table).collect()) == normalized(want.collect())
    assert corrections.restate_account_corrections(txns, new, new, lookup, table, run, run).isEmpty()


def test_rule_effects(spark):
    txns, accounts, lookup = golden.frames(spark)
    effects = {(r.rule, r.feature): (r.accounts_changed, r.total_change) for r in rule_effects.feature_rule_effects(txns, accounts, lookup).collect()}
    assert len(effects) == 18
    # Account 1 has a purchase credit of 20; account 8 a repeated posting under a repeated lookup row.
    assert effects["subtract_credits", "fwamtprch"] == (1, Decimal("-40.00"))
    assert effects["remove_copies", "fwamtprch"] == (1, Decimal("-30.00"))
    assert effects["remove_copies", "fwmccnumth"] == (1, Decimal("-3.00"))
    # Accounts 5, 10 and 11 were used before their opening period.
    assert effects["keep_first_date", "days_to_ftran"][0] == 3
    nothing = rule_effects.feature_rule_effects(txns.limit(0), accounts, lookup).collect()
    assert [(r.accounts_changed, r.total_change) for r in nothing] == [(0, Decimal("0.00"))] * 18


def test_extract_equal_to_the_tables_has_nothing_differing(spark):
    txns, accounts, lookup = golden.frames(spark)
    attached = prepare.attach_accounts(prepare.standardize(txns), accounts).where("account_id <> 3")
    text = attached.select(
        F.monotonically_increasing_id().alias("a"),
        *[(F.col(c).cast("string") if c in attached.columns else F.lit("qa")).alias(c) for c in schemas.EXTRACT_TEXT_COLUMNS],
    )
    history = golden.EXPECTED_HISTORY
    tables = [(a, *row) for a, row in golden.expected_rows(history).items()]
    warehouse = spark.createDataFrame(tables, "account_id long, seventh_tran_date date, days_to_ftran long, fwamtprch decimal(18,2), fwpctprchcl decimal(18,2), fwmccnumth long, fwnumcash long, fwnumthigh long")
    found = {r.account_id: r for r in reconcile.qa_feature_check(text, warehouse, lookup).collect()}
    # Account 200 is not in the expected rows.
    assert set(found) == (set(history) - {3}) | {200}
    assert all(r.in_extract and r.differing == [] for r in found.values())
    assert not found[200].in_warehouse
    # Made up: an amount that can't be read costs account 1 its first posting, which moves its week.
    garbled = text.withColumn("transaction_amount", F.when(F.expr("account_id = '1' AND transaction_date = '2024-04-01'"), "12,50").otherwise(F.col("transaction_amount")))
    first = reconcile.qa_feature_check(garbled, warehouse, lookup).where("account_id = 1").first()
    assert first.differing == ["days_to_ftran", "fwamtprch", "fwmccnumth", "fwnumthigh", "fwpctprchcl", "seventh_tran_date"]
