from __future__ import annotations

import base64
import datetime as dt
import uuid
from decimal import Decimal

import pytest
from oracle_compare import normalized
from pyspark.sql import functions as F

from firstweek import schemas
from firstweek.functions import crypto
from firstweek.functions.columns import parse_date_text
from firstweek.sources import  landing

# Made up for the tests: keys that protect nothing.
KEY = b"not-a-real-key!!"


def test_parse_date_text(spark):
    texts = [" 2024-01-05", "2024-01-05 00:00:00", "", None, "05/01/2024", "2024-02-30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date_text(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None]


def test_decrypt_known_answer(spark):
    # AES-128 example vector: key 00..0f, plaintext 00112233445566778899aabbccddeeff
    key = bytes(range(16))
    cipher = base64.b64encode(bytes.fromhex("69c4e0d86a7b0430d8cdb78070b4c55a")).decode()
    df = spark.createDataFrame([(cipher,)], "v string")
    plain = df.select(crypto.decrypt_bytes(F.col("v"), key).alias("p")).collect()[0].p
    assert bytes(plain).hex() == "00112233445566778899aabbccddeeff"


def test_decrypt_round_trip(spark):
    names = ["Customer#000000001", "  padded  ", "", "exactly16bytes!!", "ünïcödé name", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id bigint, value string")
    enc = df.withColumn("value", crypto.encrypt_value(F.col("value"), KEY))
    lengths = [len(base64.b64decode(r.value)) for r in enc.collect() if r.value is not None]
    assert all(n % 16 == 0 for n in lengths)
    out = crypto.decrypt_columns(enc, ["value"], KEY).orderBy("id").collect()
    assert [r.value for r in out] == [n.strip() if n is not None else None for n in names]


def test_damaged_values_do_not_stop_others(spark):
    good = spark.createDataFrame([("one",), (None,)], "value string").select(crypto.encrypt_value(F.col("value"), KEY).alias("value"))
    # made up: no base64, a part of a block, and a block that this key turns into no text
    bad = spark.createDataFrame([("!!",), ("abcd",), ("AAAAAAAAAAAAAAAAAAAAAA==",)], "value string")
    both = good.unionByName(bad)
    assert [r[0] for r in crypto.decrypt_columns(both, ["value"], KEY).collect()] == ["one", None, None, None, None]
    assert [tuple(r) for r in crypto.damaged_values(both, ["value"], KEY).collect()] == [("value", 3)]


def test_decrypt_rejects_bad_key_length():
    with pytest.raises(ValueError):
        crypto.decrypt_value(F.col("v"), b"short")


def _derby():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_landing_takes_each_file_once(spark, scratch):
    import golden

    txns, _, _ = golden.frames(spark)
    source, table, ck = f"{scratch}/in", f"{scratch}/landed", f"{scratch}/ck"
    first = txns.where("account_id < 5")
    first.write.parquet(f"{source}/day1")
    landing.land_files(spark, source, table, ck)
    landing.land_files(spark, source, table, ck)
    assert normalized(landing.read_landed(spark, table).collect()) == normalized(first.collect())
    txns.where("account_id >= 5").write.parquet(f"{source}/day2")
    landing.land_files(spark, source, table, ck)
    assert normalized(landing.read_landed(spark, table).collect()) == normalized(txns.collect())


def test_compacted_table_keeps_rows_and_known_files(spark, scratch):
    import golden

    txns, _, _ = golden.frames(spark)
    txns = txns.unionByName(txns.limit(3)).unionByName(txns.limit(2).withColumn("transaction_date", F.lit(None).cast("date")))
    source, table, ck = f"{scratch}/in", f"{scratch}/landed", f"{scratch}/ck"
    for k in range(4):
        txns.where(F.pmod(F.xxhash64("transaction_id", "account_id"), F.lit(4)) == k).repartition(2).write.parquet(f"{source}/{k}")
    landing.land_files(spark, source, table, ck, max_files_per_batch=3)
    want = normalized(txns.collect())
    assert normalized(landing.read_landed(spark, table).collect()) == want
    dates = {r[0]: r[1] for r in txns.groupBy("transaction_date").count().collect()}
    for max_rows in (2, 2, 1000):
        landing.compact(spark, table, max_rows)
        assert normalized(landing.read_landed(spark, table).collect()) == want
        files = {r[0]: (r[1], r[2]) for r in landing.files_by_date(spark, table).collect()}
        assert files == {d: (n, -(-n // max_rows)) for d, n in dates.items()}
    landing.land_files(spark, source, table, ck)  # files landed before the merge stay known
    assert normalized(landing.read_landed(spark, table).collect()) == want
    txns.limit(5).write.parquet(f"{source}/new")
    landing.land_files(spark, source, table, ck)
    assert landing.read_landed(spark, table).count() == sum(want.values()) + 5
    assert landing.unused_folders(spark, table)


def test_coerce_dates_named_columns_only(spark):
    from firstweek.operators.prepare import coerce_dates, date_like_columns

    df = spark.createDataFrame([(" 2024-01-05", "u1", "x")], "transaction_date string, updated_by string, other string")
    assert date_like_columns(df) == ["transaction_date", "updated_by"]
    out = coerce_dates(df, ["transaction_date"]).collect()[0]
    assert (out.transaction_date, out.updated_by, out.other) == (dt.date(2024, 1, 5), "u1", "x")
