"""Linked accounts on made-up contact details, and the copy without personal data."""

from __future__ import annotations

import hashlib
import hmac

from churnscope import jobs
from churnscope.operators.accounts import linked_accounts
from churnscope.plans.sharing import LEFT_OUT, TOKENS
from churnscope.schemas import SCHEMAS
from churnscope.sources.tables import read_tables


def test_long_chains_and_shared_numbers_form_groups(spark):
    jobs.checkpoint_root(spark)
    chain = [(f"C{i:04}", f" User{i // 2}@made.up\n" if i % 2 else f"user{i // 2}@MADE.up") for i in range(60)]
    customers = spark.createDataFrame([*chain, *((f"D{i:04}", None) for i in range(3000)), ("E1", ""), ("E2", "")],
                                      "customer_id string, email string")
    links = [(f"C{i:04}", f"07{i // 2 + i % 2:09}" if i % 2 else f"+44 7{i // 2:09}") for i in range(60)]
    phones = spark.createDataFrame(
        [*links, *((f"D{i:04}", "07 999") for i in range(3000)), ("gone", "07 5"), ("E1", "075"), ("E2", None), ("E2", " ")],
        "customer_id string, phone_number string")
    found = {r["customer_id"]: (r["account_group_id"], r["group_size"]) for r in linked_accounts(customers, phones).collect()}
    assert len(found) == 3062
    assert {found[c] for c, _ in chain} == {("C0000", 60)}
    assert {found[f"D{i:04}"] for i in range(3000)} == {("D0000", 3000)}
    assert found["E1"] == ("E1", 1) and found["E2"] == ("E2", 1)
    assert linked_accounts(customers.limit(0), phones).count() == 0


def test_extract_joins_but_names_nobody(spark, odd_dir, tmp_path):
    profile = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in jobs.shareable_extract(
        spark, odd_dir, str(tmp_path), "made-up secret").collect()}
    raw, copy = read_tables(spark, odd_dir), {}
    for name, table in raw.items():
        rows, columns = table.collect(), table.columns
        copy[name] = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        shared = copy[name].collect()
        assert copy[name].columns == ["birth_year" if c == "date_of_birth" else c for c in columns if c not in LEFT_OUT]
        for c in columns:
            values = [r[c] for r in rows]
            if c in TOKENS:
                token = {v: v and hmac.new(b"made-up secret", v.encode(), hashlib.sha256).hexdigest() for v in values}
                assert sorted(map(str, (token[v] for v in values))) == sorted(str(r[c]) for r in shared)
            if c not in LEFT_OUT and c != "date_of_birth":
                known = {v for v in values if v is not None}
                assert profile[name, c] == (len(rows), values.count(None), len(known)), (name, c)
    secrets = {str(r[c]) for name, t in raw.items() for r in t.collect() for c in t.columns if c in (*TOKENS, *LEFT_OUT) and r[c]}
    told = {str(v) for t in copy.values() for r in t.collect() for v in r}
    assert not secrets & told
    assert copy["subscriptions"].join(copy["customers"], "customer_id").count() == raw.subscriptions.join(
        raw.customers, "customer_id").count()


def test_extract_stores_tokens_at_half_their_length(spark, tmp_path):
    # Made-up phones: tokens of 64 digits for their ids, and one owner for all.
    for name, schema in SCHEMAS.items():
        rows = [(f"P{i}", "C1", None, None) for i in range(20000)] if name == "phone_number" else []
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/raw/{name}.parquet")
    profile = jobs.shareable_extract(spark, f"{tmp_path}/raw", f"{tmp_path}/copy").where("table_name = 'phone_number'").collect()
    assert {r["column_name"]: r["distinct_values"] for r in profile} == {"phone_id": 20000, "customer_id": 1, "activation_date": 0}
    assert sum(f.stat().st_size for f in (tmp_path / "copy" / "phone_number.parquet").glob("*.parquet")) < 20000 * 40
