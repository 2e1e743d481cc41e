"""API documents, null profiles, approximate figures and edit reports against
plain-Python computations over the same tables."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import duckdb
import pytest

from depotline.plans import audits, edits, exports, sales
from tests.duckdb_compare import duckdb_rows


def _py_value(value):
    if value is None or isinstance(value, (int, str)):
        return value
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
        return text + (f".{value.microsecond:06d}" if value.microsecond else "")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, Decimal):
        return str(value)
    return value


def test_json_documents_match_python_serializer(spark, sf001):
    typed = exports.serving_orders(spark, sf001)
    docs = {r.order_id: r.document for r in exports.order_documents(typed).collect()}
    rows = typed.collect()
    assert len(docs) == len(rows)
    for row in rows:
        expected = json.dumps({k: _py_value(v) for k, v in row.asDict().items()})
        assert docs[row.order_id] == expected


def test_json_documents_escape_and_nulls(spark):
    from depotline.functions.jsontext import json_document
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType, TimestampType
    # Made-up text with quotes, a tab, accents, a combining mark and an emoji.
    text = 'Café "x"\t\\ é \U0001F600'
    df = spark.createDataFrame([(text, None, dt.datetime(2024, 1, 2, 3, 4, 5, 120))],
                               "s string, n string, t timestamp")
    doc = df.select(json_document([("s", F.col("s"), StringType()), ("n", F.col("n"), StringType()),
                                   ("t", F.col("t"), TimestampType())])).first()[0]
    assert doc == json.dumps({"s": text, "n": None, "t": "2024-01-02 03:04:05.000120"})


def test_column_null_profile_matches_duckdb(spark, odd):
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.blanks)
           for r in audits.column_null_profile(spark, odd).collect()}
    con = duckdb.connect()
    for table in ("bronze_orders", "bronze_customers", "bronze_products", "bronze_warehouses"):
        path = f"{odd}/{table}.parquet"
        cols = con.execute(f"DESCRIBE SELECT * FROM read_parquet('{path}')").fetchall()
        for name, kind, *_ in cols:
            blank = (f"count(*) FILTER (WHERE regexp_full_match(\"{name}\", '[ \\t]*'))"
                     if kind == "VARCHAR" else "NULL")
            rows, nulls, blanks = con.execute(
                f"SELECT count(*), count(*) FILTER (WHERE \"{name}\" IS NULL), {blank} "
                f"FROM read_parquet('{path}')").fetchall()[0]
            assert got[(table, name)] == (rows, nulls, blanks), (table, name)


def test_approx_distinct_within_tolerance(spark, sf001):
    got = {r._ingest_run_date: (r.rows, r.distinct_customers)
           for r in sales.approx_distinct_customers_daily(spark, sf001).collect()}
    exact = duckdb_rows("SELECT _ingest_run_date, count(*), count(DISTINCT customer_id) FROM bronze_orders "
                        "GROUP BY 1", sf001)
    assert len(got) == len(exact)
    for day, rows, distinct in exact:
        assert got[day][0] == rows
        assert abs(got[day][1] - distinct) <= 0.05 * distinct


def test_quantiles_within_rank_tolerance(spark, sf001):
    row = sales.approx_order_value_quantiles(spark, sf001).first()
    values = sorted(float(r.total_value) for r in sales.normalize_money_columns(spark, sf001).collect())
    n = len(values)
    assert row.n == n
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo, hi = max(0, int((q - 0.01) * n) - 1), min(n - 1, int((q + 0.01) * n) + 1)
        assert values[lo] <= got <= values[hi]


def test_rejected_edits_are_reported(spark, sf001):
    rejected = {r.edit_id for r in edits.rejected_status_edits(spark, sf001).collect()}
    expected = {r[0] for r in duckdb_rows(
        "SELECT edit_id FROM status_edits WHERE NOT (json_valid(body) AND json_type(body) = 'OBJECT' "
        "AND list_contains(json_keys(body), 'status'))", sf001)}
    assert rejected == expected


@pytest.mark.parametrize("fixture", ["sf001", "odd"])
def test_identity_clusters_match_union_find(spark, request, fixture):
    tables = request.getfixturevalue(fixture)
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in audits.customer_identity_clusters(spark, tables).collect()}
    keyed = audits.current(spark, tables, "customers").select(
        "customer_id", audits.email_key(audits.F.col("email")).alias("e"),
        audits.phone_key(audits.F.col("phone")).alias("p")).collect()
    parent = {r.customer_id: r.customer_id for r in keyed}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in keyed:
        for key in (("e", r.e), ("p", r.p)):
            if key[1] is None:
                continue
            if key in owner:
                a, b = find(owner[key]), find(r.customer_id)
                parent[max(a, b)] = min(a, b)
            else:
                owner[key] = r.customer_id
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    expected = {cid: (min(members), len(members)) for members in groups.values() if len(members) > 1
                for cid in members}
    assert got == expected


def test_identity_clusters_follow_chains(spark):
    from depotline.operators.graph import connected_components
    # Made-up links: 1-2 share an email, 2-3 a phone, 4 alone, 5-6 share a phone.
    membership = spark.createDataFrame(
        [(1, "e:a"), (2, "e:a"), (2, "p:1"), (3, "p:1"), (4, "e:b"), (5, "p:2"), (6, "p:2")],
        "node long, key string")
    got = {r.node: r.component for r in connected_components(membership).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}
