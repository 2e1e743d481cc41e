"""The current row per key and per-stamp versions against a brute-force model."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from depotline.operators.current import current_rows, current_values, versions_per_stamp
from depotline.operators.merge import merge_upsert

SCHEMA = "k long, _source_file string, a string, b long, _ingest_timestamp timestamp"
BASE = datetime(2024, 1, 1)

rows_strategy = st.lists(st.tuples(
    st.integers(0, 4), st.sampled_from(["f1", "f2", "f3"]),
    st.one_of(st.none(), st.sampled_from(["x", "y", "Y", ""])), st.one_of(st.none(), st.integers(-2, 2)),
    st.integers(0, 3)), min_size=0, max_size=30)


def _key(row):
    k, src, a, b, ts = row
    return (ts, src, (a is not None, a), (b is not None, b))


def _brute(rows, per_stamp=False):
    best = {}
    for row in rows:
        group = (row[0], row[4]) if per_stamp else row[0]
        if group not in best or _key(row) > _key(best[group]):
            best[group] = row
    return sorted(best.values(), key=repr)


def _frame(spark, rows, parts):
    data = [(k, src, a, b, BASE + timedelta(hours=ts)) for k, src, a, b, ts in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(parts)


def _back(rows):
    return sorted(((r.k, r._source_file, r.a, r.b, int((r._ingest_timestamp - BASE).total_seconds() // 3600))
                   for r in rows), key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_current_rows_match_brute_force(spark, rows, parts):
    df = _frame(spark, rows, parts)
    assert _back(current_rows(df, "k").collect()) == _brute(rows)
    assert _back(versions_per_stamp(df, "k").collect()) == _brute(rows, per_stamp=True)
    for column, place in (("a", 2), ("b", 3)):
        found = sorted((tuple(row) for row in current_values(df, "k", [column]).collect()), key=repr)
        assert found == sorted(((row[0], row[place]) for row in _brute(rows)), key=repr)


def test_values_of_current_rows_leave_other_columns_out_of_the_shuffle(spark):
    rows = [(1, "f1", "x", None, 0), (1, "f1", "x", 1, 0), (1, "f1", None, 1, 0), (2, "f1", "y", 5, 0)]
    found = current_values(_frame(spark, rows, 2), "k", ["b"])
    # Only the last column tells which row of key 1 is greatest.
    assert sorted(tuple(row) for row in found.collect()) == [(1, 1), (2, 5)]
    wide = spark.range(9).selectExpr("id k", "'f' _source_file", "uuid() address", "id b", "timestamp'2024-01-01' _ingest_timestamp")
    plan = current_values(wide, "k", ["b"])._jdf.queryExecution().optimizedPlan().toString()
    first = plan.split("Aggregate [k#")[1]
    assert "struct(_ingest_timestamp" in first and "address, address#" not in first


def test_exact_copies_change_nothing(spark):
    rows = [(1, "f1", "x", 1, 0), (1, "f1", "x", 1, 0), (1, "f2", None, 2, 0)]
    assert _back(current_rows(_frame(spark, rows, 2), "k").collect()) == [(1, "f2", None, 2, 0)]


def test_merge_is_idempotent_and_overwrites(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k long, v string, n long")
    source = spark.createDataFrame([(2, None, 21), (3, "c", 30)], "k long, v string, n long")
    once = merge_upsert(target, source, "k")
    twice = merge_upsert(once, source, "k")
    expected = [(1, "a", 10), (2, None, 21), (3, "c", 30)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected
