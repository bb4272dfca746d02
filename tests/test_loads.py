"""Load modes: append, replace, insert-if-absent and upsert on stored tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from playmart.operators.events import first_per_key
from playmart.sinks.tables import CatalogTable


def _table(spark, parts=()):
    return CatalogTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t", parts)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_append_doubles_on_rerun(spark):
    t = _table(spark)
    batch = spark.createDataFrame([Row(k=1, v="a"), Row(k=2, v="b")])
    t.append(batch)
    t.append(batch)
    assert t.read().count() == 4


def test_append_is_positional(spark):
    t = _table(spark)
    t.append(spark.createDataFrame([Row(k=1, v="a")]))
    t.append(spark.createDataFrame([Row(x=2, y="b")]))
    assert _rows(t.read()) == [(1, "a"), (2, "b")]


def test_overwrite_replaces(spark):
    t = _table(spark)
    t.overwrite(spark.createDataFrame([Row(k=1, v="a")]))
    t.overwrite(spark.createDataFrame([Row(k=2, v="b")]))
    t.overwrite(spark.createDataFrame([Row(k=2, v="b")]))
    assert _rows(t.read()) == [(2, "b")]


def test_insert_ignore_first_write_wins_and_is_idempotent(spark):
    t = _table(spark)
    first = spark.createDataFrame([Row(k=1, o=2, v="late"), Row(k=1, o=1, v="early"), Row(k=2, o=1, v="b")])
    t.insert_ignore(first, ["k"], ["o"])
    assert _rows(t.read()) == [(1, 1, "early"), (2, 1, "b")]
    second = spark.createDataFrame([Row(k=1, o=0, v="newer"), Row(k=3, o=1, v="c")])
    inserted = t.insert_ignore(second, ["k"], ["o"])
    assert _rows(inserted) == [(3, 1, "c")]
    t.insert_ignore(second, ["k"], ["o"])
    t.insert_ignore(first, ["k"], ["o"])
    assert _rows(t.read()) == [(1, 1, "early"), (2, 1, "b"), (3, 1, "c")]


def test_upsert_latest_is_order_independent(spark):
    a = spark.createDataFrame([Row(k=1, o=1, v="free"), Row(k=2, o=5, v="paid")])
    b = spark.createDataFrame([Row(k=1, o=3, v="paid"), Row(k=2, o=4, v="free")])
    results = []
    for batches in ([a, b], [b, a], [a, b, b, a]):
        t = _table(spark)
        for batch in batches:
            t.upsert(batch, ["k"], ["o"], keep="latest")
        results.append(_rows(t.read()))
    assert results[0] == results[1] == results[2] == [(1, 3, "paid"), (2, 5, "paid")]


def test_upsert_incoming_replaces(spark):
    t = _table(spark)
    t.upsert(spark.createDataFrame([Row(k=1, o=9, v="old")]), ["k"], ["o"])
    t.upsert(spark.createDataFrame([Row(k=1, o=1, v="new"), Row(k=1, o=2, v="newest")]), ["k"], ["o"])
    assert _rows(t.read()) == [(1, 2, "newest")]


def test_insert_ignore_with_partition_pruning(spark):
    t = _table(spark, ["m"])
    t.insert_ignore(spark.createDataFrame([Row(k="a", m=1), Row(k="b", m=2)]), ["k"], ["m"])
    t.insert_ignore(spark.createDataFrame([Row(k="a", m=1), Row(k="c", m=1)]), ["k"], ["m"], F.col("m") == 1)
    assert sorted(r.k for r in t.read().collect()) == ["a", "b", "c"]


def test_failed_writes_leave_nothing_behind(spark):
    t = _table(spark)
    t.overwrite(spark.createDataFrame([Row(k=1, v="a")]))
    broken = spark.range(2, 6, 1, 4).select("id", F.when(F.col("id") == 5, F.raise_error(F.lit("stopped"))).otherwise("b").alias("v"))
    for load in (t.append, t.overwrite, lambda rows: t.upsert(rows.withColumnRenamed("id", "k"), ["k"], ["v"])):
        with pytest.raises(Exception, match="stopped"):
            load(broken)
        assert _rows(t.read()) == [(1, "a")]
    t.append(spark.createDataFrame([Row(k=2, v="b")]))
    assert _rows(t.read()) == [(1, "a"), (2, "b")]


def test_many_appends_are_read_in_one_scan(spark):
    t = CatalogTable(spark, _table(spark).root, ["m"])
    for i in range(20):
        t.append(spark.createDataFrame([Row(k=i, m=i % 2)]).coalesce(1))
    rows = t.read()
    assert sorted(r.k for r in rows.collect()) == list(range(20))
    assert "Union" not in rows._jdf.queryExecution().toString()


def test_a_reader_keeps_the_rows_it_began_with_while_a_table_is_replaced(spark):
    t = _table(spark)
    t.overwrite(spark.createDataFrame([Row(k=1, v="a")]))
    before = t.read()
    t.overwrite(before.selectExpr("k + 1 AS k", "v"))
    assert _rows(before) == [(1, "a")] and _rows(t.read()) == [(2, "a")]


def test_stored_rows_are_not_shuffled_by_keyed_loads(spark):
    t = CatalogTable(spark, _table(spark).root, buckets=5)
    t.insert_ignore(spark.range(1000).selectExpr("id AS k", "id % 7 AS o"), ["k"], ["o"])
    files = [f.rpartition("_")[2].partition(".")[0] for f in t.read().inputFiles()]
    assert sorted(files) == [f"{i:05}" for i in range(5)]  # one file per bucket
    t = CatalogTable(spark, t.root, buckets=3)  # opened by a smaller cluster
    incoming = t._to_buckets(spark.range(900, 1100).selectExpr("id AS k", "-1L AS o"), ["k"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        upsert = t._merged(incoming, ["k"], ["o"], "incoming")
        insert = incoming.join(t.read().select("k"), ["k"], "left_anti")
        for merged in (upsert, insert):
            plan = merged._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange") == 1, plan  # the incoming rows
        t.upsert(incoming, ["k"], ["o"])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert t.read().count() == 1100 and t.read().where("o = -1").count() == 200
    assert len(t.read().inputFiles()) == 5


def test_stored_keys_stay_in_their_buckets_whatever_the_shuffle_partitions(spark):
    t = CatalogTable(spark, _table(spark).root, buckets=3)
    t.append(spark.range(1000).selectExpr("id AS k", "id % 7 AS o"), ["k"])
    rows = first_per_key(spark.range(900, 1100).selectExpr("id AS k", "-1L AS o"), ["k"], ["o"], ["o"])
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        new = t._unknown(t._to_buckets(rows, ["k"]), ["k"])
        plan = new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan, plan  # the incoming rows
    assert sorted(r.k for r in new.collect()) == list(range(1000, 1100))


def test_rows_without_their_key_are_left_out_of_keyed_loads(spark):
    rows = spark.createDataFrame([(None, 1), (1, 1)], "k int, o int")
    for load in ("insert_ignore", "upsert"):
        t = _table(spark)
        for _ in range(2):
            getattr(t, load)(rows, ["k"], ["o"])
        assert _rows(t.read()) == [(1, 1)]


def test_a_table_without_rows_keeps_its_schema(spark):
    t = _table(spark)
    t.overwrite(spark.createDataFrame([], "k int, v string"))
    assert t.read().columns == ["k", "v"] and t.read().count() == 0


def test_append_keeps_the_table_column_order_with_inner_partition_columns(spark):
    t = CatalogTable(spark, _table(spark).root, ["month"])
    t.append(spark.createDataFrame([Row(a=1, month=5, b="x")]))
    t.append(spark.createDataFrame([Row(p=2, q=6, r="y")]))
    assert t.read().columns == ["a", "month", "b"]
    assert _rows(t.read()) == [(1, 5, "x"), (2, 6, "y")]
