"""Each check kind passes on clean rows and reports the corrupted ones."""

from decimal import Decimal


from shoplake.operators import quality as q


def frame(spark):
    # Made-up rows for the test, with one corrupted value per rule.
    return spark.createDataFrame(
        [(1, "paid", Decimal("5.00"), 2), (2, "Paid", Decimal("-1.00"), 0), (2, None, None, 3), (None, "x", None, 1)],
        "id bigint, status string, total decimal(12,2), qty int")


def test_generic_kinds(spark):
    df = frame(spark)
    assert [(r.id, r.occurrences) for r in q.check_unique(df, "id").collect()] == [(2, 2)]
    assert q.check_not_null(df, "total").count() == 2
    assert sorted((r.status, r.occurrences) for r in q.check_accepted_values(df, "status", ["paid"]).collect()) == [
        ("Paid", 1), ("x", 1)]
    assert [r.id for r in q.check_between(df, "total", lo=0).collect()] == [2]
    assert [r.qty for r in q.check_between(df, "qty", lo=1, hi=2, strictly=True).collect()] == [2, 0, 3, 1]
    parent = spark.createDataFrame([(1,), (None,)], "id bigint")
    assert [r.id for r in q.check_relationships(df, "id", parent, "id").collect()] == [2, 2]


def test_run_checks_counts_match_direct_checks(spark):
    df = frame(spark)
    checks = [q.Check("t", "id", "unique"), q.Check("t", "total", "not_null"),
              q.Check("t", "status", "accepted_values", values=("paid",)), q.Check("t", "total", "between", lo=0),
              q.Check("t", "id", "relationships", to="p", field="id")]
    parent = spark.createDataFrame([(1,)], "id bigint")
    report = {r.check_name: (r.failures, r.status) for r in q.run_checks(spark, {"t": df, "p": parent}, {},
                                                                          checks).collect()}
    assert report == {"unique_t_id": (1, "fail"), "not_null_t_total": (2, "fail"),
                      "accepted_values_t_status": (2, "fail"), "between_t_total": (1, "fail"),
                      "relationships_t_id__p_id": (2, "fail")}
    clean = spark.createDataFrame([(1, "paid", Decimal("1.00"), 1)], df.schema)
    report = q.run_checks(spark, {"t": clean, "p": parent}, {}, checks).collect()
    assert {r.status for r in report} == {"pass"}


def test_declared_checks_cover_every_layer():
    assert len(q.DECLARED_CHECKS) == 136
    assert len({c.name for c in q.DECLARED_CHECKS}) == 136
    kinds = {}
    for c in q.DECLARED_CHECKS:
        kinds[c.kind] = kinds.get(c.kind, 0) + 1
    assert kinds == {"unique": 30, "not_null": 69, "relationships": 14, "accepted_values": 7, "between": 16}


def test_freshness_status(spark):
    import datetime as dt

    t = spark.createDataFrame([(dt.datetime(2025, 7, 1, 23),)], "_ingested_at timestamp_ntz")
    old = spark.createDataFrame([(dt.datetime(2025, 6, 30),)], "_ingested_at timestamp_ntz")
    new = spark.createDataFrame([(dt.datetime(2025, 7, 4),)], "_ingested_at timestamp_ntz")
    got = {r.table_name: (r.age_hours, r.status) for r in
           q.check_freshness({"a": t, "b": old, "c": new}, dt.datetime(2025, 7, 3)).collect()}
    assert got == {"a": (25.0, "warn"), "b": (72.0, "error"), "c": (-24.0, "pass")}


def test_unique_keys_are_dealt_into_parts_of_bounded_size(spark):
    from shoplake.operators.dedup import in_parts

    parts = {n: in_parts(spark.range(n), ["id"], rows=100).rdd.glom().map(len).collect() for n in (1, 1000, 4000)}
    assert [len(p) for p in parts.values()] == [2, 10, 40] and [sum(p) for p in parts.values()] == [1, 1000, 4000]
    assert max(parts[4000]) < 200


def test_rows_without_parent_are_picked_without_moving_them(spark):
    # Made-up rows for the test: two lack their parent, one has no reference.
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 3), ("e", None)], "name string, parent_id bigint")
    models = {"t": rows, "p": spark.createDataFrame([(1,), (2,), (None,)], "id bigint")}
    check = q.Check("t", "parent_id", "relationships", to="p", field="id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lost = q.failing_rows(check, models, 2)
        assert lost.columns == rows.columns
        assert sorted(map(tuple, lost.collect())) == sorted(map(tuple, q.failing_rows(check, models).collect())) == [
            ("c", 3), ("d", 3)]
        assert "BroadcastHashJoin [parent_id" in lost._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
