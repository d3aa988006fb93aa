"""Hand-built edge cases for functions and operators."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from starloom.functions import date_key, from_day_offset, from_epoch_millis, hash_key, weekday
from starloom.operators import aggregates, clean, joins, normalize, olap, quality, ranking, setops
from starloom.operators.windows import running_sum_range, running_sum_rows


def test_weekday_conventions_on_a_sunday(spark):
    df = spark.createDataFrame([Row(d=dt.date(2018, 11, 4))])
    row = df.select(*[weekday("d", s).alias(s) for s in ("name", "sunday1", "sunday0", "iso")]).first()
    assert tuple(row) == ("Sunday", 1, 0, 7)


def test_epoch_and_day_offset(spark):
    df = spark.createDataFrame([Row(ms=1541105830796, days=20545.0)])
    row = df.select(
        from_epoch_millis("ms").alias("t"), from_epoch_millis("ms", whole_seconds=True).alias("s"),
        from_day_offset("days").alias("d"), date_key(F.lit("2018-02-04").cast("date")).alias("k"),
    ).first()
    assert row.t == dt.datetime(2018, 11, 1, 20, 57, 10, 796000)
    assert row.s == dt.datetime(2018, 11, 1, 20, 57, 10)
    assert row.d == dt.date(2016, 4, 1) and row.k == 20180204


def test_hash_key_separates_parts(spark):
    df = spark.createDataFrame([Row(a="1", b="23"), Row(a="12", b="3")])
    with_sep = {r[0] for r in df.select(hash_key("a", "b")).collect()}
    without = {r[0] for r in df.select(hash_key("a", "b", sep=None)).collect()}
    assert len(with_sep) == 2 and len(without) == 1


def test_range_and_row_frames_with_tied_markers(spark):
    df = spark.createDataFrame([Row(u="a", ts=5, m=1, i=1), Row(u="a", ts=5, m=1, i=2)])
    rng = running_sum_range(df, ["u"], "ts", F.col("m"), "n")
    assert sorted(r.n for r in rng.collect()) == [2, 2]
    rows = running_sum_rows(df, ["u"], "ts", [F.col("i")], F.col("m"), "n")
    assert sorted((r.i, r.n) for r in rows.collect()) == [(1, 1), (2, 2)]


def test_row_frame_across_buckets_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    data = [Row(u=rnd.choice(["a", "b", None]), ts=rnd.randrange(0, 60), i=n, m=rnd.randrange(0, 2))
            for n in range(300)]
    df = spark.createDataFrame(data, "u string, ts long, i long, m int")
    got = {r.i: r.n for r in running_sum_rows(df, ["u"], "ts", [F.col("i")], F.col("m"), "n",
                                              bucket_width=7).collect()}
    for r in data:
        # Newest first, ties by ascending i: rows at or before r in that order.
        want = sum(o.m for o in data if o.u == r.u and (o.ts > r.ts or (o.ts == r.ts and o.i <= r.i)))
        assert got[r.i] == want


def test_lookup_first_and_join_kinds(spark):
    plays = spark.createDataFrame([Row(song="s", artist="a"), Row(song="x", artist="a")])
    dim = spark.createDataFrame([Row(title="s", name="a", song_id="S2"), Row(title="s", name="a", song_id="S1")])
    hit = joins.lookup_first(
        plays, dim, [(plays["song"], "title"), (plays["artist"], "name")], ["song_id"], ["song_id"]
    )
    assert sorted((r.song, r.song_id) for r in hit.collect()) == [("s", "S1"), ("x", None)]
    inner = plays.join(dim, (plays.song == dim.title) & (plays.artist == dim.name))
    left = plays.join(dim, (plays.song == dim.title) & (plays.artist == dim.name), "left")
    assert (inner.count(), left.count()) == (2, 3)


def test_unmatched_forms_agree(spark):
    a = spark.createDataFrame([Row(k=i) for i in (1, 2, 3)])
    b = spark.createDataFrame([Row(k=i) for i in (2, 3, 4, 5)])
    u3 = setops.except_distinct(b, a)
    j8 = joins.right_unmatched(a, b, "k")
    j10 = b.join(a, "k", "left_anti")
    assert {r.k for r in u3.collect()} == {r.k for r in j8.collect()} == {r.k for r in j10.collect()} == {4, 5}


def test_null_foreign_key(spark):
    fact = spark.createDataFrame([Row(fk=1), Row(fk=None), Row(fk=9)], "fk int")
    dim = spark.createDataFrame([Row(k=1)])
    kept = joins.semi_join_all(fact, [("fk", dim, F.col("k"))])
    assert [r.fk for r in kept.collect()] == [1]
    strict = quality.check_foreign_keys(fact, [("r", "fk", dim, F.col("k"))]).first()
    lenient = quality.check_foreign_keys(fact, [("r", "fk", dim, F.col("k"))], nulls_ok=True).first()
    assert (strict.orphan_keys, strict.orphan_rows, strict.passed) == (2, 2, False)
    assert (lenient.orphan_rows, lenient.passed) == (1, False)


def test_composite_key_constraint_fails_on_repeats(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/lineitem.parquet")
    report = {r.check_name: r for r in quality.check_constraints(
        lines, key=["l_orderkey", "l_linenumber"], not_null=["l_orderkey"]).collect()}
    assert not report["duplicate_l_orderkey_l_linenumber"].passed
    assert report["null_l_orderkey"].passed


def test_has_rows_fails_on_empty(spark):
    full = spark.createDataFrame([Row(a=1)])
    report = quality.check_has_rows({"full": full, "empty": full.limit(0)})
    assert {r.table_name: r.passed for r in report.collect()} == {"full": True, "empty": False}
    import pytest

    with pytest.raises(quality.QualityCheckFailed):
        quality.raise_on_failure(report)


def test_real_null_dimension_is_not_a_subtotal(spark):
    df = spark.createDataFrame([Row(a=None, b="x", v=1), Row(a="p", b="x", v=2)], "a string, b string, v int")
    out = olap.cube(df, ["a", "b"], [F.sum("v").alias("s")])
    real_null = out.where(F.col("a").isNull() & (F.col("grouping_id") == 0)).collect()
    subtotal = out.where(F.col("a").isNull() & (F.col("grouping_id") == 2)).collect()
    assert [r.s for r in real_null] == [1] and [r.s for r in subtotal] == [3]


def test_empty_cube_is_empty(spark):
    df = spark.createDataFrame([], "a string, v int")
    assert olap.cube(df, ["a"], [F.sum("v")]).count() == 0


def test_top_k_and_ties(spark):
    df = spark.createDataFrame([Row(g="a", n=3), Row(g="b", n=3), Row(g="c", n=1)])
    assert [r.g for r in ranking.top_k(df, [F.col("n").desc(), F.col("g")], 1).collect()] == ["a"]
    assert sorted(r.g for r in ranking.top_with_ties(df, "n").collect()) == ["a", "b"]


def test_share_of_total_zero_and_rounding(spark):
    df = spark.createDataFrame([Row(p=1, t=8), Row(p=1, t=0), Row(p=57, t=200)])
    got = [r.s for r in df.select(aggregates.share_of_total(F.col("p"), F.col("t")).alias("s")).collect()]
    assert [str(x) if x is not None else None for x in got] == ["0.13", None, "0.29"]


def test_cleaning_and_normal_forms(spark):
    df = spark.createDataFrame([Row(a="", b=1), Row(a=None, b=2), Row(a="x", b=None)], "a string, b int")
    assert clean.drop_missing(df, ["a"]).count() == 1
    assert clean.fill_missing(df, {"b": 0}).where("b = 0").count() == 1
    albums = spark.createDataFrame(
        [Row(album_id=1, songs=["s1", "s2"]), Row(album_id=2, songs=["s3", "s4", "s5"])]
    )
    flat = normalize.to_first_normal_form(albums, ["album_id"], "songs", "pos", "song")
    assert flat.count() == 5
    back = normalize.from_first_normal_form(flat, ["album_id"], "pos", "song", "songs")
    assert back.exceptAll(albums).count() == 0
    wide = spark.createDataFrame([Row(o=1, p=10, name="x"), Row(o=2, p=10, name="x"), Row(o=3, p=11, name="y")])
    entity, rest = normalize.split_entity(wide, "p", ["name"])
    assert entity.count() == 2
    restored = normalize.join_back(rest, entity, "p").select(wide.columns)
    assert quality.reconcile(restored, wide, "restored", "input").count() == 0
    dim = normalize.extract_dimension(wide.union(spark.createDataFrame([Row(o=4, p=None, name="z")], wide.schema)),
                                      "p", ["name"])
    assert dim.count() == 2


def test_union_by_name_pads(spark):
    a = spark.createDataFrame([Row(x=1, y="a")])
    b = spark.createDataFrame([Row(y="b")])
    out = setops.union_by_name([a, b])
    assert sorted((r.y, r.x) for r in out.collect()) == [("a", 1), ("b", None)]
    assert out.where(F.col("x").isNull()).count() == 1


def test_reconcile_counts_surplus_copies(spark):
    a = spark.createDataFrame([Row(x=1, y=None), Row(x=1, y=None), Row(x=2, y="b")], "x int, y string")
    b = spark.createDataFrame([Row(x=1, y=None), Row(x=3, y="c")], "x int, y string")
    got = sorted((r.side, r.x) for r in quality.reconcile(a, b, "a", "b").collect())
    assert got == [("a", 1), ("a", 2), ("b", 3)]
    assert quality.reconcile(a, a, "a", "b").count() == 0


def test_range_frame_across_buckets_matches_brute_force(spark):
    import random

    rnd = random.Random(11)
    data = [Row(u=rnd.choice(["a", "b", "", None]), ts=rnd.randrange(0, 40), m=rnd.randrange(0, 3))
            for _ in range(300)]
    df = spark.createDataFrame(data, "u string, ts long, m int")
    out = running_sum_range(df, ["u"], "ts", F.col("m"), "n", bucket_width=5).collect()
    assert len(out) == len(data)
    for r in out:
        assert r.n == sum(o.m for o in data if o.u == r.u and o.ts >= r.ts)


def test_dimension_in_two_roles(spark):
    nations = spark.createDataFrame([Row(nk=1, name="A"), Row(nk=2, name="B")])
    fact = spark.createDataFrame([Row(c=1, s=2), Row(c=2, s=None), Row(c=3, s=1)], "c int, s int")
    out = joins.join_roles(fact, nations, [("c", "nk", "cust_", "inner"), ("s", "nk", "supp_", "left")])
    got = sorted((r.c, r.cust_name, r.supp_name) for r in out.collect())
    assert got == [(1, "A", "B"), (2, "B", None)]


def test_pivot_rejects_values_without_a_column(spark):
    df = spark.createDataFrame([("x", "a", 1), ("x", "b", 2), ("y", None, 3)], "k string, g string, n long")
    got = aggregates.pivot_sum(df, ["k"], "g", ["a", "b"], "n").collect()
    assert sorted(map(tuple, got)) == [("x", 1, 2), ("y", 0, 0)]
    with pytest.raises(Exception, match="without a column: b"):
        aggregates.pivot_sum(df, ["k"], "g", ["a"], "n").collect()
