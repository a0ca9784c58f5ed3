import pytest
from pyspark.sql import functions as F

from lyricstar.operators import (
    append_unseen,
    apply_changes,
    assign_surrogate_keys,
    check_foreign_key,
    check_primary_key,
    latest_version,
    table_changes,
    upsert,
    upsert_sources,
    validity_intervals,
)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_append_unseen_keeps_repeats_and_skips_seen(spark):
    hist = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("a", 1), ("c", 3), ("c", 3), ("a", 2)], "k string, v int")
    out = append_unseen(batch, hist, ["k", "v"])
    assert rows(out, "k", "v") == [("a", 2), ("c", 3), ("c", 3)]


def test_latest_version_picks_newest_then_smallest_tie(spark):
    df = spark.createDataFrame(
        [("t", 1, "z"), ("t", 2, "b"), ("t", 2, "a"), ("u", 1, "q")], "k string, batch_id long, name string"
    )
    out = latest_version(df, ["k"], ["batch_id"], ["name"])
    assert rows(out, "k", "batch_id", "name") == [("t", 2, "a"), ("u", 1, "q")]


def test_validity_intervals_share_equal_starts(spark):
    df = spark.createDataFrame(
        [(1, "a", 10), (2, "a", 10), (3, "a", 20), (4, "b", 5)], "id int, k string, t long"
    )
    out = validity_intervals(df, ["k"], "t")
    assert rows(out, "id", "valid_from", "valid_to", "is_current") == [
        (1, 10, 20, False), (2, 10, 20, False), (3, 20, None, True), (4, 5, None, True)
    ]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    once = upsert(target, source, ["k"])
    twice = upsert(once, source, ["k"])
    assert rows(once, "k", "v") == [(1, "a"), (2, "B"), (3, "c")] == rows(twice, "k", "v")


def test_strict_upsert_fails_on_a_repeated_source_key(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    assert rows(upsert(target, source, ["k"], strict=True), "k", "v") == [(1, "a"), (2, "B"), (3, "c")]
    with pytest.raises(Exception, match="repeated source key"):
        upsert(target, source.unionByName(source), ["k"], strict=True).collect()


def test_table_changes_applied_to_old_gives_new(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", 1.0), (3, "c", 2.0)], "k int, v string, x double")
    new = spark.createDataFrame([(1, "a", None), (2, "B", 1.0), (4, "d", None)], "k int, v string, x double")
    ch = table_changes(old, new, ["k"])
    got = rows(ch, "k", "_action", "_is_update")
    assert got == [(2, "DELETE", True), (2, "INSERT", True), (3, "DELETE", False), (4, "INSERT", False)]
    applied = apply_changes(old, ch, ["k"]).join(
        ch.where("_action = 'DELETE' and not _is_update").select("k"), "k", "left_anti"
    )
    assert rows(applied, "k", "v", "x") == rows(new, "k", "v", "x")


def test_key_checks(spark):
    t = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    assert rows(check_primary_key(t, ["k"]), "k", "n") == [(1, 2)]
    child = spark.createDataFrame([(10, 1), (11, 5), (12, None)], "id int, k int")
    assert rows(check_foreign_key(child, t, ["k"], ["k"]), "id") == [(11,)]


def test_surrogate_keys_unique_dense_and_above_start(spark):
    codes = spark.range(0, 1000).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("code"))
    ids = assign_surrogate_keys(codes, "code", "id", 41, num_partitions=7)
    got = [r.id for r in ids.collect()]
    assert sorted(got) == list(range(42, 1042))
    again = {r.code: r.id for r in assign_surrogate_keys(codes, "code", "id", 41, num_partitions=7).collect()}
    assert again == {r.code: r.id for r in ids.collect()}


def test_validity_intervals_with_a_hot_key_split_over_partitions(spark):
    hot = [(i, "hot", (i // 2) * 10) for i in range(400)]
    cold = [(1000 + i, f"k{i}", 7) for i in range(30)]
    df = spark.createDataFrame(hot + cold, "id int, k string, t long")
    out = {r.id: (r.valid_to, r.is_current) for r in validity_intervals(df, ["k"], "t", num_partitions=9).collect()}
    for i, _, t in hot:
        last = t == 1990
        assert out[i] == ((None, True) if last else (t + 10, False))
    assert all(out[i] == (None, True) for i, _, _ in cold)


def test_a_source_with_repeated_keys_is_refused_whole(spark):
    def rows(*r):
        return spark.createDataFrame(r, "k long, v string")

    table, refused = upsert_sources(
        rows((1, "a"), (2, "b")), {"x": rows((2, "x"), (3, "x")), "y": rows((1, "y"), (4, "y"), (4, "y")), "z": rows((3, "z"))}, ["k"]
    )
    assert sorted(map(tuple, table.collect())) == [(1, "a"), (2, "x"), (3, "z")]
    assert {name: [tuple(r) for r in found.collect()] for name, found in refused.items()} == {"y": [(4, 2)]}
