"""Loads and comparisons planned as for tables that are too large to be sent to every executor.

The rows are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from lyricstar.operators import assign_surrogate_keys, upsert
from lyricstar.plans.history_views import pending_rows
from lyricstar.plans.runner import run_batch, withdraw_batch
from lyricstar.plans.stages import prepare_feed
from lyricstar.plans.storage import Warehouse

from test_golden_batches import GENRES_1, GENRES_2, LYRICS_1, LYRICS_2, SONGS_1, SONGS_2, WORDS_1, WORDS_2, batch, fact_rows


@pytest.fixture
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_withdrawal_without_broadcast(spark, scratch, no_broadcast):
    wh = Warehouse(spark, f"{scratch}/all")
    run_batch(wh, batch(spark, 1, SONGS_1, GENRES_1, WORDS_1, LYRICS_1))
    run_batch(wh, batch(spark, 2, SONGS_2, GENRES_2, WORDS_2, LYRICS_2))
    run_batch(wh, batch(spark, 3, SONGS_2, GENRES_2, WORDS_2, LYRICS_2))
    without = withdraw_batch(wh, 2, [batch(spark, 3, SONGS_2, GENRES_2, WORDS_2, LYRICS_2)], f"{scratch}/without")
    assert fact_rows(without, 3) == fact_rows(wh, 3)


def test_well_compressed_rows_are_not_broadcast(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.range(1_000_000).select(
        F.expr("id div 1000").alias("song_id"), F.expr("pmod(hash(id), 1000000)").cast("bigint").alias("word_id"), F.lit(1).cast("bigint").alias("count")
    )
    changes = wh.write_batch(rows, "t_lyrics_changes", 1)
    plan = upsert(changes, changes, ["song_id", "word_id"])._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_lyrics_are_joined_once_for_both_tables(spark, scratch, monkeypatch):
    plans, write = {}, Warehouse.write_batch

    def seen(wh, df, table, batch_id):
        plans[table, batch_id] = df._jdf.queryExecution().executedPlan().toString()
        return write(wh, df, table, batch_id)

    monkeypatch.setattr(Warehouse, "write_batch", seen)
    run_batch(Warehouse(spark, scratch), batch(spark, 1, SONGS_1, GENRES_1, WORDS_1, LYRICS_1))
    assert all("InMemoryTableScan" in plans[table, 1] for table in ("t_lyric_orphans", "t_lyrics_changes"))


@pytest.fixture
def plans(monkeypatch):
    """Plans of the tables that a batch writes, by table and batch."""
    found, write = {}, Warehouse.write_batch

    def seen(wh, df, table, batch_id):
        found[table, batch_id] = df._jdf.queryExecution().executedPlan().toString()
        return write(wh, df, table, batch_id)

    monkeypatch.setattr(Warehouse, "write_batch", seen)
    return found


def test_new_rows_are_looked_up_once(spark, scratch, plans):
    """Lyrics, songs and the names of entities are joined to known ids once, whatever is made of them."""
    run_batch(Warehouse(spark, scratch), batch(spark, 1, SONGS_1, GENRES_1, WORDS_1, LYRICS_1))
    tables = ["t_lyric_orphans", *[f"t_{name}_changes" for name in ("lyrics", "songs", "artists", "genres", "words")]]
    assert [t for t in tables if "InMemoryTableScan" not in plans[t, 1]] == []


def test_codes_left_by_a_join_all_get_an_id(spark, no_broadcast):
    """The join has dealt out its rows by code already, and Spark merges small partitions of it."""
    delivered = spark.range(60_000).select(F.concat(F.lit("a track of the test "), "id").alias("code"), F.sha2(F.col("id").cast("string"), 512).alias("title"))
    known = delivered.where("code like '%7'")
    fresh = delivered.join(known.select("code"), "code", "left_anti")
    ids = assign_surrogate_keys(fresh.select("code"), "code", "id", 10)
    assert sorted(r.id for r in fresh.join(ids, "code").collect()) == list(range(11, 54_011))


def test_pending_rows_do_not_join_the_feed_to_itself(spark):
    feed = [(1, "a", "Pop"), (1, "a", "Pop"), (2, "a", "Pop"), (2, "b", "Pop"), (3, "b", None)]
    found = pending_rows(spark.createDataFrame(feed, "batch_id long, track_id string, genre string"), "genres")
    assert sorted(map(tuple, found.collect())) == [(1, 2, 0), (2, 1, 0), (3, 0, 1)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2  # the counts to the batches


def test_java_compiles_the_staging_of_lyrics(spark):
    """Java runs methods of more than 8,000 bytes without compiling them, which takes several times as long."""
    feed = spark.createDataFrame([("TR1", "love", "2")], "track_id string, word string, count string")
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    for rows in prepare_feed(feed, "lyrics"):
        stages = debug.codegenStringSeq(rows._jdf.queryExecution().executedPlan())
        assert max(stages.apply(k)._3().maxMethodCodeSize() for k in range(stages.size())) < 8_000


def test_merged_rows_are_counted_while_they_are_written(spark, scratch):
    wh = Warehouse(spark, scratch)

    def merge(rows, b):
        changes = wh.write_batch(spark.createDataFrame(rows, "song_id long, word_id long, count long"), "t_lyrics_changes", b)
        return wh.merge_batch(changes, "t_lyrics", ["song_id", "word_id"], b)

    wh.open_batch = 1
    assert merge([(1, 1, 4), (1, 2, 1), (2, 1, 7)], 1) == (3, 0)
    wh.open_batch = None
    wh.write_batch(wh.empty("load_log"), "load_log", 1)
    wh.open_batch = 2
    assert merge([(1, 1, 6), (1, 2, 1), (3, 1, 2)], 2) == (1, 1)  # one row is as it was
    assert sorted(map(tuple, wh.snapshot("t_lyrics", 2).collect())) == [(1, 1, 6), (1, 2, 1), (2, 1, 7), (3, 1, 2)]
