"""Whole-run properties: crash and rerun, streaming with a restart, plan shapes."""

import os

import pytest

from lyricstar import streaming
from lyricstar.plans import analytics as A
from lyricstar.plans.runner import BatchInterrupted, run_batch
from lyricstar.plans.storage import Warehouse

from test_golden_batches import (
    GENRES_1, GENRES_2, LYRICS_1, LYRICS_2, LYRICS_5, SONGS_1, SONGS_2, WORDS_1, WORDS_2, batch,
)


def inputs(spark):
    return {
        1: batch(spark, 1, SONGS_1, GENRES_1, WORDS_1, LYRICS_1),
        2: batch(spark, 2, SONGS_2, GENRES_2, WORDS_2, LYRICS_2),
        3: batch(spark, 3, SONGS_2, GENRES_2, WORDS_2, LYRICS_5),
    }


def state(wh, b):
    fact = sorted(tuple(r) for r in A.fact_with_codes(wh, b).collect())
    ids = sorted((r.song_id, r.song_code) for r in wh.snapshot("t_songs", b).collect())
    hist = wh.history("stg_lyrics").count()
    return fact, ids, hist


@pytest.fixture(scope="module")
def uninterrupted(spark, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("plain")))
    for b, inp in inputs(spark).items():
        run_batch(wh, inp)
    return wh


def test_rerun_after_crash_equals_uninterrupted(spark, uninterrupted, scratch):
    wh = Warehouse(spark, scratch)
    batches = inputs(spark)
    run_batch(wh, batches[1])
    with pytest.raises(BatchInterrupted):
        run_batch(wh, batches[2], stop_after="normalize")
    assert not wh.is_finished(2)
    run_batch(wh, batches[2])
    run_batch(wh, batches[3])
    assert state(wh, 3) == state(uninterrupted, 3)


def test_rerun_with_other_input_leaves_nothing_of_the_first_attempt(spark, uninterrupted, scratch):
    wh = Warehouse(spark, scratch)
    batches = inputs(spark)
    run_batch(wh, batches[1])
    songs, lyrics = [*SONGS_2, ("TR9", "Gone", "Ninth")], [*LYRICS_2, ("TR9", "gone", "9")]
    with pytest.raises(BatchInterrupted):
        run_batch(wh, batch(spark, 2, songs, GENRES_2, [*WORDS_2, ("gone", "gone")], lyrics), stop_after="normalize")
    run_batch(wh, batch(spark, 2, SONGS_1, GENRES_1, WORDS_1, LYRICS_1))  # nothing new, so no stage has work
    for table in ("t_songs", "t_words", "t_lyrics", "dim_words", "fct_lyrics_word_counts"):
        assert sorted(wh.snapshot(table, 2).collect()) == sorted(wh.snapshot(table, 1).collect())
    assert wh.history("stg_words", after=1).isEmpty() and wh.snapshot("t_words_changes", 2).isEmpty()
    run_batch(wh, batch(spark, 3, SONGS_2, GENRES_2, WORDS_2, LYRICS_2))
    assert state(wh, 3)[0] == state(uninterrupted, 2)[0]


def test_stream_with_restart_equals_batches(spark, uninterrupted, scratch):
    batches = inputs(spark)
    markers, checkpoint, root = (os.path.join(scratch, d) for d in ("markers", "checkpoint", "wh"))
    os.makedirs(markers)

    def land(b):
        with open(os.path.join(markers, f"batch-{b:06d}.json"), "w") as fh:
            fh.write('{"batch_id": %d}\n' % b)

    land(1)
    land(2)
    wh = streaming.streaming_refresh(spark, markers, checkpoint, root, batches.__getitem__)
    assert wh.finished_batches() == [1, 2]
    land(3)
    wh = streaming.streaming_refresh(spark, markers, checkpoint, root, batches.__getitem__)
    assert wh.finished_batches() == [1, 2, 3]
    assert run_batch(wh, batches[2]) == "already_applied"
    assert state(wh, 3) == state(uninterrupted, 3)


def test_dashboard_plans_have_no_cartesian_product_or_python(spark, uninterrupted):
    resolved = A.resolved_fact_view(A.fact_with_codes(uninterrupted, 3))
    for df in (
        A.top_words(A.word_totals(resolved), A.entity_codes(uninterrupted, "t_words", 3)),
        A.avg_occurrence_zero_filled(resolved, ["friend", "enemi"]),
        A.word_totals(resolved, ["genre_code"]),
        A.star_join(uninterrupted, 3),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan
