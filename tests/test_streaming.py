"""The streaming ingest equals its batch form, across stops, restarts and interleavings."""

import datetime as dt
import time

import pandas as pd
import pytest

from verdictlab.operators.labels import LabelSet
from verdictlab.sources import schemas
from verdictlab.streaming import ingest as streaming

LABELS = LabelSet(("NOT THE A-HOLE", "ASSHOLE", "NO A-HOLES HERE", "EVERYONE SUCKS"), (0, 1, 2, 3), ("NTA", "YTA", "NAH", "ESH"))
T0 = dt.datetime(2022, 1, 1)


def _subs(spark, rows):
    data = [(s, "wasiwrong", "u", c, T0 + dt.timedelta(minutes=m), sc, 0, txt) for s, c, sc, txt, m in rows]
    return spark.createDataFrame(data, schemas.SUBMISSIONS)


def test_restart_neither_loses_nor_repeats(spark, scratch_dir):
    info = spark.createDataFrame(
        [(f"t3_{s}", T0, 200, {"children": [{"kind": "t3", "data": {"name": f"t3_{s}", "title": "T", "link_flair_text": "Asshole", "over_18": False}}]})
         for s in ("a", "b", "c", "d")],
        schemas.POST_INFO,
    )
    src = f"{scratch_dir}/source"
    # first page of records: a passes, b fails on score in its first capture
    _subs(spark, [("a", 100, 50, "first a", 1), ("b", 90, 5, "b", 2)]).coalesce(1).write.parquet(f"{src}/p1")
    sink, ckpt = f"{scratch_dir}/posts", f"{scratch_dir}/ckpt"
    q = streaming.start_ingest(spark, f"{src}/*", info, LABELS, sink, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    assert sorted(r["post_id"] for r in streaming.read_posts(spark, sink).collect()) == ["a"]
    # later records: recaptures of a and b add nothing; c and an old, late d are new
    _subs(spark, [("a", 100, 80, "[removed]", 10), ("b", 90, 99, "b", 11), ("c", 80, 30, None, 12),
                  ("d", 10, 30, "late", 13)]).coalesce(1).write.parquet(f"{src}/p2")
    q = streaming.start_ingest(spark, f"{src}/*", info, LABELS, sink, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    rows = {r["post_id"]: r for r in streaming.read_posts(spark, sink).collect()}
    assert sorted(rows) == ["a", "c", "d"]
    assert rows["a"]["content"] == "first a" and rows["c"]["content"] == ""
    counts_q = streaming.start_label_counts(
        spark, sink, LABELS, f"{scratch_dir}/counts", f"{scratch_dir}/ckpt2", quota_path=f"{scratch_dir}/quota", quota=2
    )
    counts_q.awaitTermination()
    assert [tuple(r) for r in streaming.read_counts(spark, f"{scratch_dir}/counts").collect()] == [("ASSHOLE", 3)]
    quota = {r["label"]: (r["n"], r["met"], r["all_met"]) for r in streaming.read_quota_status(spark, f"{scratch_dir}/quota").collect()}
    assert quota["ASSHOLE"] == (3, True, False) and quota["EVERYONE SUCKS"] == (0, False, False)


def _lookup(key, minute, flair, title="T", status=200):
    child = {"kind": "t3", "data": {"name": f"t3_{key}", "title": title, "link_flair_text": flair, "over_18": False}}
    return (f"t3_{key}", T0 + dt.timedelta(minutes=minute), status, {"children": [child]})


# Posts and lookups of a made-up forum, each in the order of its times.
CAPTURES = [
    [("early", 100, 50, "its verdict came first", 1), ("low", 90, 5, "too few votes at first", 2), ("waits", 80, 30, None, 3)],
    [("early", 100, 80, "[removed]", 10), ("low", 90, 99, "many votes later", 11), ("both", 70, 40, "same batch", 12), ("never", 60, 40, "no verdict", 13)],
    [("waits", 80, 31, "captured again", 20), ("both", 70, 41, "again", 21)],
]
LOOKUPS = [
    [_lookup("early", 0, "ASSHOLE"), _lookup("never", 1, "META"), _lookup("never", 2, "Asshole", status=500), _lookup("low", 3, "Asshole")],
    [_lookup("both", 4, None), _lookup("both", 5, "No A-holes here", title=None), _lookup("both", 6, "Asshole"), _lookup("early", 7, "Not the A-hole")],
    [_lookup("waits", 900, "Everyone Sucks"), _lookup("never", 901, "Asshole "), _lookup("both", 902, "Asshole")],
]


@pytest.mark.parametrize("order", ["pPpPpP", "PPPppp", "pppPPP", "ppPPpP"])
def test_posts_wait_for_late_verdicts(spark, scratch_dir, order):
    """Small letters let a file of submissions arrive, capitals one of lookups; the stream stops after every two."""
    files = {"p": iter(CAPTURES), "P": iter(LOOKUPS)}
    for folder, schema in (("subs", schemas.SUBMISSIONS), ("info", schemas.POST_INFO)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{folder}/0")
    for step, kind in enumerate(order, 1):
        rows = next(files[kind])
        arrived = _subs(spark, rows) if kind == "p" else spark.createDataFrame(rows, schemas.POST_INFO)
        arrived.coalesce(1).write.parquet(f"{scratch_dir}/{'subs' if kind == 'p' else 'info'}/{step}")
        time.sleep(0.02)
        if step % 2 == 0:
            streaming.start_late_verdicts(
                spark, f"{scratch_dir}/subs/*", f"{scratch_dir}/info/*", LABELS, f"{scratch_dir}/posts", f"{scratch_dir}/ckpt", max_files_per_trigger=1
            ).awaitTermination()
    found = sorted(tuple(r) for r in streaming.read_posts(spark, f"{scratch_dir}/posts").collect())
    assert found == [
        ("both", "NO A-HOLES HERE", None, "same batch", 70),
        ("early", "ASSHOLE", "T", "its verdict came first", 100),
        ("waits", "EVERYONE SUCKS", "T", "", 80),
    ]


def test_one_call_finds_the_first_captures_of_many_posts():
    """Posts of a bucket come in any order and in several parts, and those seen before add nothing."""

    class State:
        exists, get = True, (["old"],)

        def update(self, value):
            self.get = value

    def captures(*rows):
        frame = pd.DataFrame(rows, columns=["sub_id", "retrieved_at", "score"])
        return frame.assign(retrieved_at=pd.to_datetime(frame["retrieved_at"]), forum="f", created_utc=1, selftext="")

    state = State()
    parts = [captures(("a", "2024-01-03", 1), ("b", "2024-01-02", 2), ("old", "2024-01-01", 3)), captures(("a", "2024-01-01", 4), ("b", "2024-01-05", 5))]
    (found,) = streaming._first_captures((0,), iter(parts), state)
    assert dict(zip(found["sub_id"], found["score"])) == {"a": 4, "b": 2}
    assert sorted(state.get[0]) == ["a", "b", "old"]
    assert not list(streaming._first_captures((0,), iter(parts), state))


def test_one_call_matches_many_posts_with_their_verdicts():
    """Posts and verdicts of a bucket wait for each other, and the first of each counts."""

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def events(*rows):
        frame = pd.DataFrame(rows, columns=["post_id", "at", "is_post", "created_at", "content", "label", "header"])
        return frame.assign(at=pd.to_datetime(frame["at"]))

    state = State()
    start = events(
        ("a", "2024-01-02", True, 1, "later", None, None), ("a", "2024-01-01", True, 2, "first", None, None),
        ("b", "2024-01-01", False, None, None, "ASSHOLE", None), ("no", "2024-01-01", True, None, None, None, None),
    )
    assert not list(streaming._verdicts_and_posts((0,), iter([start]), state))
    then = events(
        ("a", "2024-01-03", False, None, None, "ASSHOLE", "T"), ("b", "2024-01-04", True, 3, "", None, None),
        ("b", "2024-01-03", False, None, None, "EVERYONE SUCKS", "U"), ("no", "2024-01-03", False, None, None, "ASSHOLE", "T"),
    )
    (found,) = streaming._verdicts_and_posts((0,), iter([then]), state)
    rows = {r.post_id: (r.label, r.header, r.content, r.created_at) for r in found.itertuples()}
    assert rows == {"a": ("ASSHOLE", "T", "first", 2), "b": ("ASSHOLE", None, "", 3)}
    assert sorted(state.get[0]) == ["a", "b", "no"] and not any(state.get[1:])
    assert not list(streaming._verdicts_and_posts((0,), iter([then]), state))
