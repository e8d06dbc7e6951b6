"""Ingest rules on small made-up dumps and lookups."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from verdictlab.functions.text import Lexicon
from verdictlab.operators import ingest
from verdictlab.operators.cleaning import CleaningRules
from verdictlab.operators.labels import LabelSet
from verdictlab.plans import clean, extract
from verdictlab.sources import schemas, sinks

LABELS = LabelSet(("NOT THE A-HOLE", "ASSHOLE", "NO A-HOLES HERE", "EVERYONE SUCKS"), (0, 1, 2, 3), ("NTA", "YTA", "NAH", "ESH"))
T0 = dt.datetime(2022, 1, 1)


def _subs(spark, rows):
    """rows: (sub_id, forum, created_utc, score, selftext, minutes after T0)."""
    data = [(s, f, "u", c, T0 + dt.timedelta(minutes=m), sc, 0, txt) for s, f, c, sc, txt, m in rows]
    return spark.createDataFrame(data, schemas.SUBMISSIONS)


def _info(spark, rows):
    """rows: (sub_id, status, children or None, minutes after T0); children: list of (title, flair)."""
    data = []
    for sid, status, children, m in rows:
        payload = None if children is None else {
            "children": [{"kind": "t3", "data": {"name": f"t3_{sid}", "title": t, "link_flair_text": fl, "over_18": False}} for t, fl in children]
        }
        data.append((f"t3_{sid}", T0 + dt.timedelta(minutes=m), status, payload))
    return spark.createDataFrame(data, schemas.POST_INFO)


def test_first_capture_and_latest_successful_lookup(spark):
    subs = _subs(spark, [("a", "WasIWrong", 100, 50, "first", 1), ("a", "WasIWrong", 100, 90, "[removed]", 5),
                         ("b", "wasiwrong", 200, 11, None, 2)])
    info = _info(spark, [("a", 200, [("T", None)], 1), ("a", 200, [("T", "Everyone Sucks")], 9),
                         ("a", 503, [("T", "Asshole")], 20), ("b", 200, [(None, "Not the A-hole")], 3)])
    firsts = ingest.first_captures(subs)
    rows = {r["sub_id"]: r for r in firsts.collect()}
    assert rows["a"]["selftext"] == "first" and rows["a"]["score"] == 50
    posts = ingest.project_posts(ingest.normalize_labels(ingest.join_post_info(firsts, ingest.latest_lookups(info)), LABELS))
    got = {r["post_id"]: r for r in posts.collect()}
    assert got["a"]["label"] == "EVERYONE SUCKS"
    assert got["b"]["label"] == "NOT THE A-HOLE" and got["b"]["content"] == "" and got["b"]["header"] is None


def test_filters_and_rejects(spark):
    subs = _subs(spark, [("s10", "wasiwrong", 100, 10, "x", 0), ("s11", "wasiwrong", 100, 11, "x", 0),
                         ("sn", "wasiwrong", 100, None, "x", 0), ("o", "other", 100, 99, "x", 0),
                         ("e", "wasiwrong", 50, 99, "x", 0), ("s", "wasiwrong", 60, 99, "x", 0),
                         ("nl", "wasiwrong", 55, 99, "x", 0), ("nc", "wasiwrong", 55, 99, "x", 0),
                         ("nf", "wasiwrong", 55, 99, "x", 0), ("uf", "wasiwrong", 55, 99, "x", 0),
                         ("ok", "wasiwrong", 55, 99, "x", 0)])
    info = _info(spark, [("nl", 500, [("T", "Asshole")], 0), ("nc", 200, [], 0), ("nf", 200, [("T", None)], 0),
                         ("uf", 200, [("T", "Asshole ")], 0), ("ok", 200, [("T", "asshole")], 0),
                         ("e", 200, [("T", "Asshole")], 0)])
    kept = {r["sub_id"] for r in ingest.filter_submissions(subs).collect()}
    assert "s11" in kept and "s10" not in kept and "sn" not in kept and "o" not in kept
    timed = {r["sub_id"] for r in ingest.filter_time_range(subs, start_epoch=60, end_epoch=50).collect()}
    assert "e" in timed and "s" not in timed
    rejects = {r["sub_id"]: r["reason"] for r in ingest.ingest_rejects(subs, info, LABELS, start_epoch=60, end_epoch=50).collect()}
    assert rejects == {"s10": "score", "sn": "score", "o": "forum", "s": "time", "s11": "time",
                       "nl": "no_lookup", "nc": "no_child", "nf": "no_flair", "uf": "unknown_flair"}


def test_quota_harvest_takes_the_fewest_pages(spark, scratch_dir):
    labels = LabelSet(("A", "B"), (0, 1), ("A", "B"))
    flairs = ["a", "a", None, "b", "a", "b", "a"]
    subs = _subs(spark, [(f"p{i}", "wasiwrong", 1000 - i, 50, "t", 0) for i in range(len(flairs))])
    info = _info(spark, [(f"p{i}", 200, [("T", fl)], 0) for i, fl in enumerate(flairs)])
    lines = []
    out = extract.extract_posts(subs, info, labels, store_path=f"{scratch_dir}/store", quota=1, page_size=3, report=lines.append)
    assert sorted(r["post_id"] for r in out.collect()) == ["p0", "p1", "p3", "p4", "p5"]
    assert lines == ["page 1: A 2, B 0", "page 2: A 3, B 2"]
    assert sinks.read_store(spark, f"{scratch_dir}/store").count() == 5
    none = extract.extract_posts(subs, info, labels, quota=0, page_size=3, report=None)
    assert none.count() == 0
    everything = extract.extract_posts(subs, info, labels, quota=9, page_size=3, report=None)
    assert everything.count() == 6


@pytest.mark.parametrize("quota", [1, 2, 3, 5, 40])
def test_horizon_keeps_every_page_of_the_harvest(spark, quota):
    labels = LabelSet(("A", "B"), (0, 1), ("A", "B"))
    draw = random.Random(quota)
    times = [(f"p{i:03}", draw.randrange(0, 12) * 43_200, draw.choice(["A", "A", "B", None])) for i in range(60)]
    cands = spark.createDataFrame(times, "sub_id string, created_utc long, label string").cache()
    newest = sorted(times, key=lambda t: (-t[1], t[0]))
    full = next((n for n in range(7, 67, 7) if all(sum(t[2] == x for t in newest[:n]) >= quota for x in "AB")), None)
    horizon = ingest.harvest_horizon(cands, labels, quota, page_size=7)
    if full is None:
        assert horizon is None
    elif horizon is not None:
        assert horizon <= newest[:full][-1][1] and horizon >= newest[:full][-1][1] - 2 * 86_400


def test_append_twice_and_merge_twice(spark, scratch_dir):
    batch = spark.createDataFrame([("p1", "ASSHOLE", "h", "c", 1), ("p2", "ASSHOLE", None, "", 2)], schemas.POSTS)
    path = f"{scratch_dir}/store"
    assert sinks.append_posts(batch, path)
    assert sinks.append_posts(batch, path)
    assert not sinks.append_posts(batch.limit(0), path)
    assert sinks.read_store(spark, path).count() == 4
    assert sinks.read_store(spark, path).select("_id.oid").distinct().count() == 4
    table = f"posts_{uuid.uuid4().hex}"
    before = sinks.replace_table(sinks.read_store(spark, path), table)
    merged = sinks.merge_posts(batch, table)
    first = sorted(map(tuple, merged.select("_id.oid", "post_id", "inserted_at").collect()))
    assert merged.count() == 2
    again = sinks.merge_posts(batch, table)
    assert sorted(map(tuple, again.select("_id.oid", "post_id", "inserted_at").collect())) == first
    changed = batch.where("post_id = 'p1'").withColumn("label", F.lit("EVERYONE SUCKS")).union(batch.where("post_id = 'p2'").withColumn("post_id", F.lit("p3")))
    sinks.merge_posts(changed, table)
    assert {r["post_id"]: r["label"] for r in spark.table(table).collect()} == {"p1": "EVERYONE SUCKS", "p2": "ASSHOLE", "p3": "ASSHOLE"}
    # Readers of the table as it was still get its rows.
    assert before.count() == 4


def test_cleaning_twice_replaces_the_table(spark):
    table = f"cleaned_{uuid.uuid4().hex}"
    schema = "oid string, post_id string, label string, header string, content string, created_at long"
    rules = CleaningRules(["the"], Lexicon({}, ["dog"]))
    for posts in ([("1", "a", "x", "the dogs", None, 5), ("2", "a", "x", "cats", "", 5)], [("2", "a", "x", "cats", "the dogs run", 6)]):
        clean.clean(spark.createDataFrame(posts, schema), rules, table)
    assert [tuple(r) for r in spark.table(table).collect()] == [("2", "a", "x", "cats", "dog run", 6)]


def test_an_ordinary_table_is_not_replaced(spark, scratch_dir):
    table = f"ordinary_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {table} (n int) USING parquet LOCATION '{scratch_dir}/ordinary'")
    with pytest.raises(ValueError, match="ordinary table"):
        sinks.replace_table(spark.range(3), table)
    assert spark.table(table).columns == ["n"]


def test_quota_status_zero_fills(spark):
    posts = spark.createDataFrame([("ASSHOLE",)] * 3, "label string")
    rows = {r["label"]: r for r in ingest.quota_status(posts, LABELS, 3).collect()}
    assert rows["ASSHOLE"]["n"] == 3 and rows["ASSHOLE"]["met"]
    assert rows["EVERYONE SUCKS"]["n"] == 0 and not rows["EVERYONE SUCKS"]["met"]
    assert not any(r["all_met"] for r in rows.values())


def test_json_page_dumps_round_trip(spark, scratch_dir):
    import json

    from verdictlab.sources import dumps

    records = [
        {"sub_id": "a1", "forum": "WasIWrong", "author": "u", "created_utc": 20, "retrieved_at": "2022-01-01T00:00:00Z",
         "score": 12, "num_comments": 1, "selftext": "x"},
        {"sub_id": "a2", "forum": "wasiwrong", "created_utc": 10, "retrieved_at": "2022-01-01T00:00:01Z", "score": None},
    ]
    # made-up pages for the test: one page with two records, one empty page
    with open(f"{scratch_dir}/pages.json", "w") as out:
        out.write(json.dumps({"data": records}) + "\n")
        out.write(json.dumps({"data": []}) + "\n")
    rows = {r["sub_id"]: r for r in dumps.scan_submission_pages(spark, f"{scratch_dir}/pages.json").collect()}
    assert sorted(rows) == ["a1", "a2"]
    assert rows["a2"]["author"] is None and rows["a2"]["selftext"] is None and rows["a1"]["score"] == 12


def test_unknown_label_fails_the_encoding(spark):
    ok = spark.createDataFrame([("ASSHOLE",), ("EVERYONE SUCKS",)], "label string")
    assert [r[0] for r in ok.select(LABELS.id_or_fail(ok["label"])).collect()] == [1, 3]
    bad = spark.createDataFrame([("ASSHOLE",), ("asshole",)], "label string")
    with pytest.raises(Exception, match="unknown verdict label"):
        bad.select(LABELS.id_or_fail(bad["label"])).collect()
