"""Corpus operators against plain recomputation on small rows that the tests make up."""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from verdictlab.llm import exact_dedup, hilbert_search, line_templates, mixing, packing, personal_data, shingle_join, suffix_tree, token_counts, toxicity

WORDS = ["the", "of", "reed", "stone", "river", "Über", "naïve", "12.5", "can't", "lamp,", "(kite)", "moss", "oak", "fern", "tide", "salt"]
ODD = [None, "", "   ", "\n\n", "x", "é" * 70, "word " * 3000, "tab\tand  space", "tab and space"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    made = [" ".join(draw.choices(WORDS, k=draw.randint(4, 80))) for _ in range(60)]
    near = [t + " tail" for t in made[:8]]
    return ODD + made + near + made[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A repeated row, a null key, and a column named like a result.
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(10, texts[10], "x"), (None, "lone text", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3).cache()


def test_exact_duplicates(docs):
    rows = docs.collect()
    plain = lambda t: re.sub(r"[ \t-\r]+", " ", t or "")
    groups = {}
    for r in rows:
        groups.setdefault(plain(r.text), []).append(r.doc_id)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_digest[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min((i for i in ids if i is not None), default=None), len(ids))
    assert sum(r.kept for r in found) == len(groups)


def test_shingle_join(docs):
    def shingles(text):
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()

    rows = [(r.doc_id, shingles(r.text)) for r in docs.where("doc_id is not null").collect()]
    label = {i: i for i, _ in rows}
    for _ in rows:
        for a, s in rows:
            for b, t in rows:
                if s and t and 100 * len(s & t) >= 85 * len(s | t):
                    label[a] = label[b] = min(label[a], label[b])
    for r in shingle_join.similar_documents(docs, 4, 85).where("doc_id is not null").collect():
        assert (r.n_shingles, r.component_id) == (len(dict(rows)[r.doc_id]), label[r.doc_id])


def test_shingles_of_large_batches_are_handed_on_in_parts():
    """A task holds the shingles of few texts at once, and a named group takes few bytes."""
    rows = 2500
    texts = pa.array([" ".join(f"w{i * j % 997}" for j in range(1, 40)) for i in range(rows)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(rows)), texts, pa.array(range(rows))], ["key", "text", "text_hash"])
    ranks = np.zeros(1 << shingle_join.SLOT_BITS, np.uint8)
    described = list(shingle_join._describe(4, 85, ranks)([batch]))
    assert [b.num_rows for b in described] == [1000, 1000, 500]
    assert [b.num_rows for b in shingle_join._points(4)([batch])] == [1000, 1000, 500]
    names = [shingle_join.named_groups(s, 85, ranks) for s in shingle_join.shingle_sets(texts, 4)]
    assert sum(len(x) for b in described for x in b.column(4).to_pylist()) == 5 * sum(map(len, names))
    packed = (pa.RecordBatch.from_arrays([b.column(4), b.column(0)], ["named", "shingle_set"]) for b in described)
    found = [(g, i) for b in shingle_join._unpacked(packed) for g, i in zip(b.column(0).to_pylist(), b.column(1).to_pylist())]
    assert len(found) == len(set(found))
    shared = {}
    for g, i in found:
        shared.setdefault(g, set()).add(i)
    expected = {}
    for i, groups in enumerate(names):
        for g in groups.tolist():
            expected.setdefault(g, set()).add(i)
    assert sorted(map(sorted, shared.values())) == sorted(map(sorted, expected.values()))


def test_groups_keep_every_possible_link(monkeypatch):
    """Groups cut anywhere by batches, and larger than a leaf, hold together all sets that may be linked."""
    monkeypatch.setattr(shingle_join, "LEAF", 12)
    draw = np.random.default_rng(4)
    sizes = [1, 2, 2, 3, 5, 9, 12, 13, 40, 2]
    base = draw.integers(0, 9, (4, shingle_join.GROUPS))
    counts = [base[draw.integers(0, 4)] + (draw.random(shingle_join.GROUPS) < 0.2) for _ in range(sum(sizes))]
    groups = np.repeat(np.arange(len(sizes)), sizes)
    columns = [pa.array(groups), pa.array(range(len(groups))), pa.array([int(c.sum()) for c in counts]), pa.array([c.astype(np.uint8).tobytes() for c in counts])]
    whole = pa.RecordBatch.from_arrays(columns, ["group", "shingle_set", "n", "counts"])
    for step in (1, 7, 100):
        head = {i: i for i in range(len(groups))}
        for links in shingle_join._tree_links(85)(whole.slice(i, step) for i in range(0, len(groups), step)):
            for a, b in zip(links.column(0).to_pylist(), links.column(1).to_pylist()):
                head = {i: head[b] if h == head[a] else h for i, h in head.items()}
        for a in range(len(groups)):
            for b in np.flatnonzero(groups == groups[a]):
                shared = np.minimum(counts[a], counts[b]).sum()
                if 100 * shared >= 85 * (counts[a].sum() + counts[b].sum() - shared):
                    assert head[a] == head[b]
        assert len({head[i] for i in np.flatnonzero(groups == 6)}) > 1


def test_packing_is_a_round_trip(docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(file)
    packed = packing.pack_documents(docs, open(file, encoding="utf-8").read(), capacity=64).collect()
    wanted = []
    for r in docs.collect():
        ids = np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        wanted += [(r.doc_id or -1, i // 64, i, len(ids[i : i + 64]), zlib.crc32(ids[i : i + 64].tobytes())) for i in range(0, len(ids), 64)]
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == sorted(wanted)
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in packed) / 64 + 1


def test_personal_data_spans():
    # Invented addresses and numbers.
    text = "Mail a.b@mail.example.org, card 4111 1111 1111 1111 or 10.0.0.255; 10.0.0.256; call +1 (555) 555-0100. IBAN GB82 WEST 1234 5698 7654 32"
    plain = personal_data.plain_spans(text)
    assert [(k, text[a:b]) for k, a, b in plain] == [("email", "a.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    assert [(k, text[a:b]) for k, a, b in personal_data.added_spans(text, plain)] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    draw = random.Random(3)
    for _ in range(3000):
        odd = "".join(draw.choices("a.@-% 1", k=14))
        assert [s[1:] for s in personal_data._emails(odd)] == [m.span() for m in email.finditer(odd)]


def test_token_counts_match_every_split():
    vocabulary = token_counts.zipf_vocabulary(["▁a", "b", "ab", "▁", "a", "▁ab", "ba", "bab"])

    def best(word):
        if not word:
            return 0.0, 0
        options = [(vocabulary.pieces[word[:i]] + best(word[i:])[0], 1 + best(word[i:])[1]) for i in range(1, len(word) + 1) if word[:i] in vocabulary.pieces]
        return max(options, key=lambda x: x[0]) if options else (-1e9, 0)

    words = ["▁" + "".join(random.Random(i).choices("ab", k=i % 9)) for i in range(60)]
    for word, n in token_counts.count_pieces(words, vocabulary):
        assert n == best(word)[1]


@pytest.mark.parametrize("length", [1.0, 1e-7, 1e9])
def test_nearest_neighbours_are_exact(spark, length):
    numbers = np.random.default_rng(1).standard_normal((300, 8)).round(2)
    numbers[5] = numbers[6] = numbers[7]
    numbers[40:60] *= 1e-5
    numbers = numbers * length
    rows = [(i, v.tolist()) for i, v in enumerate(numbers)] + [(300, None), (301, [0.0] * 8), (302, [None] * 8), (303, [float("nan")] * 8)]
    found = hilbert_search.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(numbers[r.query_id] @ numbers[r.vec_id], rel=1e-9)
    for i in range(0, 300, 20):
        scores = (numbers * numbers[i]).sum(axis=1)
        assert got[i] == [j for j in np.lexsort((np.arange(300), -scores)) if j != i][:5]
    assert 300 not in got


def test_equal_vectors_are_split_over_tasks(spark, monkeypatch):
    scan = hilbert_search._scan_blocks

    def bounded(size, k):
        inner = scan(size, k)

        def check(asks, rows):
            assert len(rows) <= 50
            return inner(asks, rows)

        return check

    monkeypatch.setattr(hilbert_search, "ROWS_AT_ONCE", 50)
    monkeypatch.setattr(hilbert_search, "_scan_blocks", bounded)
    rows = [(i, [1.0, 0.0, 0.0] if i % 2 else [float(i), 1.0, 2.0]) for i in range(300)]
    found = hilbert_search.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 1, k=3)
    assert found.count() == 3


def test_recurring_lines_go_and_others_stay(spark):
    line = lambda i, k: " ".join(f"{w}{chr(97 + (i * 7 + k) % 26)}{chr(97 + i % 26)}" for w in ("ab", "cd", "ef", "gh", "ij", "kl"))
    rows = [(i, f"{line(i, 1)}\nPage {i} of this long report was printed by the old mill press\n{line(i, 2)}") for i in range(20)] + [(99, None), (98, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"_text": F.lit("own"), "_places": F.lit(7), "row": F.col("doc_id")})
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert all((r._text, r._places, r.row) == ("own", 7, r.doc_id) for r in got.values())
    assert all(got[i].text == f"{line(i, 1)}\n{line(i, 2)}" and got[i].dropped_lines == 1 for i in range(20))
    assert got[99].text is None and got[98].text == ""


def test_copies_and_blank_lines_do_not_shield_a_recurring_line(spark):
    draw = random.Random(3)
    line = lambda: " ".join(f"{draw.choice(WORDS[:5])}{''.join(draw.choices('abcdefgh', k=6))}" for _ in range(12))
    shared = "subscribe to our letter and never miss a story from the river again"
    copied = [line() for _ in range(6)]
    # Copies that differ by a word, each in another line.
    copies = ["\n".join([*(c.replace(" ", f" {'abcdefgh'[i % 8]} ", 1) if i % 6 == at else c for at, c in enumerate(copied)), shared]) for i in range(200)]
    others = ["\n\n".join([line(), line(), line(), shared]) for _ in range(20)]
    rows = list(enumerate(copies + others))
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(shared not in r.text and r.dropped_lines == 1 for r in got.values())


def test_raking_meets_every_share(spark):
    rows = [(i, "ab"[i % 7 == 0], "xyz"[i % 3], 10) for i in range(3000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, lang string, size int"), {"source": 0.0, "lang": 1.0}, F.col("size")).collect()
    weight = lambda test: sum(r.probability for r in mixed if test(r)) / sum(r.probability for r in mixed)
    assert abs(weight(lambda r: r.source == "b") - 0.5) < 0.01 and abs(weight(lambda r: r.lang == "x") - 1 / 3) < 0.01
    assert abs(sum(r.sampled for r in mixed) - sum(r.probability for r in mixed)) < 120


def test_a_rare_value_does_not_shrink_the_sample(spark):
    rows = [(i, "ab"[i % 7 == 0], "xyz"[i % 3], 1000) for i in range(3000)]
    chances = []
    for more in ([], [(3000, "a", "new", 10)]):
        docs = spark.createDataFrame(rows + more, "doc_id long, source string, lang string, size int")
        chances.append({r.doc_id: r.probability for r in mixing.mix(docs, {"source": 0.7, "lang": 0.7}, F.col("size")).collect()})
    assert chances[1].pop(3000) == pytest.approx(1)
    assert chances[1] == pytest.approx(chances[0], rel=0.01)
    assert sum(chances[0].values()) == pytest.approx(0.25 * 3000, rel=0.01)


def test_toxic_passages_are_found(spark):
    # "vlim" stands for an insult.
    draw = random.Random(2)
    made = [" ".join(draw.choices(WORDS, k=60)) for _ in range(400)]
    rows = [(f"{t} vlimer you vlim vlimest" if i % 5 == 0 else t, int(i % 5 == 0)) for i, t in enumerate(made)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    tests = spark.createDataFrame([("moss oak vlim fern vlimer",), ("moss oak fern",), (None,), ("",)], "text string")
    scores = [r.s for r in tests.coalesce(1).select(toxicity.toxicity(F.col("text"), model)["score"].alias("s")).collect()]
    assert scores[0] > 0.5 > max(scores[1:])


def test_toxicity_codes_few_texts_at_once():
    texts = pa.array(["a b c d " * 6_000] * 200)
    before = pa.total_allocated_bytes()
    scans = toxicity._Scanner(toxicity.ToxicityModel()).scan(texts)
    held = [pa.total_allocated_bytes() - before for _ in scans]
    assert len(held) == len(texts)
    assert max(held) < texts.nbytes


def test_segments_are_maximal_and_found_in_linear_time():
    scanner = toxicity._Scanner(toxicity.ToxicityModel(other=-0.5))

    def plain(scores, start, end):
        """The best segment of a stretch, then those on either side of it."""
        options = [(sum(scores[a:b]), a - b, a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
        best = max(options, default=(0, 0, 0, 0))
        if best[0] <= 0:
            return []
        return [*plain(scores, start, best[2]), (best[2], best[3], best[0]), *plain(scores, best[3], end)]

    draw = random.Random(6)
    for _ in range(300):
        # Uneven scores, so that no two segments tie.
        hits = {i: draw.uniform(0.1, 2) for i in range(14) if draw.random() < 0.4}
        found = scanner.segments(hits.items())
        wanted = plain([hits.get(i, -0.5) for i in range(14)], 0, 14)
        assert [s[:2] for s in found] == [s[:2] for s in wanted] and [s[2] for s in found] == pytest.approx([s[2] for s in wanted])
    started = time.process_time()
    assert len(scanner.segments((100 * i, 1.0) for i in range(200_000))) == 200_000
    assert time.process_time() - started < 10


def test_a_long_directory_of_numbers():
    # Invented numbers.
    text = "tel +1 555 0100 22, phone 555-010-2345; " * 20_000
    started = time.process_time()
    plain = personal_data.plain_spans(text)
    added = personal_data.added_spans(text, plain)
    assert time.process_time() - started < 20
    assert len(plain) == 20_000 and all(p[0] == "phone" for p in plain)
    some = personal_data.added_spans(text[:400], personal_data.plain_spans(text[:400]))
    assert len(added) == 2000 * len(some)


def test_suffix_tree_is_a_distribution_and_beats_spelling_at_random(docs):
    scored = {r.doc_id: r for r in suffix_tree.score_texts(docs.where("doc_id is not null"), F.col("doc_id") % 5 != 0).collect()}
    assert scored[0].n_tokens == 1 and all(r.score < 0 for r in scored.values())
    batch = pa.RecordBatch.from_arrays([pa.array(["aba", "ab", "b"]), pa.array([5, 3, 2])], ["word", "c"])
    counts = pa.Table.from_batches(suffix_tree._count_contexts(iter([batch]))).to_pandas()
    tree = suffix_tree.SpellingTree.grow(counts)
    some = [""] + [a + b + c for a in ("a", "b") for b in ("", "a", "b") for c in ("", "a", "b")]
    assert 0.3 < sum(10 ** tree.spell(sorted(set(some)))) <= 1
