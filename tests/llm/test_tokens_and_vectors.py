"""Encoding, alignment and whitening against the libraries and plain recomputation on made-up rows."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdictlab.llm import piece_encoding, token_alignment, whitening

# Words, runs of white space, the letter that stands for a space, and strings of control tokens.
PARTS = ["the", "ing", "er", " ", "  ", "▁", "\n", "\t", "é", "Ж", "漢字", "🙂", "<s>", "<0x41>", "\xa0", "　", "12", "<|endoftext|>", "'s", "é"]
ODD = [None, "", " ", " " * 40 + "x", "x" * 3000, "漢字" * 700, "a\n ▁ b", "▁", "word " * 20_000, "same text", "same text"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    return ODD + ["".join(draw.choices(PARTS, k=draw.randint(1, 60))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Keys repeat and can be null; other columns are named like results.
    rows = [(i // 2 if i else None, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3).cache()


@pytest.fixture(scope="module")
def model():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def vocabulary():
    return piece_encoding.read_vocabulary(_file("piece_bpe_32k.model"))


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_and_decoding_equal_the_library(docs, model, vocabulary):
    encoded = piece_encoding.encode(docs.withColumn("copy", F.col("text")), "copy", vocabulary)
    found = encoded.withColumn("again", piece_encoding.decode(F.col("ids"), vocabulary)).collect()
    assert len(found) == docs.count()
    for r in found:
        assert r.ids == model.encode(r.copy or ""), r.copy
        assert r.decoded == r.again == model.decode(r.ids), r.copy


def test_decoding_of_odd_ids(spark, model, vocabulary):
    # Half a character, a control token, and no ids at all.
    rows = [([233, 191, 500],), ([1, 400, 2],), ([],), (None,)]
    decoded = spark.createDataFrame(rows, "ids array<int>").select(piece_encoding.decode(F.col("ids"), vocabulary).alias("text"))
    found = [r.text for r in decoded.collect()]
    assert found[1:] == [model.decode([1, 400, 2]), "", None] and "�" in found[0]


def test_pieces_that_join_early():
    # "abc" is better than "ab", so it forms before the second "ab" does.
    pieces = ["a", "b", "c", "ab", "abc", "cab"]
    vocabulary = piece_encoding.vocabulary_of(pieces, [-9.0, -9.0, -9.0, -2.0, -1.0, -1.5], [], set())
    words = piece_encoding.pa.array(["abcab", "ababab", "", "cc"])
    ids, bounds = piece_encoding.encode_words(words, vocabulary)
    split = [[pieces[i] for i in ids[a:b]] for a, b in zip(bounds, bounds[1:])]
    assert split == [["abc", "ab"], ["ab", "ab", "ab"], [], ["c", "c"]]


def test_alignment_equals_a_walk_over_both_sides(docs, model, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    expected, held = [], Counter()
    for r in docs.collect():
        spaced = " " + r.text if r.text else ""
        a = [(i, len(t if t == "<|endoftext|>" else bytes(letters[c] for c in t))) for i, t in ((i, tokenizer.id_to_token(i)) for i in tokenizer.encode(spaced, add_special_tokens=False).ids)]
        b = [(i, 1 if model.is_byte(i) else len(model.id_to_piece(i).replace("▁", " ").encode())) for i in model.encode(r.text or "")]
        if "▁" in spaced:  # its tokens spell a space instead
            a, b = [], []
        ends_a, ends_b = np.cumsum([n for _, n in a], dtype=int).tolist(), np.cumsum([n for _, n in b], dtype=int).tolist()
        links, i, j, begun, groups = [], 0, 0, (0, 0), []
        while i < len(a) and j < len(b):
            links.append((a[i][0], b[j][0]))
            step = (ends_a[i] <= ends_b[j], ends_b[j] <= ends_a[i])
            i, j = i + step[0], j + step[1]
            if all(step):
                sides = a[begun[0] : i], b[begun[1] : j]
                groups.append("|".join(",".join(str(t) for t, _ in side) for side in sides))
                begun = i, j
        expected.append((r.doc_id, len(a), len(b), len(groups), ";".join(groups), links))
        held.update(set(links))
    highest = {}
    for (a, _), n in held.items():
        highest[a] = max(n, highest.get(a, 0))
    wanted = Counter((*row, len(links), sum(held[p] == highest[p[0]] for p in links), sum(held[p] for p in links)) for *row, links in expected)
    with open(_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        aligned = token_alignment.align(docs, "doc_id", file.read(), vocabulary)
    found = token_alignment.with_link_counts(aligned)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    assert Counter(tuple(r) for r in found.select(columns).collect()) == wanted


def test_rare_and_usual_links_are_summed_alike(spark, monkeypatch):
    rows = [(i, [(1, 1, 2), (1, i, 1)]) for i in range(2, 12)] + [(99, [])]
    aligned = spark.createDataFrame(rows, "doc_id long, links array<struct<a: int, b: int, n: int>>")
    monkeypatch.setattr(token_alignment, "USUAL_PAIRS", 4)
    found = {r.doc_id: (r.n_best, r.count_sum) for r in token_alignment.with_link_counts(aligned).collect()}
    assert found == {i: (2, 21) for i in range(2, 12)} | {99: (0, 0)}


def test_sums_of_products_by_bits():
    draw = np.random.default_rng(4)
    for high in (1, 100, 1 << 50):
        x = draw.integers(-high, high, (77, 5))
        x[:, 3] = 7
        sums, products = whitening.product_sums(x)
        plain = x.astype(object)
        assert sums.tolist() == plain.sum(axis=0).tolist() and products.tolist() == (plain.T @ plain).tolist()


def test_whitened_components(spark):
    draw = np.random.default_rng(5)
    points = draw.normal(size=(300, 4)) @ draw.normal(size=(4, 4))
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)] + [(0, points[0].tolist(), 1)]
    odd = [(900, None, 1), (901, [1.0, None, 2.0, 3.0], 1), (902, [1.0, float("nan"), 2.0, 3.0], 1), (903, [1.0, float("inf"), 0.0, 0.0], 1), (904, [], 1), (905, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, n int").repartition(4)
    found = whitening.whitened_components(table, "vec_id", "vector", components=3).collect()
    assert len(found) == 3 * len(rows)
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in v] for _, v, _ in rows], object)
    apart = len(x) * x - x.sum(axis=0)
    centred = (apart / len(x)).astype(float)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    for component in (1, 2, 3):
        rank = -component
        expected = centred @ axes[:, rank] / np.sqrt(values[rank])
        mine = {r.vec_id: r for r in found if r.component == component}
        sign = np.sign(expected[1] * mine[1].whitened)
        assert np.allclose([mine[i].whitened for i in range(300)], sign * expected[:300])
        assert np.isclose(mine[0].explained, values[rank] / values.sum()) and mine[0].identity_error < 1e-9
        assert [int(mine[i].deviation) for i in range(300)] == (apart * apart).sum(axis=1).tolist()[:300]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    assert whitening.whitened_components(table, "vec_id", "vector").collect() == []


def test_empty_tables(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    with open(_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        aligned = token_alignment.align(docs, "doc_id", file.read(), vocabulary)
    assert token_alignment.with_link_counts(aligned).collect() == []
    assert piece_encoding.encode(docs, "doc_id", vocabulary).collect() == []
