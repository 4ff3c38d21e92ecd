import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import near_duplicates, shingles
from eventlens.llm.components import connected_components
from eventlens.llm.near_duplicates import choose_bands, near_duplicate_classes


def sets_of(text, words=5):
    tokens = (text or "").replace("\t", " ").replace("\n", " ").split(" ")
    tokens = [t for t in tokens if t]
    if not tokens:
        return frozenset()
    return frozenset(tuple(tokens[i:i + words]) for i in range(max(len(tokens) - words + 1, 1)))


def brute_force(rows):
    """Class and link count of each document, from every pair."""
    sets = {i: sets_of(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    links = Counter()
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            union = len(sets[a] | sets[b])
            if not union or len(sets[a] & sets[b]) / union >= 0.8:
                links[a] += 1
                links[b] += 1
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (find(i), links[i]) for i in ids}


def made_up_corpus(seed=3):
    """Random words in groups of edited copies, exact copies and odd texts."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abcdefgé", k=rnd.randint(2, 7)))
    texts = [None, "", "  \n", "one", "one", "one two", "one two three four", "a b c d e f"]
    for size in (1, 2, 3, 40):
        for _ in range(3):
            base = [word() for _ in range(rnd.choice((30, 120, 400)))]
            for _ in range(size):
                copy = list(base)
                for _ in range(rnd.randint(0, 5)):
                    copy[rnd.randrange(len(copy))] = word()
                texts.append(rnd.choice((" ", "\n")).join(copy))
    rnd.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [7, 1024])
def test_classes_and_links_match_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block)
    rows = made_up_corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, size string").repartition(3)
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_classes(docs).collect()}
    assert found == brute_force(rows)


def test_repeated_rows_count_as_copies(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "a b c")], "doc_id bigint, text string")
    assert sorted(map(tuple, near_duplicate_classes(docs).collect())) == [(1, 1, 2), (1, 1, 2), (2, 1, 2)]


def test_no_documents(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.9995)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.9995 and bands * rows <= 160
    with pytest.raises(ValueError):
        choose_bands(0.01, 0.9999)


def test_word_hashes_do_not_depend_on_slices(monkeypatch):
    texts = ["alpha beta", None, "", "beta" * 50 + " alpha\tbeta ", "alpha", "x" * 300, "beta alpha"]
    whole, starts = shingles.word_hashes(pa.array(texts))
    monkeypatch.setattr(shingles, "SLICE_BYTES", 16)
    cut, cut_starts = shingles.word_hashes(pa.array(texts))
    assert (whole == cut).all() and (starts == cut_starts).all()
    assert np.diff(starts).tolist() == [2, 0, 0, 3, 1, 1, 2]
    assert whole[0] == whole[3] == whole[5] == whole[8]


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(3, 1), (1, 3), (7, 7), (None, 2)]
    found = connected_components(spark.createDataFrame(edges, "node bigint, other bigint"))
    assert {r.node: r.component for r in found.collect()} == {3: 1} | {i: 100 for i in range(101, 161)}
