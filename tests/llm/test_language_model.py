"""Text likelihoods against plain counts, and odd inputs."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from eventlens.llm import language_model as lm


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def check_base(found, texts):
    """``texts``: id to text; the single-word model with exact counts."""
    trained = [t for i, text in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1 for t in tokens(text)]
    counts, n = Counter(trained), len(trained)
    assert len(found) == len(texts)
    for r in found:
        mine = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(counts[t] > 0 for t in mine), n)
        expected = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (len(counts) + 1))) for t in mine)
        assert math.isclose(r.base_score, expected, rel_tol=1e-9)
        assert r.score < 0 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    found = lm.document_likelihood(spark, base).collect()
    check_base(found, texts)
    held_out = [r for r in found if r.held_out]
    # pairs of words predict unseen texts better than single words do
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)


def write(spark, folder, texts):
    spark.createDataFrame([(i, t, "w", 1, 2) for i, t in texts.items()], "doc_id bigint, text string, word string, count int, row int") \
        .write.parquet(f"{folder}/documents.parquet")


@pytest.mark.parametrize("texts", [
    {}, {1: None}, {1: "", 2: " \n"}, {i: "a b" for i in range(9)},
    {1: None, 2: "", 3: "Straße STRASSE\x0bé É  x", 4: "a " * 300_000, 5: "b" * 3_000_000, 6: "one two", 7: "one two"},
], ids=len)
def test_odd_texts(spark, scratch, texts):
    write(spark, scratch, texts)
    check_base(lm.document_likelihood(spark, scratch).collect(), texts)


def test_rounded_counts_come_back_from_the_filter(spark):
    settings = lm.Settings()
    rng = np.random.default_rng(1)
    text = " ".join(f"w{i}" for i in np.minimum(rng.zipf(1.3, 50_000), 10 ** 6))
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    model = lm.learn(docs, lm.Settings(cell_bytes=50_000))
    (whole,) = model.parts()
    counts = Counter(tokens(text))
    import pyarrow as pa
    words, pairs, _ = lm._tokens(pa.array([text]))
    exact = np.array([counts[t] for t in tokens(text)])
    levels = whole.levels(words)
    assert (levels >= settings.level(exact)).all() and (levels != settings.level(exact)).mean() < 0.02
    stored = settings.counts()[settings.level(exact)]
    assert (stored <= exact * 1.5).all() and (stored * 1.5 >= exact).all()
    unknown = whole.levels(rng.integers(0, 1 << 63, 100_000, dtype=np.uint64))
    assert (unknown > 0).mean() < 0.03


def test_scores_do_not_depend_on_the_parts_of_the_filter(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    found = []
    for part_bytes in (1 << 28, 20_000):
        model = lm.learn(docs, lm.Settings(cell_bytes=30_000, part_bytes=part_bytes))
        assert (len(list(model.parts())) > 1) == (part_bytes == 20_000)
        found.append({r.doc_id: r.score for r in lm.score_texts(docs, model).collect()})
    assert found[0].keys() == found[1].keys()
    assert all(math.isclose(found[0][i], found[1][i], rel_tol=1e-9) for i in found[0])
