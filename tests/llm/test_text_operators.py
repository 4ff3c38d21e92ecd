"""The text operators on small made-up documents, against plain Python."""

import hashlib
import os
import random
import re
import textwrap
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from eventlens.llm import exact_copies, licenses, mixing, pieces, quality, repeated_lines, secrets, topics
from eventlens.llm.columns import LOWER, UPPER
from eventlens.llm.license_texts import TEXTS

WIDE = "doc_id bigint, text string, lang string, source string, bits string, line string, keep int, hash string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, texts):
    """Documents with odd column names beside the usual ones."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", "b", "l", 1, "h") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, WIDE).repartition(3)


# quality

def test_quality_is_learned_and_held_out_rows_are_scored_well(spark):
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choices("abcdefgh", k=rnd.randint(2, 6)))
    good = lambda: " ".join(word() for _ in range(60)) + "."
    bad = lambda: rnd.choice((lambda: " ".join([word()] * 60), lambda: " ".join(word() + "$$%" for _ in range(60))))()
    texts = [good() if i % 3 else bad() for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id bigint, quality int")
    docs = documents(spark, texts)
    score = quality.learned_score(docs, labels)
    rows = docs.select("doc_id", score("text").alias("score"), quality.held_out(docs.doc_id).alias("held_out")).collect()
    judged = [(r.score >= quality.KEEP_SCORE) == (r.doc_id % 3 > 0) for r in rows if r.held_out]
    assert len(judged) > 40 and sum(judged) / len(judged) > 0.95
    odd = documents(spark, [None, "", "x", "é" * 3_000_000]).select(score("text").alias("score")).collect()
    assert len(odd) == 4 and all(0 <= r.score <= 1 for r in odd)


def test_quality_without_labels_is_undecided(spark):
    docs = documents(spark, ["some text", None])
    score = quality.learned_score(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert all(abs(r[0] - 0.5) < 0.2 for r in docs.select(score("text")).collect())


# secrets; all keys and passwords here are made up for the test

HEX = "0123456789abcdef" * 3
SECRET_TEXTS = [
    None, "", f'token = "{HEX}" and more', "PassWord:'abc' secret=abcdefgh1 api-key: no api_key: 12345678",
    "AKIAABCDEFGHIJKL AKIAABCDEFGHIJK xAKIA" + "Z" * 30, f"é😀 {HEX} token=token=token: abcdefghijk",
    "toKen : " + "a" * 7, "secret" * 3000 + "=" + "k" * 9, "K" * 40,
    "the key is q7Zp1XvT9sLm4Rk8WbN2cYd6 today",
] + ["ordinaryidentifierswithoutanydigits are_normal_in_programs_too " * 20] * 5


def expected_spans(text):
    found = []
    for m in re.finditer(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, m.end())] * (len(m[2]) >= 8)
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_secrets_by_pattern_and_by_statistics(spark):
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(documents(spark, SECRET_TEXTS)).collect()}
    assert len(found) == len(SECRET_TEXTS)
    for i, text in enumerate(SECRET_TEXTS):
        assert [s for s in found[i] if s[1] < 3] == expected_spans(text or "")
    start = SECRET_TEXTS[9].index("q7Zp")
    assert found[9] == [(start, 3, start + 24)]
    assert not any(s[1] == 3 for i in range(10, 15) for s in found[i])


def test_random_strings_are_judged_alike_in_any_corpus(spark):
    rnd = random.Random(8)  # the keys are made up for the test
    keys = ["".join(rnd.choices(secrets.SYMBOLS[:62], k=k)) for k in (24, 40) * 20]
    clean = ["getUserAccountInformationFromStore", "Donaudampfschifffahrtsgesellschaft", "-" * 40, "/" * 40, "x" * 40,
             "usr/local/share/documentation/index", "2024-01-15-10-30-00-123456"]
    for others in ([], ["-" * 40 + "\n"] * 5000):
        found = secrets.find_secrets(documents(spark, keys + clean + others)).filter("size(spans) > 0").collect()
        assert {r.doc_id: [tuple(s) for s in r.spans] for r in found} == {i: [(0, 3, len(key))] for i, key in enumerate(keys)}


# identical texts

def test_exact_copies_with_small_buckets(spark):
    texts = ["a", "b", None, "", "a", "a ", "é"] + [f"t{i}" for i in range(50)] + ["hot"] * 200
    rows = {r.doc_id: r for r in exact_copies.exact_copies(documents(spark, texts), capacity=4).collect()}
    same = [t or "" for t in texts]
    for i, text in enumerate(same):
        ids = [j for j, other in enumerate(same) if other == text]
        assert tuple(rows[i]) == (i, max(ids), len(ids), i == max(ids), sha(text))
    assert exact_copies.exact_copies(documents(spark, ["x"]).limit(0)).collect() == []


def test_texts_with_colliding_hashes_are_told_apart(spark):
    texts = [f"t{i % 40}" for i in range(200)] + ["hot"] * 100
    by_length = lambda text: F.char_length(text).cast("bigint")
    rows = {r.doc_id: r for r in exact_copies.exact_copies(documents(spark, texts), 4, by_length).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = [j for j, other in enumerate(texts) if other == text]
        assert tuple(rows[i]) == (i, max(ids), len(ids), i == max(ids), sha(text))
    chains = exact_copies.copy_index(documents(spark, texts), 4, by_length).groupBy("hash").count().collect()
    assert {r.hash: r["count"] for r in chains} == {2: 10, 3: 31}


def test_directory_doubles_until_buckets_fit():
    sizes = {0: 5, 1: 5, 8: 3, 15: 100}
    assert exact_copies.split_buckets(sizes, 1000, 4) == dict.fromkeys(sizes, 0)
    assert exact_copies.split_buckets(sizes, 10, 4) == {0: 0, 1: 0, 8: 8, 15: 15}


# repeated lines

def expected_lines(texts, length=20, documents=3):
    strip = " \t\n\x0b\x0c\r"
    lower = str.maketrans(UPPER, LOWER)
    key = lambda line: line.strip(strip).translate(lower)
    held = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(i)
    gone = lambda i, line: len(key(line)) >= length and len(held[key(line)]) >= documents and i < max(held[key(line)])
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        stay = [line for line in lines if not gone(i, line)]
        out[i] = ("\n".join(stay), len(lines), len(lines) - len(stay))
    return out


def test_repeated_lines_leave_all_but_the_last_document(spark):
    common = "This line is in very many documents"
    texts = [None, "", "\n\n", f"{common}\nown {common}", f"  {common.upper()}\r\nx\n{common}", f"É{common}", f"é{common}",
             "twice only, in two documents", "twice only, in two documents", "short\nshort", "short", "short",
             "\n".join(f"line number {i} of a very long list" for i in range(300))]
    texts += [f"{i}\n{common}\n" for i in range(30)]
    texts += ["\n".join(f"Line number {i} of a very long list" for i in range(0, 300, k)) for k in (1, 7, 70)]
    rows = repeated_lines.without_repeated_lines(documents(spark, texts)).collect()
    assert {r.doc.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == expected_lines(texts)
    assert rows[0].doc.bits == "b" and rows[0].doc.keep == 1
    assert repeated_lines.without_repeated_lines(documents(spark, ["x"]).limit(0)).collect() == []


@pytest.mark.parametrize("share", [0.5, 0.001])
def test_common_and_rare_lines_follow_the_same_rule(spark, monkeypatch, share):
    monkeypatch.setattr(repeated_lines, "COMMON_SHARE", share)
    rnd = random.Random(5)
    lines = [f"this is line number {i} of the corpus" for i in range(60)]
    texts = ["\n".join(rnd.choices(lines, weights=[500, *range(1, 60)], k=rnd.randint(0, 9))) for _ in range(200)]
    rows = repeated_lines.without_repeated_lines(documents(spark, texts)).collect()
    assert {r.doc.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == expected_lines(texts)


# licences

def test_licences_match_whatever_their_layout(spark):
    mit = "Copyright (c) 2001 A. Nobody\nAll rights reserved.\n\n" + TEXTS["MIT"].upper().replace("\n", "  \n").replace("SUBLICENSE", "SUB-LICENCE")
    docs = documents(spark, [None, "", mit, "Some prose.\n * released under the MIT licence *\nMore.", "MIT License", TEXTS["ISC"] + "x"])
    found = sorted((r.doc_id, r.line, r.license) for r in licenses.find_licenses(docs).collect())
    assert found == [(2, 0, "MIT"), (3, 2, "MIT")]


def test_whole_licences_match_at_any_width_and_under_a_title(spark):
    wrap = lambda text, width: "\n\n".join(textwrap.fill(" ".join(part.split()), width) for part in text.strip().split("\n\n"))
    heads = ["", "MIT License\n\nCopyright (c) 2001 A. Nobody\n\n", "The BSD 3-Clause License\n\n© A. Nobody\nAll rights reserved.\n\n",
             "Copyright A. Nobody\n"]
    cases = [(name, head + wrap(text, width)) for name, text in TEXTS.items() for head in heads for width in (*range(60, 81), 10_000)]
    found = licenses.find_licenses(documents(spark, [text for _, text in cases])).filter("line = 0").collect()
    assert {r.doc_id: r.license for r in found} == {i: name for i, (name, _) in enumerate(cases)}


@pytest.mark.parametrize("line,license", [
    ('# Licensed under the Apache License, Version 2.0 (the "License");', "Apache-2.0"),
    ("// SPDX-License-Identifier: MIT", "MIT"),
    ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
    ("This project is licensed under the MIT License - see the LICENSE file", "MIT"),
    ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.", "MIT"),
    ("Licensed under the GNU General Public License v3.0", "GPL-3.0"),
    ("We talked about the MIT License and the LICENSE file", None),
    ("SPDX-License-Identifier: LicenseRef-Own", None),
])
def test_notices_in_source_files_and_readmes(spark, line, license):
    found = licenses.find_licenses(documents(spark, [f"some code\n{line}\nmore code"])).collect()
    assert [(r.line, r.license) for r in found] == ([(2, license)] if license else [])


def test_bsd_texts_with_names_and_bullets(spark):
    three, two = TEXTS["BSD-3-Clause"], TEXTS["BSD-2-Clause"]
    # made-up owners
    owner = lambda text: (
        text.replace("name of the copyright holder", "name of the University of Nowhere, Inc.")
        .replace("THE COPYRIGHT HOLDERS AND", "THE REGENTS AND").replace("THE COPYRIGHT HOLDER OR", "THE REGENTS OR"))
    bullets = lambda text: re.sub(r"(?m)^\d\. ", "  * ", text)
    author = re.sub(r"Neither the name.*?contributors may", "The name of the author may not", three, flags=re.S)
    texts = [owner(three), bullets(three), bullets(owner(three)), owner(two), bullets(two), author, three.replace("may be used", "must be used")]
    found = {r.doc_id: r.license for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert found == {0: "BSD-3-Clause", 1: "BSD-3-Clause", 2: "BSD-3-Clause", 3: "BSD-2-Clause", 4: "BSD-2-Clause", 5: "BSD-3-Clause"}


LICENSE_FILES = Path("/usr/share/common-licenses")


@pytest.mark.skipif(not LICENSE_FILES.is_dir(), reason="needs the licence files of Debian")
def test_longer_licences_are_found_whole(spark):
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0",
             "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    texts = [(LICENSE_FILES / name).read_text(encoding="utf-8") for name in names]
    texts += ["\n\n".join(textwrap.fill(part, 76) for part in re.split(r"\n\s*\n", text)) for text in texts]
    found = licenses.find_licenses(documents(spark, texts)).filter("line = 0").collect()
    assert {r.doc_id: r.license for r in found} == dict(enumerate([*names.values()] * 2))


# mixing

def test_raking_meets_all_marginals():
    tokens = np.array([100.0, 300.0, 50.0, 550.0])
    codes = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    chances = mixing.rake(tokens, codes, [np.array([0.5, 0.5]), np.array([0.2, 0.8])], 0.5)
    kept = tokens * chances
    assert np.allclose([kept[:2].sum(), kept[[0, 2]].sum(), kept.sum()], [250, 100, 500], rtol=1e-4)


def test_sampling_follows_the_chances(spark):
    docs = documents(spark, [None, ""] + ["word " * 200] * 3000)
    rows = mixing.sampling_chances(docs).collect()
    assert len(rows) == 3002 and all(0 <= r.chance <= 1 for r in rows)
    assert abs(sum(r.kept for r in rows) - sum(r.chance for r in rows)) < 100
    assert abs(sum(r.tokens * r.chance for r in rows) / 600_000 - mixing.KEPT_TOKENS) < 0.01
    assert mixing.sampling_chances(docs.limit(0)).collect() == []


def test_every_source_has_its_own_target(spark):
    rows = [(i, "word " * 100, "en", "hot" if i % 3 == 0 else f"small {i % 1000}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    chances = {r.source: r.chance for r in mixing.sampling_chances(docs).select("doc.source", "chance").collect()}
    assert len(chances) == 1001 and 0.03 < chances.pop("hot") < 0.07
    assert min(chances.values()) > 0.99


def test_rare_topics_are_lifted(spark):
    rnd = random.Random(9)
    # made-up words, so that each topic has a vocabulary of its own
    words = {topic: [f"{topic}{i}" for i in range(80)] for topic in ("sea", "law", "tax")}
    about = ["sea"] * 400 + ["law"] * 60 + ["tax"] * 40
    docs = documents(spark, [" ".join(["the", "of"] * 10 + rnd.choices(words[topic], k=60)) for topic in about] + [None, " "])
    marked, topic_of = topics.learn_topics(docs.select("doc_id", "text"), 3)
    found = dict(docs.select("doc_id", topic_of(docs.text)).collect())
    assert found == dict(marked.collect())
    first = min(found)
    assert len({(topic, found[first + i]) for i, topic in enumerate(about)}) == 3
    assert found[first + 500] is None and found[first + 501] is None
    chances = {r.doc.doc_id - first: r.chance for r in mixing.sampling_chances(docs).collect()}
    assert np.mean([chances[i] for i in range(400)]) < np.mean([chances[i] for i in range(460, 500)])


def test_fitting_in_tables_equals_fitting_in_memory(spark, monkeypatch):
    rnd = random.Random(3)
    rows = [(i, "word " * rnd.choice((20, 200, 1500)), rnd.choice(("en", "en", "de", None)), rnd.choice("aaab") + rnd.choice(("", "c")))
            for i in range(300)] + [(300, "", "en", "empty"), (301, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    chances = lambda: {r.doc_id: r.chance for r in mixing.sampling_chances(docs).select("doc.doc_id", "chance").collect()}
    rake, tables = mixing.rake, mixing.fitted_in_tables
    monkeypatch.setattr(mixing, "rake", lambda *given: rake(*given, rounds=3))
    monkeypatch.setattr(mixing, "fitted_in_tables", lambda *given: tables(*given, rounds=3))
    here = chances()
    monkeypatch.setattr(mixing, "CELLS_IN_MEMORY", 0)
    there = chances()
    assert len(here) == len(there) == 302
    assert np.allclose([here[i] for i in range(302)], [there[i] for i in range(302)], rtol=1e-9)


# SentencePiece

def test_pieces_equal_the_library_and_decode_back(spark):
    rnd = random.Random(4)
    odd = [None, "", " ", "  ", "a  b", " lead", "trail ", "\n", "a\n b \n\n c", "▁x▁", "a▁ b", "日本語😀\u0000é e\u0301", "\t\ttabs",
           "<s> </s> <unk> <0x41>", "x" * 5000, "    indented\n        code()", "\r\nwin\r\n"]
    texts = odd + ["".join(rnd.choices(" \n▁aehtino.é,<9", k=rnd.randint(1, 60))) for _ in range(3000)]
    model = pieces.read_model(os.environ["TOKENIZER_DIR"])
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = pieces.encode_texts(documents(spark, texts), model)
    rows = {r.doc_id: r for r in encoded.collect()}
    back = {r.doc_id: r.text for r in pieces.decode_ids(encoded, model).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert rows[i].ids == ids, text
        assert rows[i].decoded == back[i] == library.decode(ids)
    loose = spark.createDataFrame([(1, [1, 300, 2]), (2, [200, 201]), (3, None)], "doc_id bigint, ids array<int>")
    assert {r.doc_id: r.text for r in pieces.decode_ids(loose, model).collect()} == {
        1: library.decode([1, 300, 2]), 2: library.decode([200, 201]), 3: ""}


def test_parts_are_forgotten_when_there_are_too_many(monkeypatch):
    monkeypatch.setattr(pieces, "MOST_PARTS", 1)
    own = pieces.PieceCodec(pieces.read_model())
    for text in ("one two three", "four five", "one two"):
        ids, places = own.encode([text, None])
        assert own.decode(ids, places) == [text, ""]
    assert len(own.numbers) == 2
