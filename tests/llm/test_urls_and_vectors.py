import random
import re

import pyarrow as pa

from eventlens.llm import urls, vector_search

# made-up addresses
URLS = [
    None, "", "no scheme", "http://NET/", "https://a.Example.NET/en/1?q=/fr/", "https://example.net/EN/1", "http://foo.com/x.net/abc",
    "x://example.com/de/#a", "x://badexample.com/de/", "https://www.example.org/fr/2", "https://org/fr/", "https://example.net",
    "https://example.net?x=/en/", "https://É.example.NET/login", "http://a.com/b/login", "http://a.com/p.jpg", "http://a.com/p.jpg?x",
    "http://a.com/" + "very/long/" * 3000 + "x.zip", "a://b://c.net/d", "http://a.net:80/", "http://a\n.net/",
]
SITES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def expected(url):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [s for s in SITES if ("." + host).endswith("." + s.split("/")[0]) and path.startswith(s[s.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_site_rules_by_host_and_path(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id bigint, url string, host string")
    for row in urls.judge_urls(pages).collect():
        host, path, rule = expected(URLS[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule), URLS[row.page_id]
        assert row.verdict == SITES.get(rule, "block" if re.search(r"/login|\.jpg$|\.zip$", path) else "allow")
    assert urls.judge_urls(pages.limit(0)).collect() == []


def test_automaton_agrees_with_regular_expressions():
    rnd = random.Random(2)
    patterns = ["".join(rnd.choices(["a", "b", "/", "*", "**"], k=rnd.randint(0, 9))) for _ in range(60)] + ["a" * 70 + "**b"]
    texts = ["".join(rnd.choices("ab/", k=rnd.randint(0, 12))) for _ in range(500)] + ["a" * 90 + "b", None]
    found = urls.Automaton(patterns).matches(pa.array(texts))
    for p, pattern in enumerate(patterns):
        parts = re.findall(r"\*\*|\*|[^*]", pattern)
        regex = re.compile("".join({"**": ".*", "*": "[^/]*"}.get(x, re.escape(x)) for x in parts), re.DOTALL)
        assert found[:, p].tolist() == [bool(regex.fullmatch(t or "")) for t in texts], pattern


def test_top_matches_with_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 7)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    rnd = random.Random(6)
    rows = [(i, [rnd.choice((-0.5, 0.0, 0.25, 1.0)) for _ in range(6)]) for i in range(60)]
    rows += [(100, None), (101, [None, 1.0]), (102, [float("nan")]), (103, [float("inf")]), (104, []), (105, [1.0]), (7, rows[7][1]), (None, [1.0])]
    vectors = vector_search.whole_weights(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    found = vector_search.top_matches(vectors.filter("vec_id % 5 = 0"), vectors, 4)
    whole = {i: [int(256 * x // 1) for x in v] for i, v in rows if i is not None and i not in (100, 101, 102, 103)}
    want = []
    for q in (i for i in whole if i % 5 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], whole[c])), c) for c in whole if c != q)
        want += [(q, rank, c, -s) for rank, (s, c) in enumerate(scored[:4], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    few = vectors.filter("vec_id in (5, 6)")
    assert len(vector_search.top_matches(few, few, 4).collect()) == 2
    assert vector_search.top_matches(few.limit(0), few, 4).collect() == []
