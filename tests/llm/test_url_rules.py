import random

import numpy as np

from agora.llm import url_rules
from agora.llm.url_rules import ALLOW, BLOCK, Rule

RULES = [Rule(ALLOW, "org"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "example.org", "/en/1"), Rule(ALLOW, "com", "/fr/")]


def slow(url):
    if url is None or "://" not in url:
        return "", "", None, ALLOW
    rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.key), default=None)
    return host, path, best and best.key, best.verdict if best else ALLOW


def test_against_brute_force(spark):
    urls = [
        None, "", "no scheme", "http://", "http://ORG/", "https://A.Example.ORG/es/x?q=/en/1", "http://example.org/en/12#top",
        "http://badexample.org/es/", "http://x.com/fr", "http://x.com/fr/", "http://x.com?/fr/", "http://org", "a://b://c.org/",
    ] * 2
    draw = random.Random(5)
    urls += [f"http://{draw.choice(['a.', ''])}{draw.choice(['example.', 'x.'])}{draw.choice(['org', 'com', 'net'])}{draw.choice(['/es/', '/en/1', '/fr/', '/', ''])}" for _ in range(300)]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, keys string")
    assert [tuple(r)[1:] for r in url_rules.judge(pages, RULES).orderBy("page_id").collect()] == [slow(u) for u in urls]
    assert url_rules.judge(pages.limit(0), RULES).collect() == []
    assert {r.verdict for r in url_rules.judge(pages, [], BLOCK).collect()} == {BLOCK}


def test_cascade_is_exact_over_its_universe():
    hashes = np.random.default_rng(1).integers(0, 2**63, 50_000).astype(np.uint64)
    cascade = url_rules.Cascade(hashes[:3_000], len(hashes))
    cascade.correct(hashes[cascade.levels[0].has(hashes)])
    assert len(cascade.levels) > 2
    assert sum(level.bytes.nbytes for level in cascade.levels) < 2 * 3_000
    assert (cascade.has(hashes) == (np.arange(len(hashes)) < 3_000)).all()
