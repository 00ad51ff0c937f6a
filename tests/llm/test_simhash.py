import random
import re

import pytest
import xxhash

from agora.llm import simhash
from tests.llm.rows import TEXTS, documents


def slow_fingerprint(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    whole = [" ".join(words)] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in [" ".join(words[i:i + shingle]) for i in range(len(words) - shingle + 1)] or whole]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, max_bits):
    """The smallest index reachable from each fingerprint."""
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= max_bits)
    return group


def test_odd_documents_against_brute_force(spark):
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark)).collect()}
    prints = [slow_fingerprint(t) for t in TEXTS]
    assert [found[i].fingerprint % 2**64 for i in range(len(TEXTS))] == prints
    assert [found[i].component_id for i in range(len(TEXTS))] == slow_groups(prints, 4)


@pytest.mark.parametrize("hot_key, max_bits", [(simhash.HOT_KEY, 4), (2, 4), (2, 3), (0, 1)])
def test_links_reach_every_near_fingerprint(spark, hot_key, max_bits):
    """Also when almost every key counts as crowded."""
    draw = random.Random(1)
    prints = [draw.getrandbits(64) for _ in range(12)]
    for _ in range(60):
        value = draw.choice(prints)
        for bit in draw.sample(range(64), draw.randint(1, 6)):
            value ^= 1 << bit
        prints.append(value)
    prints = list(dict.fromkeys(prints))
    signed = [(p - 2**64 if p >= 2**63 else p, i) for i, p in enumerate(prints)]
    links = simhash.near_links(spark.createDataFrame(signed, "fp long, node long"), max_bits, hot_key).collect()
    assert all((prints[a] ^ prints[b]).bit_count() <= max_bits for a, b in links)
    group = list(range(len(prints)))
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == slow_groups(prints, max_bits)


def test_crowded_fingerprints_with_smaller_ones_around(spark):
    """Each of the last two has a smaller neighbour that is too far from the other."""
    nodes = spark.createDataFrame([(0b010, 0), (0b101, 1), (0b000, 2), (0b001, 3)], "fp long, node long")
    links = {tuple(sorted(link)) for link in simhash.near_links(nodes, 1, hot_key=0).collect()}
    assert links == {(0, 2), (1, 3), (2, 3)}


def test_no_documents(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
