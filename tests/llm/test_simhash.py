"""SimHash classes against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from seriescast.llm import simhash
from tests.llm.rows import odd_documents


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints, max_bits):
    """{fingerprint: frozenset of its class} from all pairs."""
    group = {p: {p} for p in prints}
    for a in group:
        for b in list(group):
            if (a ^ b).bit_count() <= max_bits and group[a] is not group[b]:
                joined = group[a] | group[b]
                for p in joined:
                    group[p] = joined
    return group


def test_fingerprint_equals_its_definition():
    rng = random.Random(3)
    texts = ["", "a", "A b", "É É é", " ".join(rng.choices("ab Cd é".split(), k=900)), None]
    for text in texts:
        assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text)


def test_tiles_join_the_same_classes_as_all_pairs():
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(60)]
    prints = set(seeds)
    for s in seeds[:12]:
        prints |= {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))) for _ in range(60)}
    prints = np.array(sorted(prints), np.uint64)
    a, b = simhash.link_tiles(np.zeros(len(prints), np.int64), prints, 3)
    links = {int(p): {int(p)} for p in prints}
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        joined = links[x] | links[y]
        for p in joined:
            links[p] = joined
    want = classes(prints.tolist(), 3)
    assert all(links[p] == want[p] for p in want)


def test_groups_equal_all_pairs_also_when_units_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "UNIT_ROWS", 20)
    rng = random.Random(7)
    prints = {rng.getrandbits(64) - 2**63 for _ in range(50)}
    base = rng.getrandbits(62)
    prints |= {base ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for _ in range(150)}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash.connected_components(simhash.near_links(table)).collect()
    got = {r["node"]: r["component"] for r in links}
    want = classes([p % 2**64 for p in prints], 3)
    signed = lambda p: p - 2**64 if p >= 2**63 else p
    assert {p: got.get(p, p) for p in prints} == {p: min(map(signed, want[p % 2**64])) for p in prints}


def test_odd_rows_have_defined_classes(spark):
    docs = odd_documents(spark)
    rows = simhash.simhash_groups(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r["id"]: r for r in rows}
    assert by_id[0]["fingerprint"] == by_id[1]["fingerprint"] == 0
    assert by_id[1]["component_id"] == by_id[2]["component_id"] == 0
    assert by_id[11]["component_id"] == 5
    assert simhash.simhash_groups(docs.limit(0)).count() == 0
