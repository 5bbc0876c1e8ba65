import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from geoweave.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    """Smallest id reachable, comparing all pairs of ``id, fingerprint``."""
    found = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, x in rows:
            for b, y in rows:
                if (x ^ y).bit_count() <= 4 and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def test_fingerprints_equal_plain_counting(monkeypatch):
    rng = random.Random(5)
    monkeypatch.setattr(simhash, "PIECE_BYTES", 64)  # many pieces in a text
    for n in (0, 1, 2, 3, 4, 5, 30, 200):
        text = " \t\n"[n % 3].join(rng.choice(["Été", "The", "cat", "Sat", "on", "a", "mat"]) for _ in range(n))
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_fingerprints_that_differ_in_four_bits_share_a_key():
    rng = random.Random(6)
    for _ in range(2000):
        x = y = rng.getrandbits(64)
        for bit in rng.sample(range(64), 4):
            y ^= 1 << bit
        at, keys = simhash.index_keys(np.array([x, y], dtype=np.uint64).view(np.int64))
        assert set(keys[at == 0]) & set(keys[at == 1])


def test_links_connect_what_is_connected(spark):
    rng = random.Random(7)
    values = {rng.getrandbits(64) for _ in range(100)}
    chain = rng.getrandbits(64)
    for _ in range(150):  # a long chain, and a dense group that one key holds
        for _ in range(4):
            chain ^= 1 << rng.randrange(64)
        values.add(chain)
    values |= {chain ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in sorted(values)]
    links = simhash.close_fingerprints(spark.createDataFrame(signed, "fingerprint long").repartition(3)).collect()
    mask = (1 << 64) - 1
    assert all(((a ^ b) & mask).bit_count() <= 4 for a, b in links)
    label = {v & mask: v & mask for (v,) in signed}
    for _ in range(len(label)):
        before = dict(label)
        for a, b in links:
            label[a & mask] = label[b & mask] = min(label[a & mask], label[b & mask])
        if before == label:
            break
    assert label == plain_components([(v & mask, v & mask) for (v,) in signed])


def test_components_of_odd_texts(spark, odd_documents):
    found = {r.doc_id: r for r in simhash.near_copies(odd_documents.withColumn("fingerprint", F.lit("made up"))).collect()}
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert len(found) == len(rows)
    known = [(i, plain_fingerprint(t)) for i, t in rows if i is not None]
    assert {i: found[i].component_id for i, _ in known} == plain_components(known)
    assert all(int(found[i].fingerprint, 16) == x for i, x in known)
    assert found[None].component_id is None
    assert simhash.near_copies(odd_documents.limit(0)).count() == 0


def test_components_of_documents(spark, documents):
    rows = simhash.near_copies(documents).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    known = [(i, plain_fingerprint(t)) for i, t in texts.items()]
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == dict(known)
    assert {r.doc_id: r.component_id for r in rows} == plain_components(known)
