import random

import numpy as np

from geoweave.llm.word_runs import Extensions, periodic_runs, run_digests, word_runs


def plain_runs(words):
    """Every run, by trying all periods; a multiple of a smaller period is left out."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return [(start, length, period) for (start, length), period in sorted(found.items(), key=lambda run: (run[0][0], run[1]))]


def test_runs_equal_trying_all_periods():
    rng = random.Random(8)
    for _ in range(1500):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 70))]
        if words and rng.random() < 0.6:
            a, p = rng.randrange(len(words)), rng.randint(1, 9)
            words = [words[i] if i < a else words[a + (i - a) % p] for i in range(len(words))]
        assert [tuple(run) for run in word_runs(words).tolist()] == plain_runs(words)


def test_common_prefixes():
    text = [2, 1, 2, 1, 2, 2, 1, 0]
    pairs = [(a, b) for a in range(8) for b in range(8) if a != b]
    found = Extensions(text).common(*np.array(pairs).T)
    for (a, b), n in zip(pairs, found, strict=True):
        assert text[a : a + n] == text[b : b + n] and text[a + n] != text[b + n]


def test_a_text_keeps_each_first_period(spark):
    # Made up for the test: a text stuck in a loop, odd texts, and columns named like the results.
    rows = [(1, "so we go on " + "and on we go " * 5 + "until the end", "x"), (1, None, "x"), (None, " \n", "x"), (2, "ha " * 30000, None), (3, "a b c d", "x")]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, collapsed_ string"), keep=("doc_id", "collapsed_"))
    first, null, blank, long, short = found.collect()
    assert [tuple(r) for r in first.runs] == [(4, 20, 4)] == plain_runs(rows[0][1].encode().split())
    assert first.collapsed == "so we go on and on we go until the end"
    assert null.runs == blank.runs == short.runs == [] and null.collapsed == blank.collapsed == "" and short.collapsed == "a b c d"
    assert [tuple(r) for r in long.runs] == [(0, 30000, 1)] and long.collapsed == "ha"
    digests = run_digests(found).collect()
    assert (digests[3].n_runs, digests[3].start, digests[3].length, digests[3].period, digests[3].exponent_milli) == (1, 0, 30000, 1, 30000000)
    assert digests[1].n_runs == 0 and digests[1].length is None
    assert periodic_runs(found.withColumn("text", found.collapsed).limit(0)).count() == 0
