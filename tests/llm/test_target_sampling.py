"""Drawing documents that are like a target, against a plain reading of its definition."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from motorlens.llm.target_sampling import rank_for_target, run_checksums
from motorlens.llm.words import ALNUM, find_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_checksums_of_runs(longest):
    texts = ["One two,three", None, "", "été ÉTÉ 12-ab", "x" * 70_000 + " b", "end"]
    text, crc = run_checksums(find_words(pa.array(texts), ALNUM, lower=True), longest)
    want = sorted((i, crc32(run.encode())) for i, t in enumerate(texts) for run in runs(t, longest))
    assert sorted(zip(text.tolist(), crc.tolist())) == want and (np.diff(text) >= 0).all()


@pytest.mark.parametrize("longest", [1, 2])
def test_ranks_by_definition(spark, longest):
    rnd = np.random.default_rng(4)
    texts = [" ".join(rnd.choice(["alpha", "Beta", "gamma", "déjà", "x1", "omega"], size=n)) for n in rnd.integers(1, 60, 80)]
    texts += [None, "", texts[0], "!? " * 50, "alpha " * 3000]
    rows = [(i, t, "clash", 1.0) for i, t in enumerate(texts)] + [(0, texts[0], "clash", 1.0), (None, texts[5], None, None)]
    target = ["alpha alpha déjà", None, "omega ALPHA"]
    documents = spark.createDataFrame(rows, "doc_id long, text string, rank string, weight double")
    got = rank_for_target(documents, spark.createDataFrame([(t,) for t in target], "text string"), longest, buckets=50, least_words=10)

    buckets = lambda t: [crc32(run.encode()) % 50 for run in runs(t, longest)]
    s, t = Counter(b for r in rows for b in buckets(r[1])), Counter(b for x in target for b in buckets(x))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50))))
    want = []
    for i, text, *_ in rows:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets(text)))
        want.append((i, len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(runs(text, 1)) >= 10))
    drawn = sorted((r for r in want if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(drawn[: len(drawn) * 10 // 100])}
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(((*r[:4], ranks.get(id(r))) for r in want), key=key)


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b c " * 20)], "doc_id long, text string")
    assert rank_for_target(some.limit(0), some).count() == 0
    assert [r["n_features"] for r in rank_for_target(some, some.limit(0)).collect()] == [60]
