"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from motorlens.llm.spelling import count_words, group_variants


def near(a, b):
    """Whether one inserted, deleted or replaced character makes one word the other."""
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


@pytest.mark.parametrize("alphabet", ["ab", "aé😀"])
def test_variants_by_definition(spark, alphabet):
    rnd = random.Random(7)
    words = {"".join(rnd.choices(alphabet, k=rnd.randint(1, 7))): rnd.choice([2, 3, 30, 30, 300, 4000]) for _ in range(150)}
    long = "ab" * 20_000
    words |= {long: 50, long[:9] + "b" + long[9:]: 5, long[:-1]: 2, long[1:] + "a": 2}
    links = {w: [x for x in words if near(w, x)] for w in words}
    best = {w: min(links[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: x if x is not None and words[x] >= 10 * words[w] else None for w, x in best.items()}

    def root(w):
        return root(form[w]) if form[w] is not None else w

    got = group_variants(spark.createDataFrame([(w, n, "clash") for w, n in words.items()], "word string, n long, number string")).collect()
    assert {tuple(r) for r in got} == {(w, form[w], root(w), n, len(links[w]), words.get(form[w])) for w, n in words.items()}
    assert len(got) == len(words) and any(root(w) != form[w] for w in words if form[w])


def test_counted_words(spark):
    texts = ["Éclairs éclairs STRASSEN,strassen ab cdefgh", None, "", "strassen2strassen " * 500, "x" * 100_000, "lettersx lettersy " * 40]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1, "strassen"), (1, "strassen"), (None, "lettersx")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for every in (None, 3):
        want = Counter()
        for i, t in rows:
            for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
                w = re.sub("[A-Z]", lambda m: m[0].lower(), w)
                h = crc32(f"{'' if i is None else i}:{w}".encode())
                want[w[: h % len(w)] + w[h % len(w) + 1 :] if every and h % every == 0 else w] += 1
        got = {r["word"]: r["n"] for r in count_words(documents, drop_every=every).collect()}
        assert got == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}
    assert group_variants(count_words(documents.limit(0))).count() == 0
