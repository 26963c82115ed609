"""Text operators against brute force, on small texts made up for the tests: nulls, empty and long texts, ties and repeated rows."""

import hashlib
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from motorlens.llm.archives import read_archives, write_archives
from motorlens.llm.contamination import find_passages, remove_passages
from motorlens.llm.hidden_markov import Segments, score_texts
from motorlens.llm.licences import find_licences, known_sentences
from motorlens.llm.line_rules import apply_line_rules
from motorlens.llm.mixing import mix_sources, mixed_texts
from motorlens.llm.near_copies import find_near_copies
from motorlens.llm.repeats import remove_repeats
from motorlens.llm.toxicity import maximal_segments
from motorlens.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    words = ["the", "Of", "été", "straße,", "año", *("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 12))) for _ in range(400)), "x" * 90]
    make = lambda n: " ".join(rnd.choices(words, k=n))
    out = [make(rnd.choice([1, 4, 12, 13, 60, 200])) for _ in range(60)]
    shared = make(40)
    out += [f"{make(20)}\n{shared}\t{make(15)}" for _ in range(8)]
    for i in range(12):  # near copies of one text
        near = out[60].split(" ")
        near[i] = "changed"
        out.append(" ".join(near))
    return [*out, out[3], out[3], None, "", " \n ", "\n".join(["same line here"] * 30), make(6000)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 1, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, rank string").repartition(5)


def split(text):
    return WORD.findall(text or "")


def repeated_words(texts):
    """For every text, its words and the positions of those that an earlier text repeats."""
    first = {}
    for i, text in enumerate(texts):
        words, gone = split(text), set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), i) < i:
                gone.update(range(at, at + 13))
        yield i, words, gone


def test_repeated_passages(documents, texts):
    got = {r["doc_id"]: r for r in remove_repeats(documents).collect()}
    for i, words, gone in repeated_words(texts):
        assert split(got[i]["text"]) == [w for at, w in enumerate(words) if at not in gone]
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))


def test_branching_passages(spark):
    """Texts made of shared passages in changing order and cut at changing places, some with one word changed."""
    rnd = random.Random(8)
    passages = [[f"p{i}w{k}" for k in range(rnd.randint(13, 60))] for i in range(8)]
    texts = []
    for i in range(150):
        words = [w for p in rnd.choices(passages, k=rnd.randint(1, 6)) for w in p[rnd.choice([0, 0, 5]) : rnd.choice([None, None, -4])]]
        words[rnd.randrange(len(words))] = rnd.choice(["changed", words[0]])
        texts.append(rnd.choice([" ", "\n", " \t "]).join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r for r in remove_repeats(rows).collect()}
    for i, words, gone in repeated_words(texts):
        assert split(got[i]["text"]) == [w for at, w in enumerate(words) if at not in gone]


def test_passages_with_equal_hashes_are_told_apart(documents, texts):
    """With one bit for each word, most passages have the hash of another one."""
    got = {r["doc_id"]: r for r in remove_repeats(documents, hash_bits=1).collect()}
    for i, words, gone in repeated_words(texts):
        kept = iter(split(got[i]["text"]))
        assert got[i]["n_removed"] <= len(gone) and all(w in kept for at, w in enumerate(words) if at not in gone)


@pytest.mark.parametrize("block", [3, 256])
def test_near_copies(documents, texts, block):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := split(t)) else set() for t in texts]
    links = [[j for j in range(len(sets)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(sets))]
    group = list(range(len(sets)))
    for _ in sets:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(sets))]
    got = find_near_copies(documents, block=block).collect()
    assert sorted(map(tuple, got)) == [(i, group[i], len(links[i])) for i in range(len(sets))]


def test_benchmark_passages(spark, documents, texts):
    items = [(1, " ".join(split(texts[62])[22:40])), (2, "Same LINE"), (3, None), (4, ""), (None, texts[5])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    marked = find_passages(documents, benchmark, block_chars=50)
    low = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    clean = {r["doc_id"]: r["text"] for r in remove_passages(marked).collect()}
    for r in marked.collect():
        words, hit, found = low(texts[r["doc_id"]]), set(), set()
        for item, text in items:
            phrase = low(text)
            n = min(10, len(phrase))
            for i in range(len(phrase) - n + 1) if n else ():
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == phrase[i : i + n]:
                        hit.update(range(at, at + n))
                        found |= {str(item)} - {"None"}
        assert {i for a, b in zip(r["span_starts"], r["span_ends"]) for i in range(a, b)} == hit and set(r["items"]) == found
        assert low(clean[r["doc_id"]]) == [w for i, w in enumerate(words) if i not in hit]


def test_mix_reaches_targets(documents, texts):
    sized, pieces = mix_sources(documents, block=64)
    taken, targets = Counter(), {r["number"]: r["target"] for r in sized.collect()}
    for r in pieces.collect():
        taken[r["number"]] += r["words"]
    assert all(taken[n] == int(t) for n, t in targets.items())
    for r in mixed_texts(documents, pieces).collect():
        assert split(r["text"]) == split(texts[r["doc_id"]])[r["first_word"] : r["first_word"] + r["words"]]


def test_line_rules(documents, texts):
    for r in apply_line_rules(documents).collect():
        words = split(texts[r["doc_id"]])
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))


def test_frequent_lines_do_not_depend_on_the_size_of_the_host(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    rows = [(i, own(i) + ("\nShare  this page" if i < 20 else "\nread more" if i < 39 else ""), "big") for i in range(1000)]
    rows += [(1000 + i, own(i) + "\nread more", None) for i in range(19)] + [(2000, rows[30][1], "big")]
    got = apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["n_line_words"] for r in got} == {i: 3 * (i < 20) for i, *_ in rows}
    assert all(split(r["text"]) == own(r["doc_id"]).split() for r in got if r["doc_id"] < 20)


def test_web_archive_round_trip(spark):
    pages = ["x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 50 + "é" * 777, None, "", "\n", "a\n\n\nb\n", "ü" * 50 + "end\r"]
    rows = [(i, f"http://example.org/{i}\r\nX: y", html) for i, html in enumerate(pages)] + [(50, None, pages[0])]
    path = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, chunk_chars=100)
    chunks = sorted(read_archives(spark, path, chunk_bytes=64).collect(), key=lambda r: r["chunk_number"])
    for i, html in enumerate(pages):
        own = [r for r in chunks if r["record_id"] == f"<urn:page:{i}>"]
        payload = (html or "").encode()
        assert b"".join(r["payload"] for r in own) == payload and own[-1]["is_last"]
        assert all(r["payload_digest"] == hashlib.sha256(payload[: r["payload_bytes"]]).hexdigest() for r in own)
    assert [(r["record_type"], r["refers_to"]) for r in chunks if r["record_id"] == "<urn:page:50>"] == [("revisit", "<urn:page:0>")]


def test_segment_matrices_equal_the_forward_recursion():
    rnd = np.random.default_rng(1)
    move, emit, start = rnd.dirichlet(np.ones(3), 3), rnd.dirichlet(np.ones(9), 3).T, rnd.dirichlet(np.ones(3))
    first = np.cumsum([0, 1, 64, 65, 300, 5])
    symbol = rnd.integers(0, 9, first[-1])
    for a, b, got in zip(first[:-1], first[1:], Segments(symbol, first, move, emit).ends(start)[0]):
        state, log = start, 0.0
        for s in symbol[a:b]:
            state = (state @ move) * emit[s]
            log, state = log + np.log10(state.sum()), state / state.sum()
        assert got == pytest.approx(log)


def test_likelihoods_cover_every_row(documents, texts):
    got = score_texts(documents, documents, rounds=(1.0,)).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"]) for r in got) == [(i, n := len(split(t)) + 1, n) for i, t in enumerate(texts)]
    nothing = score_texts(documents, documents.limit(0), rounds=(1.0,)).collect()
    assert len(nothing) == len(texts) and all(r["n_known"] == 0 for r in nothing)


def test_training_uses_every_text_in_each_round(spark):
    texts = ["left right " * 40, "up down " * 40]
    learn_from = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    score = lambda **rounds: [r["score"] for r in score_texts(learn_from, learn_from, states=3, **rounds).orderBy("doc_id").collect()]
    trained = score()
    assert trained == pytest.approx(score(rounds=(1.0,) * 12))
    assert trained == pytest.approx(score(rounds=(0.0,) + (1.0,) * 12))  # a round without texts does not end the training
    assert min(trained) > max(score(rounds=())) + 10


def test_maximal_segments_by_definition():
    rnd = random.Random(5)
    for _ in range(200):
        scores = [rnd.choice([-3, -2, -1, 1, 2, 4]) for _ in range(12)]

        def best(a, b):  # the greatest segment, then those left and right of it
            options = [(sum(scores[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            if not options or max(options)[0] <= 0:
                return []
            *_, i, j = max((s, n, k, i, j) for s, n, k, i, j in options)
            return [*best(a, i), (i, j), *best(j, b)]

        assert sum(s for *_, s in maximal_segments(np.array(scores, float))) == sum(sum(scores[a:b]) for a, b in best(0, 12))


def test_licences_by_sentences(spark):
    sentence = dict(known_sentences()[0])
    rows = [(1, "\n * ".join(sentence[x] for x in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"))), (2, sentence["mit-notice"]), (3, None), (4, "Foo. This project is licensed under the terms of the MIT license.")]
    got = find_licences(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["licences"]) for r in got) == [(1, ["BSD-3-Clause"]), (1, ["BSD-3-Clause"]), (2, []), (3, []), (4, ["MIT"])]


def test_every_licence_name_is_found_behind_every_verb(spark):
    verbs = ["made available", "available", "provided", "licensed", "licenced", "released", "distributed", "published"]
    names = [(i.removeprefix("under-"), text.removeprefix("Licensed under the ")) for i, text in known_sentences()[0] if text.startswith("Licensed under the ")]
    rows = [(licence, f"Foo.\nThis work is {verb} under {name}") for licence, name in names for verb in verbs]
    got = find_licences(spark.createDataFrame(rows, "licence string, text string")).collect()
    assert len(got) == len(rows) > 1000 and [r["text"] for r in got if r["licences"] != [r["licence"]]] == []


def test_standard_notices_of_every_licence(spark):
    sentences, rules = known_sentences()
    alone = {ids[0]: name.removesuffix("/named") for name, ids in rules.items() if len(ids) == 1}
    wrap = lambda text: "# Copyright 2020 Foo\n# " + "\n# ".join(textwrap.wrap(text, 70)) + "\n#\n# More words follow"
    rows = [([alone[i]], wrap(text)) for i, text in sentences if i in alone and not text.startswith(("SPDX", "License: "))]
    rows += [([alone[i]], f"Foo 1.0\n  {text}\nAuthor: Bar") for i, text in sentences if text.startswith("License: ")]
    rows += [([name.removesuffix("/named")], f"// SPDX-License-Identifier: {name.removesuffix('/named')}\nint x;") for name in rules]
    rows += [(["Apache-2.0", "MIT"], "# SPDX-License-Identifier: (MIT OR Apache-2.0)"), (["GPL-2.0-or-later"], "/* SPDX-License-Identifier: GPL-2.0+ */")]
    mit = dict(sentences)
    rows.append((["MIT"], f"MIT License\n\nCopyright (c) 2020 Foo\n\n{textwrap.fill(mit['mit-grant'], 70)}\n\n{textwrap.fill(mit['mit-notice'], 70)}\n"))
    got = find_licences(spark.createDataFrame(rows, "expected array<string>, text string")).collect()
    assert [(r["expected"], r["licences"], r["text"]) for r in got if r["licences"] != r["expected"]] == []


def test_everyday_grants_and_denials(spark):
    rows = [
        (["MIT"], "This project is licensed under the MIT License - see the LICENSE file for details."),
        (["MIT"], "The code is released under the MIT license (see LICENSE)."),
        (["Apache-2.0", "MIT"], "Licensed under either of Apache License, Version 2.0 or MIT license at your option."),
        (["GPL-3.0-or-later"], "Licensed under the GPL v3 or later."),
        (["GPL-2.0-only"], "Foo is free software, distributed under GNU GPL version 2."),
        (["MIT"], "License: MIT"), (["Apache-2.0"], "# Licence: Apache License 2.0"), (["MIT"], "Released under MIT."),
        ([], "This project is not licensed under the MIT License."), ([], "It is no longer available under the GPL v3."),
        ([], "The MIT License is short."), ([], "We met under the MIT dome."), ([], "Licensed under the Permit License."),
    ]
    got = find_licences(spark.createDataFrame([(*r, "x") for r in rows], "expected array<string>, text string, licence_key string")).collect()
    assert [(r["expected"], r["licences"], r["text"]) for r in got if r["licences"] != r["expected"]] == []
    assert all(r["licence_key"] == "x" for r in got) and sum(r["n_unknown"] for r in got) >= 3
