"""Corpus operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pillbox.llm import (attention, embeddings, licences, mixing, packing, quality_ranking, quality_rules,
                         simhash, statistics, toxicity, warc)
from pillbox.llm.components import connected_components
from pillbox.llm.subwords import encode, vocabulary_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FIELDS = "doc_id long, text string, source string, n_words int, score string, component_id string"
ODD_TEXTS = [None, "", " \t\n", "One", "two words", "a b c d e f", " é  x", "word " * 30_000, "A <|endoftext|> b",
             "the same line\nthe same line\n\nthe same line", "🙂 　 mixed Ünïcode", "x" * 50_000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with a repeated row, a null id, null sources and columns named like results."""
    rows = [(i, text, [None, "a", "b"][i % 3], 7, "s", "c") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[5:6] + [(None, "no id here", None, None, None, None)], FIELDS)


@pytest.fixture(scope="module")
def made_up(spark):
    """Documents of random words from a small vocabulary, with copies; labels follow a marker word and plain symbols."""
    pick, rows, labels = np.random.default_rng(3), [], []
    words = ["".join(pick.choice(list("abcdefgh"), pick.integers(2, 6))) for _ in range(150)]
    for i in range(600):
        text = " ".join(pick.choice(words, pick.integers(20, 90))) + "."
        toxic, good = i % 7 == 0, i % 5 != 0
        if toxic:
            text += " vilest scum"
        if not good:
            text = text.replace(" ", " ### ")
        rows.append((i, text, f"s{i % 4}"))
        labels.append((i, int(good), int(toxic)))
    rows += [(600 + i, rows[i][1], "s0") for i in range(40)]
    return (spark.createDataFrame(rows, "doc_id long, text string, source string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_components(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(500, 400), (401, 400), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {500: 400, 401: 400, 400: 400}


def test_embedding_links_equal_brute_force(spark):
    pick = np.random.default_rng(8)
    centres = pick.normal(size=(12, 16))
    vectors = np.concatenate([c + pick.normal(size=(40, 16)) * s for c, s in zip(centres, np.linspace(0.05, 0.4, 12))])
    vectors = np.concatenate([vectors, vectors[:9], 3 * vectors[9:12]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0, None] * 8), (1004, [1.0]), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd + rows[:2], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(table, window=16).collect()}

    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    smallest = np.arange(len(linked))
    for _ in linked:
        smallest = np.array([smallest[row].min() for row in linked])
    assert found == {i: (int(linked[i].sum()) - 1, int(smallest[i])) for i in range(len(linked))} | {
        i: (0, i) for i in range(1000, 1005)} | {None: (0, None)}
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def test_large_embedding_groups_are_counted_in_blocks(spark):
    pick = np.random.default_rng(4)
    vectors = pick.normal(size=16) + pick.normal(size=(300, 16)) * 0.25
    members = spark.createDataFrame([(i, v.tolist(), 1, 0) for i, v in enumerate(vectors)],
                                    "id long, vector array<double>, copies long, component long")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = embeddings.count_links(members, 16, 0.95, block=64).orderBy("id").toPandas()
    assert found["n_links"].tolist() == ((unit @ unit.T >= 0.95).sum(1) - 1).tolist()


def test_counts_of_whole_texts(spark, odd_docs, made_up):
    found = quality_rules.apply_rules(odd_docs, made_up[1]).where("doc_id IS NOT NULL").collect()
    for row in found:
        text = ODD_TEXTS[row.doc_id] or ""
        words, covered = WORD.findall(text), set()
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        for i in range(len(words) - 4):
            if windows[tuple(words[i:i + 5])] > 1:
                covered |= set(range(i, i + 5))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)), row.doc_id
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_labelled_samples_are_bounded_and_count_ids_once(spark):
    labels = spark.range(5000).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS quality")
    rows = spark.range(5000).selectExpr("id AS doc_id", "id * 1.5 AS size").unionByName(
        spark.range(3000).selectExpr("7L AS doc_id", "id * 1.0 AS size"))
    every = statistics.labelled_sample(rows, labels, "quality", 5000)
    assert every["doc_id"].tolist() == list(range(5000)) and every["size"][7] == 0 and (every["label"] == every["doc_id"] % 2).all()
    some = statistics.labelled_sample(rows, labels, "quality", 1000)
    assert 700 < len(some) <= 1000 and some.equals(statistics.labelled_sample(rows, labels, "quality", 1000))


def test_trees_keep_monotonic_features():
    pick = np.random.default_rng(2)
    x = pick.uniform(size=(800, 3))
    trees = quality_rules.train_trees(x, (x[:, 0] + pick.normal(0, 0.3, 800) < 0.5).astype(float), np.array([-1, 0, 0]))
    raised = np.repeat(pick.uniform(size=(1, 3)), 50, axis=0)
    raised[:, 0] = np.linspace(0, 1, 50)
    assert (np.diff(quality_rules.score_trees(trees, raised)) <= 1e-12).all()


@pytest.mark.parametrize(("learn", "label"), [(quality_ranking.rank_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_held_out_labels_are_predicted(made_up, learn, label):
    docs, labels = made_up
    scored = learn(docs, labels.where("doc_id % 3 != 0")).join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert ((scored["score"] >= 0.3) == scored[label]).mean() > 0.95
    assert scored["score"].between(0, 1).all()


def test_quality_learns_from_every_label(spark):
    """The only bad document among 25,000 is told apart."""
    docs = spark.range(25_000).selectExpr("id AS doc_id", "IF(id = 1, '### ### ### ###', 'plain words of some length') AS text")
    scored = quality_ranking.rank_quality(docs, docs.selectExpr("doc_id", "IF(doc_id = 1, 0, 1) AS quality"))
    assert [r.doc_id for r in scored.where("score < 0.3").collect()] == [1]


def test_quality_weights_balance_all_pairs(spark):
    pick = np.random.default_rng(9)
    x, y = pick.uniform(size=(300, len(statistics.FEATURES))), pick.uniform(size=300)
    y = (x[:, 0] + 0.5 * y > 0.6).astype(int)
    rows = [(int(label), *values.tolist()) for label, values in zip(y, x)]
    ranking = quality_ranking.train_ranking(spark.createDataFrame(rows, ["label", *statistics.FEATURES]))
    steps = quality_ranking._steps(x, ranking.knots)
    difference = (steps[y == 1][:, None] - steps[y == 0]).reshape(-1, steps.shape[1])
    slope = 20 * len(x) * (difference / (1 + np.exp(difference @ ranking.weights))[:, None]).mean(0)
    np.testing.assert_allclose(slope, 3 * ranking.weights, atol=0.03 * 3 * np.abs(ranking.weights).max())


def test_nearest_examples_equal_brute_force():
    import pandas as pd
    pick, term_weights = np.random.default_rng(6), np.linspace(1, 3, 40)**2
    rows = [np.unique(pick.integers(0, 40, pick.integers(1, 12))) for _ in range(400)]
    counts = [pick.integers(1, 4, len(r)) for r in rows]
    examples = pd.DataFrame({"doc_id": range(400), "label": 0, "votes": 1.0, "terms": rows, "counts": counts})
    index = toxicity.build_index(examples, np.arange(40, dtype=np.uint64), term_weights, 1.0)
    vectors = np.zeros((400, 40))
    for i, (terms, n) in enumerate(zip(rows, counts)):
        vectors[i, terms] = (1 + np.log(n)) * term_weights[terms]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    distinct = vectors[sorted({(tuple(t), tuple(n)): i for i, (t, n) in enumerate(zip(rows, counts))}.values())]
    assert len(index.ids) == len(distinct) and index.votes.sum() == 400
    for terms, query in zip(rows[:80], vectors):
        places, cosines = toxicity.nearest(index, terms, query[terms], k=10)
        exact = np.sort(distinct @ query)[::-1][:10]
        np.testing.assert_allclose(cosines, exact[exact > 0])
        np.testing.assert_allclose(vectors[index.ids[places]] @ query, cosines)


def test_texts_scored_together_equal_texts_scored_alone(made_up, odd_docs, monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON", 3)
    docs, labels = made_up
    index = toxicity.learn_examples(docs.select("doc_id", "text"), labels)
    assert 0 < len(index.matrix) < len(index.vocabulary)  # both ways of comparing take part
    texts = pa.array([r.text for r in docs.limit(150).collect() + odd_docs.collect()] + ["vilest unheard-of"])
    together = toxicity.votes(index, *toxicity.text_terms(texts), len(texts))
    alone = [toxicity.vote(index, *toxicity.text_terms(texts.slice(i, 1))[1:]) for i in range(len(texts))]
    np.testing.assert_allclose([score for score, _ in together], [score for score, _ in alone])
    assert [ids for _, ids in together] == [ids for _, ids in alone]


def test_whole_texts_are_compared_over_all_terms(spark, made_up):
    """Cosines from plain word counts of the texts equal those that the index finds."""
    docs, labels = made_up
    index = toxicity.learn_examples(docs.select("doc_id", "text"), labels)
    texts = {r.doc_id: Counter(re.findall("[a-z]+", r.text.lower())) for r in docs.collect()}
    found = Counter(word for text in texts.values() for word in text)
    label = {r.doc_id: r.toxic for r in labels.collect()}

    def weight(word):
        table = np.array([[sum((word in texts[i]) == has and label[i] == toxic for i in label) for toxic in (0, 1)] for has in (True, False)], float)
        expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
        evidence = 2 * sum(o * np.log(o / e) for o, e in zip(table.ravel(), expected.ravel()) if o)
        return (np.log((1 + len(texts)) / (1 + found[word])) + 1) * (0.05 + 0.95 * (evidence / (evidence + 24))**2)

    weights = {word: weight(word) for word in found}

    def unit(text):
        values = {w: (1 + np.log(n)) * weights[w] for w, n in text.items()}
        return values, np.sqrt(sum(v * v for v in values.values()))

    units = {i: unit(text) for i, text in texts.items()}
    for i in range(0, 600, 60):
        _, evidence = toxicity.vote(index, *toxicity.text_terms(pa.array([" ".join(texts[i].elements())]))[1:])
        cosines = {j: sum(v * units[j][0].get(w, 0) for w, v in units[i][0].items()) / units[i][1] / units[j][1] for j in label}
        nearest = sorted(cosines.values(), reverse=True)[:3]
        np.testing.assert_allclose([cosines[j] for j in evidence], nearest)


def test_rare_toxicity_is_found(spark):
    """One document in a hundred is toxic; each has two of three words that one clean document in a hundred has, too."""
    pick, telling = np.random.default_rng(12), ["vilest", "scum", "filth"]  # made up for the test
    words = ["".join(pick.choice(list("abcdefghij"), pick.integers(2, 7))) for _ in range(800)]
    rows, labels = [], []
    for i in range(6000):
        text = list(pick.choice(words, pick.integers(20, 80)))
        toxic = i % 100 == 0
        text += list(pick.choice(telling, 2, replace=False)) if toxic else [t for t in telling if pick.random() < 0.01]
        pick.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels.where("doc_id % 3 != 0")).join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    caught = scored["score"] >= 0.3
    assert caught[scored["toxic"] == 1].mean() >= 0.9
    assert caught[scored["toxic"] == 0].mean() <= 0.01


def test_mix_comes_near_its_targets(made_up):
    docs = made_up[0]
    mixed = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    sizes = mixed.groupby("source")["size"].sum()
    level = dict(zip(sorted(sizes.index), (5, 2, 1, 5)))
    expected = {s: sizes.sum() * w / 13 for s, w in level.items()}
    for source, rows in mixed.groupby("source"):
        assert rows["target"].iloc[0] == pytest.approx(expected[source])
        assert abs(rows["taken"].sum() - expected[source]) <= 2 * 92
    assert (mixed["taken"] <= 3 * mixed["size"]).all()


def fingerprint(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_links_equal_brute_force(spark, made_up):
    texts = [r.text for r in made_up[0].limit(250).collect()]
    texts += [t + " end" for t in texts[:60]] + ODD_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = np.array([fingerprint(t or "") for t in texts], np.uint64)
    for bits in (2, 8):
        found = simhash.near_duplicates(docs, max_bits=bits).orderBy("doc_id").toPandas()
        assert (found["fingerprint"].to_numpy().view(np.uint64) == prints).all()
        linked, smallest = np.bitwise_count(prints[:, None] ^ prints) <= bits, np.arange(len(prints))
        for _ in range(30):
            smallest = np.array([smallest[row].min() for row in linked])
        assert found["component_id"].tolist() == smallest.tolist()


def test_archives_round_trip(spark):
    bodies = ["<p>one</p>", None, "", "é" * 40, "<p>one</p>", "x" * 5000, "y"]
    pages = spark.createDataFrame([(i, None if i == 6 else f"http://a.example/{i} é", b, 1) for i, b in enumerate(bodies)],
                                  "page_id long, url string, html string, chunk int")
    chunks = warc.read_archives(warc.write_archives(pages, chunk_bytes=1000), chunk_bytes=700).toPandas()
    found = {r.page_id: r for r in chunks[chunks["is_last"]].itertuples()}
    last = {b or "": i for i, b in enumerate(bodies)}
    for i, body in enumerate(bodies):
        payload = (body or "").encode()
        assert found[i].payload_bytes == len(payload)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if last[body or ""] == i:
            stored = chunks[chunks["page_id"] == i].sort_values("chunk")["data"]
            assert found[i].record_type == "response" and b"".join(stored) == payload
        else:
            assert (found[i].record_type, found[i].refers_to) == ("revisit", last[body or ""])
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_every_archive_is_read_by_its_own_task(spark):
    pages = spark.range(0, 400, 1, 20).selectExpr("id AS page_id", "'http://a.example/' || id AS url", "'page ' || id AS html")
    archives = warc.write_archives(pages.repartition(20))
    chunks = warc.read_archives(archives, with_data=False)
    assert chunks.select(F.spark_partition_id()).distinct().count() == archives.count() >= 8


def test_packing_places_every_id_once(spark, odd_docs):
    pieces = packing.pack_documents(odd_docs.where("doc_id IS NOT NULL").distinct(), capacity=64).toPandas()
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, rows in pieces.sort_values("piece").groupby("doc_id"):
        ids = np.array(reader.encode(ODD_TEXTS[doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        assert b"".join(rows["ids"]) == ids.tobytes()
        assert rows["start"].tolist() == (rows["length"].cumsum() - rows["length"]).tolist()
        assert (rows["length"].iloc[1:] == 64).all()
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["length"].sum() <= 64
        assert rows["offset"].tolist() == (rows["length"].cumsum() - rows["length"]).tolist()
    assert packing.pack_documents(odd_docs.limit(0)).count() == 0


def fewest_bins(sizes: tuple[int, ...], capacity: int) -> int:
    best = len(sizes)

    def put(at: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if at == len(sizes):
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + sizes[at] <= capacity:
                put(at + 1, bins[:i] + [bins[i] + sizes[at]] + bins[i + 1:])
        put(at + 1, [*bins, sizes[at]])

    put(0, [])
    return best


def test_fixed_sets_leave_a_best_packing_possible():
    pick = np.random.default_rng(1)
    for _ in range(150):
        sizes = sorted(pick.integers(1, 21, 8).tolist(), reverse=True)
        fixed, left = packing.fix_dominating(Counter(sizes), 20)
        rest = tuple(sorted((s for s, n in left.items() for _ in range(n)), reverse=True))
        assert sum(b.count for b in fixed) + fewest_bins(rest, 20) == fewest_bins(tuple(sizes), 20), sizes


def test_licences_of_whole_texts_and_parts(spark):
    texts = ["Copyright 2020 Somebody\n" + licences.MIT.upper().replace(",", ""), "prose\n\nLicenced under the MIT licence!\nmore",
             "SPDX-License-Identifier:   ISC", "no licence here", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text_licence, r.licences) for r in licences.scan_licences(docs).collect()}
    assert found == {0: ("MIT", ["MIT"]), 1: (None, ["MIT"]), 2: ("ISC", ["ISC"]), 3: (None, []), 4: (None, []), 5: (None, [])}
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_long_lists_of_copyright_owners_are_left_out(spark):
    owners = "Copyright (c) 2020 " + ", ".join(f"Owner Number {i}" for i in range(120))
    docs = spark.createDataFrame([(1, f"{owners}\n\n{licences.MIT}"), (2, f"{owners[:600]} {licences.MIT}")], "doc_id long, text string")
    assert {r.text_licence for r in licences.scan_licences(docs).collect()} == {"MIT"}


MIT_AS_PUBLISHED = """MIT License

Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
ISC_AS_PUBLISHED = """ISC License

Copyright (c) 2004-2010 by Somebody ("SB")
Copyright (c) 1995-2003 by Somebody Else
All rights reserved.

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""


def text_licences(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text_licence for r in licences.scan_licences(docs).orderBy("doc_id").collect()]


def test_licence_texts_are_found_in_any_line_wrapping(spark):
    published = [MIT_AS_PUBLISHED, ISC_AS_PUBLISHED]
    wrapped = [textwrap.fill(" ".join(text.split()), width) for text in published for width in (40, 72, 79, 100)]
    assert text_licences(spark, published) == ["MIT", "ISC"]
    assert text_licences(spark, [" ".join(text.split()) for text in published]) == ["MIT", "ISC"]
    assert text_licences(spark, [text[text.index("Permission"):] for text in wrapped]) == ["MIT"] * 4 + ["ISC"] * 4
    assert text_licences(spark, ["Copyright holders may object.\nLicensed under the MIT License."]) == [None]


def test_long_licence_texts_are_found_whole(spark):
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only",
             "LGPL-3.0-only", "MPL-2.0"]
    texts = [(licences.TEXTS / f"{name}.txt").read_text() for name in names]
    paragraphs = [re.split(r"\n\s*\n", text) for text in texts]
    assert text_licences(spark, texts) == names
    assert text_licences(spark, [" ".join(text.split()) for text in texts]) == names
    assert text_licences(spark, ["\n\n".join(textwrap.fill(" ".join(p.split()), 60) for p in parts) for parts in paragraphs]) == names
    assert text_licences(spark, [text[:len(text) // 2] for text in texts]) == [None] * len(names)
    owned = "BSD 3-Clause License\n\nCopyright (c) 2021, Somebody\nAll rights reserved.\n\n" + texts[2].replace("\n1. ", "\n* ")
    assert text_licences(spark, [owned.replace("\n2. ", "\n* ").replace("\n3. ", "\n* ")]) == ["BSD-3-Clause"]


def test_attention_chances_sum_to_one_and_ignore_the_future():
    pick = np.random.default_rng(0)
    ids = pick.integers(0, 30, 4000)
    model = attention.train(ids, np.full(40, 100), 600, 599, epochs=2)
    text = ids[:70]
    chances = [np.exp(attention.log_chances(model, np.append(text, i), np.array([71]))[-1]) for i in range(600)]
    assert sum(chances) == pytest.approx(1, abs=1e-4)
    whole = attention.log_chances(model, text, np.array([70]))
    np.testing.assert_allclose(attention.log_chances(model, text[:50], np.array([50])), whole[:50], atol=1e-4)


def test_subword_files_agree():
    path = vocabulary_file()
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in filter(None, ODD_TEXTS):
        assert encode(text, path).tolist() == reader.encode(text, add_special_tokens=False).ids
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "x <|endoftext|>" + "\r\n \t" * 20_000 + "y"):
        assert encode(text, path).tolist() == reader.encode(text, add_special_tokens=False).ids
    assert len(encode("<|endoftext|>" + " " * 60_000, path, markers=False)) > len(encode("<|endoftext|>" + " " * 60_000, path))
    assert zlib.crc32(encode("ab", path).tobytes()) == zlib.crc32(np.array(reader.encode("ab").ids, "<u4").tobytes())


def test_stages_decide_by_row_where_ids_are_null_or_shared(spark, made_up, tmp_path):
    docs, labels = made_up
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    clean, toxic, bad = (docs.where(f"doc_id = {i}").first().text for i in (1, 7, 5))
    odd = [(i, f"{text} {word}", "s0") for i in (None, 9_000) for text, word in ((clean, "abc"), (toxic, "abd"), (bad, "abe"))]
    mixed = docs.unionByName(spark.createDataFrame(odd, docs.schema))

    def left(stage, rows):
        return [(r.doc_id, r.text) for r in stage(spark, rows, str(tmp_path)).where("doc_id IS NULL OR doc_id = 9000").collect()]

    assert not {(i, text) for i, text, _ in (odd[1], odd[4])} & set(left(corpus_pipeline.drop_toxic, mixed))
    assert {(i, text) for i, text, _ in (odd[0], odd[3])} <= set(left(corpus_pipeline.drop_toxic, mixed))
    assert not {(i, text) for i, text, _ in (odd[2], odd[5])} & set(left(corpus_pipeline.drop_low_quality, mixed))
    copies = spark.createDataFrame([(None, clean, "s0"), (None, clean, "s1"), (None, clean, "s1"), (9_000, toxic, "s0"), (9_000, bad, "s0")], docs.schema)
    assert sorted(left(corpus_pipeline.drop_near_duplicates, copies), key=str) == sorted([(None, clean), (9_000, toxic), (9_000, bad)], key=str)
