"""Fingerprints, near-duplicates and line templates, against brute force."""

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np

from docferry.llm import line_templates, quality_rules, simhash, weighted_sampling
from tests.llm.rows import SCHEMA, documents, nothing, sentence


def test_masks_cover_every_pair_of_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a, b in combinations(range(64), 2))


def test_links_and_components_equal_brute_force(spark):
    rng = random.Random(3)
    values = {0, 1, 3, 7, 15, 31}  # a chain: neighbours differ in one bit, its ends in five
    for _ in range(60):
        value = rng.getrandbits(64)
        values |= {value, *(value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(rng.randint(0, 6)))}
    root = {v: v for v in values}
    for _ in values:
        for a, b in combinations(values, 2):
            if (a ^ b).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b], key=simhash._signed)
    signed = {simhash._signed(v): simhash._signed(r) for v, r in root.items()}
    edges = simhash.links(spark.createDataFrame([(v,) for v in signed], "fp bigint"), 2)
    found = {r.fp: r.root for r in simhash.components(edges).collect()}
    assert {v: found.get(v, v) for v in signed} == signed


def test_near_duplicates_of_odd_rows(spark):
    docs = documents(spark)
    rows = simhash.near_duplicates(docs).collect()
    component = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == docs.count()
    assert component[67] == 0 and component[60] == component[61] == component[62] == 60
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, c in component.items() if d == c}
    assert simhash.near_duplicates(nothing(spark)).count() == 0


def test_samples_estimate_weighted_similarity():
    rng, sampler, errors = random.Random(5), weighted_sampling.Sampler(), []
    for _ in range(60):
        a, b = sentence(rng, 150), sentence(rng, 150)
        mixed = a[: len(a) // 2] + b[: len(b) // 2]
        x, y = Counter(a.split()), Counter(mixed.split())
        near = weighted_sampling.likeness(sampler.fingerprint(a), sampler.fingerprint(mixed))
        errors.append(near - sum((x & y).values()) / sum((x | y).values()))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.1


def test_edits_take_the_next_document(spark, monkeypatch):
    monkeypatch.setattr(weighted_sampling, "RUN_ROWS", 9)
    docs = documents(spark).dropDuplicates(["doc_id"])
    rows = {r.doc_id: r for r in weighted_sampling.compare_edits(docs).collect()}
    texts = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    assert len(rows) == len(texts)
    for (key, text), (after, other) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert rows[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[key].near_next == weighted_sampling.likeness(rows[key].fingerprint, rows[after].fingerprint)
    assert rows[0].fingerprint == rows[67].fingerprint
    assert weighted_sampling.compare_edits(nothing(spark)).count() == 0


def test_lines_of_recurring_templates_go(spark):
    rng = random.Random(7)
    notice = "Page printed on {} by the desk of {} for all readers"
    rows = [
        f"{sentence(rng, 9)}\n{notice.format(i, rng.choice(['sales', 'news', 'law']))}\n{sentence(rng, 8)}"
        for i in range(30)
    ]
    copied = "\n".join(sentence(rng, 9) for _ in range(4))
    rows += [copied] * 30 + [None, "", "short line"]
    docs = spark.createDataFrame([(i, t, "", None, None, "", i) for i, t in enumerate(rows)], SCHEMA)
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    for i in range(30):
        assert found[i].text == "\n".join(rows[i].split("\n")[::2]) and found[i].n_dropped == 1
    assert all(found[i].text == rows[i] for i in range(30, 63))
    assert line_templates.drop_recurring_lines(nothing(spark)).count() == 0


def without_recurring(spark, texts):
    docs = spark.createDataFrame([(i, t, "", "", None, "", i) for i, t in enumerate(texts)], SCHEMA)
    return {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}


def test_passages_inside_long_lines_go(spark):
    rng = random.Random(17)
    passage = " ".join(sentence(rng, 12) for _ in range(5))
    own = [(sentence(rng, 60), sentence(rng, 60)) for _ in range(12)]
    texts = [f"{a} {passage} {b}" if i % 2 else f"{a}\n{passage}\n{b}" for i, (a, b) in enumerate(own)]
    found = without_recurring(spark, texts)
    assert all(found[i] == (" " if i % 2 else "\n").join(own[i]) for i in range(12))
    endless = sentence(rng, 300)[:-1]
    found = without_recurring(spark, [f"{a[:-1]} {endless} {b}" for a, b in own])
    assert all(len(found[i]) < len(a + b) + len(endless) / 4 for i, (a, b) in enumerate(own))


def test_documents_count_not_places(spark):
    rng = random.Random(19)
    footer = "\n".join(sentence(rng, 6) for _ in range(5))
    refrain = sentence(rng, 6)
    own = ["\n".join(sentence(rng, 20) for _ in range(3)) for _ in range(12)]
    song = "\n".join(f"{sentence(rng, 9)}\n{refrain}" for _ in range(15))
    found = without_recurring(spark, [*(f"{t}\n{footer}" for t in own), song])
    assert [found[i] for i in range(13)] == [*own, song]


def test_long_passages_need_few_documents(spark):
    rng = random.Random(23)
    long, short = "\n".join(sentence(rng, 20) for _ in range(3)), sentence(rng, 20)
    own = [[sentence(rng, 40), sentence(rng, 40)] for _ in range(8)]
    found = without_recurring(spark, [f"{a}\n{long if i < 4 else short}\n{b}" for i, (a, b) in enumerate(own)])
    assert all(found[i] == "\n".join(own[i]) for i in range(4))
    assert all(found[i] == f"{own[i][0]}\n{short}\n{own[i][1]}" for i in range(4, 8))


def test_fields_without_digits_stand_anywhere(spark):
    rng = random.Random(29)
    names = [sentence(rng, 2)[:-1] for _ in range(24)]
    lines = [f"Posted by {a} in the {b.replace(' ', '')} section" for a, b in zip(names, names[::-1])]
    short = [f"Filed under {name.replace(' ', '')} today" for name in names]
    own = [(sentence(rng, 30), sentence(rng, 30)) for _ in names]
    found = without_recurring(spark, [f"{a}\n{x}\n{y}\n{b}" for (a, b), x, y in zip(own, lines, short)])
    assert [found[i] for i in range(24)] == ["\n".join(pair) for pair in own]


def edited(rng, text, times):
    words = text.split(" ")
    for at in rng.sample(range(len(words)), times):
        words[at] = sentence(rng, 1)[:-1]
    return " ".join(words)


def test_short_pages_lose_what_they_share(spark):
    rng = random.Random(31)
    menu = "\n".join(sentence(rng, 12) for _ in range(5))
    own = [sentence(rng, 12) for _ in range(40)]
    pages = [f"{menu}\n{text}" for text in own]
    found = without_recurring(spark, pages)
    assert [found[i] for i in range(40)] == own
    docs = spark.createDataFrame([(i, t, "", "a", None, "", i) for i, t in enumerate(pages)], SCHEMA)
    assert all(len(r.common) == 5 and not r.kept for r in quality_rules.judge(docs).collect())
    passage = " ".join(sentence(rng, 15) for _ in range(20))
    own = [" ".join(sentence(rng, 10) for _ in range(5)) for _ in range(12)]
    found = without_recurring(spark, [f"{passage}\n{text}" for text in own])
    assert [found[i] for i in range(12)] == own


def test_edited_copies_keep_their_text(spark):
    rng = random.Random(37)
    article = "\n".join(" ".join(sentence(rng, 15) for _ in range(4)) for _ in range(6))
    copies = [edited(rng, article, 6) for _ in range(40)]
    found = without_recurring(spark, copies)
    assert sum(found[i] == text for i, text in enumerate(copies)) == 40
    docs = spark.createDataFrame([(i, t, "", "a", None, "", i) for i, t in enumerate(copies)], SCHEMA)
    assert all(r.kept and not r.common for r in quality_rules.judge(docs).collect())


def test_columns_of_the_caller_keep_their_values(spark):
    rng = random.Random(41)
    notice = sentence(rng, 9)
    rows = [(i, f"{sentence(rng, 20)}\n{notice}", f"m{i}", i, i) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, marked string, recurring bigint, row bigint")
    found = line_templates.drop_recurring_lines(docs).collect()
    assert {(r.doc_id, r.marked, r.recurring, r.row) for r in found} == {(i, m, n, row) for i, _, m, n, row in rows}
    assert all(r.n_dropped == 1 for r in found)
