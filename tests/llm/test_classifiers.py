"""Classifiers by held-out accuracy, and rules and URL templates on small cases."""

import random
import re
from collections import Counter

import numpy as np

from docferry.llm import quality_neighbours, quality_rules, toxicity, url_templates
from docferry.llm.url_templates import Rule
from tests.llm.rows import SCHEMA, documents, nothing, sentence


def labelled(spark, spoil):
    """Made-up texts; every third is spoiled and labelled 1."""
    rng = random.Random(11)
    texts = [sentence(rng, 40) for _ in range(300)]
    rows = [(i, spoil(rng, t) if i % 3 == 0 else t, "", "", None, "", i) for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 3 == 0)) for i in range(300)], "doc_id int, a int, b int")
    return spark.createDataFrame(rows, SCHEMA), labels


def test_toxicity_chain_on_unseen_texts(spark):
    docs, labels = labelled(spark, lambda rng, t: t.replace(" ", f" {rng.choice(['vile', 'nasty', 'rotten'])} ", 3))
    chain = toxicity.train(docs, labels.where("doc_id < 200"), ["a", "b"])
    rows = toxicity.score(docs, chain).where("doc_id >= 200").collect()
    assert sum((r.b >= 0.5) == (r.doc_id % 3 == 0) for r in rows) >= 0.95 * len(rows)
    kept = toxicity.drop(documents(spark), chain, "b")
    assert kept.columns == documents(spark).columns and kept.count() > 60
    assert toxicity.score(documents(spark), toxicity.train(docs, labels.limit(0), ["a"])).first().a == 0.5
    assert toxicity.score(nothing(spark), chain).count() == 0


def test_nearest_neighbours_on_unseen_texts(spark):
    docs, labels = labelled(spark, lambda rng, t: t.upper().replace(" ", "!! "))
    model = quality_neighbours.train(docs, labels.where("doc_id < 200"), "a")
    rows = quality_neighbours.score(docs, model).where("doc_id >= 200").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in rows) >= 0.95 * len(rows)
    odd = quality_neighbours.score(documents(spark), model).collect()
    assert len(odd) == documents(spark).count() and all(0 <= r.score <= 1 for r in odd)
    assert quality_neighbours.score(docs, quality_neighbours.train(docs, labels.limit(0), "a")).first().score == 0.5


def test_quality_counts_equal_brute_force(spark):
    rng = random.Random(13)
    again = sentence(rng, 15)
    extra = [f"{again} x {again}\n{again}", "same " * 50, "a b\na b\n\n a b\n$ #", "w " * 8 + "z"]
    docs = documents(spark).unionByName(
        spark.createDataFrame([(900 + i, t, "", "s", None, "", i) for i, t in enumerate(extra)], SCHEMA)
    ).dropDuplicates(["doc_id"])
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for doc in docs.collect():
        text, row = doc.text or "", found[doc.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(inside))
        assert row.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
    assert quality_rules.judge(nothing(spark)).count() == 0


def test_common_lines_go_and_depleted_documents_with_them(spark):
    rng = random.Random(17)
    menu = sentence(rng, 25)
    texts = [f"{sentence(rng, 30)}\n{menu}\n{sentence(rng, 30)}" for _ in range(40)]
    texts += [f"{sentence(rng, 1)}\n{menu}\n{sentence(rng, 1)}"]
    copied = "\n".join(sentence(rng, 25) for _ in range(3))
    texts += [copied] * 40
    docs = spark.createDataFrame([(i, t, "", "host", None, "", i) for i, t in enumerate(texts)], SCHEMA)
    kept = {r.doc_id: r.text for r in quality_rules.clean(docs).collect()}
    assert 40 not in kept and len(kept) == 80
    assert all(kept[i] == "\n".join(texts[i].split("\n")[::2]) for i in range(40))
    assert all(kept[i] == copied for i in range(41, 81))


def test_url_rules_and_templates(spark):
    rules = [Rule("com", "/", "allow"), Rule("a.com", "/en/", "block"), Rule("www.a.com", "/en/", "allow")]
    urls = [
        "http://WWW.A.com/en/1?x", "https://b.a.com/en/x#y", "http://a.com", "http://xcom/en/", None, "no scheme",
        "http://b.com/en?://c.com/", "http://x.org/Ärger/1",
    ]
    urls += [f"http://h.org/ads/{i}" for i in range(60)] + [f"http://h.org/news/{i}" for i in range(60)]
    rows = [(i, u, "x", u is not None and "/ads/" in u if i % 2 else None) for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id int, url string, host string, bad boolean")
    found = {r.page_id: r for r in url_templates.judge_urls(pages, rules, blocked="bad").collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(8)] == [
        ("www.a.com", "/en/1", "www.a.com/en/"), ("b.a.com", "/en/x", "a.com/en/"), ("a.com", "", None),
        ("xcom", "/en/", None), ("", "", None), ("", "", None), ("b.com", "/en", "com/"), ("x.org", "/Ärger/1", None),
    ]
    assert [found[i].verdict for i in range(2)] == ["allow", "block"]
    assert all(found[i].verdict == ("block" if "/ads/" in urls[i] else "allow") for i in range(8, len(urls)))
    assert url_templates.judge_urls(pages.limit(0), rules).count() == 0


def test_common_lines_by_different_documents(spark):
    rng = random.Random(31)
    footer = [sentence(rng, 6) for _ in range(4)]
    refrain = sentence(rng, 6)
    texts = ["\n".join([sentence(rng, 40), *footer]) for _ in range(25)]
    texts += ["\n".join(sentence(rng, 9) + "\n" + refrain for _ in range(30))]
    texts += ["\n".join(sentence(rng, 20) for _ in range(3))] * 30
    texts += [sentence(rng, 25) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "", "s", None, "", i) for i, t in enumerate(texts)], SCHEMA)
    common = {r.doc_id: len(r.common) for r in quality_rules.judge(docs).where("doc_id < 100").collect()}
    assert all(common[i] == (4 if i < 25 else 0) for i in range(100))


def test_quality_tells_word_salad_from_sentences(spark):
    """Made-up texts in small letters only: sentences, and the same kind of words strung together at random."""
    rng = random.Random(17)
    words = [w for w in sentence(rng, 400).strip(".").split() if len(w) > 3]
    frames = ["the {} of the {} was {} by a {}", "when {} came to {} they had no {}", "it is not {} that makes {} so {}"]
    good = lambda: " ".join(rng.choice(frames).format(*rng.choices(words, k=4)) for _ in range(25))
    salad = lambda: " ".join(rng.choices(words, k=200))
    rows = [(i, good() if i % 2 else salad(), "", "", None, "", i) for i in range(300)]
    docs, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id int, a int")
    scores = quality_neighbours.score(docs, quality_neighbours.train(docs, labels, "a")).where("doc_id >= 200").collect()
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in scores) >= 0.95 * len(scores)


def test_votes_equal_brute_force():
    rng = random.Random(19)
    texts = [sentence(rng, rng.randint(3, 60)) for _ in range(80)] + [""]
    counts = np.array([quality_neighbours.run_counts(t) for t in texts])
    labels = np.array([rng.randint(0, 1) for _ in texts[:60]])
    model = quality_neighbours.Neighbours.fit(counts[:60], labels)
    vectors = model.vectors(counts)
    for vector, score in zip(vectors, model.score(counts)):
        near = sorted(((float(sum(a * b for a, b in zip(vector, k))), int(label)) for k, label in zip(vectors[:60], labels)), reverse=True)
        k = quality_neighbours.NEIGHBOURS
        votes = [(min(max(similar, 1e-3), 1) ** quality_neighbours.SHARPNESS, label) for similar, label in near[:k]]
        if near[k - 1][0] - near[k][0] > 1e-6:
            assert abs(score - sum(w * label for w, label in votes) / sum(w for w, _ in votes)) < 1e-3


def test_quality_of_no_documents(spark):
    assert quality_neighbours.score(nothing(spark), None).count() == 0
