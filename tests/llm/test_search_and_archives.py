"""Ranked search, vector codes and web archives, against brute force and round trips."""

import base64
import hashlib
import math
import re
from collections import Counter, defaultdict
from glob import glob

import numpy as np
import pytest
import zstandard

from docferry.llm import lexical_search, vector_codes, warc
from tests.llm.rows import documents, nothing

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def ranked(docs, queries, k):
    """All documents scored one by one; ties by id."""
    counts = [(d, Counter(TERM.findall(lower(text or "")))) for d, text in docs]
    counts = [(d, c) for d, c in counts if c]
    total, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for query, text in queries:
        found = []
        for d, c in counts:
            m = 25 + 75 * c.total() * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in TERM.findall(lower(text or ""))
            )
            if score > 0:
                found.append((-score, d))
        out += [(query, rank, d, -score) for rank, (score, d) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "POSTINGS_PER_PART", 500)
    monkeypatch.setattr(lexical_search, "TEXTS_AT_ONCE", 8)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 7)
    monkeypatch.setattr(lexical_search, "CELLS_AT_ONCE", 200)
    docs = documents(spark, 80)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    queries = [(i, (rows[i * 5][1] or "")[:150]) for i in range(12)] + [(20, None), (21, "absent"), (22, "ONE, two two; 漢字")]
    index = lexical_search.build_index(docs)
    found = lexical_search.search(index, spark.createDataFrame(queries, "item_id long, text string"), 4)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(rows, queries, 4)


def test_search_without_documents_or_queries(spark):
    asked = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert lexical_search.search(lexical_search.build_index(nothing(spark)), asked).count() == 0
    assert lexical_search.search(lexical_search.build_index(documents(spark, 3)), asked.limit(0)).count() == 0


def codes(vectors, parts, size, rounds):
    """Codes and codebooks by comparing every part with every entry, in Python's whole numbers."""
    width = len(vectors[0]) // parts
    pieces = [[[math.floor(4096 * x) for x in v[p * width:(p + 1) * width]] for v in vectors] for p in range(parts)]
    books = [part[:size] for part in pieces]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for part, book in zip(pieces, books):
            members = defaultdict(list)
            for piece in part:
                members[nearest(piece, book)[1]].append(piece)
            for i, group in members.items():
                book[i] = [sum(column) // len(group) for column in zip(*group)]
    found = [[nearest(piece, book) for piece in part] for part, book in zip(pieces, books)]
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    rows = [("".join(f"{part[v][1]:02x}" for part in found), sum(part[v][0] for part in found)) for v in range(len(vectors))]
    return rows, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("grid", [None, 2])
def test_codes_equal_brute_force(spark, grid):
    values = np.random.default_rng(7).normal(size=(150, 12)).astype(np.float32)
    if grid:  # coarse values give many ties
        values = np.round(values * grid) / grid
    vectors = values.tolist()
    odd = [(900, None, 1), (901, [0.0] * 11 + [None], 1), (902, [float("nan")] * 12, 1), (903, [float("-inf")] * 12, None), (904, [1.0], 2)]
    rows = [(i, v, i % 3 or None) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows[::-1] + odd, "vec_id long, embedding array<float>, label int")
    result = {r.vec_id: r for r in vector_codes.encode(table, parts=4, size=20, rounds=3).collect()}
    expected, digest = codes(vectors, 4, 20, 3)
    assert [(result[i].code, result[i].error) for i in range(len(vectors))] == expected
    assert len(result) == len(vectors) and {r.codebooks_sha256 for r in result.values()} == {digest}
    by_label = Counter()
    for (i, _, label), (_, error) in zip(rows, expected):
        by_label[label] += error
    assert all(result[i].label_error == by_label[label] for i, _, label in rows)
    assert vector_codes.encode(table.limit(0)).count() == 0


def test_archive_returns_every_page(spark, tmp_path):
    mark = warc.MARK * 3
    bodies = [f"<html><head><title>{i}</title></head><body>page {i * i} of the test</body></html>" for i in range(300)]
    bodies += [None, "", "", bodies[5], bodies[5], mark.decode(), "x\r\n\r\ny\n", "ü" * 70_000]
    rows = [(i, f"http://a.example/{i} ü\n" if i % 5 else None, body, "clash") for i, body in enumerate(bodies)]
    rows += [rows[7], (None, None, bodies[5], "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    path = warc.write_archive(pages, str(tmp_path / "archive"), large_group=4)
    found = warc.read_archive(spark, path).collect()
    assert len(found) == len(rows)
    first = {}
    for page, _, body, _ in rows:
        if page is not None:
            first[body or ""] = min(first.get(body or "", page), page)
    texts = {str(page): (body or "") for page, _, body, _ in rows}
    for r in found:
        body = texts[r.id] if r.id else bodies[5]
        data = body.encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        again = r.id is not None and int(r.id) > first[body]
        assert (r.record_type, r.refers_to) == (("revisit", str(first[body])) if again else ("response", None))
        assert r.payload == (None if again else data)


def test_files_open_with_their_own_dictionary(spark, tmp_path):
    """Reads a file as other tools do: dictionary first, then one frame after another."""
    rows = [(i, "http://a.example/", f"<html><body class='content main'>page number {i * 7919}</body></html>") for i in range(2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "archive"))
    records = 0
    for file in glob(f"{tmp_path}/archive/part-*"):
        data = open(file, "rb").read()
        size = int.from_bytes(data[4:8], "little")
        assert data[:4] == bytes.fromhex("5d2a4d18") and size > 0
        dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(data[8:8 + size]))
        text = zstandard.ZstdDecompressor(dictionary).stream_reader(data[8 + size:], read_across_frames=True).read()
        records += text.count(b"WARC/1.1\r\n")
        assert len(data) < len(text) / 3
    assert records == len(rows)


def test_archive_of_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archive(spark, warc.write_archive(pages, str(tmp_path / "none"))).count() == 0


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(1, "", "ab"), (2, "", "ab"), (3, "", "abc"), (4, "", "abc")], "page_id long, url string, html string")
    found = warc.read_archive(spark, warc.write_archive(pages, str(tmp_path / "small"), min_bytes=3)).collect()
    assert {(r.id, r.refers_to) for r in found} == {("1", None), ("2", None), ("3", None), ("4", "3")}
