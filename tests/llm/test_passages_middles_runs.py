"""Benchmark passages, fill-in-the-middle examples and repeated stretches against brute force, on
small rows made up for these tests."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetbite.llm import decontamination, fill_in_middle, periodic_runs

DOCS = "doc_id bigint, text string, found int, words string, item_id string"


def clash(rows):
    """Rows with extra columns whose names the operators use themselves."""
    return [(i, t, 1, "x", "y") for i, t in rows]


def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def folded_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [(m.group(), *m.span()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


@pytest.fixture(scope="module")
def items():
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(30)}" for _ in range(n)) for n in (25, 12, 10, 3, 40, 11)]
    texts += [texts[0], texts[1] + " end", "Ünï-cøde, twice: Ünï-cøde!", "", None, "--", "a\x85b c d e"]
    return [*((i, t) for i, t in enumerate(texts)), (0, texts[0]), (None, texts[4])]


@pytest.fixture(scope="module")
def texts(items):
    rng = random.Random(5)
    known = [t for _, t in items if t]
    out = [None, "", "...", "w1", known[3].upper(), known[8].replace("-", "  \n") + known[8]]
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            words = rng.choice(known).split()
            start = rng.randrange(len(words))
            parts.append(rng.choice([" ", ", ", " ", "é "]).join(words[start:start + rng.randrange(5, 45)]))
        out.append(" - ".join(parts))
    return [*out, out[9], f"{'filler' * 90} é, " * 2_200 + known[0] + f" {'x' * 700}" * 1_500 + " " + known[1]]


def expected_passages(text, items):
    words = folded_words(text)
    plain = [w for w, *_ in words]
    hit, names = np.zeros(len(words) + 2, int), set()
    for item, body in items:
        body = [w for w, *_ in folded_words(body)]
        for i in range(max(len(body) - 9, min(len(body), 1))):
            window = body[i:i + 10]
            for at in range(len(words) - len(window) + 1):
                if plain[at] == window[0] and plain[at:at + len(window)] == window:
                    hit[at + 1:at + 1 + len(window)] = 1
                    names |= {str(item)} - {"None"}
    edges = np.flatnonzero(np.diff(hit))
    spans = [(int(a), int(b - a), words[a][1], words[b - 1][2]) for a, b in zip(edges[::2], edges[1::2])]
    return len(words), spans, sorted(names)


@pytest.mark.parametrize("max_patterns", [100_000, 40])
def test_passages_equal_a_search_for_every_window(spark, items, texts, max_patterns):
    docs = spark.createDataFrame(clash(enumerate(texts)), DOCS)
    tests = spark.createDataFrame([(i, t, "z") for i, t in items], "item_id bigint, text string, words string")
    found = decontamination.find_passages(docs, tests, max_patterns=max_patterns)
    assert found.columns == docs.columns
    rows = {r["doc_id"]: r["found"] for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        got = rows[i]
        assert (got["n_words"], [tuple(p) for p in got["passages"]], got["items"]) == (
            expected_passages(text, items)), i
    assert decontamination.find_passages(no_docs(spark), tests).count() == 0


def test_without_items_nothing_is_found(spark):
    docs = spark.createDataFrame(clash([(1, "a b c"), (None, None)]), DOCS)
    nothing = spark.createDataFrame([(1, None), (2, " - ")], "item_id bigint, text string")
    for tests in (nothing, nothing.limit(0)):
        found = decontamination.find_passages(docs, tests).orderBy("doc_id")
        assert [tuple(r["found"]) for r in found.collect()] == [(0, [], []), (3, [], [])]


def test_places_in_utf8_equal_places_in_characters():
    rng = random.Random(6)
    texts = ["".join(rng.choice("aé€😀\0\x7f") for _ in range(rng.randrange(40))) for _ in range(500)]
    texts += ["", "é" * 100_001]
    array = pa.array(["skipped é", *texts, "also €"])[1:-1]
    a, b = [np.array([rng.randrange(2**32) for _ in texts]) for _ in range(2)]
    found = fill_in_middle.cut_places(array, a, b)
    for i, text in enumerate(texts):
        low, high = sorted((int(a[i]) % (len(text) + 1), int(b[i]) % (len(text) + 1)))
        assert [int(found[c][i]) for c in found] == [
            len(text), low, len(text[:low].encode()), high, len(text[:high].encode())]


def expected_middle(key, text):
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    text = text or ""
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middle_examples_and_their_texts(spark):
    rng = random.Random(7)
    rows = [(i, "".join(rng.choice("<PSM> é€😀\n") for _ in range(rng.randrange(12)))) for i in range(400)]
    rows += [(None, "no key"), (1000, None), (1001, "é" * 700_001), rows[5], (1002, "a<P>b"), (-7, "ab")]
    docs = spark.createDataFrame(clash(rows), DOCS)
    made = fill_in_middle.fill_in_middle(docs, out="found").withColumn(
        "original", fill_in_middle.original_text("found"))
    assert made.columns == [*docs.columns, "original"]
    got = sorted(((r["doc_id"], *r["found"], r["original"]) for r in made.collect()), key=str)
    assert got == sorted(((i, *expected_middle(i, t), t or "") for i, t in rows), key=str)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(no_docs(spark)).count() == 0


def expected_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng):
    n, kinds = rng.choice([0, 1, 5, 6, 7, 20, 60, 150]), rng.choice([1, 2, 2, 3, 50])
    words = [f"v{rng.randrange(kinds)}" for _ in range(n)]
    if n > 10 and rng.random() < 0.6:
        a = rng.randrange(n)
        p = 1 + rng.randrange((n - a) // 4 + 1)
        words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
    return words


def test_common_lengths():
    rng = random.Random(8)
    for kinds in (1, 2, 5):
        words = np.array([rng.randrange(kinds) for _ in range(200)])
        common = periodic_runs.CommonLengths(words)
        a, b = np.triu_indices(len(words), 1)
        for i, j, n in zip(a.tolist(), b.tolist(), common(a, b).tolist()):
            assert (words[i:i + n] == words[j:j + n]).all() and (j + n == len(words) or words[i + n] != words[j + n])


def test_runs_equal_a_scan_of_every_period(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(i, "\x0b \n".join(repetitive(rng))) for i in range(300)]
    rows += [(900, None), (901, " \n"), (None, "a " * 9), rows[3], (902, "A a " * 5 + "\x85   " * 7),
             (903, "x y z " * 30_000)]
    docs = spark.createDataFrame(clash(rows), DOCS)
    collapsed = periodic_runs.collapse_runs(docs)
    assert collapsed.columns == docs.columns
    got = collapsed.withColumn("best", periodic_runs.strongest_run()).collect()
    expected = {}
    for i, text in rows[:-1]:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = expected_runs(words)
        dropped = {j for s, n, q in runs for j in range(s + q, s + n)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        expected[i] = runs, " ".join(w for j, w in enumerate(words) if j not in dropped), best
    expected[903] = [(0, 90_000, 3)], "x y z", (0, 90_000, 3)
    assert len(got) == len(rows)
    for r in got:
        runs, text, best = expected[r["doc_id"]]
        assert [tuple(x) for x in r["found"]["runs"]] == runs
        assert r["found"]["collapsed"] == text and (tuple(r["best"]) if r["best"] else None) == best
    assert sum(len(runs) > 1 for runs, *_ in expected.values()) > 20
    assert periodic_runs.collapse_runs(no_docs(spark)).count() == 0


def test_periods_in_small_blocks(monkeypatch):
    rng = random.Random(10)
    monkeypatch.setattr(periodic_runs, "PAIRS", 7)
    for _ in range(50):
        words = repetitive(rng)
        numbers = np.array([int(w[1:]) for w in words], np.int64)
        found = periodic_runs.find_runs(numbers, np.array([len(words)]))
        assert [tuple(r) for r in found.tolist()] == expected_runs(words)
