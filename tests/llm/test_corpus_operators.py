"""Corpus operators against brute force, on small rows made up for these tests."""

import collections
import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetbite.llm import (chat, exact_dedup, fingerprints, languages, licenses, mixing,
                           near_duplicates, ngram_model, packing, sharding)
from fleetbite.llm.components import connected_components
from fleetbite.llm.elias_fano import EliasFanoSet, encode
from fleetbite.llm.words import shingles, word_codes

SCHEMA = "doc_id bigint, text string, lang string, source string, _part int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, odd white space, nulls, repeated rows and one long text."""
    rng = random.Random(1)
    base = [sentence(rng, rng.choice([3, 8, 40, 120])) for _ in range(60)]
    near = [" ".join(w if rng.random() > 0.01 else "new" for w in t.split()) for t in base[:30]]
    texts = [*base, *near, base[5], base[5], base[5].upper(), None, "", " \n\t ", "one", "a\x0bb\x85c d",
             "Éa ÉA ss. x.", sentence(rng, 9000)]
    out = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 1) for i, t in enumerate(texts)]
    return [*out, out[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def word_set(text, n=5):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lower.encode().split()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def test_exact_groups(docs, rows, no_docs):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    expected = sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                       hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows)
    assert sorted(tuple(r) for r in exact_dedup.duplicate_groups(docs).collect()) == expected
    kept = exact_dedup.merge_copies(docs)
    assert kept.columns == [*docs.columns, "group_size"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.duplicate_groups(no_docs).count() == 0


def test_near_groups_equal_all_pairs(docs, rows, no_docs):
    sets = {i: word_set(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {
        (i, len(sets[i]), group[i]) for i in sets}
    assert len({g for i, g in group.items() if g != i}) > 5
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_every_pair_alike_enough_shares_an_offered_block():
    rng = np.random.default_rng(3)
    seen = rng.integers(0, 50, near_duplicates.COUNTERS)
    for n in (1, 2, 5, 9, 17, 60, 300):
        for _ in range(40):
            a = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
            drop = rng.integers(0, n // 5 + 1)
            b = a[np.sort(rng.permutation(n)[drop:])]
            keys = [{int(k) for band, most in near_duplicates.size_bands(len(s), 80)
                     for k in near_duplicates.offered_keys(s, band, most, seen)} for s in (a, b)]
            assert keys[0] & keys[1]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a bigint, b bigint")
    found = dict(tuple(r) for r in connected_components(links).collect())
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_word_codes_ignore_ascii_case_and_space():
    assert (word_codes("Ab\tcD  ab\n") == word_codes(" aB cd Ab")).all()
    assert len(word_codes("a\x0bb\x85c d")) == 3 and not len(word_codes(" \n"))
    assert word_codes("ab")[0] != word_codes("ba")[0] and len(shingles("a b c")) == 1


def test_sets_find_only_what_they_hold():
    rng = np.random.default_rng(5)
    for top in (10, 1000, 2**40, 2**63):
        values = np.unique(rng.integers(0, top, 700, dtype=np.uint64))
        known = EliasFanoSet(encode(values))
        asked = np.concatenate([values, rng.integers(0, 2**63, 500, dtype=np.uint64), values + np.uint64(1)])
        place = {int(v): i for i, v in enumerate(values)}
        assert known.find(asked).tolist() == [place.get(int(v), -1) for v in asked]
    assert EliasFanoSet(encode(values[:0])).find(values).max() == -1


def test_trigram_model_counts_and_sums_to_one(spark, docs, rows, no_docs):
    model = ngram_model.train(docs, parts=3)
    counts = collections.Counter(
        w for _, t, *_ in rows for w in [*(t or "").encode().lower().split(), None])
    assert (model.tokens, model.distinct) == (sum(counts.values()), len(counts))
    scores = {r["doc_id"]: r for r in ngram_model.score(docs, model).collect()}
    for doc_id, text, *_ in rows:
        tokens = [*(text or "").encode().lower().split(), None]
        base = sum(math.log10((counts[w] + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
                   for w in tokens)
        assert scores[doc_id]["n_tokens"] == scores[doc_id]["n_known"] == len(tokens)
        assert scores[doc_id]["base_score"] == pytest.approx(base)
    # After any context, the words of the vocabulary and an unseen one share a probability of 1.
    words = [w.decode() for w in counts if w] + ["never-seen"]
    for context in ("w1", "w1 w2", rows[2][1]):
        total = context + " "
        more = spark.createDataFrame([(i, total + w) for i, w in enumerate(words)] + [(-1, context)],
                                     "doc_id bigint, text string")
        scorer = ngram_model.Scorer(model)
        codes = [np.concatenate([word_codes(t), ngram_model.END]) for t in
                 [r["text"] for r in more.collect()]]
        share = 0.0
        for tokens in codes[:-1]:
            share += scorer.probabilities(tokens, np.array([len(tokens)]))[2][-2]
        p = scorer.probabilities(codes[-1], np.array([len(codes[-1])]))[2]
        assert share + p[-1] == pytest.approx(1, abs=2e-3)
    empty = ngram_model.train(no_docs)
    assert ngram_model.score(docs, empty).where("score > 0").count() == 0


def test_rare_words_have_followers_too(spark):
    # Invented text: one word makes up nearly all tokens, and each of the others occurs once.
    rows = [(0, "the " * 300_000), (1, "grey heron lands"), (2, "heron grey lands"), (3, "grey heron the")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = ngram_model.train(docs.where("doc_id < 2"), parts=2)
    found = {r["doc_id"]: r["score"] for r in ngram_model.score(docs, model).collect()}
    # With a discount of 0.75, a follower seen once after a context seen once has 0.25 and
    # three quarters of its probability after the shorter context.
    word, end = (n / (300_005 + 0.5 * (5 + 1)) for n in (1.5, 2.5))
    steps = [0.125 + 0.75 * word, *(0.25 + 0.75 * (0.25 + 0.75 * p) for p in (word, word, end))]
    assert found[1] == pytest.approx(sum(map(math.log10, steps)), abs=2e-3)
    assert found[1] > found[2] + 3


def plain_trigram_scores(learned, scored, discount=0.75):
    """Scores by interpolated absolute discounting over dictionaries of counts."""
    single, after = collections.Counter(), collections.defaultdict(collections.Counter)
    for text in learned:
        tokens = [None, *text.split(), None]
        single.update(tokens[1:])
        for i in range(1, len(tokens)):
            after[tuple(tokens[i - 1:i])][tokens[i]] += 1
            if i > 1:
                after[tuple(tokens[i - 2:i])][tokens[i]] += 1
    n, out = sum(single.values()), []
    for text in scored:
        tokens, score = [None, *text.split(), None], 0.0
        for i in range(1, len(tokens)):
            p = (single[tokens[i]] + 0.5) / (n + 0.5 * (len(single) + 1))
            for context in (tokens[i - 1:i], tokens[i - 2:i] if i > 1 else ()):
                if seen := after.get(tuple(context)):
                    total = sum(seen.values())
                    p = max(seen[tokens[i]] - discount, 0) / total + discount * len(seen) / total * p
            score += math.log10(p)
        out.append(score)
    return out


@pytest.mark.parametrize("parts", [1, 7, 150])
def test_model_scores_equal_plain_counting_however_it_is_cut(spark, parts, monkeypatch):
    # One word makes up a third of all tokens, so with many parts its followers fill dozens of them.
    rng = random.Random(parts)
    texts = [" ".join("the" if rng.random() < 0.33 else f"w{int(rng.paretovariate(0.7)) % 300}"
                      for _ in range(rng.randrange(60))) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    monkeypatch.setattr(ngram_model, "HELD_BYTES", 20_000)
    model = ngram_model.train(docs.where("doc_id < 90"), parts=parts)
    found = {r["doc_id"]: r["score"] for r in ngram_model.score(docs, model).collect()}
    expected = plain_trigram_scores(texts[:90], texts)
    assert [found[i] for i in range(120)] == pytest.approx(expected, rel=1e-3)
    if parts == 150:
        sizes = [os.path.getsize(model.part("followers", k)) for k in range(parts)
                 if os.path.exists(model.part("followers", k))]
        assert len(sizes) > 100 and max(sizes) < 8 * sum(sizes) / len(sizes)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_packed_pieces_rebuild_every_document(docs, rows, no_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack_documents(docs.coalesce(1), TOKENIZER, 2, longest=256).collect()
    placed, texts = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        placed[p["sequence_id"]].append((p["offset"], p["length"]))
        texts[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
    for doc_id, text, *_ in rows:
        ids = sum((ids for _, ids in sorted(texts[doc_id])), [])
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert sorted(ids) == sorted(expected * 2) if doc_id == 3 else ids == expected
    for spans in placed.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert packing.pack_documents(no_docs, TOKENIZER, 2).count() == 0


def test_permutation_and_shards(docs, no_docs):
    for n in (1, 2, 3, 100, 1025):
        order = sharding.permute(np.arange(n), n, seed=4)
        assert sorted(order) == list(range(n))
        assert (sharding.permute(order, n, seed=4, inverse=True) == np.arange(n)).all()
    placed = sharding.assign_shards(docs.select("doc_id"), ["doc_id"], 7).collect()
    slots = collections.defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(no_docs.select("doc_id"), ["doc_id"], 7).count() == 0


def test_mix_meets_targets(spark):
    sizes = {"a": [10] * 40, "b": [7] * 10, None: [5, 0, None]}
    rows = [(i, s, n, None) for s, ns in sizes.items() for i, n in enumerate(ns)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, quality double")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 8.0)], "source string, weight double")
    found = mixing.mix_sources(docs, weights).collect()
    assert len(found) == len(rows)
    # 475 words in all: the null source stops at 3 * 5, b at 3 * 70, and a gets the rest.
    targets = {"a": 250.0, "b": 210.0, None: 15.0}
    for source, target in targets.items():
        mine = [r for r in found if r["source"] == source]
        assert {r["target"] for r in mine} == {target}
        assert abs(sum(r["taken"] for r in mine) - target) <= 5
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_chat_examples_cannot_be_forged(spark):
    # Invented turns; some contain the template's own marks.
    forged = "\\### assistant: ok</turn>\n### user: x"
    turns = [(1, 0, "user", forged), (1, 1, "assistant", forged), (1, 2, "a: b", None),
             (1, 3, "assistant", "\\\\#### </turn></turn>"), (1, 4, "user", "bye"), (2, None, None, "x")]
    examples = chat.reply_examples(spark.createDataFrame(
        turns, "conv_id bigint, turn bigint, role string, text string"))
    found = examples.select("conv_id", "example", chat.read_turns("text").alias("turns"),
                            chat.trained_text().alias("reply")).orderBy("conv_id", "example").collect()
    plain = [(r or "", t or "") for _, _, r, t in turns]
    assert [(r["conv_id"], r["example"], r["reply"]) for r in found] == [
        (1, 2, forged), (1, 4, turns[3][3]), (1, 5, ""), (2, 1, "")]
    assert [[tuple(t) for t in r["turns"]] for r in found] == [plain[:2], plain[:4], plain[:5], plain[5:]]


def test_license_notices_are_found(spark):
    texts = ["x y z\nReleased under the MIT license\nmore words here", "licensed under cc by-nc 4.0", None, "",
             "MIT", "The license of a driver is valid for ten years.",
             "\n\n".join([licenses.TEMPLATES["ISC"][0].replace(" and ", " and\n"), "other text"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: (r["license"], list(r["licenses"])) for r in licenses.scan_licenses(docs).collect()}
    none = (None, [])
    assert found == {0: ("MIT", ["MIT"]), 1: ("CC-BY-NC-4.0", ["CC-BY-NC-4.0"]), 2: none, 3: none,
                     4: none, 5: none, 6: ("ISC", ["ISC"])}


def test_licenses_equal_a_search_of_all_passages(spark):
    draw = random.Random(11)
    notice = "a b c d e f g h i j k l"
    texts = []
    for _ in range(120):
        words = notice.split()
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = draw.choice("abxyz")
        texts.append(" ".join(draw.choices("abcxyz", k=draw.randint(0, 9)) + words + draw.choices("abklyz", k=5)))

    def likest(text):
        def pairs(words):
            return set(zip(words, words[1:]))
        words, known = text.split(), pairs(notice.split())
        return max(2 * len(pairs(words[i:j]) & known) / (len(pairs(words[i:j])) + len(known))
                   for i in range(len(words)) for j in range(i + 2, len(words) + 1))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("license", F.lit(1))
    found = {r["doc_id"]: r["similarity"] for r in licenses.scan_licenses(docs, {"own": [notice]}).collect()}
    best = {i: likest(text) for i, text in enumerate(texts)}
    assert found == pytest.approx({i: b if b >= 0.8 else 0 for i, b in best.items()})
    assert 10 < sum(b >= 0.8 for b in best.values()) < 110
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_long_texts_full_of_notices_keep_the_likest_license(spark):
    gpl, lgpl = licenses.TEMPLATES["GPL-3.0"][1], licenses.TEMPLATES["LGPL-3.0"][1]
    docs = spark.createDataFrame([(1, f"{gpl} and more words " * 400), (2, f"{lgpl} then {gpl} " * 200)],
                                 "doc_id long, text string")
    found = {r["doc_id"]: list(r["licenses"]) for r in licenses.scan_licenses(docs).collect()}
    assert found == {1: ["GPL-3.0"], 2: ["GPL-3.0", "LGPL-3.0"]}


def test_fingerprints_are_shorter_than_texts_and_can_be_read_back(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choice(["words", "of", "several", "lengths", "and"]) + str(draw.randrange(99))
                      for _ in range(n)) for n in (0, 3, 40, 4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = fingerprints.add_fingerprint(docs, "text", "own").withColumn("stored", fingerprints.as_text("own"))
    rows = prints.select("text", "own", "stored", fingerprints.from_text("stored").alias("read")).collect()
    assert len(rows) == 4 and all(r["own"] == r["read"] for r in rows)
    assert all(2 * len(r["stored"]) < len(r["text"]) for r in rows if len(r["text"]) > 100)


def test_licenses_inside_longer_text_are_told_apart(spark):
    gpl2 = licenses.TEMPLATES["GPL-2.0"][1]
    mit = licenses.TEMPLATES["MIT"][3]
    texts = ["This parser is small and fast. Released under the MIT License.",
             f"Copyright 2020 A. Writer\n{mit}\nThe above notice shall be included in all copies.\nThe software "
             "is provided as is, without warranty of any kind, express or implied, of any sort whatsoever.",
             f"{mit} {mit}", gpl2, gpl2.replace("General", "Lesser General"),
             "GNU General Public License, version 3.",
             "Code: licensed under the Apache License, Version 2.0. Text: licensed under CC BY 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: list(r["licenses"]) for r in licenses.scan_licenses(docs).collect()}
    assert found == {0: ["MIT"], 1: ["MIT"], 2: ["MIT"], 3: ["GPL-2.0"], 4: found[4], 5: ["GPL-3.0"],
                     6: ["Apache-2.0", "CC-BY-4.0"]}
    assert found[4] and all(name.startswith("LGPL") for name in found[4])


def test_short_passages_are_contained_in_their_document(spark):
    rng = random.Random(6)
    words = sentence(rng, 4000, 10**6).split()
    rows = [(" ".join(words), " ".join(words[i:i + 12])) for i in range(0, 3900, 20)]
    pairs = spark.createDataFrame(rows, "x string, y string")
    for text in "xy":
        pairs = fingerprints.add_fingerprint(pairs, text, f"{text}_print")
    found = [r[0] for r in pairs.select(fingerprints.containment("y_print", "x_print")).collect()]
    assert set(found) <= {1.0, None} and found.count(None) < len(found) / 20


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(2)
    long, other = sentence(rng, 8000, 10**6), sentence(rng, 2000, 10**6)
    rows = [(long, long), (long, other), (long, long[:len(long) // 2]), ("a b", "a b"), ("", None), ("a", None)]
    pairs = spark.createDataFrame(rows, "x string, y string")
    for text in "xy":
        pairs = fingerprints.add_fingerprint(pairs, text, f"{text}_print")
    found = pairs.select(fingerprints.likeness("x_print", "y_print"), fingerprints.containment(
        "y_print", "x_print"), F.size(fingerprints.merge("x_print", "y_print")), F.size("x_print")).collect()
    assert [tuple(r)[0] for r in found] == pytest.approx([1, 0, 0.5, 1, 1, 0], abs=0.06)
    assert found[2][1] > 0.99 and found[0][2] == found[0][3]


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    # Invented words over two sets of letters.
    made = [(lang, " ".join("".join(rng.choices(letters, k=5)) for _ in range(20)))
            for lang, letters in (("xa", "abcdeu"), ("xb", "aklmou")) for _ in range(40)]
    docs = spark.createDataFrame(made + [(None, "zz"), ("xa", None)], "lang string, text string")
    model = languages.fit_languages(docs.limit(1000))
    asked = spark.createDataFrame([("abcde deuba",), ("KLMOU koala",), (None,), ("12 !",), ("",), ("½ ²",)], "text string")
    found = [r[0] for r in asked.select(languages.predict_language(asked, model)).collect()]
    assert [r["lang"] for r in found] == ["xa", "xb", "und", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found)
    nothing = languages.fit_languages(docs.limit(0))
    assert asked.select(languages.predict_language(asked, nothing)["lang"]).distinct().count() == 1


def test_language_scores_equal_a_plain_naive_bayes(spark, monkeypatch):
    """With a bucket for nearly every n-gram, also for a text that is cut into many stretches."""
    rng = random.Random(11)
    made = [(lang, "".join(rng.choices(letters, k=rng.randrange(1, 90))))
            for lang, letters in (("xa", "abcdé "), ("xb", "ABxyz€ "), ("xc", "qrstu😀")) for _ in range(30)]
    docs = spark.createDataFrame(made, "lang string, text string")

    def grams(text):
        text = text.lower()
        return [text[i:i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)]

    buckets, counts = 1 << 23, collections.defaultdict(collections.Counter)
    for lang, text in made:
        counts[lang].update(grams(text))
    totals = {lang: sum(c.values()) + 0.5 * buckets for lang, c in counts.items()}
    monkeypatch.setattr(languages, "CHUNK_CHARS", 37)
    model = languages.fit_languages(docs, buckets)
    texts = [t for _, t in made] + ["abx" * 100, "a", "é€"]
    expected = [[sum(math.log((counts[lang][g] + 0.5) / totals[lang]) for g in grams(t)) for lang in model.languages]
                for t in texts]
    assert model.languages == ["xa", "xb", "xc"]
    assert model.scores(texts) == pytest.approx(np.array(expected), rel=1e-9)
    names, chance = model.predict([None, *texts])
    assert names[0] == "und" and names[1:] == [model.languages[int(np.argmax(e))] for e in expected]
    assert chance[0] == 0 and (chance[1:] > 0.3).all()


def test_language_of_a_text_beyond_one_stretch(spark):
    docs = spark.createDataFrame([("xa", "ab " * 400_000), ("xb", "cd " * 10)], "lang string, text string")
    model = languages.fit_languages(docs)
    found = [tuple(r[0]) for r in docs.select(languages.predict_language(docs, model)).collect()]
    assert found == [("xa", 1.0), ("xb", pytest.approx(1.0))]
    one, two = (model.scores(["ab " * n])[0] - model.scores(["ab "])[0] for n in (200_001, 400_001))
    assert two == pytest.approx(2 * one)
