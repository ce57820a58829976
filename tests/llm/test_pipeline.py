"""Every stage of the corpus pipeline on small documents made up for these tests."""

import os
import random

import pytest

import corpus_pipeline as pipeline

# Columns named like the helpers of the stages.
DOCS = ("doc_id bigint, text string, lang string, source string, n_chars bigint, found string, "
        "group_size int, copies int, copy int, _filled int")


def made(rng, letters, n=60):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [("xa" if i % 2 else "xb", made(rng, "abcdeu" if i % 2 else "aklmou")) for i in range(30)]
    near = texts[4][1].split()
    near[-1] = "changed"
    texts += [texts[3], texts[3], ("xb", " ".join(near)), ("xa", None), (None, ""), (None, "½ 12 !"), (None, texts[6][1] + " a")]
    out = [(i, t, lang, f"s{i % 3}" if i % 5 else None, 1, "f", i, 2, 3, 4) for i, (lang, t) in enumerate(texts)]
    return [*out, out[8], (None, made(rng, "abcdeu"), "xa", "s1", 1, "f", 1, 2, 3, 4)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with quality labels for some documents."""
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, i % 2, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_filtering_stages_keep_rows_and_columns(spark, rows, folder):
    docs = spark.createDataFrame(rows, DOCS)
    known = pipeline.keep_known_languages(spark, docs, folder)
    assert known.columns == docs.columns
    assert rows_of(known) == sorted((r for r in rows if any(map(str.isalpha, r[1] or ""))), key=str)
    single = pipeline.keep_one_copy(spark, docs, folder)
    assert single.columns == docs.columns
    last = {}
    for r in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        last[r[1] or ""] = r
    assert rows_of(single) == sorted(last.values(), key=str)
    near = pipeline.keep_one_near_copy(spark, docs, folder)
    assert near.columns == docs.columns
    # 31 and 30 copy 3, 32 is close to 4 and 36 to 6.
    assert rows_of(near) == sorted((r for r in rows if r[0] not in (30, 31, 32, 36)), key=str)


def test_without_languages_only_texts_without_letters_go(spark, rows, folder):
    docs = spark.createDataFrame([(*r[:2], None, *r[3:]) for r in rows], DOCS)
    kept = pipeline.keep_known_languages(spark, docs, folder)
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == sorted(
        r[0] or -1 for r in rows if any(map(str.isalpha, r[1] or "")))


def test_mix_repeats_documents_of_heavy_sources(spark, rows, folder):
    docs = spark.createDataFrame([r for r in rows[:30]] + [rows[-1]], DOCS)
    mixed = pipeline.mix_by_weight(spark, docs, folder)
    assert mixed.columns == docs.columns
    words, size = {}, {}
    for target, df in ((words, mixed), (size, docs)):
        for r in df.where("doc_id is not null").collect():
            target[r["source"]] = target.get(r["source"], 0) + len(r["text"].split())
    # Sources s0, s1, s2 and null weigh 5, 2, 1 and 5.
    assert words["s0"] > size["s0"] and words.get("s2", 0) < size["s2"]
    assert mixed.where("doc_id is null").count() == 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")
def test_all_stages_on_a_corpus_and_on_an_empty_one(spark, rows, folder):
    docs = spark.createDataFrame(rows, DOCS)
    docs.write.parquet(f"{folder}/documents.parquet")
    packed = pipeline.run(spark, folder)
    kept = {r["doc_id"] for r in packed.collect()}
    assert kept and not kept & {30, 32, 33, 34, 35, 36}
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
