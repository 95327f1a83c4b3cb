"""The corpus pipeline, stage by stage, over small made-up documents with odd rows and with extra
columns whose names the jobs use themselves."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm.decontaminate import SEED_WORDS, Benchmark, tile
from ledgerflow.llm.hashing import word_hashes
from ledgerflow.llm.line_dedup import remove_repeated_lines
from tests.llm.test_operators import words

EXTRA = ["_row", "_gone", "_id", "_key", "_text", "_doc", "_left", "text_key", "n_lines", "n_removed", "row", "score"]
ITEM = words(random.Random(3), 40)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, path = random.Random(4), str(tmp_path_factory.mktemp("corpus"))
    good = [words(rng, 80) + "." for _ in range(60)]
    junk = [" ".join(w + "###$$$" for w in words(rng, 60).split()) for _ in range(60)]
    rows = [(k, t) for k, t in enumerate(good + junk)]
    rows += [(200, good[0]), (201, good[1] + " more"), (202, words(rng, 60) + ". " + ITEM), (203, None), (204, ""),
             (None, good[2] + " and on"), (205, words(rng, 60) + ".\n" + good[3]), (206, words(rng, 20000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    docs.select("*", *[F.lit(f"own {c}").alias(c) for c in EXTRA]).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k < 60), 0) for k in range(120)] + [(300, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_does_its_work_and_keeps_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        assert docs.filter(" or ".join(f"{c} != 'own {c}'" for c in EXTRA)).isEmpty(), name
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not set(kept["quality"]) & set(range(60, 120)) and set(kept["quality"]) >= set(range(60))
    lines = kept["repeated lines"]
    assert 200 not in lines and "\n" in kept["quality"][205] and "\n" not in lines[205]
    near = kept["near duplicates"]
    assert 1 in near and 201 not in near and 202 in near and None in near  # a null id names no document to drop
    assert set(near) - set(kept["benchmark leaks"]) == {202}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept["benchmark leaks"])


def test_the_whole_run_packs_what_the_stages_keep(spark, folder):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert packed >= set(range(60)) and not packed & {*range(60, 120), 200, 201, 202}


def test_line_cut_takes_any_column_name(spark):
    rows = spark.createDataFrame([(1, "a" * 300), (2, "a" * 300)], "doc_id long, text string")
    got = remove_repeated_lines(rows.select("*", *[F.lit(1).alias(c) for c in EXTRA]))
    assert {r.doc_id: r.n_removed for r in got.collect()} == {1: 0, 2: 1}


def plain_tiling(item, text):
    """Greedy string tiling by comparing every pair of places."""
    covered, used, there = 0, set(), set()
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n]
                       and i + n not in used and j + n not in there):
                    n += 1
                best = max(best, (n, -i, -j))
        if best[0] < SEED_WORDS:
            return covered
        n, i, j = best[0], -best[1], -best[2]
        covered += n
        used |= set(range(i, i + n))
        there |= set(range(j, j + n))


def test_leaks_equal_plain_tiling():
    rng = random.Random(8)
    for _ in range(40):
        items = [[rng.choice("abcdef") for _ in range(rng.randint(5, 14))] for _ in range(4)]
        text = [x for _ in range(3) for x in rng.choice(items)[rng.randint(0, 4):] + [rng.choice("abcxyz")]]
        hashes = word_hashes([" ".join(text).encode()])[0]
        bench = Benchmark([(k, " ".join(x)) for k, x in enumerate(items)])
        assert tile(word_hashes([" ".join(items[0]).encode()])[0], hashes) == plain_tiling(items[0], text)
        for share in (0.5, 0.75):
            want = {k for k, x in enumerate(items) if plain_tiling(x, text) >= share * len(x)}
            assert {k for k, _ in bench.leaks(hashes, share)} == want


def test_a_phrase_of_many_items_costs_little():
    rng, phrase = random.Random(9), "one two three four five"
    bench = Benchmark([(k, f"{words(rng, 15)} {phrase}") for k in range(10_000)])
    text = word_hashes([" ".join(f"{words(rng, 20)} {phrase}" for _ in range(5)).encode()])[0]
    start = time.perf_counter()
    assert not list(bench.leaks(text, 0.75)) and len(np.unique(text)) > 5
    assert time.perf_counter() - start < 0.2
