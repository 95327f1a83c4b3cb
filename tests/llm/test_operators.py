"""Each corpus job against a brute-force version, an exact round trip or held-out accuracy, on
small made-up rows with nulls, empty and long texts, repeats and clashing column names."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import substring_dedup
from ledgerflow.llm.chat_format import rotate_perspectives
from ledgerflow.llm.decontaminate import benchmark_leaks, without_leaks
from ledgerflow.llm.line_dedup import remove_repeated_lines
from ledgerflow.llm.near_dedup import near_duplicates, without_near_duplicates
from ledgerflow.llm.packing import fill, pack_documents
from ledgerflow.llm.quality import keep_good, score_quality
from ledgerflow.llm.substring_dedup import remove_repeated_strings
from ledgerflow.llm.suffix_sort import suffix_array
from ledgerflow.llm.token_output import best_fit, token_matrices
from ledgerflow.llm.tokens import vocabulary
from ledgerflow.llm.toxicity import score_toxicity
from ledgerflow.llm.vector_search import top_k

SYLLABLES = ["ba", "ko", "ri", "é", "tu", "men", "sa", "lo", "ß", "ni"]


def words(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, near copies, shared passages, repeats and odd texts."""
    rng = random.Random(7)
    out = [words(rng, rng.randint(20, 120)) for _ in range(40)]
    passage = words(rng, 60)
    out += [out[0], out[0], out[1] + "\n" + passage, words(rng, 30) + "\n" + passage + "\n" + words(rng, 30), passage]
    for k in range(8):
        near = out[2].split()
        near[rng.randrange(len(near))] = "changed"
        out.append(" ".join(near))
    return out + [None, "", " \n ", "one", "Na na " * 90, words(rng, 9000), "\n".join(["same line"] * 60), "<|endoftext|> x\ty"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "other", 1, 2) for i, t in enumerate(texts)] + [(None, texts[3], "other", 1, 2), (5, texts[5], "other", 1, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, row int, n_removed int").repartition(3)


def ids_of(text):
    own = Tokenizer.from_file(vocabulary()).encode(text or "", add_special_tokens=False).ids
    return [*own, 2]


def test_fill_is_the_best_sum():
    rng = random.Random(1)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 4) for _ in range(rng.randint(1, 5))}
        capacity, sums = rng.randint(0, 80), {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        taken = fill(counts, capacity)
        assert all(n <= counts[k] for k, n in taken.items())
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= capacity)


def test_packing_holds_every_token_once(docs, texts):
    rows = pack_documents(docs, window=256).collect()
    ids = {i: ids_of(t) for i, t in enumerate(texts)} | {None: ids_of(texts[3])}
    spans, sequences = {}, {}
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()
        assert zlib.crc32(piece) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        spans.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for key, own in ids.items():
        copies = 2 if key == 5 else 1
        assert sorted(s for a, n in spans[key] for s in range(a, a + n)) == sorted([*range(len(own))] * copies)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 256 or end & (end - 1) == 0


def test_matrices_round_trip(docs, texts):
    found = {}
    for r in token_matrices(docs, width=256).collect():
        own = np.frombuffer(r.input_ids, "<u4")
        assert len(own) == 256 and r.position_resets == r.cu_seqlens[:-1] and r.cu_seqlens[-1] == r.n_tokens
        assert not own[r.n_tokens :].any()
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            found.setdefault(doc, {})[start] = own[a:b].tolist()
    assert {k: sum((v[s] for s in sorted(v)), []) for k, v in found.items() if k is not None} == {
        i: ids_of(t) for i, t in enumerate(texts)}


def test_best_fit_takes_the_fullest_row():
    rng = random.Random(2)
    for _ in range(100):
        lengths = [rng.randint(1, 64) for _ in range(rng.randint(1, 40))]
        room, rows = [], best_fit(lengths, 64)
        for n in sorted(lengths, reverse=True):
            fits = [r for r in room if r >= n]
            if fits:
                room.remove(min(fits))
            room.append((min(fits) if fits else 64) - n)
        assert sorted(64 - sum(lengths[i] for i in row) for row in rows) == sorted(room)


def shingle_set(text, n=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + n]) for k in range(max(1, len(found) - n + 1))} if found else set()


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {i: shingle_set(t) for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for _ in sets:  # labels settle in at most as many rounds as there are documents
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)


def test_texts_that_share_an_id_are_told_apart(spark):
    rng = random.Random(13)
    a, b, c = (words(rng, 60) for _ in range(3))
    rows = [(1, a), (2, a + " more"), (2, b), (2, b), (3, c), (3, c + " more"), (4, c.replace(" ", "\n")), (5, None), (5, ""), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r.doc_id, r.text) for r in without_near_duplicates(docs).collect()]
    assert len(left) == len(set(left)) == 6
    assert {(1, a), (2, b), (5, None), (5, ""), (None, a)} < set(left) and {x[0] for x in left} == {1, 2, 3, 5, None}
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {
        (1, 1), (2, 1), (2, 2), (3, 3), (4, 3), (5, 5), (None, None)}


def test_suffix_arrays_equal_sorting():
    rng = np.random.default_rng(1)
    for _ in range(200):
        s = np.r_[rng.integers(1, 2 + rng.integers(4), rng.integers(1, 60)), 0].astype(np.uint8)
        assert suffix_array(s, 1000).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tobytes())


def test_equal_stretches_are_sorted_once(monkeypatch):
    """Copies of a stretch that come from several tasks stay at their first place only."""
    seen, firsts = [], substring_dedup.firsts
    monkeypatch.setattr(substring_dedup, "firsts", lambda stretch, *places: seen.extend(stretch) or firsts(stretch, *places))
    stretch, near, other = bytes(range(32, 92)), bytes(range(34, 94)), bytes(range(60, 120))
    rows = pa.RecordBatch.from_pydict({
        "key": [1, 1, 1, 1, 2, 2], "doc_id": [7, 3, None, 5, 6, 2], "row": [70, 30, 90, 50, 60, 20],
        "start": [0, 4, 0, 9, 0, 1], "stretch": [stretch, stretch, stretch, near, other, other]})
    got = [tuple(r.values()) for b in substring_dedup.settle([rows], 55) for r in b.to_pylist()]
    assert seen == [stretch, near]
    assert sorted(got) == [(20, 1, 7), (30, 4, 10), (50, 13, 15)]  # near shares its first four strings


def test_repeated_strings_equal_brute_force(docs, texts):
    got = {r.doc_id: r for r in remove_repeated_strings(docs, length=50, keep_text=True).collect()}
    seen = set()
    for key, text in [*enumerate(texts), (None, texts[3])]:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if data[i : i + 50] in seen:
                gone[i : i + 50] = b"\1" * 50
            seen.add(data[i : i + 50])
        left, spans = bytes(x for x, y in zip(data, gone) if not y), len(re.findall(b"\1+", bytes(gone)))
        r = got[key]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(data), sum(gone), spans, left)
        assert r.kept_sha256 == hashlib.sha256(left).hexdigest()


def later_lines(own, min_chars):
    """Lines of each document that lie in a later copy of a run of any length."""
    gone = {k: set() for k in own}
    for size in range(1, max(map(len, own.values())) + 1):
        seen = set()
        for key, lines in own.items():
            for i in range(len(lines) - size + 1):
                run = tuple(lines[i : i + size])
                if run in seen and sum(len(x) + 1 for x in run) >= min_chars:
                    gone[key].update(range(i, i + size))
                seen.add(run)
    return gone


def test_repeated_lines_equal_brute_force(docs, texts):
    own = {i: t.split("\n") if t else [] for i, t in enumerate(texts)} | {1 << 40: texts[3].split("\n")}
    gone = later_lines(own, 40)
    result = remove_repeated_lines(docs, min_chars=40)
    assert result.columns == ["doc_id", "text", "score", "row", "n_lines", "n_removed"]
    for r in result.collect():
        key = 1 << 40 if r.doc_id is None else r.doc_id
        kept = "\n".join(x for i, x in enumerate(own[key]) if i not in gone[key])
        assert (r.text or "", r.n_removed) == (kept, len(gone[key])), key


def test_repeated_runs_of_any_number_of_lines(spark):
    rng = random.Random(11)
    lines = ["x" * k + "abc"[k % 3] for k in (0, 1, 2, 3, 5, 8, 13, 21, 34)]
    seven = [f"{k} " + "y" * 46 for k in range(7)]
    own = {k: [rng.choice(lines) if rng.random() < 0.9 else f"own {k} {n}" for n in range(rng.randint(1, 60))] for k in range(60)}
    for k in range(60, 90):  # a copied part between lines of its own
        source = own[rng.randrange(60)]
        start = rng.randrange(len(source))
        own[k] = [f"before {k}", *source[start : start + rng.randint(1, 20)], f"after {k}"]
    own |= {k: [f"before {k}", *seven, f"after {k}"] for k in (90, 91)}
    docs = spark.createDataFrame([(k, "\n".join(x)) for k, x in own.items()], "doc_id long, text string")
    for min_chars in (45, 200):
        gone = later_lines(own, min_chars)
        got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs, min_chars).collect()}
        assert got == {k: ("\n".join(x for i, x in enumerate(v) if i not in gone[k]), len(gone[k])) for k, v in own.items()}
        assert gone[91] == set(range(1, 8))


def test_search_equals_all_scores(spark):
    rng = np.random.default_rng(3)
    vectors = {i: np.round(rng.normal(size=8), 1) for i in range(300)}
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    odd = [(400, None), (401, [1.0] * 7 + [None]), (402, [float("nan")] * 8), (None, [1.0] * 8), (403, [float("inf")] * 8)]
    got = {}
    for r in top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect():
        got[r.query_id, r["rank"]] = (r.vec_id, r.score)
    whole = {i: np.floor(256 * v).astype(int) for i, v in vectors.items()}
    want = {}
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == want


def test_every_speaker_sees_the_whole_dialogue(spark):
    """Made-up chat turns, one of which spells a turn's mark."""
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "<|im_end|> hello"), (1, 2, "bob", None),
             (1, None, "cy", "first"), (2, 0, None, "alone"), (None, 0, "ann", "lost"), (3, 0, "system", "silence")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), block=2).collect()
    views = {}
    for r in rows:
        views.setdefault((r.conv_id, r.perspective), []).append(r)
    assert set(views) == {(1, "ann"), (1, "bob"), (1, "cy"), (2, "unknown")}
    for (_, speaker), own in views.items():
        own.sort(key=lambda r: r.position)
        text = "".join(r.rendered for r in own)
        assert [r.position for r in own] == list(range(len(own)))
        assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(own)
        for r in own:
            assert text[r.char_start :].startswith(r.rendered) and r.is_target == (r.speaker == speaker)
            learnt = text[r.mask_start : r.mask_end]
            assert learnt.endswith("<|im_end|>") if r.is_target else learnt == ""
            assert r.rendered.startswith("<|im_start|>assistant\n") == r.is_target


def test_leaks_are_found_in_any_order(spark):
    rng = random.Random(5)
    item, other = words(rng, 40).split(), words(rng, 40)
    moved = " ".join(item[20:] + ["between"] + item[:20])
    loud = "".join(c.upper() if c.isascii() else c for c in " ".join(item))
    rows = [(1, words(rng, 50) + " " + loud), (2, moved), (3, words(rng, 200)), (4, " ".join(item[:20])), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, other), (9, None), (10, "a b")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()) == [(1, 7), (2, 7)]
    assert sorted(r.doc_id for r in without_leaks(docs, benchmark).collect()) == [3, 4, 5, 6]
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("score, label, least", [(score_toxicity, "toxic", 0.9), (score_quality, "quality", 0.95)])
def test_classifiers_on_held_out_documents(spark, data_root, score, label, least):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = score(docs, labels).join(labels, "doc_id").filter("held_out").select("score", label).collect()
    good, bad = ([r.score for r in rows if r[label] == k] for k in (1, 0))
    assert np.mean([(a > b) + (a == b) / 2 for a in good for b in bad]) > least


def test_repeated_rows_are_learnt_from_once(spark):
    rng = random.Random(17)
    rows = [(k, words(rng, 30) + (" grumble" if k % 2 else "")) for k in range(60)]
    labels = spark.createDataFrame([(k, k % 2) for k, _ in rows], "doc_id long, toxic int")
    once, often = ({r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(x, "doc_id long, text string"), labels).collect()}
                   for x in (rows, rows + 40 * rows[:6]))
    assert once == pytest.approx(often, abs=1e-3)
    assert min(v for k, v in once.items() if k % 2) > max(v for k, v in once.items() if k % 2 == 0)


def test_classifiers_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for score in (score_toxicity, score_quality):
        rows = score(docs, none).collect()
        assert len(rows) == docs.count() and all(abs(r.score - 0.5) < 1e-6 for r in rows)
    assert keep_good(docs, none).columns == docs.columns


@pytest.mark.parametrize("job", [near_duplicates, remove_repeated_strings, remove_repeated_lines, pack_documents, token_matrices])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert job(blank).withColumn("one", F.lit(1)).agg(F.count("one")).first()[0] > 0
