"""Conversation repair, token alignment and personal data against plain-Python versions, on small
rows made up for the test."""

import collections
import hashlib
import random
import re

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerflow.llm import dialogue_repair
from ledgerflow.llm.personal_data import find_personal_data
from ledgerflow.llm.token_alignment import align_tokens
from ledgerflow.llm.tokens import vocabulary
from tests.llm.test_operators import words


def every_repair(turns):
    """The least cost and edits among all that cost no more than deleting every turn."""
    found = []

    def go(k, state, cost, edits):
        if cost > 3 * len(turns):
            return
        if k == len(turns) and state in "a":  # '' before the first turn counts as in "a"
            found.append((cost, edits))
        following = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
        go(k, following[-1], cost + 2, edits + "I")
        if k < len(turns):
            initial, fault = turns[k]
            go(k + 1, state, cost + 3, edits + "D")
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                go(k + 1, following[-1], cost + 2 + extra, edits + "R")
                if initial in following:
                    go(k + 1, initial, cost + extra, edits + "K")

    go(0, "", 0, "")
    return min(found)


@pytest.mark.parametrize("block", [1, 2, 256])
def test_repairs_are_the_cheapest_and_first(monkeypatch, block):
    monkeypatch.setattr(dialogue_repair, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(150):
        turns = [(rng.choice("suuaaax"), rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(rng.randint(1, 4))]
        assert dialogue_repair.repair(turns) == every_repair(turns), turns


def test_repair_report_and_turns(spark):
    # Made-up chat turns with faults.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Well"),
             (2, None, None, None), (None, 1, "assistant", "Lost."), (3, 0, "user", "Who?"), (3, 1, "assistant", "Me.")]
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], "conv_id long, turn long, role string, text string, n string, fault int")
    report, repaired = dialogue_repair.repair_conversations(table)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (2, 0, 1, 1, 1, 4, "KKDK", digest("system:Be kind.", "user:Hi?", "assistant:Well")),
        2: (0, 1, 0, 0, 0, 3, "D", digest()), None: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Lost.")),
        3: (0, 0, 0, 0, 0, 0, "KK", digest("user:Who?", "assistant:Me."))}
    lines = [(r.role, r.text) for r in repaired.filter("conv_id is null").orderBy("position").collect()]
    assert lines == [("user", ""), ("assistant", "Lost.")]
    empty = dialogue_repair.repair_conversations(table.limit(0))
    assert [df.count() for df in empty] == [0, 0]


def test_alignment_equals_comparing_all_tokens(spark):
    rng = random.Random(5)
    texts = [words(rng, 20), words(rng, 20) + "  two spaces \n and\tmore ", None, "", " ", "don't <|endoftext|> </s> stop", "naïve 日本 🙂 x",
             "a " * 1500, words(rng, 3000), "one\n two", "ﬁ ligature   gap"]
    texts += texts[:1]
    a = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in printable)}

    def spans(tokens):
        ends = [0]
        for t in tokens:
            ends.append(ends[-1] + len(t))
        return list(zip(ends, ends[1:]))

    rows, linked = {}, collections.Counter()
    for k, text in enumerate(texts):
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        own_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        own_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(own_a) == b"".join(own_b) == (" " + text).encode():
            rows[k] = (0, 0, 0, [], "")
            continue
        at_a, at_b = spans(own_a), spans(own_b)
        links, j = [], 0
        for i, (x, y) in enumerate(at_a):
            while at_b[j][1] <= x:
                j += 1
            k2 = j
            while k2 < len(at_b) and at_b[k2][0] < y:
                links.append((ids_a[i], ids_b[k2]))
                k2 += 1
        cuts = sorted({y for _, y in at_a} & {y for _, y in at_b})
        part = lambda ids, at, x, y: ",".join(str(i) for i, (_, e) in zip(ids, at) if x < e <= y)
        groups = ";".join(f"{part(ids_a, at_a, x, y)}|{part(ids_b, at_b, x, y)}" for x, y in zip([0, *cuts], cuts)) if len(text) < 5000 else None
        rows[k] = (len(ids_a), len(ids_b), len(cuts), links, groups)
        linked.update(set(links))
    best = collections.defaultdict(int)
    for (x, _), n in linked.items():
        best[x] = max(best[x], n)
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    got = {r.doc_id: r for r in align_tokens(docs, keep_groups=True).collect()}
    assert len(got) == len(texts) and sum(r.n_a > 0 for r in got.values()) >= 7
    for k, (n_a, n_b, n_groups, links, groups) in rows.items():
        r = got[k]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, n_groups, len(links)), texts[k]
        assert (r.n_best, r.count_sum) == (sum(linked[x] == best[x[0]] for x in links), sum(linked[x] for x in links))
        if groups is not None:
            assert r.groups == groups and r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    assert align_tokens(docs.limit(0)).count() == 0


def check_digit(digits):
    return next(str(d) for d in range(10) if sum((2 * v - 9 * (v > 4)) if i % 2 else v for i, v in enumerate(
        map(int, reversed(f"{digits}{d}")))) % 10 == 0)


def test_personal_data_is_found_and_replaced(spark):
    # Invented numbers and addresses, some mistyped; none belongs to anybody.
    rng, texts, mistyped = random.Random(6), [], {}
    for k in range(120):
        number = "".join(rng.choices("123456789", k=15))
        last = check_digit(number)
        if k % 3 == 0:
            last = str((int(last) + 1) % 10)
            mistyped[k] = number + last
        texts.append(f"{words(rng, 5)} 🙂 {number}{last} {words(rng, 3)} key=\"{rng.getrandbits(160):040x}\" order {rng.randint(1000, 99999)} "
                     f"a.b{k}@mail.example.com, +1 ({rng.randint(100, 999)}) 555-0{rng.randint(100, 199)} 10.0.{k}.{rng.randint(1, 255)} v 300.1.2")
    texts += [None, "", "x@y", "a@b.c_d@e.f", "1" * 5000, "1.2.3.4.5.6.7.8 +1234567890 +12", "a" * 50000 + "@b.cd"]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)] + [(None, texts[0], "own")], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in find_personal_data(docs, redact=True).collect()}
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
             "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def sure(kind, word):
        digits = re.sub("[^0-9]", "", word)
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in word.split(".")), "phone": 10 <= len(digits) <= 15,
                "card": 14 <= len(digits) <= 19 and check_digit(digits[:-1]) == digits[-1]}[kind]

    assert len(got) == len(texts) + 1 and got[120].redacted is None
    for k, text in enumerate(texts[:-1]):
        want = sorted((m.start(), list(kinds).index(kind), m.end(), kind) for kind, p in kinds.items() for m in re.finditer(p, text or "") if sure(kind, m[0]))
        assert [(s.start, s.end, s.kind) for s in got[k].sure] == [(a, b, kind) for a, _, b, kind in want], text
        added = [text[s.start : s.end] for s in got[k].spans if s not in got[k].sure]
        assert k >= 120 or added == ([mistyped[k]] if k in mistyped else []), text
    assert "[card]" in got[0].redacted and mistyped[0] not in got[0].redacted and "example.com" not in got[0].redacted
    assert len(got[126].sure) == 1
    assert find_personal_data(docs.limit(0)).count() == 0
