"""Pieces against their library, filters and chat repairs against brute force. All texts and turns are made up for the tests."""

import hashlib
import heapq
import os
import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from mergeway.llm import conversations
from mergeway.llm.filter_audit import distinct_words, filter_interactions, measure_texts
from mergeway.llm.pieces import PieceTokenizer, decode_texts, encode_texts

LETTERS = " ab\nét▁漢字テ𝔘<0>/s"


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mixed_texts(n: int) -> list[str]:
    r = random.Random(5)
    fixed = ["", " ", "▁", "a▁▁b", "</s> <0x0A>", "\x00", "漢字テ" * 30_000, " " * 5000, "ab " * 20_000]
    return fixed + ["".join(r.choices(LETTERS, k=r.randrange(60))) for _ in range(n)]


def test_pieces_equal_the_library(model_file):
    own, texts = PieceTokenizer(model_file), mixed_texts(3000)
    assert [ids.tolist() for ids in own.rows(pa.array(texts))] == own.library.encode(texts)


def test_pieces_of_odd_rows(spark, model_file):
    rows = [(i, text, "old") for i, text in enumerate([None, None, *mixed_texts(20)])] * 2
    encoded = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), model_file)
    library = SentencePieceProcessor(model_file=model_file)
    found = decode_texts(encoded, model_file).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = library.encode(r.text or "", add_eos=True)
        assert r.ids == ids and r.decoded == library.decode(ids)
    both = encode_texts(encoded.where("doc_id < 9"), model_file, decode=True)
    assert {(r.text, r.decoded) for r in both.collect()} == {(r.text, r.decoded) for r in found if r.doc_id < 9}
    assert encode_texts(encoded.limit(0), model_file).count() == 0
    assert encode_texts(encoded.where("doc_id = 2"), model_file, end=False).first().ids == []


def test_words_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr("mergeway.llm.filter_audit.range_hashes", lambda data, starts, ends: np.zeros(len(starts), np.uint64))
    data = np.frombuffer(b"ab cd ab ef cd " + b"x" * 70 + b" " + b"x" * 69 + b"y " + b"x" * 70 + b" ", np.uint8)
    ends = np.flatnonzero(data == 0x20)
    starts = np.concatenate(([0], ends[:-1] + 1))
    assert distinct_words(data, starts, ends, np.zeros(len(starts), np.int64), 1).tolist() == [5]


def test_filters_in_every_order(spark):
    r = random.Random(7)
    texts = [None, "", "A# é" * 40_000, *("".join(r.choices("aB# é\n", k=r.randrange(9))) for _ in range(120))]
    docs = [(i, text, r.choice([None, "", "x", "y"]), "n") for i, text in enumerate(texts + texts[:40])]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, len(docs), 2)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, failed string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    measured = {m.doc_id: m.text for m in measure_texts(table).collect()}
    for i, text, _, _ in docs:
        words, text = (text or "").split(), text or ""
        shown = (len(words), len(set(words)), len(text), text.count("A") + text.count("B"), text.count("#"))
        assert tuple(measured[i]) == shown

    conditions = {"A": "words < 2", "B": "capitals > 1"}
    first: dict[str, int] = {}
    for i, text, _, _ in docs:
        first.setdefault(text or "", i)
    fails = {i: {"A": measured[i].words < 2, "B": measured[i].capitals > 1, "C": first[text or ""] < i} for i, text, _, _ in docs}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    found = {(f.part, f.filter_order, f.step): f for f in filter_interactions(table, marks, "source", conditions, "C").collect()}
    assert len(found) == 3 * 6 * 3
    for part in ("", "x", "y"):
        own = [i for i, _, source, _ in docs if (source or "") == part]
        removals = dict.fromkeys("ABC", 0)
        for order in permutations("ABC"):
            left = set(own)
            for step, name in enumerate(order, 1):
                row, failing = found[part, "".join(order), step], {i for i in own if fails[i][name]}
                gone = left & failing
                removals[name] += len(gone)
                assert (row.removed, row.kept, row.redundant) == (len(gone), len(left - gone), len(failing - left))
                assert (row.good_lost, row.toxic_lost) == (len(gone & good), len(gone & toxic))
                assert row.unique_fails == sum(sum(fails[i].values()) == 1 for i in failing)
                left -= gone
        assert all(f.shapley == removals[f.filter_order[f.step - 1]] for f in found.values() if f.part == part)
    assert filter_interactions(table.limit(0), marks.limit(0), "source", conditions, "C").count() == 0


def least_edits(turns: bytes) -> tuple[int, str]:
    """The least cost and then the least letters, by trying edits in order of both."""
    open_edits, done = [(0, "", 0, conversations.NONE)], set()
    while True:
        cost, letters, at, state = heapq.heappop(open_edits)
        if at == len(turns) and state in (conversations.NONE, conversations.ASSISTANT):
            return cost, letters
        if (at, state) in done:
            continue
        done.add((at, state))
        then = {0: 2, 1: 2, 2: 3, 3: 2}[state]
        heapq.heappush(open_edits, (cost + 5, letters + "I", at, then))
        if at < len(turns):
            role, extra = turns[at] % 4, 5 * (turns[at] >= 4)
            heapq.heappush(open_edits, (cost + 2, letters + "D", at + 1, state))
            if turns[at] < 8:
                heapq.heappush(open_edits, (cost + 1 + extra, letters + "R", at + 1, then))
                if role == then or (role == 1 and state == 0):
                    heapq.heappush(open_edits, (cost + extra, letters + "K", at + 1, role))


def test_cheapest_edits_equal_a_search():
    r = random.Random(11)
    for size in [*range(12)] * 60 + [300]:
        turns = bytes(r.choices([0, 1, 2, 3, 2, 3, 6, 7, 8], k=size))
        edits = list(conversations.cheapest_edits(turns))
        assert (sum(e[3] for e in edits), "".join(e[0] for e in edits)) == least_edits(turns)
        assert [e[1] for e in edits if e[1] is not None] == list(range(size))


def test_repaired_conversations(spark):
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello!"),
        (2, None, None, None), (2, 3, "tool", "Done."), (2, 4, "assistant", "Fine "),
        (3, 0, "user", "Why?"),
    ]
    ordered = conversations.ordered_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    repaired = conversations.repair_conversations(ordered)
    found = {r.conv_id: r for r in conversations.summarise_repairs(repaired).collect()}
    assert [(found[i].cost, found[i].audit) for i in (1, 2, 3)] == [(2, "KKDK"), (6, "DDD"), (2, "D")]
    assert found[1].repaired_sha256 == hashlib.sha256(b"system:Be brief.\nuser:Hi.\nassistant:Hello!").hexdigest()
    assert found[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    faults = {r.conv_id: tuple(r)[1:] for r in conversations.count_faults(ordered).collect()}
    assert faults == {1: (2, 0, 1, 0, 1), 2: (0, 1, 0, 1, 2), 3: (0, 0, 0, 0, 0)}
    assert conversations.summarise_repairs(conversations.repair_conversations(ordered.limit(0))).count() == 0


def test_a_long_conversation_with_texts_of_all_sizes(spark):
    turns = [("a", i, "user" if i % 2 == 0 else "assistant", f"{i} " * (1 + i % 7 * 50) + ".") for i in range(3000)]
    ordered = conversations.ordered_turns(spark.createDataFrame(turns, "conv_id string, turn int, role string, text string"))
    (row,) = conversations.summarise_repairs(conversations.repair_conversations(ordered)).collect()
    assert (row.cost, row.audit) == (0, "K" * 3000)
    assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for _, _, r, t in turns).encode()).hexdigest()
