"""Text operators against brute force on small rows, odd ones included. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mergeway.llm.exact_dedup import exact_duplicates
from mergeway.llm.language import fit_languages, identify_languages
from mergeway.llm.line_dedup import _stretches, remove_repeated_lines
from mergeway.llm.mixing import mix_sources, take_mix
from mergeway.llm.near_dedup import WIDTH, bands_for, keep_first_copies, near_duplicates
from mergeway.llm.packing import closest_sum, pack_documents
from mergeway.llm.pii import find_personal_data
from mergeway.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, source string, kept string, size string"


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(n))


def table(spark, rows):
    """Rows (doc_id, text, source) with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(d, t, s, "k", "s") for d, t, s in rows], SCHEMA)


def odd_rows():
    return [(1, None, None), (2, "", "a"), (3, " \n", "a"), (None, words(1, 80), "b"), (5, words(1, 80), "b"), (5, words(1, 80), "b")]


def test_exact_copies(spark):
    rows = odd_rows() + [(7, "a b\tc", "x"), (8, "ab  c ", "x"), (9, "abd", "x"), (10, words(2, 30_000), "x"), (11, words(2, 30_000) + " ", "x")]
    found = exact_duplicates(table(spark, rows)).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == 5
    by_id = {r.doc_id: r for r in found}
    assert by_id[7].keep_id == 8 and by_id[10].keep_id == 11 and by_id[2].keep_id == 3
    assert by_id[5].group_size == 3 and by_id[5].keep_id == 5
    assert by_id[7].text_sha256 == hashlib.sha256(b"abc").hexdigest()
    assert exact_duplicates(table(spark, [])).count() == 0


def test_repeated_lines(spark):
    long, one, two = words(3, 60), words(4, 30), words(5, 30)
    rows = odd_rows() + [
        (20, f"x\n{long}\ny", "a"),
        (21, f"z\n{long}\nx", "a"),
        (22, f"{one}\n\n{two}\nown", "a"),
        (23, f"first\n{one}\n\n{two}", "a"),
        (24, f"{one}\nalone", "a"),
    ]
    found = {r.doc_id: r for r in remove_repeated_lines(table(spark, rows)).collect() if r.doc_id}
    assert found[20].text == f"x\n{long}\ny"
    assert found[21].text == "z\nx" and found[21].removed_lines == 1
    assert found[23].text == "first" and found[24].text == f"{one}\nalone"
    assert found[1].text is None and found[2].text == "" and found[5].kept == "k"
    assert remove_repeated_lines(table(spark, [])).count() == 0


def test_repeated_passages_within_lines(spark):
    """Equals a plain search over all runs of 50 words, wherever a passage begins and ends."""
    passage, short = words(40, 55), words(41, 49)
    rows = [
        (1, f"{words(42, 20)} {short}", "a"),
        (2, f"{words(43, 30)} {passage} {words(44, 7)}", "a"),
        (3, f"own words\n{words(45, 9)} {passage} end\nlast", "a"),
        (4, f"{words(46, 9)} {short} {words(47, 9)}", "a"),
        (5, " ".join(passage.split()[3:]) + f" tail {passage}", "a"),
        (6, f"up\n{passage} down", "a"),
        (7, " ".join(["la"] * 170), "a"),
    ] + [(10 + i, " ".join(words(50 + (i * k) % 7, 30 + i) for k in range(1, 5)), "a") for i in range(12)]
    seen, expected = {}, {}
    for d, text, _ in rows:
        own = text.split()
        gone = set()
        for i in range(len(own) - 49):
            first = seen.setdefault(tuple(own[i : i + 50]), (d, i))
            if first[0] != d or i >= first[1] + 50:
                gone.update(range(i, i + 50))
        expected[d] = [w for i, w in enumerate(own) if i not in gone]
    found = {r.doc_id: r for r in remove_repeated_lines(table(spark, rows)).collect()}
    assert {d: r.text.split() for d, r in found.items()} == expected
    assert found[3].text == f"own words\n{words(45, 9)} end\nlast" and found[3].removed_lines == 1
    assert found[5].text == "tail" and found[6].text == "up\ndown" and found[4].text == rows[3][1]


def test_repeated_passages_are_found_without_python(spark):
    """Each run of 50 words lies in one stretch, also in texts of one word or of few."""
    texts = [" ".join([word] * 120) for word in words(60, 40).split()] + [words(61, 120), words(62, 49), "", None]
    docs = table(spark, [(i, text, "a") for i, text in enumerate(texts)]).withColumn("text_key", F.lit(0))
    found = _stretches(docs, 50)
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    runs = found.select("doc_id", F.explode(F.sequence("first", "last"))).collect()
    assert sorted(map(tuple, runs)) == [(i, s) for i in range(41) for s in range(71)]


def test_texts_without_near_copies_are_not_shuffled(spark):
    rows = [(i, words(200 + i, 60), "a") for i in range(20)] + [(20, words(200, 60), "a"), (None, words(201, 60), "a")]
    kept = keep_first_copies(table(spark, rows))
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == list(range(20)) and kept.count() == 21
    others = kept._jdf.queryExecution().optimizedPlan().children().apply(1)
    assert others.toString().count("Join LeftAnti") == 1 and "strategy=broadcast" in others.toString()


def near_rows():
    r, rows = random.Random(6), []
    for group in range(6):
        base = words(100 + group, 120).split()
        for copy in range(9):
            own = list(base)
            for _ in range(r.randint(0, 6)):
                own[r.randrange(len(own))] = f"w{r.randrange(10**6)}"
            rows.append((100 * group + copy + 10, " ".join(own), "a"))
    return rows + [(700, "a b", "a"), (701, "A  B", "a"), (702, "b a", "a")]


def test_near_copies_equal_brute_force(spark):
    rows = near_rows()
    sets = {}
    for d, t, _ in rows:
        w = re.findall(r"\S+", t.lower())
        sets[d] = {tuple(w[i : i + 3]) for i in range(len(w) - 2)} or {tuple(w)}
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a, b in combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = {r.doc_id: r for r in near_duplicates(table(spark, rows), 3, 85).collect()}
    assert {d: r.component_id for d, r in found.items()} == {d: root(d) for d in sets}
    assert all(r.n_shingles == len(sets[d]) for d, r in found.items())


@pytest.mark.parametrize("percent", [60, 80, 85, 100])
def test_bands_miss_less_than_one_pair_in_a_million(percent):
    assert (1 - (percent / 100) ** WIDTH) ** bands_for(percent) <= 1e-6


def test_kept_copies_with_clashing_columns(spark):
    rows = [(1, words(9, 60), 5), (2, words(9, 60), 6), (3, None, 7), (4, words(8, 30_000), 8), (5, words(8, 30_000), 9)]
    kept = keep_first_copies(spark.createDataFrame(rows, "doc_id long, text string, copy int"))
    assert sorted((r.doc_id, r.copy) for r in kept.collect()) == [(1, 5), (3, 7), (4, 8)]


def test_near_copies_of_odd_rows(spark):
    found = near_duplicates(table(spark, odd_rows())).collect()
    assert len(found) == 6 and all(r.kept for r in found)
    kept = keep_first_copies(table(spark, [(1, words(1, 50), "a"), (2, words(1, 50), "b")]))
    assert [(r.doc_id, r.kept) for r in kept.collect()] == [(1, "k")]
    assert near_duplicates(table(spark, [])).count() == 0


def test_mix_reaches_its_targets(spark):
    rows = [(i, words(i, 5 + i % 40), "abc"[i % 10 // 4]) for i in range(900)] + odd_rows()
    first, again = (sorted(map(tuple, mix_sources(table(spark, rows)).collect()), key=str) for _ in range(2))
    assert first == again and len(first) == len(rows)
    taken, target = {}, {}
    for _, _, size, source_size, goal, copies, words_taken in first:
        assert words_taken == copies * size and 0 <= copies <= 3
        assert not size or abs(copies - goal / source_size) < 1
        taken[source_size] = taken.get(source_size, 0) + words_taken
        target[source_size] = goal
    assert all(abs(taken[s] - target[s]) <= 45 or s < 500 for s in taken if s)
    assert sum(target.values()) == pytest.approx(sum(r[2] for r in first))
    assert take_mix(table(spark, rows)).columns == ["doc_id", "text", "source", "kept", "size"]
    assert mix_sources(table(spark, [])).count() == 0


def test_closest_sum_equals_brute_force():
    r = random.Random(3)
    for _ in range(200):
        sizes = [r.randint(1, 30) for _ in range(r.randint(0, 9))]
        counts = {n: sizes.count(n) for n in sizes}
        room = r.randint(1, 60)
        best = max(sum(c) for k in range(len(sizes) + 1) for c in combinations(sizes, k) if sum(c) <= room)
        taken = closest_sum(counts, room)
        assert sum(n * c for n, c in taken.items()) == best and all(c <= counts[n] for n, c in taken.items())


def test_packed_pieces_give_back_all_tokens(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = [(i, t, "a") for i, t in enumerate([None, "", "a  b \n\n c", "日本　語 é x", "it's <|endoftext|> y", words(1, 5000), *(words(k, 40 * k) for k in range(30))])]
    pieces = pack_documents(table(spark, rows), folder).toPandas()
    for doc_id, text, _ in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = b"".join(own.ids)
        assert [int.from_bytes(ids[k : k + 4], "little") for k in range(0, len(ids), 4)] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert own.length.sum() == own.doc_tokens.iloc[0]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        total = int(sequence.length.sum())
        assert total <= 1024 and total & (total - 1) == 0
    assert pack_documents(table(spark, []), folder).count() == 0


def test_personal_data(spark):
    text = "é a@b.co_x@c.org, 10.0.0.256 1.2.3.4.5.6.7.8 card 4111 1111-1111 1111, 4111111111111112 +1 (555) 010-9999 GB82 WEST 1234 5698 7654 32 tel 030 1234567"
    rows = [(1, text, "a"), (2, None, "a"), (3, "x@" + "a." * 20_000 + "b " + "1" * 50_000 + " " + "k" * 100_000, "a"), (4, "m@n.io " * 3000, "a")]
    found = {r.doc_id: r.spans for r in find_personal_data(table(spark, rows)).collect()}
    assert [(s.kind, s.value) for s in found[1]] == [
        ("email", "a@b.co"),
        ("email", "_x@c.org"),
        ("ip", "1.2.3.4"),
        ("ip", "5.6.7.8"),
        ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (555) 010-9999"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("local_phone", "030 1234567"),
    ]
    assert all(text[s.start : s.end] == s.value for s in found[1])
    assert found[2] == [] and len(found[3]) == 1
    assert [s.start for s in found[4]] == [7 * k for k in range(3000)]


def test_languages(spark):
    r, kinds = random.Random(2), {"aa": "bcdfg", "bb": "mnprst", "cc": "vwxzkl"}
    rows = [(i, " ".join("".join(r.choices(kinds[k] + "eo", k=5)) for _ in range(30)), k) for i in range(200) for k in kinds]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, lang string, lang_pred string")
    model = fit_languages(docs.where("doc_id % 5 > 0"))
    assert identify_languages(docs.where("doc_id % 5 = 0"), model).where("lang_pred != lang OR lang_rejected").count() == 0
    odd = docs.sparkSession.createDataFrame([(1, None), (2, "12 !"), (3, "漢字仮名交じり文 " * 9)], "doc_id long, text string")
    found = identify_languages(odd, model).collect()
    assert [r.lang_pred for r in found][:2] == ["und"] * 2 and all(r.lang_rejected for r in found)
    # Letters drawn at random for the test, in a script that no learning text is in.
    strange = [(i, " ".join("".join(r.choices("αβγδεζηθικλμνξοπρστυφχψω", k=5)) for _ in range(n))) for i, n in enumerate([8, 20, 200, 2000])]
    strange = docs.sparkSession.createDataFrame(strange, "doc_id long, text string")
    assert identify_languages(strange, model).where("NOT lang_rejected").count() == 0
    short = docs.where("doc_id % 5 = 0").withColumn("text", F.substring_index("text", " ", 3))
    assert identify_languages(short, model).where("lang_rejected").count() == 0
    assert fit_languages(docs.limit(0)) is None and identify_languages(odd, None).count() == 3


def test_toxicity_on_held_out_rows(spark):
    r, bad = random.Random(4), ["grobnik", "vashtul", "krempod"]
    rows = []
    for i in range(900):
        text, toxic = words(i, 40).split(), int(i % 6 == 0)
        for _ in range(2 * toxic):
            text.insert(r.randrange(40), r.choice(bad) + r.choice(["", "s", "!"]))
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").where("doc_id < 600"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs.where("doc_id >= 600"), model).collect()}
    wrong = [i for i, _, toxic in rows[600:] if (scores[i] >= 0.7) != bool(toxic)]
    assert len(wrong) <= 6
    assert score_toxicity(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).where("score < 0.7").count() == 2
    assert 0 < score_toxicity(docs, fit_toxicity(docs, docs.limit(0))).first().score < 0.7
