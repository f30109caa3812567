"""The label model's judgement of voters, and neighbours among rows that repeat an id."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from mergeway.llm.neighbours import nearest_neighbours
from mergeway.llm.packing import Packer
from mergeway.llm.textscan import blocks, shingles
from mergeway.llm.toxicity import fit_toxicity, label_model, score_toxicity


def test_noise_voters_lose_their_standing():
    random = np.random.default_rng(1)
    toxic = random.random(4000) < 0.05
    good = toxic[:, None] & (random.random((4000, 6)) < 0.5)
    noise = random.random((4000, 5)) < 0.02
    votes = np.concatenate((good, noise), axis=1)
    given = np.where(random.random(4000) < 0.01, ~toxic, toxic).astype(int)  # one label in a hundred is wrong
    posterior, accuracy = label_model(votes, np.full(11, 0.95), toxic.mean(), given)
    assert accuracy[:6].min() > 0.8
    assert accuracy[6:].max() < 0.5
    only_noise = noise.any(axis=1) & ~good.any(axis=1) & (given == 0)
    assert posterior[only_noise].max() < 0.5
    assert posterior[good.sum(axis=1) > 2].min() > 0.5


def test_without_votes_the_given_labels_stand():
    posterior, _ = label_model(np.zeros((3, 0)), np.zeros(0), 0.2, np.array([0, 1, 0]))
    assert posterior.round(3).tolist() == [0.01, 0.95, 0.01]


def test_toxicity_of_repeated_empty_and_very_long_texts(spark):
    # Made-up words stand for insults.
    random = np.random.default_rng(2)
    words = ["".join(random.choice(list("abcdefghijklm"), 7)) for _ in range(300)]
    docs = [(i, " ".join([*random.choice(words, 20), "grobnik" if i % 4 == 0 else "green"]), "x") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0), "y") for i in range(400)] * 2, "doc_id long, toxic int, text string")
    odd = [(500, None, "x"), (501, "", "x"), (502, "green " * 200_000 + "grobnik", "x"), (502, "green " * 200_000 + "grobnik", "x")]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string, toxic string")
    model = fit_toxicity(table, labels)
    scores = [(r.doc_id, r.score) for r in score_toxicity(table, model).collect()]
    assert len(scores) == 404
    assert all((s > 0.5) == (i % 4 == 0) for i, s in scores if i < 400)
    assert {i for i, s in scores if i >= 500 and s > 0.5} <= {502}
    assert score_toxicity(table.limit(0), model).count() == 0
    assert fit_toxicity(table.limit(0), labels.limit(0)).score(np.zeros(0, np.uint64)) < 0.5


def test_repeated_ids_take_one_place(spark):
    random = np.random.default_rng(4)
    vectors = {i: random.normal(size=8).tolist() for i in range(20)}
    vectors[1] = vectors[0]
    rows = list(vectors.items()) + [(1, vectors[1])] * 6
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where(F.col("vec_id") == 0)).orderBy("rank").collect()
    plain = np.array([vectors[i] for i in range(20)])
    cosine = plain @ plain[0] / np.linalg.norm(plain, axis=1) / np.linalg.norm(plain[0])
    assert [r.vec_id for r in got] == sorted(range(1, 20), key=lambda i: (-cosine[i], i))[:5]


def test_shingling_holds_little_beside_the_texts():
    # Made up for the test: 12 MB of numbered words.
    texts = pa.array([" ".join(f"w{i * k}" for i in range(400)) for k in range(4000)])
    tracemalloc.start()
    try:
        found = sum(len(items) for _, data, rows in blocks(texts) for items in shingles(data, rows, 5))
        assert found == 1_583_605 and tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()


def test_packed_pieces_are_handed_on_in_small_batches():
    packer = Packer(1024, 0)
    packer.add(1, np.arange(3_000_000, dtype=np.uint32))
    packer.finish()
    batches = list(packer.batches())
    assert max(b.nbytes for b in batches) < 2_500_000
    ids = b"".join(x for b in batches for x in b.column("ids").to_pylist())
    assert np.array_equal(np.frombuffer(ids, np.uint32), np.arange(3_000_000))
