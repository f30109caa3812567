"""Archives by round trip, neighbours against brute force."""

import hashlib

import numpy as np

from mergeway.llm.archive import page_records, read_archives, write_archives
from mergeway.llm.neighbours import nearest_neighbours
from mergeway.session import new_work_dir


def test_archives_give_back_every_payload(spark):
    tricky = "WARC/1.1\r\nContent-Length: 5\r\n\r\n" * 60
    rows = [(1, "u", None), (2, None, "x"), (3, "u\r\nv", tricky), (4, "u", tricky), (4, "u", tricky), (5, "u", "é" * 200_000), (None, "u", tricky), (6, "u", "x")]
    pages = spark.createDataFrame([(*r, "c") for r in rows], "page_id long, url string, html string, digest string")
    path = new_work_dir(spark, "archives")
    write_archives(page_records(pages), path, "2024-01-01T00:00:00Z", segment=1 << 12, records_per_file=3)
    found = read_archives(spark, path).collect()
    assert len(found) == len(rows)
    kinds = sorted((str(r.page_id), r.kind, r.refers_to) for r in found)
    assert [k for k in kinds if k[1] == "revisit"] == [("3", "revisit", 4), ("None", "revisit", 4)]
    html = {page: (text or "").encode() for page, _, text in rows}
    for r in found:
        assert r.digest == hashlib.sha1(html[r.page_id]).hexdigest()
        assert bytes(r.payload) == (b"" if r.kind == "revisit" else html[r.page_id])


def test_neighbours_against_brute_force(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(20, 16))
    data = centres[random.integers(0, 20, 4000)] + random.normal(size=(4000, 16)) * 0.5
    data[3000:3400] = data[50]  # one common vector
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0]), (9005, []), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0 OR vec_id > 9000"), list_size=200).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 4000, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        best = np.lexsort((np.arange(4000), -near))[:5]
        hits += len({v for v, _ in found[q]} & set(best.tolist()))
        assert all(abs(s - unit[v] @ unit[q]) < 1e-12 for v, s in found[q])
    assert set(found) == set(range(0, 4000, 50)) and hits >= 0.9 * 5 * 80
    assert [v for v, _ in found[50]] == [3000, 3001, 3002, 3003, 3004]
    few = vectors.where("vec_id < 3")
    assert nearest_neighbours(few, few).count() == 6
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_neighbours_without_clusters_over_many_lists(spark):
    data = np.random.default_rng(4).normal(size=(16_000, 64))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 400 = 0"), list_size=16).collect()
    unit, hits = data / np.linalg.norm(data, axis=1, keepdims=True), 0
    for q in range(0, 16_000, 400):
        best = np.argsort(-(unit @ unit[q]))[1:6]
        hits += len({r.vec_id for r in found if r.query_id == q} & set(best.tolist()))
    assert hits >= 0.9 * 5 * 40
