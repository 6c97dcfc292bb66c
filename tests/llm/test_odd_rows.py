"""Repeated rows, missing training rows, samples and large groups.  All texts and vectors are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from velotrack.llm import maxent, quality, setjoin, vectors
from velotrack.llm.stored import id_bounds, range_number


def test_repeated_vectors_count_once(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.1]), (3, [1.0, 0.1]), (4, [0.0, 1.0]), (4, [0.0, 1.0]), (None, [1.0, 0.0]),
            (5, [0.0, -1.0]), (5, [0.3, 1.0]), (6, [0.0, 3.0])]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    by_id = {}
    for r in found:
        by_id.setdefault(r.vec_id, set()).add(tuple(r)[1:])
    assert len(found) == 10
    assert {i: by_id[i] for i in (1, 2, 3)} == {1: {(2, 1, True)}, 2: {(2, 1, False)}, 3: {(2, 1, False)}}
    assert {component for i in (4, 6) for _, component, _ in by_id[i]} == {4}


def test_scores_are_finite_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    rows = maxent.train_and_score(docs, F.lit(False)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 3, 0, 0), (2, 1, 0, 0)]
    assert all(np.isfinite(r.score) and np.isfinite(r.base_score) and r.score <= 1e-9 for r in rows)


def test_model_grows_with_the_vocabulary():
    for size in (maxent.feature_rows, maxent.classed_words):
        sizes = [size(10 ** e) for e in range(6, 13, 2)]
        assert size(0) == size(1000) == sizes[0] and sizes == sorted(set(sizes))


def test_bytes_of_labelled_features_are_bounded(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i * j}" for j in range(200))) for i in range(40)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    seen = []
    fit = quality.fit_model
    quality.fit_model = lambda rows, labels, *more: seen.append(rows) or fit(rows, labels, *more)
    try:
        quality.train_quality(docs, labels, max_bytes=30_000)
    finally:
        quality.fit_model = fit
    assert 0 < len(seen[0]) < 40 and sum(f.nbytes + s.nbytes for f, s in seen[0]) <= 30_000


def test_ranges_of_ids_are_even_and_found_in_two_steps(spark):
    ids = spark.range(0, 60_000, 3).withColumnRenamed("id", "doc_id")
    bounds = id_bounds(ids, "doc_id", 50)
    assert len(bounds) == 49 and id_bounds(ids.repartition(7), "doc_id", 50) == bounds
    rows = ids.union(spark.sql("select cast(null as long)")).select("doc_id", range_number("doc_id", bounds).alias("range")).collect()
    assert all(r.range == (0 if r.doc_id is None else int(np.searchsorted(bounds, r.doc_id, "right"))) for r in rows)
    sizes = np.bincount([r.range for r in rows])
    assert sizes.size == 50 and sizes.max() < 3 * sizes.min()


def test_large_groups_that_share_ngrams(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    first, second = rng.sample(words, 120), rng.sample(words, 120)
    second[:50] = first[:50]  # the groups share n-grams but no link
    texts = [" ".join(first[:60])]
    for base in (first, second) * 150:
        copy = list(base)
        copy[rng.randrange(60, 120)] = rng.choice(words)
        texts.append(" ".join(copy))
    bridge = second[:50] + first[50:]  # equal to the first text of its group
    texts.append(" ".join(bridge))
    sets = [{tuple(t.split()[i: i + 4]) for i in range(len(t.split()) - 3)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = setjoin.similar_groups(docs, words=4, percent=85).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == group and len(set(group)) == 3


def test_tiles_leave_only_close_calls_open():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 1500))
    values = np.concatenate([centres[i % 6] + rng.normal(size=(1, 1500)) * s for i, s in enumerate(np.linspace(0, 0.5, 300))])
    unit = values / np.linalg.norm(values, axis=1)[:, None]
    cosine = unit @ unit.T
    for cut in (300, 130):
        found = {}
        for a, b, unsure in vectors.Tile(*vectors.quantise(unit), cut, cut == 300).pairs(0.95):
            found |= {(int(x), int(y)): bool(u) for x, y, u in zip(a, b, unsure)}
        pairs = [(a, b) for a in range(cut) for b in range(a + 1 if cut == 300 else cut, 300)]
        assert {p for p in pairs if cosine[p] >= 0.95} <= set(found) <= set(pairs)
        assert all(cosine[p] >= 0.95 for p, unsure in found.items() if not unsure)
        # A pair is only left open within twice its error bound of the threshold.
        margin = 1 + vectors.quantise(unit)[2]
        assert any(found.values())
        assert all(abs(cosine[x, y] - 0.95) <= 2 * (margin[x] * margin[y] - 1) + 1e-6 for (x, y), unsure in found.items() if unsure)
        # What a smaller tile finds open is what the whole one did.
        some = np.unique([p for p, unsure in found.items() if unsure])
        again = vectors.Tile(*(part[some] for part in vectors.quantise(unit)), int((some < cut).sum()), cut == 300)
        assert {(int(some[x]), int(some[y])) for a, b, u in again.pairs(0.95) for x, y in zip(a[u], b[u])} == {p for p, u in found.items() if u}


def test_very_large_and_small_vectors_link(spark):
    rows = [(1, [1e300, 1e299]), (2, [1e-300, 1e-301]), (3, [1.0, -1.0]), (4, [5e-324, 0.0])]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in found] == [(2, 1), (2, 1), (0, 3), (2, 1)]
