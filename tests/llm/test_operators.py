"""Training-data operators against brute force, round trips and held-out rows.

All texts, credentials, pages and vectors here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velotrack.llm import credentials, licences, maxent, mixing, packing, quality, setjoin, sketches, vectors, warc
from velotrack.llm.components import components

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefgh", k=RNG.randint(2, 7))) for _ in range(300)]
ODD = [None, "", " \n\t", "one", "One", "two words", "é ü\x0bß", "x " * 3000]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(n: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n))


def documents(spark, texts, sources=None):
    """Rows with an extra column whose name an operator also uses."""
    rows = [(i, t, (sources or ["s"])[i % len(sources or ["s"])], 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(9)] + [(3, 3), (5, 4)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(9)}


def test_quality_classifier_on_held_out_rows(spark):
    good = [prose(40) for _ in range(150)]
    bad = [prose(20) + " " + " ".join(w + "###" for w in prose(20).split()) for _ in range(150)]
    docs = documents(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)] + [(None, 1), (1, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.train_quality(docs, labels)).collect()
    assert len(scored) == 308 and all(0 <= r.quality_score <= 1 for r in scored)
    right = [(r.quality_score >= 0.5) == (r.doc_id < 150) for r in scored if r.doc_id < 300 and r.doc_id % 2]
    assert sum(right) / len(right) > 0.95


def test_quality_of_very_long_texts(spark):
    rng = np.random.default_rng(4)

    def text(size, junk):
        # Random words, so that a long text has nearly every feature.
        words = rng.integers(97, 123, (size // 8, 7), np.uint8).view("S7").ravel().astype(str)
        words[rng.random(words.size) < 0.3] = "junk###" if junk else "wellput"
        return " ".join(words)

    texts = [text(4000, i % 2) for i in range(300)] + [text(3_000_000, i % 2) for i in range(6)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.train_quality(docs, labels)).filter("doc_id >= 300").orderBy("doc_id").collect()
    assert [r.quality_score > 0.9 for r in scored] == [True, False] * 3
    assert all(r.quality_score < 0.1 for r in scored[1::2])


def test_similar_groups_equal_brute_force(spark):
    texts = list(ODD)
    for _ in range(25):
        words = prose(RNG.choice([6, 60, 200])).split()
        texts.append(" ".join(words))
        for _ in range(RNG.randint(0, 12)):
            copy = list(words)
            for _ in range(RNG.randint(0, max(1, len(words) // 25))):
                copy[RNG.randrange(len(copy))] = RNG.choice(VOCABULARY)
            texts.append(" ".join(copy).upper() if RNG.random() < 0.2 else " ".join(copy))
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i: i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = setjoin.similar_groups(documents(spark, texts), words=4, percent=85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), g) for s, g in zip(sets, group)]


def test_repeated_rows_get_the_results_of_one(spark):
    first, other = prose(200), prose(200)
    rows = [(4, first), (4, first), (9, f"{first} end"), (9, f"{first} end"), (9, other), (2, f"{other} end"), (7, None), (7, None), (8, prose(50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in setjoin.similar_groups(docs).collect())
    sizes = [len({tuple(words[i: i + 5]) for i in range(len(words) - 4)}) for words in ((t or "").split() for _, t in rows)]
    assert found == sorted((i, n, c) for (i, _), n, c in zip(rows, sizes, [4, 4, 4, 4, 2, 2, 7, 7, 8]))
    assert setjoin.without_repeats(docs).count() == 6


def test_licence_families(spark):
    lines = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "My driving licence expired."]
    docs = documents(spark, [prose(30) + "\n" + line + "\n" + prose(30) for line in lines] + ODD)
    found = {r.doc_id: r.family for r in licences.find_licences(docs).collect()}
    assert found == {0: "mit", 1: "apache", 2: "unknown"}


def test_licence_notices_that_are_wrapped_or_share_a_line(spark):
    texts = ["// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy was not given, ask.",
             f"{prose(60)} Released under the MIT License. {prose(50)} Licensed under the Apache License, Version 2.0. {prose(60)}",
             "Available under CC BY-SA 4.0", f"{prose(30)}\n\n{prose(9)} software {prose(9)}"]
    found = sorted((r.doc_id, r.line, r.family) for r in licences.find_licences(documents(spark, texts + [prose(300)] * 9)).collect())
    assert found == [(0, 0, "mozilla"), (0, 1, "mozilla"), (1, 0, "apache"), (1, 0, "mit"), (2, 0, "creative_commons")]


def test_source_mix_reaches_its_targets(spark):
    texts = [prose(20) for _ in range(3000)] + ODD
    docs = documents(spark, texts, ["a", "b", "c", None])
    rows = mixing.mix_sources(docs).collect()
    assert [r.size for r in sorted(rows)] == [len(WORD.findall(t or "")) for t in texts]
    targets = {r.source: (r.source_size, r.target) for r in rows}
    assert math.isclose(sum(t for _, t in targets.values()), 1.5 * sum(s for s, _ in targets.values()))
    weights, capped = {"a": 3, "b": 1, "c": 2, None: 3}, set()
    while True:  # reshare what capped sources leave until none is above its cap
        left = 1.5 * sum(s for s, _ in targets.values()) - sum(2 * targets[s][0] for s in capped)
        level = left / sum(w for s, w in weights.items() if s not in capped)
        above = {s for s, w in weights.items() if s not in capped and level * w > 2 * targets[s][0]}
        if not above:
            break
        capped |= above
    assert capped
    for source, (size, target) in targets.items():
        assert math.isclose(target, 2 * size if source in capped else level * weights[source])
    taken = Counter()
    for r in rows:
        assert 0 <= r.copies <= 2
        taken[r.source] += r["size"] * r.copies
    assert all(abs(taken[s] - t) < 0.1 * t for s, (_, t) in targets.items())
    mixed = mixing.emit_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixed.select("size").distinct().collect()[0][0] == 7


def test_warc_round_trip(spark):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a/b c", page), (2, None, page), (9, "http://a", page), (4, "http://x", None), (5, "http://x", "short"),
            (6, "http://y", "short"), (7, "u\r\nX: y", "\r\n\r\n"), (8, "http://z", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"{tempfile.mkdtemp(prefix='warc-')}/out"
    warc.write_warc(pages, folder, file_bytes=600, shard_bytes=2000)
    assert spark.read.parquet(f"{folder}/manifest").count() > 2
    found = {r.page_id: tuple(r)[1:] for r in warc.read_warc(spark, folder).collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        refers_to = 9 if page_id in (1, 2) else None
        kind = "revisit" if refers_to else "response"
        assert found[page_id] == (len(data), hashlib.sha1(data).hexdigest(), kind, refers_to)
    assert len(found) == len(rows)


def test_packed_pieces_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [prose(RNG.randint(1, 900)) for _ in range(60)] + ODD + ["Don't, İ x́. <|endoftext|> 12.5", "w" * 500]
    tokenizer = Tokenizer.from_file(path)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    pieces = packing.pack_documents(documents(spark, texts), path).collect()
    at, windows = Counter(), {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        part = ids[p.doc_id][p.start: p.start + p.length]
        assert p.start == at[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        at[p.doc_id] += p.length
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert [at[i] for i in range(len(texts))] == [len(x) for x in ids]
    for parts in windows.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 2048 and ends & (ends - 1) == 0


def test_secret_spans_and_masks(spark):
    digest = "0123456789abcdef" * 2
    texts = ['é PASSWORD: "hunter2hunter2" x', "token=secret=abcdefgh", "password: token: abcdefgh", "AKIA" + "Q7" * 6,
             digest, "plain words only", "key kR7xQ2mZ9vT4bW8nL3pY6s end", "id 123e4567-e89b-12d3-a456-426614174000"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = credentials.find_secrets(documents(spark, texts + ODD), path).orderBy("doc_id").collect()
    spans = [[tuple(s) for s in r.secret_spans] for r in rows]
    assert spans[:8] == [[(2, 27, "assign")], [(0, 21, "assign")], [], [(0, 16, "access")], [(0, 32, "hex")], [],
                         [(4, 26, "random")], []]
    assert rows[0].masked_text == 'é [SECRET]" x' and rows[5].masked_text == texts[5]
    assert not any(spans[8:]) and rows[8].masked_text is None


def test_random_letters_are_secrets_and_long_words_are_not(spark):
    # Keys made up for the test.
    keys = ["qzkvwxjpfhgtbnmrdlcyqwzx", "QZKVWXJPFHGTBNMRDLCYQWZX", "qZkVwXjPfHgTbNmRdLcY", "my-key-qzkvwxjpfhgtbnmrdlcyqwzx"]
    clean = ["Rechtsschutzversicherungsgesellschaften", "src/main/java/org/apache/commons", "THE-END-OF-THE-WORLD-AS-WE", "-" * 40, "a" * 30]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = credentials.find_secrets(documents(spark, [f"see {t} here" for t in keys + clean]), path).orderBy("doc_id").collect()
    assert [r.masked_text for r in rows] == ["see [SECRET] here"] * len(keys) + [f"see {t} here" for t in clean]


def test_fingerprints(spark):
    base = prose(400)
    half = base.split()[:200]
    texts = [base, base, " ".join(half + prose(200).split()), prose(400), *ODD]
    rows = sketches.edited_fingerprints(documents(spark, texts), 3).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    for i, r in enumerate(rows):
        cut, following = len(plain[i]) // 2, plain[(i + 1) % len(plain)]
        assert r.n_chars == len(plain[i]) and r.edited == plain[i][: len(plain[i]) - cut] + following[:cut]
    assert rows[0].fingerprint == rows[1].fingerprint and rows[0].near_next == 1.0
    assert abs(rows[1].near_next - 1 / 3) < 0.15 and rows[2].near_next < 0.05
    pair = documents(spark, [base]).select(
        sketches.sketch(F.col("text")).alias("a"), sketches.sketch(F.lit(" ".join(half))).alias("b"))
    inside, whole = pair.select(sketches.containment(F.col("b"), F.col("a")), sketches.distinct_shingles(F.col("a"))).first()
    assert inside > 0.7 and abs(whole - 396) < 120


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    rows = [(centres[i % 30] + rng.normal(size=16) * 0.25 * rng.random()).astype("f4").tolist() for i in range(400)]
    rows += [rows[0]] * 50 + [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [math.inf] * 16]
    unit = np.zeros((len(rows), 16))
    unit[:450] = np.array(rows[:450])
    unit[:450] /= np.linalg.norm(unit[:450], axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(len(rows))
    vectors.join_roots(root, *np.nonzero(linked))
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    found = vectors.near_duplicates(df).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id, r.kept) for r in found] == [
        (int(n), int(c), i == c) for i, (n, c) in enumerate(zip(linked.sum(1), root))]


def test_language_scores(spark):
    # Words follow each other in pairs, which word counts alone cannot tell.
    texts = [" ".join(f"{w} {w}x" for w in RNG.choices(VOCABULARY[:40], k=150)) for _ in range(400)] + ODD
    docs = documents(spark, texts)
    rows = maxent.train_and_score(docs, F.col("doc_id") % 5 != 1, frequent=60).orderBy("doc_id").collect()
    tokens = [[*WORD.findall((t or "").lower()), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in t)
    total = sum(counts.values())
    floor = math.log10(total + 0.5 * (len(counts) + 1))
    for r, words in zip(rows, tokens):
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10(counts[w] + 0.5) - floor for w in words), rel_tol=1e-6)
    held_out = [r for r in rows if r.doc_id % 5 == 1 and r.doc_id < 400]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)


def test_language_words_are_found_at_their_places():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 3000):
        words = np.unique(rng.integers(0, 1 << 64, size, np.uint64) | np.uint64(1))
        if size > 2:  # the ends of the range, and words that share their first bits
            words = np.unique(np.r_[words, np.uint64(0), np.uint64((1 << 64) - 1), np.arange(90, 150, 2, np.uint64)])
        tokens = np.r_[words, rng.integers(0, 1 << 64, 500, np.uint64), np.arange(200, dtype=np.uint64)]
        found, known = maxent.WordFinder(words)(tokens)
        assert (known == np.isin(tokens, words)).all() and (words[found[known]] == tokens[known]).all()


def test_language_scores_tell_languages_apart(spark):
    # Two made-up languages without common words; in each, words follow each other at random.
    languages = [[f"{w}{end}" for w in dict.fromkeys(VOCABULARY[:150])] for end in ("o", "u")]
    texts = [" ".join(RNG.choices(languages[i % 2], k=600)) for i in range(600)]
    rows = maxent.train_and_score(documents(spark, texts), F.col("doc_id") % 5 != 1).filter("doc_id % 5 = 1").collect()
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert 0.2 < gain < 0.31  # knowing the language halves the choice: log10(2) = 0.301


def test_language_scores_of_repeated_rows(spark):
    texts = [f"{prose(30)} rare{i} word{i}" for i in range(40)]
    docs = documents(spark, texts)
    rows = maxent.train_and_score(docs.union(docs.filter("doc_id < 5")), F.col("doc_id") >= 5, frequent=20).collect()
    assert len(rows) == 45 and len(set(rows)) == 40
    assert all(r.n_known <= r.n_tokens == 33 for r in rows)


def test_language_scores_use_two_words_together(spark):
    # The third word of each triple follows from the first two, but from neither alone.
    def triple():
        a, b = RNG.randrange(8), RNG.randrange(8)
        return f"a{a} b{b} c{(a + b) % 8}"

    texts = [" ".join(triple() for _ in range(300)) for _ in range(600)]
    rows = maxent.train_and_score(documents(spark, texts), F.col("doc_id") % 5 != 1).filter("doc_id % 5 = 1").collect()
    loss = -sum(r.score for r in rows) / sum(r.n_tokens for r in rows)
    assert loss < 0.8 * math.log10(8)  # knowing each word's place only gives log10(8)


@pytest.mark.parametrize("run", [
    setjoin.similar_groups, mixing.mix_sources, licences.find_licences,
    lambda d: maxent.train_and_score(d, F.lit(True)), lambda d: sketches.edited_fingerprints(d, 3),
    lambda d: quality.score_quality(d, quality.train_quality(d, d.selectExpr("doc_id", "1 as quality"))),
    lambda d: vectors.near_duplicates(d.selectExpr("doc_id as vec_id", "array(1d) as embedding")),
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(documents(spark, ["x"]).filter("doc_id < 0")).count() == 0
