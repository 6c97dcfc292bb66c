"""Each stage of the corpus pipeline against plain Python.  All texts, ids and credentials here are made up."""

import os
import random
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from velotrack.sources.tables import read_table

RNG = random.Random(8)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 8))) for _ in range(500)]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


def documents(spark, texts):
    rows = [(i, t, "en", "web" if i % 3 else None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def ids(rows):
    return sorted(r.doc_id for r in rows.collect())


def test_quality_stage_keeps_good_documents(spark, tmp_path):
    texts = [prose(60) if i % 2 else " ".join(w + "###" for w in prose(60).split()) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents(spark, texts)
    kept = STAGES["quality"](spark, docs, str(tmp_path))
    assert kept.schema.names == docs.schema.names
    assert ids(kept) == list(range(1, 300, 2))


def test_near_duplicate_stage_keeps_the_first_of_each_group(spark):
    texts = [prose(120) for _ in range(40)]
    for i in range(60):  # copies with one to thirty words replaced
        words = texts[i % 20].split()
        for place in RNG.sample(range(len(words)), RNG.choice([0, 1, 2, 30])):
            words[place] = "new"
        texts.append(" ".join(words))
    texts += [None, None, "", " ", "one two", "One  two", "one three"]
    shingles = []
    for text in texts:
        words = (text or "").lower().split()
        shingles.append({tuple(words[i: i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))})
    group = list(range(len(texts)))
    for _ in texts:
        for b, right in enumerate(shingles):
            for a, left in enumerate(shingles):
                if left and right and 100 * len(left & right) >= 80 * len(left | right):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in range(len(texts))):
            break
    kept = STAGES["near_duplicates"](spark, documents(spark, texts), "")
    assert ids(kept) == [i for i, first in enumerate(group) if i == first]


def test_secret_stage_masks_and_drops_nothing(spark):
    key = "AKIA" + "Q7ZX" * 4
    texts = [prose(30), f"before {key} after", None, "", f"{prose(5)} password = hunter2hunter2"]
    rows = {r.doc_id: r for r in STAGES["secrets"](spark, documents(spark, texts), "").collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    assert [rows[i].text for i in (0, 2, 3)] == [texts[0], None, ""]
    assert key not in rows[1].text and rows[1].text.startswith("before ") and rows[1].text.endswith(" after")
    assert "hunter2" not in rows[4].text
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows.values())


def test_mixing_stage_repeats_towards_the_targets(spark):
    texts = [prose(50) for _ in range(900)] + [None, ""]
    docs = documents(spark, texts)
    mixed = STAGES["mixing"](spark, docs, "")
    assert mixed.schema.names == docs.schema.names
    taken = Counter(ids(mixed))
    # 1.5 times all words are shared 3 to 1, but no source gives more than twice its own.
    own = {False: 300 * 50, True: 600 * 50}
    total = 1.5 * sum(own.values())
    web = min(2 * own[True], total * 3 / 4)
    target = {True: web, False: total - web}
    for is_web, size in target.items():
        words = 50 * sum(n for i, n in taken.items() if i < 900 and bool(i % 3) == is_web)
        assert abs(words - size) < 0.06 * size
    assert max(taken.values()) <= 2


def test_packing_stage_places_every_token(spark):
    texts = [prose(RNG.choice([5, 300, 4000])) for _ in range(60)] + [None, "", prose(5)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sizes = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    pieces, sequences = {}, {}
    for r in STAGES["packing"](spark, documents(spark, texts), "").collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans, ends in [(pieces, sizes), (sequences, None)]:
        for name, parts in spans.items():
            end = 0
            for start, length in sorted(parts):
                assert start == end and length > 0
                end += length
            assert end == ends[name] if ends else end <= 2048
    assert pieces.keys() == sizes.keys()


def test_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert read_table(spark, str(tmp_path), "documents").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
