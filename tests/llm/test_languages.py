"""Language identification on made-up texts."""

import random

from velotrack.llm import languages

SYLLABLES = {"aa": ["tion", "the", "ing"], "bb": ["schä", "ung", "ein"], "cc": ["ción", "ñor", "que"]}
SCHEMA = "doc_id long, text string, lang string, language int"


def written_in(language: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(words)).capitalize() + "."


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(3)
    rows = [(i, written_in(language, rng.randint(3, 80), rng), language, 1) for i, language in enumerate(sorted(SYLLABLES) * 60)]
    odd = [(500, None, "aa", 1), (501, "", "aa", 1), (502, "12 !? \n", "aa", 1), (503, "x", None, None), (0, rows[0][1], "aa", 1)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    profiles = languages.language_profiles(docs.filter("doc_id % 4 != 0 or doc_id >= 500"))
    found = languages.identify_languages(docs, profiles).collect()
    assert len(found) == 185 and all(0 <= r.confidence <= 1 for r in found)
    answers = {r.doc_id: r.language for r in found}
    assert all(answers[i] == language for i, _, language, _ in rows)
    assert [answers[i] for i in (500, 501, 502)] == ["und"] * 3 and answers[503] in SYLLABLES


def test_profile_counts_every_piece_of_a_long_text(spark, monkeypatch):
    text = "Ab1 çd-- eÉf  " * 9 + "g"
    words = [f" {''.join(c if c.isalpha() else ' ' for c in w)} " for w in text.lower().replace("1", " ").replace("-", " ").split()]
    expected = {}
    for word in words:
        for size in (1, 2, 3):
            for i in range(len(word) - size + 1):
                gram = word[i: i + size]
                if gram != " ":
                    expected[gram] = expected.get(gram, 0) + 1
    letters = languages.letter_table()
    for piece in (5, 7, 1 << 20):
        monkeypatch.setattr(languages, "PIECE", piece)
        grams, counts = languages.gram_counts(text, letters)
        found = {"".join(chr(g >> 21 * k & 0x1FFFFF) for k in range(3)).rstrip("\0"): n for g, n in zip(grams.tolist(), counts.tolist())}
        assert found == expected


def test_without_rows_to_learn_from_or_to_read(spark):
    docs = spark.createDataFrame([(1, "some text", None, 1)], SCHEMA)
    profiles = languages.language_profiles(docs)
    assert [tuple(r) for r in languages.identify_languages(docs, profiles).collect()] == [(1, "und", 0.0)]
    assert languages.identify_languages(docs.limit(0), profiles).collect() == []
