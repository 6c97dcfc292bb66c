"""Tell the language of texts by the rank order of their most frequent n-grams.

Every language has a profile: its most frequent n-grams, the most frequent
first.  A text gets such a list too, and its language is the one whose profile
has the text's n-grams least out of place (Cavnar and Trenkle, "N-Gram-Based
Text Categorization", 1994).

N-grams are the runs of one to three characters within a word, its edges
counting as a character; letters are compared in lower case and everything
else only separates words.  Three code points fit a 64-bit integer, so n-grams
are counted exactly, as numbers, with numpy passes over pieces of a text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrack.functions.shipping import ship_by_value
from velotrack.llm.words import text_slices

ship_by_value(__name__)

PROFILE_SIZE = 400
UNDETERMINED = "und"
PIECE = 1 << 20
# N-grams that a task holds before it adds up equal ones.
HELD_GRAMS = 1 << 22
EDGE = 32


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def summed(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in ascending order with the sums of their counts."""
    grams, counts = np.concatenate(grams), np.concatenate(counts)
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]]) if grams.size else np.zeros(0, int)
    return grams[first], np.add.reduceat(counts[order], first) if grams.size else counts


def gram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a whole text in ascending order, and how often each occurs."""
    found, counts = [], []
    text = text.lower() + " "
    before = np.array([EDGE], np.int64)
    for start in range(0, len(text), PIECE):
        codes = np.frombuffer(text[start: start + PIECE].encode("utf-32-le"), np.uint32).astype(np.int64)
        codes[~letters[codes]] = EDGE
        codes = np.r_[before, codes]
        edge = codes == EDGE
        codes = codes[np.r_[True, ~(edge[1:] & edge[:-1])]]
        edge = codes == EDGE
        # Only n-grams that end in this piece; the others are counted already.
        new = np.arange(codes.size) >= before.size
        pairs = codes[:-1] | codes[1:] << 21
        triples = pairs[:-1] | codes[2:] << 42
        grams = np.r_[codes[new & ~edge], pairs[new[1:]], triples[new[2:] & ~edge[1:-1]]]
        grams, n = np.unique(grams, return_counts=True)
        found.append(grams)
        counts.append(n)
        before = codes[-2:]
    return (found[0], counts[0]) if len(found) == 1 else summed(found, counts)


def language_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """(language, gram, rank) of the ``size`` most frequent n-grams of every ``lang`` in ``docs``.

    Rows without text or language teach nothing.  Equally frequent n-grams are
    ranked by their code points, so reruns agree.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, held, total = letter_table(), {}, 0

        def drain() -> Iterator[pa.RecordBatch]:
            for language, (grams, counts) in held.items():
                grams, counts = summed(grams, counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language]).take(pa.array(np.zeros(grams.size, int))), pa.array(grams), pa.array(counts)],
                    ["language", "gram", "n"])
            held.clear()

        for batch in batches:
            for part in text_slices(batch, "text"):
                for language, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    grams, counts = gram_counts(text, letters)
                    into = held.setdefault(language, ([], []))
                    into[0].append(grams)
                    into[1].append(counts)
                    total += grams.size
                if total > HELD_GRAMS:
                    yield from drain()
                    total = 0
        yield from drain()

    known = docs.filter("text is not null and lang is not null").select("lang", "text")
    counts = known.mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    return counts.withColumn("rank", F.row_number().over(order) - 1).filter(F.col("rank") < size).drop("n")


class LanguageRanker:
    """Finds the language whose profile is nearest to a text's own."""

    def __init__(self, languages: list[str], grams: np.ndarray, ranks: np.ndarray, size: int) -> None:
        self.languages, self.grams, self.ranks, self.size = languages, grams, ranks, size
        self.letters = letter_table()

    def __call__(self, text: str | None) -> tuple[str, float]:
        grams, counts = gram_counts(text or "", self.letters)
        top = grams[np.argsort(-counts, kind="stable")[: self.size]]
        if not top.size or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, top), self.grams.size - 1)
        ranks = np.where((self.grams[at] == top)[:, None], self.ranks[at], self.size)
        away = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(top.size)[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        others = np.delete(away, best)
        second = others.min() if others.size else self.size * top.size
        return self.languages[best], float(1 - away[best] / second) if second else 0.0


def identify_languages(docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """(doc_id, language, confidence) for every row of ``docs``, from its whole text.

    ``confidence`` is 0 when the two nearest languages are equally near (the
    first by code point is named) and 1 when the text has a profile's very
    order.  A text that is null or has no letter is ``und`` with confidence 0,
    as is every text where there are no profiles.  Repeated rows each get a
    result; other columns of ``docs`` are ignored.

    The profiles are sent to every task: 12 bytes for each of ``size`` n-grams
    of a language, whatever the number of documents.
    """
    rows = profiles.toPandas()
    languages = sorted(rows["language"].unique())
    grams = np.unique(rows["gram"].to_numpy(np.int64))
    ranks = np.full((grams.size, len(languages)), size, np.int32)
    ranks[np.searchsorted(grams, rows["gram"]), np.searchsorted(languages, rows["language"])] = rows["rank"]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = LanguageRanker(languages, grams, ranks, size)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = [nearest(text) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    ["doc_id", "language", "confidence"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {key}, language string, confidence double")
