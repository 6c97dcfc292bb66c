"""Score texts with a hashed maximum-entropy language model.

A word's probability is that of its class given the words before it, times
its share of the class.  Frequent words are sorted by topic (the words they
occur with, so each language has its own) and by frequency and cut into classes
of about equal weight; all other words form one last class.  The class softmax
has hashed features for the previous word, the previous two together, and the
words two and three back (skip features).  It is trained on every training text
by stochastic gradient steps inside each partition, whose weights are averaged
between rounds.

Word counts are exact and cover all training texts.  Frequent words have their
counts beside the model in each task, whose number follows the vocabulary; the rest
are looked up with a join, so the vocabulary may grow with the corpus.

Logarithms are to base 10.  A text is its words and one end token.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrack.functions.shipping import ship_by_value
from velotrack.llm.words import WordHasher, mix, text_slices
from velotrack.llm.stored import written

ship_by_value(__name__)

# Least number of words with a class, and of weight rows for the features.  Both grow with the square
# root of the number of distinct words, from a million or so on.
FREQUENT_WORDS = 250_000
FEATURE_ROWS = 1 << 15
CLASSES = 32
# Topics come from which of the most frequent words, the anchors, share a segment of this many tokens.
TOPICS = 8
ANCHORS = 512
SEGMENT = 256
# Words back that each feature reads.
FEATURES = ((1,), (1, 2), (2,), (3,))
ROUNDS = 2
MINIBATCH = 2048
STEP = 1.0
# Counts are flushed when a task holds this many words.
BUFFERED_WORDS = 4_000_000
# Arrays that tasks add up travel in blocks; blocks are summed in two stages.
BLOCKS = 16
FAN_IN = 32
PARTS = "block int, lane int, seen long, change binary"
END = np.uint64(0xE0D0E0D0E0D0E0D1)


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the frequent words, and totals that cover every word."""

    words: np.ndarray  # sorted hashes
    counts: np.ndarray
    tokens: int
    distinct: int
    cutoff: int  # words with fewer occurrences are looked up with a join

    @property
    def floor(self) -> float:
        """Log of the smoothed total: every word's count has half a token added."""
        return float(np.log10(self.tokens + 0.5 * (self.distinct + 1)))


@dataclass(frozen=True)
class ClassModel:
    """Classes of the frequent words and the weights of the class softmax."""

    classes: np.ndarray  # per frequent word, then one entry for all others
    word_share: np.ndarray  # log10 share of its class, per frequent word
    rare_floor: float  # log10 smoothed total of the last class
    bias: np.ndarray
    weights: np.ndarray


class WordFinder:
    """Finds word hashes in a sorted array.

    Hashes are spread evenly, so the first bits of one lead to its place or just before it.
    """

    def __init__(self, words: np.ndarray) -> None:
        bits = max(20, int(words.size).bit_length())
        self._words, self._shift = words, np.uint64(64 - bits)
        self._first = np.searchsorted(words, np.arange(1 << bits, dtype=np.uint64) << self._shift)

    def __call__(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each token in the array, and whether it is there."""
        words, last = self._words, self._words.size - 1
        if last < 0:
            return np.zeros(tokens.size, np.int64), np.zeros(tokens.size, bool)
        found = np.minimum(self._first[tokens >> self._shift], last)
        behind = np.flatnonzero((found < last) & (words[found] < tokens))
        while behind.size:
            found[behind] += 1
            behind = behind[found[behind] < last]
            behind = behind[words[found[behind]] < tokens[behind]]
        return found, words[found] == tokens


def _token_stream(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts with their end tokens, and where each text begins."""
    words, at = hasher(texts)
    return np.insert(words, at[1:], END), at + np.arange(at.size)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word hash and the end token occur in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(), [], 0

        def flush() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n, pa.int64())], ["word", "n"])

        for batch in batches:
            for part in text_slices(batch, "text"):
                held.append(_token_stream(part.column("text"), hasher)[0])
                size += held[-1].size
                if size >= BUFFERED_WORDS:
                    yield flush()
                    size = 0
        yield flush()

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, limit: int) -> Vocabulary:
    """Totals of all counts, and the most frequent words, at most ``limit``.

    The cutoff comes from a histogram of the counts, so no sort of all words
    is needed and ties stay together.
    """
    histogram = counts.groupBy("n").agg(F.count("*").alias("words")).toArrow().sort_by([("n", "descending")])
    n, words = (histogram.column(c).to_numpy() for c in ("n", "words"))
    fits = int((np.cumsum(words) <= limit).sum())
    cutoff = int(n[fits - 1]) if fits else int(n.max(initial=0)) + 1
    top = counts.filter(F.col("n") >= cutoff).toArrow()
    hashes = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], top.column("n").to_numpy()[order], int((n * words).sum()), int(words.sum()), cutoff)


def _in_blocks(change: np.ndarray, seen: int) -> pa.RecordBatch:
    """A task's share of a sum that ``_summed`` takes over all tasks."""
    lane = TaskContext.get().partitionId() % FAN_IN
    blocks = np.array_split(change.astype(np.float32).ravel(), BLOCKS)
    return pa.RecordBatch.from_arrays(
        [pa.array(range(BLOCKS), pa.int32()), pa.array([lane] * BLOCKS, pa.int32()),
         pa.array([seen] * BLOCKS, pa.int64()), pa.array([block.tobytes() for block in blocks], pa.binary())],
        ["block", "lane", "seen", "change"])


def _summed(parts: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """Sum of the tasks' arrays of ``size`` numbers, and of what they have seen."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen, first = 0.0, 0, None
        for batch in batches:
            first = first or batch.slice(0, 1).to_pylist()[0]
            seen += sum(batch.column("seen").to_pylist())
            for change in batch.column("change"):
                total = total + np.frombuffer(change.as_buffer(), np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([first["block"]], pa.int32()), pa.array([first["lane"]], pa.int32()), pa.array([seen], pa.int64()),
             pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["block", "lane", "seen", "change"])

    lanes = parts.groupBy("block", "lane").applyInArrow(add, PARTS)
    # One row per block, whatever the corpus.
    blocks = lanes.groupBy("block").applyInArrow(add, PARTS).toArrow().sort_by("block").to_pylist()
    if not blocks:
        return np.zeros(size), 0
    return np.concatenate([np.frombuffer(b["change"], np.float32) for b in blocks]), blocks[0]["seen"]


def _anchor_hits(tokens: np.ndarray, at: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segment number of every token, and which segment holds which of the sorted anchors (1 or 0)."""
    place = np.arange(tokens.size) - np.repeat(at[:-1], np.diff(at))
    segment = np.cumsum(place % SEGMENT == 0) - 1
    found = np.minimum(np.searchsorted(anchors, tokens), anchors.size - 1)
    hit = anchors[found] == tokens
    hits = np.zeros((segment[-1] + 1, anchors.size), np.float32)
    hits[segment[hit], found[hit]] = 1
    return segment, hits


def anchor_topics(together: np.ndarray, segments: int, topics: int = TOPICS) -> np.ndarray:
    """Topic of each anchor, given how many segments hold both of any two.

    Anchors that share segments more often than chance are neighbours; the
    main directions of that graph are clustered.
    """
    share = together.diagonal() / segments
    link = np.log(np.maximum(together / segments, 1e-12) / np.outer(share, share)).clip(0)
    np.fill_diagonal(link, 0)
    places = np.linalg.eigh(link)[1][:, -topics:]
    places /= np.linalg.norm(places, axis=1, keepdims=True) + 1e-12
    chosen = [int(share.argmax())]
    while len(chosen) < topics:  # the next centre is the anchor farthest from all others
        chosen.append(int((places @ places[chosen].T).max(1).argmin()))
    centres = places[chosen]
    for _ in range(30):
        topic = (places @ centres.T).argmax(1)
        centres = np.stack([places[topic == t].sum(0) if (topic == t).any() else centres[t] for t in range(topics)])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-12
    return topic


def word_topics(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Topic of each frequent word: the one most of its occurrences in ``docs`` lie in."""
    order = np.lexsort((vocabulary.words, -vocabulary.counts))
    anchors = np.sort(vocabulary.words[order[:ANCHORS]])
    if not anchors.size:
        return np.zeros(0, np.int64)

    def relate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, together, segments = WordHasher(), np.zeros((anchors.size, anchors.size)), 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                hits = _anchor_hits(*_token_stream(part.column("text"), hasher), anchors)[1]
                together += hits.T @ hits
                segments += len(hits)
        if segments:
            yield _in_blocks(together, segments)

    together, segments = _summed(docs.select("text").mapInArrow(relate, PARTS), anchors.size ** 2)
    member = np.eye(TOPICS, dtype=np.float32)[anchor_topics(together.reshape(anchors.size, -1), segments)]
    shared = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    names = [f"topic_{t}" for t in range(TOPICS)]

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, vocabulary = WordHasher(), Vocabulary(**shared.value)
        find, votes = WordFinder(vocabulary.words), np.zeros((vocabulary.words.size, TOPICS), np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                tokens, at = _token_stream(part.column("text"), hasher)
                segment, hits = _anchor_hits(tokens, at, anchors)
                index, known = find(tokens)
                np.add.at(votes.reshape(-1), index[known] * TOPICS + (hits @ member).argmax(1)[segment[known]], 1)
        seen = np.flatnonzero(votes.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, votes[seen].T)], ["word", *names])

    votes = docs.select("text").mapInArrow(vote, ", ".join(f"{name} long" for name in ["word", *names]))
    # One row per frequent word.
    votes = votes.groupBy("word").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    shared.unpersist()
    topic = np.zeros(vocabulary.words.size, np.int64)
    topic[votes.column("word").to_numpy()] = np.stack([votes.column(name).to_numpy() for name in names]).argmax(0)
    return topic


def classed_words(distinct: int) -> int:
    """How many of so many distinct words have a class of their own."""
    return max(FREQUENT_WORDS, int(250 * distinct ** 0.5))


def feature_rows(distinct: int) -> int:
    """Rows of feature weights for so many distinct words, a power of two."""
    return max(FEATURE_ROWS, 1 << int(64 * max(distinct, 1) ** 0.5).bit_length() - 1)


def initial_model(vocabulary: Vocabulary, topic: np.ndarray, classes: int = CLASSES) -> ClassModel:
    """Classes of about equal root-frequency mass, with the softmax at their overall shares."""
    counts = vocabulary.counts + 0.5
    order = np.lexsort((vocabulary.words, -counts, topic))
    mass = np.cumsum(np.sqrt(counts[order]))
    number = np.zeros(counts.size + 1, np.int64)
    number[order] = np.minimum(mass / max(mass[-1] if mass.size else 1, 1) * (classes - 1), classes - 2)
    number[-1] = classes - 1
    totals = np.bincount(number[:-1], counts, classes).astype(float)  # of nothing it gives whole numbers
    rare = vocabulary.tokens + 0.5 * (vocabulary.distinct + 1) - counts.sum()
    totals[-1] = rare
    share = np.log10(counts) - np.log10(totals[number[:-1]])
    bias = np.log(np.maximum(totals, 1e-9) / totals.sum())
    return ClassModel(number, share, float(np.log10(rare)), bias.astype(np.float32),
                      np.zeros((feature_rows(vocabulary.distinct), classes), np.float32))


def _features(tokens: np.ndarray, at: np.ndarray, size: int) -> list[np.ndarray]:
    """Per feature the weight row of every token; texts do not see each other."""
    back = [tokens]
    for _ in range(max(map(max, FEATURES))):
        before = np.r_[np.uint64(0), back[-1][:-1]]
        before[at[:-1]] = 0
        back.append(before)
    rows = []
    for number, feature in enumerate(FEATURES):
        h = np.full(tokens.size, number + 1, np.uint64)
        for distance in feature:
            h = mix(h * np.uint64(0x9E3779B97F4A7C15) + back[distance])
        rows.append((h % np.uint64(size)).astype(np.uint16 if size <= 1 << 16 else np.uint32))
    return rows


def _class_shares(model: ClassModel, rows: list[np.ndarray]) -> np.ndarray:
    logits = model.bias + model.weights[rows[0]]
    for r in rows[1:]:
        logits += model.weights[r]
    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(1, keepdims=True)
    return logits


def _gradient_step(model: ClassModel, squares: np.ndarray, rows: list[np.ndarray], classes: np.ndarray) -> None:
    """One minibatch: move each touched weight row against its gradient, less the more it has moved.

    ``squares`` sums the squared gradients of each row so far.
    """
    gradient = _class_shares(model, rows)
    gradient[np.arange(classes.size), classes] -= 1
    for r in rows:
        order = np.argsort(r, kind="stable")
        touched, first = np.unique(r[order], return_index=True)
        total = np.add.reduceat(gradient[order], first, axis=0)
        squares[touched] += (total ** 2).sum(1)
        model.weights[touched] -= STEP * total / np.sqrt(squares[touched] + 1)[:, None]


def train_round(docs: DataFrame, vocabulary: Vocabulary, model: ClassModel) -> ClassModel:
    """Gradient steps in every partition from the same start, then the token-weighted mean."""
    shared = docs.sparkSession.sparkContext.broadcast((vars(vocabulary), vars(model)))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, start = Vocabulary(**shared.value[0]), ClassModel(**shared.value[1])
        own, hasher, seen = replace(start, weights=start.weights.copy()), WordHasher(), 0
        find, squares = WordFinder(vocabulary.words), np.zeros(len(start.weights), np.float32)
        for batch in batches:
            for part in text_slices(batch, "text"):
                tokens, at = _token_stream(part.column("text"), hasher)
                index, known = find(tokens)
                classes, rows = own.classes[np.where(known, index, -1)], _features(tokens, at, len(own.weights))
                for i in range(0, tokens.size, MINIBATCH):
                    _gradient_step(own, squares, [r[i: i + MINIBATCH] for r in rows], classes[i: i + MINIBATCH])
                seen += tokens.size
        if seen:
            yield _in_blocks((own.weights - start.weights) * np.float32(seen), seen)

    change, seen = _summed(docs.select("text").mapInArrow(train, PARTS), model.weights.size)
    shared.unpersist()
    return replace(model, weights=model.weights + (change / max(seen, 1)).astype(np.float32).reshape(model.weights.shape))


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: ClassModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_tokens, n_known, base_score and score.

    ``base_score`` is the log probability under the smoothed word counts alone.
    A null text is an empty one, a single end token.  Repeated rows
    get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vars(vocabulary), vars(model)))
    kind = "doc_id long, n_tokens long, n_frequent long, base double, class double, rare array<long>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = Vocabulary(**shared.value[0]), ClassModel(**shared.value[1])
        hasher, find, log_counts = WordHasher(), WordFinder(vocabulary.words), np.log10(vocabulary.counts + 0.5)
        for batch in batches:
            for part in text_slices(batch, "text"):
                tokens, at = _token_stream(part.column("text"), hasher)
                index, known = find(tokens)
                classes, rows = model.classes[np.where(known, index, -1)], _features(tokens, at, len(model.weights))
                scores = np.empty(tokens.size)
                for i in range(0, tokens.size, MINIBATCH):
                    shares = _class_shares(model, [r[i: i + MINIBATCH] for r in rows])
                    scores[i: i + MINIBATCH] = np.log10(shares[np.arange(len(shares)), classes[i: i + MINIBATCH]])
                base = np.zeros(tokens.size)
                base[known] = log_counts[index[known]]
                scores[known] += model.word_share[index[known]]
                rare_at = np.r_[0, np.cumsum(~known)][at].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(at)),
                     pa.array(np.add.reduceat(known.astype(np.int64), at[:-1])),
                     pa.array(np.add.reduceat(base, at[:-1])), pa.array(np.add.reduceat(scores, at[:-1])),
                     pa.ListArray.from_arrays(pa.array(rare_at), pa.array(tokens[~known].view(np.int64)))],
                    ["doc_id", "n_tokens", "n_frequent", "base", "class", "rare"])

    # Once written, row numbers stay the same; doc_ids may repeat.
    scored = docs.select("doc_id", "text").mapInArrow(score, kind).withColumn("row", F.monotonically_increasing_id())
    scored = written(scored, "word_scores")
    rare = scored.select("row", F.explode("rare").alias("word"))
    rare = rare.join(counts.filter(F.col("n") < vocabulary.cutoff), "word", "left").groupBy("row").agg(
        F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base") + rare_log - F.col("n_tokens") * vocabulary.floor).alias("base_score"),
        (F.col("class") + rare_log - (F.col("n_tokens") - F.col("n_frequent")) * model.rare_floor).alias("score"),
    )


def train_and_score(docs: DataFrame, in_training: Column, rounds: int = ROUNDS,
                    frequent: int | None = None) -> DataFrame:
    """Learn from the rows where ``in_training`` holds, then score every row.

    ``frequent`` is how many words have a class of their own; it follows the
    number of distinct words where it is not given.  Without training rows every
    text is scored by the smoothing alone.  Each round trains on another part of the training rows, so all of them are
    used once.  Adds ``train_tokens``, the size of the training text.
    """
    docs = docs.select("doc_id", "text")
    training = docs.filter(in_training)
    counts = written(count_words(training), "word_counts")
    vocabulary = frequent_words(counts, frequent or classed_words(counts.count()))
    model = initial_model(vocabulary, word_topics(training, vocabulary))
    for number in range(rounds if vocabulary.tokens else 0):
        part = F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == number
        model = train_round(training.filter(part), vocabulary, model)
    return score_texts(docs, counts, vocabulary, model).withColumn("train_tokens", F.lit(vocabulary.tokens).cast("long"))
