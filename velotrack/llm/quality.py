"""Quality classifier: naive Bayes features under a linear hinge-loss model.

Each text becomes the set of its hashed words, word pairs and byte
four-grams; pairs that repeat one word share features of their own.  A feature's indicator is scaled by the log ratio of its smoothed
frequency in good and in bad texts, and a linear support-vector model is fit
on the scaled indicators by dual coordinate descent.  A long text would have
nearly every feature, so it is read in pieces that together cover it, and
stands for the mean of their scaled indicators.  A logistic curve, fit on
labelled rows that the model did not see, turns margins into scores from 0 to 1.

The model is fit on at most ``max_rows`` labelled rows, chosen by a hash of
their id; every text is then scored whole, in one pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrack.functions.shipping import ship_by_value
from velotrack.llm.stored import written
from velotrack.llm.words import WordHasher, mix, text_slices

ship_by_value(__name__)

MAX_ROWS = 10_000
# Bytes of their features that may reach the driver; only very long texts come near it.
MAX_FEATURE_BYTES = 128 << 20
FEATURE_BITS = 17
# Longest piece of a text, in bytes, whose features are taken together.
PIECE_BYTES = 1 << 13
# The first features tell which share of the word pairs, in steps of 1/640,
# repeats one word.
ECHO_LEVELS = 64


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, intercept, and the slope and offset of the score curve."""

    weights: np.ndarray
    intercept: float
    slope: float
    offset: float

    def margin(self, features: np.ndarray, scale: np.ndarray) -> float:
        return float((self.weights[features] * scale).sum() + self.intercept)

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * margins + self.offset, -60, 60)))


def text_features(texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text its distinct feature numbers, ascending, and their scale; none for an empty text.

    The scale is a single number for a text of one piece, else one per feature.
    """
    words, at = hasher(texts)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    echoes = np.r_[0, np.cumsum(words[:-1] == words[1:])] if words.size else np.zeros(1, int)
    shift = np.uint64(64 - FEATURE_BITS)
    words, pairs = (words >> shift).astype(np.int32), (pairs >> shift).astype(np.int32)
    seen = np.zeros(1 << FEATURE_BITS, bool)
    for text, a, b in zip(texts, at[:-1].tolist(), at[1:].tolist()):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        pieces = max(1, -(-data.size // PIECE_BYTES))
        total = np.zeros(seen.size if pieces > 1 else 0, np.float32)
        for piece in range(pieces):
            first, last = (a + (b - a) * i // pieces for i in (piece, piece + 1))
            # Pairs and four-grams that begin in a piece belong to it.
            raw = data[data.size * piece // pieces: data.size * (piece + 1) // pieces + 3 * (piece + 1 < pieces)].astype(np.uint32)
            inner = min(last, b - 1)
            seen[words[first:last]] = True
            seen[pairs[first: max(first, inner)]] = True
            if raw.size >= 4:
                grams = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
                seen[grams * np.uint32(2654435769) >> np.uint32(32 - FEATURE_BITS)] = True
            repeats = int(echoes[inner] - echoes[first]) if inner > first else 0
            seen[: ECHO_LEVELS * 10 * repeats // max(last - first, 1)][:ECHO_LEVELS] = True
            found = np.flatnonzero(seen)
            seen[found] = False
            scale = np.float32(1 / max(found.size, 1) ** 0.5)
            if pieces > 1:
                total[found] += scale / pieces
        if pieces > 1:
            found = np.flatnonzero(total)
            scale = total[found]
        yield found.astype(np.int32), np.atleast_1d(scale)


def fit_model(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, cost: float = 1.0, epochs: int = 12,
              calibration_share: float = 0.25) -> QualityModel:
    """Fit on features with their scales and 0/1 labels; without both labels the score is constant."""
    labels = np.asarray(labels, int)
    size = 1 << FEATURE_BITS
    if labels.size == 0 or labels.min() == labels.max():
        share = (labels.sum() + 1) / (labels.size + 2)
        return QualityModel(np.zeros(size, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(7)
    order = rng.permutation(labels.size)
    calibration = order[: int(labels.size * calibration_share)]
    train = order[calibration.size:]
    if len(set(labels[train])) < 2:
        train = calibration = order
    counts = np.ones((2, size))
    for i in train:
        features, scale = rows[i]
        # A feature that only some pieces have counts for less.
        counts[labels[i], features] += scale / scale.max(initial=1e-9)
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, intercept = _descend(rows, labels, train, ratio, cost, epochs, rng)
    model = QualityModel((weights * ratio).astype(np.float32), intercept, 1.0, 0.0)
    margins = np.array([model.margin(*rows[i]) for i in calibration])
    slope, offset = _fit_curve(margins, labels[calibration])
    return QualityModel(model.weights, intercept, slope, offset)


def _descend(rows, labels, train, ratio, cost, epochs, rng) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the squared hinge loss on unit-scaled rows."""
    sign = 2.0 * labels - 1
    norm = {i: float(((ratio[rows[i][0]] * rows[i][1]) ** 2).sum() + 1 + 0.5 / cost) for i in train}
    dual = dict.fromkeys(train.tolist(), 0.0)
    weights, intercept = np.zeros(ratio.size), 0.0
    for _ in range(epochs):
        for i in rng.permutation(train).tolist():
            features, scale = rows[i]
            x = ratio[features] * scale
            gradient = sign[i] * (weights[features] @ x + intercept) - 1 + 0.5 / cost * dual[i]
            new = max(dual[i] - gradient / norm[i], 0.0)
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[features] += step * x
                intercept += step
                dual[i] = new
    return weights, intercept


def _fit_curve(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic curve of the label over the margin, by Newton steps with smoothed targets."""
    good, bad = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.c_[margins, np.ones(margins.size)]
    beta = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(hessian, x.T @ (p - target)), -2, 2)
    return float(max(beta[0], 1e-3)), float(beta[1])


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS,
                  max_bytes: int = MAX_FEATURE_BYTES) -> QualityModel:
    """Learn ``labels.quality`` from at most ``max_rows`` labelled rows with ``max_bytes`` of features.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality; rows with a
    null id or label are left out of training.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = [(f.tobytes(), scale.tobytes()) for f, scale in text_features(part.column("text"), hasher)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("quality"), *(pa.array(column, pa.binary()) for column in zip(*found))],
                    ["doc_id", "quality", "features", "scale"])

    found = written(rows.mapInArrow(features, "doc_id long, quality int, features binary, scale binary"), "quality_features")
    # Rows are taken in the order of their hashes for as long as they fit.
    order = F.xxhash64("doc_id")
    sizes = found.select(order.alias("order"), (2 * F.octet_length("features")).cast("long").alias("bytes")).toArrow().sort_by("order")
    fits = int((np.cumsum(sizes.column("bytes").to_numpy()) <= max_bytes).sum())
    found = found.filter(order <= sizes.column("order")[fits - 1].as_py()) if fits else found.limit(0)
    found = found.toArrow().sort_by("doc_id")
    rows = [(np.frombuffer(features, np.int32), np.frombuffer(scale, np.float32))
            for features, scale in zip(*(found.column(name).to_pylist() for name in ("features", "scale")))]
    return fit_model(rows, found.column("quality").to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` plus ``quality_score``, 0 to 1, from the whole text.

    A null text scores like an empty one; repeated rows get equal scores.  A
    column already called ``quality_score`` is replaced.
    """
    docs = docs.drop("quality_score")
    schema = T.StructType([*docs.schema.fields]).add("quality_score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in text_slices(batch, "text"):
                margins = np.array([model.margin(*f) for f in text_features(part.column("text"), hasher)])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(model.scores(margins))], schema.names)

    return docs.mapInArrow(score, schema)
