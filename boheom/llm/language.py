"""Language identification learned from labelled documents.

A text is the average of vectors of its byte n-grams, which share a table by
hash, and a linear softmax tells the language from it. Both are trained by
stochastic gradient descent. As the two steps are linear, they collapse into
one table of scores per n-gram for use. Probabilities are calibrated on
labelled texts that training left out, and so is the level below which a
prediction counts as unsure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boheom.llm.storage import limit_batches

#: Length of the longest n-gram, size of the hash table and of its vectors.
GRAM_BYTES, BUCKETS, DIMENSIONS = 4, 1 << 13, 16
#: Texts are worked through in pieces of so many bytes.
PIECE_BYTES = 1 << 18
#: Labelled texts that a model is trained and calibrated on, at most.
SAMPLE_ROWS = 2_000
#: Most rows of a group that Spark picks before it brings groups together (its default).
EARLY_ROWS = 1_000
#: Share of right predictions that calibration may call unsure, and the surest prediction that it may.
UNSURE_SHARE, UNSURE_BELOW = 0.001, 0.5
UNKNOWN = "und"

#: ASCII letters in lower case; other ASCII characters become blanks, other bytes stay.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def _gram_buckets(data: bytes) -> np.ndarray:
    """Hash buckets of the n-grams that start at each byte but the last few: a row for each length."""
    folded = _FOLD[np.frombuffer(data, np.uint8)].astype(np.uint32)
    count = len(folded) - GRAM_BYTES + 1
    code, rows = np.zeros(count, np.uint32), []
    for n in range(GRAM_BYTES):
        code = (code << np.uint32(8)) | folded[n:n + count]
        mixed = (code + np.uint32(n)) * np.uint32(0x9E3779B1)
        rows.append((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(32 - BUCKETS.bit_length() + 1))
    return np.stack(rows)


def _pieces(texts: list[str]) -> Iterator[tuple[int, bytes]]:
    """Texts in pieces, each followed by the bytes that its last n-grams reach into."""
    for i, text in enumerate(texts):
        data = text.encode() + b" " * (GRAM_BYTES - 1)
        for start in range(0, max(1, len(data) - GRAM_BYTES + 1), PIECE_BYTES):
            yield i, data[start:start + PIECE_BYTES + GRAM_BYTES - 1]


def gram_shares(text: str) -> np.ndarray:
    """Share of each bucket in a text's n-grams."""
    total = sum(np.bincount(_gram_buckets(piece).ravel(), minlength=BUCKETS) for _, piece in _pieces([text or " "]))
    return (total / total.sum()).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # of each bucket for each language
    bias: np.ndarray
    unsure_below: float

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``UNKNOWN`` and 0 without a letter."""
        if not self.languages or not texts:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        sums, grams = np.zeros((len(texts), len(self.languages))), np.zeros((len(texts), 1))
        waiting, size = [], 0
        for i, piece in _pieces([t or " " for t in texts]):
            waiting.append((i, piece))
            size += len(piece)
            if size > PIECE_BYTES:
                self._add(waiting, sums, grams)
                waiting, size = [], 0
        self._add(waiting, sums, grams)
        chance = _softmax(sums / grams + self.bias)
        best, known = chance.argmax(1), np.array([has_letter(t) for t in texts])
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, chance.max(1), 0.0)

    def _add(self, waiting: list[tuple[int, bytes]], sums: np.ndarray, grams: np.ndarray) -> None:
        if not waiting:
            return
        lengths = np.array([len(piece) for _, piece in waiting])
        starts = np.cumsum(lengths) - lengths
        ends = starts + lengths - GRAM_BYTES + 1  # n-grams that reach into the next piece don't count
        cuts = np.stack([starts, ends], 1).ravel()
        buckets = _gram_buckets(b"".join(piece for _, piece in waiting) + b" " * GRAM_BYTES)
        owners = [i for i, _ in waiting]
        for k, scores in enumerate(self.scores.T.copy()):
            for row in buckets:
                np.add.at(sums[:, k], owners, np.add.reduceat(scores[row], cuts)[::2])
        np.add.at(grams, owners, (ends - starts)[:, None] * GRAM_BYTES)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 40, rate: float = 2.0, seed: int = 0) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the texts and calibrate on the others."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 0.0)
    rng = np.random.default_rng(seed)
    # Square roots keep the most frequent n-grams from drowning the others during training steps.
    x = np.stack([gram_shares(t) for t in texts])
    y = np.searchsorted(languages, labels)
    order = rng.permutation(len(y))
    held, used = order[::5] if len(y) >= 50 else order, order[np.arange(len(y)) % 5 > 0] if len(y) >= 50 else order
    vectors = rng.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(used), max(1, len(used) // 32)):
            mean = x[batch] @ vectors
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(batch)), y[batch]] -= 1
            error /= len(batch)
            seen = np.flatnonzero(x[batch].any(0))
            vectors[seen] -= step * 50 * (x[batch][:, seen].T @ (error @ weights.T))
            weights -= step * (mean.T @ error)
            bias -= step * 0.1 * error.sum(0)
    logits = x[held] @ vectors @ weights + bias
    loss = lambda t: -np.log(_softmax(logits * t)[np.arange(len(held)), y[held]] + 1e-12).mean()
    sharpness = min(np.geomspace(0.1, 10, 41), key=loss)
    chance = _softmax(logits * sharpness)
    right = chance.max(1)[chance.argmax(1) == y[held]]
    level = min(UNSURE_BELOW, float(np.quantile(right, UNSURE_SHARE))) if len(right) else 0.0
    return LanguageModel(languages, (vectors @ weights * sharpness).astype(np.float32), bias * sharpness, level)


def draw_sample(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` different labelled texts (``t``, ``l``), dealt evenly among the languages and drawn by hash."""
    usable = labelled.select(F.col(text).alias("t"), F.col(lang).alias("l"), F.xxhash64(text).alias("hash")) \
        .where("l is not null").where(F.col("t").rlike(r"\p{L}"))
    # One language may have most texts. Each is drawn in parts small enough that only texts drawn by some task leave it.
    parts = -(-rows // EARLY_ROWS)
    turn = F.row_number().over(Window.partitionBy("l", F.pmod("hash", F.lit(parts))).orderBy("hash"))
    # A text may have thousands of copies, so hashes are drawn, each once, and then their texts.
    drawn = usable.select("l", "hash").distinct().withColumn("turn", turn).where(F.col("turn") <= -(-rows // parts)).orderBy("turn", "l", "hash").limit(rows)
    return usable.join(F.broadcast(drawn), ["l", "hash"]).distinct().orderBy("turn", "l", "hash", "t").limit(rows).select("t", "l")


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Train on a sample of at most ``rows`` different labelled texts.

    Rows without a language or a letter don't count. Without any other, the
    model knows no language. Training runs in one task, which sees only the sample.
    """
    sample = draw_sample(labelled, text, lang, rows)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [row for batch in batches for row in zip(batch["t"].to_pylist(), batch["l"].to_pylist())]
        model = train([t for t, _ in table], [label for _, label in table])
        yield pa.RecordBatch.from_pydict({"languages": pa.array([model.languages], pa.list_(pa.string())), "scores": [model.scores.tobytes()],
                                          "bias": pa.array([model.bias.tolist()], pa.list_(pa.float64())), "level": [model.unsure_below]})

    fitted = sample.coalesce(1).mapInArrow(learn, "languages array<string>, scores binary, bias array<double>, level double").first()
    if fitted is None:  # no row, so no task had anything to learn from
        return train([], [])
    scores = np.frombuffer(fitted.scores, np.float32).reshape(BUCKETS, len(fitted.languages))
    return LanguageModel(fitted.languages, scores, np.array(fitted.bias), fitted.level)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its probability) and ``rejected``.

    A null text or one without a letter is ``UNKNOWN`` with score 0 and
    rejected. So are texts, with their likeliest language, that score below the
    model's level. Columns of these names are replaced.
    """
    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    limit_batches(docs.sparkSession)
    found = docs.withColumn("_found", predict(F.col(text)))
    rejected = (F.col("_found.lang_pred") == UNKNOWN) & (F.col("_found.score") == 0) | (F.col("_found.score") < model.unsure_below)
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score"), "rejected": rejected}).drop("_found")
