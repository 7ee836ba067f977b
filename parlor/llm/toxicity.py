"""Toxic passages as maximum-scoring segments of a text's words.

Each word scores its log-odds between toxic and other labelled documents, with a Dirichlet
prior in proportion to its overall frequency (Monroe et al., 2008), shrunk by ``CAUTION``
standard errors and lowered by a constant, so that ordinary text sums to less than nothing. One
linear scan finds all disjoint segments whose sums can't be raised by growing or cutting
them (Ruzzo and Tompa, 1999). How often ordinary text of the same length holds a segment as
good follows an extreme-value law (Karlin and Altschul, 1990), whose two constants are
fitted here; every segment rarer than ``SIGNIFICANT`` is a toxic passage, and the surprise of
all of them together gives the text's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlor.llm.documents import in_training_fold, packed, read_documents, unpacked
from parlor.llm.features import LOWER, count_buckets, labelled_texts
from parlor.llm.words import Texts, chunked, find_words, hash_words
from parlor.session import materialize

SAMPLE = 20_000  # documents of each label that the word scores and constants are fitted to
BUCKET_BITS = 18
PRIOR_WORDS = 10_000  # weight of the prior, in words
CAUTION = 1.5
DRIFT = 0.5
SIGNIFICANT = 0.05  # expected number of such segments in ordinary text of the same length
TOXIC = 0.7

_NO_LETTERS = np.zeros(256, dtype=bool)  # ASCII but letters and digits separates words here
_NO_LETTERS[:128] = [not chr(i).isalnum() for i in range(128)]


def _word_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every lower-cased word, and each text's first."""
    lowered = Texts(texts.first_row, LOWER[texts.data], texts.offsets)
    words = find_words(lowered, _NO_LETTERS)
    return (hash_words(lowered, words) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), words.row_of_word(), words.first


def _distinct_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each text's buckets once, so that no single text with a word all over decides about it."""
    buckets, owner, _ = _word_buckets(texts)
    pairs = np.unique(owner << BUCKET_BITS | buckets)
    return pairs & ((1 << BUCKET_BITS) - 1), pairs >> BUCKET_BITS


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, stop, sum) of a row of scores, in linear time."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    # Segments found so far: sum before, sum after, start, stop, and the nearest earlier one with a lesser sum before.
    found: list[tuple[float, float, int, int, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        low, high, start = float(total[at]), float(total[at + 1]), at
        while True:
            earlier = len(found) - 1
            while earlier >= 0 and found[earlier][0] >= low:
                earlier = found[earlier][4]
            if earlier < 0 or found[earlier][1] >= high:
                found.append((low, high, start, at + 1, earlier))
                break
            low, start = found[earlier][0], found[earlier][2]
            del found[earlier:]
    return [(start, stop, high - low) for low, high, start, stop, _ in found]


@dataclass
class Model:
    """Word scores by bucket; constants of the extreme-value law; and of the final score."""

    words: np.ndarray
    decay: float
    rate: float = 1.0
    base: float = -3.0
    slope: float = 0.0

    def expected(self, score: float, n_words: int) -> float:
        """Expected number of segments with at least this sum in ordinary text of ``n_words``."""
        return self.rate * n_words * float(np.exp(-self.decay * score))

    def surprise(self, passages: list[tuple[int, int, float, float]]) -> float:
        return sum(-np.log(max(expected, 1e-300)) for *_, expected in passages)

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.base + self.slope * np.minimum(surprise, 50))))

    def segments(self, texts: Texts) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Per text: number of words, and its segments."""
        buckets, _, first = _word_buckets(texts)
        scores = self.words[buckets]
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
            yield end - begin, best_segments(scores[begin:end])

    def passages(self, texts: Texts) -> Iterator[list[tuple[int, int, float, float]]]:
        """Per text: its significant segments (start, stop, sum, expected number)."""
        for n, segments in self.segments(texts):
            judged = [(*segment, self.expected(segment[2], n)) for segment in segments]
            yield [p for p in judged if p[3] <= SIGNIFICANT]


def word_scores(toxic: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, float]:
    """Scores by bucket from the numbers of texts with each word, and the decay of the best segment's distribution."""
    both = toxic + other + 0.01
    prior = PRIOR_WORDS * both / both.sum()
    odds = [(n + prior) / (n.sum() + PRIOR_WORDS) for n in (toxic, other)]
    ratio = np.log(odds[0] / (1 - odds[0])) - np.log(odds[1] / (1 - odds[1]))
    error = np.sqrt(1 / (toxic + prior) + 1 / (other + prior))
    scores = np.sign(ratio) * np.maximum(np.abs(ratio) - CAUTION * error, 0) - DRIFT
    low, high = 0.0, 50.0  # the decay is where the mean of exp(decay * score) over ordinary words is 1
    for _ in range(60):
        middle = (low + high) / 2
        below = np.log(odds[1]) + middle * scores
        low, high = (middle, high) if np.exp(below - below.max()).sum() < np.exp(-below.max()) else (low, middle)
    return scores.astype(np.float32), max(low, 1e-3)


def fit(known: DataFrame) -> Model:
    """Learn from texts (label string, text), label '1' for toxic; their number must be bounded.

    If one label was sampled more thinly than the other, a column ``weight`` says how many texts
    each stands for, so that scores follow the true share of toxic texts.
    """
    known = materialize(known if "weight" in known.columns else known.withColumn("weight", F.lit(1.0)))
    counts = count_buckets(known, _distinct_buckets, 1 << BUCKET_BITS)
    nothing = np.zeros(1 << BUCKET_BITS)
    model = Model(*word_scores(counts.get("1", nothing), counts.get("0", nothing)))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunked(batches):
            found = [*model.segments(texts)]
            sums = pa.array([[s for *_, s in segments] for _, segments in found], pa.list_(pa.float64()))
            n = pa.array([n for n, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("label"), part.column("weight"), n, sums], ["label", "weight", "n", "sums"])

    # A label, a number and a few sums for each document of the bounded sample.
    rows = known.mapInArrow(best, "label string, weight double, n bigint, sums array<double>").collect()
    ordinary = [(r.n, max(r.sums, default=0.0)) for r in rows if r.label != "1" and r.n]
    if ordinary:
        model.rate = len(ordinary) / sum(n * np.exp(-model.decay * best) for n, best in ordinary)
    judged = [[(0, 0, s, e) for s in r.sums if (e := model.expected(s, r.n)) <= SIGNIFICANT] for r in rows]
    surprise = np.minimum(np.array([model.surprise(p) for p in judged]), 50)
    toxic = np.array([r.label == "1" for r in rows], dtype=float)
    if 0 < toxic.sum() < len(toxic):
        model.base, model.slope = _logistic(surprise, toxic, np.array([r.weight for r in rows]))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope, not negative, of a weighted logistic regression with a slight ridge, by Newton steps."""
    design, at = np.stack([np.ones_like(x), x / 10], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ at))
        step = np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + np.eye(2) * 0.01, design.T @ (weight * (y - p)) - 0.01 * at)
        at = at + np.clip(step, -2, 2)
    return float(at[0]), max(0.0, float(at[1]) / 10)


def find_toxic(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The documents with score (0 to 1), predicted (1 if toxic) and passages, learnt from ``known``.

    ``passages`` lists the significant passages as word positions start and stop, where words
    are runs of letters, digits and non-ASCII characters, with their sum and the number expected by
    chance. A text without any, null and empty ones too, scores as ordinary text does.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(known))  # 2 ** BUCKET_BITS numbers
    rows = packed(docs)
    passage = "array<struct<start:int,stop:int,sum:double,expected:double>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("sum", pa.float64()), ("expected", pa.float64())]))
        for part, texts in chunked(batches):
            found = [*model.value.passages(texts)]
            scores = model.value.probability(np.array([model.value.surprise(p) for p in found]))
            named = [[dict(zip(("start", "stop", "sum", "expected"), p)) for p in passages] for passages in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("text"), part.column("rest"), pa.array(scores, pa.float64()), pa.array(named, kind)],
                ["text", "rest", "score", "passages"],
            )

    added = [T.StructField("score", T.DoubleType()), T.StructField("passages", T.DataType.fromDDL(passage))]
    judged = rows.mapInArrow(run, T.StructType([rows.schema["text"], rows.schema["rest"], *added]))
    return unpacked(judged.withColumn("predicted", (F.col("score") >= TOXIC).cast("int")), docs, ["score", "predicted", "passages"])


def known_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled texts to learn from; a third of the documents is held out."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").where(in_training_fold())
    return labelled_texts(read_documents(spark, tables_dir), labels, "toxic", SAMPLE)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    found = find_toxic(read_documents(spark, tables_dir).select("doc_id", "text"), known_toxicity(spark, tables_dir))
    return found.select("doc_id", (~in_training_fold()).alias("held_out"), "score", "predicted", "passages")
