"""Language identification by error-correcting output codes.

Every language has a codeword. One binary classifier for each bit, over hashed three-byte
grams of the lower-cased text, tells languages with a one there from those with a zero. A
text gets the language whose codeword loses least against all classifiers, each weighted by
how well it separates its two sides; one misled classifier is outvoted by the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlor.llm.documents import in_training_fold, packed, read_documents, unpacked
from parlor.llm.features import LOWER, count_buckets, gram_buckets, gram_counts, gram_sums, inner_grams, sampled_by_label
from parlor.llm.words import Texts, chunked

GRAM = 3
BUCKET_BITS = 15
SAMPLE = 20_000  # labelled documents of each language that the classifiers are fitted to
EVIDENCE = 60  # grams that count as independent; more of them only make their mean surer
AMBIGUOUS = 0.6  # score below which two languages are hard to tell apart
UNDETERMINED = "und"


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    inside = inner_grams(texts, GRAM)
    owner = np.repeat(np.arange(texts.rows), np.diff(texts.offsets))[: len(inside)]
    return gram_buckets(LOWER[texts.data], GRAM, BUCKET_BITS)[inside], owner[inside]


def codewords(n: int) -> np.ndarray:
    """n codewords of signs: one bit for each language against all others, and the parities of its number.

    Any two differ in the two bits of their own and in half of the parities.
    """
    number = np.arange(n)
    width = max(1, n - 1).bit_length()
    parities = [np.array([(int(i) & mask).bit_count() % 2 for i in number]) for mask in range(1, 1 << width)]
    bits = np.array([*np.eye(n, dtype=int), *parities]).T
    return np.where(bits, 1.0, -1.0)


class Model:
    """Gram weights of each bit's classifier, codewords and bit weights, fitted to counts by language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        self.codes = codewords(len(self.languages))
        smooth = [counts[name] + 0.5 for name in self.languages]
        shares = np.array([c / c.sum() for c in smooth]).reshape(len(smooth), 1 << BUCKET_BITS)
        self.weights, separation = [], []
        for bit in self.codes.T:
            sides = [shares[bit == side].mean(axis=0) if (bit == side).any() else shares.mean(axis=0) for side in (1, -1)]
            weights = np.log(sides[0]) - np.log(sides[1])
            self.weights.append(weights)
            separation.append(((sides[0] - sides[1]) * weights).sum())
        self.trust = np.array(separation) / max(sum(separation), 1e-9) * len(separation)

    def scores(self, texts: Texts) -> np.ndarray:
        """Per text and language, a probability; rows add up to 1."""
        buckets, n = gram_buckets(LOWER[texts.data], GRAM, BUCKET_BITS), gram_counts(texts, GRAM)
        evidence = np.minimum(n, EVIDENCE) / np.maximum(n, 1)
        said = np.array([gram_sums(texts, GRAM, weights[buckets]) * evidence for weights in self.weights]).T
        # A bit is one or zero in a codeword, so each text has two losses a bit, whatever the number of languages.
        loss = sum((np.logaddexp(0, -side * said) * self.trust) @ (self.codes == side).T for side in (1, -1))
        likely = np.exp(-(loss - loss.min(axis=1, keepdims=True)))
        return likely / likely.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The documents with lang_pred, score (0 to 1) and ambiguous, learnt from texts ``known`` (label, text).

    A null text, or one without any letter, is undetermined with score 0, and so is every text
    if nothing is known. Equal scores go to the language first in code point order.
    """
    counts = count_buckets(known, _grams, 1 << BUCKET_BITS)
    model = docs.sparkSession.sparkContext.broadcast(Model(counts) if counts else None)
    rows = packed(docs).withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, chunk in chunked(batches):
            names, best = [None] * chunk.rows, np.zeros(chunk.rows)
            if model.value:
                scores = model.value.scores(chunk)
                names, best = [model.value.languages[i] for i in scores.argmax(axis=1)], scores.max(axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("text"), part.column("rest"), part.column("letters"), pa.array(names, pa.string()), pa.array(best)],
                ["text", "rest", "letters", "lang_pred", "score"],
            )

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    schema = T.StructType([rows.schema["text"], rows.schema["rest"], rows.schema["letters"], *added])
    told = F.col("letters") & F.col("lang_pred").isNotNull()
    found = rows.mapInArrow(run, schema).select(
        "text",
        "rest",
        F.when(told, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(told, F.col("score")).otherwise(0.0).alias("score"),
    )
    return unpacked(found.withColumn("ambiguous", F.col("score") < AMBIGUOUS), docs, ["lang_pred", "score", "ambiguous"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    docs = read_documents(spark, tables_dir)
    known = docs.where(in_training_fold() & F.col("lang").isNotNull()).select("doc_id", F.col("lang").alias("label"), "text")
    found = identify(docs.select("doc_id", "text"), sampled_by_label(known, "doc_id", SAMPLE))
    return found.select("doc_id", (~in_training_fold()).alias("held_out"), "lang_pred", "score", "ambiguous")
