"""Language identification in two steps: first the family, then the language within it.

Closely related languages share most letter sequences, so telling them apart is
left to one-versus-one linear support vector machines that only know the two.
Features are hashed sequences of two and three bytes over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.common import text_blocks
from churnscope.llm.linear import train_svm

BUCKETS = 2048
ROWS_AT_ONCE, BYTES_AT_ONCE = 512, 1 << 21
# Hashing takes some thirty times the memory of the texts at hand, so only few are hashed at a time.
ROWS_HASHED = 32
UNDETERMINED = "und"

# Families of languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES: dict[str, str] = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "sk": "slavic", "bg": "slavic",
}

# Letters count in lower case; every other ASCII byte counts as a space.
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[:128] = 32
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)


def letter_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of length 1 with the root frequencies of hashed byte pairs and triples."""
    for at in range(0, len(texts), ROWS_AT_ONCE):
        for _, data, offsets in text_blocks(texts.slice(at, ROWS_AT_ONCE), BYTES_AT_ONCE):
            rows = len(offsets) - 1
            folded = np.concatenate((_FOLDED[data], np.zeros(2, np.uint32)))
            counts = np.zeros((rows, BUCKETS))
            for first in range(0, rows, ROWS_HASHED):
                some = offsets[first: first + ROWS_HASHED + 1]
                part = folded[some[0]: some[-1] + 2]
                row = np.repeat(np.arange(len(some) - 1, dtype=np.int64) * BUCKETS, np.diff(some))
                pairs = part[:-2] | part[1:-1] << np.uint32(8)
                for codes in (pairs, pairs | part[2:] << np.uint32(16)):
                    bucket = (codes * np.uint32(0x9E3779B1)) >> np.uint32(21)
                    found = np.bincount(row + bucket, minlength=(len(some) - 1) * BUCKETS)
                    counts[first: first + ROWS_HASHED] += found.reshape(-1, BUCKETS)
            features = np.sqrt(counts)
            yield features / np.maximum(np.linalg.norm(features, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Choice:
    """One-versus-one machines between classes; the class with the largest summed margin wins."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def train(cls, features: np.ndarray, labels: np.ndarray) -> "Choice":
        classes = sorted(set(labels))
        machines = []
        for a, b in combinations(classes, 2):
            rows = (labels == a) | (labels == b)
            machines.append(train_svm(features[rows], labels[rows] == a))
        return cls(classes, np.array(machines).reshape(len(machines), features.shape[1] + 1))

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(class number, confidence between 0 and 1) of each row."""
        margins = np.clip(features @ self.weights[:, :-1].T + self.weights[:, -1], -1, 1)
        votes = np.zeros((len(features), len(self.classes)))
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            votes[:, a] += margins[:, k]
            votes[:, b] -= margins[:, k]
        best = votes.argmax(axis=1)
        return best, 0.5 + votes.max(axis=1) / (2 * max(1, len(self.classes) - 1))


@dataclass(frozen=True)
class LanguageModel:
    """Chooses a family, then a language of that family."""

    families: Choice
    languages: dict[str, Choice]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.decide(features)
        found = np.empty(len(features), object)
        for k, name in enumerate(self.families.classes):
            rows = family == k
            choice, sure = self.languages[name].decide(features[rows])
            found[rows] = np.array(self.languages[name].classes, object)[choice]
            score[rows] *= sure
        return found, np.clip(score, 0, 1)


def train_language_model(labelled: DataFrame, rows_per_language: int = 1000) -> LanguageModel | None:
    """Learn from ``labelled`` (doc_id, text, lang); rows with a null text or lang are left out.

    Of each language, the ``rows_per_language`` distinct texts with the smallest
    hashes are drawn, or all if there are fewer. This bounds what the driver holds
    however often a text is repeated; that many are enough for languages that
    differ in common letter sequences. Without rows the model is None.
    """
    usable = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    smallest = usable.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= rows_per_language)
    last = {row["lang"]: row["last"] for row in smallest.groupBy("lang").agg(F.max("hash").alias("last")).collect()}
    if not last:
        return None
    bound = F.create_map(*[F.lit(x) for pair in last.items() for x in pair])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in letter_features(batch.column(0)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(at, len(block)), pa.array([r.astype("<f4").tobytes() for r in block])],
                    ["lang", "features"])
                at += len(block)

    drawn = (usable.where(F.col("hash") <= bound[F.col("lang")]).dropDuplicates(["lang", "hash"]).select("text", "lang")
             .mapInArrow(features, "lang string, features binary").toArrow())
    x = np.empty((len(drawn), BUCKETS))
    for row, values in zip(x, drawn["features"]):
        row[:] = np.frombuffer(values.as_buffer(), "<f4")
    labels = np.array(drawn["lang"].to_pylist(), object)
    del drawn
    families = np.array([FAMILIES.get(lang, lang) for lang in labels], object)
    return LanguageModel(Choice.train(x, families), {
        name: Choice.train(x[families == name], labels[families == name]) for name in sorted(set(families))})


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, replacing columns of those names.

    Only the text is looked at, all of it. A text that is null or has no letter
    is ``und`` with score 0, as is every text if there is no model.
    """

    def predict(texts: pa.Array) -> pa.Array:
        found, scores = [np.zeros(0, object)], [np.zeros(0)]
        for features in letter_features(texts):
            languages, sure = model.predict(features)
            found.append(languages)
            scores.append(sure)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(found), pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    kind = "struct<lang: string, score: double>"
    guess = F.arrow_udf(predict, kind)("text") if model else F.lit(None).cast(kind)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(*columns, guess.alias("guess")).select(
        *columns, F.when(lettered, F.coalesce("guess.lang", F.lit(UNDETERMINED))).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(lettered, F.coalesce("guess.score", F.lit(0.0))).otherwise(0.0).alias("score"))
