"""Judge documents by simple statistics: fixed rules first, then boosted trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.boosting import Forest, train_forest
from churnscope.llm.common import mix64, text_blocks, word_hashes, word_spans

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks",
          "n_lines", "n_bytes")
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Features of the trees, with the direction in which each may move the verdict:
# more symbols, repetition, capitals or punctuation never make a text better.
FEATURES: tuple[tuple[str, int], ...] = (
    ("log words", 0), ("characters per word", 0), ("symbols per character", -1), ("repeated lines per line", -1),
    ("repeated words per word", -1), ("capitals per character", -1), ("digits per character", 0),
    ("marks per character", -1), ("words per line", 0))


def _byte_class(members: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(members)] = True
    return found


_SYMBOLS = _byte_class(b"#*$%&|<>")
_UPPER = _byte_class(bytes(range(65, 91)))
_DIGITS = _byte_class(b"0123456789")
_MARKS = _byte_class(b"!?;:()[]{}\"/\\=+_~^@")


def _again(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of rows: whether an equal one is anywhere in the row, and whether one comes earlier."""
    _, first, kind, count = np.unique(mix64(row.astype(np.uint64) + np.uint64(1)) ^ hashes, return_index=True,
                                      return_inverse=True, return_counts=True)
    return count[kind] > 1, first[kind] != np.arange(len(row))


def text_counts(texts: pa.Array) -> np.ndarray:
    """The counts named in ``COUNTS`` for each whole text; null counts as empty."""
    found = [np.zeros((0, len(COUNTS)), np.int64)]
    for _, data, offsets in text_blocks(texts):
        rows = len(offsets) - 1
        starts, ends, first = word_spans(data, offsets)
        words = np.diff(first)

        def per_row(chosen: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(chosen)))[offsets])

        # Code points in words: bytes that are neither white space nor the continuation of a character.
        space = (data == 32) | ((data >= 9) & (data <= 13))
        characters = per_row(~space & ((data & 0xC0) != 0x80))

        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        edge[np.flatnonzero(data == 10) + 1] = True
        bounds = np.flatnonzero(edge)
        line, line_end = bounds[:-1], bounds[1:]
        line_end = line_end - (data[line_end - 1] == 10)
        filled = np.searchsorted(starts, line_end) > np.searchsorted(starts, line)
        line, line_end = line[filled], line_end[filled]
        line_row = np.searchsorted(offsets, line, "right") - 1
        _, earlier = _again(line_row, word_hashes(data, line, line_end))

        row = np.repeat(np.arange(rows), words)
        hashes = word_hashes(data, starts, ends)
        repeated = np.zeros(len(starts), bool)
        if len(starts) >= WINDOW_WORDS:
            last = len(starts) - WINDOW_WORDS + 1
            windows = np.zeros(last, np.uint64)
            for k in range(WINDOW_WORDS):
                windows = windows * np.uint64(0xD1342543DE82EF95) + hashes[k: last + k]
            inside = np.flatnonzero(row[:last] == row[WINDOW_WORDS - 1:])
            twice, _ = _again(row[inside], mix64(windows[inside]))
            cover = np.zeros(len(starts) + 1, np.int64)
            np.add.at(cover, inside[twice], 1)
            np.add.at(cover, inside[twice] + WINDOW_WORDS, -1)
            repeated = np.cumsum(cover)[:-1] > 0
        found.append(np.stack([
            words, characters, per_row(_SYMBOLS[data]), np.bincount(line_row[earlier], minlength=rows),
            np.bincount(row[repeated], minlength=rows), per_row(_UPPER[data]), per_row(_DIGITS[data]),
            per_row(_MARKS[data]), np.bincount(line_row, minlength=rows), np.diff(offsets)], axis=1))
    return np.concatenate(found)


def features(counts: np.ndarray) -> np.ndarray:
    """The trees' features from rows of counts."""
    words, characters, symbols, dup_lines, repeats, upper, digits, marks, lines, _ = counts.T.astype(np.float64)
    size, word, line = np.maximum(characters, 1), np.maximum(words, 1), np.maximum(lines, 1)
    return np.stack([np.log1p(words), characters / word, symbols / size, dup_lines / line, repeats / word, upper / size,
                     digits / size, marks / size, words / line], axis=1)


def count_texts(docs: DataFrame) -> DataFrame:
    """Add the columns named in ``COUNTS`` (long) to ``docs``, replacing columns of those names."""
    def count(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c) for c in text_counts(texts).T.copy()], list(COUNTS))

    columns = [c for c in docs.columns if c not in COUNTS]
    kind = f"struct<{', '.join(f'{c}: long' for c in COUNTS)}>"
    return docs.select(*columns, F.arrow_udf(count, kind)("text").alias("counts")).select(*columns, "counts.*")


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Forest | None:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    About ``max_rows`` labelled documents, drawn by a hash of their id, are
    enough for trees over nine statistics and bound what the driver holds.
    Null labels are left out. With fewer than two classes there is no model.
    """
    usable = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = max_rows / max(1, usable.count())
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = count_texts(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")).select("quality", *COUNTS).toPandas()
    if rows["quality"].nunique() < 2:
        return None
    return train_forest(features(rows[list(COUNTS)].to_numpy()), rows["quality"].to_numpy() > 0,
                        np.array([direction for _, direction in FEATURES]))


def judge_quality(docs: DataFrame, model: Forest | None, threshold: float = 0.5) -> DataFrame:
    """Add the counts, ``base_failed``, ``quality_score`` (0 to 1) and ``kept`` to ``docs``.

    The base rules fail texts with fewer than 20 words or with more than 30 per
    cent of their words in repeated eight-word windows; those are never kept.
    The others are kept if the model scores them ``threshold`` or more, or if
    there is no model. Null and empty texts have no words and fail. New
    columns replace columns of the same names.
    """
    def score(counts: pa.Array) -> pa.Array:
        table = np.stack([counts.field(c).to_numpy() for c in COUNTS], axis=1)
        return pa.array(1 / (1 + np.exp(-model.score(features(table)))))

    made = (*COUNTS, "base_failed", "quality_score", "kept")
    counted = count_texts(docs.select(*[c for c in docs.columns if c not in made]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    sure = F.arrow_udf(score, "double")(F.struct(*COUNTS)) if model else F.lit(1.0)
    return (counted.withColumn("base_failed", failed).withColumn("quality_score", sure)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= threshold)))
