"""From raw documents to training sequences, in five stages.

Each stage is a function of (spark, docs, folder of the corpus tables). Its
result is written as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.common import stored
from churnscope.llm.jobs import END_ID
from churnscope.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from churnscope.llm.mixing import mix_sources
from churnscope.llm.ngram_join import keep_one_of_each
from churnscope.llm.packing import pack_sequences
from churnscope.llm.suffix_dedup import drop_repeats


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, and name the language of unlabelled ones.

    If no document has a language there is nothing to learn from: all that have
    a letter are kept, with a null language.
    """
    if "lang" not in docs.columns:
        docs = docs.withColumn("lang", F.lit(None).cast("string"))
    model = train_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur elsewhere too."""
    return drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens; one row per piece, with its ids."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify languages", keep_known_languages),
    ("drop near duplicates", keep_one_near_copy),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources", balance_sources),
    ("pack sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents`` in ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
