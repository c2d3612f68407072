"""One ``(spark, path)`` function per preparation job; ``path`` holds the corpus tables as ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.conversations import conversation_digests, repair_conversations
from churnscope.llm.language_id import identify_languages, train_language_model
from churnscope.llm.licenses import find_licenses, known_licenses
from churnscope.llm.minhash import minhash_duplicates
from churnscope.llm.mixing import mix_sources
from churnscope.llm.nearest import nearest_neighbours
from churnscope.llm.ngram_join import near_duplicates
from churnscope.llm.packing import pack_sequences
from churnscope.llm.phrases import mine_phrases
from churnscope.llm.quality import judge_quality, train_quality
from churnscope.llm.suffix_dedup import remove_repeats
from churnscope.llm.token_files import read_token_files, write_token_files
from churnscope.llm.warc import page_number, read_warc, write_warc

# The id that ends every document.
END_ID = 2


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ngram_join(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate groups: doc_id, n_shingles, component_id."""
    return near_duplicates(_table(spark, path, "documents"))


def suffix_dedup(spark: SparkSession, path: str) -> DataFrame:
    """What cutting repeated passages leaves of each document: sizes, number of cuts and the digest of the rest."""
    cut = remove_repeats(_table(spark, path, "documents"))
    return cut.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_files(spark: SparkSession, path: str) -> DataFrame:
    """Write all documents as bit-packed token files and return what reading them gives."""
    manifest = write_token_files(_table(spark, path, "documents"), _vocabulary("byte_bpe_50k.json"), END_ID)
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_documents(spark: SparkSession, path: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece."""
    pieces = pack_sequences(_table(spark, path, "documents"), _vocabulary("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def mix_documents(spark: SparkSession, path: str) -> DataFrame:
    """How much of each document a mix with sources weighing 1, 2, 3 in turn takes."""
    return mix_sources(_table(spark, path, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def warc_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Write all pages as WARC archives and return what reading them gives."""
    records = read_warc(spark, write_warc(_table(spark, path, "pages")))
    return records.select(page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page_number("refers_to").alias("refers_to"))


def scan_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Known licence texts and notices in all documents."""
    return find_licenses(_table(spark, path, "documents"), known_licenses(spark))


def language_id(spark: SparkSession, path: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = _table(spark, path, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out)
    model = train_language_model(docs.where("not held_out and doc_id is not null"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def find_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(_table(spark, path, "embeddings"), "vec_id % 50 = 0")


def quality_rules(spark: SparkSession, path: str) -> DataFrame:
    """Statistics and verdict for every document, with trees learnt from the labels."""
    docs = _table(spark, path, "documents").select("doc_id", "text")
    model = train_quality(docs, _table(spark, path, "labels"))
    return judge_quality(docs, model).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                             "n_repeat_words", "base_failed", "kept", "quality_score")


def common_phrases(spark: SparkSession, path: str) -> DataFrame:
    """The 2000 phrases per language that hold together best."""
    return mine_phrases(_table(spark, path, "documents"))


def minhash_groups(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate groups over three-word shingles: doc_id, n_shingles, component_id, kept."""
    return minhash_duplicates(_table(spark, path, "documents"))


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of each conversation."""
    repair = repair_conversations(turns)
    digests = conversation_digests(repair.turns).withColumnRenamed("sha256", "repaired_sha256")
    same = F.col("r.conv_id").eqNullSafe(F.col("d.conv_id"))
    return repair.report.alias("r").join(digests.alias("d"), same).select("r.*", "repaired_sha256")
