"""Find licence texts by digest: normalise, hash, and join with the digests of known licences.

Two texts have one digest if they differ only in case, punctuation, white
space, copyright lines or equivalent spellings. Licences are always compared
entire: with a document as a whole, with each of its lines, and with the lines
that follow wherever the opening words of a licence begin a line.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.joins import broadcast_if_small

# Short notices as they are usually written, by SPDX identifier. Full texts and
# file headers are in license_texts/, one file per identifier.
KNOWN_TEXTS: tuple[tuple[str, str], ...] = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

# Spellings that mean the same in a licence.
SAME_WORDS: tuple[tuple[str, str], ...] = (
    ("licence", "license"), ("licenced", "licensed"), ("sub-license", "sublicense"), ("non-commercial", "noncommercial"),
    ("merchantibility", "merchantability"), ("favour", "favor"), ("organisation", "organization"), ("https", "http"),
)

# What follows "copyright" in the prose of licences, where it may begin a line too.
_PROSE = ("holders?|owners?|ownership|notices?|laws?|licen[sc]es?|disclaimers?|interests?|permissions?|statements?|"
          "treaty|treaties|doctrines?|rights?|protection|the library|and|or|if|on|in|is|are|to|of|by law")
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n]*(?:©|\(c\)[^\p{L}\n]*\d{4}|copyright *(?:\(c\)|[©<\[{])|"
    rf"copyright [^\p{{L}}\n]*(?:\d|(?!(?:{_PROSE})\b)\p{{L}})|all rights reserved[^\p{{L}}\n]*$).*$")

# A licence is looked for wherever a line begins with this many of its first words.
OPENING_WORDS = 4


def canonical(text: Column) -> Column:
    """The text in lower case without copyright lines, punctuation, uneven spaces and variant spellings."""
    plain = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    for variant, usual in SAME_WORDS:
        plain = F.replace(plain, F.lit(variant), F.lit(usual))
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))


def _opening(text: Column) -> Column:
    return F.substring_index(text, " ", OPENING_WORDS)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in licence texts as a table (license, text, framed).

    ``framed`` has the text with the titles and the appendix that it often has
    in a file of its own.
    """
    rows = [(name, text, []) for name, text in KNOWN_TEXTS]
    for entry in sorted(resources.files("churnscope.llm").joinpath("license_texts").iterdir(), key=lambda e: e.name):
        parts = re.split(r"^== (title|text|appendix)\n", entry.read_text(encoding="utf-8"), flags=re.M)[1:]
        titles, texts, ends = ([part for kind, part in zip(parts[::2], parts[1::2]) if kind == wanted]
                               for wanted in ("title", "text", "appendix"))
        rows += [(entry.name.removesuffix(".txt"), text, [
            f"{title}\n{text}\n{end}" for title in ["", *titles] for end in ["", *ends] if title or end]) for text in texts]
    return spark.createDataFrame(rows, "license string, text string, framed array<string>")


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Match ``docs`` (doc_id, text) with known ``licenses`` (license, text and perhaps framed).

    Returns one row per match: doc_id, part, line and license. ``part`` is
    "document" if the entire text is the licence, framed or not, "line" if one of
    several lines is, and "passage" if several lines in a row are; ``line`` is the
    number of the first such line from 1, null for documents. Texts without letters
    or digits match nothing, nor do null texts. Repeated documents, lines and
    passages are reported as often as they occur. An empty table on either side
    gives no matches.
    """
    framed = F.col("framed") if "framed" in licenses.columns else F.array().cast("array<string>")
    known = licenses.select("license", canonical(F.col("text")).alias("known"), F.transform(framed, canonical).alias("framed"))

    def key(part: str, value: Column) -> Column:
        return F.struct(F.lit(part).alias("part"), value.alias("key"))

    keys = known.where("known != ''").select("license", "known", F.explode(F.concat(
        F.transform(F.concat(F.array("known"), "framed"), lambda whole: key("document", F.sha2(whole, 256))),
        F.array(key("line", F.sha2("known", 256)), key("passage", _opening(F.col("known")))))).alias("at"))
    keys = keys.select("license", "at.*", F.when(F.col("at.part") == "passage", F.sha2("known", 256)).alias("digest"),
                       F.when(F.col("at.part") == "passage", F.length("known")).alias("size")).distinct()

    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        (i + 1).alias("line"), canonical(line).alias("words"))), lambda line: line["words"] != "")
    read = docs.select("doc_id", F.size(F.split("text", "\n")).alias("n_lines"), lines.alias("lines")).select(
        "doc_id", "n_lines", "lines", F.col("lines.words").alias("words"))

    def place(part: str, line: Column, first: Column, value: Column) -> Column:
        return F.struct(F.lit(part).alias("part"), line.cast("int").alias("line"), first.cast("int").alias("first"),
                        value.alias("key"))

    nowhere = F.lit(None)
    by_line = F.flatten(F.transform("lines", lambda line, i: F.array(
        place("line", line["line"], i, F.sha2(line["words"], 256)),
        place("passage", line["line"], i, _opening(F.array_join(F.slice("words", i + 1, OPENING_WORDS), " "))))))
    places = read.select("doc_id", "words", F.explode(F.concat(
        F.array(place("document", nowhere, nowhere, F.sha2(F.array_join("words", " "), 256))),
        F.when(F.col("n_lines") > 1, by_line).otherwise(F.slice(by_line, 1, 0)))).alias("at")).select("doc_id", "words", "at.*")

    # Each line left has a letter or digit, so a licence spans at most half as many lines as it has characters.
    following = F.array_join(F.slice("words", F.col("first") + 1, F.floor(F.col("size") / 2).cast("int") + 2), "\n")
    found = places.join(broadcast_if_small(keys), ["part", "key"]).select(
        "doc_id", "part", "line", "license", "digest", "size",
        F.when(F.col("part") == "passage", following).alias("following"))
    passage = F.substring("following", F.lit(1), F.col("size"))
    entire = (F.substring("following", F.col("size") + 1, F.lit(1)).isin("", "\n") & passage.contains("\n")
              & (F.sha2(F.translate(passage, "\n", " "), 256) == F.col("digest")))
    return found.where((F.col("part") != "passage") | entire).select("doc_id", "part", "line", "license")
