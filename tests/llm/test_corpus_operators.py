"""The corpus operators on small made-up tables, compared with brute force and exact round trips."""

from __future__ import annotations

import gzip
import os
import re
import textwrap
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnscope.llm.language_id import identify_languages, letter_features, train_language_model
from churnscope.llm.licenses import find_licenses, known_licenses
from churnscope.llm.linking import shingle_sets
from churnscope.llm.minhash import minhash_duplicates
from churnscope.llm.mixing import mix_sources
from churnscope.llm.nearest import nearest_neighbours
from churnscope.llm.ngram_join import keep_one_of_each, near_duplicates
from churnscope.llm.packing import hilbert_index, pack_sequences
from churnscope.llm.quality import judge_quality, text_counts, train_quality
from churnscope.llm.suffix_array import repeated_starts, suffix_array
from churnscope.llm.suffix_dedup import drop_repeats, remove_repeats
from churnscope.llm.token_files import pack, read_token_files, unpack, write_token_files
from churnscope.llm.warc import page_number, read_warc, write_warc
from corpus_pipeline import keep_known_languages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = {upper: upper + 32 for upper in range(65, 91)}
DOCUMENTS = "doc_id long, text string, lang string, source string, removed string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: random words with copies, near copies, a shared passage, and odd rows."""
    random = np.random.default_rng(5)
    words = ["".join(random.choice(list("abcdeé"), 4)) for _ in range(400)]
    prose = [" ".join(random.choice(words, 90)) for _ in range(12)]
    near = prose[0].split(" ")
    near[40] = "changed"
    passage = " ".join(random.choice(words, 60))
    found = [*prose, prose[1], prose[1], " ".join(near), prose[2].upper(), f"{prose[3]} {passage} x",
             f"y\n{passage}\n{prose[4]}", "a" * 700, "", None, " \n ", "two words", "Two  words", prose[1]]
    rows = [(i, t, "en", f"s{i % 4}" if i % 5 else None, "clash") for i, t in enumerate(found)]
    return [*rows, (None, prose[5], None, None, None), rows[-1]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCUMENTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def _vocabulary(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def _encoded(path: str, texts: list[tuple]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2] for row in texts]


def _grouped(texts: list[tuple], width: int, percent: int) -> tuple[list[set], list[int], dict]:
    """Shingle set and group of each text and the smallest id of each group, by comparing all pairs."""
    sets = []
    for row in texts:
        words = WORD.findall((row[1] or "").translate(FOLD))
        sets.append({tuple(words[i: i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(group[:], 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    return sets, group, {g: min(row[0] for row, h in zip(texts, group) if h == g and row[0] is not None) for g in set(group)}


def test_minhash_groups_match_brute_force(spark, docs, nothing, texts):
    random = np.random.default_rng(9)
    words, more = [f"w{i}" for i in range(900)], []
    for base in range(3):  # near copies of very different closeness, and two long words that a weak hash confuses
        text = random.choice(words, 120)
        for copy in range(25):
            changed = np.where(random.random(120) < copy / 500, random.choice(words, 120), text)
            more.append((100 + 25 * base + copy, " ".join(changed), "en", None, None))
    signs = [bin(i).count("1") % 2 for i in range(2048)]
    more += [(200 + flip, "".join("ab"[s ^ flip] for s in signs), "en", None, None) for flip in (0, 1)]
    rows = [*texts, *more]
    sets, group, smallest = _grouped(rows, 3, 85)
    found = minhash_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert Counter(map(tuple, found)) == Counter(
        (row[0], len(s), smallest[g], row[0] == smallest[g]) for row, s, g in zip(rows, sets, group))
    assert minhash_duplicates(nothing).count() == 0


def test_near_duplicates_match_brute_force(docs, nothing, texts):
    sets, group, smallest = _grouped(texts, 5, 80)
    expected = Counter((row[0], len(s), smallest[g]) for row, s, g in zip(texts, sets, group))
    assert Counter(map(tuple, near_duplicates(docs).collect())) == expected
    kept = keep_one_of_each(docs).collect()
    assert Counter(r["doc_id"] for r in kept if WORD.search(r["text"] or "")) == Counter(
        {smallest[g] for g, s in zip(group, sets) if s})
    assert near_duplicates(nothing).count() == keep_one_of_each(nothing).count() == 0


def test_suffix_arrays_sort_and_find_repeats():
    random = np.random.default_rng(1)
    for _ in range(200):
        data = random.integers(0, 3, random.integers(1, 60)).astype(np.uint8)
        assert suffix_array(data).tolist() == sorted(range(len(data)), key=lambda i: data[i:].tobytes())
        starts = np.arange(max(0, len(data) - 7))
        seen = Counter(data[i: i + 8].tobytes() for i in starts)
        assert not len(starts) or repeated_starts(data, starts, 8).tolist() == [
            i for i in starts if seen[data[i: i + 8].tobytes()] > 1]


def test_repeated_passages_go_everywhere(docs, nothing, texts):
    raw = [(row[1] or "").encode() for row in texts]
    seen = Counter(data[i: i + 200] for data in raw for i in range(len(data) - 199))
    expected = []
    for row, data in zip(texts, raw):
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 199):
            if seen[data[i: i + 200]] > 1:
                gone[i: i + 200] = True
        expected.append((row[0], bytes(np.frombuffer(data, np.uint8)[~gone])))
    cut = remove_repeats(docs)
    assert cut.columns == ["doc_id", "text", "lang", "source", "kept", "removed"]
    assert Counter((r["doc_id"], bytes(r["kept"])) for r in cut.collect()) == Counter(expected)
    assert drop_repeats(docs).columns == docs.columns
    assert remove_repeats(nothing).count() == 0


def test_mix_reaches_targets(docs, nothing):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    total = sum(r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert own[0]["target"] <= 3 * own[0]["source_size"] + 1e-6
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(total)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    assert Counter(rows) == Counter(mix_sources(docs.repartition(3)).collect())
    assert mix_sources(nothing).count() == 0


def test_packed_pieces_cover_every_document(docs, nothing, texts):
    path = _vocabulary("word_bpe_49k.json")
    pieces = pack_sequences(docs, path, 2, size=128).collect()
    wanted = Counter((row[0], tuple(ids)) for row, ids in zip(texts, _encoded(path, texts)))
    assert sum(r["length"] for r in pieces) == sum(len(ids) * n for (_, ids), n in wanted.items())
    documents = {(doc_id, ids) for doc_id, ids in wanted}
    for r in pieces:
        ids = tuple(np.frombuffer(r["ids"], "<u4").tolist())
        assert any(r["doc_id"] == d and r["doc_tokens"] == len(whole)
                   and whole[r["start"]: r["start"] + r["length"]] == ids for d, whole in documents)
    for sequence in {r["sequence_id"] for r in pieces}:
        own = sorted((r["offset"], r["length"]) for r in pieces if r["sequence_id"] == sequence)
        assert [o for o, _ in own] == np.cumsum([0] + [n for _, n in own])[:-1].tolist()
        size = sum(n for _, n in own)
        assert size <= 128 and size & (size - 1) == 0
    assert pack_sequences(nothing, path, 2).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = grid[np.argsort(hilbert_index(grid, bits=3))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_token_files_round_trip(docs, nothing, texts):
    for width in (3, 8, 16, 17):
        ids = np.random.default_rng(width).integers(0, 1 << width, 1001).astype(np.uint32)
        assert (unpack(pack(ids, width), width, len(ids)) == ids).all()
    path = _vocabulary("byte_bpe_50k.json")
    rows = read_token_files(write_token_files(docs, path, 2)).collect()
    assert Counter((r["doc_id"], zlib.crc32(r["ids"])) for r in rows) == Counter(
        (row[0], zlib.crc32(np.array(ids, "<u4").tobytes())) for row, ids in zip(texts, _encoded(path, texts)))
    rows.sort(key=lambda r: r["start"])
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows])[:-1].tolist()
    assert [r["doc_id"] for r in rows[1:]] == sorted(r["doc_id"] for r in rows[1:])
    assert read_token_files(write_token_files(nothing, path, 2)).count() == 0


def test_archives_round_trip_in_small_ranges(spark):
    pages = [(i, f"http://a.example/{i} x", "<p>é" + "\x1f\x8b\x08" * (i % 3) + "z" * (i % 4) * 500) for i in range(60)]
    pages += [(None, None, None), (5, "http://a.example/5", pages[5][2]), (90, "http://b.example", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    records = read_warc(spark, write_warc(table), split_bytes=700).withColumns(
        {"page": page_number("record_id"), "first": page_number("refers_to")}).collect()
    assert Counter((r["page"], r["payload_bytes"]) for r in records) == Counter(
        (i, len((html or "").encode())) for i, _, html in pages)
    smallest = {}
    for i, _, html in pages:
        smallest[html or ""] = min(i if i is not None else 1e9, smallest.get(html or "", 1e9))
    assert {r["page"]: bytes(r["payload"]).decode() for r in records if r["record_type"] == "response"} == {
        i: html for html, i in smallest.items()}
    assert all(r["first"] in smallest.values() for r in records if r["record_type"] == "revisit")
    assert read_warc(spark, write_warc(table.limit(0))).count() == 0
    for file in write_warc(table).collect():  # what every record must have, whoever reads it
        with gzip.open(file["uri"].removeprefix("file:")) as archive:
            heads = re.findall(rb"(?s)WARC/1\.1\r\n.*?\r\n\r\n", archive.read())
        for name in (b"WARC-Type", b"WARC-Record-ID", b"WARC-Date", b"WARC-Target-URI", b"Content-Length"):
            assert heads and all(re.search(rb"\r\n" + name + rb": \S", head) for head in heads)


def test_licences_match_whole_texts_only(spark):
    docs = spark.createDataFrame([
        (1, "Prose.\nRELEASED under the  MIT Licence"), (2, "Copyright 2020 A. Person\nLicensed under CC BY 4.0"),
        (3, "It was released under the MIT License, they said."), (4, None), (5, "")], "doc_id long, text string")
    found = find_licenses(docs, known_licenses(spark)).collect()
    assert sorted((r["doc_id"], r["part"], r["license"]) for r in found) == [
        (1, "line", "MIT"), (2, "document", "CC-BY-4.0"), (2, "line", "CC-BY-4.0")]


def test_full_licences_are_found_in_any_layout(spark):
    known = known_licenses(spark)
    full = [r for r in known.collect() if len(r["text"]) > 200]
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0"} <= {
        r["license"] for r in full}
    docs, expected = [], set()
    for i, row in enumerate(full):
        for width in (30, 72, 5000):
            text = "\n\n".join(textwrap.fill(part, width, break_long_words=False) for part in row["text"].split("\n\n"))
            head = "Copyright (c) 2020 A. Person\nAll rights reserved.\n\n"
            alone, inside, cut = (f"{i} {width} {kind}" for kind in ("alone", "inside", "cut"))
            docs += [(alone, head + text), (inside, f"Some prose.\n\n{head}# " + text.replace("\n", "\n# ") + "\n\nx = 1\n"),
                     (cut, "Some prose.\n" + text.rstrip(".\n >/").rpartition(" ")[0])]
            expected |= {(alone, "document", row["license"])}
            expected |= {(inside, "passage" if "\n" in text else "line", row["license"])}
        docs += [(f"{i} framed {k}", text) for k, text in enumerate(row["framed"])]
        expected |= {(f"{i} framed {k}", "document", row["license"]) for k in range(len(row["framed"]))}
    found = find_licenses(spark.createDataFrame(docs, "doc_id string, text string"), known).collect()
    assert expected <= {(r["doc_id"], r["part"], r["license"]) for r in found}
    whole = {(f"{i} {width} cut", row["license"]) for i, row in enumerate(full) for width in (30, 72, 5000)
             if row["license"] not in ("MPL-2.0", "Apache-2.0")}
    assert not whole & {(r["doc_id"], r["license"]) for r in found}
    isc = next(r["text"] for r in full if r["license"] == "ISC")
    made = spark.createDataFrame([(1, f"ISC License\n\n{isc}"), (2, f"Prose.\n\nISC License\n\n{isc}\nMore.")], "doc_id long, text string")
    assert {(r["doc_id"], r["part"], r["line"]) for r in find_licenses(made, known).collect()} == {
        (1, "document", None), (1, "passage", 3), (2, "passage", 5)}


def test_languages_are_told_apart_on_held_out_texts(spark):
    words = {"en": "the of and with from this that house water", "de": "der die und mit von dass haus wasser nicht",
             "fr": "le la et avec de que maison eau dans", "es": "el los y con de que casa agua para", "xx": "qo zul vax"}
    random = np.random.default_rng(2)
    rows = [(i, " ".join(random.choice(words[lang].split(), 30)), lang) for i in range(60) for lang in words]
    table = spark.createDataFrame([*rows, (1, None, "en"), (2, "12 !", "en"), (3, "the", None)],
                                  "doc_id long, text string, lang string")
    model = train_language_model(table.where("doc_id < 40"))
    found = identify_languages(table.where("doc_id >= 40"), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.98
    assert {r["lang_pred"] for r in identify_languages(table.where("text is null or text like '12%'"), model).collect()} == {"und"}
    assert train_language_model(table.limit(0)) is None


def test_letters_are_counted_in_little_memory():
    texts = pa.array(["made up for this test " * 1000] * 90)
    tracemalloc.start()
    try:
        assert [len(rows) for rows in letter_features(texts)] == [90]
        assert tracemalloc.get_traced_memory()[1] < 20 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_shingles_are_hashed_in_little_memory():
    texts = pa.array(["made up for this test " * 1000] * 200)
    tracemalloc.start()
    try:
        assert sum(1 for _ in shingle_sets(texts, 5)) == 200
        assert tracemalloc.get_traced_memory()[1] < 6 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_languages_of_few_repeated_texts_are_learnt(spark):
    texts = {"en": "the house with this water", "de": "das haus mit dem wasser", "fr": "la maison avec de l'eau",
             "es": "la casa con el agua", "xx": "qo zul vax"}
    table = spark.createDataFrame([(i, text, lang) for i in range(40) for lang, text in texts.items()],
                                  "doc_id long, text string, lang string")
    found = identify_languages(table, train_language_model(table, rows_per_language=3)).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found)


def test_documents_without_any_language_are_kept(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    lettered = Counter(r["doc_id"] for r in docs.collect() if re.search(r"[^\W\d_]", r["text"] or ""))
    for table in (unlabelled, docs.drop("lang")):
        kept = keep_known_languages(spark, table, "").collect()
        assert Counter(r["doc_id"] for r in kept) == lettered and {r["lang"] for r in kept} == {None}


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((300, 8)).astype(np.float32).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300 + i, vectors[7].tolist()) for i in range(20)]
    odd = [(900, None), (950, [0.0] * 8), (1000, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, "vec_id % 50 = 0", leaf_rows=32, share=0.6).collect()
    everything = np.array([v for _, v in rows])
    unit = everything / np.linalg.norm(everything, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 301, 50):
        score = unit @ unit[query]
        score[query] = -2
        best = np.lexsort((np.arange(len(score)), -score.round(9)))[:5]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        hits += len(set(best.tolist()) & {r["vec_id"] for r in own})
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 35 and {r["query_id"] for r in found} == set(range(0, 301, 50))
    assert nearest_neighbours(table.limit(0), "true").count() == 0


def test_text_counts_and_verdicts(spark, docs):
    text = "a b c d e f g h x\n#é a b c d e f g h\nline\nline\n\n"
    counts = text_counts(pa.array([text, None, "a b c d e f g h a b c d e f g h"]))[:, :5].tolist()
    assert counts == [[20, 27, 1, 1, 16], [0] * 5, [16, 16, 0, 0, 16]]
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(500)]
    rows = [(i, " ".join(w + "$$" * (i % 2) for w in random.choice(words, 60))) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)], "doc_id long, quality int")
    judged = judge_quality(table, train_quality(table, labels)).where("doc_id >= 120").collect()
    assert all(r["kept"] == (r["doc_id"] % 2 == 0) for r in judged)
    assert judge_quality(docs, None).where("n_words < 20 and kept").count() == 0
