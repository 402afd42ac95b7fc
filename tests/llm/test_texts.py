"""Encoding, licences, quality, mixing, sharding and archives."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from songhouse.llm import bpe, licenses, mixing, quality, sharding, warc
from songhouse.llm.words import split_words


def test_words_are_split_at_ascii_space_only(odd_documents):
    texts = [r[1] for r in odd_documents] + ["a\x1cb c\x0bd"]
    words = split_words(pa.array(texts))
    assert words.counts.tolist() == [len((t or "").encode().split()) for t in texts]


def test_encoding_matches_the_tokenizers_library(odd_docs, odd_documents):
    source = bpe.tokenizer_source()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    decoded = bpe.decode_texts(bpe.encode_texts(odd_docs, source), source).collect()
    assert len(decoded) == len(odd_documents)
    for row in decoded:
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_short_words_are_merged_many_at_a_time(monkeypatch):
    """Only words above the bound on length take their merges one by one."""
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    rng = random.Random(11)
    # Made-up texts of pieces at which words are cut.
    pieces = ["'", "'s", "'ll", "'ve", "'re", "'d", "'l", "'S", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u00a0", "\u3000"]
    pieces += ["e", "the", "ing", "\u00e9", "\u0301", "\u6f22", "\U0001f600", "7", "\u00b2", "...", "<|endoftext|>", "<|endof"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(5000)]
    one_by_one = []
    monkeypatch.setattr(bpe.Tokenizer, "merge", lambda self, symbols: one_by_one.append(len(symbols)) or symbols)
    ids = bpe.Tokenizer(bpe.tokenizer_source()).encode(pa.array([None, *texts])).to_pylist()
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [[], *(found.ids for found in reference.encode_batch(texts, add_special_tokens=False))]
    assert one_by_one == []


def test_ids_that_cut_characters_decode_to_replacement_characters():
    tokenizer = bpe.Tokenizer(bpe.tokenizer_source())
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    rows = [[], [int(tokenizer.of_byte[0xC3])], reference.encode("a \U0001f600").ids[:-1], [50256, 262]]
    ids = pa.array([None, *(np.array(row, "<u4").tobytes() for row in rows)], pa.binary())
    assert tokenizer.decode(ids).to_pylist() == ["", *(reference.decode(row, skip_special_tokens=False) for row in rows)]


def test_license_phrases_match_sql(spark, small_dir, sql):
    found = licenses.license_report(spark, small_dir).drop("labels", "score").collect()
    assert sorted(map(tuple, found), key=repr) == sql(licenses.NAMED_LICENSES_SQL)


@pytest.mark.parametrize(
    "text,taken",
    [("released under the MIT License", 5), ("Released under the terms of the MIT license.", 8), ("released under the new MIT license", 0), ("released under the", 0)],
)
def test_mandatory_wording_must_match(text, taken):
    assert licenses.compile_template(licenses.TEMPLATES["mit-notice"]).match(licenses.words_of(text)) == taken


def license_text(label, holder):
    """The template of a licence with its optional parts, and `holder` for all that may be replaced."""
    return re.sub("<<var[^>]*>>", holder, re.sub("<<(begin|end)Optional>>", " ", licenses.TEMPLATES[label]))


@pytest.mark.parametrize("label", [label for label in licenses.TEMPLATES if label.endswith("-text")])
def test_one_changed_word_of_a_license_is_refused(label):
    automaton, words = licenses.compile_template(licenses.TEMPLATES[label]), licenses.words_of(license_text(label, "ACME"))
    assert automaton.match(words) == len(words) > 80
    kept = [i for i, word in enumerate(words) if word != "acme" and automaton.match([*words[:i], "changed", *words[i + 1 :]])]
    assert kept == []
    assert automaton.match([*words[:-20], "only", "on", "tuesdays", *words[-20:]]) == 0


def test_licenses_in_documents_are_labelled(spark):
    text = "Copyright 2020 A. Person. " + license_text("bsd-3-text", "A. Person")
    docs = spark.createDataFrame([(1, text), (2, text.replace("tort", "court")), (3, None)], "doc_id bigint, text string")
    found = {r.doc_id: [(w.place, w.label) for w in r.worded] for r in licenses.scan_licenses(docs).collect()}
    assert found == {1: [(4, "bsd-3-text")], 2: [], 3: []}


def test_replaceable_words_are_bounded():
    automaton = licenses.compile_template('a <<var;name="x";words=2>> b')
    assert [automaton.match(t.split()) for t in ("a b", "a x b", "a x y b", "a x y z b")] == [2, 3, 4, 0]


def test_quality_scores_on_held_out_labels(spark, odd_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect() if r.quality is not None}
    rows = [r for r in quality.quality_scores(spark, odd_dir).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.9


def test_quality_expression_equals_the_model(odd_docs, spark):
    docs = odd_docs.where("doc_id IS NOT NULL")
    labels = spark.createDataFrame([(i, int(i > 7)) for i in range(15)], "doc_id bigint, quality int")
    model = quality.learn_quality(docs, labels)
    rows = quality.with_statistics(docs).select("statistics.*", model.column().alias("score")).toPandas()
    assert np.allclose(model.score(rows[quality.STATISTICS].to_numpy()), rows["score"])


def test_mix_meets_its_targets(spark, no_docs):
    docs = spark.createDataFrame([(i, "w " * (i % 9), None if i % 4 == 3 else f"s{i % 4}") for i in range(4000)], "doc_id bigint, text string, source string")
    rows = mixing.mix_sources(docs).toPandas()
    sums = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert sums["target"].sum() == pytest.approx(sums["size"].sum())
    assert (abs(sums["taken"] - sums["target"]) <= 8).all() and (rows["taken"] <= 3 * rows["size"]).all()
    assert mixing.mix_sources(no_docs).count() == 0


def test_targets_stop_at_the_limit_and_share_the_rest(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000)], "source string, size bigint")
    targets = {r.source: r.target for r in mixing.source_targets(sized).collect()}
    assert targets == {"a": 30.0, "b": 300.0, "c": 780.0}


def test_shards_are_even_and_gapless(spark, no_docs):
    docs = spark.createDataFrame([(i, f"{'x' * 50}{i % 900}") for i in range(2000)], "doc_id bigint, text string")
    rows = sharding.shard_documents(docs, 8).toPandas()
    shards = rows.groupby("shard").agg(size=("size", "sum"), first=("slot", "min"), last=("slot", "max"), rows=("slot", "nunique"))
    assert len(rows) == 2000 and shards["size"].max() - shards["size"].min() < 200
    assert (shards["first"] == 0).all() and (shards["last"] + 1 == shards["rows"]).all()
    assert (rows.groupby("text_crc32")["shard"].nunique() > 1).sum() <= 8
    assert sharding.shard_documents(no_docs).count() == 0


def test_large_groups_stay_in_few_shards(spark):
    rows = [(i, "copy" * 20 if i % 20 == 0 else f"{i:080}") for i in range(8000)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), 40).toPandas()
    assert found[found["doc_id"] % 20 == 0]["shard"].nunique() <= 4
    assert found.groupby("shard")["size"].sum().agg(["min", "max"]).diff().iloc[1] <= 96


def test_archives_match_sql(spark, small_dir, sql):
    assert sorted(map(tuple, warc.archived_pages(spark, small_dir).collect()), key=repr) == sql(warc.ARCHIVED_PAGES_SQL)


def test_archives_return_every_body(spark):
    body = "<p>é</p>" * 300
    pages = [(1, "u", body), (2, None, body), (3, "v", None), (None, "x\r\ny", "short"), (4, "w", "\r\n\r\n")]
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"))).collect()}
    assert (rows[1].record_type, rows[1].refers_to, rows[1].body) == ("revisit", 2, b"")
    assert {i: bytes(rows[i].body).decode() for i in (2, 3, None, 4)} == {2: body, 3: "", None: "short", 4: "\r\n\r\n"}


def test_damaged_bodies_are_noticed():
    record = warc.format_record(1, "u", hashlib.sha1(b"whole").hexdigest(), b"whole", None)
    assert warc.payload_facts(*warc.parse_record(record)) == (5, hashlib.sha1(b"whole").hexdigest())
    with pytest.raises(ValueError, match="damaged"):
        warc.payload_facts(*warc.parse_record(record.replace(b"whole", b"whale")))
