"""Token alignment, spelling variants and the rule ledger against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from songhouse.llm import rule_ledger, spelling
from songhouse.llm.bpe import TOKENIZER_FILE, tokenizer_source


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_variants(words, ratio):
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        most = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = most if most is not None and words[most] >= ratio * words[word] else None
    out = []
    for word, n in words.items():
        root = word
        while form[root] is not None:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return sorted(out)


@pytest.mark.parametrize("ratio", [10, 2])
def test_variants_match_brute_force(spark, ratio):
    rng = random.Random(9)
    # Few letters, so that words have many neighbours and runs of equal letters.
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): 4 ** rng.randint(0, 6) for _ in range(400)}
    words |= {"": 5, "a" * 300: 7, "a" * 299: 99, "\U0001f600b": 3}
    rows = [*words.items(), (None, 4), ("unknown", None)]
    frame = spark.createDataFrame(rows, "word string, n bigint").withColumn("at", F.lit("clash")).repartition(5)
    assert sorted(map(tuple, spelling.spelling_variants(frame, ratio).collect())) == brute_variants(words, ratio)


def test_counts_of_repeated_words_are_added(spark):
    frame = spark.createDataFrame([("abcdefg", 6), ("abcdefg", 6), ("abcdef", 1)], "word string, n int")
    assert {r.word: r.root for r in spelling.spelling_variants(frame).collect()} == {"abcdefg": "abcdefg", "abcdef": "abcdefg"}
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_noisy_words_match_brute_force(spark, no_docs):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["Greeting", "greeting", "ÉCOLIERS", "straße", "naïveté-x", "shipping9", "ĀBCDEFGH"]) for _ in range(60)) for _ in range(80)]
    counts = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text):
            run = re.sub("[A-Z]", lambda c: c[0].lower(), run)
            mark = zlib.crc32(f"{doc_id}:{run}".encode())
            at = mark % len(run)
            counts[run[:at] + run[at + 1 :] if mark % 31 == 0 else run] += 1
    expected = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id bigint, text string")
    assert len(expected) > 6 and {r.word: r.n for r in spelling.noisy_words(docs).collect()} == expected
    assert spelling.noisy_words(no_docs).count() == 0


def brute_measurements(text):
    words = [w.decode() for w in (text or "").encode().split()]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    letters = sum(bool(re.search("[A-Za-z]|[^\x00-\x7f]", w)) for w in words)
    marked = sum(line.encode().split()[0][:1] in b"-*|>" for line in lines)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), len(lines), letters, marked)


def test_measurements_match_brute_force(spark, odd_documents, no_docs):
    texts = [row[1] for row in odd_documents]
    texts += ["\n", "\n\na b\n\n a b\na b", "a b\n", "- x\n* y # 1\n- x\n\x0b\nz\r\nz\r", "a b c a b c", "a b c\nb c a b c", "é ü\x1cx $$ 12 |", "x\n" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("failures", F.lit("clash")).repartition(3)
    ledger = {row.doc_id: tuple(row)[1:-1] for row in rule_ledger.make_ledger(docs).collect()}
    assert ledger == {i: brute_measurements(text) for i, text in enumerate(texts)}
    assert rule_ledger.make_ledger(no_docs).count() == 0


def test_failure_bits_and_ablations(spark, odd_docs, no_docs):
    ledger = rule_ledger.make_ledger(odd_docs)
    rows = ledger.collect()
    for place, rule in enumerate(rule_ledger.RULES):
        failing = {r.doc_id for r in ledger.where(rule.fails).collect()}
        assert {r.doc_id for r in rows if r.failures >> place & 1} == failing
    policy = rule_ledger.Policy("test", ("few_words", "repeated_windows"), ("some_repetition", "long_words"), 1)

    places = {rule.name: place for place, rule in enumerate(rule_ledger.RULES)}

    def kept(without=None):
        def failed(row, names):
            return sum(row.failures >> places[name] & 1 for name in names if name != without)

        return sum(not failed(row, policy.reject) and failed(row, policy.doubt) <= 1 for row in rows)

    effects = {r.rule: r for r in rule_ledger.ablate(ledger, policy).collect()}
    assert set(effects) == {None, *policy.reject, *policy.doubt}
    assert all(row.kept == kept(name) and row.rejected == row.kept - kept() for name, row in effects.items())
    assert 0 < effects[None].kept < effects["few_words"].kept
    assert [tuple(r)[1:] for r in rule_ledger.ablate(rule_ledger.make_ledger(no_docs)).collect()][0] == (0, 0, 0, 0)


def test_good_texts_are_kept(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").where("quality = 1")
    verdicts = rule_ledger.ledger_verdicts(spark, small_dir).join(labels, "doc_id").where("NOT base_failed")
    assert verdicts.where("kept").count() >= 0.95 * verdicts.count() > 0
