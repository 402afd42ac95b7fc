"""Finding licence statements with template markup compiled into token automata.

A template is the wording of a licence or notice in the markup that licence lists use: text between
`<<beginOptional>>` and `<<endOptional>>` may be missing, and `<<var;name="...";words=N>>` stands for
up to N words of any kind. All other words are mandatory. A template compiles into an automaton
over words; a text holds the licence if some run of its words passes from the first to the last
state, so every mandatory word must be there, in order, with nothing added.

Words are runs of ASCII letters and digits and of all other non-ASCII characters; A to Z count as
lower case. Beside the templates, short phrases that name a licence are looked up as such.

Defined results: null and empty texts have no words, places or labels and score 0; repeated rows
are scanned each on its own; an empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import table
from .words import Words, range_hashes, slices, split_words

# Phrases that name a licence, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """<<beginOptional>>3.<<endOptional>> Neither the name of <<var;name="holder";words=12>> nor the names of
    <<var;name="its";words=6>> contributors may be used to endorse or promote products derived from this software without
    specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by <<var;name="holders";words=12>> "as is" and any express or implied
    warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose
    are disclaimed. In no event shall <<var;name="holders";words=12>> be liable for any direct, indirect, incidental, special,
    exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services; loss of
    use, data, or profits; or business interruption) however caused and on any theory of liability, whether in contract,
    strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, even if
    advised of the possibility of such damage."""

# Whole wordings of licences, and of the notices that point to them, by label.
TEMPLATES = {
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="software";words=6>> and associated documentation files <<beginOptional>>(the "Software")<<endOptional>>,
        to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
        shall be included in all copies or substantial portions of the Software.
        The Software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
        warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall
        <<var;name="holders";words=12>> be liable for any claim, damages or other liability, whether in an action of contract,
        tort or otherwise, arising from, out of or in connection with the Software or the use or other dealings in the
        Software.""",
    "isc-text": """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies.
        The software is provided "as is" and <<var;name="author";words=12>> disclaims all warranties with regard to this
        software including all implied warranties of merchantability and fitness. In no event shall
        <<var;name="author";words=12>> be liable for any special, direct, indirect, or consequential damages or any damages
        whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or other tortious
        action, arising out of or in connection with the use or performance of this software.""",
    "bsd-2-text": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "bsd-3-text": f"{_BSD_CONDITIONS} {_BSD_NAMES} {_BSD_DISCLAIMER}",
    "zlib-text": """This software is provided 'as-is', without any express or implied warranty. In no event will
        <<var;name="authors";words=12>> be held liable for any damages arising from the use of this software.
        Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
        it and redistribute it freely, subject to the following restrictions:
        <<beginOptional>>1.<<endOptional>> The origin of this software must not be misrepresented; you must not claim that you
        wrote the original software. If you use this software in a product, an acknowledgment in the product documentation
        would be appreciated but is not required.
        <<beginOptional>>2.<<endOptional>> Altered source versions must be plainly marked as such, and must not be
        misrepresented as being the original software.
        <<beginOptional>>3.<<endOptional>> This notice may not be removed or altered from any source distribution.""",
    "mit-notice": """Released under the <<beginOptional>>terms of the<<endOptional>> MIT License""",
    "apache-2.0-notice": """Licensed under the Apache License, Version 2.0""",
    "gpl-3.0-notice": """Licensed under the GNU General Public License, <<beginOptional>>either<<endOptional>> version 3""",
    "gpl-notice": """Under the terms of the GNU General Public License as published by the Free Software Foundation""",
    "cc-by-nc-4.0-notice": """Licensed under <<beginOptional>>a Creative Commons<<endOptional>> CC BY-NC 4.0""",
    "cc-by-4.0-notice": """Licensed under a Creative Commons Attribution 4.0 International License""",
}

SCORE_NAMED = 0.5
SCORE_WORDING = 1.0

_CLASSES = np.ones(256, bool)
_CLASSES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)(?:;[^>]*?words=(\d+))?[^>]*>>")
_WORD = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text))


@dataclass
class Automaton:
    """States 0..last; `steps` lead on by one word (None: any word), `jumps` by none."""

    steps: list[dict[str | None, set[int]]] = field(default_factory=lambda: [{}])
    jumps: list[set[int]] = field(default_factory=lambda: [set()])

    def add_word(self, word: str | None) -> None:
        self.steps[-1].setdefault(word, set()).add(len(self.steps))
        self.steps.append({})
        self.jumps.append(set())

    def reach(self, states: set[int]) -> set[int]:
        """The states and all that jumps lead to."""
        found, new = set(states), list(states)
        while new:
            for state in self.jumps[new.pop()] - found:
                found.add(state)
                new.append(state)
        return found

    def next(self, states: set[int], word: str) -> set[int]:
        return self.reach({t for s in states for key in (word, None) for t in self.steps[s].get(key, ())})

    def match(self, words: Iterable[str]) -> int:
        """How many leading words the template takes up, the fewest if several; 0 if it does not match."""
        states = self.reach({0})
        for taken, word in enumerate(words, 1):
            states = self.next(states, word)
            if len(self.steps) - 1 in states:
                return taken
            if not states:
                break
        return 0


def compile_template(template: str) -> Automaton:
    """The automaton of a template; optional regions may be nested."""
    automaton, opened, at = Automaton(), [], 0
    for mark in [*_MARKUP.finditer(template), None]:
        for word in words_of(template[at : mark.start() if mark else None]):
            automaton.add_word(word)
        if mark is None:
            break
        at, here = mark.end(), len(automaton.steps) - 1
        if mark[1] == "beginOptional":
            opened.append(here)
        elif mark[1] == "endOptional":
            automaton.jumps[opened.pop()].add(here)
        else:
            for _ in range(int(mark[2])):
                automaton.add_word(None)
            for state in range(here, len(automaton.steps) - 1):
                automaton.jumps[state].add(len(automaton.steps) - 1)
    return automaton


def _hash(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return range_hashes(data, np.array([0]), np.array([len(data)]))[0]


class LicenseScanner:
    """Templates and phrases ready to be found in batches of words."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES):
        self.phrases = [(words_of(phrase), label) for phrase, label in phrases.items()]
        self.templates = [(compile_template(text), label) for label, text in templates.items()]
        # Where a template can start: its possible first two words.
        self.openings: dict[tuple[str, str], list[int]] = {}
        for i, (automaton, label) in enumerate(self.templates):
            for first in {w for s in automaton.reach({0}) for w in automaton.steps[s]}:
                for second in {w for s in automaton.next(automaton.reach({0}), first or "") for w in automaton.steps[s]}:
                    if first is None or second is None:
                        raise ValueError(f"template {label} must start with two given words")
                    self.openings.setdefault((first, second), []).append(i)

    def places(self, words: Words, rows: np.ndarray, phrase: list[str]) -> np.ndarray:
        """Where the phrase's words stand one after another in one row."""
        found = np.flatnonzero(words.hashes[: len(words.hashes) - len(phrase) + 1] == _hash(phrase[0]))
        for i, word in enumerate(phrase[1:], 1):
            found = found[words.hashes[found + i] == _hash(word)]
        found = found[rows[found] == rows[found + len(phrase) - 1]]
        return np.array([p for p in found if [self.word(words, p + i) for i in range(len(phrase))] == phrase], np.int64)

    @staticmethod
    def word(words: Words, place: int) -> str:
        return words.data[words.starts[place] : words.ends[place]].tobytes().decode()

    def scan(self, words: Words) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, int, str]]]:
        """Phrases as (row, place, label) and wordings as (row, place, length, label)."""
        rows = words.rows
        named = [(int(rows[p]), int(p - words.first[rows[p]]), label) for phrase, label in self.phrases for p in self.places(words, rows, phrase)]
        worded = []
        for opening, templates in self.openings.items():
            for p in self.places(words, rows, list(opening)):
                for i in templates:
                    automaton, label = self.templates[i]
                    taken = automaton.match(self.word(words, q) for q in range(p, words.first[rows[p] + 1]))
                    if taken:
                        worded.append((int(rows[p]), int(p - words.first[rows[p]]), taken, label))
        return named, worded


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Licence statements per document of (`doc_id`, `text`).

    Returns doc_id, n_words, `named` (place, length and label of each phrase) and `worded` (the
    same of each template found), both in order; places count words from 0.
    """
    spans = pa.list_(pa.struct({"place": pa.int64(), "length": pa.int64(), "label": pa.string()}))
    lengths = {label: len(words_of(phrase)) for phrase, label in phrases.items()}

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases, templates)
        for whole in batches:
            for batch in slices(whole):
                words = split_words(batch.column("text"), _CLASSES, _FOLD)
                named, worded = ([[] for _ in range(batch.num_rows)] for _ in range(2))
                found = scanner.scan(words)
                for row, place, label in sorted(found[0]):
                    named[row].append({"place": place, "length": lengths[label], "label": label})
                for row, place, length, label in sorted(found[1]):
                    worded[row].append({"place": place, "length": length, "label": label})
                columns = [batch.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(named, spans), pa.array(worded, spans)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "named", "worded"])

    span = "array<struct<place: bigint, length: bigint, label: string>>"
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(scan, f"doc_id bigint, n_words bigint, named {span}, worded {span}")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in all whole texts of `documents`; `score` is 1 for a licence's wording,
    one half for its name alone."""
    labels = F.array_distinct("named.label")
    every = F.array_distinct(F.concat("named.label", "worded.label"))
    score = F.when(F.size("worded") > 0, SCORE_WORDING).when(F.size("named") > 0, SCORE_NAMED).otherwise(0.0)
    return scan_licenses(table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("named").cast("bigint").alias("n_base"),
        F.array_min("named.place").alias("first_word"),
        F.array_max("named.place").alias("last_word"),
        F.array_join(F.array_sort(labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        score.alias("score"),
    )


# The phrase columns of license_report.
NAMED_LICENSES_SQL = r"""
WITH w AS (SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
s AS (SELECT doc_id, len(words) AS n_words, list_concat(
        [{'p': i - 1, 'l': 'mit'} FOR i IN range(1, len(words)) IF words[i] = 'mit' AND words[i + 1] = 'license'],
        [{'p': i - 1, 'l': 'apache'} FOR i IN range(1, len(words)) IF words[i] = 'apache' AND words[i + 1] = 'license'],
        [{'p': i - 1, 'l': 'gpl'} FOR i IN range(1, len(words) - 1) IF words[i] = 'general' AND words[i + 1] = 'public' AND words[i + 2] = 'license']) AS found FROM w)
SELECT doc_id, n_words, len(found) AS n_base, list_min([f.p FOR f IN found]) AS first_word, list_max([f.p FOR f IN found]) AS last_word,
       array_to_string(list_sort(list_distinct([f.l FOR f IN found])), ',') AS base_labels
FROM s
"""
