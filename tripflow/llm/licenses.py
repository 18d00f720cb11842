"""License statements in documents, found by an exact set-similarity join.

Passages are joined with license templates, across line breaks: a passage of twice
a template's length matches if it contains at least ``threshold`` of the template's
different words, and those among them that tell a license from its relatives.
Passages are looked for in overlapping blocks, so that each lies
whole in one.  Words are ordered by their frequency in the whole corpus, rarest
first.  A block with a match must hold one of a template's rarest words (prefix
filter), have enough different words at all (length filter), and still have enough
behind the first one they share (positional filter); only in what passes all three
are the passages counted.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import words as wd

THRESHOLD = 0.8

#: Phrases that name a license wherever their words stand consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: License statements and passages of license texts, with their labels.
TEMPLATES = {
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software": "mit",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache-2.0",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
}

#: Words that tell one license from its relatives: a passage must hold all that its template has.
TELLING = frozenset("2 3 4 apache attribution cc creative gnu mit mozilla nc".split())


def _most_within(place: np.ndarray, word: np.ndarray, wanted: np.ndarray, telling: set[int], span: int) -> int:
    """The most different wanted words in any ``span`` consecutive places that hold all telling ones."""
    here = np.isin(word, wanted)
    place, word = place[here].tolist(), word[here].tolist()
    held, most, first = Counter(), 0, 0
    for at, w in zip(place, word):
        held[w] += 1
        while place[first] <= at - span:
            held[word[first]] -= 1
            if not held[word[first]]:
                del held[word[first]]
            first += 1
        if len(held) > most and telling <= held.keys():
            most = len(held)
    return most


class Templates:
    """Templates as sets of word numbers, counted from the corpus's rarest word."""

    def __init__(self, docs: DataFrame, templates: dict[str, str], threshold: float):
        sets = [wd.hash_words(sorted(set(t.split()))) for t in templates]
        wanted = np.unique(np.concatenate(sets))
        # As many rows as the templates have different words.
        counts = docs.select("text").mapInArrow(wd.count_words(wanted, wd.ALPHANUMERIC), "word long, n long").filter("word >= 0").groupBy("word").agg(F.sum("n").alias("n")).collect()
        seen = np.zeros(len(wanted), np.int64)
        for row in counts:
            seen[row["word"]] = row["n"]
        rarest_first = np.lexsort((wanted, seen))
        self.codes, self.rank = wanted, np.argsort(rarest_first)
        self.labels = list(templates.values())
        self.lengths = [len(t.split()) for t in templates]
        self.sets = [np.sort(self.rank[np.searchsorted(wanted, s)]) for s in sets]
        self.telling = [set(self.rank[np.searchsorted(wanted, wd.hash_words(sorted(TELLING & set(t.split()))))].tolist()) for t in templates]
        self.needed = [math.ceil(threshold * len(s) - 1e-9) for s in sets]

    def matches(self, words: wd.Words, codes: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Each template's label, the texts with passages that match it and the passages' containment."""
        at = np.searchsorted(self.codes, codes).clip(max=len(self.codes) - 1)
        known = np.flatnonzero(self.codes[at] == codes)
        rank, row = self.rank[at[known]], words.rows[known]
        place = known - words.first[row]
        blocks = {}
        for span in {2 * n for n in self.lengths}:
            # Stretches of a passage's length, numbered through all texts; a block is two of them.
            starts = np.cumsum(np.append(0, words.counts // span + 2))
            stretch = starts[row] + place // span + 1
            blocks[span] = starts, stretch, self._words_of_blocks(np.concatenate([stretch, stretch - 1]), np.tile(rank, 2), starts[-1])
        for label, length, same, telling, needed in zip(self.labels, self.lengths, self.sets, self.telling, self.needed):
            starts, stretch, found = blocks[2 * length]
            block = self._matching(*found, same, needed)
            first, stop = np.searchsorted(stretch, block), np.searchsorted(stretch, block + 1, "right")
            most = np.array([_most_within(known[a:b], rank[a:b], same, telling, 2 * length) for a, b in zip(first, stop)], np.int64)
            whole = most >= needed
            yield label, np.searchsorted(starts, block[whole], "right") - 1, most[whole] / len(same)

    def _words_of_blocks(self, block: np.ndarray, rank: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Each block's different template words, rarest first."""
        return *np.divmod(np.unique(block * len(self.codes) + rank), len(self.codes)), n_blocks

    @staticmethod
    def _matching(block: np.ndarray, word: np.ndarray, n_blocks: int, words: np.ndarray, needed: int) -> np.ndarray:
        """Blocks with enough of a template's words."""
        size = np.bincount(block, minlength=n_blocks)
        place = np.arange(len(block)) - np.searchsorted(block, block)
        prefix = words[: len(words) - needed + 1]
        first = np.flatnonzero(np.isin(word, prefix))
        first = first[np.unique(block[first], return_index=True)[1]]
        left = np.minimum(len(words) - np.searchsorted(words, word[first]), size[block[first]] - place[first])
        open_ = np.zeros(n_blocks, bool)
        open_[block[first][(left >= needed) & (size[block[first]] >= needed)]] = True
        here = open_[block] & np.isin(word, words)
        shared = np.bincount(block[here], minlength=n_blocks)
        return np.flatnonzero(shared >= needed)


def _phrase_starts(words: wd.Words, codes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    at = wd.window_starts(words, len(phrase))
    for k, code in enumerate(phrase):
        at = at[codes[at + k] == code]
    return at


def find_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, threshold: float = THRESHOLD
) -> DataFrame:
    """License labels of each document, from phrases and from similar passages.

    Returns ``doc_id``; ``n_words``; ``n_base``, the places where a phrase
    stands, with the positions ``first_word`` and ``last_word`` of the first and
    last of them (null if none); ``base_labels`` of the phrases; ``labels``,
    which adds those of matching templates; and ``score``, the largest part of a
    matching template that one passage holds, or 0.  Words are runs of letters and
    digits, A-Z in lower case; labels are sorted and joined by commas.  A null
    text has no words.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    known = Templates(docs, templates, threshold)
    named = [(wd.hash_words(p.split()), label) for p, label in phrases.items()]
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wd.pieces(batches):
            words = wd.Words(batch["text"], wd.ALPHANUMERIC, lower=True)
            codes, row, n = words.hashes(), words.rows, batch.num_rows
            base, more, score = [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
            places = [np.zeros(0, np.int64)]
            for phrase, label in named:
                places.append(_phrase_starts(words, codes, phrase))
                for r in np.unique(row[places[-1]]):
                    base[r].add(label)
            at = np.sort(np.concatenate(places))
            n_base = np.bincount(row[at], minlength=n)
            stops = np.cumsum(n_base)
            some = n_base > 0
            first, last = np.zeros(n, np.int64), np.zeros(n, np.int64)
            first[some], last[some] = at[(stops - n_base)[some]], at[stops[some] - 1]
            for label, rows, part in known.matches(words, codes):
                np.maximum.at(score, rows, part)
                for r in np.unique(rows):
                    more[r].add(label)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_words": pa.array(words.counts),
                "n_base": pa.array(n_base),
                "first_word": pa.array(first - words.first[:-1], mask=~some),
                "last_word": pa.array(last - words.first[:-1], mask=~some),
                "base_labels": pa.array([",".join(sorted(b)) for b in base], pa.string()),
                "labels": pa.array([",".join(sorted(b | m)) for b, m in zip(base, more)], pa.string()),
                "score": pa.array(score),
            })

    return docs.mapInArrow(
        labels, f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
