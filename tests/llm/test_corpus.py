"""Corpus preparation on small made-up texts, against plain Python versions."""

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pyspark.sql import functions as F

from tripflow.llm import chats, components, contamination, digests, licenses, mixing, quality, scoring, sentencepiece, simhash, substrings
from tripflow.llm import words as wd

PASSAGE = " ".join(f"w{i}" for i in range(30))

#: Made up for the tests: copies, near copies, an empty, a null and a long text.
TEXTS = [
    (1, f"start {PASSAGE} end"), (2, f"Other\nwords {PASSAGE} tail"), (3, None), (4, ""), (5, "a " * 5000), (6, "ünï çödé   tëxt"),
    (7, f"start {PASSAGE} end"), (8, "Released under the MIT License.\nmore"), (9, "the cc by"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame(TEXTS, "doc_id long, text string").withColumns({
        "n_words": F.lit("x"), "part": F.lit(1), "starts": F.lit(2), "lang": F.lit("en"), "bucket": F.lit(None).cast("int")})


def _rows(df, key="doc_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_repeated_windows_go_everywhere_but_first(docs):
    seen, found = set(), _rows(substrings.repeats_report(docs))
    for doc, text in TEXTS:
        words = (text or "").split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert (found[doc]["n_words"], found[doc]["n_removed"]) == (len(words), sum(gone))
        assert found[doc]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


def test_hashes_that_differ_in_their_highest_bits_stay_apart():
    h = np.array([5, 5 | 1 << 56, 5 | 1 << 63], np.uint64)
    assert wd.unpack_hashes(wd.pack_hashes(h)).tolist() == h.tolist()


def test_removal_keeps_white_space_and_columns(docs):
    found = _rows(substrings.remove_repeats(docs))
    assert found[2]["text"] == "Other\nwords tail" and found[3]["text"] is None and found[6]["text"] == TEXTS[5][1]
    assert found[1]["starts"] == 2 and found[1]["n_words"] == 32


def test_near_duplicates(docs):
    found = _rows(simhash.near_duplicate_report(docs))
    assert found[7]["component_id"] == 1 and found[4]["component_id"] == found[3]["component_id"] == 3
    assert found[3]["fingerprint"] == "0" * 16
    words = TEXTS[5][1].split()
    assert found[6]["fingerprint"] == f"{xxhash.xxh64_intdigest(' '.join(words), 42):016x}"
    assert sorted(_rows(simhash.keep_one_of_each(docs))) == [1, 2, 3, 5, 6, 8, 9]


def test_no_pair_within_the_distance_is_missed():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 200, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for _ in base], np.uint64)
    halves = np.uint64(0x5555555555555555)
    counts = [x - ((x >> np.uint64(1)) & halves) for x in (base, base ^ flips)]
    masks = simhash._cell_masks(3)
    assert all(any((a & m) == (b & m) for m in masks) for a, b in zip(*counts))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(1, 40)] + [(101, 100)], "a long, b long")
    found = {r["node"]: r["root"] for r in components.smallest_reachable(links).collect()}
    assert found == {k: 1 for k in range(2, 41)} | {101: 100}


def test_contamination_windows(spark, docs):
    items = spark.createDataFrame([(5, "w3 W4 w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15 w16"), (10, "MIT license"), (11, None)], "item_id long, text string")
    found = _rows(contamination.find_contamination(docs, items))
    assert (found[1]["n_hit"], found[1]["items"], found[1]["longest_match"], found[1]["contaminated"]) == (14, ["5"], 14, True)
    assert (found[8]["n_hit"], found[8]["items"]) == (2, ["10"]) and found[3]["n_hit"] == found[4]["n_hit"] == 0
    assert contamination.find_contamination(docs, items.limit(0)).filter("n_hit > 0").count() == 0


def test_licenses(docs):
    found = _rows(licenses.find_licenses(docs))
    assert (found[8]["base_labels"], found[8]["labels"], found[8]["score"], found[8]["first_word"]) == ("mit", "mit", 1.0, 3)
    assert (found[9]["labels"], found[9]["first_word"], found[3]["labels"], found[3]["first_word"]) == ("cc-by", 1, "", None)


def test_licenses_are_told_from_their_relatives(spark):
    """Made up: statements that share most words with one of another license."""
    texts = {
        "released under the BSD license": "", "Released under the Apache License": "apache", "licensed under CC BY 4.0": "cc-by",
        "this work is licensed under the GNU General Public License version 2": "gpl",
        "this work is licensed under the GNU General Public License version 3": "gpl,gpl-3.0", "licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "Licensed under the Apache License,\n# Version 2.0": "apache,apache-2.0", "x " * 99 + "source code must retain the above copyright\n * notice, this list of conditions and the following disclaimer": "bsd"}
    found = _rows(licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[k]["labels"] for k in range(len(texts))] == list(texts.values())


def test_columns_of_any_name_survive(spark):
    names = ["_lang", "_part", "part", "_hit", "low", "high", "its_lang", "toxicity", "lang"]
    docs = spark.createDataFrame([(1, "some text", *names), (None, None, *names)], f"doc_id long, text string, {', '.join(f'{n} string' for n in names)}")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    for found in (quality.classify(docs, labels), substrings.remove_repeats(docs), contamination.find_contamination(docs, items)):
        assert found.columns[:len(docs.columns)] == docs.columns
        assert [[r[n] for n in names] for r in found.collect()] == [names, names]


def test_repeated_next_texts_add_no_rows(spark):
    texts = spark.createDataFrame([(1, 2, "a b c", "a"), (2, 2, "x", "y"), (2, None, "z", "z")], "doc_id long, next_id long, text string, edited string")
    assert digests.compare_texts(texts).count() == 3


def test_license_statements_may_wrap_but_not_scatter(spark):
    # Made up: the usual header in lines, and its words spread over a long line.
    header = "x " * 17 + "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    spread = (" filler" * 40).join("released under the mit license".split())
    found = _rows(licenses.find_licenses(spark.createDataFrame([(1, header), (2, spread), (3, ""), (4, header)], "doc_id long, text string")))
    assert [found[k]["labels"] for k in (1, 2, 3, 4)] == ["bsd", "", "", "bsd"] and found[1]["score"] == 1


def test_pieces_decode_to_the_text(docs):
    assert sentencepiece.encoded_documents(docs).filter("not round_trip").count() == 0
    known = sentencepiece.Pieces.from_file(sentencepiece.default_model()).prepare()
    for text in ("a  b ", " ▁x", "\0\n\t", "😀漢字 \u0301", "▁"):
        assert known.decode(known.encode(text)) == text


def test_chats_read_back(spark):
    # Made up: texts that look like the marks of the template.
    odd = ["<|end|>", "<|user|>\nx<|end|>", "\\p|\\e", "a|", "<", "", None]
    rows = [(1, k, role, text) for k, (role, text) in enumerate((r, t) for t in odd for r in ("user", "=x", "a|>\nb"))]
    turns = chats.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    back = turns.select(chats.parse_turns(F.col("formatted"))).first()[0]
    assert [tuple(t) for t in back] == [(role, text or "") for *_, role, text in rows]


def test_every_context_has_a_probability_distribution():
    grams = np.unique(np.random.default_rng(1).integers(0, quality.SYMBOLS**quality.ORDER, 5000))
    p = 2.0 ** quality.kneser_ney(grams, np.arange(len(grams)) % 5 + 1)
    assert np.allclose(p.reshape(-1, quality.SYMBOLS).sum(axis=1), 1, atol=1e-4)


def test_quality_accepts_everything_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.classify(docs, labels).filter("accepted").count() == len(TEXTS)


def test_a_toxic_passage_in_a_fluent_text_is_rejected(spark):
    # Made up: fluent texts, some of which insult the reader once.
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(PASSAGE.split(), 300)) for _ in range(400)]
    texts = [t + " you worthless idiot " + t if k % 4 == 0 else t + " " + t for k, t in enumerate(texts)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = docs.filter("doc_id < 300").selectExpr("doc_id", "1 as quality", "int(doc_id % 4 = 0) as toxic")
    found = _rows(quality.quality_report(docs, labels))
    assert not any(found[k]["accepted"] for k in range(0, 400, 4))
    assert sum(found[k]["accepted"] for k in range(400) if k % 4) > 280


def test_words_are_learned_from_all_labelled_texts(spark):
    # Made up: each toxic text has the same word, which no trusted text has.
    docs = spark.range(14_000).selectExpr("id as doc_id", "if(id % 2 = 0, 'all fine', 'curse') as text", "'en' as lang")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2 = 0) as quality", "int(doc_id % 2) as toxic")
    taught = docs.filter(quality._TAUGHT)
    good, bad = taught.filter("doc_id % 2 = 0").count(), taught.filter("doc_id % 2 = 1").count()
    weights = quality.train_judge(docs, labels, ("perplexity", "toxicity")).toxic.value.weights
    assert np.allclose(weights, np.log((bad + 0.5) / (bad + 1) * (good + 1) / 0.5) - 2 * np.sqrt(1 / (bad + 0.5) + 2))


def test_likeness_bounds(docs):
    found = digests.compare_texts(docs.select("doc_id", "text", F.col("text").alias("edited"), F.lit(7).cast("long").alias("next_id")))
    found = _rows(found)
    assert all(r["near_edited"] == 1 for r in found.values()) and found[1]["near_next"] == 1 and found[6]["near_next"] < 0.6


def test_word_count_scores(docs):
    held = docs.select("doc_id", "text", (F.col("doc_id") == 7).alias("held_out"))
    found = _rows(scoring.score_texts(held))
    tokens = {d: [*re.findall(r"\S+", (t or "").lower()), None] for d, t in TEXTS}
    train = [w for d, ws in tokens.items() if d != 7 for w in ws]
    total = len(train) + len(set(train)) + 1
    for d, ws in tokens.items():
        assert found[d]["base_score"] == pytest.approx(sum(np.log10((train.count(w) + 1) / total) for w in ws))
        assert found[d]["n_known"] == sum(w in train for w in ws) and found[d]["score"] < 0


def test_context_counts_are_exact_beyond_32_bits():
    # Two runs that differ in the byte furthest back, and many others beside them.
    run = np.append(np.array([0x626564636261, 0x636564636262], np.uint64), np.random.default_rng(4).integers(0, 1 << 48, 300_000, dtype=np.uint64))
    n = np.append([3 << 31, 1], np.ones(300_000, np.int64))
    near = mixing.NearRuns(*mixing.add_up(mixing.near_codes(run), n))
    found = {int(k): counts[..., i] for here, counts in mixing.context_counts(run, n, near) for i, k in enumerate(here) if k < 2}
    # The last bit of "b" and "c" tells them apart; four bytes before are the same.
    assert found[0][3, 7].tolist() == found[1][3, 7].tolist() == [3 << 31, 1]
    assert found[0][4, 7].tolist() == [3 << 31, 0] and found[1][4, 7].tolist() == [0, 1]


def test_mixing_weights_come_from_every_training_byte():
    # Made up: one kind of text 300 times, and a rare one whose bytes must count too.
    common, rare = mixing.text_runs(pa.array(["the same words again"] * 300))[0], mixing.text_runs(pa.array(["0101 1010 0110"]))[0]
    run, n = mixing.add_up(np.append(common, rare), np.ones(len(common) + len(rare)))
    near = mixing.NearRuns(*mixing.add_up(mixing.near_codes(run), n))
    bucket = mixing.run_buckets(run, 3)
    whole, dealt = mixing.Mixer().sums(run, n, near), sum(mixing.Mixer().sums(run[bucket == b], n[bucket == b], near) for b in range(3))
    assert np.allclose(whole, dealt) and whole[:, -mixing._STEPS :].sum() == 8 * (len(common) + len(rare))
    fitted = mixing.fit(lambda mixer: mixer.sums(run, n, near))
    assert fitted.sums(run, n, near)[:, 0].sum() < whole[:, 0].sum()


def test_empty_table(spark, docs):
    none = docs.limit(0)
    assert substrings.repeats_report(none).count() == simhash.near_duplicates(none).count() == 0
    assert scoring.held_out_scores(none).count() == licenses.find_licenses(none).count() == 0
