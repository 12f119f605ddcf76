"""Spelling variants, phrases and text quality, on small made-up tables."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from forkcast.llm import collocations, quality, spelling

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(word: str) -> set[str]:
    letters = "abcdeé"
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


@pytest.mark.parametrize("most, seed", [(0, 1), (300, 2)])
def test_near_words_equal_brute_force(spark, most, seed):
    r = random.Random(seed)
    words = {"".join(r.choices("abcdeé", [9, 5, 3, 2, 1, 1], k=r.randint(2, 9))) for _ in range(1200)}
    words |= {"a" * 60, "a" * 61, "b" + "a" * 60, "ab" * 30}
    table = spark.createDataFrame([(w, len(w)) for w in sorted(words)], "word string, n long")
    got = [tuple(sorted((x["a"], x["b"]))) for x in spelling.near_words(table, sample=most).collect()]
    expected = {tuple(sorted((w, v))) for w in words for v in one_edit(w) & words}
    assert len(got) == len(set(got)) and set(got) == expected


def test_rare_spellings_lead_to_the_common_one(spark):
    counts = {"restaurant": 200, "restaurent": 30, "restaurxnt": 40, "restauret": 5, "kitchen": 5, "kitchin": 5,
              "waiter": 4, "wayter": 90, "tablé": 50, "menu": 80}
    rows = [(w.upper() if i % 2 and w.isascii() else w, None) for w, n in counts.items() for i in range(n)]
    docs = spark.createDataFrame([(" - ".join(w for w, _ in rows[i::7]), i) for i in range(7)] + [(None, 8), ("", 9)],
                                 "text string, word int")
    found = spelling.group_variants(spelling.document_words(docs))
    got = {r["word"]: tuple(r)[1:] for r in found.collect()}
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert got == {
        "restaurant": (None, "restaurant", 200, 2, None), "restaurent": ("restaurant", "restaurant", 30, 3, 200),
        "restaurxnt": ("restaurant", "restaurant", 40, 2, 200), "restauret": ("restaurent", "restaurant", 5, 1, 30),
        "kitchen": (None, "kitchen", 5, 1, None), "kitchin": (None, "kitchin", 5, 1, None),
        "wayter": (None, "wayter", 90, 0, None)}
    assert spelling.group_variants(spelling.document_words(docs.where("false"))).count() == 0


def phrases_by_counting(rows, longest, least, top, part_of):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(SMALL)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if a >= least and len(p) > 1}
        found = []
        for phrase, a in frequent.items():
            n = len(phrase)
            inside = any(100 * b >= part_of * a for longer, b in frequent.items() if len(longer) > n
                         and any(longer[i:i + n] == phrase for i in range(len(longer) - n + 1)))
            if not inside:
                score, cut = min((2000000 * a // (seen[phrase[:k]] + seen[phrase[k:]]), k) for k in range(1, n))
                found.append((-score, -a, " ".join(phrase), seen[phrase[:cut]], seen[phrase[cut:]]))
        out += [(lang, i + 1, p, -a, left, right, sizes[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("longest, top", [(4, 2000), (2, 20), (5, 2000)])
def test_phrases_equal_plain_counts(spark, longest, top):
    r = random.Random(longest)
    vocabulary = ["The", "of", "wine", "list", "bar", "é", "New", "York", " ", "a|b"]
    rows = [("".join(r.choice(vocabulary) + r.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","])
                     for _ in range(r.randint(0, 60))), r.choice(["en", "fr", None])) for _ in range(150)]
    rows += [("fish and chips and peas " * 40, "en")] * 3 + [(None, "en"), ("", None), ("word", "de")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, prefix string, n int")
    got = collocations.find_phrases(docs.repartition(5), longest=longest, least=6, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == phrases_by_counting(rows, longest, 6, top, 80)
    assert collocations.find_phrases(docs.where("false")).count() == 0


def test_long_texts_are_read_in_slices(spark, monkeypatch):
    """Slices end at a break, so no phrase is cut or joined."""
    monkeypatch.setattr(collocations, "_SLICE_BYTES", 50)
    import pyarrow as pa
    text = "one two three. four five " * 30 + "\nsix"
    batch = pa.RecordBatch.from_arrays([pa.array([text, None, "one two"]), pa.array(["x", "x", "y"])], names=["text", "grp"])
    runs = list(collocations._runs(batch, 3))
    assert len(runs) > 10
    pairs = Counter(r.raw[r.start[i]:r.end[i + 1]] for r in runs for i in np.flatnonzero(r.whole[1]))
    assert pairs == {b"one two": 31, b"two three": 30, b"four five": 30, b"five one": 29}


def made_up_texts(n: int):
    """Plain sentences, and the same kind of words in a poor state."""
    r = random.Random(n)
    for i in range(n):
        words = ["".join(r.choices(["ba", "do", "ri", "mu", "sel"], k=r.randint(1, 4))) for _ in range(r.randint(5, 80))]
        kind = i % 6
        if kind == 0:
            yield " ".join(w + r.choice(["###", "$$$"]) for w in words), 0
        elif kind == 1:
            yield " ".join([words[0]] * len(words)), 0
        else:
            yield " ".join(words).capitalize() + ".", 1


def test_quality_of_held_out_texts(spark):
    texts = list(made_up_texts(900))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, (t, _) in enumerate(texts)] + [(None, "text", "x", "y"), (900, None, "x", "y")],
                                 "doc_id long, text string, score string, _result string")
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(texts)] + [(None, 0), (3, None), (5, 1), (900, 1)],
                                   "doc_id long, quality int")
    model = quality.fit_quality_model(docs.where("doc_id < 600"), labels.where("doc_id < 600"), most=150)
    assert len(model.vectors) < 400
    scored = quality.score_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "_result", "score", "predicted"]
    got = scored.where("doc_id >= 600 and doc_id < 900").collect()
    assert np.mean([r["predicted"] == texts[r["doc_id"]][1] for r in got]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in scored.collect())
    assert quality.score_quality(docs.where("false"), model).count() == 0


def test_quality_votes_are_exact_cosines():
    texts = [t for t, _ in made_up_texts(80)]
    good = np.array([q for _, q in made_up_texts(80)])
    model = quality.train_quality_model(quality.text_features(texts), good, np.ones(80), neighbours=3)
    asked = [t for t, _ in made_up_texts(33)] + [""]
    latent = quality.text_features(asked) @ model.projection
    for score, vector in zip(quality.score_texts(model, asked), latent, strict=True):
        cosine = [float(vector @ v) / max(np.linalg.norm(vector), 1e-9) for v in model.vectors]
        best = np.argsort(cosine)[::-1][:3]
        weight = np.maximum([cosine[i] for i in best], 1e-6) ** 8
        assert score == pytest.approx((weight * good[best]).sum() / weight.sum(), abs=1e-3)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = quality.fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["score"] for r in quality.score_quality(docs, model).collect()] == [0.5]


def test_windows_hold_whole_texts(monkeypatch):
    monkeypatch.setattr(quality, "_WINDOW", 7)
    texts = ["abc", "", "x" * 30, "de", "fghij"]
    read = [""] * 5
    for at, parts in quality._windows(texts):
        for i, part in zip(at, parts, strict=True):
            read[i] += part
    assert read == texts


def test_jobs_on_stored_documents(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    scored = quality.document_quality(spark, odd)
    labels = spark.read.parquet(os.path.join(odd, "labels.parquet")).where("quality is not null")
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"] and right > 0.95
    documents = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    assert scored.count() == documents.count()
    found = collocations.document_phrases(spark, odd)
    rows = [(r["text"], r["lang"]) for r in documents.collect()]
    assert sorted(map(tuple, found.collect())) == phrases_by_counting(rows, 4, 30, 2000, 80)
