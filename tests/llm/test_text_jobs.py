"""Text operators on small made-up documents."""

import json
import math
import os
import random
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forkcast.llm import language, main_text, mixture, near_duplicates, pieces, token_counts, toxicity
from forkcast.llm.layouts import labelled_page

SYLLABLES = {"aa": ["ba", "do", "ri", "mu"], "bb": ["sch", "ung", "ker", "eit"]}


def prose(lang: str, words: int, seed: int) -> str:
    r = random.Random(f"{lang}{seed}")
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(2, 4))) for _ in range(words))


def table(spark, rows, kind="doc_id long, text string, lang string, source string, n_chars long"):
    return spark.createDataFrame(rows, kind)


@pytest.fixture(scope="module")
def languages():
    texts = [(prose(x, 40, i), x) for x in SYLLABLES for i in range(60)]
    return language.train_language_model([t for t, _ in texts], [x for _, x in texts])


def test_languages_of_whole_and_mixed_texts(spark, languages):
    mixed = prose("aa", 60, 900) + " " + prose("bb", 20, 901)
    rows = [(1, prose("aa", 30, 902), None, None, 0), (2, mixed, None, None, 0), (3, None, None, None, 0),
            (4, "", None, None, 0), (5, "12 34 !", None, None, 0), (6, prose("bb", 30000, 903), None, None, 0)]
    docs = table(spark, rows).withColumn("score", F.lit("old"))
    got = {r["doc_id"]: r for r in language.identify_languages(docs, languages).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 7)] == ["aa", "aa", "und", "und", "und", "bb"]
    assert got[3]["score"] == 0 and got[3]["lang_spans"] == []
    assert got[1]["score"] > 0.9 and 0.6 < got[2]["score"] < 0.9
    first, last = got[2]["lang_spans"][0], got[2]["lang_spans"][-1]
    assert (first["lang"], last["lang"]) == ("aa", "bb") and sum(s["n_words"] for s in got[2]["lang_spans"]) == 80


def test_language_model_without_rows(spark):
    model = language.fit_language_model(table(spark, []))
    got = language.identify_languages(table(spark, [(1, "word", None, None, 0)]), model).collect()
    assert [(r["lang_pred"], r["score"]) for r in got] == [("und", 0.0)]


def test_chain_posteriors_equal_enumeration():
    """Forward-backward in blocks against the plain sum over all label paths."""
    import itertools

    import numpy as np

    r = np.random.default_rng(3)
    emission, move, begins = r.random((7, 2)) + 0.1, r.random((2, 2)) + 0.1, np.array([1, 0, 0, 1, 0, 0, 0], bool)
    want = np.zeros((7, 2))
    for path in itertools.product(range(2), repeat=7):
        w = math.prod(emission[i, x] * (1 if begins[i] else move[path[i - 1], x]) for i, x in enumerate(path))
        want[range(7), path] += w
    got = language._marginals(emission, move, begins)[0]
    assert np.allclose(got, want / want.sum(1, keepdims=True))


def test_toxicity_learns_from_positives_and_unlabelled(spark):
    # The insult "grubnok" is made up for the test.
    def text(i, toxic):
        words = prose("aa", 40, i).split()
        return " ".join(words[:10] + ["grubnok"] * (3 * toxic) + words[10:])

    toxic, mixed = [text(i, 1) for i in range(60)], [text(i, i % 10 == 0) for i in range(100, 500)]
    model = toxicity.train_toxicity_model(toxic, mixed, prior=0.1)
    rows = [(i, text(1000 + i, i % 2), None, None, 0) for i in range(100)] + [(200, None, None, None, 0), (201, "", None, None, 0)]
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(table(spark, rows), model).collect()}
    assert sum(got[i]["predicted"] == i % 2 for i in range(100)) >= 97
    assert got[200]["predicted"] == 0 and got[200]["score"] == got[201]["score"]


def test_toxicity_without_labels(spark):
    docs = table(spark, [(1, "a b", None, None, 0)])
    model = toxicity.fit_from_labels(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).first()["predicted"] == 0


def test_near_duplicates_equal_brute_force(spark):
    r = random.Random(5)
    base = [prose("aa", 120, i).split() for i in range(12)]
    texts = []
    for words in base:
        for _ in range(5):
            copy = list(words)
            for _ in range(r.randint(0, 6)):
                copy[r.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += ["short text", "Short, text!", "", None, texts[0], prose("bb", 20000, 1)]
    rows = [(i, t, None, None, 0) for i, t in enumerate(texts)]
    got = {x["doc_id"]: x["component"] for x in near_duplicates.find_near_duplicates(table(spark, rows)).collect()}

    def bag(t):
        w = re.findall(r"[^\W_]+", (t or "").lower())
        return Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))) if w else Counter()

    bags, group = [bag(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = (bags[i] & bags[j]).total()
            if both and both / (bags[i] | bags[j]).total() >= 0.8:
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    for i in range(len(texts)):
        for j in range(i):
            same = got[i] is not None and got[i] == got[j]
            assert same == (group[i] == group[j]), (i, j)
    kept = near_duplicates.keep_one_per_group(table(spark, rows + rows[:3])).collect()
    assert len(kept) == len(set(group))


def test_copies_alike_only_through_their_original_are_one_group(spark):
    # Made-up text: each copy has four words changed, so it is 0.81 like the original and mostly under 0.8 like others.
    r = random.Random(11)
    original = [f"w{i}" for i in range(200)]
    texts = [" ".join(original)]
    for i in range(300):
        copy = list(original)
        for n, place in enumerate(r.sample(range(5, 195, 6), 4)):
            copy[place] = f"x{i}y{n}"
        texts.append(" ".join(copy))
    texts += [prose("aa", 100, i) for i in range(20)]
    found = near_duplicates.find_near_duplicates(table(spark, [(i, t, None, None, 0) for i, t in enumerate(texts)]))
    sizes = Counter(x["component"] for x in found.collect())
    assert sorted(sizes.values()) == [1] * 20 + [301]


def test_near_duplicates_without_a_key_are_found(spark):
    words = prose("aa", 200, 7).split()
    copy = [f"changed{i}" if i in (20, 60, 100, 140) else w for i, w in enumerate(words)]  # 0.81 alike
    rows = [(None, " ".join(words), None, None, 0), (None, " ".join(copy), None, None, 0)]
    found = near_duplicates.find_near_duplicates(table(spark, rows)).collect()
    assert len(found) == 2 and found[0]["component"] == found[1]["component"]


def test_blocks_of_a_large_group_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_ROWS", 7)
    test_copies_alike_only_through_their_original_are_one_group(spark)


def test_mixture_fills_capped_targets(spark):
    sizes = {"a": 400, "b": 200, "c": 4000, None: 800}
    rows = [(i * 10000 + n, "w " * 10, None, s, 0) for i, (s, size) in enumerate(sizes.items()) for n in range(size // 10)]
    rows += [(99, None, None, "a", 0), (100, "", None, None, 0)]
    got = mixture.mix_sources(table(spark, rows).withColumn("size", F.lit("old"))).collect()
    targets = {r["source"]: r["target"] for r in got}
    # Weights are 5, 2, 1, 5. Only c can take what the others, capped, leave over.
    assert targets == pytest.approx({"a": 1200, "b": 600, "c": 1200, None: 2400})
    taken = Counter()
    for r in got:
        taken[r["source"]] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
    assert sum(targets.values()) == pytest.approx(5400)
    assert all(abs(taken[s] - targets[s]) <= 10 for s in sizes)
    assert mixture.repeat_rows(mixture.mix_sources(table(spark, rows))).count() == sum(r["repeats"] for r in got)
    assert mixture.mix_sources(table(spark, [])).count() == 0


def test_segmentations_are_lossless_and_repeatable(spark):
    texts = ["", None, "  two  spaces ", "line\nfeeds\n\n", "é€𝔘 a▁b\t", "x" * 3000, prose("bb", 20000, 4)]
    docs = table(spark, [(i, t, None, None, 0) for i, t in enumerate(texts)])
    path = pieces.default_model()
    encoded = pieces.encode_pieces(docs, path, sharpness=0.3)
    got = {r["doc_id"]: r for r in pieces.decode_pieces(encoded, path).collect()}
    assert [got[i]["decoded"] for i in range(len(texts))] == [t or "" for t in texts]
    again = {r["doc_id"]: r["piece_ids"] for r in encoded.repartition(3).collect()}
    assert all(again[i] == got[i]["piece_ids"] for i in again)
    same = table(spark, [(i, "reproducible segmentations", None, None, 0) for i in range(50)])
    assert len({tuple(r["piece_ids"]) for r in pieces.encode_pieces(same, path, sharpness=0.3).collect()}) > 5


def test_keys_beyond_the_piece_table_are_not_found():
    import numpy as np

    sampler = pieces.PieceSampler(pieces.default_model())
    last = sampler.keys[-1]
    found, row = sampler._find(np.array([last + np.uint64(1), last, np.iinfo(np.uint64).max, 0], np.uint64))
    assert found.tolist() == [1] and row.tolist() == [len(sampler.keys) - 1]


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    r = random.Random(2)
    texts = ["".join(r.choices("abcSΣσςİß́ '’srevemd<>|!?12٣Ⅷ\n中😀", k=r.randint(0, 60))) for _ in range(300)]
    texts += ["a" * 5001, "!" * 3001, "<|endoftext|>x", "it's we'll THEY'VE", json.dumps(texts[:9]), ""]
    docs = table(spark, [(i, t, None, None, 0) for i, t in enumerate(texts)] + [(-1, None, None, None, 0)])
    got = {x["doc_id"]: x for x in token_counts.count_tokens(docs, path).collect()}
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [got[i]["n_tokens"] for i in range(len(texts))] == [len(e.ids) for e in want]
    assert (got[-1]["n_bytes"], got[-1]["n_tokens"], got[-1]["over_limit"]) == (0, 0, False)


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav>
        <div class="ad">Buy this</div><article><h1>The &eacute;vent</h1><p>It was a long  day,<br>and <b>nobody</b>
        knew why.<p>Then it ended.</article><section class="comments"><p>I don't agree.</p></section>
        <footer>&copy; site</footer></body></html>"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, page[:page.index("Then")] + "Then <a hr")],
                                 "page_id long, html string").withColumn("text", F.lit("old"))
    got = {r["page_id"]: r for r in main_text.extract_main_text(rows).collect()}
    assert got[1]["text"] == "The évent\nIt was a long day, and nobody knew why.\nThen it ended."
    assert got[1]["n_chars"] == len(got[1]["text"]) and got[2]["text"] == got[3]["text"] == ""
    assert got[4]["text"].endswith("knew why.\nThen")


def test_layout_model_on_unseen_layouts():
    model, wrong, total = main_text.fit_layout_model(), 0, 0
    for i in range(5000, 5100):
        tree = main_text._Tree(labelled_page(i))
        kept, marks = tree.decode(model.margin(tree.features())), [1]
        for j in range(1, len(kept)):
            marks.append(int(tree.marks[j]) if tree.marks[j] is not None else marks[tree.parent[j]])
            assert kept[tree.parent[j]] or not kept[j]
        wrong, total = wrong + sum(a != b for a, b in zip(kept, marks)), total + len(kept)
    assert wrong / total < 0.03


def test_near_duplicate_workers_hold_no_pandas():
    code = "import sys, forkcast.llm.near_duplicates; sys.exit('pandas' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code], cwd=Path(__file__).parents[2]).returncode == 0
