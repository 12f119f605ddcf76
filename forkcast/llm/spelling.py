"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

All pairs of near words are found through an index of variable-length grams.
A dictionary holds the frequent grams; a word's gram at a position is the
shortest one there that the dictionary does not hold, so common beginnings
grow longer until they tell words apart. Such a gram depends on its own
letters only. One edit therefore affects the grams that cover it and no
other, and of two grams that share no letter it affects one at most: a near
word is always in one of their two lists. Per word the two shortest such lists
are merged, and their entries are verified by edit distance.

The dictionary only steers how long lists get. Results are exact with any
dictionary, so it may come from a sample of the words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.columns import keyed_sample
from forkcast.llm.textarrays import mix
from forkcast.session import shared_dir

_STEP = np.uint64(0x9E3779B97F4A7C15)
_ENDS = 2, 3  # code points that stand for the beginning and the end of a word
_LONGEST_GRAM = 8


@dataclass
class GramDictionary:
    """Hashes of the frequent grams, ascending, and how often the sample holds them."""

    keys: np.ndarray
    counts: np.ndarray

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Occurrences of each gram; 0 for grams that are not held."""
        if not len(self.keys):
            return np.zeros(keys.shape, np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], 0)


def _same_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per word length: indices of its words, and their code points between two
    end marks as a matrix, spread over 64 bits."""
    size = np.array([len(w) for w in words], np.int64)
    for n in np.unique(size):
        at = np.flatnonzero(size == n)
        points = np.frombuffer("".join([words[i] for i in at]).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.empty((len(at), n + 2), np.uint64)
        codes[:, 0], codes[:, -1] = _ENDS
        codes[:, 1:-1] = points.reshape(len(at), n)
        yield at, mix(codes)


def build_dictionary(words: list[str], least: int = 20, most: int = 100_000) -> GramDictionary:
    """The grams of two to seven letters that occur more than ``least`` times in
    ``words``; of more than ``most`` such grams, the most frequent."""
    matrices = [codes for _, codes in _same_length(words)]
    grams = [codes for codes in matrices]
    keys, counts = [], []
    for n in range(2, _LONGEST_GRAM):
        grams = [g[:, :-1] * _STEP + codes[:, n - 1:] if g.shape[1] > 1 else g[:, :0]
                 for g, codes in zip(grams, matrices, strict=True)]
        found, times = np.unique(np.concatenate([g.ravel() for g in grams] or [np.zeros(0, np.uint64)]),
                                 return_counts=True)
        keys.append(found[times > least])
        counts.append(times[times > least])
    key, count = np.concatenate(keys), np.concatenate(counts)
    held = np.argsort(-count, kind="stable")[:most]
    held = held[np.argsort(key[held])]
    return GramDictionary(key[held], count[held].astype(np.int64))


def _decompose(codes: np.ndarray, longest: int, grams: GramDictionary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word and position: the gram's hash, its length and its count.

    A gram grows while the dictionary holds it, up to ``longest`` letters or
    the end of the word.
    """
    key = codes[:, :-1] * _STEP + codes[:, 1:]
    length = np.full(key.shape, 2)
    count = grams.count(key)
    for n in range(3, longest + 1):
        room = codes.shape[1] - n + 1
        if room <= 0:
            break
        grow = count[:, :room] > 0
        grow &= length[:, :room] == n - 1
        longer = np.where(grow, key[:, :room] * _STEP + codes[:, n - 1:], key[:, :room])
        count[:, :room] = np.where(grow, grams.count(longer), count[:, :room])
        key[:, :room] = longer
        length[:, :room] += grow
    return key, length, count


def _best_two(length: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per word, the positions of the two grams without a common letter whose
    lists are shortest together."""
    n, places = length.shape
    rows, at = np.arange(n), np.arange(places)
    cost = (count + 1) * (places + 1)  # cost and position in one number
    none = np.iinfo(np.int64).max // 4
    ends = np.full((n, places + 2), none)
    for p in at:
        end = p + length[:, p]
        ends[rows, end] = np.minimum(ends[rows, end], cost[:, p] + p)
    left = np.minimum.accumulate(ends, axis=1)[:, :places]
    right = np.minimum.accumulate((cost + at)[:, ::-1], axis=1)[:, ::-1]
    cut = np.argmin(left // (places + 1) + right // (places + 1), axis=1)
    return left[rows, cut] % (places + 1), right[rows, cut] % (places + 1)


def _entry(gram: np.ndarray, kind: int, size: int, place: np.ndarray) -> np.ndarray:
    """Join key of a gram at a place, for pairs whose shorter word has ``size`` letters."""
    return mix(gram ^ mix((place.astype(np.uint64) << np.uint64(3)) + np.uint64(kind) + (np.uint64(size) << np.uint64(34))))


def _lists(words: list[str], grams: GramDictionary) -> tuple[np.ndarray, np.ndarray]:
    """Index entries (word index, key) of all grams.

    A word is found by words of its own length at equal places. By words one
    letter shorter it is found at a place counted from the beginning, or from
    the end if the edit comes before the gram.
    """
    owner, keys = [], []
    for at, codes in _same_length(words):
        size = codes.shape[1]
        for shorter in (size, size - 1):
            key, _, _ = _decompose(codes, min(shorter // 2, _LONGEST_GRAM), grams)
            place = np.broadcast_to(np.arange(key.shape[1]), key.shape)
            found = [_entry(key, 0, shorter, place)] if shorter == size else [
                _entry(key, 1, shorter, place), _entry(key, 2, shorter, size - place)]
            for entry in found:
                owner.append(np.repeat(at, key.shape[1]))
                keys.append(entry.ravel())
    return np.concatenate(owner), np.concatenate(keys)


def _probes(words: list[str], grams: GramDictionary) -> tuple[np.ndarray, np.ndarray]:
    """The lists (word index, key) in which a word's near words of equal or
    greater length stand."""
    owner, keys = [], []
    for at, codes in _same_length(words):
        size, rows = codes.shape[1], np.arange(len(at))
        key, length, count = _decompose(codes, min(size // 2, _LONGEST_GRAM), grams)
        left, right = _best_two(length, count)
        for gram, kind, place in ((left, 0, left), (right, 0, right), (left, 1, left), (right, 2, size - right)):
            owner.append(at)
            keys.append(_entry(key[rows, gram], kind, size, place))
    return np.concatenate(owner), np.concatenate(keys)


def near_words(words: DataFrame, sample: int = 50_000) -> DataFrame:
    """All pairs of ``words`` (word, n) that differ by exactly one inserted,
    deleted or replaced code point: a, n_a, b, n_b, each pair once.

    ``word`` must hold distinct words of at least two letters. The gram
    dictionary comes from about ``sample`` of them.
    """
    share = sample / max(words.count(), 1)
    drawn = [row.word for row in keyed_sample(words.select("word"), "word", share).collect()]
    grams = words.sparkSession.sparkContext.broadcast(build_dictionary(sorted(drawn)))

    def entries(find):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    owner, key = find(batch.column("word").to_pylist(), grams.value)
                    held = batch.take(pa.array(owner))
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *held.columns],
                                                     names=["key", *held.schema.names])
        return words.select("word", "n").mapInArrow(run, "key long, word string, n long")

    probes = entries(_probes).select("key", F.col("word").alias("a"), F.col("n").alias("n_a"))
    lists = entries(_lists).select("key", F.col("word").alias("b"), F.col("n").alias("n_b"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return (probes.join(lists, "key").where(once & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "n_a", "b", "n_b").distinct())


def document_words(docs: DataFrame, text: str = "text", least_letters: int = 6) -> DataFrame:
    """``docs`` with a row per occurrence of a word in ``text``, added as column
    ``word``: maximal runs of Latin letters, at least ``least_letters`` long,
    with A to Z in lower case. Texts without such words, and null, give no row.
    The text itself is dropped, and so is a column named ``word``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = F.regexp_extract_all(F.translate(text, upper, upper.lower()),
                                 F.lit(f"[a-zÀ-ÿ]{{{least_letters},}}"), F.lit(0))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("word", text.lower())]
    return docs.select(*kept, F.explode(found).alias("word"))


def group_variants(occurrences: DataFrame, least_letters: int = 6, least_count: int = 5,
                   ratio: int = 5) -> DataFrame:
    """Counts words and leads each rare spelling to the common one it varies.

    Takes a row per occurrence of a ``word``; null and words below
    ``least_letters`` letters (at least two) or ``least_count`` occurrences
    don't take part. Two words are near if one edit turns one into the other.
    A word's form is its most frequent near word (ties: the smallest) if that
    occurs at least ``ratio`` times (at least twice) as often. Returns word,
    form, root (where forms lead to in the end; the word itself without a
    form), n, n_near (near words) and form_n. An empty table gives no rows.
    """
    if least_letters < 2 or ratio < 2:
        raise ValueError("words need two letters at least, and a form twice the occurrences")
    shared_dir(occurrences.sparkSession)
    words = (occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
             .where(F.col("n") >= least_count).checkpoint())
    sides = F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("n_a").alias("n"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("n_b").alias("n"), F.col("a").alias("near"), F.col("n_a").alias("near_n"))))
    best = (near_words(words).select(sides.alias("s")).select("s.*").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.first("n").alias("_n"),
                 F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("_best")))
    is_form = -F.col("_best.n") >= ratio * F.col("_n")
    near = best.select("word", "n_near", F.when(is_form, F.col("_best.near")).alias("form"),
                       F.when(is_form, -F.col("_best.n")).alias("form_n")).checkpoint()

    # Each form occurs ``ratio`` times as often as its variant, so chains are short.
    most = words.agg(F.max("n")).first()[0] or 1
    steps = max(math.ceil(math.log(max(most / least_count, 1), ratio)), 1)
    lead = near.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        onward = lead.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        lead = lead.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")).checkpoint()
    return (words.join(near, "word", "left").join(lead, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
