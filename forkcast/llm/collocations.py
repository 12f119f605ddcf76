"""Phrases whose words stand together far more often than apart.

Counts are kept as stripes: each run of up to three words (the prefix) has a
counter of the words that follow it. One such structure, merged element by
element, gives the counts of all phrases and of their parts, and the most
frequent longer phrase that a phrase is part of (its stripe's maximum). A
common prefix has a long stripe. It is therefore merged in parts, dealt out by
the next word.

Most runs of words are rare, and a phrase can only be frequent if its parts
are. The texts are therefore read level by level: a filter of fixed size,
filled from exact counts of hashed runs over all texts, holds every frequent
run of words. It never misses one. What passes it by chance only costs work,
because the stripes are counted by the words themselves.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.llm.textarrays import mix, span_sums
from forkcast.session import shared_dir

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 20
_KEYS_AT_ONCE = 2_000_000
_ENTRIES_AT_ONCE = 2_000_000
_TEXTS_AT_ONCE = 512
_FILTER_BITS = 27  # the filter takes 2^27 bits, 16 MB, whatever the size of the texts
# Breaks between pieces become line feeds and blanks become spaces; A to Z become small letters.
_BYTES = bytes.maketrans(b".,;:!?\x0b\x0c\x0d\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 9 + b" abcdefghijklmnopqrstuvwxyz")


@dataclass
class Runs:
    """The words of a slice of text and the hashes of the runs that start at each.

    ``keys[k]`` belongs to the run of k + 1 words; ``whole[k]`` tells whether
    the piece holds that many words from there on.
    """

    raw: bytes
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    seed: np.ndarray
    keys: list[np.ndarray]
    whole: list[np.ndarray]


def _ahead(values: np.ndarray, n: int) -> np.ndarray:
    """Each value's n-th successor; the last ones have none and give zero."""
    out = np.zeros_like(values)
    if n < len(values):
        out[:-n] = values[n:]
    return out


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            yield batch.slice(i, _TEXTS_AT_ONCE)


def _runs(batch: pa.RecordBatch, longest: int) -> Iterator[Runs]:
    """Reads texts (text, grp) in slices that end at a break, so that long texts
    take no more memory than short ones."""
    texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
    seeds = mix(np.array([zlib.crc32(g.encode()) for g in batch.column("grp").to_pylist()], np.uint64))
    first = np.cumsum([0] + [len(t) + 1 for t in texts])
    joined = b"\n".join(texts).translate(_BYTES)
    begin = 0
    while begin < len(joined):
        end = joined.find(b"\n", begin + _SLICE_BYTES)
        end = len(joined) if end < 0 else end
        raw = b"\n" + joined[begin:end] + b"\n"
        points = np.frombuffer(raw, np.uint8)
        broken = points == 10
        inside = ~(broken | (points == 32))
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        start, stop = edges[0::2], edges[1::2]
        if len(start):
            text = np.searchsorted(first, start + (begin - 1), "right") - 1
            piece = np.cumsum(broken, dtype=np.int32)[start]
            word = span_sums(points)(start, stop)
            keys, whole = [mix(word ^ seeds[text])], [np.ones(len(start), bool)]
            for n in range(1, longest):
                keys.append(mix(keys[-1] * _STEP + _ahead(word, n)))
                whole.append(_ahead(piece, n) == piece)
            yield Runs(raw, start, stop, text, seeds[text], keys, whole)
        begin = end + 1


class RunFilter:
    """A set of run hashes in a bitmap of fixed size: no false negatives."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(1 << (_FILTER_BITS - 3), np.uint8) if bits is None else bits

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(64 - _FILTER_BITS)
        return (self.bits[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8)) & 1 > 0

    def kept(self, runs: Runs, size: int) -> np.ndarray:
        """Where a run of ``size`` words may be frequent."""
        return runs.whole[size - 1] & self.holds(runs.keys[size - 1])

    def possible(self, runs: Runs, size: int) -> np.ndarray:
        """Where a run of ``size`` words may be frequent, going by its two parts one word shorter."""
        part = self.kept(runs, size - 1)
        return runs.whole[size - 1] & part & _ahead(part, 1)


def _add_frequent(rows: DataFrame, held: RunFilter, find: Callable[[Runs], list[np.ndarray]], longest: int,
                  least: int, block_bits: int) -> RunFilter:
    """``held`` with all hashes that ``find`` gives at least ``least`` times over all rows.

    Tasks count their hashes and send them as arrays, one per range of hashes.
    A range owns its part of the bitmap.
    """
    part_bits = _FILTER_BITS - block_bits

    def packed(keys: list[np.ndarray]) -> pa.RecordBatch:
        key, times = np.unique(np.concatenate(keys), return_counts=True)
        edges = np.searchsorted(key >> np.uint64(64 - block_bits), np.arange((1 << block_bits) + 1))
        low = (key >> np.uint64(32 - block_bits)).astype(np.uint32).tobytes()
        times = np.minimum(times, 255).astype(np.uint8).tobytes()
        used = np.flatnonzero(edges[1:] > edges[:-1])
        spans = [(edges[i], edges[i + 1]) for i in used]
        return pa.RecordBatch.from_arrays([
            pa.array(used, pa.int32()), pa.array([low[4 * a:4 * b] for a, b in spans], pa.binary()),
            pa.array([times[a:b] for a, b in spans], pa.binary())], names=["block", "keys", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, size = [], 0
        for batch in _parts(batches):
            for runs in _runs(batch, longest):
                for found in find(runs):
                    keys.append(found)
                    size += len(found)
                if size >= _KEYS_AT_ONCE:
                    yield packed(keys)
                    keys, size = [], 0
        if size:
            yield packed(keys)

    def merge(table: pa.Table) -> pa.Table:
        low = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint32)
        times = np.frombuffer(b"".join(table.column("times").to_pylist()), np.uint8)
        order = np.argsort(low)
        low = low[order]
        first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        frequent = low[first][np.add.reduceat(times[order], first, dtype=np.int64) >= least]
        bits = np.zeros(1 << part_bits, bool)
        bits[frequent >> np.uint32(32 - part_bits)] = True
        return pa.table({"block": table.column("block")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    counted = rows.mapInArrow(count, "block int, keys binary, times binary")
    bits = held.bits.copy()
    for row in counted.groupBy("block").applyInArrow(merge, "block int, bits binary").toLocalIterator():
        at = row.block << (part_bits - 3)
        bits[at:at + len(row.bits)] |= np.frombuffer(row.bits, np.uint8)
    return RunFilter(bits)


def count_stripes(docs: DataFrame, text: str = "text", group: str = "lang", longest: int = 4,
                  least: int = 30) -> DataFrame:
    """The next words that follow each run of up to ``longest`` - 1 words at least
    ``least`` times: grp, prefix, next, n.

    The empty prefix's stripe counts single words; its null ``next`` counts all
    words of the group.
    """
    rows = docs.select(F.col(f"`{text}`").alias("text"),
                       F.coalesce(F.col(f"`{group}`").cast("string"), F.lit("und")).alias("grp")).where("text is not null")
    context = docs.sparkSession.sparkContext
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block_bits = min(max((size >> 25).bit_length(), 8), _FILTER_BITS - 7)  # ranges of some million hashes
    held = _add_frequent(rows, RunFilter(), lambda runs: [runs.keys[0], runs.keys[1][runs.whole[1]]], 2, least, block_bits)
    for n in range(3, longest):
        known = context.broadcast(held)
        held = _add_frequent(rows, held, lambda runs, n=n, known=known: [
            runs.keys[n - 1][known.value.possible(runs, n)]], n, least, block_bits)
    shared, checked = context.broadcast(held), max(longest - 1, 2)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = StripeCounter(block_bits)
        for batch in _parts(batches):
            groups = batch.column("grp").to_pylist()
            for runs in _runs(batch, longest):
                found.add(runs, groups, [shared.value.kept(runs, n) if n <= checked else shared.value.possible(runs, n)
                                         for n in range(1, longest + 1)])
                if found.size >= _ENTRIES_AT_ONCE:
                    yield found.packed()
                    found = StripeCounter(block_bits)
        if found.size:
            yield found.packed()

    def merge(table: pa.Table) -> pa.Table:
        lines = b"".join(map(zlib.decompress, table.column("phrases").to_pylist())).split(b"\n")[:-1]
        times = np.frombuffer(b"".join(table.column("times").to_pylist()), np.int64)
        merged = pa.table({"phrase": pa.array(lines, pa.binary()).cast(pa.string()), "n": times}).group_by("phrase").aggregate([("n", "sum")])
        merged = merged.filter((pc.field("n_sum") >= least) | (pc.field("phrase") == ""))
        group = pa.array([table.column("grp")[0].as_py()] * merged.num_rows, pa.string())
        return pa.table({"grp": group, "phrase": merged.column("phrase"), "n": merged.column("n_sum")})

    packed = rows.mapInArrow(collect, "block int, grp string, phrases binary, times binary")
    last = F.substring_index("phrase", " ", -1)
    return (packed.groupBy("block", "grp").applyInArrow(merge, "grp string, phrase string, n long")
            .select("grp", F.expr("left(phrase, greatest(length(phrase) - length(substring_index(phrase, ' ', -1)) - 1, 0))").alias("prefix"),
                    F.when(F.col("phrase") != "", last).alias("next"), "n"))


class StripeCounter:
    """The stripes of some slices of text. Words are read from the text only once
    per different entry."""

    def __init__(self, block_bits: int):
        self.block_bits, self.size = block_bits, 0
        self.slices: list[tuple] = []
        self.keys: list[list[np.ndarray]] = []
        self.places: list[list[np.ndarray]] = []
        self.totals: Counter[str] = Counter()

    def add(self, runs: Runs, groups: list[str], frequent: list[np.ndarray]) -> None:
        """Counts the runs of n + 1 words that ``frequent[n]`` marks."""
        texts, times = np.unique(runs.text, return_counts=True)
        for i, n in zip(texts.tolist(), times.tolist(), strict=True):
            self.totals[groups[i]] += n
        at = [np.flatnonzero(f) for f in frequent]
        self.keys.append([runs.keys[n][a] for n, a in enumerate(at)])
        self.places.append([a + (len(self.slices) << 32) for a in at])
        self.size += sum(map(len, at)) + 1
        # Only what it takes to read a word is held on to.
        self.slices.append((runs.raw, runs.start.astype(np.int32), runs.end.astype(np.int32), runs.text.astype(np.int32), groups))

    def packed(self) -> pa.RecordBatch:
        """One row per range of hashes and group: its phrases, a line each, and their
        counts. An empty line counts all words."""
        block, grp, phrase = [np.zeros(len(self.totals), np.int32)], list(self.totals), [b"\n"] * len(self.totals)
        counts = [np.array(list(self.totals.values()), np.int64)]
        for n, (keys, places) in enumerate(zip(zip(*self.keys, strict=True), zip(*self.places, strict=True), strict=True)):
            key, first, times = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
            for place in np.concatenate(places)[first].tolist():
                raw, start, end, text, groups = self.slices[place >> 32]
                i = place & 0xFFFFFFFF
                grp.append(groups[text[i]])
                phrase.append(b" ".join(raw[start[i]:end[i + n]].split()) + b"\n")
            block.append((key >> np.uint64(64 - self.block_bits)).astype(np.int32))
            counts.append(times)
        # In order, a stripe's phrases share their beginnings and compress well.
        table = pa.table({"block": np.concatenate(block), "grp": pa.array(grp, pa.string()), "n": np.concatenate(counts),
                          "phrase": pa.array(phrase, pa.binary())})
        table = table.sort_by([("block", "ascending"), ("grp", "ascending"), ("phrase", "ascending")]).combine_chunks()
        block, groups = table.column("block").to_numpy(), table.column("grp").combine_chunks()
        code = groups.dictionary_encode().indices.to_numpy()
        first = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (code[1:] != code[:-1])))
        lines, counts = table.column("phrase").combine_chunks(), table.column("n").to_numpy()
        edges = [*first.tolist(), len(block)]
        return pa.RecordBatch.from_arrays([
            pa.array(block[first]), groups.take(pa.array(first)),
            pa.array([zlib.compress(b"".join(lines[a:b].to_pylist()), 1) for a, b in pairwise(edges)], pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in pairwise(edges)], pa.binary())], names=["block", "grp", "phrases", "times"])


def find_phrases(docs: DataFrame, text: str = "text", group: str = "lang", longest: int = 4, least: int = 30,
                 top: int = 2000, part_of: int = 80) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words per ``group`` by how firmly
    they hold together.

    Words are lower-cased (A to Z) and stand between blanks; no phrase crosses
    a punctuation mark or line end. A phrase with ``least`` occurrences or more
    is a candidate. Cut in two, its score is 2,000,000 a / (l + r), rounded
    down, with a, l and r the counts of the phrase and its parts; the weakest
    cut counts, the first of equal ones. A phrase is left out if ``part_of``
    percent of its occurrences or more lie in one longer candidate. Ties in
    score go to the more frequent phrase, then to the smaller one. Returns
    group, rank, phrase, a, l, r, n (words of the group) and score. A null
    group reads ``und``; null and empty texts, and empty tables, give no phrase.
    """
    shared_dir(docs.sparkSession)
    stripes = count_stripes(docs, text, group, longest, least).checkpoint()
    words = F.when(F.col("prefix") == "", F.array("next")).otherwise(F.split(F.concat("prefix", F.lit(" "), "next"), " "))
    runs = (stripes.where("next is not null").select("grp", "prefix", F.col("n").alias("a"), words.alias("words"))
            .withColumn("phrase", F.array_join("words", " ")))
    phrases = runs.where(F.size("words") > 1)
    ahead = (phrases.where(F.size("words") > 2)
             .groupBy("grp", F.expr("array_join(slice(words, 2, size(words)), ' ')").alias("phrase"))
             .agg(F.max("a").alias("before")))
    behind = phrases.groupBy("grp", F.col("prefix").alias("phrase")).agg(F.max("a").alias("longer"))
    exact = "decimal(20,0)"
    within = F.greatest(F.coalesce("before", F.lit(0)), F.coalesce("longer", F.lit(0))).cast(exact)
    free = (phrases.join(ahead, ["grp", "phrase"], "left").join(behind, ["grp", "phrase"], "left")
            .where(within * 100 < F.col("a").cast(exact) * part_of))

    cuts = free.select("grp", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "grp", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("head"),
        F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("tail"))
    heads = runs.select("grp", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = runs.select("grp", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    score = F.expr(f"cast(a as {exact}) * 2000000 div (cast(l as {exact}) + r)")
    scored = (cuts.join(heads, ["grp", "head"]).join(tails, ["grp", "tail"])
              .groupBy("grp", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("grp", "phrase", "a", "cut.score", "cut.l", "cut.r"))
    order = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    sizes = stripes.where("next is null").select("grp", "n")
    return best.join(sizes, "grp").select(F.col("grp").alias(group), "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words of each language of ``documents``."""
    return find_phrases(spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("text", "lang"))
