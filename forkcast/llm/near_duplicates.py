"""Near-duplicate documents by DartMinHash signatures and banded joins.

A document is the weighted set of its five-word shingles, the weight being the
number of times a shingle occurs. Each shingle owns a region as large as its
weight, into which hashed darts are thrown; every coordinate of the signature
keeps the earliest dart that falls on it. Two documents agree on a coordinate
with a probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.columns import ROWS_AT_ONCE, stored, text_function
from forkcast.llm.components import connected_components
from forkcast.llm.textarrays import Words, mix, rolling_hash, slices

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 36, 7  # a pair at similarity 0.8 shares a band with probability 0.9998
COORDINATES = BANDS * BAND_ROWS
_MARGIN = 0.11  # over four standard deviations of an estimate near 0.8
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_BLOCK_ROWS, _BLOCK_CHARS = 512, 2_000_000  # about as many of either side meet in one comparison
_TILE = 4096
_BROADCAST_ROWS = 500_000


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, weight) of the distinct shingles, ordered by text.

    Words are runs of letters and digits, in lower case. A text of fewer than
    five words has one shingle, all of it; a text without words has none.
    """
    words = Words(texts, digits=True)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0)
    hashes, text = words.hash(words.start, words.end), words.text
    size = np.bincount(text, minlength=len(texts))
    first = np.cumsum(size) - size
    found = [(text[:max(len(text) - SHINGLE_WORDS + 1, 0)], rolling_hash(hashes, SHINGLE_WORDS))]
    whole = text[SHINGLE_WORDS - 1:] == found[0][0]
    found = [(found[0][0][whole], found[0][1][whole])]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(size == n)
        if len(short):
            found.append((short, rolling_hash(hashes, n)[first[short]]))
    text, shingle = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])))
    return text[new], shingle[new], np.diff(np.append(new, len(text))).astype(float)


def dart_signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int,
                    coordinates: int = COORDINATES) -> np.ndarray:
    """Signatures of weighted sets given as (set, element, weight) rows.

    An element's region is cut into cells of unit height, the last of which may
    be lower. In every round each cell receives one dart, whose height, time and
    coordinate are hashes; a dart above its region misses. Rounds go on for
    the sets that still have a coordinate without a dart, so light sets
    throw as many darts as heavy ones. An empty set keeps no dart at all.
    """
    cells = np.ceil(weight).astype(np.int64)
    row = np.repeat(np.arange(len(text)), cells)
    level = np.arange(len(row)) - np.repeat(np.cumsum(cells) - cells, cells)
    height = np.minimum(weight[row] - level, 1.0)
    cell, owner = mix(element[row] + level.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019)), text[row]
    out = np.full((n_texts, coordinates), _EMPTY)
    done = 0
    while len(cell):
        rounds = max(1, done // 3)
        turn = np.repeat(np.arange(done, done + rounds, dtype=np.uint64), len(cell))
        dart = mix(np.tile(cell, rounds) + turn * np.uint64(0xD1342543DE82EF95))
        thrower = np.tile(owner, rounds)
        if (height < 1).any():
            hit = (mix(dart) >> np.uint64(11)) * 2.0 ** -53 < np.tile(height, rounds)
            turn, dart, thrower = turn[hit], dart[hit], thrower[hit]
        time = (turn << np.uint64(40)) | (dart >> np.uint64(24))
        target = thrower * coordinates + (dart & np.uint64(0xFFFFFF)).astype(np.int64) % coordinates
        np.minimum.at(out.reshape(-1), target, time)
        done += rounds
        left = (out == _EMPTY).any(1)[owner]
        cell, owner, height = cell[left], owner[left], height[left]
    return out


def sign_texts(texts: list[str]) -> list[pa.Array]:
    """Per text: its fingerprint (equal for equal shingle weights; null without
    words), the hash of each band, and a byte of each coordinate."""
    prints, bands, sketches = [], [], []
    for a, b in slices(texts):
        text, shingle, weight = shingles(texts[a:b])
        signature = dart_signatures(text, shingle, weight, b - a)
        total = np.zeros(b - a, np.uint64)
        np.add.at(total, text, mix(shingle ^ mix(weight.astype(np.uint64))))
        filled = np.bincount(text, minlength=b - a) > 0
        band = np.zeros((b - a, BANDS), np.uint64)
        for i in range(BAND_ROWS):
            band = mix(band ^ signature[:, i::BAND_ROWS])
        prints.append(pa.array(total.view(np.int64), mask=~filled))
        bands.append(pa.FixedSizeListArray.from_arrays(mix(band + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                                                       .reshape(-1), BANDS).cast(pa.list_(pa.int64())))
        small = mix(signature).astype(np.uint8)
        sketches.append(pa.array([row.tobytes() for row in small], pa.binary()))
    if not prints:
        return [pa.array([], pa.int64()), pa.array([], pa.list_(pa.int64())), pa.array([], pa.binary())]
    return [pa.concat_arrays(x) for x in (prints, bands, sketches)]


_sign = [("print", "long", pa.int64()), ("bands", "array<long>", pa.list_(pa.int64())),
         ("sketch", "binary", pa.binary())]


def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of equal coordinates of two sketches, less the bytes equal by chance."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, COORDINATES) for x in (left, right))
    return pa.array(((a == b).mean(1) * 256 - 1) / 255 if len(a) else np.zeros(0))


def weighted_jaccard(left: list[str], right: list[str]) -> np.ndarray:
    """Exact weighted Jaccard similarity of the shingles of each pair of texts."""
    out = []
    for a, b in slices([x + y for x, y in zip(left, right, strict=True)]):
        n = b - a
        text, shingle, weight = shingles(left[a:b] + right[a:b])
        pair = text % n
        order = np.lexsort((shingle, pair))
        pair, shingle, weight = pair[order], shingle[order], weight[order]
        same = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
        shared = np.bincount(pair[same], np.minimum(weight[same], weight[same + 1]), n)
        total = np.bincount(pair, weight, n)
        out.append(shared / np.maximum(total - shared, 1))
    return np.concatenate(out) if out else np.zeros(0)


def _exact(left: pa.Array, right: pa.Array) -> pa.Array:
    found = [weighted_jaccard(*(side.slice(i, ROWS_AT_ONCE).to_pylist() for side in (left, right)))
             for i in range(0, len(left), ROWS_AT_ONCE)]
    return pa.array(np.concatenate(found) if found else np.zeros(0))


for _f in (_agreement, _exact):
    _f.__annotations__ = {"left": pa.Array, "right": pa.Array, "return": pa.Array}


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(print, text) of the distinct (print, row) in ``wanted``, found by the hash of a row that has the text.

    Up to half a million wanted rows, 8 MB, go to the documents, so that only
    their texts are shuffled; beyond that, the two are joined by a shuffle.
    """
    wanted = stored(wanted, "wanted_texts")
    if wanted.count() <= _BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    return docs.join(wanted, "row").select("print", "text").dropDuplicates(["print"])


def _similar(pairs: DataFrame, signed: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of fingerprints at or above the threshold. The sketches
    decide clear cases; the texts themselves decide those near the threshold."""
    side = [signed.select(F.col("print").alias(x), F.col("sketch").alias(f"sketch_{x}"), F.col("row").alias(f"row_{x}"))
            for x in "ab"]
    rated = stored(pairs.join(side[0], "a").join(side[1], "b")
                   .select("a", "b", "row_a", "row_b",
                           F.arrow_udf(_agreement, "double")("sketch_a", "sketch_b").alias("estimate"))
                   .where(F.col("estimate") >= threshold - _MARGIN), "rated_pairs")
    close = rated.where(F.col("estimate") < threshold + _MARGIN)
    texts = _texts(docs, close.select(F.explode(F.array(F.struct(F.col("a").alias("print"), F.col("row_a").alias("row")),
                                                        F.struct(F.col("b").alias("print"), F.col("row_b").alias("row")))))
                   .select("col.*").distinct())
    exact = (close.select("a", "b").join(texts.select(F.col("print").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("print").alias("b"), F.col("text").alias("text_b")), "b")
             .select("a", "b", F.arrow_udf(_exact, "double")("text_a", "text_b").alias("similarity"))
             .where(F.col("similarity") >= threshold))
    return rated.where(F.col("estimate") >= threshold + _MARGIN).select("a", "b").union(exact.select("a", "b"))


def _leader_pairs(members: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) of a bucket's leader and its other members."""
    return members.where("print != leader").select(F.col("leader").alias("a"), F.col("print").alias("b")).distinct()


def _leaders(members: DataFrame) -> DataFrame:
    """The first text of each bucket that holds more than one."""
    return (members.groupBy("bucket").agg(F.min("print").alias("leader"), F.max("print").alias("last"))
            .where("leader != last").select("bucket", "leader"))


def _link_block(block: pa.Table, threshold: float) -> pa.Table:
    """Links (a, b) between components that hold together what the pairs of a block
    at or above the threshold do, at most one per text. All pairs are compared
    exactly: each occurrence of a shingle is an element of its own, so the elements
    that two texts share are the product of their rows in a table of zeros and ones."""
    n, node, texts = block.num_rows, block["component"].to_numpy(), block["text"].to_pylist()
    read = [(a, *shingles(texts[a:b])) for a, b in slices(texts)]
    text = np.concatenate([a + owner for a, owner, _, _ in read])
    shingle, weight = (np.concatenate([part[i] for part in read]) for i in (2, 3))
    times = weight.astype(np.int64)
    level = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    owner = np.repeat(text, times)
    _, element, owners = np.unique(mix(np.repeat(shingle, times) ^ mix(level.astype(np.uint64))),
                                   return_inverse=True, return_counts=True)
    common = owners[element] > 1
    owner, element = owner[common], np.unique(element[common], return_inverse=True)[1]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    shared = np.zeros((n, n))
    for begin in range(0, element[-1] + 1 if len(element) else 0, _TILE):
        a, b = np.searchsorted(element, [begin, begin + _TILE])
        table = np.zeros((n, min(_TILE, element[-1] + 1 - begin)), np.float32)
        table[owner[a:b], element[a:b] - begin] = 1
        shared += table @ table.T
    size = np.bincount(text, weight, n)
    linked = (shared / np.maximum(size[:, None] + size - shared, 1) >= threshold) | (node[:, None] == node)
    root, before = np.arange(n), None
    while not np.array_equal(root, before):
        root, before = np.where(linked, root, n).min(1), root
    links = np.stack([node[root], node])
    a, b = np.unique(links[:, links[0] != links[1]], axis=1)
    return pa.table({"a": a, "b": b})


def _other_links(members: DataFrame, found: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The links (a, b) still missing between the components ``found`` of texts that share a bucket.

    A missing link has at least one end outside the bucket's largest component.
    So blocks of those outside meet blocks of all members, and what is joined
    already isn't compared with itself. Of buckets with the same members one is
    enough.
    """
    placed = stored(members.join(found, F.col("print") == F.col("node"), "left")
                    .select("bucket", "print", "row", "chars", F.coalesce("component", "print").alias("component")), "placed")
    part = F.struct("n", "component", "chars")
    sizes = (placed.groupBy("bucket", "component")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars"), F.bit_xor(F.xxhash64("print")).alias("mark"))
             .groupBy("bucket").agg(F.max(part).alias("main"), F.sum("n").alias("n"), F.sum("chars").alias("chars"),
                                    F.bit_xor("mark").alias("mark"), F.count(F.lit(1)).alias("parts"))
             .where("parts > 1 and n > 2").dropDuplicates(["mark", "n"]))  # two members have been compared

    def blocks(n, chars):
        return F.ceil(F.greatest(n / _BLOCK_ROWS, chars / _BLOCK_CHARS, F.lit(1)))

    sizes = sizes.select("bucket", F.col("main.component").alias("main"), blocks(F.col("n"), F.col("chars")).alias("homes"),
                         blocks(F.col("n") - F.col("main.n"), F.col("chars") - F.col("main.chars")).alias("guests"))
    home, guest = F.pmod(F.xxhash64("print"), "homes"), F.pmod(F.xxhash64("print"), "guests")
    as_home = F.transform(F.sequence(F.lit(0), F.col("guests") - 1), lambda g: F.struct(home.alias("home"), g.cast("long").alias("guest")))
    as_guest = F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda h: F.struct(h.cast("long").alias("home"), guest.alias("guest")))
    meets = F.when(F.col("component") == F.col("main"), as_home).otherwise(F.array_union(as_home, as_guest))
    dealt = stored(placed.join(sizes, "bucket")
                   .select("bucket", "print", "row", "component", F.explode(meets).alias("meets")), "dealt")
    texts = _texts(docs, dealt.select("print", "row").distinct())
    return (dealt.select("bucket", "print", "component", "meets.*").join(texts, "print").groupBy("bucket", "home", "guest")
            .applyInArrow(lambda block: _link_block(block, threshold), "a long, b long"))


def find_near_duplicates(docs: DataFrame, threshold: float = 0.8, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, print, component) for every row: component is equal for documents
    joined by a chain of pairs at or above ``threshold``.

    Texts with the same shingles count as one from the start. In each band
    bucket, every text is compared with the first one, which joins most groups.
    Where a bucket still holds several components, its texts are compared
    with each other, block against block within tasks, and only links that join
    leave them; so no bucket gives rise to a table of all its pairs.
    Texts without words (or null) have null print and component and are like
    nothing.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    source = source.withColumn("row", F.xxhash64("key", "text"))  # a key may be null
    signed = stored(source.withColumn("s", text_function(sign_texts, _sign)(F.col("text")))
                    .select("key", "row", "s.*", F.length("text").alias("chars")), "signed")
    unique = stored(signed.where("print is not null").dropDuplicates(["print"]), "distinct_signed")
    members = unique.select("print", "row", "chars", F.explode("bands").alias("bucket"))
    together = stored(members.join(_leaders(members), "bucket"), "bucket_members")
    found = connected_components(_similar(_leader_pairs(together), unique, source, threshold))
    merged = (connected_components(_other_links(together, found, source, threshold))
              .select(F.col("node").alias("part"), F.col("component").alias("whole")))
    return (signed.select("key", "print").join(found, F.col("print") == F.col("node"), "left")
            .withColumn("part", F.coalesce("component", "print")).join(merged, "part", "left")
            .select(F.col("key").alias(key), "print", F.coalesce("whole", "part").alias("component")))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document.

    Returns doc_id, group_id (the smallest doc_id of the group), group_size and
    kept (whether the document stands for its group). A document without words
    is a group of its own.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    found = stored(find_near_duplicates(docs), "grouped")
    groups = (found.where("component is not null").groupBy("component")
              .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")))
    return (found.join(groups, "component", "left")
            .select("doc_id", F.coalesce("first", "doc_id").alias("group_id"),
                    F.coalesce("rows", F.lit(1)).alias("group_size"),
                    F.coalesce(F.col("doc_id") == F.col("first"), F.lit(True)).alias("kept")))


def keep_one_per_group(docs: DataFrame, threshold: float = 0.8, text: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: of each group one row stays, the one
    whose row hash is smallest. Rows without words all stay."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    found = find_near_duplicates(docs.select(row.alias("row"), F.col(text).alias("text")), threshold, "text", "row")
    first = (found.where("component is not null").groupBy("component")
             .agg(F.min("row").alias("row")).select("row", F.lit(True).alias("stands")))
    copies = found.groupBy("row").agg(F.count(F.lit(1)).alias("rows"), F.first("component").alias("component"))
    chosen = (copies.join(first, "row", "left").where("stands or component is null")
              .select(F.col("row").alias("_row"), (F.col("component").isNotNull() & (F.col("rows") > 1)).alias("_equal")))
    kept = docs.withColumn("_row", row).join(stored(chosen, "chosen"), "_row")
    equal = kept.where("_equal").dropDuplicates(["_row"])  # rows equal in every column
    return kept.where("not _equal").union(equal).drop("_row", "_equal")
