"""SentencePiece segmentations, sampled or decoded without loss.

A text has many segmentations into the pieces of a vocabulary; they form a
lattice. Forward filtering sums the weight of all ways to reach each position,
and backward sampling draws one way back from the end. The draws are hashes of
the row's key, so a row gets the same segmentation in every run. Pieces never
reach over a space, so the lattice of a text falls into one per word, and words
that repeat share theirs.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.columns import ROWS_AT_ONCE, add_fields
from forkcast.llm.textarrays import mix, slices

_SPACE = "▁"  # stands for a space in pieces
_CHUNK = re.compile(r"\n| *[^ \n]+| +")
_BYTE_WEIGHT = -12.0
_BITS = 18  # leading bits of a key that lead to its place in the key table
_CHARS = 100_000  # characters whose lattice is held at once


class PieceSampler:
    """Pieces of a .model file with byte fallback, and their log weights.

    A piece weighs ``-sharpness x log(place)``, its place being that in the
    order of the file's scores. A higher ``sharpness`` makes rare pieces rarer.
    """

    def __init__(self, path: str, sharpness: float = 1.0, seed: int = 0):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.text = [b""] * size
        self.byte_id = np.zeros(256, np.int64)
        pieces = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_id[int(piece[3:5], 16)] = i
                self.text[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[piece.replace(_SPACE, " ")] = i
                self.text[i] = piece.replace(_SPACE, " ").encode()
        crossing = [p for p in pieces if re.search(r"[^ ] ", p)]
        if crossing:
            raise ValueError(f"pieces reach over a space, such as {crossing[0]!r}")
        order = sorted(pieces, key=lambda p: -model.get_score(pieces[p]))
        weight = {p: -sharpness * np.log(place) for place, p in enumerate(order, 1)}
        beginnings = sorted({p[:n] for p in pieces for n in range(1, len(p) + 1)})
        keys = _span_keys(beginnings)
        by_key = np.argsort(keys)
        self.keys = keys[by_key]
        self.piece = np.array([pieces.get(beginnings[i], -1) for i in by_key])
        self.weight = np.array([weight.get(beginnings[i], 0.0) for i in by_key])
        self.bucket = np.searchsorted(self.keys, np.arange(1 << _BITS, dtype=np.uint64) << np.uint64(64 - _BITS))
        self.length = np.array([len(t) for t in self.text])
        self.begin = np.cumsum(self.length) - self.length
        self.letters = np.frombuffer(b"".join(self.text), np.uint8)
        self.longest = max(map(len, pieces))
        self.seed = seed

    def _find(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are in the table, and their places there."""
        row = self.bucket[(key >> np.uint64(64 - _BITS)).astype(np.int64)]
        row = np.minimum(row, len(self.keys) - 1)
        low = np.flatnonzero((self.keys[row] < key) & (row < len(self.keys) - 1))
        while len(low):
            row[low] += 1
            low = low[row[low] < len(self.keys) - 1]
            low = low[self.keys[row[low]] < key[low]]
        found = np.flatnonzero(self.keys[row] == key)
        return found, row[found]

    def lattice(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Arcs of the lattices of some words, ordered by the node they end in:
        (begin, piece, running weight), the bounds of each node's arcs, and
        the last node of each word. A word of n characters has n + 1 nodes."""
        length = np.array([len(w) for w in words])
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        word = np.repeat(np.arange(len(words)), length)
        char_end = np.cumsum(length)
        room = char_end[word] - np.arange(len(points))
        node = np.arange(len(points)) + word  # of the position before each character
        key = np.zeros(len(points), np.uint64)
        at = np.arange(len(points))
        begins, ends, pieces, weights = [], [], [], []
        covered = np.zeros(len(points), bool)
        for n in range(1, self.longest + 1):
            key = _extend(key, points[at + n - 1])
            found, row = self._find(key)
            at, key = at[found], key[found]
            full = self.piece[row] >= 0
            begins.append(node[at[full]])
            ends.append(node[at[full]] + n)
            pieces.append(self.piece[row[full]])
            weights.append(self.weight[row[full]])
            if n == 1:
                covered[at[full]] = True
            more = room[at] > n
            at, key = at[more], key[more]
        bare = np.flatnonzero(~covered)  # characters without a piece are spelled in bytes
        begins.append(node[bare])
        ends.append(node[bare] + 1)
        pieces.append(-1 - points[bare].astype(np.int64))
        weights.append(np.full(len(bare), _BYTE_WEIGHT))
        # Long pieces come first: they are the likeliest, so draws find them at once.
        begin, end, piece, weight = (np.concatenate(x[::-1]) for x in (begins, ends, pieces, weights))
        last = char_end + np.arange(len(words))
        start = last - length
        place = end - np.repeat(start, length + 1)[end]
        order = np.lexsort((end, place))
        begin, end, piece, weight, place = (x[order] for x in (begin, end, piece, weight, place))
        reach = np.zeros(len(points) + len(words))
        way = np.empty(len(begin))
        bounds = np.searchsorted(place, np.arange(1, length.max() + 2))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            total = reach[begin[a:b]] + weight[a:b]
            first = np.flatnonzero(np.append(True, end[a + 1:b] != end[a:b - 1]))
            top = np.maximum.reduceat(total, first)
            count = np.diff(np.append(first, b - a))
            share = np.exp(total - np.repeat(top, count))
            mass = np.add.reduceat(share, first)
            reach[end[a:b][first]] = top + np.log(mass)
            way[a:b] = share / np.repeat(mass, count)
        order = np.argsort(end, kind="stable")
        node_bounds = np.searchsorted(end[order], np.arange(len(reach) + 1))
        return begin[order], piece[order], np.cumsum(way[order]), node_bounds, start, last

    def encode(self, texts: list[str], keys: np.ndarray) -> pa.Array:
        """Sampled piece ids of each text; ``keys`` seed the draws."""
        out = []
        for a, b in slices(texts, _CHARS):
            # A literal stand-in character isn't a space; it is spelled in bytes.
            chunks = [_CHUNK.findall(" " + t) if t else [] for t in texts[a:b]]
            places: dict[str, int] = {}
            word = np.array([places.setdefault(w, len(places)) for c in chunks for w in c], np.int64)
            count = np.array([len(c) for c in chunks])
            if not len(word):
                out.append(pa.ListArray.from_arrays(pa.array([0] * (b - a + 1), pa.int32()), pa.array([], pa.int32())))
                continue
            begin, piece, running, bounds, start, last = self.lattice(list(places))
            text = np.repeat(np.arange(b - a), count)
            turn = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
            draw = mix(mix(keys[a:b].astype(np.uint64) + np.uint64(self.seed))[text] + turn.astype(np.uint64))
            node, stop, who = last[word], start[word], np.arange(len(word))
            taken, owner = [], []
            while len(who):
                draw = mix(draw)
                low, high = bounds[node], bounds[node + 1]
                before = np.where(low > 0, running[low - 1], 0.0)
                aim = before + (draw >> np.uint64(11)) * 2.0 ** -53 * (running[high - 1] - before)
                arc, final = low.copy(), high - 1
                short = np.flatnonzero((running[arc] <= aim) & (arc < final))
                while len(short):
                    arc[short] += 1
                    short = short[(running[arc[short]] <= aim[short]) & (arc[short] < final[short])]
                taken.append(piece[arc])
                owner.append(who)
                node = begin[arc]
                on = node > stop[who]
                node, who, draw = node[on], who[on], draw[on]
            step = np.repeat(np.arange(len(taken)), [len(x) for x in taken])
            taken, owner = np.concatenate(taken), np.concatenate(owner)
            order = np.argsort(owner * np.int64(step[-1] + 1) + (step[-1] - step))  # back to front, word by word
            taken, owner = taken[order], owner[order]
            taken, width = self._spell(taken)
            size = np.bincount(text[owner], width, b - a).astype(np.int64)
            out.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()),
                                                pa.array(taken, pa.int32())))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    def _spell(self, taken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids with the characters that have no piece spelled in bytes, and
        the number of ids that each entry became."""
        width = np.ones(len(taken), np.int64)
        bare = np.flatnonzero(taken < 0)
        if not len(bare):
            return taken, width
        raw = [chr(-1 - c).encode("utf-8", "surrogatepass") for c in taken[bare].tolist()]
        width[bare] = [len(r) for r in raw]
        out = np.repeat(taken, width)
        out[out < 0] = self.byte_id[np.frombuffer(b"".join(raw), np.uint8)]
        return out, width

    def decode(self, column: pa.Array) -> pa.Array:
        """The texts of segmentations (lists of piece ids; null: null)."""
        sizes = np.asarray(column.value_lengths().fill_null(0))
        ids = np.asarray(column.flatten())
        begin, length = self.begin[ids], self.length[ids]
        # The first piece starts with a space that isn't in the text.
        first = (np.cumsum(sizes) - sizes)[sizes > 0]
        begin[first] += 1
        length[first] -= 1
        ends = np.cumsum(length)
        letters = self.letters[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + length, length)]
        bounds = np.append(0, ends)[np.append(0, np.cumsum(sizes))]
        texts = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters))
        return pc.if_else(column.is_valid(), texts, None).cast(pa.string())


def _extend(key: np.ndarray, point: np.ndarray) -> np.ndarray:
    return mix(key * np.uint64(0x9E3779B97F4A7C15) + point)


def _span_keys(spans: list[str]) -> np.ndarray:
    out = np.zeros(len(spans), np.uint64)
    for n in range(max(map(len, spans))):
        long = np.array([i for i, s in enumerate(spans) if len(s) > n])
        out[long] = _extend(out[long], np.array([ord(spans[i][n]) for i in long], np.uint64))
    return out


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", key: str = "doc_id",
                  sharpness: float = 1.0, seed: int = 0, verify: bool = False) -> DataFrame:
    """Adds piece_ids, a segmentation drawn for the row's key, and n_pieces.

    With ``verify``, also adds lossless: whether the pieces decode to the text.
    A null or empty text has no pieces. Rows equal in key and text get equal
    segmentations. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceSampler(model_file, sharpness, seed))

    names = ["piece_ids", "lossless"] if verify else ["piece_ids"]

    def part(texts: pa.Array, keys: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        ids = shared.value.encode(texts.to_pylist(), np.asarray(keys))
        found = [ids, pc.equal(shared.value.decode(ids), texts.cast(pa.string()))] if verify else [ids]
        return pa.StructArray.from_arrays(found, names=names)

    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.concat_arrays([part(texts.slice(i, ROWS_AT_ONCE), keys.slice(i, ROWS_AT_ONCE))
                                 for i in range(0, max(len(texts), 1), ROWS_AT_ONCE)])

    encode.__annotations__ = {"texts": pa.Array, "keys": pa.Array, "return": pa.Array}
    kind = "struct<piece_ids:array<int>" + (",lossless:boolean>" if verify else ">")
    out = add_fields(docs, F.arrow_udf(encode, kind)(F.col(text), F.xxhash64(F.col(key))), names)
    return out.withColumn("n_pieces", F.size("piece_ids"))


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "piece_ids", to: str = "decoded") -> DataFrame:
    """Adds the text that a column of piece ids spells (null ids: null)."""
    shared = encoded.sparkSession.sparkContext.broadcast(PieceSampler(model_file))

    def decode(column: pa.Array) -> pa.Array:
        return shared.value.decode(column)

    decode.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return encoded.withColumn(to, F.arrow_udf(decode, "string")(F.col(ids)))


def default_model() -> str:
    """piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding it gives
    back the text: doc_id, piece_ids, n_pieces and lossless."""
    path = model_file or default_model()
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return encode_pieces(docs, path, verify=True).select("doc_id", "piece_ids", "n_pieces", "lossless")
