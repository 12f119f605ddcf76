"""Token counts under a byte-level BPE vocabulary with word ends.

Texts are split into pre-tokens. The distinct ones of a batch are held as one
ragged array of symbols, in which every pre-token merges its lowest-ranked
pair in the same step, until no pair can be merged. What survives is counted.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.columns import add_fields, text_function
from forkcast.llm.textarrays import slices

_KNOWN = 500_000  # pre-tokens whose count a worker remembers


def _byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others for the code
    points from 256 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordBpe:
    """A BPE tokenizer file reduced to what counting needs."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, vocab = spec["model"], spec["model"]["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        symbols = _byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + self.suffix] for s in symbols], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.width = len(vocab) + 1
        pairs = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.pattern = splits[0]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.known: dict[str, int] = {}

    def merge(self, words: list[str]) -> np.ndarray:
        """Number of symbols that survive in each (non-empty) word."""
        encoded = [w.encode("utf-8", "surrogatepass") for w in words]
        length = np.array([len(e) for e in encoded])
        raw = np.frombuffer(b"".join(encoded), np.uint8)
        symbol = self.inner[raw]
        ends = np.cumsum(length) - 1
        symbol[ends] = self.last[raw[ends]]
        word = np.repeat(np.arange(len(words)), length)
        count = length.copy()
        none = len(self.ranks)
        while len(symbol) > 1:
            pair = symbol[:-1] * self.width + symbol[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), none - 1)
            rank = np.where((self.pairs[at] == pair) & (word[:-1] == word[1:]), self.ranks[at], none)
            rank = np.append(rank, none)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(word)))
            here = (rank == np.repeat(lowest, sizes)) & (rank < none)
            # Of overlapping equal pairs (a a a), every other one is merged, from the left.
            hit = np.flatnonzero(here)
            run = np.flatnonzero(np.append(True, hit[1:] != hit[:-1] + 1)) if len(hit) else hit
            place = np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))
            hit = hit[place % 2 == 0]
            symbol[hit] = self.merged[rank[hit]]
            stay = np.repeat(lowest < none, sizes)  # words without a pair left are done
            stay[hit + 1] = False
            count -= np.bincount(word[hit], minlength=len(words))
            symbol, word = symbol[stay], word[stay]
        return count

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text, as encoding it without added tokens
        gives them. A special token's string inside a text is one token."""
        find = regex.compile(self.pattern).findall
        split = regex.compile("|".join(map(regex.escape, self.special))).split if self.special else lambda t: [t]
        totals = np.zeros(len(texts), np.int64)
        for a, b in slices(texts):
            found = []
            for i in range(a, b):
                parts = split(texts[i])
                totals[i] = len(parts) - 1
                found.append([w for part in parts for w in find(normalize(part))])
            new = list(set().union(*found).difference(self.known))
            if new:
                if len(self.known) + len(new) > _KNOWN:
                    self.known = {}
                    new = list(set().union(*found))
                self.known.update(zip(new, self.merge(new).tolist()))
            totals[a:b] += [sum(map(self.known.__getitem__, words)) for words in found]
        return totals


def normalize(text: str) -> str:
    """NFC and lower case, character by character (so a final sigma isn't
    special). White space needs no care: it is dropped by the split."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, text: str = "text") -> DataFrame:
    """Adds n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    A null text counts as empty: 0 bytes and 0 tokens. Existing columns of
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordBpe(tokenizer_file))
    count = text_function(lambda texts: [shared.value.count(texts)], [("n_tokens", "long", pa.int64())])
    n_bytes = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
    result = F.struct(n_bytes.alias("n_bytes"), count(F.col(text))["n_tokens"].alias("n_tokens"))
    out = add_fields(docs.drop("over_limit"), result, ["n_bytes", "n_tokens"])
    return out.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of every document. The tokenizer file defaults to
    word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return count_tokens(docs, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")
