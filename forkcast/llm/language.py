"""Language identification of code-switched text with a linear-chain CRF.

Every word of a text gets a language by forward-backward over the whole word
sequence. A word is described by its affixes, its character n-grams and its
entry in a learned lexicon; learned transitions say how readily a text
switches. The language of a text is the one with the largest share of words.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.columns import add_fields, in_fold, keyed_sample, text_function
from forkcast.llm.textarrays import Words, slices

UNDETERMINED = "und"
_BUCKETS = 1 << 17
_AFFIX = 4
_LEXICON_MIN = 5
_SPREAD = 12.0  # a word speaks against a language by at most e^-12
_RESCALE = 4  # words between rescalings, so that products of such weights stay in range


@dataclass
class LanguageModel:
    """Learned languages and weights; ``emission`` has a row per hashed n-gram
    or affix, then one per lexicon entry and one for words outside it."""

    languages: list[str]
    lexicon: np.ndarray
    emission: np.ndarray
    transition: np.ndarray


def _features(words: Words, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``emission``: per word (prefix, suffix, lexicon entry), and per
    letter the n-gram centred on it, with the word's first letter position."""
    start, end = words.start, words.end
    size = np.uint64(_BUCKETS)
    prefix = words.hash(start - 1, np.minimum(start + _AFFIX, end)) % size
    suffix = words.hash(np.maximum(end - _AFFIX, start), end + 1) % size
    whole = words.hash(start, end)
    at = np.minimum(np.searchsorted(lexicon, whole), max(len(lexicon) - 1, 0))
    known = lexicon[at] == whole if len(lexicon) else np.zeros(len(whole), bool)
    entry = np.where(known, at, len(lexicon)) + _BUCKETS
    letters = np.flatnonzero(words.inside)
    grams = words.hash(letters - 1, letters + 2) % size
    length = end - start
    return (np.stack([prefix.astype(np.int64), suffix.astype(np.int64), entry.astype(np.int64)], 1),
            grams.astype(np.int64), np.cumsum(length) - length)


def _largest(rows: np.ndarray) -> np.ndarray:
    """The largest value of each (short) row."""
    top = rows[:, 0].copy()
    for j in range(1, rows.shape[1]):
        np.maximum(top, rows[:, j], out=top)
    return top


def _emissions(weights: np.ndarray, features: tuple) -> np.ndarray:
    per_word, grams, first = features
    scores = weights[per_word].sum(1) + np.add.reduceat(weights[grams], first, axis=0)
    return np.exp(np.maximum(scores - _largest(scores)[:, None], -_SPREAD))


def _forward(emission: np.ndarray, transition: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Normalised forward messages of one long chain in which ``begins`` marks
    words that don't depend on the word before.

    The chain is cut into equal blocks that advance together, one word a step,
    each from every possible language before its first word; then the
    blocks are joined in order.
    """
    n, k = emission.shape
    steps = max(1, int(np.sqrt(n)))
    blocks = -(-n // steps)
    e = np.ones((blocks * steps, k), emission.dtype)
    e[:n] = emission
    e = np.ascontiguousarray(e.reshape(blocks, steps, k).transpose(1, 0, 2))
    at_step = np.flatnonzero(begins) % steps
    in_block = np.flatnonzero(begins)[np.argsort(at_step, kind="stable")] // steps
    bounds = np.searchsorted(np.sort(at_step), np.arange(steps + 1)).tolist()
    reach = np.empty((steps, blocks, k, k), emission.dtype)
    transition = transition.astype(emission.dtype)
    every = np.ones((k, k), emission.dtype)
    at = np.tile(np.eye(k, dtype=emission.dtype), (blocks, 1, 1))
    for i in range(steps):
        moved = (at.reshape(-1, k) @ transition).reshape(blocks, k, k)
        if bounds[i] < bounds[i + 1]:
            free = in_block[bounds[i]:bounds[i + 1]]
            moved[free] = at[free] @ every
        at = np.multiply(moved, e[i][:, None, :], out=reach[i])
        if i % _RESCALE == 0:
            at /= _largest(at.reshape(blocks, -1))[:, None, None]
    entry = np.empty((blocks, k), emission.dtype)
    state = np.full(k, 1.0 / k)
    for b in range(blocks):
        entry[b] = state
        state = state @ reach[-1, b]
        state /= state.sum()
    out = sum(entry[:, i, None] * reach[:, :, i] for i in range(k)).transpose(1, 0, 2).reshape(-1, k)[:n]
    return out / (out @ every[:, :1])


def _marginals(emission: np.ndarray, transition: np.ndarray, begins: np.ndarray) -> tuple:
    """Posterior language of each word, and the messages that make it up."""
    forward = _forward(emission, transition, begins)
    after = np.append(begins[1:], True)
    backward = _forward(emission[::-1], transition.T, after[::-1])[::-1]
    both = forward * backward / np.maximum(emission, 1e-30)
    return both / (both @ np.ones((both.shape[1], 1), both.dtype)), forward, backward


def train_language_model(texts: list[str], labels: list[str], passes: int = 6, splice: int = 3,
                         seed: int = 0) -> LanguageModel:
    """Fit the CRF to passages of known language.

    Passages are shuffled and ``splice`` of them at a time are joined to one
    training sequence, so the transitions are learned from text that switches.
    Gradient steps are AdaGrad on the log-likelihood of the word labels.
    """
    languages = sorted(set(labels))
    k = len(languages)
    if not k:
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((_BUCKETS + 1, 0)), np.zeros((0, 0)))
    order = np.random.default_rng(seed).permutation(len(texts))
    texts, truth = [texts[i] for i in order], np.array([languages.index(labels[i]) for i in order])
    all_words = Words(texts)
    whole, counts = np.unique(all_words.hash(all_words.start, all_words.end), return_counts=True)
    lexicon = whole[counts >= _LEXICON_MIN]
    weights = np.zeros((_BUCKETS + len(lexicon) + 1, k))
    moves = np.where(np.eye(k, dtype=bool), 2.0, 0.0)
    weights_sq, moves_sq = np.full(weights.shape, 1e-3), np.full(moves.shape, 1e-3)
    batches = []
    for a, b in slices(texts, 120_000):
        words = Words(texts[a:b])
        if len(words):
            passage = a + words.text
            batches.append((_features(words, lexicon), truth[passage],
                            np.append(True, passage[1:] // splice != passage[:-1] // splice)))
    for _ in range(passes):
        for features, label, begins in batches:
            emission, transition = _emissions(weights, features), np.exp(moves)
            posterior, forward, backward = _marginals(emission, transition, begins)
            error = np.eye(k)[label] - posterior
            per_word, grams, first = features
            rows = np.concatenate([per_word.ravel(), grams])
            letters = np.diff(np.append(first, len(grams)))
            errors = np.concatenate([np.repeat(error, per_word.shape[1], 0), np.repeat(error, letters, 0)])
            step = np.stack([np.bincount(rows, errors[:, j], len(weights)) for j in range(k)], 1) / len(label)
            step -= 1e-7 * weights
            inner = np.flatnonzero(~begins)
            pair = forward[inner - 1][:, :, None] * transition * backward[inner][:, None, :]
            pair /= pair.sum((1, 2), keepdims=True)
            seen = np.bincount(label[inner - 1] * k + label[inner], minlength=k * k).reshape(k, k)
            turn = (seen - pair.sum(0)) / len(label)
            weights_sq += step ** 2
            moves_sq += turn ** 2
            weights += 0.3 * step / np.sqrt(weights_sq)
            moves += 0.3 * turn / np.sqrt(moves_sq)
    return LanguageModel(languages, lexicon, weights.astype(np.float32), np.exp(moves))


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                       passages: int = 500, passage_chars: int = 400, seed: int = 7) -> LanguageModel:
    """Fit on a bounded sample of ``labelled``: about ``passages`` rows of each
    language, from each of which one passage of ``passage_chars`` characters at
    a seeded position is read. Rows without text or language are left out."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key"))
    rows = rows.where("text is not null and lang is not null")
    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))  # as small as the model's list of languages
    offset = F.pmod(F.xxhash64("key", F.lit(seed + 1)), F.greatest(F.length("text") - passage_chars, F.lit(1)))
    sample = (keyed_sample(rows.join(F.broadcast(counts), "lang"), "key", F.lit(float(passages)) / F.col("rows"), seed)
              .select("key", "lang", F.expr("text").substr((offset + 1).cast("int"), F.lit(passage_chars))
                      .alias("passage"))
              .toPandas().sort_values(["key", "lang", "passage"]))
    return train_language_model(sample["passage"].tolist(), sample["lang"].tolist(), seed=seed)


def _runs(best: np.ndarray, text: np.ndarray, n_texts: int, languages: list[str]) -> pa.Array:
    """Per text, the runs of words of one language: (lang, first word, words)."""
    begins = np.append(True, (best[1:] != best[:-1]) | (text[1:] != text[:-1])) if len(best) else np.zeros(0, bool)
    at = np.flatnonzero(begins)
    length = np.diff(np.append(at, len(best)))
    first_word = np.searchsorted(text, text[at])
    spans = pa.StructArray.from_arrays(
        [pa.array(np.array(languages, object)[best[at]], pa.string()), pa.array(at - first_word, pa.int32()),
         pa.array(length, pa.int32())], names=["lang", "first_word", "n_words"])
    offsets = np.searchsorted(text[at], np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def label_texts(model: LanguageModel, texts: list[str]) -> tuple[list, np.ndarray, pa.Array]:
    """Language, its share of the words and the language runs of each text."""
    langs, scores, spans = [], [], []
    names = np.array([*model.languages, UNDETERMINED], object)
    k = len(model.languages)
    for a, b in slices(texts):
        words = Words(texts[a:b])
        share = np.zeros((b - a, k + 1))
        best = np.zeros(0, np.int64)
        if len(words) and k:
            emission = _emissions(model.emission, _features(words, model.lexicon))
            begins = np.append(True, words.text[1:] != words.text[:-1])
            posterior, _, _ = _marginals(emission, model.transition, begins)
            best = posterior.argmax(1)
            share[:, :k] = np.stack([np.bincount(words.text, posterior[:, j], b - a) for j in range(k)], 1)
            share /= np.maximum(share.sum(1, keepdims=True), 1e-30)
        top = np.where(share.max(1) > 0, share.argmax(1), k)
        langs += names[top].tolist()
        scores.append(np.clip(share[np.arange(b - a), top], 0, 1))
        spans.append(_runs(best, words.text if len(best) else np.zeros(0, np.int64), b - a, model.languages or [""]))
    kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
    return (langs, np.concatenate(scores) if scores else np.zeros(0),
            pa.concat_arrays(spans) if spans else pa.array([], kind))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds lang_pred, score (its share of the words) and lang_spans (the runs
    of words in one language, in order).

    A text that is null, has no letter, or meets an untrained model is ``und``
    with score 0 and no spans. Languages that tie go to the first by name.
    Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())])
    label = text_function(lambda texts: label_texts(shared.value, texts), [
        ("lang_pred", "string", pa.string()), ("score", "double", pa.float64()),
        ("lang_spans", "array<struct<lang:string,first_word:int,n_words:int>>", pa.list_(span))])
    return add_fields(docs, label(F.col(text)), ["lang_pred", "score", "lang_spans"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    A third of the documents, by key hash, is held out of training, so that
    accuracy can be measured on it. Returns doc_id, held_out, lang_pred,
    score and lang_spans.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    model = fit_language_model(docs.where(~in_fold("doc_id", 3, 1) & F.col("doc_id").isNotNull()))
    out = identify_languages(docs.select("doc_id", "text"), model)
    return out.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score", "lang_spans")
