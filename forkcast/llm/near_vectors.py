"""Near-duplicate embeddings through product quantisation.

Vectors are dealt to coarse inverted lists; what the list's centre leaves over is
stored as one code per subspace. A vector looks into every list that may hold
a neighbour, rates the codes there by table lookup, and computes the cosine
only for those that the quantisation error leaves possible.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.columns import keyed_sample
from forkcast.llm.components import connected_components
from forkcast.llm.vectors import is_complete, matrix
from forkcast.session import shared_dir

_SUBSPACES = 8
_CODES = 256
_TILE = 512


def _k_means(rows: np.ndarray, k: int, seed: int, rounds: int = 8) -> np.ndarray:
    k = max(1, min(k, len(rows)))
    centres = rows[np.random.default_rng(seed).permutation(len(rows))[:k]].copy()
    for _ in range(rounds):
        near = _distances(rows, centres).argmin(1)
        size = np.bincount(near, minlength=k)
        total = np.stack([np.bincount(near, rows[:, j], k) for j in range(rows.shape[1])], 1)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres."""
    return (rows ** 2).sum(1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(1)


@dataclass
class Quantiser:
    """Coarse centres, and for each subspace the code vectors of residuals."""

    centres: np.ndarray
    books: list[np.ndarray]
    cuts: list[int]

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int, seed: int = 5) -> Quantiser:
        centres = _k_means(rows, lists, seed)
        rest = rows - centres[_distances(rows, centres).argmin(1)]
        cuts = np.linspace(0, rows.shape[1], min(_SUBSPACES, rows.shape[1]) + 1).astype(int).tolist()
        return cls(centres, [_k_means(rest[:, a:b], _CODES, seed) for a, b in zip(cuts[:-1], cuts[1:], strict=True)],
                   cuts)

    def encode(self, rest: np.ndarray) -> np.ndarray:
        return np.stack([_distances(rest[:, a:b], book).argmin(1)
                         for a, b, book in zip(self.cuts[:-1], self.cuts[1:], self.books, strict=True)], 1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([book[codes[:, i]] for i, book in enumerate(self.books)], 1)

    def probes(self, rows: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, list, own) for every list whose border lies within ``reach`` of
        the row; no point within that distance can be in any other list."""
        far = _distances(rows, self.centres)
        home = far.argmin(1)
        apart = np.sqrt(np.maximum(_distances(self.centres, self.centres), 1e-30))
        border = (far - far.min(1, keepdims=True)) / (2 * apart[home])
        border[np.arange(len(rows)), home] = 0
        row, cell = np.nonzero(border <= reach)
        return row, cell, home[row] == cell


def _lookup(model: Quantiser, centre: np.ndarray, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Squared distances of rows to coded vectors of one list, summed from one
    table per subspace."""
    rest = rows - centre
    total = np.zeros((len(codes), len(rows)))
    for i, book in enumerate(model.books):
        total += _distances(book, rest[:, model.cuts[i]:model.cuts[i + 1]])[codes[:, i]]
    return total.T


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of a[i] and b[i] for every i; root names each position's
    group by its smallest position."""
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def _join_block(block: pd.DataFrame, model: Quantiser, threshold: float) -> pd.DataFrame:
    """Links between the visitors and the residents of one block of a list: how
    many rows link to each visitor, and for every vector one that stands for all
    that links join to it here."""
    raw = np.stack(block["vector"].to_numpy())
    unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
    resident = block["resident"].to_numpy()
    node, copies = block["node"].to_numpy(), block["copies"].to_numpy()
    home, guest = np.flatnonzero(resident), np.flatnonzero(~resident)
    if not len(home) or not len(guest):
        return pd.DataFrame({"node": [], "n_links": [], "other": []}).astype("int64")
    centre = model.centres[block["cell"].iloc[0]]
    codes = model.encode(unit[home] - centre)
    error = np.linalg.norm(unit[home] - centre - model.decode(codes), axis=1)
    limit = (np.sqrt(2 - 2 * threshold) + error + 1e-6) ** 2
    links = np.zeros(len(guest), np.int64)
    root = np.arange(len(block))
    for begin in range(0, len(guest), _TILE):
        tile = guest[begin:begin + _TILE]
        g, h = np.nonzero(_lookup(model, centre, codes, unit[tile]) <= limit)
        for a in range(0, len(g), 100_000):
            gg, hh = g[a:a + 100_000], h[a:a + 100_000]
            cosine = np.einsum("ij,ij->i", unit[tile[gg]], unit[home[hh]])
            linked = (cosine >= threshold) & (node[tile[gg]] != node[home[hh]])
            gg, hh = gg[linked] + begin, hh[linked]
            links += np.bincount(gg, copies[home[hh]], len(guest)).astype(np.int64)
            _unite(root, guest[gg], home[hh])
    return pd.DataFrame({"node": np.concatenate([node[guest], node[home]]),
                         "n_links": np.concatenate([links, np.zeros(len(home), np.int64)]),
                         "other": node[root[np.concatenate([guest, home])]]})


def link_near_vectors(vectors: DataFrame, threshold: float = 0.93, list_rows: int = 2048, block_rows: int = 4096,
                      sample_rows: int = 20_000, complete: bool = True) -> DataFrame:
    """(id, label, vector) rows with n_links and component_id.

    Rows link if their labels are equal and their cosine, in double precision,
    is at least ``threshold``. n_links counts a row's links, component_id is the
    smallest id that links lead to. Rows with a null label, or a vector that is
    null, zero or has null or non-finite components, link with nothing.

    Equal vectors are compared once, for all of their rows. The quantiser is
    fitted to about ``sample_rows`` vectors and has a list for each
    ``list_rows`` rows of the average label; every row is indexed. With
    ``complete`` a vector visits all lists that can hold a neighbour, so no link
    is missed. Otherwise it visits those that hold one unless its offset points
    straight at another list, which is far less in many dimensions. Lists
    are joined in blocks of about ``block_rows`` rows a side.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    wide = vectors.select("id", "label", F.transform("vector", lambda x: x.cast("double")).alias("vector"))
    fit = is_complete("vector") & F.col("label").isNotNull() & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    alike = (wide.where(fit).groupBy("label", "vector")
             .agg(F.count(F.lit(1)).alias("copies")).withColumn("node", F.monotonically_increasing_id()).checkpoint())
    rows, labels, width = alike.agg(F.count(F.lit(1)), F.countDistinct("label"), F.max(F.size("vector"))).first()
    result = alike.select("label", "vector", "copies", "node")
    if rows:
        sample = keyed_sample(alike, "vector", sample_rows / rows, 3).select("vector").toArrow().combine_chunks()
        sample = matrix(sample.column("vector").combine_chunks() if len(sample) else pa.array([], pa.list_(pa.float64())), width)
        if not len(sample):
            sample = np.eye(1, width)
        sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        model = Quantiser.fit(sample, max(1, round(rows / labels / list_rows)))
        reach = np.sqrt(2 - 2 * threshold) * (1.0 if complete else min(1.0, 4 / np.sqrt(width)))
        shared = spark.sparkContext.broadcast(model)

        def visit(batches):
            for batch in batches:
                raw = matrix(batch.column("vector"), width)
                row, cell, own = shared.value.probes(raw / np.linalg.norm(raw, axis=1, keepdims=True), reach + 1e-9)
                row, cell = np.concatenate([row, row[own]]), np.concatenate([cell, cell[own]])
                resident = np.arange(len(row)) >= len(own)
                dense = pa.FixedSizeListArray.from_arrays(raw[row].reshape(-1), width).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").take(pa.array(row)), pa.array(cell.astype(np.int32)), pa.array(resident),
                     batch.column("node").take(pa.array(row)), batch.column("copies").take(pa.array(row)), dense],
                    names=["label", "cell", "resident", "node", "copies", "vector"])

        kind = alike.schema["label"].dataType.simpleString()
        visits = alike.mapInArrow(visit, f"label {kind}, cell int, resident boolean, node long, copies long, vector array<double>")
        # Blocks of residents meet blocks of visitors: each row goes to all blocks of the other side.
        visits = visits.checkpoint()
        sizes = (visits.groupBy("label", "cell").agg(
            F.ceil(F.count_if("resident") / block_rows).alias("homes"),
            F.ceil(F.count_if(~F.col("resident")) / block_rows).alias("guests")))
        dealt = visits.join(sizes, ["label", "cell"])
        own = F.when(F.col("resident"), F.pmod(F.xxhash64("node"), F.col("homes"))).otherwise(F.pmod(F.xxhash64("node"), F.col("guests")))
        other = F.explode(F.sequence(F.lit(0), F.greatest(F.when(F.col("resident"), F.col("guests")).otherwise(F.col("homes")), F.lit(1)) - 1))
        dealt = dealt.withColumn("own", own).withColumn("meets", other)
        dealt = dealt.withColumn("home", F.when(F.col("resident"), F.col("own")).otherwise(F.col("meets")))
        dealt = dealt.withColumn("guest", F.when(F.col("resident"), F.col("meets")).otherwise(F.col("own")))
        joined = (dealt.groupBy("label", "cell", "home", "guest")
                  .applyInPandas(lambda block: _join_block(block, shared.value, threshold),
                                 "node long, n_links long, other long").checkpoint())
        counts = joined.groupBy("node").agg(F.sum("n_links").alias("others"))
        found = connected_components(joined.select(F.col("node").alias("a"), F.col("other").alias("b")))
        result = (result.join(counts, "node", "left")
                  .join(found.select(F.col("node"), "component"), "node", "left")
                  .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                          F.coalesce("component", "node").alias("component")))
    else:
        result = result.select("label", "vector", F.lit(0).cast("long").alias("n_links"), F.col("node").alias("component"))
    placed = wide.join(result, ["label", "vector"], "left").select("id", "n_links", "component").checkpoint()
    least = placed.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return placed.join(least, "component", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("smallest", "id").alias("component_id"))


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels: vec_id,
    n_links, component_id and kept (whether the vector stands for its group)."""
    rows = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    found = link_near_vectors(rows.select(F.col("vec_id").cast("long").alias("id"), "label", F.col("embedding").alias("vector")))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))
