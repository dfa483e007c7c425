"""Quality scores from gradient-boosted trees over document statistics.

Statistics are shares of kinds of characters, word lengths and repetition, so they mean the same in any
language. Training sorts each statistic into up to 64 bins once; trees then grow from histograms of
gradients, level by level. For scoring, all trees lie in flat arrays, and numpy moves every document down
one level of every tree at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.batches import slices, text_bytes
from salesmart.session import stage

#: Labelled documents that a model is fitted on, at most; chosen by a hash of their ids.
SAMPLE = 20_000
#: Text bytes measured at a time. A worker holds some dozen numbers for each of them.
MEASURED = 1 << 20
BINS = 64
DEPTH = 4
TREES = 80
RATE = 0.15
#: Least sum of second derivatives on either side of a split, and what is added to it against overfitting.
LEAST, RIDGE = 2.0, 1.0

_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:'\"()-", b"!?", b"#*$%&|<>", b" \t\n\v\f\r", bytes(range(0x80, 0x100))]
_KIND = np.full(256, len(_KINDS), np.int64)
for _k, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _k
_SPACE = 6
NAMES = ("upper", "lower", "digits", "stops", "exclaims", "symbols", "spaces", "beyond_ascii", "others",
         "length", "word_length", "distinct_words", "distinct_triples")


def statistics(column: pa.Array) -> np.ndarray:
    """The statistics NAMES of each text, a row each; all are 0 for a null or empty text."""
    raw, offsets = text_bytes(column)
    texts, sizes = len(column), np.diff(offsets)
    kind = _KIND[raw]
    text_of = np.repeat(np.arange(texts), sizes)
    kinds = len(_KINDS) + 1
    counts = np.bincount(text_of * kinds + kind, minlength=texts * kinds).reshape(texts, kinds)
    inside = kind != _SPACE
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (text_of[1:] != text_of[:-1])
    letters = np.append(np.flatnonzero(first[inside]), np.count_nonzero(inside))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(letters) - 1, [None, pa.py_buffer(letters), pa.py_buffer(raw[inside])])
    word = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    owner = text_of[first]
    n_words = np.bincount(owner, minlength=texts)
    single = _distinct(owner, word, texts)
    # Three ids in one number; the rare clash of two triples only makes a text look slightly more repetitive.
    triple = (word[:-2] * 1_000_003 + word[1:-1]) * 1_000_003 + word[2:]
    whole = owner[:-2] == owner[2:]
    triples = _distinct(owner[:-2][whole], triple[whole] & ((1 << 40) - 1), texts)
    share = lambda a, b: a / np.maximum(b, 1)
    return np.column_stack([share(counts, sizes[:, None]), np.log1p(sizes), share(counts.sum(1) - counts[:, _SPACE], n_words),
                            share(single, n_words), share(triples, n_words - 2)])


def _distinct(owner: np.ndarray, value: np.ndarray, owners: int) -> np.ndarray:
    """How many different values each owner has."""
    keys = np.sort(owner << 40 | value)
    new = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.zeros(0, bool)
    return np.bincount(keys[new] >> 40, minlength=owners)


@dataclass
class Trees:
    """All trees end to end: inner nodes send rows with ``statistic <= limit`` left; leaves lead to themselves."""

    base: float
    roots: np.ndarray
    statistic: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        node = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        at = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            node = np.where(rows[at, self.statistic[node]] <= self.limit[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-self.base - self.value[node].sum(axis=1)))


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit trees to 0/1 labels by their log-loss. Without labels of both kinds every score is their share."""
    width = len(NAMES)
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []  # statistic, limit, left, right, value
    roots: list[int] = []
    if len(np.unique(labels)) == 2:
        edges = [np.unique(np.quantile(rows[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) for k in range(width)]
        bins = np.column_stack([np.searchsorted(edges[k], rows[:, k]) for k in range(width)])
        total = np.full(len(rows), base)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-total))
            roots.append(len(nodes))
            nodes.append([0, np.inf, len(nodes), len(nodes), 0.0])
            total += _grow(nodes, roots[-1], bins, edges, labels - chance, chance * (1 - chance))
    table = np.array(nodes).reshape(-1, 5)
    whole = lambda k: table[:, k].astype(np.int64)
    return Trees(base, np.array(roots, np.int64), whole(0), table[:, 1], whole(2), whole(3), table[:, 4])


def _grow(nodes: list[list[float]], root: int, bins: np.ndarray, edges: list[np.ndarray], slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """Grow one tree level by level; returns what it adds to each row's log-odds."""
    where = np.full(len(bins), root)
    open_nodes = [root]
    for _ in range(DEPTH):
        rank = {n: i for i, n in enumerate(open_nodes)}
        place = np.full(len(nodes), -1)
        place[open_nodes] = range(len(open_nodes))
        mine = np.flatnonzero(place[where] >= 0)
        histograms = np.zeros((2, len(open_nodes), len(edges), BINS))
        for k in range(len(edges)):
            key = place[where[mine]] * BINS + bins[mine, k]
            for h, weight in zip(histograms, (slope, curve)):
                h[:, k] = np.bincount(key, weight[mine], len(open_nodes) * BINS).reshape(-1, BINS)
        g, c = histograms.cumsum(axis=3)
        all_g, all_c = g[..., -1:], c[..., -1:]
        gain = g**2 / (c + RIDGE) + (all_g - g) ** 2 / (all_c - c + RIDGE) - all_g**2 / (all_c + RIDGE)
        gain[(c < LEAST) | (all_c - c < LEAST)] = 0
        following = []
        for n, i in rank.items():
            k, cut = np.unravel_index(np.argmax(gain[i]), gain[i].shape)
            if gain[i, k, cut] <= 1e-6 or cut >= len(edges[k]):
                continue
            left = len(nodes)
            nodes[n][:4] = [int(k), edges[k][cut], left, left + 1]
            nodes += [[0, np.inf, left, left, 0.0], [0, np.inf, left + 1, left + 1, 0.0]]
            rows = np.flatnonzero(where == n)
            where[rows] = left + (bins[rows, k] > cut)
            following += [left, left + 1]
        open_nodes = following
        if not open_nodes:
            break
    sums = [np.bincount(where, weight, len(nodes)) for weight in (slope, curve)]
    values = RATE * sums[0] / (sums[1] + RIDGE)
    for n in np.unique(where).tolist():
        nodes[n][4] = float(values[n])
    return values[where]


def with_statistics(docs: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """Replace the column ``text`` by ``into``, an array of its statistics; other columns stay."""
    kept = [c for c in docs.columns if c not in (text, into)]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(into, T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text, MEASURED):
                found = statistics(batch.column(text))
                offsets = np.arange(len(found) + 1, dtype=np.int32) * len(NAMES)
                array = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), array], [*kept, into])

    return docs.select(*kept, text).mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the fifth that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def chosen_labels(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """(doc_id, label) of the labelled documents to learn from: all that aren't held out, or somewhat over SAMPLE.

    If there are more, those with the smallest hashes of their ids stay. They are counted first, so
    that tasks pick by a limit for the hash, and what they pick together doesn't grow with their number.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), F.col(label).cast("int").alias("label"))
    count = docs.select("doc_id").where(~held_out()).join(known, "doc_id").count()
    if count > 1.2 * SAMPLE:
        known = known.where(F.xxhash64("doc_id") < int((1.2 * SAMPLE / count - 0.5) * 2**64))
    return stage(known.where(~held_out()), "chosen_labels")


def fit_on(measured: DataFrame, chosen: DataFrame) -> Trees:
    """Fit a model to the documents of ``measured`` (doc_id, statistics) with ``chosen_labels``, at most SAMPLE of them."""
    rows = (measured.join(F.broadcast(chosen), "doc_id").select("doc_id", "statistics", "label")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE).collect())
    return fit(np.array([r["statistics"] for r in rows]).reshape(-1, len(NAMES)), np.array([r["label"] for r in rows], np.int64))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a model learnt from ``labels`` (doc_id, quality).

    Result: doc_id, held_out and score (0 to 1, higher for better). Null and empty texts get a score like
    others. Repeated ids give repeated rows; a row without an id is never learnt from.
    """
    measured = stage(with_statistics(docs.select("doc_id", "text")), "statistics")
    model = docs.sparkSession.sparkContext.broadcast(fit_on(measured, chosen_labels(measured, labels)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy().reshape(-1, len(NAMES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(model.value.scores(rows))],
                                             ["doc_id", "held_out", "score"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("held_out", T.BooleanType()), T.StructField("score", T.DoubleType())])
    return measured.select("doc_id", held_out().alias("held_out"), "statistics").mapInArrow(run, schema)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents with a score of ``least`` or more, with all their columns."""
    chosen = chosen_labels(docs, labels)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    model = docs.sparkSession.sparkContext.broadcast(fit_on(with_statistics(labelled), chosen))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", MEASURED):
                yield batch.filter(pa.array(model.value.scores(statistics(batch.column("text"))) >= least))

    return docs.mapInArrow(run, docs.schema)
