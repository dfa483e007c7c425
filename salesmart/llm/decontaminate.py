"""Find passages of a test set in training texts with an FM-index of each shard of documents.

A passage counts where 13 consecutive words of a test item occur, or a whole item that has fewer.
Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.

Each task cuts its documents into shards of a few megabytes. Of a shard, only stretches of words
that the test set uses can hold a passage; these are indexed:

* the suffix array gives the Burrows-Wheeler transform of the stretches;
* a wavelet matrix over it counts how often a word occurs before any row;
* all phrases are searched backwards at once, a word a step, and most drop out after a few;
* places come from sampled suffix positions, by stepping back to the nearest sample.

Overlapping finds are merged into spans that can be cut from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.batches import slices, text_bytes
from salesmart.session import stage

WINDOW = 13
#: Bytes of test items that are sent to the workers at a time; a larger set is searched in blocks.
ITEM_BYTES = 32 << 20
SAMPLE_EVERY = 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[ord("0"):ord("9") + 1] = _IN_WORD[ord("a"):ord("z") + 1] = _IN_WORD[0x80:] = True

RESULT = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
])


class Words:
    """The words of a column of texts: their letters, where they stand, and each text's first word."""

    def __init__(self, column: pa.Array):
        raw, offsets = text_bytes(column)
        raw = _LOWER[raw]
        inside = _IN_WORD[raw]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(raw)]
        first[edges] = inside[edges]  # a text's first letter starts a word, whatever the text before ends with
        self.starts = np.flatnonzero(first)
        letters = np.append(np.flatnonzero(first[inside]), np.count_nonzero(inside))
        self.sizes = np.diff(letters)
        self.texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self.sizes), [None, pa.py_buffer(letters.astype(np.int64)), pa.py_buffer(raw[inside])])
        self.first_of = np.searchsorted(self.starts, offsets)
        self.offsets = offsets


class Phrases:
    """The test set's vocabulary and its distinct windows, each with the items that hold it."""

    def __init__(self, items: list[tuple[str, str]]):
        words = Words(pa.array([text for _, text in items], pa.string()))
        self.vocabulary = pc.unique(words.texts)
        ids = pc.index_in(words.texts, self.vocabulary).to_numpy() + 1
        self.items = [item for item, _ in items]
        holders: dict[tuple[int, ...], set[int]] = {}
        for k, (start, stop) in enumerate(zip(words.first_of, words.first_of[1:])):
            for at in range(start, max(start + (stop > start), stop - WINDOW + 1)):
                holders.setdefault(tuple(ids[at:min(at + WINDOW, stop)].tolist()), set()).add(k)
        self.holders = [sorted(h) for h in holders.values()]
        self.sizes = np.array(list(map(len, holders)), np.int64)
        self.words = np.zeros((len(holders), WINDOW), np.int64)
        for row, phrase in zip(self.words, holders):
            row[:len(phrase)] = phrase
        self.shortest = int(self.sizes.min(initial=WINDOW))


class FmIndex:
    """An FM-index of word ids; 0 parts the stretches, stands at both ends and is in no phrase."""

    def __init__(self, text: np.ndarray):
        size = len(text)
        order = suffix_array(text)
        self.last = text[order - 1]  # of the first suffix, the text's last word: 0 as well
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels: list[tuple[int, np.ndarray, int]] = []
        now = self.last
        for bit in reversed(range(max(1, int(text.max(initial=0)).bit_length()))):
            ones = (now >> bit & 1).astype(bool)
            before = np.zeros(size + 1, np.int64)
            np.cumsum(ones, out=before[1:])
            zeros = size - int(before[-1])
            self.levels.append((bit, before, zeros))
            now = np.concatenate([now[~ones], now[ones]])
        # Every eighth place is sampled, and each stretch's first, since no step leads back over a 0.
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.place_of = np.cumsum(self.sampled) - 1
        self.places = order[self.sampled]

    def rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each word stands before each row of the transform."""
        start = np.zeros_like(row)
        for bit, before, zeros in self.levels:
            one = (word >> bit & 1).astype(bool)
            row = np.where(one, zeros + before[row], row - before[row])
            start = np.where(one, zeros + before[start], start - before[start])
        return row - start

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The phrases that occur, and the first and last row (exclusive) of each."""
        live, low, high = np.arange(len(phrases)), np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for at in range(phrases.shape[1] - 1, -1, -1):
            begun = sizes[live] > at
            word = phrases[live, at]
            known = word < len(self.below) - 1
            base = self.below[np.where(known, word, 0)]
            low = np.where(begun, base + self.rank(word, low), low)
            high = np.where(begun, base + self.rank(word, high), high)
            found = ~begun | (known & (low < high))
            live, low, high = live[found], low[found], high[found]
        return live, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of these rows begin."""
        places, waiting, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(waiting):
            done = self.sampled[rows]
            places[waiting[done]] = self.places[self.place_of[rows[done]]] + steps
            waiting, rows = waiting[~done], rows[~done]
            word = self.last[rows]
            rows, steps = self.below[word] + self.rank(word, rows), steps + 1
        return places


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The order of the suffixes, by doubling the compared length; of two zeros the earlier is less."""
    size, zeros = len(text), text == 0
    rank = np.where(zeros, np.cumsum(zeros) - 1, text + np.count_nonzero(zeros)).astype(np.int64)
    step = 1
    while True:
        key = rank * (rank.max(initial=0) + 2)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        new = np.zeros(size, np.int64)
        new[order[1:]] = np.cumsum(sorted_key[1:] != sorted_key[:-1])
        if new.max(initial=0) == size - 1 or step >= size:
            return order
        rank, step = new, step * 2


def find_in_shard(column: pa.Array, phrases: Phrases) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Search a column of texts: its words, which of them are hit, and the pairs of text and item."""
    words = Words(column)
    count = len(words.starts)
    ids = pc.fill_null(pc.index_in(words.texts, phrases.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    cut = np.ones(count + 1, bool)  # whether a stretch can't go on from the word before
    cut[:-1] = ids == 0
    cut[1:-1] |= ids[:-1] == 0
    cut[words.first_of] = True
    edges = np.flatnonzero(cut)
    long = np.diff(edges) >= phrases.shortest
    long &= ids[edges[:-1]] > 0 if len(edges) > 1 else False
    starts, sizes = edges[:-1][long], np.diff(edges)[long]
    none = np.zeros(0, np.int64)
    if not len(starts) or not len(phrases.sizes):
        return words, np.zeros(count, bool), none, none
    # The stretches end to end, with a 0 before each and at the end; word_of leads back to the words.
    places = np.cumsum(sizes + 1) - sizes
    text = np.zeros(int(sizes.sum()) + len(sizes) + 1, np.int64)
    word_of = np.repeat(starts - places, sizes + 1)
    word_of = np.append(word_of, 0) + np.arange(len(text))
    inside = np.ones(len(text), bool)
    inside[places - 1] = inside[-1] = False
    # each stretch's 0 shares the shift of its words
    text[inside] = ids[word_of[inside]]
    index = FmIndex(text)
    found, low, high = index.search(phrases.words, phrases.sizes)
    times = high - low
    rows = np.repeat(low - np.cumsum(times) + times, times) + np.arange(int(times.sum()))
    phrase = np.repeat(found, times)
    at = word_of[index.locate(rows)]
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + phrases.sizes[phrase], -1)
    text_of = np.searchsorted(words.first_of, at, side="right") - 1
    pairs = np.unique(np.stack([text_of, phrase]), axis=1) if len(at) else np.zeros((2, 0), np.int64)
    holders = [phrases.holders[p] for p in pairs[1]]
    texts = np.repeat(pairs[0], list(map(len, holders)))
    return words, np.cumsum(change[:-1]) > 0, texts, np.array([k for h in holders for k in h], np.int64)


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", found: str = "passages") -> DataFrame:
    """Add ``found``: what each text shares with the test items.

    Its fields: n_words; n_hit, the words inside any passage; items, the ids (as strings, sorted) of
    the items with a passage in the text; spans, the passages merged, as byte offsets in the UTF-8
    text. A null or empty text has no words. Items without a word, and nulls, match nothing. A
    column of the same name as ``found`` is replaced.
    """
    items = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("words")).dropna()
    total = items.agg(F.sum(F.octet_length("words") + 64)).first()[0] or 0
    blocks = max(1, ceil(total / ITEM_BYTES))
    docs = docs.withColumn(found, F.lit(None).cast(RESULT))
    for block in range(blocks):
        some = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block)
        docs = _search(docs, sorted(tuple(r) for r in some.collect()), text, found)
        if block + 1 < blocks:
            docs = stage(docs, "passages")  # a worker holds one block of items at a time
    return docs


def contaminated(passages: Column) -> Column:
    """Whether passages make up a twentieth of a text's words or more."""
    return (passages["n_hit"] > 0) & (20 * passages["n_hit"] >= passages["n_words"])


def keep_clean(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that aren't contaminated by the items, with all their columns."""
    found = find_passages(docs, items, text, found="_passages")
    return found.where(~contaminated(F.col("_passages"))).drop("_passages")


def _search(docs: DataFrame, items: list[tuple[str, str]], text: str, found: str) -> DataFrame:
    """Search one block of items and join what it finds to what is in ``found`` already."""
    phrases = docs.sparkSession.sparkContext.broadcast(Phrases(items))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text):
                yield batch.set_column(names.index(found), found, search_batch(batch.column(text), phrases.value, batch.column(found)))

    return docs.mapInArrow(run, docs.schema)


def search_batch(column: pa.Array, phrases: Phrases, earlier: pa.Array) -> pa.Array:
    words, hit, texts, holders = find_in_shard(column, phrases)
    results = [{"n_words": n, "n_hit": 0, "items": [], "spans": []} for n in np.diff(words.first_of).tolist()]
    for k, holder in zip(texts.tolist(), holders.tolist()):
        results[k]["items"].append(phrases.items[holder])
    for k in np.unique(texts).tolist():
        mine = slice(words.first_of[k], words.first_of[k + 1])
        edge = np.diff(np.concatenate([[0], hit[mine].astype(np.int8), [0]]))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
        starts, sizes = words.starts[mine] - words.offsets[k], words.sizes[mine]
        results[k]["spans"] = [{"start": a, "end": b} for a, b in zip(starts[first].tolist(), (starts[last] + sizes[last]).tolist())]
        results[k]["n_hit"] = int(hit[mine].sum())
    for k in np.flatnonzero(earlier.is_valid()).tolist():
        if (old := earlier[k].as_py())["items"]:
            results[k] = _joined(results[k], old, words.starts[words.first_of[k]:words.first_of[k + 1]] - words.offsets[k])
    for r in results:
        r["items"] = sorted(set(r["items"]))
    return pa.array(results, earlier.type)


def _joined(one: dict, other: dict, starts: np.ndarray) -> dict:
    """The finds of two blocks of items in one text, whose words begin at ``starts``."""
    spans: list[dict] = []
    for span in sorted(one["spans"] + other["spans"], key=lambda s: s["start"]):
        # Spans become one if they overlap or no word stands between them.
        if spans and np.searchsorted(starts, span["start"]) <= np.searchsorted(starts, spans[-1]["end"]):
            spans[-1]["end"] = max(spans[-1]["end"], span["end"])
        else:
            spans.append(dict(span))
    hit = sum(int(np.searchsorted(starts, s["end"]) - np.searchsorted(starts, s["start"])) for s in spans)
    return {"n_words": one["n_words"], "n_hit": hit, "items": one["items"] + other["items"], "spans": spans}
