"""Byte-level BPE for rank files: every merge is replayed over many words at once.

Texts are split into words, and the words not seen before are laid end to end. An inverted index leads
from each pair of neighbouring tokens to the places where it occurs. Merges are applied in the order of
their ranks, each at all of its places, and only the pairs with the new token's two neighbours are
entered anew. So a merge costs what its own places cost, however many words there are.

A rank file names tokens, not merges: any two neighbours whose bytes together are a token may merge, and
the token's rank is the merge's rank. A pair is therefore known by where it starts and by that token.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from salesmart.llm.batches import forget_older_half, slices
from salesmart.llm.bpe import NOT_PLAIN, PLAIN_WORDS, WORDS

#: Bytes of new words that are laid end to end; a longer word is replayed by itself.
CORPUS_BYTES = 1 << 20
#: Text bytes that are split into words at a time.
SLICE_BYTES = 1 << 21
#: Words whose ids a worker remembers, and their greatest length; when full, it forgets the older half.
CACHED_WORDS, CACHED_LENGTH = 1 << 19, 64
_ID_BITS = 32


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The tokens of a rank file, which has a token in base64 and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, map(bytes.split, content.splitlines()))}


class Ranks:
    """The tokens of a rank file and the pairs that may merge; a token's id is its rank."""

    def __init__(self, content: bytes):
        self.id_of = read_ranks(content)
        self.bytes_of = {i: token for token, i in self.id_of.items()}
        self.byte_ids = np.array([self.id_of[bytes([b])] for b in range(256)], np.int32)
        self.merged = {}  # both ids of a pair, packed in one number -> id of the pair's token
        for token, i in self.id_of.items():
            for cut in range(1, len(token)):
                left, right = self.id_of.get(token[:cut]), self.id_of.get(token[cut:])
                if left is not None and right is not None:
                    self.merged[left << _ID_BITS | right] = i
        self.merged_bytes = np.array([[self.id_of.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)], np.int32)


def replay(words: list[bytes], ranks: Ranks) -> list[np.ndarray]:
    """The token ids of each word (none may be empty), by one pass through the merges for all of them.

    Where a merge makes a pair of an earlier rank, that pair goes first, as it would in its word alone.
    """
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    pair = ranks.merged_bytes[data[:-1], data[1:]]
    pair[ends[:-1] - 1] = -1  # a pair doesn't reach into the next word
    places = np.flatnonzero(pair >= 0)
    places = places[np.argsort(pair[places], kind="stable")]
    found, starts = np.unique(pair[places], return_index=True)
    index: dict[int, list[int] | np.ndarray] = dict(zip(found.tolist(), np.split(places, starts[1:])))

    total = len(data)
    token = array("i", ranks.byte_ids[data].tobytes())  # the id of the token that starts here, or -1
    after = array("q", range(1, total + 1))  # where the next token starts
    before = array("q", range(-1, total - 1))
    first = bytearray(total + 1)  # 1 where a word starts
    for end in (0, *ends.tolist()):
        first[end] = 1
    merged, queue = ranks.merged.get, found.tolist()
    heapq.heapify(queue)

    def enter(rank: int, place: int) -> None:
        if rank in index:
            index[rank].append(place)
        else:
            index[rank] = [place]
            heapq.heappush(queue, rank)

    while queue:
        rank = heapq.heappop(queue)
        size = len(ranks.bytes_of[rank])
        waiting = sorted(index.pop(rank), reverse=True)  # the leftmost place comes off first
        while waiting:
            here = waiting.pop()
            if token[here] < 0:
                continue
            right = after[here]
            if right - here >= size or after[right] - here != size:
                continue  # one of the two has been merged since
            token[here], token[right] = rank, -1
            beyond = after[here] = after[right]
            earliest = rank
            if not first[beyond]:
                before[beyond] = here
                new = merged(rank << _ID_BITS | token[beyond])
                if new is not None:
                    enter(new, here)
                    earliest = min(earliest, new)
            if not first[here]:
                left = before[here]
                new = merged(token[left] << _ID_BITS | rank)
                if new is not None:
                    enter(new, left)
                    earliest = min(earliest, new)
            if earliest < rank and waiting:
                index[rank] = waiting
                heapq.heappush(queue, rank)
                break
    ids = np.frombuffer(token, np.int32)
    return [part[part >= 0] for part in np.split(ids, ends[:-1])]


class CorpusEncoder:
    """Texts to token ids; remembers the packed ids of words seen before."""

    def __init__(self, content: bytes):
        self.ranks = Ranks(content)
        self.known: dict[str, bytes] = {}

    def _learn(self, words: Iterable[str]) -> None:
        rest, size = [], 0
        for word in words:
            data = word.encode()
            whole = self.ranks.id_of.get(data)
            if whole is not None:  # a word that is a token is never merged
                self.known[word] = array("i", [whole]).tobytes()
                continue
            if rest and size + len(data) > CORPUS_BYTES:
                self._replay(rest)
                rest, size = [], 0
            rest.append((word, data))
            size += len(data)
        if rest:
            self._replay(rest)

    def _replay(self, words: list[tuple[str, bytes]]) -> None:
        for (word, _), ids in zip(words, replay([data for _, data in words], self.ranks)):
            self.known[word] = ids.tobytes()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text. Words of all texts that aren't known yet are replayed together."""
        split = [(WORDS if NOT_PLAIN.search(t) else PLAIN_WORDS).findall(t) for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            forget_older_half(self.known)
            new = set().union(*split).difference(self.known)
        self._learn(new)
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
        for word in new:
            if len(word) > CACHED_LENGTH:
                del self.known[word]


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> CorpusEncoder:
    return CorpusEncoder(content)


@lru_cache(maxsize=2)
def _tokens(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(content).items()}


def _rank_file(docs: DataFrame, path: str):
    with open(path, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_with_ranks(docs: DataFrame, rank_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by ``ids``, its token ids (array of int); other columns stay.

    Strings that look like special tokens are ordinary text. A null or empty text has no ids. The rank
    file is read once on the driver and sent to the workers. A column that already has the name ``ids``
    is replaced.
    """
    content = _rank_file(docs, rank_path)
    kept = [c for c in docs.columns if c not in (text, ids)]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for whole in batches:
            for batch in slices(whole, text, SLICE_BYTES):
                found = list(encoder.encode([t or "" for t in batch.column(text).to_pylist()]))
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], [*kept, ids])

    return docs.select(*kept, text).mapInArrow(run, schema)


def decode_with_ranks(docs: DataFrame, rank_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``: the bytes of the token ids in the column ``ids``; null ids give no bytes.

    A column that already has the name ``decoded`` is replaced.
    """
    content = _rank_file(docs, rank_path)
    kept = [c for c in docs.columns if c != decoded]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(decoded, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = _tokens(content.value).__getitem__
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                column = batch.column(ids)
                found = [b"".join(map(bytes_of, column[i].values.to_numpy().tolist())) if column[i].is_valid else b""
                         for i in range(len(column))]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.binary())], [*kept, decoded])

    return docs.select(*kept).mapInArrow(run, schema)
