"""Byte-level BPE as a streaming transducer: constant working memory for texts of any length.

Merging works on a whole word at once, so the last tokens of a half-read word may still change.
How far back a change can reach follows from the merge list alone. Suppose two words agree up to
some byte. A merge ``(left, right)`` across that byte makes their tokens differ ``len(left)`` bytes
further back, and only a later merge whose right part starts with ``left`` can carry the difference
on. The longest such chain is the *lookahead*: tokens that end at least so many bytes before the
end of what has been read are final. The encoder emits those and forgets them.

The decoder turns token bytes into text piece by piece; bytes of an unfinished character wait for
the next token, and bytes that can't be text become U+FFFD.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from salesmart.llm.batches import forget_older_half, slices

#: Splits text into words before merging: contractions, letters, digits, other signs, white space.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The same in the standard library's terms, twice as fast, and characters that these terms may class otherwise.
PLAIN_WORDS = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
NOT_PLAIN = re.compile("[\x1c-\x1f%s\U00010000-\U0010ffff]" % "".join(
    c for c in map(chr, range(0x80, 0x10000)) if unicodedata.category(c) in ("Nl", "No")))
#: Words whose ids a worker remembers; it forgets the older half when there are more.
CACHED_WORDS = 1 << 19
_ID_BITS = 24


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary.

    Visible Latin-1 characters stand for their own code; the other bytes take the characters
    from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int | None:
    """Bytes after a token's end that can still change it; None if the merge list sets no bound.

    The chain argument needs every part to be made by an earlier merge than the one using it.
    """
    made = {bytes([b]) for b in range(256)}
    reach: dict[bytes, int] = {}
    longest = 0
    for left, right in merges:
        if left not in made or right not in made:
            return None
        made.add(left + right)
        carried = max((reach.get(right[:k], 0) for k in range(1, len(right) + 1)), default=0)
        here = len(left) + carried
        reach[left] = max(reach.get(left, 0), here)
        longest = max(longest, here)
    return longest


class Bpe:
    """Vocabulary, merges and lookahead of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        byte_of = byte_alphabet()
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = [(as_bytes(a), as_bytes(b)) for a, b in pairs]
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {i: token for token, i in ids.items()}
        self.bytes_of |= {i: content.encode() for content, i in self.specials.items()}
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.lookahead = sufficient_lookahead(merges)
        self.step = {}  # (left id, right id) -> (rank of the merge, id of the result), both packed in one number
        for rank, (a, b) in enumerate(merges):
            self.step.setdefault(ids[a] << _ID_BITS | ids[b], rank << _ID_BITS | ids[a + b])
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None

    def merge(self, data: bytes) -> list[int]:
        """The token ids of one word, by applying the merges in the order of their ranks."""
        ids = [self.byte_ids[b] for b in data]
        return self._merge_short(ids) if len(ids) <= 48 else self._merge_long(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        step, none = self.step.get, 1 << 62
        found = [step(a << _ID_BITS | b, none) for a, b in zip(ids, ids[1:])]
        while found:
            best = min(found)
            if best == none:
                break
            i = found.index(best)
            merged = best & ((1 << _ID_BITS) - 1)
            ids[i:i + 2] = [merged]
            del found[i]
            if i:
                found[i - 1] = step(ids[i - 1] << _ID_BITS | merged, none)
            if i < len(found):
                found[i] = step(merged << _ID_BITS | ids[i + 1], none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """As _merge_short, with a heap of candidate merges and links between neighbours."""
        step, end = self.step.get, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(m, i) for i in range(end - 1) if (m := step(ids[i] << _ID_BITS | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            found, i = heapq.heappop(heap)
            j = after[i] if ids[i] >= 0 else end
            if j >= end or step(ids[i] << _ID_BITS | ids[j]) != found:
                continue  # one of the two has been merged since
            ids[i], ids[j] = found & ((1 << _ID_BITS) - 1), -1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
                if (m := step(ids[i] << _ID_BITS | ids[after[i]])) is not None:
                    heapq.heappush(heap, (m, i))
            if before[i] >= 0 and (m := step(ids[before[i]] << _ID_BITS | ids[i])) is not None:
                heapq.heappush(heap, (m, before[i]))
        return [i for i in ids if i >= 0]


class WordTransducer:
    """Reads one word in parts and gives out token ids as soon as no later part can change them."""

    def __init__(self, bpe: Bpe):
        self.bpe, self.waiting = bpe, b""

    def feed(self, part: bytes) -> list[int]:
        self.waiting += part
        ahead = self.bpe.lookahead
        if ahead is None or len(self.waiting) < 4 * ahead:
            return []
        final, length, stable = [], 0, len(self.waiting) - ahead
        for i in self.bpe.merge(self.waiting):
            if length + len(self.bpe.bytes_of[i]) > stable:
                break
            length += len(self.bpe.bytes_of[i])
            final.append(i)
        self.waiting = self.waiting[length:]
        return final

    def finish(self) -> list[int]:
        rest, self.waiting = self.bpe.merge(self.waiting), b""
        return rest


class Encoder(dict):
    """Text to token ids. As a mapping it remembers the packed ids of words seen before."""

    #: Characters of a word that are fed to the transducer at a time.
    PART = 4096

    def __init__(self, bpe: Bpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes:
        transducer, packed = WordTransducer(self.bpe), array("i")
        for start in range(0, len(word), self.PART):
            packed.extend(transducer.feed(word[start:start + self.PART].encode()))
        packed.extend(transducer.finish())
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                forget_older_half(self)
            self[word] = packed.tobytes()
        return packed.tobytes()

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """The token ids of a text, as arrays that follow one another."""
        parts = self.bpe.special_pattern.split(text) if self.bpe.special_pattern else [text]
        for part in parts:
            if part in self.bpe.specials:
                yield np.array([self.bpe.specials[part]], np.int32)
                continue
            pattern = WORDS if NOT_PLAIN.search(part) else PLAIN_WORDS
            if len(part) <= 1 << 16:
                yield np.frombuffer(b"".join(map(self.__getitem__, pattern.findall(part))), np.int32)
            else:
                words = (m.group() for m in pattern.finditer(part))
                while some := list(islice(words, 1 << 14)):
                    yield np.frombuffer(b"".join(map(self.__getitem__, some)), np.int32)


class Decoder:
    """Token ids to text, piece by piece."""

    def __init__(self, bpe: Bpe):
        self.bytes_of = bpe.bytes_of
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.state.decode(b"".join(map(self.bytes_of.__getitem__, ids)))

    def finish(self) -> str:
        return self.state.decode(b"", True)

    def decode(self, ids: np.ndarray, step: int = 1 << 14) -> str:
        self.state.reset()
        parts = [self.feed(ids[i:i + step].tolist()) for i in range(0, len(ids), step)]
        return "".join([*parts, self.finish()])


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(Bpe(tokenizer_json))


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by ``ids``, its token ids (array of int); other columns stay.

    A null or empty text has no ids. The tokenizer file is read once on the driver and sent to the
    workers. A column that already has the name ``ids`` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in docs.columns if c not in (text, ids)]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for whole in batches:
            for batch in slices(whole, text):
                found, lengths = [], []
                for value in batch.column(text).to_pylist():
                    parts = list(encoder.encode(value or ""))
                    found += parts
                    lengths.append(sum(map(len, parts)))
                values = np.concatenate([np.zeros(0, np.int32), *found])
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                array = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), array], [*kept, ids])

    return docs.select(*kept, text).mapInArrow(run, schema)


def decode_ids(docs: DataFrame, tokenizer_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``: the text of the token ids in the column ``ids``; null ids give an empty text.

    A column that already has the name ``decoded`` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in docs.columns if c != decoded]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(decoded, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(_encoder(spec.value).bpe)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                column = part.column(ids)
                texts = [decoder.decode(column[i].values.to_numpy()) if column[i].is_valid else ""
                         for i in range(len(column))]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, decoded])

    return docs.select(*kept).mapInArrow(run, schema)
