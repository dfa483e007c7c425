"""Token ids in compact binary files that many readers can decode at once.

A file holds the ids of whole documents, one after another, packed by a range asymmetric numeral
system (rANS) with fixed frequencies. Layout, all numbers little-endian:

* ``RANSTOK1``
* frequency table: one for the file, shared by all its blocks; frequencies add up to 2**18
* blocks of up to 2**18 ids. Neighbouring ids go to different *lanes*, separate coders that run in
  step, so numpy codes a thousand ids at a time. A block begins with its lanes' states and
  a CRC-32 of its ids and needs no other block.
* directory: the documents' keys and lengths, and for each block a checkpoint (its first id's
  number and its place in the file)
* place and size of the directory, ``RANSTOK1``

A reader may start at any checkpoint. A block with a wrong checksum raises an error.
"""

from __future__ import annotations

import bisect
import io
import json
import os
import re
import struct
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from salesmart.llm.batches import forget_older_half, slices
from salesmart.llm.bpe import NOT_PLAIN
from salesmart.llm.shared_files import new_name, open_folder, with_running_total
from salesmart.session import run_folder, stage

MAGIC = b"RANSTOK1"
SCALE = 18
BLOCK = 1 << 18
LANES = 1024
#: Ids after which a writer closes a file at the next document's end.
FILE_TOKENS = 1 << 22
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SHIFT = np.uint64(SCALE)
_MASK = np.uint64((1 << SCALE) - 1)
_BLOCK_HEAD = struct.Struct("<IIII")
_TAIL = struct.Struct("<QI8s")


class Frequencies:
    """How often each id occurs, scaled to add up to 2**SCALE; ids that occur get at least 1."""

    def __init__(self, scaled: np.ndarray):
        self.scaled = scaled.astype(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(self.scaled)[:-1]]).astype(np.uint64)

    @classmethod
    def of(cls, counts: np.ndarray) -> Frequencies:
        present, room = np.flatnonzero(counts), 1 << SCALE
        if len(present) > room:
            raise ValueError(f"more than {room} different ids in one file")
        scaled = np.zeros(len(counts), np.int64)
        if len(present):
            spare = room - len(present)
            scaled[present] = 1 + (counts[present].astype(object) * spare // int(counts.sum())).astype(np.int64)
            scaled[present[np.argmax(counts[present])]] += room - scaled.sum()
        return cls(scaled)

    def slots(self) -> np.ndarray:
        """The id of each of the 2**SCALE slots."""
        return np.repeat(np.arange(len(self.scaled), dtype=np.uint32), self.scaled.astype(np.int64))


def encode_block(ids: np.ndarray, table: Frequencies) -> bytes:
    """One block; ids leave the coder in reverse, so that a reader gets them in order."""
    lanes = int(np.clip(len(ids) // 64, 1, LANES))
    states = np.full(lanes, _LOW)
    words: list[np.ndarray] = []
    for start in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
        now = ids[start:start + lanes]
        often, before, x = table.scaled[now], table.before[now], states[:len(now)]
        full = (x >> np.uint64(63 - SCALE)) >= often
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        whole = x // often
        states[:len(now)] = (whole << _SHIFT) + (x - whole * often) + before
    packed = np.concatenate([np.zeros(0, np.uint32), *reversed(words)])
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return _BLOCK_HEAD.pack(len(ids), lanes, len(packed), check) + states.astype("<u8").tobytes() + packed.astype("<u4").tobytes()


def decode_block(data: bytes, table: Frequencies, slots: np.ndarray) -> np.ndarray:
    count, lanes, n_words, check = _BLOCK_HEAD.unpack_from(data)
    states = np.frombuffer(data, "<u8", lanes, _BLOCK_HEAD.size).astype(np.uint64)
    words = np.frombuffer(data, "<u4", n_words, _BLOCK_HEAD.size + 8 * lanes)
    ids, place = np.empty(count, np.uint32), 0
    for start in range(0, count, lanes):
        x = states[:count - start]
        slot = x & _MASK
        now = slots[slot]
        ids[start:start + lanes] = now
        x = table.scaled[now] * (x >> _SHIFT) + slot - table.before[now]
        low = np.flatnonzero(x < _LOW)
        x[low] = x[low] << _WORD | words[place:place + len(low)]
        place += len(low)
        states[:len(x)] = x
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("a block of token ids doesn't match its checksum")
    return ids


def write_file(out: io.RawIOBase, keys: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
    """Write one file: ``ids`` holds the documents' ids end to end."""
    table = Frequencies.of(np.bincount(ids, minlength=1))
    packed = zlib.compress(table.scaled.astype("<u4").tobytes())
    out.write(MAGIC + struct.pack("<I", len(packed)) + packed)
    place, checkpoints = len(MAGIC) + 4 + len(packed), []
    for start in range(0, len(ids), BLOCK):
        block = encode_block(ids[start:start + BLOCK], table)
        checkpoints.append((start, place, len(block)))
        out.write(block)
        place += len(block)
    sink = io.BytesIO()
    docs = pa.table({"key": keys, "length": pa.array(lengths, pa.int64())})
    points = pa.table({k: pa.array([c[i] for c in checkpoints], pa.int64()) for i, k in enumerate(("first", "place", "size"))})
    for part in (docs, points):
        with pa.ipc.new_stream(sink, part.schema) as stream:
            stream.write_table(part)
    directory = zlib.compress(sink.getvalue())
    out.write(directory + _TAIL.pack(place, len(directory), MAGIC))


class TokenFile:
    """A reader of one file; ``source`` is a seekable file opened for reading."""

    def __init__(self, source):
        self.source = source
        source.seek(0, 2)
        end = source.tell()
        place, size, magic = _TAIL.unpack(self._read(end - _TAIL.size, _TAIL.size))
        if magic != MAGIC or self._read(0, len(MAGIC)) != MAGIC:
            raise ValueError("not a file of token ids")
        directory = io.BytesIO(zlib.decompress(self._read(place, size)))
        docs, points = (pa.ipc.open_stream(directory).read_all() for _ in range(2))
        self.keys, self.lengths = docs.column("key"), docs.column("length").to_numpy()
        self.checkpoints = [tuple(p.values()) for p in points.to_pylist()]
        size = struct.unpack("<I", self._read(len(MAGIC), 4))[0]
        self.table = Frequencies(np.frombuffer(zlib.decompress(self._read(len(MAGIC) + 4, size)), "<u4"))
        self.slots = self.table.slots()

    def _read(self, place: int, size: int) -> bytes:
        self.source.seek(place)
        return self.source.read(size)

    def block(self, number: int) -> np.ndarray:
        _, place, size = self.checkpoints[number]
        return decode_block(self._read(place, size), self.table, self.slots)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids numbered ``start`` to ``stop``, read from the nearest checkpoint on."""
        found, number = [np.zeros(0, np.uint32)], max(0, bisect.bisect_right(self.checkpoints, start, key=lambda c: c[0]) - 1)
        while number < len(self.checkpoints) and (first := self.checkpoints[number][0]) < stop:
            found.append(self.block(number)[max(0, start - first):stop - first])
            number += 1
        return np.concatenate(found)

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of each document, in the order of ``keys``; one block is decoded at a time."""
        number, rest = 0, np.zeros(0, np.uint32)
        for length in self.lengths.tolist():
            parts, missing = [], length
            while missing > len(rest):
                parts.append(rest)
                missing -= len(rest)
                rest, number = self.block(number), number + 1
            parts.append(rest[:missing])
            rest = rest[missing:]
            yield np.concatenate(parts)


class PieceEncoder:
    """The tokenizers library for tokenizers that drop white space and case, asked once for each piece.

    Such a tokenizer cuts a text into letters, single digits and other signs, and merges inside each piece
    only. So ids are remembered for pieces, and for words, which are put together from them. Words with
    characters that Python and the library may class or lower differently, or with a special token, are
    asked for whole.
    """

    CACHED = 1 << 19
    PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
    BETWEEN_SPACES = re.compile(r"[^\x20\x09-\x0D]+")

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        specials = [f"(?i:{re.escape(t.content)})" for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.odd = re.compile("|".join([NOT_PLAIN.pattern, "[\u0130\u03a3\u0898-\u089f\u1ab0-\u1aff\u1dc0-\u1dff]", *specials]))
        suffix = json.loads(tokenizer_json)["model"]["end_of_word_suffix"]
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.whole: set[str] = set()  # words of the texts at hand that are asked for whole

    def _words(self, text: str) -> list[str]:
        if not self.odd.search(text):
            return unicodedata.normalize("NFC", text).lower().split()
        if len(words := self.BETWEEN_SPACES.findall(text)) == 1:
            self.whole.update(words)
            return words
        return [part for word in words for part in self._words(word)]

    def _ask(self, pieces: list[str]) -> None:
        """Learn the ids of new pieces. They are asked for together; a token that ends a word ends a piece."""
        groups = [pieces[start:start + 1024] for start in range(0, len(pieces), 1024)]
        for some, found in zip(groups, self.tokenizer.encode_batch_fast(list(map(" ".join, groups)), add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            packed, ends = ids.tobytes(), (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            self.known.update((piece, packed[a:b]) for piece, a, b in zip(some, [0, *ends], ends))

    def _learn(self, words: set[str]) -> None:
        cut = {word: self.PIECES.findall(word) for word in words.difference(self.whole)}
        self._ask(list(set().union(*cut.values()).difference(self.known)))
        ids_of = self.known.__getitem__
        self.known.update([(word, b"".join(map(ids_of, pieces))) for word, pieces in cut.items() if len(pieces) > 1])
        for word in words.intersection(self.whole):
            self.known[word] = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = list(map(self._words, texts))
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > self.CACHED:
            forget_older_half(self.known)
            new = set().union(*split).difference(self.known)
        self._learn(new)
        self.whole.clear()
        ids_of = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids_of, words)), np.uint32) for words in split]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_json)


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts and write the files in ascending order of ``key``; returns the list of files.

    ``end_id`` follows each document. A null or empty text has this id alone; rows with the same key
    stay side by side in any order, null keys come first. The tokenizer must be one that drops
    white space. Result: part, number, path, n_docs, n_tokens and start (ids in all files before).
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    folder = run_folder(spark, "tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, where = open_folder(folder)
        files.create_dir(where, recursive=True)
        encoder, part, number = _encoder(spec.value), TaskContext.get().partitionId(), 0
        keys, ids, size = [], [], 0

        def close() -> pa.RecordBatch:
            path = f"{where}/{new_name(f'{part:06d}-{number:06d}', '.tokens')}"
            with files.open_output_stream(path) as out:
                write_file(out, pa.concat_arrays(keys), np.array(list(map(len, ids))), np.concatenate(ids))
            return pa.RecordBatch.from_pylist(
                [{"part": part, "number": number, "path": path, "n_docs": len(ids), "n_tokens": size}])

        for whole in batches:
            for batch in slices(whole, "text", 1 << 21):
                keys.append(batch.column("key"))
                for found in encoder.encode([t or "" for t in batch.column("text").to_pylist()]):
                    ids.append(np.append(found, np.uint32(end_id)))
                    size += len(ids[-1])
                if size >= FILE_TOKENS:
                    yield close()
                    keys, ids, size, number = [], [], 0, number + 1
        if ids:
            yield close()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
               .repartitionByRange(parts, "key").sortWithinPartitions("key"))
    written = stage(ordered.mapInArrow(run, "part long, number long, path string, n_docs long, n_tokens long"), "token_files")
    return with_running_total(written, "part", "number", "n_tokens", "start").withColumn("folder", F.lit(folder))


def read_tokens(files: DataFrame, key_type: T.DataType) -> DataFrame:
    """Read every document back from the files that ``write_tokens`` lists.

    Result: key, start (ids in all documents before it), n_tokens, and ids as little-endian
    unsigned 32-bit integers in one binary value.
    """
    schema = T.StructType([T.StructField("key", key_type), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_folder(row["folder"])[0].open_input_file(row["path"]) as source:
                    file = TokenFile(source)
                    starts = row["start"] + np.cumsum(file.lengths) - file.lengths
                    keys, done, packed, size = file.keys.combine_chunks(), 0, [], 0
                    for ids in file.documents():
                        packed.append(ids.astype("<u4").tobytes())
                        size += len(packed[-1])
                        if size >= 1 << 22 or done + len(packed) == len(starts):
                            some = slice(done, done + len(packed))
                            yield pa.RecordBatch.from_arrays(
                                [keys[some], pa.array(starts[some]), pa.array(file.lengths[some]), pa.array(packed, pa.binary())],
                                ["key", "start", "n_tokens", "ids"])
                            done, packed, size = done + len(packed), [], 0

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("folder", "path", "start").repartition(parts).mapInArrow(run, schema)
