"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint's bit is set if it is set in over half the hashes of a text's word shingles, so texts
that share most shingles differ in few bits. Two fingerprints that differ in at most ``d`` bits agree
on one of ``d + 1`` blocks of bits, so it is enough to compare those that share a block. A crowd that
shares one block is dealt out again by blocks of its remaining bits, as often as needed; since only
different fingerprints are compared, this ends by itself.

Within such groups fingerprints lie in Gray order, where neighbours differ in few bits. Runs of eight
make a node, runs of eight nodes the next level's, up to one root. A node holds the bits that all
below it share and its parent doesn't have yet. A search adds up differences on its way down and
leaves out every node where they exceed ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.batches import slices
from salesmart.llm.components import connected_components
from salesmart.session import stage

BITS = 64
SEED = 42
FANOUT = 8
#: Fingerprints of a group beyond which it is dealt out by further bits.
GROUP = 1 << 14
#: Pairs of a fingerprint and a node that are looked at together.
FRONTIER = 1 << 21
#: Fingerprints a task indexes at a time; a group is never cut.
INDEXED = 1 << 16


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 of each run of ``words`` words, repeats included; of all words if there are fewer."""
    found = text.encode().lower().split()  # ASCII letters and ASCII white space only
    digest = xxhash.xxh64_intdigest
    if len(found) <= words:
        return [digest(b" ".join(found), SEED)] if found else []
    return [digest(b" ".join(s), SEED) for s in zip(*(found[k:] for k in range(words)))]


def fingerprints_of(texts: list[str | None], words: int) -> np.ndarray:
    """The fingerprint of each text; zero without words."""
    hashes = [np.array(shingle_hashes(t or "", words), np.uint64) for t in texts]
    out = np.zeros(len(texts), np.uint64)
    for k, h in enumerate(hashes):
        total = np.zeros(BITS, np.int64)
        for start in range(0, len(h), 1 << 16):
            part = h[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
            total += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
        out[k] = np.packbits(2 * total > len(h)).view(">u8")[0]
    return out


def fingerprints(docs: DataFrame, words: int = 3, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Replace the column ``text`` by ``fingerprint`` (its 64 bits as a long); other columns stay.

    A null text counts as empty. A column that already has the name ``fingerprint`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, fingerprint)]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(fingerprint, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text):
                prints = fingerprints_of(batch.column(text).to_pylist(), words).view(np.int64)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(prints)], [*kept, fingerprint])

    return docs.select(*kept, text).mapInArrow(run, schema)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A forest over groups of codes; within each group (``starts``) codes lie in Gray order."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray):
        self.codes = codes
        sizes = np.diff(np.append(starts, len(codes)))
        all_set, any_set = codes, codes
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # first child, shared bits, their pattern
        while True:
            counts = -(-sizes // FANOUT)
            within = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
            children = np.repeat(np.cumsum(sizes) - sizes, counts) + within * FANOUT
            all_set, any_set = np.bitwise_and.reduceat(all_set, children), np.bitwise_or.reduceat(any_set, children)
            self.levels.append((np.append(children, int(sizes.sum())), ~(all_set ^ any_set), all_set))
            sizes = counts
            if sizes.max() == 1:
                break

    def near(self, queries: np.ndarray, roots: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, earlier code of its group) that differ in at most ``distance`` bits."""
        query, node = queries, roots
        difference, above = np.zeros(len(query), np.uint8), np.zeros(len(query), np.uint64)
        for first, shared, pattern in reversed(self.levels):
            own = shared[node] & ~above
            difference = difference + np.bitwise_count((self.codes[query] ^ pattern[node]) & own)
            go = difference <= distance
            query, node, difference = query[go], node[go], difference[go]
            counts = first[node + 1] - first[node]
            above = np.repeat(shared[node], counts)
            children = np.repeat(first[node] - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
            query, node, difference = np.repeat(query, counts), children, np.repeat(difference, counts)
        difference = difference + np.bitwise_count((self.codes[query] ^ self.codes[node]) & ~above)
        go = (difference <= distance) & (node < query)
        return query[go], node[go]


def link_groups(codes: np.ndarray, starts: np.ndarray, distance: int) -> np.ndarray:
    """For each code the first one of its group that it reaches over links within the group."""
    index = GrayIndex(codes, starts)
    sizes = np.diff(np.append(starts, len(codes)))
    root, leader = np.repeat(np.arange(len(starts)), sizes), np.arange(len(codes))
    block = np.cumsum(np.repeat(sizes, sizes)) // FRONTIER
    for queries in np.split(np.arange(len(codes)), np.flatnonzero(np.diff(block)) + 1):
        one, other = index.near(queries, root[queries], distance)
        while len(one):
            one, other = leader[one], leader[other]
            apart = one != other
            one, other = one[apart], other[apart]
            np.minimum.at(leader, np.maximum(one, other), np.minimum(one, other))
            while not np.array_equal(leader, further := leader[leader]):
                leader = further
    return leader


def _shared_bits(path: int, depth: int, distance: int) -> int:
    """The bits fixed by taking block number ``path % (distance + 1)`` and so on of what is left each time."""
    blocks, left, fixed = distance + 1, list(range(BITS)), 0
    for level in reversed(range(depth)):
        number = path // blocks**level % blocks
        taken = left[len(left) * number // blocks:len(left) * (number + 1) // blocks]
        fixed |= sum(1 << b for b in taken)
        left = [b for b in left if b not in taken]
    return fixed


def _deal(rows: DataFrame, depth: int, distance: int) -> DataFrame:
    """Put each row (code, path) into the groups of the next depth: a row for each block of its remaining bits."""
    blocks = distance + 1
    masks = [_shared_bits(p, depth, distance) for p in range(blocks**depth)]
    mask_of = F.array(*(F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in masks))
    path: Column = F.col("path") * blocks + F.col("block")
    return (rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(distance))))
            .select("code", path.alias("path"), mask_of.alias("masks"))
            .select("code", "path", F.col("code").bitwiseAND(F.element_at("masks", F.col("path") + 1)).alias("part")))


def link_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all different fingerprints (``code``) within ``distance`` bits.

    Not every such pair is returned, but enough that the connected components are the same.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, starts in _whole_groups(batches):
            leader = link_groups(codes, starts, distance)
            linked = np.flatnonzero(leader != np.arange(len(codes)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes[linked].view(np.int64)), pa.array(codes[leader[linked]].view(np.int64))], ["a", "b"])

    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    waiting, links, depth = prints.select("code", F.lit(0).alias("path")), None, 1
    while waiting is not None:
        dealt = _deal(waiting, depth, distance)
        sizes = dealt.groupBy("path", "part").count()
        crowds = stage(sizes.where(F.col("count") > GROUP).select("path", "part"), "crowds")
        crowded = not crowds.isEmpty()
        ready = dealt.join(crowds, ["path", "part"], "left_anti") if crowded else dealt
        found = ready.repartition(parts, "path", "part").sortWithinPartitions("path", "part").mapInArrow(run, "a long, b long")
        links = found if links is None else links.union(found)
        waiting = dealt.join(crowds, ["path", "part"]).select("code", "path") if crowded else None
        depth += 1
    return links


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The codes of whole groups in Gray order, some INDEXED at a time, and where each group starts."""
    held: list[list[np.ndarray]] = []

    def ready(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        code, path, part = rows
        order = np.lexsort((gray_rank(code), part, path))
        code, path, part = code[order], path[order], part[order]
        new = np.append(True, (path[1:] != path[:-1]) | (part[1:] != part[:-1]))
        return code, np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append([batch.column("code").to_numpy().view(np.uint64), batch.column("path").to_numpy(), batch.column("part").to_numpy()])
        if sum(len(h[0]) for h in held) >= INDEXED:
            code, path, part = map(np.concatenate, zip(*held))
            last = int(np.flatnonzero((path != path[-1]) | (part != part[-1])).max(initial=-1)) + 1
            held = [[code[last:], path[last:], part[last:]]]
            if last:
                yield ready([code[:last], path[:last], part[:last]])
    if held:
        yield ready(list(map(np.concatenate, zip(*held))))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's fingerprint and component: doc_id, fingerprint (long), component_id.

    Documents link if their fingerprints differ in at most ``distance`` bits; ``component_id`` is the
    smallest id that a document reaches over such links, its own included. Texts without words have
    the fingerprint zero and link like others. Repeated ids give repeated rows. A row without an id
    gets a component, but gives none its name: the component is null if no row in it has an id.
    """
    prints = stage(fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), words), "fingerprints")
    codes = stage(prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first")), "codes")
    components = connected_components(link_fingerprints(codes, distance))
    rooted = (codes.join(components, codes["code"] == components["node"], "left")
              .select("code", "first", F.coalesce("component", "code").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select(F.col("code").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, words: int = 3, distance: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest id.

    All columns stay. Rows without an id are kept. Rows that share an id are judged by their own texts,
    and one of those with the same fingerprint stays.
    """
    found = stage(near_duplicates(docs, words, distance, doc_id, text), "groups")
    copies = found.where("doc_id <> component_id").select(F.col("doc_id").alias(doc_id))
    repeated = found.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias(doc_id)).count().where("count > 1").select(doc_id)
    if repeated.isEmpty():
        return docs.join(copies, doc_id, "left_anti")
    once = docs.join(copies.union(repeated), doc_id, "left_anti")
    rows = docs.join(repeated, doc_id, "left_semi").select(
        F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    firsts = found.where("doc_id = component_id").select("doc_id", "fingerprint").distinct()
    again = fingerprints(rows, words).join(firsts, ["doc_id", "fingerprint"]).dropDuplicates(["doc_id", "fingerprint"])
    return once.select(*docs.columns).union(again.select("row.*"))
