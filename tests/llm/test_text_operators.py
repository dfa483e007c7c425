"""Tokens, token files, decontamination and text rules against the tokenizers library and brute force."""

import io
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from salesmart.llm import bpe, decontaminate, robust_rules, token_files

# Texts made up for the test: nothing, odd white space, other scripts, very long words, special tokens.
TEXTS = [None, "", " ", "plain words, plainly put.", "it's we'll\n\n  x_1 = ½ Ⅷ ²\x1f\x85 é İẞ 漢字 😀", "a" * 9000, "ab\t" * 4000,
         "<|endoftext|>before<|endoftext|><|endoftext|>after", "Σς.,. .,", "same line\nsame line\nsame line\n \n", "one two three one two three"]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids repeat once, and columns have the names that the operators use for their results."""
    rows = [(k, t, 1, "x") for k, t in enumerate(TEXTS)] + [(3, TEXTS[3], 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int, decoded string")


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_equals_the_library_and_decodes_to_the_text(docs):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    coded = bpe.decode_ids(bpe.encode_texts(docs, path("byte_bpe_50k.json")), path("byte_bpe_50k.json"))
    assert coded.columns == ["doc_id", "ids", "decoded"]
    for row in coded.collect():
        text = TEXTS[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text
    assert bpe.encode_texts(docs.where("false"), path("byte_bpe_50k.json")).collect() == []


def test_lookahead_makes_parts_of_a_word_final():
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as f:
        merges = bpe.Bpe(f.read())
    assert merges.lookahead > 100
    word = ("etaoinshrdlu" * 700).encode()
    transducer, ids = bpe.WordTransducer(merges), []
    for start in range(0, len(word), 100):
        ids += transducer.feed(word[start:start + 100])
        assert len(transducer.waiting) < 5 * merges.lookahead
    assert ids + transducer.finish() == merges.merge(word)
    assert bpe.sufficient_lookahead([(b"a", b"b"), (b"c", b"ab")]) == 2
    assert bpe.sufficient_lookahead([(b"ab", b"c")]) is None


@pytest.mark.parametrize("count", [0, 1, 63, 64, 5000, token_files.BLOCK + 7])
def test_token_file_round_trip(count):
    ids = (np.random.default_rng(count).zipf(1.3, count) % 49_408).astype(np.uint32)
    lengths, file = np.array([0, count // 3, count - count // 3]), io.BytesIO()
    token_files.write_file(file, pa.array(["a", "b", None]), lengths, ids)
    read = token_files.TokenFile(file)
    assert [len(d) for d in read.documents()] == lengths.tolist()
    assert np.array_equal(np.concatenate(list(read.documents())), ids)
    assert np.array_equal(read.tokens(count // 2, count), ids[count // 2:])
    if count > 5000:
        content = bytearray(file.getvalue())
        content[read.checkpoints[0][1] + 9000] ^= 1
        with pytest.raises(ValueError, match="checksum"):
            token_files.TokenFile(io.BytesIO(bytes(content))).block(0)


def test_documents_come_back_from_token_files_in_order(docs):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    library.no_truncation()
    files = token_files.write_tokens(docs, path("word_bpe_49k.json"), end_id=1)
    rows = token_files.read_tokens(files, docs.schema["doc_id"].dataType).orderBy("start").collect()
    assert [r["key"] for r in rows] == sorted([*range(len(TEXTS)), 3])
    start = 0
    for row in rows:
        ids = library.encode(TEXTS[row["key"]] or "", add_special_tokens=False).ids + [1]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(row["ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.read_tokens(token_files.write_tokens(docs.where("false"), path("word_bpe_49k.json"), 1), docs.schema["doc_id"].dataType).count() == 0


def brute_passages(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    mine, hit, found = words(text), set(), set()
    for item, phrase in items:
        theirs = words(phrase)
        size = min(13, len(theirs))
        windows = {tuple(theirs[k:k + size]) for k in range(len(theirs) - size + 1)} if size else set()
        for k in range(len(mine) - size + 1):
            if tuple(mine[k:k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(item)
    return len(mine), len(hit), sorted(found)


@pytest.mark.parametrize("seed", range(40))
def test_passages_equal_brute_force(seed):
    rng = np.random.default_rng(seed)
    vocabulary = "a b c A é d1 ß".split()[:rng.integers(1, 8)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ". ", "\n"]) for _ in range(n))
    items = [(str(k), text(rng.choice([0, 1, 3, 12, 13, 14, 20]))) for k in range(rng.integers(0, 5))]
    texts = [None, "", *(text(rng.integers(0, 60)) for _ in range(4)), text(5) + (items[0][1] if items else "") + text(3)]
    nothing = pa.nulls(len(texts), to_arrow_type(decontaminate.RESULT))
    found = decontaminate.search_batch(pa.array(texts, pa.string()), decontaminate.Phrases(items), nothing).to_pylist()
    assert [(f["n_words"], f["n_hit"], f["items"]) for f in found] == [brute_passages(t, items) for t in texts]


def test_blocks_of_items_give_the_same_passages(spark, monkeypatch):
    phrase = " ".join(f"w{k}" for k in range(30))
    items = spark.createDataFrame([(k, " ".join(phrase.split()[k:k + 14])) for k in range(0, 15, 3)] + [(None, phrase), (99, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "X " + phrase + " y"), (2, "nothing"), (3, None)], "doc_id long, text string")
    whole = decontaminate.find_passages(docs, items).orderBy("doc_id").collect()
    monkeypatch.setattr(decontaminate, "ITEM_BYTES", 200)
    assert decontaminate.find_passages(docs, items).orderBy("doc_id").collect() == whole
    assert whole[0]["passages"]["spans"] == [(2, 2 + len(" ".join(phrase.split()[:26])))]
    assert [r["doc_id"] for r in decontaminate.keep_clean(docs, items).orderBy("doc_id").collect()] == [2, 3]


def test_passages_side_by_side_are_one_span(spark, monkeypatch):
    words = [f"w{k}" for k in range(28)]
    items = spark.createDataFrame([(1, " ".join(words[:14])), (2, " ".join(words[14:]))], "item_id long, text string")
    docs = spark.createDataFrame([(1, ", ".join(words) + "!")], "doc_id long, text string")
    whole = decontaminate.find_passages(docs, items).first()["passages"]
    for size in (60, 100, 130):
        monkeypatch.setattr(decontaminate, "ITEM_BYTES", size)
        assert decontaminate.find_passages(docs, items).first()["passages"] == whole
    assert whole["n_hit"] == 28 and whole["spans"] == [(0, len(", ".join(words)))]


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    covered = {j for k, w in enumerate(windows) if often[w] > 1 for j in (k, k + 1, k + 2)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_text_counts_equal_brute_force(docs):
    counted = robust_rules.text_counts(docs).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert all(tuple(r[n] for n in names) == brute_counts(TEXTS[r["doc_id"]]) for r in counted)


def test_outliers_are_rejected_and_typical_texts_stay(spark):
    """Texts made up for the test; every tenth has a symbol after each word."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("aeinorst"), rng.integers(2, 9))) for _ in range(500)]
    rows = []
    for k in range(600):
        text = (" ### " if k % 10 == 0 else " ").join(rng.choice(words, 80))
        rows.append((k, text, None if k % 2 else "en", "s"))
    rows += [(1000, "short", "en", "s"), (1001, None, None, None), (1002, "again and again " * 40, "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"]: (r["kept"], r["base_failed"]) for r in robust_rules.judge(docs).collect()}
    assert len(kept) == len(rows)
    assert all(kept[k] == (k % 10 != 0, False) for k in range(600))
    assert [kept[k] for k in (1000, 1001, 1002)] == [(False, True)] * 3
    assert robust_rules.keep_typical(docs).count() == 540
    few = robust_rules.judge(docs.where("doc_id < 20")).collect()
    assert {r["doc_id"]: r["kept"] for r in few} == {k: k % 10 != 0 for k in range(20)}
    rare = docs.withColumn("lang", F.when(F.col("doc_id") < 20, "rare").otherwise("en"))
    assert {r["doc_id"] for r in robust_rules.judge(rare).where("doc_id < 20 and not kept").collect()} == {0, 10}
    assert robust_rules.judge(docs.where("false")).count() == 0


def test_symbols_or_duplicate_lines_alone_reject_a_text(spark):
    """Texts made up for the test; most are plain, and some of the clean ones repeat a phrase, a line or have a few symbols."""
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("aeinorst"), rng.integers(2, 9))) for _ in range(2000)]
    lines = lambda n: [" ".join(rng.choice(words, 5)) for _ in range(n)]
    odd = {0: lambda t: [line.replace(" ", " | ", 2) for line in t], 1: lambda t: t[:14] + t[:1] * 6}
    clean = {2: lambda t: t[:17] + [" ".join(t[:3])], 3: lambda t: t[:19] + t[:1], 4: lambda t: [t[0].replace(" ", " & "), *t[1:]]}
    rows = [(k, "\n".join((odd | clean).get(k % 30, list)(lines(20))), "en", "s") for k in range(600)]
    judged = robust_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == {k for k in range(600) if k % 30 in odd}
    assert not any(r["base_failed"] for r in judged)
