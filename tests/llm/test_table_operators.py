"""Near duplicates, shards, archives, quality scores, licences and tool calls on small made-up tables."""

import hashlib
import io
import json
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from salesmart.llm import components, license_scan, quality_trees, ring_shards, simhash, tool_calls, warc


def brute_groups(codes, distance):
    group = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (int(codes[i]) ^ int(codes[j])).bit_count() <= distance and group[i] != group[j]:
                high, low = max(group[i], group[j]), min(group[i], group[j])
                group = [low if g == high else g for g in group]
    return group


def crowd(seed, size):
    """Different codes within a few bits of one another, and some anywhere."""
    rng = np.random.default_rng(seed)
    codes = np.full(size, rng.integers(0, 1 << 63, dtype=np.uint64))
    for _ in range(5):
        codes = codes ^ (np.uint64(1) << rng.integers(0, 64, size).astype(np.uint64))
    return np.unique(np.concatenate([codes, rng.integers(0, 1 << 63, size // 4, dtype=np.uint64)]))


@pytest.mark.parametrize("frontier", [10, 1 << 21])
def test_gray_index_finds_all_groups(monkeypatch, frontier):
    monkeypatch.setattr(simhash, "FRONTIER", frontier)
    codes = crowd(1, 150)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    assert simhash.link_groups(codes, np.array([0]), 3).tolist() == brute_groups(codes, 3)


@pytest.mark.parametrize("limit", [20, 1 << 14])
def test_links_connect_what_lies_close_even_in_crowds(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "GROUP", limit)
    codes = crowd(2, 120)
    rows = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    found = {r["node"]: r["component"] for r in components.connected_components(simhash.link_fingerprints(rows)).collect()}
    ours = [found.get(int(c), int(c)) for c in codes.view(np.int64)]
    theirs = brute_groups(codes, 3)
    assert len(set(zip(ours, theirs))) == len(set(ours)) == len(set(theirs))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def test_near_duplicates(spark):
    text = " ".join(f"word{k}" for k in range(400))
    rows = [(5, text), (3, text.upper()), (9, text + " more"), (4, "something else entirely here"), (7, None), (6, " \n"), (None, text), (8, "a B")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert {k: v[1] for k, v in found.items()} == {5: 3, 3: 3, 9: 3, 4: 4, 7: 6, 6: 6, None: 3, 8: 8}
    assert found[7][0] == 0
    assert found[8][0] & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"a b", 42)
    assert sorted(r["doc_id"] or 0 for r in simhash.keep_one_each(docs).collect()) == [0, 3, 4, 6, 8]
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark):
    text = " ".join(f"word{k}" for k in range(400))
    rows = [(2, text), (5, text + " more"), (5, "another text of its own"), (5, "another text of its own"), (6, "a b"), (6, "a b"), (None, text)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, row string, fingerprint int")
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted(
        [(0, text), (2, text), (5, "another text of its own"), (6, "a b")])


@pytest.mark.parametrize("rows,shards", [(0, 3), (2, 5), (1001, 7)])
def test_shards_are_balanced_and_slots_have_no_gaps(spark, rows, shards):
    table = spark.range(rows).select(F.when(F.col("id") > 0, F.col("id")).alias("key"), F.lit("x").alias("shard"))
    placed = ring_shards.assign_shards(table, "key", shards).collect()
    counts = Counter(r["shard"] for r in placed)
    assert len(placed) == rows and all(counts[s] in (rows // shards, -(-rows // shards)) for s in range(shards))
    assert {(r["shard"], r["slot"]) for r in placed} == {(s, k) for s, n in counts.items() for k in range(n)}


def test_slack_keeps_rows_where_the_plain_ring_puts_them():
    counts = {cell: 1 for cell in range(0, 1 << 16, 16)}
    home = lambda shards, slack: {row: s for a, b, s, _ in ring_shards.place_runs(counts, shards, slack) for row in range(a, b)}
    before, after = home(8, 2.0), home(9, 2.0)
    assert {after[row] for row in before if before[row] != after[row]} == {8}
    tight = Counter(home(8, 0.1).values())
    assert max(tight.values()) <= 1.1 * len(counts) / 8 + 1


def test_archives(spark):
    pages = [(4, "http://a.example/ü\n", "<p>same</p>"), (2, None, "<p>same</p>"), (9, "http://b.example/", "<p>same</p>"), (1, "u", None), (3, "u", ""),
             (5, "u", "WARC/1.1\r\n\r\n" * 3), (None, "u", "<p>same</p>"), (7, "u", "ü" * 300_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r["record_id"]: r for r in warc.read_records(warc.normalise(warc.write_archives(table))).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in rows.items()} == {
        "4": ("revisit", "2"), "2": ("response", None), "9": ("revisit", "2"), "1": ("response", None), "3": ("revisit", "1"),
        "5": ("response", None), "": ("response", None), "7": ("response", None)}
    for page_id, _, html in pages:
        row, payload = rows["" if page_id is None else str(page_id)], (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), warc.digest(payload))
        assert row["payload"] == (payload if row["record_type"] == "response" else None)
    assert warc.read_records(warc.normalise(warc.write_archives(table.where("false")))).count() == 0


def test_inflating_one_or_many_members():
    records = [warc.build_record(str(k), "u", bytes([65 + k]) * 5000, None, "2024-01-01T00:00:00Z") for k in range(5)]
    squeeze = lambda data: (z := zlib.compressobj(wbits=warc.GZIP)).compress(data) + z.flush()
    for content in (squeeze(b"".join(records)), b"".join(map(squeeze, records))):
        assert list(warc.split_records(warc.inflate(io.BytesIO(content)))) == records
    with pytest.raises(ValueError):
        list(warc.split_records([records[0][:-9]]))


def test_records_of_other_writers():
    """Records made up for the test: their fields are those that other crawlers write, or leave out."""
    def read(kind, block, **fields):
        head = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:1>", "Content-Length": len(block)} | {k.replace("_", "-"): v for k, v in fields.items()}
        row = warc.parse_record("\r\n".join(["WARC/1.0", *(f"{k}: {v}" for k, v in head.items()), "", ""]).encode() + block + b"\r\n\r\n")
        return row["record_type"], row["payload"], row["payload_digest"], row["payload_bytes"]

    info, page, http = b"software: x\r\n\r\nformat: y", b"HTTP/1.1 200 OK\r\n\r\nbody", "application/http; msgtype=response"
    assert read("warcinfo", info, Content_Type="application/warc-fields") == ("warcinfo", info, warc.digest(info), len(info))
    body = ("response", b"body", warc.digest(b"body"), 4)
    assert read("response", page, Content_Type=http) == body
    assert read("response", page, Content_Type=http, WARC_Payload_Digest="sha256:" + hashlib.sha256(b"body").hexdigest()) == body
    assert read("revisit", b"", Content_Type=http) == ("revisit", None, None, None)
    with pytest.raises(ValueError, match="digest"):
        read("response", page, Content_Type=http, WARC_Payload_Digest="sha1:" + warc.digest(b"other"))


def test_quality_trees_rank_held_out_documents(spark):
    """Texts made up for the test: good ones in mixed words, poor ones shouted or full of signs."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("aeinorst"), rng.integers(2, 9))) for _ in range(300)]
    docs, labels = [], []
    for k in range(600):
        text = " ".join(rng.choice(words, rng.integers(5, 80)))
        docs.append((k, text if k % 4 else text.upper() + "!!" if k % 8 else text.replace(" ", " *** ")))
        labels.append((k, int(k % 4 > 0)))
    table = spark.createDataFrame([*docs, (1000, None), (1001, "")], "doc_id long, text string")
    known = spark.createDataFrame([*labels, (0, None), (None, 1)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality_trees.score_documents(table, known).collect()}
    held = [k for k in range(600) if zlib.crc32(str(k).encode()) % 5 == 0]
    assert len(found) == 602 and all(found[k]["held_out"] == (k in held) for k in range(600))
    assert np.mean([(found[k]["score"] >= 0.3) == (k % 4 > 0) for k in held]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert quality_trees.score_documents(table, known.where("false")).where("score = 0.5").count() == 602
    assert quality_trees.score_documents(table.where("false"), known).count() == 0
    assert quality_trees.keep_good(table, known).columns == table.columns


def test_licence_notices(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files, to deal in the\n" \
          "Software without restriction, including without limitation the rights to use,\ncopy, modify, merge, publish, distribute, sublicense, and/or sell copies"
    rows = [(1, "A story.\nReleased under the MIT License.\nThe end."), (2, mit), (3, "The licence of the driver was renewed."), (4, None), (5, ""),
            (6, "This work is licensed under the GNU General Public License, version 3.\n\nLicensed under CC BY-NC 4.0."), (7, "She read about the Apache people.")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, family string")
    found = {(r["doc_id"], r["paragraph"], r["family"]) for r in license_scan.scan_licenses(docs).collect()}
    assert found == {(1, 1, "MIT"), (2, 0, "MIT"), (6, 0, "GPL"), (6, 1, "CC")}


def test_unseen_wordings_are_found(spark):
    """Notices in wordings and forms that the classifier wasn't trained on."""
    notices = {
        "GPL": ["SPDX-License-Identifier: GPL-2.0-only", "Licensed under GPLv3", "This file is part of the tool and may be used under the GPL, version 2.",
                "This library is free software under the GNU Lesser General Public License.", "You should have received a copy of the GNU General Public License"],
        "BSD": ["BSD-2-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
        "MPL": ["Licensed under the Mozilla Public License 2.0", "The contents of this file are subject to the Mozilla Public License Version 1.1"],
        "MIT": ["MIT License", "This software is provided under the MIT license.", "The code is free to use (MIT licence)."],
        "Apache": ["Apache-2.0", "Made available under the Apache 2.0 license.", "The sources fall under the Apache License v2.0"],
        "CC": ["CC BY-SA 3.0", "This article is distributed under the terms of the Creative Commons Attribution License", "Photos: CC BY 4.0 unless noted"]}
    rows = [(k, text, family) for k, (family, text) in enumerate((f, t) for f, ts in notices.items() for t in ts)]
    docs = spark.createDataFrame([(k, text) for k, text, _ in rows], "doc_id long, text string")
    found = {r["doc_id"]: r["family"] for r in license_scan.scan_licenses(docs).collect()}
    right = [found.get(k) == family for k, _, family in rows]
    assert np.mean(right) >= 0.9, [rows[k] for k, fits in enumerate(right) if not fits]
    assert license_scan.scan_licenses(docs.where("false")).collect() == []


def test_notices_of_no_known_family_are_reported_as_unknown(spark):
    """Licences that the classifier wasn't trained on are among them; sentences that only talk about rights are none."""
    notices = ["All rights reserved.", "Copyright (c) 2021 Jane Doe", "© 2019 Example Press", "Released under the ISC License.",
               "This program and the accompanying materials are made available under the\n * terms of the Eclipse Public License 2.0",
               "Distributed under the Boost Software License, Version 1.0.", "SPDX-License-Identifier: EUPL-1.2", "SPDX-License-Identifier: Artistic-2.0",
               "This work is licensed under the Open Software License, version 3.0.", "Licensed under the Academic Free License version 3.0",
               "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
               "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation "
               "covered by this license to use, reproduce, display, distribute, execute, and transmit the Software"]
    prose = [*license_scan.OTHERS, "The film was released under the title of the book.", "All rights of way are reserved for walkers.",
             "He drives under a foreign license.", "The copyright of songs is a hard subject.", "The band licensed under a new name.", "reserved"]
    docs = spark.createDataFrame(list(enumerate([*notices, *prose])), "doc_id long, text string")
    found = {r["doc_id"]: (r["family"], r["similarity"]) for r in license_scan.scan_licenses(docs).collect()}
    assert found == {k: ("unknown", None) for k in range(len(notices))}
    families = [(f, t) for f, ts in license_scan.TEMPLATES.items() for t in ts]
    docs = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(families)], "doc_id long, text string")
    assert {r["doc_id"]: r["family"] for r in license_scan.scan_licenses(docs).collect()} == {k: f for k, (f, _) in enumerate(families)}


def test_tool_calls(spark):
    """Calls and results made up for the test."""
    calls = [("c", 1, 0, "a", "add", '{"y": 2, "x": 1}'), ("c", 1, 1, "b", "add", '{"x": {"$result": "a"}, "y": 1}'),
             ("c", 3, 0, "d", "add", '{"x": {"$result": "b"}, "y": "two"}'), ("c", 4, 0, "e", "add", '{"x": {"$result": "f"}}'),
             ("c", 4, 1, "f", "add", '{"x": {"$result": "e"}, "y": 1}'), ("k", 1, 0, "a", "none", "{"), ("k", 1, 1, None, None, None)]
    results = [("c", 2, "a", "3"), ("c", 5, "a", "late"), ("c", 2, "b", None), ("k", 2, "z", "lost"), ("k", 3, None, "lost")]
    tools = [("add", json.dumps({"type": "object", "properties": {"x": {"type": "integer"}, "y": {"type": "integer"}}, "required": ["x", "y"]}))]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id string, turn int, number int, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id string, turn int, call_id string, content string"),
        spark.createDataFrame(tools, "name string, schema string")).collect()
    found = {(r["conv_id"], r["turn"], r["call_id"]): (r["step"], r["status"], r["error"]) for r in linked}
    assert found == {
        ("c", 1, "a"): (0, "linked", None), ("c", 1, "b"): (1, "linked", None), ("c", 3, "d"): (2, "unanswered", "arguments.y is not of type integer"),
        ("c", 4, "e"): (None, "circular", "arguments.y is missing"), ("c", 4, "f"): (None, "circular", None),
        ("k", 1, "a"): (0, "unanswered", "arguments are not valid JSON"), ("k", 1, None): (0, "unanswered", "unknown tool"),
        ("k", 2, "z"): (None, "orphan", None), ("k", 3, None): (None, "orphan", None)}
    assert next(r["json"] for r in linked if r["call_id"] == "a" and r["conv_id"] == "c") == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'


def test_odd_arguments_and_schemas_are_errors_of_their_call(spark):
    """Calls made up for the test: half an emoji, huge numbers, broken schemas."""
    check = lambda arguments, schema: tool_calls._safely_checked(arguments, json.dumps(schema))[1]
    assert check('{"x": "\\ud83d"}', {}) == check('{"x": 1e999}', {}) == "arguments are not valid JSON"
    assert check("1e30", {"multipleOf": 0.01}) is None and "breaks multipleOf" in check("0.005", {"multipleOf": 0.01})
    for schema in ({"multipleOf": 0}, {"required": None}, {"enum": 3}, {"properties": []}, {"minLength": "a"}, {"anyOf": {}}, {"items": {"required": [1]}}):
        assert "unsupported part" in check("{}", schema)
    assert tool_calls.canonical({"b": 1.0, "a": [2.50, True]}) == '{"a":[2.5,true],"b":1}'


@pytest.mark.parametrize("seed", range(3))
def test_results_belong_to_the_call_before_them(spark, seed):
    """Random calls and results against a search through each conversation."""
    rng = np.random.default_rng(seed)
    pick = lambda n: [("c%d" % rng.integers(0, 3), int(rng.integers(0, 9)), "i%d" % rng.integers(0, 4)) for _ in range(n)]
    calls = sorted(set(pick(25)))
    results = [(*r, f"r{k}") for k, r in enumerate(sorted(set(pick(25))))]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame([(c, t, 0, i, "none", None) for c, t, i in calls], "conv_id string, turn int, number int, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id string, turn int, call_id string, content string"),
        spark.createDataFrame([], "name string, schema string")).collect()
    found = sorted((r["conv_id"], r["turn"], r["call_id"], r["status"], json.loads(r["json"])["result"] or "") for r in linked)
    want = []
    for c, t, i in calls:
        later = [(turn, content) for conv, turn, name, content in results if (conv, name) == (c, i) and turn > t]
        want.append((c, t, i, "linked", min(later)[1]) if later else (c, t, i, "unanswered", ""))
    want += [(c, t, i, "orphan", r) for c, t, i, r in results if not any((c, i) == (conv, name) and turn < t for conv, turn, name in calls)]
    assert found == sorted(want)


@pytest.mark.parametrize("schema,good,bad", [
    ({"minimum": 1, "exclusiveMaximum": 3}, [1, 2.5, "x"], [0, 3]), ({"multipleOf": 0.1}, [0.3], [0.35]), ({"pattern": "^a", "maxLength": 2}, ["ab", 5], ["b", "abc"]),
    ({"const": 1}, [1, 1.0], [True, 2]), ({"anyOf": [{"type": "string"}, {"minimum": 5}]}, ["x", 6], [4]), ({"oneOf": [{"minimum": 1}, {"minimum": 5}]}, [2], [0, 6]),
    ({"not": {"type": "null"}}, [1], [None]), ({"items": {"$ref": "#/$defs/n"}, "$defs": {"n": {"type": "integer"}}, "uniqueItems": True}, [[1, 2]], [["x"], [1, 1]]),
    ({"additionalProperties": {"type": "string"}, "minProperties": 1}, [{"a": "x"}], [{"a": 1}, {}])])
def test_schema_keywords(schema, good, bad):
    check = lambda value: tool_calls._checked(json.dumps(value), json.dumps(schema))[1]
    assert [check(v) for v in good] == [None] * len(good) and all(map(check, bad))
    assert "unsupported part: contains" in tool_calls._checked("[]", json.dumps({"items": {"contains": schema}}))[1]


def test_cut_off_and_padded_archives():
    records = [warc.build_record(str(k), None, b"x" * 50 * k, None, "2024-01-01T00:00:00Z") for k in range(3)]
    members = []
    for record in records:
        gzip = zlib.compressobj(wbits=31)
        members.append(gzip.compress(record) + gzip.flush())
    read = lambda data: list(warc.split_records(warc.inflate(io.BytesIO(data))))
    assert read(b"".join(members) + b"\0" * 700) == read(b"\0".join(members)) == records
    whole = zlib.compressobj(wbits=31)
    start = whole.compress(records[0]) + whole.flush(zlib.Z_FULL_FLUSH)  # ends after a whole record, but not the member
    for data in (start, b"".join(members)[:-3]):
        with pytest.raises(ValueError, match="cut off"):
            read(data)


def test_the_sample_to_learn_from_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(quality_trees, "SAMPLE", 300)
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    labels = ids.withColumn("quality", (ids.doc_id % 2).cast("int"))
    chosen = quality_trees.chosen_labels(ids, labels)
    assert 300 < chosen.count() < 420 and chosen.where(quality_trees.held_out()).count() == 0
    first = labels.where(~quality_trees.held_out()).orderBy(F.xxhash64("doc_id")).limit(300).select("doc_id")
    assert first.join(chosen, "doc_id", "left_anti").count() == 0
