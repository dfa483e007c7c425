"""Find licence notices: a trained classifier names the family, a comparison with templates confirms it.

A paragraph is described by its word pairs that occur in known notices, and by whether it is worded like a
grant or a reservation of rights. A sparse multinomial logistic regression over these features gives a
probability to each licence family, to "unknown" (a notice of another licence) and to "no notice". It is
trained on licence names in many wordings, on cut and shortened forms of the templates, and on sentences that
only talk about licences, and its sharpness is calibrated on forms it hasn't seen. A family counts if a template
or name of it shares enough pairs as well; a notice without such a family is of an unknown one.

Training is a matter of some hundred short texts. The scan is DataFrame expressions only: what a
paragraph is depends on its known pairs and its wording alone, so each different set of these is scored
once, however many documents carry the same notice.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN, NO_NOTICE = "unknown", "no notice"
#: Names and versions of each family's licences, as notices write them. GPL stands for all GNU licences.
NAMES = {
    "MIT": ["MIT License", "MIT licence", "The MIT License (MIT)", "Expat License", "MIT"],
    "Apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0", "Apache Software License", "Apache License"],
    "GPL": ["GNU General Public License", "GNU General Public License v3.0", "GNU General Public License, version 2", "GNU GPL", "GPL version 2", "GPL version 3",
            "GPL", "GPLv2", "GPLv3", "GPL-2.0-only", "GPL-3.0-or-later", "GNU Lesser General Public License", "LGPL", "LGPLv3", "LGPL-2.1",
            "GNU Affero General Public License", "AGPLv3", "AGPL-3.0"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-3-Clause", "New BSD License", "Simplified BSD License", "BSD-style license"],
    "MPL": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License Version 1.1", "Mozilla Public License", "MPL-2.0", "MPL 2.0"],
    "CC": ["CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC BY-NC-SA 3.0", "CC BY-ND 4.0", "CC0 1.0", "Creative Commons Attribution 4.0 International License",
           "Creative Commons Attribution-ShareAlike 3.0", "Creative Commons license", "Creative Commons Zero"],
    UNKNOWN: ["ISC License", "Eclipse Public License, version 2.0", "Boost Software License, Version 1.0", "zlib License", "SIL Open Font License", "EPL-2.0", "BSL-1.0",
              "PostgreSQL License", "Python Software Foundation License", "Microsoft Public License", "PHP License, version 3.01", "W3C-20150513",
              "Common Public License 1.0", "Q Public License", "X11 License", "license of its authors", "NCSA"],
}
#: How notices name a licence.
FRAMES = ["{}", "License: {}", "Licensed under {}", "Licensed under the {}.", "Released under the {}.", "Distributed under the {}.", "SPDX-License-Identifier: {}",
          "This project is licensed under the terms of the {}.", "This work is licensed under the {}.", "This program is available under the {}; see the LICENSE file."]
#: Typical notices of each family, as projects and articles print them.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License. See the LICENSE file in the project root for license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: Redistributions of source code must retain the above copyright notice",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License; additional terms may apply.",
    ],
}
#: Sentences with words of notices that grant nothing.
OTHERS = [
    "", "The driver's license was renewed last week.", "Students may obtain a copy of the book at the library.",
    "The public may use this software in the reading room.", "A license to fish costs ten dollars a year.",
    "The general public was admitted free of charge.", "Permission to enter is granted by the office.",
    "The following conditions are met by every candidate.", "Version 2.0 of the plan was published in May.",
    "The Apache helicopter landed near the village.", "He lost his license and sold copies of the key.",
    "She studied at MIT before the war.", "Engineers from MIT and the BSD team met in May.", "The creative people of the town share common ground.", "Creative people share common attributes.",
    "The company licensed under its own name for years.", "This work is available in the museum shop.",
    "The record was released under the name of a friend.", "They were licensed under a law of the last century.", "Leaflets were distributed under the doors.",
    "She sells fish under a license from the city.", "The terms of the treaty were made available under pressure.", "The project is subject to the weather.",
    "Doctors licensed under the old rules kept their license.", "The copyright of the letters is with her family.", "Two seats are reserved for guests of the work.",
]
#: Notices of licences outside the families, so that shared phrases don't pass for a family.
OTHER_NOTICES = [
    "All rights reserved.", "Copyright (c) 2020 The Authors. All rights reserved.",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
    "documentation covered by this license to use, reproduce, display, distribute, execute, and transmit the Software",
    "This is free and unencumbered software released into the public domain.",
]
#: How grants and reservations of rights are worded, whatever the licence; a space stands for anything between two words.
WORDINGS = [
    "all rights (?:are )?reserved", "todos los derechos reservados", "alle rechte vorbehalten", "tous droits r.serv.s",
    r"(?:copyright|©|\(c\))[^\w©]*(?:(?:c|©|by)\b[^\w©]*)?(?:19|20)[0-9]{2}\b", r"copyright[^\w©]*(?:\(c\)|©)",
    r"(?:licensed|released|distributed?|redistributed?|available|published|provided|shared|used?) (?:\w+ ){0,3}?under (?:[\w.]+ ){0,10}?licen[cs]e",
    r"licensed under (?:the )?(?-i:[A-Z])", r"(?:governed|covered) by (?:[\w.]+ ){0,8}?licen[cs]e",
    r"(?:under|to) the terms (?:and conditions )?of (?:[\w.]+ ){0,10}?licen[cs]e", "spdx license identifier",
    r"permission (?:\w+ ){0,25}?hereby granted", "permission is granted (?:free of charge )?to any",
    "redistributions? (?:and use )?(?:in|of) source", r"(?:released|placed|dedicated?) (?:\w+ ){0,8}?(?:in|into|to) the public domain",
]
_WORDED = r"(?i)(?<!\w)(?:" + "|".join(WORDINGS).replace(" ", r"\W+") + ")"
#: Stands among a paragraph's pairs if it is worded like a notice.
_NOTICE = 0
#: Pairs of these words alone say nothing about licences.
COMMON = frozenset("a an and any are as at be by can for from if in is it its may more not of on or that the this to under was with you your".split())
_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_NOT_WORD = r"[^a-z0-9.]+|\.(?![0-9])"


def features(text: str) -> list[int]:
    """What the classifier sees of a text: its telling word pairs, and whether it is worded like a notice."""
    return [*([_NOTICE] if re.search(_WORDED, text) else []), *pair_hashes(text)]


def pair_hashes(text: str) -> list[int]:
    """The telling word pairs of a text, as Spark's ``xxhash64`` of the two words."""
    words = _WORD.findall(text.lower())
    pairs = {(a, b) for a, b in zip(words, words[1:]) if not (a in COMMON and b in COMMON)}
    signed = lambda h: h - (1 << 64) if h >> 63 else h
    return sorted(signed(xxhash.xxh64_intdigest(b, xxhash.xxh64_intdigest(a, 42))) for a, b in pairs)


@dataclass
class Model:
    families: list[str]  # the last two are UNKNOWN and NO_NOTICE
    pairs: list[int]
    weights: np.ndarray  # pairs x families
    offsets: np.ndarray

    def probabilities(self, text: str) -> dict[str, float]:
        known = set(features(text))
        logits = self.offsets + self.weights[[p in known for p in self.pairs]].sum(axis=0)
        chances = np.exp(logits - logits.max())
        return dict(zip(self.families, (chances / chances.sum()).tolist()))


def _forms(text: str) -> list[str]:
    """The text, its halves if it is long, and the text without every fifth word, five times."""
    words = text.split()
    parts = [words[:len(words) // 2], words[len(words) // 2:]] if len(words) > 16 else []
    gaps = [[w for i, w in enumerate(words) if i % 5 != k] for k in range(5)] if len(words) > 5 else []
    return [" ".join(w) for w in (words, *parts, *gaps)]


@lru_cache(maxsize=1)
def train(rounds: int = 1500, rate: float = 1.0, sparsity: float = 5e-5) -> Model:
    """Fit the classifier to templates and names; always gives the same model."""
    families = [*TEMPLATES, UNKNOWN, NO_NOTICE]
    texts = {**TEMPLATES, UNKNOWN: OTHER_NOTICES, NO_NOTICE: OTHERS}
    examples = [(form, k) for k, f in enumerate(families) for t in texts[f] for form in _forms(t)]
    examples += [(frame.format(name), families.index(f)) for f, names in NAMES.items() for name in names for frame in FRAMES]
    examples = [(text, k) for text, k in examples if features(text) or families[k] == NO_NOTICE]
    pairs = sorted({p for text, _ in examples for p in features(text)})
    place = {p: i for i, p in enumerate(pairs)}
    x, y = np.zeros((len(examples), len(pairs))), np.eye(len(families))[[k for _, k in examples]]
    for row, (text, _) in zip(x, examples):
        row[[place[p] for p in features(text)]] = 1
    chances = lambda z: (e := np.exp(z - z.max(axis=1, keepdims=True))) / e.sum(axis=1, keepdims=True)

    def fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient steps, each followed by a pull of all weights towards zero. Classes count alike."""
        weights, offsets = np.zeros((x.shape[1], y.shape[1])), np.zeros(y.shape[1])
        share = (y / y.sum(axis=0)).sum(axis=1, keepdims=True) / y.shape[1]
        for _ in range(rounds):
            slope = (chances(x @ weights + offsets) - y) * share
            weights -= rate * x.T @ slope
            offsets -= rate * slope.sum(axis=0)
            weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity, 0)
        return weights, offsets

    held = np.arange(len(examples)) % 7 == 3
    weights, offsets = fit(x[~held], y[~held])
    logits = x[held] @ weights + offsets
    sharp = min(np.geomspace(0.25, 4, 33), key=lambda s: -np.log((chances(s * logits) * y[held]).sum(axis=1) + 1e-12).mean())
    weights, offsets = fit(x, y)
    used = np.flatnonzero(np.abs(weights).max(axis=1) > 0)
    return Model(families, [pairs[i] for i in used], sharp * weights[used], sharp * offsets)


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_probability: float = 0.5, least_shared: float = 0.6) -> DataFrame:
    """A row for each paragraph that holds a licence notice; other columns of the documents are dropped.

    Columns: doc_id, paragraph (its number in the text, from 0), family, probability, and similarity, the
    largest share of a template's word pairs found in the paragraph. Notices of no known family, such as
    "All rights reserved.", have the family "unknown", the probability of another licence, and no similarity.
    A paragraph ends at a blank line or after a line that ends a sentence. Null and empty texts have none.
    Rows that repeat an id and a paragraph count once.
    """
    spark, model = docs.sparkSession, train()
    paragraphs = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, r"\n\s*\n|(?<=[.!?:])[ \t]*\n")).alias("paragraph", "words"))
    words = paragraphs.select("doc_id", "paragraph", F.col("words").rlike(_WORDED).alias("worded"),
                              F.split(F.trim(F.regexp_replace(F.lower("words"), _NOT_WORD, " ")), " +").alias("words"))
    # A name of one word is compared with the word before it.
    phrases = [(f, t) for f in TEMPLATES for t in (*TEMPLATES[f], *(name if pair_hashes(name) else f"under {name}" for name in NAMES[f]))]
    templates = [(n, family, pair_hashes(t)) for n, (family, t) in enumerate(phrases)]
    known = spark.createDataFrame([(p,) for p in sorted({_NOTICE, *model.pairs, *(p for _, _, pairs in templates for p in pairs)})], "pair long")
    pairs = F.when(F.size("words") > 1, F.transform(
        F.sequence(F.lit(1), F.size("words") - 1), lambda i: F.xxhash64(F.get("words", i - 1), F.get("words", i)))).otherwise(F.array().cast("array<bigint>"))
    marked = F.when(F.col("worded"), F.array_append(pairs, F.lit(_NOTICE).cast("long"))).otherwise(pairs)
    found = (words.select("doc_id", "paragraph", F.explode(marked).alias("pair")).join(F.broadcast(known), "pair", "left_semi")
             .groupBy("doc_id", "paragraph").agg(F.array_sort(F.collect_set("pair")).alias("pairs")))
    kinds = found.select("pairs").distinct().withColumn("pair", F.explode("pairs"))

    # These tables, like the one of known pairs, are as large as the templates, whatever the documents are.
    weights = spark.createDataFrame(
        [(p, *map(float, w)) for p, w in zip(model.pairs, model.weights)],
        T.StructType([T.StructField("pair", T.LongType()), *(T.StructField(f"w{k}", T.DoubleType()) for k in range(len(model.families)))]))
    members = spark.createDataFrame([(p, n, family, len(pairs)) for n, family, pairs in templates for p in pairs],
                                    "pair long, template int, family string, size int")
    logits = [F.coalesce(F.sum(f"w{k}"), F.lit(0.0)) + F.lit(float(o)) for k, o in enumerate(model.offsets)]
    scored = kinds.join(F.broadcast(weights), "pair", "left").groupBy("pairs").agg(F.array(*logits).alias("logits"))
    best = F.array_max("logits")
    chance = lambda z: F.exp(z - best) / F.aggregate("logits", F.lit(0.0), lambda total, other: total + F.exp(other - best))
    named = scored.select(
        "pairs", F.get(F.array(*map(F.lit, model.families)), (F.array_position("logits", best) - 1).cast("int")).alias("family"),
        chance(best).alias("probability"), chance(F.element_at("logits", -1)).alias("none"), chance(F.element_at("logits", -2)).alias("no_family"))
    shared = (kinds.join(F.broadcast(members), "pair").groupBy("pairs", "family", "template").agg((F.count(F.lit(1)) / F.first("size")).alias("share"))
              .groupBy("pairs", "family").agg(F.max("share").alias("similarity")))
    judged = named.join(shared, ["pairs", "family"], "left")
    confirmed = ~F.col("family").isin(UNKNOWN, NO_NOTICE) & (F.col("probability") >= least_probability) & (F.coalesce("similarity", F.lit(0.0)) >= least_shared)
    notices = judged.where(confirmed | (F.col("no_family") > F.col("none"))).select(
        "pairs", F.when(confirmed, F.col("family")).otherwise(UNKNOWN).alias("family"),
        F.when(confirmed, F.col("probability")).otherwise(F.col("no_family")).alias("probability"), F.when(confirmed, F.col("similarity")).alias("similarity"))
    return found.join(notices, "pairs").select("doc_id", "paragraph", "family", "probability", "similarity")
