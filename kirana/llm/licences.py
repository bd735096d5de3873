"""Licence notices in documents, by a trained classifier and a comparison with templates.

A logistic regression over words and word pairs is fitted to variants of known
notices and to other text.  Its table of weights is small, so scoring is a join and
a sum.  "Unknown" is a class of its own, and probabilities are calibrated on
variants held out from fitting.  Notices without the licence's name are of that class, so
that other licences in the same words don't pass for a known one.  A prediction stands only if
the lines resemble a notice of its family and hold the names in it.
"""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"

#: Notices as projects and authors write them, by licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    ],
    "bsd": [
        "This software is released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "You can redistribute this library under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.", "You can redistribute it under the terms of the GNU Affero General Public License"],
    "mpl": ["Licensed under the Mozilla Public License, version 2.0.", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "Text is available under the Creative Commons Attribution-ShareAlike License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public-domain": ["This work is dedicated to the public domain under CC0 1.0.", "This is free and unencumbered software released into the public domain."],
    "reserved": ["Copyright 2020 Example Ltd. All rights reserved.", "No part of this publication may be reproduced without the prior written permission of the publisher."],
}

#: Sentences that share words with notices but grant nothing.
OTHER_TEXT = [
    "You need a driving license to rent a car in this country.",
    "The restaurant lost its license to serve alcohol last year.",
    "Version 2.0 of the game was released in March.",
    "The general public may visit the garden free of charge.",
    "He asked permission to leave the room and closed the door.",
    "The library opens at nine and a copy of the book is available.",
    "The software failed to start after the last update of the system.",
    "Terms and conditions of the sale are printed on the back of the ticket.",
    "The foundation published its report on public health.",
    "MIT is a university near Boston with a large campus.",
    "The Apache helicopter landed near the source of the river.",
    "All rights of way are marked on the map.",
    "Creative writing is a common subject in schools.",
    "The work of the committee is subject to review by the international board.",
]

#: Words of notices that name a licence.
NAMES = set("""affero agpl apache attribution bsd by cc cc0 commons creative general gnu gpl lesser lgpl mit mozilla nc noncommercial
sa sharealike""".split())

#: Too common in ordinary text to point to a notice on their own.
COMMON = "a an and any are as at be by can for from in is it its may no not of on or that the this to under use with you your we they he she was were has have last all 0 1 2 3 4 v".split()
_BREAK = "[^a-z0-9]+"


def _features(words: list[str]) -> set[str]:
    found = {w for w in words if w not in COMMON}
    return found | {f"{a} {b}" for a, b in zip(words, words[1:]) if a not in COMMON or b not in COMMON}


def _tokens(text: str) -> list[str]:
    return [w for w in re.split(_BREAK, text.lower()) if w]


def _variants(rng: random.Random, words: list[str], filler: list[str], count: int) -> list[list[str]]:
    """A notice with words lost at its ends and inside, and other words around it."""
    out = [words]
    while len(out) < count:
        cut = rng.randint(0, len(words) // 4)
        kept = words[cut // 2 : len(words) - cut + cut // 2]
        kept = [w for w in kept if rng.random() > 0.08]
        around = [rng.choice(filler) for _ in range(rng.choice([0, 0, 2, 6]))]
        out.append(around[: len(around) // 2] + kept + around[len(around) // 2 :])
    return out


def train(seed: int = 0, per_notice: int = 60, steps: int = 400) -> tuple[list[str], dict[str, list[float]], list[float]]:
    """Families (the last is unknown), weights by feature, and biases, scaled so that probabilities are calibrated."""
    rng = random.Random(seed)
    families = [*NOTICES, UNKNOWN]
    filler = [w for t in OTHER_TEXT for w in _tokens(t)]
    texts = [(v, i) for i, f in enumerate(NOTICES) for t in NOTICES[f] for v in _variants(rng, _tokens(t), filler, per_notice)]
    texts += [(v, len(NOTICES)) for t in OTHER_TEXT for v in _variants(rng, _tokens(t), filler, per_notice)]
    nameless = [[w for w in _tokens(t) if w not in NAMES] for f in NOTICES for t in NOTICES[f] if NAMES & set(_tokens(t))]
    texts += [(v, len(NOTICES)) for words in nameless for v in _variants(rng, words, filler, per_notice // 3)]
    texts += [([], len(NOTICES))] * per_notice
    names = sorted({x for v, _ in texts for x in _features(v)})
    at = {x: i for i, x in enumerate(names)}
    # Each text's features, with one more that all have; then the texts of each feature.
    features = [sorted(at[f] for f in _features(v)) + [len(names)] for v, _ in texts]
    sizes = np.array([len(f) for f in features])
    columns, starts = np.concatenate(features), np.cumsum(sizes) - sizes
    order = np.argsort(columns, kind="stable")
    owners, column_starts = np.repeat(np.arange(len(texts)), sizes)[order], np.searchsorted(columns[order], np.arange(len(names) + 1))
    y = np.eye(len(families))[[c for _, c in texts]]
    kept_out = np.arange(len(texts)) % 5 == 0
    weights, speed = np.zeros((len(names) + 1, len(families))), 0

    def chances(heat: float = 1.0) -> np.ndarray:
        e = np.add.reduceat(weights[columns], starts) * heat
        e = np.exp(e - e.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    for _ in range(steps):
        error = np.where(kept_out[:, None], 0, chances() - y) / (~kept_out).sum()
        speed = 0.9 * speed - 0.5 * (np.add.reduceat(error[owners], column_starts) + 1e-4 * weights)
        weights = weights + speed
    loss = {heat: -np.log((chances(heat) * y).sum(1)[kept_out] + 1e-12).mean() for heat in np.linspace(0.5, 2, 16)}
    weights = weights * min(loss, key=loss.get)
    return families, {f: weights[i].tolist() for f, i in at.items()}, weights[-1].tolist()


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _BREAK), "")


def _passages(lines: Column, resemblance: float) -> Column:
    """Neighbouring lines that together resemble a notice: ``paragraph, lines, words``.

    Each line is taken alone and with the lines after it, up to a blank one or until the
    lines hold as many words as the longest notice.
    """
    notices = [sorted(set(_tokens(t))) for texts in NOTICES.values() for t in texts]
    longest = max(len(_tokens(t)) for texts in NOTICES.values() for t in texts)
    known = sorted({w for n in notices for w in n})
    telling = F.lit([w for w in known if w not in COMMON])
    templates = F.array(*(F.lit(n) for n in notices))

    def reach(ahead: Column) -> Column:
        """How many of these lines a notice that begins in the first may take."""
        start = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))

        def longer(state: Column, line: Column) -> Column:
            more = F.struct((state["lines"] + 1).alias("lines"), (state["words"] + F.size(line["words"])).alias("words"))
            stop = F.struct(state["lines"].alias("lines"), F.lit(longest).alias("words"))
            return F.when(state["words"] >= longest, state).when(F.size(line["words"]) == 0, stop).otherwise(more)

        return F.aggregate(ahead, start, longer)["lines"]

    def resembles(passage: Column) -> Column:
        held = F.flatten(passage["known"])
        return F.arrays_overlap(held, telling) & F.exists(templates, lambda n: F.size(F.array_intersect(n, held)) >= resemblance * F.size(n))

    def beginning(all_lines: Column, line: Column, i: Column) -> Column:
        """Passages that begin in line ``i``."""
        ends = F.when(F.size(line["known"]) > 0, F.sequence(F.lit(1), reach(F.slice(all_lines, i + 1, longest)))).otherwise(F.array().cast("array<int>"))
        made = F.transform(ends, lambda k: F.struct(i.alias("paragraph"), k.alias("lines"), F.slice(all_lines, i + 1, k).alias("passage")))
        close = F.filter(made, lambda m: resembles(m["passage"]))
        return F.transform(close, lambda m: F.struct(m["paragraph"].alias("paragraph"), m["lines"].alias("lines"), F.flatten(m["passage"]["words"]).alias("words")))

    worded = F.transform(F.transform(lines, _words), lambda w: F.struct(w.alias("words"), F.array_intersect(w, F.lit(known)).alias("known")))
    # An array of one element, so that the words are made once and not again for every line.
    return F.flatten(F.flatten(F.transform(F.array(worded), lambda made: F.transform(made, lambda line, i: beginning(made, line, i)))))


def _apart(found: Column) -> Column:
    """Of matches that share a line only the first in order."""

    def add(kept: Column, new: Column) -> Column:
        shares = F.exists(kept, lambda k: (k["paragraph"] < new["paragraph"] + new["lines"]) & (new["paragraph"] < k["paragraph"] + k["lines"]))
        return F.when(shares, kept).otherwise(F.concat(kept, F.array(new)))

    return F.aggregate(found, F.slice(found, 1, 0), add)


def find_notices(documents: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5, resemblance: float = 0.5) -> DataFrame:
    """Licence notices, on one line or wrapped over several: ``key, paragraph, family, probability, similarity``.

    ``paragraph`` is the line, counted from 0, in which the notice begins.  ``similarity`` is
    the largest share of a notice's distinct words that its lines hold; notices whose licence they don't name are
    passed over, so a licence of none of the families is unknown and has no row.  Of readings that share
    a line the most similar counts, then that of the longest notice, then the shortest.  Null and empty texts have no notices;
    lines without a telling word of any notice are unknown and need not be scored.
    """
    spark = documents.sparkSession
    families, weights, bias = train()
    table = _table(spark, [(f, w) for f, w in weights.items()], "feature string, weights array<double>")
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.split(text, "\n").alias("lines"))
    split = rows.select("row", "key", F.inline(_passages(F.col("lines"), resemblance)))
    place = ["row", "key", "paragraph", "lines", "words"]
    pairs = F.zip_with(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words))"), lambda a, b: F.concat_ws(" ", a, b))
    spread = split.select(*place, F.explode(F.array_union("words", pairs)).alias("feature"))
    sums = [F.sum(F.col("weights")[i]).alias(f"s{i}") for i in range(len(families))]
    summed = spread.join(F.broadcast(table), "feature").groupBy(*place).agg(*sums)
    scores = F.array(*(F.exp(F.col(f"s{i}") + F.lit(b)) for i, b in enumerate(bias)))
    total = F.aggregate("scores", F.lit(0.0), lambda a, b: a + b)
    best = F.array_max("scores")
    judged = summed.withColumn("scores", scores).select(*place, F.lit(families)[F.array_position("scores", best).cast("int") - 1].alias("family"), (best / total).alias("probability"))
    notices = _table(spark, [(f, [sorted(set(_tokens(t))) for t in texts]) for f, texts in NOTICES.items()], "family string, notices array<array<string>>")
    named = F.filter("notices", lambda n: F.size(F.array_except(F.array_intersect(n, F.lit(sorted(NAMES))), F.col("words"))) == 0)
    shares = F.transform(named, lambda n: F.struct((F.size(F.array_intersect(n, F.col("words"))) / F.size(n)).alias("share"), F.size(n).alias("size")))
    compared = judged.where(F.col("probability") >= least).join(F.broadcast(notices), "family").withColumn("nearest", F.array_max(shares))
    order = F.struct((-F.col("nearest.share")).alias("unlike"), (-F.col("nearest.size")).alias("brief"), "lines", (-F.col("probability")).alias("unsure"), "paragraph", "family")
    found = compared.where(F.col("nearest.share") >= resemblance).groupBy("row", "key").agg(F.sort_array(F.collect_list(order)).alias("found"))
    kept = found.select("key", F.inline(_apart(F.col("found"))))
    return kept.select(F.col("key").alias(key), "paragraph", "family", (-F.col("unsure")).alias("probability"), (-F.col("unlike")).alias("similarity"))


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table made on the driver."""
    return spark.createDataFrame(rows, schema)
