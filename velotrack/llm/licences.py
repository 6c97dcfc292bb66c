"""Find licence notices and name their family, with Spark's own functions only.

Line ends within a paragraph do not matter, so wrapped notices are read whole.
Passages with words of the notices are classified by a logistic regression over
hashed words and word pairs, trained on the notices below, on shortened
versions of them, and on ordinary passages of the corpus.  A passage whose
best family is less likely than a cutoff is ``unknown``; the cutoff is set on
ordinary passages so that at most one in a hundred passes.  A family also
needs a notice of its own that shares enough word pairs with the passage.
"""

import math
import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrack.llm.stored import sampled, written

# Titles, identifiers and usual notices per licence family, as the public licence texts word them.
NOTICES = {
    "agpl": [
        "GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ],
    "apache": [
        "Apache License 2.0",
        "Apache-2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "This project is released under the Apache License 2.0",
    ],
    "artistic": ["Artistic License 2.0", "SPDX-License-Identifier: Artistic-2.0", "Licensed under the Artistic License"],
    "boost": [
        "Boost Software License 1.0",
        "SPDX-License-Identifier: BSL-1.0",
        "Distributed under the Boost Software License, Version 1.0",
    ],
    "bsd": [
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Licensed under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license",
    ],
    "cc0": [
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "Released under CC0",
    ],
    "creative_commons": [
        "Licensed under CC BY 4.0",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 4.0",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "eclipse": [
        "Eclipse Public License 2.0",
        "SPDX-License-Identifier: EPL-2.0",
        "made available under the terms of the Eclipse Public License",
    ],
    "eupl": ["European Union Public Licence", "SPDX-License-Identifier: EUPL-1.2", "Licensed under the EUPL"],
    "gpl": [
        "GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "GPL-2.0-only",
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "isc": [
        "ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "mit": [
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "Licensed under MIT",
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "mozilla": [
        "Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License",
    ],
    "open_font": [
        "SIL Open Font License",
        "SPDX-License-Identifier: OFL-1.1",
        "This Font Software is licensed under the SIL Open Font License, Version 1.1",
    ],
    "unlicense": [
        "The Unlicense",
        "SPDX-License-Identifier: Unlicense",
        "This is free and unencumbered software released into the public domain",
    ],
    "zlib": [
        "zlib License",
        "SPDX-License-Identifier: Zlib",
        "This software is provided 'as-is', without any express or implied warranty",
    ],
}
# What names a family: one of these words, or of these phrases of its text, has to stand in a passage.
NAMES = {
    "agpl": ["affero", "agpl"], "apache": ["apache", "compliance with the license"], "artistic": ["artistic"],
    "boost": ["boost", "bsl"], "bsd": ["bsd", "redistribution and use in source"], "cc0": ["cc0", "waived all copyright"],
    "creative_commons": ["cc by", "creative commons attribution"], "eclipse": ["eclipse", "epl"],
    "eupl": ["european union public", "eupl"], "gpl": ["gnu general", "gpl"], "isc": ["isc", "with or without fee"],
    "lgpl": ["lesser general", "lgpl"], "mit": ["mit", "granted free of charge"], "mozilla": ["mozilla", "mpl"],
    "open_font": ["open font", "ofl"], "unlicense": ["unlicense", "free and unencumbered"], "zlib": ["zlib", "provided as is without any express"],
}
# Licence-like passages that name none of the families.
OTHER = [
    "All rights reserved", "Copyright of the authors", "a license to drive", "the license plate of the car",
    "used with permission of the publisher", "this license agreement is between you and the company",
    "licensed under the terms of our shop", "released under the name of the band", "without warranty of any kind",
    "Licensed under the Acme License, Version 2.0", "Acme Public License", "SPDX-License-Identifier: Acme",
    "Software License", "the public license", "General License 1.0",
]
UNKNOWN = "unknown"
# Lines with one of these speak of licensing, whether or not a notice confirms it.
MARKS = ("licen", "permission", "redistribut")

# Long runs hold whole notices; short ones tell neighbouring notices apart.
PASSAGE_WORDS = 40
SHORT_WORDS = 8
FEATURES = 1 << 14
ORDINARY_ROWS = 2000
PASSING_SHARE = 0.01
TEMPLATE_SHARE = 0.5
# Words that most English texts have; they tell a notice only where no other word does.
COMMON_WORDS = {"a", "and", "any", "are", "by", "except", "file", "in", "is", "it", "may", "not", "of", "or", "person", "source",
                "style", "subject", "terms", "the", "this", "to", "under", "use", "version", "with", "work", "you"}


def _notice_pairs(notice: str) -> set[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", notice.lower())
    return set(zip(words, words[1:]))


def _notice_words() -> list[str]:
    """Words of which every passage that a notice can confirm has at least one."""
    chosen = set()
    for notice in (notice for notices in NOTICES.values() for notice in notices):
        pairs = _notice_pairs(notice)
        while len(left := [p for p in pairs if not chosen & set(p)]) >= TEMPLATE_SHARE * len(pairs):
            # Long words are rarer in other texts.
            chosen.add(max({word for p in left for word in p},
                           key=lambda w: (w not in COMMON_WORDS, sum(w in p for p in left) * len(w), w)))
    return sorted(chosen)


def _pair_pattern() -> str:
    """Matches every text that a notice can confirm: one of its word pairs, without as many common ones as may be missed."""
    kept = set()
    for notice in (notice for notices in NOTICES.values() for notice in notices):
        pairs = sorted(_notice_pairs(notice), key=lambda p: (sum(w not in COMMON_WORDS for w in p), sum(map(len, p)), p))
        kept.update(pairs[math.ceil(TEMPLATE_SHARE * len(pairs)) - 1:])
    pairs = "|".join(rf"{a}[^\p{{L}}\p{{N}}]+{b}" for a, b in sorted(kept))
    return rf"(?<![\p{{L}}\p{{N}}])(?:{pairs})(?![\p{{L}}\p{{N}}])"


def _own_pairs() -> dict[str, list[str]]:
    """Per family the word pairs that no other family's notices have."""
    pairs = {name: set().union(*map(_notice_pairs, notices)) for name, notices in NOTICES.items()}
    return {name: sorted(" ".join(p) for p in own - set().union(*(pairs[n] for n in pairs if n != name)))
            for name, own in pairs.items()}


NOTICE_WORDS = _notice_words()
NOTICE_PAIR = _pair_pattern()
OWN_PAIRS = _own_pairs()


def _speaks(text: Column) -> Column:
    return text.contains(MARKS[0]) | text.contains(MARKS[1]) | text.contains(MARKS[2])


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _pairs(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.concat_ws(" ", a, b)))


def _tokens(text: Column) -> Column:
    """(word, line) of all words; a line without words gives one empty word, which ends a paragraph."""
    def numbered(line: Column, number: Column) -> Column:
        words = _words(line)
        return F.transform(F.when(F.size(words) > 0, words).otherwise(F.array(F.lit(""))),
                           lambda word: F.struct(word.alias("word"), number.alias("line")))

    return F.flatten(F.transform(F.split(text, "\n"), numbered))


def passages(docs: DataFrame, every: bool = False) -> DataFrame:
    """(doc_id, tokens, words): overlapping runs of words and single lines, those with a mark or all."""
    def marked(tokens: Column) -> Column:
        return F.lit(True) if every else F.exists(tokens, lambda t: t["word"].isin(*NOTICE_WORDS) | _speaks(t["word"]))

    def runs(length: int) -> Column:
        step = length // 2
        starts = F.sequence(F.lit(1), F.greatest(F.size("tokens") - step, F.lit(1)), F.lit(step))
        return F.filter(F.transform(starts, lambda start: F.slice("tokens", start, length)), marked)

    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, number: F.transform(
        _words(line), lambda word: F.struct(word.alias("word"), number.alias("line")))), marked)
    short = F.filter(lines, lambda line: F.size(line) <= PASSAGE_WORDS)
    texts = docs.filter("text is not null")
    if not every:
        texts = texts.filter(_speaks(F.lower("text")) | F.lower("text").rlike(NOTICE_PAIR))
    texts = texts.select("doc_id", "text", _tokens(F.col("text")).alias("tokens"))
    found = texts.select("doc_id", F.explode(F.concat(short, *map(runs, (PASSAGE_WORDS, SHORT_WORDS)))).alias("tokens"))
    return found.withColumn("words", F.filter(F.col("tokens.word"), lambda word: word != "")).filter(F.size("words") > 0)


def _featured(rows: DataFrame) -> DataFrame:
    terms = rows.withColumn("terms", F.concat("words", _pairs(F.col("words"))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(terms)


def _best(scored: DataFrame) -> DataFrame:
    """The likeliest family and its probability; the last class is the unknown one."""
    families = F.slice(vector_to_array("probability"), 1, len(NOTICES))
    return scored.withColumn("likely", F.array_max(families)).withColumn(
        "family", F.element_at(F.array(*map(F.lit, NOTICES)), F.array_position(families, F.array_max(families)).cast("int")))


def train_families(docs: DataFrame):
    """The trained regression and its cutoff, from the notices and ``ORDINARY_ROWS`` passages of ``docs``."""
    spark = docs.sparkSession
    notices = [(float(i), text) for i, texts in enumerate(NOTICES.values()) for text in texts]
    notices += [(float(len(NOTICES)), text) for text in OTHER]
    known = spark.createDataFrame(notices, "label double, text string").withColumn("words", _words(F.col("text")))
    size = F.size("words")
    # Each notice whole, without its first or last quarter, and its two halves.
    parts = F.array(*(F.slice("words", 1 + F.floor(size * a).cast("int"), F.ceil(size * b).cast("int"))
                      for a, b in ((0, 1), (0.25, 1), (0, 0.75), (0, 0.5), (0.5, 1))))
    known = known.select("label", F.explode(parts).alias("words"))
    chosen = sampled(docs.select("doc_id", "text").filter("text is not null"), "doc_id", ORDINARY_ROWS // 2)
    ordinary = passages(chosen, every=True).filter(~F.array_join("words", " ").contains(MARKS[0]))
    ordinary = ordinary.orderBy(F.xxhash64("doc_id", "tokens")).limit(ORDINARY_ROWS)
    ordinary = written(ordinary.select(F.lit(float(len(NOTICES))).alias("label"), "words",
                                       F.pmod(F.xxhash64("words"), F.lit(2)).alias("half")), "ordinary_passages")
    # The notices and ORDINARY_ROWS bound these rows, so one task holds them through all iterations.
    rows = written(known.union(ordinary.filter("half = 0").select("label", "words")).coalesce(1), "licence_training")
    model = LogisticRegression(family="multinomial", regParam=0.002, maxIter=60).fit(_featured(rows).coalesce(1))
    rest = _best(model.transform(_featured(ordinary.filter("half = 1"))))
    cutoff = rest.agg(F.percentile("likely", F.lit(1 - PASSING_SHARE))).first()[0]
    return model, max(cutoff or 0.0, 0.5)


def _template_share(words: Column, family: Column) -> Column:
    """Largest share of a notice's word pairs, over the family's notices, that the passage has."""
    templates = F.lit(None)
    for name, notices in NOTICES.items():
        pairs = [F.array(*(F.lit(" ".join(p)) for p in sorted(_notice_pairs(notice)))) for notice in notices]
        templates = F.when(family == name, F.array(*pairs)).otherwise(templates)
    found = _pairs(words)
    return F.array_max(F.transform(templates, lambda t: F.size(F.array_intersect(t, found)) / F.size(t)))


def _named(words: Column, family: Column) -> Column:
    """Whether a name of the family stands among the words."""
    text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    found = F.lit(False)
    for name, names in NAMES.items():
        found = F.when(family == name, text.rlike(f" (?:{'|'.join(names)}) ")).otherwise(found)
    return found


def _notice_lines(tokens: Column, family: Column) -> Column:
    """Lines with word pairs that only this family's notices have."""
    count = F.greatest(F.size(tokens) - 1, F.lit(0))
    own = F.create_map(*(part for name, pairs in OWN_PAIRS.items() for part in (F.lit(name), F.array(*map(F.lit, pairs)))))[family]
    spots = F.zip_with(F.slice(tokens, 1, count), F.slice(tokens, 2, count), lambda a, b: F.when(
        F.array_contains(own, F.concat_ws(" ", a["word"], b["word"])), F.array(a["line"], b["line"])))
    return F.array_distinct(F.flatten(F.filter(spots, lambda lines: lines.isNotNull())))


def find_licences(docs: DataFrame) -> DataFrame:
    """Lines of (doc_id, text) that speak of licensing: line, family, likely, template_share.

    A line has one row for every family whose notice, or part of one, stands
    in it.  If there is none, but the line speaks of licences or permissions,
    ``family`` is ``unknown``.  Null and empty texts give no rows; repeated
    rows give repeated lines only once.
    """
    model, cutoff = train_families(docs)
    rows = passages(docs)
    rows = _best(model.transform(_featured(rows)))
    rows = rows.withColumn("template_share", _template_share(F.col("tokens.word"), F.col("family")))
    named = _named(F.col("words"), F.col("family"))
    sure = named & (F.col("likely") >= cutoff) & (F.col("template_share") >= TEMPLATE_SHARE)
    spoken = F.transform(F.filter("tokens", lambda t: _speaks(t["word"])), lambda t: t["line"])
    rows = rows.select("doc_id", "likely", "template_share", "family", F.when(sure, _notice_lines(F.col("tokens"), F.col("family"))).alias("own"),
                       F.array_distinct(spoken).alias("spoken"))
    known = F.coalesce(F.size("own") > 0, F.lit(False))
    rows = rows.select("doc_id", F.when(known, F.col("family")).otherwise(UNKNOWN).alias("family"), "likely", "template_share",
                       F.explode(F.when(known, F.col("own")).otherwise(F.col("spoken"))).alias("line"))
    best = rows.groupBy("doc_id", "line", "family").agg(F.max(F.struct("likely", "template_share")).alias("best"))
    found = best.groupBy("doc_id", "line").agg(F.collect_list(F.struct("family", "best")).alias("found"))
    # A line has at most one entry per family.
    stated = F.filter("found", lambda f: (f["family"] != UNKNOWN) | (F.size("found") == 1))
    return found.select("doc_id", "line", F.explode(stated).alias("f")).select(
        "doc_id", "line", "f.family", "f.best.likely", "f.best.template_share")
