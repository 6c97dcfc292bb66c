"""Licence families of notices that the classifier was not trained on, among made-up prose."""

import random

from velotrack.llm import licences

NOTICES = [
    ("The MIT License (MIT)", "mit"), ("SPDX-License-Identifier: BSD-2-Clause", "bsd"), ("ISC License (ISC)", "isc"),
    ("Boost Software License - Version 1.0 - August 17th, 2003", "boost"), ("Eclipse Public License - v 2.0", "eclipse"),
    ("Creative Commons CC0 1.0 Universal", "cc0"), ("GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "lgpl"),
    ("GNU AFFERO GENERAL PUBLIC LICENSE Version 3", "agpl"), ("GNU GENERAL PUBLIC LICENSE Version 2, June 1991", "gpl"),
    ("Mozilla Public License Version 2.0", "mozilla"), ("Apache License Version 2.0, January 2004", "apache"),
    ("SIL OPEN FONT LICENSE Version 1.1 - 26 February 2007", "open_font"), ("The Artistic License 2.0", "artistic"),
    ("Licensed under the EUPL, Version 1.2", "eupl"), ("The zlib License", "zlib"), ("This is free and unencumbered software.", "unlicense"),
    ("This image is licensed under CC BY-SA 3.0", "creative_commons"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted", "isc"),
]
# Lines that speak of licences or permissions but name none of the families.
OTHERS = ["Licensed under the Oracle License, Version 2.0", "My driving licence expired.", "The licence fee is paid yearly.",
          "Licensed under the Contoso Public License", "You need a permission from MIT to enter", "the boost that this license gives"]
EXACT = [("MIT License", "mit"), ("SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: Apache-2.0", "apache"), ("The Unlicense", "unlicense")]


def test_precision_and_recall_on_notices_not_learned(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(400)]

    def prose() -> str:
        return " ".join(rng.choices(words, k=30)) + "."

    lines = NOTICES + [(line, licences.UNKNOWN) for line in OTHERS] + EXACT
    rows = [(i, f"{prose()}\n\n{line}\n\n{prose()}") for i, (line, _) in enumerate(lines)]
    rows += [(1000 + i, prose()) for i in range(100)]
    found = {}
    for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r.line == 2
        found.setdefault(r.doc_id, []).append(r.family)
    assert not any(doc_id >= 1000 for doc_id in found)
    right = [found.get(i) == [family] for i, (_, family) in enumerate(lines)]
    assert sum(right[: len(NOTICES)]) >= 0.9 * len(NOTICES)
    assert all(right[len(NOTICES):])
    named = [(lines[i][1], family) for i, families in found.items() for family in families if family != licences.UNKNOWN]
    assert all(a == b for a, b in named)
