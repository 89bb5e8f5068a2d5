"""Licence notices inside texts, by the Dice coefficient over word pairs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[a-z0-9]+")
THRESHOLD = 0.8

#: Full names by licence identifier; the usual short statements are made from both.
NAMES = {
    "0BSD": "Zero-Clause BSD License",
    "AFL-3.0": "Academic Free License version 3.0",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-1.1": "Apache License, Version 1.1",
    "Apache-2.0": "Apache License, Version 2.0",
    "Artistic-1.0": "Artistic License 1.0",
    "Artistic-2.0": "Artistic License 2.0",
    "BSD": "BSD License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "CC0-1.0": "Creative Commons Zero v1.0 Universal License",
    "CDDL-1.0": "Common Development and Distribution License, Version 1.0",
    "CDDL-1.1": "Common Development and Distribution License, Version 1.1",
    "EPL-1.0": "Eclipse Public License, Version 1.0",
    "EPL-2.0": "Eclipse Public License, Version 2.0",
    "EUPL-1.1": "European Union Public Licence, Version 1.1",
    "EUPL-1.2": "European Union Public Licence, Version 1.2",
    "GPL": "GNU General Public License",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL": "GNU Lesser General Public License",
    "LGPL-2.0": "GNU Library General Public License, version 2",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-1.1": "Mozilla Public License, Version 1.1",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
    "MS-PL": "Microsoft Public License",
    "ODbL-1.0": "Open Database License, Version 1.0",
    "OFL-1.1": "SIL Open Font License, Version 1.1",
    "Zlib": "zlib License",
}

#: Longer notices by licence identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions "
        "and limitations under the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
        "the following conditions:",
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation "
        "covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare "
        "derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it "
        "freely, subject to the following restrictions:",
    ],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this "
        "distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
        "https://www.eclipse.org/legal/epl-2.0/",
    ],
    "CDDL-1.0": ["The contents of this file are subject to the terms of the Common Development and Distribution License (the \"License\")."],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "OFL-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "WTFPL": ["under the terms of the Do What The Fuck You Want To Public License, Version 2, as published by Sam Hocevar"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


def _add_families() -> None:
    """Notices that differ from one licence to the next only in names and versions."""

    def add(name: str, *texts: str) -> None:
        TEMPLATES.setdefault(name, []).extend(texts)

    for name, title in NAMES.items():
        add(name, f"Released under the {title}", f"Licensed under the {title}", f"Distributed under the {title}")
        add(name, f"License-Identifier: {name}", f"Licensed under {name}", f"Released under {name}")
        if title.startswith("GNU"):  # after so long a start, a shorter name would hardly count
            add(name, f"This work is licensed under the {title}")
    for name, title, version in (
        ("GPL-2.0", "General", "2"),
        ("GPL-3.0", "General", "3"),
        ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"),
        ("AGPL-3.0", "Affero General", "3"),
    ):
        terms = f"is free software: you can redistribute it and/or modify it under the terms of the GNU {title} Public License"
        for work in ("program", "library"):
            add(name, f"This {work} {terms} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
            add(name, f"This {work} {terms} version {version} as published by the Free Software Foundation.")
    parts = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        title = "-".join(parts[x] for x in kind.split("-"))
        for version, reach in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            name = f"CC-{kind}-{version}"
            add(name, f"Licensed under {name}", f"License-Identifier: {name}", f"Licensed under a Creative Commons {title} {version} {reach} License")
            add(name, f"This work is licensed under a Creative Commons {title} {version} {reach} License")


_add_families()


def _pairs(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:], strict=False))


_TEMPLATES = [(name, Counter(_pairs(WORDS.findall(text.lower())))) for name, texts in TEMPLATES.items() for text in texts]


def _telling_pairs() -> dict[tuple[str, str], list[int]]:
    """Templates by their rarest pairs, just over a third of each: a match holds two thirds, so at least one of these."""
    uses = Counter(pair for _, template in _TEMPLATES for pair in template)
    found = defaultdict(list)
    for t, (_, template) in enumerate(_TEMPLATES):
        held = 0
        for pair in sorted(template, key=lambda pair: (uses[pair], pair)):
            if 3 * held > template.total():
                break
            found[pair].append(t)
            held += template[pair]
    return dict(found)


_TELLING = _telling_pairs()
_FIRST = frozenset(pair[0] for pair in _TELLING)


def _windows(pairs: list[tuple[str, str]], template: Counter, start: int, end: int) -> Iterator[tuple[float, int, int]]:
    """From each place, the window closest to the template: coefficient, first and last pair.

    A coefficient of 0.8 takes two thirds of the template's pairs and a window
    of at most one and a half times its size.
    """
    size = template.total()
    least, most = -(-2 * size // 3), 3 * size // 2
    hits = [i for i in range(start, end) if pairs[i] in template]
    for k in range(len(hits) - least + 1):
        first = hits[k]
        if hits[k + least - 1] - first >= most:
            continue
        left, shared, best = dict(template), 0, (0.0, first)
        for last in hits[k : k + most]:
            if last - first >= most:
                break
            if left[pairs[last]]:
                left[pairs[last]] -= 1
                shared += 1
                best = max(best, (2 * shared / (last - first + 1 + size), last))
        if best[0] >= THRESHOLD:
            yield best[0], first, best[1]


def find_licences(text: str | None) -> list[tuple[str, float, int, int]]:
    """Notices in a text: licence, coefficient, and first and last character, exclusive.

    Windows of fitting sizes slide over the places that hold a template's
    telling pairs.  Of overlapping matches the best stays: a near one, and of
    near ones that of the longer template, so that a sentence inside a longer
    notice is not taken for all of it.
    """
    lowered = (text or "").lower()
    if len(lowered) != len(text or ""):  # keep positions where a letter grows
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    spans = [(m.start(), m.end()) for m in WORDS.finditer(lowered)]
    pairs = _pairs([lowered[a:b] for a, b in spans])
    places: dict[int, list[list[int]]] = defaultdict(list)
    for i, pair in enumerate(pairs):
        for t in _TELLING.get(pair, ()) if pair[0] in _FIRST else ():
            reach = 3 * _TEMPLATES[t][1].total() // 2
            start, end = max(0, i - reach), min(len(pairs), i + reach + 1)
            if places[t] and places[t][-1][1] >= start:
                places[t][-1][1] = end
            else:
                places[t].append([start, end])
    found, taken = [], bytearray(len(spans))
    search = [(t, start, end) for t, parts in places.items() for start, end in parts]
    while search:
        matches = [(dice, first, last, part) for part in search for dice, first, last in _windows(pairs, _TEMPLATES[part[0]][1], *part[1:])]
        matches.sort(key=lambda m: (-(m[0] - 0.6) * _TEMPLATES[m[3][0]][1].total(), m[1], m[3]))
        again = {}
        for dice, first, last, part in matches:
            if any(taken[first : last + 2]):
                again[part] = True
                continue
            taken[first : last + 2] = b"\1" * (last + 2 - first)
            found.append((_TEMPLATES[part[0]][0], dice, spans[first][0], spans[last + 1][1]))
        search = []  # what is left beside the matches, where others were in their way
        for t, start, end in again:
            for used, words in groupby(range(start, end + 1), taken.__getitem__):
                if not used:
                    words = list(words)
                    search.append((t, words[0], words[-1]))
    return sorted(found, key=lambda notice: notice[2])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, *hit) for i, text in enumerate(batch.column("text").to_pylist()) for hit in find_licences(text)]
        kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array([r[0] for r in rows], pa.int64())), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds, 1))],
            ["id", "licence", "dice", "start", "end"],
        )


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every licence notice in every text.

    Returns one row per notice: the id, licence, dice (similarity to its
    template, from 0.8), start and end (characters from 0, end exclusive).
    Texts without a notice, and null texts, give no row; repeated rows repeat
    theirs.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_scan, f"id {kind}, licence string, dice double, start long, end long").withColumnRenamed("id", id_col)
