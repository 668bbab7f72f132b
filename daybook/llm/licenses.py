"""License scans: a generalised suffix automaton of licence wording, streamed over whole texts.

The automaton accepts every run of words of every template. Reading a text word by word gives
the matching statistics: at each word, the longest run ending there that some template holds.
Long runs that continue each other in the same template are chained into spans. Short notices
count only where they stand whole: half of one says little.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, functions as F

from daybook.llm.tables import map_rows
from pyspark.sql.types import StructType

# Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wording by which files state their licence, with the licence's label. The short ones must stand whole.
SHORT_WORDS = 16
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "This project is licensed under the terms of the MIT license"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
     and associated documentation files (the "Software"), to deal in the Software without restriction,
     including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
     and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
     subject to the following conditions: The above copyright notice and this permission notice shall be
     included in all copies or substantial portions of the Software."""),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
     except in compliance with the License. You may obtain a copy of the License at
     http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
     software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
     CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
     permissions and limitations under the License."""),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the
     GNU General Public License as published by the Free Software Foundation, either version 3 of the
     License, or (at your option) any later version. This program is distributed in the hope that it will be
     useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
     PARTICULAR PURPOSE. See the GNU General Public License for more details."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
     provided that the following conditions are met: Redistributions of source code must retain the above
     copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form
     must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
     documentation and/or other materials provided with the distribution."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
     fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
     copies."""),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
     of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("lgpl", """This library is free software; you can redistribute it and/or modify it under the terms of the
     GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the
     License, or (at your option) any later version. This library is distributed in the hope that it will be
     useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
     PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details."""),
    ("agpl", """This program is free software: you can redistribute it and/or modify it under the terms of the
     GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the
     License, or (at your option) any later version. This program is distributed in the hope that it will be
     useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
     PARTICULAR PURPOSE. See the GNU Affero General Public License for more details."""),
    ("unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
     modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
     binary, for any purpose, commercial or non-commercial, and by any means."""),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", """To the extent possible under law, the author has waived all copyright and related or neighboring
     rights to this work"""),
    ("cc0", "creativecommons.org/publicdomain/zero/1.0"),
    ("cc0", "Creative Commons Zero"), ("cc0", "CC0 1.0 Universal"),
    ("cc", "licensed under a Creative Commons license"),
)

# Names by which short notices call a licence.
NAMES = {
    "mit": ("MIT License", "MIT"),
    "apache": ("Apache License", "Apache 2.0", "Apache-2.0"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL"),
    "lgpl": ("GNU Lesser General Public License", "GNU Library General Public License", "Lesser General Public License",
             "GNU LGPL", "LGPL"),
    "agpl": ("GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL"),
    "bsd": ("BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-3-Clause", "BSD"),
    "isc": ("ISC License", "ISC"),
    "mpl": ("Mozilla Public License", "MPL"),
    "unlicense": ("Unlicense",),
    "cc0": ("CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"),
}
# Names that mean other things as well, as in "the MIT faculty"; after "the" they need the word "License".
AMBIGUOUS = {"MIT", "BSD", "ISC"}
NOTICES = ("{}", "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}",
           "Distributed under the {}", "Available under the {}", "This work is licensed under the {}",
           "This project is licensed under the {}", "under the terms of the {}", "This project is licensed under the terms of the {}",
           "SPDX-License-Identifier: {}")

# Creative Commons variants, with the spellings of their names.
CREATIVE_COMMONS = {
    "by": ("Attribution",),
    "by-sa": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "by-nd": ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
    "by-nc": ("Attribution-NonCommercial", "Attribution-Non-Commercial"),
    "by-nc-sa": ("Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike",
                 "Attribution-Non-Commercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"),
    "by-nc-nd": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs",
                 "Attribution-Non-Commercial-NoDerivatives", "Attribution-Non-Commercial-NoDerivs",
                 "Attribution-NonCommercial-No Derivative Works"),
}
VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")


def _short_notices():
    for label, names in NAMES.items():
        yield from ((label, notice.format(name)) for name in names for notice in NOTICES
                    if name not in AMBIGUOUS or not notice.endswith("the {}"))
    for code, names in CREATIVE_COMMONS.items():
        label = f"cc-{code}"
        yield from ((label, notice.format(f"CC {code}")) for notice in (*NOTICES, "License: {}", "under a {} license"))
        yield from ((label, f"CC {code} {version}") for version in VERSIONS)
        yield label, f"creativecommons.org/licenses/{code}"
        for name in names:
            yield label, f"This work is licensed under a Creative Commons {name} 4.0 International License"
            yield from ((label, f"Creative Commons {name} {end}") for end in ("License", "International", *VERSIONS))
            yield from ((label, notice.format(f"Creative Commons {name}")) for notice in (*NOTICES, "Licensed under a {}"))



# Everything but digits, letters and non-ASCII characters separates words.
SEPARATORS = bytes(c if 0x30 <= c < 0x3A or 0x61 <= c < 0x7B or c >= 0x80 else 0x20 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a text, with A-Z in lower case."""
    return text.lower().translate(SEPARATORS).split() if text else []


class Automaton:
    """Suffix automaton over the word sequences of several templates."""

    def __init__(self, phrases: dict[str, str], templates: tuple[tuple[str, str], ...]):
        self.words: dict[bytes, int] = {}
        self.next, self.link, self.length = [{}], [-1], [0]
        self.places: list[dict[int, int]] = [{}]      # template to the last word of the run in it
        self.labels = [label for label, _ in templates]
        sequences = [[self.words.setdefault(w, len(self.words)) for w in words_of(text.encode())]
                     for text in [*(text for _, text in templates), *phrases]]
        self.sizes = [len(sequence) for sequence in sequences]
        for template, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence):
                last = self._extend(last, word)
                self.places[last].setdefault(template, at)
        # A run that is a suffix of a longer one also stands wherever that one does.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            for template, at in self.places[state].items():
                self.places[self.link[state]].setdefault(template, at)
        self.phrases = self._phrase_ends(phrases, sequences[len(templates):])

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._add({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[state] = known if exact else self._split(last, word, known)
        return state

    def _add(self, following: dict, link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.places.append({})
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter runs of ``known`` a state of their own."""
        copy = self._add(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _phrase_ends(self, phrases, sequences) -> list[tuple]:
        """For each state, the phrases (label, words) that its runs end with."""
        own: dict[int, list] = {}
        for label, sequence in zip(phrases.values(), sequences):
            state = 0
            for word in sequence:
                state = self.next[state][word]
            own.setdefault(state, []).append((label, len(sequence)))
        ends: list[tuple] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            ends[state] = (*own.get(state, ()), *ends[self.link[state]])
        return ends

    def scan(self, words: list[bytes], shortest: int) -> tuple[list, list]:
        """Phrase places ``(label, start)`` and maximal runs ``(start, words, state)``."""
        ids = np.array([-1 if word is None else word for word in map(self.words.get, words)], np.int32)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]]).astype(np.int8)))
        found, runs = [], []
        follow, link, length, phrases = self.next, self.link, self.length, self.phrases
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start < 2:
                continue
            state = matched = 0
            for at, word in enumerate(ids[start:end].tolist(), start):
                before = matched, state
                while word not in follow[state]:     # the start state knows every word
                    state = link[state]
                    matched = length[state]
                state = follow[state][word]
                matched += 1
                if matched <= before[0] >= shortest:
                    runs.append((at - before[0], *before))
                for label, size in phrases[state]:
                    if matched >= size:
                        found.append((label, at - size + 1))
            if matched >= shortest:
                runs.append((end - matched, matched, state))
        return found, runs

    def spans(self, runs: list, gap: int) -> list[tuple[str, int, int, float, bool]]:
        """Runs chained per template: ``(label, start, end, covered share of the template, certain)``.

        Notices of different licences share much wording. A chain is certain if it covers its whole
        template or has a run that only templates of its label hold.
        """
        chains: dict[int, list] = {}
        done = []
        for start, size, state in runs:
            places = [(template, last) for template, last in self.places[state].items() if template < len(self.labels)]
            own = len({self.labels[template] for template, _ in places}) == 1
            for template, last in places:
                chain = chains.get(template)
                first = last - size + 1
                if chain and 0 <= start - chain[1] <= gap and 0 <= first - chain[2] <= gap:
                    chain[1:] = [start + size, last + 1, chain[3] + size, chain[4] or own]
                else:
                    if chain:
                        done.append((template, *chain))
                    chains[template] = [start, start + size, last + 1, size, own]
        done += [(template, *chain) for template, chain in chains.items()]
        return sorted((self.labels[t], start, end, covered / self.sizes[t], own or covered >= self.sizes[t])
                      for t, start, end, _, covered, own in done)


@lru_cache(maxsize=1)
def automaton(shortest: int) -> Automaton:
    """Whole texts as templates; phrases and short notices, the latter marked by (label, words), as phrases."""
    long = tuple((label, text) for label, text in TEMPLATES if len(words_of(text.encode())) >= SHORT_WORDS)
    short = {}
    for label, text in (*(t for t in TEMPLATES if t not in long), *_short_notices()):
        words = words_of(text.encode())
        if len(words) >= shortest:
            short[b" ".join(words).decode()] = (label, len(words))
    return Automaton({**PHRASES, **short}, long)


def licence_spans(words: list[bytes], shortest: int, gap: int, covered: float) -> tuple[list, list, float]:
    """Phrase places, labelled spans ``(label, start, end, share)``, and the largest share of any template."""
    known = automaton(shortest)
    found, runs = known.scan(words, shortest)
    chains = known.spans(runs, gap)
    spans = [(label, start, end, min(1.0, share)) for label, start, end, share, certain in chains
             if certain and share >= covered]
    reached = 0
    # "CC BY" inside "CC BY-SA" is no notice of its own.
    for start, end, label in sorted(((start, start + mark[1], mark[0]) for mark, start in found if isinstance(mark, tuple)),
                                    key=lambda notice: (notice[0], -notice[1])):
        if end > reached:
            spans.append((label, start, end, 1.0))
            reached = end
    best = max([min(1.0, share) for *_, share, _ in chains] + [share for *_, share in spans], default=0.0)
    return [place for place in found if isinstance(place[0], str)], sorted(spans), best


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  shortest: int = 4, gap: int = 12, covered: float = 0.6) -> DataFrame:
    """``(id, n_words, phrases, spans, score)`` per document.

    ``phrases`` is ``array<struct<label,start>>``: every place where a phrase of PHRASES stands.
    ``spans`` is ``array<struct<label,start,end,share>>``: chains of runs of at least
    ``shortest`` words, at most ``gap`` words apart, that cover at least ``covered`` of a
    template and fit no other licence as well, and short notices that stand whole. ``score`` is the
    largest share covered of any of them, 0 to 1. Places are word numbers from 0, ends exclusive. Null and empty texts have no words; repeated rows are
    scanned each; an empty table gives no rows.
    """
    named = documents.select(F.col(id_column).alias("id"))
    schema = StructType([*named.schema.fields, *StructType.fromDDL(
        "n_words long, phrases array<struct<label:string,start:long>>, "
        "spans array<struct<label:string,start:long,end:long,share:double>>, score double").fields])

    def compute(row):
        words = words_of(row[1])
        found, spans, best = licence_spans(words, shortest, gap, covered)
        return (row[0], len(words), [dict(label=label, start=start) for label, start in found],
                [dict(label=label, start=start, end=end, share=share) for label, start, end, share in spans], best)

    return map_rows(documents.select(F.col(id_column), F.col(text_column).cast("binary")), compute, schema)
