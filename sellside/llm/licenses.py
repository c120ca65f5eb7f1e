"""License texts and notices, found by the digest of their canonical form.

Case, punctuation and lines that state a copyright do not count, and equivalent spellings are
one word. Whatever stands at the start of a line and has the words of a known
licence text or notice from first to last gives that text's digest; digests are
then joined with the catalogue.
"""

from __future__ import annotations

import re
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellside.llm.tokens import LOWER, chunks, mix, powers, tokenize
from sellside.llm.work import text_of

# Equivalent spellings: each word on the left reads as the one on the right.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "organisation": "organization", "organisations": "organizations", "authorised": "authorized",
    "merchantibility": "merchantability", "noninfringment": "noninfringement", "favour": "favor", "recognised": "recognized",
    "owner": "holder", "owners": "holders", "http": "https",
}
# Words after "copyright" in sentences of licences; a line that goes on otherwise names a year or a holder.
SENTENCE_WORDS = (
    "notice notices holder holders license licenses law laws statement statements interest interests and or in on to is it as for "
    "with treaty treaties rights disclaimer permission protection ownership will may shall infringement"
).split()
# License names as notices write them, and their identifiers.
NAMES = {
    "MIT": "MIT", "MIT License": "MIT", "ISC License": "ISC", "Unlicense": "Unlicense", "zlib License": "Zlib",
    "BSD License": "BSD", "BSD 2-Clause License": "BSD-2-Clause", "BSD 3-Clause License": "BSD-3-Clause",
    "Apache License": "Apache", "Apache License, Version 2.0": "Apache-2.0", "Apache License 2.0": "Apache-2.0",
    "GNU General Public License": "GPL", "GNU Lesser General Public License": "LGPL", "GNU Affero General Public License": "AGPL",
    "Mozilla Public License, Version 2.0": "MPL-2.0", "Mozilla Public License 2.0": "MPL-2.0", "Eclipse Public License 2.0": "EPL-2.0",
}
VERSIONED = {"GNU General Public License": ("GPL", "2 3"), "GNU Lesser General Public License": ("LGPL", "2.1 3"), "GNU Affero General Public License": ("AGPL", "3")}
# Titles above the copyright line of licence files.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"), "ISC": ("ISC License", "The ISC License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'),
    "Zlib": ("zlib License", "The zlib License"),
}
OPENINGS = ("", "Released under ", "Licensed under ", "Distributed under ", "Available under ", "This work is licensed under ",
            "This file is licensed under ", "This project is licensed under ", "This software is released under ", "SPDX-License-Identifier: ")
_PERMIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
    "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial "
    'portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS "
    "BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
    "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
    'above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL '
    "WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE "
    "LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)


_GNU_HEADER = (
    "This {thing} is free software; you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
    "Foundation; either version {version} of the License, or (at your option) any later version.",
    " This {thing} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.",
    " You should have received a copy of the {name} along with this {thing}. If not, see <https://www.gnu.org/licenses/>.",
)
# First and last words of the file headers that licences give in their own text.
_HEADERS = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0 (the", "limitations under the License."),
    "MPL-2.0": ("This Source Code Form is subject to the terms", "/MPL/2.0/."),
}
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def whole_texts() -> list[tuple[str, str]]:
    """(identifier, text) of whole licences, of their terms without title or appendix, and of standard file headers."""
    out = []
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        forms = [text]
        if _END_OF_TERMS in text:
            forms.append(text[: text.index(_END_OF_TERMS) + len(_END_OF_TERMS)])
        forms += [form[form.index(start) :] for form in forms for start in ("Everyone is permitted", "Preamble\n") if start in form]
        if re.search(r"(?m)^ *1\. ", text) and len(text) < 2000:
            forms.append(re.sub(r"(?m)^ *[1-9]\. ", "* ", text))
        if name.startswith("BSD"):
            forms += [f"All rights reserved.\n{form}" for form in forms]
        if name in _HEADERS:
            first, last = _HEADERS[name]
            start = text.index(first)
            forms.append(text[start : text.index(last, start) + len(last)])
        out += [(name, form) for form in forms]
    for name, (short, versions) in VERSIONED.items():
        for version in versions.split():
            for thing in ("program", "library", "software", "file"):
                parts = [part.format(thing=thing, name=name, version=version) for part in _GNU_HEADER]
                out += [(f"{short}-{version}", "".join(parts[:n])) for n in (1, 2, 3)]
    return out


def known_texts() -> list[tuple[str, str]]:
    """(identifier, text) of whole licences and of one-line notices, the latter built from openings and names."""
    names = dict(NAMES)
    for name, (short, versions) in VERSIONED.items():
        for v in versions.split():
            names |= {f"{name}, version {v}": f"{short}-{v}", f"{name} v{v}": f"{short}-{v}", f"{short} v{v}": f"{short}-{v}", f"{short}-{v}": f"{short}-{v}"}
    for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for v in ("3.0", "4.0"):
            names[f"CC {terms} {v}"] = f"CC-{terms}-{v}"
    out = [("MIT", _PERMIT), ("ISC", _ISC), ("proprietary", "All rights reserved."), *whole_texts()]
    out += [(name, f"{title}\n{text}") for name, text in out for title in TITLES.get(name, ())]
    for name, identifier in names.items():
        for opening in OPENINGS[1:]:
            out += [(identifier, f"{opening}{article}{name}") for article in ("", "the ")]
    return out


def _canonical(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word hash, begins a line) of each canonical word."""
    t = tokenize(texts)
    hashes = t.hash.copy()
    old, new = tokenize(list(SPELLINGS)).hash, tokenize(list(SPELLINGS.values())).hash
    order = np.argsort(old)
    place = np.minimum(np.searchsorted(old[order], hashes), len(old) - 1)
    hashes = np.where(old[order][place] == hashes, new[order][place], hashes)
    breaks = np.concatenate([np.flatnonzero(np.frombuffer(s.encode("utf-32-le", "surrogatepass"), np.uint32) == 10) + o for s, o in zip(texts, np.cumsum([0, *(len(s) + 1 for s in texts[:-1])]), strict=True)] or [np.zeros(0, int)])
    offset = np.cumsum([0, *(len(s) + 1 for s in texts)])
    line = np.searchsorted(breaks, t.start + offset[t.text])
    first = np.ones(len(hashes), bool)
    first[1:] = (line[1:] != line[:-1]) | (t.text[1:] != t.text[:-1])
    head = np.flatnonzero(first)
    after = np.minimum(head + 1, len(hashes) - 1)
    runs_on = np.isin(hashes[after], tokenize(SENTENCE_WORDS).hash)
    runs_on |= (hashes[after] == tokenize(["the"]).hash[0]) & (t.shape[after] == LOWER)
    states = (hashes[head] == tokenize(["copyright"]).hash[0]) & ~runs_on
    dropped = np.repeat(states, np.diff(np.append(head, len(hashes))))
    return t.text[~dropped], hashes[~dropped], first[~dropped]


def _sums(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the digest of any run of words follows at once, however long it is."""
    power, inverse = powers(1 << max(19, int(len(hashes) + 1).bit_length()))
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes) * power[: len(hashes)], out=total[1:])
    return total, inverse


def _digests(sums: tuple[np.ndarray, np.ndarray], at: np.ndarray, width: int) -> np.ndarray:
    """Digest of the ``width`` words from each place on."""
    total, inverse = sums
    return mix((total[at + width] - total[at]) * inverse[at] + np.uint64(width))


def catalogue() -> pd.DataFrame:
    """license, words and digest of every known text."""
    rows = []
    for name, text in known_texts():
        _, hashes, _ = _canonical([text])
        rows.append((name, len(hashes), int(_digests(_sums(hashes), np.zeros(1, int), len(hashes)).view(np.int64)[0]), int(hashes[:2].sum().view(np.int64))))
    return pd.DataFrame(rows, columns=["license", "words", "digest", "opening"]).drop_duplicates("digest")


def find_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, ``licenses`` (sorted identifiers found) and ``whole_text`` (a known text is all the document has).

    One row per input row with a licence. Where one known text begins another at
    the same place, the longer one counts. Copyright lines are skipped, so a licence
    that follows one is found; null and empty texts have none.
    """
    spark, known = docs.sparkSession, catalogue()
    held = spark.sparkContext.broadcast(known)

    def scan(texts: pd.Series) -> pd.Series:
        table, out = held.value, []
        openings = np.unique(table.opening.to_numpy().view(np.uint64))
        for part in chunks(list(texts)):
            text, hashes, first = _canonical(part)
            at = np.flatnonzero(first[:-1])
            at = at[np.isin(hashes[at] + hashes[at + 1], openings)]
            sums = _sums(hashes)
            best: dict[int, tuple[int, int]] = {}
            for width, own in table.groupby("words"):
                fits = at[at + width <= len(hashes)]
                fits = fits[text[fits] == text[fits + width - 1]]
                found = _digests(sums, fits, int(width)).view(np.int64)
                for place, digest in zip(fits[np.isin(found, own.digest)], found[np.isin(found, own.digest)], strict=True):
                    best[int(place)] = (int(digest), int(width))
            rows: list[list[dict]] = [[] for _ in part]
            sizes = np.bincount(text, minlength=len(part))
            for place, (digest, width) in best.items():
                rows[text[place]].append({"digest": digest, "whole": bool(width == sizes[text[place]])})
            out += rows
        return pd.Series(out)

    digests = F.pandas_udf(scan, "array<struct<digest:bigint,whole:boolean>>")
    names = F.broadcast(spark.createDataFrame(known[["digest", "license"]]))
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), digests(text_of(F.col("text"))).alias("found"))
    hits = found.where(F.size("found") > 0).select("doc_id", "row", F.inline("found")).join(names, "digest")
    return hits.groupBy("row", "doc_id").agg(F.array_sort(F.collect_set("license")).alias("licenses"), F.max("whole").alias("whole_text")).drop("row")
