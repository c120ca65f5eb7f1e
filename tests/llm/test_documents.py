"""Document operators against brute force, exact rules and held-out labels, on small made-up rows."""

from __future__ import annotations

import random
import re
import textwrap
import zlib

import numpy as np
import pytest

from sellside.llm import decontamination, language, licenses, lines, links, near_duplicates, packing, personal, quality, tokens, toxicity

WORDS = "river stone walks under green light while seven birds carry small letters over old quiet towns near every winter road".split()
ODD_TEXTS = [None, "", " ", "\n\n", "one", "\U0001f600 é \x00", "a" * 300_000, "word " * 50_000]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing"]) for _ in range(n))


def frame(spark, texts, **more):
    names = ["doc_id", "text", *more]
    rows = [(i, t, *(more[k][i] for k in more)) for i, t in enumerate(texts)]
    kinds = {int: "long", str: "string"}
    extra = "".join(f", {k} {kinds[type(next(v for v in more[k] if v is not None))]}" for k in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{extra}").select(*names)


def test_tokens_match_a_regex():
    texts = ["Hello, WORLD x_1 42 &&& été", "", "hello  world"]
    got = tokens.tokenize(texts, marks=True)
    want = [(k, m.start(), m.end()) for k, t in enumerate(texts) for m in re.finditer(r"\w+|[^\w\s]+", t)]
    assert list(zip(got.text, got.start, got.end, strict=True)) == want
    assert got.hash[0] == got.hash[-2] and len(set(got.hash)) == len(want) - 2


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(5, k) for k in range(10, 40)] + [(7, 7)]
    random.Random(1).shuffle(chain)
    got = {r.id: r.component for r in links.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {k: 5 for k in [5, *range(10, 40)]}
    assert links.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = [prose(rng, 120) for _ in range(25)]
    for t in texts[:12]:
        for edits in (0, 1, 2, 4, 9):
            w = t.split()
            for _ in range(edits):
                w[rng.randrange(len(w))] = "changed"
            texts.append(" ".join(w))
    texts += ODD_TEXTS + ["same few words", "Same few, words!"]
    sets = near_duplicates.shingles([t or "" for t in texts])
    linked = {i: {j for j in range(len(sets)) if j != i and len(sets[i]) and len(sets[j]) and np.isin(sets[i], sets[j]).sum() >= 0.8 * len(np.union1d(sets[i], sets[j]))} for i in range(len(sets))}
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(frame(spark, texts, component=[1] * len(texts))).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(s) for i, s in linked.items()}
    for i, others in linked.items():
        assert all(got[i].component_id == got[j].component_id for j in others)
        assert got[i].kept == (got[i].component_id == i)


def test_large_group_is_verified_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng = random.Random(3)
    base = prose(rng, 200).split()
    texts = [" ".join([*base[:k], f"mark{k}", *base[k + 1 :]]) for k in range(0, 200, 5)]
    got = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert {r.n_links for r in got} == {len(texts) - 1} and {r.component_id for r in got} == {0}


def test_pages_of_one_template_are_not_grouped(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_BLOCK", 16)
    rng = random.Random(5)
    template = prose(rng, 90)
    texts = [f"{template} {prose(rng, 60)}" for _ in range(300)]
    texts += [f"{t} more" for t in texts[:40]]
    signed = near_duplicates.sign_documents(frame(spark, texts), near_duplicates.WORDS, near_duplicates.TREES, near_duplicates.prefix_depth())
    classes = signed.selectExpr("doc_id as id", "trees", "labels").checkpoint()
    met = classes.selectExpr("explode(trees) as node").groupBy("node").count().where("count > 16").count()
    assert met > 0
    joined = near_duplicates.likely_links(classes, near_duplicates.least_agreement()).collect()
    assert {(min(r), max(r)) for r in joined} == {(k, 300 + k) for k in range(40)}


def test_texts_that_share_a_doc_id_are_compared_apart(spark):
    rng = random.Random(6)
    one, two = prose(rng, 100), prose(rng, 100)
    rows = [(1, one), (1, two), (2, f"{two} more"), (3, f"{one} more"), (4, one), (None, one), (2**60 + 1, prose(rng, 50))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.n_links, r.kept) for r in got) == [
        (0, 0, 0, True), (1, 1, 1, True), (1, 1, 2, True), (2, 1, 1, False), (3, 1, 2, False), (4, 1, 2, False),
        (2**60 + 1, 2**60 + 1, 0, True),
    ]
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_runs_of_one_number_or_phrase_match_in_bounded_memory():
    items = ["0 " * 100, "yes no " * 60, "one two three four five six seven eight nine ten"]
    index = decontamination.BenchmarkIndex(items)
    texts = ["0 " * 40_000, "so it is: " + "yes no " * 20_000, "0 0 0 and no more", items[2] * 3, "0 " * 95]
    hits = index._hits(tokens.tokenize(texts))
    assert len(hits) < 1000
    found = index.search(texts, 0.5, 0.8, 30)
    assert set(zip(found.text, found["item"], strict=True)) == {(0, 0), (1, 1), (3, 2), (4, 0)}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_repeated_lines_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lines, "BLOCK", 4)
    rng = random.Random(4)
    pool = [prose(rng, 7)[:size].strip() for size in [45] * 20 + [31, 30, 29, 17, 16, 15, 14, 8]]
    docs = []
    for _ in range(60):
        own = []
        for _ in range(4):
            t = rng.choice(pool)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                k = rng.randrange(len(t))
                t = t[:k] + rng.choice(["", "x", t[k] + "y"]) + t[k + 1 :]
            own.append(t)
        docs.append("\n".join(own))
    docs += [None, "", "short\nshort", "\t\n\t\n\r\n \r\n\u00a0\n\u00a0", "All rights reserved.", "x\nAll rights reserved."]
    seen: list[str] = []
    want = {}
    for i, text in enumerate(docs):
        for k, line in enumerate((text or "").split("\n")):
            line = line.strip(" ")
            if line.strip():
                if any(abs(len(line) - len(s)) <= 2 and distance(line, s) <= min(2, len(line) // 15, len(s) // 15) for s in seen):
                    want.setdefault(i, []).append(k)
                seen.append(line)
    got = {r.doc_id: r.lines for r in lines.repeated_lines(frame(spark, docs)).collect()}
    assert got == want
    assert got[62] == [1] and got[65] == [1] and 63 not in got


def test_leaks_with_other_values_are_found_and_inconsistent_ones_are_not(spark):
    rng = random.Random(5)
    item = "A train leaves the old station with 120 people and after 15 km the driver counts 120 people again before the bridge"
    other = item.replace("120", "345").replace("15 km", "80 miles")
    mixed = item.replace("120", "345", 1)
    texts = [f"{prose(rng, 50)}. {item}. {prose(rng, 30)}", f"{prose(rng, 9)}. {other}", f"{prose(rng, 9)}. {mixed}", prose(rng, 300), *ODD_TEXTS]
    bench = spark.createDataFrame([(7, item), (8, prose(rng, 30)), (9, None), (10, "")], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.changed_slots > 0) for r in decontamination.find_leaks(frame(spark, texts), bench).collect()}
    assert got == {0: (7, False), 1: (7, True)}


def test_exact_copy_beside_variants_is_found(spark):
    rng = random.Random(10)
    item = "A train leaves the old station with 120 people and after 15 km the driver counts 36 people again before the bridge"
    variants = [item.replace("120", str(200 + k)).replace("15", str(40 + k)).replace("36", str(70 + k)) for k in range(5)]
    texts = [f"{item}. {variants[0]}.", ". ".join([*variants[:3], item, *variants[3:]]), f"{prose(rng, 9)}. {' '.join(item.split()[:9])}"]
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_leaks(frame(spark, texts), bench).collect()}
    assert sorted(got) == [0, 1] and all(r.coverage == 1 and r.changed_slots == 0 for r in got.values())
    assert all(texts[k][r.start : r.end] == item for k, r in got.items())


def test_copies_of_items_with_mostly_numbers_or_names_are_found(spark):
    rng = random.Random(11)
    items = ["What is 12 + 7?", "Find the mean of 12 15 18 21 24 27 30 33", "Sort Carla Dora Emil Frieda Georg Hanna Ida Jonas Karl Lena"]
    texts = [f"{prose(rng, 20)}\n{item}\n{prose(rng, 20)}" for item in items] + ["What is 13 + 8?", *ODD_TEXTS]
    got = {(r.doc_id, r.item_id, r.coverage) for r in decontamination.find_leaks(frame(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    assert got == {(k, k, 1.0) for k in range(3)}


def test_long_passage_of_a_longer_item_is_found(spark):
    rng = random.Random(12)
    item = prose(rng, 200).split()
    texts = [f"{prose(rng, 40)}. {' '.join(item[50 : 50 + n])}. {prose(rng, 40)}" for n in (90, decontamination.MIN_PASSAGE, decontamination.MIN_PASSAGE - 1)]
    found = decontamination.find_leaks(frame(spark, texts), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: texts[r.doc_id][r.start : r.end].split() for r in found} == {0: item[50:140], 1: item[50 : 50 + decontamination.MIN_PASSAGE]}


def test_packing_round_trip_and_padding(spark):
    tokenizers = pytest.importorskip("tokenizers")
    import os

    rng = random.Random(6)
    texts = [prose(rng, rng.randrange(1, 900)) for _ in range(150)] + [None, "", "end <|endoftext|> mark"]
    rows = packing.pack_pieces(packing.cut_documents(frame(spark, texts), packing.read_vocabulary())).toPandas()
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, own in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.token_ids), "<u4").tolist()
        assert ids == [*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.offset == rows.groupby("sequence_id").length.cumsum() - rows.length).all()
    fill = rows.groupby("sequence_id").length.sum().to_numpy()
    assert fill.max() <= packing.CAPACITY
    padding = (packing._cost(fill, packing.CAPACITY) - fill).sum()
    assert padding <= 2 * packing.CAPACITY + 0.02 * fill.sum()


def test_base_spans_match_their_patterns():
    rng = random.Random(7)
    local = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    dotted = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    for _ in range(3000):
        text = "".join(rng.choice("ab1290.@-+ %") for _ in range(rng.randrange(40)))
        assert personal.emails(text) == [m.span() for m in re.finditer(local, text)]
        want = [m.span() for m in re.finditer(dotted, text) if all(int(p) <= 255 for p in m.group().split("."))]
        assert personal.addresses(text) == want


def test_personal_data_keeps_base_spans_and_adds_credentials(spark):
    # All addresses, numbers and keys here are made up for the test.
    texts = [f"token = \"{zlib.crc32(str(k).encode()):08x}{k:024x}ab{k:06x}\" and mail a{k}@b.example.com" for k in range(30)] + ODD_TEXTS
    rows = personal.find_personal_data(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    by_id = {r.doc_id: r for r in rows}
    assert all([s.kind for s in by_id[k].base] == ["email"] for k in range(30))
    assert all([s.kind for s in by_id[k].spans] == ["credential", "email"] for k in range(30))
    assert all(not by_id[30 + k].spans for k in range(len(ODD_TEXTS)))


def test_licenses_ignore_case_marks_and_copyright_lines(spark):
    whole = dict(licenses.known_texts())["ISC"]
    texts = ["Copyright 2020 Somebody\n" + whole.upper().replace(",", ""), "text before\nreleased under the mit licence\nafter", "nothing here", *ODD_TEXTS]
    got = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.find_licenses(frame(spark, texts)).collect()}
    assert got == {0: (["ISC"], True), 1: (["MIT"], False)}


def test_license_files_with_a_title_are_whole(spark):
    known = dict(licenses.known_texts()[::-1])
    texts = {
        "MIT": f"MIT License\n\nCopyright (c) 2021 Somebody\n\n{known['MIT']}",
        "ISC": f"ISC License\n\nCopyright (c) 2021, Somebody\n\n{known['ISC']}",
        "BSD-3-Clause": f"BSD 3-Clause License\n\nCopyright (c) 2021, Somebody\nAll rights reserved.\n\n{known['BSD-3-Clause']}",
    }
    files = [*texts.values(), f"{texts['MIT']}\n\nSee also the notes."]
    got = {r.doc_id: r.whole_text for r in licenses.find_licenses(frame(spark, files)).collect()}
    assert got == {0: True, 1: True, 2: True, 3: False}


def test_licenses_are_found_in_any_line_wrap():
    statements = ["Copyright (c) 2020 Somebody", "Copyright 2020", "Copyright Somebody", "COPYRIGHT \u00a9 The Authors", "Copyright The Authors"]
    whole = dict(sorted(licenses.known_texts(), key=lambda known: len(known[1])))
    for name in ("MIT", "ISC"):
        plain = licenses._canonical([whole[name]])[1].tolist()
        for width in range(20, 121):
            wrapped = textwrap.fill(whole[name], width)
            for text in (wrapped, wrapped.lower(), f"{statements[width % 5]}\n\n{wrapped}"):
                assert licenses._canonical([text])[1].tolist() == plain, (name, width)


def test_whole_licenses_and_file_headers_are_found(spark):
    whole = dict(sorted(licenses.whole_texts(), key=lambda known: len(known[1])))
    names = ["BSD-2-Clause", "BSD-3-Clause", "Zlib", "Unlicense", "GPL-2", "GPL-3", "Apache-2.0", "MPL-2.0"]
    texts = [f"Copyright (c) 2020 Somebody\n\n{whole[name]}" for name in names]
    wrapped = ["\n\n".join(textwrap.fill(part, 66) for part in text.split("\n\n")) for text in texts]
    header = """# Copyright 2020 Somebody
    # This program is free software: you can redistribute it and/or modify
    # it under the terms of the GNU General Public License as published by
    # the Free Software Foundation, either version 3 of the License, or
    # (at your option) any later version.
    import os"""
    got = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.find_licenses(frame(spark, [*texts, header, *wrapped])).collect()}
    assert [got[k][1] for k in range(len(names) + 1)] == [True] * len(names) + [False]
    assert all(name in got[k][0] and name in got[k + len(names) + 1][0] for k, name in enumerate(names))
    assert got[len(names)][0] == ["GPL-3"]
    assert got[0][0] == ["BSD-2-Clause"] and got[1][0] == ["BSD-3-Clause"]


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(8)
    junk = [rng.random() < 0.3 for _ in range(400)]
    rude = [rng.random() < 0.3 for _ in range(400)]
    texts = []
    for bad, mean in zip(junk, rude, strict=True):
        words = prose(rng, 60).split()
        if mean:
            for word in rng.sample(["blockhead", "nitwit", "dimwit", "numskull"], 2):
                words.insert(rng.randrange(60), word)
        texts.append(" ".join(w + "***" if bad else w for w in words))
    docs = frame(spark, texts, quality=[int(not x) for x in junk], toxic=[int(x) for x in rude])
    for module, label, train, score in ((quality, "quality", quality.train_quality, quality.score_texts), (toxicity, "toxic", toxicity.train_toxicity, toxicity.score_texts)):
        weights = train(docs, docs.where("doc_id < 300").select("doc_id", label))
        found = score(texts[300:], weights) >= 0.5
        truth = np.array([r[0] for r in docs.where("doc_id >= 300").orderBy("doc_id").select(label).collect()]) == 1
        assert (found == truth).mean() >= 0.95, module.__name__
        odd = score([t or "" for t in ODD_TEXTS], weights)
        assert len(odd) == len(ODD_TEXTS) and ((odd >= 0) & (odd <= 1)).all()
        assert len(score(["x"], train(docs, docs.where("false").select("doc_id", label)))) == 1


def test_language_profiles(spark):
    rng = random.Random(9)
    other = "fluss stein geht unter grünem licht während sieben vögel kleine briefe über alte stille städte tragen".split()
    texts = [" ".join(rng.choice(WORDS if k % 2 else other) for _ in range(30)) for k in range(100)]
    docs = frame(spark, texts, lang=["en" if k % 2 else "de" for k in range(100)])
    profiles = language.train_profiles(docs.where("doc_id < 80"))
    names, scores = language.identify(texts[80:], profiles)
    assert names == ["en" if k % 2 else "de" for k in range(80, 100)] and ((scores > 0) & (scores <= 1)).all()
    assert language.identify(["", "123 !"], profiles)[0] == ["und", "und"]
    assert "und" not in language.identify(["a", "\U00020000", "1 \U0001d400", "ß"], profiles)[0]
    assert language.identify(["abc"], language.train_profiles(docs.where("false")))[0] == ["und"]
