"""Quality rules, personal data, licences, languages and the pipeline on made-up texts."""

import re
from collections import Counter

import corpus_pipeline
from boxscore.llm import language, licenses, personal_data, quality
from tests.llm.rows import TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up personal data; the card and account numbers are the usual published examples.
PRIVATE = [
    "write to ann@mail.example.com%x@y.org or call +1 (017) 555-7713.",
    "host 10.0.0.255, not 300.1.2.3, but 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 and 4111111111111112 and 41111111111111111111",
    "IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32",
    'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"',
    "1 " * 20_000 + "+1" + "(" * 5000,
    "+12 5 a@b",
]


def test_statistics_match_plain_counts(spark):
    repeats = "one two three four five six seven eight " * 3 + "\nx\nx\n \n \ny # $"
    texts = TEXTS + [repeats, "a b c d e f g h i " * 2]
    for row in quality.text_statistics(documents(spark, texts)).collect():
        text = texts[row.doc_id // 3] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.n_repeat_words == len(covered)


def test_outliers_go_and_clean_texts_stay(spark):
    clean = [prose(i, 30 + i * 5) for i in range(60)]
    junk = [" ".join(f"###&&&w{k}$$$" for k in range(200)), "too short"]
    kept = {r.doc_id // 3: r.kept for r in quality.judged(documents(spark, clean + junk + [None])).collect()}
    assert [i for i, k in kept.items() if not k and i < 60] == []
    assert not kept[60] and not kept[61] and not kept[62] and len(kept) == 63


def test_short_menus_and_symbol_texts_go(spark):
    clean = [prose(i, 30 + i * 5) for i in range(60)] + [prose(i, 40) + " R&D costs $5 * 2" for i in range(60, 63)]
    # Made-up junk: site menus and strings of symbols.
    menus = [" | ".join(prose(i, n).split()) for i, n in enumerate([11, 20, 40, 60, 120])]
    symbols = [" ".join(f"{word} #" if k % 3 == 0 else word for k, word in enumerate(prose(i, n).split())) for i, n in enumerate([30, 60, 150])]
    kept = {r.doc_id // 3: r.kept for r in quality.judged(documents(spark, clean + menus + symbols)).collect()}
    assert [i for i, k in kept.items() if k != (i < len(clean))] == []


def test_personal_data_spans_and_mask(spark):
    found = {r.doc_id // 3: [(s.kind, PRIVATE[r.doc_id // 3][s.start : s.end]) for s in r.spans] for r in personal_data.with_spans(documents(spark, PRIVATE)).collect()}
    assert found[0] == [("email", "ann@mail.example.com"), ("email", "%x@y.org"), ("phone", "+1 (017) 555-7713")]
    assert found[1] == [("ip", "10.0.0.255"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert found[2] == [("card", "4111 1111 1111 1111")]
    assert found[3] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found[4] == [("secret", "24be64439e3e49cf46b2d7c90f3602a3d0b907ff")]
    assert found[5] == [] and found[6] == []
    docs = documents(spark, PRIVATE + [None])
    hidden = personal_data.masked(docs)
    assert hidden.columns == docs.columns
    texts = {r.doc_id // 3: r.text for r in hidden.collect()}
    assert texts[0] == "write to <email><email> or call <phone>." and texts[7] is None


def test_secrets_in_their_usual_forms(spark):
    # Made-up credentials.
    value = "9f8Qz27LmXc04VbnR51tKpWy"
    signed = f"{value}{value}.{value}{value}{value}.{value}-{value}"
    forms = ["api_key={}", "aws_secret_access_key={}", "access_token: {}", "client_secret='{}'", "apikey:{}", '"accessToken": "{}"', "API_KEY = {}"]
    texts = [form.format(value) for form in forms] + [f"Authorization: Bearer {signed}", f"the monkey_{value[:3]} sat by {value}"]
    found = {r.doc_id // 3: [texts[r.doc_id // 3][s.start : s.end] for s in r.spans] for r in personal_data.with_spans(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [[value]] * len(forms) + [[signed], []]


def test_account_numbers_end_where_their_country_ends_them(spark):
    # Published example numbers, followed by made-up words.
    numbers = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "SE45 5000 0000 0583 9825 7466", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]
    after = ["", " 12 times", " AND 7", " 2024 1", " TOTALs", "."]
    texts = [f"pay {number}{end}" for number in numbers for end in after] + ["pay BE68 5390 0754 70341", "pay BE69 5390 0754 7034 12"]
    found = {r.doc_id // 3: [texts[r.doc_id // 3][s.start : s.end] for s in r.spans if s.kind == "iban"] for r in personal_data.with_spans(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [[number] for number in numbers for _ in after] + [[], []]


def test_licences_are_found_anywhere(spark):
    filler = " ".join(f"f{i}" for i in range(700))
    full = next(text for name, text in licenses.NOTICES if name == "MIT" and len(text) > 100)
    texts = [f"{filler} Released under the MIT license. {filler}", f"{filler}\n{full}\n{filler}", "All rights reserved by the author of this", None, "", "MIT License"]
    got = {(r.doc_id // 3, r.license) for r in licenses.license_notices(documents(spark, texts)).collect()}
    assert got == {(0, "MIT"), (1, "MIT"), (5, "MIT")}


def test_near_relatives_do_not_name_the_licence(spark):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = next(text for name, text in licenses.NOTICES if name == "BSD-3-Clause" and "distribution. Neither" in text)
    texts = {
        gnu.format("General Public License", "2"): {"GPL-2.0"},
        gnu.format("General Public License", "3"): {"GPL-3.0"},
        gnu.format("Lesser General Public License", "2.1"): {"LGPL-2.1"},
        gnu.format("Lesser General Public License", "3"): {"LGPL-3.0"},
        gnu.format("Affero General Public License", "3"): {"AGPL-3.0"},
        gnu.format("General Public License", "2") + " " + gnu.format("Lesser General Public License", "3"): {"GPL-2.0", "LGPL-3.0"},
        "It is licensed under the GNU General Public License.": {"GPL"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        bsd.replace("the copyright holder nor", "Example University nor"): {"BSD-3-Clause"},
        bsd.replace("the copyright holder nor", "Example University nor").replace(": R", ": 1. R").replace(". R", ". 2. R").replace(". N", ". 3. N"): {"BSD-3-Clause"},
        bsd.split("Neither")[0] + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS": {"BSD-2-Clause"},
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": {"MPL-2.0"},
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.": {"Unlicense"},
        "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.": {"CC-BY-NC-3.0"},
    }
    got = {i: set() for i in range(len(texts))}
    for row in licenses.license_notices(documents(spark, [f"Some words first. {text} And some more." for text in texts])).collect():
        got[row.doc_id // 3].add(row.license)
    assert list(got.values()) == list(texts.values())


def test_language_filters(spark):
    words = {"en": "the weather is nice and we are going out", "de": "das wetter ist schön und wir gehen nach draußen"}
    rows = [(i, words[name], name) for i, name in enumerate(["en", "de"] * 5)] + [(20, None, "en"), (21, "x", None)]
    filters = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = ["the nice weather", "wir gehen", None, "12 34 !", ""]
    got = {r.doc_id // 3: (r.lang_pred, r.score) for r in language.identify(documents(spark, asked), filters).collect()}
    assert [got[i][0] for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in got.values())


def test_language_sample_takes_the_smallest_hashes(spark):
    ids = spark.range(3000).selectExpr("id as doc_id", "if(id % 10 = 0, 'rare', 'common') as lang")
    hashes = {}
    for row in ids.selectExpr("lang", "xxhash64(doc_id) as hash", "doc_id").collect():
        hashes.setdefault(row.lang, []).append((row.hash, row.doc_id))
    want = {(lang, doc_id) for lang, found in hashes.items() for _, doc_id in sorted(found)[:500]}
    assert {(r.lang, r.doc_id) for r in language._sample(ids, 500).collect()} == want


def test_language_sample_does_not_shuffle_texts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the tables were large
    try:
        labelled = spark.range(40).selectExpr("id as doc_id", "concat('text ', id) as text", "'en' as lang")
        plan = language._sample_texts(labelled, 5)
        assert plan.count() == 5
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin [doc_id" in text and "SortMergeJoin [doc_id" not in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_pipeline_keeps_columns_and_whole_texts(spark):
    clean = [prose(i, 40 + i * 5) for i in range(30)]
    docs = documents(spark, [*clean, clean[3], clean[4] + " more", "junk", None])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        docs = kept
    assert sorted(r.doc_id // 3 for r in docs.collect()) == list(range(30))


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    assert quality.judged(none).count() == 0
    assert personal_data.masked(none).count() == 0
    assert licenses.license_notices(none).count() == 0
    assert language.identify(none, language.fit(none)).count() == 0


def test_short_notices_and_notices_in_very_long_texts(spark):
    filler = prose(5, 50_000)
    texts = ["MIT License", "// SPDX-License-Identifier: MIT\nint x;", "# SPDX-License-Identifier: Apache-2.0", "the licence of MIT", None, ""]
    texts += [f"{filler} Permission is hereby granted. Licensed under the Apache License, Version 2.0. {filler}", "Released under the MIT License. " * 3000]
    found = {}
    for r in licenses.license_notices(documents(spark, texts)).collect():
        found.setdefault(r.doc_id // 3, set()).add(r.license)
    assert found == {0: {"MIT"}, 1: {"MIT"}, 2: {"Apache-2.0"}, 6: {"Apache-2.0"}, 7: {"MIT"}}
