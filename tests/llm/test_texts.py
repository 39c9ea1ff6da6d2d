"""Row-wise text operators on small texts made up for the tests."""

import hashlib
import os
import random
import re

import pytest
import tiktoken

from martforge.llm import byte_bpe, licenses, personal_data, quality_rules, queries

DOCS = "doc_id long, text string"
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "a" * 50000), (904, "the same " * 9000), (905, "x y"), (905, "x y"), (None, "q")]


def by_id(rows):
    return {row["doc_id"]: row for row in rows}


def test_quality_statistics_and_bands(spark, table):
    chance = random.Random(0)
    prose = " ".join("".join(chance.choice("eaotinshrdlu") for _ in range(chance.randrange(2, 8))) for _ in range(300))
    noise = " ".join(hashlib.sha512(str(i).encode()).digest().decode("latin-1").encode("ascii", "ignore").decode()
                     .replace("\0", "") for i in range(400))
    rows = by_id(queries.quality_rule_verdicts(spark, table(documents=([
        (1, prose), (2, "buy now cheap " * 100), (3, "a #b\na #b\n\nc|d"), (4, "a b c x a b c"), (5, noise), *ODD], DOCS))).collect())
    assert rows[1]["kept"] and not rows[2]["kept"] and rows[2]["base_failed"]
    assert tuple(rows[3][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")) == (5, 9, 3, 1)
    assert rows[4]["n_repeat_words"] == 6
    assert rows[904]["repetitive"] and rows[903]["repetitive"]
    assert rows[900]["n_words"] == rows[902]["n_words"] == 0 and not rows[900]["kept"]


@pytest.mark.parametrize("n_words", [150, 600, 6000])
def test_bands_reject_what_the_base_rules_pass(spark, n_words):
    # Made-up prose and keyword lists.
    chance = random.Random(7)
    word = lambda: "".join(chance.choice("eaotinshrdlu") for _ in range(chance.randrange(2, 8)))
    common = [word() for _ in range(400)]
    prose = lambda: " ".join(chance.choice(common) if chance.random() < 0.5 else word() for _ in range(n_words))
    keywords = lambda: " ".join(chance.choice(common[:40]) for _ in range(n_words))
    docs = spark.createDataFrame([(i, prose()) for i in range(100)] + [(i, keywords()) for i in range(100, 105)], DOCS)
    rows = by_id(quality_rules.judge_quality(docs).collect())
    assert not any(row["base_failed"] for row in rows.values())
    assert {i for i, row in rows.items() if row["kept"]} == set(range(100))
    assert {row["doc_id"] for row in quality_rules.keep_good_documents(docs).collect()} == set(range(100))


def test_texts_are_measured_once_for_limits_and_verdict(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    kept = quality_rules.keep_good_documents(docs)
    assert "text_measures" not in kept._jdf.queryExecution().optimizedPlan().toString()


def test_encoding_equals_the_rank_based_tokenizer(spark, table):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = byte_bpe.read_ranks(os.path.join(folder, queries.RANK_FILE))
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks={piece: rank for rank, piece in enumerate(pieces)})
    chance = random.Random(1)
    texts = ["don't   stop\r\n", "▁ <unk> <s>", "日本語 👩‍👩‍👧 é", "".join(chr(chance.randrange(1, 0x2fff)) for _ in range(400))]
    docs = [*enumerate(texts), *ODD]
    got = by_id(queries.token_digests(spark, table(documents=(docs, DOCS))).collect())
    for doc_id, text in docs:
        ids = expected.encode_ordinary(text or "")
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert got[doc_id]["n_tokens"] == len(ids)
        assert got[doc_id]["ids_sha256"] == hashlib.sha256(packed).hexdigest()
        assert got[doc_id]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def exact_spans(text):
    """The four exact kinds, stated with Python's regular expressions."""
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) < 256 for p in v.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15)}
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, good) in checks.items()
            for m in re.finditer(pattern, text) if good(m.group(), re.sub("[^0-9]", "", m.group()))]


def test_exact_personal_data_equals_plain_patterns(spark, table):
    # All numbers and addresses here are made up.
    chance = random.Random(2)
    parts = list("0123456789+-. @()aZ%é😀\u0001") + ["4111 1111 1111 1111", "1.2.3.4", "a.b@c.d", "+1 (222) 333-4444"]
    docs = [(i, "".join(chance.choice(parts) for _ in range(chance.randrange(60)))) for i in range(600)]
    got = by_id(queries.personal_data_spans(spark, table(documents=(docs + ODD, DOCS))).collect())
    for doc_id, text in docs:
        spans = exact_spans(text)
        assert got[doc_id]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        for kind in personal_data.KINDS:
            assert got[doc_id][f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
        assert set(spans) <= set(got[doc_id]["spans"].split(",")) | {""}
    assert got[900]["spans"] == ""


def test_masking_keeps_the_rest_of_the_text(spark):
    # Made-up address and number.
    docs = spark.createDataFrame([(1, "mail é@ jo@ex.org or +1 (222) 333-4444.", 5), (2, None, 6), (3, "clean", 7)],
                                 "doc_id long, text string, spans int")
    assert [tuple(r) for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()] == [
        (1, "mail é@ [EMAIL] or [PHONE].", 5), (2, None, 6), (3, "clean", 7)]


def test_masking_leaves_nothing_of_nested_spans(spark):
    # Made-up numbers and addresses.
    cases = {"call +33.1.42.68.53.00 now": "call [PHONE] now", "to jo+4915112345678@ex.org, 1.2.3.4": "to [EMAIL], [IP]"}
    masked = personal_data.mask_personal_data(spark.createDataFrame([*enumerate(cases)], DOCS))
    assert [r.text for r in masked.orderBy("doc_id").collect()] == list(cases.values())


def test_numbers_that_fail_their_check_need_context(spark):
    # Made-up numbers: decoys fail the check digit, and so do card numbers with a typing error.
    chance = random.Random(4)
    number = lambda: f"4{chance.randrange(10**15):015d}"
    wrong = [n for n in (number() for _ in range(400)) if not luhn(n)][:200]
    right = [n for n in (number() for _ in range(2000)) if luhn(n)][:60]
    docs = [(i, f"reading {n} of the meter") for i, n in enumerate(wrong[:180])]
    docs += [(1000 + i, f"paid with my credit card {n} today") for i, n in enumerate(wrong[180:])]
    docs += [(2000 + i, f"my card {n}" if i % 3 else f"then {n}") for i, n in enumerate(right)]
    got = by_id(personal_data.find_personal_data(spark.createDataFrame(docs, DOCS)).collect())
    assert not any(got[i]["added"] for i in range(180))
    assert all(got[1000 + i]["added"] for i in range(20)) and all(got[2000 + i]["exact"] for i in range(60))


def test_reliabilities_trust_the_labelers_that_agree():
    patterns = [((1, 1, 0), 90), ((-1, -1, 0), 90), ((1, 1, -1), 5), ((-1, -1, 1), 5)]
    _, ratios = personal_data.reliabilities(patterns, expected=[personal_data.USUAL] * 3)
    assert ratios[0][1] > 1 > 0 > ratios[0][-1] and abs(ratios[2][1]) < ratios[0][1]


def test_license_versions_are_told_apart(spark):
    lines = {1: "Licensed under the Apache License, Version 2.0.", 2: "Licensed under CC BY 4.0.",
             3: "Licensed under CC BY-NC 4.0.", 4: "licensed under the GNU General Public License, version 3",
             5: "licensed under the GNU General Public License, version 2", 6: "He lost his driving licence in May.", 7: None}
    docs = spark.createDataFrame([(i, t and f"Some text.\n{t}\nMore.") for i, t in lines.items()], DOCS)
    got = {r.doc_id: [(x.license, x.start) for x in r.licenses] for r in licenses.scan_licenses(docs).collect()}
    assert got == {1: [("Apache-2.0", 11)], 2: [("CC-BY-4.0", 11)], 3: [("CC-BY-NC-4.0", 11)], 4: [("GPL-3.0", 11)],
                   5: [("GPL-2.0", 11)], 6: [], 7: []}


def test_notices_among_other_words_are_cut_out(spark):
    # Made-up texts.
    filler = "We wrote this over many years, in 3 places, and hope that it is of use to others. " * 5
    cases = {
        "This project is licensed under the MIT License.": [("MIT", "licensed under the MIT License")],
        "Copyright (c) 2021 Jane Doe. Licensed under the MIT License.": [("MIT", "Licensed under the MIT License")],
        f"{filler}The code is under the Apache License 2.0, its texts are licensed under CC BY-SA 4.0. {filler}": [
            ("Apache-2.0", "under the Apache License 2.0"), ("CC-BY-SA-4.0", "licensed under CC BY-SA 4.0")],
        "Our tool is under the GNU Lesser General Public License, version 2.1, we think.": [],
        "Our tool is licensed under the BSD 2-Clause License.": [],
        "Our tool is licensed under the Apache License, Version 1.1, too.": [],
        "They studied at MIT and lost their driving license.": []}
    docs = spark.createDataFrame([*enumerate(cases), (98, "licensed under the MIT License for 2 of us, " * 3000)], DOCS)
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(docs).collect()}
    for i, (text, expected) in enumerate(cases.items()):
        assert [(x.license, text[x.start:x.end]) for x in got[i]] == expected
    assert len(got[98]) == 3000


def test_notices_that_wrap_over_lines_give_one_license():
    # Made-up comments around the usual wordings.
    cases = {
        "This program is licensed under the GNU General\nPublic License, version 3.": ["GPL-3.0"],
        "// Licensed under the Apache\n// License, Version 2.0.\n// By us.": ["Apache-2.0"],
        "Our tool\nis released under the MIT\nLicense. Have fun.": ["MIT"],
        "/*\n * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU "
        "General Public License as published by\n * the Free Software Foundation; either version 2 of the License.\n */": ["GPL-2.0"],
        "# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
        "# SPDX-License-Identifier: LGPL-3.0-or-later": ["LGPL-3.0"],
        "# SPDX-License-Identifier: MIT-0": [],
        "Licensed under CC BY 4.0.\n\nLicensed under the MIT License.": ["CC-BY-4.0", "MIT"],
        "This is licensed under the GNU General\n\nPublic notices, version 3": []}
    recogniser = licenses.Recogniser(licenses.NOTICES)
    assert {text: [name for name, *_ in recogniser.scan(text)] for text in cases} == cases
