"""Operators that compare documents, against brute force on small texts made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pyarrow as pa
import pytest

from martforge.llm import decontamination, ngram_join, passages, quality_classifier, queries, sharding, url_filters
from martforge.llm.components import connected_components

DOCS = "doc_id long, text string"
ODD = [(900, None), (901, ""), (902, "a " * 20000), (903, "q"), (904, "q"), (905, None)]


def test_components_of_random_graphs(spark):
    chance = random.Random(3)
    edges = [(chance.randrange(200), chance.randrange(200)) for _ in range(130)] + [(i, i + 1) for i in range(300, 340)]
    root = {}
    find = lambda n: n if root.setdefault(n, n) == n else find(root[n])
    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {n: find(n) for a, b in edges if a != b for n in (a, b)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def near_duplicates(docs):
    sets = {}
    for doc_id, text in docs:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize("task_shingles", [4_000_000, 700])
def test_near_duplicates_equal_all_pairs(spark, table, monkeypatch, task_shingles):
    monkeypatch.setattr(ngram_join, "TASK_SHINGLES", task_shingles)
    chance = random.Random(4)
    bases = [[chance.choice("abcdefghijklmnop") for _ in range(n)] for n in (3, 8, 40, 40, 90, 90, 90)]

    def variant():
        words = list(chance.choice(bases))
        for _ in range(chance.choice([0, 0, 1, 1, 2])):
            words[chance.randrange(len(words))] = chance.choice("xyzABC")
        return " ".join(words)

    docs = [(i, variant()) for i in range(300)] + ODD
    got = queries.near_duplicate_groups(spark, table(documents=(docs, DOCS))).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == near_duplicates(docs) and len(got) == len(docs)


def test_the_filter_of_texts_loses_none(spark):
    keys = spark.range(3000).selectExpr("xxhash64(id) row_key")
    texts = spark.range(30000).selectExpr("id", "xxhash64(id) row_key")
    passed = {r.id for r in ngram_join.probably_among(texts, keys).collect()}
    assert set(range(3000)) <= passed and len(passed) < 3100


def test_quoted_passages_do_not_tie_texts(spark):
    # Pairs of copies. Half of each text are passages that ten texts quote.
    quoted = lambda pair: [-at - 1 for p in range(pair, pair + 5) for at in range(p % 40 * 10, p % 40 * 10 + 10)]
    sets = [(2 * pair + copy, sorted([10**6 * pair + at for at in range(100, 150)] + quoted(pair)))
            for pair in range(40) for copy in (0, 1)]
    found = ngram_join.families(spark.createDataFrame(sets, "set_id long, shingles array<long>")).collect()
    assert {r.set_id: r.family for r in found} == {i: i - i % 2 for i in range(80)}


def test_one_of_each_group_stays(spark):
    text = " ".join(map(str, range(40)))
    rows = [(1, text, 1), (2, text, 2), (2, text, 3), (None, text, 4), (3, "other words", 5), (4, None, 6), (4, None, 7), (5, "", 8)]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, DOCS + ", copy int")).collect()
    assert Counter(r.text for r in kept) == {text: 1, "other words": 1, None: 2, "": 1}


def test_test_passages_equal_a_window_scan(spark, table):
    chance = random.Random(5)
    make = lambda n: " ".join(chance.choice(["a", "b", "c", "É", "1"]) for _ in range(n))
    docs = [(i, make(chance.randrange(80))) for i in range(200)] + ODD
    items = [(i, make(chance.randrange(14))) for i in range(40)] + [(90, None), (91, ""), (None, "zz")]
    folder = table(documents=(docs, DOCS), benchmark=(items, "item_id long, text string"))
    got = {r.doc_id: r for r in queries.benchmark_passages(spark, folder).collect()}
    for doc_id, text in docs:
        words, hit, found = (text or "").split(), set(), set()
        for item_id, item in items:
            item = (item or "").split()
            width = min(10, len(item))
            windows = {tuple(item[i:i + width]) for i in range(len(item) - width + 1)} if item else ()
            for at in range(len(words) - width + 1 if item else 0):
                if tuple(words[at:at + width]) in windows:
                    hit.update(range(at, at + width))
                    found.add(item_id)
        assert (got[doc_id].n_words, got[doc_id].n_hit, got[doc_id].n_items) == (len(words), len(hit), len(found))


def test_blocks_are_searched_before_more_documents_are_read(monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 3 * (decontamination.GAP + 2))
    read = []

    def batches():
        for first in range(0, 12, 4):
            read.append(first)
            yield pa.record_batch({"doc_id": range(first, first + 4), "text": ["two words"] * 3 + [None]})

    blocks = decontamination.index_documents(batches())
    docs, block = next(blocks)
    assert read == [0] and docs["doc_id"].to_pylist() == [0, 1, 2] and block.n_words.tolist() == [2, 2, 2]
    rest = [doc_id for docs, _ in blocks for doc_id in docs["doc_id"].to_pylist()]
    assert rest == list(range(3, 12))


def test_many_test_texts_are_searched_in_groups(spark, monkeypatch):
    docs = spark.createDataFrame([(7, "x a b c y"), (7, "d e"), (None, "a b c d e"), (8, None)], DOCS).repartition(2)
    tests = spark.createDataFrame([("i1", "A b c"), ("i2", "d e"), ("i3", "q")], "item_id string, text string")
    found = lambda: sorted((str(r.doc_id), r.n_words, sorted((m.item_id, m.start, m.end) for m in r.matches if m.exact))
                           for r in decontamination.find_test_passages(docs, tests).collect())
    at_once = found()
    assert at_once == [("7", 2, [("i2", 0, 2)]), ("7", 5, [("i1", 1, 4)]), ("8", 0, []),
                       ("None", 5, [("i1", 0, 3), ("i2", 3, 5)])]
    monkeypatch.setattr(decontamination, "TEST_CHARS_AT_ONCE", 3)
    assert found() == at_once


def test_fuzzy_passages_are_found_whole(spark):
    chance = random.Random(6)
    make = lambda n: [f"w{chance.randrange(5000)}" for _ in range(n)]
    passage = make(120)
    changed = [*passage[:50], "new", *passage[51:80], *passage[82:]]
    docs = [(1, make(60) + passage + make(70)), (2, make(90) + changed + make(20)), (3, make(300)), (4, passage)]
    rows = [(i, " ".join(words)) for i, words in docs] + ODD
    found = passages.repeated_passages(spark.createDataFrame(rows, DOCS).coalesce(1)).collect()
    assert {(r.doc_id, r.start, r.end, r.first_doc_id, r.first_start, r.first_end) for r in found} == {
        (2, 90, 208, 1, 60, 180), (4, 0, 120, 1, 60, 180)}


def test_passages_far_apart_are_found_one_by_one(spark):
    chance = random.Random(8)
    make = lambda n: [f"w{chance.randrange(5000)}" for _ in range(n)]
    one, two = make(60), make(60)
    rows = [(1, " ".join(one + make(200) + two)), (2, " ".join(one + make(200) + two)),
            (3, " ".join(one + make(50) + two + make(9)))]
    found = passages.repeated_passages(spark.createDataFrame(rows, DOCS).coalesce(1)).collect()
    assert sorted((r.doc_id, r.start, r.end, r.first_start, r.first_end) for r in found) == [
        (2, 0, 60, 0, 60), (2, 260, 320, 260, 320), (3, 0, 60, 0, 60), (3, 110, 170, 260, 320)]


@pytest.mark.parametrize("every", [8, 10])
def test_passages_with_evenly_spread_changes_are_found(spark, every):
    chance = random.Random(9)
    make = lambda n: [f"w{chance.randrange(5000)}" for _ in range(n)]
    rows = []
    for i in range(100):
        passage = make(55)
        changed = [f"new{i}" if at % every == every - 1 else word for at, word in enumerate(passage)]
        rows += [(i, " ".join(make(80) + passage + make(80))), (1000 + i, " ".join(make(80) + changed + make(80)))]
    found = passages.repeated_passages(spark.createDataFrame(sorted(rows), DOCS).coalesce(1)).collect()
    assert all(r.doc_id == 1000 + r.first_doc_id and abs(r.start - 80) < every for r in found)
    assert len({r.doc_id for r in found}) == len(found) >= 97


def test_passages_put_together_from_known_pieces_are_found(spark):
    chance = random.Random(10)
    make = lambda n: [f"w{chance.randrange(5000)}" for _ in range(n)]
    passage = make(60)
    pieces = [" ".join(make(70) + passage[at:at + 20] + make(70)) for at in range(0, 60, 5)]
    rows = [*enumerate(pieces), (50, " ".join(make(9) + passage + make(80))), (51, " ".join(make(30) + passage))]
    found = passages.repeated_passages(spark.createDataFrame(rows, DOCS).coalesce(1)).collect()
    assert [(r.doc_id, r.start, r.end, r.first_doc_id, r.first_start) for r in found] == [(51, 30, 90, 50, 9)]


def test_every_place_of_a_passage_is_found(spark):
    chance = random.Random(11)
    make = lambda n: [f"w{chance.randrange(9000)}" for _ in range(n)]
    passage = make(60)
    text = make(70)
    for _ in range(4):
        text += passage + make(150)
    rows = [(1, " ".join(make(50) + passage + make(50))), (2, " ".join(text))]
    found = passages.repeated_passages(spark.createDataFrame(rows, DOCS).coalesce(1)).collect()
    assert sorted((r.doc_id, r.start, r.end, r.first_start) for r in found) == [
        (2, at, at + 60, 50) for at in range(70, 910, 210)]


def test_common_seeds_give_the_same_matches(spark, monkeypatch):
    rows = [(doc, {"h": [7, 100 + doc // 2, 9], "at": [doc + 1, 3, 4]}) for doc in range(200)]
    sampled = spark.createDataFrame(rows, "doc long, seeds struct<h: array<long>, at: array<int>>")
    expected = sorted([(d, 0, d + 1, 1) for d in range(1, 200)] + [(d, 0, 4, 4) for d in range(1, 200)]
                      + [(d, d - 1, 3, 3) for d in range(1, 200, 2)])
    assert sorted(map(tuple, passages.first_matches(sampled).collect())) == expected
    monkeypatch.setattr(passages, "COUNTED_PART", 1)
    assert sorted(map(tuple, passages.first_matches(sampled).collect())) == expected


def test_removing_a_shard_moves_few_others():
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names), sharding.lookup_table(names[:-1])
    assert Counter(before.tolist()).most_common()[0][1] - Counter(before.tolist()).most_common()[-1][1] <= 1
    stayed = before != 9
    assert (before[stayed] == after[stayed]).mean() > 0.8


def test_every_row_gets_a_shard(spark):
    placed = sharding.place_documents(spark.createDataFrame(ODD + [(None, "x"), (None, None)], DOCS), ["a", "b"]).collect()
    assert len(placed) == len(ODD) + 2 and {r.shard for r in placed} <= {"a", "b"}


def test_captures_meet_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = spark.createDataFrame([("example.com", "ads", day(5)), ("example.com", None, day(10)),
                                     ("a.example.com", "malware", day(7)), ("b.org/x", "adult", day(1)), ("B.org/News", "ads", day(1)), (None, "ads", day(1))],
                                    "pattern string, category string, listed_at timestamp")
    cases = [("http://a.example.com/", 4, None), ("http://a.example.com/", 5, "ads"), ("http://A.example.com/", 8, "malware"),
             ("https://u@example.com:80/x", 9, "ads"), ("http://example.com", 10, None), ("http://b.org/x/y?q", 3, "adult"),
             ("http://b.org/y", 3, None), ("http://b.org/News/1", 3, "ads"), ("http://b.org/news/1", 3, None), (None, 3, None), ("no url", 3, None), ("http://b.org/x/y?q", 3, "adult")]
    captures = spark.createDataFrame([(i, url, day(d)) for i, (url, d, _) in enumerate(cases)],
                                     "page_id long, url string, fetched_at timestamp")
    got = {r.page_id: r.category for r in url_filters.judge_captures(captures, entries).collect()}
    assert got == {i: category for i, (_, _, category) in enumerate(cases)}


def test_held_out_quality_labels_are_predicted(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.9
    assert (scored.predicted[scored.quality == 0] == 0).mean() > 0.8
    assert 0 <= quality_classifier.ByteNetwork().score(None) <= 1
