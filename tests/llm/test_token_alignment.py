"""Token alignment compared with whole texts encoded at once and every pair of tokens tested."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from martforge.llm.queries import ALIGNED_FILES, token_alignments
from martforge.llm.token_alignment import align_tokens, byte_letters

PATHS = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ALIGNED_FILES]
SCHEMA = "doc_id long, text string, row string, pairs int"


def stretches(parts):
    at = 0
    for part in parts:
        yield at, at + len(part)
        at += len(part)


def expected(texts):
    a, b = tokenizers.Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    letters, found = byte_letters(), []
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(([], [], [], ""))
            continue
        at_a, at_b = list(stretches(bytes_a)), list(stretches(bytes_b))
        links = [(i, j) for i, (s, e) in zip(ids_a, at_a) for j, (t, f) in zip(ids_b, at_b) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in at_a} & {f for _, f in at_b}):
            inside = [",".join(str(i) for i, (s, e) in zip(ids, at) if start <= s and e <= end)
                      for ids, at in ((ids_a, at_a), (ids_b, at_b))]
            groups.append("|".join(inside))
            start = end
        found.append((ids_a, ids_b, links, ";".join(groups)))
    counts = Counter(link for _, _, links, _ in found for link in set(links))
    highest = Counter()
    for (token, _), n in counts.items():
        highest[token] = max(highest[token], n)
    for ids_a, ids_b, links, groups in found:
        yield (len(ids_a), len(ids_b), groups.count(";") + 1 if groups else 0, len(links),
               sum(counts[link] == highest[link[0]] for link in links), sum(counts[link] for link in links), groups)


def odd_texts():
    chosen = random.Random(3)
    parts = ["the", "water", " ", "  ", "\n", "\n\n ", "\t", "漢字", "é", "👩‍🚀", "don't", "'s", "12345", "<|endoftext|>", "<s>",
             "ß", " ", "...", "Straße", "\x1c", "\x00", "ё", "unbelievably"]
    return [None, "", " ", "  ", "a ", " a", "▁", "a ▁b c", "\n", "x" * 3000] + [
        "".join(chosen.choices(parts + [" "] * 12, k=chosen.randint(1, 40))) for _ in range(150)]


@pytest.mark.parametrize("frequent", [0, 40, 100_000])
def test_alignment_equals_brute_force(spark, frequent):
    texts = odd_texts()
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)]
    got = align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), *PATHS, frequent=frequent).collect()
    assert [tuple(row)[1:] for row in sorted(got)] == list(expected(texts))


def test_query_gives_digests_and_keeps_repeated_rows(spark, table):
    texts = ["the same text"] * 3 + [None, "a long one " * 20_000]
    rows = [(1, "the same text", "", 0)] * 3 + [(None, None, "", 0), (2, texts[-1], "", 0)]
    got = token_alignments(spark, table(documents=(rows, SCHEMA))).collect()
    assert len(got) == 5
    by_id = {row.doc_id: row for row in got}
    short = list(expected(texts[:3]))[0]
    assert by_id[1].groups_sha256 == hashlib.sha256(short[-1].encode()).hexdigest()
    assert by_id[None].groups_sha256 == "" and by_id[None].n_links == 0 and by_id[2].n_a > 60_000
    assert token_alignments(spark, table(documents=([], SCHEMA))).collect() == []
