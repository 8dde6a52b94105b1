"""Token counts, token alignment and phrases against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopstream.llm import phrases, token_alignment, token_counts
from shopstream.llm.common import new_path
from shopstream.llm.minimal_hash import MinimalHash
from tests.llm.test_corpus_operators import ODD_TEXTS, make_documents, tokenizer_file, words


def with_repeats(spark, texts):
    """Documents with repeated rows, a null id and columns named like those that the operators make."""
    docs = make_documents(spark, texts)
    lost = docs.limit(1).selectExpr("cast(null as long) doc_id", "'a b' text", "source", "cast(null as string) lang", "score")
    return docs.union(docs.where("doc_id % 4 = 1")).union(lost).selectExpr("*", "'x' n_tokens", "'x' digest", "1 n", "'x' w1", "'x' a")


def test_minimal_hash():
    keys = np.random.default_rng(1).integers(-(1 << 60), 1 << 60, 50_000)
    table = MinimalHash(keys)
    assert sorted(table.places(keys).tolist()) == list(range(len(keys)))
    assert (table.places(keys ^ 1) == -1).all()
    assert len(MinimalHash(keys[:0])) == 0 and MinimalHash(keys[:0]).places(keys[:3]).tolist() == [-1] * 3


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts(spark, name):
    file, docs = tokenizer_file(name), with_repeats(spark, ODD_TEXTS)
    if name.endswith(".model"):
        plain = SentencePieceProcessor(model_file=file).encode
    else:
        tokenizer = Tokenizer.from_file(file)
        plain = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    found = token_counts.count_tokens(docs, file, new_path(spark, "test-counts")).collect()
    expected = [(r.doc_id, len((r.text or "").encode()), len(plain(r.text or ""))) for r in docs.collect()]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_only_missing_texts_are_encoded(spark):
    """A second run counts new texts only, and a text stored twice by runs at the same time counts once."""
    file, cache = tokenizer_file("byte_bpe_50k.json"), new_path(spark, "test-counts")
    with open(file, "rb") as f:
        path = f"{cache}/{token_counts.tokenizer_version(file, f.read())}"
    docs = make_documents(spark, ODD_TEXTS)
    first = token_counts.count_tokens(docs, file, cache).collect()
    distinct = len({t or "" for t in ODD_TEXTS})
    assert spark.read.parquet(path).count() == distinct
    spark.read.parquet(path).coalesce(1).write.mode("append").parquet(path)
    more = token_counts.count_tokens(make_documents(spark, [*ODD_TEXTS, "new text", "new text"]), file, cache).collect()
    assert spark.read.parquet(path).count() == 2 * distinct + 1
    assert sorted(more)[: len(first)] == sorted(first) and sorted(more)[-1].n_tokens == 2


def plain_alignment(texts):
    """Rows as the operator gives them, token by token."""
    a_tokens = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a_tokens.encode_special_tokens = True
    b_tokens = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    character = {c: bytes([b]) for c, b in token_alignment.byte_of_character().items()}

    def b_bytes(i):
        piece = b_tokens.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    rows, pairs = [], Counter()
    for text in texts:
        a = [(i, b"".join(character[c] for c in a_tokens.id_to_token(i))) for i in a_tokens.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, b_bytes(i)) for i in b_tokens.encode(text or "")]
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            a, b = [], []
        groups, links, n_a, n_b = [], [], len(a), len(b)
        while a:
            left, right = [a.pop(0)], [b.pop(0)]
            while (x := sum(len(t) for _, t in left)) != (y := sum(len(t) for _, t in right)):
                (left if x < y else right).append((a if x < y else b).pop(0))
            groups.append("|".join(",".join(str(i) for i, _ in side) for side in (left, right)))
            links.append((left[-1][0], right[-1][0]))
        pairs.update(links)
        rows.append((n_a, n_b, links, ";".join(groups)))
    best = defaultdict(int)
    for (_, b), n in pairs.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, len(k), len(k), sum(pairs[p] == best[p[1]] for p in k), sum(pairs[p] for p in k), g) for n_a, n_b, k, g in rows]


def test_token_alignment(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    source = random.Random(9)
    docs = with_repeats(spark, [*ODD_TEXTS, "a<unk> <s>b▁c\x00", *[words(source, source.randint(1, 60)) for _ in range(60)]])
    files = [tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")]
    found = token_alignment.align_tokens(docs, *files).collect()
    rows = docs.collect()
    expected = [(r.doc_id, *x) for r, x in zip(rows, plain_alignment([r.text for r in rows]))]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def plain_phrases(rows, longest, least, top):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(found)
            counts.update((lang or "und", *found[i : i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    frequent = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    covered = {(p[0], *p[1 + i : 1 + i + k]): 0 for p in frequent for k in range(2, len(p) - 1) for i in range(len(p) - k)}
    for p, n in frequent.items():
        for k in range(2, len(p) - 1):
            for i in range(len(p) - k):
                part = (p[0], *p[1 + i : 1 + i + k])
                covered[part] = max(covered[part], n)
    found = defaultdict(list)
    for p, a in frequent.items():
        cuts = [(counts[p[: 1 + k]], counts[(p[0], *p[1 + k :])]) for k in range(1, len(p) - 1)]
        score, _, (left, right) = min((1_000_000 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
        if 100 * covered.get(p, 0) < 50 * a:
            found[p[0]].append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return [(lang, rank, p.decode(), -a, x, y, total[lang], -s)
            for lang, rows in found.items() for rank, (s, a, p, x, y) in enumerate(sorted(rows)[:top], 1)]


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases(spark, monkeypatch, longest):
    """The same phrases as by plain counting, with small batches, a crowded filter and a first hash that mixes words up."""
    monkeypatch.setattr(phrases, "TEXT_BYTES", 3000)
    monkeypatch.setattr(phrases, "FILTER_BITS", 1 << 14)
    monkeypatch.setattr(phrases, "BASES", (1, *phrases.BASES))
    source = random.Random(10)

    def text():
        made = [source.choice(["the", "eht", "New York City", "éa", "日本", "Ad hoc", "x"]) + source.choice([" ", "  ", "\t", ", ", ".\n", " "]) for _ in range(source.randint(0, 80))]
        return "".join(made)

    docs = with_repeats(spark, [*ODD_TEXTS, *[text() for _ in range(150)]]).selectExpr(
        "* except (lang)", "case when doc_id % 3 = 0 then 'fr' when doc_id % 3 = 1 then 'en' end lang").repartition(3)
    found = phrases.mine_phrases(docs, longest=longest, least=5, top=40).collect()
    expected = plain_phrases([(r.text, r.lang) for r in docs.collect()], longest, 5, 40)
    assert len(expected) > 60 and sorted(map(tuple, found)) == sorted(expected)


def test_empty_tables(spark):
    docs = make_documents(spark, ["a"]).where("false")
    files = [tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")]
    found = [token_counts.count_tokens(docs, files[0], new_path(spark, "test")), token_alignment.align_tokens(docs, *files), phrases.mine_phrases(docs)]
    assert [t.count() for t in found] == [0, 0, 0]
