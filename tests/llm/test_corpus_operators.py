"""Corpus operators against brute-force versions and round trips, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopstream.llm import cover_tree, language, mixing, neighbour_graph, packing, personal_data, quality, repeated_passages, simhash, suffixes, token_shards
from shopstream.llm.common import new_path

ODD_TEXTS = [None, "", " ", "a", "a  b", "x\n y", "<|endoftext|> a", "é😀 日本語", "word " * 3000, "+1 (310) 555-4510 a@b.org", "THE!! END!!", "a", "a"]


def make_documents(spark, texts):
    """Documents with a column whose name clashes with one that operators add."""
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", "en", float(i)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score double")


def words(random_source, n):
    return " ".join(random_source.choice(["the", "ab", "éa", "lorem"]) + str(random_source.randint(0, 99)) for _ in range(n))


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_shards_round_trip(spark):
    docs, path = make_documents(spark, ODD_TEXTS), new_path(spark, "test")
    file = tokenizer_file("byte_bpe_50k.json")
    token_shards.write_token_shards(docs, path, file, end_id=2, shard_ids=50)
    found = sorted(token_shards.read_token_shards(spark, path).collect())
    start, plain = 0, Tokenizer.from_file(file)
    for row, text in zip(found, ODD_TEXTS, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_damaged_segment_is_refused():
    ids = np.arange(600_000, dtype=np.uint32) % 1000
    table = token_shards.frequency_table(ids)
    block = token_shards.encode_block(ids, table)
    decoding = token_shards.decoding_table(table)
    parts = [token_shards.decode_segment(block, k, decoding) for k in range(token_shards.segment_count(block))]
    assert len(parts) == 3 and np.array_equal(np.concatenate(parts), ids)
    with pytest.raises(ValueError):
        token_shards.decode_segment(block[:-4] + bytes(4), 2, decoding)


def test_packing_is_gapless_and_tight(spark):
    source = random.Random(1)
    docs = make_documents(spark, [*ODD_TEXTS, *[words(source, source.randint(1, 60)) for _ in range(300)]])
    rows = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, size=256).toPandas()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256
    assert rows.sequence_id.nunique() <= 1 + 1.02 * rows.length.sum() / 256
    assert sorted(rows[rows.piece == 0].doc_id) == list(range(len(ODD_TEXTS) + 300))


def test_mix_meets_targets(spark):
    source = random.Random(2)
    docs = make_documents(spark, [*ODD_TEXTS, *[words(source, source.randint(1, 60)) for _ in range(300)]])
    rows = mixing.mix(docs, [3, 1, 2]).toPandas()
    assert rows.copies.between(0, 2).all() and len(rows) == len(ODD_TEXTS) + 300
    for _, part in rows.groupby("source", dropna=False):
        assert abs((part["size"] * part.copies).sum() - part.target.iloc[0]) <= 1
    assert abs(rows.groupby("source", dropna=False).target.first().sum() - 1.5 * rows["size"].sum()) < 1


def test_language_on_held_out_rows(spark, sf_medium):
    found = language.language_query(spark, sf_medium)
    rows = found.join(spark.read.parquet(f"{sf_medium}/documents.parquet"), "doc_id").where("held_out").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.97 and rows.accepted.mean() > 0.99


def test_unknown_language_is_rejected(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").where("lang is not null and length(text) > 300")
    model = language.fit(docs.where("lang != 'de' and doc_id % 5 != 0"))
    rows = docs.where("lang = 'de' or doc_id % 5 = 0").select("lang", language.identify(docs["text"], model, spark).alias("x"))
    accepted = rows.select("lang", "x.accepted").toPandas().groupby("lang").accepted.mean()
    assert accepted["de"] < 0.05 and accepted.drop("de").min() > 0.95


def test_quality_on_labelled_rows(spark, sf_medium):
    found = quality.quality_query(spark, sf_medium)
    rows = found.join(spark.read.parquet(f"{sf_medium}/labels.parquet"), "doc_id").toPandas()
    assert rows[rows.quality == 1].kept.mean() > 0.98
    assert rows[rows.quality == 1].score.mean() > rows[rows.quality == 0].score.mean() + 0.2


def test_personal_data_matches_plain_patterns(spark):
    texts = ["a@b.com_c@d.org x", "1.2.3.4.5 256.1.1.1 001.2.3.255", "4111 1111 1111 1111, 4111-1111-1111-1112", "7" * 30_000, *ODD_TEXTS]
    rows = personal_data.find_personal_data(make_documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text or "")
        assert [(s.start, s.end) for s in row.known.email] == [m.span() for m in emails]
    assert [len(rows[1].known.ip), len(rows[2].known.card), len(rows[3].known.card)] == [2, 1, 0]


def test_personal_data_beside_other_numbers(spark):
    """Cards and phones are found next to other numbers, and chance hits in a table of numbers are not. All made up."""
    source = random.Random(7)
    table = " ".join(str(source.randint(1000, 9999)) for _ in range(2000))
    texts = ["a 4111111111111111 5500005555555559 b", "a +1 (826) 555-4081 190.137.223.204 b", "a 4111111111111111 190.1.2.3 b", table]
    docs = make_documents(spark, texts)
    found = personal_data.find_personal_data(docs).join(docs, "doc_id").orderBy("doc_id")
    rows = found.select(personal_data.redact(found["text"], found["spans"]).alias("text")).collect()
    assert [r.text for r in rows] == ["a [CARD] [CARD] b", "a [PHONE] [IP] b", "a [CARD] [IP] b", table]


def test_simhash_components(spark):
    source = random.Random(3)
    base = [words(source, 200) for _ in range(10)]
    texts = [*ODD_TEXTS, *base, *[t + " " + words(source, k) for k, t in enumerate(base)], *base]
    rows = simhash.near_duplicates(make_documents(spark, texts)).toPandas()
    prints = dict(zip(rows.doc_id, rows.fp.to_numpy().view(np.uint64).tolist()))
    least = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            least[i] = min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert dict(zip(rows.doc_id, rows.component_id)) == least


def vectors(spark):
    made = np.random.default_rng(4).normal(size=(300, 8)).astype(np.float32)
    made[200:250] = made[:50] + np.float32(0.01)
    made[250:] = made[0]
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [(300, None), (301, [0.0] * 8), (302, [None] + [1.0] * 7), (303, [float("nan")] + [1.0] * 7)]
    return made.astype(float), spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")


@pytest.mark.parametrize("shard_vectors", [4096, 20])
def test_near_vectors(spark, monkeypatch, shard_vectors):
    """Links and components are those of all pairs, also where a group of near copies is dealt to several shards."""
    monkeypatch.setattr(cover_tree, "SHARD_VECTORS", shard_vectors)
    made, table = vectors(spark)
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    rows = {r.vec_id: r for r in cover_tree.near_vectors(table).collect()}
    assert [rows[i].n_links for i in range(304)] == [*links, 0, 0, 0, 0]
    assert [rows[i].component_id for i in range(250, 304)] == [rows[0].component_id] * 50 + [300, 301, 302, 303]


def test_near_vectors_beside_near_copies(spark):
    """No link is lost where the centre of a ball lies just outside the threshold and a near copy of it just inside."""
    source = np.random.default_rng(11)

    def unit(n):
        made = source.normal(size=(n, 64))
        return made / np.linalg.norm(made, axis=1, keepdims=True)

    base, side = unit(700), unit(700)
    side -= (side * base).sum(axis=1, keepdims=True) * base
    side /= np.linalg.norm(side, axis=1, keepdims=True)

    def turned(cosine):
        return cosine * base + np.sqrt(1 - cosine**2) * side

    made = np.concatenate([turned(0.94995), base, turned(0.95001)]).astype(np.float32)
    rows = made.astype(float) / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    links = (rows @ rows.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r.n_links for r in cover_tree.near_vectors(table).collect()}
    assert links.sum() >= 4 * 700 and [found[i] for i in range(len(made))] == links.tolist()


def test_nearest_vectors(spark):
    made, table = vectors(spark)
    rows = neighbour_graph.nearest(table, lambda vec_id: vec_id % 100 == 0, k=5).toPandas()
    assert sorted(rows.query_id.unique()) == [0, 100, 200]
    for query, part in rows.sort_values("rank").groupby("query_id"):
        scores = np.delete(made @ made[query], query)
        assert np.allclose(part.score, np.sort(scores)[::-1][:5])


@pytest.mark.parametrize("largest", [1, 1000])
def test_nearest_among_near_copies(spark, largest):
    """The nearest are found within a large group of near copies, and beside one vector with a large component."""
    source = np.random.default_rng(8)
    made = (source.normal(size=64) / 8 + source.normal(size=(3000, 64)) * 0.005).astype(np.float32)
    made[-1] = 0
    made[-1, 0] = -largest * np.sign(made[0, 0])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<float>")
    rows = neighbour_graph.nearest(table, lambda vec_id: vec_id % 100 == 0).toPandas()
    found = 0
    for query, part in rows.groupby("query_id"):
        scores = made.astype(float) @ made[query].astype(float)
        scores[query] = -np.inf
        found += len(set(part.vec_id) & set(np.argsort(-scores)[:20].tolist()))
    assert found >= 0.95 * 20 * 30


def test_sorted_suffixes():
    source = random.Random(6)
    for _ in range(500):
        data = bytes(source.choices(b"\x00ab\xff"[: source.randint(1, 4)], k=source.randint(0, 60)))
        assert suffixes.sorted_suffixes(data) == sorted(range(len(data)), key=lambda i: data[i:])


def check_removed_passages(spark, texts):
    raw = [(t or "").encode() for t in texts]
    counts = Counter(b[p : p + 400] for b in raw for p in range(len(b) - 399))
    rows = repeated_passages.remove_repeated(make_documents(spark, texts)).orderBy("doc_id").collect()
    for row, b in zip(rows, raw, strict=True):
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - 399):
            if counts[b[p : p + 400]] > 1:
                gone[p : p + 400] = True
        assert row.n_removed == gone.sum() and zlib.crc32(row.kept) == zlib.crc32(bytes(np.frombuffer(b, np.uint8)[~gone]))


def test_repeated_passages(spark):
    source = random.Random(5)
    base = words(source, 200)
    texts = [*ODD_TEXTS, base, base, words(source, 30) + base[100:501] + words(source, 30), "ab" * 350, base[:399], base[50:450] * 2]
    check_removed_passages(spark, texts)


@pytest.mark.parametrize("length", [300, 395])
def test_passages_around_a_common_line(spark, length):
    source = random.Random(length)
    line = words(source, 100)[:length]
    # The line itself is too short to be removed. Some surroundings occur again next to it.
    around = [words(source, 40)[:200] for _ in range(700)]
    texts = [around[i] + line + around[-i // 9] for i in range(700)] + [around[i][-100:] + line + around[-i // 9] for i in range(0, 700, 50)]
    _, single = repeated_passages.group_stretches(make_documents(spark, texts), 400)
    assert single.groupBy("anchor").count().agg(F.max("count")).first()[0] <= repeated_passages.CROWD
    check_removed_passages(spark, texts)


def test_rows_of_a_frequent_key_stay_in_several_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = session.range(0, 20_000, 1, 4).selectExpr("id", "if(id % 2 = 0, -1, id % 5000) AS key")
    counts = rows.groupBy("key").agg(F.count("*").alias("times")).where("key < 100")
    found = repeated_passages.join_counts(rows, counts, ["key"]).withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(found.id) == [i for i in range(20_000) if i % 2 == 0 or i % 5000 < 100]
    assert found[found.key == -1].groupby("task").size().tolist() == [2500] * 4


def test_empty_tables(spark):
    docs = make_documents(spark, ["a"]).where("false")
    tables = [
        packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1),
        mixing.mix(docs, [1]),
        personal_data.find_personal_data(docs),
        simhash.near_duplicates(docs),
        repeated_passages.remove_repeated(docs),
        cover_tree.near_vectors(vectors(spark)[1].where("false")),
        neighbour_graph.nearest(vectors(spark)[1].where("false"), lambda vec_id: vec_id > 0),
        docs.select(language.identify(docs["text"], language.fit(docs), spark)),
        docs.select(quality.score(docs["text"], quality.fit(docs), spark)),
    ]
    assert [t.count() for t in tables] == [0] * len(tables)
