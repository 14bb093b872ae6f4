"""Packing round trips, mixes that meet their targets, and the pipeline's stages."""

import os
import random

import numpy as np
import pytest
from documents import prose, table
from pyspark.sql import functions as F

import corpus_pipeline
from furrow.llm.mixing import copies, document_rates, fit_rates
from furrow.llm.packing import END_ID, best_fit, pack_documents


def test_best_fit_takes_the_tightest_window():
    picked = random.Random(1)
    for _ in range(200):
        lengths = [picked.randint(1, 16) for _ in range(picked.randrange(40))]
        room: list[int] = []
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            fitting = [r for r in room if r >= lengths[i]]
            if fitting:
                room[room.index(min(fitting))] -= lengths[i]
            else:
                room.append(16 - lengths[i])
        places = best_fit(lengths, 16)
        left = [16] * len({w for w, _ in places})
        for (window, offset), length in sorted(zip(places, lengths)):
            assert offset == 16 - left[window]
            left[window] -= length
        assert sorted(left) == sorted(room)


def test_packed_tokens_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    picked = random.Random(7)
    docs = {i: "".join(picked.choice(["a", "The", " ", "  ", "\n", "é", "'s", "12", ".", " ", "<|endoftext|>"]) for _ in range(60)) for i in range(300)}
    docs |= {400: None, 401: "", 402: " ", 403: prose(1, 3000), 404: "x" * 30_000}
    pieces = pack_documents(table(spark, docs)).collect()
    found: dict = {i: {} for i in docs}
    sequences: dict = {}
    for p in pieces:
        found[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in docs.items():
        ids = [x for _, part in sorted(found[i].items()) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_rates_meet_the_targets(spark):
    picked = np.random.default_rng(3)
    p = picked.dirichlet([3, 1, 0.5], 400)
    rows = [(i, int(picked.integers(1, 900)), *map(float, p[i])) for i in range(400)]
    table_ = spark.createDataFrame(rows, "doc_id long, tokens long, p_a double, p_b double, p_c double")
    targets = {"a": 0.7, "b": 0.2, "c": 0.1}
    used = fit_rates(table_, targets, "a").select(*[F.sum(F.col("tokens") * F.col("rate") * F.col(f"p_{d}")) for d in targets]).first()
    assert [x / sum(used) for x in used] == pytest.approx(list(targets.values()), abs=0.002)
    assert fit_rates(table_, targets, "a").where("rate < 0").count() == 0


def test_copies_thin_a_domain_to_its_rate(spark):
    rows = spark.range(50_000).select((10 + F.col("id") % 7).alias("tokens"), copies(F.lit(0.02), F.col("id")).alias("copies"))
    used, total = rows.agg(F.sum(F.col("tokens") * F.col("copies")), F.sum("tokens")).first()
    assert used / total == pytest.approx(0.02, rel=0.15)
    sure = spark.range(100).select(*[copies(F.lit(x), F.col("id")).alias(f"c{i}") for i, x in enumerate((0.0, 0.97, 2.04))])
    assert {tuple(r) for r in sure.collect()} == {(0, 1, 2)}


def test_mixing_counts_words_on_lines_of_their_own(spark):
    docs = {1: "a b c d", 2: "a\nb\tc\r\nd", 3: " a  b\n\nc d ", 4: "", 5: None}
    known = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.doc_id: r.tokens for r in document_rates(table(spark, docs), known).collect()} == {1: 4, 2: 4, 3: 4, 4: 0, 5: 0}


def test_mixing_odd_rows(spark):
    # Made-up labels and texts.
    docs = {i: prose(i % 40, 60) + (" gronk" if i % 4 == 0 else "") for i in range(80)} | {90: None, 91: ""}
    known = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(40)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in document_rates(table(spark, docs), known, max_rate=1.0).collect()}
    assert len(rows) == len(docs) and all(0 <= r.rate <= 1 for r in rows.values())
    assert all(rows[i].copies == 1 for i in range(80) if i % 4)
    assert sum(rows[i].copies for i in range(0, 80, 4)) < 20
    assert document_rates(table(spark, {}), known).count() == 0


def test_stages_hand_on_documents(spark, tmp_path):
    docs = {i: prose(i, 70) for i in range(30)} | {40: prose(3, 70), 41: prose(4, 70) + " more", 42: "short", 43: None}
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    left = table(spark, docs)
    for name, stage in corpus_pipeline.STAGES:
        columns, empty = left.columns, stage(spark, table(spark, {}), str(tmp_path))
        assert empty.count() == 0
        left = stage(spark, left, str(tmp_path))
        if name != "packing":
            assert left.columns == columns
            left.write.parquet(str(tmp_path / name))
            left = spark.read.parquet(str(tmp_path / name))
    assert {r.doc_id for r in left.collect()} == {*range(30)} - {3} | {40}


def test_stages_keep_texts_apart_whose_ids_are_null_or_repeated(spark, tmp_path):
    spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    good = [(i, prose(i, 70)) for i in range(6)] + [(None, prose(10 + i, 70)) for i in range(6)] + [(5, prose(20, 70))]
    left = table(spark, [*good, (5, "short"), (None, "short"), (None, prose(10, 70))])
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        left = stage(spark, left, str(tmp_path))
        left.write.parquet(str(tmp_path / str(number)))
        left = spark.read.parquet(str(tmp_path / str(number)))
        expected = good if number else [*good, (None, prose(10, 70))]
        assert sorted((r.text, r.doc_id or -1) for r in left.collect()) == sorted((text, i or -1) for i, text in expected)
