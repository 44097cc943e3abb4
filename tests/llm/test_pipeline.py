"""The stages of the corpus pipeline on odd rows, one after the other."""

import tempfile
from collections import Counter

from odd_documents import SCHEMA, words

import corpus_pipeline


def test_every_stage_takes_odd_rows_and_acts(spark, docs, none):
    folder = tempfile.mkdtemp(prefix="pipeline-")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "int(null) quality", "int(text like 'idiot%') toxic").write.parquet(f"{folder}/labels.parquet")
    kept, left = docs, []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, kept, folder)
        if name != "pack":
            assert result.columns == docs.columns
        result.write.parquet(f"{folder}/{name}")
        kept = spark.read.parquet(f"{folder}/{name}")
        left.append({r.doc_id for r in kept.select("doc_id").collect()})
    assert 13 not in left[0] and {0, 4, 5} <= left[0]
    assert left[0] - left[1] == {1, 2, 3}
    assert left[2] == left[1] and left[3] < left[2] and left[4] == left[3]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_near_copies_that_share_four_fifths_are_dropped(spark):
    text = words(1, 120).split()
    edited = text[:109] + words(2, 11).split()  # shares 105 of 127 shingles
    table = spark.createDataFrame([(i, " ".join(t), "en", "a", 1, None) for i, t in enumerate([text, edited, words(3, 120).split()])], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, table, "").collect()} == {0, 2}


def test_every_row_gets_its_own_turns_in_the_mix(spark):
    texts = [*(words(i, 20) for i in range(12)), "", words(3, 20)]
    table = spark.createDataFrame([(7 if i % 3 == 0 else None, t, "en", "a", 1, None) for i, t in enumerate(texts)], SCHEMA)
    taken = Counter(r.text for r in corpus_pipeline.mix_sources(spark, table, "").collect())
    assert set(taken) == set(texts) - {""} and sum(taken.values()) == 20  # half as many words again as there are
    assert all(texts.count(t) <= n <= 2 * texts.count(t) for t, n in taken.items())


def test_copies_with_equal_or_missing_ids_are_dropped(spark):
    a, b, c = (words(i, 120) for i in range(3))
    texts = [(5, a), (5, a), (5, a + " end"), (None, b), (None, b), (None, b + " end"), (None, c), (9, c), (None, ""), (None, "")]
    table = spark.createDataFrame([(i, t, "en", "a", 1, None) for i, t in texts], SCHEMA)
    kept = Counter((r.doc_id, r.text.removesuffix(" end")) for r in corpus_pipeline.drop_near_copies(spark, table, "").collect())
    assert kept == {(5, a): 1, (None, b): 1, (9, c): 1, (None, ""): 2}


def test_every_stage_takes_columns_of_any_name(spark):
    names = ["n_words", "n_shingles", "_row", "_copy", "_turn", "toxicity", "_toxicity", "_doc", "_turns", "others", "a.b"]
    rows = [(i, words(i, 80) if i % 2 else words(1, 80), "en", "a", 1, *[f"{n}{i}" for n in names]) for i in range(12)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *names])
    folder = tempfile.mkdtemp(prefix="pipeline-")
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, table, folder)
        assert out.columns == table.columns, name
        found = out.collect()
        assert found and all(r[n] == f"{n}{r.doc_id}" for r in found for n in names), name
    assert corpus_pipeline.pack(spark, table, folder).count() >= 12


def test_sequences_follow_the_training_order(spark):
    folder = tempfile.mkdtemp(prefix="pipeline-")
    lengths = [20, 900, 60, 2000, 30, 400]  # readers would take the largest file first
    rows = [(1000 * part + i, words(7 * part + i, n), "en", "a", 1, None) for part, n in enumerate(lengths) for i in range(20)]
    table = spark.createDataFrame(rows, SCHEMA).repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id")
    table.write.parquet(f"{folder}/docs")
    placed = corpus_pipeline.in_written_order(spark.read.parquet(f"{folder}/docs"))
    assert [r.doc_id for r in placed.collect()] == sorted(r[0] for r in rows)
    tasks = {}
    for r in corpus_pipeline.pack(spark, spark.read.parquet(f"{folder}/docs"), folder).collect():
        low, high = tasks.get(r.sequence_id >> 33, (r.doc_id, r.doc_id))
        tasks[r.sequence_id >> 33] = min(low, r.doc_id), max(high, r.doc_id)
    spans = [tasks[t] for t in sorted(tasks)]
    assert all(before[1] < after[0] for before, after in zip(spans, spans[1:], strict=False))
