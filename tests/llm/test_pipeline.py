"""The whole pipeline over a small corpus and over odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_keeps_the_columns(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, sf0001)
        assert kept.columns == documents.columns, name
        documents = kept.checkpoint()
    assert 0 < documents.count() == documents.select("doc_id").distinct().count()


def test_one_of_each_group_stays(spark, sf0001, odd_documents):
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.near_copies(spark, odd_documents, sf0001).collect()]
    ids = [i for i, _ in kept]
    assert 53 in ids and not {54, 55, 62} & set(ids)
    assert ids.count(61) == 2 and {None, 50, 51, 52} <= set(ids)


def test_near_copies_with_a_few_changed_words_go(spark, sf0001):
    words = [f"w{i}" for i in range(96)]
    near, far = list(words), list(words)
    near[20] = near[60] = "new"
    far[20] = far[50] = far[80] = "new"
    texts = [" ".join(words), " ".join(near), " ".join(far)]
    for other, stay in ((1, [0]), (2, [0, 2])):
        documents = spark.createDataFrame([(i, texts[i]) for i in (0, other)], "doc_id long, text string")
        assert sorted(r["doc_id"] for r in corpus_pipeline.near_copies(spark, documents, sf0001).collect()) == stay


def test_columns_come_back_as_they_were(spark, sf0001, odd_documents, no_documents):
    """Columns named like those that the operators add keep their values."""
    names = ["rule", "base_failed", "kept", "n_lines", "n_removed", "_score", "_hash", "_again", "_removed", "group"]
    mark = {name: F.concat(F.lit(name), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for name in names}
    clashing, none = odd_documents.withColumns(mark), no_documents.withColumns(mark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, clashing, sf0001).collect()
        assert rows and rows[0].__fields__ == clashing.columns, name
        for row in rows:
            assert all(row[column] == f"{column}{'none' if row['doc_id'] is None else row['doc_id']}" for column in names), name
            assert row["score"] == row["counts"] == "old", name
        assert stage(spark, none, sf0001).count() == 0, name
    packed = corpus_pipeline.packed(spark, clashing, sf0001)
    assert packed.select("doc_id").distinct().count() == clashing.select("doc_id").distinct().count()
    assert corpus_pipeline.packed(spark, none, sf0001).count() == 0


def test_near_copies_move_only_repeated_texts(spark, capsys):
    text = "one two three four five six seven eight"
    rows = [(1, text), (1, text), (2, text), (3, "something else"), (None, "no id"), (None, "no id"), (4, ""), (4, ""), (5, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_copies(spark, documents, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, text), (3, "something else"), (None, "no id"), (4, ""), (4, ""), (5, None)], key=str)
    capsys.readouterr()
    corpus_pipeline.near_copies(spark, documents, "").explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
