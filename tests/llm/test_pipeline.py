"""Each stage's decisions on a small table of documents."""

from __future__ import annotations

import random
import re

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    current = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, tables).cache()
        assert current.columns == docs.columns
        ids = [r.doc_id for r in current.select("doc_id").collect()]
        assert len(set(ids)) == len(ids) and set(ids) < kept, name
        gone = kept - set(ids)
        if name == "toxicity":
            assert sum(labels[i].toxic for i in gone if i in labels) >= 0.9 * sum(i in labels for i in gone)
        if name == "quality classifier":
            assert sum(1 - labels[i].quality for i in gone if i in labels) >= 0.8 * sum(i in labels for i in gone)
        kept = set(ids)
    assert len(kept) > 500
    words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in current.collect()}
    mixed = corpus_pipeline.mix_sources(spark, current, tables).collect()
    taken = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in mixed)
    assert abs(taken - sum(words.values())) <= 30 and {r.doc_id for r in mixed} <= kept


def test_odd_rows_pass_through_all_stages(spark, workdir):
    """Made-up documents with nulls, empty and very long texts, repeated rows and clashing columns."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4)))
    texts = [" ".join(word() for _ in range(rng.randrange(20, 90))) for _ in range(300)]
    toxic, bad = set(range(0, 300, 5)), set(range(1, 300, 5))
    texts = [f"{t} grumf" if i in toxic else t.upper().replace(" ", "!! ") if i in bad else t for i, t in enumerate(texts)]
    item = texts[7]
    docs = [(i, t, rng.choice(["xx", "yy", None]), rng.choice(["a", "b", None]), None, "clash", i) for i, t in enumerate(texts)]
    odd = [None, "", " \n", "w", " ".join(word() for _ in range(60_000)), texts[2] + " copy", f"Start {item} end"]
    docs += [(1000 + i, t, None, None, None, None, None) for i, t in enumerate(odd)] + [docs[2], docs[3], (None, texts[4], "xx", "a", None, None, None)]
    labels = [(i, int(i not in bad), int(i in toxic)) for i in range(300)] + [(None, 1, 0), (2, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string, draws int"
    spark.createDataFrame(docs, schema).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")

    table = spark.read.parquet(f"{workdir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, workdir)
        assert table.columns == [c.split()[0] for c in schema.split(", ")]
    kept = [r.doc_id for r in table.collect()]
    good = set(range(300)) - toxic - bad - {7}
    assert len(good - set(kept)) < 0.05 * len(good) and len(set(kept) & (toxic | bad)) < 5
    assert 7 not in kept and 1006 not in kept and len(kept) == len(set(kept))

    mixed = corpus_pipeline.STAGES[-1][1](spark, table, workdir).collect()
    assert {r.doc_id for r in mixed} <= set(kept) and all(r.text.split() for r in mixed)
    empty = table.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, workdir).collect() == []
