"""The stages one after another over made-up documents."""

from __future__ import annotations

import random
import uuid

import corpus_pipeline


def test_stages_take_out_what_they_should(spark, tmp_path):
    draw = random.Random(11)
    vocabulary = [a + b for a in "bdfgklmnprst" for b in ("a", "en", "ion", "ost", "uri")]

    def prose(n: int) -> str:
        return " ".join(draw.choices(vocabulary, k=n)) + "."

    item = prose(40)
    texts = {i: prose(120) for i in range(60)} | {i: "### $$$ " + " ".join(w + "###" for w in prose(60).split()) for i in range(60, 90)}
    texts |= {90: texts[3], 91: texts[4] + " more", 92: prose(30) + " " + item, 93: prose(50) + " Write to ana.lopez@mail.test today."}
    texts |= {94: None, 95: "", 96: prose(60_000)}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    folder = str(tmp_path / uuid.uuid4().hex)
    spark.createDataFrame([*rows, rows[7]], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(90)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name == "personal data":
            assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", ")
            assert "ana.lopez" not in docs.where("doc_id = 93").first().text
    kept = set(range(60)) | {90, 91, 92, 93, 96}
    assert left == [kept, kept - {90, 91}, kept - {90, 91, 92}, kept - {90, 91, 92}, kept - {90, 91, 92}]


def test_no_documents(spark, tmp_path):
    for name, schema in (
        ("documents", "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", "doc_id long, quality int"),
        ("benchmark", "item_id string, text string"),
    ):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
