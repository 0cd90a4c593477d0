"""The corpus pipeline over a folder of made-up documents."""

import random

import corpus_pipeline

WORDS = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rng = random.Random(8)

    def text(n=80):
        return " ".join(rng.choices(WORDS, k=n)) + "."

    passage = text(15)
    texts = {i: text() for i in range(60)}
    texts |= {100 + i: f"{text(40)} vile hateful {text(20)}" for i in range(40)}
    texts |= {200: texts[7], 201: texts[7], 202: f"{text()} {passage} {text()}", 203: None, 204: ""}
    docs = [(i, t, f"src{i % 2}", "x") for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, source string, extra string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(100 <= i < 140)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in found}
    # Toxic documents, copies and contaminated ones are gone; the mix takes some documents twice.
    assert ids <= set(range(60)) | {203, 204} and len(ids) > 50
    assert len(found) > len(ids)
    ends = sorted((r.start, r.start + r.n_tokens) for r in found)
    assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:], strict=False))
