import os
import random

import numpy as np
from pyspark.sql import functions as F

from subflow.llm import jobs, language

# Made-up words of two kinds of text in one language and of two others.
WORDS = {
    ("aa", 0): ["the", "this", "with", "other", "there"], ("aa", 1): ["ough", "light", "night", "rough"],
    ("bb", 0): ["que", "los", "para", "ción", "esta"], ("cc", 0): ["你好", "世界", "文字"],
}


def made_text(rng: random.Random, kind: tuple[str, int]) -> str:
    return " ".join(rng.choices(WORDS[kind], k=rng.randint(3, 60))) + rng.choice([".", " 12!", ""])


def test_cosines_equal_a_plain_recomputation():
    rng = random.Random(2)
    model = language.fit([(kind[0], made_text(rng, kind)) for _ in range(30) for kind in WORDS], centroids=3)
    for kind in WORDS:
        text = made_text(rng, kind)
        whole = np.zeros(language.BUCKETS)
        for bucket, n in zip(*language.letter_counts(text), strict=True):
            whole[bucket] = (1 + np.log(n)) * model.weights[bucket]
        cosines = {}
        for lang, centre in zip(model.languages, model.centroids.T, strict=True):
            cosines[lang] = max(cosines.get(lang, 0), float(whole @ centre / np.linalg.norm(whole) / np.linalg.norm(centre)))
        lang, score, _ = model.nearest(text)
        assert lang == max(cosines, key=cosines.get) == kind[0] and abs(score - cosines[lang]) < 1e-4


def test_sequences_counted_are_those_of_words():
    buckets, counts = language.letter_counts("Ab, 7 AB")
    # " ab ab ": 7 single characters, 6 pairs and 5 triples, of which 3, 3 and 3 differ.
    assert counts.sum() == 18 and len(buckets) == 9
    assert language.letter_counts("12 ½ _ !") is None


def test_odd_rows_and_texts_unlike_all(spark):
    rng = random.Random(3)
    learned = [(i, made_text(rng, kind), kind[0]) for i, kind in enumerate(list(WORDS)[:3] * 40)]
    learned += [(900, None, "aa"), (901, "12", "zz"), (902, "the this", None), (903, "", "aa")]
    model = language.train(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    assert set(model.languages) == {"aa", "bb"}
    rows = [(None, "this other", 1), (2, None, 1), (3, "", 1), (4, "7 ?", 1), (5, "你好 世界", 1), (6, "para los " * 50_000, 1)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang int")
    found = language.identify_languages(docs, model).collect()
    assert len(found) == 7
    by_id = {r.doc_id: r for r in found}
    assert by_id[None].lang == "aa" and by_id[6].lang == "bb"
    assert all(by_id[i][1:] == ("und", 0.0, True) for i in (2, 3, 4))
    assert by_id[5].rejected and by_id[5].lang in ("aa", "bb")


def test_no_training_texts_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = language.train(docs)
    assert language.identify_languages(docs, model).collect() == [(1, "und", 0.0, True)]
    assert language.identify_languages(docs.limit(0), model).collect() == []


def test_training_sample_is_bounded_for_a_large_language(spark):
    docs = spark.range(5_000).selectExpr("id as doc_id", "concat('text ', id) as text", "if(id % 50 = 0, 'rare', 'common') as lang")
    sizes = language.labelled_texts(docs, F.lit(True), 60).groupBy("lang").count().collect()
    assert dict(sizes) == {"rare": 60, "common": 60}


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = jobs.document_languages(spark, folder).where("held_out").join(docs, "doc_id").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0]
    assert right > 0.98
