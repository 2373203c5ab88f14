"""What the corpus pipeline's filtering stages keep: rows, and every input column."""

import numpy as np

import corpus_pipeline


def test_filtering_stages_keep_clean_rows_and_all_columns(spark, tmp_path):
    """The texts and their toxic words are made up."""
    random = np.random.default_rng(6)
    words, bad = [f"word{chr(97 + k)}" for k in range(26)], ["vilea", "vileb", "nasty", "awfulo"]
    texts = {}
    for i in range(300):
        text = list(random.choice(words, 60))
        if i % 4 == 0:
            text[3:3] = random.choice(bad, 2)
        texts[i] = " ".join(text)
    labels = [(i, int(i % 4 == 0)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    # Exact copies of 1, and a near copy of 2 that differs in its last word.
    texts |= {500: texts[1], 501: texts[1], 502: texts[2].rsplit(" ", 1)[0] + " other", 503: None}
    rows = [(i, text, f"own {i}", i) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity_score string, row long")

    stages = dict(corpus_pipeline.STAGES)
    kept = {}
    for name in ("toxicity", "exact_dedup", "near_dedup"):
        stages[name](spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == ["doc_id", "text", "toxicity_score", "row"]
        found = docs.collect()
        assert all((r.text, r.toxicity_score, r.row) == (texts[r.doc_id], f"own {r.doc_id}", r.doc_id) for r in found)
        kept[name] = sorted(r.doc_id for r in found)
    clean = {i for i in texts if i >= 500 or i % 4}
    assert kept["toxicity"] == sorted(clean)
    assert kept["exact_dedup"] == sorted(clean - {1, 500})
    assert kept["near_dedup"] == sorted(clean - {1, 500, 502})
