"""All stages of the corpus pipeline, on made-up documents with odd rows and clashing column names."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

CLASHING = "score double, n_dropped long, kept_text string, _id long, _hash long, _row long, _drops string, others string, n_lines long"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"


def write_tables(spark, folder, docs, labels):
    rows = [(i, t, None, s, len(t) if t else None, 0.9, 5, "kept", 1, 2, 3, "d", "o", 4) for i, t, s in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def documents():
    """Made-up words; every fifth document holds invented rude ones."""
    r = random.Random(8)
    text = lambda i: " ".join("grumf" if i % 5 == 0 and k % 7 == 3 else r.choice("abcdefghijklm") * r.randint(1, 5) for k in range(60))
    footer = "\nthis long line stands at the end of a good many documents"
    docs = [(i, text(i) + footer * (i % 3 == 0), "ab"[i % 2]) for i in range(150)]
    return [*docs, (150, docs[1][1] + " more", "a"), (151, None, None), (152, "", "b")]


def stages(spark, folder):
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        out[name] = docs
    return out


def test_each_stage_takes_effect(spark, tmp_path, documents):
    folder = write_tables(spark, tmp_path, documents, [(i, 1, int(i % 5 == 0)) for i in range(0, 150)])
    out = stages(spark, folder)
    assert all(df.schema.simpleString() == spark.read.parquet(f"{folder}/documents.parquet").schema.simpleString() for name, df in out.items() if name != "pack_sequences")
    clean = {r.doc_id: r for r in out["reject_toxic"].collect()}
    assert set(clean) == {i for i, *_ in documents if i % 5 or i > 149} | {150}
    assert all((r.score, r.n_lines, r.others) == (0.9, 4, "o") for r in clean.values())
    thinned = out["drop_shared_lines"].collect()
    assert sum("stands at the end" in (r.text or "") for r in thinned) == 1 and all(r.n_chars == (len(r.text) if r.text else r.n_chars) for r in thinned)
    kept = {r.doc_id for r in out["keep_one_of_near_copies"].collect()}
    assert kept == set(clean) - {1, 151} or kept == set(clean) - {1, 152}
    tokenizer = Tokenizer.from_file(corpus_pipeline.os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    mixed = sum((tokenizer.encode(r.text, add_special_tokens=False).ids + [1] for r in out["mix_sources"].collect()), [])
    packed = np.concatenate([np.frombuffer(r.token_ids, "<u4") for r in out["pack_sequences"].collect()])
    assert sorted(packed.tolist()) == sorted(mixed)


@pytest.mark.parametrize("labels", [[], [(i, 1, 1) for i in range(50)]])
def test_all_documents_stay_where_labels_teach_nothing(spark, tmp_path, documents, labels):
    folder = write_tables(spark, tmp_path, documents, labels)
    assert corpus_pipeline.reject_toxic(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).count() == len(documents)


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect() == []
