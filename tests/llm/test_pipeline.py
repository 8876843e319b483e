"""Test each stage of the corpus pipeline. The insult and the email address are synthetic."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hazecast.llm import queries
from hazecast.runtime import materialize
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)


@pytest.fixture(autouse=True)
def surrogate_key(spark):
    spark.conf.set(queries.SURROGATE_KEY_SETTING, "test key")
    yield
    spark.conf.unset(queries.SURROGATE_KEY_SETTING)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    texts = {
        doc_id: random_text(doc_id, 40) + " you zorkhead" * (doc_id % 4 == 0)
        for doc_id in range(200)
    }
    labels = pd.DataFrame({"doc_id": range(160), "toxic": [1, 0, 0, 0] * 40})
    labels.to_parquet(tmp_path / "labels.parquet")
    passage = random_text(900, 60)
    essay = random_text(901, 300)
    texts |= {300: f"first\n{passage}", 301: f"{passage}\nsecond", 302: passage}
    texts |= {310: essay, 311: replace_random_words(essay, 0, 2), 312: texts[1]}
    texts |= {
        320: "write to jo@example.com",
        330: None,
        331: "",
        332: random_text(902, 100_000),
    }
    docs = make_documents(spark, [*texts.items(), (2, texts[2]), (None, "no id")])
    docs = with_clashing_columns(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs = docs.withColumns(
        {"entities": F.lit(1), "removed_lines": F.lit(None).cast("int")}
    )

    changes, current = [], texts | {None: "no id"}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, str(tmp_path)), name)
        assert result.dtypes == docs.dtypes
        assert result.where("NOT n_chars <=> length(text)").isEmpty()
        output = dict(result.select("doc_id", "text").collect())
        changes.append(
            (
                current.keys() - output,
                {doc_id for doc_id in output if output[doc_id] != current[doc_id]},
            )
        )
        docs, current = result, output
    no_ids = set()
    assert changes == [
        (set(range(0, 200, 4)), no_ids),
        ({302}, {301}),
        ({311, 312}, no_ids),
        (no_ids, {320}),
    ]

    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path("byte_bpe_50k.json"))
    ids_by_doc = {doc_id: [] for doc_id in current}
    for piece in (
        corpus_pipeline.pack_sequences(spark, docs, "").orderBy("piece").collect()
    ):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == current | {330: ""}


def test_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    pd.DataFrame({"doc_id": [1], "toxic": [1]}).to_parquet(tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
