"""End-to-end tests for the corpus pipeline. The insults and email address are synthetic."""

from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_single_row, rows, values


def test_each_stage_affects_only_its_target_documents(spark, folder):
    languages = ["aa", "bb"] * 60
    texts = [generate_text(n, 60, language) for n, language in enumerate(languages)]
    toxic_ids = set(range(90, 120))
    texts = [
        f"{text} you stupid idiot" if n in toxic_ids else text
        for n, text in enumerate(texts)
    ]
    texts += [
        None,
        "12 34",
        "漢字 かな",
        texts[0],
        replace_random_words(texts[1], 0.05),
    ]
    texts += [f"{generate_text(500)} k@post.invalid"]
    input_df = make_documents(spark, texts, lang=languages + [None] * 6)
    input_df = input_df.withColumn("n_chars", length("text"))
    docs = folder.write("documents", with_conflicting_columns(input_df))
    folder.write(
        "labels", spark.range(120).selectExpr("id AS doc_id", "int(id >= 90) AS toxic")
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    expected_removals = [toxic_ids, {120, 121, 122}, {123, 124}, set()]
    for (name, stage), removed_ids in zip(filters, expected_removals, strict=True):
        output_df = folder.write(name, stage(spark, docs, folder.path))
        assert output_df.dtypes == docs.dtypes
        assert values(output_df, "doc_id") == sorted(
            set(values(docs, "doc_id")) - removed_ids
        )
        docs = output_df

    assert rows(docs, "doc_id", "text")[:90] == list(enumerate(texts[:90]))
    masked = collect_single_row(docs.where("doc_id = 125"))
    assert (masked.text, masked.n_chars) == (
        f"{generate_text(500)} [EMAIL]",
        len(generate_text(500)) + 8,
    )
    assert values(pack(spark, docs, folder.path), "doc_id") == values(docs, "doc_id")


def test_empty_corpus_returns_no_rows(spark, folder):
    folder.write("documents", make_documents(spark, [], lang=[]))
    folder.write("labels", spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert rows(corpus_pipeline.run(spark, folder.path)) == []
