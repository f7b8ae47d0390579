from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from hemline.llm.queries import PACKING_VOCABULARY
from hemline.llm.vocabularies import vocabulary_path
from hemline.sources.storage import materialise
from tests.frames import create_dataframe
from tests.llm import plain
from tests.llm.texts import create_documents_df, prose

# The toxic word and the password are synthetic test data.
CLEAN_TEXTS = {n: prose(n) for n in range(100, 200)}
TOXIC_TEXTS = {
    n: prose(n).replace(". ", " grubworm. ") + " grubworm" for n in range(200, 240)
}
TEXT_WITH_SECRET = prose(1) + " password=made-up-word"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    injected_texts = {
        50: TEXT_WITH_SECRET,
        300: CLEAN_TEXTS[100],
        301: CLEAN_TEXTS[101].replace(" ", "  "),
        302: "too short",
    }
    create_documents_df(
        spark, {**CLEAN_TEXTS, **TOXIC_TEXTS, **injected_texts}.items()
    ).write.parquet(f"{data_dir}/documents.parquet")
    label_rows = [(n, int(n in TOXIC_TEXTS)) for n in range(100, 230)]
    create_dataframe(spark, "doc_id bigint, toxic int", label_rows).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_resumes_after_failure_without_rerunning_completed_stages(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def simulate_failure(*args):
        raise OSError("power cut")

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, simulate_failure) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(OSError, match="power cut"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    chunks = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()

    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_VOCABULARY))
    expected_texts = {
        **CLEAN_TEXTS,
        50: TEXT_WITH_SECRET.replace("made-up-word", "[REDACTED]"),
    }
    assert {chunk.doc_id: chunk.ids for chunk in chunks} == {
        doc_id: plain.pack_token_ids(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        )
        for doc_id, text in expected_texts.items()
    }
    assert len(plain.get_sequence_lengths(chunks, 2048)) < len(chunks) / 2


def test_new_documents_rerun_all_stages_and_preserve_previous_outputs(
    spark, tmp_path, monkeypatch
):
    def passthrough_stage(spark, docs, sf_dir):
        return docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", passthrough_stage), ("second", passthrough_stage)],
    )
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    runs = []
    for doc_id in (1, 2):
        create_documents_df(spark, [(doc_id, "text")]).write.parquet(
            f"{data_dir}/documents.parquet", "append"
        )
        runs.append(corpus_pipeline.run_stages(spark, data_dir, output_dir))
    assert [
        spark.read.parquet(stage_paths["second"]).count() for stage_paths in runs
    ] == [1, 2]
    assert corpus_pipeline.run_stages(spark, data_dir, output_dir) == runs[1]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_returns_subset_of_input_rows(
    spark, odd_documents, corpus_dir, name, stage
):
    result_df = materialise(stage(spark, odd_documents, corpus_dir), name)
    assert result_df.dtypes == odd_documents.dtypes
    unredacted_rows = Counter(result_df.where("NOT doc_id <=> 10").collect())
    assert unredacted_rows and unredacted_rows <= Counter(odd_documents.collect())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, no_documents, corpus_dir, name, stage):
    assert materialise(
        stage(spark, materialise(no_documents), corpus_dir), name
    ).isEmpty()


def test_redaction_updates_character_count(spark, corpus_dir):
    documents_df = create_documents_df(
        spark, [(1, "token=made-up"), (2, None)]
    ).withColumn("n_chars", lit(99))
    redacted_df = corpus_pipeline.redact_secrets(spark, documents_df, corpus_dir)
    assert sorted(redacted_df.collect()) == [(1, "token=[REDACTED]", 16), (2, None, 99)]
