"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet`` and ``labels.parquet``. All stages except the last preserve the input columns.
Null text is treated as empty, and empty input produces empty output.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from hemline.llm import packing, secrets, simhash
from hemline.llm.quality_rules import RuleCascade
from hemline.llm.queries import PACKING_VOCABULARY, TOXICITY_HOLDOUT, read_corpus_table
from hemline.llm.toxicity import fit_toxicity
from hemline.llm.vocabularies import vocabulary_path
from hemline.session import build_session
from hemline.sources.storage import (
    exists,
    publish_text,
    read_text,
    validate_output_path,
    scratch_path,
    scratch_scope,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those predicted toxic."""
    labels = TOXICITY_HOLDOUT.training_labels(
        read_corpus_table(spark, sf_dir, "labels"), "toxic"
    )
    return fit_toxicity(docs, labels).model.keep(docs)


def drop_ill_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return RuleCascade.tuned_for(docs).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Identical rows are also deduplicated."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for modified documents. No rows are dropped."""
    return secrets.SecretLedger(spark, scratch_path(spark, "ledger")).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids, a CRC32 of the ids, and sequence position."""
    chunks = packing.tokenize_and_chunk(docs, vocabulary_path(PACKING_VOCABULARY))
    return packing.pack_chunks(chunks).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_ill_formed),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Run any missing or stale stages under ``output`` and return output paths by stage name.

    Each attempt writes to a new directory, so nothing is overwritten. A successful attempt writes
    a commit marker keyed by its input file paths. An interrupted run therefore resumes after the
    last completed stage. If a stage's input file list changes, it and all downstream stages rerun.
    """
    validate_output_path(spark, output, sf_dir)
    docs = read_corpus_table(spark, sf_dir)
    stage_paths = {}
    for name, stage in STAGES:
        input_hash = hashlib.sha256(
            "\n".join(sorted(docs.inputFiles())).encode()
        ).hexdigest()
        marker_path = f"{output}/{name}/_made-from-{input_hash}"
        if not exists(spark, marker_path):
            attempt_id = uuid.uuid4().hex
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    f"{output}/{name}/{attempt_id}"
                )
            publish_text(spark, marker_path, attempt_id)
        stage_paths[name] = f"{output}/{name}/{read_text(spark, marker_path)}"
        docs = spark.read.parquet(stage_paths[name])
    return stage_paths


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``sf_dir``. Each stage reads the previous stage's Parquet output.

    If ``output`` is set, stage outputs are retained there so an interrupted run can resume.
    """
    *_, final_path = run_stages(
        spark, sf_dir, output or scratch_path(spark, "corpus")
    ).values()
    return spark.read.parquet(final_path)


def main() -> None:
    """Run the pipeline and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder for the table of each stage")
    args, spark = parser.parse_args(), build_session()
    for name, path in run_stages(spark, args.data, args.output).items():
        print(f"{name}: {spark.read.parquet(path).count()} rows in {path}")


if __name__ == "__main__":
    main()
