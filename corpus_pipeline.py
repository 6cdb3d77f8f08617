"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input schema.
Handling of nulls, empty text and duplicate rows is defined by each stage's operator. Every stage
accepts an empty DataFrame.

Run ``spark-submit corpus_pipeline.py TABLES TARGET`` to write each stage's output under TARGET.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarn.llm import byte_pairs
from tarn.llm.mixing import Mixer
from tarn.llm.near_duplicates import drop_near_duplicates
from tarn.llm.quality import QualityModel
from tarn.llm.queries import (
    SEVERITY_ESCALATIONS,
    read_documents,
    plan_round_robin_quotas,
)
from tarn.llm.toxicity import SeverityModel
from tarn.session import start_session
from tarn.sources import files
from tarn.sources.scratch import shuffle_cleanup, stage_with_shuffle_cleanup
from tarn.sources.sinks import write_table
from tarn.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a severity above harmless. Null and empty texts are kept."""
    labels = read_table(spark, sf_dir, "labels")
    return SeverityModel.fit(
        docs, labels, escalations=SEVERITY_ESCALATIONS
    ).keep_harmless(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5, including all with null text or no words."""
    return QualityModel.fit(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears 0 to 3 times."""
    mixer = Mixer()
    return mixer.mix(docs, plan_round_robin_quotas(mixer.measure(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as token ``ids`` and flag whether it round-trips. Null is treated as empty."""
    return byte_pairs.round_trip(docs, byte_pairs.Vocabulary.load()).selectExpr(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "ids",
        "decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_dedup", drop_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result for the next stage."""
    docs = read_documents(spark, sf_dir)
    for name, apply_stage in STAGES:
        docs = stage_with_shuffle_cleanup(apply_stage(spark, docs, sf_dir), name)
    return docs


def build(spark: SparkSession, sf_dir: str, target: str) -> dict[str, DataFrame]:
    """Like :func:`run`, but write each stage's output permanently to ``target/<stage name>``.

    An interrupted build resumes at the first incomplete stage and reruns all later stages. Input
    changes are not detected, so use a separate ``target`` for each corpus version.
    """
    docs = read_documents(spark, sf_dir)
    stage_outputs = {}
    is_finished = True
    for name, apply_stage in STAGES:
        path = f"{target}/{name}"
        is_finished = is_finished and files.exists(spark, f"{path}/_SUCCESS")
        if not is_finished:
            result_df = apply_stage(spark, docs, sf_dir)
            with shuffle_cleanup(spark):
                write_table(result_df, path)
        docs = stage_outputs[name] = spark.read.parquet(path)
    return stage_outputs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume a corpus build and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds the tables documents and labels"
    )
    parser.add_argument("target", help="the folder that gets a table for each stage")
    args = parser.parse_args(argv)
    spark = start_session("corpus-pipeline")
    for name, df in build(spark, args.tables, args.target).items():
        print(f"{name}\t{df.count()}")


if __name__ == "__main__":
    main()
