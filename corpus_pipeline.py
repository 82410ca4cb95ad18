"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables, and returns the input for the next stage. All columns are preserved, except that ``shard``
and ``slot`` are overwritten. Text is never truncated, null text is treated as empty, and empty input produces empty
output.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from patronscope.llm.decontamination import drop_contaminated
from patronscope.llm.mixing import fit_mix
from patronscope.llm.near_duplicates import drop_near_duplicates
from patronscope.llm.queries import (
    MIN_SCORE,
    MIX_CONFIG,
    NUM_SHARDS,
    train_quality_model,
    read_table,
)
from patronscope.llm.sharding import assign_shards, write_shards
from patronscope.runtime import build_session, resolve_output_folder
from patronscope.sources.files import exists, read_marker, write_marker


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and drop documents that score below the threshold.

    The score depends only on the text, so duplicate rows are kept or dropped together. A score of exactly 0.5 passes,
    so all documents are kept when there are no training labels.
    """
    return docs.filter(train_quality_model(docs, sf_dir).score() >= MIN_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates.

    Duplicate rows are reduced to one. Documents with no words or a null id are not grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps benchmark passages.

    Overlap depends only on the text, so duplicate rows are kept or dropped together. Documents with no words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each source reaches its target share of the word count.

    Null is treated as its own source. Duplicate rows get the same number of copies, and documents with no words
    are dropped.
    """
    return fit_mix(docs, **MIX_CONFIG).apply(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``. Identical texts are kept together, ordered by id with nulls first."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result as the input of the next stage.

    Rerunning with the same ``output`` resumes after the last completed stage.
    """
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        marker_path = f"{output_dir}/{stage_name}.done"
        if not exists(spark, marker_path):
            table_name = f"{stage_name}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{table_name}")
            write_marker(spark, marker_path, table_name)
        docs = spark.read.parquet(f"{output_dir}/{read_marker(spark, marker_path)}")
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline and write one folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="the folder for the stages' results and the shards"
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    write_shards(run(spark, options.tables, options.output), f"{options.output}/shards")


if __name__ == "__main__":
    main()
