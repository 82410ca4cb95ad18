"""Predefined corpus queries over a directory of tables, plus configuration shared with the corpus pipeline."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronscope.llm.chat import format_conversations, parse_tagged, unescape
from patronscope.llm.classifier import QualityModel, train_classifier
from patronscope.llm.decontamination import find_contamination
from patronscope.llm.mixing import round_robin_weights, fit_mix
from patronscope.llm.near_duplicates import find_near_duplicate_groups
from patronscope.llm.quality_rules import evaluate_quality
from patronscope.llm.sharding import TEXT_HASH, TEXT_BYTES_AND_SEPARATOR, assign_shards
from patronscope.llm.token_files import read_token_files, write_token_files
from patronscope.llm.tokenizing import TokenizerFile
from patronscope.llm.warc import read_warc, resolve_revisits, write_warc
from patronscope.llm.words import rechunk_batches
from patronscope.operators.groups import with_group_values
from patronscope.runtime import resolve_output_folder
from patronscope.sources.tables import table_path

MIX_CONFIG = {"weigh": round_robin_weights([5, 2, 1]), "scale": 1.5, "max_copies": 2}
NUM_SHARDS = 8
MIN_SCORE = 0.5
TOKENIZER_FILENAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# Hold out a third of the documents from training to evaluate the classifier.
IS_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the ``labels`` table, excluding held-out documents."""
    labels_df = read_table(documents.sparkSession, data_dir, "labels").where(
        f"NOT {IS_HELD_OUT}"
    )
    return train_classifier(
        documents, labels_df.selectExpr("doc_id", "quality AS label")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with round-robin source weights of 5, 2 and 1 and a 1.5x corpus size."""
    return fit_mix(read_table(spark, data_dir, "documents"), **MIX_CONFIG).plan()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language's reference histograms, and filter result."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts.

    ``law`` records that shards are balanced by bytes. ``grown_shard`` is null because adding a shard would move
    every boundary.
    """
    metadata_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"{TEXT_BYTES_AND_SEPARATOR} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        f"{TEXT_HASH} AS digest",
    )
    return assign_shards(
        metadata_df, NUM_SHARDS, group="digest", size="size"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and return each document's score and predicted label."""
    documents = read_table(spark, data_dir, "documents")
    score_col = train_quality_model(documents, data_dir).score()
    scored_df = documents.select(
        "doc_id", expr(f"{IS_HELD_OUT} AS held_out"), score_col.alias("score")
    )
    return scored_df.selectExpr("*", f"int(score >= {MIN_SCORE}) AS predicted")


def token_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's token offset, count and checksum."""
    output_dir = resolve_output_folder(spark, output, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        TokenizerFile.read(TOKENIZER_FILENAME),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document overlap the benchmark, with the count and digest of the matched items."""
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_exprs = [
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    ]
    return overlap_df.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def page_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives and read back each page's record metadata, including any ``error``."""
    output_dir = resolve_output_folder(spark, output, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir, datetime.now(UTC))
    records_df = resolve_revisits(read_warc(spark, output_dir, keep_payload=False))
    return records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def chat_export(turns: DataFrame, output: str | None = None) -> DataFrame:
    """Write conversations using the tagged chat template and summarize the turns and training text in the output.

    The turn digest covers each turn's role and text, each followed by a newline. The loss digest covers the text
    selected by the loss mask.
    """
    spark = turns.sparkSession
    output_dir = resolve_output_folder(spark, output, "chats")
    format_conversations(turns).write.parquet(output_dir)
    summary_schema = StructType.fromDDL(
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, rewrites_history boolean"
    )
    arrow_schema = to_arrow_schema(summary_schema)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = chain.from_iterable(
            chunk.to_pylist() for chunk in rechunk_batches(batches, "formatted")
        )
        summaries = (
            _summarize_conversation(conv_id, group)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(summaries, 1024):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    # Only the few multipart conversations need to be repartitioned.
    parts_df = spark.read.parquet(output_dir).drop("turn_spans")
    multipart_ids_df = parts_df.where("part = 1").select("conv_id")
    single_part_df, multipart_df = (
        with_group_values(parts_df, multipart_ids_df, ["conv_id"], how)
        for how in ("left_anti", "inner")
    )
    sorted_df = multipart_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_part_df.mapInArrow(summarize, summary_schema).union(
        sorted_df.mapInArrow(summarize, summary_schema)
    )


def _summarize_conversation(conv_id: int, parts: Iterator[dict]) -> tuple:
    """Compute a conversation's counts and digests. Hashing is sequential, so the parts are streamed in order."""
    turn_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    rewrites_history = False
    for part in parts:
        turns = parse_tagged(part["formatted"])
        loss_text = "".join(
            unescape(part["formatted"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turn_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["formatted"])
        rewrites_history |= part["rewritten_at"] is not None
    return (
        conv_id,
        n_turns,
        turn_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
        rewrites_history,
    )
