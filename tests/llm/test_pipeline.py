"""End-to-end tests for the corpus pipeline, using synthetic documents and benchmark items."""

import random
from collections import Counter

import corpus_pipeline
from patronscope.llm.mixing import fit_mix
from patronscope.llm.queries import MIX_CONFIG
from patronscope.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_file_mtimes, rows, stopping_at


def write_inputs(data_dir, corpus, labels, items):
    spark = corpus.sparkSession
    corpus.write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_small_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_resumes_after_failure(spark, tmp_path):
    rng = random.Random(0)
    clean_docs = [
        (i, generate_text(rng, rng.randint(80, 200)), "en", "abc"[i % 3])
        for i in range(120)
    ]
    low_quality_docs = [
        (i, generate_text(rng, 100).replace(" ", "$$$ "), "en", "a")
        for i in range(200, 260)
    ]
    copies = [
        (300, clean_docs[0][1], "en", "b"),
        (301, f"{clean_docs[1][1]} and more", "en", "b"),
        clean_docs[2],
    ]
    edge_case_docs = [
        (400 + i, text, None, "a") for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, generate_text(rng, 90), None, None)]
    corpus = with_conflicting_columns(
        make_documents_df(
            spark, clean_docs + low_quality_docs + copies + edge_case_docs
        )
    )
    labels = [(row[0], 1) for row in clean_docs[:80]] + [
        (row[0], 0) for row in low_quality_docs[:40]
    ]
    data_dir = write_inputs(tmp_path, corpus, labels, [(1, clean_docs[5][1][:200])])
    output_dir = tmp_path / "out"

    with stopping_at(corpus_pipeline, "fit_mix"):
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    checkpoint_mtimes = get_file_mtimes(output_dir)
    sharded_df = corpus_pipeline.run(spark, data_dir, str(output_dir))
    assert checkpoint_mtimes.items() <= get_file_mtimes(output_dir).items()

    stage_dfs = [
        spark.read.parquet(str(next(output_dir.glob(f"{name}-*"))))
        for name, _ in corpus_pipeline.STAGES
    ]
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        sorted(row.doc_id for row in df.filter("doc_id < 400").collect())
        for df in stage_dfs[:4]
    )
    assert all(df.columns == corpus.columns for df in stage_dfs)
    assert filtered_ids == sorted(row[0] for row in clean_docs + copies)
    assert deduplicated_ids == list(range(120))
    assert decontaminated_ids == [i for i in range(120) if i != 5]
    copies = dict(
        fit_mix(stage_dfs[2], **MIX_CONFIG)
        .plan()
        .filter("doc_id < 400")
        .select("doc_id", "copies")
        .collect()
    )
    assert Counter(mixed_ids) == Counter(copies) and len(set(copies.values())) > 1
    assert_same_rows(
        sharded_df.drop("shard", "slot"), stage_dfs[3].drop("shard", "slot")
    )
    assert rows(sharded_df.select("shard").distinct()) == [
        (shard,) for shard in range(8)
    ]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert (
        rows(
            corpus_pipeline.run(
                spark, write_inputs(tmp_path, make_documents_df(spark, []), [], [])
            )
        )
        == []
    )


def test_cli_writes_sample_corpus_as_shards(spark, sample_dir, tmp_path):
    corpus_pipeline.main([sample_dir, str(tmp_path)])
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        f"shard={i}" for i in range(8)
    ]
