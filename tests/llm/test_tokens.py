"""Tests for tokenization, token files and the token count ledger."""

import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from patronscope.llm import queries, token_counts, token_files, tokenizing
from patronscope.llm.token_counts import (
    TokenLedger,
    build_delete_deltas,
    inserted,
    build_update_deltas,
)
from patronscope.llm.token_files import read_token_files, write_token_files
from patronscope.llm.tokenizing import Encoder, TokenizerFile
from patronscope.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_file_mtimes, rows, stopping_at

FRAGMENTS = [
    *"  \n\n\t\r'.<7aé漢\x1c\x85\xa0  　\U0001f600",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TOKEN_COUNT_SCHEMA = "source string, lang string, tokenizer_version string, tokens bigint, text_bytes bigint"


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.read(queries.TOKENIZER_FILENAME)


@pytest.fixture(scope="module")
def plain_ids(tokenizer):
    reference_tokenizer = tokenizer.load()
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(
    scope="module", params=[queries.TOKENIZER_FILENAME, "word_bpe_49k.json"]
)
def encoder(request):
    return Encoder(TokenizerFile.read(request.param))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    )
)
@example(texts=["ends in two line feeds\n\n", "next"])
def test_cached_encoding_matches_full_text_encoding(encoder, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "MEMO_BYTES", 3000)
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_sample_token_files_contain_all_documents_in_order(
    spark, sample_dir, plain_ids, tmp_path
):
    corpus = sorted(queries.read_table(spark, sample_dir, "documents").collect())
    encoded = [np.array([*plain_ids(row.text), 2], "<u4") for row in corpus]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (row.doc_id, start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(corpus, offsets, encoded)
    ]
    assert (
        rows(queries.token_export(spark, sample_dir, f"{tmp_path}/tokens")) == expected
    )

    counts = Counter(np.concatenate(encoded).tolist())
    expected_vocabulary = sorted(
        counts.items(), key=lambda entry: (-entry[1], entry[0])
    )
    assert [
        row[1:] for row in rows(spark.read.parquet(f"{tmp_path}/tokens/vocabulary"))
    ] == expected_vocabulary
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("tokens/*.svb"))
        < 1.7 * counts.total()
    )


def test_edge_cases_round_trip_across_blocks_and_corruption_is_detected(
    spark, tokenizer, plain_ids, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 8)
    documents = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    output_dir = tmp_path / "with a blank"
    write_token_files(
        with_conflicting_columns(make_documents_df(spark, documents)),
        str(output_dir),
        tokenizer,
        end_id=70_000,
    )
    token_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in token_rows
    ] == [(doc_id, [*plain_ids(text), 70_000]) for doc_id, text in documents]
    assert [row.start for row in token_rows] == [
        *accumulate((row.n_tokens for row in token_rows[:-1]), initial=0)
    ]

    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, documents), str(output_dir), tokenizer, end_id=2
        )
    corrupted_path = max(output_dir.glob("*.svb"), key=lambda path: path.stat().st_size)
    corrupted_path.write_bytes(corrupted_path.read_bytes()[:-1] + b"\xfe")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(output_dir)).collect()


def test_null_id_rows_are_balanced_across_files_in_deterministic_order(
    spark, tokenizer, tmp_path, monkeypatch
):
    documents = [(None, f"text number {i}") for i in range(200)]
    results = []
    for tokens_per_task in (100, 300):
        monkeypatch.setattr(token_files, "TOKENS_PER_TASK", tokens_per_task)
        output_dir = f"{tmp_path}/{tokens_per_task}"
        write_token_files(
            make_documents_df(spark, documents), output_dir, tokenizer, end_id=2
        )
        file_totals_df = (
            spark.read.parquet(f"{output_dir}/index").groupBy("file").sum("tokens")
        )
        assert max(tokens for _, tokens in rows(file_totals_df)) < 1.5 * tokens_per_task
        results.append(rows(read_token_files(spark, output_dir)))
    assert results[0] == results[1] and len(results[0]) == len(documents)


def test_empty_corpus_writes_no_tokens(spark, tokenizer, tmp_path):
    write_token_files(
        make_documents_df(spark, []), f"{tmp_path}/tokens", tokenizer, end_id=2
    )
    assert rows(read_token_files(spark, f"{tmp_path}/tokens")) == []


def test_token_counts_are_tagged_with_tokenizer_version(spark, tokenizer, plain_ids):
    documents = [
        (i or None, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    corpus = with_conflicting_columns(make_documents_df(spark, documents))
    counts_df = token_counts.count_tokens(corpus, tokenizer).unionByName(
        token_counts.count_words(corpus)
    )
    expected = [
        (doc_id, None, None, len((text or "").encode()), version, len(tokenize(text)))
        for doc_id, text, *_ in documents
        for version, tokenize in ((tokenizer.version, plain_ids), ("words", words))
    ]
    assert_same_rows(counts_df, expected)
    assert (
        TokenizerFile(tokenizer.name, f"{tokenizer.definition} ").version
        != tokenizer.version
    )


def test_totals_reflect_inserts_deletes_and_updates(spark, tmp_path):
    def make_counts_df(*count_rows):
        return create_small_df(spark, count_rows, TOKEN_COUNT_SCHEMA)

    ledger = TokenLedger(spark, str(tmp_path))
    web_row = ("web", "en", "v1", 10, 40)
    null_row = (None, None, "v1", None, 0)
    assert rows(ledger.totals()) == []
    ledger.commit(
        1,
        inserted(
            make_counts_df(web_row, web_row, null_row, ("web", "en", "v2", 7, 40))
        ),
    )
    ledger.commit(
        2,
        build_update_deltas(
            make_counts_df(web_row), make_counts_df(("web", "de", "v1", 12, 44))
        ).union(build_delete_deltas(make_counts_df(null_row))),
    )
    ledger.commit(3, inserted(make_counts_df()))
    assert rows(ledger.totals()) == [
        ("web", "de", "v1", 1, 12, 44),
        ("web", "en", "v1", 1, 10, 40),
        ("web", "en", "v2", 1, 7, 40),
    ]
    assert rows(ledger.totals(after=1))[:2] == [
        (None, None, "v1", 1, 0, 0),
        ("web", "en", "v1", 2, 20, 80),
    ]
    assert ("web", "en", "v1", -1, -10, -40) in rows(ledger.net_change(2))
    assert ("v1", "source", "web", None, 2, 22, 84) in rows(
        token_counts.with_subtotals(ledger.totals())
    )

    with pytest.raises(ValueError, match="do not hold"):
        ledger.commit(4, build_delete_deltas(make_counts_df(web_row, web_row)))
    assert ledger.totals().count() == 3


def test_commit_is_idempotent_across_failures_and_replays(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    batch = inserted(
        create_small_df(spark, [("a", "en", "v1", 5, 9)], TOKEN_COUNT_SCHEMA)
    )
    assert ledger.commit("first/batch", batch)
    with stopping_at(token_counts, "write_marker"):
        ledger.commit("second", batch)
    assert rows(ledger.totals()) == [("a", "en", "v1", 1, 5, 9)]

    assert TokenLedger(spark, str(tmp_path)).commit("second", batch)
    committed_mtimes = get_file_mtimes(tmp_path)
    assert not ledger.commit("second", batch) and not ledger.commit(
        "first/batch", batch
    )
    assert (
        rows(ledger.totals()) == [("a", "en", "v1", 2, 10, 18)]
        and get_file_mtimes(tmp_path) == committed_mtimes
    )
