"""Tests for the token store against the reference tokenizer and an independent ORC reader."""

import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ratecast.llm import tokenizing
from ratecast.llm.queries import TOKENIZER_FILE, stored_tokens
from ratecast.llm.token_store import OrcLayout, read_token_store, write_token_store
from ratecast.llm.tokenizing import Encoder
from ratecast.session import session_settings
from tests.llm.support import (
    MANY_PARTITIONS_CONF,
    documents,
    edge_case_rows,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan

# Fragments that normalization merges, splits or rewrites, plus the tokenizer's special tokens.
EDGE_CASE_FRAGMENTS = [
    *"aJsÉİΣßǅ字7²'.,!<|> \n\x0b\x1c\x85\xa0̸̌가Å\0😀",
    "'ll",
    "<|endoftext|>",
    "re",
]
TEXTS_STRATEGY = st.lists(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
    min_size=1,
    max_size=4,
)


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.mark.parametrize(
    ("name", "slot_bits", "by_word"),
    [
        (TOKENIZER_FILE, 20, True),
        (TOKENIZER_FILE, 2, True),
        ("byte_bpe_50k.json", 2, False),
    ],
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, slot_bits, by_word):
    monkeypatch.setattr(tokenizing, "SLOT_BITS", slot_bits)
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 2000)
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text())
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    assert encoder.drops_white_space == by_word

    @settings(max_examples=400, deadline=None, database=None)
    @given(TEXTS_STRATEGY)
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    assert_ids_match()


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path, tokenizer):
    rows = [
        *edge_case_rows(),
        *((n * 7919 % 300, random_text(n, n % 40)) for n in range(300)),
    ]
    with session_settings(spark, MANY_PARTITIONS_CONF):
        write_token_store(
            with_conflicting_columns(documents(spark, rows)),
            str(tmp_path),
            get_tokenizer_path(),
            end_id=1,
        )
    stored_rows = sorted(
        read_token_store(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    def sort_key(row: tuple) -> tuple:
        return row[0] is not None, row[0] or 0, row[1]

    expected = [
        (n, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for n, text in rows
    ]
    assert sorted(
        ((row.doc_id, row.ids) for row in stored_rows), key=sort_key
    ) == sorted(expected, key=sort_key)
    assert [row.doc_id for row in stored_rows] == [
        doc_id for doc_id, _ in sorted(expected, key=sort_key)
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((len(row.ids) for row in stored_rows[:-1]), initial=0)
    )

    files = sorted(tmp_path.glob("tokens/*.orc"))
    assert len(files) > 10
    assert [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ] == [row.ids for row in stored_rows]


def count_scanned_rows(df) -> int:
    """Collect the DataFrame and return the number of rows output by its file scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_stripes_are_read_in_parallel_and_skipped_by_index_and_bloom_filter(
    spark, tmp_path
):
    docs_df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_store(
            docs_df,
            str(tmp_path),
            get_tokenizer_path(),
            1,
            OrcLayout(stripe_bytes=2**16, false_hit_rate=1e-4),
        )
    (file,) = tmp_path.glob("tokens/*.orc")
    assert orc.ORCFile(file).nstripes > 4 and orc.ORCFile(file).row_index_stride == 1000
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        partition_ids = (
            read_token_store(spark, str(tmp_path))
            .selectExpr("spark_partition_id()")
            .collect()
        )
        assert len(set(partition_ids)) > 4 and len(partition_ids) == 20_000

    assert "EqualTo(doc_id,7000)" in physical_plan(
        read_token_store(spark, str(tmp_path)).filter("doc_id = 7000")
    )
    assert count_scanned_rows(spark.read.orc(str(file)).filter("doc_id = 7000")) <= 1000
    assert count_scanned_rows(spark.read.orc(str(file)).filter("doc_id = 7001")) == 0


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), get_tokenizer_path(), 1)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spark, [(1, "a")]), str(tmp_path), get_tokenizer_path(), 1
        )


def test_query_checksums_match_reference_tokenizer(spark, corpus, tmp_path, tokenizer):
    doc_ids, texts = zip(
        *sorted(read_table_rows(corpus, "documents", "doc_id", "text"))
    )
    ids = [
        np.array([*encoding.ids, 1], "<u4")
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            map(zlib.crc32, ids),
        )
    )
    assert (
        sorted(map(tuple, stored_tokens(spark, str(corpus), str(tmp_path)).collect()))
        == expected
    )
