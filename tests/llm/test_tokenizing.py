import base64
import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from phrasewatch.llm import bpe
from phrasewatch.llm.queries import (
    RANK_FILE,
    TOKENIZER_JSON,
    bpe_round_trip,
    document_token_counts,
)
from phrasewatch.llm.token_counts import count_tokens_per_word, token_count
from phrasewatch.llm.vocabulary import (
    SPLIT_PATTERN,
    read_rank_file,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_documents_df,
    make_document_rows,
    generate_prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import rows

TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "<|endoftext|>",
    "a  <|endoftext|><|endoftext|> b <|endoftext| <|ENDOFTEXT|>",
    " " * 10_001 + "x",
    "=" * 3_333 + "0" * 3_333,
    "".join(random.Random(1).choices("acgt", k=20_000)),
    generate_prose(1, 100_000),
]
ANY_TEXT = st.text(
    st.sampled_from("aaelst' \n\t.0")
    | st.characters(codec="utf-8", exclude_categories=["Cn"])
)


def build_tiktoken_encoding(path) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_and_check_counts(vocabulary, texts: list[str]) -> list[list[int]]:
    """Return each text's token IDs from `apply_merges`, asserting that `count_tokens_per_word` agrees on the counts."""
    words = vocabulary.split(pa.array([text.encode() for text in texts]))
    ids_per_word = bpe.apply_merges(words, vocabulary).to_pylist()
    assert count_tokens_per_word(words, vocabulary).tolist() == [
        len(ids) for ids in ids_per_word
    ]
    word_indices_per_text = np.split(words.occurrences, words.text_offsets[1:-1])
    return [
        [token for word_index in word_indices for token in ids_per_word[word_index]]
        for word_indices in word_indices_per_text
    ]


@pytest.fixture(params=["sample", "hard"])
def folder(request, tmp_path):
    if request.param == "sample":
        return request.getfixturevalue("sample_tables").folder
    return write_data_folder(tmp_path, make_document_rows(TOKENIZER_EDGE_CASES))


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer_dir, folder):
    reference_tokenizer = build_tiktoken_encoding(resolve_tokenizer_path(RANK_FILE))
    expected = []
    for doc_id, text in sorted(read_texts(folder).items()):
        ids = reference_tokenizer.encode_ordinary(text or "")
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))

    assert rows(bpe_round_trip(spark, folder)) == expected


def test_token_counts_match_hugging_face_tokenizer(spark, tokenizer_dir, folder):
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(TOKENIZER_JSON))
    )
    expected = []
    for doc_id, text in sorted(read_texts(folder).items()):
        count = len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), count, count > 1024))

    assert rows(document_token_counts(spark, folder)) == expected


@pytest.mark.parametrize(
    "name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken", TOKENIZER_JSON]
)
def test_token_ids_match_reference_for_arbitrary_text(tokenizer_dir, name):
    path = resolve_tokenizer_path(name)
    is_json = path.suffix == ".json"
    vocabulary = read_tokenizer_json(path) if is_json else read_rank_file(path)
    reference_tokenizer = (
        Tokenizer.from_file(str(path)) if is_json else build_tiktoken_encoding(path)
    )

    @settings(max_examples=100, deadline=None, database=None, derandomize=True)
    @given(st.lists(ANY_TEXT, min_size=1, max_size=8))
    def check(texts):
        expected = [
            (
                reference_tokenizer.encode(text).ids
                if is_json
                else reference_tokenizer.encode_ordinary(text)
            )
            for text in texts
        ]
        assert encode_and_check_counts(vocabulary, texts) == expected

    check()


@pytest.mark.parametrize("seed", range(10))
def test_token_ids_match_tiktoken_for_arbitrary_rank_order(tmp_path, seed):
    rng = random.Random(seed)
    multibyte_tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(40)
    )
    tokens = [bytes([byte]) for byte in range(256)] + list(multibyte_tokens)
    path = tmp_path / "ranks"
    path.write_bytes(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 30))) for _ in range(300)]

    assert encode_and_check_counts(
        read_rank_file(path), texts
    ) == build_tiktoken_encoding(path).encode_ordinary_batch(texts)


def test_small_blocks_duplicate_rows_and_extra_columns_do_not_affect_results(
    spark, tokenizer_dir, monkeypatch
):
    monkeypatch.setattr(bpe, "TEXT_BLOCK_SIZE", 40)
    vocabulary = read_rank_file(resolve_tokenizer_path(RANK_FILE))
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [(None, text, None) for text in EDGE_CASE_TEXTS[:7] * 3]
        ).coalesce(1)
    )

    ids = bpe.encode(F.col("text"), vocabulary)
    actual = rows(
        docs.select(
            "text",
            bpe.decode(ids, vocabulary),
            F.size(ids) - token_count(F.col("text"), vocabulary),
        )
    )

    assert len(actual) == 21
    assert all(
        (decoded, count_diff) == ((text or "").encode(), 0)
        for text, decoded, count_diff in actual
    )


def test_invalid_token_ids_decode_to_null(spark, tokenizer_dir):
    vocabulary = read_rank_file(resolve_tokenizer_path(RANK_FILE))
    ids_df = spark.createDataFrame(
        enumerate([[0, 1], [], None, [0, None], [-1], [10**6]]),
        "n int, ids array<bigint>",
    )

    actual = rows(ids_df.coalesce(1).select("n", bpe.decode(F.col("ids"), vocabulary)))

    assert [decoded for _, decoded in actual] == [b'!"', b"", None, None, None, None]


def test_empty_input_returns_empty_result(spark, tokenizer_dir, tmp_path):
    assert bpe_round_trip(spark, write_data_folder(tmp_path, [])).collect() == []
    assert document_token_counts(spark, str(tmp_path)).collect() == []


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = {
        "model": {"type": "BPE"},
        "added_tokens": [],
        "pre_tokenizer": {"type": "ByteLevel"},
    }
    (tmp_path / "lower.json").write_text(
        json.dumps(config | {"normalizer": {"type": "Lowercase"}})
    )

    with pytest.raises(ValueError, match="not supported"):
        read_tokenizer_json(tmp_path / "lower.json")
