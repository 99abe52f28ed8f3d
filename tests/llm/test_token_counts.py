"""Test token counts computed per pre-token against full-text encoding by the tokenizer library."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from martflow.llm.jobs import tokenizer_path
from martflow.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import row_multiset

FRAGMENTS = [
    *("the", "The", "it's", "'LL", "'", "123", "!?", "e\u0301", "\u0301"),
    *("İ", "ΟΣ", "漢字", "\U0001f9e9"),
    *(
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|",
        "<s>",
        "▁",
        "\x00",
        "\x1c",
        "\x85",
    ),
    *(" ", " ", " ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u2003", "\u200b", "\u3000"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (100 + i, "".join(random.Random(i).choices(FRAGMENTS, k=i % 25)))
        for i in range(500)
    ),
]


def load_reference_token_counter(path):
    if path.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
        return lambda text: len(encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name, max_common",
    [
        ("word_bpe_49k.json", 0),
        ("word_bpe_49k.json", 100_000),
        ("byte_bpe_50k.json", 30),
        ("piece_bpe_32k.model", 30),
    ],
)
def test_counts_match_reference_tokenizer_regardless_of_join_split(
    spark, name, max_common
):
    reference_counter = load_reference_token_counter(tokenizer_path(name))
    expected = [
        (i, len((text or "").encode()), reference_counter(text or ""))
        for i, text in ROWS
    ]
    assert row_multiset(
        count_tokens(documents(ROWS), tokenizer_path(name), max_common)
    ) == row_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, rows):
    counts_df = count_tokens(documents(rows), tokenizer_path("word_bpe_49k.json"))
    assert row_multiset(counts_df) == row_multiset((doc_id, 0, 0) for doc_id, _ in rows)


def test_rejects_tokenizer_that_crosses_word_boundaries(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    tokenizer.save(str(tmp_path / "unsplit.json"))
    with pytest.raises(ValueError, match="each word on its own"):
        count_tokens(documents([]), str(tmp_path / "unsplit.json"))
