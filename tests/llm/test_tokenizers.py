import random
from hashlib import sha256
from itertools import accumulate
from operator import add
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cubewright.llm import bpe, transducer
from cubewright.llm.queries import (
    PIECE_MODEL,
    WORD_VOCABULARY,
    bpe_digests,
    token_budget,
    tokenizer_file,
)
from cubewright.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    create_documents_df,
    load_sample_rows,
)
from tests.support import data_folder

FRAGMENTS = [
    *"aaeeinrst  \n\t'.,=-*01▁ÉİΣßé\N{COMBINING ACUTE ACCENT}\xa0\x1c\x85中😀",
    *("the", "ing", "'s", "'LL", " " * 9, "<s>", "</s>", "<0x41>"),
    *("<|endoftext|>", "<|ENDOFTEXT|>"),
]


def content(filename):
    return Path(tokenizer_file(filename).removeprefix("file:")).read_bytes()


def generate_fuzz_texts(n_texts):
    """Generate random strings that exercise tokenizer edge cases."""
    rng = random.Random(5)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(n_texts)
    ]


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_proto=content(PIECE_MODEL))


@pytest.mark.parametrize("name", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_buffer(content(name))
    codepoint_texts = [
        f"A{chr(codepoint)}b {chr(codepoint)}1"
        for codepoint in (*range(0x300), *range(0x2000, 0x2030))
    ]
    rows = [*enumerate(generate_fuzz_texts(2000) + codepoint_texts), *EDGE_CASE_ROWS]
    expected_ids = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    encoded_df = bpe.encode(create_documents_df(spark, rows), tokenizer_file(name))
    assert_rows(encoded_df, expected_ids)
    expected_texts = [
        (doc_id, tokenizer.decode(token_ids, skip_special_tokens=False))
        for doc_id, token_ids in expected_ids
    ]
    assert_rows(bpe.decode(encoded_df, tokenizer_file(name)), expected_texts)


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [320, None, -1, 10**6, 320])], ["doc_id", "ids"]
    )
    assert_rows(
        bpe.decode(encoded_df, tokenizer_file(WORD_VOCABULARY)),
        [(1, ""), (2, "a</w> a</w>")],
    )


def test_transducer_prefix_counts_are_correct_across_state_cache_resets(
    pieces, monkeypatch
):
    monkeypatch.setattr(transducer, "MAX_STATES", 50)
    token_counter = transducer.CountingTransducer(content(PIECE_MODEL))
    rng = random.Random(6)
    decoded_texts = [
        pieces.decode(rng.choices(range(259, len(pieces)), k=6)) for _ in range(500)
    ]
    for text in generate_fuzz_texts(300) + [
        text.replace(" ", "") for text in decoded_texts
    ]:
        state, total_tokens = token_counter.run(transducer.START_STATE, " ")
        for end, character in enumerate(text.replace("▁", " "), 1):
            state, token_delta = token_counter.run(state, character)
            total_tokens += token_delta
            assert total_tokens == len(pieces.encode(text[:end]))


@pytest.mark.parametrize("chunk_bytes", [5, 1 << 15])
def test_token_counts_are_independent_of_chunk_boundaries(spark, pieces, chunk_bytes):
    rows = [*enumerate(generate_fuzz_texts(300)), *EDGE_CASE_ROWS]
    counts_df = count_tokens(
        create_documents_df(spark, rows), tokenizer_file(PIECE_MODEL), chunk_bytes
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), len(pieces.encode(text))) for doc_id, text in texts
    ]
    assert_rows(counts_df.drop("running_tokens"), expected)


def test_running_counts_match_prefix_token_counts(spark, pieces):
    text = "internationalisation    of thereabouts"
    counts = count_tokens(
        create_documents_df(spark, [(1, text)]), tokenizer_file(PIECE_MODEL), 4
    ).first()
    assert counts.running_tokens == [
        len(pieces.encode(text[:end])) for end in range(4, 41, 4)
    ]


@pytest.mark.parametrize("size", range(10))
def test_prefix_scan_matches_accumulate(size):
    items = "abcdefghij"[:size]
    assert transducer.prefix_scan(items, add) == list(accumulate(items))


def test_sample_corpus_matches_reference_tokenizers(spark, pieces):
    tokenizer = Tokenizer.from_buffer(content(WORD_VOCABULARY))
    expected_budgets = []
    expected_digests = []
    for doc_id, text in load_sample_rows():
        n_tokens = len(pieces.encode(text))
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected_budgets.append((doc_id, len(text.encode()), n_tokens, n_tokens > 4096))
        decoded_text = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected_digests.append(
            (
                doc_id,
                len(token_ids),
                digest(" ".join(map(str, token_ids))),
                digest(decoded_text),
            )
        )
    assert_rows(token_budget(spark, data_folder("sf0.01")), expected_budgets)
    assert_rows(bpe_digests(spark, data_folder("sf0.01")), expected_digests)


def test_empty_corpus_returns_no_rows(spark):
    assert (
        count_tokens(
            create_documents_df(spark, []), tokenizer_file(PIECE_MODEL)
        ).count()
        == 0
    )
    assert (
        bpe.encode(
            create_documents_df(spark, []), tokenizer_file(WORD_VOCABULARY)
        ).count()
        == 0
    )
