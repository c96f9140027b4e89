"""Tests for byte-level BPE against the tokenizers library and a naive merge implementation."""

import random
import struct
from hashlib import sha256
from itertools import product
from os.path import commonprefix
from pathlib import Path

import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlake.llm.bpe import BytePairCodec, Merges, WordTrie
from ledgerlake.llm.bpe_words import PreTokenizer
from ledgerlake.llm.queries import round_trip_digests, token_round_trip
from ledgerlake.llm.tables import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import collect_tuples

WORDS = st.sets(st.text("ab", min_size=1, max_size=12).map(str.encode), max_size=30)
# The pre-tokenization regex that byte-level BPE uses to split text into words.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path())


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(resolve_tokenizer_path())


@given(WORDS)
def test_trie_walk_visits_each_prefix_once(words):
    traversal = list(WordTrie(words).walk())
    assert sorted(word for word, _ in traversal) == sorted(words)
    for (previous_word, _), (word, prefix_length) in zip(
        [(b"", 0), *traversal], traversal
    ):
        assert prefix_length == len(commonprefix([previous_word, word]))
    prefixes = {word[:end] for word in words for end in range(1, len(word) + 1)}
    assert sum(len(word) - prefix_length for word, prefix_length in traversal) == len(
        prefixes
    )


@given(WORDS, st.randoms(use_true_random=False))
def test_encoding_matches_naive_bpe_for_random_merges(words, rng):
    tokens, merges = [b"a", b"b"], []
    for _ in range(10):
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens and len(left + right) < 12:
            tokens.append(left + right)
            merges.append((left, right))
    merge_table = Merges(merges)
    for word, ranks in merge_table.encode_words(words):
        parts = [bytes([byte]) for byte in word]
        while candidates := [
            (merges.index(pair), i)
            for i, pair in enumerate(zip(parts, parts[1:]))
            if pair in merges
        ]:
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        assert [merge_table.tokens[rank] for rank in ranks] == parts


def test_pre_tokenizer_matches_regex_regardless_of_adjacent_rows():
    texts = [
        "".join(parts)
        for size in range(6)
        for parts in product([*"'slé1! \n", "<a b>"], repeat=size)
    ]
    texts += ["".join(parts) for parts in product("'strevmld ", repeat=4)]
    random.Random(0).shuffle(texts)
    for text, words in zip(
        texts, PreTokenizer(["<a b>"])(pa.array(texts)).to_pylist(), strict=True
    ):
        expected = [
            word
            for part in text.split("<a b>")
            for word in [*regex.findall(WORD_PATTERN, part), "<a b>"]
        ]
        assert [word.decode() for word in words] == expected[:-1]


def test_word_cache_eviction_does_not_change_encoding(library, monkeypatch):
    monkeypatch.setattr("ledgerlake.llm.bpe._KNOWN_WORD_BYTES", 500)
    encode = BytePairCodec(resolve_tokenizer_path()).encode_batch
    for texts in [
        [],
        [""],
        *([generate_text(seed // 2), "<|endoftext|>", ""] for seed in range(10)),
    ]:
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(
    spark, library, codec
):
    rng = random.Random(1)
    parts = [
        *"aZé1²日😀'!\n\t\r\x1c\x85\xa0\u2028\u200b\u0301",
        " ",
        "  ",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|endof",
    ]
    texts = (
        EDGE_CASE_TEXTS * 2
        + ["".join(rng.choices(parts, k=30)) for _ in range(500)]
        + [" " * 5000, "=" * 5000]
    )
    code_points = [
        point
        for point in [*range(0x3400), *range(0xA000, 0x33500, 3)]
        if not 0xD800 <= point < 0xE000
    ]
    texts += [
        "".join(f" {chr(point)}'s" for point in code_points[start::50])
        for start in range(50)
    ]
    encoded_df = create_dataframe(spark, "documents", enumerate(texts)).select(
        "text", codec.encode("text").alias("ids")
    )
    rows = collect_tuples(encoded_df.withColumn("decoded", codec.decode("ids")))
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library, codec):
    rng = random.Random(2)
    id_ranges = [range(256), range(51_000), [50_256]]
    id_lists = [
        [rng.choice(rng.choice(id_ranges)) for _ in range(20)] for _ in range(200)
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [], [None, -1, 64]]], "ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "",
        "a",
    ]
    assert [
        text for (text,) in collect_tuples(ids_df.select(codec.decode("ids")))
    ] == expected


def test_sample_digests_match_reference_tokenizer(spark, sample, library):
    expected = []
    for doc_id, text in read_rows(sample, "documents", "doc_id", "text"):
        ids = library.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(packed).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert sorted(collect_tuples(token_round_trip(spark, sample))) == sorted(expected)


def test_digests_handle_edge_case_and_duplicate_rows(spark, library, codec):
    rows = [*enumerate(EDGE_CASE_TEXTS)] * 2
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests, ids))
    assert sorted(
        collect_tuples(
            round_trip_digests(
                create_dataframe(spark, "documents", rows), codec, with_ids=True
            )
        )
    ) == sorted(expected)


def test_round_trip_plan_has_single_python_udf(spark, sample, capsys):
    token_round_trip(spark, sample).explain()
    plan = capsys.readouterr().out
    assert plan.count("EvalPython") == 1 and plan.count("apply(") == 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert token_round_trip(spark, write_corpus(tmp_path)).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(
            str(Path(resolve_tokenizer_path()).with_name("word_bpe_49k.json"))
        )
