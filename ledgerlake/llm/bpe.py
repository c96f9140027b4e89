"""Byte-level BPE encoding and decoding that processes shared prefixes only once.

Dropping the last token of a BPE encoding leaves the encoding of the remaining text, so storing the last
token of each prefix is enough to reconstruct every encoding. That token is the only suffix in the vocabulary
compatible with the last token of the preceding text (Berglund and van der Merwe, 2023). Distinct words are
inserted into a trie, and a depth-first traversal reuses each prefix's last tokens for all words that share it.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.batches import (
    BATCH_BYTES,
    to_list_array,
    map_texts,
    text_chunk_slices,
)
from ledgerlake.llm.bpe_words import PreTokenizer

# Bytes that map to themselves in a vocabulary file. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))
_PAIR_CACHE_SIZE = 200_000
_KNOWN_WORD_BYTES = 2**24
_WORD_END = -1


class WordTrie:
    """A trie of distinct byte strings. Each node maps a byte to a child node, or to the word if the subtree has only one."""

    def __init__(self, words: Iterable[bytes]):
        self._root: dict = {}
        for word in words:
            node, depth = self._root, 0
            while (
                child := node.setdefault(
                    key := word[depth] if depth < len(word) else _WORD_END, word
                )
            ) != word:
                depth += 1
                if not isinstance(child, dict):
                    node[key] = child = {
                        child[depth] if depth < len(child) else _WORD_END: child
                    }
                node = child

    def walk(self) -> Iterator[tuple[bytes, int]]:
        """Yield each word in depth-first order, with the length of its common prefix with the previous word."""
        stack, prefix_length = [(self._root, 0)], 0
        while stack:
            node, depth = stack.pop()
            prefix_length = min(prefix_length, max(depth - 1, 0))
            if isinstance(node, dict):
                stack.extend([(child, depth + 1) for child in node.values()])
            else:
                yield node, prefix_length
                prefix_length = depth


class Merges:
    """A BPE merge table with tokens indexed by rank: the 256 bytes, then the result of each merge in order."""

    def __init__(self, merges: Iterable[tuple[bytes, bytes]]):
        self.tokens = [bytes([byte]) for byte in range(256)]
        self._ranks = {token: rank for rank, token in enumerate(self.tokens)}
        self._halves = [(rank, rank) for rank in range(256)]
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = self._ranks.get(left), self._ranks.get(right)
            # Skip merges of tokens that can never be adjacent, since they have no effect.
            if None not in pair and self._stay_apart(*pair):
                self._ranks[left + right] = self._merged[pair] = len(self.tokens)
                self.tokens.append(left + right)
                self._halves.append(pair)
        self._sizes = [len(token) for token in self.tokens]
        self._longest = max(self._sizes)
        self._known_pairs: dict[int, bool] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether two concatenated tokens encode back to the same pair, by undoing their merges in reverse order."""
        rank_limit = len(self.tokens)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Yield each distinct word with the ranks of its tokens."""
        ranks = self._ranks
        sizes = self._sizes
        pair_cache = self._known_pairs
        max_size = self._longest
        # The most likely token is one byte longer than the previous prefix's last token, so try that size first.
        candidate_sizes = [
            [*range(size + 1, 0, -1), *range(size + 2, max_size + 1)]
            for size in range(max_size + 1)
        ]
        last_tokens = [0]
        for word, prefix_length in WordTrie(words).walk():
            del last_tokens[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                for size in candidate_sizes[sizes[last_tokens[-1]]]:
                    if (
                        size > end
                        or (token := ranks.get(word[end - size : end])) is None
                    ):
                        continue
                    if size == end:
                        break
                    prev_token = last_tokens[end - size]
                    if (
                        is_compatible := pair_cache.get(
                            pair_key := prev_token << 24 | token
                        )
                    ) is None:
                        if len(pair_cache) >= _PAIR_CACHE_SIZE:
                            pair_cache.clear()
                        is_compatible = pair_cache[pair_key] = self._stay_apart(
                            prev_token, token
                        )
                    if is_compatible:
                        break
                last_tokens.append(token)

            encoding, end = [], len(word)
            while end:
                encoding.append(last_tokens[end])
                end -= sizes[last_tokens[end]]
            yield word, encoding[::-1]


def read_vocabulary(
    path: str,
) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]], dict[str, int]]:
    """Read the token ids, merges and added tokens from a Hugging Face ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += [
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")

    code_point_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 256)
    )
    token_bytes = {
        token: token.translate(code_point_to_byte).encode("latin-1", "replace")
        for token in model["vocab"]
    }
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return (
        {token_bytes[token]: token_id for token, token_id in model["vocab"].items()},
        [(token_bytes[left], token_bytes[right]) for left, right in merge_pairs],
        {token["content"]: token["id"] for token in added_tokens},
    )


class _TextEncoder:
    """Encodes a task's texts in batches, caching word encodings. Only cache misses are converted to Python objects."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        added_tokens: dict[str, int],
    ):
        self._merges = Merges(merges)
        self._ids = np.array([ids[token] for token in self._merges.tokens], np.int32)
        self._split = PreTokenizer(added_tokens)
        self._added_count = len(added_tokens)
        self._words = pa.array(
            [content.encode() for content in added_tokens], pa.binary()
        )
        self._encodings = pa.array(
            [[token_id] for token_id in added_tokens.values()], pa.list_(pa.int32())
        )

    def _forget_latest(self) -> None:
        """Evict the newest cache entries to stay within the memory limit, since frequent words tend to be seen first."""
        while (
            len(self._words) > self._added_count
            and self._words.nbytes + self._encodings.nbytes > _KNOWN_WORD_BYTES
        ):
            num_retained = max(len(self._words) // 2, self._added_count)
            self._words, self._encodings = (
                self._words[:num_retained],
                self._encodings[:num_retained],
            )

    def _learn(self, new_words: pa.Array) -> np.ndarray:
        """Encode distinct words in trie order, add them to the cache and return their cache indices."""
        words = []
        token_counts = array("i")
        ranks = array("i")
        for word, encoding in self._merges.encode_words(
            new_words.to_numpy(zero_copy_only=False)
        ):
            words.append(word)
            token_counts.append(len(encoding))
            ranks.fromlist(encoding)
        ordered_words = pa.array(words, pa.binary())
        cache_offset = len(self._words)
        self._words = pa.concat_arrays([self._words, ordered_words])
        self._encodings = pa.concat_arrays(
            [
                self._encodings,
                to_list_array(self._ids[np.array(ranks)], np.array(token_counts)),
            ]
        )
        return cache_offset + pc.index_in(new_words, ordered_words).to_numpy()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        self._forget_latest()
        word_chunks = [self._split(texts[chunk]) for chunk in text_chunk_slices(texts)]
        words = pa.chunked_array(word_chunks, pa.list_(pa.binary())).combine_chunks()
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = np.array(
            pc.index_in(dict_encoded.dictionary, self._words).fill_null(-1)
        )
        cache_indices[cache_indices < 0] = self._learn(
            dict_encoded.dictionary.filter(cache_indices < 0)
        )
        word_encodings = self._encodings.take(
            cache_indices[dict_encoded.indices.to_numpy()]
        )
        return pa.ListArray.from_arrays(
            word_encodings.offsets.take(words.offsets), word_encodings.values
        )


class _TextDecoder:
    """Decodes each list of ids by concatenating its tokens' bytes. Unknown ids map to an extra, empty sentinel token."""

    def __init__(self, ids: dict[bytes, int], added_tokens: dict[str, int]):
        id_to_token = {token_id: token for token, token_id in ids.items()}
        id_to_token.update(
            {token_id: content.encode() for content, token_id in added_tokens.items()}
        )
        self._unknown = max(id_to_token) + 1
        self._tokens = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(self._unknown + 1)],
            pa.binary(),
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        token_ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        tokens = self._tokens.take(
            np.where(
                (token_ids < 0) | (token_ids > self._unknown), self._unknown, token_ids
            )
        )
        joined = pc.binary_join(
            to_list_array(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )


class BytePairCodec:
    """Converts between text and token ids, exactly matching the ``tokenizers`` library for the same vocabulary file.

    The file is read on the driver, and its lookup tables are serialized with the tasks. Encoding and decoding
    are column expressions, so they preserve every row, including duplicates, and require no shuffle.
    ``encode_batch`` and ``decode_batch`` are the Arrow array equivalents, for chaining steps within a task.
    """

    def __init__(self, path: str):
        ids, merges, added_tokens = read_vocabulary(path)
        self.encode_batch = _TextEncoder(ids, merges, added_tokens)
        self.decode_batch = _TextDecoder(ids, added_tokens)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as ids without adding padding or special tokens. Null or empty text gives an empty array."""
        return map_texts(text, self.encode_batch, "array<int>", BATCH_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes replacement characters."""
        decode_batch = self.decode_batch

        @arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return decode_batch(id_lists)

        return decode_ids(ids)
