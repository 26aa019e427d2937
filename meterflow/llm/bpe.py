"""Byte-pair encoding (BPE) with forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Words are split at all such
boundaries, the distinct fragments of a batch are encoded independently, and their ids are concatenated. The ids
match the `tokenizers` library. Encoding takes one pass with no shuffle; only the fixed vocabulary is sent to tasks.
"""

from __future__ import annotations

import heapq
import json
import re
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm import batches
from meterflow.llm.corpus import sanitize_text

# Maximum fragment length in bytes for the vectorized matrix merge. It is quadratic, so longer fragments use a heap.
MATRIX_WIDTH = 48

# Tokenizers with this normalizer and word pattern drop all whitespace, so texts can be pre-split on it.
LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Characters that are already NFC-normalized and have the same case mapping and category in all Unicode versions.
PLAIN_LATIN_PATTERN = r"^[!-~\x{A1}-\x{12F}\x{131}-\x{17F}]+$"


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return `doc_id` and token `ids` for every row, including duplicates. Null or empty text yields no ids.

    Special token strings in the text are encoded as those tokens; no special tokens are added.
    """
    return docs.select(
        "doc_id",
        batches.sliced_udf(tokenizer.encode, "array<int>")(sanitize_text()).alias(
            "ids"
        ),
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return `doc_id` and the `text` decoded from `ids`. Null and unknown ids are skipped; a null list yields ''."""
    ids = F.coalesce("ids", F.array())
    return encoded.select(
        "doc_id",
        batches.sliced_udf(tokenizer.decode, "string", 2**20)(ids).alias("text"),
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `ids` and `decoded` to show what the tokenizer preserves."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["ids", "decoded"]
        )

    result = batches.sliced_udf(encode_and_decode, "ids array<int>, decoded string")(
        sanitize_text()
    )
    return docs.select("doc_id", result.alias("trip")).select("doc_id", "trip.*")


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-character mapping: printable bytes map to themselves, the rest to U+0100 onwards."""
    fallback_code_points = count(256)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


class Tokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix, loaded from a `tokenizers` JSON file."""

    def __init__(self, path: str):
        spec_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(spec_json)
        hf_tokenizer = tokenizers.Tokenizer.from_str(spec_json)
        _validate_tokenizer_spec(spec)
        vocabulary = spec["model"]["vocab"]
        word_end_suffix = spec["model"].get("end_of_word_suffix") or ""
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        alphabet = _build_byte_alphabet()
        self._byte_of = {
            ord(character): byte for byte, character in enumerate(alphabet)
        }

        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._drops_spaces = _drops_spaces(spec)
        # 0xFF never occurs in UTF-8, so this prefix keeps special tokens from colliding with regular words.
        self._special_words = {
            b"\xff" + text.encode(): token_id
            for text, token_id in special_tokens.items()
        }
        self._special_pattern = (
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or r"[^\s\S]"
        )

        self._may_join = np.zeros((256, 256), bool)
        for pair in {
            token[i : i + 2]
            for token in _strip_word_end_suffixes(vocabulary, word_end_suffix)
            for i in range(len(token) - 1)
        }:
            self._may_join[tuple(self._bytes(pair))] = True
        self._first_ids = np.array(
            [
                vocabulary[character + suffix]
                for suffix in ("", word_end_suffix)
                for character in alphabet
            ]
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._ranks = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs = pd.Index(list(self._ranks), dtype=np.int64)
        self._pair_ranks = np.array([*self._ranks.values(), len(merges)])
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )

        self._decodes_bytes = spec["decoder"] is not None
        token_to_bytes = self._bytes if self._decodes_bytes else str.encode
        bytes_by_id = {
            token_id: token_to_bytes(token) for token, token_id in vocabulary.items()
        }
        bytes_by_id.update(
            {token_id: text.encode() for text, token_id in special_tokens.items()}
        )
        self._spellings = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        if self._drops_spaces:
            return batches.flat_map(
                batches.split_on_whitespace(texts), self._encode_runs
            )
        return batches.flat_map(self._words(texts), self._encode_words)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. If no decoder is configured, tokens are joined with spaces."""
        ids, offsets = batches.unpack(id_lists)
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        tokens = self._spellings.take(pc.if_else(in_range, ids, None))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                batches.sizes_to_offsets(tokens.is_valid())[offsets],
            )
        joined = pc.binary_join(
            batches.pack(tokens, offsets), b"" if self._decodes_bytes else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def fragments(self, words: pa.Array) -> pa.Array:
        """Split words at forced boundaries. Each byte is stored as a uint16, with 256 added to a word's last byte."""
        data, offsets = batches.unpack_bytes(words)
        symbols = data.astype(np.uint16)
        symbols[offsets[1:] - 1] += 256
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return batches.pack(
            batches.pack_bytes(symbols, 2 * boundaries),
            np.searchsorted(boundaries, offsets),
        )

    def _bytes(self, token: str) -> bytes:
        return token.translate(self._byte_of).encode("latin-1")

    def _words(self, texts: pa.Array) -> pa.Array:
        """Split each text into words using the configured normalizer and pre-tokenizer."""

        def pre_tokenize(text: str):
            for i, part in enumerate(re.split(f"({self._special_pattern})", text)):
                if i % 2:
                    yield b"\xff" + part.encode()
                elif part:
                    normalized = (
                        self._normalizer.normalize_str(part)
                        if self._normalizer
                        else part
                    )
                    yield from (
                        self._bytes(word)
                        for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                    )

        return pa.array(
            [list(pre_tokenize(text)) for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        has_special = pc.match_substring_regex(runs, self._special_pattern)
        is_plain_latin = pc.and_not(
            pc.match_substring_regex(runs, PLAIN_LATIN_PATTERN), has_special
        )
        return batches.flat_map(
            batches.apply_by_mask(
                runs, is_plain_latin, _split_latin_words, self._words
            ),
            self._encode_words,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return batches.apply_by_mask(
            words,
            pc.starts_with(words, b"\xff"),
            lambda special_words: _to_token_id_array(
                [self._special_words[word]] for word in special_words.to_pylist()
            ),
            lambda regular_words: batches.flat_map(
                self.fragments(regular_words), self._encode_fragments
            ),
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        return batches.apply_by_mask(
            fragments,
            pc.less_equal(pc.binary_length(fragments), 2 * MATRIX_WIDTH),
            self._merge_in_matrices,
            lambda long_fragments: _to_token_id_array(
                map(self._merge_by_heap, long_fragments.to_pylist())
            ),
        )

    def _merge_in_matrices(self, fragments: pa.Array) -> pa.Array:
        """Merge fragments in batches by width: each applies its lowest-rank merge, then moves down one width."""
        if not len(fragments):
            return _to_token_id_array([])
        data, offsets = batches.unpack_bytes(fragments)
        ids = self._first_ids[data.view(np.uint16)]
        starts = offsets[:-1] // 2
        widths = np.diff(offsets) // 2
        fragment_indices = np.empty(0, np.int64)
        rows = np.empty((0, widths.max()), np.int64)
        done_indices, done_rows = [], []
        for width in range(widths.max(), 0, -1):
            new_indices = np.flatnonzero(widths == width)
            fragment_indices = np.concatenate([fragment_indices, new_indices])
            rows = np.concatenate(
                [rows, ids[starts[new_indices, None] + np.arange(width)]]
            )
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            ranks = np.full(rows.shape, len(self._merged))
            ranks[:, :-1] = self._pair_ranks[
                self._pairs.get_indexer(pairs.ravel())
            ].reshape(pairs.shape)
            merge_positions = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(rows)), merge_positions]
            is_done = best_ranks == len(self._merged)
            done_indices.append(fragment_indices[is_done])
            done_rows.append(
                batches.pack(
                    rows[is_done].astype(np.int32).ravel(),
                    np.arange(is_done.sum() + 1) * width,
                )
            )
            fragment_indices = fragment_indices[~is_done]
            rows = rows[~is_done]
            merge_positions = merge_positions[~is_done]
            rows[np.arange(len(rows)), merge_positions] = self._merged[
                best_ranks[~is_done]
            ]
            rows = np.where(
                np.arange(width - 1) <= merge_positions[:, None],
                rows[:, :-1],
                rows[:, 1:],
            )
        return pa.concat_arrays(done_rows).take(
            np.argsort(np.concatenate(done_indices))
        )

    def _merge_by_heap(self, fragment: bytes) -> list[int]:
        ids = [-1, *self._first_ids[np.frombuffer(fragment, np.uint16)].tolist(), -1]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_pair_rank(pos: int) -> int | None:
            return self._ranks.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(1, len(ids) - 1)
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for affected_pos in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(affected_pos)) is not None:
                        heapq.heappush(heap, (rank, affected_pos))
        return [token_id for token_id in ids if token_id >= 0]


def _to_token_id_array(id_lists) -> pa.Array:
    return pa.array(list(id_lists), pa.list_(pa.int32()))


def _strip_word_end_suffixes(
    vocabulary: dict[str, int], word_end_suffix: str
) -> set[str]:
    return {token.removesuffix(word_end_suffix) for token in vocabulary}


def _split_latin_words(runs: pa.Array) -> pa.Array:
    space_delimited = pc.replace_substring_regex(
        pc.utf8_lower(runs), WORD_PATTERN, r"\0 "
    )
    return batches.split_on_whitespace(space_delimited).cast(pa.list_(pa.binary()))


def _get_pretokenizers(spec: dict) -> list[dict]:
    pre_tokenizer = spec["pre_tokenizer"] or {"type": None}
    return pre_tokenizer.get("pretokenizers", [pre_tokenizer])


def _drops_spaces(spec: dict) -> bool:
    *split_steps, byte_level_step = _get_pretokenizers(spec)
    return (
        (spec["normalizer"] or {}).get("normalizers") == LOWERCASE_NORMALIZERS
        and split_steps == [WORD_PRETOKENIZER]
        and not (byte_level_step["use_regex"] or byte_level_step["add_prefix_space"])
        and not any(
            re.search(r"\s", token["content"]) for token in spec["added_tokens"]
        )
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    decoder = spec["decoder"] or {"type": "ByteLevel"}
    if (model["type"], _get_pretokenizers(spec)[-1]["type"], decoder["type"]) != (
        "BPE",
        "ByteLevel",
        "ByteLevel",
    ):
        raise ValueError("The tokenizer must be a byte-level BPE model.")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            name for name in ("single_word", "lstrip", "rstrip") if token[name]
        ]
        unsupported += (
            ["normalized"] if token["normalized"] and spec["normalizer"] else []
        )
    if unsupported:
        raise ValueError(
            f"These tokenizer options are not supported: {', '.join(sorted(set(unsupported)))}."
        )
