"""Tokenize text with a byte-level BPE vocabulary stored in the ``tokenizers`` JSON format."""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding

from stallbook.llm.buffers import to_list_array, lengths_to_offsets, utf8_bytes

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPACED_WORD = r"^[ \n][^\pZ\pC]+$"
# Unicode whitespace, and the run length at which it bypasses the split pattern to avoid a regex stack overflow.
_SPACE = r"[^\S\x1c-\x1f]"
_LONG_RUN = 100_000

Vocabulary = tuple[dict[bytes, int], dict[str, int]]


def load_vocabulary(path: str) -> Vocabulary:
    """Load the ordinary and special tokens from a tokenizer file. Executors do not need access to the file.

    Raises ValueError unless the tokenizer is plain byte-level BPE with token ids in merge order.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    if model["type"] != "BPE" or spec["normalizer"] or not is_byte_level:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError(f"the ids in {path} do not follow the order of its merges")

    # The format stores printable bytes as is and maps the rest to code points starting at 256.
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ordinary = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in model["vocab"].items()
        if token not in special
    }
    return ordinary, special


class Tokenizer:
    """BPE tokenizer that matches ``tokenizers`` with ``add_special_tokens=False`` and runs about 10x faster."""

    def __init__(self, vocabulary: Vocabulary):
        ordinary, special = vocabulary
        self._encoding = Encoding(
            "corpus",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ordinary,
            special_tokens=special,
        )
        self._ordinary = ordinary
        # As in the split pattern, a whitespace run excludes its last character when ordinary text follows.
        lookahead = "|".join([_SPACE, r"\Z", *map(re.escape, special)])
        self._long_run = re.compile(
            f"(?<!{_SPACE})({_SPACE}{{{_LONG_RUN},}})(?={lookahead})"
        )
        self._special_starts = {token.encode()[0] for token in special}
        tokens = ordinary | {token.encode(): rank for token, rank in special.items()}
        self._token_bytes = np.zeros(max(tokens.values()) + 1, np.int32)
        self._token_bytes[list(tokens.values())] = list(map(len, tokens))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries.

        Texts are split into segments, mostly single words, and each distinct segment is encoded once.
        """
        data, offsets = utf8_bytes(texts)
        boundaries = _find_token_boundaries(data, offsets, self._special_starts)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        dict_encoded = segments.dictionary_encode()
        is_word = pc.match_substring_regex(
            dict_encoded.dictionary, _SPACED_WORD
        ).to_numpy(zero_copy_only=False)
        words = dict_encoded.dictionary.filter(is_word)
        non_words = dict_encoded.dictionary.filter(~is_word)
        encoded = pa.concat_arrays(
            [self._encode_together(words), self._encode_apart(non_words)]
        )
        positions = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        ids = encoded.take(positions).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode whitespace-prefixed words in one call; concatenating them in any order preserves their tokens."""
        data, offsets = utf8_bytes(words)
        ids = self._ids(data.tobytes().decode())
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )

    def _encode_apart(self, segments: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._ids(segment) for segment in segments.to_pylist()],
            pa.list_(pa.int32()),
        )

    def _ids(self, text: str) -> np.ndarray:
        if len(text) < _LONG_RUN:
            return self._encoding.encode_to_numpy(text, allowed_special="all").view(
                np.int32
            )
        parts = enumerate(self._long_run.split(text))
        encoders = (
            (self._unsplit if index % 2 else self._encoding, part)
            for index, part in parts
            if part
        )
        ids = [
            encoder.encode_to_numpy(part, allowed_special="all")
            for encoder, part in encoders
        ]
        return np.concatenate(ids).view(np.int32)

    @cached_property
    def _unsplit(self) -> Encoding:
        return Encoding(
            "white space",
            pat_str=r"\s+",
            mergeable_ranks=self._ordinary,
            special_tokens={},
        )


def _find_token_boundaries(
    data: np.ndarray, offsets: np.ndarray, special_starts: set[int]
) -> np.ndarray:
    """Return byte offsets that are token boundaries regardless of the surrounding text.

    These occur between texts, before a space or line feed adjacent to a visible ASCII character, and before a comma or
    period that follows a lowercase ASCII letter.
    """
    is_visible = (data > 32) & (data < 127)
    prev_bytes = data[:-2]
    curr_bytes = data[1:-1]
    # Whitespace before the next text or a special token is split as if it were at the end of the input.
    is_visible[offsets[offsets < len(data)]] = False
    for byte in special_starts:
        is_visible &= data != byte
    is_boundary = np.zeros(len(data) + 1, bool)
    interior = is_boundary[1 : len(curr_bytes) + 1]
    interior |= ((curr_bytes == ord(" ")) | (curr_bytes == ord("\n"))) & (
        is_visible[:-2] | is_visible[2:]
    )
    interior |= (
        ((curr_bytes == ord(",")) | (curr_bytes == ord(".")))
        & (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
