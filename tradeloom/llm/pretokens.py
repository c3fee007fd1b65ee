r"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries.

The pre-tokens are the matches of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a pre-token starts at a given byte depends only on a few neighbouring bytes, so a whole batch
of texts is split by comparing shifted arrays, without allocating a Python object per match.
"""

import os
import sys

import numpy as np
import pyarrow as pa
import tiktoken

from tradeloom.llm.tasks import to_byte_buffer, from_byte_buffer

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _build_character_classes() -> np.ndarray:
    """Classify every code point, using the tokenizer's own regex engine to match its Unicode version."""
    all_chars = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    byte_ranks = {bytes([value]): value for value in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[_decode_code_points(bytes(matcher.encode_ordinary(all_chars)))] = (
            char_class
        )
    return classes


def _decode_code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")


class PreTokenizer:
    def __init__(self):
        self._classes = _build_character_classes()

    def split(
        self, texts: pa.LargeStringArray
    ) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return a flat array of all pre-tokens in order, and the offsets delimiting each text within it."""
        data, offsets = to_byte_buffer(texts)
        classes = self._byte_classes(data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[offsets] = True
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        _detach_last_spaces(is_start, data, classes, is_text_boundary)
        _detach_contractions(is_start, data, is_text_boundary)
        token_offsets = np.flatnonzero(is_start)
        return from_byte_buffer(data, token_offsets), np.searchsorted(
            token_offsets, offsets
        )

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(self._classes[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = _decode_code_points(data[non_ascii].tobytes())
        classes[non_ascii] = np.repeat(
            self._classes[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes


def _detach_last_spaces(
    is_start: np.ndarray,
    data: np.ndarray,
    classes: np.ndarray,
    is_text_boundary: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word. A space prefixes the word; any other is its own pre-token."""
    is_last_whitespace = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_boundary[1:-1]
    )
    is_prefix_space = is_last_whitespace & (data[:-1] == ord(" "))
    is_start[1:-1] &= ~is_prefix_space
    is_start[:-2] |= is_prefix_space
    standalone_offsets = np.flatnonzero(is_last_whitespace & ~is_prefix_space)
    while (is_continuation_byte := data[standalone_offsets] & 0xC0 == 0x80).any():
        standalone_offsets -= is_continuation_byte
    is_start[standalone_offsets] = True


def _detach_contractions(
    is_start: np.ndarray, data: np.ndarray, is_text_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True
