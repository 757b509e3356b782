"""Byte-level pre-tokenization: split a batch of texts into the words within which BPE merges apply.

A word is a run of letters, digits or other symbols, including any leading space; an English contraction
suffix such as 's or 'll; or a run of whitespace. The last whitespace character before a word is attached to
that word if it is a space, and otherwise becomes a separate word.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from payloom.llm.arrays import RaggedArray, concat_ranges, sliding_byte_windows

_LETTER, _DIGIT, _MARK, _SPACE = range(4)

# Contraction suffixes that are split off as separate words.
_CONTRACTION_SUFFIXES = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class PreTokenizer:
    def __init__(self):
        self._kinds: dict[str, int] = {}

    def word_starts(self, texts: RaggedArray) -> np.ndarray:
        """Return a boolean mask of word starts over the UTF-8 bytes, with one extra entry for the end."""
        data = texts.values
        categories = self._byte_kinds(texts.values)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[texts.bounds] = True
        is_word_start = is_text_start.copy()
        is_word_start[1:-1] |= categories[1:] != categories[:-1]

        last_spaces = np.flatnonzero(
            (categories == _SPACE) & is_word_start[1:] & ~is_text_start[1:]
        )
        is_word_start[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
        for _ in range(2):
            last_spaces -= data[last_spaces] >> 6 == 0b10
        is_word_start[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
        remaining_bytes = (
            texts.bounds[np.searchsorted(texts.bounds, apostrophes, "right")]
            - apostrophes
        )
        lookahead = sliding_byte_windows(data, "S3")[apostrophes]
        for suffix in _CONTRACTION_SUFFIXES:
            matches = apostrophes[
                np.strings.startswith(lookahead, suffix)
                & (remaining_bytes >= len(suffix))
            ]
            is_word_start[matches + 1] = False
            is_word_start[matches + len(suffix)] = True
        return is_word_start

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the category of the character that each byte belongs to."""
        ascii_categories = [self._kind(chr(code)) for code in range(128)]
        categories = np.array(ascii_categories + [_MARK] * 128, np.uint8)[data]
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = (
            2
            + (data[lead_offsets] >= 0xE0).astype(np.int64)
            + (data[lead_offsets] >= 0xF0)
        )
        packed_chars = sliding_byte_windows(data, "<u4")[lead_offsets] & (
            (1 << 8 * widths) - 1
        )
        unique_chars, inverse = np.unique(
            packed_chars.astype("<u4"), return_inverse=True
        )
        multibyte_categories = [
            self._kind(char_bytes.decode(errors="replace"))
            for char_bytes in unique_chars.view("S4")
        ]
        categories.put(
            concat_ranges(lead_offsets, widths),
            np.repeat(np.uint8(multibyte_categories)[inverse], widths),
            mode="clip",
        )
        return categories

    def _kind(self, character: str) -> int:
        """Classify a character via `tokenizers` (cached), since Unicode versions disagree on what is a letter."""
        if character not in self._kinds:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            examples = {_LETTER: "a", _DIGIT: "1", _MARK: "!"}
            matches = (
                category
                for category, example in examples.items()
                if len(pre_tokenize(example + character)) == 1
            )
            self._kinds[character] = next(matches, _SPACE)
        return self._kinds[character]
