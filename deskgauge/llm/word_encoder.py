"""Word-level tokenization with a cache, so that repeated words are tokenized only once."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from deskgauge.llm.batches import batch_by_weight, release_memory

ID_TYPE = "<u4"
MAX_CACHED_WORDS = 130_000
BYTES_PER_CALL = 1_000

# Separates words in a batched call. Words containing its last character are encoded individually.
_MARKER = b" ~"
_VISIBLE, _LETTER = 1, 2


def _build_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Map byte pairs to the character class they end, and bytes to the classes they split after."""
    end_flags = np.zeros((256, 256), np.uint8)
    end_flags[:, 0x21:0x7F] = end_flags[:, 0x80:0xC0] = _VISIBLE
    for character in map(chr, range(0x21, 0x3001)):
        *leading_bytes, last_byte = character.encode()
        index = (leading_bytes[-1] if leading_bytes else slice(None), last_byte)
        if character.isspace():
            end_flags[index] = 0
        elif character.isalpha() and character <= "ÿ":
            end_flags[index] |= _LETTER
    start_flags = np.zeros(256, np.uint8)
    start_flags[list(b" \n")] = _VISIBLE
    start_flags[list(b".,:;!?")] = _LETTER
    return end_flags.ravel(), start_flags


_ENDS, _STARTS = _build_boundary_tables()


def find_word_boundaries(body: bytes) -> np.ndarray:
    """Return the byte offsets in a UTF-8 text that no token spans, including its start and end.

    Boundaries fall before a space or line feed that follows a visible character, and before
    punctuation that follows a Latin letter. A word therefore includes its leading whitespace.
    """
    return np.flatnonzero(_boundary_mask(body))


def _boundary_mask(body: bytes) -> np.ndarray:
    padded = b"\0\0" + body + b"\0"
    byte_pairs = np.ndarray(len(body) + 1, ">u2", padded, strides=1)
    is_boundary = (
        _ENDS[byte_pairs] & _STARTS[np.frombuffer(padded, np.uint8, offset=2)] > 0
    )
    is_boundary[[0, -1]] = True
    return is_boundary


class WordEncoder:
    """Produces the same IDs as the tokenizer, packed as bytes, provided no token spans two words."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[bytes, bytes] = {}
        self._marker = self._ask(_MARKER)
        # Parsing a tokenizer peaks at more than twice the memory it retains afterwards.
        release_memory()

    def texts(self, bodies: Sequence[bytes]) -> list[bytes]:
        """Return the packed token IDs for each UTF-8 text in a batch."""
        joined = b"".join(bodies)
        text_offsets = np.cumsum([0, *map(len, bodies)])
        if not joined:
            return list(bodies)
        is_boundary = _boundary_mask(joined)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        # Use the system memory pool so Arrow can reuse the memory that NumPy has just freed.
        pool = pa.system_memory_pool()
        words = pc.dictionary_encode(words, memory_pool=pool)

        encoded_words = self.words(words.dictionary.to_pylist())
        encoded_words = pa.array(encoded_words, pa.large_binary(), memory_pool=pool)
        _, offsets, packed = pc.take(
            encoded_words, words.indices, memory_pool=pool
        ).buffers()
        ends = np.frombuffer(offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ].tolist()
        return [packed[start:end].to_pybytes() for start, end in pairwise(ends)]

    def words(self, words: Sequence[bytes]) -> list[bytes]:
        """Return the packed token IDs for each word, tokenizing only cache misses."""
        if len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        batchable_words = []
        for word in set(words).difference(self._known):
            if (
                word[:1] in b" \n"
                and _MARKER[-1] not in word
                and not word.decode()[-1].isspace()
            ):
                batchable_words.append(word)
            else:
                self._known[word] = self._ask(word).tobytes()
        for batch in batch_by_weight(batchable_words, BYTES_PER_CALL):
            self._known.update(zip(batch, self._ask_together(batch)))
        return list(map(self._known.__getitem__, words))

    def _ask(self, body: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [body.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _ask_together(self, words: list[bytes]) -> list[bytes]:
        token_ids = self._ask(_MARKER.join(words))
        split_points = [
            -1,
            *np.flatnonzero(token_ids == self._marker[0]).tolist(),
            len(token_ids),
        ]
        if len(self._marker) > 1 or len(split_points) != len(words) + 1:
            return [self._ask(word).tobytes() for word in words]
        packed = token_ids.tobytes()
        width = token_ids.itemsize
        return [
            packed[(left + 1) * width : right * width]
            for left, right in pairwise(split_points)
        ]
