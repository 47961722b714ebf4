"""Token ids of whole columns of texts, from public tokenizer files.

Words repeat, so a batch of texts is cut at single blanks between words, which
no token crosses, and each distinct chunk is encoded once. The ids of a text are
then gathered from the ids of its chunks; they equal those of encoding the text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A blank beside other white space: there, chunks can't be told by the blank alone.
_IRREGULAR = r" [\s\x1c-\x1f\x{85}\x{180e}\p{Z}]|[\s\x1c-\x1f\x{85}\x{180e}\p{Z}] "
_BETWEEN_WORDS = re.compile(r" (?=\S)(?<=\S )")
#: Latin letters, then marks that every split pattern keeps as one piece.
_PLAIN_WORD = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*#&%$|]*)")

#: Bytes of text encoded at once.
TEXT_AT_ONCE = 8 << 20
#: Words whose ids a worker remembers between batches.
REMEMBERED_WORDS = 400_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ragged_take(flat: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The concatenated rows ``rows`` of a ragged array."""
    starts = np.cumsum(lengths) - lengths
    taken = lengths[rows]
    shift = starts[rows] - (np.cumsum(taken) - taken)
    return flat[np.repeat(shift, taken) + np.arange(taken.sum())]


def split_chunks(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct chunks, the chunk codes of all texts in order, and the number of chunks per text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    parts = pc.split_pattern(texts, " ")
    odd = np.flatnonzero(pc.match_substring_regex(texts, _IRREGULAR).to_numpy(zero_copy_only=False))
    if len(odd):
        own = pa.array([_BETWEEN_WORDS.split(texts[int(i)].as_py()) for i in odd], parts.type)
        order = np.arange(len(texts))
        order[odd] = len(texts) + np.arange(len(odd))
        parts = pa.concat_arrays([parts, own]).take(pa.array(order))
    counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    words = coded.dictionary.to_pylist()
    first = np.cumsum(counts) - counts
    leading, at = np.unique(codes[first], return_inverse=True)
    codes[first] = len(words) + at
    return [" " + w for w in words] + [words[i] for i in leading], codes, counts


def packed_ids(ids: Iterable[int]) -> bytes:
    """Ids as 32-bit integers. Kept in this form they take a fraction of a list's memory."""
    return array("i", ids).tobytes()


class ChunkedEncoder:
    """Ids of a batch of texts, given a function from a list of distinct chunks to the packed ids of each."""

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]]):
        self._encode = encode_chunks

    def __call__(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and their number per text; ``end_id`` is appended to every text."""
        if not len(texts):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        chunks, codes, counts = split_chunks(texts)
        ids = list(self._encode(chunks))
        if end_id is not None:
            codes = np.insert(codes, np.cumsum(counts), len(ids))
            counts = counts + 1
            ids.append(packed_ids((end_id,)))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        first = np.cumsum(counts) - counts
        return ragged_take(flat, lengths, codes), np.add.reduceat(lengths[codes], first)


def _byte_symbols() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def library_encoder(path: str) -> ChunkedEncoder:
    """Encoder for a ``tokenizers`` file with byte-level symbols, one per worker and file.

    Plain words go straight to the library's merge model; the library's whole
    path, with its normalising and splitting, takes everything else.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    model, symbols = tokenizer.model, _byte_symbols()
    keeps_blank = bool(tokenizer.encode(" ", add_special_tokens=False).ids)
    lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"

    @lru_cache(maxsize=10_000)
    def whole(text: str) -> bytes:
        return packed_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    blank_symbol = symbols[ord(" ")] if keeps_blank else ""
    words: dict[str, bytes] = {}

    def encode(chunk: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(chunk)
        if not plain:
            return whole(chunk)
        blank, word, marks = plain.groups()
        if lowers:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(symbols)
        if blank:
            word = blank_symbol + word
        ids = words.get(word)
        if ids is None:
            if len(words) > REMEMBERED_WORDS:
                words.clear()
            ids = words[word] = packed_ids([token.id for token in model.tokenize(word)])
        return ids + whole(marks) if marks else ids

    return ChunkedEncoder(lambda chunks: [encode(chunk) for chunk in chunks])
