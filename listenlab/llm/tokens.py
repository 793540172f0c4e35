"""Batch tokenization with sentence boundary offsets."""

import os
import re
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from listenlab.llm.arrays import lengths_to_offsets, slices_by_size
from listenlab.sources import filesystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A sentence ends at a newline or at one of these delimiters.
_SENTENCE_DELIMITERS = (". ", "! ", "? ")
_SENTENCE_END_PATTERN = re.compile(
    "|".join(map(re.escape, ("\n", *_SENTENCE_DELIMITERS)))
)
# A plain word is a run of Latin, Greek or Cyrillic letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PUNCTUATION = '.,;:!?"#$%&*+-)]'
_PROBE_TEXT = " One twö,  ThRee.\nFour's\t5 6\r\n\vΟΔΟΣ\f" + " ".join(
    f"end{s}{s}" for s in _PUNCTUATION
)
_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenStream:
    """Concatenated token ``ids``, with the token offsets of text boundaries and sentence ends."""

    ids: np.ndarray
    text_bounds: np.ndarray
    sentence_ends: np.ndarray


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON file into a string that can be serialized with the tasks.

    ``path`` is a URI or a local path. A bare file name is resolved against ``$TOKENIZER_DIR``.
    """
    if not os.path.dirname(path):
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"set {TOKENIZER_DIR_ENV_VAR}, or give the whole path of {path}"
            )
        path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], path)
    return filesystem.read_text(
        spark, path if ":/" in path else f"file:{os.path.abspath(path)}"
    )


def tokenize(texts: Sequence[bytes], tokenizer_json: str, eos_id: int) -> TokenStream:
    """Tokenize texts without truncation or added special tokens, appending ``eos_id`` to each."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = (
        _encode_by_word if _supports_per_word_encoding(tokenizer) else _encode_by_text
    )
    ids, text_bounds, sentence_ends = encode(texts, tokenizer)
    id_dtype = np.promote_types(ids.dtype, np.min_scalar_type(eos_id))
    interior_ends = sentence_ends[~np.isin(sentence_ends, text_bounds)]
    return TokenStream(
        ids=np.insert(ids.astype(id_dtype, copy=False), text_bounds[1:], eos_id),
        text_bounds=text_bounds + np.arange(len(text_bounds)),
        sentence_ends=interior_ends + np.searchsorted(text_bounds, interior_ends) - 1,
    )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether encoding words and punctuation separately matches encoding the full text."""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if any(
        set(token) <= set(f"{_LETTERS}{_PUNCTUATION}") or len(token.split()) != 1
        for token in added_tokens
    ):
        return False
    return _encode_by_word([_PROBE_TEXT.encode()], tokenizer)[0].tolist() == _ids(
        tokenizer, _PROBE_TEXT
    )


def _encode_by_text(
    texts: Sequence[bytes], tokenizer: Tokenizer
) -> tuple[np.ndarray, ...]:
    ids, sentence_ends, token_offset = [], [], 0
    for text in (text.decode(errors="replace") for text in texts):
        encoding = tokenizer.encode(text, add_special_tokens=False)
        char_ends = [
            match.start() + 1 for match in _SENTENCE_END_PATTERN.finditer(text)
        ]
        token_starts = [start for start, _ in encoding.offsets]
        sentence_ends.append(token_offset + np.searchsorted(token_starts, char_ends))
        ids.append(np.array(encoding.ids, np.uint32))
        token_offset += len(encoding)
    return (
        np.concatenate(ids),
        lengths_to_offsets(list(map(len, ids))),
        np.concatenate(sentence_ends),
    )


def _encode_by_word(
    texts: Sequence[bytes], tokenizer: Tokenizer
) -> tuple[np.ndarray, ...]:
    """Encode each distinct word once, which cuts the tokenizer's input by about 90%."""
    words, word_bounds, sentence_counts = _dictionary_encode_words(texts)
    ids_by_word = _encode_words(words.chunks[-1].dictionary, tokenizer)
    # Arrow's pool would otherwise retain the memory freed above, leaving it unavailable to NumPy.
    pa.default_memory_pool().release_unused()

    ids = []
    sentence_lengths = []
    id_dtype = np.min_scalar_type(tokenizer.get_vocab_size())
    for chunk, bounds in zip(words.chunks, word_bounds, strict=True):
        encoded = ids_by_word.take(chunk.indices)
        ids.append(
            encoded.flatten().cast(pa.from_numpy_dtype(id_dtype)).to_numpy().copy()
        )
        sentence_lengths.append(np.diff(encoded.offsets.to_numpy()[bounds]))
    sentence_bounds = lengths_to_offsets(np.concatenate(sentence_lengths))
    return (
        np.concatenate(ids),
        sentence_bounds[lengths_to_offsets(sentence_counts)],
        sentence_bounds,
    )


def _dictionary_encode_words(
    texts: Sequence[bytes],
) -> tuple[pa.ChunkedArray, list[np.ndarray], list[int]]:
    """Split texts into words and dictionary-encode them in chunks that share one dictionary.

    Returns the words, each chunk's sentence boundaries as word offsets, and the number of
    sentences in each text.
    """
    chunks, word_bounds, sentence_counts = [], [], []
    for batch_slice in slices_by_size(texts, _BYTES_PER_BATCH):
        sentences = [_split_sentences(text) for text in texts[batch_slice]]
        sentence_counts += map(len, sentences)
        flat_sentences = pa.array(
            [sentence for text in sentences for sentence in text], pa.string()
        )
        words = pc.ascii_split_whitespace(flat_sentences)
        chunks.append(words.flatten())
        word_bounds.append(words.offsets.to_numpy())
    return pa.chunked_array(chunks).dictionary_encode(), word_bounds, sentence_counts


def _split_sentences(text: bytes) -> list[str]:
    decoded = text.decode(errors="replace")
    for delimiter in _SENTENCE_DELIMITERS:
        decoded = decoded.replace(delimiter, f"{delimiter[0]}\n")
    return decoded.split("\n")


def _encode_words(words: pa.StringArray, tokenizer: Tokenizer) -> pa.ListArray:
    """Return the token ids of each word.

    Normalization and pre-tokenization cost several times more than the tokenizer's model, so the
    letters of plain words are normalized with a lookup table and passed directly to the model.
    """
    letter_map = _build_normalized_letter_map(tokenizer)
    letters = "".join(map(chr, letter_map))
    suffixes = pc.utf8_ltrim(words, letters)
    is_plain = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
    stems = pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), "")
    joined_stems = pc.binary_join(
        pa.ListArray.from_arrays([0, len(stems)], stems), "\n"
    )[0].as_py()
    stems = pc.split_pattern([joined_stems.translate(letter_map)], "\n").flatten()

    model = tokenizer.model
    encoded_parts = [
        _encode_distinct(
            stems, lambda stem: [token.id for token in model.tokenize(stem)]
        ),
        _encode_distinct(
            pc.if_else(is_plain, suffixes, words),
            lambda remainder: _ids(tokenizer, remainder),
        ),
    ]
    interleaved = pa.concat_arrays(encoded_parts).take(
        np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    )
    return pa.ListArray.from_arrays(
        interleaved.offsets.to_numpy()[::2], interleaved.values
    )


def _build_normalized_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter to its normalized, pre-tokenized form, omitting letters that split a word."""
    letter_map = {}
    for letter in _LETTERS if tokenizer.pre_tokenizer else ():
        word = f"a{letter}a"
        word = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        (piece, _), *other_pieces = tokenizer.pre_tokenizer.pre_tokenize_str(word)
        if not other_pieces and piece[0] == piece[-1] == "a":
            letter_map[ord(letter)] = piece[1:-1]
    return letter_map


def _encode_distinct(
    texts: pa.StringArray, encode: Callable[[str], list[int]]
) -> pa.ListArray:
    dict_array = texts.dictionary_encode()
    ids, offsets = array("I"), array("i", [0])
    for text in dict_array.dictionary.to_numpy(zero_copy_only=False):
        ids.fromlist(encode(text))
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids)).take(
        dict_array.indices
    )
