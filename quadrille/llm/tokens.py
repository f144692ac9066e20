"""Encode texts as token ids using a ``tokenizers`` vocabulary."""

import string
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from quadrille.llm.frames import (
    BATCH_BYTES,
    to_byte_buffer,
    from_byte_buffer,
    text_slices,
)

ID_TYPE = np.dtype("<u4")
_CACHED_WORDS = 2_000_000
_WORDS_PER_CALL = 256
_SEPARATOR = "^"
_PROBE_TEXT = "It's  a probe:\tÉté, naïve (3.14)\n e-mail ΟΔΟΣ 中文 'll end "
_LETTERS = string.ascii_letters.encode()
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_LETTER = bytes(byte in _LETTERS for byte in range(256))
_STARTS_WORD = bytes(
    byte > ord(" ") and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)
)


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit token ids, without special tokens.

    Many tokenizers drop whitespace and encode each word independently. For these, each word is encoded once
    and cached, which produces the same ids several times faster. Other tokenizers receive the full text.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()
        self._separator = self._ids(_SEPARATOR.encode())
        per_word_ids = np.concatenate(
            [self._ids(word) for word in _PROBE_TEXT.encode().split()]
        )
        self._is_wordwise = (
            np.array_equal(self._ids(_PROBE_TEXT.encode()), per_word_ids)
            and len(self._separator) == 1
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text, treating nulls as empty strings."""
        for batch in text_slices(texts.fill_null(""), BATCH_BYTES):
            if self._is_wordwise:
                yield from (
                    ids.as_py()
                    for ids in self._look_up(pc.ascii_split_whitespace(batch))
                )
            else:
                yield from (
                    self._ids(text).tobytes()
                    for text in batch.cast(pa.binary()).to_pylist()
                )

    def _look_up(self, words: pa.ListArray) -> pa.Array:
        if len(self._known) > _CACHED_WORDS:
            # Frequent words tend to be cached first, so keep the older half and evict the rest.
            self._known = self._known[: _CACHED_WORDS // 2]
        dict_encoded = words.flatten().cast(pa.binary()).dictionary_encode()
        # Scan the cache against the batch's few distinct words to avoid building a hash table for the cache.
        cache_hits = self._known.filter(
            pc.is_in(self._known["word"], dict_encoded.dictionary)
        )
        new_words = dict_encoded.dictionary.filter(
            pc.invert(pc.is_in(dict_encoded.dictionary, cache_hits["word"]))
        )
        new_ids = [
            self._encode_words(batch)
            for batch in batched(new_words.to_pylist(), _WORDS_PER_CALL)
        ]
        new_entries = pa.table(
            {
                "word": new_words,
                "ids": pa.chunked_array(new_ids, pa.binary()).combine_chunks(),
            }
        )
        self._known = (
            pa.concat_tables([self._known, new_entries])
            if len(new_entries)
            else self._known
        )

        lookup = pa.concat_tables([cache_hits, new_entries])
        ids = (
            lookup["ids"]
            .combine_chunks()
            .take(
                pc.index_in(dict_encoded.dictionary, lookup["word"]).take(
                    dict_encoded.indices
                )
            )
        )
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _encode_words(self, words: tuple[bytes, ...]) -> pa.Array:
        """Encode all words in one tokenizer call and split the result on a separator token.

        Falls back to one call per word if a word contains the separator token.
        """
        word_ids = (
            self._ids(f" {_SEPARATOR} ".encode().join(words))
            .tobytes()
            .split(self._separator.tobytes())
        )
        if len(word_ids) != len(words) or any(
            len(ids) % ID_TYPE.itemsize for ids in word_ids
        ):
            word_ids = [self._ids(word).tobytes() for word in words]
        return pa.array(word_ids, pa.binary())

    def _ids(self, text: bytes) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


class ByteLevelEncoder(Encoder):
    """An :class:`Encoder` that extends word caching to byte-level BPE tokenizers, which preserve whitespace.

    These pre-tokenize with a fixed regex before applying merges. The regex always splits between an ASCII
    letter and a following ASCII non-letter, and before a space that precedes a word. Texts are split only
    at those boundaries, so concatenating the ids of the pieces gives the ids of the full text.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # Each character of a token represents one byte of text.
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(n) or "")
                for n in range(tokenizer.get_vocab_size())
            ]
        )

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and (pre_tokenizer.use_regex and not pre_tokenizer.add_prefix_space)
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                model.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
            )
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        for batch in text_slices(texts.fill_null(""), BATCH_BYTES):
            # An added token may span a word boundary, so the rare texts that contain one are tokenized unsplit.
            has_added_token = pa.repeat(False, len(batch))
            for token in self._added:
                has_added_token = pc.or_(
                    has_added_token, pc.match_substring(batch, token)
                )
            cached_ids = self._look_up(
                _split_at_word_boundaries(pc.if_else(has_added_token, "", batch))
            )
            for i, (ids, bypass_cache) in enumerate(
                zip(cached_ids.to_pylist(), has_added_token.to_pylist(), strict=True)
            ):
                yield (
                    self._ids(batch[i].as_buffer().to_pybytes()).tobytes()
                    if bypass_cache
                    else ids
                )

    def _encode_words(self, words: tuple[bytes, ...]) -> pa.Array:
        """Encode all words in one tokenizer call, recovering word boundaries from the token byte lengths."""
        texts = [word.decode(errors="replace") for word in words]
        [encoding] = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        word_ends = np.cumsum([0, *(len(text.encode()) for text in texts)])
        return from_byte_buffer(
            ids,
            self._token_bytes[ids].cumsum().searchsorted(word_ends, "right")
            * ID_TYPE.itemsize,
        )


def create_encoder(tokenizer: Tokenizer) -> Encoder:
    return (
        ByteLevelEncoder(tokenizer)
        if ByteLevelEncoder.suits(tokenizer)
        else Encoder(tokenizer)
    )


def _split_at_word_boundaries(texts: pa.Array) -> pa.ListArray:
    content, offsets = to_byte_buffer(texts)
    byte_values = np.frombuffer(content, np.uint8)
    is_letter, starts_word = (
        np.frombuffer(content.translate(table), bool)
        for table in (_IS_LETTER, _STARTS_WORD)
    )
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (byte_values[1:] < 128)
    is_boundary[:-2] |= (byte_values[:-1] == ord(" ")) & starts_word[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        boundaries.searchsorted(offsets), from_byte_buffer(content, boundaries)
    )
