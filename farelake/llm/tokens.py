"""Token ids from a ``tokenizers`` file, inside a task."""

from __future__ import annotations

import codecs
import itertools
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from farelake.llm.batches import Words, to_list_array, text_slices

_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
# Latin letters, up to the word's end or an ASCII sign or digit. All other words consist of a rest alone.
_STEM_AND_REST = rf"^(?P<stem>{_LETTER}+)(?P<rest>(?:[[:punct:][:digit:]].*)?)$"
_PROBE_TEXTS = [
    " ".join(
        f"{letter}a{letter}{letter}, a{letter}?! a{letter}a"
        for letter in map(chr, range(33, 256))
    ),
    " It's  two\tLINES,\r\n\x0b\x0cisn't it... 12 ½ é ΟΔΟΣ 文字 ",
]
# A byte-level vocabulary spells a visible byte as its Latin-1 character, and the others from U+0100 on.
_NON_PRINTABLE_BYTES = sorted(
    {*range(256)} - {*map(ord, pre_tokenizers.ByteLevel.alphabet())}
)
_BYTE_SYMBOLS = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)
_MAX_CACHE_BYTES = 2**20
_STEMS_PER_CALL = 256
# The library needs about a hundred times a text's size while it encodes it.
_BYTES_PER_CALL = 2**16


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated or padded.

    A lower-casing BPE with word ends encodes each word on its own. For such a vocabulary only the
    distinct words go through the library, which is many times faster. Whether a vocabulary is of
    that kind is tried out on probe texts; any other is given the whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges_only = Tokenizer(self._tokenizer.model)
        self._merges_only.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(
            _BYTE_SYMBOLS[ord(" ")]
        )
        self._stems, self._rests = _TokenCache(self._merged), _TokenCache(self._whole)

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        word_ends = [
            number
            for token, number in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
        self._ends_word[word_ends] = True
        spells_every_byte = bool(suffix) and all(
            byte in vocabulary and byte + suffix in vocabulary
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        added = self._tokenizer.get_added_tokens_decoder().values()
        cuts_added = any(
            re.search(rf"^{_LETTER}|\s", token.content) or token.single_word
            for token in added
        )
        probes = pa.array(_PROBE_TEXTS)
        self.by_word = (
            spells_every_byte
            and not cuts_added
            and self._by_word(probes) == self._whole(probes)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each of some texts without nulls."""
        return self._by_word(texts) if self.by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            np.array(encoding.ids, np.uint32)
            for rows in text_slices(texts, _BYTES_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words = Words.between_spaces(texts)
        stems, rests = pc.extract_regex(words.distinct, _STEM_AND_REST).flatten()
        stems, stem_ids = self._stems.look_up(pc.utf8_lower(stems.fill_null("")))
        rests, rest_ids = self._rests.look_up(pc.coalesce(rests, words.distinct))

        parts = np.column_stack([stems, rests + len(stem_ids)])
        joined = pa.concat_arrays([stem_ids, rest_ids]).take(parts.ravel())
        return words.expand(
            to_list_array(joined.offsets.to_numpy()[::2], joined.values)
        )

    def _merged(self, stems: pa.Array) -> pa.ListArray:
        starts = np.arange(0, len(stems), _STEMS_PER_CALL)
        joined = pc.binary_join(
            to_list_array(np.append(starts, len(stems)), stems), " "
        )
        lines = (
            codecs.charmap_decode(line.as_buffer(), "strict", _BYTE_SYMBOLS)[0]
            for line in joined
        )
        encoded = (
            self._merges_only.encode_batch_fast([line], add_special_tokens=False)[0].ids
            for line in lines
        )
        ids = np.fromiter(itertools.chain.from_iterable(encoded), np.uint32)
        return to_list_array(
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1), ids
        )


class _TokenCache:
    """The ids of the parts of words met so far. Once full it keeps the earliest, among them the frequent."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode = encode
        self._parts = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.uint32()))

    def look_up(self, parts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Each part's row in a table of ids, and that table. Only parts that are new are encoded."""
        known = len(self._parts)
        coded = pa.concat_arrays(
            [self._parts, parts.cast(pa.string())]
        ).dictionary_encode()
        ids = pa.concat_arrays([self._ids, self._encode(coded.dictionary[known:])])
        kept = np.count_nonzero(
            np.cumsum(pc.binary_length(coded.dictionary)) <= _MAX_CACHE_BYTES
        )
        self._parts, self._ids = coded.dictionary[:kept], ids[:kept]
        return coded.indices.to_numpy()[known:], ids
