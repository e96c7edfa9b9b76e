"""Published tokenizers: ``.model`` files of sentencepiece and ``.json`` files of tokenizers.

The file is read where the job starts and travels with the tasks, so executors need no copy of it.
"""

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

Loaded = SentencePieceProcessor | Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

ENCODE_BATCH_SIZE = 200
# Punctuation right after a small letter. Cutting it off leaves far fewer distinct words.
TRAILING_PUNCTUATION_PATTERN = "([a-zß-öø-ÿ])([!-/:;?])"
COMBINING_ACCENT_PATTERN = "[\u0300-\u036f]"
PROBE_TEXT = " It's a probe,\tof 12 words...  (Ünïcode, e.g. 世界)\n"


@dataclass(frozen=True)
class TokenizerFile:
    """The ``content`` of a tokenizer's file."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read a file from a local folder, by default the one that ``TOKENIZER_DIR`` names."""
        return cls(
            name, Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_bytes()
        )

    @property
    def is_sentencepiece(self) -> bool:
        return self.name.endswith(".model")

    def load(self) -> Loaded:
        """The library's own object, without truncation or padding."""
        if self.is_sentencepiece:
            return SentencePieceProcessor(model_proto=self.content)
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def vocabulary_size(self) -> int:
        """One more than the greatest id."""
        loaded = self.load()
        return (
            loaded.get_piece_size()
            if self.is_sentencepiece
            else max(loaded.get_vocab().values()) + 1
        )

    def encoder(
        self, loaded: Loaded | None = None
    ) -> Callable[[list[str]], list[list[int]]]:
        """A function from texts to their ids, which adds no special tokens."""
        loaded = loaded or self.load()
        if self.is_sentencepiece:
            return lambda texts: loaded.encode(texts, num_threads=1)
        return lambda texts: [
            encoding.ids
            for encoding in loaded.encode_batch_fast(texts, add_special_tokens=False)
        ]


def _encode_by_distinct_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """For each text, the bytes that ``encode`` gives its words, end to end. It is given each distinct word once."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            split.offsets, encode(words.dictionary).take(words.indices)
        ),
        b"",
    )


class PackedEncoder:
    """Encodes UTF-8 texts to their ids as bytes, with the same result as the library.

    A vocabulary that marks the ends of words and ignores case and white space gives a word the same
    ids wherever it stands. With such a one each distinct word of a call is encoded once, which makes
    a call with many texts many times faster.
    """

    def __init__(self, file: TokenizerFile, id_type: np.dtype):
        loaded = file.load()
        self._encode = file.encoder(loaded)
        self._id_type = id_type
        suffix = (
            None
            if file.is_sentencepiece
            else getattr(loaded.model, "end_of_word_suffix", None)
        )
        if suffix:
            vocabulary = loaded.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    number
                    for piece, number in vocabulary.items()
                    if piece.endswith(suffix)
                ]
            ] = True
            # Added tokens and letters with combining accents do depend on their exact spelling.
            added = (
                re.escape(token.content)
                for token in loaded.get_added_tokens_decoder().values()
            )
            self._delicate = "|".join([COMBINING_ACCENT_PATTERN, *added])
        self._is_wordwise = bool(suffix) and self._by_word([PROBE_TEXT]) == self._whole(
            [PROBE_TEXT]
        )

    def __call__(self, texts: Iterable[bytes]) -> list[bytes]:
        decoded = (text.decode(errors="replace") for text in texts)
        return self._by_word(decoded) if self._is_wordwise else self._whole(decoded)

    def _whole(self, texts: Iterable[str]) -> list[bytes]:
        calls = (self._encode(list(some)) for some in batched(texts, ENCODE_BATCH_SIZE))
        return [
            array(self._id_type.char, ids).tobytes()
            for encoded in calls
            for ids in encoded
        ]

    def _by_word(self, texts: Iterable[str]) -> list[bytes]:
        def encode_spellings(spellings: pa.Array) -> pa.Array:
            plain = pc.replace_substring_regex(
                pc.ascii_lower(spellings), TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
            )
            is_delicate = pc.match_substring_regex(
                spellings, self._delicate, ignore_case=True
            )
            return _encode_by_distinct_word(
                pc.if_else(is_delicate, spellings, plain), self._encode_words
            )

        return _encode_by_distinct_word(
            pa.array(texts, pa.string()), encode_spellings
        ).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        packed = dict.fromkeys(words.to_numpy(zero_copy_only=False))
        for some in batched(
            [word for word in packed if word.isalpha()], ENCODE_BATCH_SIZE
        ):
            packed.update(zip(some, self._together(some), strict=True))
        others = [word for word, ids in packed.items() if ids is None]
        packed.update(zip(others, self._whole(others), strict=True))
        return pa.array(packed.values(), pa.binary())

    def _together(self, words: tuple[str, ...]) -> Iterator[bytes]:
        """Encode words of letters in one call, and tell them apart by the pieces that end a word."""
        (packed,) = self._whole([" ".join(words)])
        ends = np.flatnonzero(self._ends_word[np.frombuffer(packed, self._id_type)]) + 1
        if len(ends) != len(words):
            return iter(self._whole(words))
        return (
            packed[start:end]
            for start, end in pairwise([0, *(ends * self._id_type.itemsize).tolist()])
        )
