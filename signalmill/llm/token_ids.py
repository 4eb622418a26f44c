"""Token ids from a ``tokenizers`` file, for batches of texts inside a task."""

import os
import re
from functools import partial
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from signalmill.llm.words import WHITE_SPACE, WordCache, Words

_LATIN_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(97, 123), *range(223, 256)])
    if letter.isalpha()
)
_PUNCTUATION = ".,:;!?#$%&*"
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([{_PUNCTUATION}]*)")
# A text on which the shortcuts give wrong ids for any tokenizer that minds case or white space.
_PROBE_TEXT = f" It's  A Trial,\n\tof 12 Words. {_LATIN_LETTERS} {_LATIN_LETTERS.upper()}, the{_PUNCTUATION} End "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that lower-cases and drops white space gives a word the same ids wherever it stands. Then each
    distinct word is encoded once, and plain ones go straight to the model, which is about eight times as fast.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(partial(_encode_words, self._tokenizer))
        trial = pa.array([_PROBE_TEXT])
        self._words_stand_alone = self._word_by_word(trial).equals(self._whole(trial))

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        return (
            self._word_by_word(texts) if self._words_stand_alone else self._whole(texts)
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            (_text_ids(self._tokenizer, text) for text in texts.to_pylist()),
            pa.list_(pa.int32()),
        )

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.ids(Words.split(texts, WHITE_SPACE))


def _text_ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    tokenize = tokenizer.model.tokenize
    splitter = tokenizer.pre_tokenizer
    spelling = {
        ord(letter): splitter.pre_tokenize_str(letter)[0][0]
        for letter in _LATIN_LETTERS
        if splitter
    }

    def ids(word: str) -> list[int]:
        plain = _PLAIN_WORD.fullmatch(word.lower())
        if plain is None:
            return _text_ids(tokenizer, word)
        letters, marks = plain.groups()
        tokens = tokenize(letters if letters.isascii() else letters.translate(spelling))
        return [token.id for token in (tokens + tokenize(marks) if marks else tokens)]

    return pa.array(map(ids, words), pa.list_(pa.int32()))
