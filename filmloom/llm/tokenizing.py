"""Loading tokenizer files, and turning texts into token ids inside a task."""

from __future__ import annotations

import os
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from filmloom.errors import FilmloomError
from filmloom.llm.batches import WordCache, EncodedWords, lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_WORDS_PER_CALL = 500
_PROBE_TEXT = " It's 2  words,\tor\nthree: naïve\r\n\x0b\x0c?"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise FilmloomError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return str(Path(folder) / name)


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer that neither cuts nor pads. The file need only exist where the job starts."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_token_id_dtype(tokenizer: Tokenizer) -> str:
    """The narrowest NumPy type that holds every id."""
    return "<u2" if max(tokenizer.get_vocab().values()) < 2**16 else "<u4"


class DocumentEncoder:
    """Gives each text's ids, followed by ``end_id``, as little-endian bytes of ``dtype``.

    A tokenizer that drops white space gives a word the same ids wherever it stands. It is then asked once per
    distinct word, which is several times faster. Any other is given whole texts.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int, dtype: str):
        self._tokenizer = tokenizer
        self._end_id = end_id
        self._dtype = np.dtype(dtype)
        self._memo = WordCache(self._word_ids)
        whole = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_word = (
            whole == self._word_ids(_PROBE_TEXT.split()).flatten().to_pylist()
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._by_word:
            words = EncodedWords.of(texts)
            lists = self._memo(words.distinct).take(words.codes)
            bounds = lists.offsets.to_numpy()[words.bounds]
        else:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            lists = pa.array(
                [encoding.ids for encoding in encodings],
                pa.list_(pa.from_numpy_dtype(self._dtype)),
            )
            bounds = lists.offsets.to_numpy()
        ids = np.insert(lists.flatten().to_numpy(), bounds[1:], self._end_id)
        offsets = ((bounds + np.arange(len(bounds))) * self._dtype.itemsize).astype(
            np.int32
        )
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )

    def _word_ids(self, words: list[str]) -> pa.Array:
        ids = [np.empty(0, self._dtype)]
        lengths = [np.empty(0, np.int64)]
        for some in batched(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                some, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self._dtype))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(some))
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(lengths)).astype(np.int32),
            np.concatenate(ids),
        )
