"""Split batches of text into dictionary-encoded words so each distinct word is processed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedWords(NamedTuple):
    """Words in text order, stored as `vocabulary` indices (`codes`) and source row indices."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split texts on ASCII whitespace. The vocabulary may contain an unused empty string."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(word_lists).to_numpy())
    is_word = codes != encoded.dictionary.index("").as_py()
    return TokenizedWords(encoded.dictionary, codes[is_word], rows[is_word])
