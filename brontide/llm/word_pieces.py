"""Count greedy WordPiece tokens in linear time, without materialising them.

The automaton is LinMaxMatch (Song et al., *Fast WordPiece Tokenization*, 2021). When the vocabulary
trie has no transition for a character, a failure link gives the node to resume from, and a
precomputed count gives the number of completed pieces. Matching never backtracks.
"""

import string
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from brontide.llm.batches import (
    ASCII_SEPARATORS,
    Texts,
    apply_text_udf,
    segment_sums,
    to_struct_array,
)
from brontide.llm.frames import with_struct_fields

CONTINUATION = "##"

_WORD_START, _WITHIN_WORD, _NOWHERE = 0, 1, -1


def read_word_pieces(path: Path | str) -> list[str]:
    """Load a WordPiece vocabulary, with continuation pieces prefixed by ``##``.

    The file either lists one piece per line or is a SentencePiece ``.model``. For the latter, every
    single-character piece may also start a word, as is usual in WordPiece vocabularies.
    """
    if Path(path).suffix != ".model":
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = SentencePieceProcessor(model_file=str(path))
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    word_pieces = [
        piece[1:] if piece[0] == "▁" else CONTINUATION + piece for piece in pieces
    ]
    return word_pieces + [piece for piece in pieces if len(piece) == 1]


class LongestMatchAutomaton:
    """A vocabulary trie with separate roots for word-initial and continuation pieces."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self.failure = [_NOWHERE] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for char, node in self.children[parent].items():
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _WITHIN_WORD, 1
                else:
                    self._link(parent, char, node)
                queue.append(node)

    def count(self, word: str) -> int:
        """Count the longest-match-first pieces of ``word``, or return 0 if matching fails."""
        children = self.children
        failure = self.failure
        popped = self.popped
        node, n_pieces = _WORD_START, 0
        for char in word:
            while char not in children[node]:
                node, n_pieces = failure[node], n_pieces + popped[node]
                if node == _NOWHERE:
                    return 0
            node = children[node][char]
        while node not in (_WITHIN_WORD, _NOWHERE):
            node, n_pieces = failure[node], n_pieces + popped[node]
        return n_pieces if node == _WITHIN_WORD else 0

    def _insert(self, piece: str) -> int:
        node = _WITHIN_WORD if piece.startswith(CONTINUATION) else _WORD_START
        for char in piece.removeprefix(CONTINUATION):
            if char not in self.children[node]:
                self.children[node][char] = len(self.children)
                self.children.append({})
            node = self.children[node][char]
        return node

    def _link(self, parent: int, char: str, node: int) -> None:
        """Set the node's failure link by following the parent's until one accepts ``char``."""
        fallback = self.failure[parent]
        n_pieces = self.popped[parent]
        while fallback != _NOWHERE and char not in self.children[fallback]:
            fallback, n_pieces = (
                self.failure[fallback],
                n_pieces + self.popped[fallback],
            )
        if fallback != _NOWHERE:
            self.failure[node], self.popped[node] = (
                self.children[fallback][char],
                n_pieces,
            )


def count_word_pieces(documents: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each row's full ``text``.

    Words are split on ASCII whitespace and control characters, and each ASCII punctuation mark is a
    word. Matching is case-sensitive, with no limit on word length. A word that cannot be tokenised
    counts as one unknown token. All counts are 0 for a null or empty text.
    """
    automaton = LongestMatchAutomaton(pieces)
    unknown_punct = bytes(
        ord(char) for char in string.punctuation if not automaton.count(char)
    )

    def count_tokens(strings: pa.Array) -> pa.Array:
        texts = Texts.of(strings)
        words = texts.words(ASCII_SEPARATORS)
        unique_words, word_ids = words.numbered()
        word_array = unique_words.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(automaton.count, word_array), np.int64, len(unique_words)
        )[word_ids]
        n_punct = segment_sums(texts.marks(string.punctuation.encode()), texts.bounds)
        n_unknown_words = segment_sums(counts == 0, words.bounds)
        return to_struct_array(
            n_words=words.counts() + n_punct,
            n_tokens=segment_sums(counts, words.bounds) + n_unknown_words + n_punct,
            n_unknown=n_unknown_words
            + segment_sums(texts.marks(unknown_punct), texts.bounds),
        )

    return_type = "struct<n_words:bigint,n_tokens:bigint,n_unknown:bigint>"
    return with_struct_fields(
        documents, apply_text_udf(count_tokens, col("text"), return_type)
    )
