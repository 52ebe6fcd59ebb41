"""Token counts by greedy longest match, without building the pieces.

A trie over the vocabulary carries, like a string-matching automaton, a
failure link for every node: when the next character fits nowhere, the pieces
that greedy matching is now sure of are popped and the rest of the characters
is the node that the link points to.  The number of popped pieces is computed
with the link, so counting reads each character once and only adds numbers.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelforge.llm.words import split_words

#: Words a worker remembers with their counts; the memory starts anew beyond this.
REMEMBERED_WORDS = 300_000
#: Longer words, such as paragraphs without spaces, are counted anew each time.
REMEMBERED_LENGTH = 64


class LongestMatch:
    """Counts the pieces of a word under greedy longest match over ``pieces``.

    A character that no piece covers counts as one piece for each of its
    UTF-8 bytes, as tokenizers with byte fallback spell it.
    """

    def __init__(self, pieces: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    whole.append(False)
                node = self.children[node][c]
            whole[node] = node > 0
        self._link(whole)

    def _link(self, whole: list[bool]) -> None:
        """Failure link and popped count of each node, parents first.

        At a node that is a piece, that piece is popped and nothing is left.
        Elsewhere the parent's pops come first, then the node's character is
        read on from where they end.
        """
        self.fail, self.popped = [0] * len(self.children), [0] * len(self.children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in self.children[parent].items():
                queue.append(node)
                if whole[node]:
                    self.popped[node] = 1
                elif parent:
                    self.fail[node], n = self._step(self.fail[parent], c)
                    self.popped[node] = self.popped[parent] + n
                else:  # a first character that is no piece by itself
                    self.popped[node] = len(c.encode())

    def _step(self, node: int, c: str) -> tuple[int, int]:
        """The node after reading ``c``, and the pieces popped on the way."""
        n = 0
        while c not in self.children[node]:
            if not node:
                return 0, n + len(c.encode())
            n += self.popped[node]
            node = self.fail[node]
        return self.children[node][c], n

    def count(self, word: str) -> int:
        node = n = 0
        children, fail, popped = self.children, self.fail, self.popped
        for c in word:
            while c not in children[node]:
                if not node:
                    n += len(c.encode("utf-8", "replace"))
                    break
                n += popped[node]
                node = fail[node]
            else:
                node = children[node][c]
        while node:  # the end of the word
            n += popped[node]
            node = fail[node]
        return n


def load_pieces(model_file: str) -> list[str]:
    """The ordinary pieces of a ``sentencepiece`` model; word starts are marked by U+2581."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def count_tokens(docs: DataFrame, pieces: list[str], word_start: str = "\u2581") -> DataFrame:
    """``doc_id, n_words, n_tokens``: greedy longest-match pieces of every word, summed over the whole text.

    Every word is read with ``word_start`` before it.  Null and empty texts
    have no tokens; repeated rows and null ids are counted row by row; an
    empty table gives an empty result; other columns are ignored.  The
    vocabulary, whose size does not depend on the corpus, travels with the
    tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = LongestMatch(pieces), {}
        for batch in batches:
            n_words, n_tokens = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for row, text in enumerate(batch.column("text")):
                found = split_words(text.as_py() or "")
                n_words[row] = len(found)
                total = 0
                for word in found:
                    n = known.get(word)
                    if n is None:
                        n = automaton.count(word_start + word)
                        if len(known) >= REMEMBERED_WORDS:
                            known.clear()
                        if len(word) <= REMEMBERED_LENGTH:
                            known[word] = n
                    total += n
                n_tokens[row] = total
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), pa.array(n_tokens)], ["doc_id", "n_words", "n_tokens"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
