"""Count tokens under a unigram model without materializing them.

The best segmentation of a prefix doesn't depend on what follows it. Each task therefore inserts its distinct words
into a trie, computes the Viterbi forward score once per node, and reads a word's token count from its last node.
Counting is a projection and needs no shuffle.
"""

import math
from array import array
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, lit, when

from churnloom.llm.columns import restore_columns, stash_columns, encode_utf8
from churnloom.llm.texts import Texts

MAX_TRIE_NODES = 1_000_000

# Longer prefixes are rarely shared, so they are scored but not cached in the trie.
_MAX_TRIE_DEPTH = 64
_CODE_POINT_BITS = 21
_SPACE_SYMBOL = "▁"
_BYTE_PENALTY = 10.0


class UnigramModel(NamedTuple):
    """The log-probability of each piece. Out-of-vocabulary characters fall back to one token per UTF-8 byte."""

    scores: Mapping[str, float]

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load pieces and scores from a SentencePiece model file.

        Unigram models store log-probabilities. BPE models store integer merge ranks instead, so their pieces are
        assigned probabilities by Zipf's law, in file order.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(is_reserved(i) for is_reserved in reserved_checks)
        ]
        scores = [processor.get_score(i) for i in ids]
        if all(score.is_integer() for score in scores):
            ranks = range(1, len(ids) + 1)
            harmonic_sum = sum(1 / rank for rank in ranks)
            scores = [-math.log(rank * harmonic_sum) for rank in ranks]
        return cls(
            {
                processor.id_to_piece(i).replace(_SPACE_SYMBOL, " "): score
                for i, score in zip(ids, scores)
            }
        )

    @property
    def fallback_score(self) -> float:
        return min(self.scores.values(), default=0.0) - _BYTE_PENALTY


class PrefixTrie:
    """A trie that caches the score and token count of each prefix's best segmentation. Node 0 is the root."""

    def __init__(self, model: UnigramModel, max_nodes: int = MAX_TRIE_NODES):
        self._max_nodes = max_nodes
        self._fallback_score = model.fallback_score
        self._longest_piece = max(map(len, model.scores), default=1)
        # Include the proper suffixes of every piece so that the backward search can stop at the first miss.
        suffixes = {
            piece[start:]: -math.inf
            for piece in model.scores
            for start in range(1, len(piece))
        }
        self._endings = suffixes | dict(model.scores)
        self._clear()

    def __len__(self) -> int:
        return len(self._counts)

    def count(self, word: str) -> int:
        """Return the token count of a word's most likely segmentation, breaking ties by fewest tokens."""
        if len(self._counts) > self._max_nodes:
            self._clear()
        children = self._children
        scores = self._scores
        counts = self._counts
        path = [0]
        for character in word:
            node = children.get(path[-1] << _CODE_POINT_BITS | ord(character))
            if node is None:
                break
            path.append(node)
        else:
            return counts[path[-1]]

        node = path[-1]
        prefix_states = deque(
            [(scores[path_node], counts[path_node]) for path_node in path],
            self._longest_piece,
        )
        for end in range(len(path), len(word) + 1):
            score, count = self._forward(word, end, prefix_states)
            prefix_states.append((score, count))
            if end <= _MAX_TRIE_DEPTH:
                children[node << _CODE_POINT_BITS | ord(word[end - 1])] = len(counts)
                node = len(counts)
                scores.append(score)
                counts.append(count)
        return count

    def _forward(self, word: str, end: int, prefix_states: deque) -> tuple[float, int]:
        """Compute the best score and token count of ``word[:end]`` from those of the preceding prefixes."""
        suffix_scores = self._endings
        best_score = -math.inf
        best_count = 0
        if suffix_scores.get(word[end - 1], best_score) == best_score:
            best_score = prefix_states[-1][0] + self._fallback_score
            best_count = prefix_states[-1][1] + len(word[end - 1].encode())
        for length, (score, count) in enumerate(reversed(prefix_states), 1):
            piece_score = suffix_scores.get(word[end - length : end])
            if piece_score is None:
                break
            score += piece_score
            if score > best_score or score == best_score and count + 1 < best_count:
                best_score, best_count = score, count + 1
        return best_score, best_count

    def _clear(self) -> None:
        self._children, self._scores, self._counts = (
            {},
            array("d", [0.0]),
            array("i", [0]),
        )


def count_tokens(
    docs: DataFrame,
    model: UnigramModel,
    text: str = "text",
    max_trie_nodes: int = MAX_TRIE_NODES,
) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens`` for each full text, replacing any existing columns with those names.

    Each text is prefixed with a space, as in SentencePiece, and split into pre-tokens: words with their leading
    whitespace. Null and empty texts count as 0. All rows are preserved, including duplicates. A task resets its trie
    once it exceeds ``max_trie_nodes``, which bounds memory use without affecting the counts.
    """

    @arrow_udf("pre_tokens long, tokens long")
    def token_totals(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = PrefixTrie(model, max_trie_nodes)
        for column in columns:
            pre_token_counts, token_counts = np.zeros((2, len(column)), np.int64)
            for words in Texts.of(column).words():
                pre_token_counts += np.diff(words.bounds)
                token_counts += words.totals(
                    np.array(
                        [
                            trie.count(word.decode(errors="replace"))
                            for word in words.distinct
                        ]
                    )
                )
            yield pa.StructArray.from_arrays(
                [pre_token_counts, token_counts], ["pre_tokens", "tokens"]
            )

    prefixed_text = when(col(text) != "", concat(lit(" "), text))
    counted = stash_columns(docs, totals=token_totals(encode_utf8(prefixed_text)))
    return restore_columns(
        counted, docs, n_pre_tokens="totals.pre_tokens", n_tokens="totals.tokens"
    )
