"""Split texts into passages and extract a fixed-length, language-agnostic feature vector for each."""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from churnloom.llm.texts import Texts, segment_positions

PASSAGE_BYTES = 512

# A word trigram counts as repeated if it occurs more than once in a context window of this many passages of a text.
CONTEXT_PASSAGES = 128

_BLOCK_PASSAGES = 2048
_WORD_BUCKETS = 64
_MAX_WORD_LENGTH = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte classes whose relative frequencies are features. Control characters form an additional class. The last three
# are UTF-8 continuation bytes, lead bytes of two-byte sequences, and lead bytes of longer sequences.
_BYTE_CLASSES = (
    *(
        character.encode()
        for character in string.ascii_lowercase + string.punctuation + " \n"
    ),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    range(0x80, 0xC0),
    range(0xC0, 0xE0),
    range(0xE0, 0x100),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next((k for k, byte_class in enumerate(_BYTE_CLASSES, 1) if b in byte_class), 0)
        for b in range(256)
    ]
)

NUM_FEATURES = _NUM_BYTE_CLASSES + _MAX_WORD_LENGTH + _WORD_BUCKETS + 4


def count_passages(texts: Texts) -> np.ndarray:
    """Return the number of equal-sized passages in each text. An empty text has none."""
    return -(-texts.sizes // PASSAGE_BYTES)


def extract_passage_features(texts: Texts) -> Iterator[np.ndarray]:
    """Yield feature matrices of bounded size, with one row per passage in input order."""
    counts = count_passages(texts)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    positions = segment_positions(counts)
    starts = (
        texts.bounds[text_indices]
        + positions * texts.sizes[text_indices] // counts[text_indices]
    )
    passages = Texts(texts.data, np.append(starts, len(texts.data)))
    context_ids = np.arange(len(positions)) - positions % CONTEXT_PASSAGES
    _, block_starts = np.unique(context_ids // _BLOCK_PASSAGES, return_index=True)
    for start, end in pairwise([*block_starts, len(positions)]):
        yield _featurize_block(passages.part(start, end), context_ids[start:end])


def _featurize_block(passages: Texts, context_ids: np.ndarray) -> np.ndarray:
    num_passages = len(context_ids)
    byte_to_passage = np.repeat(np.arange(num_passages), passages.sizes)
    starts, lengths = _word_spans(passages)
    word_to_passage = byte_to_passage[starts]
    word_hashes = _word_hashes(passages.data, starts, lengths)
    word_count = np.bincount(word_to_passage, minlength=num_passages).clip(1)

    def sqrt_histogram(
        passage_ids: np.ndarray,
        buckets: np.ndarray,
        num_buckets: int,
        totals: np.ndarray,
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * num_buckets + buckets, minlength=num_passages * num_buckets
        ).reshape(num_passages, num_buckets)
        return np.sqrt(counts / totals[:, None])

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_passage[mask], minlength=num_passages) / word_count

    def lag_hashes(offset: int) -> np.ndarray:
        lagged = np.zeros_like(word_hashes)
        lagged[offset:] = word_hashes[:-offset] * (
            word_to_passage[offset:] == word_to_passage[:-offset]
        )
        return lagged

    trigram_hashes = (
        lag_hashes(2) * _HASH_MULTIPLIER + lag_hashes(1)
    ) * _HASH_MULTIPLIER + word_hashes
    return np.column_stack(
        [
            sqrt_histogram(
                byte_to_passage,
                _BYTE_TO_CLASS[passages.data],
                _NUM_BYTE_CLASSES,
                passages.sizes,
            ),
            sqrt_histogram(
                word_to_passage,
                lengths.clip(max=_MAX_WORD_LENGTH) - 1,
                _MAX_WORD_LENGTH,
                word_count,
            ),
            sqrt_histogram(
                word_to_passage,
                ((word_hashes >> 32) * _WORD_BUCKETS >> 32).astype(np.int64),
                _WORD_BUCKETS,
                word_count,
            ),
            word_fraction(word_hashes == lag_hashes(1)),
            word_fraction(_is_repeated(word_hashes, word_to_passage)),
            word_fraction(_is_repeated(trigram_hashes, context_ids[word_to_passage])),
            passages.sizes / PASSAGE_BYTES,
        ]
    )


def _word_spans(passages: Texts) -> tuple[np.ndarray, np.ndarray]:
    in_word = passages.data > ord(" ")
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
    continues_word[passages.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts


def _word_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word from its length and its first and last eight bytes."""
    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    excess_bits = (8 * (8 - lengths).clip(0)).astype(np.uint64)
    head, tail = (
        uint64_windows[offsets] << excess_bits
        for offsets in (starts, starts + (lengths - 8).clip(0))
    )
    mixed = head * _HASH_MULTIPLIER + tail + lengths.astype(np.uint64)
    return (mixed ^ mixed >> 32) * _HASH_MULTIPLIER


def _is_repeated(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their group."""
    _, inverse, counts = np.unique(
        hashes + group_ids.astype(np.uint64), return_inverse=True, return_counts=True
    )
    return counts[inverse] > 1
