import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from churnloom.llm.texts import Texts

TEXTS = st.lists(st.text("ab é\n 　\t", max_size=30), max_size=6)


def extract_words(texts, block_bytes):
    words_per_text = [[] for _ in texts]
    for block in Texts.of(
        pa.array([text.encode() for text in texts], pa.binary())
    ).words(block_bytes):
        for words, start, end in zip(words_per_text, block.bounds, block.bounds[1:]):
            words += [
                word.decode() for word in block.distinct[block.indices[start:end]]
            ]
    return words_per_text


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 20))
def test_word_splitting_is_lossless_keeps_whitespace_runs_and_is_independent_of_block_size(
    texts, block_bytes
):
    actual = extract_words(texts, block_bytes)
    assert ["".join(words) for words in actual] == texts
    assert actual == extract_words(texts, 1000)
    assert not any(word[-1].isspace() for words in actual for word in words[:-1])


def test_texts_respects_arrow_slice_offset():
    texts = Texts.of(pa.array([b"skipped", b"ab", b"", b"c"]).slice(1))
    assert texts.data.tobytes() == b"abc" and np.array_equal(texts.sizes, [2, 0, 1])
