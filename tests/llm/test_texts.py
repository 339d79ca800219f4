"""Check that batch tokenization matches applying a regular expression to each text."""

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.llm.texts import ALPHANUMERIC, NON_SPACE, portions, split_words

TEXTS = st.lists(
    st.none() | st.text("aZ9 \t\n-_\x00\x1f\x7fÉ😀 ", max_size=12), max_size=8
)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([NON_SPACE, ALPHANUMERIC]))
def test_split_words_matches_regex_on_sliced_batch(texts, word_class):
    words = split_words(pa.array(["before", *texts], pa.string())[1:], word_class)
    actual = [
        words.vocabulary.take(words.ids[start:end]).to_pylist()
        for start, end in pairwise(words.offsets)
    ]
    assert actual == [
        [word.encode().lower() for word in re.findall(f"{word_class}+", text or "")]
        for text in texts
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 30))
def test_chunks_cover_each_text_exactly_once(texts, chunk_size):
    assert [
        text
        for chunk in portions(pa.array(texts, pa.string()), chunk_size)
        for text in texts[chunk]
    ] == texts
