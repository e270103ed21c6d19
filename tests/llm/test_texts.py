"""Test batched word splitting and hashing against processing each text individually."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from oncoloom.llm.texts import Texts

TEXT_COLUMN_STRATEGY = st.lists(
    st.none() | st.text("ab\0é \t\n\r\xa0", max_size=40), max_size=12
)


def make_texts(values):
    return Texts.of(pa.array(values, pa.string()))


@settings(deadline=None)
@given(TEXT_COLUMN_STRATEGY)
def test_splits_words_on_ascii_whitespace_and_text_boundaries(values):
    words = make_texts(values).words()
    expected = [(value or "").encode().split() for value in values]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    assert words.spelled.binaries().to_pylist() == sum(expected, [])


@settings(deadline=None)
@given(TEXT_COLUMN_STRATEGY)
def test_hash_covers_full_text_and_is_independent_of_batch(values):
    hashes = make_texts(values).hashes().tolist()
    assert hashes == [make_texts([value]).hashes().item() for value in values]
    assert len(set(hashes)) == len({value or "" for value in values})
