import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortline.llm.batches import iter_slices
from cohortline.llm.words import ngram_hashes, split_words
from tests.llm.corpora import words_of

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text()
    | st.text("aAb é.\n", max_size=60)
    | st.text("ab", max_size=30),
    min_size=1,
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    decoded_words = [word.decode() for word in words.spellings().to_pylist()]
    assert [
        decoded_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(words_of, texts))


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_ngrams_map_one_to_one_to_hashes(texts, ngram_size):
    ngrams_per_text = [
        [
            tuple(words[i : i + ngram_size])
            for i in range(max(len(words) - ngram_size + 1, bool(words)))
        ]
        for words in map(words_of, texts)
    ]
    hashes, offsets = ngram_hashes(pa.array(texts, pa.string()), ngram_size)
    all_ngrams = [ngram for ngrams in ngrams_per_text for ngram in ngrams]
    assert np.diff(offsets).tolist() == list(map(len, ngrams_per_text))
    assert len(set(all_ngrams)) == len(set(hashes)) == len(set(zip(all_ngrams, hashes)))


@settings(deadline=None)
@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_slices_cover_all_items_within_size_budget(sizes, budget):
    batches = [
        sizes[batch_slice]
        for batch_slice in iter_slices(np.array(sizes, np.int64), budget)
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(batch and sum(batch[:-1]) < budget for batch in batches)
