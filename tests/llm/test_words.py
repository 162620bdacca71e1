import re

import numpy as np
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from emberwatch.llm.minhash import ShingleSets
from emberwatch.llm.words import (
    ALPHANUMERIC,
    NON_WHITESPACE,
    hash_ngrams,
    slice_batches,
    split_words,
    winnow,
)
from tests.llm.corpus import replace_random_words, lower, generate_text, shingles

TEXTS = st.lists(
    st.none() | st.text("aAbé😀\x00. \n\x0b\x1c", max_size=60), min_size=1, max_size=6
)
PATTERNS = {
    NON_WHITESPACE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@given(TEXTS, st.sampled_from(list(PATTERNS)))
@settings(derandomize=True, suppress_health_check=[HealthCheck.too_slow], deadline=None)
def test_split_words_matches_regex_tokenization(texts, char_class):
    words = split_words(pa.array(texts, pa.string()), char_class)
    pattern = re.compile(PATTERNS[char_class])
    matches = [
        (i, match)
        for i, text in enumerate(texts)
        for match in pattern.finditer(lower(text or ""))
    ]
    indices = np.arange(len(words.hashes))
    tokens = [word.decode() for word in words.spelled(indices).to_pylist()]
    token_spans = zip(
        words.text, tokens, *words.spans(indices, indices + 1), strict=True
    )
    assert list(token_spans) == [(i, match[0], *match.span()) for i, match in matches]
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes, strict=True)))
    )


@given(TEXTS, st.integers(1, 5))
@settings(derandomize=True, suppress_health_check=[HealthCheck.too_slow], deadline=None)
def test_shingle_counts_are_exact_and_digests_uniquely_identify_sets(
    texts, shingle_size
):
    sketches = ShingleSets.of_texts(
        pa.array(texts, pa.string()), shingle_size
    ).sketches(4)
    shingle_sets = [frozenset(shingles(text or "", shingle_size)) for text in texts]
    digests = sketches["digest"].to_pylist()
    assert sketches["n_shingles"].to_pylist() == list(map(len, shingle_sets))
    assert (
        len(set(shingle_sets))
        == len(set(digests))
        == len(set(zip(shingle_sets, digests, strict=True)))
    )


def test_minhash_estimate_is_unbiased_with_binomial_variance():
    z_scores = []
    for seed in range(200):
        pair = [
            generate_text(seed, 150),
            replace_random_words(generate_text(seed, 150), seed, 5),
        ]
        left, right = (shingles(text, 3) for text in pair)
        jaccard = len(left & right) / len(left | right)
        signatures = (
            ShingleSets.of_texts(pa.array(pair), 3)
            .sketches(200)["signature"]
            .to_pylist()
        )
        estimate = np.equal(
            *(np.frombuffer(signature, np.uint16) for signature in signatures)
        ).mean()
        z_scores.append((estimate - jaccard) / np.sqrt(jaccard * (1 - jaccard) / 200))
    assert abs(np.mean(z_scores)) < 0.25 and 0.8 < np.std(z_scores) < 1.2


@given(st.lists(st.lists(st.sampled_from("ab"), max_size=25), min_size=1, max_size=4))
@settings(derandomize=True, suppress_health_check=[HealthCheck.too_slow], deadline=None)
def test_winnow_selects_a_fingerprint_in_every_window(token_lists):
    words = split_words(pa.array([" ".join(tokens) for tokens in token_lists]))
    fingerprint_positions = set(winnow(words, hash_ngrams(words.hashes, 3), 3, 7))
    for text_start, text_end in zip(words.bounds, words.bounds[1:], strict=False):
        assert all(
            fingerprint_positions & set(range(start, start + 5))
            for start in range(text_start, text_end - 6)
        )


def test_slice_batches_preserves_rows_and_order():
    batch = pa.record_batch(
        {"text": ["a" * 30, None, "b" * 500, "", "c" * 30, "d" * 30]}
    )
    slices = list(slice_batches([batch, batch.slice(0, 0)], 50))
    assert len(slices) > 2 and pa.concat_batches(slices).equals(batch)
