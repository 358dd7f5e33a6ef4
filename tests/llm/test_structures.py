"""Tests for executor-side array algorithms and data structures against naive reference implementations."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartloom.llm import arrays, bk_trees, collisions, cube, rans, token_blocks
from cartloom.llm.cuckoo import CuckooFilter
from cartloom.llm.fm_index import FmIndex, build_suffix_array
from cartloom.llm.links import compute_spanning_edges
from cartloom.llm.tasks import rebatch_by_bytes
from cartloom.llm.word_arrays import split_words
from cartloom.llm.words import ALNUM_TRANSLATION_TABLE
from tests.llm import brute_force

fast_settings = settings(
    max_examples=80, deadline=None, derandomize=True, database=None
)


@fast_settings
@given(st.lists(st.none() | st.text()), st.integers(0, 3))
def test_split_words_matches_regex_tokenizer(texts, offset):
    words = split_words(
        pa.array(texts, pa.string()).slice(offset), ALNUM_TRANSLATION_TABLE
    )
    actual = arrays.to_lists(
        words.vocabulary.take(words.codes).cast(pa.string()), words.counts
    )
    assert actual.to_pylist() == [
        brute_force.tokenize_alphanumeric(text) for text in texts[offset:]
    ]


@fast_settings
@given(
    st.lists(st.lists(st.none() | st.binary(max_size=9), max_size=9)),
    st.integers(1, 20),
)
def test_rebatch_splits_after_row_that_reaches_byte_limit(batches, limit):
    input_batches = [
        pa.record_batch({"text": pa.array(batch, pa.binary())}) for batch in batches
    ]
    output_batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(input_batches, "text", limit)
    ]
    sizes = [[max(len(text or b""), 1) for text in batch] for batch in output_batches]
    assert sum(output_batches, []) == sum(batches, []) and all(output_batches)
    assert all(sum(batch[:-1]) < limit for batch in sizes) and all(
        sum(batch) >= limit for batch in sizes[:-1]
    )


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_spanning_edges_point_to_smallest_node_in_component(edges):
    actual = compute_spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    component_ids = brute_force.connected_component_ids(list(range(31)), edges)
    assert dict(zip(*actual.values())) == {
        node: root for node, root in enumerate(component_ids) if node != root
    }


@pytest.mark.parametrize("radius", [1, 4, 40])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    sizes = np.array([1, 300, 2, 97])
    noise = np.bitwise_and.reduce(rng.integers(-(2**63), 2**63, (5, 400)))
    fingerprints = rng.choice([0, -1, 2**62 + 12345], 400) ^ noise
    tree_ids = arrays.parent_indices(sizes)
    edges = bk_trees.build_trees(fingerprints, sizes)
    actual = bk_trees.search(fingerprints, edges, sizes, fingerprints, tree_ids, radius)
    pairs = [
        (int(fingerprints[a]), int(fingerprints[b]))
        for a, b in np.argwhere(tree_ids[:, None] == tree_ids)
    ]
    assert sorted(zip(*actual)) == sorted(
        (a, b) for a, b in pairs if 0 < ((a ^ b) % 2**64).bit_count() <= radius
    )
    assert len(set(zip(tree_ids, edges))) == len(edges)


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 5000)
    sizes = np.array([5000])
    visits = []
    edges = bk_trees.build_trees(fingerprints, sizes)
    distance = bk_trees.distance
    monkeypatch.setattr(
        bk_trees,
        "distance",
        lambda left, right: visits.append(len(left)) or distance(left, right),
    )
    bk_trees.search(
        fingerprints, edges, sizes, fingerprints[:100], np.zeros(100, int), 4
    )
    assert sum(visits) < 0.25 * 100 * 5000


@pytest.mark.parametrize(
    "units, spread", [(0, 1), (1, 1), (3, 0), (40, 0), (40, 1), (3000, 2)]
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_units_undecided(
    units, spread
):
    rng = np.random.default_rng(units)
    sizes = np.floor(rng.lognormal(3, spread, units))
    probs = rng.choice([0, 1e-7, 0.3, 0.9, 1], units)
    flight_probs = cube.run_flight_phase(probs, sizes, rng)
    assert cube.is_undecided(
        flight_probs
    ).sum() <= 2 and flight_probs.sum() == pytest.approx(probs.sum())
    assert flight_probs @ sizes == pytest.approx(probs @ sizes)
    sample = cube.land(flight_probs, sizes)
    assert (
        not cube.is_undecided(sample).any()
        and abs((sample - probs) @ sizes) <= sizes.max(initial=0) / 2
    )


def test_flight_phase_preserves_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probs = np.array([0.1, 0.2, 0.5, 0.5, 0.7, 0.9, 0.35, 0.6])
    sizes = np.array([1000, 1, 30, 30, 0, 200, 45, 7])
    assert np.mean(
        [cube.run_flight_phase(probs, sizes, rng) for _ in range(1500)], 0
    ) == pytest.approx(probs, abs=0.04)


@pytest.mark.parametrize("members", [3600, 4200])
def test_cuckoo_filter_deletes_only_requested_keys_even_over_capacity(members):
    keys, absent_keys = np.split(
        np.random.default_rng(0).integers(-(2**63), 2**63, 100_000), [members]
    )
    cuckoo = CuckooFilter(1024)
    cuckoo.update(keys, keys[:0])
    cuckoo = CuckooFilter(1024, cuckoo.to_bytes())
    assert (
        cuckoo.might_hold(keys).all() and cuckoo.might_hold(absent_keys).mean() < 5e-4
    )
    cuckoo.update(keys[:0], keys[::2])
    assert (
        cuckoo.might_hold(keys[1::2]).all() and cuckoo.might_hold(keys[::2]).sum() <= 2
    )
    cuckoo.update(keys[:0], keys[1::2])
    assert cuckoo.to_bytes() == CuckooFilter(1024).to_bytes()


@fast_settings
@given(
    st.lists(st.sampled_from([0, 1, 5]), max_size=40),
    st.integers(1, 4),
    st.lists(st.lists(st.integers(-1, 5), min_size=1, max_size=4), min_size=1),
    st.sampled_from([1, 5, 16]),
)
def test_fm_index_locates_every_occurrence(prefix, repeats, phrases, sample_every):
    text = prefix * repeats + [6]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )
    index = FmIndex.from_bytes(FmIndex.build(np.array(text), sample_every).to_bytes())
    starts, counts = index.search(
        np.concatenate(phrases), np.array([len(phrase) for phrase in phrases])
    )
    actual = zip(
        arrays.parent_indices(counts),
        index.locate(arrays.concat_ranges(starts, counts)),
    )
    candidates = itertools.product(enumerate(phrases), range(len(text)))
    assert sorted(actual) == [
        (i, pos)
        for (i, phrase), pos in candidates
        if text[pos : pos + len(phrase)] == phrase
    ]


@pytest.mark.parametrize(
    "count, alphabet", [(0, 5), (1, 1), (3000, 1), (1025, 2), (200_003, 70_000)]
)
def test_rans_round_trips_and_compresses_near_entropy_bound(count, alphabet):
    symbols = np.random.default_rng(count).zipf(1.3, count) % alphabet
    counts = np.bincount(symbols, minlength=alphabet)
    table = rans.FrequencyTable.from_counts(counts)
    states, words = rans.encode(symbols, table)
    assert (rans.decode(states, words, count, table) == symbols).all()
    assert (
        32 * len(words)
        <= 1.01 * sum(freq * math.log2(count / freq) for freq in counts[counts > 0])
        + 32
    )


def test_rans_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="missing"):
        rans.encode(
            np.array([0, 1]), rans.FrequencyTable.from_counts(np.array([4, 0, 1]))
        )


def test_unpack_detects_block_corruption():
    block = token_blocks.Block(
        pa.array([7, None]), np.array([60, 30]), np.arange(90) % 3
    )
    table, wrong_table = (
        rans.FrequencyTable.from_counts(np.array(counts))
        for counts in ([1, 1, 1], [1, 2, 1])
    )
    packed = token_blocks.pack(block, table)
    assert [part.tolist() for part in token_blocks.unpack(packed, table)] == [
        part.tolist() for part in block
    ]
    bit_flipped = [
        packed[:pos] + bytes([packed[pos] ^ 4]) + packed[pos + 1 :]
        for pos in range(len(packed))
    ]
    for data, freq_table in [
        *zip([*bit_flipped, packed[:-9], b""], itertools.repeat(table)),
        (packed, wrong_table),
    ]:
        with pytest.raises(token_blocks.DamagedBlock):
            token_blocks.unpack(data, freq_table)


@pytest.mark.parametrize("points", [1, 127, 128, 300])
def test_collision_counts_match_brute_force(points):
    queries, targets = np.split(
        np.round(np.random.default_rng(points).normal(size=(200 + points, 9)) * 4) / 4,
        [200],
    )
    actual = np.vstack(
        [counts for _, counts in collisions.count_collisions(queries, targets, 0.5)]
    )
    assert (actual == (np.abs(queries[:, None] - targets) <= 0.5).sum(2)).all()


@pytest.mark.parametrize("projections", [1, 2, 64, 255])
def test_self_join_counts_collisions_for_any_number_of_projections(projections):
    sketches = np.random.default_rng(projections).integers(
        0, 256, (300, projections), np.int16
    )
    batches = list(collisions.count_collisions(sketches, None, 60))
    assert len(batches) > 1 and batches[-1][0].stop == len(sketches)
    for row_slice, counts in batches:
        assert (
            counts
            == (
                np.abs(sketches[row_slice, None] - sketches[: row_slice.stop]) <= 60
            ).sum(2)
        ).all()


def test_required_collisions_meets_target_recall_at_threshold():
    deltas = np.random.default_rng(0).normal(0, math.sqrt(2 - 2 * 0.9), (40_000, 48))
    counts = (np.abs(deltas) <= collisions.half_width(0.9)).sum(1)
    required = collisions.required_collisions(48, 0.95)
    assert (counts >= required).mean() >= 0.95 > (counts > required).mean()
