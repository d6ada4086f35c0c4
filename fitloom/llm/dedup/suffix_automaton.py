"""A generalized suffix automaton over passages of word hashes, for finding sequences that occur at least twice."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from itertools import chain

import numpy as np


def build_automaton(passages: Iterable[tuple[np.ndarray, int]]) -> bytes:
    """Build an automaton from (word hashes, occurrence count) pairs and serialize it as flat arrays.

    Construction is linear in the number of words, and the result takes at most about 70 bytes per word.
    """
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    end_counts = [0]

    def add_state(state_edges: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(state_edges)
        suffix_links.append(suffix_link)
        lengths.append(length)
        end_counts.append(0)
        return len(edges) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` followed by ``word``, cloning if needed."""
        target = edges[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        suffix_links[target] = clone = add_state(
            edges[target].copy(), suffix_links[target], lengths[state] + 1
        )
        while state >= 0 and edges[state][word] == target:
            edges[state][word] = clone
            state = suffix_links[state]
        return clone

    for words, occurrences in passages:
        last = 0
        for word in words.tolist():
            if word in edges[last]:
                last = get_or_clone_target(last, word)
            else:
                state, last = last, add_state({}, 0, lengths[last] + 1)
                while state >= 0 and word not in edges[state]:
                    edges[state][word] = last
                    state = suffix_links[state]
                if state >= 0:
                    suffix_links[last] = get_or_clone_target(state, word)
            end_counts[last] += occurrences
    return _serialize_automaton(
        edges, np.array(suffix_links), np.array(lengths), np.array(end_counts)
    )


def _serialize_automaton(
    edges: list[dict[int, int]],
    suffix_links: np.ndarray,
    lengths: np.ndarray,
    end_counts: np.ndarray,
) -> bytes:
    degrees = np.fromiter(map(len, edges), np.int64, len(edges))
    words = np.fromiter(chain.from_iterable(edges), np.uint64)
    targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int64)
    by_word = np.argsort(words)
    order = by_word[
        np.sort(
            np.repeat(np.arange(len(edges)), degrees)[by_word] << 32
            | np.arange(len(words))
        )
        % 2**32
    ]
    # A state occurs once per passage prefix that ends in it, plus at least once per incoming suffix link.
    is_repeated = end_counts + np.bincount(suffix_links[1:], minlength=len(edges)) > 1
    repeat_lengths = np.where(is_repeated, lengths, lengths[suffix_links.clip(0)])
    int_data = np.concatenate(
        [targets[order], suffix_links, lengths, repeat_lengths, [0], degrees.cumsum()]
    ).astype(np.int32)
    return (
        np.array([len(edges), len(words)], np.uint64).tobytes()
        + words[order].tobytes()
        + int_data.tobytes()
    )


def matching_statistics(automaton: bytes, words: np.ndarray) -> np.ndarray:
    """Return, for each word, the length of the longest sequence ending there that occurs at least twice in the passages."""
    view = memoryview(automaton)
    n_states, n_edges = view[:16].cast("Q")
    labels = view[16 : 16 + 8 * n_edges].cast("Q")
    int_data = view[16 + 8 * n_edges :].cast("i")
    targets = int_data[:n_edges]
    suffix_links, lengths, repeat_lengths, edge_offsets = (
        int_data[n_edges + section * n_states :] for section in range(4)
    )

    state = 0
    match_length = 0
    states = []
    match_lengths = []
    for word in words.tolist():
        while True:
            edge = edge_offsets[state]
            stop = edge_offsets[state + 1]
            if stop - edge > 1:
                edge = bisect_left(labels, word, edge, stop)
            if edge < stop and labels[edge] == word:
                state = targets[edge]
                match_length = match_length + 1
                break
            if not state:
                break
            state = suffix_links[state]
            match_length = lengths[state]
        states.append(state)
        match_lengths.append(match_length)
    return np.minimum(
        np.array(match_lengths, np.int32), np.asarray(repeat_lengths)[states]
    )
