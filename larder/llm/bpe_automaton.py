"""A deterministic automaton that accepts exactly the token sequences that BPE produces.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from one state
that accepts any sequence of single symbols and applies one rewrite per merge (u, v), in rank order:

- wherever u can be followed by v, an arc uv is added with the same target as v;
- the u arcs are redirected to a new copy of their target state that has no v arc.

All arcs for a token share a target state, so the transition table stores one target per token and
a set of missing arcs per state. A state that lacks v never gets an arc for a later token whose left
part is v. Arc labels are assigned so these tokens form a contiguous range, keeping the sets small.

Words are scanned in batches, one symbol at a time. A trie matches tokens, and an arc is taken
whenever a full token matches and the state has an arc for it. Each word prefix has at most one
accepted path, so encoding takes linear time. The path that reaches the word's end is its encoding.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

import numpy as np

from larder.llm.ragged import lengths_to_offsets

Merge = tuple[str, str]

START = 0

_NO_LABEL = -1
_SYMBOL_BITS = 21


class TokenAutomaton:
    """A BPE automaton compiled from a `vocabulary` (token to ID) and its `merges` in rank order.

    Word-final tokens carry the `word_end` suffix, if the vocabulary uses one.
    """

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Sequence[Merge], word_end: str = ""
    ):
        labels, removed_ranges = _assign_token_labels(vocabulary, merges)
        missing_after = [array("i")] * len(labels)
        unreachable = set()
        for (left, right), (low, high) in zip(merges, removed_ranges):
            bounds = missing_after[labels[left]]
            if (
                left in unreachable
                or right in unreachable
                or bisect_right(bounds, labels[right]) % 2
            ):
                unreachable.add(left + right)
                continue
            missing_after[labels[left + right]] = missing_after[labels[right]]
            missing_after[labels[left]] = _union_range(bounds, low, high)

        states = {b"": START}
        targets = [
            states.setdefault(gaps.tobytes(), len(states)) for gaps in missing_after
        ]
        self._targets = np.array(targets)
        # Flatten all missing-arc ranges into one sorted array, offset by state ID * label count.
        self._missing = np.concatenate(
            [
                np.frombuffer(gaps, np.intc) + np.int64(n * len(labels))
                for gaps, n in states.items()
            ]
        )
        self._ids = np.array(
            [vocabulary[token] for token in sorted(labels, key=labels.get)]
        )
        reachable = {
            token: label for token, label in labels.items() if token not in unreachable
        }
        self._steps, self._spelled = _build_prefix_tables(reachable, word_end)

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of `words` and each word's start offset."""
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[offsets] = True
        labels, sources = self._arcs(symbols, is_boundary)

        on_path = np.zeros(len(symbols) + 1, bool)
        positions = np.flatnonzero(is_boundary)[1:]
        if (labels[positions] == _NO_LABEL).any():
            raise ValueError("the vocabulary cannot spell a word")
        while len(positions):
            on_path[positions] = True
            positions = sources[positions]
            positions = positions[~is_boundary[positions]]
        token_ends = np.flatnonzero(on_path)
        return self._ids[labels[token_ends]], token_ends.searchsorted(offsets, "right")

    def _arcs(
        self, symbols: np.ndarray, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the label and source of the incoming arc at each position between symbols."""
        labels, sources = np.full((2, len(is_boundary)), _NO_LABEL)
        states = np.full(len(is_boundary), START)
        # Each candidate has matched a token `prefix` from position `source` up to `pos`.
        source = pos = np.flatnonzero(is_boundary[:-1])
        prefix = np.zeros_like(pos)
        while len(pos):
            edge = prefix << _SYMBOL_BITS | symbols[pos]
            prefix = self._steps.searchsorted(edge, "right")
            matched = np.flatnonzero(self._steps[prefix - 1] == edge)
            source = source[matched]
            pos = pos[matched] + 1
            prefix = prefix[matched]
            is_word_end = is_boundary[pos]
            label = self._spelled[2 * prefix + is_word_end]

            complete = np.flatnonzero(label != _NO_LABEL)
            arc = states[source[complete]] * len(self._ids) + label[complete]
            accepted = complete[self._missing.searchsorted(arc, "right") % 2 == 0]
            labels[pos[accepted]], sources[pos[accepted]] = (
                label[accepted],
                source[accepted],
            )
            next_starts = pos[accepted[~is_word_end[accepted]]]
            states[next_starts] = self._targets[labels[next_starts]]

            active = np.flatnonzero(~is_word_end)
            source = np.concatenate([source[active], next_starts])
            pos = np.concatenate([pos[active], next_starts])
            prefix = np.concatenate([prefix[active], np.zeros_like(next_starts)])
        return labels, sources


def _build_prefix_tables(
    labels: Mapping[str, int], word_end: str
) -> tuple[np.ndarray, np.ndarray]:
    """Build a token trie, numbering prefixes by length and then lexicographically (0 is empty).

    The first array holds the sorted (prefix, symbol) edges that lead to prefixes 1, 2 and so on.
    The second holds two labels per prefix: one word-internal and one word-final.
    """
    inner = {
        token: n
        for token, n in labels.items()
        if not (word_end and token.endswith(word_end))
    }
    final = {
        t.removesuffix(word_end): n for t, n in labels.items() if t.endswith(word_end)
    }
    prefixes = {
        token[:end] for token in (*inner, *final) for end in range(len(token) + 1)
    }
    ordered = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
    prefix_ids = {prefix: prefix_id for prefix_id, prefix in enumerate(ordered)}
    edges = [
        prefix_ids[prefix[:-1]] << _SYMBOL_BITS | ord(prefix[-1])
        for prefix in ordered[1:]
    ]
    prefix_labels = [
        table.get(prefix, _NO_LABEL) for prefix in ordered for table in (inner, final)
    ]
    return np.array(edges), np.array(prefix_labels)


def _assign_token_labels(
    vocabulary: Mapping[str, int], merges: Sequence[Merge]
) -> tuple[dict[str, int], list[tuple[int, int]]]:
    """Return each token's label and the label range removed from each merge's new state.

    Tokens form a forest in which a merged token is a child of its left part. Labels are assigned
    in post-order: child subtrees first, in rank order, then the token itself.
    """
    merged = {left + right for left, right in merges}
    if len(merged) < len(merges) or not merged <= vocabulary.keys():
        raise ValueError("every merge must make a token of its own in the vocabulary")
    subtree_sizes = dict.fromkeys(vocabulary, 1)
    for left, right in reversed(merges):
        subtree_sizes[left] = subtree_sizes.get(left, 1) + subtree_sizes[left + right]

    labels = {}
    next_free = {}
    removed_ranges = []
    num_allocated = 0
    for symbol in (token for token in vocabulary if token not in merged):
        next_free[symbol], num_allocated = (
            num_allocated,
            num_allocated + subtree_sizes[symbol],
        )
        labels[symbol] = num_allocated - 1
    for left, right in merges:
        if left not in labels or right not in labels:
            raise ValueError(
                f"the merge of {left!r} and {right!r} comes before its parts"
            )
        removed_ranges.append((next_free[right], labels[right] + 1))
        next_free[left + right] = next_free[left]
        next_free[left] += subtree_sizes[left + right]
        labels[left + right] = next_free[left] - 1
    return labels, removed_ranges


def _union_range(bounds: array, low: int, high: int) -> array:
    """Return the union of [low, high) and the ranges in `bounds` (alternating starts and ends)."""
    first = bisect_left(bounds, low)
    last = bisect_right(bounds, high)
    new_bounds = [
        bound for bound, index in ((low, first), (high, last)) if index % 2 == 0
    ]
    return bounds[:first] + array(bounds.typecode, new_bounds) + bounds[last:]
