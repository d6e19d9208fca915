"""ProbMinHash signatures (Ertl, 2020) and the probability Jaccard similarity they estimate.

Each shingle generates a Poisson process with a rate equal to its weight, and each arrival is
assigned to a random register. A register stores the shingle with the earliest arrival. Two texts
then match in a register with a probability equal to their probability Jaccard similarity.
"""

import numpy as np

from larder.llm.ragged import owners
from larder.llm.words import GOLDEN_GAMMA, ShingleSets, mix64

_ARRIVALS_PER_STEP = 1 << 16
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)


def generate_arrivals(
    shingles: np.ndarray, start: int, count: int, num_registers: int
) -> tuple[np.ndarray, ...]:
    """Return exponential waiting times and registers for `count` arrivals from index `start`.

    A shingle's arrivals are seeded only by its hash, so they are the same in every text.
    """
    counters = np.arange(start + 1, start + count + 1, dtype=np.uint64)
    bits = mix64(shingles[:, None] + counters * GOLDEN_GAMMA)
    waits = -np.log(((bits >> _HALF_BITS).view(np.int64) + 0.5) / 2.0**32)
    return waits, (
        (bits & _LOW_HALF_MASK) * np.uint64(num_registers) >> _HALF_BITS
    ).view(np.int64)


def compute_signatures(shingle_sets: ShingleSets, num_registers: int) -> np.ndarray:
    """Return one row of `num_registers` shingle hashes per text, or zeros if it has no shingles.

    A shingle is dropped once its arrival time reaches the maximum over its text's registers. With
    m registers, a text of n shingles therefore needs about n + m * ln(m) arrivals instead of n * m.
    """
    num_texts = len(shingle_sets.offsets) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    text_ids = owners(shingle_sets.offsets)
    shingles = shingle_sets.hashes
    weights = shingle_sets.counts
    prev_elapsed = np.zeros(len(shingles))
    num_generated = 0
    while len(shingles):
        count = min(max(_ARRIVALS_PER_STEP // len(shingles), 1), num_registers)
        waits, registers = generate_arrivals(
            shingles, num_generated, count, num_registers
        )
        num_generated += count
        waits[:, 0] += prev_elapsed
        elapsed = waits.cumsum(axis=1) if count > 1 else waits
        times = (elapsed / weights[:, None]).ravel()
        flat_registers = (registers + (text_ids * num_registers)[:, None]).ravel()
        np.minimum.at(min_times, flat_registers, times)
        min_indices = np.flatnonzero(times == min_times[flat_registers])
        signatures[flat_registers[min_indices]] = shingles[min_indices // count]

        stop_times = min_times.reshape(num_texts, num_registers).max(axis=1)
        active = np.flatnonzero(times[count - 1 :: count] < stop_times[text_ids])
        text_ids = text_ids[active]
        shingles = shingles[active]
        weights = weights[active]
        prev_elapsed = elapsed[active, -1]
    return signatures.reshape(num_texts, num_registers)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of consecutive registers to an LSH key, using a different seed per band."""
    banded = signatures.reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for register in range(banded.shape[2]):
        keys = mix64(keys + banded[:, :, register])
    return keys


def probability_jaccard(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Compute the exact similarity of two non-empty weighted sets sorted in ascending order.

    It is the sum over common elements i of 1 / sum_j max(x_j / x_i, y_j / y_i) (Moulton and
    Jiang, 2018), and equals the plain Jaccard similarity if no element is repeated. When sorted
    by x_j / y_j, the maximum is the second term up to i and the first term after it.
    """
    indices = np.minimum(other_shingles.searchsorted(shingles), len(other_shingles) - 1)
    is_common = other_shingles[indices] == shingles
    x = weights[is_common].astype(float)
    y = other_weights[indices[is_common]].astype(float)
    total = int(weights.sum())
    other_total = int(other_weights.sum())
    if total == len(shingles) and other_total == len(other_shingles):
        return len(x) / (total + other_total - len(x))
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = total - x.cumsum()
    y_prefix_sum = other_total - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
