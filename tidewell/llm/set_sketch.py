"""SetSketch (Ertl, 2021): a compact, mergeable sketch for estimating set similarity.

Each element generates exponentially spaced points, each assigned to a random register. A register
stores the truncated logarithm of its minimum point. The sketch of a union is the register-wise
maximum, and the fraction of equal registers in two sketches approximates their Jaccard similarity.
"""

import numpy as np

from tidewell.llm.arrays import GOLDEN_GAMMA, mix, parent_indices, bits_to_uniform

NUM_REGISTERS = 192

# The paper's settings for 16-bit registers: logarithm base and point rate.
_BASE, _RATE = 1.001, 20.0

# Maximum probability that a pair exactly at the threshold shares no LSH band.
_MAX_FALSE_NEGATIVE_RATE = 1e-6

# Reject a pair if the log-likelihood ratio of its estimate to the threshold exceeds this, in nats.
_MAX_LOG_RATIO = 18.0


def compute_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. Empty sets produce all zeros."""
    elements = np.concatenate(sets)
    set_ids = parent_indices(list(map(len, sets)))
    minima = np.full((len(sets), NUM_REGISTERS), np.inf)
    last_points, n_draws = np.zeros(len(elements)), 0
    while len(elements):
        draw_indices = np.arange(n_draws + 1, n_draws * 3 // 2 + 2, dtype=np.uint64)
        bits = mix(elements + GOLDEN_GAMMA * draw_indices[:, None])
        points = last_points - np.log(bits_to_uniform(bits)).cumsum(axis=0)
        registers = (((bits & 0xFFFFFF) * NUM_REGISTERS) >> 24).view(np.int64)
        np.minimum.at(
            minima.ravel(),
            (set_ids * NUM_REGISTERS + registers).ravel(),
            points.ravel(),
        )
        # Points only increase, so an element past all of its set's minima cannot update a register.
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        n_draws += len(draw_indices)
    levels = np.floor(1 - np.log(minima / (_RATE * NUM_REGISTERS)) / np.log(_BASE))
    return levels.clip(0, 2**16 - 1).astype(np.uint16)


def choose_band_width(threshold: float) -> int:
    """Return the most registers per band with a false negative rate <= 1e-6 at the threshold."""
    widths = range(1, NUM_REGISTERS + 1)
    valid_widths = (
        width
        for width in widths
        if (1 - threshold**width) ** (NUM_REGISTERS // width)
        <= _MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def compute_band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Compute each sketch's LSH keys by hashing every band's index and register values."""
    n_bands = NUM_REGISTERS // width
    keys = mix(np.arange(1, n_bands + 1, dtype=np.uint64))
    for offset in range(width):
        keys = mix(keys + sketches[:, offset : n_bands * width : width])
    return keys.view(np.int64)


def estimate_jaccard(
    sketch: np.ndarray,
    size: int,
    others: np.ndarray,
    other_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate Jaccard similarity to each other sketch, and whether it could reach `threshold`.

    The joint maximum likelihood estimate uses the set sizes and the counts of greater, equal and
    smaller registers, which is more informative than the equal count alone. This is the paper's
    closed form for a base near 1.
    """
    n_greater = np.count_nonzero(sketch > others, axis=1)
    n_less = np.count_nonzero(sketch < others, axis=1)
    n_equal = NUM_REGISTERS - n_greater - n_less
    u = size / (size + other_sizes)
    v = other_sizes / (size + other_sizes)
    u_term = u * u * (n_equal + n_less)
    v_term = v * v * (n_equal + n_greater)
    root = np.sqrt((u_term - v_term) ** 2 + 4 * n_less * n_greater * (u * v) ** 2)
    estimate = (u_term + v_term - root) / (2 * NUM_REGISTERS * u * v)

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        probs = np.array([u - v * similarity, v - u * similarity, similarity]).clip(
            min=1e-12
        )
        return (np.array([n_greater, n_less, n_equal]) * np.log(probs)).sum(axis=0)

    log_ratio = log_likelihood(estimate) - log_likelihood(
        np.maximum(estimate, threshold)
    )
    return estimate, log_ratio <= _MAX_LOG_RATIO
