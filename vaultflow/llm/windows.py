"""Names and anchors of fixed-length windows over a sequence, in numpy.

A sequence is an array of 64-bit unit names (one per byte or per word).  The name of a
longer stretch is built from the names of two shorter ones at a growing offset, so a name
of length ``n`` takes ``log2(n)`` passes.  Equal stretches always get equal names; two
different ones share a 64-bit name with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

import numpy as np

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_SHIFT = np.uint64(31)
_POSITION_BITS = 20
CHUNK = 1 << 18  # windows handled at once; bounds the memory of very long sequences

#: a fixed random name for each byte value
BYTE_NAMES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One name for each ordered pair of names."""
    out = left * _MIX[0]
    out += right
    out ^= out >> _SHIFT
    out *= _MIX[1]
    return out


def stretch_names(units: np.ndarray, length: int) -> np.ndarray:
    """Name of the stretch of ``length`` units that starts at each position.

    Names of length ``h`` at positions ``p`` and ``p + h`` give the name of length ``2h``
    at ``p``; the last step pairs two names that overlap when ``length`` is no power of two.
    """
    names, have = units, 1
    while have < length:
        step = min(have, length - have)
        names = pair_names(names[:-step], names[step:])
        have += step
    return names


def window_anchors(gram_names: np.ndarray, grams: int) -> np.ndarray:
    """For each window of ``grams`` consecutive grams, the position of its anchor: the gram
    with the smallest name, the leftmost on ties.

    The choice depends on nothing outside the window, so equal windows have their anchors
    at equal offsets.  Consecutive windows mostly share an anchor.
    """
    position = np.arange(len(gram_names), dtype=np.uint64)
    low = np.uint64((1 << _POSITION_BITS) - 1)
    keys = (gram_names & ~low) | position
    have = 1
    while have < grams:
        step = min(have, grams - have)
        keys = np.minimum(keys[:-step], keys[step:])
        have += step
    return (keys & low).astype(np.int64)


def anchored_runs(units: np.ndarray, window: int, gram: int):
    """Split the windows of a sequence into runs that share an anchor.

    Yields arrays ``(core, whole, first, last, anchor)`` chunk by chunk: the windows of a
    run start at ``first`` to ``last``; ``core`` names the gram at ``anchor``, and
    ``whole`` all the text from the first window to the last together with the anchor's
    place in it.  Every window belongs to exactly one run.
    """
    total = len(units) - window + 1
    for at in range(0, max(total, 0), CHUNK):
        part = units[at:at + CHUNK + window - 1]
        grams = stretch_names(part, gram)
        names = window_names(part, window, gram, grams)
        anchor = window_anchors(grams, window - gram + 1)
        starts = np.flatnonzero(np.diff(anchor, prepend=-1))
        ends = np.append(starts[1:], len(anchor)) - 1
        place = ((anchor[starts] - starts) * window + (ends - starts)).astype(np.uint64)
        run = pair_names(pair_names(names[starts], names[ends]), place)
        yield grams[anchor[starts]], run, starts + at, ends + at, anchor[starts] + at


def window_names(units: np.ndarray, window: int, gram: int, grams: np.ndarray | None = None) -> np.ndarray:
    """Name of each window, built on the names of its grams."""
    names, have = (stretch_names(units, gram) if grams is None else grams), gram
    while have < window:
        step = min(have, window - have)
        names = pair_names(names[:-step], names[step:])
        have += step
    return names
