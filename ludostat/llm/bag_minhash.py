"""BagMinHash: signatures whose agreement estimates the weighted Jaccard similarity of bags.

Every element has a Poisson process of points on a strip of time and weight.  A
point counts if it lies below the element's weight, so a heavier element has
more points, and two bags share those below the smaller of both weights.  Each
point belongs to one component of the signature, which keeps its earliest.
The weight axis is cut at 1, 2, 4, 8 and so on: each part has a process of its
own, only parts below the weight are visited, and the last part's points are
thinned to the exact weight.
"""

import numpy as np

from ludostat.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _parts(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each element and each part below its weight: element, key, and the part's low end."""
    elements = np.arange(len(keys))
    found, low = [(elements, np.zeros(len(keys), np.int64))], 1
    while len(left := elements[weights > low]):
        found.append((left, np.full(len(left), low)))
        low *= 2
    element = np.concatenate([e for e, _ in found])
    lows = np.concatenate([f for _, f in found])
    return element, mix(keys[element] + lows.astype(np.uint64) * _STEP), lows


def bag_minhash(keys: np.ndarray, weights: np.ndarray, bags: np.ndarray, n_bags: int,
                size: int = 128) -> np.ndarray:
    """Signatures of ``n_bags`` bags, given distinct elements with whole weights and their bag.

    Points come in order of time.  All points up to a bag's time limit are
    drawn, and the limit doubles for bags with a component still later than it,
    so the result is exactly the earliest point of each component.  An empty
    bag has infinities.
    """
    element, state, low = _parts(keys, weights)
    bag, room = bags[element], weights[element] - low
    width = np.maximum(low, 1)
    total = np.bincount(bags, weights, n_bags)
    limit = (np.log(size) + 4) / np.maximum(total, 1)
    earliest = np.full(n_bags * size, np.inf)
    time = np.zeros(len(state))
    draw = np.zeros(len(state), np.uint64)

    def advance(at: np.ndarray) -> None:
        state[at] += _STEP
        draw[at] = mix(state[at])
        share = ((draw[at] >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
        time[at] -= np.log(share) / (size * width[at])

    live = np.arange(len(state))
    advance(live)
    while len(live):
        due = live[time[live] <= limit[bag[live]]]
        while len(due):
            spot = mix(draw[due] ^ _STEP)
            inside = (spot >> np.uint64(32)).astype(np.int64) % width[due] < room[due]
            hit = due[inside]
            component = (spot[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
            np.minimum.at(earliest, bag[hit] * size + component, time[hit])
            advance(due)
            due = due[time[due] <= limit[bag[due]]]
        late = earliest.reshape(n_bags, size).max(axis=1, initial=0) > limit
        live = live[late[bag[live]]]
        limit[late] *= 2
    return earliest.reshape(n_bags, size)
