"""Which mixes of piece widths fill a sequence: cutting stock by column generation.

Works on the histogram of widths alone, whose size is fixed by the sequence
length and not by the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: The linear program counts room in so many steps of a sequence; pieces shorter than SHORT steps stay out of it.
STEPS, SHORT = 128, 8


class Plan(NamedTuple):
    """How to fill sequences: ``copies[i]`` of them take ``patterns[i, k]`` pieces of ``widths[k]`` each."""

    widths: np.ndarray
    patterns: np.ndarray
    copies: np.ndarray
    #: What a piece of each width adds to the number of sequences.
    prices: np.ndarray


def _best_pattern(values: np.ndarray, widths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The mix of widths within ``capacity`` that is worth most (knapsack by dynamic programming)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = int(np.searchsorted(widths, room, side="right"))
        best[room], last[room] = best[room - 1], -1
        if fits:
            gains = best[room - widths[:fits]] + values[:fits]
            k = int(gains.argmax())
            if gains[k] > best[room]:
                best[room], last[room] = gains[k], k
    pattern, room = np.zeros(len(widths)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= widths[last[room]]
    return float(best[capacity]), pattern


def _relaxed(widths: np.ndarray, needed: np.ndarray, capacity: int, gap: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Patterns (columns), how often to use each, in fractions, and each width's price, within ``gap`` of the fewest sequences."""
    patterns = np.diag(capacity // widths).astype(float)
    uses = needed / patterns.diagonal()
    for _ in range(20 * len(widths)):
        prices = np.linalg.solve(patterns.T, np.ones(len(widths)))
        worth, pattern = _best_pattern(prices, widths, capacity)
        # The duals scaled by the best pattern's worth bound the optimum from below.
        if worth <= 1 + 1e-9 or uses.sum() * (1 - gap) <= prices @ needed / worth:
            break
        step = np.linalg.solve(patterns, pattern)
        ratio = np.divide(uses, step, out=np.full(len(step), np.inf), where=step > 1e-9)
        leaves = int(ratio.argmin())
        uses = np.maximum(uses - ratio[leaves] * step, 0)
        uses[leaves] = ratio[leaves]
        patterns[:, leaves] = pattern
    return patterns, uses, np.linalg.solve(patterns.T, np.ones(len(widths)))


def _filled_in_turn(widths: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Widest first into each sequence, for the few pieces that rounding leaves over."""
    plan = []
    while left.any():
        pattern, room = np.zeros(len(widths), np.int64), capacity
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], room // widths[k])
            room -= pattern[k] * widths[k]
        used = pattern > 0
        copies = int((left[used] // pattern[used]).min())
        left = left - copies * pattern
        plan.append((pattern, copies))
    return plan


def step_of(length: int) -> tuple[int, int]:
    """Pieces of at least so many ids have widths that are multiples of the second number; shorter ones have their own."""
    step = max(1, length // STEPS)
    return SHORT * step, step


def plan_sequences(histogram: dict[int, int], length: int, gap: float = 1e-3) -> Plan:
    """A plan for sequences of ``length`` that uses every piece exactly once.

    ``histogram`` maps a width (1 to ``length``, see ``step_of``) to its number
    of pieces. Short pieces fill the room that patterns of longer ones leave,
    then sequences of their own.
    """
    widths = np.array(sorted(w for w, n in histogram.items() if n), np.int64)
    left = np.array([histogram[int(w)] for w in widths], np.int64)
    short, step = step_of(length)
    few = int(np.searchsorted(widths, short))
    plan, prices = [], 1 / (length // np.maximum(widths, 1))
    if few < len(widths):
        steps = np.minimum(widths[few:] // step, length // step)
        patterns, uses, prices[few:] = _relaxed(steps, left[few:].astype(float), length // step, gap)
        for k in np.argsort(-uses):
            pattern = np.append(np.zeros(few, np.int64), patterns[:, k].round().astype(np.int64))
            copies = int(min(np.floor(uses[k] + 1e-6), (left[pattern > 0] // pattern[pattern > 0]).min()))
            if copies:
                room = length - pattern @ widths
                for j in range(few - 1, -1, -1):
                    pattern[j] = min(room // widths[j], left[j] // copies)
                    room -= pattern[j] * widths[j]
                plan.append((pattern, copies))
                left = left - copies * pattern
    plan += _filled_in_turn(widths, left, length)
    rows = np.array([p for p, _ in plan], np.int64).reshape(len(plan), len(widths))
    return Plan(widths, rows, np.array([n for _, n in plan], np.int64), prices)


def dear_widths(plan: Plan, ids: dict[int, int], length: int, padding: float) -> list[int]:
    """Widths whose pieces take over ``padding`` more room than their ids fill, if the plan as a whole does so.

    ``ids`` maps a width to the ids of all its pieces. Short pieces are left out.
    """
    if plan.copies.sum() * length <= (1 + padding) * sum(ids.values()) + length:
        return []
    room = plan.prices * (plan.patterns * plan.copies[:, None]).sum(axis=0) * length
    filled = np.array([ids[int(width)] for width in plan.widths])
    return plan.widths[(room > (1 + padding) * filled) & (plan.widths >= step_of(length)[0])].tolist()
