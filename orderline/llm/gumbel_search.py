"""Sample lattice paths without replacement, using A* search over Gumbel-perturbed scores.

Adding independent Gumbel noise to every path's log-probability and taking the top k gives a sample
without replacement (Kool et al., 2019). Here the noise is sampled top-down instead (Maddison et
al., 2014): a set of paths is ranked by its maximum perturbed score, and the lattice's backward
scores give its exact probability, so the search only expands sets that contain a top-k path.
"""

import heapq
import math
from collections.abc import Sequence
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np

from orderline.llm.lattice import END, Lattice


class Sample(NamedTuple):
    """A sampled path's piece ids, log-probability and log inclusion probability."""

    ids: np.ndarray
    log_prob: float
    log_inclusion: float


class _Path(NamedTuple):
    """A complete path. `costs[i]` is the negative log-probability of its first i edges."""

    edges: np.ndarray
    costs: np.ndarray


class _Branches(NamedTuple):
    """Paths that diverge from `trunk` at a step in `range(first, end)`, via edge `turn` if set."""

    trunk: _Path
    first: int
    end: int
    turn: int | None = None


class GumbelSearch:
    """Gumbel top-k search for one text. `draws` has one `Lattice.draw_paths` result per sample."""

    def __init__(
        self,
        lattice: Lattice,
        text: int,
        draws: Sequence[tuple[np.ndarray, np.ndarray]],
        seed: int,
    ):
        self._lattice = lattice
        self._draws = draws
        self._random = Random(seed)
        self._first_chunk, self._end_chunk = lattice.text_chunks[
            text : text + 2
        ].tolist()
        # Priority queue of disjoint sets covering all unsampled paths, best perturbed score first.
        self._agenda: list[tuple[float, int, _Branches]] = []
        self._arrivals = count()
        self._found: list[_Path] = []

    def samples(self) -> list[Sample]:
        """Return one distinct path per draw in sampling order, or all paths if there are fewer."""
        self._descend([], self._gumbel())
        while self._agenda and len(self._found) < len(self._draws):
            cost, _, best = heapq.heappop(self._agenda)
            if best.turn is None:
                best = self._narrow(best, -cost)
            self._descend([*best.trunk.edges[: best.first].tolist(), best.turn], -cost)

        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        return [
            Sample(
                self._lattice.pieces[edges],
                0 - costs[-1],
                _log_exceedance_prob(-costs[-1] - threshold),
            )
            for edges, costs in self._found
        ]

    def _narrow(self, branches: _Branches, score: float) -> _Branches:
        """Sample the edge where the set's best path diverges, and enqueue the rest of the set."""
        (edges, costs), start, end, _ = branches
        lattice = self._lattice
        low = costs.item(start)
        high = costs.item(end)
        sampled_cost = low - math.log1p(self._random.random() * math.expm1(low - high))
        step = (
            int(costs.searchsorted(min(sampled_cost, math.nextafter(high, 0)), "right"))
            - 1
        )
        alternatives = lattice.rivals_of(edges.item(step))
        alternatives.remove(best_edge := self._choose(alternatives))

        self._offer(_Branches(branches.trunk, start, step), score)
        self._offer(_Branches(branches.trunk, step + 1, end), score)
        for edge in alternatives:
            self._offer(_Branches(branches.trunk, step, step + 1, edge), score)
        return _Branches(branches.trunk, step, step + 1, best_edge)

    def _descend(self, prefix: list[int], score: float) -> None:
        """Extend `prefix` to its best path, which inherits `score` and outranks all queued paths.

        Edges are sampled up to the end of the current chunk. Later chunks come from an unused draw.
        """
        lattice, prefix_len, (draw, offsets) = (
            self._lattice,
            len(prefix),
            self._draws[len(self._found)],
        )
        while prefix and (node := lattice.targets.item(prefix[-1])) != END:
            prefix.append(self._choose(lattice.edges_of(node)))
        chunk = self._first_chunk + sum(
            lattice.targets.item(edge) == END for edge in prefix
        )
        suffix = draw[offsets[chunk] : offsets[self._end_chunk]]

        edges = np.concatenate([np.array(prefix, np.int64), suffix])
        costs = np.zeros(len(edges) + 1)
        np.negative(lattice.log_probs[edges]).cumsum(out=costs[1:])
        self._found.append(_Path(edges, costs))
        self._offer(_Branches(self._found[-1], prefix_len, len(edges)), score)

    def _offer(self, branches: _Branches, upper_bound: float) -> None:
        """Enqueue a path set with its maximum perturbed score, truncated at `upper_bound`."""
        (_, costs), start, end, edge = branches
        low, high = costs.item(start), costs.item(end)
        if edge is not None:
            log_mass = self._lattice.log_probs.item(edge) - low
        elif low < high:
            log_mass = math.log(-math.expm1(low - high)) - low
        else:
            return
        untruncated = log_mass + self._gumbel()
        score = min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )
        heapq.heappush(self._agenda, (-score, next(self._arrivals), branches))

    def _choose(self, edges: Sequence[int]) -> int:
        return max(
            edges, key=lambda edge: self._lattice.log_probs.item(edge) + self._gumbel()
        )

    def _gumbel(self) -> float:
        return -math.log(self._random.expovariate(1) or math.ulp(0))


def _log_exceedance_prob(margin: float) -> float:
    """Return log P(score + Gumbel noise > threshold), where `margin` is score - threshold."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
