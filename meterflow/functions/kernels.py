"""Numpy steps that run inside tasks, each on a group whose size the calling operator has bounded.

The module is shipped with the tasks, so executors do not need the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The most distances that are held in memory at once.
_DISTANCE_BATCH_SIZE = 2**18
_POINTS_PER_LEAF = 512
# Screening by squared distance leaves this share of room for rounding. What passes is then measured exactly.
_PREFILTER_TOLERANCE = 1e-9
_INITIAL_LOOKAHEAD = 32
# The roles of a piece's kept points, one bit each. Those between the second and the next to last share one.
_FIRST = 1
_SECOND = 2
_INNER = 4
_NEXT_TO_LAST = 8
_LAST = 16
_BANDS_PER_SPAN = 8


def simplify_polyline(
    times: np.ndarray, values: np.ndarray, tolerance: float
) -> np.ndarray:
    """Mark the fewest points, the two ends among them, whose polyline passes within `tolerance` of all others.

    This is a breadth-first search over the allowed shortcuts (Imai and Iri, 1988). Times must ascend.
    """
    size = len(times)
    # Most shortcuts are short, so those are found for all points at once. Longer ones are followed on demand.
    allowed, goes_on = _find_valid_shortcuts(
        times, values, np.arange(size), _INITIAL_LOOKAHEAD, tolerance
    )
    starts, steps = allowed.nonzero()
    short_ends = (starts + steps + 1).tolist()
    bounds = np.searchsorted(starts, np.arange(size + 1)).tolist()

    came_from = np.full(size, -1)
    came_from[0] = 0
    queue = [0]
    for start in queue:
        if came_from[-1] >= 0:
            break
        ends = short_ends[bounds[start] : bounds[start + 1]]
        horizon = _INITIAL_LOOKAHEAD
        while goes_on[start]:
            horizon *= 8
            (allowed,), (goes_on[start],) = _find_valid_shortcuts(
                times, values, np.array([start]), horizon, tolerance
            )
            ends = start + 1 + allowed.nonzero()[0]
            ends = ends[came_from[ends] < 0]
        for end in ends[::-1]:
            if came_from[end] < 0:
                came_from[end] = start
                queue.append(end)

    kept, point = np.zeros(size, dtype=bool), size - 1
    while not kept[point]:
        kept[point], point = True, came_from[point]
    return kept


def _find_valid_shortcuts(
    times: np.ndarray,
    values: np.ndarray,
    starts: np.ndarray,
    horizon: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """For each start, which of the next `horizon` points a line may go to, and whether it might go farther.

    Every point that a line passes narrows the range of slopes that it may have.
    """
    last, starts = len(times) - 1, starts[:, None]
    ahead = starts + 1 + np.arange(min(horizon, len(times)))
    exists = ahead <= last
    ahead = np.minimum(ahead, last)
    run = np.where(exists, times[ahead] - times[starts], np.nan)
    rise = values[ahead] - values[starts]
    lowest = np.maximum.accumulate((rise - tolerance) / run, axis=1)
    highest = np.minimum.accumulate((rise + tolerance) / run, axis=1)
    return (lowest <= rise / run) & (rise / run <= highest), lowest[:, -1] <= highest[
        :, -1
    ]


def assign_vertex_roles(kept: np.ndarray) -> np.ndarray:
    """The role of each point of a piece, or 0 if it is not kept."""
    roles = np.where(kept, _INNER, 0).astype(np.int32)
    at = np.flatnonzero(kept)
    roles[at[-2:-1]], roles[at[1:2]], roles[at[-1]], roles[0] = (
        _NEXT_TO_LAST,
        _SECOND,
        _LAST,
        _FIRST,
    )
    return roles


def outline(times: np.ndarray, values: np.ndarray, roles: np.ndarray) -> np.ndarray:
    """Rows of time, low, high and role: the outer kept points, and the ends of straight bands around all others.

    A line that is within a tolerance of both edges at both ends of a band is so of every point in the band.
    """
    anchors = np.flatnonzero(roles & ~_INNER)
    rows = []
    for anchor, following in zip(anchors, [*anchors[1:], len(times)]):
        rows.append((times[anchor], values[anchor], values[anchor], roles[anchor]))
        for band in filter(
            len, np.array_split(np.arange(anchor + 1, following), _BANDS_PER_SPAN)
        ):
            run = times[band] - times[band].mean()
            slope = run @ (values[band] - values[band].mean()) / max(run @ run, 1)
            trend = min(
                0 * run, slope * run, key=lambda line: np.ptp(values[band] - line)
            )
            rest = values[band] - trend
            rows += [
                (times[band[end]], trend[end] + rest.min(), trend[end] + rest.max(), 0)
                for end in (0, -1)
            ]
    return np.array(rows, dtype=float)


def find_redundant_boundary_roles(
    outlines: list[np.ndarray], tolerance: float
) -> np.ndarray:
    """For each piece of a series, the roles that need not be kept. From each kept point, the longest line is taken."""
    times, lows, highs, roles = np.concatenate(outlines).T
    piece = np.repeat(np.arange(len(outlines)), [len(rows) for rows in outlines])
    roles = roles.astype(np.int32)
    anchors = np.flatnonzero(roles)
    spared = np.zeros(len(outlines), dtype=np.int32)
    start = 0
    while start < anchors[-1]:
        following = anchors[np.searchsorted(anchors, start) + 1]
        horizon = _INITIAL_LOOKAHEAD
        goes_on = True
        while goes_on:
            horizon *= 8
            ahead = slice(start + 1, start + horizon)
            run = times[ahead] - times[start]
            lowest = np.maximum.accumulate(
                (highs[ahead] - tolerance - lows[start]) / run
            )
            highest = np.minimum.accumulate(
                (lows[ahead] + tolerance - lows[start]) / run
            )
            goes_on = lowest[-1] <= highest[-1] and ahead.stop < len(times)
        slopes = (lows[ahead] - lows[start]) / run
        reachable = (
            start
            + 1
            + np.flatnonzero(
                (roles[ahead] > 0) & (lowest <= slopes) & (slopes <= highest)
            )
        )
        end = reachable.max(initial=following)
        if end > following:
            passed = np.arange(start, end)
            inner = np.where(roles[passed] == _SECOND, _INNER, 0)
            np.bitwise_or.at(
                spared,
                piece[passed],
                (inner | roles[passed] * (passed > start)).astype(np.int32),
            )
        start = end
    return spared


def split_into_boxes(
    points: np.ndarray, owners: np.ndarray, depth: int, min_owners: int
) -> list[np.ndarray]:
    """Halve space up to `depth` times at the median of the widest axis. Each box is a pair of corners [low, high).

    A cut is only made where it leaves points of at least `min_owners` owners on both sides.
    """

    def split(members: np.ndarray, box: np.ndarray, depth: int) -> list[np.ndarray]:
        for axis in np.argsort(-points[members].var(axis=0)) if depth else ():
            along = points[members, axis]
            for cut in (np.median(along), np.nextafter(np.median(along), np.inf)):
                below = members[along < cut]
                above = members[along >= cut]
                if (
                    min(len(np.unique(owners[below])), len(np.unique(owners[above])))
                    >= min_owners
                ):
                    lower, upper = box.copy(), box.copy()
                    lower[1, axis] = upper[0, axis] = cut
                    return split(below, lower, depth - 1) + split(
                        above, upper, depth - 1
                    )
        return [box]

    return split(
        np.arange(len(points)),
        np.repeat([[-np.inf], [np.inf]], points.shape[1], axis=1),
        depth,
    )


def nearest_of_others(
    probes: np.ndarray,
    probe_owners: np.ndarray,
    points: np.ndarray,
    owners: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each probe, up to `count` nearest points of other owners, as arrays of probe, point and distance."""
    count = min(count, len(points))
    centre = points.mean(axis=0)
    centred = points - centre
    half_norms = (centred**2).sum(axis=1) / 2
    step = max(1, _DISTANCE_BATCH_SIZE // len(points))
    chosen = []
    for first in range(0, len(probes), step):
        # This orders a probe's points as their distances would, at the cost of one matrix product.
        remoteness = half_norms - (probes[first : first + step] - centre) @ centred.T
        remoteness[probe_owners[first : first + step, None] == owners] = np.inf
        chosen.append(np.argpartition(remoteness, count - 1, axis=1)[:, :count].ravel())
    probe = np.repeat(np.arange(len(probes)), count)
    point = np.concatenate(chosen)
    foreign = probe_owners[probe] != owners[point]
    probe, point = probe[foreign], point[foreign]
    return probe, point, np.linalg.norm(probes[probe] - points[point], axis=1)


class _KDTreeNode:
    """The tight box around some points, halved along its widest axis until the leaves are small."""

    def __init__(self, points: np.ndarray, members: np.ndarray):
        inside = points[members]
        self.members = members
        self.low = inside.min(axis=0)
        self.high = inside.max(axis=0)
        self.halves = ()
        if len(members) > _POINTS_PER_LEAF:
            self.axis = inside.var(axis=0).argmax()
            middle = len(members) // 2
            order = members[np.argsort(inside[:, self.axis], kind="stable")]
            self.cut = points[order[middle], self.axis]
            self.halves = [
                _KDTreeNode(points, np.sort(half))
                for half in (order[:middle], order[middle:])
            ]

    def homes(
        self, probes: np.ndarray, asking: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The members of each leaf, with those of the `asking` probes that fall on its side of every cut."""
        if self.halves:
            below = probes[asking, self.axis] < self.cut
            yield from self.halves[0].homes(probes, asking[below])
            yield from self.halves[1].homes(probes, asking[~below])
        else:
            yield self.members, asking

    def near(
        self, probes: np.ndarray, asking: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """The members of each leaf, with the probes whose radius reaches it. Radii may shrink along the way."""
        gap = probes.take(asking, axis=0)
        gap -= np.minimum(np.maximum(gap, self.low), self.high)
        asking = asking[
            np.einsum("ij,ij->i", gap, gap)
            <= (1 + _PREFILTER_TOLERANCE) * radii[asking] ** 2
        ]
        if len(asking) and not self.halves:
            yield self.members, asking
        for half in self.halves if len(asking) else ():
            yield from half.near(probes, asking, radii)


def _may_have_neighbour_within(
    probes: np.ndarray, radii: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Whether each probe may have a point within its radius, by one matrix product and without ranking them."""
    centre = points.mean(axis=0)
    probes, points = probes - centre, points - centre
    probe_norms = np.einsum("ij,ij->i", probes, probes)
    norms = np.einsum("ij,ij->i", points, points)
    left = np.column_stack([-2 * points, norms])
    right = np.column_stack([probes, np.ones(len(probes))])
    step = max(1, _DISTANCE_BATCH_SIZE // 4 // len(points))
    least = np.concatenate(
        [
            (left @ right[at : at + step].T).min(axis=0)
            for at in range(0, len(probes), step)
        ]
    )
    return least + probe_norms <= radii**2 + _PREFILTER_TOLERANCE * (
        probe_norms + norms.max()
    )


def find_nearest_within_radius(
    probes: np.ndarray,
    probe_owners: np.ndarray,
    radii: np.ndarray,
    points: np.ndarray,
    owners: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those of the `nearest_of_others` that lie within each probe's radius. Boxes of points beyond it are skipped."""
    best = np.full((len(probes), count), -1)
    distances = np.full((len(probes), count), np.inf)
    radii, home, box = (
        radii.copy(),
        np.full(len(probes), -1),
        _KDTreeNode(points, np.arange(len(points))),
    )

    def improve(members: np.ndarray, asking: np.ndarray) -> None:
        if not len(asking):
            return
        probe, point, distance = nearest_of_others(
            probes[asking],
            probe_owners[asking],
            points[members],
            owners[members],
            count,
        )
        place = count + np.arange(len(probe)) - np.searchsorted(probe, probe)
        found = np.hstack([best[asking], np.full((len(asking), count), -1)])
        apart = np.hstack([distances[asking], np.full((len(asking), count), np.inf)])
        found[probe, place], apart[probe, place] = members[point], distance
        order = np.lexsort((found, apart))[:, :count]
        best[asking], distances[asking] = np.take_along_axis(
            found, order, 1
        ), np.take_along_axis(apart, order, 1)
        radii[asking] = np.minimum(radii[asking], distances[asking, -1])

    for members, asking in box.homes(probes, np.flatnonzero(np.isinf(radii))):
        home[asking] = members[0]
        improve(members, asking)
    for members, asking in box.near(probes, np.arange(len(probes)), radii):
        if len(asking := asking[home[asking] != members[0]]):
            improve(
                members,
                asking[
                    _may_have_neighbour_within(
                        probes.take(asking, axis=0), radii[asking], points[members]
                    )
                ],
            )
    probe, place = np.nonzero((best >= 0) & (distances <= radii[:, None]))
    return probe, best[probe, place], distances[probe, place]
