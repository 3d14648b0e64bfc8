"""Spans of texts: start, end (exclusive) and kind."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable


def gaps_between(spans: Iterable[tuple[int, int, str]]) -> Callable[[int, int], bool]:
    """A test of whether a stretch (start, end) overlaps none of ``spans``,
    which may overlap each other. Each call takes logarithmic time."""
    starts: list[int] = []
    reach: list[int] = []  # the furthest end of the spans up to each start
    for start, end, _ in sorted(spans):
        starts.append(start)
        reach.append(max(end, reach[-1]) if reach else end)

    def free(start: int, end: int) -> bool:
        earlier = bisect_left(starts, end)
        return earlier == 0 or reach[earlier - 1] <= start
    return free
