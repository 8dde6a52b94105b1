"""Suffix sorting by linear grouping."""

from __future__ import annotations

import numpy as np


def sorted_suffixes(data: bytes) -> list[int]:
    """Where the suffixes of ``data`` start, in the order of the suffixes.

    First, suffixes are grouped by their Lyndon prefix. Groups are taken from the greatest to the smallest. For each
    suffix of a group, ``before`` points to the last earlier suffix in a smaller group; that one's prefix is continued
    by the group's prefix, once or several times, so it moves up into a new group right after its old one. Then the
    suffixes are emitted in order: each one gives all suffixes whose prefix ends where it starts the next free places
    of their groups. A group is known by the place at which it starts in the order, so nothing is ever renamed.
    """
    n = len(data)
    letters = np.frombuffer(data, np.uint8)
    by_letter = np.argsort(letters, kind="stable")
    starts = np.flatnonzero(np.diff(letters[by_letter], prepend=-1))
    sizes = np.diff(np.append(starts, n))
    of, places = np.empty(n, np.int64), np.empty(n, np.int64)
    of[by_letter], places[by_letter] = np.repeat(starts, sizes), np.arange(n)
    order, group, place = by_letter.tolist(), of.tolist(), places.tolist()
    size, prefix, before, end = [0] * n, [1] * n, [-1] * n, n
    for start, members in zip(starts.tolist(), sizes.tolist()):
        size[start] = members
    while end:
        start = group[order[end - 1]]
        if end - start == 1:  # the same as below, for the many groups of one suffix
            j = (i := order[start]) - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                old = group[j]
                length = prefix[old] + prefix[start]
                size[old] -= 1
                last, hole = old + size[old], place[j]
                other = order[last]
                order[hole], place[other], order[last], place[j] = other, hole, j, last
                group[j], size[last], prefix[last] = last, 1, length
            end = start
            continue
        continued: dict[int, int] = {}
        for i in sorted(order[start:end]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                continued[j] = continued.get(j, 0) + 1
        moved: dict[tuple[int, int], list] = {}
        for i, times in sorted(continued.items(), key=lambda x: -x[1]):
            old = group[i]
            size[old] -= 1
            last, hole = old + size[old], place[i]
            other = order[last]
            order[hole], place[other], order[last], place[i] = other, hole, i, last
            new = moved.setdefault((old, times), [last, prefix[old] + times * prefix[start], []])
            new[0] = last
            new[2].append(i)
        for first, length, members in moved.values():
            size[first], prefix[first] = len(members), length
            for i in members:
                group[i] = first
        end = start

    found, free, done = [-1] * n, list(range(n)), bytearray(n)
    for at in range(-1, n):
        i = found[at] - 1 if at >= 0 else n - 1
        while i >= 0 and not done[i]:
            found[free[group[i]]] = i
            free[group[i]] += 1
            done[i] = 1
            i = before[i]
    return found
