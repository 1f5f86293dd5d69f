"""Suffix sorting in linear time by grouping, without recursion or renaming.

Every suffix has a longest prefix that is a Lyndon word: it ends where the
next smaller suffix starts. Suffixes with the same such prefix form a group,
and the groups' order is the order of their suffixes but for ties inside a
group.

The first pass finds the groups. It starts from one group per first symbol and
goes from the largest group down. When a group's turn comes its prefix is
final; the nearest earlier suffix of a smaller group has that prefix appended
to its own, once for each member that points to it, and moves up behind its
old group accordingly. The second pass walks through the sorted suffixes from
the least: the suffixes whose next smaller suffix is the current one are next
in their groups.
"""

from __future__ import annotations

from collections.abc import Sequence


def _lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """Start rank of every suffix's group, and the previous suffix of a smaller group (or -1)."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    rank, start = [0] * n, [0] * n  # a suffix's place in ``order``, and the first place of its group
    size = [0] * n  # by a group's first place
    first = 0
    for place, suffix in enumerate(order):
        if text[suffix] != text[order[first]]:
            first = place
        rank[suffix], start[suffix] = place, first
        size[first] += 1
    smaller = [-2] * n
    end = n
    while end:
        group = start[order[end - 1]]
        members = order[group:end]
        end = group
        appended: dict[int, int] = {}
        for suffix in sorted(members):
            before = suffix - 1
            while before >= 0 and start[before] >= group:
                before = smaller[before] if smaller[before] != -2 else before - 1
            smaller[suffix] = before
            if before >= 0:
                appended[before] = appended.get(before, 0) + 1
        by_count: dict[int, list[int]] = {}
        for before, times in appended.items():
            by_count.setdefault(times, []).append(before)
        for times in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            for suffix in by_count[times]:
                old = start[suffix]
                last = old + size[old] - 1
                size[old] -= 1
                place, other = rank[suffix], order[last]
                order[place], order[last] = other, suffix
                rank[other], rank[suffix] = place, last
                moved[old] = last
            for suffix in by_count[times]:
                start[suffix] = moved[start[suffix]]
            for suffix in by_count[times]:
                size[start[suffix]] += 1
    return start, smaller


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in their order; a suffix comes before its extensions."""
    n = len(text)
    head, smaller = _lyndon_groups(text)
    taken = [0] * n  # suffixes placed in a group so far, by the group's first place
    placed = [False] * n
    result = [-1] * n

    def follow(current: int) -> None:
        suffix = current - 1
        while suffix >= 0 and not placed[suffix]:
            group = head[suffix]
            result[group + taken[group]] = suffix
            taken[group] += 1
            placed[suffix] = True
            suffix = smaller[suffix]

    follow(n)
    for place in range(n):
        follow(result[place])
    return result
