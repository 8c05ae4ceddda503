"""Words cut into grams of varying length, and how many of them one edit can change.

A gram starts at every place: the longest one of the dictionary, or the shortest
length if none fits; grams that lie within an earlier one are left out.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

SHORTEST, LONGEST = 2, 5


class GramDictionary:
    def __init__(self, grams: list[str]) -> None:
        """``grams`` are longer than SHORTEST and at most LONGEST characters long."""
        self.grams = set(grams)
        self.beginnings = {g[:n] for g in grams for n in range(SHORTEST, len(g))}
        self.endings = {g[-n:] for g in grams for n in range(SHORTEST, len(g))}

    def cut(self, word: str) -> list[tuple[int, int]]:
        """(start, end) of the word's grams, both ascending."""
        out, reached = [], 0
        for start in range(len(word) - SHORTEST + 1):
            end = start + SHORTEST
            for n in range(min(LONGEST, len(word) - start), SHORTEST, -1):
                if word[start : start + n] in self.grams:
                    end = start + n
                    break
            if end > reached:
                out.append((start, end))
                reached = end
        return out

    def kept(self, word: str, grams: list[tuple[int, int]]) -> int:
        """The least number of the word's grams that any word one edit away has too.

        What stands before the edit changes only from the first place on where a gram
        of the dictionary might reach the edit.  What stands after it changes only as
        far as a gram that starts earlier might cover it.
        """
        starts, ends = [g[0] for g in grams], [g[1] for g in grams]
        left, right = [], []
        for at in range(len(word) + 1):
            first = max(0, at - SHORTEST + 1)
            for start in range(max(0, at - LONGEST + 1), at - SHORTEST + 1):
                if word[start:at] in self.beginnings:
                    first = start
                    break
            left.append(bisect_left(starts, first))
            cover = max([n for n in range(SHORTEST, LONGEST) if word[at : at + n] in self.endings and at + n <= len(word)], default=SHORTEST - 1)
            right.append(len(grams) - max(bisect_left(starts, at), bisect_right(ends, at + cover)))
        # An inserted character leaves what stands on both sides; another edit takes one character with it.
        inserted = [left[i] + right[i] for i in range(len(word) + 1)]
        return min(inserted + [left[i] + right[i + 1] for i in range(len(word))])
