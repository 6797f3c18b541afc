"""Byte-pair merges of many words at once.

In each round every word joins its pair of tokens of the lowest rank, wherever it occurs.
"""

from __future__ import annotations

import numpy as np

_NO_RANK = np.iinfo(np.int32).max


class PairMerges:
    """The pairs of a vocabulary: tokens ``left`` and ``right`` become ``joined``, lower ranks first."""

    def __init__(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray, ranks: np.ndarray) -> None:
        pairs = left << 32 | right
        order = np.argsort(pairs)
        self.pairs, self.ranks, self.joined = pairs[order], ranks[order].astype(np.int32), joined[order]
        # A joined token that is part of a pair of a lower rank than its own may go on at once, before
        # its word's other pairs of that rank are joined.
        size = int(max(left.max(), right.max(), joined.max())) + 1
        made, used = np.full(size, -1), np.full(size, _NO_RANK)
        np.maximum.at(made, joined, ranks)
        np.minimum.at(used, left, ranks)
        np.minimum.at(used, right, ranks)
        self.hasty = used < made

    def apply(self, tokens: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the tokens of words; ``word`` numbers each token's word, in rising order.

        Returns the tokens that are left and the place where each one began.
        """
        place, tokens = np.arange(len(tokens)), tokens.copy()
        rank, joined = np.full(len(tokens), _NO_RANK), np.zeros_like(tokens)
        new = np.ones(len(tokens), bool)  # whose pair with the next token is to be looked up
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tokens):
            asked = np.flatnonzero(new[:-1])
            pair = tokens[asked] << 32 | tokens[asked + 1]
            at = np.searchsorted(self.pairs, pair).clip(max=len(self.pairs) - 1)
            found = (self.pairs[at] == pair) & (word[asked] == word[asked + 1])
            rank[asked], joined[asked] = np.where(found, self.ranks[at], _NO_RANK), self.joined[at]
            rank[-1] = _NO_RANK
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            over = lowest == _NO_RANK
            done.append((place[over], tokens[over]))
            chosen = np.flatnonzero((rank == lowest) & ~over)
            # Of overlapping equal pairs every other one is joined, from the left.
            run = np.append(True, np.diff(chosen) > 1)[:len(chosen)]
            start = chosen[run][np.cumsum(run) - 1] if len(chosen) else chosen
            chosen = chosen[(chosen - start) % 2 == 0]
            leftmost = np.append(True, np.diff(word[chosen]) > 0)[:len(chosen)]
            chosen = chosen[leftmost | ~self.hasty[joined[chosen]]]
            tokens[chosen] = joined[chosen]
            keep, new = ~over, np.zeros(len(tokens), bool)
            keep[chosen + 1], new[chosen] = False, True
            word, place, tokens, rank, joined, new = (
                x[keep] for x in (word, place, tokens, rank, joined, new))
            new[:-1] |= new[1:]
        if not done:
            return tokens, place
        place, tokens = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        return tokens[order], place[order]


def packed_words(tokens: np.ndarray, owner: np.ndarray, words: int) -> list[bytes]:
    """Little-endian unsigned 32-bit ids of each word; ``owner`` is the number of a token's word."""
    packed = tokens.astype("<u4").tobytes()
    cuts = 4 * np.append(0, np.cumsum(np.bincount(owner, minlength=words)))
    return [packed[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
