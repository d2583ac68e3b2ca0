"""A word lexicon as a minimal acyclic transducer.

Words share prefixes and suffixes: two states that accept the same endings are
one state.  Each transition carries a number, and the sum of the numbers along a
word's path is the word's place in the sorted lexicon, which leads to its token
ids.  All of it is one integer table, so tasks memory-map the file and walk many
words at once.
"""

from __future__ import annotations

import numpy as np


def build_automaton(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(table, symbols)`` for distinct non-empty words in ascending order.

    ``symbols[b]`` is the column of byte ``b``, 0 if no word has it.
    ``table[state, column]`` is ``(next state, number)``; state 0 is the dead end and
    1 the start.  ``table[state, 0]`` is ``(accepts, 0)``.
    """
    # Each state is a list [accepts, children]; finished states are looked up by content.
    known: dict[tuple, int] = {}
    final, arcs = [0], [()]

    def settle(node: list) -> int:
        key = (node[0], tuple(node[1].items()))
        if key not in known:
            known[key] = len(final)
            final.append(node[0])
            arcs.append(key[1])
        return known[key]

    path: list[list] = [[0, {}]]
    last = b""

    def fold(depth: int) -> None:
        """Settle the open states below ``depth``: no later word can reach them."""
        while len(path) > depth + 1:
            done = settle(path.pop())
            path[-1][1][last[len(path) - 1]] = done

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b),
                      min(len(word), len(last)))
        fold(shared)
        path.extend([0, {}] for _ in word[shared:])
        path[-1][0] = 1
        last = word
    fold(0)
    root = settle(path[0])

    used = sorted({b for state in arcs for b, _ in state})
    symbols = np.zeros(256, np.uint8 if len(used) < 256 else np.uint16)
    symbols[used] = np.arange(1, len(used) + 1)
    # The start becomes state 1, all others keep their order.
    name = {old: i for i, old in enumerate([0, root, *(s for s in range(1, len(final)) if s != root)])}
    table = np.zeros((max(2, len(final)), len(used) + 1, 2), np.int32)
    below = [0] * len(final)
    for state in range(1, len(final)):  # children come before their parents
        total = final[state]
        table[name[state], 0, 0] = final[state]
        for byte, child in arcs[state]:
            table[name[state], symbols[byte]] = name[child], total
            total += below[child]
        below[state] = total
    return table, symbols


def look_up(table: np.ndarray, symbols: np.ndarray, letters: np.ndarray,
            sizes: np.ndarray) -> np.ndarray:
    """Each word's place in the lexicon, or -1; ``letters`` holds a word's bytes in each row."""
    state = np.ones(len(letters), np.int64)
    place = np.zeros(len(letters), np.int64)
    columns = symbols[letters]
    for at in range(letters.shape[1]):
        rows = np.flatnonzero((sizes > at) & (state > 0))
        if not len(rows):
            break
        column = columns[rows, at]
        step = table[state[rows], column]
        state[rows] = np.where(column > 0, step[:, 0], 0)
        place[rows] += step[:, 1]
    return np.where(table[state, 0, 0] == 1, place, -1)
