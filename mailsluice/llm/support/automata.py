"""A minimal finite-state acceptor for words, and its composition with a one-edit transducer and itself."""

import os
from collections import defaultdict
from collections.abc import Iterator, Sequence

# A composed state is (input acceptor state, transducer state, output acceptor state). The transducer state is
# None before the edit. After the edit, it holds the letter that must not come next, or "" if any is allowed.
_State = tuple[int, str | None, int]


class Acceptor:
    """Minimal automaton for distinct, sorted words, built in one pass (Daciuk et al., 2000).

    ``arcs[state]`` maps a letter to the next state and an offset, the number of words the arc skips.
    The offsets along a path sum to the index of its word.
    """

    def __init__(self, words: Sequence[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.is_final: list[bool] = []
        self._n_words: list[int] = []
        self._register: dict[tuple, int] = {}
        # States along the previous word that are not yet minimised, each stored as [is_final, *arcs].
        path, previous = [[False]], ""
        for word in words:
            self._finish(path, previous, len(os.path.commonprefix([previous, word])))
            path += [[False] for _ in word[len(path) - 1 :]]
            path[-1][0], previous = True, word
        self._finish(path, previous, 0)
        self.initial = self._state(*path[0])

    def _finish(self, path: list[list], word: str, depth: int) -> None:
        while len(path) > depth + 1:
            state = self._state(*path.pop())
            path[-1].append((word[len(path) - 1], state))

    def _state(self, is_final: bool, *transitions: tuple[str, int]) -> int:
        """Return the unique state that accepts these suffixes, registering it if it is new."""
        state = self._register.setdefault((is_final, transitions), len(self.arcs))
        if state == len(self.arcs):
            arcs, n_words = {}, int(is_final)
            for letter, target in transitions:
                arcs[letter] = target, n_words
                n_words += self._n_words[target]
            self.arcs.append(arcs)
            self.is_final.append(is_final)
            self._n_words.append(n_words)
        return state


def one_edit_pairs(acceptor: Acceptor) -> Iterator[tuple[int, int]]:
    """Yield the indices of each pair of words at edit distance 1, once per pair."""
    initial = acceptor.initial, None, acceptor.initial
    arcs, accepting = _compose_and_trim(acceptor, initial)
    stack = [(initial, 0, 0)]
    while stack:
        state, in_index, out_index = stack.pop()
        if state in accepting:
            yield in_index, out_index
        stack += [
            (target, in_index + in_offset, out_index + out_offset)
            for target, in_offset, out_offset in arcs[state]
        ]


def _compose_and_trim(
    acceptor: Acceptor, initial: _State
) -> tuple[dict[_State, list], set[_State]]:
    """Return the arcs that lie on a path from the initial state to an accepting state, and the accepting states."""
    incoming_arcs = {initial: []}
    unvisited = [initial]
    while unvisited:
        state = unvisited.pop()
        for target, *offsets in _steps(acceptor, *state):
            if target not in incoming_arcs:
                unvisited.append(target)
            incoming_arcs.setdefault(target, []).append((state, *offsets))
    is_final = acceptor.is_final
    accepting = {
        state
        for state in incoming_arcs
        if state[1] is not None and is_final[state[0]] and is_final[state[2]]
    }
    arcs = defaultdict(list)
    live_states = list(accepting)
    while live_states:
        target = live_states.pop()
        for state, *offsets in incoming_arcs.pop(target, ()):
            arcs[state].append((target, *offsets))
            live_states.append(state)
    return arcs, accepting


def _steps(
    acceptor: Acceptor, in_state: int, forbidden: str | None, out_state: int
) -> Iterator[tuple[_State, int, int]]:
    """Yield the transducer arcs that the acceptor can follow on both the input and output sides.

    The transducer copies letters and makes one edit: a deletion, or a substitution with a later
    letter. All other edits are inverses of these. Only the last letter in a run of equal letters
    can be deleted, so each pair has exactly one path.
    """
    out_arcs = acceptor.arcs[out_state]
    for letter, (in_target, in_offset) in acceptor.arcs[in_state].items():
        if letter != forbidden and letter in out_arcs:
            out_target, out_offset = out_arcs[letter]
            yield (
                in_target,
                None if forbidden is None else "",
                out_target,
            ), in_offset, out_offset
        if forbidden is None:
            yield (in_target, letter, out_state), in_offset, 0
            for replacement, (out_target, out_offset) in out_arcs.items():
                if replacement > letter:
                    yield (in_target, "", out_target), in_offset, out_offset
