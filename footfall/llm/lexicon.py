"""A lexicon trie intersected with Levenshtein automata (Schulz and Mihov, 2002; Oflazer, 1996)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

MAX_STATES = 100_000


@dataclass(frozen=True)
class Term:
    """A word, or a prefix if ``is_stem`` is set. ``weights[k]`` is the weight of a match at edit distance ``k``."""

    spelling: str
    weights: tuple[float, ...]
    is_stem: bool = False


@dataclass(slots=True, eq=False)
class _Node:
    """A trie node. ``reach`` is the largest edit limit in its subtree, and a stem's ``tail`` accepts any suffix."""

    children: dict[str, _Node] = field(default_factory=dict)
    terms: list[Term] = field(default_factory=list)
    reach: int = 0
    tail: _Node | None = None


@dataclass(slots=True, eq=False)
class _State:
    """A DFA state: the trie nodes reachable on the input so far, each with its minimum edit distance."""

    edits: dict[_Node, int]
    matches: list[tuple[Term, int]]
    moves: dict[str, _State] = field(default_factory=dict)


class Lexicon:
    """A fuzzy matcher that finds every term within its allowed Levenshtein distance of a word.

    The product of the trie and the automata is lazily converted to a DFA, so a previously seen prefix costs one
    lookup per character, regardless of the number of terms.
    """

    def __init__(self, terms: Iterable[Term]) -> None:
        self.terms = list(terms)
        self._states: dict[frozenset, _State] = {}

    def matches(self, word: str) -> list[tuple[Term, int]]:
        """Return the terms that match ``word`` exactly or approximately, each with its edit distance."""
        if len(self._states) > MAX_STATES:
            self._states.clear()
            self._start.moves.clear()
        state = self._start
        for char in word:
            state = state.moves.get(char) or state.moves.setdefault(
                char, self._step(state, char)
            )
            if not state.edits:
                break
        return state.matches

    @cached_property
    def _start(self) -> _State:
        root = _Node()
        for term in self.terms:
            path = [root]
            for char in term.spelling:
                path.append(path[-1].children.setdefault(char, _Node()))
            if term.is_stem:
                tail = path[-1].tail = path[-1].tail or _Node()
                tail.tail = tail
                path.append(tail)
            path[-1].terms.append(term)
            for node in path:
                node.reach = max(node.reach, len(term.weights) - 1)
        return self._state([(root, 0)])

    def _step(self, state: _State, char: str) -> _State:
        frontier = []
        for node, edits in state.edits.items():
            frontier.append((node, edits if node.tail is node else edits + 1))
            if edits < node.reach:
                frontier.extend(
                    (child, edits + (label != char))
                    for label, child in node.children.items()
                )
            elif char in node.children:
                frontier.append((node.children[char], edits))
        return self._state(frontier)

    def _state(self, frontier: list[tuple[_Node, int]]) -> _State:
        """Return the state for the epsilon closure of ``frontier``, following skipped characters and stem tails."""
        min_edits: dict[_Node, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.reach + 1):
                min_edits[node] = edits
                if edits < node.reach:
                    frontier.extend(
                        (child, edits + 1) for child in node.children.values()
                    )
                if node.tail:
                    frontier.append((node.tail, edits))
        key = frozenset(min_edits.items())
        if key not in self._states:
            matches = [
                (term, edits)
                for node, edits in key
                for term in node.terms
                if edits < len(term.weights)
            ]
            self._states[key] = _State(min_edits, matches)
        return self._states[key]
