"""Fuzzy lexicon lookup that tolerates misspellings and obfuscation."""

from collections.abc import Iterable
from typing import NamedTuple

MAX_EDITS = 2

# Digits and symbols commonly substituted for letters.
LEETSPEAK_TABLE = str.maketrans(
    {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
)

_MAX_CACHED_STATES = 100_000


class Term(NamedTuple):
    """A lowercase word with a weight from 0 to 1 for how strongly it signals abuse.

    If ``stem`` is set, the term also matches as a prefix of longer words.
    """

    text: str
    weight: float = 1.0
    stem: bool = False

    @property
    def allowed_edits(self) -> int:
        """Maximum edit distance for a match. It is lower for short terms, which would match too many harmless words."""
        return min(MAX_EDITS, (len(self.text) - 1) // 4)


class Match(NamedTuple):
    edits: int
    term: Term


class _AutomatonState(dict):
    """The reachable trie nodes with their minimum edit distances. Maps each character to the next state."""

    __slots__ = ("best", "best_stem", "reach")


class Lexicon:
    """Finds the term closest to a word by running its Levenshtein automaton against tries of the terms.

    Edits near the root cause most of the branching. However, a word that uses more than half of a term's
    edit budget on its prefix has little left for its suffix (Mihov and Schulz, "Fast approximate search in large
    dictionaries", 2004). Words are therefore scanned forwards with few edits allowed in the prefix, and backwards
    with few in the suffix, so every match is found by at least one pass. Stems have no fixed end and are only
    matched forwards.
    """

    def __init__(self, terms: Iterable[Term]):
        forward_paths, backward_paths = [], []
        for term in terms:
            length = len(term.text)
            max_edits = term.allowed_edits
            if term.stem or max_edits < 1:
                forward_paths.append((term, term.text, [max_edits] * (length + 1)))
                continue
            suffix_len = length // (max_edits + 1) + 1
            prefix_len = length + 1 - suffix_len
            forward_paths.append(
                (
                    term,
                    term.text,
                    [max_edits // 2] * prefix_len + [max_edits] * suffix_len,
                )
            )
            backward_paths.append(
                (
                    term,
                    term.text[::-1],
                    [(max_edits - 1) // 2] * suffix_len + [max_edits] * prefix_len,
                )
            )
        self._forwards = _LevenshteinTrieMatcher(forward_paths)
        self._backwards = _LevenshteinTrieMatcher(backward_paths)

    def match(self, word: str) -> Match | None:
        """Return the closest match within its term's edit limit, or None. Ties go to the highest weight."""
        forward_match = self._forwards.match(word)
        backward_match = self._backwards.match(word[::-1])
        return (
            _select_best_match((forward_match, backward_match))
            if forward_match and backward_match
            else forward_match or backward_match
        )


class _LevenshteinTrieMatcher:
    """A trie intersected with the Levenshtein automata of the input words.

    A state records which trie nodes are reachable after a prefix of a word, and with how many insertions,
    deletions and substitutions. It does not depend on the rest of the word, so states and their transitions
    are built lazily and cached across words. A lookup then costs one step per character and
    stops as soon as no node is reachable.

    Each entry in ``paths`` holds a term, its trie key, and the edit limits at the root and after each character.
    """

    def __init__(self, paths: Iterable[tuple[Term, str, list[int]]]):
        self._children: list[dict[str, int]] = [{}]
        self._allowance = [0]
        self._terms: dict[int, list[Term]] = {}
        for term, trie_key, edit_limits in paths:
            nodes = [0]
            for character in trie_key:
                nodes.append(
                    self._children[nodes[-1]].setdefault(character, len(self._children))
                )
                if nodes[-1] == len(self._children):
                    self._children.append({})
                    self._allowance.append(0)
            for node, edit_limit in zip(nodes, edit_limits, strict=True):
                self._allowance[node] = max(self._allowance[node], edit_limit)
            self._terms.setdefault(nodes[-1], []).append(term)
        self._forget()

    def match(self, word: str) -> Match | None:
        if len(self._states) > _MAX_CACHED_STATES:
            self._forget()
        state, matches = self._start, []
        for character in word:
            if character not in state:
                state[character] = self._advance(state, character)
            state = state[character]
            if not state.reach:
                break
            if state.best_stem:
                matches.append(state.best_stem)
        if state.best:
            matches.append(state.best)
        return _select_best_match(matches) if matches else None

    def _forget(self) -> None:
        self._states: dict[tuple[tuple[int, int], ...], _AutomatonState] = {}
        self._start = self._state([(0, 0)])

    def _advance(self, state: _AutomatonState, character: str) -> _AutomatonState:
        """Return the state after consuming ``character`` as an insertion, an exact match or a substitution."""
        frontier = []
        for node, edits in state.reach:
            frontier.append((node, edits + 1))
            frontier += (
                (child, edits + (letter != character))
                for letter, child in self._children[node].items()
            )
        return self._state(frontier)

    def _state(self, frontier: list[tuple[int, int]]) -> _AutomatonState:
        """Get or create the state for these (node, edits) pairs and all those reachable from them by deletions."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._allowance[node] + 1):
                min_edits[node] = edits
                frontier += (
                    (child, edits + 1) for child in self._children[node].values()
                )
        reachable = tuple(sorted(min_edits.items()))
        if reachable not in self._states:
            candidates = (
                Match(edits, term)
                for node, edits in reachable
                for term in self._terms.get(node, ())
            )
            matches = [
                match for match in candidates if match.edits <= match.term.allowed_edits
            ]
            state = self._states[reachable] = _AutomatonState()
            state.reach, state.best = reachable, _select_best_match(matches)
            state.best_stem = _select_best_match(
                match for match in matches if match.term.stem
            )
        return self._states[reachable]


def _select_best_match(matches: Iterable[Match]) -> Match | None:
    return min(
        matches,
        key=lambda match: (match.edits, -match.term.weight, match.term),
        default=None,
    )
