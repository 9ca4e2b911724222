"""Compile the markup described in `license_templates` into a word-level automaton."""

import re
from collections import defaultdict, deque
from collections.abc import Iterable

# Matches a placeholder with its word-count bounds, a bracket or pipe, or a word.
_TOKEN = re.compile(r"\{\w+:(\d+)-(\d+)\}|[\[\]{}|]|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

ANY_WORD = ""


class Automaton:
    """A nondeterministic finite automaton (NFA) accepting exactly one template's word sequences."""

    def __init__(self, markup: str):
        self._moves: list[dict[str, list[int]]] = []
        self._skips: list[list[int]] = []
        tokens = deque(_TOKEN.finditer(markup.encode().lower().decode()))
        initial_state = self._new_state()
        self._accepting = self._compile_sequence(tokens, initial_state)
        if tokens:
            raise ValueError(f"Unmatched {tokens[0][0]!r} in template: {markup}")
        self.start = self._closure([initial_state])
        if self._accepting in self.start or ANY_WORD in self.expected(self.start):
            raise ValueError(f"A template must begin with wording of its own: {markup}")

    def expected(self, states: Iterable[int]) -> set[str]:
        """Return the valid next words, including `ANY_WORD` at a wildcard or accepting state."""
        words = {word for state in states for word in self._moves[state]}
        return words | {ANY_WORD} if self._accepting in states else words

    def step(self, states: Iterable[int], word: str) -> set[int]:
        """Return the states reached by consuming `word`."""
        return self._closure(
            target
            for state in states
            for label in (word, ANY_WORD)
            for target in self._moves[state].get(label, ())
        )

    def longest_match(self, words: Iterable[str]) -> int:
        """Return the length of the longest accepted prefix of `words`, or 0 if there is none."""
        states, longest = self.start, 0
        for length, word in enumerate(words, 1):
            states = self.step(states, word)
            if not states:
                break
            if self._accepting in states:
                longest = length
        return longest

    def _closure(self, states: Iterable[int]) -> set[int]:
        visited, stack = set(), list(states)
        while stack:
            state = stack.pop()
            if state not in visited:
                visited.add(state)
                stack += self._skips[state]
        return visited

    def _new_state(self, epsilon_sources: Iterable[int] = ()) -> int:
        state = len(self._moves)
        self._moves.append(defaultdict(list))
        self._skips.append([])
        for source in epsilon_sources:
            self._skips[source].append(state)
        return state

    def _add_word(self, state: int, word: str) -> int:
        target = self._new_state()
        self._moves[state][word].append(target)
        return target

    def _compile_sequence(self, tokens: deque[re.Match], state: int) -> int:
        """Compile the rest of the current region starting at `state`, and return its end state."""
        while tokens and tokens[0][0] not in ("]", "}", "|"):
            token = tokens.popleft()
            if token[1]:
                wildcard_states = [state]
                for _ in range(int(token[2])):
                    wildcard_states.append(
                        self._add_word(wildcard_states[-1], ANY_WORD)
                    )
                state = self._new_state(wildcard_states[int(token[1]) :])
            elif token[0] == "[":
                state = self._new_state(
                    [state, *self._compile_choices(tokens, state, "]")]
                )
            elif token[0] == "{":
                state = self._new_state(self._compile_choices(tokens, state, "}"))
            else:
                state = self._add_word(state, token[0])
        return state

    def _compile_choices(
        self, tokens: deque[re.Match], state: int, closing: str
    ) -> list[int]:
        end_states, delimiter = [], "|"
        while delimiter == "|":
            end_states.append(self._compile_sequence(tokens, state))
            delimiter = tokens.popleft()[0] if tokens else None
        if delimiter != closing:
            raise ValueError(f"A region of a template lacks its {closing!r}")
        return end_states
