"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from one state with a self-loop per symbol and applies two changes for each merge (u, v):

* every state with a transition on u gains a transition on uv to the target of v;
* transitions on u are redirected to a copy of their target state with no transition on v.

All transitions on a token share a target state, so a state is fully described by its forbidden tokens.
A state that forbids v also forbids every token later built by appending to v. Table columns are ordered
so that these tokens are contiguous, which reduces each row to a short list of ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Sorted bounds of a state's forbidden column ranges. A column is forbidden if an odd number of bounds are <= it.
State = array
# (left token, right token, merged token)
Merge = tuple[int, int, int]

START_STATE: State = array("I")
LOOKAHEAD = 4


@dataclass(frozen=True)
class MergeAutomaton:
    """The DFA transition table. Every state is accepting, and each word has exactly one path.

    ``arcs`` maps each transition label to its token, column and target state.
    ``reach`` maps a prefix of ``LOOKAHEAD`` symbols to the length of the longest label with that prefix.
    """

    arcs: dict[str, tuple[int, int, State]]
    reach: dict[str, int]

    def encode(self, word: str) -> list[int]:
        """Encode ``word`` as token ids.

        Uses greedy longest match with backtracking. Each prefix has a unique path,
        so no position is entered twice and encoding takes linear time.
        """
        get_transition = self.arcs.get
        get_max_length = self.reach.get
        length = len(word)
        tokens, stack = [], []
        start, state = 0, START_STATE
        while start < length:
            end = start + get_max_length(word[start : start + LOOKAHEAD], LOOKAHEAD - 1)
            end = end if end < length else length
            while (
                not (transition := get_transition(word[start:end]))
                or bisect_right(state, transition[1]) & 1
            ):
                if end == start:
                    tokens.pop()
                    start, state = stack.pop()
                end -= 1
            tokens.append(transition[0])
            stack.append((start, state))
            start, state = end, transition[2]
        return tokens

    def prefix_counts(self, word: str, initial_count: int = 0) -> list[int]:
        """Return ``initial_count`` plus the token count of each prefix of ``word``, including the empty prefix.

        Each prefix's path extends that of a shorter prefix by one transition, and only one transition is valid.
        """
        get_transition = self.arcs.get
        counts = [initial_count]
        states = [START_STATE]
        for end in range(1, len(word) + 1):
            start = end - 1
            transition = self.arcs[word[start]]
            while not transition or bisect_right(states[start], transition[1]) & 1:
                start -= 1
                transition = get_transition(word[start:end])
            counts.append(counts[start] + 1)
            states.append(transition[2])
        return counts


def compile_merges(
    alphabet: Mapping[int, str], merges: Sequence[Merge]
) -> MergeAutomaton:
    """Build the automaton from each base token's single-character symbol and the merges in priority order."""
    token_strings = _build_token_strings(alphabet, merges)
    range_width = dict.fromkeys(token_strings, 1)
    for left, _, merged in reversed(merges):
        range_width[left] += range_width[merged]

    # Each token uses the last column of its range. The rest are allocated to derived tokens from ``next_free``.
    next_free, range_end, n_allocated = {}, {}, 0
    for token in alphabet:
        next_free[token], range_end[token] = (
            n_allocated,
            n_allocated + range_width[token],
        )
        n_allocated = range_end[token]

    targets = dict.fromkeys(alphabet, START_STATE)
    for left, right, merged in merges:
        forbidden_range = next_free[right], range_end[right]
        next_free[merged], range_end[merged] = (
            next_free[left],
            next_free[left] + range_width[merged],
        )
        next_free[left] = range_end[merged]
        can_merge = (
            left in targets
            and right in targets
            and not bisect_right(targets[left], range_end[right] - 1) & 1
        )
        if can_merge:
            targets[merged] = targets[right]
            targets[left] = _drop_transitions(targets[left], *forbidden_range)

    transitions = {
        token_strings[token]: (token, range_end[token] - 1, state)
        for token, state in targets.items()
    }
    max_lengths = {
        label[:LOOKAHEAD]: len(label)
        for label in sorted(transitions, key=len)
        if len(label) >= LOOKAHEAD
    }
    return MergeAutomaton(transitions, max_lengths)


def _build_token_strings(
    alphabet: Mapping[int, str], merges: Sequence[Merge]
) -> dict[int, str]:
    token_strings = dict(alphabet)
    for left, right, merged in merges:
        if (
            merged in token_strings
            or left not in token_strings
            or right not in token_strings
        ):
            raise ValueError(
                f"token {merged} must be made by one merge, of tokens that were made before it"
            )
        token_strings[merged] = token_strings[left] + token_strings[right]
    return token_strings


def _drop_transitions(state: State, start: int, end: int) -> State:
    """Return a copy of the state without transitions in the column range ``[start, end)``."""
    lo = bisect_left(state, start)
    hi = bisect_right(state, end)
    new_bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return state[:lo] + array("I", new_bounds) + state[hi:]
