"""Minimum-cost edits that give a sequence of messages a valid role order.

A valid conversation is either empty or a series of user/assistant pairs, optionally preceded by one
system message. A four-state automaton accepts this grammar. Each message is encoded as one symbol:

- `s`, `u` or `a` for system, user or assistant, or `o` for any other role
- the same letter in upper case if its text is truncated
- `x` if it must be deleted

Costs are computed in a backward pass: a vector holds the minimum remaining cost for each state.
Only relative costs matter, so each vector is normalized by subtracting its minimum, making vectors
that differ by a constant equal. There are few distinct vectors, so each step is memoized.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
MUST_DELETE = "x"
# The expected role in each state, and the state it transitions to.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
_STATE_AFTER_EXPECTED_ROLE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
# The edits needed to complete a conversation from each state.
CLOSING_EDITS = ("", "II", "I", "")

Vector = tuple[int, ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a message is free, but any retained truncated one is penalized."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("edits must cost at least 1, and truncation at least 0")


def next_state(state: int, edit: str, symbol: str = "") -> int:
    """Return the state after `K` (keep), `R` (set expected role), `D` (delete) or `I` (insert)."""
    if edit == "D":
        return state
    return (
        AFTER_SYSTEM
        if edit == "K" and symbol.lower() == "s"
        else _STATE_AFTER_EXPECTED_ROLE[state]
    )


class Viterbi:
    """Viterbi decoder for the given `EditCosts`, with a backward cost pass and a forward trace."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._prices = {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}
        self._steps: dict[tuple[str, Vector], tuple[Vector, list[tuple[str, int]]]] = {}
        self.at_end: Vector = tuple(
            len(edits) * costs.insert for edits in CLOSING_EDITS
        )

    def price(self, edits: str, symbol: str = "") -> int:
        """Return the total cost of the edits for one message."""
        stays_truncated = symbol.isupper() and not edits.endswith("D")
        return (
            sum(map(self._prices.get, edits)) + stays_truncated * self._costs.truncated
        )

    def backward(self, symbols: Sequence[str], suffix_costs: Vector) -> list[Vector]:
        """Return the cost vector before each symbol, followed by `suffix_costs`."""
        cost_vectors = [suffix_costs]
        for symbol in reversed(symbols):
            cost_vectors.append(self._step(symbol, cost_vectors[-1])[0])
        return cost_vectors[::-1]

    def fix_up(
        self,
        symbols: Sequence[str],
        suffix_costs: Vector,
        speculative_costs: list[Vector],
    ) -> Vector:
        """Recompute the first `backward` vector, stopping on convergence with a speculative run."""
        for position in range(len(symbols), 0, -1):
            if suffix_costs == speculative_costs[position]:
                return speculative_costs[0]
            suffix_costs = self._step(symbols[position - 1], suffix_costs)[0]
        return suffix_costs

    def trace(
        self, symbols: Sequence[str], cost_vectors: list[Vector], state: int
    ) -> tuple[list, int]:
        """Return the optimal edits per symbol and the final state, breaking ties in ASCII order."""
        best_edits = []
        for symbol, suffix_costs in zip(symbols, cost_vectors[1:], strict=True):
            edits, state = self._step(symbol, suffix_costs)[1][state]
            best_edits.append(edits)
        return best_edits, state

    def _step(
        self, symbol: str, suffix_costs: Vector
    ) -> tuple[Vector, list[tuple[str, int]]]:
        """Return the cost vector before `symbol` and the best (edits, next state) per state."""
        if cached := self._steps.get((symbol, suffix_costs)):
            return cached
        best = [min(self._options(state, symbol, suffix_costs)) for state in STATES]
        min_cost = min(best)[0]
        step = tuple(cost - min_cost for cost, *_ in best), [
            choice[1:] for choice in best
        ]
        return self._steps.setdefault((symbol, suffix_costs), step)

    def _options(
        self, state: int, symbol: str, suffix_costs: Vector
    ) -> Iterator[tuple[int, str, int]]:
        """Yield each candidate (cost, edits, next state) for a message.

        At most two inserts can precede the message, since a third would form a cycle.
        """
        for inserts in ("", "I", "II"):
            is_valid_role = symbol.lower() in (
                EXPECTED_ROLE[state][0],
                "s" if state == START else None,
            )
            for edit in (
                "D" if symbol == MUST_DELETE else "DKR" if is_valid_role else "DR"
            ):
                target = next_state(state, edit, symbol)
                yield self.price(inserts + edit, symbol) + suffix_costs[
                    target
                ], inserts + edit, target
            state = next_state(state, "I")
