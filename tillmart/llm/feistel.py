"""A keyed permutation of mixed-radix numbers, in Spark SQL.

Implements an alternating Feistel network with digit-wise addition, as in the FFX framework (Bellare, Rogaway and
Spies, 2010). The two halves are the digits at even and odd positions. Each round hashes one half with the key
and adds the hash to the other half; the inverse subtracts it.
"""

from __future__ import annotations

NUM_ROUNDS = 10


def let(name: str, value: str, body: str) -> str:
    """Build SQL for ``body`` with ``name`` evaluated once, since Spark skips subexpression elimination in lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def permute_digits(digits: str, radices: str, key: str, inverse: bool = False) -> str:
    """Build SQL that maps ``digits`` bijectively to a new array, keeping each digit below its entry in ``radices``."""
    rounds, sign = (
        (f"sequence({NUM_ROUNDS}, 1)", "-")
        if inverse
        else (f"sequence(1, {NUM_ROUNDS})", "+")
    )
    fixed_half = "filter(state, (digit, place) -> (place + step) % 2 = 0)"
    digest = f"sha2(concat_ws('/', {key}, string(step), string(bases), string({fixed_half})), 384)"
    updated_digit = (
        f"pmod(digit {sign} xxhash64(digest, place) % bases[place], bases[place])"
    )
    next_state = let(
        "digest",
        digest,
        f"transform(state, (digit, place) -> if((place + step) % 2 = 0, digit, {updated_digit}))",
    )
    return let(
        "bases",
        radices,
        f"aggregate({rounds}, CAST({digits} AS ARRAY<BIGINT>), (state, step) -> {next_state})",
    )
