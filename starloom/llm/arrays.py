"""SQL fragments for array work with Spark's own higher-order functions.

Nested lambdas are far quicker to build as SQL text than as Column objects.
"""

from __future__ import annotations

_BLOCK = 512


def let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, computed once.

    An expression referenced inside a lambda may be inlined by the optimizer
    and then be computed for every element; a lambda variable never is.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def total(values: str, kind: str = "bigint") -> str:
    return f"aggregate({values}, cast(0 as {kind}), (t, x) -> t + x)"


def _short_running_sum(values: str) -> str:
    sums = f"aggregate({values}, array(0L), (r, x) -> concat(r, array(element_at(r, -1) + x)))"
    return f"slice({sums}, 2, size({values}))"


def running_sum(values: str) -> str:
    """Running sums of an array of longs, as an array of the same size.

    Growing an array element by element copies it each time, so long arrays
    are summed in blocks of 512 and the blocks are then shifted.
    """
    blocks = f"transform(sequence(1, greatest(size(v), 1), {_BLOCK}), i -> slice(v, i, {_BLOCK}))"
    before = f"zip_with({_short_running_sum('sums')}, sums, (after, own) -> after - own)"
    shifted = f"flatten(zip_with(blocks, {before}, (b, s) -> transform({_short_running_sum('b')}, x -> x + s)))"
    sums = f"transform(blocks, b -> {total('b')})"
    return let("v", values, let("blocks", blocks, let("sums", sums, shifted)))
