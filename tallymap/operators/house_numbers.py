"""Find the closest address on a long street without comparing a query with every house number.

Addresses that differ only in their digits share a template. Each alignment of a query with the
template preserves some digits and edits the rest. Under that alignment, all addresses with the same
unedited digits have the same edit cost, so one representative per digit pattern is enough.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGIT_PLACEHOLDER = "0"
_EDITED_POSITION = 0


def template(text: str) -> Column:
    """Replace every digit with a placeholder. This never increases the edit distance between two strings."""
    return F.regexp_replace(text, "[1-9]", _DIGIT_PLACEHOLDER)


def digit_source_positions(
    query_template: Column, street_template: Column, max_edits: int
) -> Column:
    """Return the query position of each street digit, for every alignment within ``max_edits``.

    Positions are 1-based; 0 marks an edited digit.
    """

    @F.arrow_udf("array<array<int>>")
    def align_digits(queries: pa.Array, streets: pa.Array) -> pa.Array:
        alignments = [
            _enumerate_alignments(*pair, max_edits)
            for pair in zip(queries.to_pylist(), streets.to_pylist())
        ]
        return pa.array(alignments, pa.list_(pa.list_(pa.int32())))

    return align_digits.asNondeterministic()(query_template, street_template)


def unedited_digit_mask(positions: Column) -> Column:
    return F.transform(positions, lambda position: position != _EDITED_POSITION)


def extract_query_digits(text: str, positions: Column) -> Column:
    """Extract the digits of ``text`` that an alignment leaves unedited."""
    unedited_positions = F.filter(
        positions, lambda position: position != _EDITED_POSITION
    )
    return F.concat_ws(
        "",
        F.transform(
            unedited_positions, lambda position: F.substr(text, position, F.lit(1))
        ),
    )


def extract_candidate_digits(text: str, mask: Column) -> Column:
    """Extract the digits of a candidate address selected by ``mask``."""
    digits = F.regexp_extract_all(text, F.lit("[0-9]"), 0)
    return F.concat_ws(
        "",
        F.zip_with(digits, mask, lambda digit, is_unedited: F.when(is_unedited, digit)),
    )


def _enumerate_alignments(
    query: str, street: str, max_edits: int
) -> list[tuple[int, ...]]:
    def iter_predecessors(
        row: int, column: int
    ) -> Iterator[tuple[tuple[int, int], int, tuple]]:
        yield (row, column - 1), 1, ()
        if row:
            is_digit = street[row - 1] == _DIGIT_PLACEHOLDER
            yield (row - 1, column), 1, (_EDITED_POSITION,) * is_digit
            yield (row - 1, column - 1), 1, (_EDITED_POSITION,) * is_digit
            if column and street[row - 1] == query[column - 1]:
                yield (row - 1, column - 1), 0, (column,) * is_digit

    dist = {(0, 0): 0}
    for row in range(len(street) + 1):
        for column in range(
            max(row - max_edits, not row), min(row + max_edits, len(query)) + 1
        ):
            dist[row, column] = min(
                dist.get(cell, math.inf) + cost
                for cell, cost, _ in iter_predecessors(row, column)
            )

    # Backtrack from the end, pruning paths that cannot reach the start within the remaining edit budget.
    stack = [((len(street), len(query)), max_edits, ())]
    seen = set(stack)
    while stack:
        current_cell, remaining_edits, positions = stack.pop()
        for cell, cost, step_positions in iter_predecessors(*current_cell):
            state = cell, remaining_edits - cost, step_positions + positions
            if dist.get(cell, math.inf) <= remaining_edits - cost and state not in seen:
                seen.add(state)
                stack.append(state)
    return sorted({positions for cell, _, positions in seen if cell == (0, 0)})
