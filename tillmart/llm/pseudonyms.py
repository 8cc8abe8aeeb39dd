"""Format-preserving pseudonymization of personal identifiers, using only built-in SQL functions.

A pseudonym is a keyed permutation of the identifier, so the mapping is one-to-one and consistent across
documents and runs. It requires no lookup table and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr

from tillmart.llm.feistel import let, permute_digits
from tillmart.llm.identifiers import IDENTIFIER_TYPES, IdentifierType
from tillmart.llm.tasks import temp_column_name

# An identifier must not be part of a longer word or number. A date may be followed by a time component.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?!(?<=\d[.-])\d)"
_RIGHT_BOUNDARY = r"(?=T\d\d:|(?![A-Za-z0-9]|[.-]\d))"


def pseudonymize(
    docs: DataFrame,
    secret: str,
    identifier_types: Sequence[IdentifierType] = IDENTIFIER_TYPES,
    restore: bool = False,
    count_column: str = "n_identifiers",
) -> DataFrame:
    """Pseudonymize valid identifiers in ``text`` and count them in ``count_column``. ``restore`` inverts the mapping.

    Text length is preserved, and matches that fail validation for their type are left unchanged. Null text stays
    null, with a count of zero. Each row is processed independently and in full, so duplicate rows produce identical
    output. Other columns are preserved, except that an existing ``count_column`` is overwritten.

    Anyone who knows the secret or can read the query plan can recover the original values.
    """
    pattern = f"r'{_LEFT_BOUNDARY}(?:{'|'.join(id_type.pattern for id_type in identifier_types)}){_RIGHT_BOUNDARY}'"
    pseudonym = f"CASE {' '.join(_build_case_clause(id_type, secret, restore) for id_type in identifier_types)} END"
    matches = f"transform(regexp_extract_all(text, {pattern}, 0), value -> struct(value AS old, {pseudonym} AS new))"
    segments = f"zip_with(split(text, {pattern}), found, (gap, hit) -> concat(gap, coalesce(hit.new, hit.old, '')))"
    unchanged = "named_struct('text', text, 'count', 0)"
    rewritten = f"named_struct('text', array_join({segments}, ''), 'count', size(array_compact(found.new)))"
    replace_expr = let(
        "found", matches, f"if(size(found) = 0, {unchanged}, {rewritten})"
    )

    # Prefilter with a much cheaper regex, since most texts contain no digit or @. Exploding a single struct
    # evaluates the expression once for both output columns.
    result_column = temp_column_name(docs)
    df = docs.withColumn(
        result_column,
        explode(array(expr(f"if(text RLIKE '[0-9@]', {replace_expr}, {unchanged})"))),
    )
    return df.withColumns(
        {"text": col(result_column)["text"], count_column: col(result_column)["count"]}
    ).drop(result_column)


def _build_case_clause(id_type: IdentifierType, secret: str, restore: bool) -> str:
    """Build the SQL WHEN clause that maps a ``value`` of this type to its pseudonym, or to null if it is invalid."""
    key = sha256(f"{id_type.name}/{secret}".encode()).hexdigest()
    digits = permute_digits(id_type.read, id_type.radices, f"'{key}'", inverse=restore)
    return f"WHEN value RLIKE r'^(?:{id_type.pattern})$' THEN if({id_type.valid}, {let('digits', digits, id_type.write)}, NULL)"
