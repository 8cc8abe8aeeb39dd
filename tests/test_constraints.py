from contextlib import nullcontext

import pytest

from tests.comparison import rows_of
from tillmart.frames import LazyTables, create_small_df
from tillmart.operators.constraints import (
    ConstraintViolation,
    check_foreign_keys,
    enforce_foreign_keys,
    validate_constraints,
)
from tillmart.plans.constraints.guarded import refresh_valid_tables
from tillmart.schemas import Field, ForeignKey, Table
from tillmart.sources.layer import TableNotLoaded

FIELDS = (Field("id", "int"), Field("code", "string", width=2))
PARENT = Table("parent", FIELDS, key=("id",), unique=("code",))
CHILD = Table(
    "child", FIELDS, key=("id",), foreign_keys=(ForeignKey("code", "parent", "code"),)
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, PARENT.schema)


def test_valid_rows_pass_with_width_measured_in_code_points(rows):
    result = validate_constraints(rows((1, "😀😀"), (2, "é")), PARENT)
    assert (result.row_count, result.violating_rows, result.reason) == (2, 0, None)
    result.enforce()


def test_row_with_multiple_violations_is_counted_once(rows):
    result = validate_constraints(
        rows((1, "a"), (1, "wide"), (1, "b"), (None, "wider"), (2, None), (3, "c")),
        CHILD,
    )
    assert result.breaches == {"repeated key": 1, "null id": 1, "code wider than 2": 2}
    assert (result.row_count, result.null_cells, result.violating_rows) == (6, 2, 4)
    with pytest.raises(ConstraintViolation, match="child: code wider than 2"):
        result.enforce()


def test_unique_columns_reject_nulls_and_duplicates(rows):
    assert validate_constraints(
        rows((1, "a"), (2, "a"), (3, None)), PARENT
    ).breaches == {"repeated code": 1, "null code": 1}


def test_foreign_keys_ignore_nulls_and_count_duplicates(rows):
    tables = LazyTables.of(
        {
            "parent": rows((1, "a"), (2, "a")),
            "child": rows((1, "a"), (2, "x"), (3, "x"), (4, None)),
        }
    )
    assert rows_of(check_foreign_keys(tables, [CHILD])) == [
        ("child", "code", 3, 2, 1, False)
    ]
    with pytest.raises(ConstraintViolation, match=r"child.code \(2\)"):
        enforce_foreign_keys(tables, [CHILD])
    enforce_foreign_keys(tables.replacing(parent=rows((1, "a"), (2, "x"))), [CHILD])


@pytest.mark.parametrize(
    ("keys", "key_range"),
    [
        ([3, 1, 2], (1, 3)),
        ([0, 0, None], (0, 0)),
        ([1, 1, 3], None),
        ([-(2**31), 2**31 - 1], None),
        ([], None),
    ],
)
def test_key_range_is_set_only_for_contiguous_keys(rows, keys, key_range):
    assert (
        validate_constraints(rows(*[(key, "a") for key in keys]), CHILD).key_range
        == key_range
    )


@pytest.mark.parametrize(
    ("parent_keys", "orphans"),
    [([1, 2, 3, 4], 0), ([2, 3], 3), ([1, 2, 4], 1), ([], 4)],
)
def test_foreign_keys_are_enforced_with_and_without_key_range(
    rows, parent_keys, orphans
):
    child = Table("child", FIELDS, foreign_keys=(ForeignKey("id", "parent", "id"),))
    keys = {"parent": parent_keys, "child": [1, 3, 4, 4, None]}
    tables = LazyTables(keys, lambda name: rows(*[(key, None) for key in keys[name]]))
    for validation_results in ([], [validate_constraints(tables["parent"], PARENT)]):
        with (
            pytest.raises(ConstraintViolation, match=rf"child.id \({orphans}\)")
            if orphans
            else nullcontext()
        ):
            enforce_foreign_keys(tables, [PARENT, child], validation_results)


def test_rejected_table_is_unchanged_while_valid_tables_are_refreshed(layer, rows):
    table_specs = {"parent": PARENT, "child": CHILD}
    refresh_valid_tables(
        LazyTables.of({"parent": rows((1, "a")), "child": rows((1, "a"))}),
        layer,
        table_specs,
    )
    incoming_tables = LazyTables.of(
        {
            "parent": rows((2, "b"), (3, "c")),
            "child": rows((2, "b"), (2, "c"), (4, "d")),
        }
    )
    assert rows_of(refresh_valid_tables(incoming_tables, layer, table_specs)) == [
        ("child", 3, 2, False, 1, 1, "repeated key (1)"),
        ("parent", 2, 0, True, 2, 2, None),
    ]
    assert rows_of(layer.read("child")) == [(1, "a")]
    assert rows_of(layer.read("parent")) == [(2, "b"), (3, "c")]


def test_rejected_initial_load_does_not_create_table(layer, rows):
    result = refresh_valid_tables(
        LazyTables.of({"child": rows((None, "a"))}), layer, {"child": CHILD}
    )
    assert rows_of(result) == [("child", 1, 1, False, 0, 0, "null id (1)")]
    with pytest.raises(TableNotLoaded):
        layer.read("child")
