import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.errors import SchemaMismatchError
from kerbline.operators.cleaning import between_after_fill
from kerbline.operators.conforming import apply_schema_hints, conform_to_schema
from kerbline.operators.edits import delete_where, merge_latest, merging, update_where
from kerbline.operators.joins import lookup_join
from kerbline.operators.quality import (
    drop_violations,
    split_invalid_rows,
    validate_insert,
)
from kerbline.operators.refining import build_gold_traffic
from kerbline.operators.weights import expand_by_weight
from kerbline.schemas import BRONZE_TRAFFIC
from tests.comparing import to_multiset
from tests.odd_data import count

KEY_VALUE_SCHEMA = "key int, value int"
pairs = st.lists(
    st.tuples(st.none() | st.integers(0, 5), st.none() | st.integers(0, 2)),
    min_size=4,
    max_size=12,
)


def test_gold_totals_and_intensity(frame):
    variants = [count(ev_car=None), count(ev_car=0), count(link_length_km=None)]
    bronze_df = frame(BRONZE_TRAFFIC, count(), count(), *variants)
    metrics_df = build_gold_traffic(bronze_df).select(
        "electric_vehicles_count", "motor_vehicles_count", "vehicle_intensity"
    )
    assert to_multiset(metrics_df) == {
        (3, 140, 70.0): 1,
        (1, 138, 69.0): 2,
        (3, 140, None): 1,
    }


def test_between_after_fill_includes_nulls_when_range_contains_zero(frame):
    df = frame("id long", (None,), (0,), (5,))
    assert to_multiset(df.filter(between_after_fill("id", -1, 1))) == to_multiset(
        [(None,), (0,)]
    )
    assert to_multiset(df.filter(between_after_fill("id", 1, 5))) == to_multiset([(5,)])


def test_lookup_join_matches_null_keys_only_when_enabled(frame):
    df = frame("key int", (None,), (1,), (2,))
    lookup_df = frame(KEY_VALUE_SCHEMA, (None, 7), (1, 8))
    assert to_multiset(lookup_join(df, lookup_df, ["key"])) == to_multiset(
        [(None, None), (1, 8), (2, None)]
    )
    matched_df = lookup_join(df, lookup_df, ["key"], "inner", nulls_match=True)
    assert to_multiset(matched_df) == to_multiset([(None, 7), (1, 8)])


def test_update_evaluates_assignments_against_original_row(frame):
    df = frame(KEY_VALUE_SCHEMA, (1, 2), (None, 3), (4, 5))
    swapped_df = update_where(
        df, F.col("key") == 1, {"KEY": F.col("value"), "value": F.col("key")}
    )
    assert swapped_df.dtypes == df.dtypes
    assert to_multiset(swapped_df) == to_multiset([(2, 1), (None, 3), (4, 5)])


def test_null_condition_is_treated_as_false_in_deletes_and_quality_rules(frame):
    df = frame("key int", (1,), (None,), (2,))
    condition = F.col("key") == 1
    assert to_multiset(delete_where(df, condition)) == to_multiset([(None,), (2,)])
    assert to_multiset(drop_violations(df, {"is_one": condition})) == to_multiset(
        [(1,)]
    )
    valid_df, invalid_df = split_invalid_rows(
        df, {"is_one": condition, "never": F.lit(None).cast("boolean")}
    )
    assert (to_multiset(valid_df), to_multiset(invalid_df)) == (
        to_multiset([(None,), (2,)]),
        to_multiset([(1, True, False)]),
    )


@settings(max_examples=8, deadline=None)
@given(pairs, pairs)
def test_merge_matches_row_by_row_reference(frame, target, source):
    def find_matches(row, candidates):
        return [
            other for other in candidates if row[0] is not None and other[0] == row[0]
        ]

    updated = [
        matches[0] if len(matches := find_matches(row, source)) == 1 else row
        for row in target
    ]
    inserted = [row for row in source if not find_matches(row, target)]
    conflicts = [
        row
        for row in source
        if find_matches(row, target) and len(find_matches(row, source)) > 1
    ]
    with merging(
        frame(KEY_VALUE_SCHEMA, *target), frame(KEY_VALUE_SCHEMA, *source), "key"
    ) as merged:
        assert to_multiset(merged.rows) == to_multiset(updated + inserted)
        assert to_multiset(merged.conflicts) == to_multiset(conflicts)


@settings(max_examples=5, deadline=None)
@given(pairs, pairs)
def test_merge_latest_is_independent_of_batch_order(frame, first, second):
    def merge_batches(*batches):
        df = frame(KEY_VALUE_SCHEMA)
        for batch in batches:
            df = merge_latest(df, frame(KEY_VALUE_SCHEMA, *batch), "key", ["value"])
        return to_multiset(df)

    sorted_rows = sorted(
        first + second, key=lambda row: -1 if row[1] is None else row[1]
    )
    expected = to_multiset(
        {key: value for key, value in sorted_rows if key is not None}.items()
    )
    assert (
        merge_batches(first, second) == merge_batches(second, first, second) == expected
    )


def test_expand_by_weight_spreads_large_weights_across_partitions(frame):
    weights = {"hot": 1003, "edge": 10, "none": 0, "owed": -2}
    weighted_df = frame("name string, weight long", *weights.items())
    expanded_df = expand_by_weight(weighted_df, copies_per_chunk=10)
    assert to_multiset(expanded_df) == {("hot",): 1003, ("edge",): 10}
    assert max(to_multiset(expanded_df.select(F.spark_partition_id())).values()) < 500


def test_conform_to_schema_ignores_column_order_and_case(frame):
    schema = StructType.fromDDL("a int, b varchar(3), c date")
    conformed_df = conform_to_schema(frame("B string, A int", ("x", 1)), schema)
    assert conformed_df.dtypes == [("a", "int"), ("b", "string"), ("c", "date")]
    assert to_multiset(conformed_df) == to_multiset([(1, "x", None)])


def test_schema_mismatch_reports_all_mismatched_columns(frame):
    with pytest.raises(SchemaMismatchError) as exc_info:
        conform_to_schema(
            frame("key long, value int, more int"), StructType.fromDDL(KEY_VALUE_SCHEMA)
        )
    assert (exc_info.value.extra, exc_info.value.retyped) == (["more"], ["key"])


def test_schema_hints_change_only_named_columns(spark):
    hinted_schema = apply_schema_hints(
        StructType.fromDDL(KEY_VALUE_SCHEMA), "VALUE bigint, absent date"
    )
    assert hinted_schema == StructType.fromDDL("key int, value bigint")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "types", [("int", "bigint"), ("bigint", "int"), ("int", "double")]
)
def test_lookup_join_coerces_key_types_like_native_join(frame, how, types):
    df = frame(f"key {types[0]}", (1,), (2,), (-3,), (None,))
    lookup_df = frame(f"key {types[1]}, value int", (1, 10), (-3, 30), (None, 0))
    assert to_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_validate_insert_checks_integer_range_and_column_count(frame):
    schema = StructType.fromDDL("small int")
    valid_df, invalid_df = validate_insert(
        frame("large long", (1,), (2**40,), (None,)), schema
    )
    assert to_multiset(valid_df) == to_multiset([(1,), (None,)])
    assert to_multiset(invalid_df.select(F.inline("refusals"))) == {
        ("small", "bad_integer", str(2**40)): 1
    }
    with pytest.raises(ValueError, match="Expected 1 columns"):
        validate_insert(frame(KEY_VALUE_SCHEMA), schema)
