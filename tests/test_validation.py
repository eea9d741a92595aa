"""Tests for validation and profiling on tables with data quality issues."""

from tallymark.operators.duplicates import (
    find_duplicate_candidates,
    count_duplicate_key_variants,
)
from tallymark.operators.profiling import column_profile, describe, most_frequent
from tallymark.operators.validation import validate
from tests.support import assert_rows, create_dataframe

ROWS = [(1, "a"), (1, "a"), (1, "b"), (None, None), (None, None), (2, "")]
SCHEMA = "id int, `note.text` string"


def test_validate_runs_remaining_checks_after_failure(spark):
    assert_rows(
        validate(
            create_dataframe(spark, ROWS, SCHEMA), expected=["id", "day"], key="id"
        ),
        [
            ("schema", "*", 2, False),
            ("row_count", "*", 6, True),
            ("nulls", "id", 2, False),
            ("nulls", "day", 6, False),
            ("duplicate_rows", "*", 2, False),
            ("duplicate_keys", "id", 3, False),
        ],
    )


def test_filters_out_unique_keys_only_when_duplicate_keys_fit_broadcast_threshold(
    spark, setting
):
    df = create_dataframe(spark, ROWS, "id int, note string")
    expected_counts = [(1, 3, 2, 2), (None, 2, 1, 1)]
    assert_rows(find_duplicate_candidates(df, "id"), ROWS[:5])
    assert_rows(count_duplicate_key_variants(df, "id"), expected_counts)

    setting("spark.sql.autoBroadcastJoinThreshold", 1)
    assert_rows(find_duplicate_candidates(df, "id"), ROWS)
    assert_rows(count_duplicate_key_variants(df, "id"), expected_counts)


def test_profiling_supports_dotted_column_names(spark):
    df = create_dataframe(spark, ROWS, SCHEMA)
    assert_rows(
        column_profile(df), [("id", 1, "int", 6, 2), ("note.text", 2, "string", 6, 3)]
    )
    assert_rows(most_frequent(df, ["note.text"], 1), [("note.text", 1, "a", 2)])


def test_quartiles_are_interpolated(spark):
    df = create_dataframe(
        spark, [(n, None) for n in (1, 2, 4, 10)], "n int, nothing int"
    )
    assert_rows(
        describe(df, df.columns).select(
            "column_name", "value_count", "p25", "p50", "p75"
        ),
        [("n", 4, 1.75, 3.0, 5.5), ("nothing", 0, None, None, None)],
    )
