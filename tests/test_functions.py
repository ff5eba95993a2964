from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from quillwake.functions.events import (
    bot_flag,
    page_key,
    whole_number,
    extract_distinct_words,
)
from quillwake.functions.times import (
    Grain,
    day_to_timestamp,
    epoch_seconds,
    floor_epoch_seconds,
    ingest_day,
)
from tests.support.build import T0, utc_datetime, make_df
from tests.support.compare import assert_rows, collect_rows


def assert_maps(spark, column_fn, cases, input_type="string"):
    input_df = make_df(spark, f"given {input_type}", [(value,) for value in cases])
    assert_rows(input_df.select("given", column_fn(col("given"))), cases.items())


def test_epoch_seconds_accepts_signs_padding_and_fractions(spark):
    valid = {
        "12": 12,
        "  12 ": 12,
        "+12": 12,
        "-12.9": -12,
        "0012.": 12,
        "9999999999": 9999999999,
    }
    invalid = [
        "",
        " ",
        "1e3",
        "12345678901",
        "12\n",
        "\t12",
        "١٢",
        ".5",
        "1 2",
        "--1",
        None,
    ]
    assert_maps(spark, epoch_seconds, valid | dict.fromkeys(invalid))


def test_bot_flag_treats_only_exact_false_as_non_bot(spark):
    bot_values = ["true", "False", "false ", "0", "", None]
    assert_maps(spark, bot_flag, {"false": "0"} | dict.fromkeys(bot_values, "1"))


def test_whole_number_accepts_only_ascii_digits(spark):
    invalid = ["", "-1", "+1", " 1", "1\n", "1.0", "9" * 19, "٣", None]
    assert_maps(
        spark, whole_number, {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid)
    )


def test_day_to_timestamp_returns_utc_midnight(spark):
    valid = {"20250109": utc_datetime(T0), "20240229": datetime(2024, 2, 29)}
    invalid = [
        "20250229",
        "20251301",
        "2025019",
        "202501099",
        "2025-01-09",
        "unknown",
        "",
        None,
    ]
    assert_maps(spark, day_to_timestamp, valid | dict.fromkeys(invalid))


def test_ingest_day_rolls_over_at_utc_midnight(spark):
    cases = {
        utc_datetime(T0 - 0.001): "20250108",
        utc_datetime(T0): "20250109",
        utc_datetime(-0.5): "19691231",
    }
    assert_maps(spark, ingest_day, cases, "timestamp")


@pytest.mark.parametrize("grain", Grain)
def test_partition_keys_are_prefixes_of_hourly_key(spark, grain):
    assert_maps(
        spark,
        grain.key,
        {utc_datetime(T0 + 3 * 3600 - 1): "2025010902"[: grain.value]},
        "timestamp",
    )


@pytest.mark.parametrize(
    "key", ["2025019", "20250230", "2025-1-9", "202501", "2025010٩"]
)
def test_rejects_malformed_partition_keys(key):
    with pytest.raises(ValueError):
        Grain.DAY.check(key)


def test_floor_epoch_seconds_rounds_down_before_and_after_epoch(spark):
    assert_maps(
        spark,
        lambda seconds: floor_epoch_seconds(seconds, 300),
        {299: 0, 300: 300, -1: -300},
        "bigint",
    )


def test_page_key_avoids_concatenation_collisions(spark):
    pages_df = make_df(
        spark, "wiki string, title string", [("a", "bc"), ("ab", "c"), ("abc", "")]
    )
    assert pages_df.select(page_key()).distinct().count() == 3


def test_extracts_distinct_words_across_unicode_scripts(spark):
    result_df = spark.range(1).select(
        extract_distinct_words(lit("Fixed, fixed (2): Правка ユツヅ"))
    )
    assert collect_rows(result_df) == [(["fixed", "правка", "ユツヅ"],)]
