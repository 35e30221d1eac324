import statistics
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tickloom.functions import epoch, numbers, prices
from tickloom.schemas import DOUBLE, LONG, STRING, schema_of


@pytest.fixture(scope="module")
def apply(table):
    """Return a helper that applies a column function to the given values and collects the results."""

    def evaluate(function, values, data_type):
        df = table([(value,) for value in values], schema_of(x=data_type))
        return [row[0] for row in df.select(function(col("x"))).collect()]

    return evaluate


# The examples include 2025-03-09 02:30, which falls in the DST gap of the session time zone.
@given(st.lists(st.integers(-(10**12), 10**14), min_size=50))
@example([0, -1, 999, 1_741_487_400_000, 1_740_787_199_999, 1_740_787_200_000])
def test_time_functions_use_utc(apply, timestamps):
    datetimes = [
        datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ms)
        for ms in timestamps
    ]
    texts = [f"{dt:%Y-%m-%d %H:%M:%S.%f}"[:-3] for dt in datetimes]
    assert apply(epoch.utc_text, timestamps, LONG) == texts
    assert apply(epoch.parse_utc_text, texts, STRING) == timestamps
    assert apply(epoch.utc_date, timestamps, LONG) == [dt.date() for dt in datetimes]
    assert apply(epoch.utc_hour, timestamps, LONG) == [dt.hour for dt in datetimes]
    assert apply(lambda ms: epoch.floor_to(ms, 5_000), timestamps, LONG) == [
        ms // 5_000 * 5_000 for ms in timestamps
    ]


def test_out_of_range_timestamps_return_null(apply):
    for function in (epoch.to_instant, epoch.utc_text, epoch.utc_date):
        assert apply(function, [2**63 - 1, -(2**63), None], LONG) == [None] * 3


def test_invalid_or_malformed_timestamps_parse_to_null(apply):
    texts = [
        "2025-02-30 00:00:00.000",
        "2025-03-01 24:00:00.000",
        "2025-03-01 00:00:60.000",
        "2025-03-01T00:08:00.000",
        "2025-03-01 00:08:00",
        "2025-3-01 00:08:00.0000",
        " 2025-03-01 00:08:00.00",
        "",
    ]
    assert apply(epoch.parse_utc_text, texts, STRING) == [None] * len(texts)


def test_number_parsers_accept_only_valid_formats(apply):
    decimals = {
        " 1.5 ": 1.5,
        "+2": 2.0,
        "5.0E-4": 5e-4,
        ".5": 0.5,
        "7.": 7.0,
        "-1e3": -1e3,
    }
    decimals |= dict.fromkeys(
        [
            "",
            " ",
            "1d",
            "1,5",
            "NaN",
            "Infinity",
            "1e999",
            "0x1p3",
            "--",
            "1e",
            ".",
            "1\n",
        ]
    )
    assert apply(numbers.parse_double, decimals, STRING) == list(decimals.values())
    integers = {" -7 ": -7, "+0012": 12, str(2**63 - 1): 2**63 - 1}
    integers |= dict.fromkeys(["12.0", "1e3", "", str(2**63), "1 2"])
    assert apply(numbers.parse_long, integers, STRING) == list(integers.values())


NEAR_TIES = st.integers(0, 10**7).map(lambda n: n / 200_000)


@pytest.mark.parametrize("places", [1, 2, 4])
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False) | NEAR_TIES, min_size=100)
)
@example(
    [2.0**63, -(2.0**63) + 1024, 1.2345678901234567e19, -1e23, 1.7976931348623157e308]
)
@example(
    [
        0.125,
        0.375,
        2.675,
        0.05,
        0.005,
        0.00005,
        0.995,
        999.99995,
        -0.0,
        -0.001,
        12345678901234.56,
        1e22,
    ]
)
def test_fixed_point_rounding_matches_python_format(apply, places, values):
    assert apply(lambda x: numbers.format_fixed_point(x, places), values, DOUBLE) == [
        f"{x:,.{places}f}" for x in values
    ]


def test_pooled_stddev_is_numerically_stable_at_high_prices(table):
    groups = [
        [45_408.19] * 5_000,
        [45_408.19, 45_408.20],
        [45_408.18],
        [45_408.19] * 300 + [45_408.21],
    ]
    moments = [
        (len(group), statistics.fmean(group), statistics.pvariance(group) * len(group))
        for group in groups
    ]
    df = table(moments, schema_of(n=LONG, mean=DOUBLE, squares=DOUBLE))
    pooled = df.agg(prices.pooled_stddev(df.n, df["mean"], df.squares)).first()[0]
    assert pooled == pytest.approx(statistics.stdev(sum(groups, [])), rel=1e-6)
