import pytest
from pyspark.sql import functions as F

from roofatlas.functions import color as C
from roofatlas.operators import hexbin as HB
from roofatlas.operators import layers as L


def _counts(spark, rows):
    return spark.createDataFrame(rows, "hex string, count bigint, positive bigint")


def test_support_is_strict_and_rounding_is_half_even(spark):
    counts = _counts(spark, [("a", 10, 5), ("b", 11, 0), ("c", 40, 23), ("d", 16, 2), ("e", 200, 1)])
    out = {r.hex: r for r in HB.share_map(counts, "pct", "viridis").collect()}
    assert set(out) == {"b", "c", "d", "e"}
    assert out["c"].pct == 0.57 and out["d"].pct == 0.12 and out["b"].pct == 0.0 and out["e"].pct == 0.0


def test_ratio_keeps_total_only_hexes_at_zero(spark):
    total = spark.createDataFrame([("a", 20), ("b", 30), ("c", 5)], "hex string, count bigint")
    pos = spark.createDataFrame([("a", 5), ("z", 50), ("c", 1)], "hex string, count bigint")
    out = {r.hex: r.pct_pos for r in HB.ratio_hexmap(total, pos).collect()}
    assert out == {"a": 0.25, "b": 0.0}


def test_ratio_is_not_capped(spark):
    total = spark.createDataFrame([("a", 12), ("b", 12)], "hex string, count bigint")
    pos = spark.createDataFrame([("a", 24)], "hex string, count bigint")
    out = {r.hex: r.pct_pos for r in HB.ratio_hexmap(total, pos).collect()}
    assert out == {"a": 2.0, "b": 0.0}


def test_scale_uses_observed_range_after_clamping(spark):
    df = spark.createDataFrame([(2.0,), (4.0,), (6.0,)], "v double")
    for lo, hi in [(1, 10), (3, 5)]:
        got = sorted(r.v_scaled for r in C.colorize(df, "v", "viridis", lo, hi).collect())
        assert got == [0.0, 0.5, 1.0]


def test_zero_is_a_bound_and_source_stays(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,)], "v double")
    rows = sorted(C.colorize(df, "v", "viridis", vmin=0).collect(), key=lambda r: r.v)
    assert [r.v for r in rows] == [-1.0, 0.0, 1.0]
    assert [r.v_scaled for r in rows] == [0.0, 0.0, 1.0]


def test_bad_bounds_rejected(spark):
    df = spark.createDataFrame([(1.0,)], "v double")
    with pytest.raises(ValueError):
        C.colorize(df, "v", "viridis", 2, 1)


def test_constant_column_and_null_are_black(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (None,)], "v double")
    rows = C.colorize(df, "v", "viridis").collect()
    assert all(r.v_scaled is None and list(r.fill_color) == [0, 0, 0] for r in rows)


def test_palettes():
    vir = C.palette("viridis")
    assert len(vir) == 256 and vir[0] == (0x44, 0x01, 0x54) and vir[-1] == (0xFD, 0xE7, 0x25)
    rdylgn = C.palette("RdYlGn")
    assert rdylgn[0] == (0xA5, 0x00, 0x26)
    assert all(abs(a - b) <= 1 for a, b in zip(rdylgn[-1], (0x00, 0x68, 0x37)))
    assert C.palette("RdYlGn_r") == list(reversed(rdylgn))


def test_palette_index(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "v double")
    vir = C.palette("viridis")
    rows = sorted(df.select("v", C.color_of(F.col("v"), vir).alias("c")).collect(), key=lambda r: r.v)
    assert [tuple(r.c) for r in rows] == [vir[0], vir[128], vir[255]]


def test_layers_need_fill_color(spark):
    df = spark.createDataFrame([("a", 0.5, 12)], "hex string, pct double, count bigint")
    with pytest.raises(ValueError):
        L.hex_layer(df)


def test_hex_tooltip_numbers(spark):
    df = spark.createDataFrame(
        [("a", 0.57, 15, [1, 2, 3]), ("b", 0.0, 11, [0, 0, 0]), ("c", 1.0, 200, [1, 1, 1])],
        "hex string, pct double, count bigint, fill_color array<int>",
    )
    tips = {r.hex: r.tooltip for r in L.hex_layer(df).collect()}
    assert tips["a"] == "Fraction Low Roof Score: 0.57\nTotal Number of Properties 15"
    assert tips["b"] == "Fraction Low Roof Score: 0\nTotal Number of Properties 11"
    assert tips["c"] == "Fraction Low Roof Score: 1\nTotal Number of Properties 200"


def test_point_layer(spark):
    df = spark.createDataFrame(
        [(1, 25.0, -72.0, 3, [1, 2, 3]), (2, None, -72.0, 3, [1, 2, 3]), (3, 25.0, -72.5, None, [0, 0, 0])],
        "unit_id long, unit_latitude double, unit_longitude double, score_binned int, fill_color array<int>",
    )
    rows = L.point_layer(df).collect()
    assert [(list(r.position), r.tooltip) for r in rows] == [
        ([-72.0, 25.0], "Roof score: 3"),
        ([-72.5, 25.0], "Roof score: null"),
    ]


def test_hex_layer_takes_malady_maps(spark):
    df = spark.createDataFrame([("a", 0.25, 12, [1, 2, 3])], "hex string, pct_pos double, count bigint, fill_color array<int>")
    assert L.hex_layer(df).first().tooltip == "Fraction Positive: 0.25\nCount 12"
