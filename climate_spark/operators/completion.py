"""Moisture measures that a device doesn't report, computed from temperature and humidity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climate_spark.functions.rounding import round_half_even

# Magnus coefficients over water: hPa, none and °C.
MAGNUS = (6.112, 17.62, 243.12)


def complete_readings(clean: DataFrame) -> DataFrame:
    """Clean feed rows with missing dew point, vapour-pressure deficit and absolute humidity filled in.

    Values that are there stay.  ``filled`` lists the computed ones.  Nothing is
    computed from humidity outside 0 to 100 % or temperature outside -100 to
    100 °C, and no dew point without humidity.
    """
    base, slope, offset = MAGNUS
    t, rh = F.col("temp"), F.col("rh")
    saturation = F.lit(base) * F.exp(slope * t / (offset + t))
    pressure = saturation * rh / 100
    g = F.ln(pressure / base)
    formulas = {
        "dpt": round_half_even(F.when(rh > 0, offset * g / (slope - g)), 2),
        "vpd": round_half_even((saturation - pressure) / 10, 3),
        "abs_hum": round_half_even(216.7 * pressure / (273.15 + t), 2),
    }
    usable = rh.between(0, 100) & t.between(-100, 100)
    found = clean.select("*", *[F.when(F.col(c).isNull() & usable, f).alias(f"_{c}") for c, f in formulas.items()])
    return found.select(
        "msg_id", "room_id", "device", "ts", "temp", "rh", *[F.coalesce(c, f"_{c}").alias(c) for c in formulas],
        F.array_compact(F.array(*[F.when(F.col(f"_{c}").isNotNull(), F.lit(c)) for c in formulas])).alias("filled"))
