"""Tariff and billing calculations in whole fen, using exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.domain import FULL_RATE_BPS, FULL_RATE_PERCENT
from stationlake.functions.columns import as_column
from stationlake.functions.times import HOUR_SECONDS, integer_divide

_EXACT_DECIMAL_TYPE = "decimal(38,0)"
_WATTS_PER_KW, _MICROWATTS_PER_KW = 10**3, 10**9


def total_price() -> Column:
    """Return the price plus service fee per kWh for a station or an order."""
    return F.col("price_fen_per_kwh") + F.col("service_fee_fen_per_kwh")


def charged_energy(power_kw: Column | str, seconds: Column | str) -> Column:
    """Return the energy in kWh delivered at constant power."""
    return as_column(power_kw) * as_column(seconds) / HOUR_SECONDS


def bill(power_kw: Column | str, seconds: Column | str) -> Column:
    """Calculate the amount due for a charging duration, using the order's tariff and discount.

    Half a fen rounds away from zero. Doubles would miss these ties, which are common because power,
    price and discount all have few decimal places. Whole watts are billed in 64-bit integers;
    fractional watts and products that overflow fall back to much slower decimal arithmetic.
    """
    power_kw = as_column(power_kw)
    scaled_cost_per_kw = as_column(seconds) * total_price() * F.col("discount_rate")
    scale = HOUR_SECONDS * FULL_RATE_PERCENT
    watts = F.rint(power_kw * _WATTS_PER_KW)
    whole_watts = F.when(watts / _WATTS_PER_KW == power_kw, watts.try_cast("long"))
    microwatts = (power_kw.try_cast("decimal(24,9)") * _MICROWATTS_PER_KW).cast(
        _EXACT_DECIMAL_TYPE
    )
    return F.coalesce(
        _divide_half_away(
            F.try_multiply(whole_watts, scaled_cost_per_kw), _WATTS_PER_KW * scale
        ),
        _divide_half_away(microwatts * scaled_cost_per_kw, _MICROWATTS_PER_KW * scale),
    )


def member_fee(
    fee: Column | str, is_member: Column, discount_bps: Column | str
) -> Column:
    """Return the service fee, applying the discounted rate for members."""
    scaled_fee = as_column(fee) * F.coalesce(discount_bps, F.lit(FULL_RATE_BPS))
    return F.when(is_member, _divide_half_away(scaled_fee, FULL_RATE_BPS)).otherwise(
        as_column(fee)
    )


def _divide_half_away(dividend: Column, even_divisor: int) -> Column:
    doubled_quotient = integer_divide(dividend, even_divisor // 2)
    return doubled_quotient - integer_divide(doubled_quotient, 2)
