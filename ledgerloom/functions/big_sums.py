"""Exact aggregations over 256-bit amounts stored as decimal strings.

Each amount is split into limbs that Spark sums natively, with map-side partial aggregation. Carries
between limbs are propagated once per group.
"""

from ledgerloom.functions.sql import let

_LIMB_DIGITS = 18
_LIMBS = 5
_BASE = 10**_LIMB_DIGITS


def big_sum(amount: str, sign: str = "1") -> str:
    """Build SQL that sums non-negative amounts of up to 90 digits, each multiplied by ``sign`` (1 or -1)."""
    limbs = (
        f"try_cast(nullif(substring({amount}, -{_LIMB_DIGITS * (limb_index + 1)}, {_LIMB_DIGITS}), '') AS bigint)"
        for limb_index in range(_LIMBS)
    )
    limb_sums = [f"sum(cast({limb} * {sign} AS decimal(28,0)))" for limb in limbs]
    low, high, *upper_limbs = (f"coalesce({limb_sum}, 0)" for limb_sum in limb_sums)
    # Fast path: nearly all totals fit in a decimal, which is much faster than propagating carries.
    decimal_sum = f"if(coalesce({', '.join(limb_sums[2:])}) IS NULL, try_add(try_multiply({high}, {_BASE}), {low}), NULL)"
    return f"coalesce(string({decimal_sum}), {_signed_limbs_to_string([low, high, *upper_limbs])})"


def big_min(amount: str) -> str:
    """Build SQL for the numeric minimum of non-negative amounts."""
    return f"ltrim(min({_left_pad(amount)}))"


def big_max(amount: str) -> str:
    """Build SQL for the numeric maximum of non-negative amounts."""
    return f"ltrim(max({_left_pad(amount)}))"


def _left_pad(amount: str) -> str:
    return f"lpad({amount}, {_LIMB_DIGITS * _LIMBS}, ' ')"


def _signed_limbs_to_string(limb_sums: list[str]) -> str:
    """Build SQL that converts signed limb sums, least significant first, to a decimal string."""
    is_negative = f"aggregate(sums, 0L, (carry, limb) -> {_carry('limb + carry')}) < 0"
    negated = _unsigned_limbs_to_string("transform(sums, limb -> limb * -1)")
    return let(
        "sums",
        f"array({', '.join(limb_sums)})",
        f"if({is_negative}, concat('-', {negated}), {_unsigned_limbs_to_string('sums')})",
    )


def _unsigned_limbs_to_string(limb_sums: str) -> str:
    """Build SQL that converts an array of limb sums with a non-negative total to a decimal string."""
    total = "limb + step.carry"
    return f"""aggregate(
        {limb_sums},
        named_struct('digits', '', 'carry', 0L),
        (step, limb) -> named_struct(
            'digits', concat(lpad(string(pmod({total}, {_BASE})), {_LIMB_DIGITS}, '0'), step.digits),
            'carry', {_carry(total)}),
        step -> regexp_replace(concat(string(step.carry), step.digits), '^0+(?=.)', ''))"""


def _carry(total: str) -> str:
    return f"({total} - pmod({total}, {_BASE})) DIV {_BASE}"
