"""Parse prices, areas and room counts from the site's display text.

Numbers use '.' as the thousands separator and ',' as the decimal separator. Amounts are computed with scaled
integers rather than doubles, so rounding half up to whole đồng is exact for areas with up to 16 decimals and
amounts down to a millionth of a đồng. Amounts and areas that are zero or above 10^15 are invalid and become null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

NUMBER_COLUMNS = (
    "price_basis",
    "price_vnd",
    "area_m2",
    "unit_price",
    "shown_unit_price",
    "bedroom_count",
    "toilet_count",
)

# Power of ten that converts each displayed currency unit to VND.
UNIT_EXPONENTS = {"tỷ": 9, "triệu": 6, "tr": 6, "nghìn": 3}
# Price basis, keyed by the suffix after the currency unit.
PRICE_BASES = {"": "total", "/tháng": "month", "/m²": "m2"}
# Placeholder shown when an ad does not disclose its price, with whitespace removed.
NEGOTIABLE = "Giáthỏathuận"

_MAX_AMOUNT = 10**15
_AREA_DECIMALS = 16
_AMOUNT_DECIMALS = 6
_NUMBER = r"(?:[0-9]{1,3}(?:\.[0-9]{3})++|[0-9]++)(?:,[0-9]++)?"
_UNIT = f"(?:{'|'.join(UNIT_EXPONENTS)})"


def _strip_whitespace(column: str) -> str:
    return rf"regexp_replace(coalesce({column}, ''), r'\p{{IsWhite_Space}}+', '')"


def _extract_number(text: str, suffix_pattern: str) -> str:
    """Return SQL that extracts the number if the entire text is a number followed by ``suffix_pattern``."""
    return rf"regexp_substr({text}, r'\A{_NUMBER}(?={suffix_pattern}\z)')"


def _normalize_separators(number: str) -> str:
    return f"replace(replace({number}, '.'), ',', '.')"


def _unit_exponent(text: str) -> str:
    longest_first = sorted(UNIT_EXPONENTS, key=len, reverse=True)
    cases = " ".join(
        f"WHEN contains({text}, '{unit}') THEN {UNIT_EXPONENTS[unit]}"
        for unit in longest_first
    )
    return f"CASE {cases} END"


def _scale_and_round(number: str, exponent: str | int, precision: int) -> str:
    """Return SQL for ``number * 10^exponent`` rounded half up, or null if it exceeds ``precision`` digits."""
    return f"try_cast(concat({number}, 'E', {exponent}) AS DECIMAL({precision}, 0))"


def _to_valid_amount(amount: str) -> str:
    return f"if({amount} >= 1 AND {amount} <= {_MAX_AMOUNT}, CAST({amount} AS BIGINT), NULL)"


def _build_parse_steps() -> list[dict[str, str]]:
    """Return the intermediate column expressions, grouped into steps in dependency order."""
    basis_cases = " ".join(
        f"WHEN endswith(_price_text, '{suffix}') THEN '{PRICE_BASES[suffix]}'"
        for suffix in sorted(PRICE_BASES, key=len, reverse=True)
    )
    scaled_rate = _scale_and_round(
        "_price", f"_price_exponent + {_AMOUNT_DECIMALS}", 38
    )
    scale = 10 ** (_AMOUNT_DECIMALS + _AREA_DECIMALS)
    return [
        {
            "_price_text": _strip_whitespace("price"),
            "_shown_text": _strip_whitespace("price_per_m2"),
        },
        {
            "_price": _normalize_separators(
                _extract_number("_price_text", f"{_UNIT}(?:{'|'.join(PRICE_BASES)})")
            ),
            "_price_exponent": _unit_exponent("_price_text"),
            "_shown": _normalize_separators(
                _extract_number("_shown_text", f"{_UNIT}/m²")
            ),
            "_area": _normalize_separators(
                _extract_number(_strip_whitespace("area"), "m²")
            ),
        },
        {
            "_basis": f"""CASE WHEN _price_text = '' THEN 'missing'
                               WHEN _price_text = '{NEGOTIABLE}' THEN 'negotiable'
                               WHEN _price IS NULL THEN 'unreadable' {basis_cases} END""",
            "_any_area": _scale_and_round("_area", _AREA_DECIMALS, 32),
            "_area_m2": "try_cast(_area AS DOUBLE)",
            "_shown_vnd": _scale_and_round("_shown", _unit_exponent("_shown_text"), 16),
        },
        {
            "_area_scaled": f"if(_area_m2 > 0 AND _any_area <= {_MAX_AMOUNT * 10**_AREA_DECIMALS}, _any_area, NULL)"
        },
        {
            "_any_vnd": f"""if(_basis = 'm2',
                               try_add(try_multiply({scaled_rate}, _area_scaled), {scale // 2}) DIV {scale},
                               CAST({_scale_and_round("_price", "_price_exponent", 16)} AS BIGINT))"""
        },
        {"_vnd": _to_valid_amount("_any_vnd")},
        {"_unit_vnd": f"""if(_area_scaled > 0 AND _vnd < {4 * _MAX_AMOUNT} * _area_m2,
                                (_vnd * {2 * 10**_AREA_DECIMALS}BD + _area_scaled) DIV (2 * _area_scaled),
                                NULL)"""},
    ]


def _parse_room_count(column: str, suffix: str) -> str:
    return rf"CAST(regexp_substr({_strip_whitespace(column)}, r'\A[0-9]{{1,3}}(?={suffix}\z)') AS INT)"


_OUTPUT_EXPRESSIONS = {
    "price_basis": "_basis",
    "price_vnd": "_vnd",
    "area_m2": "if(_area_scaled IS NULL, NULL, _area_m2)",
    "exact_area": f"if(_area_scaled IS NULL, NULL, try_cast(_area AS DECIMAL(32, {_AREA_DECIMALS})))",
    "unit_price": _to_valid_amount("_unit_vnd"),
    "shown_unit_price": _to_valid_amount("_shown_vnd"),
    "bedroom_count": _parse_room_count("bedrooms", "Phòngngủ"),
    "toilet_count": _parse_room_count("toilets", "WC"),
}


def with_numeric_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add the requested numeric columns to listings or cards, reading only the text columns they need.

    ``price_basis``       total, month, m2, negotiable, missing or unreadable
    ``price_vnd``         the total price in VND; a price per square metre is multiplied by the area
    ``area_m2``           the area as a double; use ``exact_area`` for a decimal
    ``unit_price``        ``price_vnd`` per square metre
    ``shown_unit_price``  the price per square metre displayed on the card
    ``bedroom_count``, ``toilet_count``
    """
    temp_columns: list[str] = []
    for step in _build_parse_steps():
        df = df.selectExpr(
            "*", *(f"{expression} AS {name}" for name, expression in step.items())
        )
        temp_columns.extend(step)
    # Emit the results through a generator so that predicate pushdown does not repeat the parsing in later filters.
    output_exprs = ", ".join(
        f"{_OUTPUT_EXPRESSIONS[name]} AS {name}" for name in columns
    )
    return df.select("*", expr(f"inline(array(struct({output_exprs})))")).drop(
        *temp_columns
    )
