"""Text expressions for trimming whitespace, parsing locations, tokenising and removing accents."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    translate,
    trim,
)
from pyspark.sql.types import StringType

# Every character with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave line breaks and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def district(location: Column | str) -> Column:
    """Extract the district: the text before the first comma, or the whole location if there is no comma."""
    return strip(substring_index(location, ",", 1))


def city(location: Column | str) -> Column:
    """Extract the city: the text after the last comma, or the whole location if there is no comma."""
    return strip(substring_index(location, ",", -1))


def normalized_lower(text: Column | str, form: str) -> Column:
    """Convert text to the given Unicode normal form and lowercase it. Spark has no built-in Unicode normalisation."""

    @pandas_udf(StringType())
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda value: unicodedata.normalize(form, value).lower(), na_action="ignore"
        )

    return normalize(text)


def words(text: Column | str) -> Column:
    """Split text into lowercase, NFC-normalised alphanumeric tokens, preserving order and accents."""
    return regexp_extract_all(normalized_lower(text, "NFC"), lit(r"[\p{L}\p{Nd}]+"), 0)


def distinct_bigrams(word_array: Column | str) -> Column:
    """Return the distinct bigrams in a word array, each as two words separated by a space."""
    bigram_pattern = lit("(?=([^ ]++ [^ ]++))[^ ]++ |[^ ]++")
    bigrams = regexp_extract_all(array_join(word_array, " "), bigram_pattern, 1)
    return array_remove(array_distinct(bigrams), "")


def normalize_place_name(name: Column | str) -> Column:
    """Lowercase a place name and remove accents, extra whitespace and any Vietnamese 'district' prefix."""
    unaccented = translate(
        regexp_replace(normalized_lower(name, "NFD"), r"\p{M}+", ""), "đ", "d"
    )
    normalized = trim(regexp_replace(unaccented, r"\p{IsWhite_Space}+", " "))
    return regexp_replace(normalized, r"\A(?:quan|q\.|huyen) ", "")
