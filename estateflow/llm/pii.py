"""PII detection and redaction using only built-in Spark functions.

A regex finds candidate spans, a validator such as a checksum confirms them, and nearby context keywords raise or
lower their score. All expressions are row-level, so there is no shuffle and no Python runs on the executors.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from estateflow.llm.spans import let, redact, prefix_scan

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, 0.2


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. ``hint`` is a cheap prefilter that must match any text ``pattern`` matches."""

    kind: str
    pattern: str
    hint: str
    score: float
    is_valid: Callable[[Column], Column] | None = None
    supporting: tuple[str, ...] = ()
    doubting: tuple[str, ...] = ()


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = transform(
        split(digits, ""), lambda digit, index: term_fn(digit.cast("int"), index)
    )
    return aggregate(terms, lit(0), lambda acc, x: acc + x)


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = _extract_digits(value)
    return when(
        F.length(digits).between(13, 19),
        _digit_sum(reverse(digits), luhn_term) % 10 == 0,
    )


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map letters to 10-35, expect 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rearranged = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rearranged, ""), lit(0), update_remainder) == 1


def _is_routing_number(value: Column) -> Column:
    """Validate the ABA checksum: the digit sum with repeating weights 3, 7, 1 must be a multiple of ten."""
    return (
        _digit_sum(value, lambda digit, index: digit * lit([3, 7, 1])[index % 3]) % 10
        == 0
    )


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_ssn(value: Column) -> Column:
    """Reject SSNs with an area, group or serial number that is never issued."""
    return ~value.rlike("^(?:000|666|9)|-00-|0000$")


# IBAN length -> codes of the countries that use it.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW",
    31: "MT",
}
_IBAN_FORMS = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)
_PHONE_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "telephone",
    "teléfono",
    "téléphone",
)
_BANK_WORDS = ("account", "bank", "compte", "cuenta", "iban", "konto", "transfer")
_SERIAL_WORDS = ("invoice", "isbn", "order", "serial", "sku", "tracking")

# Possessive quantifiers and lookbehinds keep Java's regex engine at linear time and constant stack depth on long runs.
# The first five PII types are reported regardless of context; the last three require a supporting keyword.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.8,
        supporting=("contact", "correo", "courriel", "email", "mail"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"\.[0-9]",
        score=0.7,
        is_valid=_is_ip,
        supporting=("address", "client", "host", "ip", "server"),
        doubting=("build", "release", "section", "version"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9]",
        score=0.7,
        is_valid=_is_card,
        supporting=(
            "amex",
            "card",
            "carte",
            "credit",
            "debit",
            "kreditkarte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+",
        score=0.7,
        is_valid=_is_phone,
        supporting=_PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_FORMS})(?![A-Za-z0-9])",
        hint="[A-Z][0-9]",
        score=0.8,
        is_valid=_is_iban,
        supporting=_BANK_WORDS,
    ),
    Recognizer(
        "routing",
        r"(?<![\w.-])[0-9]{9}(?![\w-])",
        hint="[0-9][0-9]",
        score=0.3,
        is_valid=_is_routing_number,
        supporting=("aba", "routing", *_BANK_WORDS),
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="-[0-9]",
        score=0.3,
        is_valid=_is_ssn,
        supporting=("social security", "ssn", "taxpayer"),
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+().-])(?<![0-9)] )(?:\([0-9]{2,5}\)|[0-9])(?:[ .-]?[0-9])++",
        hint="[0-9][0-9]",
        score=0.3,
        is_valid=_is_phone,
        supporting=_PHONE_WORDS,
        doubting=_SERIAL_WORDS,
    ),
)

# Recognizers for redacting credentials in the same pass: secret assignments, access keys, long hex strings, private
# keys, and the documented prefixes of common tokens.
CREDENTIAL_RECOGNIZERS = (
    Recognizer(
        "secret",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[a-z0-9+/_.=-]++""",
        hint="[:=]",
        score=0.9,
        is_valid=lambda value: value.rlike(r"""^[^:=]*+[:=][ "']*+.{6}"""),
    ),
    Recognizer("secret", r"AKIA[A-Z0-9]{16,}+", hint="AKIA", score=0.9),
    Recognizer("secret", r"[0-9a-f]{24,}+", hint="[0-9a-f]{24}", score=0.9),
    Recognizer(
        "secret",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]*PRIVATE KEY-----)?",
        hint="-----BEGIN",
        score=0.9,
    ),
    Recognizer(
        "secret", r"(?:gh[oprsu]|github_pat|[rs]k_live)_\w{24,}+", hint="_", score=0.9
    ),
)


def find_pii(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans ``(kind, start, end, score)`` in the full text, ordered by recognizer and then by start.

    Matches of the same kind are leftmost and non-overlapping; a match that fails validation is dropped without a
    retry. Different kinds may overlap. Null and empty texts have no spans. Rows are processed independently, so
    duplicate rows get identical spans, other columns are ignored, and an empty input produces no rows.
    """
    candidates = concat(
        *(_find_matches(text, recognizer) for recognizer in recognizers)
    )
    return F.filter(candidates, lambda span: span["score"] >= min_score)


def redact_pii(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each span from ``find_pii`` with a placeholder such as ``<EMAIL>``. Nulls are preserved."""
    return redact(text, find_pii(text, recognizers, min_score))


def _find_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return all matches of one recognizer as spans, with a null score for those that fail validation.

    Spark does not expose match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def build_span(candidate: Column, end: Column) -> Column:
        match = candidate["match"]
        is_valid = recognizer.is_valid(match) if recognizer.is_valid else lit(True)
        return struct(
            lit(recognizer.kind).alias("kind"),
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            when(
                is_valid,
                _score_context(recognizer, candidate["before"], candidate["after"]),
            ).alias("score"),
        )

    def locate_matches(parts: Column) -> Column:
        matches = parts["matches"]
        before, after = (
            F.slice(parts["gaps"], start, size(matches)) for start in (1, 2)
        )
        segment_lengths = zip_with(
            before, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        candidates = arrays_zip(before, matches, after).cast(
            "array<struct<before: string, match: string, after: string>>"
        )
        return zip_with(
            candidates, prefix_scan(segment_lengths, operator.add), build_span
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    parts = struct(
        matches.alias("matches"), split(text, recognizer.pattern).alias("gaps")
    )
    return when(text.rlike(recognizer.hint), let(parts, locate_matches)).otherwise(
        array()
    )


def _score_context(recognizer: Recognizer, before: Column, after: Column) -> Column:
    """Score a match by keywords within ``CONTEXT_CHARS`` on each side, stopping at other matches of the pattern."""
    window_size = lit(CONTEXT_CHARS)
    context = concat_ws(" ", right(before, window_size), left(after, window_size))
    score = lit(recognizer.score)
    for keywords, adjustment in (
        (recognizer.supporting, SUPPORT),
        (recognizer.doubting, -DOUBT),
    ):
        if keywords:
            score += when(
                context.rlike(rf"(?iU)\b(?:{'|'.join(keywords)})\b"), adjustment
            ).otherwise(0.0)
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6)
