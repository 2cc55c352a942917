"""Detects and redacts PII using only built-in Spark functions and without a shuffle.

A regular expression finds candidate spans, a checksum or range check validates them, and context
keywords raise or lower the score. Offsets are in code points, and end offsets are exclusive.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefuse.llm.arrays import let, prefix_scan
from featurefuse.llm.tables import repartition_if_small, sanitized_text

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    The leftmost non-overlapping matches of ``pattern`` that pass ``is_valid`` get the initial
    ``score``. A ``for_it`` keyword within ``CONTEXT_CHARS`` adds ``CONTEXT_WEIGHT``, and an
    ``against_it`` keyword subtracts it. Spans of a ``base`` type are reported regardless of score.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    for_it: Sequence[str]
    against_it: Sequence[str] = ()
    base: bool = False


def passes_luhn(digits: Column) -> Column:
    """Validate a card number with the Luhn (mod 10) checksum."""
    terms = F.transform(
        _digit_values(F.reverse(digits)),
        lambda digit, i: F.when(i % 2 == 0, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    return _array_sum(terms) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Validate an IBAN: with its first four characters moved to the end, it must be 1 modulo 97."""
    rearranged = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    values = F.transform(
        F.split(rearranged, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, value: (acc * F.when(value < 10, 10).otherwise(100) + value) % 97,
    )
    return remainder == 1


def _digit_values(digits: Column) -> Column:
    return F.split(digits, "").cast("array<int>")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _always_valid(match: Column) -> Column:
    return F.lit(True)


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(14, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    iban = F.replace(match, F.lit(" "))
    return F.length(iban).between(15, 34) & passes_mod97(iban)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


def _is_routing_number(match: Column) -> Column:
    weighted = F.zip_with(
        _digit_values(match), F.lit([3, 7, 1] * 3), lambda a, b: a * b
    )
    return _array_sum(weighted) % 10 == 0


_CARD_KEYWORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_KEYWORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_ITEM_KEYWORDS = ("order", "invoice", "isbn", "serial", "tracking", "sku")

# Quantifiers are possessive, and a match starts only at the beginning of a run of its characters. This
# finds the same spans as the naive patterns, but in linear time and without recursion on long runs.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        score=0.8,
        for_it=("email", "e-mail", "mail", "contact", "courriel", "correo"),
        base=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip,
        score=0.6,
        for_it=("ip", "host", "server", "client", "address"),
        against_it=("version", "release", "section"),
        base=True,
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.7,
        _CARD_KEYWORDS,
        _ITEM_KEYWORDS,
        base=True,
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.7, _PHONE_KEYWORDS, base=True
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        score=0.8,
        for_it=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    # Card numbers in a standard format, which the base recognizer misses next to other digits.
    Recognizer(
        "formatted_card",
        r"[2-6](?<!\w.)[0-9]{3}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})\b",
        _is_card,
        score=0.6,
        for_it=_CARD_KEYWORDS,
        against_it=_ITEM_KEYWORDS,
    ),
    Recognizer(
        "national_phone",
        r"\([2-9][0-9]{2}\) ?[0-9]{3}[ .-][0-9]{4}\b",
        _always_valid,
        score=0.5,
        for_it=_PHONE_KEYWORDS,
        against_it=_ITEM_KEYWORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        score=0.4,
        for_it=("ssn", "social security"),
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<!\w.)[0-9]{8}\b",
        _is_routing_number,
        score=0.3,
        for_it=("routing", "aba"),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: the ``start``, ``end``, ``kind``, ``score`` and ``base`` flag of every match.

    Spans are sorted by start offset and then by recognizer order. A non-base span is dropped if it
    scores below ``min_score`` or is contained in an earlier span. Null or empty text has no spans,
    and long text is searched without truncation.

    Returns one row per input row, including duplicates and rows with a null id, so empty input
    returns no rows. Other columns are preserved, but an existing ``spans`` column is overwritten.
    """
    spans = let(
        sanitized_text(), lambda text: _find_all_spans(text, recognizers, min_score)
    )
    return repartition_if_small(docs).withColumn("spans", spans)


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace every :func:`detect_pii` span in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Text without spans (including
    null), all other columns and the row count are unchanged.
    """

    def redact(text: Column) -> Column:
        spans = _find_all_spans(text, recognizers, min_score)
        return let(
            spans,
            lambda detected: F.when(F.size(detected) > 0, _mask_spans(text, detected)),
        )

    return repartition_if_small(docs).withColumn(
        "text", F.coalesce(let(sanitized_text(), redact), "text")
    )


def _find_all_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    def drop_nested(spans: Column) -> Column:
        return let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: span["base"]
                | (span["end"] > _previous_end_offset(max_ends, i)),
            ),
        )

    candidates = F.concat(
        *(
            _find_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    accepted = F.filter(
        candidates, lambda span: span["base"] | (span["score"] >= min_score)
    )
    return F.transform(
        let(F.sort_array(accepted), drop_nested), lambda span: span.dropFields("rank")
    )


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Find one recognizer's valid spans. Offsets are cumulative sums of gap and match lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            span = F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_with_context(recognizer, gaps[i], gaps[i + 1]).alias("score"),
                F.lit(recognizer.base).alias("base"),
            )
            return F.when(recognizer.is_valid(matches[i]), span)

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.filter(
            F.transform(prefix_scan(segment_lengths, operator.add), build_span),
            F.isnotnull,
        )

    def locate_matches(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches)


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    context_chars = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(before, context_chars), F.left(after, context_chars)
    )

    def contains_any(keywords: Sequence[str]) -> Column:
        alternation = "|".join(rf"\Q{keyword}\E" for keyword in keywords)
        return (
            context.rlike(rf"(?iU)\b(?:{alternation})\b").cast("int")
            if keywords
            else F.lit(0)
        )

    evidence = contains_any(recognizer.for_it) - contains_any(recognizer.against_it)
    score = F.round(recognizer.score + CONTEXT_WEIGHT * evidence, 6)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), score))


def _previous_end_offset(max_ends: Column, index: Column) -> Column:
    """Return the maximum end offset of the spans before ``index``, or 0 if there are none."""
    return F.coalesce(F.get(max_ends, index - 1), F.lit(0))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing UTF-32 bytes for constant-time code point indexing."""

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            # The decoder strips one leading BOM, so prepend one to preserve any in the text itself.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def mask_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            prev_end = _previous_end_offset(max_ends, i)
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        trailing_text = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(
            F.array_join(F.transform(spans, mask_segment), ""), trailing_text
        )

    running_max_ends = prefix_scan(spans["end"], F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            running_max_ends, lambda ends: build_masked_text(utf32, ends)
        ),
    )
