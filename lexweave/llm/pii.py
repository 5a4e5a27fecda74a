"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level tagger also scans the full text to
catch formats the patterns miss, such as obfuscated addresses and national phone numbers.
"""

import ipaddress
import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from lexweave.llm.documents import map_texts
from lexweave.llm.spans import (
    SPANS_SCHEMA,
    Pattern,
    coverage_mask,
    match_patterns,
    spans_to_arrow,
)
from lexweave.llm.tagger import Tagger


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone(text: str) -> bool:
    return 10 <= len(extract_digits(text)) <= 15


def has_valid_octets(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ip(text: str) -> bool:
    try:
        return bool(ipaddress.ip_address(re.sub(r"[][()]", "", text)))
    except ValueError:
        return False


def is_email(text: str) -> bool:
    at_regex = r"@|[\[(]at[\])]"
    dot_regex = r"\.|[\[(]dot[\])]"
    return bool(
        re.fullmatch(rf"(?i)\S+?\s?({at_regex})\s?\S+?\s?({dot_regex}).*\w", text)
    )


PATTERNS = (
    Pattern(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        skip=r"[A-Za-z0-9._%+-]+",
    ),
    Pattern(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        lambda match: has_valid_octets(match[0]),
        skip="[0-9]+",
    ),
    Pattern("card", r"[0-9](?:[ -]?[0-9])+", lambda match: is_card(match[0])),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda match: is_phone(match[0])),
)
KINDS = tuple(pattern.kind for pattern in PATTERNS)

# The tagger cannot learn checksums or numeric ranges, so its spans of these kinds are validated.
VALIDATORS = {"email": is_email, "ip": is_ip, "card": is_card, "phone": is_phone}
MAX_VALIDATED_LENGTH = 320


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column with the PII found in each row's full text, without a shuffle.

    Spans are sorted by start offset, then in ``KINDS`` order. They include every ``PATTERNS``
    match, plus the validated tagger spans that do not overlap a match. Null and empty texts have
    no spans, rows are scanned independently, and an existing ``spans`` column is replaced. Use
    ``spans.masked_text`` to redact the results.
    """
    return documents.withColumn(
        "spans", map_texts(partial(scan_texts, tagger=tagger), SPANS_SCHEMA)
    )


def scan_texts(texts: pa.Array, tagger: Tagger) -> pa.Array:
    """Return the PII spans for each text in a batch."""
    spans = match_patterns(texts, PATTERNS)
    text_list = texts.to_pylist()
    for text, text_spans, tagger_spans in zip(
        text_list, spans, tagger.find_spans(text_list)
    ):
        covered = coverage_mask(len(text), text_spans) if tagger_spans else None
        text_spans += [
            span
            for span in tagger_spans
            if not covered[span.start : span.end].any()
            and _is_plausible(span.kind, text[span.start : span.end])
        ]
    return spans_to_arrow(spans)


def _is_plausible(kind: str, value: str) -> bool:
    return kind not in VALIDATORS or (
        len(value) <= MAX_VALIDATED_LENGTH and VALIDATORS[kind](value)
    )
