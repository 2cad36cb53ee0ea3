"""Detect and mask PII and secrets in pure Spark SQL, without a shuffle.

A regular expression finds candidate spans, a checksum or another validator confirms them, and nearby
context keywords raise or lower their score.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ledgerloom.functions.sql import let, literal, struct_of
from ledgerloom.llm.corpus import text_or_empty
from ledgerloom.llm.spans import around, prefix_sums, merge_spans

CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, 0.2

# ``_MARK`` delimits matches so the text can be split on it. Existing occurrences are first replaced with ``_STAND_IN``.
_MARK, _STAND_IN = "\x01", "\x02"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``pattern`` is a Java regular expression, applied only to texts that match the cheaper prefilter ``clue``.
    ``valid`` is a SQL predicate on ``found`` (the matched text) and ``digits`` (its digits). The base ``score``
    increases by ``SUPPORT`` if a ``supporting`` keyword is nearby, and decreases by ``DOUBT`` if a ``doubting`` one is.
    """

    kind: str
    clue: str
    pattern: str
    valid: str
    score: float
    supporting: tuple[str, ...] = ()
    doubting: tuple[str, ...] = ()


def _passes_luhn_check(min_digits: int, max_digits: int) -> str:
    digit = "ascii(substring(digits, -place, 1)) - ascii('0')"
    weighted_digit = let(
        "doubled",
        f"({digit}) * (2 - place % 2)",
        "doubled % 10 + cast(doubled >= 10 AS int)",
    )
    checksum = f"aggregate(sequence(1, length(digits)), 0, (total, place) -> total + {weighted_digit})"
    return (
        f"length(digits) BETWEEN {min_digits} AND {max_digits} AND {checksum} % 10 = 0"
    )


def _passes_mod_97_check() -> str:
    """Build a SQL predicate that validates an IBAN checksum (ISO 13616).

    After moving the first four characters to the end and mapping A-Z to 10-35, the value modulo 97 must be 1.
    """
    characters = "split(concat(substring(compact, 5), left(compact, 4)), '')"
    accumulated = (
        "rest * if(symbol <= '9', 10, 100) + cast(conv(symbol, 36, 10) AS int)"
    )
    remainder = f"aggregate({characters}, 0, (rest, symbol) -> ({accumulated}) % 97)"
    return let(
        "compact",
        "replace(found, ' ', '')",
        f"length(compact) BETWEEN 15 AND 34 AND {remainder} = 1",
    )


def _has_high_entropy(min_bits: float) -> str:
    """Build a SQL predicate requiring letters, digits and a Shannon entropy of at least ``min_bits`` per character."""
    probability = "(length(found) - length(replace(found, symbol))) / length(found)"
    probabilities = (
        f"transform(array_distinct(split(found, '')), symbol -> {probability})"
    )
    entropy = (
        f"aggregate({probabilities}, 0D, (bits, share) -> bits - share * log2(share))"
    )
    return f"digits <> '' AND found RLIKE '[A-Za-z]' AND {entropy} >= {min_bits}"


_SECRET_WORDS = (
    "token",
    "key",
    "apikey",
    "secret",
    "password",
    "passwd",
    "bearer",
    "credential",
    "authorization",
)
_DIGEST_WORDS = ("commit", "checksum", "sha", "digest", "public")
_CARD_WORDS = (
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
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SERIAL_WORDS = ("order", "invoice", "serial", "tracking", "isbn")

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long alphanumeric runs.
# A base score of 0.7 or more stays at or above 0.5 in any context; the others need a supporting keyword to reach it.
RECOGNIZERS = (
    Recognizer(
        "email",
        clue="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        valid="true",
        score=0.9,
        supporting=("email", "mail", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        clue=r"\.[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        valid=r"forall(split(found, '\\.'), octet -> coalesce(try_cast(octet AS int) <= 255, false))",
        score=0.7,
        supporting=("ip", "address", "host", "server", "client", "login"),
        doubting=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        clue="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        valid=_passes_luhn_check(16, 19),
        score=0.7,
        supporting=_CARD_WORDS,
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        clue=r"\+",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        valid="length(digits) BETWEEN 8 AND 15",
        score=0.7,
        supporting=_PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        clue="[0-9](?<=[A-Z].)",
        pattern=r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        valid=_passes_mod_97_check(),
        score=0.8,
        supporting=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "short_card",
        clue="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        valid=_passes_luhn_check(13, 15),
        score=0.3,
        supporting=_CARD_WORDS,
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        "local_phone",
        clue="[0-9]{4}",
        pattern=r"(?<![0-9+(-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        valid="digits RLIKE '^[2-9]..[2-9]'",
        score=0.3,
        supporting=_PHONE_WORDS,
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        "ssn",
        clue="-[0-9]{2}-",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        valid="found NOT RLIKE '^(000|666|9)|-00-|-0000'",
        score=0.3,
        supporting=("ssn", "social security", "taxpayer"),
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        "secret",
        clue="[0-9]",
        pattern=r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        valid=_has_high_entropy(3.0),
        score=0.4,
        supporting=_SECRET_WORDS,
        doubting=_DIGEST_WORDS,
    ),
    Recognizer(
        "access_key",
        clue="[0-9]|AKIA",
        # Matches the key prefixes of common services and three-part JSON Web Tokens.
        pattern=r"(?<![\w-])(?:AKIA[A-Z2-7]{16}(?!\w)|(?:gh[opsu]_|sk[-_]|xox[abp]-|AIza)[\w-]{20,}+"
        r"|eyJ[\w-]++\.eyJ[\w-]++\.[\w-]++)",
        valid=f"(startswith(found, 'AKIA') OR {_has_high_entropy(3.0)})",
        score=0.8,
        supporting=_SECRET_WORDS,
    ),
    Recognizer(
        "private_key",
        clue="PRIVATE KEY",
        pattern=r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
        valid="true",
        score=1.0,
    ),
)


def find_pii(
    text_column: str,
    *,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return the PII spans scoring at least ``min_score``, sorted by kind in ``recognizers`` order, then by start.

    Each span is a struct of ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), ``score``,
    ``start_byte`` and ``end_byte``. Matches of the same kind are leftmost and non-overlapping, and a match that fails
    validation is dropped entirely. Spans of different kinds may overlap. The context window covers up to
    ``CONTEXT_CHARS`` characters on each side and stops at the next match of the same kind. A null or empty text has
    no spans. Long texts are scanned in full, in roughly linear time.
    """
    return expr(_find_spans(text_or_empty(text_column), min_score, recognizers))


def mask_pii(
    text_column: str,
    *,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Replace each span found by :func:`find_pii` with a tag such as ``[EMAIL]``. A null text becomes empty.

    Overlapping or adjacent spans are merged and take the tag of the earliest span, with ties going to the shortest.
    """
    byte_span = struct_of(
        start="span.start_byte", end="span.end_byte", kind="span.kind"
    )
    merged_spans = merge_spans(
        f"transform({_find_spans('original', min_score, recognizers)}, span -> {byte_span})",
        "kind",
    )
    tagged = "concat(stretch, coalesce(concat('[', upper(run.kind), ']'), ''))"
    masked = f"array_join(zip_with({around('original', 'runs')}, runs, (stretch, run) -> {tagged}), '')"
    return expr(
        let("original", text_or_empty(text_column), let("runs", merged_spans, masked))
    )


def _find_spans(text: str, min_score: float, recognizers: Sequence[Recognizer]) -> str:
    candidates = f"concat({', '.join(map(_find_validated_spans, recognizers))})"
    sanitised_text = f"replace({text}, {literal(_MARK)}, {literal(_STAND_IN)})"
    return let(
        "body",
        sanitised_text,
        f"filter({candidates}, span -> span.score >= {float(min_score)}D)",
    )


def _find_validated_spans(recognizer: Recognizer) -> str:
    """Build the SQL expression for one recognizer's validated and scored spans.

    The text is split into ``parts`` with matches at odd indices. Offsets are the prefix sums of the part lengths.
    """
    delimited_text = f"regexp_replace(body, {literal(recognizer.pattern)}, {literal(f'{_MARK}$0{_MARK}')})"
    is_valid = let(
        "found",
        "parts[nth]",
        let("digits", "regexp_replace(found, '[^0-9]+', '')", recognizer.valid),
    )
    context = f"lower(concat(right(parts[nth - 1], {CONTEXT_CHARS}), ' ', left(parts[nth + 1], {CONTEXT_CHARS})))"
    score = f"{recognizer.score} + {_score_context(recognizer.supporting, SUPPORT)} - {_score_context(recognizer.doubting, DOUBT)}"
    span = struct_of(
        kind=literal(recognizer.kind),
        start="chars[nth - 1]",
        end="chars[nth]",
        score=let(
            "context", context, f"cast(greatest(0, least(1, {score})) AS double)"
        ),
        start_byte="octets[nth - 1]",
        end_byte="octets[nth]",
    )
    spans = f"transform(filter(sequence(0, size(parts) - 1), nth -> nth % 2 = 1 AND {is_valid}), nth -> {span})"
    for name, length_func in (("chars", "length"), ("octets", "octet_length")):
        spans = let(
            name, prefix_sums(f"transform(parts, part -> {length_func}(part))"), spans
        )
    spans = let("parts", f"split({delimited_text}, {literal(_MARK)})", spans)
    return f"if(body RLIKE {literal(recognizer.clue)}, {spans}, array())"


def _score_context(keywords: Sequence[str], weight: float) -> str:
    pattern = rf"(?<!\p{{L}})(?:{'|'.join(map(re.escape, keywords))})(?!\p{{L}})"
    return f"if(context RLIKE {literal(pattern)}, {weight}, 0)" if keywords else "0"
