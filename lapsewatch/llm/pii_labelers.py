"""PII candidate patterns and the labelers that vote on their matches. Patterns are Java regular expressions.

Patterns use possessive quantifiers and match only from the start of a run, so very long runs
of letters or digits take linear time and cannot overflow the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.llm.columns import let

# Gazetteers: common given and family names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Barbara Bob Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth
    Emily Emma Hans Isabel James Jane Javier Jean Jennifer John José Joseph Juan Julia Julie Jürgen Karen Klaus Laura
    Linda Louis Lucía Luis Manuel Maria María Marie Mark Mary Michael Michel Miguel Monika Nathalie Nicolas Olivia
    Patricia Paul Pedro Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas William
""".split()
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Clark Davis Díaz Doe Dubois Dupont Durand Fernández Fischer García Garcia Gómez
    González Harris Hernández Hoffmann Jackson Johnson Jones Laurent Lee Lefebvre Leroy Lewis López Martin Martínez
    Meyer Miller Moore Moreau Müller Pérez Petit Richter Robinson Rodríguez Ruiz Sánchez Schmidt Schneider Schulz
    Smith Taylor Thompson Wagner Walker Weber Williams Wilson
""".split()

# Capitalised words that indicate places, organisations, licences and dates rather than people.
NOT_PERSONAL = """
    Airport Avenue Bank Boulevard City College Commons Company Corporation County Foundation Hospital Inc Institute
    Lake Licence License Ltd Mount Museum New Public River Road Saint San School Square St States Station Street The
    United University Monday Tuesday Wednesday Thursday Friday Saturday Sunday
""".split()

# IBAN country codes, email top-level domains, and street types.
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()
MAIL_ENDINGS = "com de edu es eu fr gov info io net org uk".split()
STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Way".split()
)

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IBAN = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"
_CAPITALISED = r"\p{Lu}\p{Ll}++"


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .otherwise(F.translate(digit, "123456789", "246813579"))
            .cast("int")
        )

    def validate_digits(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weight_digit
        )
        has_valid_checksum = (
            F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
        )
        return F.when(F.length(digits).between(13, 19), has_valid_checksum).otherwise(
            False
        )

    return let(_extract_digits(value), validate_digits)


def _passes_iban_check(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII. `pattern` finds candidates in texts that contain the substring `needs` ("0" means any digit).

    A kind with a `valid` check is treated as certain: matches that pass are PII, and the rest are dropped.
    For other kinds, `strict` is a stricter pattern for the value and `cue` matches keywords that often precede it.
    """

    name: str
    pattern: str
    needs: str
    cue: str
    strict: str | None = None
    valid: Callable[[Column], Column] | None = None


_MAIL_CUE = "e-?mail|mail|contact|write to|reach|courriel|correo|kontakt"
_PHONE_CUE = "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"

KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cue=_MAIL_CUE,
        valid=lambda value: F.lit(True),
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs="0",
        cue="ip|host|client|logged in",
        valid=lambda value: value.rlike(rf"\A(?:{_OCTET}\.){{3}}{_OCTET}\z"),
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs="0",
        cue="card|karte|carte|tarjeta",
        valid=_passes_luhn,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="+",
        cue=_PHONE_CUE,
        valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    PiiKind(
        "local_phone",
        r"(?=[0-9(])(?<![\w.-])(?:\([0-9]{2,4}\) ?|[0-9]{3,4}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}(?![ .-]?[0-9])",
        needs="0",
        cue=_PHONE_CUE,
        strict=r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}",
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])",
        needs="0",
        cue="ssn|social security|tax id|national id",
        strict="[0-9]{3}-[0-9]{2}-[0-9]{4}",
    ),
    PiiKind(
        "account",
        rf"(?=[A-Z0-9])(?<!\w)(?:{_IBAN}|[0-9]{{8,19}}+)(?!\w)",
        needs="0",
        cue="account|acct|iban|card|passport|konto|compte|cuenta",
        strict=_IBAN,
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+",
        needs="0",
        cue="token|secret|password|passwd|key|bearer|credentials?",
        strict="[0-9a-f]{32,64}|[A-Z0-9]{20}|(?=.*[a-z])(?=.*[A-Z]).*",
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++ ?\[at\] ?[\w-]++(?:(?:\.| ?\[dot\] ?)[\w-]++)++",
        needs="[at]",
        cue=_MAIL_CUE,
        strict=".*[a-z]{2}",
    ),
    PiiKind(
        "birth_date",
        r"(?=[0-9])(?<![\w./-])(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?!\w)",
        needs="0",
        cue="born|birth|birthday|dob|geboren|née?|nacid[oa]",
    ),
    PiiKind(
        "address",
        rf"[0-9](?<!\w.)[0-9]{{0,4}}+(?: {_CAPITALISED}){{2,4}}+",
        needs="0",
        cue="address|lives? at|living at|resides? at|ship to|adresse|dirección",
        strict=f".* {_regex_alternation(STREET_TYPES)}",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?: {_CAPITALISED}){{1,3}}+(?!\p{{L}})",
        needs=" ",
        cue="mr|mrs|ms|dr|prof|name|dear|signed|herr|frau|mme|madame|monsieur|sr|sra|señora?",
    ),
)


def _matches_kind_pattern(span: Column, field: str, patterns: dict[str, str]) -> Column:
    """Check whether a span field matches the pattern for the span's kind."""
    case_expr = F.when(F.lit(False), False)
    for kind, pattern in patterns.items():
        case_expr = case_expr.when(span.kind == kind, span[field].rlike(pattern))
    return case_expr.otherwise(False)


def labeler_votes(span: Column) -> dict[str, Column]:
    """Return each labeler's vote on a candidate: 1 for PII, -1 for not PII and 0 to abstain."""

    def vote(sign: int, condition: Column) -> Column:
        return sign * condition.cast("int")

    def build_cue_pattern(keywords: str) -> str:
        return rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\P{{L}}+\p{{L}}{{1,6}}){{0,2}}\P{{L}}*\z"

    given_pattern = rf"(?<!\p{{L}}){_regex_alternation(GIVEN_NAMES)}(?!\p{{L}})"
    family_pattern = rf"(?<!\p{{L}}){_regex_alternation(FAMILY_NAMES)}(?!\p{{L}})"
    tld_pattern = rf"\b{_regex_alternation(MAIL_ENDINGS)}\z"
    known_part_patterns = {
        "email": tld_pattern,
        "spelled_email": tld_pattern,
        "account": rf"\A{_regex_alternation(IBAN_COUNTRIES)}",
        "secret": r"\A(?:AKIA|gh[opsu]_|sk[-_]|xox[abp]-)",
        "address": rf" {_regex_alternation(STREET_TYPES)}\b",
    }
    is_iban = _matches_kind_pattern(span, "value", {"account": r"\A[A-Z]"})
    is_invalid_ssn = span.value.rlike(r"\A(?:000|666|9)|[ -]00[ -]|0000\z")
    is_dialable = _matches_kind_pattern(
        span, "value", {"local_phone": r"\A\(?[2-9][0-9]{2}\D+[0-9]{3}\D"}
    )
    strict_patterns = {
        kind.name: rf"\A(?:{kind.strict})\z" for kind in KINDS if kind.strict
    }
    return {
        # Regex checks on the value.
        "strict_format": vote(1, _matches_kind_pattern(span, "value", strict_patterns)),
        "numbering_rules": F.when(
            is_iban, F.when(_passes_iban_check(span.value), 1).otherwise(-1)
        )
        .when(span.kind == "national_id", F.when(is_invalid_ssn, -1).otherwise(1))
        .otherwise(vote(1, is_dialable)),
        "placeholder": vote(-1, span.value.rlike(r"\b(\p{L}++) \1\b|([0-9xX])\2{7}")),
        # Gazetteer lookups.
        "given_name": vote(
            1,
            _matches_kind_pattern(
                span, "value", {"name": given_pattern, "email": f"(?i){given_pattern}"}
            ),
        ),
        "family_name": vote(
            1,
            _matches_kind_pattern(
                span,
                "value",
                {"name": family_pattern, "email": f"(?i){family_pattern}"},
            ),
        ),
        "known_part": vote(
            1, _matches_kind_pattern(span, "value", known_part_patterns)
        ),
        "not_a_person": vote(
            -1,
            _matches_kind_pattern(
                span, "value", {"name": rf"\b{_regex_alternation(NOT_PERSONAL)}\b"}
            ),
        ),
        # Context keywords around the value.
        "cue_before": vote(
            1,
            _matches_kind_pattern(
                span,
                "before",
                {kind.name: build_cue_pattern(kind.cue) for kind in KINDS},
            ),
        ),
        "cue_after": vote(
            1,
            _matches_kind_pattern(
                span,
                "after",
                {"name": r"\A,? (?:said|says|wrote|was born|lives|aged?)\b"},
            ),
        ),
        "cue_against": vote(
            -1,
            span.before.rlike(
                build_cue_pattern(
                    "version|order|invoice|isbn|commit|sha|md|hash|checksum"
                )
            ),
        ),
    }


def span_features(span: Column) -> dict[str, Column]:
    """Return the context features used to classify a candidate, in addition to its kind and votes."""
    return {
        "quoted": span.before.rlike(r"[\"'<(]\z"),
        "assigned": span.before.rlike(r"[:=] ?[\"']?\z"),
        "opens_sentence": span.before.rlike(r"(?:\A|[.!?] |\n)\z"),
        "closes_clause": span.after.rlike(r"\A(?:[.,;\n]|\z)"),
    }
