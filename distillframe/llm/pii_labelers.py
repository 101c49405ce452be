"""Regexes that extract candidate PII spans, and the weak labelers that vote on each candidate.

Patterns use Java regex syntax. They are possessive and match only from the start of a run, so they take
linear time and avoid stack overflows on very long runs of letters or digits.
"""

import functools
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from distillframe.llm.columns import let

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret", "birth_date", "address", "name")


class SpanFinder(NamedTuple):
    """A regex for one kind of PII. Base finder matches only need to pass validation; others need labeler votes."""

    kind: str
    pattern: str
    is_base: bool = False


# Finders keyed by a prefilter regex that the text must match first, so most texts skip most scans.
SPAN_FINDERS: dict[str, tuple[SpanFinder, ...]] = {
    "@": (
        SpanFinder(
            "email",
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            True,
        ),
    ),
    "[0-9]": (
        SpanFinder("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", True),
        SpanFinder("card", r"[0-9](?:[ -]?[0-9]){11,}+", True),
        SpanFinder("phone", r"\+[0-9][ ().0-9-]+[0-9]", True),
        SpanFinder(
            "card", r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
        ),
        SpanFinder(
            "phone",
            r"(?:\+[0-9]{1,3} )?(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        ),
        SpanFinder("ssn", r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"),
        SpanFinder(
            "iban",
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
        ),
        SpanFinder("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+"),
        SpanFinder(
            "birth_date",
            r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        ),
        SpanFinder("address", r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}"),
    ),
    "": (
        SpanFinder(
            "name",
            r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Mrs|Mr|Ms|Dr)(?: \p{Lu}\p{Ll}++){1,3}",
        ),
    ),
}

# Gazetteers: common given names, street suffixes, words in place and organization names, email top-level
# domains, and common access key prefixes.
_GIVEN_NAMES = (
    "ahmed|alice|ana|andrea|anna|anne|antonio|barbara|bob|carlos|carmen|charles|claire|daniel|david|elena|elizabeth|"
    "emily|emma|fatima|george|hans|james|jane|jean|jennifer|john|jose|josé|joseph|juan|julia|karen|klaus|laura|linda|"
    "lisa|luis|maria|maría|marie|mark|mary|michael|mohammed|olivia|patricia|paul|peter|pierre|richard|robert|sarah|"
    "sophie|stefan|susan|thomas|wei|william"
)
_STREET_SUFFIXES = (
    "avenue|ave|boulevard|blvd|court|drive|lane|place|road|rd|square|street|st|way"
)
_NON_PERSON_WORDS = "bank|city|company|county|foundation|inc|institute|licen[cs]e|new|north|public|south|united|university"
_MAIL_DOMAINS = "com|de|edu|es|fr|gov|io|net|org|uk"
_KEY_PREFIXES = "AKIA|AIza|ghp_|github_pat_|sk-|sk_live_|xox[bp]-"

# Context keywords that indicate each kind of PII, and keywords that indicate a false positive.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write to",
    "ip": "ip|host|client|logged in from",
    "card": "card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": "call|phone|tel|mobile|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "token|secret|password|key|bearer",
    "birth_date": "born|birth|birthday|dob|geboren|née? le|nacid[oa]",
    "address": "lives? at|address|ship to",
    "name": "mr|mrs|ms|dr|prof|dear|name|signed|herr|frau|mme|sra?",
}
_NEGATIVE_CONTEXT_KEYWORDS = "version|release|isbn|order|invoice|serial|commit|checksum|hash|sha[0-9]*|md5|section"


def passes_check(kind: Column, value: Column) -> Column:
    """Validate a value's checksum, ranges or length for its kind. Return null if the kind has no validation."""
    digits = regexp_replace(value, "[^0-9]", "")
    checks = {
        "ip": forall(
            split(value, r"\."),
            lambda octet: octet.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
        ),
        "card": length(digits).between(12, 19) & let(reverse(digits), _passes_luhn),
        "phone": length(digits).between(9, 15),
        "ssn": ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        "iban": _iban_remainder(
            regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
        )
        == 1,
    }
    return _case_by_kind(kind, checks)


def _passes_luhn(reversed_digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        aggregate(
            transform(split(reversed_digits, ""), to_luhn_value),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _iban_remainder(rotated_iban: Column) -> Column:
    char_values = transform(
        split(rotated_iban, ""), lambda char: conv(char, 36, 10).cast("int")
    )
    return aggregate(
        char_values,
        lit(0),
        lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97,
    )


def _case_by_kind(kind: Column, values: Mapping[str, Column]) -> Column:
    return functools.reduce(
        lambda acc, name: acc.when(kind == name, values[name]), values, F
    )


def _matches_kind_pattern(
    candidate: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    """Return true if the field matches the pattern for the candidate's kind, otherwise null."""
    conditions = {
        kind: candidate[field].rlike(pattern) for kind, pattern in patterns.items()
    }
    return when(_case_by_kind(candidate["kind"], conditions), True)


def _label_passes_check(candidate: Column) -> Column:
    return candidate["passes_check"]


def _label_well_formed(candidate: Column) -> Column:
    patterns = {
        "email": r"^[A-Za-z0-9][^@]{0,63}@.{1,250}\.[A-Za-z]{2,}$",
        "ip": r"^[1-9][0-9]{0,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
        "phone": r"^(?:\+[0-9]{1,3} )?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}$",
    }
    return when(
        coalesce(candidate["passes_check"], lit(True)),
        _matches_kind_pattern(candidate, "value", patterns),
    )


def _label_embedded_in_identifier(candidate: Column) -> Column:
    is_embedded = candidate["before"].rlike(r"(?:\w|[0-9][.-])\z") | candidate[
        "after"
    ].rlike(r"^(?:\w|[.-][0-9])")
    return when(is_embedded, False)


def _label_dictionary_match(candidate: Column) -> Column:
    patterns = {
        "email": rf"(?i)\.(?:{_MAIL_DOMAINS})$",
        "secret": f"^(?:{_KEY_PREFIXES})",
        "address": rf"(?i) (?:{_STREET_SUFFIXES})(?: |$)",
        "name": rf"(?iu)(?:^| )(?:{_GIVEN_NAMES}) ",
    }
    return _matches_kind_pattern(candidate, "value", patterns)


def _label_public_dictionary_match(candidate: Column) -> Column:
    patterns = {
        "ip": r"^(?:0|127|255)\.",
        "name": rf"(?i)(?:^| )(?:{_NON_PERSON_WORDS}|{_STREET_SUFFIXES})(?: |$)",
    }
    return ~_matches_kind_pattern(candidate, "value", patterns)


def _build_context_pattern(keywords: str) -> str:
    """Build a regex for a keyword at the end of the text, optionally followed by a word such as `is` or `number`."""
    return rf"(?<!\p{{L}})(?:{keywords})(?: (?:is|on|at|no|number))?[^\p{{L}}\p{{N}}]{{0,6}}\z"


def _label_context_keyword(candidate: Column) -> Column:
    return _matches_kind_pattern(
        candidate,
        "before",
        {
            kind: _build_context_pattern(keywords)
            for kind, keywords in _CONTEXT_KEYWORDS.items()
        },
    )


def _label_secret_assignment(candidate: Column) -> Column:
    return _matches_kind_pattern(
        candidate,
        "before",
        {"secret": r"""(?:token|secret|password|key)["']? ?[=:] ?["']?\z"""},
    )


def _label_negative_context_keyword(candidate: Column) -> Column:
    return when(
        candidate["before"].rlike(_build_context_pattern(_NEGATIVE_CONTEXT_KEYWORDS)),
        False,
    )


# Each labeler returns true (PII), false (not PII) or null (abstain) for a candidate.
LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_checks_out": _label_passes_check,
    "regex_well_formed": _label_well_formed,
    "regex_part_of_a_code": _label_embedded_in_identifier,
    "gazetteer_listed": _label_dictionary_match,
    "gazetteer_public": _label_public_dictionary_match,
    "context_announced": _label_context_keyword,
    "context_assigned": _label_secret_assignment,
    "context_harmless": _label_negative_context_keyword,
}
