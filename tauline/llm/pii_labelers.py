"""Candidate PII spans and the labeling functions that vote on them, implemented entirely as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tauline.llm.frames import let

LABELERS = ("format", "boundary", "gazetteer", "context")
CONTEXT_CHARS = 40
BUCKETS_PER_PII_TYPE = 2**10
NEVER_MATCH_PATTERN = "^(?!)"

# Gazetteers: common given names, titles, words that mark a capitalised phrase as a non-person entity, personal email
# providers, shared mailboxes, country calling codes, IBAN countries and prefixes of well-known access keys.
GIVEN_NAMES = """
    Ahmed Alice Ana Andrew Anna Antonio Barbara Camille Carlos Carmen Charles Chen Claire Daniel David Elena Elizabeth
    Emily Emma Fatima Francisco Hans Isabel James Javier Jean Jennifer John José Juan Julia Jürgen Karen Klaus Laura
    Linda Lucía Luis Manuel Maria Marie Mary María Michael Michel Mohammed Monika Nathalie Nicolas Olivia Patricia
    Paul Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang
"""
TITLES = "Dr Frau Herr Madame Monsieur Mr Mrs Ms Prof Señor Señora"
NON_PERSON_WORDS = "Avenue Bank City Commons Company Foundation Inc Institute License Ltd Road States Street The University"
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton protonmail yahoo"
SHARED_MAILBOXES = (
    "abuse admin contact info no-reply noreply postmaster sales support webmaster"
)
CALLING_CODES = "1 7 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 57 61 81 82 86 90 91 351 353"
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
KEY_PREFIXES = "AIza AKIA ASIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
# Context words indicating that the following value is not PII.
NEGATIVE_CUES = "build checksum commit digest hash invoice isbn md5 order release serial sha sha1 sha256 sku version"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def add_digit(digits: Column, acc: Column, position: Column) -> Column:
        digit = F.substring(digits, -position, 1).cast("int") * (2 - position % 2)
        return acc + F.when(digit > 9, digit - 9).otherwise(digit)

    def is_valid(digits: Column) -> Column:
        total = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)),
            F.lit(0),
            lambda acc, n: add_digit(digits, acc, n),
        )
        return F.length(digits).between(14, 19) & (total % 10 == 0)

    return let(_extract_digits(value), is_valid)


def _passes_mod_97(value: Column) -> Column:
    rearranged = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = F.transform(
        F.split(rearranged, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    Candidates are matches of ``pattern``, which only runs on texts matching the ``needs`` prefilter. ``well_formed``
    returns true, false or null to abstain. ``listed`` and ``unlisted`` are the positive and negative gazetteer patterns,
    and ``cues`` are context words that precede a value. A well-formed match of a ``base`` type is always treated as PII.
    """

    name: str
    pattern: str
    well_formed: Callable[[Column], Column]
    cues: str
    listed: str = NEVER_MATCH_PATTERN
    unlisted: str = NEVER_MATCH_PATTERN
    needs: str = "[0-9]"
    base: bool = False


# Lookbehinds and possessive quantifiers keep matching linear and stack-safe on long runs without changing the matches.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        cues="contact correo courriel email mail mailto write",
        listed=rf"(?i)@{_any_of(MAIL_PROVIDERS)}\.",
        unlisted=rf"(?i)^{_any_of(SHARED_MAILBOXES)}@",
        needs="@",
        base=True,
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
        cues="address adresse client dirección host ip login",
        unlisted=r"^(?:0|10|127|169\.254|192\.168|255)\.",
        base=True,
    ),
    PiiType(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        _passes_luhn,
        cues="amex card carte credit kreditkarte mastercard tarjeta visa",
        unlisted="^[01789]",
        base=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
        cues="call fax mobile phone tel telefon teléfono téléphone",
        listed=rf"^\+{_any_of(CALLING_CODES)}",
        base=True,
    ),
    PiiType(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
        lambda value: value.rlike(r"^\(?[2-9]"),
        cues="call fax mobile phone tel telefon teléfono téléphone",
        unlisted=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiType(
        "national_id",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        lambda value: F.when(value.rlike("^(?:000|666|9)|-00-|0000$"), False),
        cues="security social ssn taxpayer",
    ),
    PiiType(
        "iban",
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        _passes_mod_97,
        cues="account compte cuenta iban konto",
        listed=f"^{_any_of(IBAN_COUNTRIES)}",
    ),
    PiiType(
        "secret",
        "(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
        lambda value: F.when(~value.rlike("[A-Za-z]"), False),
        cues="apikey bearer key password secret token",
        listed=f"^{_any_of(KEY_PREFIXES)}",
    ),
    PiiType(
        "name",
        r"\p{Lu}(?<![\p{L}\p{N}].)REST(?: \p{Lu}REST){1,2}".replace(
            "REST", rf"\p{{Ll}}++(?<!{_any_of(TITLES)})"
        ),
        lambda value: F.lit(None).cast("boolean"),
        cues=f"{TITLES.lower()} name nombre",
        listed=f"(?:^| ){_any_of(GIVEN_NAMES)} ",
        unlisted=f"(?:^| ){_any_of(NON_PERSON_WORDS)}(?: |$)",
        needs="",
    ),
)
N_FEATURE_BUCKETS = len(PII_TYPES) * BUCKETS_PER_PII_TYPE


def candidates(text: Column) -> Column:
    """Return all candidate PII spans in a text as an array of structs.

    ``start`` and ``end`` are code point offsets, ``kind`` indexes ``PII_TYPES``, and ``base`` flags definite matches.
    ``votes`` holds 1, -1 or 0 (abstain) from each of the ``LABELERS``. ``features`` holds the hashed feature buckets
    for the span and its neighbouring words.
    """
    prefilters = list(dict.fromkeys(pii_type.needs for pii_type in PII_TYPES))

    def find_by_type(
        type_index: int, pii_type: PiiType, prefilter_hits: Column
    ) -> Column:
        matches = _extract_matches(
            text,
            pii_type.pattern,
            lambda *match: _build_candidate(type_index, pii_type, *match),
        )
        return F.when(prefilter_hits[prefilters.index(pii_type.needs)], matches)

    def find_all(prefilter_hits: Column) -> Column:
        return F.flatten(
            F.array_compact(
                F.array(
                    *(
                        find_by_type(*entry, prefilter_hits)
                        for entry in enumerate(PII_TYPES)
                    )
                )
            )
        )

    return let(F.array(*(text.rlike(prefilter) for prefilter in prefilters)), find_all)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers. Stride doubling takes O(n log n) instead of O(n^2)."""

    def step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return let(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1))), array, step
        ),
    )


def _extract_matches(
    text: Column,
    pattern: str,
    map_match: Callable[[Column, Column, Column, Column], Column],
) -> Column:
    """Return ``map_match(value, end, gap_before, gap_after)`` for each match, or null if there are no matches.

    Spark does not return match offsets, so they are computed from the cumulative lengths of the matches and gaps.
    """

    def map_with_offsets(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            lambda a, b: a + b,
        )
        return F.transform(
            ends, lambda end, i: map_match(values[i], end, gaps[i], gaps[i + 1])
        )

    def map_if_nonempty(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: map_with_offsets(values, gaps)),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), map_if_nonempty)


def _build_candidate(
    type_index: int,
    pii_type: PiiType,
    value: Column,
    end: Column,
    gap_before: Column,
    gap_after: Column,
) -> Column:
    def build_struct(before: Column, after: Column, well_formed: Column) -> Column:
        inside_token = before.rlike(r"(?:[\p{L}\p{N}]|[0-9][.,-])\z") | after.rlike(
            r"^(?:[\p{L}\p{N}]|[.,-][0-9])"
        )
        votes = {
            "format": _vote(well_formed, ~well_formed),
            "boundary": _vote(F.lit(False), inside_token),
            "gazetteer": _vote(
                value.rlike(pii_type.listed), value.rlike(pii_type.unlisted)
            ),
            "context": _vote(
                before.rlike(_preceding_cue_pattern(pii_type.cues)),
                before.rlike(_preceding_cue_pattern(NEGATIVE_CUES)),
            ),
        }
        shape = F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]+", "9")
        neighbours = F.regexp_extract(
            before, r"(\p{L}++)\P{L}*+\z", 1
        ), F.regexp_extract(after, r"\p{L}+", 0)
        features = [
            F.lit(""),
            shape,
            F.length(value),
            F.substring(value, 1, 3),
            *neighbours,
        ]
        buckets = [
            F.pmod(F.hash(F.lit(n), feature), BUCKETS_PER_PII_TYPE)
            for n, feature in enumerate(features)
        ]
        return F.struct(
            (end - F.length(value)).alias("start"),
            F.lit(type_index).alias("kind"),
            end.alias("end"),
            (F.lit(pii_type.base) & well_formed).alias("base"),
            F.array(*(votes[labeler] for labeler in LABELERS)).alias("votes"),
            F.array(
                *(type_index * BUCKETS_PER_PII_TYPE + bucket for bucket in buckets)
            ).alias("features"),
        )

    context = F.struct(
        F.lower(F.right(gap_before, F.lit(CONTEXT_CHARS))).alias("before"),
        F.lower(F.left(gap_after, F.lit(CONTEXT_CHARS))).alias("after"),
        pii_type.well_formed(value).alias("well_formed"),
    )
    return let(
        context, lambda span: build_struct(span.before, span.after, span.well_formed)
    )


def _vote(positive: Column, negative: Column) -> Column:
    return F.when(negative, -1).when(positive, 1).otherwise(0)


def _preceding_cue_pattern(cues: str) -> str:
    """Build a regex matching lowercase text that has a cue as one of its last two words."""
    return rf"(?<!\p{{L}}){_any_of(cues)}(?:\P{{L}}++\p{{L}}++)?\P{{L}}*+\z"
