"""Rule-based licence detection (based on German, Manabe and Inoue, 2010), using built-in expressions and no shuffle.

Each text is split into sentences. Those with a legal keyword are normalised and mapped to identifiers of known
sentences, and the sequence of identifiers is matched against ordered rules. A pattern must match whole lines
of a sentence, so a mere mention ("this is not released under the MIT License") does not count as a grant.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.functions.reuse import bind_once
from grantline.llm import licence_rules as known
from grantline.llm.corpus import spread, with_struct_fields

UNKNOWN = "unknown"
_OTHER = "other"

# A sentence ends at a blank line, a line-ending colon, or terminal punctuation (except after common abbreviations).
_SENTENCE_END_PATTERN = r"(?i)[.!?](?<!\bv\.|\binc\.|\bltd\.|\bco\.)[\"')]*\s+|:[ \t\r]*\n|\n[ \t\r#*/;-]*\n"

# Collapse word separators to one space or line break. Keep a negation on the same line as the text it negates.
_SEPARATOR_REPLACEMENTS = (
    (r"[^\p{L}\p{N}\n]+", " "),
    (r" ?\n[ \n]*", "\n"),
    (r"\b(not|never|nor|neither|longer)\n", "$1 "),
    (r"^\s|\s$", ""),
)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Scan each full text for licence notices and add the results as columns.

    ``licences`` holds the sorted, distinct SPDX identifiers matched by the rules. ``licence_terms`` is the most
    restrictive of their terms; with no match it is ``unknown`` if any sentence has a legal keyword, else ``none``.
    ``licence_sentences`` lists the identifiers of those sentences in order, with ``unknown`` for any that need
    manual review. A null or empty text yields two empty arrays and ``none``. Only ``text`` is read, and no rows
    are dropped.
    """
    fragments = F.when(
        _has_legal_keywords(F.col("text")), F.split("text", _SENTENCE_END_PATTERN)
    ).otherwise(F.array())
    # Drop list markers such as "1." and "a.", which are not sentences.
    sentences = F.filter(fragments, lambda fragment: fragment.rlike(r"\p{L}{2}"))
    identifiers = F.transform(
        sentences,
        lambda s: F.when(_has_legal_keywords(s), _match_known_sentences(s)).otherwise(
            F.lit([_OTHER])
        ),
    )
    return with_struct_fields(
        spread(docs), bind_once(F.flatten(identifiers), _apply_rules)
    )


def _has_legal_keywords(text: Column) -> Column:
    return bind_once(
        F.lower(text),
        lambda lowered: F.exists(F.lit(list(known.LEGAL_STEMS)), lowered.contains),
    )


def _normalise(sentence: Column) -> Column:
    """Lower-case the sentence, standardise its spelling, and separate words with one space or line break."""
    replacements = [*known.SPELLING_REPLACEMENTS, *_SEPARATOR_REPLACEMENTS]
    return reduce(
        lambda text, replacement: F.regexp_replace(text, *replacement),
        replacements,
        F.lower(sentence),
    )


def _to_regex(pattern: str) -> str:
    return "(?:" + pattern.replace("...", r"[\s\S]{1,900}?").replace(" ", r"\s") + ")"


def _match_known_sentences(sentence: Column) -> Column:
    """Return the identifiers of the known patterns that match whole lines of the sentence, or ``[unknown]``."""

    def build_grant_pattern(names: str) -> str:
        return f"(?:{known.GRANT_PATTERN})(?:{names}){known.NAME_SUFFIX_PATTERN}"

    grant_patterns = {
        licence.identifier: build_grant_pattern(licence.names)
        for licence in known.LICENCES
    }
    any_grant_pattern = build_grant_pattern(
        "|".join(licence.names for licence in known.LICENCES)
    )
    combined_regex = "|".join(
        map(_to_regex, [any_grant_pattern, *known.SENTENCE_PATTERNS.values()])
    )

    def get_identifier(lines: Column) -> Column:
        patterns = (grant_patterns | known.SENTENCE_PATTERNS).items()
        return F.coalesce(
            *[
                F.when(lines.rlike(f"^{_to_regex(pattern)}$"), name)
                for name, pattern in patterns
            ]
        )

    matches = F.transform(
        F.regexp_extract_all(
            _normalise(sentence), F.lit(f"(?m)^(?:{combined_regex})$"), 0
        ),
        get_identifier,
    )
    return bind_once(
        matches,
        lambda identifiers: F.when(F.size(identifiers) > 0, identifiers).otherwise(
            F.lit([UNKNOWN])
        ),
    )


def _apply_rules(identifiers: Column) -> Column:
    """Apply the rules to the sequence ``<a><b>...``; each rule replaces its matches with ``[licence]``."""

    def build_rule_regex(rule: known.Rule) -> str:
        return "".join(
            f"(?:<{re.escape(name.rstrip('?'))}>){'?' * name.endswith('?')}"
            for name in rule.sentences
        )

    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    for rule in known.RULES:
        sequence = F.regexp_replace(
            sequence, build_rule_regex(rule), f"[{rule.licence}]"
        )
    legal_sentences = F.array_remove(identifiers, _OTHER)
    terms_by_licence = {
        licence.identifier: licence.terms for licence in known.LICENCES
    } | {known.ALL_RIGHTS_RESERVED: "reserved"}

    def build_result(licences: Column) -> Column:
        licences_by_terms = {
            terms: F.lit(
                [name for name in terms_by_licence if terms_by_licence[name] == terms]
            )
            for terms in known.TERMS_BY_RESTRICTIVENESS
        }
        matched_terms = [
            F.when(F.arrays_overlap(licences, names), terms)
            for terms, names in licences_by_terms.items()
        ]
        terms = F.coalesce(
            *matched_terms,
            F.when(F.size(legal_sentences) > 0, UNKNOWN).otherwise("none"),
        )
        return F.struct(
            licences.alias("licences"),
            terms.alias("licence_terms"),
            legal_sentences.alias("licence_sentences"),
        )

    return bind_once(
        F.sort_array(
            F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[(.*?)\]")))
        ),
        build_result,
    )
