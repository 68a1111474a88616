"""Text normalisation for headings and names."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters with no Unicode decomposition, mapped to their ASCII expansions.
_LIGATURES = {"œ": "oe", "æ": "ae", "ß": "ss"}

# No character above the Angstrom sign decomposes into a Latin letter.
_MAX_LATIN_CODE_POINT = 0x212B


@cache
def _build_translation_table() -> tuple[str, str]:
    """Build the ``translate`` arguments that map every Latin letter to its unaccented lower-case form."""
    base_letters = {*string.ascii_lowercase, *_LIGATURES}
    table = {"\N{NO-BREAK SPACE}": " "}
    for letter in map(chr, range(_MAX_LATIN_CODE_POINT + 1)):
        base = unicodedata.normalize("NFD", letter)[0].lower()
        if base in base_letters and base != letter:
            table[letter] = base
    return "".join(table), "".join(table.values())


def _fold_to_ascii(text: Column) -> Column:
    folded = F.translate(text, *_build_translation_table())
    for ligature, expansion in _LIGATURES.items():
        folded = F.replace(folded, F.lit(ligature), F.lit(expansion))
    return folded


def normalise(text: Column) -> Column:
    """Convert text to ASCII snake_case: ``Durée (mois) `` becomes ``duree_mois_``.

    Accents and punctuation are removed, ligatures are expanded, and each run of whitespace
    becomes one underscore. Non-Latin letters are removed, not transliterated.
    """
    return F.regexp_replace(
        F.regexp_replace(_fold_to_ascii(text), r"[^a-z0-9_\s]+", ""), r"\s+", "_"
    )


def name_match_key(name: Column) -> Column:
    """Normalise a name and trim leading and trailing underscores; return null if the result is empty."""
    return F.nullif(F.btrim(normalise(name), F.lit("_")), F.lit(""))


def safe_dir_name(label: Column) -> Column:
    """Build a short, filesystem-safe ASCII name. A hash suffix distinguishes labels that differ only in case."""
    return F.concat(
        F.left(normalise(label), F.lit(40)),
        F.lit("-"),
        F.left(F.sha2(label, 256), F.lit(16)),
    )


def tokenize_words(text: Column) -> Column:
    """Extract the words of at least two letters, lower-cased and in their original order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}[\p{L}\p{M}]++"), 0)


def concat_flag_names(conditions: dict[str, Column]) -> Column:
    """Return the sorted, comma-separated names whose condition is true, or an empty string if there are none."""
    return F.concat_ws(
        ",", *[F.when(conditions[name], name) for name in sorted(conditions)]
    )
