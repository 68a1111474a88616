"""Reference data for the licence scan: sentence patterns of common notices, and the rules that combine them."""

from typing import NamedTuple

# Keyword stems used as a prefilter. Sentences that contain none of them are not matched against the patterns.
LEGAL_STEMS = (
    "licen",
    "lizenz",
    "copyright",
    "©",
    "(c)",
    "reserv",
    "réserv",
    "vorbehalten",
    "warrant",
    "redistribut",
    "permission",
    "public domain",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
    "creative commons",
)

# Regex replacements that normalise spelling, applied in this order after lower-casing.
SPELLING_REPLACEMENTS = (
    (r"licenc(?=e|ing)", "licens"),
    (r"©|\(c\)", " copyright "),
    (r"https?://(?:www\.)?", ""),
    (r"(?<=\d)\+", " or later"),
    (r"(?:\bversion|\bv\.?|(?<=gpl)v)\s*(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
)


class Licence(NamedTuple):
    """A licence's SPDX identifier, its terms category, and a regex matching its normalised names."""

    identifier: str
    terms: str
    names: str


class Rule(NamedTuple):
    """The consecutive sentence identifiers that make up a licence notice; ``?`` marks an optional one."""

    licence: str
    sentences: tuple[str, ...]


# Most restrictive first. A document is assigned the first category that applies to any of its licences.
TERMS_BY_RESTRICTIVENESS = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
    "reserved",
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_OR_LATER_PATTERN = "or (?:at your option )?(?:any )?later(?: version)?"
_GNU_FAMILIES = (
    ("AGPL", "affero ", ("3.0",)),
    ("LGPL", "(?:lesser|library) ", ("2.1", "3.0")),
    ("GPL", "", ("2.0", "3.0")),
)
_CC_ELEMENTS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:ative)?s",
    "SA": "share ?alike",
}
_CC_TERMS_BY_KIND = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
}


def _normalise_version(version: str) -> str:
    return version.removesuffix(".0").replace(".", " ")


def _gnu_licences() -> list[Licence]:
    return [
        Licence(
            f"{family}-{version}-{scope}",
            "copyleft",
            f"(?:gnu )?(?:{family.lower()}|{name_prefix}general public license)"
            "(?: as published by the free software foundation)?(?: either)? "
            f"{_normalise_version(version)}(?: of the license)?{scope_pattern}",
        )
        for family, name_prefix, versions in _GNU_FAMILIES
        for version in versions
        for scope, scope_pattern in (
            ("or-later", f" {_OR_LATER_PATTERN}"),
            ("only", "(?: only)?"),
        )
    ]


def _creative_commons_licences() -> list[Licence]:
    def build_kind_pattern(kind: str) -> str:
        return " ".join(
            f"(?:{element.lower()}|{_CC_ELEMENTS[element]})"
            for element in kind.split("-")
        )

    return [
        Licence(
            f"CC-{kind}-{version}",
            terms,
            f"(?:cc|creative commons) {build_kind_pattern(kind)} {_normalise_version(version)}(?: international| unported)?",
        )
        for kind, terms in _CC_TERMS_BY_KIND.items()
        for version in ("3.0", "4.0")
    ]


LICENCES = (
    Licence("MIT", "permissive", "mit"),
    Licence("ISC", "permissive", "isc"),
    Licence("Apache-2.0", "permissive", "apache(?: software)?(?: license)? 2"),
    Licence("BSD-3-Clause", "permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
    Licence("BSD-2-Clause", "permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    Licence("MPL-2.0", "copyleft", "(?:mpl|mozilla public license) 2"),
    Licence(
        "CC0-1.0",
        "public_domain",
        "(?:cc0|creative commons zero)(?: 1)?(?: universal)?",
    ),
    Licence("Unlicense", "public_domain", "unlicense"),
    *_gnu_licences(),
    *_creative_commons_licences(),
)

# Matches a licence grant up to the licence name: "this work is released under the terms of the ...".
GRANT_PATTERN = (
    "(?:(?:(?:this|these|the|all|our) (?:\\w+ ){0,2}|it |content |text |code )(?:is|are) (?:free software )?)?"
    "(?:licensed|released|distributed|published|provided|(?:made )?available) under (?:the terms of )?(?:the |an? )?"
    "|(?:this|the) \\w+ is free software you can redistribute it and or modify it under the terms of the "
    "|(?:spdx license identifier|license) "
)
NAME_SUFFIX_PATTERN = (
    "(?: license)?(?: as published by the free software foundation)?"
    "(?: the license)?(?: you may not use this file except in compliance with the license)?"
)

# Patterns for the other known sentences, normalised. ``...`` is a wildcard, and a space matches any word separator.
SENTENCE_PATTERNS = {
    "rights_reserved": (
        "(?:copyright[^\\n]*)?(?:all rights reserved|tous droits réservés|alle rechte vorbehalten"
        "|todos los derechos reservados)"
    ),
    "copyright": "(?:copyright )+\\d{4}[^\\n]*",
    "mit_grant": "permission is hereby granted free of charge to any person ... subject to the following conditions",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies ... software",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose ... all copies",
    "bsd_grant": "redistribution and use in source and binary forms ... provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice ... disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice ... distribution",
    "bsd_endorsement": "neither the name of ... without specific prior written permission",
    "apache_copy": "you may obtain a copy of the license at(?: apache org licenses license 2)?",
    "apache_as_is": "unless required by applicable law or agreed to in writing ... either express or implied",
    "gnu_no_warranty": "(?:this|the) \\w+ is distributed in the hope that it will be useful but without ... purpose",
    "gnu_details": "see the gnu (?:\\w+ )?general public license for more details",
    "mpl_notice": "this source code form is subject to the terms of the mozilla public license 2",
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    "as_is": "(?:the|this) software is provided (?:by ... )?as is ...",
}

# Rules are applied in order and consume the sentences they match, so a longer notice must come before any notice
# it contains. A grant by name uses the licence's identifier as its sentence identifier.
_HEADING = ("copyright?", "rights_reserved?")
RULES = (
    Rule(
        "BSD-3-Clause",
        (
            *_HEADING,
            "bsd_grant",
            "bsd_source",
            "bsd_binary",
            "bsd_endorsement",
            "as_is?",
        ),
    ),
    Rule("BSD-2-Clause", (*_HEADING, "bsd_grant", "bsd_source", "bsd_binary", "as_is")),
    Rule("MIT", (*_HEADING, "mit_grant", "mit_notice", "as_is?")),
    Rule("ISC", (*_HEADING, "isc_grant", "as_is")),
    Rule("MPL-2.0", (*_HEADING, "mpl_notice")),
    Rule("Unlicense", ("unlicense_release",)),
    *[
        Rule(licence.identifier, (*_HEADING, licence.identifier))
        for licence in LICENCES
    ],
    Rule(ALL_RIGHTS_RESERVED, ("copyright?", "rights_reserved")),
)
