"""Sentence patterns and matching rules for licence detection.

Patterns apply to normalised sentences: lower case, "license" for "licence", one space between words, no other
punctuation, and versions as bare numbers, so that "GPLv3", "GPL-3.0" and "GPL, version 3" all become "gpl 3".
"""

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
)

# Prefilter: every matching sentence contains one of these lowercase keywords, so others can be skipped. No keyword
# spans words, as separators can vary. The first four cover every form of GRANT_PATTERN, whichever licence it names.
LICENSE_KEYWORDS = (
    *("licen", "under", "subject", "governed"),
    *(
        "copyright",
        "©",
        "rights",
        "permission",
        "redistribution",
        "software",
        "warrant",
    ),
)

# Matches the start of a licence grant, unless it is negated.
GRANT_PATTERN = (
    "(?:(?<!not )(?<!never )(?<!n t )(?<!no longer )"
    "(?:licensed|released|distributed|available|published|provided|shared|offered|modify it) under"
    "|subject to|governed by|spdx license identifier|^license)"
    " (?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
FSF_CLAUSE_PATTERN = "(?: as published by the free software foundation)?(?: either)?"

GNU_NAMES = {
    "AGPL": "(?:gnu )?(?:affero general public license|agpl)",
    "LGPL": "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
    "GPL": "(?:gnu )?(?:general public license|gpl)",
    "GFDL": "(?:gnu )?(?:free documentation license|gfdl)",
}
GNU_VERSIONS = {
    "AGPL": ("3.0",),
    "LGPL": ("3.0", "2.1"),
    "GPL": ("3.0", "2.0"),
    "GFDL": ("1.3", "1.2"),
}

CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
CC_CATEGORIES = {
    "BY-NC-ND": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC": "non-commercial",
    "BY-ND": "no-derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
CC_VERSIONS = ("4.0", "3.0")


class LicenseRule(NamedTuple):
    """A licence and the sequence of sentence ids that identifies it. A trailing "?" marks an id as optional."""

    license: str
    category: str
    sentences: str


def _version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", " ")


def _creative_commons_pattern(terms: str, version: str) -> str:
    terms_pattern = " ".join(CC_TERMS[term] for term in terms.split("-"))
    return f"(?:cc|creative commons) {terms_pattern} (?:license )?{_version_pattern(version)}"


# Licences that a single sentence can grant by name, as (SPDX identifier, category, name pattern).
NAMED_LICENSES = (
    ("MIT", "permissive", "(?:mit|expat)(?: license|$)"),
    ("Apache-2.0", "permissive", "apache (?:software )?(?:license )?2"),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    ),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("ISC", "permissive", "isc(?: license|$)"),
    ("BSL-1.0", "permissive", "(?:boost software license|bsl 1$)"),
    ("MPL-2.0", "copyleft", "(?:mozilla public license|mpl) 2"),
    ("EPL-2.0", "copyleft", "(?:eclipse public license|epl) 2"),
    ("CC0-1.0", "public-domain", "(?:creative commons )?(?:cc0|zero 1)"),
    ("Unlicense", "public-domain", "unlicense"),
    *(
        (
            f"{family}-{version}",
            "copyleft",
            f"{name_pattern}{FSF_CLAUSE_PATTERN} {_version_pattern(version)}",
        )
        for family, name_pattern in GNU_NAMES.items()
        for version in GNU_VERSIONS[family]
    ),
    *(
        (f"CC-{terms}-{version}", category, _creative_commons_pattern(terms, version))
        for terms, category in CC_CATEGORIES.items()
        for version in CC_VERSIONS
    ),
)

# Patterns by sentence id: grants of named licences first, then phrases from the licence texts themselves.
SENTENCE_PATTERNS = {
    **{
        f"grant:{spdx_id}": GRANT_PATTERN + name_pattern
        for spdx_id, _, name_pattern in NAMED_LICENSES
    },
    "copyright": r"copyright (?:c |copyright )?\d{4}",
    "rights-reserved": "all rights reserved",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-condition": "the above copyright notice and this permission notice (?:.{0,40} )?shall be included",
    "isc-permission": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "bsd-permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "as-is": "software is provided (?:by .{0,80} )?as is",
    "no-warranty": "distributed in the hope that it will be useful but without any warranty",
}

# Fallback for grants of a licence that none of the patterns above recognise.
UNKNOWN_GRANT_PATTERN = (
    GRANT_PATTERN
    + "(?:.{0,60} )?license|(?<!not )(?<!never )(?<!n t )(?<!no longer )licensed under"
)

# Rules are applied in order and consume the sentences they match, so a longer licence must precede any it contains.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "rights-reserved? bsd-permission bsd-source bsd-binary bsd-endorsement as-is?",
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        "rights-reserved? bsd-permission bsd-source bsd-binary as-is?",
    ),
    LicenseRule(
        "MIT", "permissive", "rights-reserved? mit-permission mit-condition as-is?"
    ),
    LicenseRule("MIT-0", "permissive", "rights-reserved? mit-permission as-is"),
    LicenseRule("ISC", "permissive", "rights-reserved? isc-permission as-is?"),
    LicenseRule("Unlicense", "public-domain", "unencumbered"),
    # After a copyright line, "all rights reserved" is boilerplate that the grant overrides.
    *(
        LicenseRule(spdx_id, category, f"copyright rights-reserved grant:{spdx_id}")
        for spdx_id, category, _ in NAMED_LICENSES
    ),
    *(
        LicenseRule(spdx_id, category, f"grant:{spdx_id} no-warranty?")
        for spdx_id, category, _ in NAMED_LICENSES
    ),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights-reserved"),
)
