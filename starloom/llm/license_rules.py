"""Sentence patterns for license notices, and rules that map sentence sequences to licenses.

Patterns are Java regular expressions over a normalised sentence: lower case, American spelling,
"version" written out, and all punctuation except decimal points replaced with single spaces.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)

# Prefilter: only sentences containing one of these stems are normalised and matched.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "domain",
    "commons",
    "gpl",
    "cc0",
    "cc-by",
    "cc by",
    "acknowledg",
    "misrepresent",
)

# An unrecognised sentence still counts as legal text if it contains one of these words.
LEGAL_WORDS = (
    r"(?:sub)?licens\w*|copyright\w*|redistributions?|warrant(?:y|ies)|[al]?gpl\w*"
)

# Phrases where a license's own text refers to another license that may be used in its place.
CROSS_REFERENCES = (
    "secondary license means",
    "refer to the ordinary gnu general public license",
    "cc by sa means",
    "may republish an mmc",
)

_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

_VERSION_PREFIX_PATTERN = r" (?:version )?"
_AS_PUBLISHED_PATTERN = (
    r"(?: \w?gpl)?(?: as published by the free software foundation)?(?: either)?"
)


def _gnu_pattern(name: str, acronym: str, version: str) -> str:
    full_name = f"{name} general public license{_AS_PUBLISHED_PATTERN}"
    return f"(?:(?:{full_name}|{acronym}){_VERSION_PREFIX_PATTERN}|{acronym}v){version}"


def _creative_commons_pattern(*terms: str) -> str:
    long_forms = {"nc": "non ?commercial", "nd": r"no ?deriv\w*+", "sa": "share ?alike"}
    required_terms = "".join(f" (?:{term}|{long_forms[term]})" for term in terms)
    any_term = "|".join(f"{term}|{long_form}" for term, long_form in long_forms.items())
    attribution = "cc by|creative commons attribution|creativecommons org licenses by"
    return rf"(?:{attribution}){required_terms}(?! (?:{any_term})\b)"


def _creative_commons_version_pattern(version: str) -> str:
    name_suffixes = (
        " by| nc| nd| sa|attribution|commercial|alike|derivs|derivatives|works"
    )
    return rf"(?<=(?:{name_suffixes}) )(?:license )?(?:version )?{re.escape(version)}"


SENTENCE_PATTERNS = {
    "all_rights_reserved": "all rights reserved",
    "no_copying": "(?:may not|no part of .{0,60} may) be (?:reproduced|copied) .{0,200}permission",
    "public_domain": "(?:released|dedicated|placed|is) (?:in|into|to) the public domain",
    "names_cc0": "cc0|creative commons zero|creativecommons org publicdomain zero",
    "names_unlicense": "unlicense|free and unencumbered software",
    "names_mit": "mit license|(?:license|identifier|org licenses|licensed under(?: the)?) mit",
    "names_isc": "isc license|license (?:identifier )?isc",
    "names_bsd_2": "bsd 2 clause|(?:2 clause|simplified) bsd",
    "names_bsd_3": "bsd 3 clause|(?:3 clause|new|modified|revised) bsd",
    "names_bsd_4": "bsd 4 clause|(?:4 clause|original) bsd",
    "names_zlib": "zlib license|license (?:identifier )?zlib",
    "names_boost": r"boost software license|bsl 1\.0",
    "names_artistic_2": rf"artistic(?: license)?{_VERSION_PREFIX_PATTERN}2",
    "names_apache_2": rf"apache(?: software| org licenses)?(?: license)?{_VERSION_PREFIX_PATTERN}2",
    "names_mpl_1_1": rf"(?:mozilla public license|mpl){_VERSION_PREFIX_PATTERN}1\.1",
    "names_mpl_2": rf"(?:mozilla public license|mpl){_VERSION_PREFIX_PATTERN}2",
    "names_epl_1": rf"(?:eclipse public license|epl){_VERSION_PREFIX_PATTERN}1",
    "names_epl_2": rf"(?:eclipse public license|epl){_VERSION_PREFIX_PATTERN}2",
    "names_eupl_1_2": rf"(?:european union public license|eupl){_VERSION_PREFIX_PATTERN}1\.2",
    "names_odbl": "open database license|odbl",
    "names_gfdl_1_2": rf"(?:free documentation license|gfdl){_VERSION_PREFIX_PATTERN}1\.2",
    "names_gfdl_1_3": rf"(?:free documentation license|gfdl){_VERSION_PREFIX_PATTERN}1\.3",
    "names_gpl_1": _gnu_pattern("gnu", "gpl", "1"),
    "names_gpl_2": _gnu_pattern("gnu", "gpl", "2"),
    "names_gpl_3": _gnu_pattern("gnu", "gpl", "3"),
    "names_lgpl_2": _gnu_pattern("(?:library|lesser)", "lgpl", r"2(?!\.1)"),
    "names_lgpl_2_1": _gnu_pattern("lesser", "lgpl", r"2\.1"),
    "names_lgpl_3": _gnu_pattern("lesser", "lgpl", "3"),
    "names_agpl_3": _gnu_pattern("affero", "agpl", "3"),
    "or_later": r"(?<=\d )(?:of the license )?or (?:at your option )?(?:any )?later",
    "names_cc_by": _creative_commons_pattern(),
    "names_cc_by_sa": _creative_commons_pattern("sa"),
    "names_cc_by_nd": _creative_commons_pattern("nd"),
    "names_cc_by_nc": _creative_commons_pattern("nc"),
    "names_cc_by_nc_sa": _creative_commons_pattern("nc", "sa"),
    "names_cc_by_nc_nd": _creative_commons_pattern("nc", "nd"),
    **{
        f"cc_{version}": _creative_commons_version_pattern(version)
        for version in _CREATIVE_COMMONS_VERSIONS
    },
    "apache_terms": "use reproduction and distribution as defined by sections 1 through 9",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_no_endorse": "used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "use_in_compliance": "may not use this file except in compliance with the license",
    "where_to_obtain": "you (?:may obtain|should have received) a copy of the",
    "as_is": "(?:provided|distributed) .{0,60}as is|without any warranty",
    "no_liability": "in no event shall .{0,80}be liable",
}


class LicenseRule(NamedTuple):
    """A license (by SPDX identifier, if any) and the sequence of sentence ids that matches it."""

    license: str
    category: str
    sentences: tuple[str, ...]
    # Apply only if no earlier rule matched: many open licenses start with "all rights reserved".
    last_resort: bool = False


def _gnu_rules(license_id: str, sentence_id: str) -> tuple[LicenseRule, LicenseRule]:
    return (
        LicenseRule(f"{license_id}-or-later", "copyleft", (sentence_id, "or_later")),
        LicenseRule(f"{license_id}-only", "copyleft", (sentence_id,)),
    )


def _creative_commons_rules(
    license_id: str, category: str, sentence_id: str
) -> list[LicenseRule]:
    """Build one rule per version, plus an unversioned rule for notices that omit the version."""
    versioned_rules = [
        LicenseRule(f"{license_id}-{version}", category, (sentence_id, f"cc_{version}"))
        for version in _CREATIVE_COMMONS_VERSIONS
    ]
    return [*versioned_rules, LicenseRule(license_id, category, (sentence_id,))]


_BSD_BASE_CLAUSES = ("bsd_grant", "bsd_source", "bsd_binary")

# Each rule consumes the sentences it matches, hiding them from later rules, so longer ones go first.
RULES = (
    LicenseRule("BSD-4-Clause", "permissive", (*_BSD_BASE_CLAUSES, "bsd_advertising")),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_BASE_CLAUSES, "bsd_no_endorse")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_BASE_CLAUSES),
    LicenseRule("Zlib", "permissive", ("zlib_grant", "zlib_origin", "zlib_altered")),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_notice")),
    LicenseRule("MIT-0", "permissive", ("mit_grant", "as_is")),
    LicenseRule("ISC", "permissive", ("isc_grant", "as_is")),
    *_gnu_rules("AGPL-3.0", "names_agpl_3"),
    *_gnu_rules("LGPL-3.0", "names_lgpl_3"),
    *_gnu_rules("LGPL-2.1", "names_lgpl_2_1"),
    *_gnu_rules("LGPL-2.0", "names_lgpl_2"),
    *_gnu_rules("GPL-3.0", "names_gpl_3"),
    *_gnu_rules("GPL-2.0", "names_gpl_2"),
    *_gnu_rules("GPL-1.0", "names_gpl_1"),
    *_gnu_rules("GFDL-1.3", "names_gfdl_1_3"),
    *_gnu_rules("GFDL-1.2", "names_gfdl_1_2"),
    LicenseRule("Unlicense", "public_domain", ("names_unlicense", "public_domain")),
    LicenseRule("Unlicense", "public_domain", ("names_unlicense",)),
    LicenseRule("MIT", "permissive", ("names_mit",)),
    LicenseRule("ISC", "permissive", ("names_isc",)),
    LicenseRule("BSD-2-Clause", "permissive", ("names_bsd_2",)),
    LicenseRule("BSD-3-Clause", "permissive", ("names_bsd_3",)),
    LicenseRule("BSD-4-Clause", "permissive", ("names_bsd_4",)),
    LicenseRule("Zlib", "permissive", ("names_zlib",)),
    LicenseRule("BSL-1.0", "permissive", ("names_boost",)),
    LicenseRule("Artistic-2.0", "permissive", ("names_artistic_2",)),
    LicenseRule("Apache-2.0", "permissive", ("names_apache_2",)),
    LicenseRule("Apache-2.0", "permissive", ("apache_terms",)),
    LicenseRule("MPL-1.1", "copyleft", ("names_mpl_1_1",)),
    LicenseRule("MPL-2.0", "copyleft", ("names_mpl_2",)),
    LicenseRule("EPL-1.0", "copyleft", ("names_epl_1",)),
    LicenseRule("EPL-2.0", "copyleft", ("names_epl_2",)),
    LicenseRule("EUPL-1.2", "copyleft", ("names_eupl_1_2",)),
    LicenseRule("ODbL-1.0", "copyleft", ("names_odbl",)),
    LicenseRule("CC0-1.0", "public_domain", ("names_cc0",)),
    *_creative_commons_rules("CC-BY", "permissive", "names_cc_by"),
    *_creative_commons_rules("CC-BY-SA", "copyleft", "names_cc_by_sa"),
    *_creative_commons_rules("CC-BY-ND", "proprietary", "names_cc_by_nd"),
    *_creative_commons_rules("CC-BY-NC", "non_commercial", "names_cc_by_nc"),
    *_creative_commons_rules("CC-BY-NC-SA", "non_commercial", "names_cc_by_nc_sa"),
    *_creative_commons_rules("CC-BY-NC-ND", "proprietary", "names_cc_by_nc_nd"),
    LicenseRule("Public-Domain", "public_domain", ("public_domain",), last_resort=True),
    LicenseRule("All-Rights-Reserved", "proprietary", ("no_copying",)),
    LicenseRule(
        "All-Rights-Reserved", "proprietary", ("all_rights_reserved",), last_resort=True
    ),
)
