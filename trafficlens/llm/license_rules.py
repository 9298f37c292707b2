"""Licence sentence patterns, and the rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercased, using the spelling "license", and containing only
words and version numbers separated by single spaces.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
FAMILIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "unknown",
    "proprietary",
)

# Keyword prefilter: only sentences containing one of these stems are considered.
LEGAL_WORDS = (
    r"licen[sc]|copyright|©|reserved|permission|redistribut|warrant|liable|endorse|advertising"
    r"|commons|domain|unencumbered|spdx|gpl|\bcc[\s-]*(?:by|0)|\bunder\b|vorbehalten|réservés|reservados"
)

# Words that negate the rest of a sentence when they immediately precede it.
NEGATION_PATTERN = r"\b(?:not|never|no longer|isn t|cannot|neither|nor)(?: (?:be|been|yet|being|currently))? $"

_GRANT = (
    r"(?:(?:licensed|released|distributed|available|published|provided|shared|covered|governed|modify it)"
    r"(?: \w+){0,4}? (?:under|by)|subject to|license identifier|^license)"
    r"(?: the terms(?: and conditions)? of)?(?: either)?(?: the| an?)?"
)
_CHOICE = r"(?:\G(?!^) (?:or|and)(?: under)?(?: the| an?)?)"
_UNDER = rf"(?:{_GRANT}|{_CHOICE}) "
_VERSION = r" ?(?:version |v ?)?(?P<version>[1-9](?:\.[0-9])?)\b"
_GNU_TERMS = (
    r"(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?"
    rf"(?:{_VERSION})?(?: of the license| only)?(?P<later> or(?: at your option)?(?: any)? later)?"
)
_CC_TERMS = (
    r"(?:cc by|creative commons (?:attribution|by))(?P<nc> nc| non ?commercial)?"
    rf"(?P<sa> sa| share ?alike)?(?P<nd> nd| no ?deriv\w*)?(?: license)?(?:{_VERSION})?"
)

SENTENCE_PATTERNS = {
    "AllRightsReserved": (
        "all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
    ),
    "Copyright": r"copyright(?: c| copyright)? (?:19|20)[0-9]{2}",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice(?: \\w+){0,4} shall be included",
    "IscGrant": "permission to use copy modify and(?: or)? distribute this software for any purpose",
    "BsdGrant": "redistribution and use in source and binary forms",
    "BsdSource": "redistributions of source code must retain",
    "BsdBinary": "redistributions in binary form must reproduce",
    "BsdAdvertising": "all advertising materials mentioning features",
    "BsdEndorsement": "be used to endorse or promote products",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose",
    "UnlicenseGrant": "this is free and unencumbered software released into the public domain",
    "ApacheCopy": "you may obtain a copy of the license at",
    "GnuNoWarranty": "distributed in the hope that it will be useful but without any warranty",
    "GnuCopy": "you should have received a copy of the gnu",
    "MplCopy": "if a copy of the mpl was not distributed with this file",
    "AsIs": r"(?:provided|distributed)(?: \w+){0,8}? as is",
    "NoLiability": r"in no event (?:shall|will)",
    "UnderApache": rf"{_UNDER}apache(?: software)?(?: license|(?= ?v?[12]))(?:{_VERSION})?",
    "UnderAgpl": rf"{_UNDER}(?:gnu )?(?:affero general public license|agpl){_GNU_TERMS}",
    "UnderLgpl": rf"{_UNDER}(?:gnu )?(?:(?:lesser|library) general public license|lgpl){_GNU_TERMS}",
    "UnderGpl": rf"{_UNDER}(?:gnu )?(?:general public license|gpl){_GNU_TERMS}",
    "UnderGfdl": rf"{_UNDER}(?:gnu free documentation license|gfdl){_GNU_TERMS}",
    "UnderMpl": rf"{_UNDER}(?:mozilla public license|mpl)(?:{_VERSION})?",
    "UnderEpl": rf"{_UNDER}(?:eclipse public license|epl)(?:{_VERSION})?",
    "UnderBoost": rf"{_UNDER}(?:boost software license|bsl)(?:{_VERSION})?",
    "UnderMit": rf"{_UNDER}(?:mit license|(?<!by )mit)",
    "UnderIsc": rf"{_UNDER}(?:isc license|(?<!by )isc)",
    "UnderBsd": rf"{_UNDER}(?:(?P<clauses>[234]) clause bsd|bsd(?: (?P<clauses>[234]) clause)?)",
    "UnderUnlicense": rf"{_UNDER}unlicense",
    "UnderCcZero": rf"{_UNDER}(?:cc ?0|creative commons (?:zero|cc0))(?: 1\.0)?",
    "UnderCc": rf"{_UNDER}{_CC_TERMS}",
    "PublicDomain": r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    "UnderOther": (
        r"(?:licensed|released|distributed) under (?:the|an?)(?: [\w.]+){1,8}? license|license identifier"
    ),
}


class LicenseRule(NamedTuple):
    """A licence and the sequence of sentence IDs that identifies it; ``?`` marks optional sentences.

    ``name`` may contain placeholders such as ``{version}``, filled from the sentences' capture
    groups. ``needs`` names a capture group that must match for the rule to apply.
    """

    name: str
    family: str
    sentences: str
    needs: str | None = None


_COPYRIGHT_NOTICE = "Copyright? AllRightsReserved?"
_DISCLAIMER = "AsIs? NoLiability?"
_BSD = f"{_COPYRIGHT_NOTICE} BsdGrant BsdSource BsdBinary"
_GNU = "GnuNoWarranty? Unknown? GnuCopy?"
_CC = "CC-BY{nc}{sa}{nd}{version}"

# Rules are applied in order and consume the sentences they match, so more specific rules come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD} BsdAdvertising BsdEndorsement {_DISCLAIMER}",
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD} BsdEndorsement {_DISCLAIMER}"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD} {_DISCLAIMER}"),
    LicenseRule(
        "MIT", "permissive", f"{_COPYRIGHT_NOTICE} MitGrant MitNotice? {_DISCLAIMER}"
    ),
    LicenseRule("ISC", "permissive", f"{_COPYRIGHT_NOTICE} IscGrant {_DISCLAIMER}"),
    LicenseRule(
        "Zlib", "permissive", f"{_COPYRIGHT_NOTICE} AsIs NoLiability ZlibGrant"
    ),
    LicenseRule("Unlicense", "public_domain", "UnlicenseGrant"),
    LicenseRule(
        "Apache{version}",
        "permissive",
        f"{_COPYRIGHT_NOTICE} UnderApache ApacheCopy AsIs?",
    ),
    LicenseRule("Apache{version}", "permissive", "UnderApache"),
    LicenseRule("AGPL{version}{later}", "copyleft", f"UnderAgpl {_GNU}"),
    LicenseRule("LGPL{version}{later}", "weak_copyleft", f"UnderLgpl {_GNU}"),
    LicenseRule("GPL{version}{later}", "copyleft", f"UnderGpl {_GNU}"),
    LicenseRule("GFDL{version}{later}", "copyleft", "UnderGfdl"),
    LicenseRule("MPL{version}", "weak_copyleft", "UnderMpl MplCopy?"),
    LicenseRule("EPL{version}", "weak_copyleft", "UnderEpl"),
    LicenseRule("BSL{version}", "permissive", "UnderBoost"),
    LicenseRule("MIT", "permissive", "UnderMit"),
    LicenseRule("ISC", "permissive", "UnderIsc"),
    LicenseRule("BSD{clauses}", "permissive", "UnderBsd"),
    LicenseRule("Unlicense", "public_domain", "UnderUnlicense"),
    LicenseRule("CC0-1.0", "public_domain", "UnderCcZero"),
    LicenseRule(_CC, "noncommercial", "UnderCc", needs="nc"),
    LicenseRule(_CC, "no_derivatives", "UnderCc", needs="nd"),
    LicenseRule(_CC, "copyleft", "UnderCc", needs="sa"),
    LicenseRule(_CC, "permissive", "UnderCc"),
    LicenseRule("Public-Domain", "public_domain", "PublicDomain"),
    LicenseRule("Unrecognised", "unknown", "UnderOther"),
    LicenseRule("Unrecognised", "unknown", "BsdGrant"),
    LicenseRule("All-Rights-Reserved", "proprietary", "Copyright? AllRightsReserved"),
)
