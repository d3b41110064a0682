"""Sentence patterns for public licences and notices, and the rules that map sentence sequences to licences."""

from typing import NamedTuple

# Prefilter: every known sentence contains one of these keywords, so texts and sentences without any are skipped.
KEYWORDS = """
    licen right permi warrant liable distribut released available published provided governed subject
    endorse domain notice misrepresent
""".split()

_UNDER = r"(?<!not )\b(?:licensed|released|distributed|available|published|provided|governed) (?:under|by) .{0,60}?\b"
_GNU_GRANT = rf"(?:{_UNDER}|\bredistribute .{{0,40}}under .{{0,30}}?\b)"
_GPL = "(?:(?:gnu )?(?<!lesser |affero |library )general public license|(?:gnu )?gpl)"
_LGPL = "(?:(?:gnu )?(?:lesser|library) general public license|(?:gnu )?lgpl)"
_AGPL = "(?:(?:gnu )?affero general public license|(?:gnu )?agpl)"
_VERSION = (
    " (?:as published by the free software foundation )?(?:either )?(?:version )?"
)
_CC = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv\w*)"
_SA = "(?:sa|share ?alike)"
_SPDX = "spdx license identifier "

# Regexes for normalised sentences, keyed by sentence id. The first pattern found in a sentence determines its id.
SENTENCE_PATTERNS = {
    "ApacheGrant": rf"(?:{_UNDER}|{_SPDX})apache (?:software )?(?:license )?(?:version )?2\b",
    "ApacheContributed": "licenses this file to you under the apache license version 2",
    "ApacheCopy": "you may obtain a copy of the license at",
    "ApacheAsIs": "distributed under the license is distributed on an as is basis",
    "ApacheSee": "see the license for the specific language governing permissions",
    "Agpl3Grant": rf"(?:{_GNU_GRANT}|{_SPDX}){_AGPL}{_VERSION}3\b",
    "Lgpl3Grant": rf"(?:{_GNU_GRANT}|{_SPDX}){_LGPL}{_VERSION}3\b",
    "Lgpl21Grant": rf"(?:{_GNU_GRANT}|{_SPDX}){_LGPL}{_VERSION}2 1\b",
    "Gpl3LaterGrant": rf"(?:{_GNU_GRANT}|{_SPDX}){_GPL}{_VERSION}3\b.{{0,50}}\blater\b",
    "Gpl3Grant": rf"(?:{_GNU_GRANT}|{_SPDX}){_GPL}{_VERSION}3\b",
    "Gpl2LaterGrant": rf"(?:{_GNU_GRANT}|{_SPDX}){_GPL}{_VERSION}2\b.{{0,50}}\blater\b",
    "Gpl2Grant": rf"(?:{_GNU_GRANT}|{_SPDX}){_GPL}{_VERSION}2\b",
    "GnuNoWarranty": "in the hope that it will be useful but without any warranty",
    "GnuSee": "see the gnu .{0,10}general public license for more details",
    "GnuCopy": "you should have received a copy of the gnu .{0,10}general public license",
    "MplGrant": rf"(?:{_UNDER}|{_SPDX}|subject to the terms of the )(?:mozilla public license|mpl) (?:version )?2\b",
    "MitName": rf"(?:{_UNDER}mit (?:style )?license|(?<!not )licensed under (?:the )?mit|{_SPDX}mit)\b",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitCondition": "copyright notice and this permission notice shall be included in all copies",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "Bsd3Name": rf"(?:{_UNDER}(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd) license|{_SPDX}bsd 3 clause)",
    "Bsd2Name": rf"(?:{_UNDER}(?:bsd 2 clause|2 clause bsd|simplified bsd) license|{_SPDX}bsd 2 clause)",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "ZlibAltered": "must be plainly marked as such and must not be misrepresented",
    "ZlibNotice": "this notice may not be removed or altered from any source distribution",
    "Unlicense": "free and unencumbered software released into the public domain",
    "AsIs": "software is provided .{0,80}as is.{0,80} warrant",
    "NoLiability": "in no event (?:shall|will) .{0,80} be (?:held )?liable",
    "CcZero": rf"(?:{_UNDER}|{_SPDX})(?:cc0|creative commons zero)\b",
    "CcByNcNd": rf"(?:{_UNDER}|{_SPDX}){_CC} {_NC} {_ND}\b",
    "CcByNcSa": rf"(?:{_UNDER}|{_SPDX}){_CC} {_NC} {_SA}\b",
    "CcByNc": rf"(?:{_UNDER}|{_SPDX}){_CC} {_NC}\b",
    "CcByNd": rf"(?:{_UNDER}|{_SPDX}){_CC} {_ND}\b",
    "CcBySa": rf"(?:{_UNDER}|{_SPDX}){_CC} {_SA}\b",
    "CcBy": rf"(?:{_UNDER}|{_SPDX}){_CC}\b",
    "PublicDomain": r"(?<!not )\b(?:dedicated to|released into|placed in(?:to)?|work is in) the public domain",
    "RightsReserved": r"(?<!not )\ball rights (?:are )?reserved\b",
}

# Licence categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A rule that matches a licence when its `sentences` occur consecutively. A trailing `?` marks an optional one."""

    license: str
    terms: str
    sentences: str


# Rules are applied in order, and each consumes the sentences it matches, so a longer sequence must precede any that it
# contains. The "all rights reserved" that starts many open licences is consumed too, and is not reported separately.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "RightsReserved? BsdGrant BsdSource BsdBinary BsdEndorsement",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "RightsReserved? BsdGrant BsdSource BsdBinary"
    ),
    LicenseRule("MIT", "permissive", "RightsReserved? MitGrant MitCondition"),
    LicenseRule(
        "Zlib",
        "permissive",
        "AsIs? NoLiability? ZlibGrant ZlibOrigin ZlibAltered ZlibNotice",
    ),
    LicenseRule("ISC", "permissive", "RightsReserved? IscGrant"),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        "RightsReserved? ApacheGrant ApacheCopy? ApacheAsIs? ApacheSee?",
    ),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        "ApacheContributed ApacheCopy? ApacheAsIs? ApacheSee?",
    ),
    LicenseRule(
        "AGPL-3.0",
        "copyleft",
        "RightsReserved? Agpl3Grant GnuNoWarranty? GnuSee? GnuCopy?",
    ),
    LicenseRule(
        "LGPL-3.0",
        "copyleft",
        "RightsReserved? Lgpl3Grant GnuNoWarranty? GnuSee? GnuCopy?",
    ),
    LicenseRule(
        "LGPL-2.1",
        "copyleft",
        "RightsReserved? Lgpl21Grant GnuNoWarranty? GnuSee? GnuCopy?",
    ),
    LicenseRule(
        "GPL-3.0-or-later",
        "copyleft",
        "RightsReserved? Gpl3LaterGrant GnuNoWarranty? GnuSee? GnuCopy?",
    ),
    LicenseRule(
        "GPL-3.0",
        "copyleft",
        "RightsReserved? Gpl3Grant GnuNoWarranty? GnuSee? GnuCopy?",
    ),
    LicenseRule(
        "GPL-2.0-or-later",
        "copyleft",
        "RightsReserved? Gpl2LaterGrant GnuNoWarranty? GnuSee? GnuCopy?",
    ),
    LicenseRule(
        "GPL-2.0",
        "copyleft",
        "RightsReserved? Gpl2Grant GnuNoWarranty? GnuSee? GnuCopy?",
    ),
    LicenseRule("MPL-2.0", "copyleft", "RightsReserved? MplGrant"),
    LicenseRule("BSD-3-Clause", "permissive", "RightsReserved? Bsd3Name"),
    LicenseRule("BSD-2-Clause", "permissive", "RightsReserved? Bsd2Name"),
    LicenseRule("MIT", "permissive", "RightsReserved? MitName"),
    LicenseRule("CC-BY-NC-ND", "non_commercial", "CcByNcNd"),
    LicenseRule("CC-BY-NC-SA", "non_commercial", "CcByNcSa"),
    LicenseRule("CC-BY-NC", "non_commercial", "CcByNc"),
    LicenseRule("CC-BY-ND", "no_derivatives", "CcByNd"),
    LicenseRule("CC-BY-SA", "copyleft", "CcBySa"),
    LicenseRule("CC-BY", "permissive", "CcBy"),
    LicenseRule("CC0-1.0", "public_domain", "CcZero"),
    LicenseRule("Unlicense", "public_domain", "Unlicense"),
    LicenseRule("public-domain", "public_domain", "PublicDomain"),
    LicenseRule("all-rights-reserved", "proprietary", "RightsReserved"),
)
# Optional trailing disclaimers, appended to every rule.
CLOSING_SENTENCES = "AsIs? NoLiability?"
