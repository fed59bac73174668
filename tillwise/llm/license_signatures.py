"""Licence detection signatures: the names, URLs and wording of public licences.

Patterns match whole lower-case words joined by single spaces, so "Apache-2.0" is normalized to
``apache 2 0``. A pattern is evaluated only on texts that contain one of its keywords, and must not
be able to match without one. ``...`` matches up to eight words, and ``license`` matches both
spellings.
"""

import re
from dataclasses import dataclass
from enum import IntEnum
from itertools import product


class Evidence(IntEnum):
    """The strength of a match. When matches overlap, stronger evidence takes precedence."""

    HINT = 1
    FAMILY = 2
    NAME = 3
    WORDING = 4

    @property
    def confidence(self) -> float:
        return (0.3, 0.6, 0.9, 0.99)[self - 1]


@dataclass(frozen=True)
class Signature:
    label: str
    keywords: tuple[str, ...]
    pattern: str
    evidence: Evidence


def _build_signatures(
    evidence: Evidence, *rows: tuple[str, str, str]
) -> tuple[Signature, ...]:
    """Build signatures from (label, space-separated keywords, pattern) rows."""

    def expand_pattern(pattern: str) -> str:
        return re.sub(
            r"\blicense", "licen[sc]e", pattern.replace(" ... ", "(?: [^ ]+){0,8}? ")
        )

    return tuple(
        Signature(label, tuple(keywords.split()), expand_pattern(pattern), evidence)
        for label, keywords, pattern in rows
    )


# Unversioned names of the four most common licence families, matched without spelling variants.
COMMON_FAMILIES = (
    Signature("gpl", ("gnu",), "gnu general public license", Evidence.FAMILY),
    Signature("apache", ("apache",), "apache license", Evidence.FAMILY),
    Signature("cc-by", ("cc",), "cc by", Evidence.FAMILY),
    Signature("mit", ("mit",), "mit license", Evidence.FAMILY),
)

# Matches the text before the number in "version 2", "ver 2", "v 2", "v2" or "2".
_VERSION_PREFIX = " (?:version |ver |v ?)?"
_OR_LATER_SUFFIX = (
    "(?: of the license)? or(?: at your option)?(?: any)? (?:later|newer)(?: version)?"
)

_WORDING_SIGNATURES = _build_signatures(
    Evidence.WORDING,
    (
        "bsl-1.0",
        "organization",
        "permission is hereby granted ... organization obtaining a copy",
    ),
    (
        "ofl",
        "font",
        "permission is hereby granted free of charge ... of the font software",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge ... copy of this software",
    ),
    ("mit", "substantial", "shall be included in all copies or substantial portions"),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    ("bsd", "redistributions", "redistributions of source code must retain"),
    ("bsd", "redistributions", "redistributions in binary form must reproduce"),
    ("bsd", "bsd", "governed by a bsd style license"),
    ("bsd-3-clause", "endorse", "be used to endorse or promote products derived from"),
    (
        "bsd-4-clause",
        "mentioning",
        "all advertising materials mentioning features or use",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    ("gpl", "gnu", "should have received a copy of the gnu general public license"),
    (
        "lgpl",
        "gnu",
        "should have received a copy of the gnu (?:lesser|library) general public",
    ),
    (
        "agpl",
        "affero",
        "should have received a copy of the gnu affero general public license",
    ),
    ("gfdl", "invariant", "with no invariant sections"),
    (
        "classpath-exception",
        "modules",
        "permission to link this library with independent modules",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2.0",
        "incompatible",
        "source code form is incompatible with secondary licenses",
    ),
    ("mpl-1.1", "developer", "the initial developer of the original code is"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("cc0-1.0", "dedicated", "dedicated the work to the public domain by waiving"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("blessing", "evil", "may you do good and not evil"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("perl", "perl", "under the same terms as perl(?: 5)? itself"),
    ("ruby", "ruby", "under the same terms as ruby"),
    (
        "verbatim",
        "verbatim",
        "verbatim copying and distribution of this entire article",
    ),
    (
        "us-government",
        "government",
        "is a work of the (?:us|u s|united states) government",
    ),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any",
    ),
    ("proprietary", "reproduced", "no part of this ... may be reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction) ... prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "may not be reproduced ... written (?:permission|consent)",
    ),
    ("proprietary", "sold", "is licensed not sold"),
    (
        "no-mining",
        "mining",
        "reserved including (?:those|rights) for text and data mining",
    ),
    (
        "no-mining",
        "train training",
        "may not be used (?:to train|for training) ... models?",
    ),
)

_NAME_SIGNATURES = _build_signatures(
    Evidence.NAME,
    ("apache-2.0", "apache", f"apache(?: software)?(?: license)?{_VERSION_PREFIX}2 0"),
    ("apache-2.0", "apache", f"apache(?: software)? license{_VERSION_PREFIX}2"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-2.0", "asl", f"asl{_VERSION_PREFIX}2 0"),
    ("apache-1.1", "apache", f"apache(?: software)? license{_VERSION_PREFIX}1 1"),
    ("mit-0", "mit", "mit no attribution(?: license)?"),
    ("mit", "mit", "under (?:the terms of )?(?:the|an) mit license"),
    ("mit", "mit", "(?:spdx license identifier|opensource org licenses?) mit"),
    ("mit", "expat", "expat license"),
    ("x11", "x11", "(?:mit )?x11 license"),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", "(?:simplified bsd|freebsd) license"),
    ("bsd-3-clause-clear", "bsd", "bsd 3 clause clear|clear bsd license"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised) bsd license"),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause|original bsd license"),
    ("isc", "isc", "isc license|spdx license identifier isc"),
    ("zlib", "zlib", "zlib(?: libpng)? license|spdx license identifier zlib"),
    ("libpng", "libpng", "libpng license"),
    ("bsl-1.0", "boost", f"boost software license(?:{_VERSION_PREFIX}1 0)?"),
    ("bsl-1.0", "boost bsl", "boost org license 1 0|bsl 1 0"),
    ("unlicense", "unlicense", "the unlicense|unlicense org|identifier unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware beer", "(?:beerware|beer ware) license"),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public license|mpl){_VERSION_PREFIX}2(?: 0)?",
    ),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public license|mpl){_VERSION_PREFIX}1 1"),
    ("epl-2.0", "eclipse epl", f"(?:eclipse public license|epl){_VERSION_PREFIX}2 0"),
    ("epl-1.0", "eclipse epl", f"(?:eclipse public license|epl){_VERSION_PREFIX}1 0"),
    ("epl-1.0", "epl", "eclipse org legal epl v10"),
    ("edl", "eclipse", "eclipse distribution license"),
    ("cddl-1.0", "cddl", f"cddl{_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl{_VERSION_PREFIX}1 1"),
    ("cddl", "distribution", "common development and distribution license"),
    ("cpal", "attribution", "common public attribution license"),
    ("cpl", "license licence", "common public license"),
    ("ipl", "ibm", "ibm public license"),
    ("eupl-1.2", "eupl", f"eupl{_VERSION_PREFIX}1 2"),
    ("eupl-1.1", "eupl", f"eupl{_VERSION_PREFIX}1 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cecill-2.1", "cecill", f"cecill(?: license)?{_VERSION_PREFIX}2 1"),
    ("artistic-2.0", "artistic", f"artistic(?: license)?{_VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic(?: license)?{_VERSION_PREFIX}1 0"),
    ("clarified-artistic", "artistic", "clarified artistic license"),
    ("afl", "academic afl", "academic free license|afl (?:3 0|2 1)"),
    ("osl", "software osl", "open software license|osl (?:3 0|2 1)"),
    ("ecl", "educational ecl", "educational community license|ecl 2 0"),
    ("ms-pl", "microsoft pl", "microsoft public license|ms pl"),
    ("ms-rl", "microsoft rl", "microsoft reciprocal license|ms rl"),
    ("apsl", "apple apsl", "apple public source license|apsl 2 0"),
    ("ncsa", "ncsa", "ncsa(?: open source)? license"),
    ("psf", "python psf", "(?:python software foundation|psf) license"),
    ("php", "php", "php license"),
    ("ruby", "ruby", "ruby license"),
    ("postgresql", "postgresql", "postgresql license"),
    ("openssl", "openssl ssleay", "(?:openssl|ssleay) license"),
    ("openldap", "openldap", "openldap public license"),
    ("curl", "curl", "curl license"),
    ("vim", "vim", "vim license"),
    ("tcl", "tcl", "tcl(?: tk)? license"),
    ("ftl", "freetype", "freetype(?: project)? license"),
    ("ijg", "jpeg", "independent jpeg group license"),
    ("imagemagick", "imagemagick", "imagemagick license"),
    ("icu", "icu", "icu license"),
    ("unicode", "unicode", "unicode(?: inc)? license"),
    (
        "w3c",
        "w3c",
        "w3c (?:software|document)(?: notice)?(?: and(?: document)?)? license",
    ),
    ("zpl", "zope", "zope public license"),
    ("qpl", "qpl q", "q public license|qpl 1 0"),
    ("npl", "netscape", "netscape public license"),
    ("spl", "sun", "sun public license"),
    ("sissl", "industry", "sun industry standards source license"),
    ("lpl", "lucent", "lucent public license"),
    ("erlpl", "erlang", "erlang public license"),
    ("efl", "eiffel", "eiffel forum license"),
    ("lppl", "latex lppl", "latex project public license|lppl"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ngpl", "nethack", "nethack general public license"),
    ("rpl", "reciprocal", "reciprocal public license"),
    ("upl", "permissive", "universal permissive license"),
    (
        "mulanpsl",
        "mulan mulanpsl",
        "mulan (?:permissive software license|psl)|mulanpsl",
    ),
    ("blueoak", "oak", "blue oak model license"),
    ("cal", "autonomy", "cryptographic autonomy license"),
    ("sleepycat", "sleepycat", "sleepycat(?: public)? license"),
    ("wxwindows", "wxwindows", "wxwindows(?: library)? license"),
    ("aladdin", "aladdin", "aladdin free public license"),
    ("sendmail", "sendmail", "sendmail license"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("sspl", "sspl server", "server side public license|sspl"),
    ("busl", "busl business", "business source license|busl 1 1"),
    ("elastic", "elastic elv2", "elastic license|elv2"),
    ("fsl", "functional", "functional source license"),
    ("rsal", "redis", "redis source available license"),
    ("confluent", "confluent", "confluent community license"),
    ("commons-clause", "commons", "commons clause"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("prosperity", "prosperity", "prosperity public license"),
    ("parity", "parity", "parity public license"),
    ("hippocratic", "hippocratic", "hippocratic license"),
    ("anti-996", "996", "anti 996 license"),
    ("openrail", "openrail rail", "openrail|open rail m|rail license"),
    ("ofl-1.1", "font ofl", f"(?:open font license|ofl){_VERSION_PREFIX}1 1"),
    ("ipa", "ipa", "ipa font license"),
    ("ubuntu-font", "ubuntu", "ubuntu font license"),
    ("bitstream-vera", "bitstream", "bitstream vera(?: fonts?)? license"),
    ("cern-ohl", "cern", "cern (?:open hardware license|ohl)"),
    ("tapr-ohl", "tapr", "tapr (?:open hardware license|ohl)"),
    ("solderpad", "solderpad", "solderpad(?: hardware)? license"),
    ("odbl", "odbl database", "open database license|odbl"),
    ("odc-by", "odc commons", "open data commons attribution license|odc by"),
    ("pddl", "pddl dedication", "public domain dedication and license|pddl"),
    (
        "cdla-permissive",
        "permissive",
        "(?:cdla|community data license agreement) permissive",
    ),
    (
        "cdla-sharing",
        "cdla agreement",
        "(?:cdla|community data license agreement) sharing",
    ),
    ("c-uda", "computational", "computational use of data agreement"),
    ("ogl-canada", "canada", "open government license canada"),
    ("ogl-uk", "government", f"open government license{_VERSION_PREFIX}[123] 0"),
    ("opl-uk", "parliament", "open parliament license"),
    ("nlod", "nlod norwegian", "norwegian license for open government data|nlod"),
    ("etalab", "ouverte etalab", "licence ouverte|etalab 2 0"),
    (
        "dl-de-by",
        "datenlizenz dl",
        "datenlizenz deutschland(?: –)? namensnennung|dl de by",
    ),
    ("dl-de-zero", "datenlizenz dl", "datenlizenz deutschland(?: –)? zero|dl de zero"),
    ("iodl", "iodl italian", "italian open data license|iodl"),
    ("open-game", "game", "open game license"),
    ("open-publication", "publication", "open publication license"),
    ("free-art", "art", "free art license|licence art libre"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "commons cc", "(?:creative commons|cc) zero"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("public-domain", "domain", "public domain mark"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|image|text) is in the public domain",
    ),
    ("public-domain", "restrictions", "no known copyright restrictions"),
    ("gutenberg", "gutenberg", "project gutenberg(?: tm)? license"),
)

_FAMILY_SIGNATURES = _build_signatures(
    Evidence.FAMILY,
    ("agpl", "affero agpl", "(?:gnu )?affero (?:general public license|gpl)|agpl"),
    (
        "lgpl",
        "lesser library",
        "(?:gnu )?(?:lesser|library) (?:gnu )?general public license",
    ),
    ("lgpl", "lgpl gpl", "lgpl|lesser gpl"),
    ("gfdl", "gnu gfdl", "gnu (?:free documentation license|fdl)|gfdl"),
    ("gpl", "gnu", "gnu (?:general public licence|public license|gpl)"),
    ("gpl", "gpl", "gpl licensed?|under the gpl"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("apache", "apache", "apache (?:licence|software license|licensed|lizenz)"),
    ("apache", "apache", "licen(?:ce|cia|za|ça) apache"),
    (
        "mit",
        "mit",
        "mit (?:licence|licensed|style license)|licen(?:se|ce|cia|za|ça) mit",
    ),
    ("bsd", "bsd", "bsd(?: style| like)? licensed?"),
    ("mpl", "mozilla", "mozilla public license"),
    ("epl", "eclipse", "eclipse public license"),
    ("eupl", "eupl european", "european union public license|eupl"),
    ("cddl", "cddl", "cddl"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic", "(?:perl|under the) artistic license"),
    ("ofl", "font", "(?:sil )?open font license"),
    ("ogl", "government", "open government license"),
    ("crown-copyright", "crown", "crown copyright"),
    ("proprietary", "agreement", "end user license agreement"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        "non ?commercial (?:use|purposes) only",
    ),
    ("non-commercial", "commercial", "not for commercial use"),
    (
        "research-only",
        "purposes",
        "for (?:research|academic|educational) purposes only",
    ),
    ("personal-use", "personal", "for personal use only"),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "derechos", "reservados todos los derechos"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "wszelkie", "wszelkie prawa zastrze[żz]one"),
    (
        "all-rights-reserved",
        "rättigheter",
        "alla rättigheter (?:förbehållna|reserverade)",
    ),
    ("all-rights-reserved", "forbeholdes", "alle rettigheder forbeholdes"),
    ("all-rights-reserved", "oikeudet", "kaikki oikeudet pidätetään"),
    ("all-rights-reserved", "vyhrazena", "všechna práva vyhrazena"),
    ("all-rights-reserved", "fenntartva", "minden jog fenntartva"),
    ("all-rights-reserved", "drepturile", "toate drepturile rezervate"),
    ("all-rights-reserved", "saklıdır", "tüm hakları saklıdır"),
    ("all-rights-reserved", "защищены", "все права защищены"),
)

_HINT_SIGNATURES = _build_signatures(
    Evidence.HINT,
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "public domain"),
    (
        "public-domain",
        "gemeinfrei domaine dominio",
        "gemeinfrei|domaine public|dominio público",
    ),
    ("gpl", "gpl", "gpl"),
    ("copyleft", "copyleft", "copyleft"),
    ("proprietary", "eula", "eula"),
    ("copyright", "copyright ©", "(?:copyright(?: c| ©)?|©) (?:19|20)[0-9][0-9]"),
    ("other-license", "spdx", "spdx license identifier [^ ]+"),
    ("other-license", "file", "see the (?:license|copying) file"),
)


def _build_gnu_rows() -> list[tuple[str, str, str]]:
    """Build rows for each GNU licence version, by full or short name, with optional "or later"."""
    fsf_clause = "(?: as published by the free software foundation)?(?: either)?"
    families = (
        ("agpl", "affero", "(?:gnu )?affero general public license", "1.0 3.0"),
        ("lgpl", "gnu", "gnu (?:lesser|library) general public license", "2.0 2.1 3.0"),
        ("gfdl", "gnu", "gnu free documentation license", "1.1 1.2 1.3"),
        ("gpl", "gnu", "gnu general public license", "1.0 2.0 3.0"),
    )
    rows = []
    for acronym, family_keywords, full_name, versions in families:
        for version in versions.split():
            version_pattern = version.replace(".0", "(?: 0)?").replace(".", " ")
            pattern = f"(?:{full_name}{fsf_clause}{_VERSION_PREFIX}|{acronym}(?:{_VERSION_PREFIX}|v?)){version_pattern}"
            keywords = f"{family_keywords} {acronym} {acronym}{version[0]} {acronym}v{version[0]}"
            rows.append(
                (f"{acronym}-{version}-or-later", keywords, pattern + _OR_LATER_SUFFIX)
            )
            rows.append((f"{acronym}-{version}", keywords, pattern))
    return rows


def _build_creative_commons_rows() -> list[tuple[str, str, str]]:
    """Build rows matching the six Creative Commons licences by code, URL and full name."""
    commercial_terms = (("", ""), (" nc", " non ?commercial"))
    derivative_terms = (
        ("", ""),
        (" sa", " share ?alike"),
        (" nd", " no ?deriv(?:s|atives|ative works)"),
    )
    version, rows = " [1-4] [05]", []
    for (commercial_code, commercial_name), (
        derivative_code,
        derivative_name,
    ) in product(commercial_terms, derivative_terms):
        code = f"by{commercial_code}{derivative_code}"
        name = f"attribution{commercial_name}{derivative_name}"
        label = f"cc {code}".replace(" ", "-")
        rows += [
            (
                label,
                "cc",
                f"cc {code}{version}" if code == "by" else f"cc {code}(?:{version})?",
            ),
            (
                label,
                "creativecommons",
                f"creativecommons org licenses {code}(?:{version})?",
            ),
            (
                label,
                "commons",
                f"creative commons(?: license)? (?:{name}|{code})(?:{version})?",
            ),
        ]
    return rows


# Order matters: for matches with the same span and evidence, the earlier one takes precedence.
SIGNATURES = (
    *_WORDING_SIGNATURES,
    *_NAME_SIGNATURES,
    *_build_signatures(
        Evidence.NAME, *_build_gnu_rows(), *_build_creative_commons_rows()
    ),
    *COMMON_FAMILIES,
    *_FAMILY_SIGNATURES,
    *_HINT_SIGNATURES,
)
