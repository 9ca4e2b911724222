"""Text templates for common licences.

Two kinds of markup define the variable parts, as in the SPDX matching guidelines:

- `[...]` is an optional region. Regions may be nested and may contain `|`-separated alternatives.
- `{name:2-9}` is a replaceable region of any 2 to 9 words, and `{a|b c}` matches one of the
  `|`-separated alternatives.

All other words are required. Case, punctuation and line breaks are ignored.
"""

from typing import NamedTuple

MENTION = "mention"
NOTICE = "notice"
FULL_TEXT = "text"

# Confidence that the matched licence applies to the document, by kind of match.
CONFIDENCE_BY_KIND = {MENTION: 0.5, NOTICE: 0.9, FULL_TEXT: 1.0}


class Template(NamedTuple):
    """A licence text pattern, with the label and kind assigned to its matches."""

    label: str
    kind: str
    markup: str


_GRANT_VERBS = "{licensed|licenced|released|distributed|published|available}"
_LICENSED_UNDER = _GRANT_VERBS + " under [the terms of] [the|a]"

_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "nc": "{NonCommercial|Non-Commercial}",
    "nd": "{NoDerivatives|NoDerivs}",
    "sa": "{ShareAlike|Share-Alike}",
}

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {bullet:0-1} Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    {bullet:0-1} Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_ENDORSEMENT = """
    {bullet:0-1} Neither the name of {holder:1-12} nor the names of {its|their} contributors may be
    used to endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = 'This software is provided by {holder:1-12} "as is"'

_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    [and associated documentation files] (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice [(including the next paragraph)] shall be included in all copies or
    substantial portions of the Software.
"""

_ISC_GRANT = """
    Permission to use, copy, modify, and[/or] distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.
"""


def _build_gnu_notice(family: str, variant: str, version: str) -> Template:
    version_markup = version.replace(".0", "[.0]")
    markup = (
        f"{_LICENSED_UNDER} GNU {variant} General Public {{License|Licence}}"
        f" [as published by the Free Software Foundation] [either] {{version {version_markup}|v{version_markup}}}"
    )
    return Template(f"{family}-{version}", NOTICE, markup)


def _build_creative_commons_notice(terms: str) -> Template:
    full_name = " ".join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
    markup = f"{_LICENSED_UNDER} {{CC {terms}|Creative Commons {full_name}}} [License] [version] 4.0"
    return Template(f"cc-{terms}-4.0", NOTICE, markup)


TEMPLATES = (
    Template("gpl", MENTION, "GNU General Public License"),
    Template("apache", MENTION, "Apache License"),
    Template("cc-by", MENTION, "CC BY"),
    Template("mit", MENTION, "MIT License"),
    _build_gnu_notice("gpl", "", "2.0"),
    _build_gnu_notice("gpl", "", "3.0"),
    _build_gnu_notice("lgpl", "Lesser", "2.1"),
    _build_gnu_notice("lgpl", "Lesser", "3.0"),
    _build_gnu_notice("agpl", "Affero", "3.0"),
    *map(
        _build_creative_commons_notice,
        ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"),
    ),
    Template(
        "apache-2.0",
        NOTICE,
        _LICENSED_UNDER + " Apache [Software] [License] {[Version] 2|v2}.0",
    ),
    Template("mit", NOTICE, _LICENSED_UNDER + " MIT {License|Licence}"),
    Template(
        "mpl-2.0",
        NOTICE,
        "subject to the terms of the Mozilla Public License, [v.] 2.0",
    ),
    Template(
        "all-rights-reserved", NOTICE, "[Copyright {holder:1-12}] All rights reserved"
    ),
    Template(
        "unlicense",
        NOTICE,
        "free and unencumbered software released into the public domain",
    ),
    Template("mit", FULL_TEXT, _MIT_GRANT),
    Template("isc", FULL_TEXT, _ISC_GRANT),
    Template("bsd-2-clause", FULL_TEXT, _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause", FULL_TEXT, _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
    ),
)
